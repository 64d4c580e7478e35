"""Document scoring with an n-gram model trained on the corpus itself.

The model stays distributed. The corpus is tokenised once into blocks, each block is joined with the corpus-wide
counts of its n-grams, and then weights are fitted and documents scored block by block. No n-grams are pruned.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from ledgerline.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    pack,
    row_sums,
    offsets_to_row_indices,
    mix64,
    unpack,
)
from ledgerline.llm.corpus import (
    Columns,
    map_groups,
    flat_map_rows,
    map_slices,
    repartition_small_input,
    sanitize_text,
)
from ledgerline.llm.interpolation import (
    Estimates,
    estimates_from_counts,
    fit_weights,
    interpolate,
    build_ratio_histogram,
)
from ledgerline.llm.key_totals import KeyCounts, compute_key_totals, read_totals
from ledgerline.llm.words import split_words
from ledgerline.sources.scratch import IntermediateStore, materialize

Block = dict[str, Any]

_BEGIN, _END = np.uint64(1), np.uint64(2)
_BLOCK_BYTES = 2**22
_SMOOTHING_COUNT = 0.1

_DOCUMENT_FIELDS = "doc_ids array<long>, training array<boolean>, lengths array<long>"
_TOKENISED_SCHEMA = (
    f"block long, {_DOCUMENT_FIELDS}, tokens long, vocabulary binary, codes binary"
)
_COUNTED_SCHEMA = f"{_DOCUMENT_FIELDS}, counts array<binary>, own array<binary>, tokens long, documents long, vocabulary double"
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class _TrainingStats(NamedTuple):
    """Token count, document count and vocabulary size of the training set."""

    tokens: int
    documents: int
    vocabulary: int


def score_texts(docs: DataFrame, is_training: Column, order: int = 3) -> DataFrame:
    """Score every document with an n-gram model of the given `order`, trained on rows where `is_training` is true.

    Tokens are whitespace-delimited words with A-Z lowercased, followed by one end token. Interpolation weights are
    fitted by leave-one-out estimation: each training document is predicted from the counts of all the others.

    Each output row has `doc_id`, `held_out` (excluded from training), `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens` (training set size), and two log10 probabilities of the whole text: `base_score` from unigram
    counts with add-0.1 smoothing, and `score` from the full model.

    Null text is treated as empty and has one token. Texts are never truncated. Every row is a document, so duplicate
    rows are counted again and get the same score, and null ids are preserved. A null `is_training` is false; with no
    training rows, every score is 0. Other columns are ignored, and empty input produces empty output.
    """
    training_flag = coalesce(is_training, lit(False)).alias("training")
    texts_df = repartition_small_input(
        docs.select(
            col("doc_id").cast("long").alias("doc_id"), sanitize_text(), training_flag
        )
    )
    with IntermediateStore() as intermediates:
        counts_df = _count_ngrams(texts_df, order, intermediates)
        totals = counts_df.select(
            *[F.sum(name) for name in _TrainingStats._fields]
        ).first()
        stats = _TrainingStats(*[round(total or 0) for total in totals])
        weights: list[np.ndarray] = []
        for _ in range(order):
            histogram_fn = partial(_leave_one_out_stats, stats, list(weights))
            grouped = flat_map_rows(
                counts_df, histogram_fn, "bucket long, level long, tokens long"
            ).groupBy("bucket", "level")
            histogram = np.array(
                sorted(grouped.agg(F.sum("tokens")).collect()), int
            ).reshape(-1, 3)
            weights.append(fit_weights(*histogram.T))
        return materialize(
            flat_map_rows(
                counts_df.drop("own"),
                partial(_score_block, stats, weights),
                _SCORES_SCHEMA,
            )
        )


def _count_ngrams(
    texts_df: DataFrame, order: int, intermediates: IntermediateStore
) -> DataFrame:
    """Return blocks with n-gram counts per order and token, in the training set (`counts`) and its document (`own`)."""
    block_counter = [0]

    def tokenise_block(docs: pa.RecordBatch) -> Columns:
        block_counter[0] += 1
        return {
            "block": [TaskContext.get().partitionId() << 32 | block_counter[0]],
            **_tokenise(docs),
        }

    blocks_df, num_tokens = intermediates.store_measuring(
        map_slices(texts_df, tokenise_block, _TOKENISED_SCHEMA, _BLOCK_BYTES),
        F.sum("tokens"),
    )
    totals_dfs = [
        compute_key_totals(
            blocks_df,
            partial(_count_block_ngrams, size),
            num_tokens or 0,
            intermediates,
        )
        for size in range(1, order + 1)
    ]
    tagged_dfs = [
        totals_df.withColumn("size", lit(size))
        for size, totals_df in enumerate(totals_dfs, 1)
    ]
    combined_df = blocks_df.unionByName(
        reduce(DataFrame.union, tagged_dfs), allowMissingColumns=True
    )
    counts_df = intermediates.store(
        map_groups(
            combined_df, ["block"], partial(_attach_counts, order), _COUNTED_SCHEMA
        )
    )
    intermediates.drop(blocks_df, *totals_dfs)
    return counts_df


def _tokenise(docs: pa.RecordBatch) -> Columns:
    words = split_words(docs["text"])
    vocabulary, codes = np.unique(
        np.insert(words.hashes, words.offsets[1:], _END), return_inverse=True
    )
    return {
        "doc_ids": [docs["doc_id"].to_pylist()],
        "training": [docs["training"].to_pylist()],
        "lengths": [words.counts + 1],
        "tokens": [len(codes)],
        "vocabulary": [pack(np.diff(vocabulary, prepend=np.uint64(0)))],
        "codes": [pack(codes)],
    }


def _ngram_hashes(block: Block) -> Iterator[np.ndarray]:
    """Yield hashes of the n-grams ending at each token, for n = 1, 2, ... N-grams never cross document boundaries."""
    ngrams = tokens = mix64(np.cumsum(unpack(block["vocabulary"])))[
        unpack(block["codes"]).view(np.int64)
    ]
    while True:
        yield ngrams
        ngrams = mix64(_lag_values(block, ngrams, _BEGIN) * GOLDEN_GAMMA + tokens)


def _lag_values(block: Block, values: np.ndarray, fill_value: Any) -> np.ndarray:
    """Lag `values` by one token, using `fill_value` at the start of each document."""
    shifted = np.roll(values, 1)
    shifted[lengths_to_offsets(block["lengths"])[:-1]] = fill_value
    return shifted


def _count_block_ngrams(size: int, block: Block) -> KeyCounts:
    keys, inverse = np.unique(
        next(islice(_ngram_hashes(block), size - 1, None)), return_inverse=True
    )
    return keys, np.bincount(
        inverse[np.repeat(block["training"], block["lengths"])], minlength=len(keys)
    )


def _attach_counts(order: int, group: pa.Table) -> Columns:
    (block,) = group.filter(pc.field("size").is_null()).to_pylist()
    doc_idx = offsets_to_row_indices(lengths_to_offsets(block["lengths"]))
    is_training = np.repeat(block["training"], block["lengths"])
    corpus_counts, doc_counts = [], []
    for size, ngrams in zip(range(1, order + 1), _ngram_hashes(block)):
        _, inverse = np.unique(ngrams, return_inverse=True)
        corpus_counts.append(
            read_totals(group.filter(pc.field("size") == size))[inverse]
        )
        _, inverse, occurrences = np.unique(
            doc_idx * len(ngrams) + inverse, return_inverse=True, return_counts=True
        )
        doc_counts.append(pack(occurrences[inverse] * is_training))
    return {
        **{name: [block[name]] for name in ("doc_ids", "training", "lengths")},
        "counts": [[pack(counts) for counts in corpus_counts]],
        "own": [doc_counts],
        "tokens": [is_training.sum()],
        "documents": [sum(block["training"])],
        # Each occurrence of a token contributes 1 / count, so the sum over all blocks is the vocabulary size.
        "vocabulary": [(1 / corpus_counts[0][is_training]).sum()],
    }


def _compute_estimates(
    block: Block, counts: list[np.ndarray], token_totals: np.ndarray, num_docs: int
) -> list[Estimates]:
    """Compute estimates per order, reusing the count of the (n-1)-gram ending one token earlier as the context count."""
    context_counts = [
        token_totals,
        *[_lag_values(block, lower_counts, num_docs) for lower_counts in counts[:-1]],
    ]
    return [estimates_from_counts(*pair) for pair in zip(counts, context_counts)]


def _leave_one_out_stats(
    learned: _TrainingStats, weights: list[np.ndarray], block: Block
) -> Columns:
    """Build the histogram for fitting the next order's weights, leaving each training document out of the counts."""
    lengths = np.array(block["lengths"])
    order_indices = range(len(weights) + 1)
    loo_counts = [
        (unpack(block["counts"][i]) - unpack(block["own"][i])).astype(float)
        for i in order_indices
    ]
    token_totals = np.repeat(learned.tokens - lengths * block["training"], lengths)
    estimates = _compute_estimates(
        block, loo_counts, token_totals, max(learned.documents - 1, 0)
    )
    lower_order_probs = interpolate(estimates, weights, learned.vocabulary)
    buckets, levels, token_totals = build_ratio_histogram(
        estimates[-1], lower_order_probs, np.repeat(block["training"], lengths)
    )
    return {"bucket": buckets, "level": levels, "tokens": token_totals}


def _score_block(
    learned: _TrainingStats, weights: list[np.ndarray], block: Block
) -> Columns:
    offsets = lengths_to_offsets(block["lengths"])
    counts = [unpack(packed).astype(float) for packed in block["counts"]]
    estimates = _compute_estimates(
        block, counts, np.full(offsets[-1], learned.tokens), learned.documents
    )
    unigram_probs = (counts[0] + _SMOOTHING_COUNT) / (
        learned.tokens + _SMOOTHING_COUNT * (learned.vocabulary + 1)
    )
    return {
        "doc_id": block["doc_ids"],
        "held_out": np.logical_not(block["training"]),
        "n_tokens": block["lengths"],
        "n_known": row_sums(counts[0] > 0, offsets),
        "train_tokens": np.full(len(block["lengths"]), learned.tokens),
        "base_score": row_sums(np.log10(unigram_probs), offsets),
        "score": row_sums(
            np.log10(interpolate(estimates, weights, learned.vocabulary)), offsets
        ),
    }
