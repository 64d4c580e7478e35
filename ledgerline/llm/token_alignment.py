"""Align two tokenizations of a corpus to transfer token-level labels or logits between vocabularies.

Token boundaries shared by both tokenizations split a text into *groups*, and every A token is *linked* to every B
token in its group. Most groups have one token on each side, with identical bytes. The identity map determines these
pairs from the A id, so they are counted in a dense vector the size of A's vocabulary. Only pairs from irregular groups
are shuffled as rows. Links between byte-identical tokens in an irregular group also go into the vector, so that no
document is counted twice for a pair.

The corpus is encoded once and stored in bucketed blocks, so joining the counts back does not reshuffle the blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    split,
    split_part,
    struct,
    transform,
)

from ledgerline.llm.arrays import lengths_to_offsets, pack, unpack
from ledgerline.llm.corpus import (
    Columns,
    select_id_and_text,
    map_batches,
    map_slices,
    single_rows,
    repartition_small_input,
)
from ledgerline.llm.token_groups import GroupedBlock
from ledgerline.llm.tokenizer_pair import TokenizerPair, Vocabularies
from ledgerline.sources.scratch import BucketSpec, IntermediateStore, materialize

_BLOCKS_SCHEMA = "doc_ids array<long>, arrays array<binary>, same binary, others array<struct<pair long, documents long>>"
_REPORT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
_MAX_COLLECTED_VECTORS = 32


@dataclass(frozen=True)
class TokenAlignment:
    """An aligned corpus. An id pair's *count* is its document frequency: the number of documents that link it."""

    vocabularies: Vocabularies
    blocks: DataFrame
    same: np.ndarray
    """Counts of byte-identical pairs, indexed by A id."""
    others: DataFrame
    """Each remaining `pair`, packed as `a << 32 | b`, with its count in `documents`."""

    def pairs(self) -> DataFrame:
        """Return the mapping between vocabularies: each linked `a_id` and `b_id` with its count in `documents`."""
        a_ids = np.flatnonzero(self.same)
        identical = pa.table(
            {
                "a_id": a_ids,
                "b_id": self.vocabularies.identity[a_ids],
                "documents": self.same[a_ids],
            }
        )
        other_pairs = self.others.selectExpr(
            "pair >> 32 AS a_id", "pair & 4294967295 AS b_id", "documents"
        )
        return other_pairs.union(other_pairs.sparkSession.createDataFrame(identical))

    def documents(self) -> DataFrame:
        """Return one row per document: `doc_id`, token counts `n_a` and `n_b`, `n_groups`, `n_links` and `groups`.

        `n_best` is the number of links with the highest count for their A id, including ties, and `count_sum` sums the
        counts of all links. Groups are serialized as `a1,a2|b1;a3|b2,b3` and can be parsed with `parse_groups`.
        """
        max_counts = self.same.copy()
        other_max_counts = (
            self.others.groupBy(expr("pair >> 32 AS a_id"))
            .agg(F.max("documents"))
            .toArrow()
        )
        np.maximum.at(
            max_counts, other_max_counts[0].to_numpy(), other_max_counts[1].to_numpy()
        )
        block_pairs = self.blocks.select(
            "block", explode("others.pair").alias("pair")
        ).join(self.others, "pair")
        totals = block_pairs.groupBy("block").agg(
            collect_list(struct("pair", "documents")).alias("totals")
        )
        blocks = self.blocks.select("block", "doc_ids", "arrays").join(
            totals.hint("shuffle_hash"), "block", "left"
        )
        return map_batches(
            blocks,
            partial(
                _build_block_report, self.vocabularies.identity, self.same, max_counts
            ),
            _REPORT_SCHEMA,
            single_rows,
        )


def align_tokens(
    docs: DataFrame, pair: TokenizerPair, block_bytes: int = 2**22
) -> TokenAlignment:
    """Encode each `text` with both tokenizers, adding a leading space and no special tokens, and align the results.

    Special-token strings are treated as plain text. A text that is null, empty or does not round-trip to its original
    bytes has no tokens. Texts are never truncated. Each row is a document, so duplicate rows are counted separately,
    and null ids are preserved. Other columns are ignored, and empty input produces no rows.
    """
    vocabularies = pair.vocabularies()
    encoded = map_slices(
        repartition_small_input(select_id_and_text(docs)),
        partial(_encode, pair, vocabularies),
        _BLOCKS_SCHEMA,
        block_bytes,
    )
    bucket_spec = BucketSpec(
        ("block",), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    with IntermediateStore() as intermediates:
        blocks = intermediates.store(
            encoded.withColumn("block", monotonically_increasing_id()), bucket_spec
        )
        other_counts = (
            blocks.select(inline("others"))
            .groupBy("pair")
            .agg(F.sum("documents").alias("documents"))
        )
        identity_counts = _tree_sum_vectors(
            blocks.select("same"), len(vocabularies.identity)
        )
        return TokenAlignment(
            vocabularies,
            intermediates.keep(blocks),
            identity_counts,
            materialize(other_counts),
        )


def parse_groups(groups: Column | str) -> Column:
    """Parse serialized groups into an array of structs with token id arrays `a` and `b`."""

    def parse_ids(group: Column, part_number: int, name: str) -> Column:
        return (
            split(split_part(group, lit("|"), lit(part_number)), ",")
            .cast("array<int>")
            .alias(name)
        )

    group_strings = array_remove(split(groups, ";"), "")
    return transform(
        group_strings,
        lambda group: struct(parse_ids(group, 1, "a"), parse_ids(group, 2, "b")),
    )


def _encode(
    pair: TokenizerPair, vocabularies: Vocabularies, docs: pa.RecordBatch
) -> Columns:
    block = GroupedBlock.of(docs["text"], pair, vocabularies)
    vocab_size = len(vocabularies.identity)
    links = block.links(vocabularies.identity)
    doc_counts = block.holders(links, vocab_size + len(links.others))
    other_counts = pa.StructArray.from_arrays(
        [links.others, doc_counts[vocab_size:]], ["pair", "documents"]
    )
    return {
        "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
        "arrays": [block.packed()],
        "same": [pack(doc_counts[:vocab_size])],
        "others": pa.ListArray.from_arrays([0, len(other_counts)], other_counts),
    }


def _tree_sum_vectors(vectors: DataFrame, size: int) -> np.ndarray:
    """Sum packed vectors in two stages, so each task holds one at a time and the driver collects only a few."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.uint64)
        for batch in batches:
            for vector in batch["same"]:
                total += unpack(vector.as_py())
        yield pa.RecordBatch.from_pydict({"same": [pack(total)]})

    sums = (
        vectors.mapInArrow(sum_partition, "same binary")
        .repartition(_MAX_COLLECTED_VECTORS)
        .mapInArrow(sum_partition, "same binary")
    )
    return sum(
        (unpack(bytes(row["same"])).view(np.int64) for row in sums.collect()),
        np.zeros(size, np.int64),
    )


def _build_block_report(
    identity: np.ndarray, same: np.ndarray, best: np.ndarray, row: pa.RecordBatch
) -> Columns:
    block = GroupedBlock.unpacked(row["arrays"][0].as_py())
    links = block.links(identity)
    chunk_offsets = lengths_to_offsets(block.chunk_sizes)
    pairs, totals = (field.to_numpy() for field in row["totals"].flatten().flatten())
    counts = np.append(same, totals[pd.Index(pairs).get_indexer(links.others)])
    is_best = counts == np.append(best, best[links.others >> 32])
    return {
        "doc_id": row["doc_ids"].flatten(),
        "n_a": block.per_document(block.a_sizes, chunk_offsets),
        "n_b": block.per_document(block.b_sizes, chunk_offsets),
        "n_groups": block.per_document(np.ones_like(block.a_sizes), chunk_offsets),
        "n_links": block.per_document(links.weights, links.offsets),
        "n_best": block.per_document(
            links.weights * is_best[links.slots], links.offsets
        ),
        "count_sum": block.per_document(
            links.weights * counts[links.slots], links.offsets
        ),
        "groups": block.written(),
    }
