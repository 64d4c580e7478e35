"""Detects exact and fuzzy matches of benchmark items in training documents.

Any document that matches an item must contain one of the item's pieces exactly. Only the windows around these exact
hits are verified against the item, using bit-parallel edit distance.
"""

import math
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerline.llm.corpus import (
    Columns,
    select_id_and_text,
    map_slices,
    repartition_small_input,
    sanitize_text,
)
from ledgerline.llm.edit_distance import find_best_match
from ledgerline.llm.pieces import PieceIndex
from ledgerline.llm.words import split_alphanumeric_words
from ledgerline.operators.joins import broadcast_if_small
from ledgerline.sources.scratch import materialize

_LEAKS_SCHEMA = "doc_id long, digest long, item_id long, edits int, start int, end int, item_words int, whole boolean"

# Finding a shorter item, such as "yes", inside a longer text is not evidence of contamination.
MIN_CONTAMINATION_WORDS = 3


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_ratio: float = 0.2,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Return one row per document and matching `benchmark` item (`item_id`, `text`).

    Words are case-insensitive runs of letters and digits, or single characters in scripts without spaces. A document
    matches an item, however short, if it has a span whose word-level edit distance is at most `max_edit_ratio` times
    the item's length. Each row contains the `doc_id`, a `digest` of the document's text, the `item_id` and its length
    `item_words`, the best match's `edits` and character range [`start`, `end`), and whether that match covers the
    `whole` document.

    The benchmark is processed in blocks of about `block_bytes`, with one corpus scan per block. No text is shuffled,
    and task memory does not grow with the number of items or documents that share a phrase.

    Null and empty texts never match. Documents and items are never truncated. Every row is searched, so duplicate
    documents are reported separately; benchmark items are deduplicated, and null ids are preserved. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if not 0 <= max_edit_ratio < 1:
        raise ValueError("edit_share must be at least 0 and less than 1")
    texts = repartition_small_input(select_id_and_text(docs)).withColumn(
        "digest", xxhash64("text")
    )
    items = benchmark.select(
        col("item_id").cast("long").alias("item_id"), sanitize_text()
    ).distinct()
    num_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1) / block_bytes
    )
    leak_dfs = []
    for block in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        ).toArrow()
        leak_dfs.append(
            materialize(
                map_slices(
                    texts,
                    _ItemBlock.of(block_items, max_edit_ratio).search,
                    _LEAKS_SCHEMA,
                )
            )
        )
    return reduce(DataFrame.union, leak_dfs)


def build_leak_report(
    docs: DataFrame, leaks: DataFrame, min_words: int = MIN_CONTAMINATION_WORDS
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag, the contaminating item count `n_items` and all `leaks` per input row.

    Items shorter than `min_words` are listed, but only count as contamination if they match the whole document.
    """
    leak = struct("start", "end", "item_id", "edits")
    leaks_by_doc = leaks.groupBy(struct("doc_id", "digest").alias("document")).agg(
        sort_array(collect_set(leak)).alias("leaks"),
        size(collect_set(when(_is_contaminating(min_words), leak))).alias("telling"),
    )
    doc_keys = select_id_and_text(docs).select(
        struct("doc_id", xxhash64("text").alias("digest")).alias("document")
    )
    report = doc_keys.join(leaks_by_doc, "document", "left").fillna({"telling": 0})
    return report.selectExpr(
        "document.doc_id",
        "telling > 0 AS contaminated",
        "telling AS n_items",
        "coalesce(leaks, array()) AS leaks",
    )


def drop_contaminated(
    docs: DataFrame, leaks: DataFrame, min_words: int = MIN_CONTAMINATION_WORDS
) -> DataFrame:
    """Drop the rows of `docs` that `build_leak_report` flags as contaminated, leaving the rest unchanged."""
    contaminated = broadcast_if_small(
        leaks.filter(_is_contaminating(min_words)).select("doc_id", "digest"),
        leaks.count(),
    )
    join_condition = [
        docs["doc_id"].eqNullSafe(contaminated["doc_id"]),
        xxhash64(sanitize_text(docs["text"])) == contaminated["digest"],
    ]
    return docs.join(contaminated, join_condition, "left_anti")


def _is_contaminating(min_words: int) -> Column:
    return (col("item_words") >= min_words) | col("whole")


@dataclass(frozen=True)
class _ItemBlock:
    """A block of benchmark items, tokenized and indexed for search."""

    item_ids: list[int | None]
    item_words: np.ndarray
    item_offsets: np.ndarray
    pieces: PieceIndex

    @classmethod
    def of(cls, benchmark: pa.Table, max_edit_ratio: float) -> Self:
        words = split_alphanumeric_words(
            pa.array(benchmark["text"].to_pylist(), pa.string()), part_unspaced=True
        )
        max_edits = np.floor(words.counts * max_edit_ratio + 1e-9).astype(int)
        return cls(
            benchmark["item_id"].to_pylist(),
            words.hashes,
            words.offsets,
            PieceIndex.of(words, max_edits),
        )

    def search(self, docs: pa.RecordBatch) -> Columns:
        words = split_alphanumeric_words(docs["text"], part_unspaced=True)
        best_matches: dict[int, dict[int, tuple[int, int, int]]] = {}
        for doc_idx, item_idx, start, end in self.pieces.windows(words):
            pattern = self.item_words[
                self.item_offsets[item_idx] : self.item_offsets[item_idx + 1]
            ].tolist()
            if match := find_best_match(
                pattern,
                words.of(doc_idx)[start:end].tolist(),
                self.pieces.budgets[item_idx],
            ):
                candidate, doc_matches = (
                    match[0],
                    start + match[1],
                    start + match[2],
                ), best_matches.setdefault(doc_idx, {})
                doc_matches[item_idx] = min(
                    candidate, doc_matches.get(item_idx, candidate)
                )
        row_indices = []
        leaks = {
            "item_id": [],
            "edits": [],
            "start": [],
            "end": [],
            "item_words": [],
            "whole": [],
        }
        for doc_idx, doc_matches in best_matches.items():
            edits, starts, ends = np.array(list(doc_matches.values())).T
            row_indices += [doc_idx] * len(doc_matches)
            values = (
                [self.item_ids[item_idx] for item_idx in doc_matches],
                edits,
                *words.characters(doc_idx, starts, ends),
            )
            values += self.pieces.lengths[list(doc_matches)], ends - starts == len(
                words.of(doc_idx)
            )
            for column, new_values in zip(leaks.values(), values):
                column.extend(new_values)
        row_indices = pa.array(row_indices, pa.int64())
        return {
            "doc_id": docs["doc_id"].take(row_indices),
            "digest": docs["digest"].take(row_indices),
            **leaks,
        }
