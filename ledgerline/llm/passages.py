"""Deduplicates long passages, exact or slightly edited, keeping them only in the first document that contains them.

Shared seeds produce exact runs, the runs between a document and one source are chained, and each chain is aligned
against the source's words. Source words are shuffled in fixed-size pages, so a source quoted by thousands of documents
is tokenised once, and each document is joined only to the pages it needs.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from ledgerline.llm.arrays import (
    to_list_array,
    merge_ranges,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    run_starts,
)
from ledgerline.llm.chaining import (
    TOLERANCE,
    Match,
    align,
    extract_chains,
    max_core_words,
    find_passage_around_match,
)
from ledgerline.llm.corpus import (
    Columns,
    quoted_columns,
    select_id_and_text,
    map_batches,
    map_slices,
    deduplicate_by_id,
    repartition_small_input,
    filter_by_ids,
)
from ledgerline.llm.flanks import FLANK_WORDS, CoreCriteria
from ledgerline.llm.screening import may_be_in_passage
from ledgerline.llm.seeds import Runs, find_seed_hits
from ledgerline.llm.words import Words, split_words
from ledgerline.sources.scratch import IntermediateStore, materialize

_MIN_WORDS = 32
_PAGE_WORDS = 128
_CHAINS_SCHEMA = "doc_id long, chains array<struct<source long, first_page int, last_page int, matches array<array<int>>>>"
_PASSAGES_TYPE = (
    "array<struct<start int, end int, words int, edits int, source_id long>>"
)
_REPEATS_SCHEMA = (
    f"doc_id long, passages {_PASSAGES_TYPE}, removed_words long, remainder string"
)


@dataclass(frozen=True)
class PassageRule:
    """Thresholds that define a repeated passage."""

    min_words: int = 50
    edit_share: float = 0.2
    """Maximum number of inserted, deleted or replaced words, as a fraction of the passage length."""
    max_gap: int = 16
    """Maximum number of edits between two exact runs. A longer span of a document's original text is never removed."""

    def __post_init__(self) -> None:
        if self.min_words < _MIN_WORDS:
            raise ValueError(f"min_words must be at least {_MIN_WORDS}")

    @property
    def seed_words(self) -> int:
        """Seed length: the longest exact run guaranteed in every passage, wherever its edits fall (4 by default)."""
        guaranteed_length = (
            math.ceil(
                (self.min_words + 1) / (self.edit_share * self.min_words + 1)
                - TOLERANCE
            )
            - 1
        )
        return min(max(guaranteed_length, 1), _MIN_WORDS - 2 * FLANK_WORDS)

    @property
    def core(self) -> CoreCriteria:
        """Criteria met by at least one seed of every passage: by default, 7 words match across one edit, 10 across two.

        Edits split a passage into exact runs. By the pigeonhole principle, the best two or three adjacent runs contain
        at least a proportional share of the matching words.
        """

        def min_flank_words(num_runs: int) -> int:
            max_edits = {
                length: int(self.edit_share * length + TOLERANCE)
                for length in range(self.min_words, self.reach)
            }
            min_matching = min(
                math.ceil((length - edits) / math.ceil((edits + 1) / num_runs))
                for length, edits in max_edits.items()
            )
            return min(max(min_matching - self.seed_words, 0), FLANK_WORDS - 2)

        return CoreCriteria(self.seed_words, min_flank_words(2), min_flank_words(3))

    @property
    def reach(self) -> int:
        """Maximum number of source words needed on each side of a seed to detect a passage."""
        return math.ceil(
            max_core_words(self.min_words, self.max_gap) * (1 + self.edit_share)
        )


class _Chain(NamedTuple):
    """A chain for one batch row, with its source pages' words and the matches that may be in a passage (`hopeful`)."""

    row: int
    source_id: int
    source: np.ndarray
    matches: list[Match]
    hopeful: list[Match]


def find_repeats(docs: DataFrame, rule: PassageRule = PassageRule()) -> DataFrame:
    """Return one row for each document that repeats passages from documents with smaller ids.

    Text is split on whitespace, with A-Z lowercased. Every exact repeat of at least `rule.min_words` words is found,
    however many documents contain it. An edited repeat always contains a `rule.core`. It is detected from a single core
    whose seed, alone or with its adjacent words, first occurs in the source, or from two cores that first occur
    together there. It can therefore be missed only if each of its cores, and each pair within `rule.reach`, resolves to
    some other earlier text that is too short or too different to qualify. Repeats within a single document are kept.

    Each row has the `doc_id`, its `passages`, the number of `removed_words` they cover, and the `remainder` of the text
    after removing them. Each passage has character offsets `start` and `end` (exclusive), its length in `words`, the
    `source_id` of the earlier document, and the number of `edits` relative to that source.

    Null and empty texts have no repeats, and long texts are never truncated. Rows are deduplicated by id, keeping the
    longest text, and rows with a null id are skipped. Other columns are ignored, and empty input returns no rows.
    """
    texts = repartition_small_input(
        select_id_and_text(deduplicate_by_id(docs)).where("doc_id IS NOT NULL")
    )
    with IntermediateStore() as intermediates:
        hits = find_seed_hits(
            texts, rule.core, rule.min_words, rule.max_gap, rule.reach, intermediates
        )
        doc_chains, doc_count = intermediates.store_measuring(
            map_batches(hits, partial(_build_chains, rule), _CHAINS_SCHEMA)
        )
        required_pages = doc_chains.selectExpr("doc_id", "inline(chains)")
        sources, source_count = intermediates.store_measuring(
            required_pages.select("source").distinct()
        )
        pages = map_slices(
            filter_by_ids(texts, sources, source_count),
            _paginate,
            "source long, page int, words binary",
        )
        required_pages = required_pages.selectExpr(
            "doc_id", "source", "explode(sequence(first_page, last_page)) AS page"
        ).distinct()
        pages_by_doc = required_pages.join(pages, ["source", "page"]).groupBy("doc_id")
        pages_by_doc = pages_by_doc.agg(
            collect_list(struct("source", "page", "words")).alias("pages")
        )
        candidates = (
            filter_by_ids(texts, doc_chains.select("doc_id"), doc_count)
            .join(doc_chains, "doc_id")
            .join(pages_by_doc, "doc_id")
        )
        return materialize(
            map_slices(candidates, partial(_align_and_remove, rule), _REPEATS_SCHEMA)
        )


def build_repeat_report(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Return `doc_id`, a `repeated` flag, `removed_words`, `passages` and the remaining `text` for every document."""
    docs = deduplicate_by_id(docs).selectExpr(
        "CAST(doc_id AS long) AS doc_id", "CAST(text AS string) AS text"
    )
    unchanged = filter_by_ids(
        docs, repeats.select("doc_id"), repeats.count(), "left_anti"
    )
    return repeats.selectExpr(
        "doc_id", "true AS repeated", "removed_words", "passages", "remainder AS text"
    ).union(unchanged.selectExpr("doc_id", "false", "0", "array()", "text"))


def remove_repeats(
    docs: DataFrame, repeats: DataFrame, length_column: str | None = None
) -> DataFrame:
    """Deduplicate `docs` by id and remove repeated passages from `text`, dropping documents that lose all their words.

    If `length_column` exists in `docs`, it is updated to the character count of each shortened text.
    """
    docs = deduplicate_by_id(docs)
    shortened = repeats.where(col("remainder").rlike(r"\S")).select(
        "doc_id", col("remainder").alias("text")
    )
    shortened = docs.drop("text").join(shortened, "doc_id")
    if length_column in docs.columns:
        shortened = shortened.withColumn(length_column, F.length("text"))
    unchanged = filter_by_ids(
        docs, repeats.select("doc_id"), repeats.count(), "left_anti"
    )
    return unchanged.union(shortened.select(*quoted_columns(docs)))


def _build_chains(rule: PassageRule, docs: pa.RecordBatch) -> Columns:
    """Build each document's candidate chains, with the range of source pages that aligning them may need."""
    ids = docs["doc_id"].to_numpy()
    runs = Runs.of(docs["hits"])
    runs = _select_covering_runs(
        runs.take(runs.sources != ids[runs.rows]), rule.min_words
    )
    runs = runs.take(
        np.lexsort(
            (
                pd.factorize(pd.factorize(runs.sources)[0] << 32 | runs.rows)[0],
                runs.rows,
            )
        )
    )
    matches = np.column_stack(
        [runs.starts, runs.source_starts, runs.ends - runs.starts]
    ).astype(np.int32)
    is_boundary = np.append(run_starts(runs.rows, runs.sources), True)
    for start, stop in pairwise(np.flatnonzero(is_boundary).tolist()):
        if stop - start > 1:
            ordered_matches = []
            for chain in extract_chains(
                [*map(Match._make, matches[start:stop].tolist())], rule.seed_words // 2
            ):
                ordered_matches += chain
                is_boundary[start + len(ordered_matches)] = True
            matches[start:stop] = ordered_matches
    chain_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chain_starts = chain_offsets[:-1]
    source_ends = matches[chain_offsets[1:] - 1, 1:].sum(axis=1, dtype=np.int32)
    fields = {
        "source": runs.sources[chain_starts],
        "first_page": np.maximum(matches[chain_starts, 1] - rule.reach, 0)
        // _PAGE_WORDS,
        "last_page": (source_ends + rule.reach) // _PAGE_WORDS,
        "matches": pa.ListArray.from_arrays(chain_offsets, to_list_array(matches)),
    }
    chains = pa.StructArray.from_arrays(fields.values(), fields)
    doc_starts = np.flatnonzero(run_starts(runs.rows[chain_starts]))
    doc_offsets = np.append(doc_starts, len(chains)).astype(np.int32)
    return {
        "doc_id": ids[runs.rows[chain_starts[doc_starts]]],
        "chains": pa.ListArray.from_arrays(doc_offsets, chains),
    }


def _select_covering_runs(runs: Runs, min_words: int) -> Runs:
    """Return a minimum interval cover of the long runs, followed by the short runs not contained in it.

    This keeps the work linear in the text length for a text that repeats a single phrase.
    """
    runs = runs.take(
        np.lexsort(
            (runs.sources, runs.ends, runs.source_starts, runs.rows << 32 | runs.starts)
        )
    )
    starts = runs.rows << 32 | runs.starts
    ends = runs.rows << 32 | runs.ends
    long_runs = np.flatnonzero(ends - starts >= min_words)
    cover = []
    for run in long_runs[run_starts(np.maximum.accumulate(ends[long_runs]))].tolist():
        while cover and starts[run] <= max(
            starts[cover[-1]], ends[cover[-2]] if len(cover) > 1 else 0
        ):
            cover.pop()
        cover.append(run)
    first_in_range, merged_ends = merge_ranges(starts[long_runs], ends[long_runs])
    is_uncovered = (
        ends
        > np.append(0, merged_ends)[
            starts[long_runs[first_in_range]].searchsorted(starts, "right")
        ]
    )
    return runs.take(np.append(np.array(cover, int), np.flatnonzero(is_uncovered)))


def _paginate(docs: pa.RecordBatch) -> Columns:
    words = split_words(docs["text"])
    page_counts = -(-words.counts // _PAGE_WORDS)
    rows = np.repeat(np.arange(len(docs)), page_counts)
    pages = concat_ranges(np.zeros_like(page_counts), page_counts)
    hashes = words.hashes.astype(np.uint32)
    byte_offsets = (
        np.append(words.offsets[rows] + pages * _PAGE_WORDS, len(hashes)).astype(
            np.int32
        )
        * hashes.itemsize
    )
    packed = pa.Array.from_buffers(
        pa.binary(),
        len(pages),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(hashes)],
    )
    return {
        "source": docs["doc_id"].take(rows),
        "page": pages.astype(np.int32),
        "words": packed,
    }


def _align_and_remove(rule: PassageRule, docs: pa.RecordBatch) -> Columns:
    words = split_words(docs["text"])
    repeats = {"doc_id": [], "passages": [], "removed_words": [], "remainder": []}
    for row, doc_chains in groupby(
        _screened_chains(rule, docs, words), key=lambda chain: chain.row
    ):
        extracted = _extract_passages(
            rule, list(doc_chains), words.of(row).astype(np.uint32).tolist()
        )
        passages = np.array(
            sorted(
                extracted, key=lambda passage: (passage[0], -passage[1], passage[2:])
            )
        )
        if not len(passages):
            continue
        word_starts, word_ends, edits, sources = passages[
            run_starts(np.maximum.accumulate(passages[:, 1]))
        ].T
        char_starts, char_ends = words.characters(row, word_starts, word_ends)
        text = docs["text"][row].as_py()
        remaining_segments = [
            text[end:start].lstrip(string.whitespace)
            for end, start in zip(char_ends, [*char_starts[1:], len(text)])
        ]
        repeats["doc_id"].append(docs["doc_id"][row].as_py())
        repeats["passages"].append(
            list(zip(char_starts, char_ends, word_ends - word_starts, edits, sources))
        )
        repeats["removed_words"].append(
            (word_ends - np.maximum(word_starts, [0, *word_ends[:-1]])).sum()
        )
        repeats["remainder"].append(
            text[: char_starts[0]] + "".join(remaining_segments)
        )
    return repeats


def _source_words(docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word hashes of a batch's source pages, in order, and each chain's start and end offsets into them."""
    page_sources, page_numbers, packed = docs["pages"].flatten().flatten()
    chain_sources, first_pages, last_pages, _ = docs["chains"].flatten().flatten()
    unique_sources = np.unique(page_sources)

    def encode_page_keys(
        lists: pa.ListArray, source_ids: pa.Array, pages: pa.Array
    ) -> np.ndarray:
        row_source_keys = pc.list_parent_indices(lists).to_numpy() * len(
            unique_sources
        ) + unique_sources.searchsorted(source_ids)
        return row_source_keys * (2**32 // _PAGE_WORDS) + pages.to_numpy()

    page_keys, order = np.unique(
        encode_page_keys(docs["pages"], page_sources, page_numbers), return_index=True
    )
    words = np.frombuffer(
        b"".join(packed.to_numpy(zero_copy_only=False)[order]), np.uint32
    )
    page_offsets = (
        lengths_to_offsets(pc.binary_length(packed).to_numpy()[order]) // words.itemsize
    )
    starts = page_offsets[
        page_keys.searchsorted(
            encode_page_keys(docs["chains"], chain_sources, first_pages)
        )
    ]
    return (
        words,
        starts,
        page_offsets[
            page_keys.searchsorted(
                encode_page_keys(docs["chains"], chain_sources, last_pages), "right"
            )
        ],
    )


def _screened_chains(
    rule: PassageRule, docs: pa.RecordBatch, words: Words
) -> Iterator[_Chain]:
    """Yield a batch's chains in row order, skipping short chains with no match that could be part of a passage."""
    source_ids, first_pages, _, match_lists = docs["chains"].flatten().flatten()
    source, source_starts, source_ends = _source_words(docs)
    rows = pc.list_parent_indices(docs["chains"]).to_numpy()
    offsets = lengths_to_offsets(match_lists.value_lengths().to_numpy())
    matches = match_lists.flatten().flatten().to_numpy().reshape(-1, 3).astype(int)
    chain_indices = offsets_to_row_indices(offsets)
    matches[:, 1] -= first_pages.to_numpy()[chain_indices] * _PAGE_WORDS
    batch_matches = (
        matches
        + np.column_stack(
            [words.offsets[rows], source_starts, np.zeros_like(source_starts)]
        )[chain_indices]
    )
    is_candidate = may_be_in_passage(
        batch_matches,
        words.hashes,
        source,
        rule.min_words,
        rule.edit_share,
        rule.max_gap,
    )
    spans = matches[offsets[1:] - 1, ::2].sum(axis=1) - matches[offsets[:-1], 0]
    for chain_idx in np.flatnonzero(
        (spans >= rule.min_words) | (row_sums(is_candidate, offsets) > 0)
    ).tolist():
        match_slice = slice(offsets[chain_idx], offsets[chain_idx + 1])
        chain_matches = [*map(Match._make, matches[match_slice].tolist())]
        candidates = [
            match
            for match, passes in zip(chain_matches, is_candidate[match_slice].tolist())
            if passes
        ]
        yield _Chain(
            rows[chain_idx],
            source_ids[chain_idx].as_py(),
            source[source_starts[chain_idx] : source_ends[chain_idx]],
            chain_matches,
            candidates,
        )


def _extract_passages(
    rule: PassageRule, chains: list[_Chain], words: list[int]
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the start and end word offsets, edit count and source id of each passage in a document's chains."""
    limits = (rule.min_words, rule.edit_share, rule.max_gap)
    covered = np.zeros(len(words), bool)
    for chain in sorted(
        chains, key=lambda chain: -sum(match.length for match in chain.matches)
    ):
        source, matches = chain.source.tolist(), chain.matches
        extend_match = cache(
            lambda match: find_passage_around_match(
                match, words, source, *limits, rule.seed_words
            )
        )
        is_short_and_uncovered = (
            matches[-1].end - matches[0].start < rule.min_words
            and not covered[matches[0].start]
        )
        if is_short_and_uncovered and not any(map(extend_match, chain.hopeful)):
            continue
        for passage in align(matches, words, source, *limits):
            covered[passage.start : passage.end] = True
            yield passage.start, passage.end, passage.edits, chain.source_id
        for match in chain.hopeful:
            if not covered[match.start : match.end].all() and (
                passage := extend_match(match)
            ):
                covered[passage.start : passage.end] = True
                yield passage.start, passage.end, passage.edits, chain.source_id
