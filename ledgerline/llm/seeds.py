"""Finds exact runs of words shared between documents by joining seeds to their first occurrences.

Matching each occurrence against a few first occurrences, rather than all others, keeps the join linear in its input
regardless of seed frequency. There are three kinds of seeds:

- Every n-gram of `seed_words` is a *short* seed. In a large corpus most of these recur by chance, so each is shuffled
  with its flanks (the surrounding words). It is compared with the seed's first occurrence, the first with the same
  flank, and the first with the same adjacent words after one edit. It produces a hit for the earliest of these that
  meets the criteria for a passage core, and for any later one with a significantly longer match.
- A long duplicate can still be missed if each of its parts occurs in an even earlier document. So any window of
  `min_words` that is fully covered by shared seeds which do not map to a single earlier location is a *long* seed.
- Edits break long seeds. So any two hits within `reach` of each other that do not map to a single earlier location
  form a *paired* seed, which maps to the first document containing both, regardless of the text between them.

Seeds are shuffled in packed blocks to zones (hash partitions), and hot seeds are spread across several zones. Hits are
then partitioned by document id.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, concat, expr

from ledgerline.llm.arrays import (
    GOLDEN_GAMMA,
    merge_ranges,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_starts,
    mix64,
)
from ledgerline.llm.corpus import (
    Columns,
    map_batches,
    map_groups,
    map_slices,
    filter_by_ids,
)
from ledgerline.llm.crowds import HotSeeds, OccurrencesFn
from ledgerline.llm.flanks import CoreCriteria, count_flank_matches, extract_flanks
from ledgerline.llm.words import SPACE, Words, split_words, utf8_bytes, window_hashes
from ledgerline.llm.zones import (
    ZONE_BLOCK_SCHEMA,
    ENTRIES_PER_ZONE,
    pack_zone_blocks,
    unpacked,
    zone_count,
)
from ledgerline.sources.scratch import IntermediateStore

# Short seeds are split by hash and matched in this many passes, so only one portion is on disk at a time.
_PORTIONS = 2
# Among many copies of a phrase, some always match for another word or two by chance.
_EXTRA_MATCH_WORDS = 3
_HITS_SCHEMA = "doc_id long, hits array<struct<start int, length int, source long, source_start int>>"

Seeds = tuple[np.ndarray, ...]
"""Parallel arrays of each seed's hash, batch row index, start word offset and, for short seeds, two flanks."""


class Runs(NamedTuple):
    """Runs of words in a batch of documents, each with the document and position at which its seeds first occur."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sources: np.ndarray
    source_starts: np.ndarray

    @classmethod
    def of(cls, hits: pa.ListArray) -> Self:
        """Build merged runs from each row's `hits`."""
        rows = np.repeat(np.arange(len(hits)), hits.value_lengths().to_numpy())
        starts, lengths, sources, source_starts = (
            field.to_numpy().astype(int) for field in hits.flatten().flatten()
        )
        return cls(rows, starts, starts + lengths, sources, source_starts).merged()

    def merged(self) -> Self:
        """Merge overlapping or adjacent runs with the same row, source and alignment diagonal."""
        first_idx, ends = merge_ranges(
            self.starts,
            self.ends,
            self.rows,
            self.sources,
            self.starts - self.source_starts,
        )
        return self.take(first_idx)._replace(ends=ends)

    def take(self, indexer: np.ndarray) -> Self:
        """Select runs by boolean mask or indices."""
        return self._make(column[indexer] for column in self)

    def repeated(self, ids: np.ndarray) -> Self:
        """Drop self-matches, keeping runs with an earlier source. `ids` holds each row's document id."""
        return self.take(
            (self.sources != ids[self.rows]) | (self.source_starts != self.starts)
        )


def find_seed_hits(
    texts: DataFrame,
    core: CoreCriteria,
    min_words: int,
    max_gap: int,
    reach: int,
    intermediates: IntermediateStore,
) -> DataFrame:
    """Return each `doc_id` with its `hits` on seeds shared with other documents. Decode them with `Runs.of`.

    Every window of `min_words` that also occurs in a document with a smaller id is covered by a single run whose
    source is such a document.
    """
    num_words = (
        map_slices(texts, _estimate_word_count, "words long")
        .agg(F.sum("words"))
        .first()[0]
    )
    seed_words = core.seed_words
    seed_fns = [
        partial(_short_seeds, seed_words, portion) for portion in range(_PORTIONS)
    ]
    short_hits = _hits(texts, seed_fns, core, num_words, seed_words, intermediates)
    shared_words = expr("aggregate(hits, 0L, (words, hit) -> words + hit.length)")
    dense_hits = short_hits.where(shared_words >= min_words)
    num_docs, num_words = dense_hits.agg(F.count("*"), F.sum(shared_words)).first()
    long_candidates = filter_by_ids(texts, dense_hits.select("doc_id"), num_docs).join(
        dense_hits, "doc_id"
    )
    long_hits = _hits(
        long_candidates,
        [partial(_long_seeds, min_words)],
        core,
        num_words,
        min_words,
        intermediates,
    )
    partners = partial(_find_seed_partners, seed_words, max_gap, reach)
    pair_candidates = map_batches(
        short_hits, partial(_count_pairs, partners), f"{_HITS_SCHEMA}, pairs long"
    ).where("pairs > 0")
    pair_candidates, num_pairs = intermediates.store_measuring(
        pair_candidates, F.sum("pairs")
    )
    scan = partial(map_batches, cut=_pair_slices)
    paired_hits = _hits(
        pair_candidates,
        [partial(_paired_seeds, partners)],
        core,
        num_pairs,
        seed_words,
        intermediates,
        scan,
    )
    intermediates.drop(pair_candidates)
    return _append_hits(_append_hits(short_hits, long_hits), paired_hits)


def _append_hits(hits: DataFrame, extra_hits: DataFrame) -> DataFrame:
    joined = hits.join(extra_hits.withColumnRenamed("hits", "more"), "doc_id", "left")
    return joined.select(
        "doc_id", concat("hits", coalesce("more", array())).alias("hits")
    )


def _hits(
    documents: DataFrame,
    seed_fns: list[Callable[[pa.RecordBatch], Seeds]],
    core: CoreCriteria,
    count: int | None,
    length: int,
    intermediates: IntermediateStore,
    scan: Callable[..., DataFrame] = map_slices,
) -> DataFrame:
    """Find the hits of about `count` seeds of `length` words, extracted by `seed_fns` from the batches of `scan`."""
    zones = zone_count(documents.sparkSession, (count or 0) // len(seed_fns))
    matched = []
    for seeds_of in seed_fns:
        occurrences = partial(_occurrences, seeds_of)
        hot_seeds = HotSeeds.among(documents, scan, occurrences)
        blocks = scan(
            documents,
            partial(_partition_occurrences, zones, hot_seeds, occurrences),
            ZONE_BLOCK_SCHEMA,
        )
        if len(hot_seeds.seeds):
            blocks = blocks.union(
                hot_seeds.elders(
                    documents, scan, occurrences, partial(_keys, core), zones
                )
            )
        matched.append(
            intermediates.store(
                map_groups(
                    blocks,
                    ["zone"],
                    partial(_match_seeds, zones, core, hot_seeds),
                    ZONE_BLOCK_SCHEMA,
                )
            )
        )
    hits = intermediates.store(
        map_groups(
            reduce(DataFrame.union, matched),
            ["zone"],
            partial(_collect_hits, length),
            _HITS_SCHEMA,
        )
    )
    intermediates.drop(*matched)
    return hits


def _occurrences(
    seeds_of: Callable[[pa.RecordBatch], Seeds], docs: pa.RecordBatch
) -> list[np.ndarray]:
    seeds, rows, *other_columns = seeds_of(docs)
    return [seeds, docs["doc_id"].to_numpy()[rows], *other_columns]


def _partition_occurrences(
    zones: int, crowds: HotSeeds, occurrences: OccurrencesFn, docs: pa.RecordBatch
) -> Columns:
    columns = occurrences(docs)
    return pack_zone_blocks(zones, crowds.routes(*columns[:2]), *columns)


def _match_seeds(
    zones: int, core: CoreCriteria, crowds: HotSeeds, zone: pa.Table
) -> Columns:
    """Match seeds shared between documents to their first occurrence or, given flanks, to similar occurrences."""
    seeds, ids, starts, *flanks = unpacked(zone)
    is_shared = crowds.holds(seeds)
    candidates = _duplicate_candidates(seeds)
    is_shared[candidates] |= _is_in_multiple_docs(
        _first_occurrence_indices(seeds[candidates]), ids[candidates]
    )
    order = np.flatnonzero(is_shared)[np.lexsort((starts[is_shared], ids[is_shared]))]
    ids, starts, seeds, *flanks = (
        ids[order],
        starts[order],
        *[column[order].view(np.uint64) for column in (seeds, *flanks)],
    )
    query_idx, source_idx = (
        _match_by_flanks(core, crowds, ids, seeds, flanks)
        if flanks
        else (np.arange(len(ids)), _first_occurrence_indices(seeds))
    )
    return pack_zone_blocks(
        zones,
        mix64(ids[query_idx].view(np.uint64)),
        ids[query_idx],
        starts[query_idx],
        ids[source_idx],
        starts[source_idx],
    )


def _keys(core: CoreCriteria, seeds: np.ndarray, *flanks: np.ndarray) -> np.ndarray:
    """Build each occurrence's join keys: the seed alone, and the seed with each one-word-gap variant of each flank."""
    gapped = [
        mix64(seeds + side)[:, None] + core.gapped_keys(flank) * GOLDEN_GAMMA
        for side, flank in enumerate(flanks)
    ]
    return np.column_stack([seeds, *gapped])


def _match_by_flanks(
    core: CoreCriteria,
    crowds: HotSeeds,
    ids: np.ndarray,
    seeds: np.ndarray,
    flanks: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Match each occurrence to its earliest candidate that meets the core criteria, plus any much longer matches.

    The first occurrence with a flank that other documents share, or may share in another partition of a hot seed, is
    matched to itself. These self-matches mark where its document needs long seeds.
    """
    keys = _keys(core, seeds, *flanks)
    needs_self_match = crowds.holds(seeds)
    first_idx = [
        _first_occurrence_indices(keys.ravel()).reshape(keys.shape) // keys.shape[1]
    ]
    for flank in flanks:
        first_idx.append(_first_occurrence_indices(seeds + flank * GOLDEN_GAMMA))
        needs_self_match |= _is_in_multiple_docs(first_idx[-1], ids)
    first_idx = np.sort(np.column_stack(first_idx))
    query_idx, column_idx = np.nonzero(
        (np.diff(first_idx, prepend=-1) > 0)
        & (first_idx < _first_occurrence_indices(ids)[:, None])
    )
    source_idx = first_idx[query_idx, column_idx]
    match_counts = count_flank_matches(
        *[[flank[idx] for flank in flanks] for idx in (query_idx, source_idx)]
    )
    query_idx, source_idx, match_counts = (
        column[match_counts >= core.past_two_edits]
        for column in (query_idx, source_idx, match_counts)
    )
    is_hit = run_starts(query_idx) | (
        match_counts
        >= match_counts[query_idx.searchsorted(query_idx)] + _EXTRA_MATCH_WORDS
    )
    needs_self_match[query_idx] = False
    return np.append(query_idx[is_hit], np.flatnonzero(needs_self_match)), np.append(
        source_idx[is_hit], np.flatnonzero(needs_self_match)
    )


def _duplicate_candidates(seeds: np.ndarray) -> np.ndarray:
    """Return the indices of seeds whose low 32 bits are not unique, using a single sort."""
    packed = np.sort(seeds << 32 | np.arange(len(seeds)))
    is_run_start = run_starts(packed >> 32)
    return packed[~(is_run_start & np.append(is_run_start[1:], True))] & 0xFFFFFFFF


def _first_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    """Return the index of each key's first occurrence.

    A single sort of hash prefixes packed with their indices is faster than a hash table. The few keys whose prefix
    collides with that of an earlier, different key are resolved recursively.
    """
    bits = len(keys).bit_length()
    packed = np.sort(
        (keys.view(np.uint64) * GOLDEN_GAMMA >> bits << bits).view(np.int64)
        | np.arange(len(keys))
    )
    positions = packed & (2**bits - 1)
    group_starts = np.flatnonzero(run_starts(packed >> bits))
    earliest = np.empty_like(packed)
    earliest[positions] = np.repeat(
        positions[group_starts], np.diff(group_starts, append=len(keys))
    )
    if len(collisions := np.flatnonzero(keys[earliest] != keys)):
        earliest[collisions] = collisions[_first_occurrence_indices(keys[collisions])]
    return earliest


def _is_in_multiple_docs(earliest: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Group occurrences by their `earliest` index and flag those whose group spans multiple documents."""
    is_shared = np.zeros(len(ids), bool)
    is_shared[earliest[ids != ids[earliest]]] = True
    return is_shared[earliest]


def _merge_consecutive_hits(hits: Runs) -> Runs:
    """Merge equal-length hits at consecutive word offsets, reducing the input to the slower `Runs.merged`."""
    hits = hits.take(np.argsort(pd.factorize(hits.rows)[0] << 32 | hits.starts))
    indices = np.arange(len(hits.rows))
    is_run_start = run_starts(
        hits.rows, hits.sources, hits.starts - indices, hits.source_starts - indices
    )
    return hits.take(is_run_start)._replace(ends=hits.ends[np.roll(is_run_start, -1)])


def _collect_hits(length: int, zone: pa.Table) -> Columns:
    ids, starts, sources, source_starts = unpacked(zone)
    runs = Runs(ids, starts, starts + length, sources, source_starts)
    ids, starts, ends, sources, source_starts = _merge_consecutive_hits(runs).merged()
    fields = (
        starts.astype(np.int32),
        (ends - starts).astype(np.int32),
        sources,
        source_starts.astype(np.int32),
    )
    hits = pa.StructArray.from_arrays(
        fields, ["start", "length", "source", "source_start"]
    )
    offsets = np.flatnonzero(run_starts(ids))
    return {
        "doc_id": ids[offsets],
        "hits": pa.ListArray.from_arrays(
            np.append(offsets, len(ids)).astype(np.int32), hits
        ),
    }


def _estimate_word_count(docs: pa.RecordBatch) -> Columns:
    """Estimate the number of words without the cost of hashing them."""
    return {
        "words": [np.count_nonzero(utf8_bytes(docs["text"])[0] <= SPACE) + len(docs)]
    }


def _short_seeds(seed_words: int, portion: int, docs: pa.RecordBatch) -> Seeds:
    words = split_words(docs["text"])
    seeds, offsets = words.ngrams(seed_words)
    selected = np.flatnonzero(seeds.astype(np.uint16) % _PORTIONS == portion)
    rows = offsets_to_row_indices(offsets)[selected]
    starts = selected - offsets[rows]
    return (
        seeds[selected],
        rows,
        starts,
        *extract_flanks(words, docs["doc_id"].to_numpy(), rows, starts, seed_words),
    )


def _long_seeds(min_words: int, docs: pa.RecordBatch) -> Seeds:
    words = split_words(docs["text"])
    runs = Runs.of(docs["hits"])

    def get_window_starts(
        rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        return concat_ranges(
            words.offsets[rows] + starts, np.maximum(ends - starts - min_words + 1, 0)
        )

    first_idx, ends = merge_ranges(runs.starts, runs.ends, runs.rows)
    is_seed_start = np.zeros(len(words.hashes), bool)
    is_seed_start[
        get_window_starts(runs.rows[first_idx], runs.starts[first_idx], ends)
    ] = True
    repeated_runs = runs.repeated(docs["doc_id"].to_numpy())
    is_seed_start[
        get_window_starts(repeated_runs.rows, repeated_runs.starts, repeated_runs.ends)
    ] = False
    return _window_seeds(words, min_words, np.flatnonzero(is_seed_start))


def _window_seeds(words: Words, size: int, positions: np.ndarray) -> Seeds:
    rows = words.offsets.searchsorted(positions, "right") - 1
    return (
        window_hashes(words.hashes, size)[positions],
        rows,
        positions - words.offsets[rows],
    )


def _find_seed_partners(
    seed_words: int, max_gap: int, reach: int, docs: pa.RecordBatch
) -> tuple[Seeds, np.ndarray, np.ndarray]:
    """Return the short seeds that have an earlier occurrence, with each one's first partner index and partner count.

    Seeds are identified by the location of their first occurrence, so no text is read. A *span* is a series of runs
    from one source with gaps of at most `max_gap`. Seeds within a span align with that source and need no pairing.
    """
    runs = Runs.of(docs["hits"]).repeated(docs["doc_id"].to_numpy())
    runs = runs.take(
        np.lexsort((runs.source_starts - runs.starts, runs.sources, runs.rows))
    )
    diagonals = runs.source_starts - runs.starts
    stride = runs.ends.max(initial=0) + reach
    starts = runs.rows * stride + runs.starts
    ends = runs.rows * stride + runs.ends
    seed_counts = ends - starts - seed_words + 1
    positions, first_idx = np.unique(
        concat_ranges(starts, seed_counts), return_index=True
    )
    run_idx, (rows, seed_starts) = np.repeat(np.arange(len(starts)), seed_counts)[
        first_idx
    ], np.divmod(positions, stride)
    hashes = mix64(
        mix64(runs.sources.view(np.uint64))[run_idx]
        + (seed_starts + diagonals[run_idx]).view(np.uint64)
    )
    bands = np.cumsum(
        run_starts(runs.rows, runs.sources) | (np.diff(diagonals, prepend=0) > max_gap)
    )
    spans, span_ends = merge_ranges(starts, ends + max_gap, bands)
    partner_starts = np.zeros(len(positions), int)
    stops = positions.searchsorted(span_ends - max_gap - seed_words, "right")
    np.maximum.at(partner_starts, positions.searchsorted(starts[spans]), stops)
    partner_starts = np.maximum.accumulate(partner_starts)
    return (
        (hashes, rows, seed_starts),
        partner_starts,
        np.maximum(
            positions.searchsorted(positions + reach, "right") - partner_starts, 0
        ),
    )


def _count_pairs(partners: Callable, docs: pa.RecordBatch) -> Columns:
    (_, rows, _), _, counts = partners(docs)
    return {
        "doc_id": docs["doc_id"],
        "hits": docs["hits"],
        "pairs": np.bincount(rows, counts, len(docs)).astype(int),
    }


def _pair_slices(docs: pa.RecordBatch) -> Iterator[slice]:
    pair_offsets = lengths_to_offsets(docs["pairs"].to_numpy())[:-1]
    boundaries = [
        *np.flatnonzero(run_starts(pair_offsets // ENTRIES_PER_ZONE)).tolist(),
        len(docs),
    ]
    return map(slice, boundaries, boundaries[1:])


def _paired_seeds(partners: Callable, docs: pa.RecordBatch) -> Seeds:
    """Pair each seed with its partners, deduplicating partners that occur more than once within reach."""
    (hashes, rows, starts), partner_starts, counts = partners(docs)
    order = np.argsort(hashes, kind="stable")
    previous_idx = np.zeros(len(hashes), int)
    previous_idx[order] = np.where(run_starts(hashes[order]), -1, np.roll(order, 1))
    seed_idx = offsets_to_row_indices(lengths_to_offsets(counts))
    partner_idx = concat_ranges(partner_starts, counts)
    is_new = previous_idx[partner_idx] < partner_starts[seed_idx]
    seed_idx = seed_idx[is_new]
    partner_idx = partner_idx[is_new]
    return (
        mix64(mix64(hashes)[seed_idx] + hashes[partner_idx]),
        rows[seed_idx],
        starts[seed_idx],
    )
