"""Partition a substring search over a large set of names without replicating each text to every task.

Each name's *anchor* is its n-gram that is rarest in the texts, and the anchor's hash determines the name's partition,
or *route*. Wherever a text contains an anchor, the surrounding segment that could contain such a name is sent to that
route. Every occurrence of a name contains its anchor, so no match is lost, and most of the text is never shuffled.

N-grams are counted in a fixed number of hash buckets, or *cells*. A collision can only overestimate an n-gram's
frequency or route a segment unnecessarily.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, expr, lit
from pyspark.sql.types import StructType

from ledgerline.sources.scratch import materialize

# Pickle these functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each name uses the largest n-gram size that does not exceed its length.
_GRAM_SIZES = (1, 2, 4, 8, 16)
_CELL_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHARACTERS_PER_BATCH = 2**21


def route_by_rarest_gram(
    names: DataFrame, texts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign a `route` to each `name`, and split each `text` into the segments needed by each route.

    Both inputs have a `routes` count, which must be equal for names and texts that are to be matched. Names must be
    non-empty. Names with an n-gram absent from all texts are dropped. A text's segments never overlap within a route.
    """
    partial_counts = texts.select("text").mapInArrow(
        _count_ngrams, "cell int, count long"
    )
    counts = _collect_cell_arrays(
        partial_counts.groupBy("cell").agg(F.sum("count").cast("float"))
    )[0]
    anchored_names = materialize(
        names.mapInArrow(
            partial(_select_anchor_ngrams, counts),
            _schema_with_int_columns(names, "cell", "before", "after", "size"),
        )
    )
    anchor_extents = anchored_names.groupBy("cell").agg(
        F.max("before"), F.max("after"), bit_or("size").cast("byte")
    )
    segments = texts.mapInArrow(
        partial(_extract_text_segments, *_collect_cell_arrays(anchor_extents)),
        _schema_with_int_columns(texts, "route"),
    )
    return (
        anchored_names.select(*names.columns, expr("int(cell % routes) AS route")),
        segments,
    )


def _schema_with_int_columns(df: DataFrame, *int_cols: str) -> StructType:
    return df.withColumns(dict.fromkeys(int_cols, lit(0))).schema.toNullable()


def _collect_cell_arrays(df: DataFrame) -> list[np.ndarray]:
    """Collect each column after the first into a dense array indexed by cell. Expects at most one row per cell."""
    cells, *columns = (column.to_numpy() for column in df.toArrow().columns)
    arrays = [np.zeros(2**_CELL_BITS, column.dtype) for column in columns]
    for array, column in zip(arrays, columns):
        array[cells] = column
    return arrays


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_per_slice = len(batch) * _CHARACTERS_PER_BATCH // (batch.nbytes + 1) + 1
        yield from (
            batch.slice(start, rows_per_slice)
            for start in range(0, len(batch), rows_per_slice)
        )


def _iter_ngrams(
    texts: list[str],
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each size with its n-grams' row indices, start offsets, characters remaining from the start, and cells."""
    lengths = np.array([len(text) for text in texts])
    rows = np.repeat(np.arange(len(texts)), lengths)
    remaining_chars = np.cumsum(lengths)[rows] - np.arange(len(rows))
    hashes = (
        np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32) * _HASH_MULTIPLIER
    )
    for size in _GRAM_SIZES:
        in_bounds = remaining_chars >= size
        cells = (hashes[in_bounds] >> np.uint64(64 - _CELL_BITS)).view(np.int64)
        yield size, rows[in_bounds], lengths[rows[in_bounds]] - remaining_chars[
            in_bounds
        ], remaining_chars[in_bounds], cells
        hashes = (
            (hashes ^ hashes >> np.uint64(29)) * _HASH_MULTIPLIER
            + np.roll(hashes, -size)
        ) * _HASH_MULTIPLIER


def _append_columns(batch: pa.RecordBatch, **columns: np.ndarray) -> pa.RecordBatch:
    int_columns = [column.astype(np.int32) for column in columns.values()]
    return pa.RecordBatch.from_arrays(
        [*batch.columns, *int_columns], [*batch.column_names, *columns]
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2**_CELL_BITS, np.int64)
    for batch in _slice_batches(batches):
        for *_, cells in _iter_ngrams(batch["text"].fill_null("").to_pylist()):
            counts += np.bincount(cells, minlength=len(counts))
    yield pa.RecordBatch.from_pydict(
        {"cell": np.flatnonzero(counts).astype(np.int32), "count": counts[counts > 0]}
    )


def _select_anchor_ngrams(
    counts: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        for size, rows, before, after, cells in _iter_ngrams(batch["name"].to_pylist()):
            order = np.lexsort((cells, counts[cells], rows))
            rarest = order[np.diff(rows[order], prepend=-1) > 0]
            is_largest_size = (before[rarest] + after[rarest] < 2 * size) | (
                size == _GRAM_SIZES[-1]
            )
            anchors = rarest[is_largest_size & (counts[cells[rarest]] > 0)]
            sizes = np.full(len(anchors), size)
            yield _append_columns(
                batch.take(rows[anchors]),
                cell=cells[anchors],
                before=before[anchors],
                after=after[anchors],
                size=sizes,
            )


def _extract_text_segments(
    before: np.ndarray,
    after: np.ndarray,
    sizes: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        texts, hits = batch["text"].fill_null("").to_pylist(), []
        for size, rows, positions, _, cells in _iter_ngrams(texts):
            hits.append(np.stack([rows, positions, cells])[:, sizes[cells] & size > 0])
        rows, positions, cells = np.concatenate(hits, axis=1)
        routes = cells % batch["routes"].to_numpy()[rows]
        starts = np.maximum(positions - before[cells], 0)
        ends = positions + after[cells]
        order = np.lexsort((starts, routes, rows))
        rows = rows[order]
        routes = routes[order]
        starts = starts[order]
        ends = ends[order]
        group_offsets = np.cumsum(np.diff(rows << 32 | routes, prepend=-1) > 0) * (
            ends.max(initial=0) + 1
        )
        first_hits = np.flatnonzero(
            starts + group_offsets
            > np.append(-1, np.maximum.accumulate(ends + group_offsets))[:-1]
        )
        spans = zip(
            rows[first_hits].tolist(),
            starts[first_hits].tolist(),
            np.maximum.reduceat(ends, first_hits).tolist(),
        )
        segments = pa.array(
            [texts[row][start:end] for row, start, end in spans], batch["text"].type
        )
        other_columns = batch.drop_columns("text").take(rows[first_hits])
        segment_batch = other_columns.add_column(
            batch.column_names.index("text"), "text", segments
        )
        yield _append_columns(segment_batch, route=routes[first_hits])
