"""Window functions that scale with skewed keys or without a partition key.

A Spark window sorts all rows of a key in one task. A `Timeline` detects skewed keys from a bounded sample and
range-partitions each into slices by its sort order. The window runs within each slice, and one summary row per slice
carries the result across slice boundaries. Without skewed keys, it falls back to a plain window.

The boundaries are literals in the query plan, so a retried task assigns every row to the same slice. They affect only
load balancing, never the result.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    greatest,
    lead,
    least,
    lit,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from ledgerline.sources.scratch import materialize

MIN_SLICE_SETTING = "spark.ledgerline.minSliceRows"
_DEFAULT_MIN_SLICE = 50_000
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 16
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into four steps so that it can be computed per slice."""

    inside: Callable[[WindowSpec], Column]
    """Computes the partial result within the row's own slice."""
    summarize: Callable[[Column], Column]
    """Aggregates a slice into the summary that other slices need, given each row's sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes the value carried into a slice from the ordered summaries of its key."""
    combine: Callable[[Column, Column], Column]
    """Merges the results of `inside` and `carry`; the latter is null if nothing was carried into the slice."""


def following(value: Column) -> Scan:
    """Return a scan for the next row's value (`lead`), which is null on the last row. Wrap nullable values in a struct."""
    return Scan(
        lead(value).over,
        lambda sort_key: min_by(value, sort_key),
        lambda s, w: lead(s).over(w),
        coalesce,
    )


def running_sum(value: Column) -> Scan:
    """Return a scan for the cumulative sum, including the current row. The value must not be null."""
    return _build_running_scan(
        F.sum, value, lambda partial, carried: partial + coalesce(carried, lit(0))
    )


def running_min(value: Column) -> Scan:
    """Return a scan for the cumulative minimum, including the current row."""
    return _build_running_scan(F.min, value, least)


def running_max(value: Column) -> Scan:
    """Return a scan for the cumulative maximum, including the current row."""
    return _build_running_scan(F.max, value, greatest)


def max_before(value: Column) -> Scan:
    """Return a scan for the cumulative maximum, excluding the current row."""
    return _build_running_scan(F.max, value, greatest, last_row=-1)


def row_number() -> Scan:
    """Return a scan for the 1-based row number."""
    return running_sum(lit(1))


@dataclass(frozen=True)
class _SliceBoundaries:
    """Slice boundaries for the skewed keys, stored as a complete binary search tree."""

    oversized: Column
    """Whether a row belongs to a skewed key."""
    point: Column
    """The value compared against the boundaries: the row's key hash, followed by its sort columns."""
    levels: list[Column]
    """The tree's levels from the root down, as literal arrays of 1, 2, 4, ... points."""


@dataclass(frozen=True)
class Timeline:
    """An ascending sort order, unique within each key, and the slice boundaries that balance its window partitions."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: _SliceBoundaries | None

    @classmethod
    def fit(cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Self:
        """Choose slice boundaries from the row count of `df` and, if it is large, a sample.

        Pass the cheapest DataFrame with a representative distribution, such as the input before deduplication.
        """
        conf = df.sparkSession.conf
        num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        row_count = df.count()
        slice_limit = (
            row_count // int(conf.get(MIN_SLICE_SETTING, str(_DEFAULT_MIN_SLICE)))
            if keys
            else row_count
        )
        num_slices = min(slice_limit, 2 * num_partitions, _MAX_SLICES)
        return cls(
            tuple(keys),
            tuple(order_by),
            (
                _choose_slice_boundaries(df, keys, order_by, row_count // num_slices)
                if num_slices > 2
                else None
            ),
        )

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate before a scan. Without skewed keys, no row has many duplicates, so the scan's shuffle is reused."""
        return (
            df.repartition(*self.keys) if self.keys and self.cuts is None else df
        ).distinct()

    def slice(self, df: DataFrame) -> DataFrame:
        """Add a `_slice` column with each row's slice index."""
        if self.cuts is None or "_slice" in df.columns:
            return df
        node = col("_slice")
        df = df.withColumns(
            {"_point": when(self.cuts.oversized, self.cuts.point), "_slice": lit(0)}
        )
        for level in self.cuts.levels:
            df = df.withColumn(
                "_slice", node * 2 + when(level[node] <= col("_point"), 1).otherwise(0)
            )
        return df.drop("_point")

    def prepare(self, df: DataFrame) -> DataFrame:
        """Prepare a narrow DataFrame so that chained scans share one shuffle and one sort.

        With skewed keys, each scan reads its input twice. The sliced rows and each scan's carried values are therefore
        materialized, so the source is read once and no scan recomputes the summaries of earlier scans.
        """
        return df if self.cuts is None else materialize(self.slice(df))

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column for each named scan."""
        if self.cuts is None:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return df.withColumns(
                {name: scan.inside(window) for name, scan in scans.items()}
            )

        sliced = self.slice(df)
        window = Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)
        partial = sliced.withColumns(
            {name: scan.inside(window) for name, scan in scans.items()}
        )
        # Safe to broadcast: one row per slice of a skewed key, at most a few times _MAX_SLICES for any input size.
        carried = self._carried(sliced.filter(self.cuts.oversized), scans)
        carried = broadcast(materialize(carried) if "_slice" in df.columns else carried)
        joined = partial.join(
            carried, struct(*self.keys, "_slice") == col("_receiver"), "left"
        )
        result_cols = [
            scan.combine(col(name), col("_carried")[name]).alias(name)
            for name, scan in scans.items()
        ]
        return joined.select(*df.columns, *result_cols)

    def _carried(self, sliced: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        sort_key = struct(*self.order)
        summaries = sliced.groupBy(*self.keys, "_slice").agg(
            *[scan.summarize(sort_key).alias(name) for name, scan in scans.items()]
        )
        window = Window.partitionBy(*self.keys).orderBy("_slice")
        return summaries.select(
            struct(*self.keys, "_slice").alias("_receiver"),
            struct(
                *[
                    scan.carry(col(name), window).alias(name)
                    for name, scan in scans.items()
                ]
            ).alias("_carried"),
        )


def _build_running_scan(
    aggregate: Callable[[Column], Column],
    value: Column,
    combine: Callable[..., Column],
    last_row: int = 0,
) -> Scan:
    return Scan(
        lambda window: aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, last_row)
        ),
        lambda _: aggregate(value),
        lambda summary, window: aggregate(summary).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine,
    )


def _choose_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], rows_per_slice: int
) -> _SliceBoundaries | None:
    """Return evenly spaced boundaries for the keys that would fill at least two slices, or None if there are none."""
    key_hash = xxhash64(*keys) if keys else lit(0)
    point = struct(key_hash.alias("_key"), *order_by)
    points = df.select(point.alias("point"))
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample_df = points.sample(samples_per_slice / rows_per_slice, seed=0).select(
        to_json("point", _JSON_OPTIONS)
    )
    sample = [json.loads(point_json) for (point_json,) in sample_df.collect()]

    skewed_keys = {
        key
        for key, count in Counter(p["_key"] for p in sample).items()
        if count >= 2 * samples_per_slice
    }
    if not skewed_keys:
        return None
    skewed_points = [p for p in sample if p["_key"] in skewed_keys]
    skewed_points.sort(
        key=lambda p: [(value is not None, value) for value in p.values()]
    )

    def build_level(width: int) -> Column:
        medians = [
            skewed_points[(2 * node + 1) * len(skewed_points) // (2 * width)]
            for node in range(width)
        ]
        return from_json(
            lit(json.dumps(medians)),
            ArrayType(points.schema["point"].dataType),
            _JSON_OPTIONS,
        )

    depth = (len(skewed_points) // samples_per_slice).bit_length()
    return _SliceBoundaries(
        key_hash.isin(skewed_keys),
        point,
        [build_level(2**level) for level in range(depth)],
    )
