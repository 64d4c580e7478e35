"""Sweep-line interval operations that avoid pairwise joins.

An interval has a `start`, an `end` and a `row_id` that breaks ties between intervals with the same key and start.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, greatest, least, struct, when

from ledgerline.operators.timeline import Timeline, max_before, running_max

_INTERVAL_ORDER = ("start", "row_id")


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: Column
) -> DataFrame:
    """Merge each key's weighted intervals that overlap or are at most `max_gap` apart.

    Returns the merged intervals with their summed `weight` and the end of the preceding one as `previous_end`.
    """
    timeline = Timeline.fit(intervals, keys, _INTERVAL_ORDER)
    intervals = timeline.prepare(
        intervals.select(*keys, *_INTERVAL_ORDER, "end", "weight")
    )
    scanned = timeline.scan(intervals, reached=max_before(col("end")))
    starts_new_group = col("reached").isNull() | (
        col("start") > col("reached") + max_gap
    )
    return (
        timeline.scan(scanned, opened=running_max(when(starts_new_group, col("start"))))
        .groupBy(*keys, "opened")
        .agg(
            F.max("end").alias("end"),
            F.sum("weight").alias("weight"),
            F.max(when(starts_new_group, col("reached"))).alias("previous_end"),
        )
        .withColumnRenamed("opened", "start")
    )


def find_conflicting_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the disjoint date ranges (`start`, `end`) where intervals with different `owner` values overlap.

    In start order, each interval only needs to be compared with the earlier interval that ends latest, because that
    one also overlaps any other earlier interval that the current one overlaps.
    """
    timeline = Timeline.fit(intervals, keys, _INTERVAL_ORDER)
    intervals = timeline.prepare(
        intervals.select(*keys, *_INTERVAL_ORDER, "end", "owner")
    )
    overlaps = (
        timeline.scan(intervals, rival=max_before(struct("end", "owner")))
        .filter(
            (col("rival.owner") != col("owner")) & (col("rival.end") >= col("start"))
        )
        .withColumn("until", least("end", "rival.end"))
    )
    return (
        timeline.scan(overlaps, counted=max_before(col("until")))
        .select(
            *keys,
            greatest("start", date_add("counted", 1)).alias("start"),
            col("until").alias("end")
        )
        .filter(col("start") <= col("end"))
    )
