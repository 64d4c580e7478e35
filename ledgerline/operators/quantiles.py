"""Exact order statistics for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright

from ledgerline.operators.joins import lookup_join
from ledgerline.operators.timeline import Timeline, running_sum
from ledgerline.sources.scratch import materialize


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the row `count` and `median` per key, using the lower middle value if the count is even.

    Spark's exact percentiles hold all values of a group in one task's memory, so this uses a cumulative count over a
    `Timeline` instead.
    """
    histogram = materialize(
        df.groupBy(*keys, value_col).agg(count("*").alias("weight"))
    )
    totals = histogram.groupBy(*keys).agg(F.sum("weight").alias("count"))
    cumulative = Timeline.fit(histogram, keys, [value_col]).scan(
        histogram, reached=running_sum(col("weight"))
    )
    median_rank = shiftright(col("count") + 1, 1)
    return (
        lookup_join(cumulative, totals, keys, "inner")
        .filter(median_rank.between(col("reached") - col("weight") + 1, col("reached")))
        .select(*keys, "count", col(value_col).alias("median"))
    )
