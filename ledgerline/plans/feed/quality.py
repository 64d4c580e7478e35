"""Pre-load data quality checks for the feed. Missing values must already be normalized to null."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline_outer, length, when

from ledgerline.operators.constraints import convert_fields
from ledgerline.plans.feed.layout import FIELDS, PERIOD_COLUMNS


def find_violations(df: DataFrame) -> DataFrame:
    """Return one row per value that violates the target schema."""
    return (
        convert_fields(df, FIELDS)
        .select("line_id", inline_outer("violations"))
        .filter("violation IS NOT NULL")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column's completeness, cardinality and maximum length per period.

    Pre-aggregating by value distributes each column's work across the cluster and gives an exact distinct count.
    """
    value = col("value")
    return (
        df.unpivot(list(PERIOD_COLUMNS), list(FIELDS), "column_name", "value")
        .groupBy(*PERIOD_COLUMNS, "column_name", value)
        .count()
        .groupBy(*PERIOD_COLUMNS, "column_name")
        .agg(
            F.sum("count").alias("line_count"),
            F.sum(when(value.isNotNull(), col("count")).otherwise(0)).alias("filled"),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            F.max(value).alias("max_value"),
        )
    )
