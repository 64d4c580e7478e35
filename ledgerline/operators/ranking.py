"""Select the first or last rows per group. Each task keeps only its top-ranked row per key before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    desc,
    max_by,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)


def latest(
    value: Column | str, order_by: Sequence[str], condition: Column | None = None
) -> Column:
    """Aggregate to the value of the last row by `order_by`, among the rows that satisfy `condition`."""
    return max_by(value, _ordering_key(order_by, condition))


def earliest(
    value: Column | str, order_by: Sequence[str], condition: Column | None = None
) -> Column:
    """Aggregate to the value of the first row by `order_by`, among the rows that satisfy `condition`."""
    return min_by(value, _ordering_key(order_by, condition))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int = 1
) -> DataFrame:
    """Return the top `limit` rows per key, ranked by `order_by` descending."""
    window = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    return (
        df.withColumn("_rank", row_number().over(window))
        .filter(col("_rank") <= limit)
        .drop("_rank")
    )


def latest_element(elements: Column, field: str) -> Column:
    """Return the array's struct with the greatest `field`. Nulls rank lowest, and ties go to the later element."""
    ranked = transform(
        elements,
        lambda item, position: struct(item[field], position, item.alias("item")),
    )
    return array_max(ranked)["item"]


def first_rows(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first `limit` rows of the whole DataFrame by `order_by`, numbered from 1 in `seq`."""
    row = struct(*order_by, *[name for name in df.columns if name not in order_by])
    top_rows = (
        df.orderBy(*order_by)
        .limit(limit)
        .agg(sort_array(collect_list(row)).alias("rows"))
    )
    numbered = top_rows.select(posexplode("rows").alias("position", "row"))
    return numbered.select(
        (col("position") + 1).alias("seq"), *[f"row.{name}" for name in df.columns]
    )


def _ordering_key(order_by: Sequence[str], condition: Column | None) -> Column:
    """Build a row's sort key. It is null where `condition` fails, so `max_by` and `min_by` ignore the row."""
    return (
        struct(*order_by) if condition is None else when(condition, struct(*order_by))
    )
