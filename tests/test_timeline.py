"""Compare sliced windows with a Python reference implementation, and test skew handling in windows and joins."""

from itertools import groupby

import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerline.operators.joins import lookup_join
from ledgerline.operators.timeline import (
    Timeline,
    following,
    max_before,
    row_number,
    running_min,
    running_sum,
)
from tests.tables import to_multiset, get_physical_plan

ROWS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", None, None, "cold"]),
        st.integers(0, 5),
        st.integers(-9, 9),
    ),
    min_size=1,
    max_size=80,
)


def reference_scan(rows, keyed):
    def partition_key(row):
        return str(row[1]) if keyed else ""

    for _, group in groupby(
        sorted(rows, key=lambda row: (partition_key(row), row[2], row[0])),
        partition_key,
    ):
        ids, _, _, values = zip(*group, strict=True)
        for i, row_id in enumerate(ids):
            prefix = values[: i + 1]
            yield row_id, (*values, None)[i + 1], i + 1, sum(prefix), min(prefix), max(
                prefix[:-1], default=None
            )


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(generated_rows=ROWS_STRATEGY, keyed=st.booleans())
def test_scans_match_reference_implementation(spark, sliced, generated_rows, keyed):
    rows = [(row_id, *row) for row_id, row in enumerate(generated_rows * 3)]
    schema = pa.schema(
        {"id": pa.int64(), "key": pa.string(), "at": pa.int64(), "value": pa.int64()}
    )
    df = spark.createDataFrame(pa.table(list(zip(*rows, strict=True)), schema))
    value_col = col("value")
    scans = {
        "after": following(value_col),
        "place": row_number(),
        "total": running_sum(value_col),
        "low": running_min(value_col),
        "high": max_before(value_col),
    }
    result_df = Timeline.fit(df, ["key"] if keyed else [], ["at", "id"]).scan(
        df, **scans
    )
    assert to_multiset(result_df.select("id", *scans)) == to_multiset(
        reference_scan(rows, keyed)
    )


def test_hot_key_with_identical_timestamps_is_split_across_slices(spark, sliced):
    df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key", "TIMESTAMP_NTZ '2021-01-01' AS at"
    )
    slice_sizes_df = (
        Timeline.fit(df, ["key"], ["at", "id"])
        .slice(df)
        .groupBy("key", "_slice")
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 90_000 / 8


def test_scan_without_hot_key_uses_one_shuffle_and_no_join(spark, sliced):
    df = spark.range(90_000).selectExpr("id", "id div 10 AS key")
    plan = get_physical_plan(
        Timeline.fit(df, ["key"], ["id"]).scan(df, place=row_number())
    )
    assert plan.count(") Exchange") == 1 and "Join" not in plan


def test_lookup_join_allows_aqe_skew_join_optimization(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        }
    )
    skewed_df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id % 999) AS key", "md5(string(id))"
    )
    lookup_df = skewed_df.groupBy("key").count()
    baseline_df = skewed_df.join(lookup_df, "key", "left")
    result_df = lookup_join(skewed_df, lookup_df, ["key"])
    assert to_multiset(baseline_df) == to_multiset(result_df)
    assert "skew=true" in get_physical_plan(
        result_df
    ) and "skew=true" not in get_physical_plan(baseline_df)
