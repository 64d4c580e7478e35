"""Joins that are robust to key skew."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, expr, lit, pmod, xxhash64

from ledgerline.sources.scratch import BucketSpec, IntermediateStore

MIN_BUCKET_SETTING = "spark.ledgerline.minBucketRows"
_DEFAULT_MIN_BUCKET = 100_000
# Keep salted groups small, since several may hash to the same bucket.
_SALTS_PER_SHARE = 8
_NUM_KEY_RANGES = 32
_ROWS_PER_SALT = 1000
_MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow numeric DataFrame if `row_count` is small enough; larger ones are shuffled.

    Broadcasting above Spark's own threshold pays off when the other side contains full texts.
    """
    return broadcast(df) if row_count <= _MAX_BROADCAST_ROWS else df


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table aggregated by the join keys.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle. A
    lookup table aggregated by the join key is already partitioned, which would send all rows of a hot key to one task.
    An extra derived join key forces a new shuffle on both sides. Small lookup tables are still broadcast based on
    their runtime size.
    """
    derived_key = F.hash(col(keys[0]).cast(df.schema[keys[0]].dataType))
    df = df.withColumn("_route", derived_key)
    lookup_df = lookup_df.withColumn("_route", derived_key)
    return df.join(lookup_df, [*keys, "_route"], how).drop("_route")


def salted_join(
    salted_df: DataFrame, replicated_df: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys.

    Such a join can be expensive even on small inputs, which AQE misses because it detects skew by size in bytes. Hot
    keys in `salted_df` get one salt per thousand rows, assigned by the hash of `salt_by`, and their rows in
    `replicated_df` are replicated once per salt. Other keys are joined without replication.
    """
    hot_keys = (
        salted_df.groupBy(*keys)
        .agg(ceil(count("*") / _ROWS_PER_SALT).alias("_salts"))
        .filter("_salts > 1")
    )
    salted_df, replicated_df = (
        lookup_join(side, hot_keys, keys).fillna({"_salts": 1})
        for side in (salted_df, replicated_df)
    )
    salted_df = salted_df.withColumn("_salt", pmod(xxhash64(salt_by), "_salts"))
    replicated_df = replicated_df.withColumn(
        "_salt", expr("explode(sequence(0, _salts - 1))")
    )
    return salted_df.join(replicated_df, [*keys, "_salts", "_salt"]).drop(
        "_salts", "_salt"
    )


def flag_matches(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a boolean column indicating whether `other_df` has a row with the same keys."""
    distinct_keys = other_df.select(*keys).distinct().withColumn(output_col, lit(True))
    return lookup_join(df, distinct_keys, keys).fillna({output_col: False})


def build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a file-skipping predicate from a few ranges that cover all values of an integer key in `df`."""
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    width = ((max_key or 0) - (min_key or 0)) // _NUM_KEY_RANGES + 1
    ranges = (
        df.groupBy(expr(f"{key} div {width}")).agg(F.min(key), F.max(key)).collect()
    )
    return reduce(
        or_, (col(key).between(low, high) for _, low, high in ranges), lit(False)
    )


class BucketedJoinSide:
    """The loop-invariant side of a join, bucketed to avoid shuffling it on every iteration.

    AQE cannot split a bucket, so keys that exceed the target bucket size are salted by the hash of `salt_by`, and the
    other side's matching rows are replicated once per salt. There are fewer hot keys than buckets, which bounds the
    size of their broadcast. The input is read twice, so pass a materialized DataFrame.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        salt_by: str,
        intermediates: IntermediateStore,
    ):
        conf, row_count = df.sparkSession.conf, df.count()
        min_bucket_rows = int(conf.get(MIN_BUCKET_SETTING, str(_DEFAULT_MIN_BUCKET)))
        rows_per_bucket = max(
            row_count // int(conf.get("spark.sql.shuffle.partitions")) + 1,
            min_bucket_rows,
        )
        self._keys = list(keys)
        self._steps = intermediates
        self._crowded = []
        if row_count > rows_per_bucket:
            hot_keys = (
                df.groupBy(*keys)
                .agg(ceil(count("*") / rows_per_bucket).alias("_lanes"))
                .filter("_lanes > 1")
            )
            self._crowded = [
                intermediates.store(
                    hot_keys.withColumn("_lanes", _SALTS_PER_SHARE * col("_lanes"))
                )
            ]
        salted_df = (
            self._with_lanes(df)
            .withColumn("_lane", pmod(xxhash64(salt_by), "_lanes"))
            .drop("_lanes")
        )
        bucket_spec = BucketSpec((*keys, "_lane"), row_count // rows_per_bucket + 1)
        self._rows = intermediates.store(bucket_spec.deal(salted_df), bucket_spec)

    def join(self, other_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the bucketed rows to `other_df` on the join keys. Supports inner and left joins."""
        replicated_df = self._with_lanes(other_df).withColumn(
            "_lane", expr("explode(sequence(0, _lanes - 1))")
        )
        return self._rows.join(
            replicated_df.drop("_lanes"), [*self._keys, "_lane"], how
        ).drop("_lane")

    def drop(self) -> None:
        """Delete the stored buckets and hot-key table."""
        self._steps.drop(self._rows, *self._crowded)

    def _with_lanes(self, df: DataFrame) -> DataFrame:
        if not self._crowded:
            return df.withColumn("_lanes", lit(1).cast("long"))
        return df.join(broadcast(*self._crowded), self._keys, "left").fillna(
            {"_lanes": 1}
        )
