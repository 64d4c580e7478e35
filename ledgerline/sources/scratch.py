"""Materialization of intermediate results in the cluster's shared checkpoint directory.

Results are written as Parquet, so they survive executor loss and Spark plans the next step from their actual size.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ledgerline.sources.storage import Storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Clean up shuffle files, which are not needed once a step is materialized, and preserve the ordering of sorted buckets.
_INTERMEDIATE_SETTINGS = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "spark.sql.legacy.bucketedTableScan.outputOrdering",
)


class BucketSpec(NamedTuple):
    """A bucketing layout that allows joins and aggregations on `keys` without another shuffle."""

    keys: tuple[str, ...]
    count: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one task per bucket, so each is written as one sorted file and merge joins skip the sort."""
        return df.repartition(self.count, *self.keys)

    def write(self, df: DataFrame, path: str) -> None:
        """Write bucketed, sorted Parquet files to a new directory."""
        with _intermediate_settings(df.sparkSession), _temp_external_table(
            df.sparkSession
        ) as table_name:
            writer = df.write.bucketBy(self.count, *self.keys).sortBy(*self.keys)
            writer.saveAsTable(table_name, format="parquet", path=path)

    def read(self, spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
        """Read a directory written with this bucket spec, using the given DDL schema."""
        keys = ", ".join(self.keys)
        bucket_clause = (
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.count} BUCKETS"
        )
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temp_external_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {bucket_clause} LOCATION '{escaped_path}'"
            )
            return spark.table(table_name)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage.

    The result is read back in `read_session`, or by default in the DataFrame's own session. Stateful streaming
    disables adaptive query execution (AQE) in its micro-batch session, so reading a batch back in the session that
    started the stream restores AQE.
    """
    spark = read_session or df.sparkSession
    return _write_and_read_back(df, spark, new_scratch_path(spark, "step"))


def materialize_with_metric(
    df: DataFrame, metric: Column, read_session: SparkSession | None = None
) -> tuple[DataFrame, Any]:
    """Materialize the DataFrame and return it with an aggregate metric observed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, metric.alias("value")), read_session
    )
    return materialized_df, observation.get["value"]


class IntermediateStore:
    """Tracks a computation's intermediate results and deletes them once they are no longer needed.

    Use it as a context manager, and `materialize` anything that must outlive the `with` block. It deletes only the
    directories that it wrote.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.drop(*self._folders)

    def store(self, df: DataFrame, bucket_spec: BucketSpec | None = None) -> DataFrame:
        """Compute the DataFrame once and truncate its lineage. Pass `bucket_spec` to also preserve partitioning."""
        spark = df.sparkSession
        path = new_scratch_path(spark, "step")
        if bucket_spec is None:
            materialized_df = _write_and_read_back(df, spark, path)
        else:
            bucket_spec.write(df, path)
            materialized_df = bucket_spec.read(
                spark, path, df.schema.toNullable().toDDL()
            )
        self._folders[materialized_df] = path
        return materialized_df

    def store_measuring(
        self, df: DataFrame, metric: Column | None = None
    ) -> tuple[DataFrame, Any]:
        """Store the DataFrame and return it with a metric observed in the same pass (the row count by default)."""
        observation = Observation()
        materialized_df = self.store(
            df.observe(
                observation, (F.count("*") if metric is None else metric).alias("value")
            )
        )
        return materialized_df, observation.get["value"]

    def store_apart(
        self, df: DataFrame, condition: Column, metric: Column
    ) -> tuple[DataFrame, DataFrame, Any]:
        """Store and split by `condition` in one pass, returning the matching rows, remaining rows and a metric.

        The two results can be dropped independently, in either order.
        """
        path = new_scratch_path(df.sparkSession, "step")
        observation = Observation()
        flagged_df = df.observe(observation, metric.alias("value")).withColumn(
            "part", when(condition, 1).otherwise(0)
        )
        materialized_df = _write_and_read_back(
            flagged_df, df.sparkSession, path, "part"
        )
        matched_df, unmatched_df = (
            materialized_df.filter(col("part") == part).drop("part") for part in (1, 0)
        )
        self._folders |= {matched_df: f"{path}/part=1", unmatched_df: f"{path}/part=0"}
        return matched_df, unmatched_df, observation.get["value"]

    def keep(self, df: DataFrame) -> DataFrame:
        """Exclude a stored result from cleanup so that it outlives the `with` block."""
        del self._folders[df]
        return df

    def drop(self, *dfs: DataFrame) -> None:
        """Delete the given stored results immediately."""
        for df in dfs:
            Storage(df.sparkSession, self._folders.pop(df)).delete()


def _write_and_read_back(
    df: DataFrame, read_session: SparkSession, path: str, *partition_by: str
) -> DataFrame:
    with _intermediate_settings(df.sparkSession):
        df.write.partitionBy(*partition_by).parquet(path)
    return read_session.read.schema(df.schema).parquet(path)


@contextmanager
def _intermediate_settings(spark: SparkSession) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in _INTERMEDIATE_SETTINGS}
    try:
        for name in original_conf:
            spark.conf.set(name, "true")
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since bucketing can only be declared through the catalog.

    The table is dropped on exit, but its files and any DataFrames reading them remain valid.
    """
    table_name = f"ledgerline_step_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
