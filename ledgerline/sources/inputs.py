"""Readers that validate input tables against their declared schemas before processing."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.schemas import (
    SCHEMAS,
    get_declared_schema,
    select_declared_columns,
)
from ledgerline.sources.storage import Storage
from ledgerline.sources.tables import Table


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or directory), falling back to the table published at `<name>`.

    The stored schema is validated against the declared one, because passing a schema to the Parquet reader would
    silently fill missing columns with nulls.
    """
    path = f"{data_dir}/{name}.parquet"
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        published_table = Table(spark, f"{data_dir}/{name}")
        if not published_table.exists():
            raise
        df = published_table.read()
    return select_declared_columns(df, get_declared_schema(name), path)


def is_streamable_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an input exists as Parquet files, which can be streamed, rather than as a published table."""
    return bool(Storage(spark, data_dir).glob(f"{name}.parquet"))


def read_json_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read an input exported as JSON Lines, failing fast on any record that does not match the schema."""
    return spark.read.schema(SCHEMAS[name]).option("mode", "FAILFAST").json(path)


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Read an input as a stream of incoming Parquet files."""
    path = f"{data_dir}/{name}.parquet"
    reader = spark.readStream.schema(
        select_declared_columns(
            spark.read.parquet(path), get_declared_schema(name), path
        ).schema
    )
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    # The streaming file source requires a directory or a glob, so use a glob to support single files too.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
