"""Corpus table readers and train/test fold assignment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`.

    CRC-32 makes the split reproducible in other tools. Null ids belong to no fold.
    """
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def is_test_row() -> Column:
    """Check whether a document is in the 25% test split held out from classifier training."""
    return in_fold(2, 4)


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `doc_id` and boolean `good` label of each labelled training document."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~is_test_row())
        .selectExpr("doc_id", "quality = 1 AS good")
    )
