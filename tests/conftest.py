"""Shared fixtures for the Spark session and input tables."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ledgerline.operators.timeline import MIN_SLICE_SETTING
from ledgerline.session import build_session
from tests.tables import record_rows_written


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session in a time zone with daylight saving time, which must not affect any result."""
    session = build_session(
        "ledgerline tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the tables of sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def writes(monkeypatch) -> list[tuple[DataFrame, str]]:
    """Record the DataFrame and path of every Parquet write in a test, including intermediate results."""
    recorded_writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path):
        recorded_writes.append((writer._df, path))
        original_parquet(writer, path)
        record_rows_written(path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return recorded_writes


@pytest.fixture
def sliced(configure) -> None:
    """Force timelines to split hot keys into slices regardless of table size."""
    configure({MIN_SLICE_SETTING: "1"})
