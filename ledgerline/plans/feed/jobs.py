"""Entry points for the feed jobs. Each job reads its inputs from `data_dir` and returns a DataFrame.

Output locations default to a new directory under the session's checkpoint directory. A malformed CSV record fails
the load unless a `quarantine` table is given. In that case, malformed records are quarantined with their file and
line, and the load continues as long as their fraction of all records does not exceed `max_unreadable`. CSV files
are read as UTF-8 unless `encoding` specifies a code page such as `cp1252`.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.feed import changes, loading, quality
from ledgerline.plans.feed.layout import (
    PERIOD_COLUMNS,
    Period,
    latest_period,
    read_feed,
)
from ledgerline.sources.database import Database
from ledgerline.sources.inputs import read_input
from ledgerline.sources.tables import Table, content_digest, publish

# Default load timestamp.
LOADED_AT = datetime(2021, 12, 1, 17, 30)
MAX_MALFORMED_FRACTION = 0.001


def feed_download_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the download URL of each requested dataset from its JSON descriptor."""
    return loading.download_urls(
        read_input(spark, data_dir, "job_requests").filter("job = 'download'")
    )


def feed_csv_load(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: Sequence[str],
    target: str | None = None,
    quarantine: str | None = None,
    max_unreadable: float = MAX_MALFORMED_FRACTION,
    encoding: str = "utf-8",
) -> DataFrame:
    """Ingest CSV deliveries under `data_dir` into a table partitioned by quarter."""
    csv_paths = [f"{data_dir}/{name}" for name in deliveries]
    return loading.ingest_csv(
        spark,
        csv_paths,
        target,
        _build_quarantine(quarantine, max_unreadable),
        encoding,
    )


def drug_snapshot_load(
    spark: SparkSession,
    data_dir: str,
    *,
    stage: str | None = None,
    target: str | None = None,
    rejects: str | None = None,
    loaded_at: datetime = LOADED_AT,
    url: str | None = None,
) -> DataFrame:
    """Cast the latest quarter to the target schema and publish it, routing invalid rows to `rejects`.

    If a JDBC `url` is given, also overwrite that database's `drug_snapshot` table with the published rows.
    """
    return _load_snapshot(
        read_feed(spark, data_dir), stage, target, rejects, loaded_at, url
    )


def publisher_feed_load(
    spark: SparkSession,
    csv_location: str,
    *,
    stage: str | None = None,
    target: str | None = None,
    rejects: str | None = None,
    loaded_at: datetime = LOADED_AT,
    url: str | None = None,
    quarantine: str | None = None,
    max_unreadable: float = MAX_MALFORMED_FRACTION,
    encoding: str = "utf-8",
) -> DataFrame:
    """Run the same load as `drug_snapshot_load` directly from a publisher CSV file or a directory of them."""
    feed_df = loading.read_publisher_csv(
        spark, csv_location, _build_quarantine(quarantine, max_unreadable), encoding
    )
    return _load_snapshot(feed_df, stage, target, rejects, loaded_at, url)


def snapshot_publish_rollback(
    spark: SparkSession,
    data_dir: str,
    *,
    stage: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Publish quarters in order, rejecting any with an invalid row, and report the live snapshot after each attempt."""
    attempts = loading.load_strictly(
        read_feed(spark, data_dir), stage, Table(spark, target)
    )
    return spark.createDataFrame(list(attempts), loading.LOAD_ATTEMPT_SCHEMA)


def feed_database_load(
    spark: SparkSession, data_dir: str, *, url: str, table: str = "drug_products"
) -> DataFrame:
    """Publish the latest quarter's codes and names to a database table over JDBC."""
    feed_df = read_feed(spark, data_dir)
    database = Database(spark, url)
    loading.publish_to_database(
        loading.name_snapshot(feed_df, latest_period(feed_df)), database, table
    )
    return database.read_in_ranges(f"SELECT * FROM {table}", "line_id")


def feed_contract_violations(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Publish a table of all feed values that violate the target schema."""
    return publish(quality.find_violations(read_feed(spark, data_dir)), target)


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's completeness, cardinality and maximum length per quarter."""
    return quality.profile_columns(read_feed(spark, data_dir))


def feed_quarter_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packages that differ between the last two quarters, with their changed columns."""
    return changes.diff_latest_quarter(read_feed(spark, data_dir))


def feed_product_history(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write an effective-dated (SCD Type 2) history of each package, built from the quarterly snapshots."""
    return publish(changes.build_product_history(read_feed(spark, data_dir)), target)


def feed_master_upsert(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Upsert each quarter, in order, into a master table of all packages.

    A quarter is skipped only if its content digest matches its last merged version. A restart therefore resumes
    after the last completed quarter, and an updated feed merges only the changed quarters, replacing their previous
    versions.
    """
    feed_df = changes.filter_valid_keys(read_feed(spark, data_dir))
    master = Table(spark, target)
    for year, quarter, digest in sorted(
        feed_df.groupBy(*PERIOD_COLUMNS).agg(content_digest(feed_df)).collect()
    ):
        period = Period(year, quarter)
        version_count = sum(label.startswith(f"{period}.") for label in master.labels())
        if not master.has(f"{period}.{version_count}.{digest}"):
            changes.merge_period(
                master, feed_df, period, f"{period}.{version_count + 1}.{digest}"
            )
    if not master.exists():
        changes.merge_period(master, feed_df, None, "empty")
    return changes.build_master_list(master)


def _build_quarantine(
    path: str | None, max_malformed_fraction: float
) -> loading.Quarantine | None:
    return loading.Quarantine(path, max_malformed_fraction) if path else None


def _load_snapshot(
    feed_df: DataFrame,
    stage: str | None,
    target: str | None,
    rejects: str | None,
    loaded_at: datetime,
    url: str | None,
) -> DataFrame:
    spark = feed_df.sparkSession
    table = Table(spark, target)
    loading.load_latest(
        feed_df, Table(spark, stage), table, Table(spark, rejects), loaded_at
    )
    if url:
        Database(spark, url).publish(
            table.read(),
            "drug_snapshot_stage",
            "drug_snapshot",
            loading.SNAPSHOT_COLUMNS,
        )
    return table.read()
