"""Entry points for the streaming jobs.

Each job processes the input files that have arrived since its last call with the same `target`, and returns the target
table. `bytes_per_batch` splits a backlog into multiple micro-batches.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.enrolment.extracts import Extracts, normalize_events
from ledgerline.plans.estate import usage
from ledgerline.plans.feed.layout import NAME_COLUMNS, PERIOD_COLUMNS
from ledgerline.plans.logs.runtimes import LOCAL_ZONE
from ledgerline.sources.delimited import null_missing
from ledgerline.sources.inputs import stream_input
from ledgerline.sources.tables import KeyedTable, Table
from ledgerline.streaming import enrolment, feed, logs
from ledgerline.streaming.marks import LedgerWatermarks
from ledgerline.streaming.runner import run_available_now


def stream_step_runtimes(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each log entry's runtime within its run, recomputing it when a late-arriving entry changes it."""
    entries = stream_input(spark, data_dir, "step_log", bytes_per_batch)
    return run_available_now(
        entries, KeyedTable(spark, target, keys=["run_id", "id"]), logs.revise_runtimes
    ).drop("logged_at")


def stream_hourly_step_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    zone: str = LOCAL_ZONE,
    target: str | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Maintain entry and error counts per step and hour."""
    counts = logs.compute_hourly_counts(
        stream_input(spark, data_dir, "step_log", bytes_per_batch), zone
    )
    return run_available_now(
        counts,
        KeyedTable(spark, target, keys=["hour_utc", "step"]),
        KeyedTable.upsert,
        "update",
    )


def stream_run_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    idle_minutes: int = 10,
    target: str | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each run's log entries. Gaps between sessions show where the run stalled."""
    entries = stream_input(spark, data_dir, "step_log", bytes_per_batch).select(
        "id", "run_id", "logged_at"
    )
    write_batch = partial(logs.extend_sessions, idle_minutes=idle_minutes)
    return run_available_now(
        entries.dropDuplicates(["id"]),
        KeyedTable(spark, target, keys=["run_id"]),
        write_batch,
    )


def stream_eligibility_status(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest eligibility event for each household and member."""
    status = enrolment.get_latest_status(
        _stream_events(spark, data_dir, bytes_per_batch)
    )
    return run_available_now(
        status,
        KeyedTable(spark, target, keys=enrolment.STATUS_KEY),
        KeyedTable.upsert,
        "update",
    )


def stream_unreported_stops(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Queue a letter for each new stop event, unless its group has not opted in or a letter has been mailed since.

    The ledger's high-water marks are stored alongside the queue, so each ledger file is read only once, by the first
    call after it arrives. New letters must therefore arrive as new files.
    """
    queue = Table(spark, target)
    watermarks = LedgerWatermarks(spark, f"{queue.path}/marks")
    watermarks.follow(data_dir)
    stops = enrolment.get_reportable_stops(
        _stream_events(spark, data_dir, bytes_per_batch)
    )
    return run_available_now(
        stops,
        queue,
        partial(
            enrolment.queue_letters,
            extracts=Extracts.read(spark, data_dir),
            marks=watermarks,
        ),
    )


def stream_stop_resume_matches(
    spark: SparkSession,
    data_dir: str,
    *,
    within_days: int = 45,
    target: str | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Record each stop event followed by a resume within `within_days`, so that its letter can be withdrawn."""
    pairs = enrolment.join_stops_to_resumes(
        _stream_events(spark, data_dir, bytes_per_batch), within_days
    )
    return run_available_now(pairs, Table(spark, target), Table.append)


def stream_feed_latest_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a snapshot of the latest quarter's feed lines. Readers never see a mix of quarters."""
    lines = stream_input(spark, data_dir, "drug_feed", bytes_per_batch)
    names = null_missing(lines.select("line_id", *PERIOD_COLUMNS, *NAME_COLUMNS))
    return run_available_now(names, Table(spark, target), feed.keep_newest_period)


def stream_table_last_use(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each table's last read, write and capture times as usage statistics arrive."""
    tables = usage.show_never(
        usage.live_tables(stream_input(spark, data_dir, "index_usage", bytes_per_batch))
    )
    return run_available_now(
        tables,
        KeyedTable(spark, target, keys=usage.TABLE_NAME),
        KeyedTable.upsert,
        "update",
    )


def _stream_events(
    spark: SparkSession, data_dir: str, bytes_per_batch: int | None
) -> DataFrame:
    return normalize_events(
        stream_input(spark, data_dir, "eligibility_events", bytes_per_batch)
    )
