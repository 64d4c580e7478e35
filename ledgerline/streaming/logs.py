"""Incrementally maintained views of the step log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    make_dt_interval,
    struct,
    when,
)

from ledgerline.functions.times import start_of_hour, to_zone
from ledgerline.operators.intervals import merge_intervals
from ledgerline.operators.joins import flag_matches, lookup_join, build_key_range_filter
from ledgerline.plans.logs.runtimes import is_error, with_runtimes
from ledgerline.sources.scratch import materialize
from ledgerline.sources.tables import KeyedTable


def compute_hourly_counts(entries: DataFrame, zone: str) -> DataFrame:
    """Return running counts of distinct entries and errors per UTC hour and step."""
    return (
        entries.select(
            "id",
            "step",
            start_of_hour(col("logged_at")).alias("hour_utc"),
            is_error().alias("failed"),
        )
        .dropDuplicates(["id"])
        .groupBy("hour_utc", "step")
        .agg(count("*").alias("entries"), count_if("failed").alias("errors"))
        .select(
            "hour_utc",
            "step",
            to_zone(col("hour_utc"), zone).alias("hour_local"),
            "entries",
            "errors",
        )
    )


def revise_runtimes(table: KeyedTable, batch: DataFrame, label: str) -> None:
    """Upsert a batch's entries with their runtimes, and update any existing entries whose runtime changes.

    A new entry affects only its predecessor and the last entry of its run, so only the hours of a run that appear in
    the batch are re-sorted. Every other hour is represented by its first and last entry.
    """
    incoming, existing = _load_batch_and_stored_runs(
        table, batch.select("id", "run_id", "step", "logged_at")
    )
    if existing is None:
        table.upsert(with_runtimes(incoming, ["run_id"]), label)
        return
    hour = start_of_hour(col("logged_at")).alias("hour")
    entry = struct("logged_at", "id", "step", "runtime_us", "is_last")
    context = materialize(
        flag_matches(
            existing.select("*", hour),
            incoming.select("run_id", hour),
            ["run_id", "hour"],
            "touched",
        )
        .groupBy("run_id", "hour", when(col("touched"), col("id")))
        .agg(F.min(entry).alias("first"), F.max(entry).alias("last"))
        .selectExpr(
            "run_id", "inline(array_distinct(array(first, last)))", "last.id AS last_id"
        )
    )
    recomputed = with_runtimes(
        incoming.union(context.select(*incoming.columns)), ["run_id"]
    )
    with_successor = recomputed.join(context.filter("id != last_id"), "id", "left_anti")
    table.upsert(
        with_successor.join(context, ["id", "runtime_us", "is_last"], "left_anti"),
        label,
    )


def extend_sessions(
    table: KeyedTable, batch: DataFrame, label: str, idle_minutes: int
) -> None:
    """Merge a batch of new, deduplicated entries into the existing sessions of their runs.

    Spark's session windows require a watermark, which would drop late-arriving entries that merge two sessions.
    """
    point_intervals = batch.selectExpr(
        "run_id",
        "logged_at AS start",
        "logged_at AS end",
        "1L AS weight",
        "id AS row_id",
    )
    intervals, existing = _load_batch_and_stored_runs(table, point_intervals)
    if existing is not None:
        intervals = intervals.union(
            existing.selectExpr("run_id", "first_at", "last_at", "entries", "NULL")
        )
    sessions = merge_intervals(
        intervals, ["run_id"], make_dt_interval(mins=lit(idle_minutes))
    )
    table.upsert(
        sessions.selectExpr(
            "run_id", "start AS first_at", "end AS last_at", "weight AS entries"
        ),
        label,
    )


def _load_batch_and_stored_runs(
    table: KeyedTable, batch: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return the materialized batch and the existing rows for its runs (None if the table does not exist).

    The scan is pruned to a few run ID ranges, so a late entry for an old run does not force a scan of all later runs.
    """
    incoming = materialize(batch, table.spark)
    if not table.exists():
        return incoming, None
    candidates = table.read().filter(build_key_range_filter(incoming, "run_id"))
    return incoming, lookup_join(
        candidates, incoming.select("run_id").distinct(), ["run_id"], "left_semi"
    )
