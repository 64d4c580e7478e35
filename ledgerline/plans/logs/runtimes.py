"""Runtime metrics based on the time between log entries. Duplicate entries are counted once."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    min_by,
    sequence,
    struct,
    to_date,
    when,
)

from ledgerline.functions.codes import normalize_code
from ledgerline.functions.times import (
    format_duration,
    micros_between,
    timestamp_literal,
    round_to_second,
    to_zone,
)
from ledgerline.operators.timeline import (
    Scan,
    Timeline,
    following,
    row_number,
    running_min,
    running_sum,
)

LOG_ORDER = ("logged_at", "id")
LOCAL_ZONE = "America/Los_Angeles"


def is_error() -> Column:
    """Return a predicate that matches entries with ERROR status."""
    return normalize_code("status") == "ERROR"


def scan_distinct_entries(
    log_df: DataFrame, keys: Sequence[str], **scans: Scan
) -> DataFrame:
    """Deduplicate the entries and apply `scans` in log order, partitioned by `keys`."""
    timeline = Timeline.fit(log_df, keys, LOG_ORDER)
    return timeline.scan(timeline.distinct(log_df), **scans)


def with_runtimes(log_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add `runtime_us`: the time to the next entry, or the time since the first entry when `is_last` is true."""
    logged_at = col("logged_at")
    entries_df = scan_distinct_entries(
        log_df, keys, next_at=following(logged_at), first_at=running_min(logged_at)
    )
    runtime = coalesce(
        micros_between(logged_at, col("next_at")),
        micros_between(col("first_at"), logged_at),
    )
    return entries_df.select(
        *log_df.columns,
        runtime.alias("runtime_us"),
        col("next_at").isNull().alias("is_last")
    )


def filter_by_local_time(
    log_df: DataFrame, start: datetime, end: datetime, zone: str
) -> DataFrame:
    """Keep entries whose local time, rounded to the nearest second, is between `start` and `end` inclusive."""
    if start.microsecond or end.microsecond:
        raise ValueError("the range must start and end on whole seconds")
    logged_at = col("logged_at")
    half_second = timedelta(milliseconds=500)
    day = timedelta(days=1)
    start, end = start - half_second, end + half_second
    # A predicate on the converted timestamp cannot be pushed down, so pre-filter on the stored UTC timestamp. Widen
    # the bounds to allow for a UTC offset change (such as DST) near either end.
    offsets = [
        ZoneInfo(zone).utcoffset(bound + shift)
        for bound in (start, end)
        for shift in (-day, day)
    ]
    prefiltered_df = log_df.filter(
        logged_at.between(
            timestamp_literal(start - max(offsets)),
            timestamp_literal(end - min(offsets)),
        )
    )
    return prefiltered_df.filter(
        (to_zone(logged_at, zone) >= timestamp_literal(start))
        & (to_zone(logged_at, zone) < timestamp_literal(end))
    )


def build_runtime_report(log_df: DataFrame) -> DataFrame:
    """Return each entry's runtime, computed across all runs rather than per run, ordered by id."""
    return (
        with_runtimes(log_df.select("id", "step", "status", "logged_at"))
        .select(
            "id",
            "step",
            "status",
            round_to_second(col("logged_at")).alias("logged_at_utc"),
            "runtime_us",
            format_duration(col("runtime_us")).alias("runtime"),
        )
        .orderBy("id")
    )


def compute_entry_gaps(log_df: DataFrame) -> DataFrame:
    """Compute each entry's global sequence number, gap to the next entry and elapsed time since the first."""
    logged_at = col("logged_at")
    entries_df = scan_distinct_entries(
        log_df.select(*LOG_ORDER),
        keys=[],
        seq=row_number(),
        next_id=following(col("id")),
        next_at=following(logged_at),
        first_at=running_min(logged_at),
    )
    return entries_df.select(
        "id",
        "seq",
        "next_id",
        micros_between(logged_at, col("next_at")).alias("gap_us"),
        micros_between(col("first_at"), logged_at).alias("elapsed_us"),
    )


def summarize_runs(log_df: DataFrame, zone: str) -> DataFrame:
    """Return each run's local start time, duration, entry and error counts, and the step before its longest gap."""
    logged_at = col("logged_at")
    gap = micros_between(logged_at, col("next_at"))
    gap_sort_key = when(col("next_at").isNotNull(), struct(-gap, *LOG_ORDER))
    slowest = min_by(struct("step", gap.alias("gap")), gap_sort_key)
    return (
        scan_distinct_entries(log_df, ["run_id"], next_at=following(logged_at))
        .groupBy("run_id")
        .agg(
            to_zone(F.min(logged_at), zone).alias("started_local"),
            micros_between(F.min(logged_at), F.max(logged_at)).alias("total_us"),
            count("*").alias("entries"),
            count_if(is_error()).alias("errors"),
            slowest["step"].alias("slowest_step"),
            slowest["gap"].alias("slowest_us"),
        )
    )


def compute_daily_peak_concurrency(log_df: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent runs per UTC day and when that peak was first reached.

    Each run contributes +1 at its start and -1 at its end; the running sum is the number of active runs.
    """
    logged_at = col("logged_at")
    deltas_df = (
        log_df.groupBy("run_id")
        .agg(F.min(logged_at).alias("began"), F.max(logged_at).alias("ended"))
        .selectExpr("stack(2, began, 1, ended, -1) AS (logged_at, change)")
        .groupBy("logged_at")
        .agg(F.sum("change").alias("change"))
    )
    concurrency_df = Timeline.fit(log_df, [], ["logged_at"]).scan(
        deltas_df, runs=running_sum(col("change")), until=following(logged_at)
    )
    last_day = to_date(col("until") - expr("INTERVAL 1 MICROSECOND"))
    start_at = greatest(logged_at, col("log_date").cast("timestamp_ntz"))
    return (
        concurrency_df.filter("runs > 0")
        .withColumn("log_date", explode(sequence(to_date(logged_at), last_day)))
        .groupBy("log_date")
        .agg(
            F.max("runs").alias("peak_runs"),
            min_by(start_at, struct(-col("runs"), start_at)).alias("peak_at"),
        )
    )
