"""Step attempts, built by pairing each START entry with the next entry for the same run and step."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    lag,
    lit,
    percentile_approx,
    trunc,
    when,
)

from ledgerline.functions.codes import normalize_code_columns
from ledgerline.functions.times import micros_between
from ledgerline.operators.quantiles import exact_median
from ledgerline.operators.timeline import following, running_sum
from ledgerline.plans.logs.runtimes import scan_distinct_entries

PERCENTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
# The rank error of an approximate percentile is at most the attempt count divided by this value.
PERCENTILE_ACCURACY = 1000


def build_attempts(log_df: DataFrame) -> DataFrame:
    """Return one row per START entry, numbered within its run and step, with outcome finished, failed or open."""
    entries_df = normalize_code_columns(log_df, "status").filter(
        "step IS NOT NULL AND status IN ('START', 'END', 'ERROR')"
    )
    logged_at = col("logged_at")
    is_start = col("status") == "START"
    next_status = col("next_status")
    paired_df = scan_distinct_entries(
        entries_df,
        ["run_id", "step"],
        attempt=running_sum(is_start.cast("int")),
        next_status=following(col("status")),
        next_at=following(logged_at),
    )
    return paired_df.filter(is_start).select(
        col("id").alias("start_id"),
        "run_id",
        "step",
        logged_at.alias("started_at"),
        col("attempt").cast("int"),
        when(next_status == "END", "finished")
        .when(next_status == "ERROR", "failed")
        .otherwise("open")
        .alias("outcome"),
        when(next_status != "START", micros_between(logged_at, col("next_at"))).alias(
            "duration_us"
        ),
    )


def get_finished_attempts(log_df: DataFrame) -> DataFrame:
    """Return the attempts that finished successfully."""
    return build_attempts(log_df).filter("outcome = 'finished'")


def compute_monthly_medians(finished_df: DataFrame, slowdown: float) -> DataFrame:
    """Compute exact monthly median durations per step, flagging any above `slowdown` times the previous month's."""
    with_month_df = finished_df.withColumn("month_start", trunc("started_at", "month"))
    medians_df = exact_median(with_month_df, ["step", "month_start"], "duration_us")
    step_window = Window.partitionBy("step").orderBy("month_start")
    is_consecutive = lag("month_start").over(step_window) == add_months(
        "month_start", -1
    )
    return medians_df.select(
        "step",
        "month_start",
        col("count").alias("attempts"),
        col("median").alias("median_us"),
        when(is_consecutive, lag("median").over(step_window)).alias(
            "previous_median_us"
        ),
    ).withColumn(
        "slower",
        coalesce(col("median_us") > col("previous_median_us") * slowdown, lit(False)),
    )


def estimate_percentiles(finished_df: DataFrame) -> DataFrame:
    """Compute approximate duration percentiles per step, using quantile sketches merged across tasks."""
    estimates = percentile_approx(
        "duration_us", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return finished_df.groupBy("step").agg(
        count("*").alias("attempts"),
        *[estimates[i].alias(name) for i, name in enumerate(PERCENTILES)]
    )
