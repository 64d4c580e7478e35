"""Entry points for the log jobs. Each job reads `step_log` from `data_dir` and returns a DataFrame."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerline.functions.times import timestamp_literal
from ledgerline.plans.logs import anomalies, attempts, forecast, runtimes
from ledgerline.plans.logs.runtimes import LOCAL_ZONE
from ledgerline.sources.inputs import read_input
from ledgerline.sources.scratch import materialize
from ledgerline.sources.tables import publish


def step_runtimes(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = datetime(2021, 7, 9, 2, 51, 5),
    end: datetime = datetime(2021, 7, 9, 15, 44, 19),
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Report the time from each entry to the next within a local time range; the last entry shows the total."""
    return runtimes.build_runtime_report(
        runtimes.filter_by_local_time(_read_step_log(spark, data_dir), start, end, zone)
    )


def log_entry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's sequence number, gap and elapsed time in global log order."""
    return runtimes.compute_entry_gaps(_read_step_log(spark, data_dir))


def run_summaries(
    spark: SparkSession, data_dir: str, *, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Summarize each run's local start time, total duration, error count and longest gap between entries."""
    return runtimes.summarize_runs(_read_step_log(spark, data_dir), zone)


def peak_concurrent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent runs per day."""
    return runtimes.compute_daily_peak_concurrency(_read_step_log(spark, data_dir))


def step_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each step attempt with its outcome and duration, exposing retries and missing END entries."""
    return attempts.build_attempts(_read_step_log(spark, data_dir))


def step_runtime_regressions(
    spark: SparkSession, data_dir: str, *, slowdown: float = 1.5
) -> DataFrame:
    """Compute monthly median durations per step and flag runtime regressions."""
    return attempts.compute_monthly_medians(
        attempts.get_finished_attempts(_read_step_log(spark, data_dir)), slowdown
    )


def approx_runtime_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each step's median, 95th and 99th percentile duration."""
    return attempts.estimate_percentiles(
        attempts.get_finished_attempts(_read_step_log(spark, data_dir))
    )


def step_runtime_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2021, 10, 1),
    model_table: str | None = None,
) -> DataFrame:
    """Fit and save a duration model on attempts before `cutoff`, then predict those that start on or after it."""
    finished_df = materialize(
        attempts.get_finished_attempts(_read_step_log(spark, data_dir))
    )
    model_df = publish(forecast.fit(finished_df, cutoff), model_table)
    predictions_df = forecast.predict(
        model_df, finished_df.filter(col("started_at") >= timestamp_literal(cutoff))
    )
    return predictions_df.select(
        "start_id", "step", col("duration_us").alias("actual_us"), "predicted_us"
    )


def unusual_batch_runs(
    spark: SparkSession, data_dir: str, *, threshold: float = 3.0
) -> DataFrame:
    """Score every run on step order, retries and durations, and flag anomalous runs."""
    return anomalies.score_runs(_read_step_log(spark, data_dir), threshold)


def _read_step_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "step_log")
