"""Anomaly detection for batch runs.

Baselines for step transitions, retry rates and durations are learned from the log itself. Scores use a log10 scale,
so 3 means about a thousand times rarer than normal. A run's retry and duration scores are the maximum over its
attempts. Its order score is the sum over its rare transitions, so out-of-order steps, which affect several
transitions, score higher than a single missing log entry.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    log10,
    lower,
    max_by,
    percentile_approx,
    struct,
    trim,
    when,
)

from ledgerline.functions.codes import true_condition_names
from ledgerline.operators.joins import lookup_join
from ledgerline.operators.timeline import Timeline, following
from ledgerline.plans.logs.attempts import build_attempts
from ledgerline.plans.logs.forecast import log_seconds
from ledgerline.sources.scratch import materialize

ANOMALY_TYPES = ("order", "retry", "duration")
# Lower bound on the spread of a step's log duration, so that low-variance steps tolerate some jitter.
_MIN_SPREAD = 0.1
# A transition is rare if it is at least this many times less frequent than a typical transition from the same step.
_RARE_TRANSITION_FACTOR = 10


def score_runs(log_df: DataFrame, threshold: float) -> DataFrame:
    """Return each run's three anomaly scores, top-scoring step, and the anomaly types that reach `threshold`."""
    attempts_df = materialize(
        build_attempts(log_df.withColumn("step", lower(trim("step"))))
    )
    timeline = Timeline.fit(attempts_df, ["run_id"], ["started_at", "start_id"])
    # Wrap `next_step` in a struct so that the null after a run's last step still matches as a join key.
    transitions_df = timeline.scan(
        attempts_df, next_step=following(col("step"))
    ).withColumn("successor", struct("next_step"))
    baselines_df = materialize(
        lookup_join(
            _compute_transition_rarity(transitions_df),
            _compute_step_baselines(attempts_df),
            ["step"],
        )
    )
    scored_df = lookup_join(
        transitions_df, baselines_df, ["step", "successor"]
    ).withColumns(_attempt_score_columns())

    score_cols = [f"{anomaly_type}_score" for anomaly_type in ANOMALY_TYPES]
    run_scores_df = scored_df.groupBy("run_id").agg(
        count("*").alias("attempts"),
        count_if(col("attempt") > 1).alias("retries"),
        *[
            F.round(agg(name), 3).alias(name)
            for agg, name in zip((F.sum, F.max, F.max), score_cols, strict=True)
        ],
        max_by("step", struct(greatest(*score_cols), "start_id")).alias("suspect_step"),
    )
    reasons = {
        anomaly_type: col(f"{anomaly_type}_score") >= threshold
        for anomaly_type in ANOMALY_TYPES
    }
    return (
        log_df.select("run_id")
        .distinct()
        .join(run_scores_df, "run_id", "left")
        .fillna(0)
        .withColumn("score", greatest(*score_cols))
        .withColumn(
            "reasons",
            array_join(
                true_condition_names({**reasons, "no_start": col("attempts") == 0}), ","
            ),
        )
        .withColumn("unusual", col("reasons") != "")
    )


def _compute_transition_rarity(transitions_df: DataFrame) -> DataFrame:
    """Compute rarity as the step's frequency-weighted mean transition count divided by each transition's count."""
    counts_df = transitions_df.groupBy("step", "successor").agg(
        count("*").cast("double").alias("uses")
    )
    typical_df = counts_df.groupBy("step").agg(
        expr("sum(uses * uses) / sum(uses) AS typical_uses")
    )
    return lookup_join(counts_df, typical_df, ["step"]).selectExpr(
        "step", "successor", "typical_uses / uses AS rarity"
    )


def _compute_step_baselines(attempts_df: DataFrame) -> DataFrame:
    quartiles = percentile_approx(
        when(col("outcome") == "finished", log_seconds()), [0.25, 0.5, 0.75]
    )
    return attempts_df.groupBy("step").agg(
        ((count_if(col("attempt") > 1) + 1) / (count("*") + 2)).alias("retry_rate"),
        quartiles[1].alias("centre"),
        greatest(
            (quartiles[2] - quartiles[0]) / (2 * math.log(2)), lit(_MIN_SPREAD)
        ).alias("spread"),
    )


def _attempt_score_columns() -> dict[str, Column]:
    # Assume log durations follow a Laplace distribution, whose tails are heavy enough for batch workloads.
    duration_score = F.abs(log_seconds() - col("centre")) / col("spread") / math.log(10)
    is_out_of_order = (col("rarity") >= _RARE_TRANSITION_FACTOR) & expr(
        "next_step IS DISTINCT FROM step"
    )
    return {
        "order_score": when(is_out_of_order, log10("rarity")).otherwise(0.0),
        "retry_score": (col("attempt") - 1) * log10(1 / col("retry_rate")),
        "duration_score": when(col("outcome") == "finished", duration_score).otherwise(
            0.0
        ),
    }
