"""Step duration forecasting model.

Log duration is modelled as a sum of effects: an intercept, the step, the hour of day, and the step's recent drift.
Effects are fitted sequentially, each as the median of the remaining residuals, so they are robust to outliers such as
hung steps. The model is a table (`factor`, `level`, `effect`); unseen levels have an effect of zero.
"""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expm1,
    greatest,
    hour,
    lit,
    log1p,
    lower,
    percentile_approx,
    trim,
)

from ledgerline.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    timestamp_literal,
)
from ledgerline.sources.scratch import materialize

DRIFT_DAYS = 30
# An effect fitted on n attempts is scaled by n / (n + shrinkage), which shrinks rare levels towards zero.
_SHRINKAGE = {"step": 0.25, "hour": 5.0, "drift": 5.0}


def log_seconds() -> Column:
    """Return the log-transformed duration used by the model: ln(1 + seconds)."""
    return log1p(col("duration_us") / MICROS_PER_SECOND)


def fit(finished_df: DataFrame, cutoff: date) -> DataFrame:
    """Fit the model on attempts that ended before `cutoff`."""
    ended_before_cutoff = col("duration_us") < micros_between(
        col("started_at"), timestamp_literal(cutoff)
    )
    train_df = finished_df.filter(ended_before_cutoff).withColumn(
        "residual", log_seconds()
    )
    median_residual = percentile_approx("residual", 0.5, 1000)
    intercept = train_df.agg(median_residual).first()[0] or 0.0
    effect_dfs = [
        train_df.sparkSession.sql("SELECT 'base' AS factor, '' AS level").withColumn(
            "effect", lit(intercept)
        )
    ]
    train_df = train_df.withColumn("residual", col("residual") - intercept)
    for factor, level in _effect_level_columns().items():
        is_recent = col("started_at") >= timestamp_literal(
            cutoff - timedelta(days=DRIFT_DAYS)
        )
        shrunk_effect = median_residual * count("*") / (count("*") + _SHRINKAGE[factor])
        by_level = (
            train_df.filter(is_recent) if factor == "drift" else train_df
        ).groupBy(level.alias("level"))
        effect_dfs.append(
            materialize(
                by_level.agg(lit(factor).alias("factor"), shrunk_effect.alias("effect"))
            )
        )
        train_df = _add_effect(train_df, effect_dfs[-1], level, "residual", -1)
    return reduce(DataFrame.unionByName, effect_dfs)


def predict(model_df: DataFrame, attempts_df: DataFrame) -> DataFrame:
    """Add a `predicted_us` column, using only `step` and `started_at` as features."""
    estimates_df = attempts_df.withColumn(
        "estimate", model_df.filter("factor = 'base'").agg(F.max("effect")).scalar()
    )
    for factor, level in _effect_level_columns().items():
        estimates_df = _add_effect(
            estimates_df, model_df.filter(col("factor") == factor), level, "estimate", 1
        )
    predicted_us = greatest(expm1("estimate") * MICROS_PER_SECOND, lit(1.0))
    return estimates_df.select(*attempts_df.columns, predicted_us.alias("predicted_us"))


def _effect_level_columns() -> dict[str, Column]:
    step = lower(trim("step"))
    return {"step": step, "hour": hour("started_at").cast("string"), "drift": step}


def _add_effect(
    df: DataFrame, effects_df: DataFrame, level: Column, total_col: str, sign: int
) -> DataFrame:
    joined_df = df.withColumn("level", level).join(
        effects_df.select("level", "effect"), "level", "left"
    )
    return joined_df.withColumn(
        total_col, col(total_col) + sign * coalesce("effect", lit(0.0))
    ).drop("level", "effect")
