"""Predict which stopped households will be reinstated soon, so that their letters can be deferred."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    datediff,
    expr,
    lit,
    log2,
    make_dt_interval,
    signum,
)

from ledgerline.operators.as_of import join_next_occurrence
from ledgerline.operators.joins import lookup_join
from ledgerline.operators.timeline import Timeline, running_sum
from ledgerline.plans.enrolment.extracts import RESUME, STOP_KINDS, is_household_event
from ledgerline.sources.storage import Storage

_CODE_COLUMNS = ("kind", "category", "reason", "family_ind")
_FEATURE_COLUMNS = (*_CODE_COLUMNS, "lateness", "earlier_stops", "earlier_resumes")


def build_labelled_stops(events: DataFrame, within_days: int) -> DataFrame:
    """Build features for each household stop event, labelled by whether a resume took effect within `within_days`.

    The features are the stop's own codes, its recording delay, and counts of previously recorded events.
    """
    household_events = events.filter(
        is_household_event() & col("kind").isin(RESUME, *STOP_KINDS)
    )
    distinct_events = household_events.select(
        "row_id", "subscriber_id", "eff_at", "recorded_at", *_CODE_COLUMNS
    ).distinct()
    is_resume = col("kind") == RESUME
    event_counts = distinct_events.groupBy("subscriber_id", "recorded_at").agg(
        count_if(~is_resume).alias("stops"), count_if(is_resume).alias("resumes")
    )
    running_counts = Timeline.fit(
        household_events, ["subscriber_id"], ["recorded_at"]
    ).scan(
        event_counts,
        stops_so_far=running_sum(col("stops")),
        resumes_so_far=running_sum(col("resumes")),
    )
    stops = lookup_join(
        distinct_events.filter(~is_resume),
        running_counts,
        ["subscriber_id", "recorded_at"],
        "inner",
    ).select(
        "row_id",
        "subscriber_id",
        "eff_at",
        *[coalesce(name, lit("missing")).alias(name) for name in _CODE_COLUMNS],
        _log2_bucket(datediff("recorded_at", "eff_at") / 7).alias("lateness"),
        _log2_bucket(expr("stops_so_far - stops")).alias("earlier_stops"),
        _log2_bucket(expr("resumes_so_far - resumes")).alias("earlier_resumes"),
    )
    with_next_resume = join_next_occurrence(
        stops,
        household_events.filter(is_resume),
        ["subscriber_id"],
        "eff_at",
        "resumed_at",
    )
    is_reinstated = col("resumed_at") <= col("eff_at") + make_dt_interval(
        lit(within_days)
    )
    return with_next_resume.withColumn(
        "reinstated", coalesce(is_reinstated, lit(False))
    ).drop("resumed_at")


def fit(stops: DataFrame) -> LogisticRegressionModel:
    """Fit a regularised logistic regression. Features are hashed, so unseen codes do not require retraining."""
    # Laplace smoothing: add one featureless example per class so the fit is defined even with few or no stops.
    prior = stops.sparkSession.sql("SELECT explode(array(true, false)) AS reinstated")
    training_data = stops.select("reinstated", *_FEATURE_COLUMNS).unionByName(
        prior, allowMissingColumns=True
    )
    classifier = LogisticRegression(
        family="binomial", regParam=0.01, standardization=False, maxIter=30, tol=1e-4
    )
    return classifier.fit(
        _hash_features(training_data).withColumn(
            "label", col("reinstated").cast("double")
        )
    )


def save_model_version(
    spark: SparkSession, model: LogisticRegressionModel, model_dir: str
) -> str:
    """Save the model as the next numbered version in `model_dir` and return its path."""
    version = max(map(int, Storage(spark, model_dir).glob("[0-9]" * 8)), default=0) + 1
    model.save(path := f"{model_dir}/{version:08d}")
    return path


def score(model_path: str, stops: DataFrame) -> DataFrame:
    """Score each stop event with a saved model, adding its reinstatement `probability`."""
    predictions = LogisticRegressionModel.load(model_path).transform(
        _hash_features(stops)
    )
    return predictions.select(
        *stops.columns, vector_to_array(col("probability"))[1].alias("probability")
    )


def _hash_features(stops: DataFrame) -> DataFrame:
    return FeatureHasher(
        inputCols=list(_FEATURE_COLUMNS), outputCol="features", numFeatures=2048
    ).transform(stops)


def _log2_bucket(value: Column) -> Column:
    """Bin a number into categorical log2 buckets: 0, 1, 2-3, 4-7 and so on, mirrored for negative values."""
    return (signum(value) * ceil(log2(F.abs(value) + 1))).cast("int").cast("string")
