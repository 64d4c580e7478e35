"""A document quality classifier trained on pairwise preferences (Bradley and Terry, 1952).

A document's strength is a weighted sum of its features, and one document is preferred to another with
probability `sigmoid(strength - other strength)`. The weights are learned from a bounded sample of pairs. The
rejection threshold is a quantile of the strengths of all documents.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ledgerline.llm.arrays import to_list_array
from ledgerline.llm.corpus import (
    select_id_and_text,
    repartition_small_input,
    make_text_udf,
    filter_by_ids,
)
from ledgerline.llm.quality_features import text_features
from ledgerline.operators.joins import lookup_join
from ledgerline.sources.scratch import IntermediateStore

PASS_THRESHOLD = 0.7

_PAIRING_ROUNDS = 8
_L2_PENALTY = 1e-4
_NEWTON_STEPS = 50
# Strengths are clipped to +/-128 and binned in steps of 1/256, so the histogram has at most 65,537 rows.
_STEPS_PER_UNIT = 256
_MAX_ABS_STRENGTH = 128


@dataclass(frozen=True)
class QualityModel:
    """The feature weights and the minimum strength required to pass."""

    weights: np.ndarray
    threshold: float

    def score(self, text: Column | str = "text") -> Column:
        """Return a score from 0 to 1 that increases with strength and equals `PASS_THRESHOLD` at `threshold`."""
        margin = (
            strength(self.weights, text)
            - self.threshold
            + math.log(PASS_THRESHOLD / (1 - PASS_THRESHOLD))
        )
        return 1 / (1 + exp(-margin))


def strength(weights: np.ndarray, text: Column | str = "text") -> Column:
    """Compute the Bradley-Terry strength of the full text."""
    return make_text_udf(
        lambda texts: pa.array((text_features(texts) * weights).sum(axis=1)), "double"
    )(text)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = 10_000,
) -> QualityModel:
    """Fit a quality classifier from `labels`, which has a `doc_id` and a boolean `good` column.

    The weights are fitted on at most `max_pairs` pairs of a good and a bad document. The threshold is the
    `reject_share` quantile of all documents' strengths. `reject_share` defaults to the expected fraction of bad
    documents in the corpus, estimated by calibrating strength against all labelled documents.

    Null text is scored as an empty string, and texts are never truncated. Documents of equal strength pass or fail
    together. Duplicate documents each count towards the quantile. Null labels, conflicting labels, labels with no
    matching document and extra columns are ignored. Unless both classes are present (e.g. with empty tables), the
    weights are zero and every document passes.
    """
    docs = repartition_small_input(select_id_and_text(docs))
    consistent_labels = (
        labels.groupBy("doc_id")
        .agg(F.min("good").alias("good"), F.max("good").alias("best"))
        .filter("good = best")
    )
    with IntermediateStore() as intermediates:
        labels = intermediates.store(
            consistent_labels.join(docs, "doc_id", "left_semi").select("doc_id", "good")
        )
        weights = fit_strengths(
            docs, sample_preference_pairs(labels, max_pairs), max_pairs
        )
        if not weights.any():
            return QualityModel(weights, -1 / _STEPS_PER_UNIT)
        strength_bin = F.round(
            least(
                greatest(strength(weights), lit(-_MAX_ABS_STRENGTH)),
                lit(_MAX_ABS_STRENGTH),
            )
            * _STEPS_PER_UNIT
        )
        binned_docs = lookup_join(
            docs.select("doc_id", strength_bin.alias("level")), labels, ["doc_id"]
        )
        histogram = binned_docs.groupBy("level").agg(
            count("*"), count_if("good"), count_if(~col("good"))
        )
        strengths, doc_counts, good_counts, bad_counts = np.array(
            sorted(histogram.collect()), float
        ).T
    strengths /= _STEPS_PER_UNIT
    if reject_share is None:
        reject_share = np.average(
            1 - _platt_scale(strengths, good_counts, bad_counts), weights=doc_counts
        )
    return QualityModel(weights, _quantile(strengths, doc_counts, reject_share))


def sample_preference_pairs(labels: DataFrame, max_pairs: int) -> DataFrame:
    """Sample at most `max_pairs` pairs of a good document (`winner`) and a bad one (`loser`).

    Each round hashes the documents into buckets and samples one good and one bad document from each bucket.
    """
    num_good, num_bad = labels.select(count_if("good"), count_if(~col("good"))).first()
    num_buckets = max(1, min(num_good, num_bad, max_pairs // _PAIRING_ROUNDS))
    exploded = labels.withColumn(
        "round", explode(sequence(lit(1), lit(min(_PAIRING_ROUNDS, max_pairs))))
    )
    sample_hash = xxhash64("round", "doc_id")
    pairs = exploded.groupBy("round", pmod(sample_hash, lit(num_buckets))).agg(
        min_by("doc_id", when(col("good"), sample_hash)).alias("winner"),
        min_by("doc_id", when(~col("good"), sample_hash)).alias("loser"),
    )
    return pairs.select("winner", "loser").dropna()


def fit_strengths(
    docs: DataFrame, pairs: DataFrame, max_pairs: int = 10_000
) -> np.ndarray:
    """Fit Bradley-Terry feature weights to `pairs`, whose `winner` and `loser` columns are ids in `docs`.

    The pairs may come from `sample_preference_pairs` or from raters. At most `max_pairs` are used, sampled by hash,
    and pairs that reference a missing document are ignored.
    """
    with IntermediateStore() as intermediates:
        sample = (
            pairs.select("winner", "loser")
            .dropna()
            .orderBy(xxhash64("winner", "loser"))
            .limit(max_pairs)
        )
        sample = intermediates.store(sample)
        sampled_docs = filter_by_ids(
            select_id_and_text(docs),
            sample.selectExpr("stack(2, winner, loser)"),
            2 * max_pairs,
        )
        features_udf = make_text_udf(
            lambda texts: to_list_array(text_features(texts).astype(np.float32)),
            "array<float>",
        )
        features_by_doc = sampled_docs.select(
            "doc_id", features_udf("text").alias("features")
        ).groupBy("doc_id")
        table = features_by_doc.agg(F.max("features").alias("features")).toArrow()
        id_pairs = sorted(sample.collect())
    num_features = text_features(pa.array([""])).shape[1]
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    row_by_id = {doc_id: i for i, doc_id in enumerate(table["doc_id"].to_pylist())}
    winners, losers = (
        np.array(
            [
                (row_by_id[a], row_by_id[b])
                for a, b in id_pairs
                if a in row_by_id and b in row_by_id
            ],
            int,
        )
        .reshape(-1, 2)
        .T
    )
    differences = (features[winners] - features[losers]).astype(float)
    wins = np.ones(len(differences))
    return _fit_logistic(
        differences, wins, wins, _L2_PENALTY * max(len(differences), 1)
    )


def _fit_logistic(
    inputs: np.ndarray, successes: np.ndarray, trials: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L2-regularised logistic regression using Newton's method with backtracking line search."""

    def loss(candidate: np.ndarray) -> float:
        margins = inputs @ candidate
        return (
            trials @ np.logaddexp(0, margins)
            - successes @ margins
            + penalty * (candidate @ candidate) / 2
        )

    weights = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (trials * probs - successes) + penalty * weights
        hessian = (
            inputs.T * (trials * probs * (1 - probs))
        ) @ inputs + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < 1e-10:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def _platt_scale(
    strengths: np.ndarray, good_counts: np.ndarray, bad_counts: np.ndarray
) -> np.ndarray:
    """Estimate from label counts the probability that a document of each strength is good (Platt, 1999)."""
    inputs = np.column_stack(
        [
            strengths - np.average(strengths, weights=good_counts + bad_counts),
            np.ones(len(strengths)),
        ]
    )
    return _sigmoid(
        inputs @ _fit_logistic(inputs, good_counts, good_counts + bad_counts, 1e-3)
    )


def _quantile(strengths: np.ndarray, doc_counts: np.ndarray, fraction: float) -> float:
    """Return the midpoint between adjacent strengths that has closest to `fraction` of the documents below it."""
    cumulative_counts = np.concatenate([[0], np.cumsum(doc_counts)])
    padded = np.concatenate([strengths[:1] - 1, strengths, strengths[-1:] + 1])
    split_idx = np.abs(cumulative_counts - fraction * cumulative_counts[-1]).argmin()
    return float(padded[split_idx] + padded[split_idx + 1]) / 2


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
