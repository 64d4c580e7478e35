"""Tests for the Bradley-Terry quality classifier."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from ledgerline.llm import jobs
from ledgerline.llm.inputs import read_quality_labels, read_table
from ledgerline.llm.quality import (
    PASS_THRESHOLD,
    fit_quality,
    fit_strengths,
    sample_preference_pairs,
)
from ledgerline.llm.quality_features import text_features
from tests.llm.corpora import random_words, table, with_conflicting_columns

LABELS_SCHEMA = "doc_id long, good boolean"


def make_corrupted_text(seed, noise_rate):
    """Generate deliberately corrupted text by appending symbols to a `noise_rate` fraction of its words."""
    return " ".join(
        word + "$$$" * (i < 100 * noise_rate)
        for i, word in enumerate(random_words(100, seed))
    )


def test_held_out_labels_are_predicted_and_excluded_from_training(spark, sample_dir):
    scores = jobs.quality_scores(spark, sample_dir).toPandas()
    held_out = scores[scores.held_out].merge(
        read_table(spark, sample_dir, "labels").toPandas()
    )
    assert (held_out.predicted == held_out.quality).mean() >= 0.97
    assert (
        scores.score.between(0, 1).all()
        and ((scores.score >= 0.7) == scores.predicted).all()
    )
    assert not set(held_out.doc_id) & {
        row.doc_id for row in read_quality_labels(spark, sample_dir).collect()
    }


def test_model_trained_on_graded_preferences_ranks_unseen_texts(spark):
    rng = random.Random(0)
    noise_rates = [rng.random() for _ in range(100)]
    pairs = [
        sorted(rng.sample(range(100), 2), key=noise_rates.__getitem__)
        for _ in range(400)
    ]
    docs = table(
        spark,
        [
            (doc_id, make_corrupted_text(doc_id, noise_rate))
            for doc_id, noise_rate in enumerate(noise_rates)
        ],
    )
    weights = fit_strengths(
        docs, table(spark, [*pairs, (1, 999), (None, 2)], "winner long, loser long")
    )
    strengths = (
        text_features(
            pa.array(
                [make_corrupted_text(500, noise_level / 5) for noise_level in range(6)]
            )
        )
        @ weights
    )
    assert list(strengths) == sorted(strengths, reverse=True)


def test_preference_pairs_respect_limit_and_prefer_good_documents(spark):
    pairs = sample_preference_pairs(
        spark.range(1000).selectExpr("id AS doc_id", "id % 3 > 0 AS good"), 80
    ).collect()
    assert 60 <= len(pairs) <= 80
    assert all(winner % 3 > 0 and loser % 3 == 0 for winner, loser in pairs)


def test_threshold_is_quantile_of_all_documents_including_edge_cases(spark):
    rows = [(doc_id, make_corrupted_text(doc_id, doc_id % 2)) for doc_id in range(194)]
    rows += [
        rows[0],
        (None, rows[2][1]),
        (200, None),
        (201, ""),
        (202, "x" * 300_000),
        (203, rows[4][1] * 2000),
    ]
    labels = [(doc_id, doc_id % 2 == 0) for doc_id in range(40)] + [
        (0, False),
        (50, None),
        (None, True),
        (999, False),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    model = fit_quality(docs, table(spark, labels, LABELS_SCHEMA), reject_share=0.25)
    scored = docs.select("doc_id", model.score()).collect()
    scores = dict(scored)
    assert sum(score < PASS_THRESHOLD for _, score in scored) == pytest.approx(
        50, abs=4
    )
    assert all(0 <= score <= 1 for _, score in scored) and len(scored) == 200
    assert (
        scores[200] == scores[201]
        and scores[None] == scores[2]
        and scores[203] >= PASS_THRESHOLD
    )
    assert min(scores[doc_id] for doc_id in range(0, 194, 2)) > max(
        scores[doc_id] for doc_id in range(1, 194, 2)
    )


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, None)]])
def test_all_documents_pass_without_negative_examples(spark, rows):
    docs = table(spark, rows)
    model = fit_quality(docs, table(spark, [(1, True)], LABELS_SCHEMA))
    assert docs.where(model.score(col("text")) >= PASS_THRESHOLD).count() == len(rows)


def test_fit_matches_gradient_descent_on_pairwise_loss(spark):
    rng = random.Random(0)
    texts = [make_corrupted_text(doc_id, doc_id / 30) for doc_id in range(30)]
    pairs = [
        sorted(rng.sample(range(30), 2), reverse=rng.random() < 0.2) for _ in range(300)
    ]
    weights = fit_strengths(
        table(spark, enumerate(texts)), table(spark, pairs, "winner long, loser long")
    )
    features = text_features(pa.array(texts))
    feature_diffs = np.array(
        [features[winner] - features[loser] for winner, loser in pairs]
    )
    lipschitz = np.linalg.norm(feature_diffs, 2) ** 2 / len(feature_diffs) / 4 + 1e-4
    expected_weights = lookahead = np.zeros(feature_diffs.shape[1])
    for _ in range(20_000):
        gradient = 1e-4 * lookahead - feature_diffs.T @ np.exp(
            -np.logaddexp(0, feature_diffs @ lookahead)
        ) / len(feature_diffs)
        expected_weights, prev_weights = (
            lookahead - gradient / lipschitz,
            expected_weights,
        )
        lookahead = expected_weights + (1 - 2 * np.sqrt(1e-4 / lipschitz)) * (
            expected_weights - prev_weights
        )
    assert feature_diffs @ weights == pytest.approx(
        feature_diffs @ expected_weights, abs=0.01
    )
