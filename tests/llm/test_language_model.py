"""Tests for the n-gram language model and its distributed count aggregation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerline.llm import check_sql, jobs
from ledgerline.llm.arrays import mix64
from ledgerline.llm.key_totals import compute_key_totals, read_totals
from ledgerline.llm.language_model import score_texts
from ledgerline.sources.scratch import IntermediateStore
from tests.llm.corpora import random_words, table, with_conflicting_columns, tokenize
from tests.tables import assert_equals_sql, to_multiset


def reference_scores(texts, train_mask, order):
    """Score texts token by token with deleted interpolation, using in-memory n-gram counts."""
    doc_ngrams = []
    for text in texts:
        tokens = [" begin"] * (order - 1) + tokenize(text) + [" end"]
        doc_ngrams.append(
            [tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)]
        )

    def count_ngrams(ngrams):
        suffixes = [ngram[-size:] for ngram in ngrams for size in range(1, order + 1)]
        return Counter(suffixes) + Counter((*suffix[:-1], None) for suffix in suffixes)

    train_docs = [
        (ngrams, count_ngrams(ngrams))
        for ngrams, is_train in zip(doc_ngrams, train_mask)
        if is_train
    ]
    counts = count_ngrams([ngram for ngrams, _ in train_docs for ngram in ngrams])
    weights = []
    uniform = 1 / sum(len(ngram) == 1 for ngram in counts)

    def estimate_likelihood(ngram, deleted_counts):
        context_count = (
            counts[(*ngram[:-1], None)] - deleted_counts[(*ngram[:-1], None)]
        )
        return (counts[ngram] - deleted_counts[ngram]) / max(
            context_count, 1
        ), context_count.bit_length()

    def interpolate(ngram, deleted_counts):
        probability = uniform
        for size, bucket_weights in enumerate(weights, 1):
            likelihood, bucket = estimate_likelihood(ngram[-size:], deleted_counts)
            weight = bucket_weights[
                max(
                    fitted_bucket
                    for fitted_bucket in bucket_weights
                    if fitted_bucket <= bucket
                )
            ]
            probability = weight * likelihood + (1 - weight) * probability
        return probability

    for size in range(1, order + 1):
        held_out = defaultdict(list)
        for ngrams, doc_counts in train_docs:
            for ngram in ngrams:
                likelihood, bucket = estimate_likelihood(ngram[-size:], doc_counts)
                held_out[bucket].append((likelihood, interpolate(ngram, doc_counts)))
        bucket_weights = {}
        for bucket, pairs in held_out.items():
            (p_higher, p_lower), weight = np.array(pairs).T, 0.5
            for _ in range(1000):
                weight = (
                    (
                        weight * p_higher / (weight * p_higher + (1 - weight) * p_lower)
                    ).sum()
                    + 1
                ) / (len(pairs) + 2)
            bucket_weights[bucket] = weight
        weights.append(bucket_weights | {0: 0})
    return [
        sum(math.log10(interpolate(ngram, Counter())) for ngram in ngrams)
        for ngrams in doc_ngrams
    ]


def test_unigram_baseline_matches_sql_and_model_outperforms_it(spark, sample_dir):
    result = jobs.language_model_scores(spark, sample_dir)
    rows = result.collect()
    held_out = [
        row.doc_id for row in rows if zlib.crc32(str(row.doc_id).encode()) % 10 == 0
    ]
    assert held_out == [row.doc_id for row in rows if row.held_out]
    sql = f"CREATE TABLE held_out AS SELECT unnest({held_out}) AS doc_id; {check_sql.UNIGRAM_SCORES_SQL}"
    baseline = result.withColumn("base_score", F.round("base_score", 4)).drop(
        "held_out", "score"
    )
    assert assert_equals_sql(baseline, sample_dir, sql)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_scores_match_reference_model_with_edge_case_rows(spark):
    rng = random.Random(0)
    vocabulary = random_words(60, 0)
    transitions = {word: rng.sample(vocabulary, 4) for word in vocabulary}

    def generate_text(length):
        words = [rng.choice(vocabulary)]
        while len(words) < length:
            words.append(
                rng.choice(transitions[words[-1]] if rng.random() < 0.9 else vocabulary)
            )
        return " ".join(words)

    rows = [
        (doc_id, generate_text(rng.randint(1, 80)), doc_id % 5 > 0)
        for doc_id in range(100)
    ]
    rows += [
        rows[1],
        (None, rows[2][1].upper(), True),
        (101, None, True),
        (102, " \n", False),
        (103, "É unseen", None),
    ]
    rows += [
        (104, generate_text(20_000), False),
        (105, " ".join(reversed(rows[0][1].split())), False),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string, learn boolean")
    )
    result = score_texts(docs, col("learn")).collect()
    assert to_multiset(row[:3] for row in result) == to_multiset(
        (i, not is_train, len(tokenize(text)) + 1) for i, text, is_train in rows
    )
    ids, texts, train_mask = zip(*rows)
    scores = {row.doc_id: row.score for row in result}
    assert [scores[doc_id] for doc_id in ids] == pytest.approx(
        reference_scores(texts, train_mask, 3), rel=0.01
    )
    assert scores[105] < scores[0]


@pytest.mark.parametrize("rows", [[], [(1, "a b")]])
def test_scores_are_zero_without_training_data(spark, rows):
    assert to_multiset(score_texts(table(spark, rows), lit(False), 2)) == to_multiset(
        (1, True, 3, 0, 0, 0, 0) for _ in rows
    )


def test_multi_stage_key_totals_match_local_counts(spark):
    def count_keys(row):
        values = np.random.default_rng(row["block"]).zipf(1.3, 300).astype(np.uint64)
        return np.unique(mix64(values), return_counts=True)

    expected = Counter()
    for block in range(20):
        expected.update(dict(zip(*count_keys({"block": block}))))
    with IntermediateStore() as store:
        blocks = spark.range(20).toDF("block")
        result = compute_key_totals(
            blocks, count_keys, 6000, store, keys_per_task=200, fan_out_bits=2
        ).toArrow()
    assert len(result) <= 20 * 4
    for block in range(20):
        totals = read_totals(result.filter(result["block"].to_numpy() == block))
        assert totals.tolist() == [
            expected[key] for key in count_keys({"block": block})[0]
        ]
