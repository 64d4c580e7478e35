"""Tests for collocation mining against a brute-force reference."""

import logging
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from ledgerline.llm import check_sql, jobs
from ledgerline.llm.collocations import PhraseRule, association_score, mine_collocations
from tests.llm.corpora import random_words, table, with_conflicting_columns
from tests.tables import assert_equals_sql, to_multiset

DOCS_SCHEMA = "doc_id long, lang string, text string"


def extract_ngrams(words, max_length):
    return [
        words[i:j]
        for i in range(len(words))
        for j in range(i + 1, min(i + max_length, len(words)) + 1)
    ]


def brute_force_collocations(rows, rule):
    counts_by_lang = defaultdict(Counter)
    for _, lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^ \t]+", segment))
            counts_by_lang["und" if lang is None else lang].update(
                extract_ngrams(words, rule.max_words)
            )
    for lang, freq in counts_by_lang.items():
        total_words = sum(count for words, count in freq.items() if len(words) == 1)
        candidates = {
            words
            for words, count in freq.items()
            if len(words) > 1 and count >= rule.min_count
        }
        subsumed = {
            subphrase
            for words in candidates
            for subphrase in extract_ngrams(words, len(words) - 1)
            if 100 * freq[words] >= rule.absorbed_percent * freq[subphrase]
        }
        scored = []
        for words in candidates - subsumed:
            score, k = min(
                (
                    1000
                    * freq[words]
                    * total_words
                    // (freq[words[:k]] * freq[words[k:]]),
                    k,
                )
                for k in range(1, len(words))
            )
            scored.append(
                (
                    " ".join(words),
                    freq[words],
                    freq[words[:k]],
                    freq[words[k:]],
                    total_words,
                    score,
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row) for rank, row in enumerate(scored[: rule.top], 1)
        )


def make_collocation_corpus():
    """Yield synthetic documents with recurring phrases, distributed unevenly across languages."""
    rng = random.Random(0)
    words = [*random_words(30, 0), "É", "é", "a\xa0b", "￮", "😀", "Up", "up"]
    phrases = [rng.sample(words, rng.randint(1, 7)) for _ in range(25)] + [
        [word] for word in words
    ] * 2
    phrases += [random_words(rng.randint(2, 6), seed) for seed in range(1, 8)]
    for doc_id in range(150):
        text = "".join(
            word + rng.choice([" "] * 30 + ["\t ", *".,;:!?\n\v\f\r"])
            for phrase in rng.choices(phrases, k=25)
            for word in phrase
        )
        yield doc_id, rng.choice(["en", "en", "en", "", None, "und"]), text


def test_job_matches_reference_sql(spark, sample_dir):
    assert assert_equals_sql(
        jobs.phrase_collocations(spark, sample_dir),
        sample_dir,
        check_sql.PHRASE_COLLOCATIONS_SQL,
    )


@pytest.mark.parametrize(
    ("rule", "width"), [(PhraseRule(40, 4), 2**18), (PhraseRule(25, 6, 3, 60), 150)]
)
def test_collocations_match_brute_force(spark, rule, width):
    rows = list(make_collocation_corpus())
    expected = to_multiset(brute_force_collocations(rows, rule))
    assert (
        to_multiset(mine_collocations(table(spark, rows, DOCS_SCHEMA), rule, width))
        == expected
        and len(expected) > 2 * rule.top
    )


def test_prunes_common_words_but_keeps_ties(spark, caplog):
    rng = random.Random(0)
    common_words = random_words(50, 0)
    rows = [
        (doc_id, "en", " ".join(rng.choices(common_words, k=400)))
        for doc_id in range(50)
    ]
    rows += [(0, "en", "w x. y z. a b c d")] * 3
    rule = PhraseRule(2, 3)
    with caplog.at_level(logging.INFO, "ledgerline"):
        result = sorted(
            mine_collocations(table(spark, rows, DOCS_SCHEMA), rule).collect()
        )
    assert result == list(brute_force_collocations(rows, rule)) and [
        row.phrase for row in result
    ] == ["a b c d", "w x"]
    pass_stats = [
        record.args for record in caplog.records if record.name.startswith("ledgerline")
    ]
    assert sum(num_selected for num_selected, _ in pass_stats) < pass_stats[0][1]


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**13 + 7
    total_words = 9 * 10**14 + 1
    left_count = 10**13 + 9
    right_count = 3 * 10**13 + 1
    score = (
        spark.range(1)
        .select(
            association_score(
                *map(lit, (phrase_count, total_words, left_count, right_count))
            )
        )
        .first()[0]
    )
    assert score == 1000 * phrase_count * total_words // (left_count * right_count)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "en", ""),
        (3, "en", " . "),
        (4, "xx", "ha " * 300_000),
        (5, "en", "z" * 500_000),
    ]
    rows += [
        (None, "en", "New York"),
        (6, "en", "new york"),
        (6, "en", "new york"),
        (7, "en", "new"),
    ]
    docs = with_conflicting_columns(table(spark, rows, DOCS_SCHEMA)).selectExpr(
        "*", "1 AS n", "2 AS word", "3 AS phrase", "4 AS key"
    )
    rule = PhraseRule(min_count=3, max_words=3)
    result = mine_collocations(docs, rule)
    assert (
        to_multiset(result) == to_multiset(brute_force_collocations(rows, rule))
        and result.count() == 3
    )
    assert {
        dtype for name, dtype in result.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, "en", "too rare")]])
def test_returns_empty_without_frequent_phrases(spark, rows):
    assert mine_collocations(table(spark, rows, DOCS_SCHEMA)).collect() == []
