"""Tests for language identification by cross-parsing."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.llm import jobs
from ledgerline.llm.inputs import read_table
from ledgerline.llm.language_id import LanguageModel, fit_languages
from ledgerline.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import random_words, table, with_conflicting_columns

LABELLED_SCHEMA = "lang string, text string"
ENGLISH = "the weather is fine and the water is warm"
GREEK = "ο καιρός είναι καλός και το νερό ζεστό"


def greedy_phrases(text, sample):
    num_phrases, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


@settings(deadline=None)
@given(
    st.text("abc", min_size=1, max_size=60),
    st.lists(st.text("abcd", max_size=40), min_size=1),
)
def test_automaton_parse_matches_naive_substring_search(sample, texts):
    model = LanguageModel(["x"], [SuffixAutomaton.of(sample.encode())], np.ones(1))
    assert model.count_phrases(pa.array(texts))[:, 0].tolist() == [
        greedy_phrases(text, sample) for text in texts
    ]


def test_held_out_accuracy(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    rows = jobs.document_languages(spark, sample_dir).join(docs, "doc_id").collect()
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_edge_case_rows(spark):
    training = [("en", ENGLISH)] * 50 + [
        ("twin", ENGLISH),
        ("el", GREEK),
        (None, "xyz"),
        ("no", None),
        ("nb", "123"),
    ]
    model = fit_languages(
        with_conflicting_columns(table(spark, training, LABELLED_SCHEMA))
    )
    assert model.languages == ["el", "en", "twin"]
    cases = [
        ("und", None),
        ("und", ""),
        ("und", "12 + 3 € ²"),
        ("el", "ΤΟ ΝΕΡΌ"),
        ("en", "warm"),
        ("en", "warm"),
    ]
    cases += [("el", ENGLISH * 10_000 + GREEK * 20_000)]
    rows = (
        with_conflicting_columns(table(spark, cases, LABELLED_SCHEMA))
        .select("lang", model.predict().alias("guess"))
        .collect()
    )
    assert [row.guess.lang for row in rows] == [row.lang for row in rows] and len(
        rows
    ) == len(cases)
    assert all((row.guess.score == 0) == (row.lang == "und") for row in rows)


def test_predicts_undetermined_without_training_data(spark):
    model = fit_languages(table(spark, [], LABELLED_SCHEMA))
    assert table(spark, [(1, ENGLISH)]).select(model.predict()).first()[0] == ("und", 0)
    assert table(spark, []).select(model.predict()).collect() == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 "):
        fit_languages(
            table(spark, [("en", ENGLISH), ("el", GREEK)], LABELLED_SCHEMA),
            max_languages=1,
        )


def test_phrase_can_span_multiple_segments():
    sample, other = (" ".join(random_words(900, seed)) for seed in (0, 1))
    sample += " " + "ab" * 150 + "c" * 7
    texts = [
        sample,
        other,
        other[:3000] + sample + other,
        "ab" * 4000,
        "c" * 6000,
        sample[:1024],
        sample[:2048],
    ]
    model = LanguageModel(["x"], [SuffixAutomaton.of(sample.encode())], np.ones(1))
    counts = model.count_phrases(pa.array(texts))[:, 0].tolist()
    assert counts == [greedy_phrases(text, sample) for text in texts] and counts[0] == 1


def test_fit_uses_all_letters_within_budget_and_predictions_match_naive_parse(spark):
    samples = {"el": GREEK, "xx": " ".join(random_words(1000, 0))}
    model = fit_languages(
        table(
            spark,
            [(lang, f"{text} {'7' * 9000}") for lang, text in samples.items()],
            LABELLED_SCHEMA,
        )
    )
    bits = np.array([np.log2(len(text.encode()) + 1) + 8 for text in samples.values()])
    assert model.languages == list(samples) and model.phrase_bits == pytest.approx(bits)
    texts = [samples["xx"], "το νερό", "ko το", " ".join(random_words(1200, 1))]
    for text, prediction in (
        table(spark, enumerate(texts)).select("text", model.predict()).collect()
    ):
        costs = (
            [
                greedy_phrases(text.encode(), f"{sample} ".encode())
                for sample in samples.values()
            ]
            * bits
            / bits.mean()
        )
        assert prediction == (
            model.languages[costs.argmin()],
            pytest.approx(1 / np.exp(costs.min() - costs).sum()),
        )
