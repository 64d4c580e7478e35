"""Tests for detecting and removing benchmark contamination."""

import random
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    build_leak_report,
)
from ledgerline.llm.edit_distance import find_best_match, edit_distance
from ledgerline.llm.pieces import PieceIndex
from ledgerline.llm.words import split_words
from tests.llm.corpora import (
    apply_random_edits,
    levenshtein,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.tables import to_multiset

ITEMS_SCHEMA = "item_id long, text string"


def find_candidate_windows(items, docs):
    """Return the document windows where each item could match with up to 20% of its words edited."""
    items, docs = (
        split_words(pa.array(map(" ".join, texts), pa.string()))
        for texts in (items, docs)
    )
    return list(PieceIndex.of(items, items.counts // 5).windows(docs))


@given(st.text("abc", max_size=70), st.text("abc", max_size=70))
def test_bit_parallel_distances_match_dynamic_programming(pattern, text):
    assert edit_distance(pattern, text) == levenshtein(pattern, text)
    if pattern:
        edits, start, end = find_best_match(pattern, text, len(pattern))
        assert (
            edits
            == levenshtein(pattern, text, anywhere=True)
            == levenshtein(pattern, text[start:end])
        )
        assert find_best_match(pattern, text, edits - 1) is None


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=1, max_size=25), max_size=4),
    st.lists(st.text("abc", max_size=60), max_size=4),
)
def test_candidate_windows_contain_best_match_within_edit_budget(items, docs):
    windows = find_candidate_windows(items, docs)
    for doc_id, doc in enumerate(docs):
        for item_id, item in enumerate(items):
            if (edits := levenshtein(item, doc, anywhere=True)) <= len(item) // 5:
                spans = [
                    doc[start:end]
                    for *pair, start, end in windows
                    if pair == [doc_id, item_id]
                ]
                assert (
                    min(levenshtein(item, span, anywhere=True) for span in spans)
                    == edits
                )


def test_shared_phrase_produces_no_false_candidates():
    shared_phrase = random_words(6, 0)
    items = [shared_phrase + random_words(24, 1000 + i) for i in range(400)]
    docs = [
        random_words(30, 2000 + i) + shared_phrase + random_words(40, 3000 + i)
        for i in range(400)
    ]
    assert [
        window[:2]
        for window in find_candidate_windows(
            items, [*docs, apply_random_edits(items[7], 6, 0)]
        )
    ] == [[400, 7]]


def test_memory_is_bounded_when_item_and_document_repeat_an_ngram():
    tracemalloc.start()
    try:
        assert find_candidate_windows([["ha"] * 300], [["ha"] * 200_000]) == [
            [0, 0, 0, 200_000]
        ]
        assert tracemalloc.get_traced_memory()[1] < 2**26
    finally:
        tracemalloc.stop()


def test_leaks_match_brute_force_across_item_blocks(spark):
    rng = random.Random(0)
    vocabulary = random_words(12, 0)
    items = [rng.choices(vocabulary, k=rng.randint(10, 30)) for _ in range(12)]
    docs = [
        rng.choices(vocabulary, k=rng.randrange(20))
        + apply_random_edits(rng.choice(items), rng.randrange(9), seed)
        + rng.choices(vocabulary, k=rng.randrange(20))
        for seed in range(120)
    ]
    distances = {
        (doc_id, item_id): levenshtein(item, doc, anywhere=True)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
    }
    expected = [
        (*pair, edits)
        for pair, edits in distances.items()
        if edits <= len(items[pair[1]]) // 5
    ]
    benchmark = table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    leaks = find_leaks(
        table(spark, enumerate(map(" ".join, docs))), benchmark, block_bytes=700
    ).collect()
    assert to_multiset(
        (leak.doc_id, leak.item_id, leak.edits) for leak in leaks
    ) == to_multiset(expected)
    assert 40 < len(expected) < 100
    for leak in leaks:
        matched_words = " ".join(docs[leak.doc_id])[leak.start : leak.end].split()
        assert levenshtein(items[leak.item_id], matched_words) == leak.edits


def test_handles_edge_case_rows(spark):
    item = "Où est la capitale de l'Australie, et pourquoi?"
    uppercase_text = "«OÙ EST LA\nCAPITALE DE L’AUSTRALIE ET POURQUOI»"
    long_text = " ".join(random_words(200_000, 1)) + " " + item
    clean = [
        (1, None),
        (2, ""),
        (None, "nothing here"),
        (3, "well yes indeed it is"),
        (4, "où est la"),
        (5, "other"),
    ]
    contaminated = [
        (5, uppercase_text),
        (6, long_text),
        (7, item + item),
        (7, item + item),
        (None, item),
        (8, "Yes, indeed!"),
    ]
    docs = with_conflicting_columns(table(spark, clean + contaminated))
    leaks = find_leaks(
        docs,
        table(
            spark,
            [(1, item), (1, item), (2, None), (3, " ?"), (None, "yes indeed")],
            ITEMS_SCHEMA,
        ),
    )
    result = drop_contaminated(docs, leaks)
    assert result.columns == docs.columns and to_multiset(
        result.select("doc_id", "text")
    ) == to_multiset(clean)
    report = build_leak_report(docs, leaks).collect()
    expected = [(doc_id, False, 0) for doc_id, _ in clean] + [
        (doc_id, True, 1) for doc_id, _ in contaminated
    ]
    assert to_multiset(row[:3] for row in report) == to_multiset(expected)
    assert [tuple(row.leaks[0]) for row in report if row[:2] == (5, True)] == [
        (1, len(uppercase_text) - 1, 1, 0)
    ]


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a b c d e")]), ([(1, "a b c d e")], [])]
)
def test_empty_input_returns_no_leaks(spark, docs, items):
    assert (
        find_leaks(table(spark, docs), table(spark, items, ITEMS_SCHEMA)).collect()
        == []
    )


def test_finds_short_and_unsegmented_items_in_longer_texts(spark):
    items = [
        "小明有五个苹果，他给了小红两个，请问他还剩下几个苹果？",
        "Who wrote Pale Fire?",
        "yes",
    ]
    texts = [
        f"练习{items[0]}答案是三个",
        "quiz: who wrote pale fire, and when",
        "oh yes it is",
        items[0].replace("五", "六"),
    ]
    docs = table(spark, enumerate(texts))
    leaks = find_leaks(docs, table(spark, enumerate(items), ITEMS_SCHEMA))
    expected = [(0, 0, 0, 2, 24), (1, 1, 0, 6, 4), (2, 2, 0, 3, 1), (3, 0, 1, 0, 24)]
    assert to_multiset(
        leaks.select("doc_id", "item_id", "edits", "start", "item_words")
    ) == to_multiset(expected)
    assert [row.doc_id for row in drop_contaminated(docs, leaks).collect()] == [2]
    assert drop_contaminated(docs, leaks, min_words=1).collect() == []
