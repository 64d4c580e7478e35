"""Tests for mixing sources according to target weights."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from ledgerline.llm import check_sql, jobs
from ledgerline.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from tests.llm.corpora import table, with_conflicting_columns, tokenize
from tests.tables import assert_equals_sql, to_multiset, get_physical_plan

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_sizes_match_reference_sql_without_python_udfs(spark, sample_dir, writes):
    result = jobs.source_mix(spark, sample_dir)
    assert assert_equals_sql(
        result.select("doc_id", "size", "source_size"),
        sample_dir,
        check_sql.SOURCE_SIZES_SQL,
    )
    plans = " ".join(
        get_physical_plan(df) for df in [result, *[df for df, _ in writes]]
    )
    assert not any(
        node in plans
        for node in (
            "Python",
            "Arrow",
            "Pandas",
            "ExistingRDD",
            "Cartesian",
            "NestedLoop",
        )
    )


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = table(
        spark,
        [
            (1, "", source)
            for source in [None, "\U0001f600", "\uff21", "a", "B", "", "a"]
        ],
        DOCS_SCHEMA,
    )
    expected = [
        ("", 5),
        ("B", 2),
        ("a", 1),
        ("\uff21", 5),
        ("\U0001f600", 2),
        (None, 1),
    ]
    assert to_multiset(assign_cyclic_weights(docs, [5, 2, 1])) == to_multiset(expected)


def test_mix_plan_matches_sequential_allocation_regardless_of_partitioning(
    spark, configure
):
    sources = ["hot"] * 900 + ["small"] * 10 + ["medium"] * 60 + [None] * 30
    docs = table(
        spark,
        [
            (doc_id, "w " * (doc_id % 10 + 1), source)
            for doc_id, source in enumerate(sources)
        ],
        DOCS_SCHEMA,
    )
    weights = table(
        spark,
        [("hot", 1.0), ("small", 5.0), ("medium", 0.25), (None, 1.0)],
        WEIGHTS_SCHEMA,
    )
    # The budget is 5,500 words. Two sources (55 and 165 words) hit the three-epoch cap; the others split the remaining 4,840 at 4:1.
    targets = {"small": 165, None: 495, "hot": 3872, "medium": 968}
    sizes = Counter()
    sorted_rows = docs.orderBy(xxhash64(lit(0), "doc_id", "text")).collect()
    for row in sorted_rows:
        sizes[row.source] += len(tokenize(row.text))
    expected = []
    remaining = {source: target % sizes[source] for source, target in targets.items()}
    for doc_id, text, source in sorted_rows:
        size = len(tokenize(text))
        extra = min(size, remaining[source])
        remaining[source] -= extra
        expected.append(
            (
                doc_id,
                size,
                sizes[source],
                targets[source],
                targets[source] // sizes[source] * size + extra,
            )
        )
    assert to_multiset(plan_mix(docs, weights, ["doc_id"])) == to_multiset(expected)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert to_multiset(
        plan_mix(docs.repartition(5), weights, ["doc_id"])
    ) == to_multiset(expected)


def test_mixed_corpus_meets_exact_word_budgets_with_edge_case_rows(spark):
    rows = [(1, "a b\n c\td", "x")] * 2 + [
        (None, "é\xa0è f", "x"),
        (2, None, "x"),
        (3, "", "empty"),
    ]
    rows += [(4, " one\ttwo\n" * 50_000, None), (5, "left out", "unweighted")]
    docs = with_conflicting_columns(table(spark, rows, DOCS_SCHEMA))
    weights = table(
        spark,
        [("x", 1.0), ("empty", 1.0), (None, 1.0), ("absent", 1.0)],
        WEIGHTS_SCHEMA,
    )
    mixed = apply_mix(plan_mix(docs, weights, budget_share=0.5)).collect()
    word_counts = Counter()
    for row in mixed:
        word_counts[row.source] += row.taken
        assert (
            len(tokenize(row.text)) == row.taken and row["a.b"] == row["lot"] == "extra"
        )
        assert any(
            doc_id == row.doc_id and text.startswith(row.text)
            for doc_id, text, _ in rows
            if text
        )
    assert word_counts == {"x": 30, None: 50_006 - 30}
    assert sorted(row.epoch for row in mixed if row.doc_id == 1) == [1, 1, 2, 2, 3, 3]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_gets_zero_allocation(spark, rows):
    docs = table(spark, rows, DOCS_SCHEMA)
    assert to_multiset(
        plan_mix(docs, assign_cyclic_weights(docs, [1]), ["doc_id"])
    ) == to_multiset((1, 0, 0, 0, 0) for _ in rows)
