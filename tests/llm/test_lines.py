"""Tests for line deduplication and the sorted runs that store line hashes."""

import random
from collections import defaultdict
from pathlib import Path

import pytest

from ledgerline.llm import check_sql, jobs
from ledgerline.llm.line_runs import LineRuns
from ledgerline.llm.lines import (
    LineRule,
    drop_lines,
    find_repeated_lines,
    hash_lines,
    build_line_report,
    lines_to_drop,
)
from ledgerline.sources.storage import Storage
from tests.llm.corpora import random_words, table, with_conflicting_columns
from tests.tables import assert_equals_sql, to_multiset, get_physical_plan

BOILERPLATE_LINE = "All rights of this made-up page are kept by nobody"


def brute_force_deduplicate_lines(texts, rule):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    long_lines = {
        text: ids
        for text, ids in doc_ids_by_line.items()
        if len(text) >= rule.min_characters
    }
    canonical_ids = {
        text: max(ids)
        for text, ids in long_lines.items()
        if len(ids) >= rule.min_documents
    }
    return {
        doc_id: "\n".join(
            line
            for line in text.split("\n")
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        )
        for doc_id, text in texts.items()
    }


def test_job_matches_reference_sql(spark, sample_dir):
    result = jobs.repeated_lines(spark, sample_dir)
    assert assert_equals_sql(result, sample_dir, check_sql.REPEATED_LINES_SQL)
    assert result.filter("n_dropped > 0").count() > 0


@pytest.mark.parametrize("batches", [1, 5])
def test_deduplication_matches_brute_force_for_any_batch_count(spark, batches):
    rng, rule = random.Random(0), LineRule(12, 4)
    line_pool = [
        " ".join(random_words(rng.randint(1, 4), seed)) + rng.choice(["", "é"])
        for seed in range(120)
    ]
    formatters = [
        str,
        str,
        str.upper,
        " \t{}\r".format,
        "\x0b{}\x0c".format,
        "\xa0{}".format,
    ]
    texts = {
        doc_id: "\n".join(
            rng.choice(formatters)(line)
            for line in rng.choices(line_pool, k=rng.randrange(12))
        )
        for doc_id in [*range(-60, 60), 2**63 - 1, -(2**63)]
    }
    docs = table(spark, texts.items())
    deduplicated = dict(
        drop_lines(docs, find_repeated_lines(docs, rule, batches)).collect()
    )
    assert deduplicated == brute_force_deduplicate_lines(texts, rule) != texts


def test_runs_compact_by_level_join_without_reshuffling_and_recover_from_crash(
    spark, tmp_path, monkeypatch
):
    def make_batch(batch_id):
        return hash_lines(
            table(
                spark,
                [(batch_id, f"{BOILERPLATE_LINE} {batch_id}\n{BOILERPLATE_LINE}")],
            )
        )

    def simulate_crash(*_):
        raise OSError("power cut")

    runs = LineRuns(spark, str(tmp_path), fan_in=2)
    levels = []
    for batch_id in range(4):
        runs.add(make_batch(batch_id), str(batch_id))
        levels.append([run.level for run in runs.runs])
    assert levels == [[0], [0, 0], [1, 0], [1, 0, 0]] and runs.expired() == []
    plan = get_physical_plan(runs.unknown(make_batch(9)))
    assert (
        plan.count("Bucketed: true"),
        plan.count(") SortMergeJoin"),
        plan.count(") Exchange"),
    ) == (3, 3, 1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Storage, "publish_text", simulate_crash)
        runs.add(make_batch(4), "4")

    reopened = LineRuns(spark, str(tmp_path), fan_in=2)
    for batch_id in (3, 4):
        reopened.add(make_batch(batch_id), str(batch_id))
    assert [run.level for run in reopened.runs] == [2, 0]
    assert {run.name for run in runs.runs} < {
        Path(directory).name for directory in reopened.expired()
    }
    assert sorted(lines_to_drop(reopened).collect()) == [
        (doc_id, [1]) for doc_id in range(1, 5)
    ]
    assert lines_to_drop(reopened, label="4").collect() == [(4, [1])]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join([BOILERPLATE_LINE, "x"] * 50_000)
    long_line = "y" * 1_000_000
    unchanged = [
        (1, None),
        (2, ""),
        (None, BOILERPLATE_LINE),
        (9, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
    ]
    rows = [
        *unchanged,
        (3, BOILERPLATE_LINE),
        (3, BOILERPLATE_LINE),
        (3, "short"),
        (4, long_text),
        (5, f"{long_line}\n{BOILERPLATE_LINE}\n"),
        (6, BOILERPLATE_LINE),
    ]
    docs = with_conflicting_columns(table(spark, rows)).selectExpr(
        "*", "1 AS line", "2 AS lines", "3 AS dropped", "4 AS high"
    )
    repeated_lines = find_repeated_lines(docs, batches=2)
    result = drop_lines(docs, repeated_lines)
    shortened = [(3, ""), (4, "\n".join("x" * 50_000)), (5, f"{long_line}\n"), (6, "")]
    assert result.dtypes == docs.dtypes and to_multiset(
        result.select("doc_id", "text")
    ) == to_multiset(unchanged + shortened)
    assert set(result.select("line", "lines", "dropped", "row").collect()) == {
        (1, 2, 3, "extra")
    }
    report = {
        row.doc_id: (row.n_lines, len(row.dropped))
        for row in build_line_report(docs, repeated_lines).collect()
    }
    assert report == {
        **dict.fromkeys([1, 2, None], (1, 0)),
        **{3: (1, 1), 4: (100_000, 50_000), 5: (3, 1), 6: (1, 1), 9: (2, 0)},
    }


@pytest.mark.parametrize(
    "rows",
    [[], [(doc_id, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}") for doc_id in range(4)]],
)
def test_returns_empty_below_document_threshold(spark, rows):
    assert find_repeated_lines(table(spark, rows), batches=2).collect() == []
