"""Per-stage and end-to-end tests for the corpus pipeline."""

from pathlib import Path

import corpus_pipeline
from ledgerline.sources.scratch import CHECKPOINT_SETTING, materialize
from tests.llm.corpora import (
    apply_random_edits,
    random_words,
    table,
    with_conflicting_columns,
    tokenize,
)

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, input_dir, docs, labels, benchmark_items):
    docs.write.parquet(f"{input_dir}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


def test_each_stage_removes_exactly_its_target_content(spark, tmp_path):
    benchmark_item = random_words(20, 1000)
    passage = random_words(70, 1001)
    words_by_id = {doc_id: random_words(200, doc_id) for doc_id in range(60)}
    # Synthetic low-quality documents.
    low_quality = {
        doc_id: [word.upper() + "!!" for word in random_words(100, doc_id)]
        for doc_id in range(60, 80)
    }
    words_by_id |= low_quality | {
        80: words_by_id[0],
        81: apply_random_edits(words_by_id[1], 2, 0),
        None: random_words(200, 99),
        82: random_words(50_000, 82),
    }
    words_by_id |= {
        2: words_by_id[2] + passage,
        3: passage + words_by_id[3],
        4: words_by_id[4] + apply_random_edits(benchmark_item, 2, 0),
    }
    rows = [
        (i, " ".join(words), None, [None, "a", "b"][(i or 0) % 3], 0)
        for i, words in words_by_id.items()
    ]
    docs = with_conflicting_columns(
        table(
            spark,
            [*rows, rows[5], (90, None, "en", "a", None), (91, "", "en", "a", 0)],
            DOCS_SCHEMA,
        )
    )
    labels = [
        (doc_id, int(doc_id not in low_quality)) for doc_id in [*range(30, 80), 90, 91]
    ]
    input_dir = write_tables(
        spark, tmp_path, docs, labels, [(1, " ".join(benchmark_item))]
    )

    expected_ids = {*words_by_id, 90, 91}
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [set(low_quality), {80, 81}, set(), {4}]
    ):
        stage_output = materialize(stage(spark, docs, input_dir))
        expected_ids -= removed_ids
        assert (
            stage_output.dtypes == docs.dtypes
            and {row.doc_id for row in stage_output.select("doc_id").collect()}
            == expected_ids
        )
        docs = stage_output
    remaining_rows = docs.collect()
    assert len(remaining_rows) == len(expected_ids)
    assert {
        row.doc_id: row.n_chars
        for row in remaining_rows
        if tokenize(row.text) != words_by_id.get(row.doc_id, [])
    } == {3: len(" ".join(words_by_id[3][70:]))}

    mixed_rows = corpus_pipeline.STAGES[-1][1](spark, docs, input_dir).collect()
    assert sum(len(tokenize(row.text)) for row in mixed_rows) == sum(
        len(tokenize(row.text)) for row in remaining_rows
    )
    assert {row.epoch for row in mixed_rows if row.source == "b"} == {1, 2, 3}
    assert {
        (row["size"], row.source_size, row["row"], row["a.b"]) for row in mixed_rows
    } == {("extra",) * 4}


def test_empty_input_returns_no_rows_and_cleans_up_intermediate_checkpoints(
    spark, tmp_path, writes
):
    input_dir = write_tables(spark, tmp_path, table(spark, [], DOCS_SCHEMA), [], [])
    result = corpus_pipeline.run(spark, input_dir)
    assert result.collect() == [] and result.columns == [
        *table(spark, [], DOCS_SCHEMA).columns,
        "taken",
        "epoch",
    ]
    checkpoint_paths = [
        Path(path) for df, path in writes[3:] if "n_chars" in df.columns
    ]
    assert [path.exists() for path in checkpoint_paths] == [False] * 4 + [True]
    assert all(
        path.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
        for path in checkpoint_paths
    )
