"""Tests for inputs, CSV, file trees, the shared checkpoint directory and relational databases."""

import uuid
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from ledgerline.plans.estate import jobs as estate
from ledgerline.sources.scratch import (
    CHECKPOINT_SETTING,
    IntermediateStore,
    materialize,
    new_scratch_path,
)


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialize(spark.range(1)).inputFiles()
    )


def test_intermediate_store_deletes_results_unless_retained(spark, writes):
    with IntermediateStore() as intermediates:
        temp_df, row_count = intermediates.store_measuring(spark.range(3))
        retained_df = intermediates.keep(intermediates.store(temp_df))
    assert [Path(path).exists() for _, path in writes] == [False, True]
    assert retained_df.count() == row_count == 3


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(cluster_session, "step")


def test_source_tree_load_handles_special_file_names_and_encodings(spark, tmp_path):
    text = "SELECT 'é'\r\n"
    included_files = {
        "_P/dbo/Views/_a b.SQL": text.encode(),
        "P/.hidden/x=1/[é]%20.sql": text.encode("utf-16"),
        "P/dbo/tests/big-endian.sql": f"\N{BYTE ORDER MARK}{text}".encode("utf-16-be"),
        "bin/Views/marked.sql": text.encode("utf-8-sig"),
        "P/dbo/empty.sql": b"",
    }
    excluded_paths = (
        "top.sql",
        "P/root.sql",
        "P/BIN/Debug/a.sql",
        "P/dbo/exclusionfolder/deep/a.sql",
        "P/dbo/a.txt",
    )
    root = tmp_path / "check out"
    for relative_path, content in {
        **included_files,
        **dict.fromkeys(excluded_paths, b"x"),
    }.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(content)
    loaded_files = {
        f"{row.project}/{row.path}": row.content
        for row in estate.source_tree_load(spark, str(root)).collect()
    }
    assert loaded_files == {
        relative_path: text if content else ""
        for relative_path, content in included_files.items()
    }
