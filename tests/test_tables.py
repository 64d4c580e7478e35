"""Tests for atomic table writes and report tables."""

import math
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from ledgerline.sources import reports
from ledgerline.sources.reports import RunMetadata, write_report
from ledgerline.sources.schemas import SchemaMismatchError
from ledgerline.sources.storage import Storage
from ledgerline.sources.tables import KeyedTable, Table
from tests.tables import to_multiset, get_rows_written


def pairs(spark, values):
    return spark.sql(
        f"SELECT string(k) AS k, int(v) AS v FROM VALUES {values} AS t(k, v)"
    )


def test_failed_write_preserves_existing_rows_and_can_be_retried(spark):
    table = Table(spark)
    assert table.replace(spark.range(3)) == 3
    previous_snapshot_df = table.read()
    failing_df = spark.range(100).filter(
        when(col("id") == 99, raise_error("lost")).otherwise(True)
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, "load")
    assert table.read().count() == 3 and not table.has("load")
    assert table.replace(spark.range(100), "load") == 100
    assert (table.read().count(), previous_snapshot_df.count()) == (100, 3)


def test_labelled_append_is_idempotent_across_compaction(spark):
    table = Table(spark)
    assert [table.append(spark.range(2), label) for label in ("a-1", "1", "a-1")] == [
        2,
        2,
        0,
    ]
    table.compact()
    assert table.append(spark.range(2), "a-1") == 0
    assert table.read().count() == 4
    assert [path.rpartition("/")[2] for path in table.expired()] == [
        "00000001-delta-a-1",
        "00000002-delta-1",
    ]
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_writes_enforce_table_schema(spark):
    table = Table(spark)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(pairs(spark, "('a', 1)"))
    table.append(pairs(spark, "('b', 2)").select("v", "k"))
    assert to_multiset(table.read()) == to_multiset([("a", 1), ("b", 2)])
    with pytest.raises(SchemaMismatchError, match="v is missing"):
        table.reload(pairs(spark, "('c', 3)").drop("v"))


def test_partition_columns_preserve_type_and_order_even_when_empty(spark):
    table = Table(spark, partition_by=["k"])
    df = pairs(spark, "('007', 1), (NULL, 2)")
    assert table.replace(df.limit(0)) == 0
    assert table.read().dtypes == df.dtypes
    table.append(df)
    assert to_multiset(table.read()) == to_multiset(df)


def test_upsert_replaces_all_rows_for_matching_keys(spark):
    table = KeyedTable(spark, None, ["k"])
    table.replace(pairs(spark, "('a', 1), ('a', 2), ('b', 3), ('c', 4), (NULL, 5)"))
    table.upsert(
        pairs(spark, "('a', 6), (NULL, 7), (NULL, 8)"),
        also_clear=pairs(spark, "('a', 0), ('b', 0)"),
    )
    table.upsert(pairs(spark, "('a', 9)"))
    expected = to_multiset([("a", 9), ("c", 4), (None, 7), (None, 8)])
    assert to_multiset(table.read()) == expected
    table.compact()
    assert to_multiset(table.read()) == to_multiset(table.history()) == expected


def test_write_report_appends_unless_label_exists(spark):
    table = Table(spark)
    run_metadata = RunMetadata(datetime(2021, 1, 1), "someone", "main")
    written_reports = [
        write_report(spark.range(size), table, run_metadata) for size in (1, 2)
    ]
    assert [
        (report.row_count, report.unstamped().count()) for report in written_reports
    ] == [(1, 1), (2, 2)]
    assert [
        write_report(
            spark.range(4), table, run_metadata, label=run_metadata.label
        ).row_count
        for _ in range(2)
    ] == [4, 0]
    assert table.read().count() == 7
    assert (
        write_report(spark.range(2), table, run_metadata, replace=True).row_count
        == table.read().count()
        == 2
    )


def test_runs_with_same_display_values_have_distinct_labels():
    runs = [(5, "feature/x"), (6, "feature/x"), (6, "release/x")]
    assert (
        len(
            {
                RunMetadata(datetime(2021, 11, 7, hour, 30), "someone", branch).label
                for hour, branch in runs
            }
        )
        == 3
    )


def test_compaction_write_amplification_is_logarithmic(spark, writes):
    table, num_batches = Table(spark), 48
    for batch_index in range(num_batches):
        table.append(
            spark.range(10 * batch_index, 10 * batch_index + 10, numPartitions=1)
        )
        table.compact(beyond=4)
    rows_rewritten = sum(get_rows_written(writes)) - 10 * num_batches
    # A full compaction each time the table reaches five directories would rewrite 2,750 rows.
    assert 0 < rows_rewritten <= 10 * num_batches * math.log2(num_batches / 4)
    assert to_multiset(table.read()) == to_multiset(spark.range(10 * num_batches))
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(active_dirs) <= 4 and len(
        active_dirs | {Path(path).name for path in table.expired()}
    ) == len(writes)


def test_partial_compaction_does_not_restore_superseded_rows(spark, monkeypatch):
    def failing_publish(*_):
        raise OSError("power cut")

    table = KeyedTable(spark, None, ["k"])
    table.replace(spark.range(50).selectExpr("nullif(string(id), '3') AS k", "0 AS v"))
    table.upsert(
        pairs(spark, "('0', 1), (NULL, 1)"), also_clear=pairs(spark, "('1', 0)")
    )
    table.upsert(
        pairs(spark, "('0', 2), ('new', 2)"), also_clear=pairs(spark, "('2', 0)")
    )
    table.upsert(pairs(spark, "('2', 3)"))
    expected = to_multiset(
        [
            ("0", 2),
            ("2", 3),
            (None, 1),
            ("new", 2),
            *[(str(key), 0) for key in range(4, 50)],
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Storage, "publish_text", failing_publish)
        table.compact(beyond=2)
    assert to_multiset(table.read()) == expected
    table.compact(beyond=2)
    assert to_multiset(table.read()) == expected and not table.has("00000002")
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert active_dirs == {"00000001-full-", "00000006-merge-00000002"}


def test_write_report_compacts_long_history(spark, monkeypatch):
    monkeypatch.setattr(reports, "MAX_PENDING_WRITES", 2)
    table = Table(spark)
    for day in range(1, 8):
        assert (
            write_report(
                spark.range(3),
                table,
                RunMetadata(datetime(2021, 1, day), "someone", "main"),
            ).row_count
            == 3
        )
    assert table.read().distinct().count() == table.read().count() == 21
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
