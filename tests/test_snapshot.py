"""Tests for the catalog snapshot and the pattern index that resolves database selectors."""

import random
import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from ledgerline.operators.patterns import PatternIndex
from ledgerline.plans.estate import jobs
from ledgerline.plans.estate.snapshot import CatalogSnapshot
from ledgerline.sources.inputs import read_input
from tests.tables import to_multiset, count_files_read, append_input, get_physical_plan

DAY, LATER = date(2021, 1, 1), date(2021, 2, 1)


def make_catalog_df(spark, data_dir, databases):
    defaults = {
        "database_id": 5,
        "schema_name": "dbo",
        "object_name": "v",
        "refs": [{"ref_object": "T"}],
    }
    rows = [
        {**defaults, "object_id": object_id, "database_name": name}
        for object_id, name in enumerate(databases)
    ]
    return read_input(
        spark, append_input(data_dir, "catalog_objects", rows), "catalog_objects"
    )


def make_text_df(spark, values):
    return spark.createDataFrame(
        [(value,) for value in values], "text string"
    ).coalesce(1)


def test_request_reads_only_current_files_of_selected_databases(spark, tmp_path):
    catalog_df = make_catalog_df(
        spark,
        tmp_path,
        ["Sales", "Sales_Test", "", "a/b=%", *[f"Db{i}" for i in range(8)]],
    )
    snapshot = CatalogSnapshot(spark)
    snapshot.refresh(catalog_df, DAY)
    snapshot.refresh(catalog_df, LATER, "sales*")
    for selector, expected in (
        ("SALES", ["Sales"]),
        ("db1, sales_test,none", ["Db1", "Sales_Test"]),
        ("%b7", ["Db7"]),
    ):
        request = {
            "request_id": 1,
            "job": "dependents",
            "object_list": "t",
            "database_name": selector,
        }
        data_dir = append_input(tmp_path / expected[0], "job_requests", [request])
        dependents_df = jobs.object_dependents(spark, data_dir, snapshot=snapshot.path)
        assert [row.referencing_database for row in dependents_df.collect()] == expected
        assert "dynamicpruningexpression" in get_physical_plan(
            dependents_df
        ) and count_files_read(dependents_df, "/editions/") == len(expected)


def test_drift_audit_skips_files_of_unselected_databases(spark, tmp_path):
    view_defaults = {
        "database_id": 5,
        "project": "P",
        "schema_name": "dbo",
        "type_code": "V",
        "type_desc": "VIEW",
    }
    deployed = [("Sales", "kept"), ("SALES_Test", "lost"), ("Other", "lost")]
    views = [
        {
            **view_defaults,
            "object_id": object_id,
            "database_name": database,
            "object_name": name,
        }
        for object_id, (database, name) in enumerate(deployed)
    ]
    append_input(
        tmp_path, "source_files", [{"project": "P", "path": "dbo/Views/kept.sql"}]
    )
    data_dir = append_input(tmp_path, "catalog_objects", views)
    snapshot = CatalogSnapshot(spark, str(tmp_path / "snapshot"))
    snapshot.refresh(read_input(spark, data_dir, "catalog_objects"), DAY)
    # Corrupt the unselected database's file so that any attempt to read it fails.
    parquet_files = (tmp_path / "snapshot/editions").rglob("part-*.parquet")
    (unselected_file,) = (
        file
        for file in parquet_files
        if pq.ParquetFile(file).read()["database_name"].to_pylist() == ["Other"]
    )
    unselected_file.write_bytes(b"unreadable")
    for snapshot_path in (None, snapshot.path):
        audit_df = jobs.catalog_drift_audit(
            spark, data_dir, databases=["sales*"], snapshot=snapshot_path
        )
        assert to_multiset(audit_df.select("database_name", "found")) == to_multiset(
            [("Sales", "Y"), ("SALES_Test", "N")]
        )


def test_refresh_is_atomic_and_removes_dropped_databases(spark, tmp_path):
    snapshot = CatalogSnapshot(spark)
    catalog_df = make_catalog_df(spark, tmp_path, ["A_Test", "B_Test", "C"])
    snapshot.refresh(catalog_df, DAY)
    with pytest.raises(Exception, match="lost"):
        snapshot.refresh(
            catalog_df.filter("if(object_id = 1, raise_error('lost'), true)"),
            LATER,
            "*_test",
        )
    assert {row.snapshot_date for row in snapshot.read().collect()} == {DAY}
    snapshot.refresh(catalog_df.filter("object_id != 1"), LATER, "*_test")
    assert to_multiset(
        snapshot.read().select("database_name", "snapshot_date")
    ) == to_multiset([("A_Test", LATER), ("C", DAY)])
    assert not any("/editions/" in path for path in snapshot.expired())
    snapshot.refresh(catalog_df.limit(0), LATER)
    assert (
        snapshot.read().collect() == []
        and sum("/editions/" in path for path in snapshot.expired()) == 3
    )


def test_pattern_index_agrees_with_brute_force_matching(spark):
    rng = random.Random(0)
    names = {
        "".join(rng.choices("aab_%\\𝒳\n", k=rng.choice([0, 1, 3, 5, 8, 70])))
        for _ in range(150)
    }
    patterns = {
        "".join(rng.choices("ab%%_\\𝒳", k=rng.randrange(6))) for _ in range(200)
    }
    patterns |= {
        pattern
        for name in names
        for pattern in (name, f"{name[:40]}%", f"%{name[1:-1]}%", f"_%{name[30:]}")
    }
    wildcards = {"%": ".*", "_": "."}
    regexes = {
        pattern: re.compile(
            "".join(wildcards.get(c) or re.escape(c) for c in pattern), re.S
        )
        for pattern in patterns
    }
    simple_regexes = {
        pattern: regex for pattern, regex in regexes.items() if pattern.count("%") <= 4
    }
    index = PatternIndex.of(
        make_text_df(spark, [*names, None]),
        make_text_df(spark, [*simple_regexes, None]),
    )
    assert to_multiset(index.matches()) == to_multiset(
        (name, pattern)
        for name in names
        for pattern in simple_regexes
        if simple_regexes[pattern].fullmatch(name)
    )


def test_pattern_index_candidate_count_equals_match_count(spark):
    names = [
        f"client{client:02d}-{site:03d}-zone{site % 40:02d}"
        for client in range(40)
        for site in range(100)
    ]
    patterns = [
        f"client{client:02d}%zone{zone:02d}"
        for client in range(40)
        for zone in range(40)
    ]
    patterns += [f"client%-{site:03d}-%" for site in range(100)]
    index = PatternIndex.of(make_text_df(spark, names), make_text_df(spark, patterns))
    assert index.candidates().count() == index.matches().count() == 2 * len(names)
