"""Tests for source checkouts with projects nested at any depth."""

from datetime import datetime

import pytest

from ledgerline.plans.estate import jobs
from ledgerline.plans.estate.audits import AUDITS
from ledgerline.plans.estate.checkout import read_checkout
from ledgerline.sources.tables import Table
from tests.tables import to_multiset, append_input, get_rows_written

NEVER = datetime(1900, 1, 1)
PROJECTS = {
    "LoadETL": {
        "LoadETL.sqlproj": '<Build Include="dbo\\Views\\Listed.sql" />',
        "dbo/Views/Listed.sql": "CREATE VIEW dbo.Listed AS SELECT * FROM [$(Ref)].dbo.Codes, [$(ref)].[dbo].[codes]",
        "dbo/Views/Other.sql": "SELECT 1 FROM [$(Ref)].dbo.Codes -- [$(Ref)].dbo.Old",
        "bin/Debug/Built.sql": "SELECT 1 FROM [$(Ref)].dbo.Old",
        "dbo/ExclusionFolder/Hidden.sql": "SELECT 1 FROM [$(Ref)].dbo.Old",
        "Top.sql": "SELECT 1 FROM [$(Ref)].dbo.Old",
    },
    "_Réports": {
        "_Réports.sqlproj": "Other",
        "ABC/idx/ix_001.sql": "x\r\nGO\r\nDROP INDEX ix ON t\r\nELSE",
        "ABC/vw/v_001.sql": "",
        "ABC/Drop_ABC_001_Objects.sql": "",
        "ABC/tbl/t_002.sql": "",
        "bin/notes 002.txt": "",
        "_002": "",
    },
}
NESTED_PROJECT_ROOTS = {"LoadETL": "Load_DB/LoadETL", "_Réports": "teams/west/_Réports"}


def write_checkout(root, files):
    for relative_path, text in files.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(text.encode())
    return str(root)


def write_project_tree(root, project_roots):
    files = {
        f"{project_roots.get(name, name)}/{path}": text
        for name in PROJECTS
        for path, text in PROJECTS[name].items()
    }
    return write_checkout(root, files)


@pytest.fixture
def nested(tmp_path):
    return write_project_tree(tmp_path / "nested", NESTED_PROJECT_ROOTS)


def write_index_usage(input_dir, *table_names):
    defaults = {
        "database_name": "Ref",
        "schema_name": "dbo",
        "index_no": 1,
        "captured_at": NEVER,
    }
    return append_input(
        input_dir,
        "index_usage",
        [{**defaults, "table_name": name} for name in table_names],
    )


def test_source_audit_matches_for_flat_and_nested_checkouts(spark, tmp_path, nested):
    flat_audit = jobs.checkout_source_audit(
        spark, write_project_tree(tmp_path / "flat", {})
    )
    manifest_flags = {
        row.path: row.in_manifest
        for row in flat_audit.filter("project = 'LoadETL'").collect()
    }
    assert manifest_flags == {"dbo/Views/Listed.sql": "Y", "dbo/Views/Other.sql": "N"}
    for layout in (["**/*.sqlproj"], ["*_db/*", "teams/*/*"]):
        assert to_multiset(
            jobs.checkout_source_audit(spark, nested, layout=layout)
        ) == to_multiset(flat_audit)


def test_file_resolves_to_nearest_project_and_its_manifest(spark, tmp_path):
    manifests = {
        "a/P/p.sqlproj": "one",
        "b/P/p.sqlproj": "two",
        "a/P/bin/Inner/i.sqlproj": "three",
    }
    paths = (
        "a/P/v/one.sql",
        "b/P/w/one.sql",
        "a/P/bin/Inner/v/three.sql",
        "a/P/bin/Inner/obj/x.sql",
        "c/v/none.sql",
    )
    checkout = write_checkout(tmp_path, manifests | dict.fromkeys(paths, ""))
    audit = jobs.checkout_source_audit(spark, checkout, layout=["**/*.sqlproj"])
    expected = [
        ("P", "v/one.sql", "Y"),
        ("P", "w/one.sql", "N"),
        ("Inner", "v/three.sql", "Y"),
    ]
    assert to_multiset(audit.select("project", "path", "in_manifest")) == to_multiset(
        expected
    )


def test_file_listing_prunes_excluded_directories(spark, tmp_path, writes):
    excluded_paths = [
        f"{directory}/{i}.sql"
        for directory in ("S_DB/P/bin", "S_DB/Vendor/v")
        for i in range(30)
    ]
    checkout = write_checkout(
        tmp_path,
        dict.fromkeys([*excluded_paths, "S_DB/P/v/a.sql", "S_DB/bin/v/b.sql"], ""),
    )
    files = read_checkout(spark, checkout, ["vendor"], ["*_DB/*"])
    assert to_multiset(files.select("project", "path")) == to_multiset(
        [("P", "v/a.sql"), ("bin", "v/b.sql")]
    )
    assert sum(get_rows_written(writes)) < 15


def test_usage_and_drift_audits_support_nested_checkout(spark, tmp_path, nested):
    input_dir = write_index_usage(tmp_path, "Codes", "Old")
    target = str(tmp_path / "report")
    assert to_multiset(
        jobs.checkout_usage_audit(spark, input_dir, checkout=nested, target=target)
    ) == to_multiset(
        [
            (
                "ref",
                "dbo",
                "codes",
                NEVER,
                NEVER,
                "Y",
                2,
                "Load_DB/LoadETL/dbo/Views/Listed.sql",
            ),
            ("ref", "dbo", "old", NEVER, NEVER, None, 0, None),
        ]
    )
    assert set(Table(spark, target).read().select("run_at").collect()) == {
        ("2021-12-01 12:30:00 PM",)
    }
    defaults = {
        "project": "LoadETL",
        "database_name": "D",
        "schema_name": "dbo",
        "type_code": "V",
        "type_desc": "VIEW",
    }
    views = [
        {**defaults, "object_id": i, "object_name": name}
        for i, name in enumerate(["Listed", "Lost"])
    ]
    drift = jobs.checkout_drift_audit(
        spark, append_input(tmp_path, "catalog_objects", views), checkout=nested
    )
    assert dict(drift.select("object_name", "found").collect()) == {
        "Listed": "Y",
        "Lost": "N",
    }


def test_file_is_searched_once_if_any_ancestor_project_includes_it(spark, tmp_path):
    included_paths = [
        "aETL/bETL/v/twice.sql",
        "aETL/bETL/bin/outer.sql",
        "aETL/bin/cETL/v/inner.sql",
        "aETL/dETL/top.SQL",
    ]
    excluded_paths = [
        "_Template_ETL/v/a.sql",
        "exclusionfolder/eETL/v/a.sql",
        "aETL/bin/cETL/a.sql",
        "ETLs/v/a.sql",
    ]
    checkout = write_checkout(
        tmp_path / "tree",
        dict.fromkeys(included_paths + excluded_paths, "[$(Ref)].dbo.Codes"),
    )
    audit = jobs.checkout_usage_audit(
        spark, write_index_usage(tmp_path, "Codes"), checkout=checkout
    )
    assert audit.select("file_count", "source_path").collect() == [
        (4, min(included_paths))
    ]


def test_unhandled_file_of_any_type_skips_drop_script_and_preserves_existing_one(
    spark, tmp_path, nested
):
    project_reports = [
        ("_RÉPORTS", "ABC_001"),
        ("_réports", "ABC_002"),
        (None, "ABC_001"),
        ("_Réports", "002"),
    ]
    requests = [
        {
            "request_id": request_id,
            "job": "retire",
            "project": project,
            "report_id": report_id,
        }
        for request_id, (project, report_id) in enumerate(project_reports)
    ]
    scripts_dir = tmp_path / "scripts"
    write_checkout(
        scripts_dir, {f"_réports/Drop_ABC_00{i}_Objects.sql": "earlier" for i in (1, 2)}
    )
    result = jobs.checkout_report_retirement(
        spark,
        append_input(tmp_path, "job_requests", requests),
        checkout=nested,
        layout=["**/*.sqlproj"],
        folder=str(scripts_dir),
    )
    assert sorted(result.drop("report_id", "script").collect()) == [
        (0, "ok", 2, 0, None),
        (1, "unhandled_folder", 1, 2, "_002"),
        (2, "ok", 0, 0, None),
        (3, "invalid_id", 0, 0, None),
    ]
    assert (
        b"\r\nDROP INDEX ix ON t\r\n"
        in (scripts_dir / "_réports/Drop_ABC_001_Objects.sql").read_bytes()
    )
    assert (scripts_dir / "_réports/Drop_ABC_002_Objects.sql").read_text() == "earlier"


def test_resumed_run_uses_original_checkout_snapshot(spark, tmp_path, nested):
    defaults = {
        "project": "LoadETL",
        "database_name": "D",
        "schema_name": "dbo",
        "type_code": "V",
        "type_desc": "VIEW",
    }
    views = [
        {**defaults, "object_id": i, "object_name": name}
        for i, name in enumerate(["Listed", "Lost"])
    ]
    input_dir = append_input(tmp_path, "catalog_objects", views)
    reports_dir = str(tmp_path / "reports")
    write_index_usage(tmp_path, "Codes", "Old")
    jobs.estate_audit_run(
        spark, input_dir, audits=["source_audit"], folder=reports_dir, checkout=nested
    )
    write_checkout(
        tmp_path / "nested",
        {"Load_DB/LoadETL/dbo/Views/Lost.sql": "SELECT 1 FROM [$(Ref)].dbo.Old"},
    )
    summary = jobs.estate_audit_run(
        spark, input_dir, folder=reports_dir, checkout=nested
    )
    assert to_multiset(
        summary.select("audit", "rows_loaded", "findings")
    ) == to_multiset(zip(AUDITS, (6, 2, 2), (5, 1, 1)))
    for name in ("table_usage_audit", "catalog_drift_audit"):
        source_paths = (
            Table(spark, f"{reports_dir}/{name}").read().select("source_path")
        )
        assert to_multiset(source_paths) == to_multiset(
            [("Load_DB/LoadETL/dbo/Views/Listed.sql",), (None,)]
        )
