"""Tests for the estate audits, using synthetic SQL and hand-computed expected results."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from ledgerline.plans.estate import jobs
from ledgerline.sources.tables import Table
from tests.tables import to_multiset, append_input

RULE_CASES = [
    ("Views", "SELECT *\n FROM t", "select_star", "Y"),
    ("Views", "-- SELECT * FROM t", "select_star", "N"),
    ("Views", "/* never closed\nSELECT * FROM t", "select_star", "N"),
    ("Views", "/* /* */ SELECT/**/* FROM t */", "select_star", "Y"),
    ("Views", "WHERE EXISTS ( SELECT * FROM t)", "select_star", "N"),
    ("Views", "SELECT * FROM u WHERE EXISTS(SELECT * FROM t)", "select_star", "Y"),
    ("Tables", "SELECT * FROM t", "select_star", None),
    ("Functions", "INSERT INTO t VALUES (1)", "bare_insert", "Y"),
    ("Functions", "INSERT INTO t (a) VALUES (1)", "bare_insert", "N"),
    ("Functions", "insert " * 200_000, "bare_insert", "N"),
    ("Functions", "/*" + "x" * 2_000_000 + "*/ OUTPUT deleted.*", "deleted_star", "Y"),
    (
        "Stored Procedures",
        "create\tprocedure [DBO].[GetSqlLogLonger]",
        "meets_syntax",
        "Y",
    ),
    ("Stored Procedures", "CREATE PROC dbo.GetSqlLog", "meets_syntax", "N"),
    (
        "Stored Procedures",
        "CREATE OR ALTER PROCEDURE dbo.GetSqlLog",
        "meets_syntax",
        "N",
    ),
    ("Synonyms", "CREATE null dbo.GetSqlLog", "meets_syntax", "N"),
]


def make_catalog_object(
    object_id, name, database="Sales", schema="dbo", kind="USER_TABLE", **overrides
):
    names = {
        "database_name": database,
        "schema_name": schema,
        "object_name": name,
        "project": "SalesETL",
    }
    defaults = {
        "database_id": 5,
        "type_code": "U ",
        "type_desc": kind,
        "created_at": datetime(2020, 1, 1),
    }
    return {"object_id": object_id, **names, **defaults, **overrides}


def write_source_files(input_dir, files):
    return append_input(
        input_dir,
        "source_files",
        [dict(zip(("project", "path", "content"), f, strict=True)) for f in files],
    )


def write_job_requests(input_dir, job, requests):
    return append_input(
        input_dir,
        "job_requests",
        [{"request_id": i, "job": job, **params} for i, params in enumerate(requests)],
    )


def test_coding_rules(spark, tmp_path):
    files = [
        (str(i), f"dbo/{directory}/GetSqlLog.sql", sql)
        for i, (directory, sql, *_) in enumerate(RULE_CASES)
    ]
    flags = {
        int(row.project): row
        for row in jobs.source_audit(
            spark, write_source_files(tmp_path, files)
        ).collect()
    }
    assert [flags[i][case[2]] for i, case in enumerate(RULE_CASES)] == [
        case[3] for case in RULE_CASES
    ]


def test_usage_audit_matches_whole_table_names_and_retains_each_run(spark, tmp_path):
    append_input(
        tmp_path,
        "index_usage",
        [
            {"database_name": "D", "schema_name": "S", "table_name": t}
            for t in ("T1", "T10")
        ],
    )
    input_dir = write_source_files(
        tmp_path, [("SalesETL", "dbo/v.sql", "FROM [$(d)].s.[t10] -- [$(d)].s.t1")]
    )
    report = Table(spark, str(tmp_path / "report"))
    never = datetime(1900, 1, 1)
    jobs.table_usage_audit(spark, input_dir, target=report.path, branch="feature/x")
    result = jobs.table_usage_audit(
        spark, input_dir, target=report.path, run_at=datetime(2021, 7, 1, 4)
    )
    assert to_multiset(result) == to_multiset(
        [("d", "s", "t1", never, never, None), ("d", "s", "t10", never, never, "Y")]
    )
    row_counts_by_run = to_multiset(report.read().select("run_at", "branch"))
    assert row_counts_by_run == {
        ("2021-12-01 12:30:00 PM", "x"): 2,
        ("2021-07-01 12:00:00 AM", "main"): 2,
    }


def test_drift_audit_finds_constraints_in_uncommented_code_of_own_or_shared_project(
    spark, tmp_path
):
    names = ("PK_own", "PK_shared", "PK_commented")
    objects = [
        make_catalog_object(i, name, kind="PRIMARY_KEY_CONSTRAINT")
        for i, name in enumerate(names)
    ]
    append_input(
        tmp_path,
        "catalog_objects",
        [*objects, objects[1] | {"object_id": 3, "project": "AVendorApp"}],
    )
    files = [
        ("salesetl", "dbo/Tables/Old/t.sql", "pk_own2 /* PK_commented */"),
        ("Shared", "DBO/tables/u.SQL", "PK_shared"),
    ]
    result = jobs.catalog_drift_audit(spark, write_source_files(tmp_path, files))
    assert dict(result.select("object_id", "found").collect()) == {
        0: "Y",
        1: "Y",
        2: "N",
        3: "N",
    }


def test_dependents_are_filtered_by_database_selector_and_sorted(spark, tmp_path):
    dependents = [
        make_catalog_object(i, "v", database, refs=[{"ref_object": "T"}])
        for i, database in enumerate("cBa")
    ]
    append_input(tmp_path, "catalog_objects", dependents)
    requests = [
        {"database_name": selector, "object_list": "t, t"}
        for selector in (None, "a, b", "a%,b", "_%")
    ]
    rows = jobs.object_dependents(
        spark, write_job_requests(tmp_path, "dependents", requests)
    ).collect()
    assert (
        " ".join(f"{row.request_id}{row.referencing_database}" for row in rows)
        == "0a 0B 0c 1a 1B 3a 3B 3c"
    )


def test_table_in_another_schema_fails_only_column_validation(spark, tmp_path):
    columns = [{"column_name": "Id", "type_name": "nvarchar", "max_length": -1}]
    append_input(
        tmp_path,
        "catalog_objects",
        [
            make_catalog_object(1, "other"),
            make_catalog_object(2, "T", schema="ops", table_columns=columns),
        ],
    )
    requests = [(None, "ALL"), (None, " id "), ("OPS", "id")]
    requests = [
        {
            "database_name": "sales",
            "schema_name": s,
            "table_name": "t",
            "column_list": c,
        }
        for s, c in requests
    ]
    rejects = Table(spark, str(tmp_path / "rejects"))
    result = jobs.column_properties(
        spark,
        write_job_requests(tmp_path, "properties", requests),
        rejects=rejects.path,
    )
    assert result.collect() == [(2, "T", "Id", "NVARCHAR", -1, None, None, "NOT NULL")]
    assert rejects.read().collect() == [(1, 4, "id")]


def test_report_objects_lists_objects_and_writes_counts(spark, tmp_path):
    index_sql = "USE x\r\nGO\r\nIF 1 = 1\r\n\r\n  DROP INDEX i\r\nELSE\r\nGO"
    write_source_files(
        tmp_path,
        [
            ("R", "a/proc/p_10012.sql", None),
            ("R", "a/IDX/i_001.sql", index_sql),
            ("R", "001.txt", ""),
        ],
    )
    requests = [
        {"project": "r", "report_id": report_id}
        for report_id in ("REPT_001", "rept_001", "REPT_777")
    ]
    counts = Table(spark, str(tmp_path / "counts"))
    result = jobs.report_objects(
        spark, write_job_requests(tmp_path, "retire", requests), count_table=counts.path
    )
    assert set(result.select("status", "object_name", "seq", "snippet").collect()) == {
        ("ok", "i_001", 1, "IF 1 = 1\n  DROP INDEX i"),
        ("ok", "p_10012", 2, None),
        ("unhandled_folder", "001", None, None),
        ("invalid_id", None, None, None),
    }
    assert to_multiset(counts.read()) == to_multiset(
        [(0, "REPT_001", 2, 1), (1, "rept_001", 0, 0), (2, "REPT_777", 0, 0)]
    )


def test_snapshot_refresh_deletes_stale_rows_even_if_database_has_no_new_rows(
    spark, tmp_path
):
    objects = [
        make_catalog_object(1, "t", "A_Test", "sys"),
        make_catalog_object(2, "t", "B_test"),
        make_catalog_object(3, "t", "CxTest", "sys"),
    ]
    input_dir = append_input(tmp_path, "catalog_objects", objects)
    target = str(tmp_path / "snapshot")
    first_run, second_run = (
        to_multiset(jobs.catalog_snapshot_refresh(spark, input_dir, target=target))
        for _ in range(2)
    )
    assert first_run == second_run
    assert {row[0]: row[-1].month for row in first_run} == {2: 12, 3: 1}


def test_run_with_unknown_audit_or_missing_input_writes_nothing(spark, tmp_path):
    input_dir = write_source_files(tmp_path, [])
    reports_dir = tmp_path / "reports"
    with pytest.raises(ValueError, match="spelling_audit"):
        jobs.estate_audit_run(
            spark,
            input_dir,
            audits=["source_audit", "spelling_audit"],
            folder=str(reports_dir),
        )
    with pytest.raises(AnalysisException, match="catalog_objects"):
        jobs.estate_audit_run(spark, input_dir, folder=str(reports_dir))
    assert not reports_dir.exists()


def test_usage_audit_accumulates_databases_within_one_run(spark, tmp_path):
    append_input(
        tmp_path,
        "index_usage",
        [
            {"database_name": name, "schema_name": "s", "table_name": "t"}
            for name in "AB"
        ],
    )
    input_dir = write_source_files(tmp_path, [])
    report = Table(spark, str(tmp_path / "report"))
    for name in "ab":
        result = jobs.table_usage_audit(
            spark, input_dir, target=report.path, database=name
        )
        assert [row.database_name for row in result.collect()] == [name]
    assert report.read().count() == 2


def write_checkout(root, files):
    for relative_path, text in files.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_text(text, "utf-16")
    return str(root)


def test_checkout_is_audited_against_project_manifests(spark, tmp_path):
    files = {
        "P/_p.SQLPROJ": "<!-- listed -->",
        "P/dbo/deep.sqlproj": "Other",
        "AVendor/dbo/Views/v.sql": "",
    }
    root = write_checkout(
        tmp_path / "tree",
        files | {"P/dbo/Views/Listed.sql": "", "P/dbo/Views/Other.sql": ""},
    )
    report = jobs.checkout_source_audit(spark, root).select(
        "file_name", "in_manifest", "run_by"
    )
    assert to_multiset(report) == to_multiset(
        [("Listed.sql", "Y", "auditor"), ("Other.sql", "N", "auditor")]
    )
    jobs.source_tree_load(spark, root, target=str(tmp_path / "source_files"))
    report_from_table = jobs.source_audit(spark, str(tmp_path)).select(
        "file_name", "in_manifest"
    )
    assert dict(report_from_table.collect()) == {
        "Listed.sql": "Y",
        "Other.sql": "N",
        "v.sql": "N",
    }


def test_source_path_is_first_match_in_highest_priority_root(spark, tmp_path):
    project_dir = "sales_db/SalesETL/dbo/Tables"
    shared_dir = "Shared/Shared/dbo/Tables"
    files = {
        f"{project_dir}/b.sql": "PK_a [pk b]",
        f"{project_dir}/Z/a.sql": "pk_a",
        f"{shared_dir}/B.sql": "pk_a",
        f"{shared_dir}/c.sql": "",
    }
    objects = [
        make_catalog_object(0, "B"),
        make_catalog_object(1, "c"),
        make_catalog_object(2, "c", project="SalesApp"),
    ]
    objects += [
        make_catalog_object(i, name, kind="CHECK_CONSTRAINT")
        for i, name in enumerate(["PK_A", "PK b", "none"], 3)
    ]
    root = write_checkout(tmp_path / "tree", files)
    result = jobs.checkout_drift_audit(
        spark, append_input(tmp_path, "catalog_objects", objects), checkout=root
    )
    expected = [
        f"{project_dir}/b.sql",
        f"{shared_dir}/c.sql",
        None,
        f"{project_dir}/Z/a.sql",
        f"{project_dir}/b.sql",
        None,
    ]
    assert [row[-2:] for row in sorted(result.collect())] == [
        ("Y" if path else "N", path) for path in expected
    ]


def test_every_request_returns_drop_statements_or_failure_status(spark, tmp_path):
    paths = [
        "idx/i_001.sql",
        "vw/é_001.sql",
        "idx/i_002.sql",
        "tbl/t_003.sql",
        "notes/003.txt",
    ]
    write_source_files(
        tmp_path,
        [
            ("R", path, "GO\nDROP INDEX i\nELSE" if "001" in path else "")
            for path in paths
        ],
    )
    report_ids = ["REP_001", "REP_002", "REP_003", "../../REP_004", "bad"]
    input_dir = write_job_requests(
        tmp_path,
        "retire",
        [{"project": "R", "report_id": report_id} for report_id in report_ids],
    )
    assert to_multiset(
        jobs.report_drop_statements(spark, input_dir).select(
            "request_id", "status", "statement"
        )
    ) == to_multiset(
        [
            (0, "ok", "DROP INDEX i"),
            (0, "ok", "DROP VIEW IF EXISTS [é_001];"),
            (1, "no_drop_code", None),
        ]
        + [
            (2, "withheld", None),
            (2, "unhandled_folder", None),
            (3, "no_objects", None),
            (4, "invalid_id", None),
        ]
    )

    output_dir = tmp_path / "out"
    write_checkout(
        output_dir,
        {"r/Drop_REP_001_Objects.sql": "old", "r/Drop_REP_003_Objects.sql": "old"},
    )
    scripts = jobs.report_drop_scripts(
        spark, input_dir, database="D", folder=str(output_dir)
    )
    assert [
        (row.status, row.object_count, row.script is None)
        for row in sorted(scripts.collect())
    ] == [
        ("ok", 2, False),
        ("incomplete", 1, False),
        ("unhandled_folder", 1, True),
        ("ok", 0, False),
        ("invalid_id", 0, True),
    ]
    header = b"USE D \r\nGO\r\n\r\n"
    first_count_comment = b"/* Object Count: 1 */\r\n"
    drop_statements = (
        b"DROP INDEX i\r\nGO\r\n\r\n/* Object Count: 2 */\r\n"
        b"IF EXISTS (SELECT * FROM sys.objects WHERE NAME = '?_001')\r\n"
        b"BEGIN\r\n\tDROP VIEW ?_001\r\n\tPRINT 'Dropped View ?_001' \r\nEND\r\nGO\r\n\r\n"
    )
    assert {
        str(path.relative_to(output_dir)): path.read_bytes()
        for path in tmp_path.rglob("*.sql")
    } == {
        "r/Drop_REP_001_Objects.sql": header + first_count_comment + drop_statements,
        "r/Drop_REP_002_Objects.sql": header + first_count_comment + b"GO\r\n\r\n",
        "r/Drop_REP_003_Objects.sql": b"",
        "r/Drop_%2E%2E%2F%2E%2E%2FREP_004_Objects.sql": header,
    }
