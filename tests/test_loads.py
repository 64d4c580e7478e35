"""Tests for how the feed and directory loads write their tables. The invalid values are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from ledgerline.plans.directory.jobs import directory_membership_load
from ledgerline.plans.feed import jobs
from ledgerline.sources.tables import Table
from tests.tables import to_multiset, append_input


def make_feed_line(line_id, year, quarter, **overrides):
    return {
        "line_id": line_id,
        "feed_year": year,
        "feed_quarter": quarter,
        "ndc": "00002143380",
        **overrides,
    }


def test_snapshot_load_casts_latest_quarter_and_quarantines_invalid_lines(
    spark, tmp_path
):
    valid_line = make_feed_line(
        2,
        2021,
        1,
        units_per_pkg_size="2500",
        market_date="02/29/2020",
        labeler_name="NA",
    )
    data_dir = append_input(
        tmp_path,
        "drug_feed",
        [
            make_feed_line(1, 2020, 4),
            valid_line,
            make_feed_line(3, 2021, 1, market_date="02/30/2020"),
        ],
    )
    table_paths = {
        name: str(tmp_path / name) for name in ("stage", "target", "rejects")
    }
    jobs.drug_snapshot_load(spark, data_dir, **table_paths)
    loaded_df = jobs.drug_snapshot_load(spark, data_dir, **table_paths)
    assert loaded_df.select(
        "ndc", "units_per_pkg_size", "market_date", "labeler_name"
    ).collect() == [("00002143380", Decimal("2.500"), datetime(2020, 2, 29), None)]
    rejected_rows = (
        Table(spark, table_paths["rejects"])
        .read()
        .select("line_id", "violations")
        .collect()
    )
    assert rejected_rows == [(3, [("market_date", "02/30/2020", "bad_date")])]


def test_invalid_quarter_leaves_last_valid_snapshot_published(spark, tmp_path):
    lines = [
        make_feed_line(1, 2020, 1, cod_status="long"),
        make_feed_line(2, 2020, 2),
        make_feed_line(3, 2020, 3, units_per_pkg_size="1,000"),
    ]
    attempts_df = jobs.snapshot_publish_rollback(
        spark, append_input(tmp_path, "drug_feed", lines), target=str(tmp_path / "live")
    )
    assert [row[4:] for row in attempts_df.collect()] == [
        (False, None, None, 0),
        (True, 2020, 2, 1),
        (False, 2020, 2, 1),
    ]
    assert Table(spark, str(tmp_path / "live")).read().first().line_id == 2


def test_membership_load_from_json_preserves_target_schema(spark, tmp_path):
    accounts = [
        {
            "user_id": "a",
            "dn": "CN=a",
            "control_flags": 512,
            "member_of": ["CN=O'Hara\\, Team,OU=g", "CN=x", "CN=x"],
        },
        {
            "user_id": "service",
            "dn": "CN=s",
            "control_flags": 66048,
            "member_of": ["CN=x"],
        },
        {"user_id": "left", "dn": "CN=l,OU=Disabled Users,DC=x"},
        {
            "user_id": "nested",
            "dn": "CN=n,OU=Old,OU=Disabled Users,DC=x",
            "member_of": [],
        },
        {"user_id": "idle", "dn": "CN=i,OU=Staff,DC=x"},
    ]
    (tmp_path / "export.json").write_text(
        "\n".join(
            json.dumps({"account_type": 805306368, **account}) for account in accounts
        )
    )
    target = str(tmp_path / "memberships")
    Table(spark, target).replace(
        spark.sql("SELECT 'stale' AS group_name, 'gone' AS user_id")
    )
    loaded_df = directory_membership_load(
        spark, str(tmp_path), json_export="export.json", target=target
    )
    assert to_multiset(loaded_df) == {
        ("O'Hara\\", "a"): 1,
        ("x", "a"): 2,
        ("Disabled Users", "left"): 1,
        ("Old", "nested"): 1,
    }

    (tmp_path / "cut.json").write_text('{"user_id": "a", "dn"')
    with pytest.raises(Exception, match="cut.json"):
        directory_membership_load(
            spark, str(tmp_path), json_export="cut.json", target=target
        )
    assert to_multiset(Table(spark, target).read()) == to_multiset(loaded_df)


def test_upsert_of_corrected_quarter_replaces_previous_version(spark, tmp_path):
    def run_upsert(subdir, *lines):
        columns = ("line_id", "feed_quarter", "ndc", "labeler_name")
        data_dir = append_input(
            tmp_path / subdir,
            "drug_feed",
            [dict(zip(columns, line), feed_year=2021) for line in lines],
        )
        master_df = jobs.feed_master_upsert(
            spark, data_dir, target=str(tmp_path / "master")
        )
        return sorted(
            master_df.select("ndc", "labeler_name", "period_count", "listed").collect()
        )

    original_lines = [
        (1, 1, "b", "Old"),
        (2, 2, "a", "Zenith typo"),
        (3, 2, "b", "New"),
    ]
    assert run_upsert("first", *original_lines) == [
        ("a", "Zenith typo", 1, True),
        ("b", "New", 2, True),
    ]
    assert run_upsert("corrected", (2, 2, "a", "Acme")) == [
        ("a", "Acme", 1, True),
        ("b", "Old", 1, False),
    ]
    assert run_upsert("reverted", *original_lines) == [
        ("a", "Zenith typo", 1, True),
        ("b", "New", 2, True),
    ]
