"""Tests for streaming jobs with out-of-order batches and failures before or after the table commit."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from ledgerline.sources.schemas import get_declared_schema
from ledgerline.sources.storage import Storage
from ledgerline.sources.tables import Table
from ledgerline.streaming import check_sql, jobs
from ledgerline.streaming.marks import LedgerWatermarks
from tests.tables import (
    assert_equals_sql,
    append_input,
    get_physical_plan,
    get_rows_written,
)

STREAMS = {
    jobs.stream_step_runtimes: ("step_log", check_sql.RUNTIMES_WITHIN_RUNS),
    jobs.stream_hourly_step_errors: ("step_log", check_sql.HOURLY_STEP_ERRORS),
    jobs.stream_run_sessions: ("step_log", check_sql.RUN_SESSIONS),
    jobs.stream_eligibility_status: (
        "eligibility_events",
        check_sql.ELIGIBILITY_STATUS,
    ),
    jobs.stream_unreported_stops: ("eligibility_events", check_sql.UNREPORTED_STOPS),
    jobs.stream_stop_resume_matches: (
        "eligibility_events",
        check_sql.STOP_RESUME_MATCHES,
    ),
    jobs.stream_feed_latest_snapshot: ("drug_feed", check_sql.FEED_LATEST_SNAPSHOT),
    jobs.stream_table_last_use: ("index_usage", check_sql.TABLE_LAST_USE),
}


def make_failing_commit(fail_after_commit):
    original_publish = Storage.publish_text

    def failing_publish(storage, name, text):
        if fail_after_commit:
            original_publish(storage, name, text)
        raise OSError("power cut")

    return failing_publish


def test_snapshot_advances_to_newer_quarter_and_ignores_older(spark, tmp_path):
    line_ids_per_batch = []
    for line_id, (year, quarter) in enumerate(
        [(None, 1), (2020, 4), (2021, 1), (2020, 4), (2021, 1)]
    ):
        data_dir = append_input(
            tmp_path,
            "drug_feed",
            [{"line_id": line_id, "feed_year": year, "feed_quarter": quarter}],
        )
        snapshot_df = jobs.stream_feed_latest_snapshot(
            spark, data_dir, target=str(tmp_path / "target")
        )
        line_ids_per_batch.append(sorted(row.line_id for row in snapshot_df.collect()))
    assert line_ids_per_batch == [[], [1], [2], [2], [2, 4]]


def test_late_entry_updates_adjacent_entries_without_rewriting_run(
    spark, tmp_path, writes
):
    def make_log_entry(entry_id, run_id, minutes):
        return {
            "id": entry_id,
            "run_id": run_id,
            "logged_at": datetime(2021, 3, 1) + timedelta(minutes=minutes),
        }

    data_dir = append_input(
        tmp_path, "step_log", [make_log_entry(i, 1, i) for i in range(3000)]
    )
    target = str(tmp_path / "target")
    jobs.stream_step_runtimes(spark, data_dir, target=target)
    writes.clear()
    append_input(
        tmp_path,
        "step_log",
        [make_log_entry(5000, 1, 600.5), make_log_entry(5001, 9000, 0)],
    )
    result_df = jobs.stream_step_runtimes(spark, data_dir, target=target)
    # Expected writes: the micro-batch; one full hour plus the first and last entries of the other 49 hours;
    # the two new entries plus the late entry's predecessor.
    assert get_rows_written(writes) == [2, 60 + 2 * 49, 3]
    assert "LessThanOrEqual(run_id,1)" in get_physical_plan(writes[1][0])
    assert_equals_sql(result_df, data_dir, check_sql.RUNTIMES_WITHIN_RUNS)


def test_watermarks_merge_to_max_and_lookup_pushes_down_member_filter(spark, tmp_path):
    def make_letter_df(member_id, letter_type, mailed_day, event_day):
        row = (
            member_id,
            letter_type,
            "g1",
            datetime(2016, 1, mailed_day),
            event_day and datetime(2016, 1, event_day),
        )
        return spark.createDataFrame([row], get_declared_schema("letter_ledger"))

    Table(spark, str(tmp_path / "letter_ledger")).replace(
        make_letter_df(1, "TERM", 5, 9)
    )
    watermarks = LedgerWatermarks(spark)
    watermarks.follow(str(tmp_path))
    watermarks.add(
        make_letter_df(1, "term ", 7, None)
        .union(make_letter_df(1, "WELC", 30, 30))
        .union(make_letter_df(900, "TERM", 8, 8))
    )
    result_df = watermarks.of(spark.range(1, 2).toDF("member_id"), "Term")
    assert result_df.collect() == [
        (1, "G1", datetime(2016, 1, 7), datetime(2016, 1, 9))
    ]
    assert "LessThanOrEqual(member_id,1)" in get_physical_plan(result_df)
    watermarks.compact()
    assert watermarks.read().count() == 3
