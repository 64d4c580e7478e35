"""Tests for step runtimes, with hand-computed results."""

from datetime import datetime

import pytest

from ledgerline.plans.logs import jobs
from tests.tables import append_input

at = datetime.fromisoformat


def collect_runtimes(spark, data_dir, times, start="2021-01-01", end="2021-12-31"):
    append_input(
        data_dir,
        "step_log",
        [
            {"id": entry_id, "run_id": entry_id, "logged_at": at(time)}
            for entry_id, time in enumerate(times)
        ],
    )
    return jobs.step_runtimes(
        spark, str(data_dir), start=at(start), end=at(end)
    ).collect()


@pytest.mark.parametrize(
    ("times", "expected"),
    [
        (
            ["07-09 10:05", "07-09 10:20", "07-09 10:00"],
            ["00:15:00.000", "00:20:00.000", "00:05:00.000"],
        ),
        (["07-09 10:00"], ["00:00:00.000"]),
        (["07-09 10:00", "07-10 11:00:00.0019"], ["01:00:00.001", "01:00:00.001"]),
        ([], []),
    ],
    ids=[
        "last entry holds the total",
        "lone entry",
        "wraps at a day and cuts",
        "no entries",
    ],
)
def test_runtimes_ordered_by_id(spark, tmp_path, times, expected):
    assert [
        row.runtime
        for row in collect_runtimes(spark, tmp_path, [f"2021-{time}" for time in times])
    ] == expected


def test_range_filter_uses_rounded_local_time(spark, tmp_path):
    times = [
        f"2021-07-09 {time}"
        for time in ("16:59:59.4", "16:59:59.5", "18:00:00.4", "18:00:00.5")
    ]
    rows_in_range = collect_runtimes(
        spark, tmp_path, times, "2021-07-09 10:00", "2021-07-09 11:00"
    )
    assert [(row.id, f"{row.logged_at_utc:%T.%f}") for row in rows_in_range] == [
        (1, "17:00:00.000000"),
        (2, "18:00:00.000000"),
    ]


def test_range_filter_matches_both_occurrences_of_ambiguous_dst_hour(spark, tmp_path):
    times = [f"2021-11-07 {time}" for time in ("08:15", "08:45", "09:15", "09:45")]
    assert [
        row.id
        for row in collect_runtimes(
            spark, tmp_path, times, "2021-11-07 01:00", "2021-11-07 01:30"
        )
    ] == [0, 2]
