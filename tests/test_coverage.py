"""Tests for enrolment coverage reports with non-default settings."""

from datetime import date, datetime, timedelta

import pytest

from ledgerline.plans.enrolment import jobs
from tests.tables import append_input, count_table_scans


@pytest.mark.parametrize(
    "job", [jobs.span_transitions, jobs.continuous_coverage, jobs.double_coverage]
)
def test_chained_scans_on_skewed_member_key_read_spans_once(
    spark, tmp_path, sliced, writes, job
):
    days = [datetime(2016, 1, 1) + timedelta(days=offset) for offset in range(300)]
    defaults = {
        "member_id": 1,
        "group_key": 1,
        "category": "M",
        "eligible": "Y",
        "product_id": "P",
    }
    spans = [
        {**defaults, "row_id": i, "eff_at": day, "term_at": day, "created_at": day}
        for i, day in enumerate(days)
    ]
    result = job(spark, append_input(tmp_path, "coverage_spans", spans))
    assert len(writes) == 3
    assert count_table_scans("coverage_spans", result, *[df for df, _ in writes]) == 1
