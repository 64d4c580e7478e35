"""Tests for reconciling eligibility events with coverage spans, with hand-computed results. All dates are in January 2017."""

from datetime import date, datetime

from ledgerline.plans.enrolment import jobs
from tests.tables import to_multiset, append_input


def day(day_of_month, hour=0):
    return datetime(2017, 1, day_of_month, hour)


def test_reconciliation_rules_on_single_household(spark, tmp_path):
    events = [
        (None, "SL", 1),
        (None, "tm ", 4),
        (None, "RI", 8),
        (2, "SE", 2),
        (3, "SE", 2),
        (3, "RI", 2),
    ]
    spans = [
        (1, "Y", day(2), day(6)),
        (1, "Y", day(6), day(8)),
        (2, "Y", day(1), day(31)),
        (3, "N", day(3), day(31)),
    ]
    spans += [(3, "Y", day(9, 12), day(9, 6))]
    append_input(
        tmp_path,
        "members",
        [{"member_id": member_id, "subscriber_id": 2} for member_id in (1, 2, 3, 4)],
    )
    append_input(
        tmp_path,
        "eligibility_events",
        [
            {
                "subscriber_id": 2,
                "member_id": member_id,
                "kind": kind,
                "category": category,
                "eff_at": day(eff_day, 9),
            }
            for member_id, kind, eff_day, category in [
                *[(*event, "M") for event in events * 2],
                (None, "TM", 9, "X"),
            ]
        ],
    )
    data_dir = append_input(
        tmp_path,
        "coverage_spans",
        [
            dict(
                zip(("member_id", "eligible", "eff_at", "term_at"), span), category="d"
            )
            for span in spans
        ],
    )
    covered = "covered_after_stop"
    uncovered = "active_without_cover"
    expected = [(1, covered, 5, 7), (1, uncovered, 9, 10), (2, covered, 3, 10)]
    expected += [
        (3, uncovered, 3, 4),
        (3, uncovered, 8, 10),
        (4, uncovered, 1, 4),
        (4, uncovered, 8, 10),
    ]
    target = str(tmp_path / "findings")
    jobs.eligibility_reconciliation(
        spark, data_dir, batch_date=date(2017, 1, 20), target=target
    )
    findings_df = jobs.eligibility_reconciliation(spark, data_dir, target=target)
    assert to_multiset(
        findings_df.selectExpr(
            "member_id", "finding", "day(first_day)", "day(last_day)"
        )
    ) == to_multiset(expected)
