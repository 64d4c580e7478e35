"""Tests for the coverage termination rules and the letter job's table handling, with hand-computed results."""

from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerline.plans.enrolment import jobs
from ledgerline.sources.tables import Table
from tests.tables import append_input

at = datetime.fromisoformat
OPEN_END_DATE = "2199-12-31"


def make_event(kind, effective, recorded=None, own=False, **overrides):
    return {
        "kind": kind,
        "eff_at": at(effective),
        "recorded_at": at(recorded or effective),
        "own": own,
        **overrides,
    }


def make_span(eligible, end, start="2015-01-01", created="2015-01-01", category="M"):
    timestamps = {"eff_at": at(start), "term_at": at(end), "created_at": at(created)}
    return {"eligible": eligible, "category": category, **timestamps}


def make_case(
    expected,
    *events,
    spans=None,
    relation="M",
    born=None,
    opt_in=("2012-01-01", OPEN_END_DATE),
    mailed=None,
    **group,
):
    """Build a test case for one member in their own group. The defaults satisfy every condition for a letter."""
    spans = spans or [make_span("Y", "2016-01-01", created="2017-01-10")]
    return locals()


STOP = make_event("TM", "2016-03-31")
STARTED = make_event("SL", "2015-01-01")
SEPARATION_EVENT = make_event("SE", "2016-03-31", own=True)
LAPSED_SPANS = [make_span("Y", "2016-01-01"), make_span("N", OPEN_END_DATE)]

CASES = {
    "plain stop": make_case("2016-03-31", STOP),
    "earlier of two stops keyed on one day": make_case(
        "2016-03-31", make_event("TM", "2016-04-30", "2016-03-31 09:00"), STOP
    ),
    "later keyed stop wins": make_case(
        "2016-04-30", STOP, make_event("TM", "2016-04-30")
    ),
    "stop without a reason": make_case(
        None, make_event("TM", "2016-03-31", reason=None)
    ),
    "stop on the opt-in's first day": make_case(
        "2016-03-31", STOP, opt_in=("2016-03-31", OPEN_END_DATE)
    ),
    "stop on the opt-in's last day": make_case(
        None, STOP, opt_in=("2012-01-01", "2016-03-31")
    ),
    "keyed exactly at the last letter": make_case(None, STOP, mailed="2016-03-31"),
    "keyed after the last letter": make_case(
        "2016-03-31", STOP, mailed="2016-03-30 23:59"
    ),
    "keyed exactly at go-live": make_case(
        "2016-03-31", make_event("TM", "2016-03-31", "2016-01-01")
    ),
    "keyed before go-live": make_case(
        None, make_event("TM", "2016-03-31", "2015-12-31 23:59")
    ),
    "padded size": make_case("2016-03-31", STOP, size="02"),
    "size that is no number": make_case(None, STOP, size="n/a"),
    "group without a status": make_case(None, STOP, status=None),
    "lapse after a start": make_case("2016-03-31", STARTED, STOP, spans=LAPSED_SPANS),
    "lapse without a start": make_case(None, STOP, spans=LAPSED_SPANS),
    "lapse resumed since": make_case(
        None, STARTED, STOP, make_event("RI", "2016-05-01"), spans=LAPSED_SPANS
    ),
    "dental cover goes on": make_case(
        None,
        STARTED,
        STOP,
        spans=[*LAPSED_SPANS, make_span("Y", "2016-04-01", category="D")],
    ),
    "dental cover ends too": make_case(
        "2016-03-31",
        STARTED,
        STOP,
        spans=[*LAPSED_SPANS, make_span("Y", "2016-03-31", category="D")],
    ),
    "never covered": make_case(
        None, STARTED, STOP, spans=[make_span("N", OPEN_END_DATE)]
    ),
    "spouse with no earlier history": make_case(
        "2016-03-31", SEPARATION_EVENT, spans=LAPSED_SPANS, relation="W"
    ),
    "spouse resumed since": make_case(
        None,
        make_event("TM", "2016-01-01"),
        SEPARATION_EVENT,
        make_event("RI", "2016-05-01", own=True),
        spans=LAPSED_SPANS,
        relation="H",
    ),
    "household's older resume beats the spouse's own": make_case(
        "2016-03-31",
        *(
            make_event("TM", "2016-01-01"),
            make_event("RI", "2016-01-15"),
            SEPARATION_EVENT,
            make_event("RI", "2016-05-01", own=True),
        ),
        spans=LAPSED_SPANS,
        relation="H",
    ),
    "child in a leap February": make_case(
        "2016-02-29", STARTED, relation="D", born="1990-02-10"
    ),
    "child whose month has just begun": make_case(
        "2017-01-31", STARTED, relation="S", born="1991-01-31"
    ),
    "child whose month is ahead": make_case(
        None, STARTED, relation="S", born="1991-02-01"
    ),
    "child separated ahead, keyed today": make_case(
        "2017-02-28",
        STARTED,
        make_event("SE", "2017-02-28", "2017-01-10", own=True),
        relation="S",
        born="1991-02-01",
    ),
    "child whose only stop was keyed yesterday": make_case(
        None,
        STARTED,
        make_event("SE", "2017-01-31", "2017-01-09", own=True),
        relation="S",
        born="1991-01-31",
    ),
    "child in a household without events": make_case(
        None, relation="S", born="1991-01-31"
    ),
}


def write_cases(data_dir, cases, go_live="2016-01-01", id_width=8):
    tables = defaultdict(list, letter_ledger=[])
    for case_id, case in enumerate(cases):
        keys = dict.fromkeys(
            ("member_id", "subscriber_id", "group_key", "subscriber_group_key"), case_id
        )
        keys["group_id"] = str(case_id).zfill(id_width)
        open_ended = {"term_at": at(OPEN_END_DATE), "group_term_at": at(OPEN_END_DATE)}
        attributes = [
            {"name": "size", "value": case["group"].get("size", "1"), **open_ended},
            {"name": "state", "value": "OR", **open_ended},
            {
                "name": "opt_in",
                "value": "Y",
                "eff_at": at(case["opt_in"][0]),
                "term_at": at(case["opt_in"][1]),
            },
        ]
        tables["employer_groups"].append(
            {**keys, "status": "AC", **case["group"], "attributes": attributes}
        )
        birth_at = case["born"] and at(case["born"])
        tables["members"].append(
            {
                **keys,
                "relation": case["relation"],
                "birth_at": birth_at,
                "source_ref": at(OPEN_END_DATE),
            }
        )
        tables["coverage_spans"] += [{**keys, **row} for row in case["spans"]]
        event_defaults = {**keys, "category": "M", "reason": "LEFT", "family_ind": "A"}
        tables["eligibility_events"] += [
            {
                **event_defaults,
                **row,
                "row_id": 10 * case_id + index,
                "member_id": case_id if row["own"] else None,
            }
            for index, row in enumerate(case["events"])
        ]
        if case["mailed"]:
            tables["letter_ledger"].append(
                {**keys, "letter_type": "term ", "created_at": at(case["mailed"])}
            )
    for name, rows in tables.items():
        append_input(data_dir, name, rows)
    return append_input(
        data_dir,
        "job_requests",
        [{"job": "letters", "go_live": go_live and at(go_live)}],
    )


@pytest.fixture(scope="module")
def cases_dir(spark, tmp_path_factory):
    return write_cases(tmp_path_factory.mktemp("letters"), CASES.values())


@pytest.fixture(scope="module")
def notices(spark, cases_dir):
    case_names = list(CASES)
    return {
        case_names[row.member_id]: f"{row.term_at:%F}"
        for row in jobs.termination_letters(spark, cases_dir).collect()
    }


@pytest.mark.parametrize("name", CASES)
def test_termination_rule(notices, name):
    assert notices.get(name) == CASES[name]["expected"]


def test_no_letters_without_a_go_live_setting(spark, tmp_path):
    assert jobs.termination_letters(
        spark, write_cases(tmp_path, CASES.values(), go_live=None)
    ).isEmpty()


def test_group_id_over_max_length_fails_without_publishing(spark, tmp_path):
    data_dir = write_cases(tmp_path, [CASES["plain stop"]], id_width=9)
    target = str(tmp_path / "notices")
    with pytest.raises(Exception, match="group_id is longer than 8"):
        jobs.termination_letters(spark, data_dir, target=target)
    assert not Table(spark, target).exists()
