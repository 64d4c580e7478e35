"""Tests for the provider reminder rules, with hand-computed results."""

from datetime import date, datetime

import pytest

from ledgerline.plans.enrolment import jobs
from ledgerline.plans.enrolment.networks import NetworkRule
from tests.tables import to_multiset, append_input

at = datetime.fromisoformat
OPEN_END_DATE = at("2199-12-31")


def make_span(
    member_id, product_id="A", created="2016-12-11 09:00", eligible="Y", ended=False
):
    period = (
        (at("2016-01-01"), at("2016-12-31"))
        if ended
        else (at("2017-01-01"), OPEN_END_DATE)
    )
    plan = {
        "group_key": 1,
        "class_id": "C",
        "plan_id": "P",
        "product_id": product_id,
        "category": "M",
    }
    timestamps = {"eff_at": period[0], "term_at": period[1], "created_at": at(created)}
    return {"member_id": member_id, "eligible": eligible, **plan, **timestamps}


def make_member(member_id, name="Doe", household=None, relation="M", providers=()):
    name_fields = dict.fromkeys(
        ("last_name", "first_name", "subscriber_last_name", "subscriber_first_name"),
        name,
    )
    assignments = [
        {"provider_id": provider_id, "kind": "MP", "term_at": term_at}
        for provider_id, term_at in providers
    ]
    return {
        "member_id": member_id,
        "subscriber_id": household or member_id,
        "relation": relation,
        "providers": assignments,
        **name_fields,
    }


def write_network_inputs(data_dir, members, spans):
    plans = [
        {"class_id": "C", "plan_id": "P", "product_id": "A", "network_code": "N1"},
        {
            "class_id": "C",
            "plan_id": "P",
            "product_id": "B",
            "network_code": "nx",
            "network_prefix": "B ",
        },
    ]
    append_input(data_dir, "employer_groups", [{"group_key": 1, "plans": plans}])
    append_input(
        data_dir,
        "coverage_spans",
        [{"row_id": row_id, **row} for row_id, row in enumerate(spans)],
    )
    return append_input(data_dir, "members", members)


def test_population_requires_coverage_change_exactly_30_days_ago_and_no_provider(
    spark, tmp_path
):
    (
        same_product,
        was_lapsed,
        other_product,
        first_span,
        too_new,
        too_old,
        placeholder,
        has_provider,
    ) = range(1, 9)
    spans = [
        make_span(member_id)
        for member_id in (
            same_product,
            was_lapsed,
            other_product,
            first_span,
            placeholder,
            has_provider,
        )
    ]
    spans += [
        make_span(same_product, ended=True),
        make_span(was_lapsed, eligible="N", ended=True),
    ]
    spans += [
        make_span(other_product, "B", ended=True),
        make_span(too_new, "A", "2016-12-12"),
        make_span(too_old, "A", "2016-12-10"),
    ]
    members = [make_member(member_id) for member_id in range(1, 7)]
    members.append(
        make_member(
            placeholder, providers=[("P8001", OPEN_END_DATE), ("P1", at("2018-01-01"))]
        )
    )
    members.append(
        make_member(
            has_provider, providers=[("P8001", OPEN_END_DATE), ("P1", OPEN_END_DATE)]
        )
    )
    population_df = jobs.network_population(
        spark, write_network_inputs(tmp_path, members, spans)
    )
    assert sorted(row.member_id for row in population_df.collect()) == [
        was_lapsed,
        other_product,
        first_span,
        placeholder,
    ]


def test_multi_network_household_notices_and_sort_order(spark, tmp_path):
    members = [
        make_member(1, "Zed"),
        make_member(2, "Zed", household=1, relation="S"),
        make_member(3, "abel", relation="W"),
    ]
    data_dir = write_network_inputs(
        tmp_path, members, [make_span(1), make_span(2, "B"), make_span(3, "B")]
    )
    daily_df = jobs.network_notices(spark, data_dir)
    initial_df = jobs.network_initial_pull(spark, data_dir)
    assert [row[2:] for row in daily_df.collect()] == [
        ("abel", "Network2"),
        ("Zed", "Network1"),
        ("Zed", "Network2"),
    ]
    assert [row[2:] for row in initial_df.collect()] == [
        ("abel", "Network2"),
        ("Zed", "Network1"),
    ]


def test_name_over_max_length_raises(spark, tmp_path):
    with pytest.raises(Exception, match="longer than 50"):
        jobs.network_population(
            spark,
            write_network_inputs(tmp_path, [make_member(1, "x" * 51)], [make_span(1)]),
        )


def test_rerun_overwrites_only_its_date_even_with_empty_result(spark, tmp_path):
    data_dir = write_network_inputs(
        tmp_path,
        [make_member(1), make_member(2)],
        [make_span(1), make_span(2, created="2016-12-10")],
    )
    target = str(tmp_path / "by_date")
    last_date = date(2017, 1, 10)
    assert jobs.network_catch_up(spark, data_dir, target=target).count() == 2
    rerun_df = jobs.network_catch_up(
        spark,
        data_dir,
        first_date=last_date,
        rules=[NetworkRule.parse("Other=N7")],
        target=target,
    )
    assert to_multiset(rerun_df) == to_multiset([(date(2017, 1, 9), 2, 2, "Network1")])
