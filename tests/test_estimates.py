"""Tests for sketches and models against exact results, holdout data and injected anomalies."""

import math
import random
from datetime import datetime, timedelta
from statistics import mean, median

import pytest

from ledgerline.plans.directory import jobs as directory
from ledgerline.plans.directory.accounts import USER_ACCOUNT_TYPE
from ledgerline.plans.directory.check_sql import ALL_SIMILAR_GROUPS
from ledgerline.plans.enrolment import jobs as enrolment
from ledgerline.plans.enrolment.check_sql import REINSTATEMENT_LABELS
from ledgerline.plans.estate import jobs as estate
from ledgerline.plans.estate.check_sql import EXACT_NAME_COUNTS
from ledgerline.plans.logs import jobs as logs
from ledgerline.plans.logs.check_sql import STEP_ATTEMPTS
from ledgerline.sources.tables import Table
from tests.tables import assert_equals_sql, to_multiset, append_input, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_rows(input_dir, sql):
    return run_sql(input_dir, sql)[1]


def assert_most_referenced(spark, input_dir):
    exact_counts = dict(query_rows(input_dir, EXACT_NAME_COUNTS))
    total = sum(exact_counts.values())
    approx_counts = dict(estate.approx_most_referenced(spark, input_dir).collect())
    assert {
        name for name, count in exact_counts.items() if count >= 0.005 * total
    } <= approx_counts.keys()
    assert all(exact_counts[name] >= 0.0025 * total for name in approx_counts)
    assert approx_counts == pytest.approx(
        {name: exact_counts[name] for name in approx_counts}, abs=0.001 * total
    )


@pytest.mark.parametrize("rare_names", [0, 30_000])
def test_most_referenced_handles_empty_input_and_cardinality_above_sketch_capacity(
    spark, tmp_path, rare_names
):
    for part in range(3):
        names = [f"rare{part}-{i}" for i in range(rare_names)] + [
            "Hot",
            "hot",
            "warm",
        ] * (rare_names // 180)
        random.Random(part).shuffle(names)
        append_input(
            tmp_path,
            "catalog_objects",
            [{"refs": [{"ref_object": name}]} for name in names],
        )
    assert_most_referenced(spark, str(tmp_path))


def test_identical_groups_are_paired_with_each_other_and_with_similar_groups(
    spark, tmp_path
):
    users = [
        {
            "dn": f"u{i}",
            "account_type": USER_ACCOUNT_TYPE,
            "member_of": ["a", "c", "e"] + ["b", "d"] * (i > 0),
        }
        for i in range(10)
    ]
    input_dir = append_input(tmp_path, "directory_accounts", users)
    assert (
        assert_equals_sql(
            directory.similar_access_groups(spark, input_dir),
            input_dir,
            ALL_SIMILAR_GROUPS,
        )
        == 10
    )


def test_users_with_cross_team_access_rank_first_for_review(spark, tmp_path):
    def make_user(user_id):
        team = user_id % 4
        cross_team_groups = {8: ["t1-admin", "t2-admin"], 9: ["t3-admin"]}.get(
            user_id, []
        )
        groups = [
            "everyone",
            f"t{team}-read",
            f"t{team}-write",
            f"t{team}-admin",
            *cross_team_groups,
            None,
        ]
        return {
            "dn": f"CN=Doe\\, {user_id},OU=t{team}",
            "account_type": USER_ACCOUNT_TYPE,
            "member_of": groups,
        }

    input_dir = append_input(
        tmp_path,
        "directory_accounts",
        [
            *map(make_user, range(120)),
            make_user(8),
            {"dn": "x", "account_type": USER_ACCOUNT_TYPE},
        ],
    )
    review_queue = sorted(directory.excess_access_outliers(spark, input_dir).collect())
    assert [row.review_rank for row in review_queue] == list(range(1, 121))
    assert [
        (row.user_dn, row.unit, row.rare_groups, row.rarest_group)
        for row in review_queue
        if row.score > 0
    ] == [
        ("CN=Doe\\, 8,OU=t0", "OU=t0", 2, "t1-admin"),
        ("CN=Doe\\, 9,OU=t1", "OU=t1", 1, "t3-admin"),
    ]


def test_injected_anomalies_are_flagged_with_expected_reason(spark, tmp_path):
    rng, entries = random.Random(0), []
    for run_id in range(1500):
        started_at = datetime(2021, 3, 1) + timedelta(hours=run_id)
        steps = {1: "acbd", 2: "abbbcd"}.get(run_id, "abcd")
        for position, step in enumerate(steps):
            seconds = (
                60
                * rng.lognormvariate(0, 0.2)
                * (100 if (run_id, step) == (3, "c") else 1)
            )
            status = "ERROR" if step in steps[position + 1 :] else "END"
            entries += [
                (run_id, step, "START", started_at),
                (run_id, step, status, started_at + timedelta(seconds=seconds)),
            ]
            started_at += timedelta(seconds=seconds + 1)
    entries.append((9999, None, None, started_at))
    columns = ("id", "run_id", "step", "status", "logged_at")
    rows = [
        dict(zip(columns, (i, *entry), strict=True)) for i, entry in enumerate(entries)
    ]
    scored_runs = logs.unusual_batch_runs(
        spark, append_input(tmp_path, "step_log", rows + rows[:99])
    ).collect()
    assert len(scored_runs) == 1501
    reasons_by_run = {row.run_id: row.reasons for row in scored_runs if row.unusual}
    assert reasons_by_run == {1: "order", 2: "retry", 3: "duration", 9999: "no_start"}
    assert {
        row.run_id: row.suspect_step for row in scored_runs if row.run_id in (2, 3)
    } == {2: "b", 3: "c"}


def test_forecast_halves_median_baseline_error_on_holdout_set(spark, sample_dir):
    query = f"SELECT start_id, started_at, duration_us FROM ({STEP_ATTEMPTS}) WHERE outcome = 'finished'"
    finished = query_rows(sample_dir, query)
    cutoff = datetime(2021, 10, 1)
    baseline = median(
        duration_us
        for _, started_at, duration_us in finished
        if started_at + timedelta(microseconds=duration_us) < cutoff
    )
    result = logs.step_runtime_forecast(spark, sample_dir).collect()
    assert to_multiset((r.start_id, r.actual_us) for r in result) == to_multiset(
        (start_id, duration_us)
        for start_id, started_at, duration_us in finished
        if started_at >= cutoff
    )

    def abs_log_error(predicted, actual):
        return abs(math.log1p(predicted / 1e6) - math.log1p(actual / 1e6))

    assert (
        sum(abs_log_error(r.predicted_us, r.actual_us) for r in result)
        <= sum(abs_log_error(baseline, r.actual_us) for r in result) / 2
    )


def test_reinstatement_model_meets_minimum_auc_on_holdout_set(spark, sample_dir):
    result = enrolment.reinstatement_model(spark, sample_dir)
    assert_equals_sql(result.drop("probability"), sample_dir, REINSTATEMENT_LABELS)
    holdout_rows = result.filter("split = 'test'").collect()
    positive_scores, negative_scores = (
        [row.probability for row in holdout_rows if row.reinstated == label]
        for label in (True, False)
    )
    assert (
        mean(
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        )
        >= 0.65
    )
