"""Test each report on a small input against hand-calculated results. All test data is synthetic."""

from datetime import date, datetime, timedelta

import pytest

from ledgerline.plans.directory import jobs as directory
from ledgerline.plans.enrolment import jobs as enrolment
from ledgerline.plans.estate import jobs as estate
from ledgerline.plans.feed import jobs as feed
from ledgerline.plans.logs import jobs as logs
from ledgerline.sources.tables import Table
from ledgerline.streaming import jobs as streaming
from tests.tables import to_multiset, append_input

SECOND = 10**6
MINUTE = 60 * 10**6
NEVER = datetime(1900, 1, 1)
OPEN = datetime(2199, 12, 31)


def at(month, day=1):
    return datetime(2016, month, day)


def date_in_2016(month, day=1):
    return date(2016, month, day)


def rows(columns, *values, **defaults):
    return [defaults | dict(zip(columns.split(), row)) for row in values]


def spans(*values):
    columns = "row_id member_id eff_at term_at eligible product_id"
    return rows(
        columns,
        *values,
        group_key=1,
        category="M",
        eligible="Y",
        product_id="P",
        created_at=at(1),
    )


def events(*values):
    columns = "row_id subscriber_id kind eff_at recorded_at member_id reason"
    return rows(columns, *values, group_key=1, category="M", reason="LEFT")


def members(*values):
    columns = "member_id subscriber_id relation providers"
    return rows(columns, *values, group_key=1, subscriber_group_key=1, birth_at=NEVER)


def entries(*values):
    """Build log entries from (id, run_id, step, status, seconds since 2021-03-01) tuples."""
    timestamped_rows = [
        (*row[:4], datetime(2021, 3, 1) + timedelta(seconds=row[4])) for row in values
    ]
    return rows("id run_id step status logged_at", *timestamped_rows)


def make_feed_lines(*values):
    return rows(
        "line_id feed_quarter ndc cod_status labeler_name", *values, feed_year=2021
    )


def make_catalog_objects(*values):
    columns = "object_id database_name object_name refs type_desc table_columns"
    return rows(
        columns,
        *values,
        database_id=5,
        schema_name="dbo",
        type_desc="USER_TABLE",
        project="P",
    )


def make_references(*values):
    return rows(
        "ref_object ref_schema ref_database ref_server",
        *[value.split() for value in values],
    )


@pytest.fixture
def run(spark, tmp_path, configure):
    """Provide a function that appends to the input tables, runs a job and returns its rows as a multiset."""
    configure({"spark.sql.shuffle.partitions": "2"})

    def run_job(job, options=None, **tables):
        for name, records in tables.items():
            append_input(tmp_path, name, records)
        return to_multiset(job(spark, str(tmp_path), **(options or {})))

    return run_job


def test_span_transitions(run):
    span_rows = spans(
        (1, 1, at(1), at(1, 31)),
        (2, 1, at(2), at(2, 29)),
        (3, 1, at(3, 5), at(3, 31), "Y", "Q"),
        (4, 1, at(4), at(4, 30), "N"),
        (5, 1, at(5), at(5)),
    )
    assert run(enrolment.span_transitions, coverage_spans=span_rows) == to_multiset(
        [
            (1, 1, None, None, "new"),
            (2, 1, 1, 1, "unchanged"),
            (3, 1, 2, 5, "product_change"),
            (5, 1, 4, 1, "reinstated"),
        ]
    )


def test_continuous_and_double_coverage(run):
    span_rows = spans(
        (1, 1, at(1), at(1, 31)),
        (2, 1, at(1), at(1, 31)),
        (3, 1, at(1, 20), at(2, 10), "y ", "Q"),
        (4, 1, at(2, 11), at(2, 20)),
        (5, 1, at(2, 25), at(2, 21)),
        (6, 1, at(3), OPEN),
        (7, 1, at(12, 31), OPEN, "Y", "Q"),
    )
    assert run(enrolment.continuous_coverage, coverage_spans=span_rows) == to_multiset(
        [
            (1, "M", date_in_2016(1), date_in_2016(2, 20), 4, None),
            (1, "M", date_in_2016(3), OPEN.date(), 2, 9),
        ]
    )
    assert run(enrolment.double_coverage) == to_multiset(
        [(1, "M", 12 + 11, date_in_2016(1, 20), date(2017, 1, 10))]
    )


def test_member_months(run):
    span_rows = spans(
        (1, 1, at(1), at(2)), (2, 1, at(1), at(1, 9)), (3, 2, at(1, 2), at(3, 31))
    )
    assert run(enrolment.member_months, coverage_spans=span_rows) == to_multiset(
        (1, "M", date_in_2016(month), *counts)
        for month, counts in enumerate([(1, 1, 0), (2, 1, 0), (1, 0, 1), (0, 0, 1)], 1)
    )


def test_provider_panels(run):
    provider, placeholder = rows(
        "provider_id term_at", ("d1", datetime(2020, 1, 1)), ("P8x", OPEN), kind="MP"
    )
    member_rows = members(
        (1, 1, "M", [provider]),
        (2, 1, "D", [provider]),
        (3, 3, "M", [provider, placeholder]),
        (4, 4, "M", [provider]),
    )
    span_rows = spans(*[(key, key, at(1), OPEN) for key in (1, 2, 3)])
    assert run(
        enrolment.provider_panels, members=member_rows, coverage_spans=span_rows
    ) == to_multiset([("D1", 2, 1, 1), (None, 1, 1, 1)])


def test_letter_timeliness_and_suppressions(run):
    stop_events = events(
        (1, 1, "TM", at(1), at(3, 2)),
        (1, 1, "TM", at(1), at(3, 2)),
        (2, 1, "SE", at(3), at(3, 5), 2),
    )
    letter_rows = rows(
        "member_id created_at",
        (1, at(3)),
        (1, at(3, 12)),
        (2, at(3, 16)),
        letter_type="TERM",
    )
    member_rows = members((1, 1, "M"), (2, 1, "W"), (3, 1, "D"), (4, 4, "M"))
    assert run(
        enrolment.letter_timeliness,
        eligibility_events=stop_events,
        letter_ledger=letter_rows,
        members=member_rows,
    ) == to_multiset([(1, date_in_2016(3), 2, 1, 2, 1, 11)])
    span_rows = spans(
        (1, 1, NEVER, at(1, 2)), (2, 2, NEVER, at(3)), (3, 3, NEVER, OPEN, "N")
    )
    assert run(
        enrolment.termination_suppressions, coverage_spans=span_rows
    ) == to_multiset(
        [
            (1, at(1), "still_covered", at(1, 2)),
            (2, at(3), "ended", at(3)),
            (3, at(1), "never_covered", None),
        ]
    )


def test_eligibility_as_known_and_streaming_jobs(run):
    event_rows = events(
        (1, 1, "SL", at(1), at(1)),
        (2, 1, "TM", at(9), at(10)),
        (2, 1, "TM", at(9), at(10)),
        (3, 1, "RI", at(11), at(11, 15)),
        (4, 1, "RI", at(11), at(11, 16)),
        (5, 2, "RI", at(5), at(12)),
    )
    assert run(
        enrolment.eligibility_as_known, eligibility_events=event_rows
    ) == to_multiset([(1, "active", "stopped", 1), (2, "unknown", "active", 1)])
    assert run(streaming.stream_eligibility_status) == to_multiset(
        [
            (1, None, "M", 4, "RI", at(11), at(11, 16), 4),
            (2, None, "M", 5, "RI", at(5), at(12), 1),
        ]
    )
    assert run(streaming.stream_stop_resume_matches) == to_multiset(
        [(2, 3, 1, 45 * 24 * 60 * MINUTE)]
    )


def test_stop_group_attributes_and_unreported_stops(run):
    attribute_history = [
        ("size", "1", at(1), OPEN),
        ("size", "2", at(3), at(5)),
        ("opt_in", "Y", at(1), at(5)),
    ]
    group_rows = rows(
        "group_key group_id attributes",
        (1, "g", rows("name value eff_at term_at", *attribute_history)),
    )
    stop_events = events(
        (1, 1, "TM", at(3), at(6)),
        (2, 1, "TM", at(5), at(6)),
        (3, 1, "SE", at(2), at(6), 2),
    )
    assert run(
        enrolment.stop_group_attributes,
        eligibility_events=stop_events,
        employer_groups=group_rows,
    ) == to_multiset(
        [
            (1, 1, at(3), "2", None, "Y"),
            (2, 1, at(5), "1", None, None),
            (3, 1, at(2), "1", None, "Y"),
        ]
    )
    assert run(
        streaming.stream_unreported_stops,
        members=members((1, 1, "M"), (2, 1, "W")),
        letter_ledger=rows(
            "member_id created_at",
            (1, at(5)),
            (2, at(6)),
            letter_type="TERM",
            group_id="g",
        ),
        job_requests=rows("job go_live", ("letters", at(1))),
    ) == to_multiset([(1, 1, "g", at(3))])


def test_enrolment_integrity(run):
    assert run(
        enrolment.enrolment_integrity,
        employer_groups=rows("group_key", (1,)),
        members=members((1, 1, "M"))
        + rows("member_id group_key subscriber_group_key", (2, 9, 1)),
        coverage_spans=spans((1, 1, at(1), at(1)), (2, 7, at(2), at(1), "?")),
        eligibility_events=events(
            (1, 1, "SL", at(1), at(1)), *[(2, 1, "TM", at(1), at(1), 1, None)] * 2
        ),
    ) == to_multiset(
        [
            ("members", 2, violation)
            for violation in ("unknown_group", "no_birth", "group_mismatch")
        ]
        + [
            ("coverage_spans", 2, violation)
            for violation in ("unknown_member", "reversed", "bad_eligible")
        ]
        + [
            ("eligibility_events", 2, violation)
            for violation in ("repeated", "no_reason")
        ]
    )


def test_upsert_merges_newer_extract_into_existing_year(run, tmp_path):
    options = {"target": str(tmp_path / "cover")}
    run(
        enrolment.coverage_span_upsert,
        options,
        coverage_spans=spans((1, 1, at(1), OPEN), (2, 2, at(1), OPEN)),
    )
    updates = spans((3, 1, at(1), at(6)), (4, 2, at(1), at(1)))
    assert run(
        enrolment.coverage_span_upsert, options, coverage_spans=updates
    ) == to_multiset([(1, "M", at(1), 3, 1, "Y", at(6), "P")])


def test_step_attempts_run_summaries_and_streaming_jobs(run):
    start = datetime(2021, 3, 1)
    log_rows = entries(
        (1, 1, "a", "START", 0),
        (2, 1, "a", "error ", 5),
        (2, 1, "a", "error ", 5),
        (3, 1, "a", "START", 60),
        (4, 1, "a", "END", 660),
        (5, 1, "a", "END", 1261),
        (6, 2, "b", "START", 3600),
    )
    assert run(logs.step_attempts, step_log=log_rows) == to_multiset(
        [
            (1, 1, "a", start, 1, "failed", 5 * SECOND),
            (3, 1, "a", start.replace(minute=1), 2, "finished", 10 * MINUTE),
            (6, 2, "b", start.replace(hour=1), 1, "open", None),
        ]
    )
    local_start = datetime(2021, 2, 28, 16)
    assert run(logs.run_summaries) == to_multiset(
        [
            (1, local_start, 1261 * SECOND, 5, 1, "a", 601 * SECOND),
            (2, local_start.replace(hour=17), 0, 1, 0, None, None),
        ]
    )
    assert run(streaming.stream_hourly_step_errors) == to_multiset(
        [
            (start, "a", local_start, 5, 1),
            (start.replace(hour=1), "b", local_start.replace(hour=17), 1, 0),
        ]
    )
    second_session_start = start.replace(minute=21, second=1)
    second_run_start = start.replace(hour=1)
    assert run(streaming.stream_run_sessions) == to_multiset(
        [
            (1, start, start.replace(minute=11), 4),
            (1, second_session_start, second_session_start, 1),
            (2, second_run_start, second_run_start, 1),
        ]
    )


def test_step_runtime_regressions(run):
    attempts = enumerate([(0, 10), (0, 30), (31, 16), (61, 24), (122, 99)])
    log_values = [
        (
            2 * run_id + is_end,
            run_id,
            "a",
            ["START", "END"][is_end],
            day * 86_400 + seconds * is_end,
        )
        for run_id, (day, seconds) in attempts
        for is_end in (0, 1)
    ]
    assert run(
        logs.step_runtime_regressions, step_log=entries(*log_values)
    ) == to_multiset(
        [
            ("a", date(2021, 3, 1), 2, 10 * SECOND, None, False),
            ("a", date(2021, 4, 1), 1, 16 * SECOND, 10 * SECOND, True),
            ("a", date(2021, 5, 1), 1, 24 * SECOND, 16 * SECOND, False),
            ("a", date(2021, 7, 1), 1, 99 * SECOND, None, False),
        ]
    )


def test_peak_concurrent_runs(run):
    run_hours = [(1, 1), (1, 50), (2, 3), (2, 4), (3, 4), (3, 6), (4, 30)]
    log_rows = entries(
        *[
            (key, run_id, "a", "START", hour * 3600)
            for key, (run_id, hour) in enumerate(run_hours)
        ]
    )
    expected_peaks = [(1, 2, 3), (2, 1, 0), (3, 1, 0)]
    assert run(logs.peak_concurrent_runs, step_log=log_rows) == to_multiset(
        (date(2021, 3, day), peak, datetime(2021, 3, day, hour))
        for day, peak, hour in expected_peaks
    )


def test_feed_download_urls(run):
    cases = [
        ('{"distribution":[{"downloadURL":"u\\/v"},{"a":1,"a":2},7]}', "u/v", "ok"),
        ('{"distribution":[{"a":1,"a":2,"downloadURL":"5"}]}', "5", "ok"),
        ('{"distribution":[{"downloadURL":5}]}', None, "no_url"),
        ('{"distribution":[{},{"downloadURL":"u"}]}', None, "no_url"),
        ('{"distribution":["{\\"downloadURL\\":\\"u\\"}"]}', None, "no_url"),
        ('{"distribution":{"downloadURL":"u"}}', None, "no_url"),
        ('{"distribution":[{"downloadURL":"u"}]', None, "bad_json"),
    ]
    request_rows = rows(
        "request_id descriptor",
        *[(key, case[0]) for key, case in enumerate(cases)],
        job="download",
    )
    assert run(feed.feed_download_urls, job_requests=request_rows) == to_multiset(
        (key, *case[1:]) for key, case in enumerate(cases)
    )


def test_feed_jobs_across_three_quarters(run, tmp_path):
    feed_lines = make_feed_lines(
        (1, 1, "a", "x"),
        (2, 1, "b", "NA"),
        (3, 2, "a", "zz"),
        (4, 2, "a", "x"),
        (5, 2, "c", ""),
        (6, 3, "a", "y", "L"),
        (7, 3, "b", None),
    )
    profile = run(feed.feed_column_profile, drug_feed=feed_lines)
    assert len(profile) == 3 * 18
    assert {
        (2021, 2, "cod_status", 3, 2, 2, 2, "zz"),
        (2021, 1, "unit_type", 2, 0, 0, None, None),
    } <= set(profile)
    assert run(feed.feed_quarter_changes) == to_multiset(
        [
            ("a", "changed", "cod_status,labeler_name"),
            ("b", "added", None),
            ("c", "removed", None),
        ]
    )
    q1, q2, q3 = (date(2021, month, 1) for month in (1, 4, 7))
    expected_history = [("a", q1, q3, "x"), ("a", q3, None, "y"), ("b", q1, q2, None)]
    expected_history += [("b", q3, None, None), ("c", q2, q3, None)]
    assert run(feed.feed_product_history) == to_multiset(
        (*row[:3], None, None, row[3], None) for row in expected_history
    )

    options = {"target": str(tmp_path / "master")}
    expected_master = [
        ("a", "L", None, None, "2021Q1", "2021Q3", 3, True),
        ("b", None, None, None, "2021Q1", "2021Q3", 2, True),
    ]
    assert run(feed.feed_master_upsert, options) == to_multiset(
        [*expected_master, ("c", None, None, None, "2021Q2", "2021Q2", 1, False)]
    )
    assert run(
        feed.feed_master_upsert,
        options,
        drug_feed=make_feed_lines((8, 3, "c", None, "late")),
    ) == to_multiset(
        [*expected_master, ("c", "late", None, None, "2021Q2", "2021Q3", 2, True)]
    )


def test_directory_access_report(run):
    users = [
        ("a", None, ["g", "g", "gone"]),
        ("b", 65538, ["g"]),
        ("c", 65536, ["g", None]),
    ]
    account_rows = rows(
        "dn control_flags member_of", *users, users[0], account_type=805306368
    )
    account_rows += rows(
        "dn member_of", ("g", None), ("h", ["g"]), account_type=268435456
    )
    assert run(
        directory.directory_access_report, directory_accounts=account_rows
    ) == to_multiset(
        [("g", True, 1, 1, 1, 1), ("h", True, 0, 0, 0, 0), ("gone", False, 1, 0, 0, 0)]
    )


def test_cross_database_references(run):
    references = make_references(
        "T", "gone", "t x b", "t dbo b", "T DBO B", "t dbo c", "t dbo c far"
    )
    catalog_rows = make_catalog_objects(
        (1, "A", "v", references, "VIEW"),
        (2, "A", "t"),
        (3, "B", "t"),
        (4, "A", "w", make_references("v"), "VIEW"),
    )
    assert run(estate.broken_references, catalog_objects=catalog_rows) == to_multiset(
        [
            (1, "a", "dbo", "gone", "object"),
            (1, "b", "x", "t", "schema"),
            (1, "c", "dbo", "t", "database"),
        ]
    )
    assert run(estate.database_dependency_matrix) == to_multiset(
        [
            ("a", None, "b", 3, 1, 2),
            ("a", None, "c", 1, 1, 1),
            ("a", "far", "c", 1, 1, 1),
        ]
    )
    scores, out_links = dict.fromkeys(range(1, 5), 0.25), {
        1: [2, 3],
        2: range(1, 5),
        3: range(1, 5),
        4: [1],
    }
    for _ in range(10):
        scores = {
            node: 0.15 / 4
            + 0.85
            * sum(
                scores[source] / len(targets)
                for source, targets in out_links.items()
                if node in targets
            )
            for node in scores
        }
    assert dict(run(estate.object_criticality).keys()) == pytest.approx(scores)

    code = "[$(B)].dbo.T, [$(b)].[DBO].[t] -- [$(b)].dbo.t\n[$(İzmir)].dbo.İller"
    assert run(
        estate.code_table_references,
        source_files=rows("project path content", ("P", "f.sql", code)),
    ) == to_multiset(
        [
            ("P", "f.sql", "b", "dbo", "t", 2, True),
            ("P", "f.sql", "İzmir".lower(), "dbo", "İller".lower(), 1, False),
        ]
    )


def test_drift_between_databases_files_and_manifests(run):
    shared_col, narrow_col, wide_col, extra_col = rows(
        "column_name max_length", ("id", 4), ("n", 10), ("N", 20), ("x", 1)
    )
    catalog_rows = make_catalog_objects(
        (1, "A", "t", None, "USER_TABLE", [shared_col, narrow_col]),
        (2, "B", "T", None, "USER_TABLE", [extra_col, wide_col, shared_col]),
        (3, "B", "v", None, "VIEW"),
    )
    assert run(estate.column_drift, catalog_objects=catalog_rows) == to_multiset(
        [("p", "dbo", "t", "n", 2, 2, 2), ("p", "dbo", "t", "x", 2, 1, 1)]
    )
    manifest = r'<Build Include="DBO\Tables\t.sql"/><Build Include="lost.sql"/><!--<Build Include="dbo\Views\v.sql"-->'
    files = [("dbo/Tables/t.sql", ""), ("dbo/Views/v.sql", ""), ("p.sqlproj", manifest)]
    assert run(
        estate.undeployed_files, source_files=rows("path content", *files, project="P")
    ) == to_multiset([("P", "dbo/Views/v.sql", "a")])
    assert run(estate.manifest_differences) == to_multiset(
        [("P", "lost.sql", "missing_file"), ("P", "dbo/views/v.sql", "unlisted_file")]
    )


def test_table_drop_candidates_and_last_use(run):
    old_ts = datetime(2021, 5, 31)
    recent_ts = datetime(2021, 6, 1)
    tables = [
        (key, "A", name)
        for key, name in enumerate(["read", "idle", "written", "unseen", "viewed"])
    ]
    catalog_rows = make_catalog_objects(
        *tables,
        (5, "A", "v", make_references("viewed"), "VIEW"),
        (6, "A", "g", make_references("idle"), "SQL_TRIGGER"),
    )
    snapshots = [("read", recent_ts, None, recent_ts), ("idle", old_ts, None, old_ts)]
    snapshots += [
        ("IDLE", None, old_ts, recent_ts),
        ("written", None, recent_ts, recent_ts),
    ]
    usage_rows = rows(
        "table_name last_scan last_update captured_at",
        *snapshots,
        database_name="a",
        schema_name="dbo",
    )
    assert run(
        estate.table_drop_candidates,
        catalog_objects=catalog_rows,
        index_usage=usage_rows,
    ) == to_multiset(
        [
            (1, "A", "dbo", "idle", old_ts, old_ts, "idle"),
            (2, "A", "dbo", "written", NEVER, recent_ts, "written_only"),
            (3, "A", "dbo", "unseen", NEVER, NEVER, "no_statistics"),
        ]
    )
    assert run(streaming.stream_table_last_use) == to_multiset(
        ("a", "dbo", *row, recent_ts)
        for row in [
            ("read", recent_ts, NEVER),
            ("idle", old_ts, old_ts),
            ("written", NEVER, recent_ts),
        ]
    )


def test_network_notices_stay_sorted_across_multiple_files(
    spark, sample_dir, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    notices_df = enrolment.network_notices(spark, sample_dir)
    names = [
        (row.subscriber_last_name.lower(), row.subscriber_first_name.lower())
        for row in notices_df.collect()
    ]
    assert len(notices_df.inputFiles()) > 3 and names == sorted(names)


def test_reinstatement_model_can_be_rerun(run, tmp_path):
    event_rows = events(
        (1, 1, "TM", at(1), at(1)),
        (2, 1, "RI", at(2), at(2)),
        (3, 2, "TM", at(7), at(7)),
    )
    options = {"model_path": str(tmp_path / "model")}
    first_result = run(
        enrolment.reinstatement_model, options, eligibility_events=event_rows
    )
    assert run(enrolment.reinstatement_model, options) == first_result
    assert sorted(path.name for path in (tmp_path / "model").iterdir()) == [
        "00000001",
        "00000002",
    ]


def test_log_entry_gaps_use_global_order_across_runs_ties_and_empty_days(run):
    last_entry_seconds = 3 * 86_400
    log_rows = entries(
        (4, 1, "a", "END", 30),
        (9, 2, "b", "START", 0),
        (2, 2, "b", "END", 30),
        (2, 2, "b", "END", 30),
        (1, 3, None, None, last_entry_seconds),
    )
    assert run(logs.log_entry_gaps, step_log=log_rows) == to_multiset(
        [
            (9, 1, 2, 30 * SECOND, 0),
            (2, 2, 4, 0, 30 * SECOND),
            (4, 3, 1, (last_entry_seconds - 30) * SECOND, 30 * SECOND),
            (1, 4, None, None, last_entry_seconds * SECOND),
        ]
    )


def test_nested_group_memberships_use_minimum_depth_and_handle_cycles(run):
    user_type = 805306368
    computer_type = 805306369
    group_type = 268435456
    account_rows = rows(
        "dn account_type member_of control_flags",
        ("ann", user_type, ["desk", "desk", None, "gone"]),
        ("bob", user_type, ["desk", "site", "pc"], 2),
        ("service", user_type, ["desk"], 65536),
        ("pc", computer_type, ["secret"]),
        ("desk", group_type, ["floor"]),
        ("floor", group_type, ["site", "desk"]),
        ("site", group_type, ["FLOOR"]),
    )
    depths = {
        "ann": {"desk": 1, "gone": 1, "floor": 2, "site": 3, "FLOOR": 4},
        "bob": {"desk": 1, "site": 1, "pc": 1, "floor": 2, "FLOOR": 2},
    }
    expected = [
        (name, *membership)
        for name, groups in depths.items()
        for membership in groups.items()
    ]
    assert run(
        directory.nested_group_memberships, directory_accounts=account_rows
    ) == to_multiset(expected)


def test_comment_stripping_ignores_nesting_and_quotes(run):
    cases = {
        "line.sql": ("a -- b /* c\r\nd */", "a  \nd */", 1),
        "bin/block.SQL": ("a/* b /* -- c */d*/", "a d*/", 1),
        "quoted.sql": ("'--x'\n'/*'*/", "' \n' ", 2),
        "open.sql": ("a /*/ b", "a  ", 1),
        "plain.sql": ("a - b / c", "a - b / c", 0),
        "null.sql": (None, "", 0),
    }
    file_rows = rows(
        "path content",
        *[(path, case[0]) for path, case in cases.items()],
        ("a.txt", "-- b"),
        project="P",
    )
    expected = [
        ("P", path, code, comment_count)
        for path, (_, code, comment_count) in cases.items()
    ]
    assert run(estate.uncommented_sources, source_files=file_rows) == to_multiset(
        expected
    )


def test_feed_contract_violations_at_type_boundaries(run):
    feed_lines = rows(
        "line_id market_date units_per_pkg_size unit_type",
        (1, "02/29/2020", "9999999999.4", "äöü"),
        (2, "2021-02-29", "9999999999.5", "TAB "),
        (3, "N/A", "NaN", "NULL"),
        (4, "2/1/2020", "-5", "Null"),
    )
    assert run(feed.feed_contract_violations, drug_feed=feed_lines) == to_multiset(
        [
            (2, "market_date", "2021-02-29", "bad_date"),
            (2, "units_per_pkg_size", "9999999999.5", "bad_number"),
            (2, "unit_type", "TAB ", "too_long"),
            (4, "market_date", "2/1/2020", "bad_date"),
            (4, "units_per_pkg_size", "-5", "bad_number"),
            (4, "unit_type", "Null", "too_long"),
        ]
    )


def test_last_write_audit_retains_runs_since_last_overwrite(spark, tmp_path):
    usage_rows = rows(
        "table_name captured_at last_update",
        ("T", at(1), None),
        ("t", at(7), at(6)),
        ("U", at(7, 2), at(7)),
        database_name="D",
        schema_name="s",
        index_no=1,
    )
    input_dir = append_input(tmp_path, "index_usage", usage_rows)
    target = str(tmp_path / "report")
    estate.last_write_audit(spark, input_dir, target=target, run_at=at(1))
    estate.last_write_audit(
        spark, input_dir, target=target, run_at=datetime(2016, 2, 1, 5, 5), replace=True
    )
    estate.last_write_audit(
        spark,
        input_dir,
        target=target,
        run_at=at(7),
        user="jo",
        branch="release/summer",
    )
    assert to_multiset(Table(spark, target).read()) == to_multiset(
        [
            ("2016-02-01 12:05:00 AM", "auditor", "main", "d", "s", "t", NEVER),
            ("2016-06-30 08:00:00 PM", "jo", "summer", "d", "s", "t", at(6)),
        ]
    )
