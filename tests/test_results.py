"""Compare every job that has an exact result with its reference SQL query."""

import re

import pytest

from ledgerline.plans.directory import check_sql as directory_sql
from ledgerline.plans.directory import jobs as directory
from ledgerline.plans.enrolment import check_sql as enrolment_sql
from ledgerline.plans.enrolment import jobs as enrolment
from ledgerline.plans.estate import check_sql as estate_sql
from ledgerline.plans.estate import jobs as estate
from ledgerline.plans.feed import check_sql as feed_sql
from ledgerline.plans.feed import jobs as feed
from ledgerline.plans.logs import check_sql as logs_sql
from ledgerline.plans.logs import jobs as logs
from ledgerline.streaming import check_sql as streaming_sql
from ledgerline.streaming import jobs as streaming
from tests.tables import assert_equals_sql, get_physical_plan


def three_daily_letter_runs(spark, data_dir):
    return enrolment.daily_letters(spark, data_dir, days=3)


EXPECTED_SQL = {
    enrolment.termination_letters: enrolment_sql.TERMINATION_LETTERS,
    enrolment.subscriber_terminations: enrolment_sql.SUBSCRIBER_TERMINATIONS,
    enrolment.spouse_terminations: enrolment_sql.SPOUSE_TERMINATIONS,
    enrolment.dependent_age_outs: enrolment_sql.DEPENDENT_AGE_OUTS,
    three_daily_letter_runs: enrolment_sql.TERMINATION_LETTERS_DAILY_LEDGER,
    enrolment.network_notices: enrolment_sql.NETWORK_NOTICES,
    enrolment.network_population: enrolment_sql.NETWORK_POPULATION,
    enrolment.network_initial_pull: enrolment_sql.NETWORK_INITIAL_PULL,
    enrolment.network_catch_up: enrolment_sql.NETWORK_CATCH_UP,
    enrolment.stop_group_attributes: enrolment_sql.STOP_GROUP_ATTRIBUTES,
    enrolment.span_transitions: enrolment_sql.SPAN_TRANSITIONS,
    enrolment.termination_suppressions: enrolment_sql.TERMINATION_SUPPRESSIONS,
    enrolment.continuous_coverage: enrolment_sql.CONTINUOUS_COVERAGE,
    enrolment.double_coverage: enrolment_sql.DOUBLE_COVERAGE,
    enrolment.member_months: enrolment_sql.MEMBER_MONTHS,
    enrolment.eligibility_as_known: enrolment_sql.ELIGIBILITY_AS_KNOWN,
    enrolment.letter_timeliness: enrolment_sql.LETTER_TIMELINESS,
    enrolment.provider_panels: enrolment_sql.PROVIDER_PANELS,
    enrolment.eligibility_reconciliation: enrolment_sql.ELIGIBILITY_RECONCILIATION,
    enrolment.enrolment_integrity: enrolment_sql.ENROLMENT_INTEGRITY,
    enrolment.coverage_span_upsert: enrolment_sql.COVERAGE_SPAN_UPSERT,
    logs.step_runtimes: logs_sql.STEP_RUNTIMES,
    logs.log_entry_gaps: logs_sql.LOG_ENTRY_GAPS,
    logs.step_attempts: logs_sql.STEP_ATTEMPTS,
    logs.run_summaries: logs_sql.RUN_SUMMARIES,
    logs.step_runtime_regressions: logs_sql.STEP_RUNTIME_REGRESSIONS,
    logs.peak_concurrent_runs: logs_sql.PEAK_CONCURRENT_RUNS,
    feed.drug_snapshot_load: feed_sql.DRUG_SNAPSHOT_LOAD,
    feed.feed_download_urls: feed_sql.FEED_DOWNLOAD_URLS,
    feed.snapshot_publish_rollback: feed_sql.SNAPSHOT_PUBLISH_ROLLBACK,
    feed.feed_contract_violations: feed_sql.FEED_CONTRACT_VIOLATIONS,
    feed.feed_column_profile: feed_sql.FEED_COLUMN_PROFILE,
    feed.feed_quarter_changes: feed_sql.FEED_QUARTER_CHANGES,
    feed.feed_product_history: feed_sql.FEED_PRODUCT_HISTORY,
    feed.feed_master_upsert: feed_sql.FEED_MASTER_UPSERT,
    directory.directory_membership_load: directory_sql.DIRECTORY_MEMBERSHIP_LOAD,
    directory.directory_access_report: directory_sql.DIRECTORY_ACCESS_REPORT,
    directory.nested_group_memberships: directory_sql.NESTED_GROUP_MEMBERSHIPS,
    directory.group_association_rules: directory_sql.GROUP_ASSOCIATION_RULES,
    estate.object_dependents: estate_sql.OBJECT_DEPENDENTS,
    estate.column_properties: estate_sql.COLUMN_PROPERTIES,
    estate.validate_property_requests: estate_sql.VALIDATE_PROPERTY_REQUESTS,
    estate.source_audit: estate_sql.SOURCE_AUDIT,
    estate.table_usage_audit: estate_sql.TABLE_USAGE_AUDIT,
    estate.catalog_drift_audit: estate_sql.CATALOG_DRIFT_AUDIT,
    estate.report_objects: estate_sql.REPORT_OBJECTS,
    estate.estate_audit_run: estate_sql.ESTATE_AUDIT_RUN,
    estate.catalog_snapshot_refresh: estate_sql.CATALOG_SNAPSHOT_REFRESH,
    estate.uncommented_sources: estate_sql.UNCOMMENTED_SOURCES,
    estate.code_table_references: estate_sql.CODE_TABLE_REFERENCES,
    estate.broken_references: estate_sql.BROKEN_REFERENCES,
    estate.database_dependency_matrix: estate_sql.DATABASE_DEPENDENCY_MATRIX,
    estate.column_drift: estate_sql.COLUMN_DRIFT,
    estate.undeployed_files: estate_sql.UNDEPLOYED_FILES,
    estate.manifest_differences: estate_sql.MANIFEST_DIFFERENCES,
    estate.table_drop_candidates: estate_sql.TABLE_DROP_CANDIDATES,
    estate.stalest_tables: estate_sql.STALEST_TABLES,
    estate.transitive_dependents: estate_sql.TRANSITIVE_DEPENDENTS,
    estate.deployment_waves: estate_sql.DEPLOYMENT_WAVES,
    estate.dependency_cycles: estate_sql.DEPENDENCY_CYCLES,
    estate.migration_clusters: estate_sql.MIGRATION_CLUSTERS,
    estate.unreachable_objects: estate_sql.UNREACHABLE_OBJECTS,
    estate.object_criticality: estate_sql.OBJECT_CRITICALITY,
    estate.report_drop_statements: estate_sql.REPORT_DROP_STATEMENTS,
    estate.report_drop_scripts: estate_sql.REPORT_DROP_SCRIPTS,
    streaming.stream_step_runtimes: streaming_sql.RUNTIMES_WITHIN_RUNS,
    streaming.stream_hourly_step_errors: streaming_sql.HOURLY_STEP_ERRORS,
    streaming.stream_run_sessions: streaming_sql.RUN_SESSIONS,
    streaming.stream_eligibility_status: streaming_sql.ELIGIBILITY_STATUS,
    streaming.stream_unreported_stops: streaming_sql.UNREPORTED_STOPS,
    streaming.stream_stop_resume_matches: streaming_sql.STOP_RESUME_MATCHES,
    streaming.stream_feed_latest_snapshot: streaming_sql.FEED_LATEST_SNAPSHOT,
    streaming.stream_table_last_use: streaming_sql.TABLE_LAST_USE,
}
parametrize_jobs = pytest.mark.parametrize(
    "job", EXPECTED_SQL, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_result_and_physical_plan_on_sample_data(spark, sample_dir, writes, job):
    result_df = job(spark, sample_dir)
    assert assert_equals_sql(result_df, sample_dir, EXPECTED_SQL[job]) > 0
    plans = get_physical_plan(result_df) + "".join(
        get_physical_plan(df) for df, _ in writes
    )
    assert (
        re.findall("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plans) == []
    )
