"""Tests that predicate pushdown and column pruning reach the Parquet scan."""

import re

from ledgerline.plans.enrolment import networks
from ledgerline.plans.enrolment.extracts import Extracts
from ledgerline.plans.enrolment.jobs import BATCH_DATE, RUN_AT
from ledgerline.plans.estate import jobs as estate
from ledgerline.plans.feed import jobs as feed
from ledgerline.plans.logs import jobs as logs
from tests.tables import get_physical_plan


def get_scan_details(df, field_name):
    return re.findall(f"{field_name}: (.*)", get_physical_plan(df))


def test_local_time_range_is_pushed_down_to_log_scan(spark, sample_dir):
    scan_filters = get_scan_details(
        logs.step_runtimes(spark, sample_dir), "PushedFilters"
    )
    assert scan_filters and all(
        "GreaterThanOrEqual(logged_at,2021-07-09T09:51:04.500)" in pushed_filters
        for pushed_filters in scan_filters
    )


def test_period_filters_are_pushed_down_to_feed_scan(spark, sample_dir):
    (pushed_filters,) = get_scan_details(
        feed.feed_quarter_changes(spark, sample_dir), "PushedFilters"
    )
    assert (
        "EqualTo(feed_year,2021)" in pushed_filters
        and "EqualTo(feed_quarter,3)" in pushed_filters
    )


def test_new_enrolments_push_down_created_at_filter(spark, sample_dir):
    enrolments_df = networks.get_new_enrolments(
        Extracts.read(spark, sample_dir).spans, BATCH_DATE, BATCH_DATE
    )
    assert "GreaterThanOrEqual(created_at,2016-12-11" in "".join(
        get_scan_details(enrolments_df, "PushedFilters")
    )


def test_unused_columns_and_nested_fields_are_pruned(spark, sample_dir):
    assert "content" not in "".join(
        get_scan_details(estate.undeployed_files(spark, sample_dir), "ReadSchema")
    )
    schemas = get_scan_details(
        estate.approx_most_referenced(spark, sample_dir), "ReadSchema"
    )
    assert schemas == ["struct<refs:array<struct<ref_object:string>>>"]
