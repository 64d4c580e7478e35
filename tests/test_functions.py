"""Edge-case tests for column expressions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import lit

from ledgerline.functions import times
from ledgerline.functions.names import dn_parent, matches_selector, matches_wildcard
from ledgerline.functions.times import timestamp_literal

at = datetime.fromisoformat


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.sql("SELECT 1").select(*columns).first())


def test_milestone_month_for_leap_day_birthday_is_february(evaluate):
    assert evaluate(
        *times.milestone_month_bounds(timestamp_literal(date(2000, 2, 29)), 26)
    ) == [at("2026-02-01"), at("2026-02-28")]


def test_timestamp_in_session_timezone_dst_gap_is_not_shifted(evaluate):
    dst_gap_timestamp = timestamp_literal(at("2021-03-14 02:30:59.5"))
    assert evaluate(
        times.start_of_hour(dst_gap_timestamp),
        times.round_to_second(dst_gap_timestamp),
        times.format_12_hour(dst_gap_timestamp),
        times.micros_between(
            timestamp_literal(at("2021-03-14 01:30")), dst_gap_timestamp
        ),
    ) == [
        at("2021-03-14 02:00"),
        at("2021-03-14 02:31"),
        "2021-03-14 02:30:59 AM",
        3_659_500_000,
    ]


def test_micros_between_is_exact_over_full_datetime_range(evaluate):
    assert evaluate(
        times.micros_between(
            timestamp_literal(datetime.max), timestamp_literal(datetime.min)
        )
    ) == [-315_537_897_599_999_999]


def test_timestamp_literal_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        timestamp_literal(datetime(2021, 1, 1, tzinfo=UTC))


@pytest.mark.parametrize(
    ("name", "selector", "expected"),
    [
        ("a.b", "A.%", True),
        ("axb", "a.%", False),
        ("a\nb", "_%", True),
        ("𝒳1", "𝒳%", True),
        ("𝒳", "__%", False),
    ],
)
def test_selector_treats_only_percent_and_underscore_as_metacharacters(
    evaluate, name, selector, expected
):
    assert evaluate(matches_selector(lit(name), lit(selector))) == [expected]


def test_wildcard_treats_only_asterisk_as_metacharacter(evaluate):
    names = ("A (é)_Test", "a (é)xTest", "a (é)_Test\n")
    assert evaluate(*[matches_wildcard(lit(name), "* (É)_test") for name in names]) == [
        True,
        False,
        False,
    ]


def test_dn_parent_handles_escaped_commas(evaluate):
    names = ("CN=a\\, b,OU=x,DC=y", "CN=a\\\\,OU=x", "CN=a")
    assert evaluate(*[dn_parent(lit(name)) for name in names]) == [
        "OU=x,DC=y",
        "OU=x",
        "",
    ]
