"""Arithmetic on timezone-naive timestamps (`timestamp_ntz`).

`date_trunc`, `date_format`, `unix_micros` and `timestamp_diff` interpret these values in the session time zone, which
shifts results around DST transitions. The expressions here are independent of the session time zone.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    convert_timezone,
    expr,
    floor,
    format_string,
    greatest,
    last_day,
    least,
    lit,
    make_dt_interval,
    minute,
    month,
    second,
    to_date,
    trunc,
    when,
    year,
)

EPOCH = datetime(1970, 1, 1)
# Placeholder shown in reports for events that never occurred.
SENTINEL_TIMESTAMP = datetime(1900, 1, 1)
MICROS_PER_SECOND = 1_000_000


def timestamp_literal(value: date | datetime) -> Column:
    """Create a `timestamp_ntz` literal. Dates are interpreted as midnight."""
    if getattr(value, "tzinfo", None) is not None:
        raise ValueError(f"expected a time without a zone, got {value}")
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def coalesce_to_sentinel(ts: Column | str) -> Column:
    """Replace a null timestamp with 1900-01-01."""
    return coalesce(ts, timestamp_literal(SENTINEL_TIMESTAMP))


def is_on_day(ts: Column, day: date | datetime) -> Column:
    """Check whether `ts` falls on a calendar day, using a range filter to allow predicate pushdown."""
    midnight = datetime.combine(day, time.min)
    return (ts >= timestamp_literal(midnight)) & (
        ts < timestamp_literal(midnight + timedelta(days=1))
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("long")


def epoch_micros(ts: Column) -> Column:
    """Return the microseconds since 1970-01-01, without time zone conversion."""
    return micros_between(timestamp_literal(EPOCH), ts)


def to_zone(utc_ts: Column, zone: str) -> Column:
    """Convert a UTC timestamp to local time in an IANA time zone."""
    return convert_timezone(lit("UTC"), lit(zone), utc_ts)


def start_of_hour(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return _start_of_day(ts) + make_dt_interval(hours=F.hour(ts))


def round_to_second(ts: Column) -> Column:
    """Round a timestamp half up to the nearest second."""
    biased = ts + expr("INTERVAL 500 MILLISECONDS")
    return _start_of_day(biased) + make_dt_interval(
        hours=F.hour(biased), mins=minute(biased), secs=second(biased)
    )


def format_duration(micros: Column) -> Column:
    """Format a duration as HH:mm:ss.SSS, wrapping at 24 hours and truncating to milliseconds."""
    millis = floor(micros % (86_400 * MICROS_PER_SECOND) / 1000)
    seconds = floor(millis / 1000)
    return format_string(
        "%02d:%02d:%02d.%03d",
        floor(seconds / 3600),
        floor(seconds / 60) % 60,
        seconds % 60,
        millis % 1000,
    )


def format_12_hour(ts: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd hh:mm:ss followed by AM or PM."""
    hour = F.hour(ts)
    am_pm = when(hour < 12, "AM").otherwise("PM")
    return format_string(
        "%s %02d:%02d:%02d %s",
        to_date(ts).cast("string"),
        (hour + 11) % 12 + 1,
        minute(ts),
        second(ts),
        am_pm,
    )


def milestone_month_bounds(birth_date: Column, age: int) -> tuple[Column, Column]:
    """Return the first and last day, both at midnight, of the month in which a person turns `age`."""
    birthday = add_months(birth_date, 12 * age)
    return _start_of_day(trunc(birthday, "month")), _start_of_day(last_day(birthday))


def month_starts_within(
    start: Column, end: Column, first_month: date, last_month: date
) -> tuple[Column, Column]:
    """Return the indices of the earliest and latest months that begin within [start, end].

    Only months from `first_month` (index 0) through `last_month` are considered. If none begins in the interval, the
    earliest index is greater than the latest.
    """

    def to_month_index(ts: Column) -> Column:
        return year(ts) * 12 + month(ts) - (first_month.year * 12 + first_month.month)

    earliest = to_month_index(start - expr("INTERVAL 1 MICROSECOND")) + 1
    return greatest(earliest, lit(0)), least(
        to_month_index(end), to_month_index(lit(last_month))
    )


def _start_of_day(ts: Column) -> Column:
    return to_date(ts).cast("timestamp_ntz")
