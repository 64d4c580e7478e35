"""Reconcile the event history with the coverage spans, which come from different systems and can drift apart.

Neither input is exploded into daily rows. Both are converted to counter deltas, and a single sweep over each member's
change dates yields the periods. Every window sees at most one row per day, regardless of how many events or spans a
member or household has.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, to_date, when

from ledgerline.operators.joins import lookup_join
from ledgerline.plans.enrolment.extracts import (
    OTHER,
    RESUME,
    START,
    STOP_KINDS,
    Extracts,
    is_eligible,
    is_health_coverage,
    is_household_event,
)

_COUNTER_COLUMNS = ("deciders", "stops", "spans", "covers")


def find_discrepancies(extracts: Extracts, end_date: date) -> DataFrame:
    """Return each member's contiguous `covered_after_stop` and `active_without_cover` periods through `end_date`.

    Status on a given day comes from the latest member-level event and the latest household-level event. The member is
    stopped if either is a stop, and otherwise active if either exists. Days before a member's first span of any kind
    are not checked; a member without spans is checked from the first event onward.
    """
    deltas = (
        _get_event_deltas(extracts)
        .unionByName(_get_span_deltas(extracts.spans), allowMissingColumns=True)
        .fillna(0)
    )
    daily_deltas = deltas.groupBy("member_id", "day").agg(
        *[F.sum(name).alias(name) for name in _COUNTER_COLUMNS]
    )
    member_window = Window.partitionBy("member_id").orderBy("day")
    finding = col("finding")
    has_event, is_stopped, has_span, is_covered = (
        F.sum(name).over(member_window) > 0 for name in _COUNTER_COLUMNS
    )
    in_scope = has_span | (F.sum("spans").over(Window.partitionBy("member_id")) == 0)
    discrepancy = when(is_stopped & is_covered, "covered_after_stop").when(
        has_event & ~is_stopped & ~is_covered, "active_without_cover"
    )
    return (
        daily_deltas.select(
            "member_id", "day", when(in_scope, discrepancy).alias("finding")
        )
        .filter(col("day") <= end_date)
        .withColumn("continues", finding.eqNullSafe(lag(finding).over(member_window)))
        .filter("NOT continues")
        .withColumn(
            "last_day", coalesce(lead("day").over(member_window) - 1, lit(end_date))
        )
        .filter(finding.isNotNull())
        .select("member_id", "finding", col("day").alias("first_day"), "last_day")
    )


def _get_event_deltas(extracts: Extracts) -> DataFrame:
    """Convert events to dated deltas of each member's `deciders` and `stops` counters.

    `deciders` counts the levels (member and household) with an event in effect, and `stops` counts the stopped ones.
    A start applies from its effective date and a stop from the next day; a start overrides a stop on the same day.
    Household history is reduced to status changes before it is joined to the members.
    """
    events = extracts.events.filter(
        (col("category") != OTHER) & col("kind").isin(START, RESUME, *STOP_KINDS)
    )
    entity_key = is_household_event().alias("household"), coalesce(
        "member_id", "subscriber_id"
    ).alias("addressee")
    stopped = F.min(col("kind").isin(*STOP_KINDS).cast("int")).alias("stopped")
    previous_stopped = lag("stopped").over(
        Window.partitionBy("household", "addressee").orderBy("day")
    )
    status_changes = (
        events.groupBy(*entity_key, to_date("eff_at").alias("day"))
        .agg(stopped)
        .withColumn("before", previous_stopped)
        .filter("NOT stopped <=> before")
    )
    member_keys = extracts.members.selectExpr(
        "member_id",
        "stack(2, true, subscriber_id, false, member_id) AS (household, addressee)",
    )
    return lookup_join(
        member_keys, status_changes, ["addressee", "household"], "inner"
    ).selectExpr(
        "member_id",
        "day + stopped AS day",
        "int(before IS NULL) AS deciders",
        "stopped - nvl(before, 0) AS stops",
    )


def _get_span_deltas(spans: DataFrame) -> DataFrame:
    """Convert spans to dated deltas of each member's `spans` (started) and `covers` (providing coverage) counters."""
    provides_coverage = (
        is_eligible() & is_health_coverage() & (col("eff_at") <= col("term_at"))
    )
    deltas = spans.withColumn(
        "cover", when(provides_coverage, 1).otherwise(0)
    ).selectExpr(
        "member_id",
        "stack(2, to_date(eff_at), 1, cover, to_date(term_at) + 1, 0, -cover) AS (day, spans, covers)",
    )
    return deltas.filter("spans != 0 OR covers != 0")
