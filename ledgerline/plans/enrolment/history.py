"""Eligibility history reports: stop events, their context, and recording and notification delays."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lit,
    struct,
    trunc,
    when,
)

from ledgerline.functions.times import timestamp_literal
from ledgerline.operators.as_of import join_next_occurrence
from ledgerline.operators.joins import lookup_join
from ledgerline.operators.ranking import latest, latest_element
from ledgerline.plans.enrolment.extracts import (
    TERMINATION_LETTER_TYPE,
    OTHER,
    RECORDED_ORDER,
    RESUME,
    START,
    STOP_KINDS,
    SUBSCRIBER_RELATION,
    Extracts,
    key_by_addressee,
    attributes_named,
    is_effective_at,
    is_eligible,
    is_health_coverage,
    is_household_event,
    is_stop,
)


def join_stop_group_attributes(events: DataFrame, groups: DataFrame) -> DataFrame:
    """Enrich each stop event with its group's size, state and opt-in as of the event's effective time."""
    attribute_names = ("size", "state", "opt_in")

    def get_effective_value(name: str) -> Column:
        effective_attributes = F.filter(
            name, lambda attribute: is_effective_at(attribute, col("eff_at"))
        )
        return latest_element(effective_attributes, "eff_at")["value"].alias(name)

    stops = (
        events.filter(col("kind").isin(*STOP_KINDS))
        .select("row_id", "group_key", "eff_at")
        .distinct()
    )
    histories = groups.select(
        "group_key", *[attributes_named(name).alias(name) for name in attribute_names]
    )
    return stops.join(histories, "group_key", "left").select(
        *stops.columns, *map(get_effective_value, attribute_names)
    )


def classify_suppressions(extracts: Extracts) -> DataFrame:
    """Classify each member's latest stop event as `ended`, `still_covered` or `never_covered`."""
    stops = extracts.events.filter(is_stop())
    latest_stop = F.max(struct(*RECORDED_ORDER, "eff_at"))
    household_stops = (
        stops.filter(is_household_event())
        .groupBy("subscriber_id")
        .agg(latest_stop.alias("shared"))
    )
    member_stops = (
        stops.filter(~is_household_event())
        .groupBy("member_id")
        .agg(latest_stop.alias("own"))
    )
    coverage = (
        extracts.spans.filter(is_eligible())
        .groupBy("member_id")
        .agg(
            F.max(when(is_health_coverage(), col("term_at"))).alias("covered_until"),
            count("*").alias("spans"),
        )
    )
    outcome = (
        when(col("covered_until") > col("term_at"), "still_covered")
        .when(col("spans").isNull(), "never_covered")
        .otherwise("ended")
    )
    return (
        lookup_join(extracts.members, household_stops, ["subscriber_id"])
        .join(member_stops, "member_id", "left")
        .select("member_id", greatest("own", "shared")["eff_at"].alias("term_at"))
        .filter("term_at IS NOT NULL")
        .join(coverage, "member_id", "left")
        .select("member_id", "term_at", outcome.alias("outcome"), "covered_until")
    )


def get_bitemporal_status(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return each household's status at `as_of`, both as known at that time and as known now."""
    known_then = col("recorded_at") < timestamp_literal(as_of)
    status = when(col("kind").isin(*STOP_KINDS), "stopped").otherwise("active")
    order_by = ("eff_at", *RECORDED_ORDER)
    return (
        events.filter(
            is_household_event() & col("kind").isin(START, RESUME, *STOP_KINDS)
        )
        .filter((col("category") != OTHER) & (col("eff_at") < timestamp_literal(as_of)))
        .groupBy("subscriber_id")
        .agg(
            coalesce(latest(status, order_by, known_then), lit("unknown")).alias(
                "status_then"
            ),
            latest(status, order_by).alias("status_now"),
            count_distinct(when(~known_then, col("row_id"))).alias("late_events"),
        )
    )


def summarize_letter_timeliness(
    extracts: Extracts, backdated_days: int, on_time_days: int
) -> DataFrame:
    """Summarize stop events, backdated stops and letter turnaround per group and recorded month."""
    stops = key_by_addressee(extracts.events.filter(is_stop())).distinct()
    letters = extracts.letters(TERMINATION_LETTER_TYPE)
    subscribers = extracts.members.filter(col("role") == SUBSCRIBER_RELATION)
    member_letters = letters.selectExpr(
        "false AS household", "member_id AS addressee", "created_at AS recorded_at"
    )
    household_letters = letters.join(subscribers, "member_id").selectExpr(
        "true", "subscriber_id", "created_at"
    )
    stops_with_letters = join_next_occurrence(
        stops,
        member_letters.union(household_letters),
        ["household", "addressee"],
        "recorded_at",
        "mailed_at",
    )
    wait_days = datediff("mailed_at", "recorded_at")
    return stops_with_letters.groupBy(
        "group_key", trunc("recorded_at", "month").alias("recorded_month")
    ).agg(
        count("*").alias("stops"),
        count_if(datediff("recorded_at", "eff_at") > backdated_days).alias("backdated"),
        count("mailed_at").alias("lettered"),
        count_if(wait_days <= on_time_days).alias("on_time"),
        F.max(wait_days).alias("max_wait_days"),
    )
