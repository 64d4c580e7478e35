"""Reminders for members who are in a provider network but have not chosen a primary provider."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    date_add,
    explode,
    greatest,
    inline,
    least,
    lit,
    lower,
    sequence,
    struct,
    to_date,
    transform,
    when,
)

from ledgerline.functions.codes import normalize_code
from ledgerline.functions.times import timestamp_literal
from ledgerline.operators.joins import lookup_join
from ledgerline.operators.ranking import latest_per_key
from ledgerline.plans.enrolment.extracts import (
    MEDICAL,
    SPAN_ORDER,
    SUBSCRIBER_RELATION,
    Extracts,
    is_current_medical,
    is_eligible,
    active_primary_provider,
)

HOUSEHOLD_COLUMNS = ("subscriber_id", "subscriber_last_name", "subscriber_first_name")
POPULATION_COLUMNS = (
    *HOUSEHOLD_COLUMNS,
    "member_id",
    "last_name",
    "first_name",
    "relation",
    "network",
)
# Maximum lengths of the mailing system's name columns.
NAME_LENGTH_LIMITS = dict.fromkeys(
    ("subscriber_last_name", "subscriber_first_name", "last_name", "first_name"), 50
)
# Days a member has to choose a provider before a reminder is sent.
GRACE_DAYS = 30

_PLAN_KEY = ("group_key", "class_id", "plan_id", "product_id")
_ENROLMENT_COLUMNS = ("member_id", "batch_date", *_PLAN_KEY)


@dataclass(frozen=True)
class NetworkRule:
    """Maps a plan to `network` if its code is in `codes` and, when `prefixes` is set, its prefix is in `prefixes`."""

    network: str
    codes: tuple[str, ...]
    prefixes: tuple[str, ...] = ()

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a rule of the form `Network=CODE,CODE` or `Network=CODE,CODE:PREFIX,PREFIX`."""
        network, criteria = text.split("=")
        return cls(network, *(tuple(part.split(",")) for part in criteria.split(":")))

    def label(self, plan: Column) -> Column:
        """Return the network name if the plan matches the rule, otherwise null."""
        matches = normalize_code(plan["network_code"]).isin(
            [code.upper() for code in self.codes]
        )
        if self.prefixes:
            matches &= normalize_code(plan["network_prefix"]).isin(
                [prefix.upper() for prefix in self.prefixes]
            )
        return when(matches, self.network)


# Rules are in priority order: the first match determines the plan's network.
NETWORK_RULES = (
    NetworkRule("Network1", ("N1",)),
    NetworkRule("Network2", ("N2",)),
    NetworkRule("Network1", ("NX",), ("A",)),
    NetworkRule("Network2", ("NX",), ("B",)),
)


def get_current_enrolments(spans: DataFrame, batch_date: date) -> DataFrame:
    """Return the plan from each member's latest medical span that is current on the batch date."""
    latest_spans = latest_per_key(
        spans.filter(is_current_medical(timestamp_literal(batch_date))),
        ["member_id"],
        SPAN_ORDER,
    )
    return latest_spans.select(
        "member_id", lit(batch_date).alias("batch_date"), *_PLAN_KEY
    )


def get_new_enrolments(
    spans: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Per batch date, return the latest current spans that changed the product and whose grace period ends that day.

    Only a span created within the grace period can qualify or supersede one that does, so the table is first filtered
    to that small, recent subset. All batch dates are processed in a single pass.
    """
    if first_date > last_date:
        raise ValueError(
            f"the first batch date {first_date} is after the last, {last_date}"
        )
    medical_spans = spans.filter(col("category") == MEDICAL)
    grace_end_date = date_add(to_date("created_at"), GRACE_DAYS)
    is_current = is_current_medical(col("batch_date").cast("timestamp_ntz"))
    recent_spans = (
        medical_spans.filter(
            col("created_at")
            >= timestamp_literal(first_date - timedelta(days=GRACE_DAYS))
        )
        .withColumn(
            "batch_date",
            explode(sequence(lit(first_date), least(lit(last_date), grace_end_date))),
        )
        .filter(is_current)
    )
    due_enrolments = (
        latest_per_key(recent_spans, ["member_id", "batch_date"], SPAN_ORDER)
        .filter(grace_end_date == col("batch_date"))
        .select(*_ENROLMENT_COLUMNS, col("eff_at").alias("standing_since"))
    )
    return (
        _join_previous_products(due_enrolments, medical_spans)
        .filter("previous_product IS DISTINCT FROM product_id")
        .select(*_ENROLMENT_COLUMNS)
    )


def _join_previous_products(
    due_enrolments: DataFrame, medical_spans: DataFrame
) -> DataFrame:
    """Add `previous_product` from the top-ranked span that ended by the start of any current span (null if ineligible).

    The history is joined once and pre-aggregated before the shuffle. Spans that ended before the latest current span
    began collapse to one row, as do those that end after the batch date, leaving one row per end date in between.
    """
    batch_time = col("batch_date").cast("timestamp_ntz")
    term_at = col("term_at")
    history = medical_spans.withColumn(
        "held_product", when(is_eligible(), col("product_id"))
    ).drop(*_PLAN_KEY)
    ended_by = when(term_at <= batch_time, greatest(term_at, "standing_since"))
    previous_span = F.max(when(col("ended_by") <= col("began_at"), col("best")))
    return (
        lookup_join(history, due_enrolments, ["member_id"], "inner")
        .groupBy(*_ENROLMENT_COLUMNS, ended_by.alias("ended_by"))
        .agg(
            F.max(struct(*SPAN_ORDER, "held_product")).alias("best"),
            F.max(when(is_current_medical(batch_time), col("eff_at"))).alias(
                "began_at"
            ),
        )
        .withColumn(
            "began_at",
            F.max("began_at").over(Window.partitionBy("member_id", "batch_date")),
        )
        .groupBy(*_ENROLMENT_COLUMNS)
        .agg(previous_span["held_product"].alias("previous_product"))
    )


def find_members_without_provider(
    extracts: Extracts, enrolments: DataFrame, rules: Sequence[NetworkRule]
) -> DataFrame:
    """Return enrolled members without a valid primary provider, one row per `batch_date`, member and plan `network`."""
    return (
        enrolments.join(_get_network_plans(extracts.groups, rules), list(_PLAN_KEY))
        .select("member_id", "batch_date", "network")
        .join(extracts.members, "member_id")
        .filter(
            active_primary_provider(col("batch_date").cast("timestamp_ntz")).isNull()
        )
        .select("batch_date", *POPULATION_COLUMNS)
    )


def get_network_households(
    population: DataFrame, prefer_subscriber: bool = False
) -> DataFrame:
    """Deduplicate the population to one row per household and network, sorted by name.

    With `prefer_subscriber`, spouses' and children's networks are used only if the subscriber is not in `population`.
    """
    if prefer_subscriber:
        is_subscriber = normalize_code("relation") == SUBSCRIBER_RELATION
        subscribers = population.filter(is_subscriber)
        subscriber_ids = subscribers.select("subscriber_id").distinct()
        population = subscribers.unionByName(
            lookup_join(
                population.filter(~is_subscriber),
                subscriber_ids,
                ["subscriber_id"],
                "left_anti",
            )
        )
    return sort_by_name(population.select(*HOUSEHOLD_COLUMNS, "network").distinct())


def sort_by_name(households: DataFrame) -> DataFrame:
    """Sort households for mailing by subscriber name, ignoring case."""
    return households.orderBy(
        lower("subscriber_last_name"),
        lower("subscriber_first_name"),
        "subscriber_id",
        "network",
    )


def _get_network_plans(groups: DataFrame, rules: Sequence[NetworkRule]) -> DataFrame:
    def assign_network(plan: Column) -> Column:
        network = coalesce(*[rule.label(plan) for rule in rules])
        return struct(
            *[normalize_code(plan[name]).alias(name) for name in _PLAN_KEY[1:]],
            network.alias("network"),
        )

    plans = groups.select(
        "group_key", inline(array_distinct(transform("plans", assign_network)))
    )
    return plans.filter("network IS NOT NULL")
