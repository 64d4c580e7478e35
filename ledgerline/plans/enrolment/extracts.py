"""Enrolment extracts with normalized codes, plus shared code constants and predicates."""

from collections.abc import Callable
from datetime import datetime
from functools import cache, cached_property, partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, left, lit, when

from ledgerline.functions.codes import normalize_code, normalize_code_columns
from ledgerline.functions.times import timestamp_literal
from ledgerline.operators.ranking import latest_element
from ledgerline.sources.inputs import read_input
from ledgerline.sources.scratch import materialize

# Eligibility event kinds.
START = "SL"
RESUME = "RI"
TERMINATION = "TM"
SEPARATION = "SE"
STOP_KINDS = (TERMINATION, SEPARATION)
# Coverage categories.
MEDICAL, DENTAL, OTHER = "M", "D", "X"
# Codes for a member's relationship to the subscriber.
SUBSCRIBER_RELATION = "M"
SPOUSE_RELATIONS = ("H", "W")
CHILD_RELATIONS = ("D", "S")
# Reason codes that suppress a letter, for subscriber-level and member-level events respectively.
SUPPRESSED_SUBSCRIBER_REASONS = ("DECD", "CB05")
SUPPRESSED_MEMBER_REASONS = ("DECD", "CB05", "BIRT", "CONF")
# Primary provider kind code, and the placeholder ID prefixes used when no provider has been chosen yet.
PRIMARY_PROVIDER = "MP"
PLACEHOLDER_PREFIXES = ("P8", "P9")
TERMINATION_LETTER_TYPE = "TERM"

# Events are ordered by recording time. When several spans apply, the last in SPAN_ORDER takes precedence.
RECORDED_ORDER = ("recorded_at", "row_id")
SPAN_ORDER = ("created_at", "term_at", "row_id")


class Extracts:
    """Input tables shared by the enrolment jobs.

    `load` returns a raw table by name and is called lazily; pass `spark.table` to read from a catalog.
    """

    def __init__(self, load: Callable[[str], DataFrame]):
        self._load = cache(load)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the extracts from `data_dir`."""
        return cls(partial(read_input, spark, data_dir))

    def as_known_at(self, as_of: datetime, ledger: DataFrame) -> Self:
        """Return extracts that exclude events and spans recorded after `as_of` and use the given ledger."""
        return self._with(
            eligibility_events=self._load("eligibility_events").filter(
                col("recorded_at") <= timestamp_literal(as_of)
            ),
            coverage_spans=self._load("coverage_spans").filter(
                col("created_at") <= timestamp_literal(as_of)
            ),
            letter_ledger=ledger,
        )

    def about(self, members: DataFrame) -> Self:
        """Return extracts restricted to `members` and their member and household events, across all groups.

        Both subsets are materialized, so the full tables are scanned once regardless of how many rules use them.
        """
        members = materialize(members)
        addressees = members.selectExpr(
            "stack(2, true, subscriber_id, false, member_id) AS (household, addressee)"
        )
        events = self._load("eligibility_events").select("*", *_addressee_columns())
        events = events.join(addressees, ["addressee", "household"], "left_semi").drop(
            "addressee", "household"
        )
        return self._with(members=members, eligibility_events=materialize(events))

    def _with(self, **overrides: DataFrame) -> Self:
        return type(self)(
            lambda name: overrides[name] if name in overrides else self._load(name)
        )

    @cached_property
    def members(self) -> DataFrame:
        """Raw members with an added `role` column containing the normalized `relation` code."""
        return self._load("members").withColumn("role", normalize_code("relation"))

    @cached_property
    def spans(self) -> DataFrame:
        """Coverage spans with normalized codes."""
        return normalize_code_columns(
            self._load("coverage_spans"),
            "category",
            "eligible",
            "class_id",
            "plan_id",
            "product_id",
        )

    @cached_property
    def events(self) -> DataFrame:
        """Eligibility events with normalized codes, not deduplicated."""
        return normalize_events(self._load("eligibility_events"))

    @cached_property
    def groups(self) -> DataFrame:
        """Raw employer groups."""
        return self._load("employer_groups")

    @cached_property
    def ledger(self) -> DataFrame:
        """Raw ledger of letters already mailed."""
        return self._load("letter_ledger")

    @cached_property
    def go_live(self) -> datetime | None:
        """The earliest go-live time configured for the letters job, or None if unset."""
        return (
            self._load("job_requests")
            .filter("job = 'letters'")
            .agg(F.min("go_live"))
            .first()[0]
        )

    def letters(self, letter_type: str) -> DataFrame:
        """Return the ledger rows for the given letter type."""
        return self.ledger.filter(
            normalize_code("letter_type") == normalize_code(lit(letter_type))
        )


def normalize_events(events: DataFrame) -> DataFrame:
    """Normalize the code columns of eligibility events."""
    return normalize_code_columns(events, "kind", "category", "reason", "family_ind")


def key_by_addressee(events: DataFrame) -> DataFrame:
    """Key events by `addressee`: the subscriber ID if `household` is true, otherwise the member ID."""
    return events.select(
        *_addressee_columns(), "row_id", "group_key", "eff_at", "recorded_at"
    )


def _addressee_columns() -> list[Column]:
    return [
        is_household_event().alias("household"),
        coalesce("member_id", "subscriber_id").alias("addressee"),
    ]


def is_household_event() -> Column:
    """Return whether an event applies to the subscriber's whole household rather than one member."""
    return col("member_id").isNull()


def is_stop() -> Column:
    """Return whether an event is a termination or separation in a category that is in scope for letters."""
    return col("kind").isin(*STOP_KINDS) & (col("category") != OTHER)


def has_reportable_reason() -> Column:
    """Return whether an event's reason code allows a letter. Null reasons do not pass this filter."""
    reason = col("reason")
    return ~when(
        is_household_event(), reason.isin(*SUPPRESSED_SUBSCRIBER_REASONS)
    ).otherwise(reason.isin(*SUPPRESSED_MEMBER_REASONS))


def is_eligible() -> Column:
    """Return whether a span is flagged as eligible for coverage."""
    return col("eligible") == "Y"


def is_health_coverage() -> Column:
    """Return whether a span is medical or dental."""
    return col("category").isin(MEDICAL, DENTAL)


def is_current_medical(as_of: Column) -> Column:
    """Return whether a span provides medical coverage at `as_of` (both bounds inclusive)."""
    return (
        (col("category") == MEDICAL)
        & is_eligible()
        & as_of.between(col("eff_at"), col("term_at"))
    )


def is_effective_at(attribute: Column, as_of: Column) -> Column:
    """Return whether a group attribute is effective at `as_of` (start inclusive, end exclusive)."""
    return (attribute["eff_at"] <= as_of) & (as_of < attribute["term_at"])


def attributes_named(name: str) -> Column:
    """Filter a group's `attributes` array to entries with the given name."""
    return F.filter(
        "attributes",
        lambda attribute: normalize_code(attribute["name"]) == name.upper(),
    )


def active_primary_provider(as_of: Column) -> Column:
    """Return the primary provider ID with the latest `term_at`, or null if expired at `as_of` or a placeholder."""
    entry = latest_element(
        F.filter(
            "providers", lambda item: normalize_code(item["kind"]) == PRIMARY_PROVIDER
        ),
        "term_at",
    )
    provider = normalize_code(entry["provider_id"])
    return when(
        (entry["term_at"] > as_of)
        & ~left(provider, lit(2)).isin(*PLACEHOLDER_PREFIXES),
        provider,
    )
