"""Streaming views of the eligibility change feed. Input events must already have normalized codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, pmod, struct

from ledgerline.functions.codes import normalize_code
from ledgerline.functions.times import MICROS_PER_SECOND, epoch_micros
from ledgerline.operators.joins import lookup_join
from ledgerline.plans.enrolment.extracts import (
    TERMINATION_LETTER_TYPE,
    OTHER,
    RECORDED_ORDER,
    RESUME,
    STOP_KINDS,
    SUBSCRIBER_RELATION,
    Extracts,
    key_by_addressee,
    has_reportable_reason,
    is_stop,
)
from ledgerline.plans.enrolment.terminations import (
    after_mark,
    opt_in_periods,
    opted_in,
    since_go_live,
)
from ledgerline.sources.scratch import materialize
from ledgerline.sources.tables import Table
from ledgerline.streaming.marks import LedgerWatermarks

STATUS_KEY = ("subscriber_id", "member_id", "category")

_STOP_SALT_BUCKETS = 8


def get_latest_status(events_df: DataFrame) -> DataFrame:
    """Return the latest recorded event and the distinct event count per household or member and category."""
    return (
        events_df.filter(col("category") != OTHER)
        .dropDuplicates(["row_id"])
        .groupBy(*STATUS_KEY)
        .agg(
            F.max(struct(*RECORDED_ORDER, "kind", "eff_at")).alias("last"),
            count("*").alias("event_count"),
        )
        .select(
            *STATUS_KEY,
            "last.row_id",
            "last.kind",
            "last.eff_at",
            "last.recorded_at",
            "event_count",
        )
    )


def join_stops_to_resumes(events_df: DataFrame, within_days: int) -> DataFrame:
    """Join each stop to every resume for the same person and group recorded up to `within_days` days later.

    Time buckets of that length are part of the join key, so each event is compared only with nearby events and a long
    history is spread across tasks. Stops are also salted, with the less frequent resumes replicated to every salt
    bucket, because Spark does not split skewed keys at runtime in a streaming join.
    """
    max_lag_us = within_days * 86_400 * MICROS_PER_SECOND

    def build_join_side(prefix: str, *kinds: str) -> DataFrame:
        return (
            events_df.filter(col("kind").isin(*kinds))
            .select(
                struct("subscriber_id", "group_key", "member_id").alias("person"),
                col("row_id").alias(f"{prefix}_row_id"),
                epoch_micros(col("recorded_at")).alias(f"{prefix}_us"),
            )
            .dropDuplicates([f"{prefix}_row_id"])
            .withColumn("stretch", expr(f"{prefix}_us div {max(max_lag_us, 1)}"))
        )

    stops_df = build_join_side("stop", *STOP_KINDS).withColumn(
        "stretch", explode(expr("array(stretch, stretch + 1)"))
    )
    resumes_df = build_join_side("resume", RESUME).withColumn(
        "lane", explode(lit(list(range(_STOP_SALT_BUCKETS))))
    )
    return (
        stops_df.withColumn(
            "lane", pmod(F.hash("stop_row_id"), lit(_STOP_SALT_BUCKETS))
        )
        .join(resumes_df, ["person", "stretch", "lane"])
        .selectExpr(
            "stop_row_id",
            "resume_row_id",
            "person.subscriber_id",
            "resume_us - stop_us AS lag_us",
        )
        .filter(col("lag_us").between(0, max_lag_us))
    )


def get_reportable_stops(events_df: DataFrame) -> DataFrame:
    """Return deduplicated stops whose reason qualifies for a letter, keyed by addressee (household or member)."""
    return key_by_addressee(
        events_df.filter(is_stop() & has_reportable_reason())
    ).dropDuplicates(["row_id"])


def queue_letters(
    queue: Table,
    stops: DataFrame,
    label: str,
    extracts: Extracts,
    marks: LedgerWatermarks,
) -> None:
    """Queue a batch's stops for recipients in opted-in groups who have had no letter since the stop was recorded.

    The joins run on the materialized batch because adaptive query execution cannot split skewed groups in the stream.
    """
    members_df = extracts.members.selectExpr(
        "false AS household", "member_id AS addressee", "member_id"
    )
    subscribers_df = extracts.members.filter(
        col("role") == SUBSCRIBER_RELATION
    ).selectExpr("true", "subscriber_id", "member_id")
    recorded_at = col("recorded_at")
    candidates_df = materialize(
        materialize(stops, queue.spark)
        .filter(since_go_live(recorded_at, extracts))
        .join(opt_in_periods(extracts.groups), "group_key")
        .filter(opted_in(col("eff_at")))
        .join(members_df.union(subscribers_df), ["household", "addressee"])
        .withColumn("group_code", normalize_code("group_id"))
    )
    with_last_mailed_df = lookup_join(
        candidates_df,
        marks.of(candidates_df, TERMINATION_LETTER_TYPE),
        ["member_id", "group_code"],
    )
    due_df = with_last_mailed_df.filter(after_mark(recorded_at, "last_mailed_at"))
    queue.append(
        due_df.selectExpr("row_id", "member_id", "group_id", "eff_at AS term_at"), label
    )
