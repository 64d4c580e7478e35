"""Coverage timelines and enrolment metrics derived from coverage spans."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from ledgerline.functions.times import timestamp_literal, month_starts_within
from ledgerline.operators.as_of import join_previous_span
from ledgerline.operators.intervals import find_conflicting_intervals, merge_intervals
from ledgerline.operators.ranking import latest_per_key
from ledgerline.plans.enrolment.extracts import (
    MEDICAL,
    SPAN_ORDER,
    is_current_medical,
    is_eligible,
    is_health_coverage,
    active_primary_provider,
)
from ledgerline.sources.tables import KeyedTable

COVERAGE_KEY = ("member_id", "category", "eff_at")
# 2^14 registers give a standard error of 0.8%.
SKETCH_PRECISION = 14

_CHANGE_ORDER = ("created_at", "row_id")
_MONTHS_PER_MASK = 60


def transitions(spans: DataFrame) -> DataFrame:
    """Return each eligible medical span with its previous span, the gap in days and the transition type."""
    rank = struct(*SPAN_ORDER, "eligible", "product_id")
    with_previous = join_previous_span(
        spans.filter(col("category") == MEDICAL), ["member_id"], rank, is_eligible()
    )
    transition = (
        when(col("previous").isNull(), "new")
        .when(~col("previous.eligible").eqNullSafe("Y"), "reinstated")
        .when(
            ~col("previous.product_id").eqNullSafe(col("span.product_id")),
            "product_change",
        )
        .otherwise("unchanged")
    )
    return with_previous.select(
        "span.row_id",
        "member_id",
        col("previous.row_id").alias("previous_row_id"),
        datediff("eff_at", "previous.term_at").alias("gap_days"),
        transition.alias("transition"),
    )


def get_continuous_coverage(spans: DataFrame) -> DataFrame:
    """Return continuous coverage periods per member and category, with the gap in days before each."""
    periods = merge_intervals(
        _get_coverage_intervals(spans).withColumn("weight", lit(1)),
        ["member_id", "category"],
        lit(1),
    )
    return periods.selectExpr(
        "member_id",
        "category",
        "start AS first_day",
        "end AS last_day",
        "weight AS span_count",
        "datediff(start, previous_end) - 1 AS gap_days",
    )


def find_overlapping_coverage(spans: DataFrame, end_date: date) -> DataFrame:
    """Count the days through `end_date` covered by more than one group or product, per member and category."""
    intervals = (
        _get_coverage_intervals(spans)
        .filter(col("product_id").isNotNull() & (col("start") <= lit(end_date)))
        .withColumns(
            {
                "end": least("end", lit(end_date)),
                "owner": concat_ws(":", "group_key", "product_id"),
            }
        )
    )
    return (
        find_conflicting_intervals(intervals, ["member_id", "category"])
        .groupBy("member_id", "category")
        .agg(
            F.sum(datediff("end", "start") + 1).alias("doubled_days"),
            F.min("start").alias("first_day"),
            F.max("end").alias("last_day"),
        )
    )


def compute_monthly_census(
    spans: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count members enrolled, gained and lost per group and category on the first of each month.

    Each member's covered months are encoded as bitmasks, so `bit_or` merges overlapping spans before the shuffle.
    Each mask stores a block of months in bits 1 and up, and the month preceding the block in bit 0.
    """
    block_size = _MONTHS_PER_MASK
    masks = (
        _census_ranges(spans.filter(is_health_coverage()), start_date, end_date)
        .withColumn(
            "block",
            explode(
                expr(
                    f"sequence(earliest div {block_size}, (latest + 1) div {block_size})"
                )
            ),
        )
        .withColumn(
            "low_bit", expr(f"int(greatest(earliest + 1 - block * {block_size}, 0))")
        )
        .withColumn(
            "high_bit",
            expr(f"int(least(latest + 1 - block * {block_size}, {block_size}))"),
        )
        .groupBy("group_key", "category", "member_id", "block")
        .agg(
            expr("bit_or(shiftleft(2L, high_bit) - shiftleft(1L, low_bit)) AS mask"),
            expr("greatest(min(low_bit), 1) AS from_bit"),
            expr(f"least(max(high_bit) + 1, {block_size}) AS to_bit"),
        )
    )
    is_enrolled = expr("getbit(mask, bit) = 1")
    was_enrolled = expr("getbit(mask, bit - 1) = 1")
    monthly_changes = (
        masks.withColumn("bit", explode(sequence("from_bit", "to_bit")))
        .filter(is_enrolled != was_enrolled)
        .groupBy(
            "group_key",
            "category",
            expr(f"int(block * {block_size} + bit - 1) AS moved_in"),
        )
        .agg(
            count_if(is_enrolled).alias("gained"), count_if(was_enrolled).alias("lost")
        )
    )
    return _fill_missing_months(monthly_changes, start_date).filter(
        col("census_date") <= lit(end_date)
    )


def _fill_missing_months(monthly_changes: DataFrame, start_date: date) -> DataFrame:
    """Compute running enrolment totals from gains and losses, forward-filling months with no changes.

    Expects at most one row per group, category and month.
    """
    month_window = Window.partitionBy("group_key", "category").orderBy("moved_in")
    running_totals = monthly_changes.withColumns(
        {
            "enrolled": F.sum(expr("gained - lost")).over(month_window),
            "next_move": lead("moved_in").over(month_window),
        }
    )
    months = expr("sequence(moved_in, if(enrolled > 0, next_move - 1, moved_in))")
    return running_totals.withColumn("month", explode(months)).select(
        "group_key",
        "category",
        _month_start(start_date).alias("census_date"),
        "enrolled",
        *[
            expr(f"if(month = moved_in, {name}, 0) AS {name}")
            for name in ("gained", "lost")
        ],
    )


def build_member_sketches(
    spans: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build a HyperLogLog `sketch` of covered members per product and `month_start`.

    Spans are aggregated by month range first, so only the sketches need to be exploded into individual months.
    """
    return (
        _census_ranges(spans.filter("product_id IS NOT NULL"), start_date, end_date)
        .groupBy("product_id", "earliest", "latest")
        .agg(hll_sketch_agg("member_id", SKETCH_PRECISION).alias("sketch"))
        .withColumn("month", explode(sequence("earliest", "latest")))
        .groupBy("product_id", _month_start(start_date).alias("month_start"))
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def estimate_members(sketches: DataFrame) -> DataFrame:
    """Estimate distinct covered members per product by month, and by year by merging the monthly sketches."""
    date_str = col("month_start").cast("string")
    return (
        sketches.withColumn(
            "period", explode(array(date_str.substr(1, 7), date_str.substr(1, 4)))
        )
        .groupBy("product_id", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("covered_members"))
    )


def summarize_provider_panels(
    members: DataFrame, spans: DataFrame, batch_date: date
) -> DataFrame:
    """Count covered members, households and groups per primary provider; a null provider means unassigned."""
    as_of = timestamp_literal(batch_date)
    covered_members = (
        spans.filter(is_current_medical(as_of)).select("member_id").distinct()
    )
    return (
        members.select(
            "member_id",
            "subscriber_id",
            "group_key",
            active_primary_provider(as_of).alias("provider_id"),
        )
        .join(covered_members, "member_id", "left_semi")
        .groupBy("provider_id")
        .agg(
            count("*").alias("member_count"),
            count_distinct("subscriber_id").alias("household_count"),
            count_distinct("group_key").alias("group_count"),
        )
    )


def upsert_span_changes(
    table: KeyedTable, changes: DataFrame, batch_label: str
) -> None:
    """Upsert the batch's latest change per key, unless the stored record is at least as recent.

    Void records are kept as tombstones so that replaying an older change cannot restore them.
    `get_current_coverage` filters them out.
    """
    if table.has(batch_label):
        return
    columns = [
        *COVERAGE_KEY,
        *_CHANGE_ORDER,
        "group_key",
        "eligible",
        "term_at",
        "product_id",
    ]
    updates = latest_per_key(changes.select(*columns), COVERAGE_KEY, _CHANGE_ORDER)
    if table.exists():
        existing = table.history().select(
            *COVERAGE_KEY, struct(*_CHANGE_ORDER).alias("stored")
        )
        key_conditions = [updates[name] == existing[name] for name in COVERAGE_KEY]
        updates = updates.join(
            existing,
            [*key_conditions, col("stored") >= struct(*_CHANGE_ORDER)],
            "left_anti",
        )
    table.upsert(updates, batch_label)


def get_current_coverage(table: KeyedTable) -> DataFrame:
    """Read the coverage table, excluding void records."""
    return table.read().filter("term_at > eff_at").drop("created_at")


def _get_coverage_intervals(spans: DataFrame) -> DataFrame:
    eligible_spans = spans.filter(is_eligible() & is_health_coverage()).filter(
        "eff_at <= term_at"
    )
    return eligible_spans.withColumns(
        {"start": to_date("eff_at"), "end": to_date("term_at")}
    )


def _census_ranges(spans: DataFrame, start_date: date, end_date: date) -> DataFrame:
    earliest, latest = month_starts_within(
        col("eff_at"), col("term_at"), start_date, end_date
    )
    return (
        spans.filter(is_eligible())
        .withColumns({"earliest": earliest, "latest": latest})
        .filter("earliest <= latest")
    )


def _month_start(start_date: date) -> Column:
    return add_months(lit(start_date.replace(day=1)), col("month"))
