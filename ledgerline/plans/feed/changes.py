"""Track quarterly changes to drug packages. Missing values in the input lines must already be null."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    element_at,
    expr,
    floor,
    format_string,
    inline,
    lag,
    lit,
    make_date,
    size,
    sort_array,
    struct,
    when,
)

from ledgerline.operators.ranking import latest, latest_per_key
from ledgerline.plans.feed.layout import (
    FIELDS,
    PERIOD_COLUMNS,
    Period,
    in_period,
    periods,
)
from ledgerline.sources.tables import Table

TRACKED_COLUMNS = (
    "drug_category",
    "units_per_pkg_size",
    "cod_status",
    "termination_date",
)
MASTER_COLUMNS = ("labeler_name", "fda_product_name", "drug_category")


def filter_valid_keys(lines: DataFrame) -> DataFrame:
    """Drop lines with a null package code (`ndc`) or period."""
    return lines.dropna(subset=["ndc", *PERIOD_COLUMNS])


def diff_latest_quarter(lines: DataFrame) -> DataFrame:
    """Return the packages added, removed or changed in the latest period.

    Duplicates within a period are resolved by keeping each package's last line.
    """
    lines = filter_valid_keys(lines)
    *_, previous_period, latest_period = None, None, *periods(lines)
    compare_columns = sorted(set(FIELDS) - {"ndc"})
    values = array(*compare_columns)
    comparison_df = (
        lines.filter(in_period(previous_period) | in_period(latest_period))
        .groupBy("ndc")
        .agg(
            latest(values, ["line_id"], in_period(previous_period)).alias("old"),
            latest(values, ["line_id"], in_period(latest_period)).alias("new"),
        )
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_columns = F.filter(
        lit(compare_columns), lambda _, i: ~old[i].eqNullSafe(new[i])
    )
    return comparison_df.filter(~old.eqNullSafe(new)).select(
        "ndc",
        change_type.alias("change_type"),
        when(change_type == "changed", array_join(changed_columns, ",")).alias(
            "changed_columns"
        ),
    )


def build_product_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per package and run of consecutive quarters with unchanged tracked values.

    After deduplication a package has one row per quarter, so each window partition is bounded by the quarter count.
    """
    quarter, state = col("quarter"), col("state")
    quarterly_states = filter_valid_keys(lines).select(
        "ndc",
        "line_id",
        expr("feed_year * 4 + feed_quarter - 1 AS quarter"),
        struct(*TRACKED_COLUMNS).alias("state"),
    )
    package_window = Window.partitionBy("ndc").orderBy(quarter)
    is_continuation = (lag(quarter).over(package_window) == quarter - 1) & (
        lag(state).over(package_window) == state
    )
    intervals = (
        latest_per_key(quarterly_states, ["ndc", "quarter"], ["line_id"])
        .withColumn("opening", when(is_continuation, None).otherwise(quarter))
        .withColumn("first_quarter", F.max("opening").over(package_window))
        .groupBy("ndc", "first_quarter", state)
        .agg(F.max(quarter).alias("last_quarter"))
    )
    has_ended = col("last_quarter") < quarterly_states.agg(F.max(quarter)).scalar()
    return intervals.select(
        "ndc",
        _quarter_start_date(col("first_quarter")).alias("valid_from"),
        when(has_ended, _quarter_start_date(col("last_quarter") + 1)).alias("valid_to"),
        "state.*",
    )


def merge_period(
    master: Table, lines: DataFrame, period: Period | None, commit_label: str
) -> None:
    """Merge one period into the master table, replacing any previous version of that period.

    The table keeps each package's last line for every period it appears in. This makes merges idempotent and
    order-independent, and a package removed by a correction falls back to its previous period. The table is fully
    overwritten because each quarter contains nearly every package.
    """
    if master.has(commit_label):
        return
    records = filter_valid_keys(lines).filter(in_period(period)).groupBy("ndc")
    records = records.agg(
        F.max(struct(*PERIOD_COLUMNS, "line_id", *MASTER_COLUMNS)).alias("line")
    ).select("ndc", "line.*")
    if master.exists():
        records = records.unionByName(
            master.read().select("ndc", inline("lines")).filter(~in_period(period))
        )
    sorted_lines = sort_array(collect_list(struct(*records.columns[1:])))
    master.replace(
        records.groupBy("ndc").agg(sorted_lines.alias("lines")), commit_label
    )


def build_master_list(master: Table) -> DataFrame:
    """List every merged package with its first and last period and whether it appears in the latest period."""
    master_df = master.read()
    first_line = element_at("lines", 1)
    last_line = element_at("lines", -1)
    last_period = struct(*[last_line[name].alias(name) for name in PERIOD_COLUMNS])
    return master_df.select(
        "ndc",
        *[last_line[name].alias(name) for name in MASTER_COLUMNS],
        _format_period(first_line).alias("first_period"),
        _format_period(last_line).alias("last_period"),
        size("lines").alias("period_count"),
        (last_period == master_df.agg(F.max(last_period)).scalar()).alias("listed"),
    )


def _quarter_start_date(quarter_index: Column) -> Column:
    return make_date(
        floor(quarter_index / 4).cast("int"), quarter_index % 4 * 3 + 1, lit(1)
    )


def _format_period(period: Column) -> Column:
    return format_string("%dQ%d", period["feed_year"], period["feed_quarter"])
