"""As-of joins. Both sides are sorted into one timeline to avoid a self-join on each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, when

from ledgerline.functions.times import epoch_micros
from ledgerline.operators.timeline import Timeline, max_before, running_max, running_min
from ledgerline.sources.scratch import materialize


def join_next_occurrence(
    probes: DataFrame,
    occurrences: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` to each probe: the time of the first occurrence with the same keys at or after the probe.

    Both DataFrames must have `time_col`, and each probe must have a unique `row_id`.
    """
    tagged_probes = probes.withColumn("_is_probe", lit(True))
    tagged_occurrences = (
        occurrences.select(*keys, time_col)
        .distinct()
        .withColumn("_is_probe", lit(False))
    )
    events = tagged_probes.unionByName(
        tagged_occurrences, allowMissingColumns=True
    ).withColumn("_age", -epoch_micros(col(time_col)))
    events = materialize(events)
    reverse_timeline = Timeline.fit(events, keys, ["_age", "_is_probe", "row_id"])
    scanned = reverse_timeline.scan(
        events, **{output_col: running_min(when(~col("_is_probe"), col(time_col)))}
    )
    return scanned.filter("_is_probe").select(*probes.columns, output_col)


def join_previous_span(
    spans: DataFrame, keys: Sequence[str], rank: Column, probe_filter: Column
) -> DataFrame:
    """Join each span (`row_id`, `eff_at`, `term_at`) to the highest-ranked other span ending at or before its start.

    `rank` is a struct that includes `row_id`; greater values rank higher. Returns one row per span matching
    `probe_filter`, with its keys, its `eff_at`, its rank struct as `span` and its predecessor's, if any, as `previous`.
    """
    is_end = ~col("is_start")
    endpoints = (
        spans.withColumn(
            "is_start",
            explode(when(probe_filter, lit([False, True])).otherwise(lit([False]))),
        )
        .withColumn("at", when(is_end, col("term_at")).otherwise(col("eff_at")))
        .select(*keys, "at", "is_start", "row_id", rank.alias("span"))
    )
    timeline = Timeline.fit(endpoints, keys, ["at", "is_start", "row_id"])

    # A span that ends at or before its own start could match itself, so track the runner-up as a fallback.
    endpoints = timeline.scan(
        timeline.prepare(endpoints), best=max_before(when(is_end, col("span")))
    )
    runner_up_candidate = when(is_end & col("best").isNotNull(), least("span", "best"))
    endpoints = timeline.scan(endpoints, runner_up=running_max(runner_up_candidate))
    previous = when(col("best.row_id") == col("row_id"), col("runner_up")).otherwise(
        col("best")
    )
    return endpoints.filter("is_start").select(
        *keys, col("at").alias("eff_at"), "span", previous.alias("previous")
    )
