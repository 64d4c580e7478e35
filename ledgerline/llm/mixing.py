"""Weighted mixing of data sources with exact word budgets.

Everything here is a DataFrame operation; no Python runs on executors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    split,
    struct,
    try_divide,
    try_mod,
    when,
    xxhash64,
)

from ledgerline.llm.corpus import quoted_columns, sanitize_text
from ledgerline.operators.timeline import Timeline, row_number
from ledgerline.sources.scratch import (
    IntermediateStore,
    materialize,
    materialize_with_metric,
)

_WORD = r"[^\x20\x09-\x0D]+"
_AFTER_WORD = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
_RANGES_PER_PARTITION = 4


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, with sources sorted by code point and nulls last."""
    sources_df = materialize(
        docs.select(
            isnull("source").alias("last"), col("source").cast("string")
        ).distinct()
    )
    ranked_df = Timeline.fit(sources_df, [], ["last", "source"]).scan(
        sources_df, place=row_number()
    )
    weight = lit([float(value) for value in cycle])[
        ((col("place") - 1) % len(cycle)).cast("int")
    ]
    return ranked_df.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights_df: DataFrame,
    passthrough_cols: Sequence[str] = ("*",),
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document.

    The budget is `budget_share` times the corpus word count, allocated to sources by `weights_df` (`source`, `weight`).
    Each source is capped at `max_epochs` times its word count, and any shortfall is redistributed to the rest by weight.
    A source is repeated for as many full epochs as fit its target. For the remainder, documents are ordered by a hash
    of `seed`, id and text, and sampled until the rounded target is met, so at most one per source is truncated.

    The result has `passthrough_cols`, the document's `size` in words, its `source_size`, the source's `target`, and
    the words `taken` across all epochs. These four overwrite columns of the same name; no other names are reserved.

    Null text has zero words, and a null source is treated as a regular source. Sources without a positive weight
    contribute nothing, and duplicate weight entries are summed. Duplicate rows and rows with a null id are regular
    documents; only rows with the same id and text tie in the ordering. Empty input produces empty output.
    """
    word_counts_df, num_docs = materialize_with_metric(
        docs.select(
            struct(*passthrough_cols).alias("row"),
            _null_safe_source_key(),
            regexp_count(sanitize_text(), lit(_WORD)).cast("long").alias("size"),
            xxhash64(lit(seed), "doc_id", sanitize_text()).alias("lot"),
        ),
        count("*"),
    )
    num_ranges = _RANGES_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sources_df = word_counts_df.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        ceil(count("*") * num_ranges / max(num_docs, 1)).alias("ranges"),
    )
    weights_df = (
        weights_df.filter("weight > 0")
        .groupBy(_null_safe_source_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    targets_df = _with_targets(
        sources_df.join(weights_df, "source", "left").fillna({"weight": 0.0}),
        budget_share,
        max_epochs,
    )
    budget = F.round("target").cast("long")
    remainder = coalesce(try_mod(budget, col("source_size")), lit(0))
    full_epochs = coalesce(
        try_divide(budget - remainder, col("source_size")).cast("long"), lit(0)
    )
    sampled_words = full_epochs * col("size") + least(
        greatest(remainder - col("before"), lit(0)), col("size")
    )
    plan_df = _with_words_before(word_counts_df.join(targets_df, "source"))
    plan_cols = {
        "size": col("size"),
        "source_size": col("source_size"),
        "target": col("target"),
        "taken": sampled_words,
    }
    retained_cols = [
        name
        for name in word_counts_df.schema["row"].dataType.names
        if name.lower() not in plan_cols
    ]
    return plan_df.select(
        *[col("row")[name].alias(name) for name in retained_cols],
        *[expr.alias(name) for name, expr in plan_cols.items()]
    )


def apply_mix(plan_df: DataFrame) -> DataFrame:
    """Expand a plan that includes `text` into the mixed corpus, with one row per sampled copy of a document.

    `epoch` starts at 1, and `taken` becomes the word count of that row. Partially sampled documents are truncated
    after the last sampled word.
    """
    epochs = sequence(lit(1), ceil(try_divide("taken", "size")).cast("int"))
    df = plan_df.filter("taken > 0").withColumn("epoch", explode(epochs))
    df = df.withColumn(
        "taken", least(col("taken") - (col("epoch") - 1) * col("size"), col("size"))
    )
    num_words = col("taken").cast("int")
    truncated_text = array_join(
        F.slice(split(col("text"), lit(_AFTER_WORD), num_words + 1), 1, num_words), ""
    )
    text = when(col("taken") < col("size"), truncated_text).otherwise(col("text"))
    return df.withColumn("text", text).drop("size", "source_size", "target")


def mix_documents(docs: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Plan and apply a mix with a budget equal to the corpus word count.

    All columns of `docs` are preserved, except that any existing `taken` and `epoch` columns are overwritten.
    """
    mixed_df = apply_mix(
        plan_mix(
            docs.select("doc_id", "source", "text", _row_without_text(docs)), weights_df
        )
    )
    row = col("document").withField("text", col("text"))
    row = row.withField("taken", col("taken")).withField("epoch", col("epoch"))
    return mixed_df.select(row.alias("document")).select("document.*")


def _row_without_text(docs: DataFrame) -> Column:
    return struct(*quoted_columns(docs)).withField("text", lit("")).alias("document")


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return struct(col("source").cast("string").alias("name")).alias("source")


def _with_targets(
    sources_df: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's `target` by water-filling: raise words per unit weight until uncapped sources fill the budget."""
    word_cap = col("source_size") * float(max_epochs)
    with IntermediateStore() as intermediates:
        sources_df, total_words = intermediates.store_measuring(
            sources_df, F.sum("source_size")
        )
        level, next_level = -1.0, 0.0
        while next_level > level:
            level = next_level
            is_capped = col("weight") * level >= word_cap
            capped_words, uncapped_weight = sources_df.select(
                F.sum(when(is_capped, word_cap)), F.sum(when(~is_capped, col("weight")))
            ).first()
            next_level = (
                (budget_share * total_words - (capped_words or 0)) / uncapped_weight
                if uncapped_weight
                else level
            )
        return materialize(
            sources_df.withColumn("target", least(col("weight") * level, word_cap))
        )


def _with_words_before(df: DataFrame) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `size` within each source, ordered by the hash column `lot`.

    Hashes are uniform, so equal-width ranges split a source evenly, and each source gets ranges in proportion to its
    document count. Each range is sorted and summed independently; only the range totals are summed across a source.
    """
    df = df.withColumn("range", floor((col("lot") / 2.0**64 + 0.5) * col("ranges")))

    def exclusive_prefix_sum(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("size").over(window) - col("size")

    totals_df = df.groupBy("source", "range").agg(F.sum("size").alias("size"))
    offsets_df = totals_df.select(
        "source", "range", exclusive_prefix_sum("range", "source").alias("offset")
    )
    joined_df = df.withColumn(
        "before", exclusive_prefix_sum("lot", "source", "range")
    ).join(offsets_df, ["source", "range"])
    return joined_df.withColumn("before", col("before") + col("offset"))
