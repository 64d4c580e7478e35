"""Line-level deduplication of boilerplate: long, common lines (menus, notices, footers) are kept in one document only.

Texts are scanned once to hash their lines. The hashes are added to `LineRuns` in batches to detect duplicates, and
only line numbers are joined back to the texts.
"""

import string
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    collect_list,
    count_distinct,
    expr,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from ledgerline.llm.corpus import (
    select_id_and_text,
    deduplicate_by_id,
    repartition_small_input,
    sanitize_text,
)
from ledgerline.llm.line_runs import HASH_COLUMNS, LineRuns
from ledgerline.operators.joins import broadcast_if_small, lookup_join
from ledgerline.sources.scratch import IntermediateStore, materialize, new_scratch_path
from ledgerline.sources.storage import Storage


@dataclass(frozen=True)
class LineRule:
    """A line is dropped if its key has at least `min_characters` and is found in at least `min_documents`."""

    min_characters: int = 40
    min_documents: int = 5


def hash_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Build a `LineRuns` batch: `doc_id`, zero-based `line` and a 128-bit hash for each key that is long enough.

    Text is split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z lowercased.
    """
    lines_df = (
        select_id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .select("doc_id", posexplode(split("text", "\n")))
    )
    trimmed_df = lines_df.select(
        "doc_id",
        col("pos").alias("line"),
        btrim("col", lit(string.whitespace)).alias("key"),
    )
    keyed_df = trimmed_df.filter(length("key") >= rule.min_characters).withColumn(
        "key", _lower_ascii(col("key"))
    )
    return keyed_df.selectExpr(
        "xxhash64(key) AS high", "xxhash64(1, key) AS low", "doc_id", "line"
    )


def lines_to_drop(
    runs: LineRuns, rule: LineRule = LineRule(), label: str | None = None
) -> DataFrame:
    """Return each affected `doc_id` and its `dropped` line numbers for one batch, or all by default.

    Document frequency covers all batches so far: the documents with a recorded duplicate, plus one for the `keeper`.
    """
    doc_counts_df = (
        runs.repeats()
        .groupBy(*HASH_COLUMNS)
        .agg(count_distinct("doc_id").alias("others"))
    )
    frequent_df = doc_counts_df.filter(col("others") + 1 >= rule.min_documents)
    dropped_df = lookup_join(
        runs.repeats(label), frequent_df, HASH_COLUMNS, "left_semi"
    )
    return dropped_df.groupBy("doc_id").agg(
        sort_array(collect_list("line")).alias("dropped")
    )


def find_repeated_lines(
    docs: DataFrame, rule: LineRule = LineRule(), batches: int = 4
) -> DataFrame:
    """Return each `doc_id` with lines to remove, along with their zero-based line numbers in `dropped`.

    A frequent key is kept only in the largest `doc_id` containing it, where all its occurrences remain. The corpus is
    ingested in `batches` id ranges, highest first; the number of batches does not affect the result.

    Null or empty text is one empty line. Texts and lines are never truncated, and identical texts with different ids
    are separate documents. Rows are deduplicated by id, keeping the longest text, and rows with a null id are
    skipped. Other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    folder = new_scratch_path(spark, "lines")
    with IntermediateStore() as intermediates:
        occurrences_df = intermediates.store(
            hash_lines(repartition_small_input(deduplicate_by_id(docs)), rule)
        )
        runs = LineRuns(spark, folder)
        quantiles = percentile_approx(
            "doc_id", [batch / batches for batch in range(batches)], 100
        )
        _, *split_points = occurrences_df.agg(quantiles).first()[0] or [0]
        for stop, start in pairwise(
            sorted({2**63, *split_points, -(2**63)}, reverse=True)
        ):
            runs.add(
                occurrences_df.filter(col("doc_id").between(start, stop - 1)),
                str(start),
            )
        duplicates_df = materialize(lines_to_drop(runs, rule))
    Storage(spark, folder).delete()
    return duplicates_df


def build_line_report(docs: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Return every document's `doc_id`, original `n_lines`, `dropped` line numbers and remaining `text`."""
    cleaned_df = _with_remaining_text(
        select_id_and_text(deduplicate_by_id(docs)), duplicates_df
    )
    return cleaned_df.selectExpr(
        "row.doc_id",
        "CAST(size(lines) AS long) AS n_lines",
        "coalesce(dropped, array()) AS dropped",
        "text",
    )


def drop_lines(docs: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Deduplicate `docs` by id and remove the lines in `duplicates_df`. Other texts and columns are unchanged."""
    text = when(isnull("dropped"), col("row.text")).otherwise(col("text"))
    cleaned_df = _with_remaining_text(deduplicate_by_id(docs), duplicates_df)
    return cleaned_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _with_remaining_text(docs: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Return each original `row` as a struct, with its `lines`, `dropped` line numbers and remaining `text`."""
    num_dropped = duplicates_df.agg(F.sum(size("dropped"))).first()[0] or 0
    df = repartition_small_input(docs).select("doc_id", struct("*").alias("row"))
    df = df.join(broadcast_if_small(duplicates_df, num_dropped), "doc_id", "left")
    full_text = sanitize_text(col("row.text"))
    remaining_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), dropped), line -> lines[line])"
    )
    text = when(isnull("dropped"), full_text).otherwise(
        array_join(remaining_lines, "\n")
    )
    return df.withColumn("lines", split(full_text, "\n")).withColumn("text", text)


def _lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses `lower`, which is equivalent to `translate` there and much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)
