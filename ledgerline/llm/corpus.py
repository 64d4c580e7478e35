"""Shared DataFrame utilities for the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerline.llm.arrays import lengths_to_offsets, run_starts
from ledgerline.operators.joins import broadcast_if_small

Columns = Mapping[str, Any]
"""Mapping of column names to NumPy arrays, Arrow arrays or lists."""

SLICE_BYTES = 2**21


def sanitize_text(column: Column | str = "text") -> Column:
    """Convert null text to an empty string and invalid UTF-8 bytes to replacement characters."""
    text = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(text.cast("string")), lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and sanitized `text` to avoid name collisions with an operator's own columns."""
    return docs.select(col("doc_id").cast("long").alias("doc_id"), sanitize_text())


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping the row with the longest text. All rows with a null id are retained."""
    num_ids, num_distinct_ids = docs.select(
        count("doc_id"), count_distinct("doc_id")
    ).first()
    if num_ids == num_distinct_ids:
        return docs
    row = struct("*")
    window = Window.partitionBy("doc_id").orderBy(
        F.length(sanitize_text()).desc(), xxhash64(to_json(row))
    )
    ranked = docs.where("doc_id IS NOT NULL").select(
        row.alias("row"), row_number().over(window).alias("rank")
    )
    return ranked.where("rank = 1").select("row.*").union(docs.where("doc_id IS NULL"))


def filter_by_ids(
    docs: DataFrame, ids: DataFrame, max_ids: int, how: str = "left_semi"
) -> DataFrame:
    """Semi-join or anti-join against at most `max_ids` ids. Small id sets are broadcast to avoid shuffling text."""
    return docs.join(
        broadcast_if_small(ids.toDF("doc_id"), max_ids), "doc_id", how
    ).select(*quoted_columns(docs))


def quoted_columns(rows: DataFrame) -> list[Column]:
    """Return all columns in order, backtick-quoted to handle special characters in their names."""
    return [col(f"`{name.replace('`', '``')}`") for name in rows.columns]


def repartition_small_input(docs: DataFrame) -> DataFrame:
    """Repartition by `doc_id` if the input is a single file with fewer partitions than cores."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        len(docs.inputFiles()) == 1 and docs.rdd.getNumPartitions() < parallelism
    )
    return docs.repartition(parallelism, "doc_id") if needs_repartition else docs


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about `size` bytes of text to bound task memory. Individual texts are never split."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [
        *np.flatnonzero(run_starts(byte_offsets // size)).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def make_text_udf(
    function: Callable[[pa.Array], pa.Array], return_type: str, size: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """Wrap `function` in an Arrow UDF that processes a text column in slices.

    The UDF is marked nondeterministic only to stop Spark from inlining it into a filter and evaluating it twice.
    """

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[rows]) for rows in text_slices(texts, size)]
        )

    return lambda column: arrow_udf(apply, return_type).asNondeterministic()(
        sanitize_text(column)
    )


def map_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    cut: Callable[[pa.RecordBatch], Iterable[slice]] | None = None,
) -> DataFrame:
    """Apply `function` to each slice of each Arrow batch. Unless `cut` is given, batches are sliced evenly by size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in (
                cut(batch)
                if cut
                else _even_slices(
                    batch, len(batch) * SLICE_BYTES // (batch.nbytes + 1) + 1
                )
            ):
                yield pa.RecordBatch.from_pydict(
                    function(batch[row_slice]), arrow_schema
                )

    return rows.mapInArrow(apply, schema)


def map_slices(
    docs: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `function` to slices of documents containing about `size` bytes of text each."""
    return map_batches(
        docs, function, schema, lambda batch: text_slices(batch["text"], size)
    )


def flat_map_rows(
    rows: DataFrame, function: Callable[[dict[str, Any]], Columns], schema: str
) -> DataFrame:
    """Flat-map `function` over individual rows. Intended for tables where each row is expensive to process."""
    return map_batches(
        rows, lambda row: function(row.to_pylist()[0]), schema, single_rows
    )


def map_groups(
    rows: DataFrame,
    keys: list[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Group by `keys` and apply `function` to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(function(group), arrow_schema)

    return rows.groupBy(*keys).applyInArrow(apply, schema)


def single_rows(batch: pa.RecordBatch) -> Iterator[slice]:
    """Split a batch into single-row slices for `map_batches`."""
    return _even_slices(batch, 1)


def _even_slices(batch: pa.RecordBatch, length: int) -> Iterator[slice]:
    return (slice(start, start + length) for start in range(0, len(batch), length))
