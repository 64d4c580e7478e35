"""Parallel splitting of CSV files of any size into records, across the files' input splits.

A line break inside quotes is part of a field, so a task that starts in the middle of a file cannot know where its
first record begins. There are only two possible initial states, though: the split starts inside or outside quotes.
Each task tracks both through its lines. One summary row per split records the end state for either initial state, and
a prefix scan over each file's summaries resolves the actual state. The files are read once, and only multiline records
are shuffled.

Unlike simple quote counting, this correctly handles a quote inside an unquoted field, as in `5" nail`.
"""

import codecs
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    decode,
    getbit,
    is_valid_utf8,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    make_valid_utf8,
    max_by,
    rtrim,
    sort_array,
    struct,
    translate,
    when,
)

from ledgerline.operators.joins import lookup_join
from ledgerline.sources.scratch import materialize, materialize_with_metric

# Match the remainder of a quoted field, any complete field, and a sequence of fields ending in an unclosed quote.
_QUOTED_FIELD_TAIL_PATTERN = r'(?:[^"]|"")*"(?:[^",][^,]*)?'
_FIELD_PATTERN = rf'(?:"{_QUOTED_FIELD_TAIL_PATTERN}|[^",][^,]*)?'
_UNCLOSED_QUOTE_PATTERN = rf'(?:{_FIELD_PATTERN},)*"(?:[^"]|"")*'
# Match lines that end inside quotes: the first pattern for lines starting outside quotes, the second for inside.
_ENDS_IN_QUOTES_PATTERNS = (
    rf"\A{_UNCLOSED_QUOTE_PATTERN}\z",
    rf'\A(?:(?:[^"]|"")*|{_QUOTED_FIELD_TAIL_PATTERN},{_UNCLOSED_QUOTE_PATTERN})\z',
)

# `starts_in` and `ends_in` are in-quotes bitmasks: bit 0 applies if the split starts outside quotes, bit 1 if inside.
_LINES_SCHEMA = "file long, split long, text string, garbled boolean, number long, starts_in byte, ends_in byte"
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


class MalformedFileError(ValueError):
    """Raised when a file cannot be split into records."""


class Records(NamedTuple):
    """Records read from a set of files. The `file` column is a hash of the file path."""

    headers: DataFrame
    """The `file` and `text` of each file's first record."""
    rows: DataFrame
    """The remaining records: `file`, `text`, the 1-based starting `line`, and `garbled`, which flags decoding errors."""
    paths: DataFrame
    """The `path` of each `file`, taken from the file listing without opening any file."""
    first_garbled: Row | None
    """The `file` and `line` of the first decoding error, if any."""


def get_file_path(paths_df: DataFrame, file_id: int) -> str:
    """Look up a file's path for use in error messages."""
    return paths_df.filter(col("file") == file_id).first()["path"]


def read_records(
    spark: SparkSession, input_paths: Sequence[str], encoding: str = "utf-8"
) -> Records:
    """Read records from files or directories of files with LF or CRLF line endings, skipping empty lines.

    `encoding` must be UTF-8 or an ASCII-compatible single-byte code page such as `cp1252`. Invalid bytes become
    replacement characters, and their record is flagged as `garbled`.

    A file that ends inside quotes is rejected before its lines are merged, since most of it could become one record.
    """
    if not input_paths:
        raise ValueError("no CSV delivery was named")
    decoded, has_decode_error = _decode_line(col("value"), encoding)
    file_id_expr = "xxhash64(_metadata.file_path) AS file"
    input_paths = list(input_paths)
    paths_df = (
        spark.read.format("binaryFile")
        .load(input_paths)
        .selectExpr(file_id_expr, "_metadata.file_path AS path")
    )
    raw_df = spark.read.text(input_paths, lineSep="\n")
    raw_df = raw_df.selectExpr(
        file_id_expr, "_metadata.file_block_start AS split", "value"
    )
    lines_df = materialize(
        _track_quote_state(
            raw_df.select(
                "file",
                "split",
                decoded.alias("text"),
                has_decode_error.alias("garbled"),
            )
        )
    )
    first_errors = struct(
        F.min(when(col("unclosed"), col("file"))), F.min("first_garbled")
    )
    splits_df, (unclosed_file_id, first_decode_error) = materialize_with_metric(
        _resolve_split_states(lines_df), first_errors
    )
    if unclosed_file_id is not None:
        raise MalformedFileError(
            f"{get_file_path(paths_df, unclosed_file_id)} ends inside a quoted value"
        )
    resolved_df = lookup_join(
        lines_df, splits_df, ["file", "split"], "inner"
    ).withColumns(
        {name: getbit(name, col("opens_in")) == 1 for name in ("starts_in", "ends_in")}
    )
    line_index = col("number") + col("lines_before")
    resolved_df = resolved_df.withColumn(
        "number", when(line_index == col("header_line"), 0).otherwise(line_index + 1)
    )
    records_df = resolved_df.filter("NOT (starts_in OR ends_in)").selectExpr(
        "file", "number AS line", "text", "garbled"
    )
    records_df = records_df.union(
        materialize(
            _merge_multiline_records(resolved_df.filter("starts_in OR ends_in"))
        )
    )
    records_df = records_df.filter(~col("text").isin("", "\r")).withColumn(
        "text", rtrim("text", lit("\r"))
    )
    return Records(
        records_df.filter("line = 0").select("file", "text"),
        records_df.filter("line > 0"),
        paths_df,
        first_decode_error,
    )


def _decode_line(line: Column, encoding: str) -> tuple[Column, Column]:
    """Return the decoded line and a flag indicating whether any invalid bytes were replaced.

    Spark supports few code pages, so they are decoded as Latin-1, which maps each byte to a distinct character, and
    then translated.
    """
    if codecs.lookup(encoding).name in ("utf-8", "utf-8-sig"):
        return make_valid_utf8(line), ~is_valid_utf8(line)
    latin1_chars = bytes(range(256)).decode("latin-1")
    code_page = "".join(
        codecs.getincrementaldecoder(encoding)("replace").decode(bytes([byte]))
        for byte in range(256)
    )
    if len(code_page) != 256 or code_page[:128] != latin1_chars[:128]:
        raise ValueError(
            f"{encoding} is neither UTF-8 nor a code page of single bytes that extends ASCII"
        )
    decoded = translate(
        decode(line.cast("binary"), "ISO-8859-1"), latin1_chars[128:], code_page[128:]
    )
    return decoded, decoded.contains(_REPLACEMENT_CHAR)


def _track_quote_state(lines_df: DataFrame) -> DataFrame:
    """Number each split's lines and track their quote state for both initial states. Lines must arrive in order."""

    def compute_states(texts: pa.Array, initial_state: int) -> np.ndarray:
        """Derive states from the last reset and the flip parity, as each line resets, keeps or flips the state."""
        if_outside, if_inside = (
            np.array(pc.match_substring_regex(texts, pattern))
            for pattern in _ENDS_IN_QUOTES_PATTERNS
        )
        flip_mask = np.cumsum(if_outside > if_inside) % 2 * 3
        last_reset = np.maximum.accumulate(
            np.where(if_outside == if_inside, np.arange(len(texts)), -1)
        )
        return np.append(
            initial_state,
            np.append(if_outside * 3 ^ flip_mask, initial_state)[last_reset]
            ^ flip_mask,
        ).astype(np.int8)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_split, line_offset, state = None, 0, 0
        for batch in batches:
            file_ids = batch["file"].to_numpy()
            splits = batch["split"].to_numpy()
            boundaries = (
                np.flatnonzero(
                    (file_ids[1:] != file_ids[:-1]) | (splits[1:] != splits[:-1])
                )
                + 1
            )
            for start, stop in zip([0, *boundaries], [*boundaries, len(batch)]):
                if (file_ids[start], splits[start]) != current_split:
                    current_split = (file_ids[start], splits[start])
                    line_offset = 0
                    state = 0b10
                chunk = batch[start:stop]
                states = compute_states(chunk["text"], state)
                new_columns = {
                    "number": np.arange(len(chunk)) + line_offset,
                    "starts_in": states[:-1],
                    "ends_in": states[1:],
                }
                yield pa.RecordBatch.from_arrays(
                    [*chunk.columns, *new_columns.values()],
                    [*chunk.column_names, *new_columns],
                )
                line_offset = line_offset + len(chunk)
                state = states[-1]

    return lines_df.mapInArrow(process_batches, _LINES_SCHEMA)


def _resolve_split_states(lines_df: DataFrame) -> DataFrame:
    """Resolve each split's initial quote state (`opens_in`, 1 or 0), `lines_before` offset and file `header_line`.

    `first_garbled` holds the location of the split's first decoding error, if any.

    Like a line, a split resets, keeps or flips the state. The windows hold only one row per split of a file.
    """
    splits_df = lines_df.groupBy("file", "split").agg(
        count("*").alias("lines"),
        max_by("ends_in", "number").alias("ends_in"),
        F.min(when(~col("text").isin("", "\r"), col("number"))).alias("first_filled"),
        F.min(when(col("garbled"), col("number"))).alias("garbled"),
    )
    running_window = Window.partitionBy("file").orderBy("split")
    file_window = Window.partitionBy("file")
    flips, ends_in = col("flips"), col("ends_in")
    error_location = struct(
        "file", (col("lines_before") + col("garbled") + 1).alias("line")
    )
    reset_state = when(ends_in.isin(0b00, 0b11), ends_in + flips)
    return (
        splits_df.withColumn("flips", count_if(ends_in == 0b01).over(running_window))
        .withColumn("lines_before", F.sum("lines").over(running_window) - col("lines"))
        .withColumn(
            "closes_in",
            (
                coalesce(
                    last(reset_state, ignorenulls=True).over(running_window), lit(0)
                )
                + flips
            )
            % 2,
        )
        .select(
            "file",
            "split",
            "lines_before",
            lag("closes_in", default=0)
            .over(running_window)
            .cast("int")
            .alias("opens_in"),
            F.min(col("lines_before") + col("first_filled"))
            .over(file_window)
            .alias("header_line"),
            (
                lead("split").over(running_window).isNull() & (col("closes_in") == 1)
            ).alias("unclosed"),
            when(isnotnull("garbled"), error_location).alias("first_garbled"),
        )
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record, keeping the `number` of its first line.

    That first line is either in the same split or is the last record start in the preceding splits.
    """
    record_start = when(~col("starts_in"), col("number"))
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_starts_df = lines_df.groupBy("file", "split").agg(
        F.max(record_start).alias("carried")
    )
    prior_starts_df = prior_starts_df.withColumn(
        "carried", F.max("carried").over(preceding_window)
    )
    with_start_df = lines_df.withColumn(
        "opened",
        F.max(record_start).over(Window.partitionBy("file", "split").orderBy("number")),
    )
    grouped_lines = with_start_df.join(prior_starts_df, ["file", "split"]).groupBy(
        "file", coalesce("opened", "carried").alias("first")
    )
    record_text = array_join(
        sort_array(collect_list(struct("number", "text")))["text"], "\n"
    )
    return grouped_lines.agg(record_text, bool_or("garbled")).toDF(
        "file", "number", "text", "garbled"
    )
