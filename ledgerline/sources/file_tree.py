"""Read and write a directory tree of text files as a DataFrame.

Spark's built-in file sources skip empty files and names starting with `_` or `.`, which a source tree audit must
include. Instead, executors list the tree breadth-first, and the files are then distributed across tasks for reading.
"""

import codecs
import uuid
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    lit,
    octet_length,
    replace,
    sha2,
    url_encode,
    when,
    xxhash64,
)

from ledgerline.sources.scratch import materialize_with_metric
from ledgerline.sources.storage import Storage

_FILES_PER_BATCH = 64
_ENTRIES_PER_BATCH = 10_000
_MAX_NAME_LENGTH = 200


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a URI for the Arrow file systems that executors use outside the JVM."""
    return Storage(spark, path).uri().replace("s3a://", "s3://", 1)


def list_files(
    spark: SparkSession, root: str, enter: Column | None = None
) -> DataFrame:
    """Recursively list the files under `root`, returning each relative path as `location`.

    `enter` is a predicate on a directory's `location`; directories that do not match are not traversed.
    """
    uri = to_arrow_uri(spark, root)
    entry_schema = pa.schema([("location", pa.string()), ("is_folder", pa.bool_())])

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        entries = []
        for batch in batches:
            for folder in batch["location"].to_pylist():
                for file_info in fs.get_file_info(
                    FileSelector(f"{base_path}/{folder}")
                ):
                    location = f"{folder}/{file_info.base_name}".lstrip("/")
                    entries.append(
                        {
                            "location": location,
                            "is_folder": file_info.type == FileType.Directory,
                        }
                    )
                    if len(entries) == _ENTRIES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(entries, entry_schema)
                        entries = []
        yield pa.RecordBatch.from_pylist(entries, entry_schema)

    should_traverse = col("is_folder") if enter is None else col("is_folder") & enter
    folders_df = spark.sql("SELECT '' AS location")
    pending_count = 1
    level_dfs = []
    while pending_count:
        children_df = folders_df.mapInArrow(
            list_children, "location string, is_folder boolean"
        )
        level_df, pending_count = materialize_with_metric(
            children_df, count_if(should_traverse)
        )
        level_dfs.append(level_df)
        num_partitions = max(
            1, min(pending_count, spark.sparkContext.defaultParallelism)
        )
        folders_df = (
            level_df.filter(should_traverse)
            .select("location")
            .repartition(num_partitions)
        )
    return (
        reduce(DataFrame.union, level_dfs).filter(~col("is_folder")).select("location")
    )


def read_files(locations_df: DataFrame, root: str) -> DataFrame:
    """Add a `content` column with the decoded text of the file at each row's `location`.

    Files with a UTF-16 byte-order mark (BOM) are decoded as UTF-16, and all others as UTF-8. Any BOM is stripped;
    line endings are preserved.
    """
    spark = locations_df.sparkSession
    uri = to_arrow_uri(spark, root)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)

        def read_text(location: str) -> str:
            with fs.open_input_stream(
                f"{base_path}/{location}", compression=None
            ) as stream:
                raw_bytes = stream.read()
            is_utf16 = raw_bytes.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE))
            return raw_bytes.decode(
                "utf-16" if is_utf16 else "utf-8-sig", errors="replace"
            )

        for batch in batches:
            for offset in range(0, len(batch), _FILES_PER_BATCH):
                chunk = batch.slice(offset, _FILES_PER_BATCH)
                yield chunk.append_column(
                    "content",
                    pa.array(
                        map(read_text, chunk["location"].to_pylist()), pa.string()
                    ),
                )

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = locations_df.withColumn("content", lit("")).schema.toNullable()
    return locations_df.repartition(num_partitions, xxhash64("location")).mapInArrow(
        read_partition, schema
    )


def escape_path_segment(name: Column) -> Column:
    """Escape a string as a single path segment. Safe names are unchanged, and distinct names remain distinct."""
    escaped = replace(
        replace(url_encode(name), lit("*"), lit("%2A")), lit("."), lit("%2E")
    )
    safe = (
        when(name.rlike(r'[\x00-\x1f"%*/:<>?\\|]|\.\z'), escaped)
        .when(name == "", "%")
        .otherwise(name)
    )
    return when(
        octet_length(safe) > _MAX_NAME_LENGTH, concat(lit("%%"), sha2(name, 256))
    ).otherwise(safe)


def write_files(files_df: DataFrame, root: str) -> None:
    """Write each row's binary `content` to its `location` under `root`, overwriting any existing file.

    Locations must be unique. Each file is written to a temporary path and then moved, so readers never see a partial
    write. Null content truncates an existing file but does not create a new one.
    """
    spark = files_df.sparkSession
    uri = to_arrow_uri(spark, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            for location, content in zip(
                batch["location"].to_pylist(), batch["content"].to_pylist(), strict=True
            ):
                if {"", ".", ".."} & set(location.split("/")):
                    raise ValueError(f"not a path inside the tree: {location}")
                path = f"{base_path}/{location}"
                if content is None and not fs.get_file_info(path).is_file:
                    continue
                parent_dir = path.rpartition("/")[0]
                temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
                fs.create_dir(parent_dir)
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content or b"")
                fs.move(temp_path, path)
            yield batch.select(["location"])

    fs, base_path = FileSystem.from_uri(uri)
    fs.create_dir(base_path)
    repartitioned_df = files_df.select("location", "content").repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    repartitioned_df.mapInArrow(write_partition, "location string").write.format(
        "noop"
    ).mode("append").save()
