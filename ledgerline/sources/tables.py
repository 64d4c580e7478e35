"""Parquet tables with atomic writes.

Overwriting a Parquet directory removes the old rows before the new ones exist. Here every write goes to its own
directory, `<number>-<full|delta>-<label>`, and is committed only once a marker of the same name, holding its schema and
row count, exists in `_finished`. Readers use the latest `full` commit and the `delta` commits after it, so they never
see a failed write.

A label is an idempotency key for a unit of work, such as a run or a batch. Writing an already committed label is a
no-op, which makes jobs safe to restart. A table supports one writer at a time and never deletes files: `expired` lists
what a retention job may delete.

Small writes use size-tiered compaction: the newest commits are merged into one, `<number>-merge-<number of the
oldest>`, which readers use in their place. An older commit is included only once it is no larger than the rest
combined. A row's commit therefore at least doubles in size on each rewrite, and n writes cost about n log n in total.
"""

import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, xxhash64
from pyspark.sql.types import StructType

from ledgerline.sources.schemas import select_declared_columns
from ledgerline.sources.scratch import new_scratch_path
from ledgerline.sources.storage import Storage

# Maximum number of active commits before the newest are compacted.
MAX_PENDING_WRITES = 32

_COMMIT_MARKER_DIR = "_finished"
_COMMIT_GLOB = "[0-9]" * 8 + "-{full,delta,merge}"
_ROW_COUNT_PREFIX = "\n-- rows: "


class _Commit(NamedTuple):
    number: str
    mode: str
    label: str

    @classmethod
    def parse(cls, name: str) -> Self:
        return cls(*name.split("-", 2))

    @property
    def folder(self) -> str:
        return "-".join(self)

    @property
    def is_merge(self) -> bool:
        return self.mode == "merge"


class Table:
    """A table that supports overwrites and appends. Writes return the number of rows written."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        partition_by: Sequence[str] = (),
    ):
        """Open the table at `path`, or a new one in the shared scratch directory."""
        self.spark = spark
        self.path = path or new_scratch_path(spark, "table")
        self._partition_by = list(partition_by)
        self._storage = Storage(spark, self.path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._finished())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        marker_names = self._storage.glob(
            f"{_COMMIT_MARKER_DIR}/{_COMMIT_GLOB}-{_validate_label(label)}"
        )
        return any(not _Commit.parse(name).is_merge for name in marker_names)

    def labels(self) -> set[str]:
        """Return the labels of all committed writes."""
        return set(self._labelled())

    def schema(self) -> StructType:
        """Return the current table schema."""
        return self._schema(self._live()[-1])

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._scan(self._live())

    def written(self, label: str) -> DataFrame:
        """Read the rows committed with this label, which are available as long as their directory is retained."""
        return self._scan([self._labelled()[label]])

    def folder_of(self, label: str) -> str:
        """Return the data directory of the commit with this label."""
        return f"{self.path}/{self._labelled()[label].folder}"

    def replace(self, df: DataFrame, label: str = "") -> int:
        """Overwrite the table's data and schema."""
        return self._write(df, "full", label)

    def reload(self, df: DataFrame, label: str = "") -> int:
        """Overwrite the table's data but keep its schema, matching columns by name."""
        return self._write(self._conform(df), "full", label)

    def append(self, df: DataFrame, label: str = "") -> int:
        """Append rows, creating the table if it does not exist."""
        return self._write(self._conform(df), "delta", label)

    def compact(self, beyond: int = 1) -> None:
        """Merge the newest commits until at most `beyond` are active, leaving older, larger ones untouched."""
        while len(active_commits := self._live()) > max(beyond, 1):
            sizes = [self._size(commit) + 1 for commit in active_commits]
            tier_starts = (
                start
                for start in range(len(active_commits))
                if 2 * max(sizes[start:]) <= sum(sizes[start:])
            )
            to_merge = active_commits[next(tier_starts, max(beyond, 1) - 1) :]
            self._write(
                self._consolidate(self._scan(to_merge), to_merge == active_commits),
                "merge",
                to_merge[0].number,
            )

    def expired(self) -> list[str]:
        """List the directories that new readers no longer need."""
        active_commits = self._live()
        return [
            f"{self.path}/{commit.folder}"
            for commit in self._begun()
            if commit < active_commits[-1] and commit not in active_commits
        ]

    def _consolidate(self, df: DataFrame, is_full_compaction: bool) -> DataFrame:
        """Return the rows to retain when compacting the newest commits, which may cover the whole table."""
        return df

    def _begun(self) -> list[_Commit]:
        return [_Commit.parse(name) for name in self._storage.glob(f"{_COMMIT_GLOB}-*")]

    def _finished(self) -> list[_Commit]:
        return [
            _Commit.parse(name)
            for name in self._storage.glob(f"{_COMMIT_MARKER_DIR}/{_COMMIT_GLOB}-*")
        ]

    def _live(self) -> list[_Commit]:
        active_commits = []
        for commit in self._finished():
            if commit.mode != "delta":
                active_commits = [
                    older
                    for older in active_commits
                    if commit.is_merge and older.number < commit.label
                ]
            active_commits.append(commit)
        if not active_commits:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return active_commits

    def _labelled(self) -> dict[str, _Commit]:
        return {
            commit.label: commit for commit in self._finished() if not commit.is_merge
        }

    def _size(self, commit: _Commit) -> int:
        return int(
            self._storage.read_text(f"{_COMMIT_MARKER_DIR}/{commit.folder}").partition(
                _ROW_COUNT_PREFIX
            )[2]
            or 0
        )

    def _schema(self, commit: _Commit) -> StructType:
        return StructType.fromDDL(
            self._storage.read_text(f"{_COMMIT_MARKER_DIR}/{commit.folder}").partition(
                _ROW_COUNT_PREFIX
            )[0]
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        commits = self._finished()
        return (
            select_declared_columns(
                df, self._schema(commits[-1]), f"rows for {self.path}"
            )
            if commits
            else df
        )

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        schema = self._schema(commits[-1])
        reader = self.spark.read.schema(schema)
        paths = [f"{self.path}/{commit.folder}" for commit in commits]
        if not self._partition_by:
            return reader.parquet(*paths)
        return reduce(DataFrame.unionByName, map(reader.parquet, paths)).select(
            *schema.names
        )

    def _next_number(self) -> int:
        return max((int(commit.number) for commit in self._begun()), default=0) + 1

    def _write(self, df: DataFrame, mode: str, label: str) -> int:
        if label and mode != "merge" and self.has(label):
            return 0
        commit_dir = _Commit(f"{self._next_number():08d}", mode, label).folder
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("rows"))
        observed_df.write.partitionBy(*self._partition_by).parquet(
            f"{self.path}/{commit_dir}"
        )
        row_count = observation.get["rows"]
        self._storage.publish_text(
            f"{_COMMIT_MARKER_DIR}/{commit_dir}",
            f"{df.schema.toNullable().toDDL()}{_ROW_COUNT_PREFIX}{row_count}",
        )
        return row_count


class KeyedTable(Table):
    """A merge-on-read table in which new rows supersede existing rows with the same key.

    An upsert writes only its input rows and readers filter out the superseded ones, so its cost scales with the size
    of the change rather than the table. A key may have multiple rows, and null is a valid key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, partition_by)
        self._keys = list(keys)

    def upsert(
        self, df: DataFrame, label: str = "", also_clear: DataFrame | None = None
    ) -> None:
        """Replace the rows for every key in `df`, and delete keys that appear only in `also_clear`."""
        changes_df = df.withColumn("_cleared", lit(False))
        if also_clear is not None:
            tombstones_df = also_clear.select(*self._keys, lit(True).alias("_cleared"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.append(changes_df.withColumn("_write", lit(self._next_number())), label)

    def replace(self, df: DataFrame, label: str = "") -> int:
        return super().replace(
            df.withColumns({"_cleared": lit(False), "_write": lit(0)}), label
        )

    def read(self) -> DataFrame:
        commits = self._live()
        df = self._scan(commits)
        if len(commits) > 1:
            df = self._not_superseded(df, self._scan(commits[1:]))
        return df.filter(~col("_cleared")).drop("_cleared", "_write")

    def history(self) -> DataFrame:
        """Return the current rows plus those superseded since the last compaction. This requires no join."""
        return super().read().filter(~col("_cleared")).drop("_cleared", "_write")

    def _consolidate(self, df: DataFrame, is_full_compaction: bool) -> DataFrame:
        """Drop superseded rows, keeping tombstones while older commits could still hold rows for their keys."""
        current_df = self._not_superseded(df, df)
        return current_df.filter(~col("_cleared")) if is_full_compaction else current_df

    def _not_superseded(self, df: DataFrame, updates_df: DataFrame) -> DataFrame:
        aliased_keys = [col(key).alias(f"_newest_{key}") for key in self._keys]
        latest_versions_df = updates_df.groupBy(*aliased_keys).agg(
            F.max("_write").alias("_newest")
        )
        key_conditions = [
            col(key).eqNullSafe(col(f"_newest_{key}")) for key in self._keys
        ]
        return df.join(
            latest_versions_df,
            [*key_conditions, col("_write") < col("_newest")],
            "left_anti",
        )


def publish(df: DataFrame, path: str | None) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    table = Table(df.sparkSession, path)
    table.replace(df)
    return table.read()


def content_digest(df: DataFrame) -> Column:
    """Build an aggregate checksum string for use in a label, so a batch is skipped only if its content is unchanged."""
    return F.sum(
        xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(20)")
    ).cast("string")


def _validate_label(label: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
        raise ValueError(
            f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
        )
    return label
