"""An LSM-tree index of the line hashes seen in a corpus, stored as levelled sorted runs (O'Neil et al., 1996).

A *run* is a bucketed set of hashes with one sorted file per bucket. Runs are disjoint. Each batch is anti-joined with
every run to remove known hashes, and the remainder is written as a new level-0 run. Once a level has `fan_in` runs,
they are compacted into one run at the next level. After n batches there are about log n runs and each hash has been
rewritten about log n times. Lookups never shuffle or sort a run.
"""

import json
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.scratch import BucketSpec
from ledgerline.sources.storage import Storage

HASH_COLUMNS = ("high", "low")
LINE_OCCURRENCES_SCHEMA = "high long, low long, doc_id long, line int"

_RUN_SCHEMA = "high long, low long, keeper long"


class Run(NamedTuple):
    """A run's subfolder name and compaction level."""

    name: str
    level: int


class LineRuns:
    """Sorted runs in a folder shared by all executors. Reopening the folder resumes from the last committed state.

    A batch or compaction is committed by publishing the next state file, so a job can safely stop at any point. Only
    one writer at a time is supported. The bucket count is fixed to the shuffle partition count at the first batch.
    """

    def __init__(self, spark: SparkSession, folder: str, fan_in: int = 3):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._spark = spark
        self._folder = folder
        self._fan_in = fan_in
        self._storage = Storage(spark, folder)
        self._written = set()
        state_files = self._storage.glob("states/*.json")
        state = (
            json.loads(self._storage.read_text(f"states/{state_files[-1]}"))
            if state_files
            else {}
        )
        self._version: int = state.get("version", 0)
        self._buckets = BucketSpec(
            HASH_COLUMNS,
            state.get("buckets", int(spark.conf.get("spark.sql.shuffle.partitions"))),
        )
        self._batches: dict[str, str] = state.get("batches", {})
        self.runs = [Run(*run) for run in state.get("runs", [])]

    def add(self, occurrences_df: DataFrame, label: str) -> None:
        """Ingest a batch of lines matching `LINE_OCCURRENCES_SCHEMA`. Do nothing if `label` is already committed.

        Each previously unseen line is assigned a `keeper`: the largest `doc_id` containing it in this batch.
        Occurrences in any other document are recorded as duplicates.
        """
        if label in self._batches:
            return
        self._compact()
        batch_hashes_df = self._buckets.deal(
            occurrences_df.groupBy(*HASH_COLUMNS).agg(F.max("doc_id").alias("keeper"))
        )
        run = self._write(self.unknown(batch_hashes_df), 0)
        canonical_df = self._read(run).withColumnRenamed("keeper", "doc_id")
        name = f"repeats-{uuid.uuid4().hex}"
        occurrences_df.join(
            canonical_df, [*HASH_COLUMNS, "doc_id"], "left_anti"
        ).write.parquet(f"{self._folder}/{name}")
        self._commit([*self.runs, run], self._batches | {label: name})

    def unknown(self, hashes_df: DataFrame) -> DataFrame:
        """Return the rows whose hash is not in any run."""
        for run in self.runs:
            hashes_df = hashes_df.join(
                self._read(run).hint("merge"), list(HASH_COLUMNS), "left_anti"
            )
        return hashes_df

    def repeats(self, label: str | None = None) -> DataFrame:
        """Return duplicate lines (occurrences outside their `keeper` document) for one batch, or all by default."""
        names = self._batches.values() if label is None else [self._batches[label]]
        return self._spark.read.schema(LINE_OCCURRENCES_SCHEMA).parquet(
            *[f"{self._folder}/{name}" for name in names]
        )

    def expired(self) -> list[str]:
        """List unreferenced subfolders left by earlier jobs, for a retention job to delete."""
        referenced = {*self._batches.values(), *[run.name for run in self.runs]}
        return [
            f"{self._folder}/{name}"
            for name in self._storage.glob("{run,repeats}-*")
            if name not in referenced
        ]

    def _compact(self) -> None:
        while (
            len(to_merge := self.runs[-self._fan_in :]) == self._fan_in
            and to_merge[0].level == to_merge[-1].level
        ):
            hashes_df = self._buckets.deal(
                reduce(DataFrame.union, map(self._read, to_merge))
            )
            self._commit(
                [
                    *self.runs[: -self._fan_in],
                    self._write(hashes_df, to_merge[0].level + 1),
                ],
                self._batches,
            )
            for name in self._written.intersection(run.name for run in to_merge):
                Storage(self._spark, f"{self._folder}/{name}").delete()

    def _write(self, hashes_df: DataFrame, level: int) -> Run:
        run = Run(f"run-{uuid.uuid4().hex}", level)
        self._buckets.write(hashes_df, f"{self._folder}/{run.name}")
        self._written.add(run.name)
        return run

    def _read(self, run: Run) -> DataFrame:
        return self._buckets.read(
            self._spark, f"{self._folder}/{run.name}", _RUN_SCHEMA
        )

    def _commit(self, runs: list[Run], batches: dict[str, str]) -> None:
        state = {
            "version": self._version + 1,
            "buckets": self._buckets.count,
            "runs": runs,
            "batches": batches,
        }
        self._storage.publish_text(
            f"states/{state['version']:010d}.json", json.dumps(state)
        )
        self._version, self.runs, self._batches = state["version"], runs, batches
