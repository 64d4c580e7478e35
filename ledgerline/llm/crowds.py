"""Mitigates data skew by salting hot seeds, whose occurrences would otherwise all land in one partition (zone).

Occurrences are assigned to salt buckets (*lanes*) by document id. Each occurrence only needs to be compared with the
first occurrences of its seed and adjacent words, and their number per seed is bounded. These first occurrences are
therefore replicated to every bucket. Hot seeds are detected by sampling; no occurrence is dropped, salted or not.
"""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    desc,
    xxhash64,
)

from ledgerline.llm.arrays import to_list_array, mix64
from ledgerline.llm.corpus import Columns, map_batches
from ledgerline.llm.zones import ZONE_BLOCK_SCHEMA, ENTRIES_PER_ZONE, pack_zone_blocks

_SAMPLE_ONE_IN = 4096
_MIN_DOCUMENTS = 8
_LANE_ENTRIES = ENTRIES_PER_ZONE // 2
_MAX_HOT_SEEDS = 2**18

OccurrencesFn = Callable[[pa.RecordBatch], list[np.ndarray]]
"""Extracts occurrence columns from a batch: seed, document id, start position and any additional columns."""


class HotSeeds(NamedTuple):
    """The most frequent seeds and the number of salt buckets (`lanes`) for each."""

    seeds: pd.Index
    lanes: np.ndarray

    @classmethod
    def among(
        cls,
        documents: DataFrame,
        scan: Callable[..., DataFrame],
        occurrences_fn: OccurrencesFn,
    ) -> Self:
        """Sample the documents to detect seeds that need more than one salt bucket."""

        def extract_seeds(batch: pa.RecordBatch) -> Columns:
            seeds, ids, *_ = occurrences_fn(batch)
            return {"seed": seeds.view(np.int64), "doc_id": ids}

        sample = scan(
            documents.where(xxhash64("doc_id") % _SAMPLE_ONE_IN == 0),
            extract_seeds,
            "seed long, doc_id long",
        )
        num_salts = ceil(count("*") * _SAMPLE_ONE_IN / _LANE_ENTRIES).alias("lanes")
        seed_stats = sample.groupBy("seed").agg(
            num_salts, count_distinct("doc_id").alias("documents")
        )
        skewed_seeds = seed_stats.where(
            (col("lanes") > 1) & (col("documents") >= _MIN_DOCUMENTS)
        )
        hot_seeds = (
            skewed_seeds.orderBy(desc("lanes"), "seed").limit(_MAX_HOT_SEEDS).toArrow()
        )
        return cls(
            pd.Index(hot_seeds["seed"].to_numpy()), hot_seeds["lanes"].to_numpy()
        )

    def holds(self, seeds: np.ndarray) -> np.ndarray:
        """Return a boolean mask marking the hot seeds."""
        return (
            self.seeds.get_indexer(seeds.view(np.int64)) >= 0
            if len(self.seeds)
            else np.zeros(len(seeds), bool)
        )

    def routes(self, seeds: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the partition key for each occurrence, salting hot seeds by document id."""
        partition_keys = seeds.copy()
        is_hot = self.holds(seeds)
        salts = mix64(ids[is_hot].view(np.uint64)).view(np.int64) % self._lanes_of(
            seeds[is_hot]
        )
        partition_keys[is_hot] = _salted_keys(seeds[is_hot], salts)
        return partition_keys

    def elders(
        self,
        documents: DataFrame,
        scan: Callable[..., DataFrame],
        occurrences_fn: OccurrencesFn,
        key_fn: Callable[..., np.ndarray],
        num_zones: int,
    ) -> DataFrame:
        """Replicate each key's first occurrence to its seed's salt buckets. `key_fn` maps seeds and flanks to keys."""

        def extract_keyed_entries(batch: pa.RecordBatch) -> Columns:
            columns = occurrences_fn(batch)
            is_hot = self.holds(columns[0])
            seeds, ids, starts, *flanks = (
                column[is_hot].view(np.uint64) for column in columns
            )
            keys = key_fn(seeds, *flanks)
            entries = np.column_stack([seeds, ids, starts, *flanks]).view(np.int64)
            return {
                "key": keys.ravel().view(np.int64),
                "entry": to_list_array(entries.repeat(keys.shape[1], axis=0)),
            }

        def pack_replicas(batch: pa.RecordBatch) -> Columns:
            columns = batch["entry"].flatten().to_numpy().reshape(len(batch), -1).T
            return pack_zone_blocks(
                num_zones, _salted_keys(columns[0], batch["lane"].to_numpy()), *columns
            )

        first_entries = (
            scan(documents, extract_keyed_entries, "key long, entry array<long>")
            .groupBy("key")
            .agg(F.min("entry").alias("entry"))
        )
        salt_counts = documents.sparkSession.createDataFrame(
            pa.table({"seed": self.seeds, "lanes": self.lanes})
        )
        joined = (
            first_entries.select("entry")
            .distinct()
            .join(broadcast(salt_counts), col("entry")[0] == col("seed"))
        )
        return map_batches(
            joined.selectExpr("entry", "explode(sequence(0, lanes - 1)) AS lane"),
            pack_replicas,
            ZONE_BLOCK_SCHEMA,
        )

    def _lanes_of(self, seeds: np.ndarray) -> np.ndarray:
        return self.lanes[self.seeds.get_indexer(seeds.view(np.int64))]


def _salted_keys(seeds: np.ndarray, lanes: np.ndarray) -> np.ndarray:
    return mix64(seeds.view(np.uint64) + lanes.view(np.uint64))
