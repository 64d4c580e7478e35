"""Aggregates per-block counts of integer pairs and keeps the frequent pairs.

Nearly all pairs are rare, so they are shuffled in packed form, a few bytes each, and only frequent pairs are expanded
into rows. A map task never writes to more than `FAN_OUT` zones (hash partitions). When more are needed, an intermediate
stage pre-aggregates each coarse zone per group of map tasks (`team`) and repartitions it into finer zones. This tree
aggregation keeps the packed blocks large and spreads the work for pairs that occur in every input block.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from ledgerline.llm.arrays import GOLDEN_GAMMA, run_starts, mix64
from ledgerline.llm.corpus import Columns, map_batches, map_groups, single_rows
from ledgerline.llm.zones import (
    ZONE_BLOCK_SCHEMA,
    pack_zone_blocks,
    unpacked,
    zone_count,
)

FAN_OUT = 256


class PairCounts(NamedTuple):
    """Pairs of 64-bit integers with their counts. Packing is most compact with small values and sorted `firsts`."""

    firsts: np.ndarray
    seconds: np.ndarray
    counts: np.ndarray

    @classmethod
    def summed(cls, zone: pa.Table) -> Self:
        """Unpack a zone's blocks and sum the counts for each distinct pair."""
        firsts, seconds, counts = unpacked(zone)
        order = np.lexsort((seconds, firsts))
        group_starts = np.flatnonzero(run_starts(firsts[order], seconds[order]))
        return cls(
            firsts[order[group_starts]],
            seconds[order[group_starts]],
            np.add.reduceat(counts[order], group_starts),
        )

    def parcelled(self, zones: int) -> Columns:
        """Partition the pairs into packed zone blocks, hashing both values to avoid skew from a frequent one."""
        return pack_zone_blocks(
            zones,
            mix64(
                self.firsts.view(np.uint64) * GOLDEN_GAMMA
                + self.seconds.view(np.uint64)
            ),
            *self
        )


def frequent_pairs(
    blocks: DataFrame,
    tally: Callable[[pa.RecordBatch], PairCounts],
    estimated_entries: int,
    min_count: int,
    to_columns: Callable[[PairCounts], Columns],
    schema: str,
) -> DataFrame:
    """Return the pairs with a total count of at least `min_count` across all blocks, formatted by `to_columns`.

    `estimated_entries` is an approximate upper bound on the entries that `tally` produces across all blocks. It only
    determines the number of zones and never affects the result.
    """

    def aggregate_and_filter(zone: pa.Table) -> Columns:
        totals = PairCounts.summed(zone)
        return to_columns(
            PairCounts._make(column[totals.counts >= min_count] for column in totals)
        )

    target_zones = zone_count(blocks.sparkSession, estimated_entries)
    zones = min(target_zones, FAN_OUT)
    partial_counts = map_batches(
        blocks, partial(_partition_counts, tally, zones), ZONE_BLOCK_SCHEMA, single_rows
    )
    while zones < target_zones:
        num_salts = -(-target_zones // zones)
        zones *= min(num_salts, FAN_OUT)
        salted = partial_counts.withColumn("team", spark_partition_id() % num_salts)
        partial_counts = map_groups(
            salted,
            ["zone", "team"],
            partial(_partition_counts, PairCounts.summed, zones),
            ZONE_BLOCK_SCHEMA,
        )
    return map_groups(partial_counts, ["zone"], aggregate_and_filter, schema)


def _partition_counts(
    tally: Callable[..., PairCounts], zones: int, rows: pa.RecordBatch | pa.Table
) -> Columns:
    return tally(rows).parcelled(zones)
