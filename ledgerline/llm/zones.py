"""Shuffle many small entries as packed arrays, with one block per input batch and *zone* (a hash-range partition).

One row per entry would shuffle several times as many bytes and spend most of the runtime in the JVM.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from ledgerline.llm.arrays import pack, run_starts, unpack
from ledgerline.llm.corpus import Columns

ZONE_BLOCK_SCHEMA = "zone long, columns array<binary>"
ENTRIES_PER_ZONE = 2**20


def zone_count(spark: SparkSession, num_entries: int | None) -> int:
    """Return the number of zones needed to bound the zone size and use all cores."""
    return (
        num_entries or 0
    ) // ENTRIES_PER_ZONE + spark.sparkContext.defaultParallelism


def pack_zone_blocks(
    num_zones: int, hashes: np.ndarray, *columns: np.ndarray
) -> Columns:
    """Partition 64-bit columns into packed zone blocks by the leading bits of `hashes`.

    The first column is delta-encoded, which is compact if it is sorted or its equal values are adjacent.
    """
    zone_ids = ((hashes >> 32) * num_zones >> 32).astype(np.min_scalar_type(num_zones))
    order = np.argsort(zone_ids, kind="stable")
    block_starts = np.flatnonzero(run_starts(zone_ids[order]))
    first_column, *other_columns = (column.view(np.uint64)[order] for column in columns)
    deltas = np.diff(first_column, prepend=np.uint64(0))
    deltas[block_starts] = first_column[block_starts]
    packed_columns = [
        map(pack, np.split(column, block_starts)[1:])
        for column in (deltas, *other_columns)
    ]
    return {
        "zone": zone_ids[order[block_starts]].astype(np.int64),
        "columns": list(zip(*packed_columns)),
    }


def unpacked(blocks: pa.Table) -> list[np.ndarray]:
    """Decode a zone's blocks and concatenate them into one array per column."""
    deltas, *other_columns = (
        map(unpack, chunks) for chunks in zip(*blocks["columns"].to_pylist())
    )
    return [
        np.concatenate(list(chunks)).view(np.int64)
        for chunks in (map(np.cumsum, deltas), *other_columns)
    ]
