"""Computes corpus-wide counts for the hashed keys in each block.

This is equivalent to a count by key followed by a join back. With one row per key, the shuffle would be many times the
size of the text, so keys are sent as packed arrays: one request per block and *zone* (a hash range partition). Each
response contains only the totals, in the same order as the requested keys.

Fan-out per block is bounded to keep the arrays large. If the corpus needs more zones than that, intermediate
aggregators (*relays*) merge requests from several blocks, forward them to finer-grained zones and propagate the totals
back. No task receives more than about `keys_per_task` keys, and a key present in every block is tree-aggregated.
"""

from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from ledgerline.llm.arrays import lengths_to_offsets, pack, run_starts, unpack
from ledgerline.llm.corpus import Columns, map_groups, flat_map_rows
from ledgerline.sources.scratch import IntermediateStore

KeyCounts = tuple[np.ndarray, np.ndarray]
"""Distinct unsigned 64-bit hashes in ascending order, and a count for each."""

_REQUEST_SCHEMA = "block long, zone long, keys binary, counts binary"
_RESPONSE_SCHEMA = "block long, zone long, totals binary"


def compute_key_totals(
    blocks: DataFrame,
    count_keys: Callable[[dict[str, Any]], KeyCounts],
    max_keys: int,
    scratch: IntermediateStore,
    keys_per_task: int = 2**20,
    fan_out_bits: int = 10,
) -> DataFrame:
    """Return the responses for each `block`, stored in `scratch`. Use `read_totals` to decode one block's rows.

    `count_keys` returns the keys and counts for a row of `blocks`. `max_keys` is an upper bound on the number of keys
    summed over all blocks.
    """
    leaf_bits = ((max(max_keys, 1) - 1) // keys_per_task).bit_length()

    def resolve_requests(questions: DataFrame, zone_bits: int) -> DataFrame:
        if zone_bits == leaf_bits:
            return scratch.store(
                map_groups(questions, ["zone"], _aggregate_partition, _RESPONSE_SCHEMA)
            )
        relays_per_zone = 2 ** (leaf_bits - zone_bits)
        next_bits = min(zone_bits + fan_out_bits, leaf_bits)
        relay_id = col("zone") * relays_per_zone + pmod(
            xxhash64("block"), lit(relays_per_zone)
        )
        requests = scratch.store(questions.withColumn("relay", relay_id))

        def forward_requests(group: pa.Table) -> Columns:
            return _build_requests(
                group["relay"][0].as_py(), _merge_requests(group)[0], next_bits
            )

        responses = resolve_requests(
            map_groups(requests, ["relay"], forward_requests, _REQUEST_SCHEMA),
            next_bits,
        )
        combined = requests.unionByName(
            responses.withColumnRenamed("block", "relay"), allowMissingColumns=True
        )
        propagated = scratch.store(
            map_groups(combined, ["relay"], _propagate_totals, _RESPONSE_SCHEMA)
        )
        scratch.drop(requests, responses)
        return propagated

    initial_bits = min(fan_out_bits, leaf_bits)
    return resolve_requests(
        flat_map_rows(
            blocks,
            lambda row: _build_requests(row["block"], count_keys(row), initial_bits),
            _REQUEST_SCHEMA,
        ),
        initial_bits,
    )


def read_totals(responses: pa.Table) -> np.ndarray:
    """Decode a block's responses into an array of totals, in the same order as its keys."""
    return np.concatenate(
        [unpack(totals) for totals in responses.sort_by("zone")["totals"].to_pylist()]
    )


def _build_requests(block_id: int, key_counts: KeyCounts, zone_bits: int) -> Columns:
    keys, counts = key_counts
    zones = (keys >> np.uint64(1) >> np.uint64(63 - zone_bits)).view(np.int64)
    zone_starts = np.flatnonzero(run_starts(zones))
    return {
        "block": np.full(len(zone_starts), block_id),
        "zone": zones[zone_starts],
        "keys": [
            pack(np.diff(zone_keys, prepend=np.uint64(0)))
            for zone_keys in np.split(keys, zone_starts[1:])
        ],
        "counts": [
            pack(zone_counts) for zone_counts in np.split(counts, zone_starts[1:])
        ],
    }


def _merge_requests(questions: pa.Table) -> tuple[KeyCounts, list[np.ndarray]]:
    """Sum counts by key across requests. Return the merged counts and each request's indices into them."""
    keys = [np.cumsum(unpack(deltas)) for deltas in questions["keys"].to_pylist()]
    counts = np.concatenate(
        [unpack(counts) for counts in questions["counts"].to_pylist()]
    )
    unique_keys, indices = np.unique(np.concatenate(keys), return_inverse=True)
    return (unique_keys, np.bincount(indices, counts)), np.split(
        indices, lengths_to_offsets([len(request_keys) for request_keys in keys])[1:-1]
    )


def _aggregate_partition(questions: pa.Table) -> Columns:
    (_, totals), key_indices = _merge_requests(questions)
    return _build_responses(questions, totals, key_indices)


def _propagate_totals(group: pa.Table) -> Columns:
    requests = group.filter(pc.field("totals").is_null())
    return _build_responses(
        requests,
        read_totals(group.filter(pc.field("totals").is_valid())),
        _merge_requests(requests)[1],
    )


def _build_responses(
    questions: pa.Table, totals: np.ndarray, key_indices: list[np.ndarray]
) -> Columns:
    return {
        "block": questions["block"],
        "zone": questions["zone"],
        "totals": [pack(totals[indices]) for indices in key_indices],
    }
