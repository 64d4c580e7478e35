"""Approximate nearest neighbour search by cosine similarity, using a distributed inverted multi-index.

Each query probes cells in order of distance until they contain enough candidates, which are then reranked by exact
cosine similarity. The number of candidates needed depends on the data, so it is calibrated against brute force.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    desc,
    exists,
    expr,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from ledgerline.llm.arrays import lengths_to_offsets, concat_ranges, run_starts
from ledgerline.llm.corpus import Columns, map_groups, flat_map_rows
from ledgerline.llm.multi_index import Codebooks, rescale_vectors, unit_vectors
from ledgerline.operators.joins import lookup_join
from ledgerline.sources.scratch import IntermediateStore, materialize

log = logging.getLogger(__name__)

_ENTRIES_PER_CELL = 16
_MAX_CENTROIDS = 1024
# Matrix products can have rounding errors, so all scores within this tolerance of the k-th are recomputed.
_SCORE_TOLERANCE = 1e-9
_PROBES_SCHEMA = "shard long, vec_id long, vector array<double>, cells array<long>"


@dataclass(frozen=True)
class VectorIndex:
    """The codebooks for each vector dimension, and the index entries (`vec_id`, `vector`, `cell`)."""

    codebooks: list[Codebooks]
    entries: DataFrame


def build_index(
    embeddings: DataFrame, sample_rows: int = 20_000, max_lengths: int = 32
) -> VectorIndex:
    """Index every valid `embedding` by its `vec_id`, fitting centroids on at most `sample_rows` vectors.

    A vector is skipped if it or its id is null, if it is empty or all zeros, or if it has a null or non-finite
    component. Cosine similarity is undefined between vectors of different dimensions, so each dimension is indexed and
    searched separately; more than `max_lengths` distinct dimensions raise a ValueError. Rows are deduplicated by id,
    keeping the vector that sorts first. Finite components may have any magnitude. Other columns are ignored, and empty
    input returns an empty index.
    """
    with IntermediateStore() as intermediates:
        vectors = intermediates.store(_valid_vectors(embeddings))
        dimension_counts = sorted(
            vectors.groupBy(F.size("vector")).count().limit(max_lengths + 1).collect()
        ) or [(1, 0)]
        if len(dimension_counts) > max_lengths:
            raise ValueError(
                f"the vectors have more than {max_lengths} different lengths"
            )
        codebooks, entries = zip(
            *[
                _build_dimension_index(vectors, *row, sample_rows)
                for row in dimension_counts
            ]
        )
        return VectorIndex(
            list(codebooks), materialize(reduce(DataFrame.union, entries))
        )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.98,
    calibration_rows: int = 400,
    shard_values: int = 2**19,
    queries_per_task: int = 4096,
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each query (`vec_id`, `embedding`), excluding its own id.

    Each row has the `query_id`, a 1-based `rank`, the neighbour's `vec_id` and the exact cosine similarity as `score`.
    Ties go to the smaller id, and an index with fewer than `k` entries returns them all. Queries that `build_index`
    would skip return no rows.

    At most `calibration_rows` entries are first searched by brute force to estimate how many entries each query must
    scan to reach the target `recall`. For the search, the cells are concatenated and split into shards of about
    `shard_values` vector components, or smaller shards if needed to use all cores; a large cell can span shards. Each
    task processes one shard and about `queries_per_task` of the queries that probe it.
    """
    settings = k, recall, calibration_rows, shard_values, queries_per_task
    return reduce(
        DataFrame.union,
        [
            _search_dimension(codebooks, index.entries, queries, *settings)
            for codebooks in index.codebooks
        ],
    )


def _build_dimension_index(
    vectors: DataFrame, dimension: int, row_count: int, sample_rows: int
) -> tuple[Codebooks, DataFrame]:
    vectors = vectors.filter(F.size("vector") == dimension)
    sample = (
        _to_matrix(_sample(vectors, row_count, sample_rows), dimension)
        if row_count
        else np.ones((1, dimension))
    )
    codebooks = Codebooks.fit(
        sample, min(math.isqrt(row_count // _ENTRIES_PER_CELL) + 1, _MAX_CENTROIDS)
    )

    def assign_cells(column: pa.Array) -> pa.Array:
        return pa.array(
            codebooks.cells(column.flatten().to_numpy().reshape(-1, dimension))
        )

    return codebooks, vectors.withColumn(
        "cell", arrow_udf(assign_cells, "long")("vector")
    )


def _search_dimension(
    codebooks: Codebooks,
    entries: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float,
    calibration_rows: int,
    shard_values: int,
    queries_per_task: int,
) -> DataFrame:
    """Run the `nearest_neighbours` search for vectors of a single dimension."""
    entries = entries.filter(F.size("vector") == codebooks.dimension)
    spark = queries.sparkSession
    with IntermediateStore() as intermediates:
        # Identical vectors tie on score, so only their k + 1 smallest ids can appear in any result.
        duplicate_rank = row_number().over(
            Window.partitionBy("vector").orderBy("vec_id")
        )
        entries = intermediates.store(
            entries.withColumn("copy", duplicate_rank)
            .filter(col("copy") <= k + 1)
            .drop("copy")
        )
        cell_counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(codebooks.cell_count, int)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        effort = max(
            _estimate_search_effort(
                entries, codebooks, cell_sizes, k, recall, calibration_rows
            ),
            k + 1,
        )
        log.info(
            "each query reads about %d of %d entries for a recall of %.2f",
            effort,
            cell_sizes.sum(),
            recall,
        )
        offsets = lengths_to_offsets(cell_sizes)
        balanced_shard_rows = offsets[-1] // (2 * spark.sparkContext.defaultParallelism)
        shard_rows = (
            int(min(shard_values // codebooks.dimension, balanced_shard_rows)) + 1
        )

        def assign_shards(cells: pa.Array, id_hashes: pa.Array) -> pa.Array:
            return pa.array(
                (
                    offsets[cells.to_numpy()]
                    + id_hashes.to_numpy() % cell_sizes[cells.to_numpy()]
                )
                // shard_rows
            )

        # Queries are small but expensive to process, so stop AQE from coalescing them into a few partitions.
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        valid_queries = _valid_vectors(queries).filter(
            F.size("vector") == codebooks.dimension
        )
        valid_queries = valid_queries.repartition(num_partitions, xxhash64("vec_id"))
        probe = partial(_probe, codebooks, offsets, effort, shard_rows)
        probes = intermediates.store(
            flat_map_rows(valid_queries, probe, _PROBES_SCHEMA)
        )
        salt_counts = probes.groupBy("shard").agg(
            ceil(count("*") / queries_per_task).alias("lanes")
        )
        salted_probes = lookup_join(probes, salt_counts, ["shard"], "inner").withColumn(
            "lane", pmod(xxhash64("vec_id"), "lanes")
        )
        shard_udf = arrow_udf(assign_shards, "long").asNondeterministic()
        sharded_entries = entries.withColumn(
            "shard", shard_udf("cell", xxhash64("vec_id"))
        )
        replicated_entries = lookup_join(
            sharded_entries, salt_counts, ["shard"], "inner"
        ).withColumn("lane", expr("explode(sequence(0, lanes - 1))"))
        tasks = salted_probes.unionByName(replicated_entries, allowMissingColumns=True)
        rerank = partial(_rerank, codebooks.dimension, k)
        candidates = map_groups(
            tasks, ["shard", "lane"], rerank, "query_id long, vec_id long, score double"
        )
        return materialize(
            _top_k(candidates, k).select("query_id", "rank", "vec_id", "score")
        )


def _valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_valid = forall("vector", lambda value: F.abs(value) < math.inf) & exists(
        "vector", lambda value: value != 0
    )
    return (
        vectors.filter(isnotnull("vec_id") & is_valid)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _sample(vectors: DataFrame, row_count: int, sample_size: int) -> pa.Table:
    """Collect a deterministic sample of at most `sample_size` of the `row_count` input rows."""
    hash_bucket = pmod(xxhash64("vec_id"), lit(max(row_count, 1)))
    return (
        vectors.filter(hash_bucket < sample_size)
        .orderBy(hash_bucket, "vec_id")
        .limit(sample_size)
        .toArrow()
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch, dimension: int) -> np.ndarray:
    return rescale_vectors(
        pc.list_flatten(rows["vector"]).to_numpy().reshape(-1, dimension)
    )


def _top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return candidates.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _estimate_search_effort(
    entries: DataFrame,
    codebooks: Codebooks,
    cell_sizes: np.ndarray,
    k: int,
    recall: float,
    calibration_rows: int,
) -> int:
    """Estimate how many entries a query must scan to reach `recall`, using sampled entries' true neighbours."""
    sample = _sample(entries, int(cell_sizes.sum()), calibration_rows)
    sample_ids = sample["vec_id"].to_numpy()
    sample_vectors = _to_matrix(sample, codebooks.dimension)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, cells = batch["vec_id"].to_numpy(), batch["cell"].to_numpy()
            normalized = unit_vectors(_to_matrix(batch, codebooks.dimension))
            candidates = []
            for query_idx, (query_id, vector) in enumerate(
                zip(sample_ids, sample_vectors)
            ):
                scores, other_rows = normalized @ vector, np.flatnonzero(
                    ids != query_id
                )
                candidates += [
                    (query_idx, ids[row], cells[row], scores[row])
                    for row in other_rows[_top_k_candidate_mask(scores[other_rows], k)]
                ]
            if candidates:
                yield pa.record_batch(
                    list(map(pa.array, zip(*candidates))),
                    ["query_id", "vec_id", "cell", "score"],
                )

    ground_truth = _top_k(
        entries.mapInArrow(
            brute_force_search, "query_id long, vec_id long, cell long, score double"
        ),
        k,
    )
    scan_counts = []
    for query_idx, cells in (
        ground_truth.groupBy("query_id").agg(collect_list("cell")).collect()
    ):
        distances = np.add.outer(
            *codebooks.half_distances(sample_vectors[query_idx])
        ).ravel()
        scan_counts += [
            cell_sizes[distances <= distances[cell]].sum() - cell_sizes[cell] + 1
            for cell in cells
        ]
    return int(np.quantile(scan_counts or [0], recall, method="higher"))


def _probe(
    codebooks: Codebooks, offsets: np.ndarray, effort: int, shard_rows: int, query: dict
) -> Columns:
    """Select the cells to probe for a query and return one row per shard that overlaps them."""
    visited = []
    for cell in codebooks.traverse(np.array(query["vector"])):
        if size := offsets.item(cell + 1) - offsets.item(cell):
            visited.append(cell)
            effort -= size
            if effort <= 0:
                break
    cells = np.sort(np.array(visited, int))
    first_shard = offsets[cells] // shard_rows
    last_shard = (offsets[cells + 1] - 1) // shard_rows
    cells = np.repeat(cells, last_shard - first_shard + 1)
    shards = concat_ranges(first_shard, last_shard - first_shard + 1)
    starts = np.flatnonzero(run_starts(shards))
    return {
        "shard": shards[starts],
        "vec_id": [query["vec_id"]] * len(starts),
        "vector": [query["vector"]] * len(starts),
        "cells": pa.ListArray.from_arrays(
            np.append(starts, len(cells)).astype(np.int32), cells
        ),
    }


def _rerank(dimension: int, k: int, task: pa.Table) -> Columns:
    """Return each query's top `k` entries by exact cosine similarity among its probed cells in one shard."""
    is_query = pc.field("cells").is_valid()
    entries = task.filter(~is_query).sort_by("cell")
    queries = task.filter(is_query)
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = _to_matrix(entries, dimension)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    results = {"query_id": [], "vec_id": [], "score": []}
    for query_id, query, probed_cells in zip(
        queries["vec_id"].to_pylist(), _to_matrix(queries, dimension), queries["cells"]
    ):
        starts, stops = (
            cells.searchsorted(probed_cells.values.to_numpy(), side)
            for side in ("left", "right")
        )
        rows = concat_ranges(starts, stops - starts)
        query_norm = np.sqrt((query * query).sum())
        rows = rows[ids[rows] != query_id]
        rows = rows[
            _top_k_candidate_mask(vectors[rows] @ query / (norms[rows] * query_norm), k)
        ]
        scores = (vectors[rows] * query).sum(axis=1) / (norms[rows] * query_norm)
        top_indices = np.lexsort((ids[rows], -scores))[:k]
        results["query_id"] += [query_id] * len(top_indices)
        results["vec_id"] += ids[rows[top_indices]].tolist()
        results["score"] += scores[top_indices].tolist()
    return results


def _top_k_candidate_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the scores that could be in the top `k`, allowing for rounding error."""
    return scores >= (
        np.partition(scores, -k)[-k] - _SCORE_TOLERANCE
        if len(scores) > k
        else -math.inf
    )
