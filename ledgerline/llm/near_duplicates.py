"""Clusters near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Compute a SuperMinHash signature for each document and split it into LSH bands. Documents with identical shingle
   sets are linked immediately, and only the one with the smallest id moves on to the next step.
2. Documents that match in a band share a bucket. A bucket's *pivot* is its member with the most collisions across all
   bands. The buckets of one pivot, plus those of very similar pivots, form a candidate *cell*, so a group of
   duplicates is compared once rather than once per band.
3. Each task clusters the documents of a cell using their full shingle sets. A large cell is split into partitions,
   with the pivot replicated to each.
4. Run union-find over the edges from all tasks to merge groups across cells.
5. A large cell may still contain several groups. Prune documents that have too many shingles exclusive to their own
   group to match another group in the cell. Compare the rest block by block, skipping comparisons within the largest
   group. Candidate pairs are never materialized, and no pair that could change a group is skipped.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from ledgerline.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    row_sums,
    offsets_to_row_indices,
)
from ledgerline.llm.corpus import (
    Columns,
    select_id_and_text,
    map_groups,
    map_slices,
    deduplicate_by_id,
    repartition_small_input,
    filter_by_ids,
)
from ledgerline.llm.super_minhash import band_keys, shingle_sets, compute_signatures
from ledgerline.llm.union_find import find_roots
from ledgerline.operators.joins import broadcast_if_small, lookup_join
from ledgerline.operators.similarity import choose_bands
from ledgerline.sources.scratch import IntermediateStore, materialize

_SIGNATURE_LENGTH = 256
# Fixed overhead added to each document's shingle count, so the block size also limits the documents per block.
_DOCUMENT_LOAD = 128
_SKETCHES_SCHEMA = "doc_id long, n_shingles long, digest binary, buckets array<long>"
_COMPONENTS_SCHEMA = (
    "pivot long, doc_id long, load long, parts long, root long, settled boolean"
)


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_rate: float = 1e-5,
    block_shingles: int = 2**18,
) -> DataFrame:
    """Assign each document to a group of near duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the group's smallest id) and `kept` (true for that document).

    A document's shingle set is its distinct n-grams of `shingle_words` words, or its whole word sequence if that is
    shorter. Text is split on whitespace, with A-Z lowercased. Two documents are linked if their Jaccard similarity is
    at least `similarity`, and groups are the connected components. Every edge is verified on the full sets; a pair
    exactly at the threshold is missed with probability `miss_rate`, and a more similar pair far less often. Each task
    processes one or two blocks of about `block_shingles` shingles.

    Texts that are null or have no words match nothing, and long texts are never truncated. Rows are deduplicated by
    id, keeping the longest text. Rows with a null id are not compared and are kept with a null `component_id`. Other
    columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(deduplicate_by_id(docs))
    bands, width = choose_bands(similarity, miss_rate, _SIGNATURE_LENGTH)
    sketch_batch = partial(_compute_sketches, shingle_words, bands, width)
    find_components = partial(
        _find_local_components,
        shingle_words,
        Fraction(similarity).limit_denominator(10**6),
    )
    with IntermediateStore() as intermediates:

        def join_texts(members: DataFrame) -> DataFrame:
            return texts.join(
                broadcast_if_small(*intermediates.store_measuring(members)), "doc_id"
            )

        def cluster_by_task(assignments: DataFrame) -> DataFrame:
            return map_groups(
                join_texts(assignments),
                ["pivot", "task"],
                find_components,
                _COMPONENTS_SCHEMA,
            )

        sketches = intermediates.store(
            map_slices(repartition_small_input(texts), sketch_batch, _SKETCHES_SCHEMA)
        )
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        exact_edges = intermediates.store(_exact_duplicate_edges(valid_sketches))
        unique_sketches = valid_sketches.join(
            exact_edges.selectExpr("node AS doc_id"), "doc_id", "left_anti"
        )
        cells = intermediates.store(
            _build_candidate_cells(unique_sketches, bands, intermediates)
        )
        is_unresolved = (col("parts") > 1) & ~col("settled")
        components, unresolved_count = intermediates.store_measuring(
            cluster_by_task(_assign_tasks(cells, block_shingles)),
            count_if(is_unresolved),
        )
        roots = find_roots(exact_edges.union(_component_edges(components)))
        if unresolved_count:
            members, count = intermediates.store_measuring(
                _multi_group_cell_members(_split_cell_members(components, roots))
            )
            prev_count = 2 * count
            # Pruning a member also removes its shingles, which can make more of the remaining members prunable.
            while 0 < count <= prev_count / 2:
                candidates = _filter_merge_candidates(
                    members,
                    _explode_shingles(join_texts(members), shingle_words),
                    similarity,
                    intermediates,
                )
                prev_count, (members, count) = count, intermediates.store_measuring(
                    _multi_group_cell_members(intermediates.store(candidates))
                )
            if count:
                roots = find_roots(
                    roots.union(
                        _component_edges(
                            cluster_by_task(_tiles(members, block_shingles))
                        )
                    )
                )
        clustered = sketches.join(roots.toDF("doc_id", "root"), "doc_id", "left")
        return materialize(
            clustered.selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(root, doc_id) AS component_id",
                "root IS NULL AS kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return the row with the smallest id from each `near_duplicates` group, unchanged."""
    duplicate_ids = (
        near_duplicates(docs, shingle_words, similarity)
        .filter("NOT kept")
        .select("doc_id")
    )
    return filter_by_ids(
        deduplicate_by_id(docs), duplicate_ids, duplicate_ids.count(), "left_anti"
    )


def _compute_sketches(
    shingle_words: int, bands: int, width: int, docs: pa.RecordBatch
) -> Columns:
    shingles, offsets = shingle_sets(docs["text"], shingle_words)
    return {
        "doc_id": docs["doc_id"],
        "n_shingles": np.diff(offsets),
        "digest": [
            xxhash.xxh3_128_digest(doc_shingles)
            for doc_shingles in np.split(shingles, offsets[1:-1])
        ],
        "buckets": to_list_array(
            band_keys(compute_signatures(shingles, offsets, bands * width), width)
        ),
    }


def _exact_duplicate_edges(sketches: DataFrame) -> DataFrame:
    """Return an edge from each exact duplicate to the smallest id with the same shingle set."""
    digest_groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("parent"), F.count("*").alias("size")
    )
    duplicates = lookup_join(
        sketches.selectExpr("digest", "doc_id AS node"),
        digest_groups.filter("size > 1"),
        ["digest"],
        "inner",
    )
    return duplicates.filter("node != parent").select("node", "parent")


def _build_candidate_cells(
    sketches: DataFrame, bands: int, intermediates: IntermediateStore
) -> DataFrame:
    """Return `pivot`, `doc_id` and `load` for every member of each cell, including the pivot itself.

    Near duplicates that lack the same shingle end up in a separate bucket. To avoid shuffling their texts again for
    each such bucket, a pivot's buckets are reassigned to a higher-ranked one that is the pivot in at least half of its
    bands.
    """
    load = (col("n_shingles") + _DOCUMENT_LOAD).alias("load")
    members = sketches.select("doc_id", load, explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    neg_collision_count = -F.sum("size").over(Window.partitionBy("doc_id"))
    members = intermediates.store(
        lookup_join(members, shared_buckets, ["bucket"], "inner").withColumn(
            "solitude", neg_collision_count
        )
    )
    bucket_pivots = members.groupBy("bucket").agg(
        F.min(struct("solitude", "doc_id", "load")).alias("head")
    )
    band_counts = intermediates.store(
        lookup_join(members, bucket_pivots, ["bucket"], "inner")
        .groupBy("head", "doc_id", "load")
        .count()
    )
    parent_pivots = band_counts.filter(2 * col("count") >= bands).groupBy(
        col("doc_id").alias("head_id")
    )
    reassigned = lookup_join(
        band_counts.withColumn("head_id", col("head.doc_id")),
        parent_pivots.agg(F.min("head").alias("superior")),
        ["head_id"],
    )
    return (
        reassigned.withColumn("head", coalesce("superior", "head"))
        .selectExpr(
            "head.doc_id AS pivot",
            "stack(2, doc_id, load, head.doc_id, head.load) AS (doc_id, load)",
        )
        .distinct()
    )


def _block_count(condition: Column, block_shingles: int) -> Column:
    """Return an aggregate expression for the number of blocks needed by the documents matching `condition`."""
    return least(
        ceil(F.sum(when(condition, col("load")).otherwise(0)) / block_shingles),
        count_if(condition),
    )


def _assign_tasks(cells: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each cell member to one `task` by hash, and replicate the pivot to all of the cell's tasks."""
    is_pivot = col("doc_id") == col("pivot")
    partition_counts = cells.groupBy("pivot").agg(
        _block_count(~is_pivot, block_shingles).alias("parts")
    )
    task_ids = when(is_pivot, expr("sequence(0, parts - 1)")).otherwise(
        array(pmod(xxhash64("doc_id"), "parts"))
    )
    members = lookup_join(cells, partition_counts, ["pivot"], "inner")
    return members.withColumn("task", explode(task_ids)).selectExpr(
        "*", "doc_id AS root", "false AS settled"
    )


def _component_edges(components: DataFrame) -> DataFrame:
    return components.filter("doc_id != root").selectExpr(
        "doc_id AS node", "root AS parent"
    )


def _split_cell_members(components: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the non-pivot members of cells that were split across tasks, each with its global `root`."""
    members = components.filter("parts > 1 AND doc_id != pivot").join(
        roots.toDF("doc_id", "parent"), "doc_id", "left"
    )
    return members.selectExpr(
        "pivot", "doc_id", "load", "parts", "coalesce(parent, doc_id) AS root"
    )


def _multi_group_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the keys that occur in more than one group."""
    return (
        df.groupBy(*keys)
        .agg((F.min("root") < F.max("root")).alias("spans"))
        .filter("spans")
        .select(*keys)
    )


def _multi_group_cell_members(members: DataFrame) -> DataFrame:
    """Return the members of cells that contain more than one group."""
    return lookup_join(
        members, _multi_group_keys(members, "pivot"), ["pivot"], "left_semi"
    )


def _explode_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Explode each cell member's text into one row per `shingle`."""

    def explode_batch(docs: pa.RecordBatch) -> Columns:
        shingles, offsets = shingle_sets(docs["text"], shingle_words)
        row_indices = offsets_to_row_indices(offsets)
        return {
            **{
                name: docs[name].take(row_indices)
                for name in ("pivot", "doc_id", "root")
            },
            "shingle": shingles.view(int),
        }

    return map_slices(
        texts, explode_batch, "pivot long, doc_id long, root long, shingle long"
    )


def _filter_merge_candidates(
    members: DataFrame,
    member_shingles: DataFrame,
    similarity: float,
    intermediates: IntermediateStore,
) -> DataFrame:
    """Keep the members whose Jaccard upper bound against other groups in their cell reaches `similarity`.

    The bound assumes that all of a member's cross-group shingles are in one set, which is at least as large as the
    cell's smallest. It needs only two counts, and prunes documents and whole groups that merely share a long passage.
    """
    shared_shingles = intermediates.store(
        _multi_group_keys(member_shingles, "pivot", "shingle")
    )
    shared_counts = (
        member_shingles.join(shared_shingles, ["pivot", "shingle"], "left_semi")
        .groupBy("pivot", "doc_id")
        .count()
    )
    size = col("load") - _DOCUMENT_LOAD
    min_sizes = members.groupBy("pivot").agg(F.min(size).alias("smallest"))
    member_stats = lookup_join(
        members.join(shared_counts, ["pivot", "doc_id"]), min_sizes, ["pivot"], "inner"
    )
    upper_bound = col("count") / (
        size + greatest(col("smallest") - col("count"), lit(0))
    )
    return member_stats.filter(upper_bound >= similarity).select(*members.columns)


def _tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign cell members to one `task` per pair of blocks, skipping pairs within the cell's largest group."""
    group_loads = members.groupBy("pivot", "root").agg(F.sum("load").alias("load"))
    largest_groups = group_loads.groupBy("pivot").agg(
        F.max(struct("load", "root"))["root"].alias("largest")
    )
    members = lookup_join(members, largest_groups, ["pivot"], "inner").withColumn(
        "settled", col("root") == col("largest")
    )
    unresolved_blocks = _block_count(~col("settled"), block_shingles)
    resolved_blocks = _block_count(col("settled"), block_shingles)
    block_counts = members.groupBy("pivot").agg(
        unresolved_blocks.alias("open"), resolved_blocks.alias("closed")
    )
    members = lookup_join(members.drop("largest"), block_counts, ["pivot"], "inner")
    block_id = expr(
        "if(settled, open + pmod(xxhash64(doc_id), closed), pmod(xxhash64(doc_id), open))"
    )
    replicated = members.withColumn(
        "other", expr("explode(sequence(0, if(settled, open, open + closed) - 1))")
    )
    task_id = least(block_id, "other") * (col("open") + col("closed")) + greatest(
        block_id, "other"
    )
    return replicated.withColumn("task", task_id).drop("open", "closed", "other")


def _find_local_components(
    shingle_words: int, similarity: Fraction, task: pa.Table
) -> Columns:
    """Label each document in a task with its group's smallest `root` and whether the group has the pivot (`settled`).

    Each probe compares one document with all others in a single scan of the cross-group shingles. The first pass only
    probes documents that are not linked yet. This forms the large groups, whose exclusive shingles are then dropped,
    making most remaining probes unnecessary. Documents already known to be one group (`settled` in the input) are
    never probed, since an edge between one of them and any other document is found from the other end.
    """
    ids = task["doc_id"].to_numpy()
    pivot = task["pivot"][0].as_py()
    shingles, offsets = shingle_sets(task["text"].combine_chunks(), shingle_words)
    sizes = np.diff(offsets)
    order = np.argsort(ids != pivot, kind="stable")
    unique_shingles, codes = np.unique(shingles, return_inverse=True)
    roots = task["root"].to_numpy().copy()
    done = task["settled"].to_numpy().copy()

    def meets_threshold(intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return intersection * similarity.denominator >= union * similarity.numerator

    for defer_linked in (True, False):
        codes, offsets = _cross_group_codes(codes, offsets, roots, len(unique_shingles))
        shared_counts = np.diff(offsets)
        done |= ~meets_threshold(
            shared_counts, sizes + np.maximum(sizes.min() - shared_counts, 0)
        )
        deferred = np.zeros(len(ids), bool)
        for doc_idx in order:
            if done[doc_idx] or deferred[doc_idx]:
                continue
            shingle_mask = np.zeros(len(unique_shingles), bool)
            shingle_mask[codes[offsets[doc_idx] : offsets[doc_idx + 1]]] = True
            intersection = row_sums(shingle_mask[codes], offsets)
            linked = meets_threshold(
                intersection, sizes + sizes[doc_idx] - intersection
            )
            linked[doc_idx] = done[doc_idx] = True
            roots[np.isin(roots, roots[linked])] = roots[linked].min()
            deferred |= linked & defer_linked
            if ids[doc_idx] == pivot:
                done |= linked
    passthrough = {name: task[name] for name in ("pivot", "doc_id", "load", "parts")}
    return {
        **passthrough,
        "root": roots,
        "settled": np.isin(roots, roots[ids == pivot]),
    }


def _cross_group_codes(
    codes: np.ndarray, offsets: np.ndarray, roots: np.ndarray, code_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's shingle codes that also occur in another group, along with the updated offsets."""
    entry_roots = np.repeat(roots, np.diff(offsets))
    root_by_code = np.empty(code_count, roots.dtype)
    root_by_code[codes] = entry_roots
    is_cross_group = np.zeros(code_count, bool)
    is_cross_group[codes[root_by_code[codes] != entry_roots]] = True
    shared_mask = is_cross_group[codes]
    return codes[shared_mask], lengths_to_offsets(row_sums(shared_mask, offsets))
