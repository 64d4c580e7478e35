"""K-modes clustering of similar sets, with the number of clusters inferred from the data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    min_by,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerline.operators.joins import flag_matches, lookup_join
from ledgerline.sources.scratch import IntermediateStore

# Cluster ID for baskets that do not fit any other cluster.
UNASSIGNED_CLUSTER = 0

# Split a cluster while the mean Jaccard similarity between its baskets and its core is below this value.
_GOOD_FIT_THRESHOLD = 0.7
# Run a second search if the first scores below this value.
_POOR_FIT_THRESHOLD = 0.6
# The search has converged when an iteration improves the mean similarity by less than this value.
_MIN_IMPROVEMENT = 0.01
_NUM_BANDS = 16


def cluster_baskets(baskets: DataFrame, min_size: int) -> DataFrame:
    """Add a `cluster` column to baskets of sorted, distinct `items`. Identical baskets always share a cluster.

    All baskets start in one cluster. Each iteration splits poorly fitting clusters, recomputes each cluster's core (the
    items in a majority of its baskets), merges clusters with identical cores, and reassigns each basket to the core
    with the highest Jaccard similarity. If the fit is still poor at convergence, a second search splits on mutually
    exclusive items and skips reassignment, which would mix clusters whose cores tie. The better result is returned.
    Every cluster except `UNASSIGNED_CLUSTER` has at least `min_size` baskets.
    """
    keyed_baskets = baskets.withColumn("profile", xxhash64("items"))
    tokens = transform("items", lambda item: xxhash64(item))
    profiles = keyed_baskets.groupBy("profile").agg(
        F.min(tokens).alias("tokens"), count("*").alias("weight")
    )
    with IntermediateStore() as intermediates:
        initial_assignments = intermediates.store(
            profiles.withColumns(
                {"cluster": lit(UNASSIGNED_CLUSTER).cast("long"), "overlap": lit(0.0)}
            )
        )
        results = [
            _optimize_assignments(
                initial_assignments, min_size, intermediates, moving=True
            )
        ]
        if results[0][1] < _POOR_FIT_THRESHOLD:
            results.append(
                _optimize_assignments(
                    initial_assignments, min_size, intermediates, moving=False
                )
            )
        assignments = intermediates.keep(max(results, key=lambda result: result[1])[0])
    return keyed_baskets.join(
        assignments.select("profile", "cluster"), "profile"
    ).select(*baskets.columns, "cluster")


def _optimize_assignments(
    initial_assignments: DataFrame,
    min_size: int,
    intermediates: IntermediateStore,
    moving: bool,
) -> tuple[DataFrame, float]:
    """Iterate to convergence and return the best assignments and their score, eagerly deleting unused intermediates."""
    assignments = initial_assignments
    score = 0.0
    improvement = 1.0
    while improvement >= _MIN_IMPROVEMENT and score <= 1 - _MIN_IMPROVEMENT:
        with IntermediateStore() as iteration_store:
            reassigned = _reassign_profiles(
                iteration_store.store(
                    _split_clusters(assignments, min_size, not moving)
                ),
                min_size,
                iteration_store,
                moving,
            )
            other_assignments, new_score = intermediates.store_measuring(
                reassigned, _mean_overlap()
            )
        improvement = (new_score or 0.0) - score
        if improvement > 0:
            assignments, other_assignments, score = (
                other_assignments,
                assignments,
                new_score,
            )
        if other_assignments is not initial_assignments:
            intermediates.drop(other_assignments)
    return assignments, score


def _mean_overlap() -> Column:
    return F.sum(col("overlap") * col("weight")) / F.sum("weight")


def _count_cluster_tokens(assignments: DataFrame) -> DataFrame:
    """Count the baskets containing each `token` in each `cluster`."""
    cluster_tokens = assignments.select(
        "cluster", "weight", explode("tokens").alias("token")
    )
    return cluster_tokens.groupBy("cluster", "token").agg(
        F.sum("weight").alias("holders")
    )


def _get_cluster_sizes(assignments: DataFrame, min_size: int) -> DataFrame:
    return (
        assignments.groupBy("cluster")
        .agg(F.sum("weight").alias("size"))
        .filter(col("size") >= min_size)
    )


def _split_clusters(
    assignments: DataFrame, min_size: int, prefer_exclusive_items: bool
) -> DataFrame:
    """Split poorly fitting clusters.

    A profile shared by at least `min_size` baskets becomes its own cluster. Other profiles are grouped by their rarest
    item that occurs in at least `min_size` baskets of the cluster. With `prefer_exclusive_items`, the cluster's rarest
    such item and the items that never co-occur with it take priority.
    """
    fit_flags = assignments.groupBy("cluster").agg(
        (_mean_overlap() < _GOOD_FIT_THRESHOLD).alias("poor")
    )
    flagged_profiles = lookup_join(assignments, fit_flags, ["cluster"], "inner")
    profiles_to_split = flagged_profiles.filter("poor")
    frequent_tokens = _count_cluster_tokens(profiles_to_split).filter(
        col("holders") >= min_size
    )
    profile_tokens = lookup_join(
        profiles_to_split.withColumn("token", explode("tokens")),
        frequent_tokens,
        ["cluster", "token"],
        "inner",
    )
    order_cols = ["holders", "token"]
    if prefer_exclusive_items:
        rarest_tokens = frequent_tokens.groupBy("cluster").agg(
            min_by("token", struct(*order_cols)).alias("rarest")
        )
        cooccurring_tokens = lookup_join(
            profile_tokens, rarest_tokens, ["cluster"], "inner"
        ).filter("token != rarest AND array_contains(tokens, rarest)")
        profile_tokens = flag_matches(
            profile_tokens, cooccurring_tokens, ["cluster", "token"], "together"
        )
        order_cols = ["together", *order_cols]
    split_tokens = profile_tokens.groupBy("profile").agg(
        min_by("token", struct(*order_cols)).alias("mark")
    )
    split_key = when(
        col("poor") & (col("weight") >= min_size), col("profile")
    ).otherwise(col("mark"))
    keyed_profiles = flagged_profiles.join(split_tokens, "profile", "left")
    return keyed_profiles.select(
        "profile", "tokens", "weight", xxhash64("cluster", split_key).alias("cluster")
    )


def _reassign_profiles(
    assignments: DataFrame,
    min_size: int,
    intermediates: IntermediateStore,
    moving: bool,
) -> DataFrame:
    """Assign each profile to the `cluster` with the most similar core, among clusters that reach `min_size` baskets."""
    cores = intermediates.store(
        lookup_join(
            _count_cluster_tokens(assignments),
            _get_cluster_sizes(assignments, min_size),
            ["cluster"],
            "inner",
        )
        .filter("2 * holders > size")
        .groupBy("cluster")
        .agg(sort_array(collect_list("token")).alias("core"))
    )
    candidates = assignments.join(cores, "cluster").select("profile", "core")
    if moving:
        candidates = candidates.union(
            _find_candidate_cores(assignments, cores)
        ).distinct()
    intersection_size = size(array_intersect("tokens", "core"))
    similarities = intermediates.store(
        candidates.join(assignments, "profile").select(
            "profile",
            "weight",
            shiftrightunsigned(xxhash64("core"), 1).alias("cluster"),
            (
                intersection_size / (size("tokens") + size("core") - intersection_size)
            ).alias("overlap"),
        )
    )
    # Baskets in undersized clusters fall back to their next best match, which can only grow the remaining clusters.
    best_clusters = _select_best_cluster(
        lookup_join(
            similarities,
            _get_cluster_sizes(_select_best_cluster(similarities), min_size),
            ["cluster"],
            "left_semi",
        )
    )
    reassigned = assignments.drop("cluster").join(
        best_clusters, ["profile", "weight"], "left"
    )
    return reassigned.fillna({"cluster": UNASSIGNED_CLUSTER, "overlap": 0})


def _find_candidate_cores(assignments: DataFrame, cores: DataFrame) -> DataFrame:
    """Pair each `profile` with every `core` that shares an LSH band of two MinHash values over the whole set.

    Items are down-weighted by the number of cores containing them, so a ubiquitous item does not
    pair every basket with every cluster.
    """
    core_tokens = cores.select("core").distinct().withColumn("token", explode("core"))
    token_penalties = core_tokens.groupBy("token").agg(
        sqrt(count("*")).alias("handicap")
    )
    minhash_sql = (
        "min_by(token, -log(0.5D + xxhash64({}, token) / pow(2, 64)) * handicap)".format
    )
    bands = ", ".join(
        f"xxhash64({band}, {minhash_sql(2 * band)}, {minhash_sql(2 * band + 1)})"
        for band in range(_NUM_BANDS)
    )

    def compute_band_hashes(tokens: DataFrame, key_col: str) -> DataFrame:
        signatures = (
            lookup_join(tokens, token_penalties, ["token"], "inner")
            .groupBy(key_col)
            .agg(expr(f"array({bands}) AS bands"))
        )
        return signatures.select(key_col, explode("bands").alias("band"))

    profile_tokens = assignments.select("profile", explode("tokens").alias("token"))
    return (
        compute_band_hashes(profile_tokens, "profile")
        .join(compute_band_hashes(core_tokens, "core"), "band")
        .select("profile", "core")
    )


def _select_best_cluster(similarities: DataFrame) -> DataFrame:
    best = similarities.groupBy("profile", "weight").agg(
        F.max(struct("overlap", "cluster")).alias("best")
    )
    return best.select("profile", "weight", "best.*")
