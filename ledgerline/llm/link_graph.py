"""TrustRank and Anti-TrustRank on a host graph (Gyöngyi, Garcia-Molina and Pedersen, 2004; Krishnan and Raj, 2006)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from ledgerline.operators.joins import BucketedJoinSide, lookup_join
from ledgerline.sources.scratch import IntermediateStore, materialize

# Scores have converged once they cannot gain more than this. It only matters for hosts exactly on a threshold.
_TOLERANCE = 1e-9


def is_distrusted(trust: Column, distrust: Column, min_distrust: float) -> Column:
    """Return whether a host's distrust is at least `min_distrust` and exceeds its trust."""
    return (distrust >= min_distrust) & (distrust > trust)


def propagate_trust(
    edges_df: DataFrame,
    seeds_df: DataFrame,
    damping: float = 0.85,
    min_distrust: float = 0.01,
    iterations: int | None = None,
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` reachable from a seed.

    `edges_df` holds distinct links from `src` to `dst`. `seeds_df` has a `host` and a `trusted` flag (false if blocked);
    a host may be both. Trust is PageRank personalised to the trusted seeds. Distrust is computed the same way from the
    blocked seeds on the reversed graph, since a host is responsible for its outbound links but not its inbound ones.
    Every seed starts at 1, so scores are comparable across graphs of any size:

        score(host) = seed(host) + damping * sum(score(sender) / degree(sender))

    Both scores share one table. Each iteration propagates only the previous iteration's delta (`wave`) and is written
    to shared storage; the edges are not reshuffled. Iteration stops at the `iterations` limit, if given, or once the
    residual score could not change `is_distrusted` for any host, even if that host received all of it.
    """
    with IntermediateStore() as intermediates:
        adjacency_df = edges_df.selectExpr(
            "stack(2, true, src, dst, false, dst, src) AS (trusted, host, receiver)"
        )
        degrees_df = adjacency_df.groupBy("host", "trusted").agg(
            F.count("*").alias("degree")
        )
        adjacency_df = intermediates.store(
            lookup_join(adjacency_df, degrees_df, ["host", "trusted"], "inner")
        )
        bucketed_edges = BucketedJoinSide(
            adjacency_df, ["host", "trusted"], "receiver", intermediates
        )
        intermediates.drop(adjacency_df)
        scores_df = intermediates.store(
            seeds_df.selectExpr(
                "host", "trusted", "1D AS score", "1D AS wave"
            ).distinct()
        )
        contribution = damping * col("wave") / col("degree")
        for _ in count() if iterations is None else range(iterations):
            messages_df = bucketed_edges.join(scores_df.filter("wave > 0")).select(
                "receiver", "trusted", contribution, contribution
            )
            grouped = (
                scores_df.withColumn("wave", lit(0.0))
                .union(messages_df)
                .groupBy("host", "trusted")
            )
            previous_df, updated_df = scores_df, grouped.agg(
                F.sum("score").alias("score"), F.sum("wave").alias("wave")
            )
            scores_df, deltas = intermediates.store_measuring(
                updated_df, struct(*_trust_aggregates("wave"))
            )
            intermediates.drop(previous_df)
            if _has_converged(
                scores_df,
                min_distrust,
                *[(delta or 0) * damping / (1 - damping) for delta in deltas],
            ):
                break
        return materialize(scores_df.groupBy("host").agg(*_trust_aggregates("score")))


def _trust_aggregates(name: str) -> list[Column]:
    return [
        expr(f"sum(if(trusted, {name}, 0)) AS trust"),
        expr(f"sum(if(trusted, 0, {name})) AS distrust"),
    ]


def _has_converged(
    scores_df: DataFrame,
    min_distrust: float,
    residual_trust: float,
    residual_distrust: float,
) -> bool:
    """Return whether the residual scores are too small to reclassify any host, including those not yet reached."""
    if max(residual_trust, residual_distrust) < _TOLERANCE:
        return True
    trust = col("trust")
    distrust = col("distrust")
    best_case = is_distrusted(trust + residual_trust, distrust, min_distrust)
    worst_case = is_distrusted(trust, distrust + residual_distrust, min_distrust)
    hosts_df = scores_df.groupBy("host").agg(*_trust_aggregates("score"))
    return (
        residual_distrust < min_distrust
        and hosts_df.filter(best_case != worst_case).isEmpty()
    )
