"""Distributed union-find over an edge table, applying each iteration's unions and path compressions in bulk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, isnotnull

from ledgerline.operators.joins import lookup_join
from ledgerline.sources.scratch import IntermediateStore


def find_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to the smallest node (`parent`) in its connected component.

    Input edges must point from a `node` to a smaller `parent`. In each iteration, a node with several parents keeps
    the smallest and attaches the others to it, then path compression points every edge at its grandparent. The edge
    count never grows and components are never collected: the members of a large one only come together in joins that
    adaptive query execution can split. Each iteration is written to the shared directory.
    """
    with IntermediateStore() as intermediates:
        edges, n_changed = intermediates.store_measuring(
            edges.select("node", "parent").distinct()
        )
        while n_changed:
            min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
            merged = lookup_join(edges, min_parents, ["node"], "inner").selectExpr(
                "if(parent = least, node, parent) AS node",
                "least AS parent",
                "parent != least AS changed",
            )
            compressed = lookup_join(
                merged, min_parents.toDF("parent", "above"), ["parent"]
            ).groupBy("node", coalesce("above", "parent").alias("parent"))
            changed = bool_or(col("changed") | isnotnull("above")).alias("changed")
            previous_edges = edges
            edges, n_changed = intermediates.store_measuring(
                compressed.agg(changed), count_if("changed")
            )
            intermediates.drop(previous_edges)
        return intermediates.keep(edges).select("node", "parent")
