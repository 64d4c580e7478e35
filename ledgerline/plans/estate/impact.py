"""Dependency graph analysis: change impact, deployment order, cycles, clusters and dead code."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lower

from ledgerline.functions.names import matches_wildcard
from ledgerline.operators import graph
from ledgerline.operators.joins import lookup_join
from ledgerline.plans.estate.catalog import (
    OBJECT_NAME_COLUMNS,
    build_dependency_edges,
    has_type,
    in_user_database,
)
from ledgerline.sources.scratch import materialize


def find_transitive_dependents(catalog: DataFrame) -> DataFrame:
    """Return the direct and transitive dependents of each object, with the minimum hop count."""
    databases = catalog.select("object_id", lower("database_name"))
    return (
        graph.all_pairs_shortest_hops(build_dependency_edges(catalog, catalog))
        .join(databases.toDF("src", "src_database"), "src")
        .join(databases.toDF("dst", "dst_database"), "dst")
        .selectExpr(
            "dst AS object_id",
            "src AS dependent_id",
            "hops",
            "src_database != dst_database AS cross_database",
        )
    )


def assign_deployment_waves(catalog: DataFrame) -> DataFrame:
    """Assign each object a zero-based deployment wave, or null if a dependency cycle blocks it."""
    depths = graph.longest_paths(build_dependency_edges(catalog, catalog))
    return catalog.join(depths, col("object_id") == col("node"), "left").selectExpr(
        "object_id", "int(if(node IS NULL, 0, length)) AS wave"
    )


def find_dependency_cycles(catalog: DataFrame) -> DataFrame:
    """Find dependency cycles (strongly connected components), each identified by its minimum object ID."""
    return graph.strong_components(build_dependency_edges(catalog, catalog)).toDF(
        "object_id", "cycle_id", "cycle_size"
    )


def find_dependency_clusters(
    catalog: DataFrame, shared_databases: Sequence[str]
) -> DataFrame:
    """Group objects into connected components of the dependency graph.

    Shared databases are excluded because they exist on every server and do not constrain a migration.
    """
    movable = catalog.filter(
        in_user_database() & ~matches_wildcard("database_name", *shared_databases)
    )
    components = graph.connected_components(
        build_dependency_edges(movable, movable)
    ).withColumnRenamed("node", "object_id")
    memberships = materialize(
        movable.join(components, "object_id", "left").selectExpr(
            "object_id",
            "lower(database_name) AS database",
            "coalesce(component, object_id) AS component",
        )
    )
    cluster_stats = memberships.groupBy("component").agg(
        F.min("object_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        count_distinct("database").alias("database_count"),
    )
    return lookup_join(memberships, cluster_stats, ["component"], "inner").select(
        "object_id", *cluster_stats.columns[1:]
    )


def find_unused_objects(catalog: DataFrame) -> DataFrame:
    """Find tables, views and functions that are unreachable from any procedure or trigger."""
    edges = materialize(build_dependency_edges(catalog, catalog))
    reachable = graph.find_reachable_nodes(
        edges,
        catalog.filter(has_type("*PROCEDURE", "*TRIGGER")).selectExpr(
            "object_id AS node"
        ),
    )
    dependent_counts = edges.groupBy(col("dst").alias("object_id")).agg(
        count("*").alias("direct_dependents")
    )
    return (
        catalog.filter(in_user_database() & has_type("USER_TABLE", "VIEW", "*FUNCTION"))
        .select("object_id", *OBJECT_NAME_COLUMNS, "type_desc")
        .join(reachable.toDF("object_id"), "object_id", "left_anti")
        .join(dependent_counts, "object_id", "left")
        .fillna({"direct_dependents": 0})
    )


def compute_criticality(
    catalog: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute PageRank over the dependency graph. Objects that much of the estate depends on score highest."""
    nodes = catalog.selectExpr("object_id AS node")
    return graph.page_rank(
        build_dependency_edges(catalog, catalog), nodes, iterations, damping
    ).toDF("object_id", "score")
