"""Graph algorithms over a DataFrame of distinct edges (`src`, `dst`) without self-loops.

Each iteration is checkpointed to shared storage, so lineage stays short and losing an executor costs one iteration. No
algorithm has a depth limit, and all except PageRank shortcut long chains instead of traversing them edge by edge.
Loop-invariant edges are bucketed to avoid repeated shuffles, and intermediates are deleted once no longer needed.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    max_by,
    min_by,
    some,
    struct,
    xxhash64,
)

from ledgerline.operators.joins import BucketedJoinSide, lookup_join
from ledgerline.sources.scratch import (
    IntermediateStore,
    materialize,
    materialize_with_metric,
)

_MIN_LABEL = -(2**63)
# Cap on path lengths, which double every iteration on a cycle. Acyclic paths never approach this value.
_INFINITY = 2**60
# Only shortcut nodes with at most this many open edges, which bounds the edge growth factor per iteration.
_LOW_DEGREE_THRESHOLD = 4


def all_pairs_shortest_hops(edges: DataFrame) -> DataFrame:
    """Return the minimum `hops` for every pair of distinct nodes where `dst` is reachable from `src`.

    A shortest path longer than r starts with a shortest path of exactly r, so each iteration doubles the search radius.
    Each source also gets a zero-hop prefix to itself, so a single join with the known paths yields both the longer
    candidates and the shorter paths that supersede them, and only for sources that are still active.
    """
    known_paths, frontier_size = materialize_with_metric(
        edges.select("src", "dst", lit(1).alias("hops")), F.count("*")
    )
    frontier, radius = known_paths, 1
    while frontier_size:
        boundary_paths = frontier.filter(col("hops") == radius).selectExpr(
            "src", "dst AS via", "hops AS first_hops"
        )
        prefixes = boundary_paths.union(
            boundary_paths.selectExpr("src", "src AS via", "0").distinct()
        )
        extended_paths = (
            prefixes.join(known_paths.withColumnRenamed("src", "via"), "via")
            .filter(col("src") != col("dst"))
            .groupBy("src", "dst")
            .agg(F.min(col("first_hops") + col("hops")).alias("hops"))
            .filter(col("hops") > radius)
        )
        radius *= 2
        frontier, frontier_size = materialize_with_metric(
            extended_paths, count_if(col("hops") == radius)
        )
        known_paths = known_paths.unionByName(frontier)
    return known_paths


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return the longest path `length` from each `node` with an outgoing edge, or null if it can reach a cycle.

    Each edge represents a path with a length: complete if `dst` is null, otherwise open. A node without open edges is
    resolved, so it is written once and removed from the working set. Nodes with few open edges are shortcut by
    extending their incoming edges with their paths, so chains and narrow ladder graphs are traversed by path doubling.
    """
    is_resolved = col("open_edges") == 0
    open_edges = F.count("dst").over(Window.partitionBy("src")).alias("open_edges")
    progress_metric = some(is_resolved) & some(col("dst").isNotNull())
    with IntermediateStore() as intermediates:
        paths, can_advance = intermediates.store_measuring(
            edges.select("src", "dst", expr("1L AS length"), open_edges)
        )
        resolved_batches = []
        while can_advance:
            previous_paths, extended_paths = paths, _advance_paths(
                reduce(DataFrame.union, resolved_batches[-1:], paths)
            ).select("*", open_edges)
            resolved, paths, can_advance = intermediates.store_apart(
                extended_paths, is_resolved, progress_metric
            )
            resolved_batches.append(intermediates.keep(resolved))
            intermediates.drop(previous_paths)
        unbounded_nodes = materialize(
            paths.selectExpr("src AS node", "CAST(NULL AS long) AS length").distinct()
        )
    return reduce(
        DataFrame.union,
        [resolved.select("src", "length") for resolved in resolved_batches],
        unbounded_nodes,
    )


def _advance_paths(paths: DataFrame) -> DataFrame:
    """Complete paths that end at a resolved node or a leaf, and extend those that end at a node with few open edges."""
    is_open = col("dst").isNotNull()
    targets = paths.selectExpr("src AS dst", "if(open_edges = 0, length, -1) AS rest")
    updated_paths = (
        lookup_join(paths.filter(is_open), targets.distinct(), ["dst"])
        .selectExpr(
            "src",
            "if(rest < 0, dst, NULL) AS dst",
            "length + greatest(rest, 0) AS length",
            "open_edges",
        )
        .union(paths.filter(~is_open & (col("open_edges") > 0)))
    )
    low_degree_paths = updated_paths.filter(
        col("open_edges") <= _LOW_DEGREE_THRESHOLD
    ).groupBy("src")
    shortcuts = low_degree_paths.agg(collect_list(struct("dst", "length"))).toDF(
        "dst", "onward"
    )
    return (
        lookup_join(updated_paths.filter(is_open), shortcuts, ["dst"])
        .withColumn(
            "step", expr("explode(coalesce(onward, array(struct(dst, 0L AS length))))")
        )
        .selectExpr(
            "src", "step.dst", f"least(length + step.length, {_INFINITY}) AS length"
        )
        .union(updated_paths.filter(~is_open).drop("open_edges"))
        .groupBy("src", "dst")
        .agg(F.max("length").alias("length"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a `component` label for each `node` with an edge, treating edges as undirected.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into a nearby node with a low
    hash, which shrinks the graph by a constant factor per iteration.
    """
    mappings = []
    with IntermediateStore() as intermediates:
        current_edges = intermediates.store(edges.select("src", "dst"))
        for seed in count():
            mappings.append(intermediates.store(_elect_leaders(current_edges, seed)))
            previous_edges = current_edges
            for endpoint in ("src", "dst"):
                current_edges = (
                    current_edges.join(mappings[-1].toDF(endpoint, "merged"), endpoint)
                    .drop(endpoint)
                    .withColumnRenamed("merged", endpoint)
                )
            current_edges = current_edges.filter("src != dst").selectExpr(
                "least(src, dst) AS src", "greatest(src, dst) AS dst"
            )
            current_edges, edge_count = intermediates.store_measuring(
                current_edges.distinct()
            )
            intermediates.drop(previous_edges)
            if not edge_count:
                return materialize(
                    reduce(_compose_component_mappings, reversed(mappings))
                )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to the `component` it is contracted into.

    Repeatedly following the minimum-hash neighbour quickly ends in a two-node cycle, so the leader is whichever
    of the nodes two and three hops away has the lower hash.
    """
    min_neighbours = (
        edges.selectExpr("stack(2, src, dst, dst, src) AS (node, neighbour)")
        .groupBy("node")
        .agg(expr(f"min_by(neighbour, xxhash64({seed}, neighbour))"))
    )
    walks = lookup_join(
        min_neighbours.toDF("node", "one"),
        min_neighbours.toDF("one", "two"),
        ["one"],
        "inner",
    )
    walks = lookup_join(walks, min_neighbours.toDF("two", "three"), ["two"], "inner")
    return walks.selectExpr(
        "node",
        f"if(xxhash64({seed}, two) < xxhash64({seed}, three), two, three) AS component",
    )


def _compose_component_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = lookup_join(earlier, later.toDF("component", "final"), ["component"])
    return joined.select("node", coalesce("final", "component").alias("component"))


def find_reachable_nodes(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return every `node` reachable from `roots` (`node`), including the roots themselves."""
    with IntermediateStore() as intermediates:
        # The first hop usually covers most of the graph, and edges into visited nodes can be pruned.
        visited = intermediates.store(
            edges.join(roots.toDF("src"), "src")
            .selectExpr("dst AS node")
            .union(roots)
            .distinct()
        )
        edges = intermediates.store(
            edges.join(visited.toDF("dst"), "dst", "left_anti").selectExpr(
                "0 AS lane", "src", "dst"
            )
        )
        is_reachable = col("label") == _MIN_LABEL
        seeds = visited.join(
            edges.selectExpr("src AS node", "lane"), "node"
        ).withColumn("label", lit(_MIN_LABEL))
        reachable = _propagate_labels(edges, seeds, is_reachable, intermediates).filter(
            is_reachable
        )
        return materialize(reachable.select("node").union(visited).distinct())


def strong_components(edges: DataFrame) -> DataFrame:
    """Return each `node` on a cycle with the minimum node (`component`) and `size` of its strongly connected component.

    Each node gets the minimum label among its ancestors and the minimum among its descendants. Nodes whose two labels
    match form complete components. Nodes that differ in either label cannot share a component, so the edges between
    them are dropped and the search repeats on the remaining graph.
    """
    with IntermediateStore() as intermediates:
        components = edges.select(
            col("src").alias("node"), xxhash64("src").alias("above")
        ).limit(0)
        edges, edge_count = _trim_edges(edges, intermediates)
        while edge_count:
            bidirectional_edges = edges.selectExpr("0 AS lane", "src", "dst").union(
                edges.selectExpr("1", "dst", "src")
            )
            labels = _propagate_labels(
                bidirectional_edges, None, lit(True), intermediates
            )
            label_pairs = labels.groupBy("node").agg(
                min_by("label", "lane").alias("above"),
                max_by("label", "lane").alias("below"),
            )
            labels_match = expr("above = below")
            resolved, unresolved, unresolved_count = intermediates.store_apart(
                label_pairs, labels_match, count_if(~labels_match)
            )
            components, obsolete = components.union(
                intermediates.keep(resolved).select("node", "above")
            ), (edges, labels, unresolved)
            if not unresolved_count:
                break
            same_label_edges = lookup_join(
                edges, unresolved.withColumnRenamed("node", "src"), ["src"], "inner"
            )
            same_label_edges = same_label_edges.join(
                unresolved.withColumnRenamed("node", "dst"), ["dst", "above", "below"]
            )
            edges, edge_count = _trim_edges(
                same_label_edges.select("src", "dst"), intermediates
            )
            intermediates.drop(*obsolete)
    sizes = components.groupBy("above").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(components, sizes.filter("size > 1"), ["above"], "inner").select(
        "node", "component", "size"
    )


def _trim_edges(
    edges: DataFrame, intermediates: IntermediateStore
) -> tuple[DataFrame, int]:
    """Drop edges from source nodes or into sink nodes, repeating while each pass at least halves the edge count."""
    edges, edge_count = intermediates.store_measuring(edges)
    previous_count = 2 * edge_count
    while 0 < edge_count <= previous_count / 2:
        trimmed = lookup_join(
            edges, edges.selectExpr("dst AS src").distinct(), ["src"], "left_semi"
        )
        trimmed = lookup_join(
            trimmed, edges.selectExpr("src AS dst").distinct(), ["dst"], "left_semi"
        )
        previous_edges, previous_count = edges, edge_count
        edges, edge_count = intermediates.store_measuring(trimmed.select("src", "dst"))
        intermediates.drop(previous_edges)
    return edges, edge_count


def _propagate_labels(
    edges: DataFrame,
    seeds: DataFrame | None,
    convergence_filter: Column,
    intermediates: IntermediateStore,
) -> DataFrame:
    """Assign each (`lane`, `node`) the minimum `label` among itself and its ancestors.

    Iterates until no row matching `convergence_filter` changes. A node's own label is its hash, which is one-to-one
    on 64-bit IDs. A label therefore identifies an ancestor whose current label can be adopted directly. This pointer
    jumping traverses a chain in a logarithmic number of iterations.
    """
    candidate_labels = edges.selectExpr(
        "lane",
        "stack(2, src, xxhash64(src), dst, least(xxhash64(src), xxhash64(dst))) AS (node, label)",
    )
    candidate_labels = (
        candidate_labels if seeds is None else candidate_labels.unionByName(seeds)
    )
    labels = intermediates.store(
        candidate_labels.groupBy("lane", "node").agg(F.min("label").alias("label"))
    )
    adjacency = edges.selectExpr("lane", "xxhash64(src) AS origin", "dst AS node")
    adjacency = BucketedJoinSide(adjacency, ["lane", "origin"], "node", intermediates)
    changed = True
    is_changed = convergence_filter & (col("label") != col("before"))
    while changed:
        origin_labels = labels.selectExpr("lane", "xxhash64(node) AS origin", "label")
        ancestor_labels = labels.selectExpr("lane", "label AS origin", "node").join(
            origin_labels, ["lane", "origin"]
        )
        updated_labels = (
            adjacency.join(origin_labels)
            .unionByName(ancestor_labels)
            .unionByName(
                labels.withColumn("before", col("label")), allowMissingColumns=True
            )
            .groupBy("lane", "node")
            .agg(F.min("label").alias("label"), F.min("before").alias("before"))
        )
        previous_labels = labels
        labels, changed = intermediates.store_measuring(
            updated_labels, count_if(is_changed)
        )
        intermediates.drop(previous_labels)
    adjacency.drop()
    return labels


def page_rank(
    edges: DataFrame, nodes: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank `score` of each `node` over a fixed number of iterations.

    Dangling nodes distribute their score to all nodes. Scores sum to 1, so any mass that does not flow along an edge
    is shared uniformly as a base score. Only the inflow is stored.
    """
    node_count = max(nodes.count(), 1)
    with IntermediateStore() as intermediates:
        edges = intermediates.store(
            lookup_join(
                edges,
                edges.groupBy("src").agg(F.count("*").alias("degree")),
                ["src"],
                "inner",
            )
        )
        adjacency = BucketedJoinSide(edges, ["src"], "dst", intermediates)
        intermediates.drop(edges)
        inflow = intermediates.store(
            nodes.select("node", lit(0.0).alias("inflow")).limit(0)
        )
        base_score = 1 / node_count
        for _ in range(iterations):
            contribution = (coalesce("inflow", lit(0.0)) + base_score) / col("degree")
            edges_with_inflow = adjacency.join(
                inflow.withColumnRenamed("node", "src"), "left"
            )
            updated_inflow = edges_with_inflow.groupBy(col("dst").alias("node")).agg(
                (F.sum(contribution) * damping).alias("inflow")
            )
            previous_inflow = inflow
            inflow, total_inflow = intermediates.store_measuring(
                updated_inflow, F.sum("inflow")
            )
            intermediates.drop(previous_inflow)
            base_score = (1 - (total_inflow or 0.0)) / node_count
        intermediates.keep(inflow)
    return nodes.join(inflow, "node", "left").select(
        "node", (coalesce("inflow", lit(0.0)) + base_score).alias("score")
    )
