"""Tests for graph algorithms: correctness against a Python breadth-first search, and iteration counts on long chains."""

import random
from collections import defaultdict
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from ledgerline.operators import graph
from ledgerline.operators.joins import MIN_BUCKET_SETTING, BucketedJoinSide
from ledgerline.sources.scratch import IntermediateStore
from tests.tables import to_multiset, get_physical_plan, get_rows_written


def make_graph_edges():
    """Build a graph with sparse random edges, chained cycles, a ladder-shaped DAG and a bidirectional path."""
    rng = random.Random(3)
    edges = {(rng.randrange(-40, 40), rng.randrange(-40, 40)) for _ in range(90)}
    for start in range(100, 115, 3):
        edges |= {
            (start, start + 1),
            (start + 1, start + 2),
            (start + 2, start),
            (start, start + 3),
        }
    edges |= {(node, node + step) for node in range(200, 208) for step in (1, 2)}
    edges |= {
        edge
        for node in range(300, 305)
        for edge in ((node, node + 1), (node + 1, node))
    }
    return {(src, dst) for src, dst in edges if src != dst}


def shortest_distances(edges):
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    distances = {}
    for start in {node for edge in edges for node in edge}:
        distances[start], frontier, hops = {}, {start}, 0
        while frontier:
            distances[start] |= dict.fromkeys(frontier, hops)
            frontier, hops = {
                dst for src in frontier for dst in successors[src]
            } - distances[start].keys(), hops + 1
    return distances


EDGES = make_graph_edges()
DISTANCES = shortest_distances(EDGES)
STRONG_COMPONENTS = {
    node: [other for other in DISTANCES[node] if node in DISTANCES[other]]
    for node in DISTANCES
}


@pytest.fixture(scope="module")
def edges(spark):
    return spark.createDataFrame(sorted(EDGES), "src long, dst long").coalesce(1)


def test_shortest_hops(edges):
    expected = [
        (src, dst, hops)
        for src in DISTANCES
        for dst, hops in DISTANCES[src].items()
        if hops
    ]
    assert to_multiset(graph.all_pairs_shortest_hops(edges)) == to_multiset(expected)


def test_longest_paths(edges):
    @cache
    def longest_path_length(node):
        if any(len(STRONG_COMPONENTS[other]) > 1 for other in DISTANCES[node]):
            return None
        return max(
            (1 + longest_path_length(dst) for src, dst in EDGES if src == node),
            default=0,
        )

    assert dict(graph.longest_paths(edges).collect()) == {
        src: longest_path_length(src) for src, _ in EDGES
    }


def test_strong_components(edges):
    expected = [
        (node, min(component), len(component))
        for node, component in STRONG_COMPONENTS.items()
        if len(component) > 1
    ]
    assert to_multiset(graph.strong_components(edges)) == to_multiset(expected)


def test_connected_components(edges):
    nodes_by_component = defaultdict(set)
    for node, component in graph.connected_components(edges).collect():
        nodes_by_component[component].add(node)
    undirected_distances = shortest_distances(
        EDGES | {(dst, src) for src, dst in EDGES}
    )
    assert set(map(frozenset, nodes_by_component.values())) == set(
        map(frozenset, undirected_distances.values())
    )


def test_find_reachable_nodes(spark, edges):
    result = graph.find_reachable_nodes(
        edges, spark.sql("SELECT explode(array(106L, 203L, 999L)) AS node")
    )
    assert sorted(row.node for row in result.collect()) == sorted(
        {*DISTANCES[106], *DISTANCES[203], 999}
    )


@pytest.mark.parametrize(
    ("search", "measure", "expected"),
    [
        (lambda cycle, chain: graph.longest_paths(chain), "max(length)", 299),
        (lambda cycle, chain: graph.all_pairs_shortest_hops(chain), "max(hops)", 299),
        (
            lambda cycle, chain: graph.connected_components(chain),
            "count(DISTINCT component)",
            1,
        ),
        (
            lambda cycle, chain: graph.find_reachable_nodes(
                chain, chain.selectExpr("min(src) AS node")
            ),
            "count(*)",
            300,
        ),
        (lambda cycle, chain: graph.strong_components(cycle), "min(size)", 300),
    ],
    ids=["longest", "shortest", "connected", "reachable", "strong"],
)
def test_long_chain_converges_in_sublinear_iterations(
    spark, writes, search, measure, expected
):
    cycle = spark.range(0, 300, numPartitions=1).selectExpr(
        "id AS src", "(id + 1) % 300 AS dst"
    )
    assert (
        search(cycle, cycle.filter("dst > 0")).selectExpr(measure).first()[0]
        == expected
    )
    assert len(writes) <= 30


def test_longest_paths_limits_intermediate_writes_on_ladder_graph(spark, writes):
    ladder = spark.range(0, 40, numPartitions=1).selectExpr(
        "id AS src", "explode(array(id + 1, id + 2)) AS dst"
    )
    assert dict(graph.longest_paths(ladder).collect()) == {
        node: 40 - node for node in range(40)
    }
    assert len(writes) <= 12 and sum(get_rows_written(writes)) <= 12 * 80


def test_bucketed_join_avoids_edge_shuffle_and_splits_skewed_key(spark, configure):
    configure({MIN_BUCKET_SETTING: "1", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    skewed_edges = spark.range(6000).selectExpr(
        "if(id % 2 = 0, 0, id % 500) AS src", "id AS dst"
    )
    scores = spark.range(400).selectExpr("id AS src", "id * 2 AS score")
    with IntermediateStore() as store:
        joined = BucketedJoinSide(skewed_edges, ["src"], "dst", store).join(
            scores, "left"
        )
        plan = get_physical_plan(joined)
        assert "Bucketed: true" in plan and plan.count(") Exchange") == 1
        assert to_multiset(joined) == to_multiset(
            skewed_edges.join(scores, "src", "left")
        )
        assert (
            max(
                row_count
                for _, row_count in joined.groupBy(spark_partition_id())
                .count()
                .collect()
            )
            < 1500
        )


def test_page_rank_is_independent_of_bucketing(edges, configure):
    nodes = edges.selectExpr("explode(array(src, dst)) AS node").distinct()
    skewed_edges = edges.union(
        nodes.filter("node != 100").selectExpr("100L", "node")
    ).distinct()
    baseline_ranks = to_multiset(graph.page_rank(skewed_edges, nodes, 2, 0.85))
    configure({MIN_BUCKET_SETTING: "1"})
    assert to_multiset(graph.page_rank(skewed_edges, nodes, 2, 0.85)) == baseline_ranks


@pytest.mark.parametrize(
    "search", [graph.longest_paths, graph.connected_components, graph.strong_components]
)
def test_scratch_directory_retains_at_most_one_row_per_node(spark, writes, search):
    edges = spark.sql(
        "SELECT * FROM VALUES (1L, 2L), (2, 1), (2, 3), (3, 4), (4, 3), (5, 6), (6, 7) AS t(src, dst)"
    )
    result_count = search(edges).count()
    remaining_files = [
        file for _, path in writes for file in Path(path).rglob("*.parquet")
    ]
    assert (
        0
        < result_count
        <= sum(pq.read_metadata(file).num_rows for file in remaining_files)
        <= 7
        < sum(get_rows_written(writes))
    )
