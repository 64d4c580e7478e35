"""Tests that the set operators avoid all-pairs expansion on skewed data: one very large basket or one very frequent item."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import array_distinct, collect_list, flatten, lit, sort_array

from ledgerline.operators.association import mine_association_rules
from ledgerline.operators.clustering import cluster_baskets
from ledgerline.operators.joins import salted_join
from ledgerline.operators.similarity import choose_bands, similar_sets
from tests.tables import get_rows_written

TEAM_COUNT = 1000
HOLDING_COUNT = TEAM_COUNT * 32 + 1


@pytest.fixture(scope="module")
def baskets(spark):
    """Return ten baskets per team, each with two team-specific items and one universal item, plus one basket of every item."""
    teams_df = spark.range(TEAM_COUNT * 10).selectExpr(
        "id AS holder", "array('a' || id div 10, 'b' || id div 10, 'everyone') AS items"
    )
    all_items_df = teams_df.agg(
        lit(-1), sort_array(array_distinct(flatten(collect_list("items"))))
    )
    return teams_df.union(all_items_df)


def test_association_rules_count_large_basket_without_enumerating_pairs(
    baskets, writes
):
    rules = mine_association_rules(
        baskets, min_support=11, min_confidence=0.9
    ).collect()
    # Seven rules per team: each team item implies the other and the universal item, and any two of the three imply the third.
    assert len(rules) == 7 * TEAM_COUNT and {rule.support for rule in rules} == {11}
    assert max(get_rows_written(writes)) <= HOLDING_COUNT


def test_clusters_by_team_without_cross_team_comparisons(baskets, writes):
    assignments = cluster_baskets(baskets, min_size=10).filter("holder >= 0").collect()
    assert (
        len({row.cluster for row in assignments})
        == len({(row.holder // 10, row.cluster) for row in assignments})
        == TEAM_COUNT
    )
    assert max(get_rows_written(writes)) <= HOLDING_COUNT


def test_similar_sets_pairs_only_items_of_same_team(baskets):
    elements_df = baskets.selectExpr("explode(items) AS set_id", "holder AS element")
    assert set(similar_sets(elements_df, 0.6, 5).collect()) == {
        (f"a{team}", f"b{team}", 11, 1.0) for team in range(TEAM_COUNT)
    }


@pytest.mark.parametrize("own_item", ["", ", 'own' || id"])
def test_clustering_finds_roles_distinguished_only_by_item_combination(spark, own_item):
    items_expr = f"array('dept' || id % 5, 'grade' || id % 3, 'site' || id % 4{own_item}) AS items"
    assignments = cluster_baskets(
        spark.range(1200).selectExpr("id AS holder", items_expr), min_size=10
    ).collect()
    assert (
        len({row.cluster for row in assignments})
        == len({(row.holder % 60, row.cluster) for row in assignments})
        == 60
    )


@pytest.mark.parametrize("threshold", [0.02, 0.5, 0.8, 0.95, 1.0])
def test_lsh_bands_bound_false_negative_rate_at_threshold(threshold):
    num_bands, rows_per_band = choose_bands(threshold, 1e-5, 256)
    assert (1 - threshold**rows_per_band) ** num_bands <= 1e-5


def test_similar_sets_finds_pairs_just_above_low_threshold(spark):
    sets_df = spark.range(200).selectExpr(
        "id AS set_id", "id div 2 * 100 + id % 2 * 10 AS first"
    )
    similar_pairs_df = similar_sets(
        sets_df.selectExpr("set_id", "explode(sequence(first, first + 19)) AS element"),
        0.3,
        5,
    )
    assert similar_pairs_df.count() >= 93


def test_salted_join_emits_each_match_once_for_skewed_key(spark):
    skewed_df = spark.range(3000).selectExpr("if(id < 2500, 0, id) AS key", "id AS a")
    replicated_df = spark.sql(
        "VALUES (0L, 1), (0L, 2), (2999L, 3), (7L, 4) AS copied(key, b)"
    )
    expected = [(0, a, b) for a in range(2500) for b in (1, 2)] + [(2999, 2999, 3)]
    assert (
        sorted(salted_join(skewed_df, replicated_df, ["key"], "a").collect())
        == expected
    )


def test_clusters_stay_cohesive_when_baskets_tie_between_centroids(spark):
    items_expr = ", ".join(
        f"concat('{prefix}', id div {4**position} % 4)"
        for position, prefix in enumerate("abcde")
    )
    baskets_by_cluster = defaultdict(list)
    for row in cluster_baskets(
        spark.range(1024).selectExpr("id", f"array({items_expr}) AS items"), 10
    ).collect():
        baskets_by_cluster[row.cluster].append(set(row["items"]))
    jaccard_scores = []
    for baskets in baskets_by_cluster.values():
        centroid = {
            item
            for item in set.union(*baskets)
            if 2 * sum(item in basket for basket in baskets) > len(baskets)
        }
        jaccard_scores += [
            len(basket & centroid) / len(basket | centroid) for basket in baskets
        ]
    assert (
        sum(jaccard_scores) / len(jaccard_scores) >= 0.6 - 1e-9
        and min(map(len, baskets_by_cluster.values())) >= 10
    )
