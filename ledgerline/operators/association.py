"""Association rule mining with antecedents of one or two items.

Spark's FP-growth has no maximum pattern length, so a few baskets sharing a large itemset would make it
enumerate every subset of that itemset. This module only counts pairs and triples.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_remove, col, count, explode, expr, size

from ledgerline.operators.joins import lookup_join, salted_join
from ledgerline.operators.ranking import latest_per_key
from ledgerline.sources.scratch import materialize


def mine_association_rules(
    baskets: DataFrame, min_support: int, min_confidence: float
) -> DataFrame:
    """Mine rules (`given`, `conclusion`, `support`, `confidence`) from baskets (`holder`, distinct `items`)."""

    def find_frequent_itemsets(df: DataFrame, *item_cols: str) -> DataFrame:
        return (
            df.groupBy(*item_cols)
            .agg(count("*").alias("support"))
            .filter(col("support") >= min_support)
        )

    basket_items = baskets.select(
        "holder", size("items").alias("width"), explode("items").alias("a")
    )
    frequent_items = find_frequent_itemsets(basket_items, "a")
    candidate_pairs = _generate_candidate_pairs(
        materialize(lookup_join(basket_items, frequent_items, ["a"], "inner")),
        min_support,
    )
    frequent_pairs = materialize(find_frequent_itemsets(candidate_pairs, "a", "b"))
    # Build each triple from two frequent pairs sharing its rarest item, which has the fewest co-occurring items.
    pruned_pairs = candidate_pairs.join(frequent_pairs, ["a", "b"], "left_semi")
    candidate_triples = salted_join(
        pruned_pairs, pruned_pairs.withColumnRenamed("b", "c"), ["holder", "a"], "b"
    ).filter("b < c")
    frequent_triples = find_frequent_itemsets(candidate_triples, "a", "b", "c")

    pair_itemsets = frequent_pairs.selectExpr(
        "sort_array(array(a, b)) AS items", "support"
    )
    candidate_rules = (
        pair_itemsets.union(
            frequent_triples.selectExpr("sort_array(array(a, b, c))", "support")
        )
        .withColumn("conclusion", explode("items"))
        .withColumn("given", array_remove("items", col("conclusion")))
    )
    antecedents = pair_itemsets.union(
        frequent_items.selectExpr("array(a)", "support")
    ).toDF("given", "given_support")
    return (
        candidate_rules.join(antecedents, "given")
        .select(
            "given",
            "conclusion",
            "support",
            expr("support / given_support AS confidence"),
        )
        .filter(col("confidence") >= min_confidence)
    )


def _generate_candidate_pairs(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return every occurrence (`holder`, `a`, `b`) of a potentially frequent pair, with the rarer item first.

    A frequent pair must occur outside the `min_support` - 1 largest baskets containing `a`. Those baskets could
    produce a very large number of pairs, so they are only checked against candidates generated from the other baskets.
    """
    largest_baskets = latest_per_key(
        basket_items, ["a"], ["width", "holder"], min_support - 1
    ).select("holder", "a")
    other_items = basket_items.selectExpr("holder", "a AS b", "support AS b_support")
    candidates = materialize(
        salted_join(
            other_items,
            basket_items.join(largest_baskets, ["holder", "a"], "left_anti"),
            ["holder"],
            "b",
        )
        .filter("support < b_support OR (support = b_support AND a < b)")
        .select("holder", "a", "b")
    )
    large_basket_pairs = largest_baskets.join(
        candidates.select("a", "b").distinct(), "a"
    ).join(other_items, ["holder", "b"], "left_semi")
    return candidates.unionByName(materialize(large_basket_pairs))
