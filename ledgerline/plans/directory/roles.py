"""Role mining and peer group outlier detection based on group memberships."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    log2,
    min_by,
    struct,
    when,
)

from ledgerline.functions.names import dn_parent
from ledgerline.operators.clustering import cluster_baskets
from ledgerline.operators.joins import lookup_join
from ledgerline.operators.timeline import Timeline, row_number
from ledgerline.plans.directory.accounts import get_user_groups
from ledgerline.sources.scratch import materialize

MIN_ROLE_USERS = 10


def assign_roles(accounts: DataFrame) -> DataFrame:
    """Cluster users with at least one group into roles, returning `user_dn`, `groups` and `role_id` (0 if none fits)."""
    clustered = cluster_baskets(materialize(get_user_groups(accounts)), MIN_ROLE_USERS)
    return materialize(
        clustered.selectExpr(
            "holder AS user_dn", "items AS groups", "cluster AS role_id"
        )
    )


def get_role_core_groups(users: DataFrame) -> DataFrame:
    """Return the groups that more than half of each role's users belong to."""
    return (
        _count_peer_memberships(users, "role_id")
        .filter("2 * holders > peers")
        .withColumnRenamed("peers", "users")
    )


def rank_excess_access(users: DataFrame, rare_share: float) -> DataFrame:
    """Rank users for access review by the memberships that are rare among their peers.

    Each user has two peer groups: their organizational unit and their role. A membership is rare only if less than
    `rare_share` of the other users have it in both. Each rare membership adds its surprisal, in bits, to the score.
    """
    users = users.withColumn("unit", dn_parent(col("user_dn")))
    memberships = users.select(
        "user_dn", "unit", "role_id", explode("groups").alias("group_dn")
    )
    for peer_key in ("unit", "role_id"):
        # Leave the user out and add a pseudocount of 0.5, so users with few peers are not flagged without evidence.
        shares = _count_peer_memberships(users, peer_key).selectExpr(
            peer_key, "group_dn", f"(holders - 0.5D) / peers AS {peer_key}_share"
        )
        memberships = lookup_join(memberships, shares, [peer_key, "group_dn"], "inner")
    max_share = greatest("unit_share", "role_id_share")
    is_rare = max_share < rare_share
    scored = memberships.groupBy("user_dn", "unit", "role_id").agg(
        count("*").alias("group_count"),
        count_if(is_rare).alias("rare_groups"),
        min_by("group_dn", when(is_rare, struct(max_share, "group_dn"))).alias(
            "rarest_group"
        ),
        F.round(F.sum(when(is_rare, -log2(max_share)).otherwise(0.0)), 3).alias(
            "score"
        ),
    )
    review_queue = materialize(scored.withColumn("priority", 0 - col("score")))
    ranked = Timeline.fit(review_queue, [], ["priority", "user_dn"]).scan(
        review_queue, review_rank=row_number()
    )
    return ranked.select("review_rank", *scored.columns)


def _count_peer_memberships(users: DataFrame, peer_key: str) -> DataFrame:
    """Count the members (`holders`) per `peer_key` and directory group, along with the peer group's size (`peers`)."""
    memberships = users.select(peer_key, explode("groups").alias("group_dn"))
    member_counts = memberships.groupBy(peer_key, "group_dn").agg(
        count("*").alias("holders")
    )
    return lookup_join(
        member_counts,
        users.groupBy(peer_key).agg(count("*").alias("peers")),
        [peer_key],
        "inner",
    )
