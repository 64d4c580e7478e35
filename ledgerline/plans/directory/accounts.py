"""Directory accounts and their direct and nested groups. Rows with the same `dn` are duplicates and count once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    col,
    count_if,
    explode,
    size,
    sort_array,
    transform,
    when,
)

from ledgerline.functions.codes import has_bit
from ledgerline.functions.names import dn_component
from ledgerline.operators.graph import all_pairs_shortest_hops

# Values of `account_type`.
USER_ACCOUNT_TYPE = 805306368
GROUP_ACCOUNT_TYPE = 268435456
# Bit flags in `control_flags`. The "password never expires" flag identifies a service account.
DISABLED_FLAG = 2
SERVICE_ACCOUNT_FLAG = 65536
# The organizational unit (OU) that offboarded users' accounts are moved to.
DISABLED_USERS_OU = "OU=Disabled Users"


def is_user() -> Column:
    """Check whether an account is a user account, for either a person or a service."""
    return col("account_type") == USER_ACCOUNT_TYPE


def is_person() -> Column:
    """Check whether an account is a user account other than a service account."""
    return is_user() & ~has_bit("control_flags", SERVICE_ACCOUNT_FLAG)


def get_user_groups(accounts: DataFrame) -> DataFrame:
    """Return the sorted, distinct groups (`items`) of each user (`holder`) with at least one group."""
    user_groups = accounts.filter(is_user()).select(
        col("dn").alias("holder"), sort_array(_distinct_groups()).alias("items")
    )
    return user_groups.filter(size("items") > 0).distinct()


def get_direct_memberships(accounts: DataFrame) -> DataFrame:
    """Return one row per person and direct group, by short name. Offboarded users without groups get their OU instead."""
    dn = col("dn")
    group_names = when(
        size("member_of") > 0,
        transform("member_of", lambda group: dn_component(group, 0)),
    ).when(dn.contains(DISABLED_USERS_OU), array(dn_component(dn, 1)))
    return (
        accounts.filter(is_person() & (col("user_id") != ""))
        .select(dn, "user_id", group_names.alias("names"))
        .distinct()
        .select("user_id", explode(array_compact("names")).alias("group_name"))
    )


def resolve_effective_memberships(accounts: DataFrame) -> DataFrame:
    """Return each person's direct and inherited group memberships, with the minimum nesting depth.

    The transitive closure is computed only over the groups, which are few, and then joined to the people once.
    """
    group_edges = (
        _explode_memberships(accounts.filter(col("account_type") == GROUP_ACCOUNT_TYPE))
        .toDF("src", "dst")
        .filter("src != dst")
    )
    direct = _explode_memberships(accounts.filter(is_person())).toDF("user_dn", "src")
    inherited = direct.join(
        all_pairs_shortest_hops(group_edges.distinct()), "src"
    ).selectExpr("user_dn", "dst", "hops + 1")
    return (
        direct.selectExpr("user_dn", "src AS group_dn", "1 AS depth")
        .union(inherited)
        .groupBy("user_dn", "group_dn")
        .agg(F.min("depth").alias("depth"))
    )


def count_group_members(accounts: DataFrame) -> DataFrame:
    """Count each group's direct members by type, including groups that are empty or have no account record."""
    is_group = col("account_type") == GROUP_ACCOUNT_TYPE
    member_type = (
        when(is_group, "nested_groups")
        .when(~is_user(), "others")
        .when(has_bit("control_flags", DISABLED_FLAG), "disabled_users")
        .when(has_bit("control_flags", SERVICE_ACCOUNT_FLAG), "service_users")
        .otherwise("active_users")
    )
    deduplicated = accounts.select(
        "dn", member_type.alias("kind"), _distinct_groups().alias("groups")
    ).distinct()
    memberships = deduplicated.select(explode("groups").alias("group_dn"), "kind")
    reported_types = (
        "active_users",
        "disabled_users",
        "service_users",
        "nested_groups",
    )
    return (
        memberships.union(accounts.filter(is_group).selectExpr("dn", "'itself'"))
        .groupBy("group_dn")
        .agg(
            bool_or(col("kind") == "itself").alias("known"),
            *[count_if(col("kind") == name).alias(name) for name in reported_types],
        )
    )


def _distinct_groups() -> Column:
    return array_distinct(array_compact("member_of"))


def _explode_memberships(accounts: DataFrame) -> DataFrame:
    return accounts.select("dn", explode(_distinct_groups()))
