"""Entry points for the directory jobs. Each reads `directory_accounts` from `data_dir` and returns its result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, monotonically_increasing_id, size

from ledgerline.operators.association import mine_association_rules
from ledgerline.operators.similarity import similar_sets
from ledgerline.plans.directory import accounts, roles
from ledgerline.sources.database import Database
from ledgerline.sources.inputs import read_input, read_json_export
from ledgerline.sources.scratch import materialize
from ledgerline.sources.tables import Table


def directory_membership_load(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    json_export: str | None = None,
    url: str | None = None,
) -> DataFrame:
    """Fully reload people's direct group memberships from the input table or a JSON export under `data_dir`.

    If a JDBC `url` is given, also reload the `directory_memberships` table in that database.
    """
    if json_export is None:
        accounts_df = _read_accounts(spark, data_dir)
    else:
        accounts_df = read_json_export(
            spark, f"{data_dir}/{json_export}", "directory_accounts"
        )
    table = Table(spark, target)
    table.reload(accounts.get_direct_memberships(accounts_df))
    if url:
        Database(spark, url).replace(
            table.read(), "directory_memberships", keep_definition=True
        )
    return table.read()


def directory_access_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active, disabled and service accounts and the nested groups in each group."""
    return accounts.count_group_members(_read_accounts(spark, data_dir))


def nested_group_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's effective (direct and inherited) group memberships."""
    return accounts.resolve_effective_memberships(_read_accounts(spark, data_dir))


def similar_access_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    min_similarity: float = 0.6,
    min_users: int = 5,
) -> DataFrame:
    """Find pairs of groups with nearly the same users, as candidates for merging."""
    user_groups = _load_encoded_user_groups(spark, data_dir)
    elements = user_groups.select(
        explode("items").alias("set_id"), col("holder").alias("element")
    )
    return similar_sets(elements, min_similarity, min_users).toDF(
        "group_a", "group_b", "shared_users", "similarity"
    )


def group_association_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: int = 10,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Mine association rules where membership in one or two groups strongly predicts membership in another."""
    rules = mine_association_rules(
        _load_encoded_user_groups(spark, data_dir), min_support, min_confidence
    )
    return rules.selectExpr(
        "given[0] AS if_group_a",
        "get(given, 1) AS if_group_b",
        "conclusion AS then_group",
        "support",
        "confidence",
    )


def access_role_clusters(
    spark: SparkSession, data_dir: str, *, core_table: str | None = None
) -> DataFrame:
    """Cluster users with similar groups into roles, and write each role's core groups to `core_table`."""
    users = roles.assign_roles(_read_accounts(spark, data_dir))
    Table(spark, core_table).replace(roles.get_role_core_groups(users))
    return users.select("user_dn", size("groups").alias("group_count"), "role_id")


def excess_access_outliers(
    spark: SparkSession, data_dir: str, *, rare_share: float = 0.1
) -> DataFrame:
    """Rank users by the memberships that are rare among their peers, most likely excess access first."""
    return roles.rank_excess_access(
        roles.assign_roles(_read_accounts(spark, data_dir)), rare_share
    )


def _load_encoded_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `get_user_groups` with numeric IDs replacing the long user DNs, materialized to keep the IDs stable."""
    user_groups = accounts.get_user_groups(_read_accounts(spark, data_dir))
    return materialize(user_groups.withColumn("holder", monotonically_increasing_id()))


def _read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "directory_accounts")
