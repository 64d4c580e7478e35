"""Helpers for the catalog of deployed objects. All name matching is case-insensitive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, lower

from ledgerline.functions.names import matches_wildcard, lowercase_columns
from ledgerline.operators.joins import flag_matches

# Databases up to and including this ID are system databases.
MAX_SYSTEM_DATABASE_ID = 4
DEFAULT_SCHEMA = "dbo"
SYSTEM_SCHEMA = "sys"
OBJECT_NAME_COLUMNS = ("database_name", "schema_name", "object_name")


def in_user_database() -> Column:
    """Return whether an object is in a non-system database."""
    return col("database_id") > MAX_SYSTEM_DATABASE_ID


def has_type(*patterns: str) -> Column:
    """Return whether an object's `type_desc` matches any of the shell-style patterns."""
    return matches_wildcard("type_desc", *patterns)


def lowercase_catalog_names(catalog: DataFrame) -> DataFrame:
    """Lowercase the catalog's database, schema and object names."""
    return lowercase_columns(catalog, *OBJECT_NAME_COLUMNS)


def extract_references(catalog: DataFrame) -> DataFrame:
    """Return one row per reference in an object's code, lowercased and with defaults for a missing database or schema.

    `object_id` and `own_database` describe the referencing object; `ref_server` and `OBJECT_NAME_COLUMNS` describe
    the referenced object.
    """
    return (
        catalog.select(
            "object_id", lower("database_name").alias("own_database"), inline("refs")
        )
        .filter("ref_object IS NOT NULL")
        .selectExpr(
            "object_id",
            "own_database",
            "lower(ref_server) AS ref_server",
            "coalesce(lower(ref_database), own_database) AS database_name",
            f"coalesce(lower(ref_schema), '{DEFAULT_SCHEMA}') AS schema_name",
            "lower(ref_object) AS object_name",
        )
    )


def build_dependency_edges(sources: DataFrame, targets: DataFrame) -> DataFrame:
    """Return distinct ID pairs where an object in `sources` (`src`) references a different one in `targets` (`dst`)."""
    references = (
        extract_references(sources)
        .filter("ref_server IS NULL")
        .select(*OBJECT_NAME_COLUMNS, col("object_id").alias("src"))
    )
    target_lookup = lowercase_catalog_names(targets).select(
        *OBJECT_NAME_COLUMNS, col("object_id").alias("dst")
    )
    return (
        references.join(target_lookup, list(OBJECT_NAME_COLUMNS))
        .filter("src != dst")
        .select("src", "dst")
        .distinct()
    )


def flag_known_containers(object_names: DataFrame, catalog: DataFrame) -> DataFrame:
    """Flag whether the catalog has any object in each row's database (`database_known`) and schema (`schema_known`).

    The names in `object_names` must already be lowercase.
    """
    normalized_catalog = lowercase_catalog_names(catalog)
    object_names = flag_matches(
        object_names, normalized_catalog, OBJECT_NAME_COLUMNS[:1], "database_known"
    )
    return flag_matches(
        object_names, normalized_catalog, OBJECT_NAME_COLUMNS[:2], "schema_known"
    )
