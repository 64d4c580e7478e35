"""Static analysis of SQL source files: coding rule checks and object references."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, lower, when

from ledgerline.functions import sql_text
from ledgerline.functions.codes import to_yn_flag
from ledgerline.functions.paths import MANIFEST_SUFFIX, SQL_SUFFIX, has_suffix, stem
from ledgerline.operators.joins import flag_matches
from ledgerline.operators.text_search import find_contained_names
from ledgerline.plans.estate.catalog import OBJECT_NAME_COLUMNS, lowercase_catalog_names
from ledgerline.plans.estate.source_tree import (
    filter_audited_files,
    object_type_for_folder,
)

# Code should write to the log table through the procedure, not directly.
LOG_TABLE = "RunLog"
LOG_PROCEDURE = "WriteLog"


def audit_sources(
    files: DataFrame, log_table: str = LOG_TABLE, log_procedure: str = LOG_PROCEDURE
) -> DataFrame:
    """Compute seven rule flags per audited file: Y or N if the rule applies to its object type, otherwise null.

    If `files` has a `root` column, manifests are matched by root so that projects with the same name stay separate.
    """
    files = files.withColumn(
        "scope", lower("root" if "root" in files.columns else "project")
    )
    audited_files = filter_audited_files(files, "scope").withColumns(
        {
            "object_type": object_type_for_folder("folder"),
            "name": lower(stem("file_name")),
        }
    )
    manifests = files.filter(has_suffix("path", MANIFEST_SUFFIX)).selectExpr(
        "scope", "lower(coalesce(content, '')) AS text", "true AS origin"
    )
    code = col("code")
    object_type = col("object_type")

    def flag_if_routine(condition: Column) -> Column:
        return when(object_type.isin("FUNCTION", "PROCEDURE"), to_yn_flag(condition))

    rules = {
        "select_star": when(
            object_type.isin("FUNCTION", "PROCEDURE", "VIEW"),
            to_yn_flag(sql_text.has_select_star(code)),
        ),
        "deleted_star": flag_if_routine(code.contains("deleted.*")),
        "bare_insert": flag_if_routine(sql_text.has_insert_without_columns(code)),
        "uses_log_table": flag_if_routine(code.contains(log_table.lower())),
        "uses_log_procedure": flag_if_routine(code.contains(log_procedure.lower())),
    }
    has_declaration = sql_text.declares_object(
        code, object_type, col("schema_name"), col("name")
    )
    # Compute the flags before the join to avoid shuffling file content.
    flagged_files = audited_files.withColumn(
        "code", sql_text.normalize_sql("content")
    ).withColumns({"meets_syntax": to_yn_flag(has_declaration), **rules})
    with_manifest_flag = flag_matches(
        flagged_files,
        find_contained_names(audited_files, manifests, ["scope"]),
        ["scope", "name"],
        "listed",
    )
    return with_manifest_flag.withColumn(
        "in_manifest", to_yn_flag(col("listed"))
    ).select(
        "project",
        "path",
        "file_name",
        "folder",
        "schema_name",
        "object_type",
        "meets_syntax",
        "in_manifest",
        *rules
    )


def strip_sql_comments(files: DataFrame) -> DataFrame:
    """Return each SQL file's text with comments masked, along with its comment count."""
    return files.filter(has_suffix("path", SQL_SUFFIX)).select(
        "project",
        "path",
        sql_text.mask_comments("content").alias("code"),
        sql_text.comment_count("content").alias("comment_count"),
    )


def count_cross_database_references(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count cross-database references per file and object, ignoring comments, and flag the deployed objects."""
    # Lowercase names only after extraction, since lowercasing can expand a letter into a letter and a combining mark.
    qualified_names = sql_text.extract_qualified_names(
        sql_text.mask_comments("content")
    )
    reference_counts = (
        files.filter(has_suffix("path", SQL_SUFFIX) & col("content").contains("[$("))
        .select("project", "path", explode(qualified_names).alias("name"))
        .withColumns(
            dict(
                zip(
                    OBJECT_NAME_COLUMNS,
                    map(lower, sql_text.split_qualified_name(col("name"))),
                    strict=True,
                )
            )
        )
        .groupBy("project", "path", *OBJECT_NAME_COLUMNS)
        .agg(count("*").alias("mentions"))
    )
    return flag_matches(
        reference_counts,
        lowercase_catalog_names(catalog),
        OBJECT_NAME_COLUMNS,
        "deployed",
    ).select(*reference_counts.columns, "deployed")
