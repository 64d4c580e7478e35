"""Look up column definitions and detect schema drift across a project's databases."""

from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    inline,
    lit,
    lower,
    size,
    struct,
    transform,
    when,
)

from ledgerline.functions.names import split_list, lowercase_columns
from ledgerline.operators.joins import flag_matches, lookup_join
from ledgerline.plans.estate.catalog import (
    DEFAULT_SCHEMA,
    OBJECT_NAME_COLUMNS,
    flag_known_containers,
    lowercase_catalog_names,
    has_type,
    in_user_database,
)


class RequestState(IntEnum):
    """Validation result for a request: valid, or the first check that failed."""

    VALID = 0
    UNKNOWN_DATABASE = 1
    UNKNOWN_SCHEMA = 2
    UNKNOWN_TABLE = 3
    UNKNOWN_COLUMN = 4


def validate_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each request's `RequestState` and the offending name in its original case.

    The table check accepts any schema in the database, but columns are looked up only in the requested schema.
    """
    objects = catalog.filter(in_user_database())
    tables = lowercase_catalog_names(objects.filter(has_type("USER_TABLE")))
    columns = tables.select(
        *OBJECT_NAME_COLUMNS,
        explode(_lowercase_names("table_columns.column_name")).alias("column")
    )
    columns = columns.groupBy(*OBJECT_NAME_COLUMNS).agg(
        collect_set("column").alias("columns")
    )

    flagged_requests = flag_known_containers(_parse_requests(requests), objects)
    flagged_requests = flag_matches(
        flagged_requests, tables, ["database_name", "object_name"], "table_known"
    )
    known_columns = coalesce("columns", array())
    unknown_column = get(
        F.filter("listed", lambda name: ~array_contains(known_columns, lower(name))), 0
    )

    def build_result(state: RequestState, name: Column) -> Column:
        return struct(lit(state.value).alias("state"), name.alias("offending_name"))

    result = (
        when(
            ~col("database_known"),
            build_result(RequestState.UNKNOWN_DATABASE, col("asked.database_name")),
        )
        .when(
            ~col("schema_known"),
            build_result(RequestState.UNKNOWN_SCHEMA, col("asked.schema_name")),
        )
        .when(
            ~col("table_known"),
            build_result(RequestState.UNKNOWN_TABLE, col("asked.object_name")),
        )
        .when(
            unknown_column.isNotNull(),
            build_result(RequestState.UNKNOWN_COLUMN, unknown_column),
        )
        .otherwise(build_result(RequestState.VALID, lit(None)))
    )
    return (
        lookup_join(flagged_requests, columns, OBJECT_NAME_COLUMNS)
        .withColumn("outcome", result)
        .select("request_id", "outcome.*")
    )


def get_requested_columns(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the type, size and nullability of the requested columns, skipping tables that lack any of them."""
    tables = catalog.filter(in_user_database() & has_type("USER_TABLE"))
    tables = lowercase_catalog_names(
        tables.select(
            *OBJECT_NAME_COLUMNS,
            col("object_name").alias("table_name"),
            "table_columns"
        )
    )
    requested_names = col("wanted")
    missing_names = array_except(
        requested_names, _lowercase_names("table_columns.column_name")
    )
    matched_columns = F.filter(
        "table_columns",
        lambda column: array_contains(requested_names, lower(column["column_name"])),
    )
    output_columns = when(requested_names.isNull(), col("table_columns")).when(
        size(missing_names) == 0, matched_columns
    )
    return (
        _parse_requests(requests)
        .withColumn("wanted", _lowercase_names("listed"))
        .join(tables, list(OBJECT_NAME_COLUMNS))
        .select("request_id", "table_name", inline(output_columns))
        .selectExpr(
            "request_id",
            "table_name",
            "column_name",
            "upper(type_name) AS type_name",
            "max_length AS size",
            "precision",
            "scale",
            "if(is_nullable, 'NULL', 'NOT NULL') AS nullable",
        )
    )


def find_drifted_columns(catalog: DataFrame) -> DataFrame:
    """Find columns that are missing or defined differently in some deployed copies of a project's table."""
    table_key = ("project", "schema_name", "table_name")
    tables = catalog.filter(has_type("USER_TABLE") & col("project").isNotNull())
    tables = lowercase_columns(
        tables.withColumnRenamed("object_name", "table_name"), *table_key
    )
    definition_count = count_distinct(
        struct(lower("type_name"), "max_length", "precision", "scale", "is_nullable")
    )
    column_stats = (
        tables.select(*table_key, "object_id", inline("table_columns"))
        .filter("column_name IS NOT NULL")
        .groupBy(*table_key, lower("column_name").alias("column_name"))
        .agg(
            count_distinct("object_id").alias("copies_with_column"),
            definition_count.alias("definitions"),
        )
    )
    return (
        lookup_join(
            column_stats,
            tables.groupBy(*table_key).agg(count("*").alias("copies")),
            table_key,
            "inner",
        )
        .filter("copies_with_column < copies OR definitions > 1")
        .select(
            *table_key, "column_name", "copies", "copies_with_column", "definitions"
        )
    )


def _parse_requests(requests: DataFrame) -> DataFrame:
    """Lowercase the requested names, keeping the originals in `asked`, and parse the column list.

    `listed` holds the requested column names, or null if all columns are requested.
    """
    parsed = requests.select(
        "request_id",
        "database_name",
        coalesce("schema_name", lit(DEFAULT_SCHEMA)).alias("schema_name"),
        col("table_name").alias("object_name"),
        when(lower("column_list") != "all", split_list("column_list")).alias("listed"),
    )
    return lowercase_catalog_names(
        parsed.withColumn("asked", struct(*OBJECT_NAME_COLUMNS))
    )


def _lowercase_names(array_column: str) -> Column:
    return transform(array_column, lambda name: lower(name))
