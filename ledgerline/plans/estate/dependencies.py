"""Direct references between objects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    lower,
    spark_partition_id,
    when,
)

from ledgerline.functions.names import (
    matches_selector,
    parse_selector_names,
    split_list,
)
from ledgerline.operators.joins import lookup_join, salted_join
from ledgerline.operators.patterns import PatternIndex
from ledgerline.plans.estate.catalog import (
    OBJECT_NAME_COLUMNS,
    flag_known_containers,
    lowercase_catalog_names,
    in_user_database,
    extract_references,
)


def resolve_database_selectors(requests: DataFrame, databases: DataFrame) -> DataFrame:
    """Return each lowercase `database` in `databases` that matches any request's `database_name` selector."""
    literal_names = parse_selector_names(col("database_name"))
    exact_matches = databases.join(
        requests.select(explode(literal_names).alias("database")),
        "database",
        "left_semi",
    )
    index = PatternIndex.of(
        databases,
        requests.filter(literal_names.isNull()).select(
            _selector_to_pattern("database_name")
        ),
    )
    return exact_matches.union(index.matches().select("value")).distinct()


def find_requested_dependents(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find references from each request's selected databases to any name in its `object_list`.

    Selectors are resolved to (name, database) pairs first: a pattern is tested only against databases that reference
    the name and share the pattern's index key. The join with the references then produces only output rows, and the
    composite join key reduces skew by spreading a frequently referenced name across its databases.
    """
    refs = (
        catalog.filter(in_user_database())
        .select(*OBJECT_NAME_COLUMNS, inline("refs"))
        .withColumns({"name": lower("ref_object"), "database": lower("database_name")})
    )
    selector = col("selector")
    requested_names = requests.select(
        "request_id",
        col("database_name").alias("selector"),
        explode(array_distinct(split_list(lower("object_list")))).alias("name"),
    )
    literal_targets = requested_names.select(
        "request_id", "name", explode(parse_selector_names(selector)).alias("database")
    )
    wildcard_requests = requested_names.filter(
        parse_selector_names(selector).isNull()
    ).withColumn("pattern", _selector_to_pattern("selector"))
    index = PatternIndex.of(
        catalog.select(lower("database_name")), wildcard_requests.select("pattern")
    )
    referencing_databases = (
        refs.select("name", "database")
        .distinct()
        .join(index.names, col("database") == col("value"))
    )
    patterns = lookup_join(
        wildcard_requests.select("name", "pattern").distinct(),
        index.patterns,
        ["pattern"],
        "inner",
    )
    matches = referencing_databases.join(patterns, ["name", "key"]).filter(
        matches_selector(col("database"), col("pattern"))
    )
    targets = literal_targets.unionByName(
        wildcard_requests.join(matches, ["name", "pattern"]).select(
            *literal_targets.columns
        )
    )
    return (
        targets.join(refs, ["name", "database"])
        .selectExpr(
            "request_id",
            "database_name AS referencing_database",
            "schema_name AS referencing_schema",
            "object_name AS referencing_object",
            "ref_server AS referenced_server",
            "coalesce(ref_database, database_name) AS referenced_database",
            "ref_schema AS referenced_schema",
            "ref_object AS referenced_object",
        )
        .orderBy(
            "request_id",
            *map(
                lower,
                ("referencing_database", "referencing_schema", "referencing_object"),
            ),
        )
    )


def find_dangling_references(catalog: DataFrame) -> DataFrame:
    """Find same-server references to objects missing from the catalog, with the first unresolved part of each name."""
    local_refs = (
        extract_references(catalog.filter(in_user_database()))
        .filter("ref_server IS NULL")
        .select("object_id", *OBJECT_NAME_COLUMNS)
    )
    unresolved_names = (
        local_refs.select(*OBJECT_NAME_COLUMNS)
        .distinct()
        .join(lowercase_catalog_names(catalog), list(OBJECT_NAME_COLUMNS), "left_anti")
    )
    missing_part = (
        when(~col("database_known"), "database")
        .when(~col("schema_known"), "schema")
        .otherwise("object")
    )
    classified_names = flag_known_containers(unresolved_names, catalog).select(
        *OBJECT_NAME_COLUMNS, missing_part.alias("missing")
    )
    return (
        lookup_join(local_refs, classified_names, OBJECT_NAME_COLUMNS, "inner")
        .select("object_id", *OBJECT_NAME_COLUMNS, "missing")
        .distinct()
        .toDF("object_id", "ref_database", "ref_schema", "ref_object", "missing")
    )


def build_database_matrix(catalog: DataFrame) -> DataFrame:
    """Count references, referencing objects and referenced objects from each database to other databases or servers."""
    return (
        extract_references(catalog.filter(in_user_database()))
        .filter("ref_server IS NOT NULL OR database_name != own_database")
        .groupBy(
            "own_database", "ref_server", col("database_name").alias("ref_database")
        )
        .agg(
            count("*").alias("ref_count"),
            count_distinct("object_id").alias("referencing_objects"),
            count_distinct("schema_name", "object_name").alias("referenced_objects"),
        )
        .withColumnRenamed("own_database", "database_name")
    )


def find_most_referenced(catalog: DataFrame, min_share: float) -> DataFrame:
    """Return object names with at least `min_share` of all references, and possibly some with over half that share.

    Each task keeps a fixed-size frequent-items sketch to avoid shuffling individual names. The sketches are merged in
    two stages. The error in each count is less than a tenth of `min_share` times the total.
    """
    max_items_tracked = int(50 / min_share)
    names = catalog.select(explode("refs.ref_object").alias("name")).filter(
        "name IS NOT NULL"
    )
    return (
        names.groupBy((spark_partition_id() % 256).alias("merger"))
        .agg(
            expr(
                f"approx_top_k_accumulate(lower(name), {max_items_tracked}) AS sketch"
            ),
            count("*").alias("refs"),
        )
        # Combining zero sketches raises an error, so group by a constant key: empty input then produces no groups.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("refs").alias("refs"),
        )
        .select(
            "refs", inline(expr(f"approx_top_k_estimate(sketch, {int(2 / min_share)})"))
        )
        .filter(col("count") >= col("refs") * min_share * 0.75)
        .selectExpr("item AS ref_object", "count AS ref_count")
    )


def _selector_to_pattern(selector: str) -> Column:
    """Convert a wildcard or null selector to a lowercase LIKE pattern."""
    return lower(coalesce(selector, lit("%")))
