"""Detect drift between deployed objects, source control and project manifests."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    isnotnull,
    left,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from ledgerline.functions.codes import normalize_code, to_yn_flag
from ledgerline.functions.names import matches_wildcard
from ledgerline.functions.paths import MANIFEST_SUFFIX, SQL_SUFFIX, has_suffix
from ledgerline.functions.sql_text import normalize_sql
from ledgerline.operators.joins import lookup_join, salted_join
from ledgerline.operators.text_search import find_contained_names
from ledgerline.plans.estate.catalog import OBJECT_NAME_COLUMNS, SYSTEM_SCHEMA, has_type
from ledgerline.sources.file_tree import list_files, read_files
from ledgerline.sources.scratch import materialize

# Source folder for each deployed object type. Files for other types are stored directly in the schema folder.
TYPE_FOLDERS = {
    "*FUNCTION": "Functions",
    "*PROCEDURE": "Stored Procedures",
    "SEQUENCE_OBJECT": "Sequences",
    "USER_TABLE": "Tables",
    "VIEW": "Views",
}
# Object types defined inline in their table's file rather than in a separate file.
INLINE_TYPES = ("*CONSTRAINT", "*TRIGGER")
# Type code for service queues, which the server creates automatically.
SERVICE_QUEUE = "SQ"
# The shared project's objects are deployed to every database except those of standalone projects.
SHARED_PROJECT = "Shared"
STANDALONE_PROJECTS = ("*Vendor*",)

_TABLES_PATH_SEGMENT = "/tables/"


@dataclass(frozen=True)
class RootRule:
    """Source root folders, in search order, for projects whose name matches a pattern.

    In a root template, `{P}` expands to the project name and `{S}` to that name without its last three characters.
    """

    pattern: str
    roots: tuple[str, ...]

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a rule of the form `pattern=root,root`."""
        pattern, _, roots = text.partition("=")
        return cls(pattern, tuple(roots.split(",")))

    def roots_of(self, project: Column) -> Column:
        """Return the project's roots, or null if the rule does not match."""
        placeholders = {"{P}": project, "{S}": left(project, length(project) - 3)}
        tokenized_roots = [re.split(r"(\{[PS]\})", root) for root in self.roots]
        roots = [
            concat(*[placeholders.get(token, lit(token)) for token in tokens if token])
            for tokens in tokenized_roots
        ]
        return when(matches_wildcard(project, self.pattern), array(*roots))


# Project locations within a checkout. The first matching rule applies.
CHECKOUT_ROOTS = (
    RootRule("RefData", ("{P}",)),
    RootRule("Shared", ("{P}/{P}",)),
    RootRule("*App", ("{P}_DB/{P}",)),
    RootRule("*Vendor*", ("Vendor/{P}",)),
    RootRule("*", ("{S}_DB/{P}", "Shared/Shared")),
)


def project_roots(rules: Sequence[RootRule]) -> Column:
    """Resolve the roots of `project` using the first matching rule."""
    return coalesce(*[rule.roots_of(col("project")) for rule in rules])


def audit_drift(
    catalog: DataFrame,
    files: DataFrame,
    shared_project: str = SHARED_PROJECT,
    standalone_projects: Sequence[str] = STANDALONE_PROJECTS,
) -> DataFrame:
    """Flag whether each deployed object is defined in its project or, unless that is standalone, the shared project."""
    rules = [
        *[RootRule(pattern, ("{P}",)) for pattern in standalone_projects],
        RootRule("*", ("{P}", shared_project)),
    ]
    sources = files.select(
        concat_ws("/", "project", "path").alias("location"), "content"
    )
    return trace_drift(catalog, sources, rules).drop("source_path")


def trace_drift(
    catalog: DataFrame, files: DataFrame, rules: Sequence[RootRule] = CHECKOUT_ROOTS
) -> DataFrame:
    """Run the same audit as `audit_checkout_drift` on preloaded files with `location` and `content` columns."""
    return _locate_source_files(catalog, rules, files, files.filter(_is_table_file()))


def audit_checkout_drift(
    catalog: DataFrame, checkout: str, rules: Sequence[RootRule] = CHECKOUT_ROOTS
) -> DataFrame:
    """Report whether each deployed object is defined under its project's roots in a checkout, and in which file.

    Most objects can be matched by path alone, so only table files are read.
    """
    listing = list_files(catalog.sparkSession, checkout)
    return _locate_source_files(
        catalog,
        rules,
        listing,
        materialize(read_files(listing.filter(_is_table_file()), checkout)),
    )


def find_undeployed_files(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pair each object file with the databases of its project where the object is not deployed.

    Every (file, database) pair is either returned or matched by a catalog row, so the work is bounded by the
    sizes of the result and the catalog.
    """
    object_file_regex = (
        rf"\A[^/]*/(?:{'|'.join(TYPE_FOLDERS.values()).lower()})/[^/]*\.sql\z"
    )
    source_files = files.selectExpr(
        "project", "path", "lower(project) AS root", "lower(path) AS expected"
    )
    databases = catalog.selectExpr(
        "lower(project) AS root", "lower(database_name) AS database_name"
    ).distinct()
    deployed_objects = catalog.filter(has_type(*TYPE_FOLDERS)).select(
        lower("database_name").alias("database_name"),
        _expected_path().alias("expected"),
    )
    return (
        salted_join(
            source_files.filter(col("expected").rlike(object_file_regex)),
            databases,
            ["root"],
            "path",
        )
        .join(deployed_objects, ["database_name", "expected"], "left_anti")
        .select("project", "path", "database_name")
    )


def find_manifest_mismatches(files: DataFrame) -> DataFrame:
    """Find manifest entries with no matching file and unlisted SQL files, for each project with a manifest."""
    manifests = files.filter(has_suffix("path", MANIFEST_SUFFIX))
    xml_without_comments = regexp_replace("content", "(?s)<!--.*?-->", "")
    includes = regexp_extract_all(xml_without_comments, lit('<Build Include="([^"]*)"'))
    entries = manifests.select("project", explode(includes).alias("entry")).select(
        "project",
        translate("entry", "\\", "/").alias("path"),
        lit(True).alias("listed"),
    )
    mismatch_type = when(col("only_listed"), "missing_file").when(
        ~col("listed") & has_suffix("path", SQL_SUFFIX), "unlisted_file"
    )
    mismatches = (
        entries.union(files.select("project", "path", lit(False)))
        .groupBy("project", lower("path").alias("path"))
        .agg(bool_and("listed").alias("only_listed"), bool_or("listed").alias("listed"))
        .select("project", "path", mismatch_type.alias("difference"))
        .filter("difference IS NOT NULL")
    )
    return lookup_join(
        mismatches, manifests.select("project").distinct(), ["project"], "inner"
    )


def _expected_path() -> Column:
    folder = coalesce(
        *[when(has_type(pattern), name) for pattern, name in TYPE_FOLDERS.items()]
    )
    return lower(
        concat_ws("/", "schema_name", folder, concat("object_name", lit(SQL_SUFFIX)))
    )


def _is_table_file() -> Column:
    return has_suffix("location", SQL_SUFFIX) & lower("location").contains(
        _TABLES_PATH_SEGMENT
    )


def _locate_source_files(
    catalog: DataFrame,
    rules: Sequence[RootRule],
    listing: DataFrame,
    table_files: DataFrame,
) -> DataFrame:
    """Return each object with a `found` flag and `source_path`, its first match by root order and then by location."""
    objects = catalog.filter(
        col("project").isNotNull()
        & (lower("schema_name") != SYSTEM_SCHEMA)
        & (normalize_code("type_code") != SERVICE_QUEUE)
    ).select(
        "object_id",
        "project",
        *OBJECT_NAME_COLUMNS,
        "type_desc",
        "created_at",
        "modified_at",
    )
    object_roots = objects.select(
        "*", posexplode_outer(project_roots(rules)).alias("turn", "root")
    )
    is_inline = has_type(*INLINE_TYPES)
    expected_location = concat(lower("root"), lit("/"), _expected_path())
    path_matches = object_roots.filter(~is_inline).join(
        listing, expected_location == lower("location")
    )
    inline_matches = _find_inline_definitions(
        object_roots.filter(is_inline), table_files
    )
    matches = path_matches.select("object_id", "turn", "location").union(inline_matches)
    first_matches = matches.groupBy("object_id").agg(
        F.min(struct("turn", "location"))["location"].alias("source_path")
    )
    found_flag = to_yn_flag(isnotnull("source_path")).alias("found")
    return objects.join(first_matches, "object_id", "left").select(
        *objects.columns, found_flag, "source_path"
    )


def _find_inline_definitions(
    object_roots: DataFrame, table_files: DataFrame
) -> DataFrame:
    """Find, per object and root, the first file under its schema's `Tables` folder that names it outside comments."""
    schema_folder = lower(concat("root", lit("/"), "schema_name"))
    names = object_roots.select(
        "object_id",
        "turn",
        schema_folder.alias("folder"),
        lower("object_name").alias("name"),
    )
    path_parts = split(lower("location"), f"(?={_TABLES_PATH_SEGMENT})")
    folders = transform(
        sequence(lit(1), size(path_parts) - 1),
        lambda n: array_join(F.slice(path_parts, 1, n), ""),
    )
    texts = table_files.select(
        explode(folders).alias("folder"),
        normalize_sql("content").alias("text"),
        col("location").alias("origin"),
    )
    matches = lookup_join(
        names,
        find_contained_names(names, texts, ["folder"]),
        ["folder", "name"],
        "inner",
    )
    return matches.select("object_id", "turn", "origin")
