"""Discover the projects in a checkout, at any depth, and the files that belong to each.

A *layout* is a list of case-insensitive glob patterns for project roots. `*` matches within a path segment and `**/`
matches any number of folders. A pattern ending in `.sqlproj` matches manifests, whose parent folders are the roots:

    *                  every top-level folder
    *_DB/*             every folder in a solution folder
    **/*ETL            every folder whose name ends in ETL
    **/*.sqlproj       every folder with a manifest
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    length,
    lit,
    lower,
    size,
    split,
    struct,
    substr,
)

from ledgerline.functions.names import matches_wildcard
from ledgerline.functions.paths import (
    MANIFEST_SUFFIX,
    SQL_SUFFIX,
    file_name,
    folder_of,
    ancestor_paths,
    has_suffix,
)
from ledgerline.operators.joins import lookup_join
from ledgerline.plans.estate.source_tree import (
    EXCLUDED_FOLDER,
    EXCLUDED_TOP_FOLDERS,
    is_audited,
)
from ledgerline.sources.file_tree import list_files, read_files

FLAT_LAYOUT = ("*",)


def find_project_roots(listing: DataFrame, layout: Sequence[str]) -> DataFrame:
    """Return the `root` folder of every project that contains a `location` from the file listing."""
    manifest_patterns = [
        pattern for pattern in layout if pattern.lower().endswith(MANIFEST_SUFFIX)
    ]
    roots_by_manifest = listing.filter(
        _matches_layout(col("location"), manifest_patterns)
    ).select(folder_of("location").alias("root"))
    folders = listing.select(explode(ancestor_paths("location")).alias("root"))
    roots_by_name = folders.filter(
        _matches_layout(
            col("root"),
            [pattern for pattern in layout if pattern not in manifest_patterns],
        )
    )
    return roots_by_manifest.union(roots_by_name).distinct()


def assign_files_to_projects(
    listing: DataFrame, roots: DataFrame, nearest: bool = False
) -> DataFrame:
    """Map each `location` to every enclosing `root`, or only the `nearest`, with its `project` and relative `path`.

    Each distinct folder is exploded into its few ancestors and equi-joined to the roots, which avoids a cross join.
    """
    listing = listing.select("location", folder_of("location").alias("folder"))
    ancestors = explode(ancestor_paths(concat("folder", lit("/")))).alias("root")
    enclosing_roots = lookup_join(
        listing.select("folder").distinct().select("folder", ancestors),
        roots,
        ["root"],
        "left_semi",
    )
    if nearest:
        enclosing_roots = enclosing_roots.groupBy("folder").agg(
            F.max("root").alias("root")
        )
    relative_path = substr("location", length("root") + 2).alias("path")
    assigned_files = lookup_join(listing, enclosing_roots, ["folder"], "inner")
    return assigned_files.select(
        "location", "root", file_name("root").alias("project"), relative_path
    )


def select_project_files(
    listing: DataFrame, excluded_projects: Sequence[str], layout: Sequence[str]
) -> DataFrame:
    """Return the `location`, `root`, `project` and `path` of the audited files and manifests in the listing.

    With nested projects, a file belongs to the innermost one, and folder exclusions are relative to that root. Only
    manifests directly in a project's root are included.
    """
    files = assign_files_to_projects(
        listing, find_project_roots(listing, layout), nearest=True
    )
    path = col("path")
    is_included = is_audited(path) | (
        has_suffix(path, MANIFEST_SUFFIX) & ~path.contains("/")
    )
    return files.filter(is_included & ~matches_wildcard("project", *excluded_projects))


def select_in_scope_files(
    listing: DataFrame, projects: Sequence[str], excluded_projects: Sequence[str]
) -> DataFrame:
    """Return the distinct `location` of each listed file that is audited in any enclosing project.

    A project is any folder, at any depth, whose name matches one of the glob patterns.
    """
    roots = find_project_roots(listing, [f"**/{name}" for name in projects])
    files = assign_files_to_projects(
        listing, roots.filter(~matches_wildcard(file_name("root"), *excluded_projects))
    )
    return files.filter(is_audited(col("path"))).select("location").distinct()


def read_checkout(
    spark: SparkSession,
    checkout: str,
    excluded_projects: Sequence[str] = (),
    layout: Sequence[str] = FLAT_LAYOUT,
) -> DataFrame:
    """Read only the files from `select_project_files`, returning `project`, `path`, `content` and `root`."""
    listing = list_files(
        spark, checkout, enter=~_is_prunable_folder(layout, excluded_projects)
    )
    files = select_project_files(listing, excluded_projects, layout)
    return read_files(files, checkout).select("project", "path", "content", "root")


def read_in_scope_files(
    spark: SparkSession,
    checkout: str,
    projects: Sequence[str],
    excluded_projects: Sequence[str] = (),
) -> DataFrame:
    """Read only the files from `select_in_scope_files`, returning `location` and `content`."""
    listing = list_files(
        spark, checkout, enter=~matches_wildcard(file_name("location"), EXCLUDED_FOLDER)
    )
    return read_files(
        select_in_scope_files(listing, projects, excluded_projects), checkout
    )


def read_sources(spark: SparkSession, checkout: str) -> DataFrame:
    """Read the `location` and `content` of every SQL file and manifest, covering all files that any audit needs."""
    is_source = has_suffix("location", SQL_SUFFIX) | has_suffix(
        "location", MANIFEST_SUFFIX
    )
    return read_files(list_files(spark, checkout).filter(is_source), checkout)


def list_project_files(
    spark: SparkSession, checkout: str, layout: Sequence[str] = FLAT_LAYOUT
) -> DataFrame:
    """Recursively list the `location`, `project` and `path` of each project's files, regardless of file type.

    Files are deduplicated across nested projects with the same name, such as `Shared/Shared`.
    """
    listing = list_files(spark, checkout)
    grouped_files = assign_files_to_projects(
        listing, find_project_roots(listing, layout)
    ).groupBy("location", lower("project"))
    return (
        grouped_files.agg(F.max(struct("root", "project", "path")).alias("file"))
        .select("location", "file.*")
        .drop("root")
    )


def _matches_layout(location: Column, layout: Sequence[str]) -> Column:
    wildcards = {"**/": "(?:[^/]+/)*", "*": "[^/]*"}
    tokenized_patterns = (
        re.split(r"(\*\*/|\*)", pattern.lower()) for pattern in layout
    )
    regex = "|".join(
        "".join(wildcards.get(token) or re.escape(token) for token in tokens)
        for tokens in tokenized_patterns
    )
    return lower(location).rlike(rf"\A(?:{regex})\z") if layout else lit(False)


def _is_prunable_folder(
    layout: Sequence[str], excluded_projects: Sequence[str]
) -> Column:
    """Check whether the listing can skip a folder because it is excluded and too deep to contain another project."""
    if any(
        "**/" in pattern or pattern.lower().endswith(MANIFEST_SUFFIX)
        for pattern in layout
    ):
        return lit(False)
    location = col("location")
    name = file_name("location")
    relative_depth = size(split(location, "/")) - max(
        (pattern.count("/") + 1 for pattern in layout), default=0
    )
    is_excluded_top_folder = _matches_layout(
        folder_of(location), layout
    ) & matches_wildcard(name, *EXCLUDED_TOP_FOLDERS)
    is_excluded_project = (
        (relative_depth == 0)
        & _matches_layout(location, layout)
        & matches_wildcard(name, *excluded_projects)
    )
    return is_excluded_project | (
        (relative_depth > 0)
        & (is_excluded_top_folder | matches_wildcard(name, EXCLUDED_FOLDER))
    )
