"""Source control layout: each project stores its objects at `schema/type folder/name.sql`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, create_map, lit, lower, try_element_at

from ledgerline.functions.paths import SQL_SUFFIX, ancestor_name, file_name, has_suffix

# Build output and support folders excluded at the project root, and a folder excluded at any depth.
EXCLUDED_TOP_FOLDERS = (
    "bin",
    "obj",
    "Scripts",
    "Security",
    "SqlSchemaCompare",
    "tests",
)
EXCLUDED_FOLDER = "ExclusionFolder"
# Projects that are exempt from the coding rules.
UNAUDITED_PROJECTS = ("*Exclusion*", "*Vendor*")

# Maps each folder to the object type its files define.
FOLDER_TYPES = {
    "Functions": "FUNCTION",
    "Sequences": "SEQUENCE",
    "Stored Procedures": "PROCEDURE",
    "Tables": "TABLE",
    "User Defined Types": "TYPE",
    "Views": "VIEW",
}


def is_excluded(path: Column) -> Column:
    """Return whether a project-relative path is under an excluded folder."""
    return path.rlike(
        rf"(?i)\A(?:{'|'.join(EXCLUDED_TOP_FOLDERS)})/|(?:\A|/){EXCLUDED_FOLDER}/"
    )


def is_audited(path: Column) -> Column:
    """Return whether a path is a SQL file in an audited folder."""
    return has_suffix(path, SQL_SUFFIX) & path.contains("/") & ~is_excluded(path)


def filter_audited_files(files: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the audited files with their `file_name`, `folder` and `schema_name`, plus any `passthrough_columns`."""
    return files.filter(is_audited(col("path"))).select(
        "project",
        "path",
        file_name("path").alias("file_name"),
        ancestor_name("path", 1).alias("folder"),
        coalesce(ancestor_name("path", 2), col("project")).alias("schema_name"),
        "content",
        *passthrough_columns,
    )


def object_type_for_folder(folder: Column | str) -> Column:
    """Return the object type for a folder, or null if the folder is not recognised."""
    type_map = create_map(
        *[
            lit(text)
            for name, object_type in FOLDER_TYPES.items()
            for text in (name.lower(), object_type)
        ]
    )
    return try_element_at(type_map, lower(folder))
