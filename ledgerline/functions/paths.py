"""Column expressions for `/`-separated paths relative to a project root."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    call_function,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    split,
    substring_index,
    transform,
    try_element_at,
)

SQL_SUFFIX = ".sql"
MANIFEST_SUFFIX = ".sqlproj"


def file_name(path: Column | str) -> Column:
    """Return the last component of a path."""
    return substring_index(path, "/", -1)


def ancestor_name(path: Column | str, levels: int) -> Column:
    """Return the name of the directory `levels` above a file, or null if the path is too shallow."""
    return try_element_at(split(path, "/"), lit(-1 - levels))


def stem(name: Column | str) -> Column:
    """Strip the last extension from a file name."""
    return regexp_replace(name, r"\.[^.]*\z", "")


def has_suffix(path: Column | str, suffix: str) -> Column:
    """Check whether a path ends with a suffix, ignoring case."""
    return lower(path).endswith(suffix.lower())


def folder_of(path: Column | str) -> Column:
    """Return the parent directory, or an empty string for a top-level path."""
    return regexp_replace(path, r"/?[^/]*\z", "")


def ancestor_paths(path: Column | str) -> Column:
    """Return the paths of all of a file's ancestor directories, outermost first."""
    depths = array_remove(sequence(lit(0), size(split(path, "/")) - 1), 0)
    return transform(
        depths, lambda depth: call_function("substring_index", path, lit("/"), depth)
    )
