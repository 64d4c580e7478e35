"""Pattern matching on SQL source text.

The rules expect the output of `normalize_sql`: lowercase text without comments. Masking comments once is cheaper and
simpler than handling them in every regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    concat,
    format_string,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    split,
    when,
)

from ledgerline.functions.names import WORD_CHARACTERS

# Comments do not nest, an unclosed comment runs to the end of the text, and comment markers inside quotes still match.
_COMMENT = r"(?s)--[^\n]*|/\*.*?(?:\*/|\z)"
_SELECT_STAR = r"select\s+\*\s+from"
_NAME = rf"(?:([{WORD_CHARACTERS}]++)|\[([^\]]++)\])"
_QUALIFIED_NAME = rf"\[\$\(([{WORD_CHARACTERS}]++)\)\]\.{_NAME}\.{_NAME}"


def mask_comments(text: Column | str) -> Column:
    """Replace each comment with a single space, treating null text as empty."""
    return regexp_replace(coalesce(text, lit("")), _COMMENT, " ")


def comment_count(text: Column | str) -> Column:
    """Count the comments that `mask_comments` would replace."""
    return regexp_count(coalesce(text, lit("")), lit(_COMMENT))


def normalize_sql(text: Column | str) -> Column:
    """Mask comments and lowercase the SQL text for rule matching."""
    return lower(mask_comments(text))


def declares_object(
    sql: Column, object_type: Column, schema: Column, name: Column
) -> Column:
    """Check whether the SQL contains `CREATE type schema.name`, with or without square brackets.

    Names are matched literally: once lowercased, they cannot contain the `\\E` that ends regex quoting.
    """
    pattern = format_string(
        r"create\s+%s\s+\[?\Q%s\E\]?\.\[?\Q%s\E",
        lower(object_type),
        lower(schema),
        lower(name),
    )
    return object_type.isNotNull() & regexp_like(sql, pattern)


def has_select_star(sql: Column) -> Column:
    """Check for `SELECT * FROM`, ignoring harmless uses directly after `EXISTS (`."""
    exists_count = regexp_count(sql, lit(rf"exists\s*\(\s*{_SELECT_STAR}"))
    return regexp_count(sql, lit(_SELECT_STAR)) > exists_count


def has_insert_without_columns(sql: Column) -> Column:
    """Check for an INSERT with no column list before its SELECT or VALUES.

    Only the first INSERT after each parenthesis is tested, which gives the same result and keeps the search linear.
    """
    return sql.rlike(r"(?:\A|\()(?>[^(]*?insert)[^(]+?(?:select|values)")


def extract_qualified_names(sql: Column) -> Column:
    """Extract every `[$(database)].schema.object` reference verbatim."""
    return regexp_extract_all(sql, lit(_QUALIFIED_NAME), 0)


def split_qualified_name(qualified_name: Column) -> tuple[Column, Column, Column]:
    """Split a name from `extract_qualified_names` into database, schema and object, without brackets."""
    database, unquoted_schema, quoted_schema, unquoted_object, quoted_object = (
        regexp_extract(qualified_name, _QUALIFIED_NAME, group) for group in range(1, 6)
    )
    return (
        database,
        concat(unquoted_schema, quoted_schema),
        concat(unquoted_object, quoted_object),
    )


def lines_between(text: Column, start_marker: str, end_marker: str) -> Column:
    """Extract the non-empty lines between the first `start_marker` line and the first `end_marker` line.

    Returns null if either marker is missing or `end_marker` comes first.
    """
    lines = split(text, r"\r?\n")
    start_pos = array_position(lines, start_marker)
    end_pos = array_position(lines, end_marker)
    section = F.slice(
        lines, (start_pos + 1).cast("int"), (end_pos - start_pos - 1).cast("int")
    )
    return when(
        (start_pos > 0) & (end_pos > start_pos),
        array_join(array_remove(section, ""), "\n"),
    )
