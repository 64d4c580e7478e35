"""Parsing and matching of name lists, name selectors and LDAP distinguished names (DNs)."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    get,
    like,
    lit,
    lower,
    regexp_extract,
    replace,
    split,
    substr,
    transform,
    trim,
    when,
)

# Body of a regex character class matching Unicode letters, digits and the underscore.
WORD_CHARACTERS = r"\p{L}\p{N}_"


def lowercase_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Lowercase the given columns for case-insensitive joins and grouping."""
    return df.withColumns({name: lower(name) for name in columns})


def split_list(text: Column | str) -> Column:
    """Split a comma-separated list and trim spaces from each entry, keeping empty entries."""
    return transform(split(text, ","), lambda entry: trim(entry))


def parse_selector_names(selector: Column) -> Column:
    """Parse a selector into an array of lowercase literal names; null for a pattern or a null selector.

    A selector containing % is a single LIKE pattern, even if it has commas. Any other selector is a comma-separated
    list or a single name. A null selector matches everything.
    """
    text = lower(selector)
    names = when(text.contains(","), array_distinct(split_list(text))).otherwise(
        array(text)
    )
    return when(~text.contains("%"), names)


def is_like(value: Column | str, pattern: Column | str) -> Column:
    """Check whether a value matches a LIKE pattern. Only % and _ are special; backslashes are literal."""
    return like(value, replace(pattern, lit("\\"), lit("\\\\")))


def matches_selector(name: Column, selector: Column) -> Column:
    """Check whether a name matches a selector, ignoring case. Only % and _ are special in patterns."""
    return (
        when(selector.isNull(), True)
        .when(selector.contains("%"), is_like(lower(name), lower(selector)))
        .otherwise(array_contains(parse_selector_names(selector), lower(name)))
    )


def dn_component(dn: Column, index: int) -> Column:
    """Return the comma-separated DN component at a zero-based index, without its prefix (such as `CN=`)."""
    return substr(get(split(dn, ","), index), lit(4))


def dn_parent(dn: Column) -> Column:
    """Return the parent DN: everything after the first unescaped comma."""
    return regexp_extract(dn, r"(?s)^(?:[^,\\]++|\\.)*+,(.*)", 1)


def matches_wildcard(name: Column | str, *patterns: str) -> Column:
    """Check whether a name matches any of the glob patterns, ignoring case. Only * is special."""
    alternatives = "|".join(
        ".*".join(map(re.escape, pattern.lower().split("*"))) for pattern in patterns
    )
    return lower(name).rlike(rf"(?s)\A(?:{alternatives})\z") if patterns else lit(False)
