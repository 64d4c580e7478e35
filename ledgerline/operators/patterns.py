"""Match many LIKE patterns against many names without a cross join.

A name that matches `ab_c%de%f` also matches the more general `ab%f` (prefix and suffix only), `%c%` and `%de%` (one
inner literal each). These serve as *join keys*: given their lengths, all keys of a name can be enumerated to build an
index of prefixes, suffixes and substrings. Each pattern is equi-joined to the names on its most selective key, and
LIKE is evaluated only on the resulting candidate pairs.
"""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    collect_set,
    concat,
    element_at,
    explode,
    expr,
    from_json,
    greatest,
    inline,
    left,
    lit,
    right,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
)

from ledgerline.functions.names import is_like
from ledgerline.operators.joins import lookup_join, salted_join
from ledgerline.sources.scratch import materialize

# Literals in a key are truncated to this length, which limits the number of key shapes to 1,121.
_MAX_KEY_LENGTH = 32

_SHAPES_SCHEMA = "array<struct<head int, tail int, middle int>>"
_NAME_KEYS_SQL = """flatten(transform(shapes, shape -> CASE
    WHEN length(value) < shape.head + shape.tail + shape.middle THEN array()
    WHEN shape.middle = 0 THEN array(left(value, shape.head) || '%' || right(value, shape.tail))
    ELSE transform(sequence(1, length(value) - shape.middle + 1), at -> '%' || substr(value, at, shape.middle) || '%')
END))"""


class PatternIndex(NamedTuple):
    """Names and LIKE patterns indexed by join key."""

    names: DataFrame
    """One row per `value` and `key`, limited to keys that also occur in a pattern."""
    patterns: DataFrame
    """One row per `pattern`, with its most selective `key`."""

    @classmethod
    def of(cls, names: DataFrame, patterns: DataFrame) -> Self:
        """Index two DataFrames of one string column each. Matching is case-sensitive, and nulls never match."""
        pattern_keys = (
            patterns.toDF("pattern")
            .dropna()
            .distinct()
            .select("pattern", inline(_pattern_join_keys()))
        )
        shapes_json = pattern_keys.agg(to_json(collect_set("shape"))).first()[0]
        names = (
            names.toDF("value")
            .dropna()
            .distinct()
            .withColumn("shapes", from_json(lit(shapes_json), _SHAPES_SCHEMA))
        )
        names = names.select(
            "value", explode(array_distinct(expr(_NAME_KEYS_SQL))).alias("key")
        )
        names = materialize(
            lookup_join(
                names, pattern_keys.select("key").distinct(), ["key"], "left_semi"
            )
        )
        key_counts = lookup_join(
            pattern_keys, names.groupBy("key").count(), ["key"]
        ).fillna({"count": 0})
        return cls(
            names,
            key_counts.groupBy("pattern").agg(
                F.min(struct("count", "key"))["key"].alias("key")
            ),
        )

    def candidates(self) -> DataFrame:
        """Return the candidate (`value`, `pattern`) pairs that share a join key."""
        return salted_join(self.names, self.patterns, ["key"], "value").select(
            "value", "pattern"
        )

    def matches(self) -> DataFrame:
        """Return every (`value`, `pattern`) pair where the value matches the pattern."""
        return self.candidates().filter(is_like("value", "pattern"))


def _pattern_join_keys() -> Column:
    """Build a pattern's array of (`key`, `shape`) structs. A shape holds the prefix, suffix and substring lengths."""

    def build_key(text: Column, *lengths: Column) -> Column:
        shape = struct(
            *[
                length.alias(name)
                for name, length in zip(("head", "tail", "middle"), lengths)
            ]
        )
        return struct(text.alias("key"), shape.alias("shape"))

    def build_substring_key(literal: Column) -> Column:
        substring = left(literal, max_length)
        return build_key(
            concat(wildcard, substring, wildcard), zero, zero, F.length(substring)
        )

    literals = split("pattern", "[%_]")
    max_length = lit(_MAX_KEY_LENGTH)
    wildcard = lit("%")
    zero = lit(0)
    prefix = left(literals[0], max_length)
    suffix = when(
        size(literals) > 1, right(element_at(literals, -1), max_length)
    ).otherwise("")
    inner_literals = array_remove(
        F.slice(literals, 2, greatest(size(literals) - 2, zero)), ""
    )
    prefix_suffix_key = build_key(
        concat(prefix, wildcard, suffix), F.length(prefix), F.length(suffix), zero
    )
    return concat(
        array(prefix_suffix_key), transform(inner_literals, build_substring_key)
    )
