"""Multi-pattern substring search: find many names in many texts.

Testing each name against each text is quadratic. Instead, a few candidate substrings are extracted from each text
and equi-joined to the names, which distributes the work evenly regardless of the source project or file.
"""

from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    ceil,
    col,
    collect_set,
    count,
    explode,
    floor,
    format_string,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    substr,
)

from ledgerline.functions.names import WORD_CHARACTERS
from ledgerline.operators.gram_routing import route_by_rarest_gram
from ledgerline.operators.joins import lookup_join
from ledgerline.sources.scratch import materialize

_WORD_CHAR_PATTERN = f"[{WORD_CHARACTERS}]"
_SEPARATOR_PATTERN = f"[^{WORD_CHARACTERS}]"
# Step size, in characters, for splitting long words into overlapping chunks.
_STRIDE = 64
# Per-task targets for phrase search: the number of names that contain separators, and the bytes of text to search.
_NAMES_PER_TASK = 200_000
_TEXT_BYTES_PER_TASK = 2**25


def find_contained_names(
    names: DataFrame, texts: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return each (scope, `name`) that is a substring of a `text` in its scope, with the minimum matching `origin`.

    A single-word name can only occur inside a word. Words are short and often repeated, so they have few distinct
    substrings of the required lengths. A phrase (a name with spaces or punctuation) can start at any character, so
    instead of generating candidates, the texts in its scope are scanned once with an Aho-Corasick automaton. If there
    are too many phrases for one automaton, they are partitioned by their rarest q-gram, and each partition receives
    only the text around its q-grams.
    """
    names, texts = names.select(*scope, "name"), texts.select(*scope, "text", "origin")
    is_phrase = col("name").rlike(_SEPARATOR_PATTERN)
    matches = _find_words(names.filter(~is_phrase), texts, scope)
    phrases = names.filter(is_phrase).distinct()
    route_counts = phrases.groupBy(*scope).agg(
        ceil(count("*") / _NAMES_PER_TASK).alias("routes")
    )
    max_routes = route_counts.agg(F.max("routes")).first()[0] or 0
    if max_routes == 1:
        matches = matches.unionByName(_find_phrases(phrases, texts, scope))
    elif max_routes > 1:
        phrases, snippets = route_by_rarest_gram(
            *[lookup_join(df, route_counts, scope, "inner") for df in (phrases, texts)]
        )
        matches = matches.unionByName(
            _find_phrases(phrases, materialize(snippets), [*scope, "route"]).drop(
                "route"
            )
        )
    return matches.groupBy(*scope, "name").agg(F.min("origin").alias("origin"))


def word_candidates(
    names: DataFrame, texts: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return the substrings of the texts' distinct words that have the same length as a name in their scope."""
    min_len = array_min("lengths")
    max_len = array_max("lengths")
    pattern = format_string(
        f"(?=({_WORD_CHAR_PATTERN}{{%d,%d}})){_WORD_CHAR_PATTERN}{{0,{_STRIDE}}}",
        min_len,
        max_len + _STRIDE,
    )
    name_lengths = names.groupBy(*scope).agg(
        sort_array(collect_set(length("name"))).alias("lengths")
    )
    return (
        lookup_join(texts, name_lengths.withColumn("pattern", pattern), scope, "inner")
        .withColumn(
            "piece", explode(array_distinct(regexp_extract_all("text", "pattern")))
        )
        .groupBy(*scope, "piece", "lengths")
        .agg(F.min("origin").alias("origin"))
        .withColumn("length", explode("lengths"))
        .filter(col("length") <= length("piece"))
        .withColumn(
            "offset", explode(sequence(lit(1), length("piece") - col("length") + 1))
        )
        .select(*scope, substr("piece", "offset", "length").alias("name"), "origin")
    )


def _find_words(names: DataFrame, texts: DataFrame, scope: Sequence[str]) -> DataFrame:
    return lookup_join(
        word_candidates(names, texts, scope),
        names.distinct(),
        [*scope, "name"],
        "left_semi",
    )


def _find_phrases(
    names: DataFrame, texts: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Find phrases with Aho-Corasick, hash-partitioning each scope's texts (`lane`) and names (`block`).

    A scope's names fit in one block unless a very large number of them share the same rarest q-gram.
    """

    def search_group(table: pa.Table) -> pa.Table:
        automaton = ahocorasick.Automaton()
        first_row_by_name = {}
        for name in table["name"].drop_null().to_pylist():
            automaton.add_word(name, name)
        automaton.make_automaton()
        text_rows = table.filter(table["text"].is_valid()).sort_by("origin")
        for row_index, text in enumerate(
            text_rows["text"].to_pylist() if len(automaton) else []
        ):
            for _, name in automaton.iter(text):
                first_row_by_name.setdefault(name, row_index)
        matches = text_rows.select([*scope, "origin"]).take(
            pa.array(list(first_row_by_name.values()), pa.int64())
        )
        return matches.append_column(
            "name", pa.array(list(first_row_by_name), pa.string())
        )

    block_counts = names.groupBy(*scope).agg(
        ceil(count("*") / (2 * _NAMES_PER_TASK)).alias("blocks")
    )
    num_text_partitions = (
        floor(F.sum(octet_length("text")) / _TEXT_BYTES_PER_TASK) + 1
    ).alias("lanes")
    partition_counts = block_counts.join(
        texts.groupBy(*scope).agg(num_text_partitions), list(scope)
    )
    partitioned_names = lookup_join(names, partition_counts, scope, "inner").selectExpr(
        "*",
        "pmod(xxhash64(name), blocks) AS block",
        "explode(sequence(0, lanes - 1)) AS lane",
    )
    partitioned_texts = lookup_join(texts, partition_counts, scope, "inner").selectExpr(
        "*",
        "explode(sequence(0, blocks - 1)) AS block",
        "pmod(xxhash64(origin, text), lanes) AS lane",
    )
    inputs = partitioned_names.unionByName(partitioned_texts, allowMissingColumns=True)
    return inputs.groupBy(*scope, "block", "lane").applyInArrow(
        search_group, inputs.select(*scope, "origin", "name").schema
    )


def find_mentioned_names(names: DataFrame, texts: DataFrame, opening: str) -> DataFrame:
    """Return the rows of `names` whose `name` occurs in a `text`, not followed by a letter, digit or underscore.

    All names must start with the punctuation-only prefix `opening`. A mention is then a sequence of segments (one
    punctuation character plus the following word), bounded by the maximum segment count of any name.

    If `texts` has additional columns, such as the source file, each name gets one row per distinct combination of them.
    """
    origin_cols = [name for name in texts.columns if name != "text"]
    segment_regex = f"{_SEPARATOR_PATTERN}{_WORD_CHAR_PATTERN}*+"
    segment_count = regexp_count("name", lit(_SEPARATOR_PATTERN))
    min_segments, max_segments = names.agg(
        F.min(segment_count), F.max(segment_count)
    ).first()
    min_segments = min_segments or 1
    max_segments = max_segments or 1
    window_regex = (
        rf"(?=\Q{opening}\E)(?=((?:{segment_regex}){{{min_segments},{max_segments}}}))"
    )
    windows = texts.select(
        *origin_cols,
        explode(regexp_extract_all("text", lit(window_regex))).alias("window"),
    ).distinct()
    mentions = (
        windows.select(
            *origin_cols,
            regexp_extract_all("window", lit(segment_regex), 0).alias("segments"),
        )
        .withColumn("taken", explode(sequence(lit(min_segments), size("segments"))))
        .select(
            *origin_cols,
            array_join(F.slice("segments", 1, col("taken")), "").alias("name"),
        )
    )
    return names.join(mentions.distinct(), "name")
