"""Mines the top collocations for each language using best-first branch and bound.

A phrase with count `a`, split into parts with counts `l` and `r` in a corpus of `n` words, scores the minimum of
floor(1000 a n / (l r)) over all splits. A suffix occurs at least as often as the full phrase, so no extension of a
prefix with count `l` can score above 1000 n / l. This is the prefix's upper *bound*.

The *frontier* is a table of unexpanded frequent prefixes, initialized with the frequent words. Each corpus pass selects
the prefixes with the highest bounds. It counts their suffixes to compute scores, and their adjacent words to detect
subsumption by a longer phrase and to generate child prefixes. A prefix is pruned once its bound falls below the lowest
score in its language's current top-k; prefixes that could tie are retained. The search ends when the frontier is empty,
so the result is exact, and phrases that start with common words rarely need to be counted.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    call_function,
    coalesce,
    col,
    concat_ws,
    desc,
    element_at,
    expr,
    floor,
    isnull,
    least,
    lit,
    log2,
    make_valid_utf8,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from ledgerline.llm.corpus import repartition_small_input, sanitize_text
from ledgerline.llm.phrase_counts import (
    AFTER,
    ITSELF,
    encode_blocks,
    count_phrase_contexts,
    word_counts,
)
from ledgerline.operators.joins import lookup_join
from ledgerline.sources.scratch import IntermediateStore, materialize

log = logging.getLogger(__name__)

_RESULT_SCHEMA = (
    "lang string, rank long, phrase string, a long, l long, r long, n long, score long"
)
_WIDTH_GROWTH_FACTOR = 4
# Prefixes are prioritized by bucketing their bounds on a log2 scale, giving at most about 2,000 buckets per language.
_STEPS_PER_DOUBLING = 32


@dataclass(frozen=True)
class PhraseRule:
    """Criteria for candidate phrases and the number of results per language."""

    top: int = 2000
    min_count: int = 100
    max_words: int = 5
    absorbed_percent: int = 100
    """Drop a candidate if a longer candidate containing it accounts for at least this percentage of its occurrences."""

    def __post_init__(self) -> None:
        if min(self.top, self.min_count, self.max_words - 1) < 1:
            raise ValueError(
                "top and min_count must be at least 1, and max_words at least 2"
            )


def mine_collocations(
    docs: DataFrame, rule: PhraseRule = PhraseRule(), max_width: int = 2**18
) -> DataFrame:
    """Return the top phrases per `lang` with their `rank`, `phrase`, counts `a`, `l`, `r` and `n`, and `score`.

    A-Z is lowercased, and text is split into segments on `.,;:!?` and line breaks, then into words on spaces and tabs.
    Occurrences may overlap. If several splits share the minimum score, the first is used. Score ties are broken by
    descending count, then by the phrase's UTF-8 bytes. The arithmetic is exact.

    Each pass expands at most `max_width` prefixes. Only these and up to `max_width` common word hashes are collected to
    the driver and sent to tasks. The rest stay in the frontier, so the width affects the cost but never the result.

    A null language is treated as `und`, and null or empty text has no words. Text is never truncated. Every row is
    counted, including duplicates and rows without an id. Other columns are ignored, and empty input returns no rows.
    """
    lang = coalesce(make_valid_utf8(col("lang").cast("string")), lit("und")).alias(
        "lang"
    )
    with IntermediateStore() as scratch:
        blocks, num_blocks = scratch.store_measuring(
            encode_blocks(repartition_small_input(docs).select(lang, sanitize_text()))
        )
        vocabulary, num_pending = scratch.store_measuring(_frequent_words(blocks, rule))
        common_words = (
            vocabulary.orderBy(desc("count"))
            .select("word")
            .limit(max_width)
            .toArrow()["word"]
            .to_numpy()
        )
        frontier = scratch.store(_root_prefixes(vocabulary))
        top_phrases, width = (
            scratch.store(
                docs.sparkSession.createDataFrame([], _RESULT_SCHEMA).limit(0)
            ),
            rule.top,
        )
        while num_pending:
            width = min(width * _WIDTH_GROWTH_FACTOR, max_width)
            selected, num_selected = scratch.store_measuring(
                _select_top_prefixes(frontier, width, max_width)
            )
            log.info("looking into %d of %d prefixes", num_selected, num_pending)
            phrases = _phrases_to_count(selected, rule).toArrow()
            counts = scratch.store(
                count_phrase_contexts(
                    blocks, num_blocks, phrases, common_words, rule.min_count
                )
            )
            stale_dfs = [top_phrases, frontier, selected, counts]
            top_phrases = scratch.store(
                _rank_phrases(
                    top_phrases.drop("rank").unionByName(
                        _filter_subsumed_phrases(selected, counts, rule)
                    ),
                    rule,
                )
            )
            expanded = frontier.join(selected, "key", "left_anti").unionByName(
                _extend_prefixes(selected, counts, vocabulary, rule)
            )
            frontier, num_pending = scratch.store_measuring(
                _prune_frontier(expanded, top_phrases, rule)
            )
            scratch.drop(*stale_dfs)
        return materialize(top_phrases)


def association_score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """Compute floor(1000 a n / (left right)) using 38-digit decimal arithmetic."""
    return call_function(
        "div", a.cast("decimal(19)") * n * 1000, left.cast("decimal(19)") * right
    )


def _frequent_words(blocks: DataFrame, rule: PhraseRule) -> DataFrame:
    """Return the words that meet `min_count`, each with its language's total word count `n`."""
    lang_counts = blocks.selectExpr(
        "inline(arrays_zip(vocabulary.lang, vocabulary.count)) AS (lang, count)"
    )
    frequent = word_counts(blocks).filter(col("count") >= rule.min_count)
    return lookup_join(
        frequent,
        lang_counts.groupBy("lang").agg(F.sum("count").alias("n")),
        ["lang"],
        "inner",
    )


def _root_prefixes(vocabulary: DataFrame) -> DataFrame:
    """Build the single-word prefixes. `key` hashes `words`, and `counts[i]` is the count of the first i + 1 words."""
    count = col("count")
    return vocabulary.select(
        xxhash64(array("word")).alias("key"),
        "lang",
        "n",
        col("spelling").alias("phrase"),
        array("word").alias("words"),
        array(count).alias("counts"),
        association_score(count, col("n"), count, count).alias("bound"),
    )


def _select_top_prefixes(frontier: DataFrame, width: int, max_width: int) -> DataFrame:
    """Select roughly the top `width` prefixes per language by bound, limited to `max_width` in total."""
    bucketed = frontier.withColumn(
        "step", floor(log2(col("bound") + 1) * _STEPS_PER_DOUBLING)
    )
    running_total = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("step"))
    )
    buckets = (
        bucketed.groupBy("lang", "step")
        .count()
        .select("lang", "step", (running_total - col("count")).alias("ahead"))
    )
    eligible = lookup_join(
        bucketed, buckets.filter(col("ahead") < width), ["lang", "step"], "inner"
    )
    return eligible.orderBy("ahead", "key").limit(max_width).select(*frontier.columns)


def _split_prefixes(prefixes: DataFrame) -> DataFrame:
    """Explode each prefix into one row per split position `k`, from 0 to length - 1, with the suffix in `rest`."""
    splits = prefixes.withColumn("k", expr("explode(sequence(0, size(words) - 1))"))
    return splits.withColumn("rest", expr("slice(words, k + 1, size(words))"))


def _phrases_to_count(prefixes: DataFrame, rule: PhraseRule) -> DataFrame:
    """Return all suffixes of each prefix. An extension subsuming it may miss at most `slack` of its `occurrences`."""
    occurrences = element_at("counts", -1)
    return _split_prefixes(prefixes).select(
        xxhash64("rest").alias("key"),
        col("rest").alias("words"),
        ((col("k") == 0) & (size("words") < rule.max_words)).alias("grow"),
        occurrences.alias("occurrences"),
        call_function(
            "div", occurrences * (100 - rule.absorbed_percent), lit(100)
        ).alias("slack"),
    )


def _filter_subsumed_phrases(
    prefixes: DataFrame, counts: DataFrame, rule: PhraseRule
) -> DataFrame:
    """Drop phrases subsumed by a longer phrase and return the rest with their lowest-scoring split.

    Checking one-word extensions is sufficient: a longer candidate is never more frequent than an extension it contains.
    """
    extensions = (
        counts.filter(col("side") != ITSELF)
        .groupBy("key")
        .agg(F.max("count").alias("longer"))
    )
    phrases = prefixes.withColumn("a", element_at("counts", -1)).join(
        extensions, "key", "left"
    )
    phrases = phrases.filter(
        isnull("longer") | (100 * col("longer") < rule.absorbed_percent * col("a"))
    )
    splits = (
        _split_prefixes(phrases)
        .filter("k > 0")
        .withColumns({"rest": xxhash64("rest"), "l": expr("counts[k - 1]")})
    )
    splits = splits.join(
        counts.filter(col("side") == ITSELF).selectExpr("key AS rest", "count AS r"),
        "rest",
    )
    scored_split = struct(
        association_score(*map(col, ("a", "n", "l", "r"))).alias("score"), "k", "l", "r"
    )
    min_splits = splits.groupBy("lang", "phrase", "a", "n").agg(
        F.min(scored_split).alias("cut")
    )
    return min_splits.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _rank_phrases(phrases: DataFrame, rule: PhraseRule) -> DataFrame:
    """Keep the top-k phrases per language. Window size is bounded by the current top-k plus one pass's candidates."""
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(desc("score"), desc("a"), "phrase")
    )
    ranked = phrases.select(
        "lang", rank.cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
    return ranked.filter(col("rank") <= rule.top)


def _extend_prefixes(
    prefixes: DataFrame, counts: DataFrame, vocabulary: DataFrame, rule: PhraseRule
) -> DataFrame:
    """Generate frequent one-word extensions. At `max_words`, the bound is also capped by the last split's score."""
    next_words = counts.filter(col("side") == AFTER).withColumnRenamed("count", "a")
    children = prefixes.join(next_words, "key").join(
        vocabulary.select("word", "spelling", "count"), "word"
    )
    words = array_append("words", col("word"))
    last_split_score = association_score(
        col("a"), col("n"), element_at("counts", -1), col("count")
    )
    return children.select(
        xxhash64(words).alias("key"),
        "lang",
        "n",
        concat_ws(" ", "phrase", "spelling").alias("phrase"),
        words.alias("words"),
        array_append("counts", col("a")).alias("counts"),
        least("bound", when(size(words) == rule.max_words, last_split_score)).alias(
            "bound"
        ),
    )


def _prune_frontier(
    frontier: DataFrame, top_phrases: DataFrame, rule: PhraseRule
) -> DataFrame:
    thresholds = top_phrases.filter(col("rank") == rule.top).select("lang", "score")
    return (
        frontier.join(thresholds, "lang", "left")
        .filter("score IS NULL OR bound >= score")
        .drop("score")
    )
