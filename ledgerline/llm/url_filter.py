"""Allow or block pages by URL rules, falling back to the host's link graph scores when no rule matches.

Everything here is a DataFrame operation; no Python runs on executors.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    create_map,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substr,
    substring_index,
    translate,
    when,
)

from ledgerline.llm.link_graph import is_distrusted, propagate_trust
from ledgerline.operators.joins import lookup_join
from ledgerline.sources.scratch import IntermediateStore, materialize

# Hostname keywords that indicate gambling, pornography or pharmacy spam.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_LINKED_HOST = r"""(?i)<a\s(?![^<>]*\bnofollow\b)[^<>]*?(?<![\w-])href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and the next `/`, `?` or `#`; empty if missing."""
    return _lower_ascii(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path that follows the host, up to `?` or `#`."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def create_rule_table(
    spark: SparkSession, allow: Sequence[str] = (), block: Sequence[str] = ()
) -> DataFrame:
    """Build a small rule table for `classify_urls`. Long lists should be read from files instead."""
    rule_map = create_map(
        lit("allow"),
        _string_array_literal(allow),
        lit("block"),
        _string_array_literal(block),
    )
    by_verdict = spark.range(1, numPartitions=1).select(
        explode(rule_map).alias("verdict", "rules")
    )
    return by_verdict.select(explode("rules").alias("rule"), "verdict")


def extract_host_edges(pages: DataFrame) -> DataFrame:
    """Extract distinct cross-host edges (`src`, `dst`) from the pages' `html`, excluding `nofollow` links."""
    linked_hosts = array_distinct(
        regexp_extract_all(col("html").cast("string"), lit(_LINKED_HOST))
    )
    edges = pages.select(
        url_host(col("url")).alias("src"), explode(linked_hosts).alias("dst")
    )
    return (
        edges.withColumn("dst", _lower_ascii(col("dst")))
        .filter("src != '' AND src != dst")
        .distinct()
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching `rule` and its `verdict` for each `host` and `path`. Ties resolve to block.

    Each URL is expanded into its candidate domain suffixes and path prefixes, so rules can be matched by equi-join.
    """
    rule_host = substring_index("rule", "/", 1)
    rules = rules.dropna(subset=["rule", "verdict"]).select(
        _lower_ascii(rule_host).alias("domain"),
        substr("rule", length(rule_host) + 1).alias("prefix"),
        struct(length("rule"), "verdict", "rule").alias("fit"),
    )
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array(
        *[substring_index("host", ".", -depth) for depth in range(1, max_depth + 1)]
    )
    prefix_lengths = rules.select("domain", length("prefix").alias("length")).distinct()
    candidates = lookup_join(
        urls.withColumn("domain", explode(domains)), prefix_lengths, ["domain"], "inner"
    )
    matches = candidates.withColumn("prefix", left("path", "length")).join(
        rules, ["domain", "prefix"]
    )
    return (
        matches.groupBy("host", "path")
        .agg(F.max("fit").alias("fit"))
        .select("host", "path", "fit.rule", "fit.verdict")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    spam_words: Sequence[str] = SPAM_WORDS,
    min_distrust: float = 0.01,
    damping: float = 0.85,
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, matched `rule`, `verdict`, and host `trust` and `distrust` scores.

    `rules` has a `rule` column, such as `example.net/en/`, and a `verdict` of allow or block. A rule matches its host
    and all subdomains by path prefix, and the longest match takes precedence. Unmatched pages are classified using the
    link graph. Trusted seeds are hosts with a page allowed by a rule. Blocked seeds are hosts, crawled or only linked
    to, whose root page is blocked by a rule or whose name contains a word in `spam_words`. A host is blocked if its
    `distrust` is at least `min_distrust` and exceeds its `trust`. Scores propagate until every verdict is final.

    A null URL, or one without `://`, has an empty host and path and is allowed. Null or empty HTML has no links, and
    HTML is never truncated. Every row is classified, so duplicate rows and null ids are preserved. Other columns are
    ignored, and empty input produces no rows.
    """
    urls = pages.select(
        "page_id",
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
    )
    with IntermediateStore() as intermediates:
        edges = intermediates.store(extract_host_edges(pages))
        hosts = intermediates.store(
            urls.select("host").union(edges.select("dst")).distinct()
        )
        root_urls = hosts.withColumn("path", lit("/"))
        rule_matches = materialize(
            match_rules(urls.select("host", "path").union(root_urls), rules)
        )
        host_words = split("host", "[^a-z]+")
        seeds = (
            rule_matches.filter("verdict = 'allow' OR path = '/'")
            .select("host", (col("verdict") == "allow").alias("trusted"))
            .union(
                hosts.filter(
                    arrays_overlap(host_words, _string_array_literal(spam_words))
                ).select("host", lit(False))
            )
        )
        scores = propagate_trust(edges, seeds, damping, min_distrust)
    scored_urls = urls.join(rule_matches, ["host", "path"], "left").join(
        scores, "host", "left"
    )
    distrusted = is_distrusted(col("trust"), col("distrust"), min_distrust)
    verdict = coalesce("verdict", when(distrusted, "block").otherwise("allow"))
    result = scored_urls.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )
    return result.fillna(0.0, ["trust", "distrust"])


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _string_array_literal(values: Sequence[str]) -> Column:
    return lit(list(values)).cast("array<string>")
