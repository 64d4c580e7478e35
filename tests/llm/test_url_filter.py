"""Tests for URL filtering rules and trust propagation over the link graph."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from ledgerline.llm import check_sql, jobs
from ledgerline.llm.link_graph import is_distrusted, propagate_trust
from ledgerline.llm.url_filter import (
    extract_host_edges,
    classify_urls,
    create_rule_table,
)
from tests.llm.corpora import table, with_conflicting_columns
from tests.tables import assert_equals_sql, to_multiset, get_physical_plan

PAGES_SCHEMA = "page_id long, url string, html string"


def make_link(host):
    return f'<a class="x" href="https://{host}/page">more</a>'


def test_url_rules_match_reference_sql_without_python_udfs(spark, sample_dir, writes):
    result = jobs.url_verdicts(spark, sample_dir)
    assert assert_equals_sql(
        result.select("page_id", "host", "path", "rule"),
        sample_dir,
        check_sql.URL_RULES_SQL,
    )
    plans = " ".join(
        get_physical_plan(df) for df in [result, *[df for df, _ in writes]]
    )
    assert not any(
        node in plans
        for node in (
            "Python",
            "Arrow",
            "Pandas",
            "ExistingRDD",
            "Cartesian",
            "NestedLoop",
        )
    )


def test_url_rules_take_precedence_over_link_graph_scores(spark):
    cases = [
        (
            "http://A.Example.NET/en/x?q=/y#z",
            None,
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", None, "notexample.net", "/en/", "net/", "block"),
        ("x://É.org#/fr/", None, "É.org", "", None, "allow"),
        ("a?b://tie.org/a://c", None, "tie.org", "/a://c", "tie.org/a", "block"),
        ("no scheme", make_link("bad.net"), "", "", None, "allow"),
        (None, None, "", "", None, "allow"),
        ("http://best-casino.com/", None, "best-casino.com", "/", None, "block"),
        ("http://alphabets.com/", None, "alphabets.com", "/", None, "allow"),
        (
            "http://farm.com/",
            "<p>filler</p>" * 100_000 + make_link("uncrawled.net"),
            "farm.com",
            "/",
            None,
            "block",
        ),
        ("http://feeder.com/", make_link("farm.com"), "feeder.com", "/", None, "block"),
        (
            "http://seed.org/fr/",
            make_link("cited.com"),
            "seed.org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
        ("http://cited.com/", make_link("farm.com"), "cited.com", "/", None, "allow"),
        (
            "http://bad.net/",
            make_link("alphabets.com"),
            "bad.net",
            "/",
            "net/",
            "block",
        ),
    ]
    indexed_cases = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages = with_conflicting_columns(
        table(
            spark,
            [(page_id, *case[:2]) for page_id, case in indexed_cases],
            PAGES_SCHEMA,
        )
    )
    rules = create_rule_table(
        spark, ["example.net/en/", "org/fr/", "tie.org/a"], ["net/", "tie.org/a"]
    )
    result = classify_urls(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert to_multiset(result) == to_multiset(
        (page_id, *case[2:]) for page_id, case in indexed_cases
    )


def test_host_edges_include_only_followable_external_links(spark):
    html = """<A HREF=//One.com/a> <a href='http://two.com'> <a href="/local"> <a href="http://own.com/">
              <a rel="nofollow" href="http://ad.com"> <a data-href="http://data.com"> <img src="http://img.com/a">"""
    edges = extract_host_edges(
        table(spark, [(1, "http://own.com/", html + html)], PAGES_SCHEMA)
    )
    assert to_multiset(edges) == to_multiset(
        [("own.com", "one.com"), ("own.com", "two.com")]
    )


def test_trust_scores_match_power_iteration(spark):
    rng = random.Random(1)
    num_hosts = 30
    iterations = 4
    links = {
        (rng.randrange(num_hosts), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(120)
    }
    seeds = [(0, True), (1, True), (1, False), (2, False), (2, False)]
    edges = table(
        spark, [(str(src), str(dst)) for src, dst in links], "src string, dst string"
    )
    seeds_df = table(
        spark,
        [(str(host), trusted) for host, trusted in seeds],
        "host string, trusted boolean",
    )
    scores = {
        int(row.host): row
        for row in propagate_trust(edges, seeds_df, iterations=iterations).collect()
    }
    matrix = np.zeros((num_hosts, num_hosts))
    matrix[tuple(zip(*links))] = 1
    for column, trusted, adjacency in (
        ("trust", True, matrix),
        ("distrust", False, matrix.T),
    ):
        expected = seed_scores = np.array(
            [float((host, trusted) in seeds) for host in range(num_hosts)]
        )
        for _ in range(iterations):
            expected = (
                seed_scores
                + 0.85 * (expected / np.maximum(adjacency.sum(axis=1), 1)) @ adjacency
            )
        assert [
            scores[host][column] if host in scores else 0 for host in range(num_hosts)
        ] == pytest.approx(expected)


def test_classify_urls_handles_empty_pages_and_rules(spark):
    assert (
        classify_urls(
            table(spark, [], PAGES_SCHEMA), create_rule_table(spark)
        ).collect()
        == []
    )


def test_blocked_hosts_match_exact_solution_on_long_chain(spark):
    num_hosts = 32
    links = [*((host + 1, host) for host in range(30)), (31, 3)]
    edges = table(
        spark, [(str(src), str(dst)) for src, dst in links], "src string, dst string"
    )
    seeds = table(spark, [("0", False), ("31", True)], "host string, trusted boolean")
    blocked = propagate_trust(edges, seeds).where(
        is_distrusted(col("trust"), col("distrust"), 0.01)
    )
    matrix = np.zeros((num_hosts, num_hosts))
    identity = np.eye(num_hosts)
    matrix[tuple(zip(*links))] = 1
    trust, distrust = (
        np.linalg.solve(
            identity - 0.85 * adjacency.T / np.maximum(adjacency.sum(axis=1), 1),
            identity[seed],
        )
        for adjacency, seed in ((matrix, 31), (matrix.T, 0))
    )
    expected = np.flatnonzero((distrust >= 0.01) & (distrust > trust)).tolist()
    assert (
        sorted(int(row.host) for row in blocked.collect()) == expected
        and 20 < max(expected) < 30
    )
