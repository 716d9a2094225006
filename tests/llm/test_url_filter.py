"""Tests for rule-based URL filtering with a link graph fallback. All hosts and pages are synthetic."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.link_graph import propagate_trust
from tallyhouse.llm.queries import URL_RULES, url_verdicts
from tallyhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    extract_host_links,
    classify_pages,
)
from tests.llm.corpus import collect_multiset, with_conflicting_columns


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    )


def make_html_with_links(*hosts: str) -> str:
    return "".join(f'<p>See <a href="https://{host}/page">this</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.NET/en/Page?q=/de/#x": (
            "www.example.net",
            "/en/Page",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "x://a.example.com/de/?next=http://b.org/fr/": (
            "a.example.com",
            "/de/",
            "example.com/de/",
            BLOCK,
        ),
        "://org/fr/\nx": ("org", "/fr/\nx", "org/fr/", ALLOW),
        "http://É.planet/": ("É.planet", "/", None, None),
        "http://a.net?x=/": ("a.net", "", None, None),
        "example.net/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    verdicts_df = apply_rules(
        make_pages_df(
            spark, [(page_id, url, None) for page_id, url in enumerate(cases)]
        ),
        URL_RULES,
    )
    assert [tuple(row[1:]) for row in sorted(verdicts_df.collect())] == list(
        cases.values()
    )


def test_block_rule_takes_precedence_on_tie(spark):
    verdicts_df = apply_rules(
        make_pages_df(spark, [(1, "http://a.test/", None)]),
        [Rule(ALLOW, "A.test"), Rule(BLOCK, "A.test")],
    )
    assert verdicts_df.first().verdict == BLOCK


def test_extracts_edges_only_from_external_links_without_nofollow(spark):
    html = """<A class=x HREF='//One.test'> <a href=http://two.test?q> <a href="/local"> <img src="http://three.test">
        <a href="http://four.test" rel="nofollow"> <abbr href="http://five.test">"""
    edges_df = extract_host_links(
        make_pages_df(
            spark,
            [
                (1, "http://own.test/", html),
                (2, None, html),
                (3, "http://own.test/", None),
            ],
        )
    )
    assert collect_multiset(edges_df) == Counter(
        [("own.test", "one.test"), ("own.test", "two.test")]
    )


def test_scores_match_exact_personalised_pagerank(spark):
    adjacency = np.random.default_rng(2).random((30, 30)) < 0.08
    adjacency[:, 0] = True
    edges = [
        (str(source), str(target)) for source, target in np.argwhere(adjacency)
    ] * 2 + [(None, "1")]
    np.fill_diagonal(adjacency, False)
    seeds = [
        ("1", True),
        ("2", True),
        ("2", True),
        ("3", False),
        (None, False),
        ("4", None),
    ]
    score_rows = propagate_trust(
        spark.createDataFrame(edges, "source string, target string"),
        spark.createDataFrame(seeds, "host string, trusted boolean"),
        damping=0.5,
    ).collect()

    for score_column, graph, seed_hosts in [
        ("trust", adjacency, [1, 2]),
        ("distrust", adjacency.T, [3]),
    ]:
        transition_matrix = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(30) - 0.5 * transition_matrix.T, np.isin(np.arange(30), seed_hosts)
        )
        scores = {int(row.host): row[score_column] for row in score_rows}
        assert [scores.get(host, 0) for host in range(30)] == pytest.approx(
            expected, abs=0.002
        )


def test_distrust_propagates_from_spam_along_inbound_links_only(spark):
    sites = {
        "big-casino.test": (["victim.test"], BLOCK),
        "affiliate.test": (["big-casino.test"], BLOCK),
        "farm.test": (["affiliate.test"], BLOCK),
        "victim.test": ([], ALLOW),
        "library.org": (["journal.test"], ALLOW),
        "journal.test": (["big-casino.test"], ALLOW),
        "roads.test": ([], ALLOW),
    }
    rows = [
        (
            page_id,
            f"http://{host}/fr/",
            "x" * 500_000 + make_html_with_links(*sites[host][0]),
        )
        for page_id, host in enumerate(sites)
    ]
    edge_case_rows = [
        (None, None, make_html_with_links("big-casino.test")),
        (9, "", ""),
        (9, "", ""),
    ]
    verdicts_df = classify_pages(make_pages_df(spark, rows + edge_case_rows), URL_RULES)
    assert collect_multiset(verdicts_df, "host", "verdict") == Counter(
        [(host, sites[host][1]) for host in sites] + [("", ALLOW)] * 3
    )


def test_empty_input_returns_no_rows(spark):
    assert classify_pages(make_pages_df(spark, []), []).collect() == []
