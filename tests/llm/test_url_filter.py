"""Tests for URL filtering. All hosts and pages are fictitious."""

import numpy as np
import pytest

from tallyfit.frames import create_local_df
from tallyfit.llm import queries
from tallyfit.llm.link_graph import propagate_trust
from tallyfit.llm.url_filter import extract_host_links, classify_urls
from tests.llm.corpus import make_documents_df, sort_nulls_first
from tests.support import collect_sorted_rows

SCHEMA = queries.SCHEMAS["pages"]


def make_page_with_links(host, *targets):
    return (
        0,
        f"https://{host}/",
        "".join(f'<a class="x" href="https://{target}/a">a</a>' for target in targets),
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://WWW.Example.NET/en/x?q=/de/#/": (
            "www.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://a.net?next=http://b.org/fr/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://É.org/fr/\nx": ("É.org", "/fr/\nx", "org/fr/", "allow"),
        "http://example.com/de/"
        + "x"
        * 100_000: ("example.com", "/de/" + "x" * 100_000, "example.com/de/", "block"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://casino-win.org/en/": ("casino-win.org", "/en/", None, "block"),
        "http://casino-win.org/fr/": ("casino-win.org", "/fr/", "org/fr/", "allow"),
        "http://roads.org/": ("roads.org", "/", None, "allow"),
        **dict.fromkeys(["a.net/", "", "://", None], ("", "", None, "allow")),
    }
    rows = [
        *((n, url, None) for n, url in enumerate(cases)),
        *[(None, "x://net/", "<a " * 50_000)] * 2,
    ]
    result_df = classify_urls(
        make_documents_df(spark, rows, SCHEMA), queries.URL_RULES
    ).drop("trust", "distrust")
    assert collect_sorted_rows(result_df) == sort_nulls_first(
        (n, *cases[url]) for n, url, _ in rows
    )


def test_extracts_edges_only_from_hyperlinks_with_host(spark):
    html = """<A HREF='//B.org'> <a href=http://c.org/x> <a href="/d"> <a href="mailto:e@e.org"> <img src="//f.org">"""
    pages_df = create_local_df(
        spark, [(1, "http://a.org", html), (2, None, html)], SCHEMA
    )
    assert collect_sorted_rows(extract_host_links(pages_df)) == [
        ("a.org", "b.org"),
        ("a.org", "c.org"),
    ]


def test_distrust_propagates_backward_and_trust_forward(spark):
    pages = [
        make_page_with_links("bad", "victim"),
        make_page_with_links("farm", "bad"),
        make_page_with_links("feeder", "farm"),
        make_page_with_links("good", "reporter"),
        make_page_with_links("reporter", "farm"),
        make_page_with_links("victim"),
        make_page_with_links("booster", "casino"),
    ]
    seeds_df = create_local_df(
        spark,
        [("good", True), ("bad", False), ("casino", False)],
        "host string, trusted boolean",
    )
    result_df = classify_urls(create_local_df(spark, pages, SCHEMA), [], seeds_df)
    assert {row.host for row in result_df.collect() if row.verdict == "block"} == {
        "bad",
        "farm",
        "feeder",
        "booster",
    }


def test_trust_scores_match_linear_system_solution(spark):
    rng, n_hosts = np.random.default_rng(0), 150
    adjacency = rng.random((n_hosts, n_hosts)) < 0.02
    adjacency[:, 0] = True
    edges = [
        *((str(a), str(b)) for a, b in zip(*np.nonzero(adjacency))),
        ("1", "0"),
        (None, "1"),
    ]
    seeds = [("3", True), ("4", True), ("4", True), ("0", False), (None, False)]
    np.fill_diagonal(adjacency, False)

    result_df = propagate_trust(
        create_local_df(spark, edges, "source string, target string"),
        create_local_df(spark, seeds, "host string, trusted boolean"),
        damping=0.3,
        tolerance=1e-4,
    )

    scores = np.zeros((n_hosts, 2))
    for host, *values in result_df.collect():
        scores[int(host)] = values
    for column, (matrix, seed_ids) in zip(
        scores.T, [(adjacency, [3, 4]), (adjacency.T, [0])]
    ):
        transitions = matrix / matrix.sum(axis=1, keepdims=True).clip(1)
        assert column == pytest.approx(
            np.linalg.solve(
                np.eye(n_hosts) - 0.3 * transitions.T, np.isin(range(n_hosts), seed_ids)
            ),
            abs=1e-4,
        )


def test_url_verdicts_query_classifies_every_page(spark, small_tables):
    urls_by_id = dict(
        collect_sorted_rows(
            queries.read_corpus_table(spark, small_tables, "pages").drop("html")
        )
    )
    actual = queries.url_verdicts(spark, small_tables).collect()
    assert sorted(row.page_id for row in actual) == sorted(urls_by_id)
    assert all(f"://{row.host}{row.path}" in urls_by_id[row.page_id] for row in actual)
    assert {row.verdict for row in actual if row.rule is None} == {"allow", "block"}
