"""Page extraction, URL judging and neighbour search on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmart.llm import hosts, neighbours, pages


def test_article_text_without_the_parts_around_it(spark):
    page = ("<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>Two\n  <b>words</b>.<br>More"
            "<p>Yes.</p><script>x('</p>')</script></article><div class='comments'><p>Great page, thank you so much for it all.</p></div><footer>&copy; us</footer>")
    rows = [(1, page), (2, None), (3, ""), (4, "<nav>Menu</nav>"), (5, "<article><p>Cut of")]
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    want = {1: "A & B\n\nTwo words. More\n\nYes.", 2: "", 3: "", 4: "", 5: "Cut of"}
    assert got == {k: (v, len(v)) for k, v in want.items()}


@pytest.mark.parametrize("before", [
    "<head><title>T</title><meta charset=utf-8><body>", "<head class=nav><style>p {}</style>", "<svg-icon name=x></svg-icon>", "<select-box>", "<svg/>",
    '<svg viewBox="0 0 1 1" />', "<select>", "<button>", "<SVG><text>Logo</text></SVG>", "<script>var a = '<p>';</script>"])
def test_article_after_elements_without_an_end_tag(before):
    assert pages.main_text(f"{before}<article><p>The first words.</p><p>The last words.</p></article>") == "The first words.\n\nThe last words."


LONG = "The council met on Monday to speak about the new bridge and what it would cost the town."


@pytest.mark.parametrize("page", [
    "<div class='content no-sidebar'>{}</div>", "<div class='page has-header with-menu'>{}</div>", "<form action=/x><h1>Bridge</h1>{}</form>",
    "<div id='sidebar-layout'><article>{}</article></div><div class=comments><article class=comment><p>I liked this a lot, and so did all my friends.</p></article></div>",
    "<div><a>Home</a> <a>World news</a></div>{}<div><a>Terms</a> <a>Privacy</a></div>", "<ul><li><a>Home</a><li><a>Sport</a></ul><div>{}</div>"])
def test_wrappers_and_unmarked_menus(page):
    article = f"<p>{LONG}</p><p>Nobody agreed.</p><p>{LONG}</p>"
    assert pages.main_text(page.format(article)).removeprefix("Bridge\n\n") == f"{LONG}\n\nNobody agreed.\n\n{LONG}"


def test_neighbours_decide_about_unmarked_blocks():
    block = lambda words, links: (f"{words} words", words, links, False, False)
    decide = lambda *found: pages.kept(pages.trained_tree(), pages.features([*found])).tolist()
    assert decide(block(40, 0), block(2, 0), block(40, 0))[1] and not decide(block(2, 2), block(2, 0), block(4, 4))[1]


def test_open_scripts_reach_to_the_end_of_the_page():
    assert pages.main_text("<article><p>The first words.</p><script>let a = '<p>b</p>'") == "The first words."


def test_urls_follow_rules_then_links(spark):
    rules = [("allow", "org", "/"), ("block", "bad.org", "/x/")]
    link = lambda to: f'<a href="http://{to}/">x</a>'
    rows = [(1, "http://Good.ORG/a?b#c", link("friend.net")), (2, "https://www.bad.org/x/1", ""), (3, "http://friend.net", ""),
            (4, "http://spam.net/p", link("www.bad.org")), (5, None, None), (6, "no scheme", ""), (7, "http://far.net/", "")]
    got = {r["page_id"]: tuple(r)[1:] for r in hosts.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules)
           .select("page_id", "host", "path", "rule", "verdict").collect()}
    assert got == {1: ("good.org", "/a", "org/", "allow"), 2: ("www.bad.org", "/x/1", "bad.org/x/", "block"), 3: ("friend.net", "", None, "allow"),
                   4: ("spam.net", "/p", None, "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("far.net", "/", None, "allow")}


def test_host_with_mostly_allowed_pages_is_allowed(spark):
    rules = [("allow", "com", "/a/"), ("block", "com", "/b/")]
    paths = {"mixed.com": ["/a/1", "/a/2", "/a/3", "/b/1", "/b/2", "/c"], "good.com": ["/a/1"] * 9, "bad.com": ["/b/1", "/b/2", "/a/1", "/c"]}
    rows = [(f"http://{host}{path}", "") for host, own in paths.items() for path in own]
    judged = hosts.judge_urls(spark.createDataFrame(rows, "url string, html string"), rules).filter("path = '/c'")
    assert {r["host"]: r["verdict"] for r in judged.collect()} == {"mixed.com": "allow", "bad.com": "block"}


def test_propagation_equals_the_solved_equations(spark):
    edges = [("a", "b", 2), ("a", "c", 1), ("b", "a", 1), ("c", "d", 1)]
    got = hosts.propagate(spark.createDataFrame([("a", 3.0)], "host string, seed double"), spark.createDataFrame(edges, "src string, dst string, n long"), tolerance=1e-7)
    flow = np.zeros((4, 4))
    for a, b, n in edges:
        flow["abcd".index(b), "abcd".index(a)] = n / sum(e[2] for e in edges if e[0] == a)
    want = np.linalg.solve(np.eye(4) - 0.85 * flow, [0.45, 0, 0, 0])
    assert np.allclose([r["score"] for r in got.orderBy("host").collect()], want, atol=1e-6)


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(8, 24))[rng.integers(0, 8, 600)] + rng.normal(size=(600, 24))
    vectors[5] = vectors[6]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (1000, [0.0] * 24), (1100, [float("nan")] * 24), (1200, [None] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table.filter(F.col("vec_id") % 50 == 0), block=7).toPandas()
    hits = 0
    for query, own in got.groupby("query_id"):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        distance[query] = np.inf
        assert own.sort_values("rank")["score"].is_monotonic_increasing and np.allclose(distance[own["vec_id"]], own["score"])
        hits += len(set(np.argsort(distance)[:10]) & set(own["vec_id"]))
    assert got["query_id"].nunique() == 12 and hits >= 0.9 * 120


def test_few_candidates_are_all_returned(spark):
    table = spark.createDataFrame([(i, [float(i + 1), 1.0]) for i in range(4)], "vec_id long, embedding array<double>")
    assert neighbours.nearest(table, table.filter("vec_id = 0")).count() == 3
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0
