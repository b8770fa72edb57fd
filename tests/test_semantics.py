"""Hand-computed cases for the rules that are easy to get wrong.

All rows below are small inputs made up for these tests.
"""

import datetime as dt
import random
import re
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmart.functions.ordering import global_rank, tile_of_rank
from shelfmart.operators import activity, affinity, catalog, graph, ingest, ranking
from shelfmart.operators.checks import IntegrityError
from shelfmart.operators.merge import upsert
from shelfmart.session import Scratch
from shelfmart.sources.schemas import BOOKS_RAW


def book_row(book_id, **kw):
    row = {f.name: None for f in BOOKS_RAW.fields}
    row.update(book_id=book_id, goodreads_book_id=book_id + 1000, best_book_id=book_id + 2000,
               work_id=book_id + 3000, title=f"Title {book_id}")
    row.update(kw)
    return tuple(row[f.name] for f in BOOKS_RAW.fields)


def books_df(spark, rows):
    return spark.createDataFrame(rows, BOOKS_RAW)


def test_years_and_ratings_are_cleaned(spark):
    years = [Decimal("2008.0"), Decimal("0"), Decimal("-720"), Decimal("1999.5"), None]
    rows = [book_row(i + 1, original_publication_year=y, average_rating=Decimal("4.345")) for i, y in enumerate(years)]
    out = ingest.load_books(books_df(spark, rows)).orderBy("book_id").collect()
    assert [r.publication_year for r in out] == [2008, 0, None, None, None]
    assert all(r.avg_rating == Decimal("4.35") for r in out)


def test_blank_text_becomes_null_and_meta_keeps_every_key(spark):
    rows = [book_row(1, authors="", language_code="", isbn="", publisher="Orbit")]
    out = ingest.load_books(books_df(spark, rows)).first()
    assert out.authors is None and out.language_code is None
    assert set(out.meta) == {"isbn", "isbn13", "publisher", "goodreads_book_id", "best_book_id", "work_id"}
    assert out.meta["isbn"] is None and out.meta["publisher"] == "Orbit" and out.meta["goodreads_book_id"] == "1001"


def test_empty_title_fails_the_load(spark):
    from shelfmart.operators.checks import enforce

    rows = [book_row(1, title="")]
    with pytest.raises(IntegrityError):
        enforce(ingest.books_rules(ingest.load_books(books_df(spark, rows))))


def test_upsert_replaces_counts_even_with_null(spark):
    target = spark.createDataFrame([(1, 1, 7), (1, 2, 7)], "book_id long, tag_id long, tag_count int")
    source = spark.createDataFrame([(1, 1, 2), (1, 2, None), (1, 3, 5)], "book_id long, tag_id long, tag_count int")
    out = {(r.book_id, r.tag_id): r.tag_count for r in upsert(target, source, ["book_id", "tag_id"]).collect()}
    assert out == {(1, 1): 2, (1, 2): None, (1, 3): 5}


def test_initial_tag_load_sums_and_delta_rejects_repeats(spark):
    books = ingest.load_books(books_df(spark, [book_row(1)]))
    raw = spark.createDataFrame([(1001, 5, 3), (1001, 5, 4)], "goodreads_book_id long, tag_id long, tag_count int")
    assert ingest.load_book_tags(raw, books).first().tag_count == 7
    tags = spark.createDataFrame([(5, "x")], "tag_id long, tag_name string")
    delta = raw.withColumn("batch_no", F.lit(1))
    with pytest.raises(IntegrityError):
        ingest.merge_tag_batch(ingest.load_book_tags(raw, books), delta, books, tags)


def test_quality_score_example(spark):
    df = spark.createDataFrame([(1, 10, Decimal("3.00")), (2, 20, Decimal("2.00")), (3, None, None)],
                               "book_id long, ratings_count int, avg_rating decimal(3,2)")
    out = {r.book_id: r.quality_score for r in ranking.quality_score(df).collect()}
    assert out == {1: Decimal("1.4"), 2: Decimal("1.6"), 3: Decimal("3.0")}


@pytest.mark.parametrize("n", [1, 7, 100, 250, 1999])
def test_tiles_match_ntile(spark, n):
    df = spark.range(n).select(F.col("id").alias("k"))
    ranked = global_rank(df, [F.col("k").asc()], "r", num_ranges=7)
    tiles = [r.t for r in ranked.select(tile_of_rank(F.col("r"), F.lit(n), 100).alias("t")).orderBy("t").collect()]
    expected = []
    q, m = divmod(n, 100)
    for t in range(100):
        expected += [t + 1] * (q + 1 if t < m else q)
    assert tiles == expected


def test_global_rank_is_a_permutation_in_order(spark):
    rnd = random.Random(3)
    vals = [(rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(vals, "v int, id int")
    got = global_rank(df, [F.col("v").asc(), F.col("id").asc()], "r", num_ranges=11).orderBy("r").collect()
    assert [r.r for r in got] == list(range(1, 3001))
    assert [(r.v, r.id) for r in got] == sorted(vals)


def test_dense_rank_puts_null_counts_first(spark):
    bridge = spark.createDataFrame([(1, 1, None), (2, 1, 9), (3, 1, 9), (4, 1, 8)], "book_id long, tag_id long, tag_count int")
    tags = spark.createDataFrame([(1, "x")], "tag_id long, tag_name string")
    out = sorted((r.rank, r.tag_count or -1) for r in ranking.top_n_by_tag(bridge, tags, 2).collect())
    assert out == [(1, -1), (2, 9), (2, 9)]


def test_rollup_labels_and_empty_total(spark):
    schema = "book_id long, language_code string, publication_year int"
    df = spark.createDataFrame([(1, "eng", 2000), (2, None, None)], schema)
    rows = [tuple(r) for r in catalog.language_year_rollup(df).collect()]
    assert sorted(r for r in rows if r[0] == "ALL" and r[1] is None) == sorted(
        [("ALL", None, 1, 0), ("ALL", None, 1, 1), ("ALL", None, 2, 2)])
    assert len(rows) == 5
    empty = catalog.language_year_rollup(spark.createDataFrame([], schema)).collect()
    assert [tuple(r) for r in empty] == [("ALL", None, 0, 2)]


def test_pivot_zeros_and_nulls(spark):
    books = spark.createDataFrame([(1, "a"), (2, "b")], "book_id long, title string")
    bridge = spark.createDataFrame([(2, 10, None)], "book_id long, tag_id long, tag_count int")
    tags = spark.createDataFrame([(10, "fantasy")], "tag_id long, tag_name string")
    out = {r.book_id: tuple(r)[2:] for r in ranking.tag_pivot(books, bridge, tags).collect()}
    assert out == {1: (0, 0, 0, 0), 2: (None, 0, 0, 0)}


def test_gaps_and_calendar(spark):
    days = [dt.datetime(2024, 1, d, 12) for d in (1, 2, 5, 7)]
    ev = spark.createDataFrame([(1, d) for d in days], "user_id long, event_time timestamp_ntz")
    gaps = sorted(tuple(r) for r in activity.activity_gaps(ev).collect())
    assert gaps == [(1, dt.date(2024, 1, 3), dt.date(2024, 1, 4), 2), (1, dt.date(2024, 1, 6), dt.date(2024, 1, 6), 1)]
    cal = activity.activity_calendar(ev).collect()
    assert len(cal) == 7 and sum(r.has_event for r in cal) == 4


def test_cohorts_from_timeline(spark):
    ratings = spark.createDataFrame([(1, b, 4) for b in range(32)] + [(2, 5, 3)], "user_id long, book_id long, rating int")
    tl = activity.rating_timeline(ratings)
    out = sorted((r.cohort_age_m, r.active_users) for r in activity.cohort_retention(tl, "user_id", "activity_date").collect())
    assert out == [(0, 2), (1, 1)]
    assert activity.activity_gaps(tl.select("user_id", F.col("activity_date").alias("event_time"))).count() == 0


def test_exact_percentiles_match_numpy(spark):
    rnd = random.Random(5)
    vals = [rnd.choice([None, float(rnd.randint(0, 40)), rnd.random() * 10]) for _ in range(997)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = catalog.exact_percentiles(df, {"x": "x"}, {"p50": 0.5, "p90": 0.9, "p0": 0.0}).first()
    arr = np.array([v for v in vals if v is not None])
    assert got.p50_x == pytest.approx(np.percentile(arr, 50))
    assert got.p90_x == pytest.approx(np.percentile(arr, 90))
    assert got.p0_x == pytest.approx(arr.min())


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    edges = [(rnd.randint(0, 300), rnd.randint(0, 300)) for _ in range(220)] + [(1000 + i, 1001 + i) for i in range(40)]
    nodes = sorted({n for e in edges for n in e} | {5000})
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    e = spark.createDataFrame(edges, "src long, dst long")
    nd = spark.createDataFrame([(n,) for n in nodes], "node long")
    got = {r.node: (r.component, r.size) for r in graph.connected_components(nd, e).collect()}
    assert got == expected


def test_foreign_key_check_reports_each_orphan_key_once_with_its_rows(spark):
    from shelfmart.operators.checks import check_foreign_key

    parent = spark.createDataFrame([(1,), (2,), (None,)], "book_id long")
    child = spark.createDataFrame(
        [(1, 10)] * 50 + [(3, 11), (3, 12), (4, 13), (None, 14), (2, 15)], "book_id long, user_id long")
    got = {(r.book_id, r.n_rows) for r in check_foreign_key(child, parent, "book_id").collect()}
    assert got == {(3, 2), (4, 1)}
    renamed = parent.withColumnRenamed("book_id", "id")
    assert check_foreign_key(child.where("book_id <= 2"), renamed, "book_id", "id").isEmpty()


def test_foreign_key_check_on_composite_keys(spark):
    from shelfmart.operators.checks import check_foreign_key

    parent = spark.createDataFrame([(1, 1), (1, 2)], "a long, b long")
    child = spark.createDataFrame([(1, 1), (1, 1), (1, 3), (2, 1), (None, 9)], "a long, b long")
    got = {(r.a, r.b, r.n_rows) for r in check_foreign_key(child, parent, ["a", "b"]).collect()}
    assert got == {(1, 3, 1), (2, 1, 1)}


def test_author_names_lose_any_white_space_around_them(spark):
    books = spark.createDataFrame([(1, "Ann Lee, Bo Yu ", 3, 4.0), (2, "Bo Yu", 1, 2.0)],
                                  "book_id long, authors string, ratings_count int, avg_rating double")
    assert {r["author"]: r["n_books"] for r in catalog.author_book_stats(books).collect()} == {"Ann Lee": 1, "Bo Yu": 2}


def test_only_first_deliveries_count_on_a_day(spark):
    events = spark.createDataFrame(
        [(1, 5, 9, "rated", "2020-01-01 10:00", "2020-01-01 11:00"), (1, 5, 9, "rated", "2020-01-02 10:00", "2020-01-03 11:00")],
        "event_id long, user_id long, book_id long, action string, event_time string, received_time string")
    events = events.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("event_time", "received_time")})
    assert [(str(r[0]), r[1], r[2]) for r in activity.daily_active_readers(events).collect()] == [("2020-01-01", 1, 1)]
    assert [(str(r["day"]), r["events"]) for r in activity.book_daily_activity(events).collect()] == [("2020-01-01", 1)]


def test_unfinished_iterations_are_errors(spark):
    path = spark.createDataFrame([(i, i + 1) for i in range(40)], "src long, dst long")
    with pytest.raises(RuntimeError, match="still changing"):
        graph.connected_components(path.select(F.col("src").alias("node")), path, max_rounds=1)
    with pytest.raises(RuntimeError, match="did not converge"):
        graph.pagerank_bipartite(path, "src", "dst", max_steps=2)


def test_pagerank_stops_at_once_on_a_complete_graph(spark):
    full = spark.createDataFrame([(u, b) for u in range(3) for b in range(3)], "user_id long, book_id long")
    scores = [r["score"] for r in graph.pagerank_bipartite(full, max_steps=8).collect()]
    assert all(abs(s - 1 / 6) < 1e-9 for s in scores)


def test_pagerank_over_many_blocks_of_edges_equals_the_fixed_point(spark):
    links = [(u, b) for u in range(40) for b in range(12) if (u * 7 + b * b) % 5 < 2]
    edges = spark.createDataFrame(links + links[:9], "user_id long, book_id long")
    got = {r["book_id"]: r["score"] for r in graph.pagerank_bipartite(edges, block_edges=20).collect()}
    users, books = sorted({u for u, _ in links}), sorted({b for _, b in links})
    nodes = [("u", u) for u in users] + [("b", b) for b in books]
    near = {v: [] for v in nodes}
    for u, b in links:
        near["u", u].append(("b", b))
        near["b", b].append(("u", u))
    score = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(200):
        score = {v: 0.15 / len(nodes) + 0.85 * sum(score[w] / len(near[w]) for w in near[v]) for v in nodes}
    assert got == {b: pytest.approx(score["b", b], rel=1e-7) for b in books}


def test_a_bucketed_table_is_not_moved_to_be_grouped(spark):
    with Scratch(spark, "test").bucketed(spark.range(100), "id", 3) as rows:
        assert "Exchange" not in rows.groupBy("id").count()._jdf.queryExecution().toString()
        assert rows.groupBy("id").count().count() == 100


def test_hops_are_read_from_files_of_known_size(spark):
    ratings = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (2, 3), (3, 3), (3, 4), (4, 4), (4, 5)], "user_id long, book_id long")
    reached = affinity.also_read_multi_hop(ratings, seed=1, max_hops=3)
    assert {(r["book_id"], r["hops"]) for r in reached.collect()} == {(2, 1), (3, 2), (4, 3)}
    assert int(str(reached._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 10**6
