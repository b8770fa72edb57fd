"""Properties of the jobs on the sf0.01 and odd table sets."""

import math

import pytest
from pyspark.sql import functions as F

from shelfmart.operators import activity, ingest
from shelfmart.operators.checks import IntegrityError
from shelfmart.plans import jobs
from shelfmart.plans.warehouse import RatingsMerge, TagsMerge, Warehouse
from tests.compare import assert_same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dirty_inputs_fail_only_their_own_loads(spark, odd_dir):
    assert jobs.load_tags_job(spark, odd_dir).count() > 0
    assert jobs.load_users_job(spark, odd_dir).count() > 0
    for job in (jobs.load_books_job, jobs.load_ratings_job, jobs.build_warehouse_job):
        with pytest.raises(IntegrityError):
            job(spark, odd_dir)


def test_reports_run_on_dirty_inputs(spark, odd_dir):
    nulls = {r.column_name: r.null_rows for r in jobs.null_key_report_job(spark, odd_dir).collect()}
    assert len(nulls) == 14 and nulls["books_raw.book_id"] > 0
    assert jobs.repeated_key_report_job(spark, odd_dir).where("check_name = 'ratings_raw'").count() > 0
    assert jobs.orphan_key_report_job(spark, odd_dir).count() == 8


def test_rerun_gives_identical_tables(spark, sf001):
    wh = Warehouse(spark, sf001)
    first = rows(wh.table("dim_books").select("book_id", "title", "avg_rating"))
    again = Warehouse(spark, sf001, root=wh.root + "-again")
    assert_same_rows(rows(again.table("dim_books").select("book_id", "title", "avg_rating")), first, "rerun")


def test_ordered_merge_equals_one_pass_and_is_idempotent(spark, sf001):
    wh = Warehouse(spark, sf001)
    merge = RatingsMerge(wh, "ratings_merge_property")
    delta = wh.raw("ratings_delta")
    merged = rows(merge.run(delta))
    one_pass = rows(ingest.ratings_after_deltas(wh.table("fact_ratings"), delta, wh.table("dim_books")))
    assert_same_rows(merged, one_pass, "merge")
    assert not merge.apply_batch(3, delta.where("batch_no = 3"))
    early = ingest.ratings_after_deltas(wh.table("fact_ratings"), delta.where("batch_no <= 3"), wh.table("dim_books"))
    assert_same_rows(rows(merge.current(3)), rows(early), "version after the third batch")
    assert_same_rows(rows(merge.run(delta)), merged, "rerun")


def test_tag_merge_equals_one_pass(spark, sf001):
    wh = Warehouse(spark, sf001)
    delta = wh.raw("book_tags_delta")
    merged = rows(TagsMerge(wh, "tags_merge_property").run(delta))
    one_pass = ingest.bridge_after_deltas(wh.table("bridge_book_tags"), delta, wh.table("dim_books"), wh.table("dim_tags"))
    assert_same_rows(merged, rows(one_pass), "tags")


def test_metadata_postings_answer_key_and_value_lookups(spark, sf001):
    books = Warehouse(spark, sf001).table("dim_books")
    post = jobs.metadata_postings_job(spark, sf001)
    has = post.where("meta_key = 'isbn13'").select("book_id")
    assert has.count() == books.count()
    valued = post.where("meta_key = 'isbn13' AND meta_value IS NOT NULL").count()
    assert valued == books.where(F.col("meta")["isbn13"].isNotNull()).count()
    pen = post.where("meta_key = 'publisher' AND lower(meta_value) LIKE '%penguin%'").count()
    assert pen == jobs.catalog.search_metadata(books, "publisher", "penguin", None).count()


def test_gap_days_plus_active_days_equal_span(spark, sf001):
    ev = jobs.warehouse(spark, sf001).raw("shelf_events")
    days = activity.active_days(ev).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("active"), F.datediff(F.max("day"), F.min("day")).alias("span"))
    gaps = activity.activity_gaps(ev).groupBy("user_id").agg(F.sum("days").alias("gap"))
    bad = days.join(gaps, "user_id", "left").where(
        F.col("active") + F.coalesce(F.col("gap"), F.lit(0)) != F.col("span") + 1)
    assert bad.count() == 0


def test_approx_reach_within_bounds(spark, sf001):
    ev = jobs.warehouse(spark, sf001).raw("shelf_events")
    exact = ev.where("book_id IS NOT NULL").groupBy("book_id").agg(F.count_distinct("user_id").alias("n"))
    est = jobs.approx_book_reach_job(spark, sf001)
    both = exact.join(est, "book_id", "full_outer").collect()
    for r in both:
        assert r.n is not None and r.est_readers is not None
        assert abs(r.est_readers - r.n) <= (max(10, 0.05 * r.n) if r.n < 1000 else 0.15 * r.n)
    large = [abs(r.est_readers - r.n) <= 0.05 * r.n for r in both if r.n >= 1000]
    assert sum(large) >= 0.95 * len(large)


def test_approx_daily_readers_within_bounds(spark, sf001):
    exact = {r.day: r.active_users for r in jobs.daily_active_readers_job(spark, sf001).collect()}
    est = {r.day: r.est_users for r in jobs.approx_daily_active_readers_job(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[day] - n) <= max(10, 0.05 * n) for day, n in exact.items())


def test_approx_percentiles_within_rank_error(spark, sf001):
    books = Warehouse(spark, sf001).table("dim_books")
    got = jobs.approx_rating_percentiles_job(spark, sf001).first()
    vals = sorted(float(r.avg_rating) for r in books.where("avg_rating IS NOT NULL").collect())
    n = len(vals)
    for p, v in ((0.5, got.median_avg_rating), (0.9, got.p90_avg_rating)):
        positions = [i for i, x in enumerate(vals) if x == v]
        assert positions and min(abs(i - p * (n - 1)) for i in positions) <= 0.01 * n


def test_holdout_model_beats_mean(spark, sf001):
    r = jobs.rating_model_holdout_job(spark, sf001).first()
    assert r.n_test > 0 and r.model_rmse < r.baseline_rmse


def test_recommendations_are_unrated_and_ten_per_user(spark, sf001):
    recs = jobs.user_book_recommendations_job(spark, sf001)
    final = ingest.ratings_after_deltas(Warehouse(spark, sf001).table("fact_ratings"),
                                        Warehouse(spark, sf001).raw("ratings_delta"),
                                        Warehouse(spark, sf001).table("dim_books"))
    assert recs.join(final, ["user_id", "book_id"], "left_semi").count() == 0
    assert recs.groupBy("user_id").count().where("count > 10").count() == 0


def test_pagerank_matches_dense_fixed_point(spark, sf001):
    import numpy as np

    ratings = Warehouse(spark, sf001).table("fact_ratings").select("user_id", "book_id").collect()
    users = sorted({r.user_id for r in ratings})
    books = sorted({r.book_id for r in ratings})
    ui = {u: i for i, u in enumerate(users)}
    bi = {b: len(users) + i for i, b in enumerate(books)}
    n = len(users) + len(books)
    src = np.array([ui[r.user_id] for r in ratings] + [bi[r.book_id] for r in ratings])
    dst = np.array([bi[r.book_id] for r in ratings] + [ui[r.user_id] for r in ratings])
    deg = np.bincount(src, minlength=n).astype(float)
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = 0.15 / n + 0.85 * np.bincount(dst, weights=s[src] / deg[src], minlength=n)
        done = np.max(np.abs(nxt - s)) < 1e-18
        s = nxt
        if done:
            break
    got = {r.book_id: r.score for r in jobs.book_pagerank_job(spark, sf001).collect()}
    assert set(got) == set(books)
    assert max(abs(got[b] - s[bi[b]]) / s[bi[b]] for b in books) < 1e-6


def test_recommendations_fill_ten_when_enough_unrated_books(spark, sf001):
    recs = jobs.user_book_recommendations_job(spark, sf001)
    wh = Warehouse(spark, sf001)
    final = ingest.ratings_after_deltas(wh.table("fact_ratings"), wh.raw("ratings_delta"), wh.table("dim_books"))
    n_books = final.select("book_id").distinct().count()
    short = (final.groupBy("user_id").agg(F.count(F.lit(1)).alias("d"))
             .join(recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")), "user_id", "left")
             .where(F.coalesce("n", F.lit(0)) < F.least(F.lit(10), F.lit(n_books) - F.col("d"))))
    assert short.count() == 0


def test_split_hot_groups_count_pairs_like_a_brute_force(spark):
    from itertools import combinations

    from shelfmart.operators.affinity import co_pairs

    # Small made-up groups: one hot group of 40 items, a few ordinary ones,
    # a single-item group and rows with a null group or a null item.
    data = [(1, i) for i in range(40)] + [(1, None)]
    data += [(2, 3), (2, 5), (2, 39), (3, 5), (3, 3), (4, 7), (None, 1), (None, 2), (5, None), (5, 3)]
    df = spark.createDataFrame(data, "g long, item long")
    by_group: dict = {}
    for g, i in data:
        if g is not None and i is not None:
            by_group.setdefault(g, set()).add(i)
    brute: dict = {}
    for items in by_group.values():
        for x, y in combinations(sorted(items), 2):
            brute[(x, y)] = brute.get((x, y), 0) + 1
    for block_items in (3, 7, 40, 10**6):
        got = {(r.a, r.b): r.n for r in co_pairs(df, "g", "item", "a", "b", block_items).collect()}
        assert got == brute, block_items
    # Composite bucket keys (as in MinHash bands and title prefixes) behave the same.
    keyed = df.where(F.col("g").isNotNull()).select(F.struct("g", F.lit("band")).alias("bucket"), "item")
    for block_items in (2, 10**6):
        got = {(r.a, r.b): r.n for r in co_pairs(keyed, "bucket", "item", "a", "b", block_items).collect()}
        assert got == brute, block_items


def test_reader_communities_equal_union_find_over_pair_counts(spark, sf001):
    from collections import defaultdict
    from itertools import combinations

    liked = Warehouse(spark, sf001).table("fact_ratings").where("rating >= 4").select("user_id", "book_id")
    by_user = defaultdict(list)
    for r in liked.collect():
        by_user[r.user_id].append(r.book_id)
    shared = defaultdict(int)
    for books in by_user.values():
        for pair in combinations(sorted(books), 2):
            shared[pair] += 1
    parent = {b: b for books in by_user.values() for b in books}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (x, y), n in shared.items():
        if n >= 3:
            rx, ry = find(x), find(y)
            if rx != ry:
                parent[max(rx, ry)] = min(rx, ry)
    members = defaultdict(list)
    for b in parent:
        members[find(b)].append(b)
    want = {b: (min(m), len(m)) for m in members.values() for b in m}
    got = {r.book_id: (r.community, r.size) for r in jobs.reader_communities_job(spark, sf001).collect()}
    assert got == want


def test_reader_communities_count_no_pairs_within_the_main_community(spark, monkeypatch):
    from shelfmart.operators import graph

    counted = []
    co_pairs = graph.co_pairs
    monkeypatch.setattr(graph, "co_pairs", lambda *args, **more: counted.append(co_pairs(*args, **more)) or counted[-1])
    # Three readers like books 1 to 30, and others 1 alone.  Book 40 is linked to 5 only, 50 and 51 to each other, 60 to none.
    rows = [(u, b, 5) for u in range(3) for b in range(1, 31)] + [(u, b, 4) for u in (10, 11, 12) for b in (5, 40)]
    rows += [(u, b, 4) for u in (20, 21, 22) for b in (50, 51)] + [(u, 60, 5) for u in (20, 30, 31)] + [(1, 60, 3)]
    rows += [(u, 1, 5) for u in range(40, 50)]
    got = {r.book_id: (r.community, r.size) for r in graph.reader_communities(
        spark.createDataFrame(rows, "user_id long, book_id long, rating int")).collect()}
    assert got == {b: (1, 31) for b in [*range(1, 31), 40]} | {50: (50, 2), 51: (50, 2), 60: (60, 1)}
    assert {(r.src, r.dst) for r in counted[0].collect()} == {(5, 40), (50, 51), (50, 60), (51, 60)}


def test_pair_counter_matches_brute_force_on_random_groups(spark):
    from itertools import combinations

    from hypothesis import given, settings
    from hypothesis import strategies as st

    from shelfmart.operators.affinity import co_pairs

    rows_st = st.sets(st.tuples(st.integers(0, 4), st.integers(0, 30)), min_size=1, max_size=80)

    @settings(max_examples=8, deadline=None)
    @given(rows=rows_st, block_items=st.integers(1, 12))
    def check(rows, block_items):
        df = spark.createDataFrame(sorted(rows), "g long, item long")
        by_group: dict = {}
        for g, i in rows:
            by_group.setdefault(g, set()).add(i)
        want: dict = {}
        for items in by_group.values():
            for pair in combinations(sorted(items), 2):
                want[pair] = want.get(pair, 0) + 1
        got = {(r.a, r.b): r.n for r in co_pairs(df, "g", "item", "a", "b", block_items).collect()}
        assert got == want

    check()


def test_seed_filter_and_columns_reach_the_scan(spark, sf001, capsys):
    jobs.shared_readers_job(spark, sf001).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(book_id,1)" in plan
    assert "ReadSchema: struct<user_id:bigint,book_id:bigint>" in plan
    assert "rating" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_first_deliveries_keep_one_row_per_id_before_the_shuffle(spark, capsys):
    # Made-up deliveries: event 1 delivered twice.
    events = spark.createDataFrame([(1, 5), (1, 3), (2, 1)], "event_id long, received_time long")
    kept = activity.first_deliveries(events)
    assert sorted(tuple(r) for r in kept.collect()) == [(1, 3), (2, 1)]
    kept.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_split_pair_counts_are_summed_before_their_shuffle(spark, capsys):
    from shelfmart.operators.affinity import co_pairs

    # Made-up groups: group 1 is hot for a block size of 3.
    df = spark.createDataFrame([(1, i) for i in range(12)] + [(2, 1), (2, 2)], "g long, item long")
    co_pairs(df, "g", "item", "a", "b", 3).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "partial_count" in plan
    assert "BroadcastHashJoin" in plan
