"""Warehouse versions, corrected deliveries, profiles and repaired searches on small tables made up for the tests."""

import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfmart.functions.ordering import rank_within, totals_before
from shelfmart.plans import jobs, profiles, updates
from shelfmart.plans.warehouse import RatingsMerge, Warehouse
from shelfmart.sources import store
from shelfmart.sources.schemas import RATINGS_DELTA
from tests.compare import assert_same_rows
from tests.test_updates import folder, small_tables, write_lines, write_tables


def test_corrected_batches_replay_the_later_ones(spark):
    path = folder(spark, "corrections")
    draw = random.Random(8)
    books = [{"book_id": b, "title": f"Book {b}"} for b in range(1, 6)]
    write_tables(spark, path, books_raw=books, ratings_raw=[{"user_id": u, "book_id": 1, "rating": 1} for u in range(5)])

    def delivery(batch_no):
        pairs = draw.sample([(u, b) for u in range(8) for b in range(1, 7)], 12)
        return [(batch_no, u, b, draw.randint(0, 5)) for u, b in pairs]

    wrong, right = {b: delivery(b) for b in range(1, 6)}, {b: delivery(b) for b in (2, 4)} | {5: []}
    frame = lambda batches: spark.createDataFrame([r for rows in batches.values() for r in rows], RATINGS_DELTA)
    fresh = RatingsMerge(Warehouse(spark, path), "fresh")
    expected = fresh.run(frame(wrong | right)).collect()
    users = fresh.current_users().collect()
    for order in ((2, 4, 5), (5, 4, 2)):
        merge = RatingsMerge(Warehouse(spark, path), f"merge{order[0]}")
        before = merge.run(frame(wrong))
        for b in order:
            assert merge.apply_batch(b, frame({b: right[b]}))
            assert not merge.apply_batch(b, frame({b: right[b]}))
        assert_same_rows(merge.current().collect(), expected)
        merge.compact()
        assert_same_rows(merge.current().collect(), expected)
        assert_same_rows(merge.current_users().collect(), users)
        assert before.count()  # the version from before the corrections can still be read


def test_file_with_a_bad_line_leaves_the_tables_as_they_were(spark):
    path = folder(spark, "files")
    write_tables(spark, path, **small_tables())
    write_lines(spark, f"{path}/good.csv", "a,b,c\n7,1,5\n9,1,2\n9,8,2")
    write_lines(spark, f"{path}/bad.csv", "a,b,c\n7,1,3\n9,1")
    wh = Warehouse(spark, path)
    report = updates.merge_delta_files(wh, [f"{path}/good.csv", f"{path}/good.csv"], [])
    assert_same_rows(report.collect(), [("fact_ratings", 1, 3, 1, 1)] * 2)
    with pytest.raises((PySparkException, Py4JJavaError)):
        updates.merge_delta_files(wh, [f"{path}/bad.csv"], [])
    merge = RatingsMerge(wh, "files_merge/ratings")
    assert merge.last_applied() == 1
    assert_same_rows(merge.current().collect(), [(7, 1, 5), (9, 1, 2)])


def test_each_merged_file_is_counted_against_the_pairs_before_it(spark):
    path = folder(spark, "counted")
    write_tables(spark, path, **small_tables())
    write_lines(spark, f"{path}/first.csv", "a,b,c\n7,1,5\n9,1,2")
    write_lines(spark, f"{path}/second.csv", "a,b,c\n9,1,3\n11,1,4")
    wh = Warehouse(spark, path)
    report = updates.merge_delta_files(wh, [f"{path}/first.csv", f"{path}/second.csv"], [])
    assert "Scan parquet" not in report._jdf.queryExecution().executedPlan().toString()  # nothing is left to count
    assert_same_rows(report.collect(), [("fact_ratings", 1, 2, 1, 1), ("fact_ratings", 2, 2, 1, 1)])
    merge = RatingsMerge(wh, "files_merge/ratings")
    for batch_no in (1, 2):
        pairs = merge.current(batch_no).select("user_id", "book_id")
        assert_same_rows(merge.pairs(batch_no).distinct().collect(), pairs.collect())


def test_only_new_deliveries_are_profiled(spark):
    path = folder(spark, "profiles")
    write_tables(spark, path, ratings_raw=[{"user_id": u, "book_id": 1, "rating": None} for u in range(40)])
    first = profiles.delivery_profile(Warehouse(spark, path)).collect()
    many = spark.range(300_000).select(F.lit(1).alias("batch_no"), F.col("id").alias("user_id"), (F.col("id") % 700).alias("book_id"), F.lit(9).alias("rating"))
    many.write.mode("append").parquet(f"{path}/ratings_delta.parquet")
    wh = Warehouse(spark, path)
    rows = profiles.delivery_profile(wh).collect()
    assert {tuple(r) for r in first} == {tuple(r) for r in rows if r["batch_no"] is None}
    got = {r["column_name"]: r for r in rows if r["batch_no"] == 1}
    for column, distinct in {"user_id": 300_000, "book_id": 700, "rating": 1}.items():
        assert got[column]["row_count"] == 300_000 and got[column]["null_count"] == 0
        assert abs(got[column]["est_distinct"] - distinct) <= max(10, 0.05 * distinct)
        assert abs(got[column]["est_distinct_so_far"] - distinct) <= max(10, 0.05 * distinct)
    assert got["user_id"]["min_value"] == 0 and got["user_id"]["max_value"] == 299_999


def test_files_that_arrive_together_are_profiled_in_one_pass(spark):
    path = folder(spark, "passes")
    write_tables(spark, path)
    rows = spark.range(60).select(F.col("id").alias("user_id"), F.lit(1).cast("long").alias("book_id"), F.lit(5).alias("rating"))
    stored = lambda: store.list_children(spark, f"{Warehouse(spark, path).root}/outputs/profiles/ratings_raw")
    for passes in (1, 2):
        rows.repartition(6).write.mode("append").parquet(f"{path}/ratings_raw.parquet")
        for _ in range(2):
            counts = {r["row_count"] for r in profiles.delivery_profile(Warehouse(spark, path)).collect()}
            assert counts == {60 * passes} and len(stored()) == passes


def test_short_exports_give_the_same_tables(spark):
    path = folder(spark, "short")
    write_lines(spark, f"{path}/books_raw.csv", "h1,h2\n1,One,Ann,en,1999,4.125,10,,978,Press\n,No id,,,,,,,,\n2,Two,,,,,,,,")
    write_lines(spark, f"{path}/tag_names.csv", 'tag_id,tag_name\n5,""')
    write_lines(spark, f"{path}/book_tags_raw.csv", "book_id,tag_id,count\n1,5,2\n1,5,3\n,5,9\n8,5,9")
    write_lines(spark, f"{path}/ratings_raw.csv", "user_id,book_id,rating\n7,1,4")
    write_lines(spark, f"{path}/to_read_raw.csv", "user_id,book_id\n8,2")
    counts = {r["table_name"]: r["row_count"] for r in jobs.load_short_exports_job(spark, path).collect()}
    assert counts == {"dim_books": 2, "dim_tags": 1, "dim_users": 2, "bridge_book_tags": 1, "fact_ratings": 1, "fact_to_read": 1, "quality_snapshot": 2}


def test_ranks_and_totals_within_a_frequent_key(spark):
    draw = random.Random(4)
    rows = [(draw.choice("aaaaab"), i, draw.randint(-3, 9)) for i in draw.sample(range(10_000), 500)]
    table = spark.createDataFrame(rows, "k string, i long, v long")
    ranks = {(r["k"], r["i"]): (r["r"], r["n"]) for r in rank_within(table, ["k"], [F.col("i")], num_ranges=7).collect()}
    totals = {(r["k"], r["i"]): r["before"] for r in totals_before(table, ["k"], [F.col("i")], {"before": "v"}, num_ranges=7).collect()}
    for key in "ab":
        own = sorted((i, v) for k, i, v in rows if k == key)
        for place, (i, _) in enumerate(own):
            assert ranks[key, i] == (place + 1, len(own)) and totals[key, i] == sum(v for _, v in own[:place])
