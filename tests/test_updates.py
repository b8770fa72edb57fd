"""Later deliveries, CSV exports and SQL names on small tables made up for the tests."""

import datetime
import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from shelfmart.operators import activity, affinity
from shelfmart.operators.checks import IntegrityError
from shelfmart.plans import jobs
from shelfmart.plans.sql_names import publish_sql_names
from shelfmart.plans.warehouse import RatingsMerge, TagsMerge, Warehouse
from shelfmart.session import shared_dir
from shelfmart.sources.raw import stage_exports
from shelfmart.sources.schemas import PAGE_READS, RAW_SCHEMAS, SHELF_EVENTS
from shelfmart.streaming import events
from tests.compare import assert_same_rows


def folder(spark, label):
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:8]}"


def write_tables(spark, path, **tables):
    """Raw tables from lists of dicts; columns that are not named are null."""
    for name, schema in RAW_SCHEMAS.items():
        rows = [tuple(r.get(c) for c in schema.fieldNames()) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/{name}.parquet")


def small_tables():
    return {
        "books_raw": [{"book_id": 1, "goodreads_book_id": 11, "title": "One"}],
        "tag_names": [{"tag_id": 5, "tag_name": ""}],
        "book_tags_raw": [{"goodreads_book_id": 11, "tag_id": 5, "tag_count": 2},
                          {"goodreads_book_id": 12, "tag_id": 5, "tag_count": 3}],
        "ratings_raw": [{"user_id": 7, "book_id": 1, "rating": 4}],
        "to_read_raw": [{"user_id": 8, "book_id": 1}],
    }


def test_seed_load_keeps_stored_books_and_adds_new_ones(spark):
    path = folder(spark, "seeds")
    write_tables(spark, path, **small_tables(), books_delta=[
        {"batch_no": 1, "book_id": 1, "goodreads_book_id": 99, "title": "Changed"},
        {"batch_no": 2, "book_id": 2, "goodreads_book_id": 12, "title": "Two"},
        {"batch_no": 3, "book_id": 2, "goodreads_book_id": 12, "title": "Two again"}])
    wh = Warehouse(spark, path)
    from shelfmart.plans.updates import add_seed_load

    manifest = {r["table_name"]: r for r in add_seed_load(wh).collect()}
    books = spark.read.parquet(manifest["dim_books"]["path"]).select("book_id", "title").collect()
    tags = spark.read.parquet(manifest["bridge_book_tags"]["path"]).collect()
    assert_same_rows(books, [(1, "One"), (2, "Two")])
    assert_same_rows(tags, [(1, 5, 2), (2, 5, 3)])
    again = {r["table_name"]: r["path"] for r in add_seed_load(wh).collect()}
    assert again == {name: r["path"] for name, r in manifest.items()}


def test_failed_refresh_publishes_nothing(spark):
    path = folder(spark, "refresh")
    write_tables(spark, path, **small_tables(), ratings_delta=[
        {"batch_no": 1, "user_id": 7, "book_id": 1, "rating": 5},
        {"batch_no": 1, "user_id": 7, "book_id": 1, "rating": 3}])
    build = jobs.build_warehouse_job(spark, path)
    with pytest.raises(IntegrityError):
        jobs.refresh_warehouse_job(spark, path)
    assert {r["table_name"]: r["row_count"] for r in build.collect()}["fact_ratings"] == 1
    assert Warehouse(spark, path).table("fact_ratings").collect()[0]["rating"] == 4


@pytest.mark.parametrize("user", [None, 7])
def test_rating_merge_fails_without_user_or_on_repeated_pair(spark, user):
    path = folder(spark, "merge")
    row = {"batch_no": 1, "user_id": user, "book_id": 1, "rating": 5}
    write_tables(spark, path, **small_tables(), ratings_delta=[row, row])
    merge = RatingsMerge(Warehouse(spark, path))
    with pytest.raises(IntegrityError):
        merge.run(merge.wh.raw("ratings_delta"))
    assert merge.last_applied() is None and merge.current().collect()[0]["rating"] == 4


@pytest.mark.parametrize("tag", [None, 6])
def test_tag_merge_fails_on_missing_or_unknown_tag(spark, tag):
    path = folder(spark, "merge")
    write_tables(spark, path, **small_tables(), book_tags_delta=[
        {"batch_no": 1, "goodreads_book_id": 11, "tag_id": tag, "tag_count": 1}])
    merge = TagsMerge(Warehouse(spark, path))
    with pytest.raises(IntegrityError):
        merge.run(merge.wh.raw("book_tags_delta"))
    assert merge.last_applied() is None and merge.current().count() == 1


def write_lines(spark, path, text):
    """One file holding exactly ``text``."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.option("lineSep", "\n").text(path)


def test_csv_values_come_back_unchanged(spark):
    path = folder(spark, "csv")
    write_lines(spark, f"{path}/tag_names.csv",
                'any,header\n1,""\n2,\n3," a ""quoted"", text\r\nwith breaks \u00a0"\n4, plain \n5,"back\\slash\\"')
    staged = stage_exports(spark, path, ("tag_names",))
    assert_same_rows(spark.read.parquet(f"{staged}/tag_names.parquet").collect(), [
        (1, ""), (2, None), (3, ' a "quoted", text\r\nwith breaks \u00a0'), (4, " plain "), (5, "back\\slash\\")])


@pytest.mark.parametrize("line", ["1,2,x", "1,2", "1,2,3,4", "1.5,2,3"])
def test_csv_line_that_does_not_fit_fails(spark, line):
    path = folder(spark, "csv")
    write_lines(spark, f"{path}/ratings_raw.csv", f"user_id,book_id,rating\n1,1,5\n{line}")
    with pytest.raises((PySparkException, Py4JJavaError)):
        stage_exports(spark, path, ("ratings_raw",))


def test_sql_reads_every_name(spark, sf001):
    wh = Warehouse(spark, sf001)
    names = {r["relation_name"] for r in publish_sql_names(wh, "shop").collect()}
    assert len(names) == 8
    view = spark.sql("SELECT * FROM shop.v_book_basic_stats")
    stats = jobs.book_basic_stats_job(spark, sf001)
    assert view.columns == stats.columns
    assert_same_rows(view.collect(), stats.collect())


def test_sessions_split_after_more_than_thirty_minutes(spark):
    day = datetime.datetime(2024, 1, 1, 23, 50)

    def report(minutes, device=1, book=1, pages=None):
        return (1, device, book, day + datetime.timedelta(minutes=minutes), pages)

    rows = [report(0), report(0), report(30, book=2), report(60, book=None), report(90.5), report(5, device=None, pages=3)]
    got = activity.reading_sessions(spark.createDataFrame(rows, PAGE_READS)).select("device_id", "reports", "pages", "n_books")
    assert_same_rows(got.collect(), [(1, 3, None, 2), (1, 1, None, 1), (None, 1, 3, 1)])


@pytest.mark.parametrize("popular", [1, 3, 10])
def test_similar_readers_do_not_depend_on_popular_books(spark, popular):
    import random

    draw = random.Random(popular)
    likes = {(u, min(int(draw.expovariate(0.4)), 9)) for u in range(60) for _ in range(4)}
    books = {u: {b for v, b in likes if v == u} for u in range(60)}
    expected = []
    for u in books:
        ranked = sorted((-len(books[u] & books[v]), v) for v in books if v != u and books[u] & books[v])[:5]
        expected += [(u, i + 1, v, -n) for i, (n, v) in enumerate(ranked)]
    ratings = spark.createDataFrame([(u, b, 5) for u, b in likes], "user_id long, book_id long, rating int")
    assert_same_rows(affinity.similar_readers(ratings, k=5, popular=popular).collect(), expected)


def test_late_event_moves_a_reader_to_an_earlier_cohort(spark):
    root = folder(spark, "retention")
    rows = [(1, 1, datetime.datetime(2024, 3, 5)), (2, 1, datetime.datetime(2024, 4, 5)), (3, 2, datetime.datetime(2024, 4, 6)),
            (1, 1, datetime.datetime(2024, 3, 5)), (4, 1, datetime.datetime(2024, 1, 9)), (5, None, datetime.datetime(2024, 1, 9))]
    log = spark.createDataFrame([(e, u, 1, "started", t, t, None, None) for e, u, t in rows], SHELF_EVENTS)

    def run():
        return events.retention_stream(spark, f"{root}/in", f"{root}/months", f"{root}/changes", f"{root}/checkpoint", 1)

    log.limit(4).coalesce(1).write.mode("append").parquet(f"{root}/in")
    run()
    log.where("event_id > 3").coalesce(1).write.mode("append").parquet(f"{root}/in")
    got = run()
    expected = activity.cohort_retention(log)
    assert got.columns == expected.columns
    assert_same_rows(got.collect(), expected.collect())
    assert_same_rows(run().collect(), expected.collect())


def test_readers_who_share_one_book_are_not_paired_up(spark):
    readers = spark.createDataFrame([(u, 0, [u, 900, 901] if u < 3 else [901]) for u in range(50)] + [(60, 1, [1, 901])],
                                    "user_id long, mask int, books array<long>")
    got = affinity._readers_by_two_books(readers).select("a.user_id", "b.user_id", "n")
    assert_same_rows(got.collect(), [(0, 1, 2), (0, 2, 2), (1, 2, 2), (1, 60, 2)])


def test_tags_of_liked_books_are_counted_where_they_arrive(spark):
    ratings = spark.createDataFrame([(1, 1, 5), (1, 2, 4), (1, 3, 3), (2, 3, 4), (3, 4, 5)], "user_id long, book_id long, rating int")
    bridge = spark.createDataFrame([(1, 7), (1, 8), (2, 8), (2, 9), (3, 6), (3, 9)], "book_id long, tag_id long")
    got = affinity.user_tag_affinity(ratings, bridge, k=2)
    assert_same_rows(got.collect(), [(1, 1, 8, 2), (1, 2, 7, 1), (2, 1, 6, 1), (2, 2, 9, 1)])
    moved = [line for line in got._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any("tag_id" in line for line in moved)  # no row for each tag of each liked book
