"""Runnable jobs: each takes a session and the folder of raw exports.

Every job reads the raw tables or the validated warehouse tables that Spark
derives from them, in the version that the session asks for
(``spark.shelfmart.version``, the first load by default), and returns a lazy DataFrame whose columns are the job's
published result.  Jobs that publish files write them under the warehouse
root in the cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.operators import activity, affinity, catalog, editions, graph, ingest, models, ranking, reports, search
from shelfmart.operators.checks import enforce
from shelfmart.plans.colocated import colocated
from shelfmart.plans.profiles import delivery_profile
from shelfmart.plans.sql_names import publish_sql_names
from shelfmart.plans.showcase import REPORTS, publish_reports
from shelfmart.plans.updates import add_seed_load, fold_editions, refresh_warehouse
from shelfmart.plans.warehouse import (
    BUILD_INPUTS,
    RatingsMerge,
    TagsMerge,
    ShortExportsWarehouse,
    Warehouse,
    build_warehouse,
    clustered_copies,
    code_key,
    publish_once,
    refresh_quality_snapshot,
)
from shelfmart.sources import store
from shelfmart.sources.raw import read_raw, stage_exports
from shelfmart.sources.schemas import SHORT_BOOKS

RAW_TABLES = ("books_raw", "tag_names", "book_tags_raw", "ratings_raw", "to_read_raw",
              "ratings_delta", "book_tags_delta", "shelf_events")


def warehouse(spark: SparkSession, raw_dir: str) -> Warehouse:
    return Warehouse(spark, raw_dir)


def _raw(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return {n: read_raw(spark, raw_dir, n) for n in RAW_TABLES}


def _final_ratings(wh: Warehouse) -> DataFrame:
    """fact_ratings after every delivered rating batch (latest batch wins per pair)."""
    return ingest.ratings_after_deltas(wh.table("fact_ratings"), wh.raw("ratings_delta"), wh.table("dim_books"))


# ----------------------------------------------------------------- loading

def build_warehouse_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_warehouse(warehouse(spark, raw_dir))


def load_csv_exports_job(spark: SparkSession, csv_dir: str) -> DataFrame:
    """The initial load from a folder of CSV exports, one ``<name>.csv`` per raw table."""
    return build_warehouse_job(spark, stage_exports(spark, csv_dir, BUILD_INPUTS))


def load_short_exports_job(spark: SparkSession, csv_dir: str) -> DataFrame:
    """The initial load from the short files: ten-column books, and tag counts keyed by the warehouse's book_id."""
    raw_dir = stage_exports(spark, csv_dir, BUILD_INPUTS, {"books_raw": SHORT_BOOKS})
    return build_warehouse(ShortExportsWarehouse(spark, raw_dir))


def add_seed_load_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return add_seed_load(warehouse(spark, raw_dir)).select("table_name", "rows_before", "rows_after")


def refresh_warehouse_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    added = (F.col("rows_after") - F.col("rows_before")).alias("added")
    return refresh_warehouse(warehouse(spark, raw_dir)).select("table_name", "rows_before", added, "changed")


def refreshed_reports_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refresh the warehouse and publish the showcase reports over the refreshed tables."""
    return publish_reports(warehouse(spark, raw_dir)).select("report_name", "row_count", "new_rows")


def fold_editions_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the work-level warehouse and summarise each of its books."""
    wh = warehouse(spark, raw_dir)
    return editions.work_summary(wh.table("dim_books"), fold_editions(wh))


def delivery_profile_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return delivery_profile(warehouse(spark, raw_dir))


def publish_sql_tables_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return publish_sql_names(warehouse(spark, raw_dir))


def load_books_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return warehouse(spark, raw_dir).table("dim_books")


def load_tags_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return warehouse(spark, raw_dir).table("dim_tags")


def load_users_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return warehouse(spark, raw_dir).table("dim_users")


def load_book_tags_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return warehouse(spark, raw_dir).table("bridge_book_tags")


def load_ratings_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return warehouse(spark, raw_dir).table("fact_ratings")


def load_to_read_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return warehouse(spark, raw_dir).table("fact_to_read")


def register_delta_users_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    users = ingest.register_users(wh.table("dim_users"), wh.raw("ratings_delta"))
    key = store.input_key_of(wh.table_key("dim_users"), wh._raw_print("ratings_delta"))
    return publish_once(wh, "dim_users_registered", key, users)


def merge_ratings_delta_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return RatingsMerge(wh).run(wh.raw("ratings_delta"))


def merge_book_tags_delta_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return TagsMerge(wh).run(wh.raw("book_tags_delta"))


def external_id_resolution_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return ingest.resolve_external_ids(wh.raw("book_tags_raw"), wh.table("dim_books")).select(
        "goodreads_book_id", "tag_id", "tag_count", "book_id")


def refresh_quality_snapshot_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return refresh_quality_snapshot(warehouse(spark, raw_dir))[0]


def clustered_rating_copies_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    paths = clustered_copies(wh, f"{wh.root}/clustered")
    return spark.read.parquet(paths["ratings_by_book"]).select("book_id", "user_id", "rating")


def quarantine_rejected_ratings_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    key = store.input_key_of(code_key(), wh._raw_print("ratings_raw"))
    return publish_once(wh, "fact_ratings_rejected", key, reports.rejected_ratings(wh.raw("ratings_raw")))


# ---------------------------------------------------------------- catalog

def book_basic_stats_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return catalog.book_stats(warehouse(spark, raw_dir).table("dim_books"))


def publisher_or_language_filter_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return REPORTS["publisher_or_language_filter"](warehouse(spark, raw_dir))


def metadata_search_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return catalog.search_metadata(warehouse(spark, raw_dir).table("dim_books"), "publisher", "penguin", 50)


def metadata_key_presence_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return catalog.has_metadata_key(warehouse(spark, raw_dir).table("dim_books"), "isbn13", 50)


def language_year_rollup_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return REPORTS["language_year_rollup"](warehouse(spark, raw_dir))


def rating_percentiles_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return catalog.rating_percentiles(warehouse(spark, raw_dir).table("dim_books"))


def approx_rating_percentiles_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return catalog.approx_rating_percentiles(warehouse(spark, raw_dir).table("dim_books"))


def table_profile_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    books = warehouse(spark, raw_dir).table("dim_books").drop("meta")
    return catalog.profile_table(books)


def author_book_stats_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return catalog.author_book_stats(warehouse(spark, raw_dir).table("dim_books"))


def catalog_history_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    key = store.input_key_of(code_key(), wh._raw_print("books_raw"), wh._raw_print("books_delta"))
    history = catalog.catalog_history(wh.raw("books_raw"), wh.raw("books_delta"))
    return publish_once(wh, "catalog_history", key, history, cluster=["book_id", "version"])


def editions_by_work_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return catalog.editions_by_work(warehouse(spark, raw_dir).table("dim_books"))


def shared_external_ids_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return catalog.shared_external_ids(warehouse(spark, raw_dir).table("dim_books"))


def catalog_rating_drift_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return catalog.catalog_rating_drift(wh.table("dim_books"), wh.table("fact_ratings"))


# ---------------------------------------------------------------- ranking

def top_books_by_tag_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return REPORTS["top_books_by_tag"](warehouse(spark, raw_dir))


def tag_assignments_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return ranking.tag_assignments(wh.table("bridge_book_tags"), wh.table("dim_tags"), ranking.DEFAULT_TAGS)


def tag_pivot_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return ranking.tag_pivot(wh.table("dim_books"), wh.table("bridge_book_tags"), wh.table("dim_tags"))


def top_quality_books_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return REPORTS["top_quality_books"](warehouse(spark, raw_dir))


def most_wanted_books_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return ranking.most_wanted(wh.table("fact_to_read"), wh.table("dim_books"), 100)


def high_quality_ratings_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return affinity.high_quality_ratings(wh.table("fact_ratings"), wh.snapshot(), 80)


# --------------------------------------------------------------- affinity

def seed_audience_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return affinity.item_audience(warehouse(spark, raw_dir).table("fact_ratings"), 1)


def shared_readers_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return affinity.shared_readers(warehouse(spark, raw_dir).table("fact_ratings"), 1)


def also_read_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return affinity.also_read(wh.table("fact_ratings"), wh.table("dim_books"), 1, 20)


def also_read_multi_hop_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return affinity.also_read_multi_hop(warehouse(spark, raw_dir).table("fact_ratings"), 1, 3)


def reader_similarity_topk_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return affinity.similar_readers(warehouse(spark, raw_dir).table("fact_ratings"))


def co_readership_top10_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return affinity.co_readership_top_k(warehouse(spark, raw_dir).table("fact_ratings"), 10)


def tag_cooccurrence_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return affinity.tag_cooccurrence(warehouse(spark, raw_dir).table("bridge_book_tags"))


def user_tag_affinity_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return affinity.user_tag_affinity(wh.table("fact_ratings"), wh.table("bridge_book_tags"), 3)


def tag_average_rating_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return affinity.tag_average_rating(wh.table("fact_ratings"), wh.table("bridge_book_tags"))


def user_rating_summary_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    by_user = [colocated(wh, name, "user_id") for name in ("fact_ratings", "fact_to_read")]
    return affinity.user_rating_summary(wh.table("dim_users"), *by_user)


def book_rating_summary_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return affinity.book_rating_summary(_final_ratings(warehouse(spark, raw_dir)))


def to_read_conversion_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return affinity.to_read_conversion(wh.table("fact_to_read"), _final_ratings(wh))


# --------------------------------------------------------------- activity

def _events(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_raw(spark, raw_dir, "shelf_events")


def dedup_shelf_events_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    first = activity.first_deliveries(wh.raw("shelf_events"))
    return publish_once(wh, "shelf_events_dedup", store.input_key_of(code_key(), wh._raw_print("shelf_events")), first)


def rating_features_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    key = store.input_key_of(code_key(), wh._raw_print("shelf_events"))
    return publish_once(wh, "rating_features", key, activity.rating_features(wh.raw("shelf_events")))


def rating_timeline_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return activity.rating_timeline(warehouse(spark, raw_dir).table("fact_ratings"))


def rating_sequence_cohorts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    timeline = activity.rating_timeline(warehouse(spark, raw_dir).table("fact_ratings"))
    return activity.cohort_retention(timeline, "user_id", "activity_date")


def user_cohorts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return activity.user_cohorts(_events(spark, raw_dir))


def reading_sessions_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return activity.reading_sessions(read_raw(spark, raw_dir, "page_reads"))


def reconcile_app_ratings_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return activity.reconcile_app_ratings(_events(spark, raw_dir), _final_ratings(warehouse(spark, raw_dir))).select(
        "user_id", "book_id", "app_rating", "rated_at", "stored_rating", "status")


def cohort_retention_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return activity.cohort_retention(_events(spark, raw_dir))


def activity_gaps_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return activity.activity_gaps(_events(spark, raw_dir))


def activity_calendar_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return activity.activity_calendar(_events(spark, raw_dir))


def daily_active_readers_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return activity.daily_active_readers(_events(spark, raw_dir))


def book_daily_activity_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return activity.book_daily_activity(_events(spark, raw_dir))


def late_arrival_report_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return activity.late_arrival_report(_events(spark, raw_dir))


def reading_funnel_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return activity.reading_funnel(_events(spark, raw_dir))


def approx_book_reach_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return activity.approx_book_reach(_events(spark, raw_dir))


def approx_daily_active_readers_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return activity.approx_daily_active_readers(_events(spark, raw_dir))


# ----------------------------------------------------------------- search

def text_search_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return REPORTS["text_search"](warehouse(spark, raw_dir))


def token_postings_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    post = search.token_postings(wh.table("dim_books"))
    return publish_once(wh, "token_postings", wh.table_key("dim_books"), post, ["token", "book_id"])


def tag_search_lookup_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    searches = read_raw(spark, raw_dir, "search_queries")
    return search.search_matches(searches, warehouse(spark, raw_dir).table("dim_books"), "search_id", "query_text")


def unmet_searches_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return search.unmet_searches(read_raw(spark, raw_dir, "search_queries"), warehouse(spark, raw_dir).table("dim_books"))


def search_corrections_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return search.search_corrections(read_raw(spark, raw_dir, "search_queries"), warehouse(spark, raw_dir).table("dim_books"))


def tag_title_matches_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return search.tag_title_matches(wh.table("dim_tags"), wh.table("dim_books"))


def fuzzy_title_search_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return REPORTS["fuzzy_title_search"](warehouse(spark, raw_dir))


def trigram_postings_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    post = search.trigram_postings(wh.table("dim_books"))
    return publish_once(wh, "trigram_postings", wh.table_key("dim_books"), post, ["trigram", "book_id"])


def metadata_postings_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    post = search.metadata_postings(wh.table("dim_books"))
    return publish_once(wh, "metadata_postings", wh.table_key("dim_books"), post,
                         ["meta_key", "meta_value", "book_id"])


def possible_duplicate_books_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return search.possible_duplicates(warehouse(spark, raw_dir).table("dim_books"), 0.6)


# ----------------------------------------------------------- graph, models

def book_pagerank_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return graph.pagerank_bipartite(warehouse(spark, raw_dir).table("fact_ratings"))


def reader_communities_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return graph.reader_communities(warehouse(spark, raw_dir).table("fact_ratings"))


def rating_model_holdout_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    train = wh.table("fact_ratings")
    source = ingest.rating_delta_source(wh.raw("ratings_delta"), wh.table("dim_books"))
    enforce(ingest.rating_delta_rules(source))
    test = models.holdout_test_rows(source, train)
    return models.holdout_evaluation(train, test)


def user_book_recommendations_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return models.recommend_books(_final_ratings(warehouse(spark, raw_dir)), 10)


def similar_books_minhash_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return models.similar_by_minhash(warehouse(spark, raw_dir).table("fact_ratings"))


# ---------------------------------------------------------------- reports

def null_key_report_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.null_key_report(_raw(spark, raw_dir))


def orphan_key_report_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.orphan_key_report(_raw(spark, raw_dir))


def range_violation_report_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.range_violation_report(_raw(spark, raw_dir))


def repeated_key_report_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.repeated_key_report(_raw(spark, raw_dir))


def ratings_delta_audit_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = warehouse(spark, raw_dir)
    return reports.ratings_delta_audit(wh.raw("ratings_delta"), wh.table("fact_ratings"),
                                       wh.table("dim_users"), wh.table("dim_books"))


__all__ = [n for n in dir() if n.endswith("_job")]
