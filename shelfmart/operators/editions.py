"""Folding the editions of a work into one book."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.operators.ingest import meta_long


def kept_editions(dim_books: DataFrame) -> DataFrame:
    """(book_id, kept_id) of every book: the smallest id among the editions of its work, itself without a work."""
    books = dim_books.select("book_id", meta_long("work_id").alias("work"))
    works = books.where("work is not null").groupBy("work").agg(F.min("book_id").alias("_kept"))
    return books.join(works, "work", "left").select("book_id", F.coalesce("_kept", "book_id").alias("kept_id"))


def remaining_books(dim_books: DataFrame) -> DataFrame:
    """The books that stand for their work, unchanged."""
    return dim_books.join(kept_editions(dim_books).where("book_id = kept_id").select("book_id"), "book_id", "left_semi").select(dim_books.columns)


def _moved(rows: DataFrame, dim_books: DataFrame) -> DataFrame:
    """Rows with the remaining book's id.  Only books that vanish are joined: they are few, and none is a frequent key."""
    moved = kept_editions(dim_books).where("book_id != kept_id")
    return rows.join(moved, "book_id", "left").withColumn("book_id", F.coalesce("kept_id", "book_id")).drop("kept_id")


def fold_ratings(fact_ratings: DataFrame, dim_books: DataFrame) -> DataFrame:
    """One rating per reader and work: the highest."""
    return _moved(fact_ratings, dim_books).groupBy("user_id", "book_id").agg(F.max("rating").alias("rating"))


def fold_to_read(fact_to_read: DataFrame, dim_books: DataFrame) -> DataFrame:
    return _moved(fact_to_read, dim_books).distinct().select(fact_to_read.columns)


def fold_tags(bridge: DataFrame, dim_books: DataFrame) -> DataFrame:
    """Counts of a tag summed over the editions; null if all are."""
    return _moved(bridge, dim_books).groupBy("book_id", "tag_id").agg(F.sum("tag_count").cast("int").alias("tag_count"))


def work_summary(dim_books: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per remaining book its editions, ratings, wishes and tags, from the folded ``tables``."""
    per_book = kept_editions(dim_books).groupBy(F.col("kept_id").alias("book_id")).agg(F.count("*").alias("n_editions"))
    ratings = tables["fact_ratings"].groupBy("book_id").agg(F.count("*").alias("_r"), F.avg("rating").alias("mean_rating"))
    wishes = tables["fact_to_read"].groupBy("book_id").agg(F.count("*").alias("_w"))
    tags = tables["bridge_book_tags"].groupBy("book_id").agg(F.count("*").alias("_t"), F.sum("tag_count").alias("tag_total"))
    count = lambda name, out: F.coalesce(name, F.lit(0)).cast("long").alias(out)
    return (per_book.join(ratings, "book_id", "left").join(wishes, "book_id", "left").join(tags, "book_id", "left")
            .select("book_id", "n_editions", count("_r", "n_ratings"), "mean_rating", count("_w", "n_to_read"), count("_t", "n_tags"), "tag_total"))
