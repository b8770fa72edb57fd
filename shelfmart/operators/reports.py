"""Data-quality reports over the raw exports and the delta merge."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.operators.ingest import rating_delta_source, valid_rating


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_key_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Nulls per required or key raw column (one aggregation per table)."""
    spec = {
        "books_raw": ["book_id", "title"],
        "tag_names": ["tag_id", "tag_name"],
        "book_tags_raw": ["goodreads_book_id", "tag_id"],
        "ratings_raw": ["user_id", "book_id", "rating"],
        "to_read_raw": ["user_id", "book_id"],
        "ratings_delta": ["user_id", "book_id"],
        "book_tags_delta": ["tag_id"],
    }
    frames = []
    for table, cols in spec.items():
        df = raw[table]
        aggs = []
        for c in cols:
            missing = F.col(c).isNull()
            if (table, c) == ("books_raw", "title"):
                missing = missing | (F.col(c) == "")
            aggs.append(F.count(F.when(missing, 1)).alias(c))
        row = df.agg(*aggs)
        entries = [F.struct(F.lit(f"{table}.{c}").alias("column_name"), F.col(c).cast("long").alias("null_rows"))
                   for c in cols]
        frames.append(row.select(F.inline(F.array(*entries))))
    return _union(frames)


def orphan_key_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct values referring to books or tags that do not exist."""
    books = raw["books_raw"].where(F.col("book_id").isNotNull())
    tags = raw["tag_names"].where(F.col("tag_id").isNotNull())
    refs = [
        ("ratings_raw", "book_id", books, "book_id"),
        ("to_read_raw", "book_id", books, "book_id"),
        ("ratings_delta", "book_id", books, "book_id"),
        ("shelf_events", "book_id", books, "book_id"),
        ("book_tags_raw", "goodreads_book_id", books, "goodreads_book_id"),
        ("book_tags_delta", "goodreads_book_id", books, "goodreads_book_id"),
        ("book_tags_raw", "tag_id", tags, "tag_id"),
        ("book_tags_delta", "tag_id", tags, "tag_id"),
    ]
    frames = []
    for child, col, parent, pcol in refs:
        keys = parent.select(F.col(pcol).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        values = raw[child].select(F.col(col).alias("_k")).where(F.col("_k").isNotNull())
        # Reduce the child to (value, rows) before the anti-join.
        per_value = values.groupBy("_k").agg(F.count(F.lit(1)).alias("_n"))
        orphans = per_value.join(keys, "_k", "left_anti")
        frames.append(orphans.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count(F.lit(1)).cast("long").alias("orphan_values"),
        ).select(F.lit(f"{child}.{col}").alias("reference"), "orphan_rows", "orphan_values"))
    return _union(frames)


def range_violation_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Values outside the enforced ranges, with each column's raw minimum and maximum."""
    def one(df: DataFrame, name: str, col, lo, hi, checked=None) -> DataFrame:
        checked = col if checked is None else checked
        return df.agg(
            F.count(F.when(checked.isNotNull() & ~checked.between(lo, hi), 1)).cast("long").alias("violations"),
            F.min(col).cast("double").alias("min_value"),
            F.max(col).cast("double").alias("max_value"),
        ).select(F.lit(name).alias("column_name"), "violations", "min_value", "max_value")

    avg = F.col("average_rating")
    return _union([
        one(raw["ratings_raw"], "ratings_raw.rating", F.col("rating"), 1, 5),
        one(raw["ratings_delta"], "ratings_delta.rating", F.col("rating"), 1, 5),
        one(raw["books_raw"], "books_raw.average_rating", avg, 0, 5, F.round(avg, 2)),
    ])


def _key_text(*cols: str):
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def repeated_key_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Key values occurring more than once where the warehouse requires them once."""
    rating_ok = valid_rating(F.col("rating"))
    checks = [
        ("books_raw", raw["books_raw"], ["book_id"]),
        ("tag_names", raw["tag_names"].select("tag_id", "tag_name").distinct(), ["tag_id"]),
        ("ratings_raw", raw["ratings_raw"].where(rating_ok), ["user_id", "book_id"]),
        ("ratings_delta", raw["ratings_delta"].where(rating_ok), ["batch_no", "user_id", "book_id"]),
        ("book_tags_delta", raw["book_tags_delta"], ["batch_no", "goodreads_book_id", "tag_id"]),
    ]
    frames = []
    for name, df, keys in checks:
        present = df
        for k in keys:
            present = present.where(F.col(k).isNotNull())
        rep = present.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("n_rows")).where("n_rows > 1")
        frames.append(rep.select(F.lit(name).alias("check_name"), _key_text(*keys).alias("key_value"), "n_rows"))
    return _union(frames)


def rejected_ratings(ratings_raw: DataFrame) -> DataFrame:
    """Raw rating rows the initial load drops, with the first reason that applies."""
    reason = (F.when(F.col("user_id").isNull(), "null_user")
              .when(F.col("book_id").isNull(), "null_book")
              .when(~valid_rating(F.col("rating")), "bad_rating"))
    return ratings_raw.select("user_id", "book_id", "rating", reason.alias("reason")).where(F.col("reason").isNotNull())


def ratings_delta_audit(delta: DataFrame, fact_ratings: DataFrame, dim_users: DataFrame,
                        dim_books: DataFrame) -> DataFrame:
    """Per delta batch: rows in, rejected (bad rating, unknown book), inserted, updated, new users.

    Computed in one pass: a pair is updated by batch b when it was loaded
    initially or an earlier batch applied it; a user is new in the first batch
    that mentions them unless already registered.
    """
    ok = valid_rating(F.col("rating"))
    rows = delta.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count(F.when(~F.coalesce(ok, F.lit(False)), 1)).alias("bad_rating"))
    source = rating_delta_source(delta, dim_books).select("batch_no", "user_id", "book_id")
    known = delta.where(ok).join(dim_books.select("book_id"), "book_id", "left_semi")
    valid_rows = delta.where(ok).groupBy("batch_no").agg(F.count(F.lit(1)).alias("_valid"))
    known_rows = known.groupBy("batch_no").agg(F.count(F.lit(1)).alias("_known"))
    pairs = source.select("user_id", "book_id").distinct()
    initially = fact_ratings.join(pairs, ["user_id", "book_id"], "left_semi").select(
        "user_id", "book_id", F.lit(True).alias("_init"))
    first = source.groupBy("user_id", "book_id").agg(F.min("batch_no").alias("_first"))
    flagged = source.join(first, ["user_id", "book_id"]).join(initially, ["user_id", "book_id"], "left")
    updated = F.coalesce(F.col("_init"), F.lit(False)) | (F.col("batch_no") > F.col("_first"))
    applied = flagged.groupBy("batch_no").agg(
        F.count(F.when(~updated, 1)).alias("inserted"), F.count(F.when(updated, 1)).alias("updated"))
    user_first = (delta.where(F.col("user_id").isNotNull()).groupBy("user_id")
                  .agg(F.min("batch_no").alias("batch_no"))
                  .join(dim_users.select("user_id"), "user_id", "left_anti"))
    new_users = user_first.groupBy("batch_no").agg(F.count(F.lit(1)).alias("new_users"))
    out = (rows.join(valid_rows, "batch_no", "left").join(known_rows, "batch_no", "left")
           .join(applied, "batch_no", "left").join(new_users, "batch_no", "left"))
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return out.select(
        F.col("batch_no").cast("int").alias("batch_no"), z("rows_in").alias("rows_in"),
        z("bad_rating").alias("bad_rating"), (z("_valid") - z("_known")).alias("unknown_book"),
        z("inserted").alias("inserted"), z("updated").alias("updated"), z("new_users").alias("new_users"))
