"""Loading the raw exports into the warehouse tables and merging deltas.

Every function returns a lazy DataFrame; the ``validate_*`` helpers return
the rules a load must satisfy before its table may be published.  Failure
rules differ between the initial load and the delta merges on purpose: the
initial load drops rows with missing keys, while a delta row that would break
a key is an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.operators.checks import (
    IntegrityError,
    Rule,
    check_foreign_key,
    check_not_null,
    check_range,
    check_unique,
    enforce,
)
from shelfmart.operators.merge import first_per_key, insert_ignore, upsert
from shelfmart.sources.schemas import META_KEYS


def _blank_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


# --------------------------------------------------------------------- books

def clean_catalog(raw: DataFrame, *extra: str) -> DataFrame:
    """Typed catalog columns, after the columns named in ``extra``.

    Empty strings become null; a year survives only as a non-negative whole
    number; the average rating is rounded half away from zero to two places.
    """
    y = F.col("original_publication_year")
    whole_year = y.isNotNull() & (y >= 0) & (y == F.floor(y)) & (y <= F.lit(2147483647))
    return raw.select(
        *extra,
        F.col("book_id"),
        _blank_to_null(F.col("title")).alias("title"),
        _blank_to_null(F.col("authors")).alias("authors"),
        _blank_to_null(F.col("language_code")).alias("language_code"),
        F.when(whole_year, y.cast("int")).alias("publication_year"),
        F.round(F.col("average_rating"), 2).cast("decimal(3,2)").alias("avg_rating"),
        F.col("ratings_count"),
        pack_metadata(raw).alias("meta"),
    )


def pack_metadata(raw: DataFrame) -> Column:
    """The six-key metadata map; every key is present, null values included.

    Text values keep their raw text (empty becomes null); ids are written as
    plain decimal digits.  A missing ``publisher`` column packs a null.
    """
    def text(name: str) -> Column:
        if name in raw.columns:
            return _blank_to_null(F.col(name).cast("string"))
        return F.lit(None).cast("string")

    values = {
        "isbn": text("isbn"),
        "isbn13": text("isbn13"),
        "publisher": text("publisher"),
        "goodreads_book_id": F.col("goodreads_book_id").cast("string"),
        "best_book_id": F.col("best_book_id").cast("string"),
        "work_id": F.col("work_id").cast("string"),
    }
    pairs: list[Column] = []
    for key in META_KEYS:
        pairs += [F.lit(key), values[key]]
    return F.create_map(*pairs)


def load_books(books_raw: DataFrame) -> DataFrame:
    """dim_books: one cleaned row per non-null book_id.

    When the export repeats a book_id with different values, the first raw
    row in a fixed column order is kept, so reruns give identical tables.
    """
    raw = books_raw.where(F.col("book_id").isNotNull())
    order = [F.col(c).asc_nulls_last() for c in raw.columns if c != "book_id"]
    return clean_catalog(first_per_key(raw, ["book_id"], order))


def delivered_books(books_delta: DataFrame) -> DataFrame:
    """One cleaned row per catalog batch and non-null book_id, with its ``batch_no``."""
    raw = books_delta.where(F.col("book_id").isNotNull())
    keys = ["batch_no", "book_id"]
    order = [F.col(c).asc_nulls_last() for c in raw.columns if c not in keys]
    return clean_catalog(first_per_key(raw, keys, order), "batch_no")


def add_books(dim_books: DataFrame, delivered: DataFrame) -> DataFrame:
    """dim_books plus the first delivered row of every new book; stored rows stay as they are."""
    return insert_ignore(dim_books, delivered, ["book_id"], [F.col("batch_no")])


def books_rules(dim_books: DataFrame) -> list[Rule]:
    return [
        Rule("dim_books.book_id unique", check_unique(dim_books, ["book_id"])),
        Rule("dim_books.title not null", check_not_null(dim_books, ["title"])),
        Rule("dim_books.avg_rating in 0..5", check_range(dim_books, "avg_rating", 0, 5)),
    ]


def meta_long(key: str) -> Column:
    """A metadata id read back as a 64-bit integer (null when missing)."""
    return F.nullif(F.col("meta")[key], F.lit("")).cast("long")


# ---------------------------------------------------------------------- tags

def load_tags(tag_names: DataFrame) -> DataFrame:
    """dim_tags: one row per non-null tag_id; names kept exactly (empty is valid)."""
    return (
        tag_names.where(F.col("tag_id").isNotNull())
        .groupBy("tag_id")
        .agg(F.min("tag_name").alias("tag_name"))
    )


def tags_rules(tag_names: DataFrame, dim_tags: DataFrame) -> list[Rule]:
    return [
        Rule("tag_names: id without a name",
             tag_names.where(F.col("tag_id").isNotNull() & F.col("tag_name").isNull())),
        Rule("dim_tags.tag_id unique", check_unique(dim_tags, ["tag_id"])),
    ]


# --------------------------------------------------------------------- users

def load_users(ratings_raw: DataFrame, to_read_raw: DataFrame) -> DataFrame:
    """dim_users: every non-null user id of the raw ratings or to-read rows."""
    return (
        ratings_raw.select("user_id")
        .unionByName(to_read_raw.select("user_id"))
        .where(F.col("user_id").isNotNull())
        .distinct()
    )


def register_users(dim_users: DataFrame, delta: DataFrame) -> DataFrame:
    """dim_users plus every non-null user id of a delta, accepted or not."""
    return (
        dim_users.select("user_id")
        .unionByName(delta.select("user_id").where(F.col("user_id").isNotNull()))
        .distinct()
    )


# ----------------------------------------------------------------- book tags

def external_id_map(dim_books: DataFrame, key: str = "goodreads_book_id") -> DataFrame:
    """(external id, book_id) pairs of the catalog; an id may map to several books."""
    return dim_books.select(meta_long(key).alias("_ext_id"), "book_id").where(F.col("_ext_id").isNotNull())


def resolve_external_ids(rows: DataFrame, dim_books: DataFrame,
                         key: str = "goodreads_book_id") -> DataFrame:
    """Inner join of rows keyed by an external id to warehouse book ids.

    Unknown or null ids vanish; an id shared by two books gives two rows.
    """
    ids = external_id_map(dim_books, key)
    return rows.join(ids, rows[key] == ids["_ext_id"], "inner").drop("_ext_id")


def load_book_tags(book_tags_raw: DataFrame, dim_books: DataFrame) -> DataFrame:
    """bridge_book_tags: resolved tag rows, repeated pairs summed (null if all null)."""
    return _summed_tags(resolve_external_ids(book_tags_raw, dim_books))


def load_keyed_book_tags(book_tags: DataFrame, dim_books: DataFrame) -> DataFrame:
    """bridge_book_tags from rows that carry the warehouse's own ``book_id``; unknown books are dropped."""
    return _summed_tags(book_tags.join(dim_books.select("book_id"), "book_id", "left_semi"))


def _summed_tags(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("tag_id").isNotNull()).groupBy("book_id", "tag_id").agg(F.sum("tag_count").cast("int").alias("tag_count"))


def bridge_rules(bridge: DataFrame, dim_tags: DataFrame) -> list[Rule]:
    return [
        Rule("bridge_book_tags.tag_id in dim_tags", check_foreign_key(bridge, dim_tags, "tag_id")),
    ]


# ------------------------------------------------------------------ ratings

def valid_rating(c: Column) -> Column:
    return c.isNotNull() & c.between(1, 5)


def load_ratings(ratings_raw: DataFrame) -> DataFrame:
    """fact_ratings: raw rows with both ids and a rating in 1..5."""
    return ratings_raw.where(
        F.col("user_id").isNotNull() & F.col("book_id").isNotNull() & valid_rating(F.col("rating"))
    ).select("user_id", "book_id", "rating")


def ratings_rules(fact_ratings: DataFrame, dim_books: DataFrame) -> list[Rule]:
    return [
        Rule("fact_ratings (user_id, book_id) unique", check_unique(fact_ratings, ["user_id", "book_id"])),
        Rule("fact_ratings.book_id in dim_books", check_foreign_key(fact_ratings, dim_books, "book_id")),
    ]


def load_to_read(to_read_raw: DataFrame) -> DataFrame:
    """fact_to_read: distinct (user_id, book_id) pairs with both ids."""
    return to_read_raw.where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull()) \
        .select("user_id", "book_id").distinct()


def to_read_rules(fact_to_read: DataFrame, dim_books: DataFrame) -> list[Rule]:
    return [Rule("fact_to_read.book_id in dim_books", check_foreign_key(fact_to_read, dim_books, "book_id"))]


# ------------------------------------------------------------ rating deltas

def rating_delta_source(delta: DataFrame, dim_books: DataFrame) -> DataFrame:
    """Delta rows a merge applies: known book and a rating in 1..5."""
    return delta.where(valid_rating(F.col("rating"))).join(
        dim_books.select("book_id"), "book_id", "left_semi")


def rating_delta_rules(source: DataFrame, per_batch: bool = True) -> list[Rule]:
    keys = ["batch_no", "user_id", "book_id"] if per_batch else ["user_id", "book_id"]
    return [
        Rule("rating delta: accepted row without user", check_not_null(source, ["user_id"])),
        Rule("rating delta: pair repeated within a batch",
             check_unique(source.where(F.col("user_id").isNotNull()), keys)),
    ]


def merge_rating_batch(fact_ratings: DataFrame, batch: DataFrame, dim_books: DataFrame) -> DataFrame:
    """fact_ratings after one delta batch: accepted rows set their pair's rating."""
    source = rating_delta_source(batch, dim_books)
    enforce(rating_delta_rules(source, per_batch=False))
    return upsert(fact_ratings, source.select("user_id", "book_id", "rating"), ["user_id", "book_id"],
                  fail_on_repeat=False)


def ratings_after_deltas(fact_ratings: DataFrame, delta: DataFrame, dim_books: DataFrame,
                         validate: bool = True) -> DataFrame:
    """fact_ratings after every delta batch, computed in one pass.

    Applying batches in ascending order, each replacing its pairs' ratings,
    leaves every pair with the rating of the highest batch that touched it.
    That is one grouped ``max_by`` instead of one rewrite per batch.
    """
    source = rating_delta_source(delta, dim_books)
    if validate:
        enforce(rating_delta_rules(source))
    latest = source.groupBy("user_id", "book_id").agg(
        F.max_by("rating", "batch_no").alias("rating"))
    return upsert(fact_ratings, latest, ["user_id", "book_id"], fail_on_repeat=False)


# --------------------------------------------------------------- tag deltas

def tag_delta_source(delta: DataFrame, dim_books: DataFrame) -> DataFrame:
    """Delta tag rows resolved to warehouse books (unmatched rows dropped)."""
    return resolve_external_ids(delta, dim_books)


def tag_delta_rules(source: DataFrame, dim_tags: DataFrame, per_batch: bool = True) -> list[Rule]:
    keys = ["batch_no", "book_id", "tag_id"] if per_batch else ["book_id", "tag_id"]
    return [
        Rule("tag delta: matched row without tag", check_not_null(source, ["tag_id"])),
        Rule("tag delta: unknown tag", check_foreign_key(source, dim_tags, "tag_id")),
        Rule("tag delta: pair repeated within a batch", check_unique(source, keys)),
    ]


def merge_tag_batch(bridge: DataFrame, batch: DataFrame, dim_books: DataFrame,
                    dim_tags: DataFrame) -> DataFrame:
    """bridge_book_tags after one delta batch: counts replaced (null too), new pairs added."""
    source = tag_delta_source(batch, dim_books)
    enforce(tag_delta_rules(source, dim_tags, per_batch=False))
    return upsert(bridge, source.select("book_id", "tag_id", "tag_count"), ["book_id", "tag_id"],
                  fail_on_repeat=False)


def bridge_after_deltas(bridge: DataFrame, delta: DataFrame, dim_books: DataFrame,
                        dim_tags: DataFrame, validate: bool = True) -> DataFrame:
    """bridge_book_tags after every tag delta batch, in one pass (latest batch wins)."""
    source = tag_delta_source(delta, dim_books)
    if validate:
        enforce(tag_delta_rules(source, dim_tags))
    latest = source.groupBy("book_id", "tag_id").agg(
        F.max_by("tag_count", "batch_no").alias("tag_count"))
    return upsert(bridge, latest, ["book_id", "tag_id"], fail_on_repeat=False)


__all__ = [
    "IntegrityError", "enforce", "upsert", "rating_delta_rules", "valid_rating", "clean_catalog",
    "pack_metadata", "load_books", "load_tags", "load_users",
    "register_users", "resolve_external_ids", "load_book_tags", "load_ratings", "load_to_read",
    "rating_delta_source", "merge_rating_batch", "ratings_after_deltas", "tag_delta_source",
    "merge_tag_batch", "bridge_after_deltas", "meta_long", "external_id_map",
]
