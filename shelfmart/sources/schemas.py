"""Declared schemas of the raw exports and of the published warehouse tables.

Integer ids are 64-bit throughout.  Raw files are read with these schemas so a
file whose columns do not fit fails the read instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


L, I, S = LongType(), IntegerType(), StringType()
RAW_DECIMAL = DecimalType(38, 18)

BOOKS_RAW = _schema(
    ("book_id", L), ("goodreads_book_id", L), ("best_book_id", L), ("work_id", L),
    ("books_count", I), ("isbn", S), ("isbn13", S), ("authors", S),
    ("original_publication_year", RAW_DECIMAL), ("original_title", S), ("title", S),
    ("language_code", S), ("average_rating", RAW_DECIMAL), ("ratings_count", I),
    ("work_ratings_count", I), ("work_text_reviews_count", I),
    ("ratings_1", I), ("ratings_2", I), ("ratings_3", I), ("ratings_4", I), ("ratings_5", I),
    ("image_url", S), ("small_image_url", S), ("publisher", S),
)
#: The short catalog export: ten of the columns, in its own order.
SHORT_BOOKS = StructType([BOOKS_RAW[name] for name in (
    "book_id", "title", "authors", "language_code", "original_publication_year",
    "average_rating", "ratings_count", "isbn", "isbn13", "publisher")])
TAG_NAMES = _schema(("tag_id", L), ("tag_name", S))
BOOK_TAGS_RAW = _schema(("goodreads_book_id", L), ("tag_id", L), ("tag_count", I))
RATINGS_RAW = _schema(("user_id", L), ("book_id", L), ("rating", I))
TO_READ_RAW = _schema(("user_id", L), ("book_id", L))
RATINGS_DELTA = _schema(("batch_no", I), ("user_id", L), ("book_id", L), ("rating", I))
BOOK_TAGS_DELTA = _schema(("batch_no", I), ("goodreads_book_id", L), ("tag_id", L), ("tag_count", I))
BOOKS_DELTA = StructType([StructField("batch_no", I), *BOOKS_RAW.fields])
SEARCH_QUERIES = _schema(
    ("search_id", L), ("user_id", L), ("search_time", TimestampNTZType()), ("query_text", S),
)
PAGE_READS = _schema(
    ("user_id", L), ("device_id", L), ("book_id", L), ("read_time", TimestampNTZType()), ("pages", I),
)
SHELF_EVENTS = _schema(
    ("event_id", L), ("user_id", L), ("book_id", L), ("action", S),
    ("event_time", TimestampNTZType()), ("received_time", TimestampNTZType()),
    ("client", S), ("detail", S),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "books_raw": BOOKS_RAW,
    "tag_names": TAG_NAMES,
    "book_tags_raw": BOOK_TAGS_RAW,
    "ratings_raw": RATINGS_RAW,
    "to_read_raw": TO_READ_RAW,
    "ratings_delta": RATINGS_DELTA,
    "book_tags_delta": BOOK_TAGS_DELTA,
    "books_delta": BOOKS_DELTA,
    "search_queries": SEARCH_QUERIES,
    "page_reads": PAGE_READS,
    "shelf_events": SHELF_EVENTS,
}

# Metadata keys every dim_books row carries, in the order they are packed.
META_KEYS = ("isbn", "isbn13", "publisher", "goodreads_book_id", "best_book_id", "work_id")

DIM_BOOKS = StructType([
    StructField("book_id", L, False),
    StructField("title", S, False),
    StructField("authors", S, True),
    StructField("language_code", S, True),
    StructField("publication_year", I, True),
    StructField("avg_rating", DecimalType(3, 2), True),
    StructField("ratings_count", I, True),
    StructField("meta", MapType(S, S, True), True),
])
DIM_USERS = StructType([StructField("user_id", L, False)])
DIM_TAGS = StructType([StructField("tag_id", L, False), StructField("tag_name", S, False)])
BRIDGE_BOOK_TAGS = StructType([
    StructField("book_id", L, False), StructField("tag_id", L, False), StructField("tag_count", I, True),
])
FACT_RATINGS = StructType([
    StructField("user_id", L, False), StructField("book_id", L, False), StructField("rating", I, False),
])
FACT_TO_READ = StructType([StructField("user_id", L, False), StructField("book_id", L, False)])
QUALITY_SNAPSHOT = StructType([
    StructField("book_id", L, False), StructField("ratings_count", I, True),
    StructField("avg_rating", DecimalType(3, 2), True), StructField("quality_score", DecimalType(4, 1), True),
])

DATE = DateType()
