"""Catalog views, metadata filters, rollups, percentiles and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from shelfmart.functions.ordering import cumulative_before
from shelfmart.operators.ingest import clean_catalog, meta_long


def book_stats(dim_books: DataFrame) -> DataFrame:
    """Flat per-book view with the publisher pulled out of the metadata."""
    return dim_books.select(
        "book_id", "title", "avg_rating", "ratings_count",
        F.col("meta")["publisher"].alias("publisher"), "language_code", "publication_year")


def publisher_or_language(stats: DataFrame, publisher_part: str = "vintage",
                          language_prefix: str = "en") -> DataFrame:
    """Books whose publisher contains ``publisher_part`` or whose language starts with
    ``language_prefix``, ignoring case; a null side is simply not a match."""
    pub = F.coalesce(F.lower(F.col("publisher")).contains(publisher_part.lower()), F.lit(False))
    lang = F.coalesce(F.lower(F.col("language_code")).startswith(language_prefix.lower()), F.lit(False))
    return stats.where(pub | lang).select("book_id", "title", "publisher")


def search_metadata(dim_books: DataFrame, key: str = "publisher", contains: str = "penguin",
                    limit: int | None = 50) -> DataFrame:
    """Books whose metadata value under ``key`` contains ``contains`` (any case), by id."""
    value = F.col("meta")[key]
    hits = dim_books.where(value.isNotNull() & F.lower(value).contains(contains.lower())) \
        .select("book_id", "title", value.alias(key))
    return hits.orderBy("book_id").limit(limit) if limit is not None else hits


def has_metadata_key(dim_books: DataFrame, key: str = "isbn13", limit: int | None = 50) -> DataFrame:
    """Two sets told apart by ``non_null``: books whose metadata has ``key`` (false)
    and books whose value under it is set (true), each the first ``limit`` by id."""
    value = F.col("meta")[key]
    present = dim_books.where(F.map_contains_key("meta", F.lit(key)))
    valued = dim_books.where(value.isNotNull())
    if limit is not None:
        present = present.orderBy("book_id").limit(limit)
        valued = valued.orderBy("book_id").limit(limit)
    cols = ["non_null", "book_id", "title", key]
    return (present.select(F.lit(False).alias("non_null"), "book_id", "title", value.alias(key))
            .unionByName(valued.select(F.lit(True).alias("non_null"), "book_id", "title", value.alias(key)))
            .select(*cols))


def grouping_counts(df: DataFrame, cols: list[str], sets: list[list[str]]) -> DataFrame:
    """Row counts for several grouping sets in one expanded aggregation.

    ``sets`` lists the column subsets to group by (``[]`` is the grand
    total); ``level`` is the position of the set in ``sets``.  Columns a set
    does not group by are null.  Every set yields its rows even for empty
    input where it has no grouping column (the total is then 0).
    """
    bit = {c: 1 << (len(cols) - 1 - i) for i, c in enumerate(cols)}
    gid_of = {sum(bit[c] for c in cols if c not in s): i for i, s in enumerate(sets)}
    grouped = df.groupingSets([[F.col(c) for c in s] for s in sets], *cols).agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_gid"))
    level = F.lit(None).cast("int")
    for gid, i in gid_of.items():
        level = F.when(F.col("_gid") == gid, F.lit(i)).otherwise(level)
    out = grouped.where(F.col("_gid") != F.lit((1 << len(cols)) - 1)).select(*cols, "n", level.alias("level"))
    if [] in sets:
        total = df.agg(F.count(F.lit(1)).alias("n")).select(
            *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in cols], "n",
            F.lit(sets.index([])).alias("level"))
        out = out.unionByName(total)
    return out


def language_year_rollup(dim_books: DataFrame, total_label: str = "ALL") -> DataFrame:
    """Counts by (language, year), by language and in total, in one expanded aggregation.

    ``level`` is 0, 1 or 2 for the three grouping sets; null languages and
    rolled-up ones both read ``ALL``.  The total row exists even for empty input.
    """
    sets = [["language_code", "publication_year"], ["language_code"], []]
    counts = grouping_counts(dim_books, ["language_code", "publication_year"], sets)
    return counts.select(
        F.coalesce(F.col("language_code"), F.lit(total_label)).alias("lang"),
        F.col("publication_year").cast("int").alias("publication_year"),
        F.col("n").cast("long").alias("n_books"),
        F.col("level").cast("int").alias("level"),
    )


def exact_percentiles(df: DataFrame, cols: dict[str, str], ps: dict[str, float]) -> DataFrame:
    """Exact interpolated percentiles of several columns, nulls ignored, as one row.

    ``cols`` maps an output suffix to a column, ``ps`` an output prefix to p.
    Output column ``<prefix>_<suffix>``.  Values are counted per distinct value
    (a distributed aggregation), cumulated in value order without a
    single-partition window, and only the rows covering positions
    floor(p(n-1)) and ceil(p(n-1)) are read back in one final aggregate.
    """
    longs = None
    for name, col in cols.items():
        part = df.select(F.lit(name).alias("_c"), F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
        longs = part if longs is None else longs.unionByName(part)
    vc = longs.groupBy("_c", "_v").agg(F.count(F.lit(1)).alias("_n"))
    cum = cumulative_before(vc, [F.col("_c").asc(), F.col("_v").asc()], "_n", "_before")
    per_col = cum.groupBy("_c").agg(F.min("_before").alias("_base"), F.sum("_n").alias("_total"))
    cum = cum.join(F.broadcast(per_col), "_c").withColumn("_lb", F.col("_before") - F.col("_base"))

    aggs = []
    finals = []
    for name in cols:
        total = F.max(F.when(F.col("_c") == name, F.col("_total")))
        aggs.append(total.alias(f"n__{name}"))
        for prefix, p in ps.items():
            h = F.lit(p) * (F.col("_total") - 1)
            for side, pos in (("lo", F.floor(h)), ("hi", F.ceil(h))):
                hit = (F.col("_c") == name) & (F.col("_lb") <= pos) & (pos < F.col("_lb") + F.col("_n"))
                aggs.append(F.max(F.when(hit, F.col("_v"))).alias(f"{side}__{prefix}__{name}"))
    row = cum.agg(*aggs)
    for name in cols:
        for prefix, p in ps.items():
            n = F.col(f"n__{name}")
            h = F.lit(p) * (n - 1)
            lo, hi = F.col(f"lo__{prefix}__{name}"), F.col(f"hi__{prefix}__{name}")
            finals.append((lo + (h - F.floor(h)) * (hi - lo)).alias(f"{prefix}_{name}"))
    return row.select(*finals)


def rating_percentiles(dim_books: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of avg_rating and ratings_count."""
    out = exact_percentiles(dim_books, {"avg_rating": "avg_rating", "ratings_count": "ratings_count"},
                            {"median": 0.5, "p90": 0.9})
    return out.select("median_avg_rating", "p90_avg_rating", "median_ratings_count", "p90_ratings_count")


def approx_rating_percentiles(dim_books: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile from mergeable quantile sketches (rank error <= 1/accuracy)."""
    ar = F.percentile_approx(F.col("avg_rating").cast("double"), [0.5, 0.9], accuracy)
    rc = F.percentile_approx(F.col("ratings_count").cast("double"), [0.5, 0.9], accuracy)
    row = dim_books.agg(ar.alias("ar"), rc.alias("rc"))
    return row.select(
        F.col("ar")[0].alias("median_avg_rating"), F.col("ar")[1].alias("p90_avg_rating"),
        F.col("rc")[0].alias("median_ratings_count"), F.col("rc")[1].alias("p90_ratings_count"))


def _as_text(c, dtype) -> "F.Column":
    if isinstance(dtype, StringType):
        return c
    return c.cast("string")


def profile_table(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per column: rows, nulls, distinct non-null values, min and max (as text).

    One aggregation computes every statistic of every column; the single
    result row is then turned into one row per column.
    """
    cols = cols or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in cols:
        aggs += [
            F.count(F.col(c)).alias(f"{c}__nn"),
            F.count_distinct(F.col(c)).alias(f"{c}__nd"),
            F.min(F.col(c)).alias(f"{c}__min"),
            F.max(F.col(c)).alias(f"{c}__max"),
        ]
    row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("__rows").alias("row_count"),
            (F.col("__rows") - F.col(f"{c}__nn")).alias("null_count"),
            F.col(f"{c}__nd").alias("distinct_count"),
            _as_text(F.col(f"{c}__min"), types[c]).alias("min_value"),
            _as_text(F.col(f"{c}__max"), types[c]).alias("max_value"),
        )
        for c in cols
    ]
    return row.select(F.inline(F.array(*entries)))


def author_book_stats(dim_books: DataFrame) -> DataFrame:
    """Per author name (split at commas, trimmed): books, total and mean stated ratings."""
    names = dim_books.where(F.col("authors").isNotNull()).select(
        "book_id", "ratings_count", "avg_rating",
        F.explode(F.split(F.col("authors"), ",")).alias("_raw"))
    names = names.select("book_id", "ratings_count", "avg_rating",
                         F.regexp_replace("_raw", r"(?U)^\s+|\s+$", "").alias("author")).where(F.col("author") != "")
    per_book = names.dropDuplicates(["book_id", "author"])
    return per_book.groupBy("author").agg(
        F.count(F.lit(1)).alias("n_books"),
        F.sum("ratings_count").cast("long").alias("total_ratings"),
        F.avg(F.col("avg_rating").cast("double")).alias("mean_avg_rating"))


def books_sharing(dim_books: DataFrame, key: str, id_name: str, count_name: str,
                  extra: bool = False) -> DataFrame:
    """Metadata ids held by at least two books, with the sorted list of their ids."""
    rows = dim_books.select(meta_long(key).alias(id_name), "book_id", "ratings_count", "title") \
        .where(F.col(id_name).isNotNull())
    aggs = [F.count(F.lit(1)).alias(count_name), F.sort_array(F.collect_list("book_id")).alias("book_ids")]
    if extra:
        aggs += [F.sum("ratings_count").cast("long").alias("total_ratings"),
                 F.min_by("title", "book_id").alias("first_title")]
    return rows.groupBy(id_name).agg(*aggs).where(F.col(count_name) >= 2)


def editions_by_work(dim_books: DataFrame) -> DataFrame:
    """Works held by two or more catalog entries, with ids, total ratings and first title."""
    return books_sharing(dim_books, "work_id", "work_id", "n_editions", extra=True).select(
        "work_id", "n_editions", "book_ids", "total_ratings", "first_title")


def shared_external_ids(dim_books: DataFrame) -> DataFrame:
    """External ids that resolve to more than one catalog entry."""
    return books_sharing(dim_books, "goodreads_book_id", "goodreads_book_id", "n_books").select(
        "goodreads_book_id", "n_books", "book_ids")


def catalog_rating_drift(dim_books: DataFrame, fact_ratings: DataFrame) -> DataFrame:
    """Stated catalog average and count against those computed from loaded ratings."""
    per_book = fact_ratings.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("fact_count"), F.avg(F.col("rating").cast("double")).alias("fact_avg"))
    out = dim_books.select("book_id", F.col("avg_rating").cast("double").alias("catalog_avg"),
                           F.col("ratings_count").alias("catalog_count")).join(per_book, "book_id", "left")
    return out.select(
        "book_id", "catalog_avg", "catalog_count", "fact_avg",
        F.coalesce(F.col("fact_count"), F.lit(0)).cast("long").alias("fact_count"),
        (F.col("fact_avg") - F.col("catalog_avg")).alias("avg_diff"))


__all__ = [n for n in dir() if not n.startswith("_") and n not in {"annotations", "DataFrame", "Window", "F",
                                                                     "DecimalType", "StringType"}]


def catalog_history(books_raw: DataFrame, books_delta: DataFrame) -> DataFrame:
    """Every version of a book's title, average rating and ratings count, with the batches it held between.

    The first export comes before every batch.  If a delivery repeats a book,
    its line with the most ratings counts, then the higher average, then the
    last title; nulls are lowest.
    """
    values = F.struct("ratings_count", "avg_rating", "title")
    first = clean_catalog(books_raw).select(F.lit(None).cast("int").alias("batch_no"), "book_id", values.alias("_v"))
    later = clean_catalog(books_delta, "batch_no").select("batch_no", "book_id", values.alias("_v"))
    held = first.unionByName(later).where(F.col("book_id").isNotNull()).groupBy("book_id", "batch_no").agg(
        F.max("_v").alias("_v"))
    in_order = Window.partitionBy("book_id").orderBy(F.col("batch_no").asc_nulls_first())
    changed = held.withColumn("_before", F.lag("_v").over(in_order)).where(~F.col("_v").eqNullSafe(F.col("_before")))
    return changed.select(
        "book_id", F.row_number().over(in_order).alias("version"), "_v.title", "_v.avg_rating", "_v.ratings_count",
        F.col("batch_no").alias("valid_from"), F.lead("batch_no").over(in_order).alias("valid_to"))
