"""Rankings: quality tiles, top-N per tag, pivots and top-k reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.ordering import global_rank, tile_of_rank

DEFAULT_TAGS = ("fantasy", "science-fiction", "classic", "philosophy")


def tag_assignments(bridge: DataFrame, dim_tags: DataFrame, names=None) -> DataFrame:
    """(tag_name, book_id, tag_count) of bridge rows, optionally for exact names only."""
    tags = dim_tags.select("tag_id", "tag_name")
    if names is not None:
        tags = tags.where(F.col("tag_name").isin(list(names)))
    # The vocabulary does not grow with the data; Spark broadcasts it when its
    # measured size is under the broadcast threshold and shuffles otherwise.
    return bridge.join(tags, "tag_id").select("tag_name", "book_id", "tag_count")


def top_n_by_tag(bridge: DataFrame, dim_tags: DataFrame, n: int = 5) -> DataFrame:
    """Per tag name, rows holding the ``n`` highest distinct counts (null ranks first).

    The rank filter lets Spark insert a window group limit before the shuffle,
    so each task keeps at most the top ranks of every name it sees.
    """
    rows = tag_assignments(bridge, dim_tags)
    w = Window.partitionBy("tag_name").orderBy(F.col("tag_count").desc_nulls_first())
    return (
        rows.withColumn("rank", F.dense_rank().over(w))
        .where(F.col("rank") <= n)
        .select("tag_name", "book_id", "tag_count", "rank")
    )


def tag_pivot(dim_books: DataFrame, bridge: DataFrame, dim_tags: DataFrame,
              names=DEFAULT_TAGS, aliases=("tag_fantasy", "tag_scifi", "tag_classic", "tag_philosophy")) -> DataFrame:
    """One row per book with the summed counts of the chosen tag names side by side.

    A book with no chosen rows gets zeros; a cell is null only when all the
    book's chosen rows carry that name with a null count.  Conditional sums
    pivot in one aggregation (``pivot().sum()`` would shuffle twice).
    """
    chosen = tag_assignments(bridge, dim_tags, names)
    sums = [
        F.sum(F.when(F.col("tag_name") == name, F.col("tag_count")).otherwise(F.lit(0))).alias(alias)
        for name, alias in zip(names, aliases)
    ]
    per_book = chosen.groupBy("book_id").agg(*sums)
    # A book without chosen rows has no aggregate row; its sums become zero.
    matched = F.col("_m").isNotNull()
    out = dim_books.select("book_id", "title").join(per_book.withColumn("_m", F.lit(True)), "book_id", "left")
    return out.select(
        "book_id", "title",
        *[F.when(matched, F.col(a)).otherwise(F.lit(0)).cast("long").alias(a) for a in aliases],
    )


def quality_score(dim_books: DataFrame, tiles: int = 100, w_count: str = "0.6",
                  w_rating: str = "0.4", num_ranges: int | None = None) -> DataFrame:
    """0.6 x count tile + 0.4 x rating tile, both ascending with nulls last.

    Ties are broken by book_id.  The tiles are exact NTILE values, computed
    from a distributed global rank instead of a window over one partition.
    """
    books = dim_books.select("book_id", "ratings_count", "avg_rating")
    n = books.count()

    def add_tile(df: DataFrame, col: str, out: str) -> DataFrame:
        order = [F.col(col).isNull().asc(), F.col(col).asc(), F.col("book_id").asc()]
        ranked = global_rank(df, order, "_r", num_ranges)
        return ranked.withColumn(out, tile_of_rank(F.col("_r"), F.lit(n), tiles)).drop("_r")

    scored = add_tile(add_tile(books, "ratings_count", "rc_tile"), "avg_rating", "ar_tile")
    score = (F.lit(w_count).cast("decimal(2,1)") * F.col("rc_tile").cast("decimal(4,0)")
             + F.lit(w_rating).cast("decimal(2,1)") * F.col("ar_tile").cast("decimal(4,0)"))
    return scored.select(
        "book_id", "ratings_count", "avg_rating", score.cast("decimal(4,1)").alias("quality_score"))


def top_quality(snapshot: DataFrame, k: int | None = 50) -> DataFrame:
    """The best ``k`` snapshot rows by score, ties by smaller book_id, with their rank."""
    order = [F.col("quality_score").desc(), F.col("book_id").asc()]
    if k is None:
        return global_rank(snapshot, order, "rank").withColumn("rank", F.col("rank").cast("int"))
    top = snapshot.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w)).select(
        "rank", "book_id", "ratings_count", "avg_rating", "quality_score")


def most_wanted(fact_to_read: DataFrame, dim_books: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` books on the most want-to-read lists (ties by smaller id), with titles."""
    counts = fact_to_read.groupBy("book_id").agg(F.count(F.lit(1)).alias("n_wanting"))
    order = [F.col("n_wanting").desc(), F.col("book_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return (
        top.join(dim_books.select("book_id", "title"), "book_id", "left")
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
        .select("rank", "book_id", "title", "n_wanting")
    )
