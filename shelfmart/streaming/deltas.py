"""Streaming merges of delivered delta batches.

Delta files arrive in a folder, each ``batch_no`` whole and in ascending
order.  Each micro-batch is handed to ``foreachBatch``, which applies the
batch numbers it holds in order through the same resumable merge used by the
batch job.  Each batch publishes a new version of the table by writing its own
rows only; the table is written in full once every ``COMPACT_EVERY`` batches.  A batch
number is applied at most once: the merge records every applied batch in the
shared folder, and a replayed micro-batch (after a crash between applying
and committing the stream checkpoint) is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmart.plans.warehouse import RatingsMerge, TagsMerge, Warehouse, _attempt_path, _committed_batches
from shelfmart.sources import store

#: Change sets that a reader applies to the last full table at most.
COMPACT_EVERY = 24


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    return query


def _batch_numbers(df: DataFrame) -> list[int]:
    """Batch numbers present in one micro-batch (a handful of small integers)."""
    return sorted(r[0] for r in df.select("batch_no").distinct().collect())


def stream_ratings_merge(spark: SparkSession, wh: Warehouse, source_dir: str, schema: StructType,
                         checkpoint: str, available_now: bool = True) -> DataFrame:
    """Merge rating delta files into fact_ratings as they arrive; returns the current table."""
    merge = RatingsMerge(wh, "ratings_stream_merge")

    def handle(batch: DataFrame, _batch_id: int) -> None:
        for b in _batch_numbers(batch):
            merge.apply_batch(b, batch.where(F.col("batch_no") == b))
        merge.compact(COMPACT_EVERY)

    _run(spark.readStream.schema(schema).parquet(source_dir), handle, checkpoint, available_now)
    return merge.current()


def stream_tags_merge(spark: SparkSession, wh: Warehouse, source_dir: str, schema: StructType,
                      checkpoint: str, available_now: bool = True) -> DataFrame:
    """Merge tag count delta files into bridge_book_tags as they arrive; returns the current table."""
    merge = TagsMerge(wh, "tags_stream_merge")

    def handle(batch: DataFrame, _batch_id: int) -> None:
        for b in _batch_numbers(batch):
            merge.apply_batch(b, batch.where(F.col("batch_no") == b))
        merge.compact(COMPACT_EVERY)

    _run(spark.readStream.schema(schema).parquet(source_dir), handle, checkpoint, available_now)
    return merge.current()


STAR_COLS = [f"stars_{s}" for s in range(1, 6)]


def stats_change(fact_ratings: DataFrame, source: DataFrame) -> DataFrame:
    """Per book, the change of rating statistics when ``source`` pairs replace their ratings.

    A new pair adds one rating; a changed pair moves one rating between stars;
    the sum of ratings moves by new minus old.  Only the batch's pairs are
    joined with the table, and only their books get a row.
    """
    pairs = source.select("user_id", "book_id", F.col("rating").alias("new"))
    old = fact_ratings.join(pairs.select("user_id", "book_id"), ["user_id", "book_id"], "left_semi") \
        .select("user_id", "book_id", F.col("rating").alias("old"))
    both = pairs.join(old, ["user_id", "book_id"], "left")
    return both.groupBy("book_id").agg(
        F.count(F.when(F.col("old").isNull(), 1)).alias("d_n"),
        F.sum(F.col("new") - F.coalesce(F.col("old"), F.lit(0))).alias("d_sum"),
        *[(F.count(F.when(F.col("new") == s, 1)) - F.count(F.when(F.col("old") == s, 1))).alias(f"d_{s}")
          for s in range(1, 6)])


def apply_stats_change(stats: DataFrame, change: DataFrame) -> DataFrame:
    """Add a per-book change to the stored stats (n_ratings, sum_ratings, stars_1..5)."""
    joined = stats.join(change, "book_id", "full_outer")
    z = F.lit(0)
    cols = [
        (F.coalesce(F.col("n_ratings"), z) + F.coalesce(F.col("d_n"), z)).cast("long").alias("n_ratings"),
        (F.coalesce(F.col("sum_ratings"), z) + F.coalesce(F.col("d_sum"), z)).cast("long").alias("sum_ratings"),
    ]
    cols += [(F.coalesce(F.col(f"stars_{s}"), z) + F.coalesce(F.col(f"d_{s}"), z)).cast("long").alias(f"stars_{s}")
             for s in range(1, 6)]
    return joined.select("book_id", *cols)


def stats_view(stats: DataFrame) -> DataFrame:
    """Public form of the stored stats: the mean instead of the sum."""
    return stats.where(F.col("n_ratings") > 0).select(
        "book_id", "n_ratings", (F.col("sum_ratings") / F.col("n_ratings")).alias("mean_rating"), *STAR_COLS)


class RatingStats:
    """Per-book rating statistics kept current batch by batch.

    The ratings themselves are merged by a ``RatingsMerge`` of its own, which
    stores only a batch's rows.  The statistics of a batch follow from the
    table before it and from those rows.  After a stop between the two writes
    the statistics catch up from the recorded batch.
    """

    def __init__(self, wh: Warehouse, name: str = "rating_stats_stream"):
        self.spark = wh.spark
        self.merge = RatingsMerge(wh, name)
        self.base = f"{self.merge.base}/stats"

    def _state(self) -> tuple[int, DataFrame]:
        """The last batch that the stored statistics include (-1: none) and the statistics."""
        done = _committed_batches(self.spark, self.base)
        if done:
            return done[-1][0], self.spark.read.parquet(f"{done[-1][1]}/stats")
        stats = self.merge.current(-1).groupBy("book_id").agg(
            F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").cast("long").alias("sum_ratings"),
            *[F.count(F.when(F.col("rating") == s, 1)).alias(f"stars_{s}") for s in range(1, 6)])
        return -1, stats

    def current(self) -> DataFrame:
        return stats_view(self._state()[1])

    def apply_batch(self, batch_no: int, batch: DataFrame) -> bool:
        last, stats = self._state()
        if batch_no <= last:
            return False
        self.merge.apply_batch(batch_no, batch)
        path = _attempt_path(self.base, batch_no)
        change = stats_change(self.merge.current(last), self.merge.changes(batch_no))
        apply_stats_change(stats, change).write.parquet(f"{path}/stats")
        store.write_text(self.spark, f"{path}/_done", str(batch_no))
        self.merge.compact(COMPACT_EVERY)
        return True


def stream_rating_stats(spark: SparkSession, wh: Warehouse, source_dir: str, schema: StructType,
                        checkpoint: str, available_now: bool = True) -> DataFrame:
    """Keep per-book rating stats current as rating delta files arrive; returns the stats."""
    stats = RatingStats(wh)

    def handle(batch: DataFrame, _batch_id: int) -> None:
        for b in _batch_numbers(batch):
            stats.apply_batch(b, batch.where(F.col("batch_no") == b))

    _run(spark.readStream.schema(schema).parquet(source_dir), handle, checkpoint, available_now)
    return stats.current()


__all__ = ["stream_ratings_merge", "stream_tags_merge", "stream_rating_stats", "RatingStats", "RatingsMerge", "store"]
