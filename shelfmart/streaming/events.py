"""Streaming jobs over the app activity log.

Events arrive as Parquet files in ``received_time`` order.  Rows whose
``event_id`` is null are heartbeats: they carry only an ``event_time`` that
advances the watermark (so windows of a finished stream close) and are
otherwise ignored.

Acceptance rule for day windows: an event belongs to the day of its
``event_time``; it is accepted when its first delivery arrives before the end
of that day plus 48 hours.  The rule depends on each row alone, so it is a
stateless filter; the watermark only decides when a window can no longer
change and its state can be dropped.  With ``received_time >= event_time``,
an accepted row always arrives while its window is still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.operators.activity import cohort_retention, first_deliveries, with_cohort_age
from shelfmart.sources import store
from shelfmart.sources.schemas import SHELF_EVENTS

ACCEPT_HOURS = 48


def read_event_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Arriving event files, with UTC instants ``_et`` / ``_rt`` of the event and arrival times."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        raise ValueError("streaming event jobs need spark.sql.session.timeZone = UTC")
    reader = spark.readStream.schema(SHELF_EVENTS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return (reader.parquet(source_dir)
            .withColumn("_et", F.col("event_time").cast("timestamp"))
            .withColumn("_rt", F.col("received_time").cast("timestamp")))


def acceptance_limit(ts: str = "event_time"):
    """End of the event's day plus 48 hours."""
    day_end = F.date_add(F.to_date(F.col(ts)), 1).cast("timestamp_ntz")
    return day_end + F.expr(f"INTERVAL {ACCEPT_HOURS} HOURS")


def first_deliveries_batch(batch: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Earliest delivery per event id of one micro-batch, minus ids delivered before."""
    rows = batch.where(F.col("event_id").isNotNull()).select(*SHELF_EVENTS.fieldNames())
    firsts = first_deliveries(rows)
    if seen is not None:
        firsts = firsts.join(seen.select("event_id"), "event_id", "left_anti")
    return firsts.select(*SHELF_EVENTS.fieldNames())


def with_lateness(first: DataFrame) -> DataFrame:
    """First deliveries at or after the acceptance limit, with whole seconds past it."""
    limit = acceptance_limit()
    micros = (F.unix_micros(F.col("received_time").cast("timestamp"))
              - F.unix_micros(limit.cast("timestamp")))
    return first.where(F.col("received_time") >= limit).withColumn(
        "lateness_s", F.floor(micros / F.lit(1_000_000)).cast("long"))


def dedup_stream(spark: SparkSession, source_dir: str, out_dir: str, seen_dir: str, checkpoint: str,
                 late_only: bool = False, files_per_trigger: int | None = None,
                 available_now: bool = True):
    """Append each event's first delivery once (or, with ``late_only``, only late ones).

    Per micro-batch: the earliest delivery of every id in the batch, minus
    ids delivered in any earlier one.  All delivered ids are kept in
    ``seen_dir``, sorted within each micro-batch's folder; only those of the
    current micro-batch leave the scan.  Outputs are written to folders named
    by the micro-batch id: a micro-batch replayed after a failure keeps the
    output that it has committed, so readers of ``out_dir`` see each event once.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = None
        if store.exists(spark, seen_dir):
            seen = (spark.read.schema("event_id long, batch long").parquet(seen_dir).where(F.col("batch") < batch_id)
                    .join(batch.select("event_id").distinct(), "event_id", "left_semi"))
        firsts = first_deliveries_batch(batch, seen)
        out = with_lateness(firsts) if late_only else firsts
        path = f"{out_dir}/batch={batch_id}"
        if not store.committed(spark, path):
            out.write.mode("overwrite").parquet(path)
        (firsts.select("event_id").sortWithinPartitions("event_id")
         .write.mode("overwrite").parquet(f"{seen_dir}/batch={batch_id}"))

    reader = spark.readStream.schema(SHELF_EVENTS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    writer = reader.parquet(source_dir).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    cols = SHELF_EVENTS.fieldNames() + (["lateness_s"] if late_only else [])
    return spark.read.parquet(out_dir).select(*cols)


def retention_stream(spark: SparkSession, source_dir: str, months_dir: str, changes_dir: str, checkpoint: str,
                     files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """Keep monthly retention by cohort of first activity current; no event is too late.

    ``months_dir`` holds the months in which each user was active.  A
    micro-batch adds its new months and, for the users it touches, writes how
    their cohorts' counts change to ``changes_dir``: an event before a user's
    first known month moves all their months to the earlier cohort.  Both
    are folders named by micro-batch, rewritten alike when one is replayed.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        months = batch.where(F.col("event_id").isNotNull() & F.col("user_id").isNotNull()).select(
            "user_id", F.trunc(F.to_date("event_time"), "month").alias("month")).distinct()
        known = spark.createDataFrame([], "user_id long, month date")
        if store.exists(spark, months_dir):
            earlier = spark.read.schema("user_id long, month date, batch long").parquet(months_dir)
            known = earlier.where(F.col("batch") < batch_id).select("user_id", "month")
        path = f"{months_dir}/batch={batch_id}"
        months.join(known, ["user_id", "month"], "left_anti").write.mode("overwrite").parquet(path)
        new = spark.read.schema("user_id long, month date").parquet(path)
        before = known.join(new, "user_id", "left_semi")
        keys = ["cohort_month", "activity_month"]
        change = (cohort_retention(before.unionByName(new), ts="month").select(*keys, F.col("active_users").alias("change"))
                  .unionByName(cohort_retention(before, ts="month").select(*keys, (-F.col("active_users")).alias("change"))))
        (change.groupBy(*keys).agg(F.sum("change").alias("change")).where(F.col("change") != 0).coalesce(1)
         .write.mode("overwrite").parquet(f"{changes_dir}/batch={batch_id}"))

    reader = spark.readStream.schema(SHELF_EVENTS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    writer = reader.parquet(source_dir).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    writer.start().awaitTermination()
    return current_retention(spark, changes_dir)


def current_retention(spark: SparkSession, changes_dir: str) -> DataFrame:
    """The retention table after all micro-batches so far, with the columns of the batch job."""
    changes = spark.read.schema("cohort_month date, activity_month date, change long").parquet(changes_dir)
    counts = changes.groupBy("cohort_month", "activity_month").agg(F.sum("change").alias("active_users"))
    return with_cohort_age(counts.where(F.col("active_users") > 0))


def _accepted(events: DataFrame) -> DataFrame:
    """Accepted rows of a stream of first deliveries.

    No row is dropped by its own event time: only a window that has closed
    turns rows away, and none of those is accepted.
    """
    ok = events.where(F.col("event_id").isNull() | (F.col("received_time") < acceptance_limit()))
    return ok.withWatermark("_et", f"{ACCEPT_HOURS} hours")


def book_day_windows_stream(events: DataFrame) -> DataFrame:
    """Per (book, event-time day): accepted events and distinct readers of a stream of first deliveries.

    Two chained window aggregations: per (day, book, user) event counts, then
    per (day, book) sums and non-null user counts.  Append mode emits each
    window once, when the watermark has passed its end.
    """
    acc = _accepted(events)
    # Counting, not filtering, leaves out rows without a book: Spark would move a
    # filter in front of the watermark, where heartbeats are needed.
    per_user = acc.groupBy(F.window("_et", "1 day").alias("w"), "book_id", "user_id").agg(
        F.count(F.when(F.col("book_id").isNotNull(), F.col("event_id"))).alias("n")).where(F.col("n") > 0)
    per_book = per_user.groupBy(F.window(F.window_time("w"), "1 day").alias("w"), "book_id").agg(
        F.sum("n").alias("events"), F.count("user_id").alias("readers"))
    return per_book.select(
        "book_id", F.to_date(F.col("w.start")).alias("window_start"),
        F.col("events").cast("long").alias("events"), F.col("readers").cast("long").alias("readers"))


def daily_readers_stream(events: DataFrame) -> DataFrame:
    """Per event-time day: distinct users with an accepted event, from a stream of first deliveries."""
    acc = _accepted(events)
    per_user = acc.groupBy(F.window("_et", "1 day").alias("w"), "user_id").agg(F.count("event_id").alias("n"))
    per_day = per_user.groupBy(F.window(F.window_time("w"), "1 day").alias("w")).agg(
        F.count("user_id").alias("active_users"))
    return per_day.where(F.col("active_users") > 0).select(
        F.to_date(F.col("w.start")).alias("day"), F.col("active_users").cast("long").alias("active_users"))


def run_to_files(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Append a stream to Parquet files with exactly-once file commits; wait for it to finish."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    return query
