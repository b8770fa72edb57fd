"""Reading-activity analytics: deduplication, timelines, cohorts, gaps, daily counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.ordering import global_rank, totals_before
from shelfmart.session import Scratch


def first_deliveries(events: DataFrame, key: str = "event_id", arrival: str = "received_time") -> DataFrame:
    """One row per event id: its earliest delivery (redelivered copies removed).

    The rank-one filter lets Spark keep only the first row per id inside each
    task before the shuffle (window group limit).
    """
    w = Window.partitionBy(key).orderBy(F.col(arrival).asc())
    return events.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def rating_timeline(fact_ratings: DataFrame, start: str = "2023-01-01") -> DataFrame:
    """Each user's ratings numbered by book_id and dated start + (n - 1) days.

    Numbering uses a global range-partitioned rank on (user_id, book_id) minus
    the rank of the user's first row, so even a user with a huge share of all
    rows is numbered by many tasks.
    """
    ranked = global_rank(fact_ratings.select("user_id", "book_id"),
                         [F.col("user_id").asc(), F.col("book_id").asc()], "_r")
    first = ranked.groupBy("user_id").agg(F.min("_r").alias("_r0"))
    seq = (F.col("_r") - F.col("_r0") + 1).cast("int")
    return ranked.join(first, "user_id").select(
        "user_id", "book_id", seq.alias("seq"),
        F.date_add(F.lit(start).cast("date"), seq - 1).alias("activity_date"))


def user_cohorts(events: DataFrame, key: str = "user_id", ts: str = "event_time") -> DataFrame:
    """Each user's first event and the first day of its month."""
    first = events.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(ts).alias("first_event"))
    return first.select(key, F.trunc(F.to_date("first_event"), "month").alias("cohort_month"), "first_event")


def cohort_retention(events: DataFrame, key: str = "user_id", ts: str = "event_time") -> DataFrame:
    """Distinct active users per (first-activity month, activity month).

    Events are first reduced to distinct (user, month) pairs; a user's cohort
    is the smallest of their months, so no second pass over events is needed.
    """
    months = (events.where(F.col(key).isNotNull())
              .select(key, F.trunc(F.to_date(F.col(ts)), "month").alias("activity_month"))
              .distinct())
    w = Window.partitionBy(key)
    with_cohort = months.withColumn("cohort_month", F.min("activity_month").over(w))
    counts = with_cohort.groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).cast("long").alias("active_users"))
    return with_cohort_age(counts)


def with_cohort_age(counts: DataFrame) -> DataFrame:
    """Retention counts with the parts of both months and the months between them."""
    cy, cm = F.year("cohort_month"), F.month("cohort_month")
    ay, am = F.year("activity_month"), F.month("activity_month")
    return counts.select(
        "cohort_month", "activity_month",
        cy.alias("cohort_year"), cm.alias("cohort_m"), ay.alias("act_year"), am.alias("act_m"),
        (F.lit(12) * (ay - cy) + am - cm).cast("int").alias("cohort_age_m"), "active_users")


def active_days(events: DataFrame, key: str = "user_id", ts: str = "event_time") -> DataFrame:
    """Distinct (user, day) pairs with at least one event."""
    return (events.where(F.col(key).isNotNull())
            .select(key, F.to_date(F.col(ts)).alias("day"))
            .distinct())


def activity_gaps(events: DataFrame, key: str = "user_id", ts: str = "event_time") -> DataFrame:
    """Each maximal run of inactive days between a user's first and last active day.

    Consecutive active days are compared with ``lag``; a difference above one
    day is a gap.  A user's window holds at most one row per calendar day.
    """
    days = active_days(events, key, ts)
    w = Window.partitionBy(key).orderBy("day")
    prev = F.lag("day").over(w)
    gaps = days.withColumn("_prev", prev).where(F.datediff("day", "_prev") > 1)
    return gaps.select(
        key, F.date_add("_prev", 1).alias("gap_start"), F.date_sub("day", 1).alias("gap_end"),
        (F.datediff("day", "_prev") - 1).cast("long").alias("days"))


def activity_calendar(events: DataFrame, key: str = "user_id", ts: str = "event_time") -> DataFrame:
    """Every day of each user's active span, flagged active or not.

    The inactive days are the gap runs expanded, so no calendar join is needed.
    """
    active = active_days(events, key, ts).select(key, "day", F.lit(True).alias("has_event"))
    gaps = activity_gaps(events, key, ts)
    idle = gaps.select(key, F.explode(F.sequence("gap_start", "gap_end")).alias("day"),
                       F.lit(False).alias("has_event"))
    return active.unionByName(idle)


def event_day(ts: str = "event_time") -> Column:
    return F.to_date(F.col(ts))


def daily_active_readers(events: DataFrame) -> DataFrame:
    """Per event day: distinct events and distinct active users (only first deliveries count)."""
    return first_deliveries(events).groupBy(event_day().alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").cast("long").alias("active_users"))


def book_daily_activity(events: DataFrame) -> DataFrame:
    """Per (book, day, action): first deliveries and their distinct readers."""
    return first_deliveries(events).where(F.col("book_id").isNotNull()).groupBy(
        "book_id", event_day().alias("day"), "action").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").cast("long").alias("readers"))


def late_arrival_report(events: DataFrame) -> DataFrame:
    """Per arrival day: rows, rows later than 1 hour / 1 day / 7 days, and the largest delay."""
    delay_us = F.expr("timestampdiff(MICROSECOND, event_time, received_time)")
    hour = 3600 * 1_000_000
    return events.withColumn("_d", delay_us).groupBy(F.to_date("received_time").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count(F.when(F.col("_d") > hour, 1)).cast("long").alias("late_1h"),
        F.count(F.when(F.col("_d") > 24 * hour, 1)).cast("long").alias("late_1d"),
        F.count(F.when(F.col("_d") > 7 * 24 * hour, 1)).cast("long").alias("late_7d"),
        F.floor(F.max("_d") / F.lit(1_000_000)).cast("long").alias("max_delay_s"))


def approx_book_reach(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct readers per book from HyperLogLog++ sketches."""
    return events.where(F.col("book_id").isNotNull()).groupBy("book_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("est_readers"))


def approx_daily_active_readers(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active users per day from HyperLogLog++ sketches."""
    return events.where(F.col("user_id").isNotNull()).groupBy(event_day().alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("est_users"))


def reading_funnel(events: DataFrame) -> DataFrame:
    """Per book: distinct readers who shelved, started and finished it, and the finish rate.

    Events are first reduced to distinct (book, user, action) rows, so copies
    and repeated actions count once and the per-book pass reads far fewer rows.
    """
    steps = ("shelved", "started", "finished")
    acts = (events.where(F.col("book_id").isNotNull() & F.col("user_id").isNotNull()
                         & F.col("action").isin(*steps))
            .select("book_id", "user_id", "action").distinct())
    counts = acts.groupBy("book_id").agg(
        *[F.count(F.when(F.col("action") == s, 1)).cast("long").alias(f"{s}_users") for s in steps])
    rate = F.when(F.col("started_users") > 0,
                  F.col("finished_users").cast("double") / F.col("started_users").cast("double"))
    return counts.withColumn("finish_rate", rate)


def reading_sessions(page_reads: DataFrame, minutes: int = 30) -> DataFrame:
    """Sessions of each user and device: reports no more than ``minutes`` apart.

    Reports within one clock slot of ``minutes`` always belong together, so
    they are summed first, in part before the shuffle; only slots are put in
    order.  Their number depends on how long a device reports, not on how
    often.  Reports without a device form one further device of the user.
    """
    device = ["user_id", "device_id"]
    slots = page_reads.where(F.col("user_id").isNotNull()).distinct().groupBy(
        *device, F.window("read_time", f"{minutes} minutes").alias("_slot")).agg(
        F.min("read_time").alias("_from"), F.max("read_time").alias("_to"), F.count(F.lit(1)).alias("_n"),
        F.sum("pages").alias("_pages"), F.collect_set("book_id").alias("_books"))
    in_order = Window.partitionBy(*device).orderBy("_from")
    pause = F.col("_from") - F.lag("_to").over(in_order)
    starts = F.when(pause <= F.expr(f"INTERVAL {minutes} MINUTES"), 0).otherwise(1)
    numbered = slots.withColumn("_starts", starts).withColumn("_session", F.sum("_starts").over(in_order))
    return numbered.groupBy(*device, "_session").agg(
        F.min("_from").alias("session_start"), F.max("_to").alias("session_end"),
        F.sum("_n").alias("reports"), F.sum("_pages").alias("pages"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_books")))).cast("long").alias("n_books")).drop("_session")


def last_app_ratings(events: DataFrame) -> DataFrame:
    """The last star rating that each reader gave each book in the app.

    Rating events without a user, a book or one of the texts 1 to 5 are ignored.
    """
    stars = events.where((F.col("action") == "rated") & F.col("user_id").isNotNull() & F.col("book_id").isNotNull()
                         & F.col("detail").isin("1", "2", "3", "4", "5"))
    last = F.max(F.struct("event_time", "event_id", F.col("detail").cast("int").alias("rating")))
    return stars.groupBy("user_id", "book_id").agg(last.alias("_last")).select(
        "user_id", "book_id", F.col("_last.rating").alias("app_rating"), F.col("_last.event_time").alias("rated_at"))


def reconcile_app_ratings(events: DataFrame, fact_ratings: DataFrame) -> DataFrame:
    """Each last app rating beside the stored one, with status same, different or missing."""
    stored = fact_ratings.select("user_id", "book_id", F.col("rating").alias("stored_rating"))
    status = (F.when(F.col("stored_rating").isNull(), "missing")
              .when(F.col("stored_rating") == F.col("app_rating"), "same").otherwise("different"))
    return last_app_ratings(events).join(stored, ["user_id", "book_id"], "left").withColumn("status", status)


def rating_features(shelf_events: DataFrame) -> DataFrame:
    """Every rating given in the app with what was known of its reader and book before that moment.

    Redelivered copies count once.  Earlier ratings are those with an earlier
    event time, however many a reader or book has: their running totals are
    taken over ranges of time, so a bestseller is not one task.
    """
    ratings = shelf_events.where(
        (F.col("action") == "rated") & F.col("user_id").isNotNull() & F.col("book_id").isNotNull()
        & F.col("detail").isin("1", "2", "3", "4", "5")
    ).select("user_id", "book_id", "event_time", F.col("detail").cast("int").alias("rating")).distinct()
    ratings = Scratch(shelf_events.sparkSession, "features").save(ratings, "ratings", rotate=False)
    rows = ratings
    for key, name in (("user_id", "user"), ("book_id", "book")):
        moments = ratings.groupBy(key, "event_time").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum"))
        before = totals_before(moments, [key], [F.col("event_time")], {f"{name}_ratings": "_n", f"{name}_total": "_sum"})
        rows = rows.join(before.drop("_n", "_sum"), [key, "event_time"]).withColumn(
            f"{name}_mean", F.when(F.col(f"{name}_ratings") > 0, F.col(f"{name}_total") / F.col(f"{name}_ratings")))
    return rows.select("user_id", "book_id", "event_time", "rating", "user_ratings", "user_mean", "book_ratings", "book_mean")
