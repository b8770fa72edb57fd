"""Event streams delivered one file per micro-batch.  All rows are made up for these tests."""

import datetime as dt
import uuid

from shelfmart.session import shared_dir
from shelfmart.sources.schemas import SHELF_EVENTS
from shelfmart.streaming import events


def _deliver(spark, folder: str, number: int, event_id: int | None, happened: str, received: str) -> None:
    times = (dt.datetime.fromisoformat(happened), dt.datetime.fromisoformat(received))
    row = (event_id, event_id, 7 if event_id else None, "rated" if event_id else None, *times, None, None)
    spark.createDataFrame([row], SHELF_EVENTS).coalesce(1).write.parquet(f"{folder}/batch={number + 1000}")


def test_windows_keep_late_events_and_count_nothing_twice_after_a_restart(spark):
    root = f"{shared_dir(spark)}/late-{uuid.uuid4().hex[:8]}"

    def run():
        events.dedup_stream(spark, f"{root}/in", f"{root}/first", f"{root}/seen", f"{root}/a", files_per_trigger=1)
        stream = events.book_day_windows_stream(events.read_event_stream(spark, f"{root}/first", files_per_trigger=1))
        events.run_to_files(stream, f"{root}/out", f"{root}/b")

    _deliver(spark, f"{root}/in", 1, 1, "2020-01-01 10:00", "2020-01-01 10:00")
    _deliver(spark, f"{root}/in", 2, 2, "2020-01-03 11:00", "2020-01-03 11:00")
    run()
    _deliver(spark, f"{root}/in", 3, 3, "2020-01-01 09:00", "2020-01-03 21:00")  # two and a half days late, still accepted
    _deliver(spark, f"{root}/in", 4, 1, "2020-01-02 10:00", "2020-01-03 22:00")  # a copy with another day
    _deliver(spark, f"{root}/in", 5, 4, "2020-01-01 08:00", "2020-01-04 01:00")  # too late
    run()
    _deliver(spark, f"{root}/in", 6, 1, "2020-01-01 10:00", "2020-06-01 10:00")  # a copy after five months
    run()
    _deliver(spark, f"{root}/first", 7, None, "2020-09-01 00:00", "2020-09-01 00:00")
    run()
    found = {(str(r["window_start"]), r["events"], r["readers"]) for r in spark.read.parquet(f"{root}/out").collect()}
    assert found == {("2020-01-01", 2, 2), ("2020-01-03", 1, 1)}
