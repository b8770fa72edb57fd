"""Bucketed copies: the same rows as the table, joined by their key without moving them."""

from pyspark.sql import functions as F

from shelfmart.plans.colocated import SCHEMA, colocated
from shelfmart.plans.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_joins_by_user_move_no_ratings(spark, sf001):
    wh = Warehouse(spark, sf001)
    ratings, wanted = (colocated(wh, name, "user_id", 8) for name in ("fact_ratings", "fact_to_read"))
    stored = wh.table("fact_ratings")
    assert ratings.count() == stored.count() and ratings.exceptAll(stored).isEmpty()

    joined = ratings.hint("merge").join(wanted.withColumnRenamed("book_id", "wanted_book"), "user_id")
    assert "Exchange" not in _plan(joined.groupBy("user_id").agg(F.count(F.lit(1))))
    plain = stored.hint("merge").join(wh.table("fact_to_read").select("user_id"), "user_id")
    assert "Exchange" in _plan(plain)


def test_a_new_session_finds_the_copy_again(spark, sf001):
    wh = Warehouse(spark, sf001)
    files = set(colocated(wh, "fact_to_read", "user_id", 4).inputFiles())
    for row in spark.sql(f"SHOW TABLES IN {SCHEMA}").collect():
        spark.sql(f"DROP TABLE {SCHEMA}.{row.tableName}")  # external tables: their files stay
    again = colocated(wh, "fact_to_read", "user_id", 4)
    assert set(again.inputFiles()) == files
    assert "Exchange" not in _plan(again.groupBy("user_id").agg(F.count(F.lit(1))))
