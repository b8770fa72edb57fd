"""Column statistics of deliveries, stored once and merged whenever they are read.

Counts, extremes and distinct-value sketches of several files can be merged
without their rows.  So a new delivery is profiled by itself, and the figures
for all deliveries up to it come from what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.plans.warehouse import Warehouse, code_key
from shelfmart.sources import store
from shelfmart.sources.raw import raw_path
from shelfmart.sources.schemas import RAW_SCHEMAS

#: Registers of a sketch as a power of two: a standard error of 0.8 %.
SKETCH_SIZE = 14

COLUMNS = ("user_id", "book_id", "rating")


def file_statistics(rows: DataFrame, columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """Statistics per batch and column, one pass over the rows for all columns."""
    parts = {"n": lambda c: F.count(F.lit(1)), "nulls": lambda c: F.count_if(c.isNull()), "low": lambda c: F.min(c).cast("long"),
             "high": lambda c: F.max(c).cast("long"), "sketch": lambda c: F.hll_sketch_agg(c.cast("long"), SKETCH_SIZE)}
    wide = rows.groupBy("batch_no").agg(*[make(F.col(c)).alias(f"{c}_{part}") for c in columns for part, make in parts.items()])
    each = F.array(*[F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}_{part}").alias(part) for part in parts]) for c in columns])
    return wide.select("batch_no", F.inline(each))


def _stored(wh: Warehouse, name: str) -> DataFrame | None:
    """Statistics of all files of a raw table; only files that have none yet are read, in one pass.

    The files of a pass share their statistics.  If one of them was changed or
    removed since, the others are read again.
    """
    spark, base = wh.spark, f"{wh.root}/outputs/profiles/{name}"
    new = {store.input_key_of(code_key(), file, content): file for file, content in store.files(spark, raw_path(wh.raw_dir, name))}
    paths = []
    for child in store.list_children(spark, base):
        read = (store.read_text(spark, f"{base}/{child}/_files") or "").split()
        if read and new.keys() >= set(read):
            paths.append(f"{base}/{child}")
            new = {key: file for key, file in new.items() if key not in read}
    if new:
        rows = spark.read.schema(RAW_SCHEMAS[name]).parquet(*new.values())
        rows = rows if "batch_no" in rows.columns else rows.withColumn("batch_no", F.lit(None).cast("int"))
        paths.append(f"{base}/{store.new_version_name('p')}")
        file_statistics(rows).write.parquet(paths[-1])
        store.write_text(spark, f"{paths[-1]}/_files", "\n".join(new))
    return spark.read.parquet(*paths) if paths else None


def delivery_profile(wh: Warehouse) -> DataFrame:
    """Statistics of the first ratings file (batch_no null) and each later one, by column.

    ``est_distinct`` and ``est_distinct_so_far`` are estimates, the other figures
    exact.  What stands in a row never depends on later deliveries.
    """
    first, later = _stored(wh, "ratings_raw"), _stored(wh, "ratings_delta")
    rows = first if later is None else later if first is None else first.unionByName(later)
    merged = rows.groupBy("batch_no", "column_name").agg(
        F.sum("n").alias("row_count"), F.sum("nulls").alias("null_count"), F.min("low").alias("min_value"), F.max("high").alias("max_value"),
        F.hll_union_agg("sketch").alias("sketch"))
    # One row per delivery and column: few, however many rows were delivered.
    so_far = Window.partitionBy("column_name").orderBy(F.col("batch_no").asc_nulls_first())
    everything = F.hll_union_agg("sketch").over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return merged.select("batch_no", "column_name", "row_count", "null_count", "min_value", "max_value",
                         F.hll_sketch_estimate("sketch").alias("est_distinct"), F.hll_sketch_estimate(everything).alias("est_distinct_so_far"))
