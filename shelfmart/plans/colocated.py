"""Copies of warehouse tables bucketed by a key, so that joins and groupings by it move no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfmart.plans.warehouse import Warehouse
from shelfmart.session import input_key
from shelfmart.sources import store

SCHEMA = "shelfmart_colocated"


def colocated(wh: Warehouse, table: str, key: str, buckets: int | None = None) -> DataFrame:
    """``table`` of the warehouse, stored in ``buckets`` files by the hash of ``key`` and sorted by it.

    The copy is written once for each version of the table, with one shuffle;
    every later join or grouping by ``key`` reads it as it lies.  Copies with
    equal ``buckets`` (default: the session's shuffle partitions) also join
    with each other without a shuffle.  A key's rows share one file, so choose
    a key whose rows are bounded, as a reader's ratings are by the catalog.
    """
    spark = wh.spark
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    base = f"{wh.root}/colocated/{table}-{key}-{buckets}-{wh.table_key(table)}"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {SCHEMA} LOCATION '{wh.root}/colocated/{SCHEMA}'")
    done = [child for child in store.list_children(spark, base) if store.committed(spark, f"{base}/{child}")]
    path = f"{base}/{done[0] if done else store.new_version_name('c')}"
    name = f"{SCHEMA}.{table}_{input_key(path)}"
    rows = wh.table(table)
    if not done:
        (rows.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
         .option("path", path).saveAsTable(name))
    elif not spark.catalog.tableExists(name):
        # Written by an earlier session whose catalog is gone.
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet "
                  f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name)
