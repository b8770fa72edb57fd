"""Names under which SQL statements read the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.plans.warehouse import Warehouse

BOOK_STATS_VIEW = """
SELECT book_id, title, avg_rating, ratings_count, meta['publisher'] AS publisher, language_code, publication_year
FROM {schema}.dim_books
"""

# Each name with the stored table that it reads.
STORED = {
    "dim_books": "dim_books",
    "dim_users": "dim_users",
    "dim_tags": "dim_tags",
    "bridge_book_tags": "bridge_book_tags",
    "fact_ratings": "fact_ratings",
    "fact_to_read": "fact_to_read",
    "mv_top_books_quality": "quality_snapshot",
}


def register_sql_names(wh: Warehouse, schema: str = "dw") -> None:
    """Let the names in ``schema`` read the version of the warehouse that ``wh`` reads.

    Each name is a view on the folder of a validated table, replaced in one
    step, so a running statement keeps the version it started with.
    """
    spark = wh.spark
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{wh.root}/sql/{schema}'")
    for name, table in STORED.items():
        path = wh.snapshot_path() if table == "quality_snapshot" else wh.table_path(table)
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS SELECT * FROM parquet.`{path}`")
    spark.sql(f"CREATE OR REPLACE VIEW {schema}.v_book_basic_stats AS {BOOK_STATS_VIEW.format(schema=schema)}")


def publish_sql_names(wh: Warehouse, schema: str = "dw") -> DataFrame:
    """Register the tables, the book view and the quality snapshot in ``schema``.

    Returns relation_name, column_names and row_count, as SQL sees them.
    """
    spark = wh.spark
    register_sql_names(wh, schema)
    rows = None
    for name in [*STORED, "v_book_basic_stats"]:
        columns = F.array(*[F.lit(c) for c in spark.table(f"{schema}.{name}").columns])
        row = spark.sql(f"SELECT count(*) AS row_count FROM {schema}.{name}").select(
            F.lit(name).alias("relation_name"), columns.alias("column_names"), "row_count")
        rows = row if rows is None else rows.unionByName(row)
    return rows
