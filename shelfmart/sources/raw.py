"""Readers for the raw exports (Parquet tables or headed CSV files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmart.session import input_key, shared_dir
from shelfmart.sources import store
from shelfmart.sources.schemas import RAW_SCHEMAS

# Exports whose texts may hold line breaks.
MULTILINE_EXPORTS = ("books_raw", "tag_names")

# Sentinel for CSV null values.  Spark would otherwise read an empty quoted
# field as null, and an empty tag name is a legal value.
CSV_NULL_SENTINEL = "\u0000<null>\u0000"


def raw_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table ``<base_dir>/<name>.parquet`` with its declared schema."""
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(raw_path(base_dir, name))


def stage_csv(spark: SparkSession, path: str, schema: StructType, multiline: bool = False) -> DataFrame:
    """Read a headed CSV export by column position with a declared schema.

    A value that does not fit its column fails the read (``FAILFAST``).
    Doubled quotes are unescaped.  ``multiline`` allows embedded newlines but
    makes the file unsplittable, so use it only for the small catalog files.
    Callers that validate must touch every column: Spark skips parsing pruned
    columns, so a bad value in an unread column would pass.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("nullValue", CSV_NULL_SENTINEL)
        .option("emptyValue", "")
        .option("enforceSchema", True)
        .csv(path)
    )


def stage_exports(spark: SparkSession, csv_dir: str, names: tuple[str, ...],
                  layouts: dict[str, StructType] | None = None) -> str:
    """Copy the exports ``<csv_dir>/<name>.csv`` to typed raw tables; return their folder.

    Writing every column parses every value, so a value or line that does not
    fit fails here, before any table is built.  Unchanged exports are staged once.
    ``layouts`` gives the columns of files that differ from the raw table; those
    that a file lacks are null.
    """
    layouts = layouts or {}
    prints = store.fingerprint(spark, [f"{csv_dir.rstrip('/')}/{name}.csv" for name in names])
    out = f"{shared_dir(spark)}/shelfmart/exports-{input_key(csv_dir)}/{store.input_key_of(prints, *sorted(layouts))}"
    for name in names:
        path = raw_path(out, name)
        if not store.committed(spark, path):
            layout = layouts.get(name, RAW_SCHEMAS[name])
            rows = stage_csv(spark, f"{csv_dir.rstrip('/')}/{name}.csv", layout, name in MULTILINE_EXPORTS)
            rows = rows.select(*[F.col(f.name) if f.name in layout.names else F.lit(None).cast(f.dataType).alias(f.name)
                                 for f in RAW_SCHEMAS[name]])
            rows.write.mode("overwrite").parquet(path)
    return out
