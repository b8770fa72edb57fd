"""Insert-or-ignore and upsert on immutable tables.

Both compute the new table as a DataFrame; publishing it as a new version is
the caller's job, so the old table stays readable until then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.operators.checks import IntegrityError, check_unique


def first_per_key(source: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """One row per key: the first in ``order_by`` (a deterministic choice)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return source.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def insert_ignore(target: DataFrame, source: DataFrame, keys: list[str],
                  order_by: list[Column] | None = None) -> DataFrame:
    """Add source rows whose key is new; existing target rows win.

    Repeated source keys keep the first row in ``order_by`` (default: all
    non-key columns ascending), so reruns pick the same row.
    """
    cols = target.columns
    if order_by is None:
        order_by = [F.col(c).asc_nulls_last() for c in source.columns if c not in keys]
    new = source.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(first_per_key(new, keys, order_by or [F.lit(1)]).select(*cols))


def upsert(target: DataFrame, source: DataFrame, keys: list[str], fail_on_repeat: bool = True) -> DataFrame:
    """Replace matched rows with the source row, insert the rest, delete nothing.

    Every non-key column is taken from the source, nulls included (a null in
    the source clears the stored value).  A key repeated in the source is an
    error, as a SQL MERGE would raise.
    """
    cols = target.columns
    src = source.select(*cols)
    if fail_on_repeat and not check_unique(src, keys).isEmpty():
        raise IntegrityError("upsert source repeats a key")
    # Anti-join plus union: the untouched target rows are streamed through
    # once and never shuffled when the source is small enough to broadcast.
    kept = target.join(src.select(*keys), keys, "left_anti")
    return kept.unionByName(src)
