"""Joins of rows to their groups that never send a frequent group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.session import Scratch

#: A group with more than one in this many rows counts as frequent, so there are fewer frequent groups than this.
FREQUENT = 1000


def with_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, spread: Column) -> DataFrame:
    """Add the columns of ``groups`` to all rows with the same ``key``, null where there is none.

    ``groups`` has one row per key with the number of rows in ``size``; keys are
    texts and not null.  Frequent groups are broadcast, and their rows are dealt
    out by ``spread``, whose values should differ from row to row.
    """
    groups = Scratch(rows.sparkSession, "groups").save(groups, "groups", rotate=False)
    total = groups.agg(F.sum(size)).first()[0] or 0
    values = [c for c in groups.columns if c not in (key, size)]
    frequent = F.col(size) * FREQUENT > total
    often = groups.filter(frequent).select(key, F.struct(*values).alias("_often"))
    seldom = groups.filter(~frequent).select(F.concat(F.lit("="), key).alias("_key"), F.struct(*values).alias("_seldom"))
    dealt = rows.join(F.broadcast(often), key, "left").withColumn(
        "_key", F.when(F.col("_often").isNull(), F.concat(F.lit("="), key)).otherwise(F.hex(F.xxhash64(spread))))
    found = F.coalesce("_often", "_seldom")
    return dealt.join(seldom, "_key", "left").select(*rows.columns, *[found[v].alias(v) for v in values])
