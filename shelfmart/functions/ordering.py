"""Global ordering primitives that never pull all rows into one task.

``Window.orderBy`` without ``partitionBy`` moves every row to a single
partition.  ``global_rank`` instead range-partitions on the sort key, sorts
each range, numbers rows inside each range and adds the row counts of all
earlier ranges (a table with one row per range, broadcast).  The range split
is pinned by writing the numbered rows to the shared folder, so every later
use of the rows sees the same split and order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.session import Scratch

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def _num_ranges(df: DataFrame, num_ranges: int | None) -> int:
    if num_ranges:
        return num_ranges
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_rank(df: DataFrame, order: list[Column], out_col: str = "r",
                num_ranges: int | None = None) -> DataFrame:
    """Add ``out_col`` = 1-based position of each row in ``order`` (a total order).

    ``order`` must be a total order (end it with a unique key), otherwise
    tied rows are numbered in an arbitrary but fixed way.
    """
    parts = _num_ranges(df, num_ranges)
    numbered = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # Written once to the shared folder: every later use reads the same
    # numbering, whatever the range sampling would pick on recomputation.
    ranged = Scratch(df.sparkSession, "rank").save(numbered, "ranged", rotate=False).withColumn(
        "_rng", F.shiftright(F.col("_mid"), _LOCAL_BITS))
    # One row per non-empty range: the number of rows in all earlier ranges.
    counts = ranged.groupBy("_rng").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_rng",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_rng")
        .withColumn(out_col, F.col("_before") + F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK)) + 1)
        .drop("_mid", "_rng", "_before")
    )


def _ranged(df: DataFrame, keys: list[str], order: list[Column], num_ranges: int | None) -> DataFrame:
    """Rows sorted by ``keys`` and ``order`` over ranges, written once: ``_rng`` is the range, ``_mid`` the place."""
    sort = [*map(F.col, keys), *order]
    rows = df.repartitionByRange(_num_ranges(df, num_ranges), *sort).sortWithinPartitions(*sort)
    rows = Scratch(df.sparkSession, "rank").save(rows.withColumn("_mid", F.monotonically_increasing_id()), "ranged", rotate=False)
    return rows.withColumn("_rng", F.shiftright("_mid", _LOCAL_BITS))


def rank_within(df: DataFrame, keys: list[str], order: list[Column], out_col: str = "r",
                size_col: str = "n", num_ranges: int | None = None) -> DataFrame:
    """Add each row's 1-based position among the rows with its ``keys``, and their number.

    ``keys`` must not be null.  A frequent key is spread over many ranges; only
    one row per key and range meets in one place.
    """
    ranged = _ranged(df, keys, order, num_ranges)
    runs = ranged.groupBy("_rng", *keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    same = Window.partitionBy(*keys)
    earlier = same.orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("_rng", *keys, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                       F.sum("_n").over(same).alias(size_col))
    return (ranged.join(runs, ["_rng", *keys])
            .withColumn(out_col, F.col("_before") + F.col("_mid") - F.col("_first") + 1)
            .select(*df.columns, out_col, size_col))


def totals_before(df: DataFrame, keys: list[str], order: list[Column], values: dict[str, str],
                  num_ranges: int | None = None) -> DataFrame:
    """Add, for each new column in ``values``, the total of the named one over the earlier rows with the same ``keys``.

    ``order`` must not have ties and ``keys`` must not be null.  Totals are 0
    for the first row.  Like ``rank_within``, it splits frequent keys.
    """
    ranged = _ranged(df, keys, order, num_ranges)
    before = (Window.unboundedPreceding, -1)
    runs = ranged.groupBy("_rng", *keys).agg(*[F.sum(v).alias(f"_{out}") for out, v in values.items()])
    earlier = Window.partitionBy(*keys).orderBy("_rng").rowsBetween(*before)
    runs = runs.select("_rng", *keys, *[F.coalesce(F.sum(f"_{out}").over(earlier), F.lit(0)).alias(f"_{out}") for out in values])
    own = Window.partitionBy("_rng", *keys).orderBy("_mid").rowsBetween(*before)
    rows = ranged.withColumns({out: F.coalesce(F.sum(v).over(own), F.lit(0)) for out, v in values.items()})
    return rows.join(runs, ["_rng", *keys]).select(
        *df.columns, *[(F.col(out) + F.col(f"_{out}")).alias(out) for out in values])


def tile_of_rank(r: Column, n: Column, k: int) -> Column:
    """Tile 1..k of rank ``r`` among ``n`` rows, as SQL NTILE(k) assigns it.

    With q, m = divmod(n, k) the first m tiles hold q + 1 rows and the rest q.
    """
    q = F.floor(n / F.lit(k)).cast("long")
    m = (n - q * k).cast("long")
    cut = m * (q + 1)
    first = F.floor((r - 1) / (q + 1)).cast("long") + 1
    later = m + F.floor((r - 1 - cut) / F.greatest(q, F.lit(1))).cast("long") + 1
    return F.when(r <= cut, first).otherwise(later)


def cumulative_before(df: DataFrame, order: list[Column], weight: str,
                      out_col: str = "before", num_ranges: int | None = None) -> DataFrame:
    """Add ``out_col`` = total ``weight`` of all rows strictly before each row in ``order``."""
    ranked = global_rank(df, order, "_pos", num_ranges)
    rng = F.col("_rng2")
    ranked = ranked.withColumn("_rng2", F.floor((F.col("_pos") - 1) / F.lit(1 << 20)))
    # Weighted prefix sums: per block of positions, then within the block.
    block_tot = ranked.groupBy("_rng2").agg(F.sum(weight).alias("_bw"))
    block_off = block_tot.select(
        "_rng2",
        F.coalesce(F.sum("_bw").over(Window.orderBy("_rng2").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_boff"),
    )
    within = Window.partitionBy(rng).orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranked.join(F.broadcast(block_off), "_rng2")
        .withColumn(out_col, F.col("_boff") + F.coalesce(F.sum(weight).over(within), F.lit(0)))
        .drop("_rng2", "_boff", "_pos")
    )
