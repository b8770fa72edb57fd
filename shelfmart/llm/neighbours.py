"""Nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned on a bounded sample turns vectors into ``BITS``-bit codes
(iterative quantisation).  Codes are split into substrings, each with its own
index; a code within the search radius of a query agrees with it on at least
one substring up to its share of the radius, so probing the substring indexes
finds every such code.  Those are ranked by exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.session import Scratch

BITS, PARTS = 32, 4
_PART = BITS // PARTS
#: Number of differing bits of every two substrings.
_APART = np.bitwise_count(np.arange(1 << _PART)[:, None] ^ np.arange(1 << _PART)[None])


def learn_rotation(sample: np.ndarray, rounds: int = 30, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection whose signs keep the sample's neighbourhoods best."""
    mean = sample.mean(0)
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    axes = axes[:, ::-1][:, :BITS]
    rng = np.random.default_rng(seed)
    if axes.shape[1] < BITS:  # fewer dimensions than bits: random directions fill up
        axes = np.hstack([axes, rng.normal(size=(len(axes), BITS - axes.shape[1])) / np.sqrt(len(axes))])
    flat = centred @ axes
    turn = np.linalg.qr(rng.normal(size=(BITS, BITS)))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (u @ v).T
    return mean, axes @ turn


def encode(vectors: np.ndarray, mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Substrings of each vector's code, one column each."""
    return np.packbits((vectors - mean) @ projection > 0, axis=1)


class CodeIndex:
    """Rows by the value of each substring of their codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(codes[:, p], kind="stable") for p in range(PARTS)]
        self.bounds = [np.searchsorted(codes[o, p], np.arange((1 << _PART) + 1)) for p, o in enumerate(self.order)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose codes differ from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), bool)
        for part in range(PARTS):
            for value in np.flatnonzero(_APART[code[part]] <= radius // PARTS):
                found[self.order[part][self.bounds[part][value]:self.bounds[part][value + 1]]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(1) <= radius]


def _search(block, k: int, radius: int):
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, queries, mean, projection = block.value
        asked = encode(queries, mean, projection)
        for frame in frames:
            if frame.empty:
                continue
            own, vectors = frame["vec_id"].to_numpy(), np.stack(frame["vector"].to_numpy()).astype(np.float64)
            index, found = CodeIndex(encode(vectors, mean, projection)), []
            for i, query in enumerate(queries):
                reach = radius
                while True:
                    rows = index.within(asked[i], reach)
                    rows = rows[own[rows] != ids[i]]
                    if len(rows) >= k or reach >= BITS:
                        break
                    reach += PARTS
                score = np.sqrt(((vectors[rows] - query) ** 2).sum(1))
                best = np.lexsort((own[rows], score))[:k]
                found.append(pd.DataFrame({"query_id": ids[i], "vec_id": own[rows[best]], "score": score[best]}))
            yield pd.concat(found)

    return find


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, radius: int = 16, id: str = "vec_id",
            vector: str = "embedding", sample: int = 20_000, block: int = 4096) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``: ``query_id, rank, vec_id, score``.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id and a query is never its own neighbour.  The rotation is learned
    on at most ``sample`` rows; every row is indexed.  Queries are answered in
    blocks of ``block``.  Where fewer than ``k`` codes lie within ``radius``
    bits, the radius grows until there are, so all candidates are returned if
    they are fewer than ``k``.  Vectors that are null, zero, or hold null or
    non-finite values, and rows without an id, take no part.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        values = F.col("vector")
        bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return (df.select(F.col(id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
                .filter(F.col("vec_id").isNotNull() & values.isNotNull() & ~bad & F.exists(values, lambda x: x != 0)))

    scratch = Scratch(spark, "neighbours")
    rows = usable(vectors)
    learned = rows.orderBy(F.xxhash64("vec_id")).limit(sample).toPandas()
    schema = "query_id long, vec_id long, score double"
    if learned.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    mean, projection = learn_rotation(np.stack(learned["vector"].to_numpy()))
    asked = scratch.save(usable(queries).repartitionByRange("vec_id").sortWithinPartitions("vec_id"), "queries")
    best, last = [], None
    while True:
        part = (asked if last is None else asked.filter(F.col("vec_id") > last)).orderBy("vec_id").limit(block).toPandas()
        if part.empty:
            break
        sent = spark.sparkContext.broadcast((part["vec_id"].to_numpy(), np.stack(part["vector"].to_numpy()), mean, projection))
        best.append(scratch.save(rows.mapInPandas(_search(sent, k, radius), schema), "block", rotate=False))
        last = int(part["vec_id"].iloc[-1])
    if not best:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    found = best[0]
    for other in best[1:]:
        found = found.union(other)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
