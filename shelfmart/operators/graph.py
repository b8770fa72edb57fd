"""Graph algorithms on the reader-book rating graph, as iterated DataFrame joins.

Every iteration writes its (small) result to the shared checkpoint folder,
which cuts the lineage so plans stay short and lost executors only redo one
iteration.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.operators.affinity import co_pairs, shared_readers
from shelfmart.session import Scratch


# About so many edges are kept in one block and walked in one task.
EDGES_A_BLOCK = 4_000_000


def _edge_block(key: tuple, edges: pd.DataFrame) -> pd.DataFrame:
    """One row for a block with all edges of its left nodes.

    ``degrees`` holds the left nodes' degrees, ``ends`` for each edge the place
    of its right node in ``rights``, left node by left node.  ``weights`` adds up
    1 / degree over the left neighbours of each right node, ``counts`` counts them.
    """
    left, right = np.unique(edges["l"].to_numpy(), return_inverse=True)[1], edges["r"].to_numpy()
    rights, ends = np.unique(right, return_inverse=True)
    left, ends = np.divmod(np.unique(left * len(rights) + ends), len(rights))
    degrees = np.bincount(left)
    return pd.DataFrame({
        "block": [key[0]], "lefts": [len(degrees)], "degrees": [degrees.astype("<i4").tobytes()],
        "ends": [ends.astype("<i4").tobytes()], "rights": [rights],
        "weights": [np.bincount(ends, weights=1.0 / degrees[left])], "counts": [np.bincount(ends)]})


def _walk(damping: float, base: float):
    """The function that takes right scores to a block's left nodes and back."""
    def walk(block: pd.DataFrame, scores: pd.DataFrame) -> pd.DataFrame:
        scores = scores.sort_values("r")  # the order of the block's right nodes
        degrees, ends = (np.frombuffer(block[c].iloc[0], "<i4") for c in ("degrees", "ends"))
        share = scores["share"].to_numpy()
        left = base + damping * np.add.reduceat(share[ends], np.cumsum(degrees) - degrees)
        return pd.DataFrame({"block": scores["block"], "r": scores["r"], "count": np.bincount(ends),
                             "part": np.bincount(ends, weights=np.repeat(left / degrees, degrees))})
    return walk


def pagerank_bipartite(edges: DataFrame, left: str = "user_id", right: str = "book_id",
                       damping: float = 0.85, tol: float = 1e-8, max_steps: int = 400,
                       check_every: int = 2, block_edges: int = EDGES_A_BLOCK) -> DataFrame:
    """PageRank of the right-hand nodes of an undirected bipartite graph.

    Scores are the fixed point of s(v) = (1 - d) / N + d * sum over neighbours u
    of s(u) / deg(u).  In a bipartite graph the left scores depend only on the
    right ones and vice versa, so one chain of alternating half-steps (right
    from left, then left from right) converges like full iterations at half
    the cost.

    The edges are shuffled once, into blocks of about ``block_edges`` that hold
    all edges of their left nodes.  A step sends each right score to the blocks
    where the node has edges, and one sum for each such node back; edges and
    left scores stay where they are.

    Two half-steps apply d^2 M, where M is the two-step walk between right
    nodes; its top eigenvalue is exactly 1 (once per connected component),
    so the slowest error mode shrinks by exactly r = d^2 per two half-steps.
    The Aitken step x + (x - x_prev) r / (1 - r) removes that mode in every
    component at once, leaving only modes that decay at r times M's second
    eigenvalue.  Successive extrapolated vectors then differ by shrinking
    amounts c_k with ratio q = c_k / c_(k-1); the remaining error is about
    c_k q / (1 - q), and iteration stops when that falls below ``tol``
    (largest relative error on any node).  It is an error if that takes more
    than ``max_steps`` steps.
    """
    spark = edges.sparkSession
    scratch = Scratch(spark, "pagerank")
    boost = damping * damping / (1.0 - damping * damping)
    e = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).dropna()
    kind = e.schema["r"].dataType.simpleString()
    n_blocks = e.count() // block_edges + 1
    blocks = (e.withColumn("block", F.pmod(F.xxhash64("l"), F.lit(n_blocks)).cast("int")).groupBy("block")
              .applyInPandas(_edge_block, f"block int, lefts long, degrees binary, ends binary, rights array<{kind}>, "
                                          "weights array<double>, counts array<long>"))
    with scratch.bucketed(blocks, "block", n_blocks) as blocks:
        n_l = blocks.agg(F.sum("lefts").alias("n")).first()["n"]
        if not n_l:
            return spark.createDataFrame([], f"{right} {kind}, score double")
        # The first step starts from equal left scores.
        parts = blocks.select("block", F.inline(F.arrays_zip("rights", "weights", "counts"))).toDF("block", "r", "part", "count")
        n = n_l + parts.select("r").distinct().count()
        base = (1.0 - damping) / n
        parts = parts.withColumn("part", F.col("part") / n)
        walked = blocks.select("block", "degrees", "ends").groupBy("block")

        prev_right = None
        prev_est = None
        prev_change = None
        for step in range(1, max_steps + 1):
            right_scores = scratch.save(parts.groupBy("r").agg(
                (F.lit(base) + F.lit(damping) * F.sum("part")).alias("s"), F.sum("count").alias("degree"),
                F.collect_list("block").alias("blocks")), "right")
            if prev_right is not None and step % check_every == 0:
                est = scratch.save(
                    right_scores.select("r", "s").join(prev_right.select("r", F.col("s").alias("p")), "r")
                    .select("r", (F.col("s") + (F.col("s") - F.col("p")) * F.lit(boost)).alias("s")), "estimate")
                if prev_est is not None:
                    change = (est.join(prev_est.withColumnRenamed("s", "p"), "r")
                              .agg(F.max(F.abs(F.col("s") - F.col("p")) / F.abs(F.col("s"))).alias("c")).first()["c"])
                    if change == 0:
                        break
                    if change is not None and prev_change:
                        q = change / prev_change
                        if q < 1 and change * q / (1 - q) < tol:
                            break
                    prev_change = change
                prev_est = est
            prev_right = right_scores
            sent = right_scores.select(F.explode("blocks").alias("block"), "r", (F.col("s") / F.col("degree")).alias("share"))
            parts = walked.cogroup(sent.groupBy("block")).applyInPandas(
                _walk(damping, base), f"block int, r {kind}, count long, part double")
            scratch.drop_older(keep=6)
        else:
            raise RuntimeError(f"PageRank did not converge within {max_steps} steps")
    return est.select(F.col("r").alias(right), F.col("s").alias("score"))


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component, size): component is the smallest node id of its component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) turn
    the edge set into stars around each component's minimum in O(log^2 n)
    rounds, each a grouped minimum and a join; no node's neighbourhood is ever
    collected.  Nodes without edges are their own component.
    """
    scratch = Scratch(edges.sparkSession, "components")
    ends = F.least("src", "dst"), F.greatest("src", "dst")
    cur = edges.where(F.col("src") != F.col("dst")).select(ends[1].alias("u"), ends[0].alias("v")).distinct()
    cur = scratch.save(cur, "links")

    def with_least(links: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The links with ``m``, the least of u and its neighbours, and one row (u, m) for each u."""
        least = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        # Either side grows with the graph, so neither is gathered and broadcast.
        return links.join(least.hint("merge"), "u"), least

    last_sig = None
    for _ in range(max_rounds):
        # Large star: every larger neighbour of u links to the minimum of u's neighbourhood.
        both = cur.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("e")).select("e.*")
        large = with_least(both)[0].where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = scratch.save(large.distinct(), "large")
        # Small star: u and its smaller neighbours link to the minimum of that set.  Every link now leads to a smaller node.
        linked, least = with_least(large)
        small = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v")))
        cur = scratch.save(small.where(F.col("u") != F.col("v")).distinct(), "small")
        scratch.drop_older(keep=2)
        sig = cur.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if sig == last_sig:
            break
        last_sig = sig
    else:
        raise RuntimeError(f"components were still changing after {max_rounds} rounds")
    label = cur.groupBy("u").agg(F.min("v").alias("component"))
    all_nodes = nodes.select(F.col("node").alias("u")).distinct()
    labelled = all_nodes.join(label, "u", "left").select(
        F.col("u").alias("node"), F.coalesce(F.col("component"), F.col("u")).alias("component"))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("node", "component", "size")


def reader_communities(fact_ratings: DataFrame, min_rating: int = 4, min_shared: int = 3) -> DataFrame:
    """Books grouped into components linked by >= ``min_shared`` users rating both highly.

    A book that fewer users like has no link, so it is left out of the pairs.
    The books linked to the most liked one are a community already: links among
    them add nothing, and only pairs with another book are counted.
    """
    scratch = Scratch(fact_ratings.sparkSession, "communities")
    liked = fact_ratings.where(F.col("rating") >= min_rating).select("user_id", "book_id")
    often = scratch.save(liked.groupBy("book_id").count().where(F.col("count") >= min_shared), "often")
    first = often.orderBy(F.col("count").desc(), "book_id").first()
    center = F.lit(first["book_id"] if first else None).cast("long")
    star = scratch.save(shared_readers(liked, first["book_id"] if first else 0).where(F.col("shared_users") >= min_shared)
                        .select(center.alias("src"), F.col("book_id").alias("dst")), "star")
    joined = star.select(F.col("dst").alias("book_id")).unionByName(often.where(F.col("book_id") == center).select("book_id"))
    books = often.select("book_id").join(joined.withColumn("joined", F.lit(True)), "book_id", "left").select(
        "book_id", F.coalesce("joined", F.lit(False)).alias("joined"))
    pairs = co_pairs(liked.join(books, "book_id"), "user_id", "book_id", "src", "dst", skip="joined")
    links = pairs.where(F.col("n") >= min_shared).select("src", "dst").unionByName(star)
    nodes = liked.select(F.col("book_id").alias("node")).distinct()
    comps = connected_components(nodes, links)
    return comps.select(F.col("node").alias("book_id"), F.col("component").alias("community"),
                        F.col("size").cast("long").alias("size"))
