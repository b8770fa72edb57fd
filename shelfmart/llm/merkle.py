"""Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Rows are the leaves of one tree per group; the roots of these trees are the
leaves of the tree above.  Digests are lowercase hex SHA-256, and a node is the
digest of its two children as text, or of its only child at the end of a level.

Trees are folded in chunks of neighbouring leaves.  A chunk derives all nodes
inside it.  For the proofs it then needs only the nodes that its own ones lack
on the way to the root: it names them once for all of its leaves, fetches them
and expands the single proofs by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.ordering import global_rank, rank_within
from shelfmart.llm import codes
from shelfmart.session import Scratch

#: Levels that a task folds at once; a chunk has two to this power leaves.
LEVELS = 12

_NODE = "tree string, level int, at long, size long, digest string"


def value_code(value: Column) -> Column:
    """A value as text from which it can be read back: its length in bytes, a colon and the value; ``-`` for null."""
    text = value.cast("string")
    return F.when(value.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def row_digest(*values: Column) -> Column:
    """Digest of a row's values."""
    return F.sha2(F.concat(*map(value_code, values)), 256)


def node_digest(*children: str) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def missing_nodes(at: np.ndarray, size: int) -> list[tuple[int, int]]:
    """The fewest nodes (level, place) that, with the leaves ``at``, give the root of a tree of ``size`` leaves."""
    wanted, level, known = [], 0, np.unique(at)
    while size > 1:
        beside = known ^ 1
        wanted += [(level, int(i)) for i in np.setdiff1d(beside[beside < size], known)]
        known, size, level = np.unique(known >> 1), (size + 1) // 2, level + 1
    return wanted


def siblings(leaves: list[str], first: int, size: int, outside: dict[tuple[int, int], str]) -> tuple[list[list[str]], str]:
    """For each level the siblings of all nodes above ``leaves``, which start at ``first``, and the root.

    ``outside`` holds the missing nodes.  A node without a sibling has an empty one.
    """
    levels, nodes, level = [], leaves, 0
    while size > 1:
        def node(i: int) -> str:
            if i >= size:
                return ""
            return nodes[i - first] if first <= i < first + len(nodes) else outside[level, i]

        end = first + len(nodes)
        levels.append([node(i ^ 1) for i in range(first, end)])
        nodes = [node_digest(node(i), node(i + 1)) for i in range(first & ~1, end, 2)]
        first, size, level = first // 2, (size + 1) // 2, level + 1
    return levels, nodes[0]


def fold(digest: str, at: int, path: list[str]) -> str:
    """The root that follows from a leaf at place ``at`` and its siblings from the bottom to the top."""
    for sibling in path:
        digest = node_digest(sibling, digest) if at & 1 else node_digest(digest, sibling)
        at //= 2
    return digest


def _chunks(table: pa.Table) -> Iterator[tuple[int, int]]:
    key = codes.numbers(table["chunk"].combine_chunks())
    cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
    return zip(cuts[:-1], cuts[1:], strict=True)


def _fold_chunks(level: int, every: bool):
    """The node above each chunk, or ``every`` node above its leaves."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in codes.whole_groups(batches, "chunk", 1 << 12):
            tree, at, size, digest = (table[c].to_pylist() for c in ("tree", "at", "size", "digest"))
            found: list[tuple] = []
            for lo, hi in _chunks(table):
                nodes, first, left, above = digest[lo:hi], at[lo], size[lo], level
                while left > 1 and above < level + LEVELS:
                    nodes = [node_digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
                    first, left, above = first // 2, (left + 1) // 2, above + 1
                    if every:
                        found += [(tree[lo], above, first + i, left, node) for i, node in enumerate(nodes)]
                if not every or above == level:
                    found.append((tree[lo], above, first, left, nodes[0]))
            columns = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string()), strict=True)],
                names=["tree", "level", "at", "size", "digest"])

    return scan


def _chunk_of(tree: str, at: str) -> Column:
    return F.concat_ws(" ", F.shiftright(at, LEVELS), tree)


def fold_trees(leaves: DataFrame, largest: int, every: bool = False) -> DataFrame:
    """Nodes (tree, level, at, size) above leaves (tree, at, size, digest); ``size`` is the number of nodes beside it.

    Nodes inside the lowest chunks are left out unless ``every`` is set.  Each
    round folds ``LEVELS`` levels of all trees.
    """
    scratch, level, rounds = Scratch(leaves.sparkSession, "merkle"), 0, None
    while True:
        dealt = leaves.select(_chunk_of("tree", "at").alias("chunk"), "tree", "at", "size", "digest")
        nodes = scratch.save(dealt.repartition("chunk").sortWithinPartitions("chunk", "at")
                             .mapInArrow(_fold_chunks(level, every or level > 0), _NODE), "nodes", rotate=False)
        rounds = nodes if rounds is None else rounds.union(nodes)
        largest, level = -(-largest // (1 << LEVELS)), level + LEVELS
        if largest <= 1:
            return rounds
        leaves = nodes.filter((F.col("level") == level) & (F.col("size") > 1))


def _wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Names the nodes that each chunk must fetch, in its own tree and in the one above; level -1 holds its tree's place there."""
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            own = np.arange(row["first"], row["last"] + 1)
            found.append((row["chunk"], "", -1, row["place"], row["trees"]))
            found += [(row["chunk"], row["tree"], level, at, 0) for level, at in missing_nodes(own, row["size"])]
            found += [(row["chunk"], "", level, at, 0) for level, at in missing_nodes(np.array([row["place"]]), row["trees"])]
        columns = zip(*found, strict=True) if found else [()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()), strict=True)],
            names=["chunk", "tree", "level", "at", "size"])


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("tree", "level", "at", "size", "digest")
    for table in codes.whole_groups(batches, "chunk", 1 << 12):
        tree, level, at, size, digest = (table[c].to_pylist() for c in names)
        found, row = table["found"].to_pylist(), []
        out: list[tuple[str, str, str, str, bool]] = []
        for lo, hi in _chunks(table):
            # Fetched nodes have a level and come first, then the leaves by their place.
            own = next(i for i in range(lo, hi) if level[i] is None)
            outside: tuple[dict, dict] = ({}, {})
            place = trees = 0
            for i in range(lo, own):
                if level[i] < 0:
                    place, trees = at[i], size[i]
                else:
                    outside[tree[i] == ""][level[i], at[i]] = digest[i]
            levels, subroot = siblings(digest[own:hi], at[own], size[own], outside[0])
            above, root = siblings([subroot], place, trees, outside[1])
            upper = [s[0] for s in above]
            for i in range(own, hi):
                lower = [s[(at[i] >> k) - (at[own] >> k)] for k, s in enumerate(levels)]
                folded = fold(fold(found[i], at[i], lower), place, upper)
                out.append((subroot, root, node_digest(*lower, *upper), folded, folded == root))
            row += range(own, hi)
        own_rows = table.take(pa.array(row, pa.int64())).combine_chunks()
        results = [pa.array(c) for c in zip(*out, strict=True)]
        yield from pa.table([own_rows["_id"], own_rows["digest"], *results],
                            names=["_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]).to_batches()


def prove(rows: DataFrame, id: str = "doc_id", group: str = "lang", leaf: str = "leaf", found: str = "found") -> DataFrame:
    """Build the manifest of ``leaf`` digests and check the digests ``found`` for the same rows against it.

    Returns per row ``id, leaf, subroot`` (of its group), ``root, proof_sha256``
    (digest of its siblings from the bottom to the top), ``folded_root`` (what
    follows from ``found`` and these siblings) and ``verified`` (whether that is
    the root).  Leaves stand in the order of ``id``, nulls first and equal ones
    by digest; groups in the order of their bytes, null first.  Repeated rows
    are leaves of their own.  An empty input gives an empty result.
    """
    scratch = Scratch(rows.sparkSession, "merkle")
    leaves = rows.select(F.col(id).alias("_id"), F.col(group).cast("string").alias("_group"), value_code(F.col(group)).alias("tree"),
                         F.col(leaf).alias("digest"), F.col(found).alias("found"))
    leaves = scratch.save(rank_within(leaves, ["tree"], [F.col("_id"), F.col("digest"), F.col("found")], "at", "size")
                          .withColumn("at", F.col("at") - 1), "leaves", rotate=False)
    trees = scratch.save(leaves.groupBy("_group", "tree").agg(F.max("size").alias("size")), "trees", rotate=False)
    counts = trees.agg(F.count("*").alias("trees"), F.max("size").alias("largest")).first()
    trees = scratch.save(global_rank(trees, [F.col("_group")], "place").select("tree", (F.col("place") - 1).alias("place")), "places", rotate=False)

    nodes = fold_trees(leaves, counts["largest"] or 0)
    subroots = nodes.filter("size = 1").join(trees, "tree").select(
        F.lit("").alias("tree"), F.col("place").alias("at"), F.lit(counts["trees"]).cast("long").alias("size"), "digest")
    nodes = nodes.union(subroots.select("tree", F.lit(0).alias("level"), "at", "size", "digest")).union(fold_trees(subroots, counts["trees"], every=True))

    leaves = leaves.withColumn("chunk", _chunk_of("tree", "at"))
    chunks = leaves.groupBy("chunk", "tree").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max("size").alias("size"))
    wanted = chunks.join(trees, "tree").withColumn("trees", F.lit(counts["trees"]).cast("long")).mapInArrow(
        _wanted, "chunk string, tree string, level int, at long, size long")
    fetched = wanted.join(nodes.select("tree", "level", "at", "digest").distinct(), ["tree", "level", "at"], "left")
    columns = ["chunk", "tree", "level", "at", "size", "digest"]
    together = leaves.withColumn("level", F.lit(None).cast("int")).select(*columns, "found", "_id").unionByName(
        fetched.select(*columns), allowMissingColumns=True)
    kind = dict(leaves.dtypes)["_id"]
    return (together.repartition("chunk").sortWithinPartitions("chunk", F.col("level").asc_nulls_last(), "at")
            .mapInArrow(_prove, f"_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
            .withColumnRenamed("_id", id))
