"""SimHash near-duplicates: 64-bit fingerprints linked at a small Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.llm import codes
from shelfmart.operators.graph import connected_components
from shelfmart.session import Scratch

BITS, BLOCKS = 64, 7
#: In a larger block group, linking through midpoints makes fewer rows than pairing does.
DENSE = 120


def shingle_hashes(text: bytes, shingle: int, seed: int = 42) -> list[int]:
    """XXH64 of every run of ``shingle`` words joined by one space; of all words if there are fewer."""
    words = text.split()  # bytes are split at ASCII white space only
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-1].tolist()] if words else []
    ends = (ends - 1).tolist()[min(shingle, len(words)) - 1:] if words else []
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], seed) for a, b in zip(starts, ends, strict=False)]


def _fingerprints(text: str, shingle: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = codes.utf8(batch.column(text))
            raw = codes.LOWER[data].tobytes()
            out = np.zeros(batch.num_rows, np.uint64)
            for i in range(batch.num_rows):
                hashes = shingle_hashes(raw[offsets[i]:offsets[i + 1]], shingle)
                votes = np.zeros(BITS, np.int64)
                for k in range(0, len(hashes), 1 << 12):
                    part = np.array(hashes[k:k + (1 << 12)], ">u8").view(np.uint8).reshape(-1, 8)
                    votes += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
                out[i] = int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big")
            yield pa.RecordBatch.from_arrays(
                [*(c for n, c in zip(batch.schema.names, batch.columns, strict=True) if n != text), pa.array(out.view(np.int64))],
                names=[*(n for n in batch.schema.names if n != text), "fingerprint"])

    return scan


def _block_masks(blocks: int) -> list[int]:
    """Bit masks of the blocks as signed 64-bit values."""
    cuts = [round(i * BITS / blocks) for i in range(blocks + 1)]
    return [m - 2**64 if m >= 2**63 else m for m in ((1 << b) - (1 << a) for a, b in zip(cuts[:-1], cuts[1:], strict=True))]


def close_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (src, dst) whose components are those of all fingerprints within ``distance`` bits.

    Fingerprints that differ in at most ``distance`` of seven blocks' bits agree
    on ``7 - distance`` whole blocks, so pairs are sought among those that share
    such a set of blocks, and each pair is returned for the first set only.  A
    group of more than ``DENSE`` fingerprints is not paired: its members are
    linked through every value within half the distance, of which two close
    fingerprints share at least one.
    """
    if not 0 < distance < BLOCKS or distance % 2:
        raise ValueError(f"distance must be even and between 2 and {BLOCKS - 1}")
    masks = _block_masks(BLOCKS)
    sets = list(combinations(range(BLOCKS), BLOCKS - distance))
    # For each set of equal blocks (as bits), the first of the sets that it contains.
    first = [next((i for i, s in enumerate(sets) if all(equal >> b & 1 for b in s)), -1) for equal in range(1 << BLOCKS)]
    keyed = fingerprints.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(_signed(sum(masks[b] for b in s)))) for s in sets])).alias("set", "block"))
    dense = keyed.groupBy("set", "block").count().filter(F.col("count") > DENSE).drop("count")
    sparse = keyed.join(dense, ["set", "block"], "left_anti")

    a, b = sparse.alias("a"), sparse.alias("b")
    differ = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    equal = sum((F.when(differ.bitwiseAND(F.lit(m)) == 0, 1 << i).otherwise(0) for i, m in enumerate(masks)), F.lit(0))
    pairs = a.join(b, (F.col("a.set") == F.col("b.set")) & (F.col("a.block") == F.col("b.block"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint")) & (F.bit_count(differ) <= distance)
                   & (F.element_at(F.lit(first), equal + 1) == F.col("a.set")))
    pairs = pairs.select(F.col("a.fingerprint").alias("src"), F.col("b.fingerprint").alias("dst"))

    flips = [_signed(sum(1 << i for i in bits)) for n in range(distance // 2 + 1) for bits in combinations(range(BITS), n)]
    near = (keyed.join(dense, ["set", "block"], "left_semi").select("fingerprint").distinct()
            .withColumn("flip", F.explode(F.lit(flips)))
            .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle")))
    least = near.groupBy("middle").agg(F.min("fingerprint").alias("src"), F.max("fingerprint").alias("last")).filter("src < last")
    through = near.join(least.drop("last"), "middle").filter("src < fingerprint").select("src", F.col("fingerprint").alias("dst")).distinct()
    return pairs.union(through)


def _signed(value: int) -> int:
    value %= 2**64
    return value - 2**64 if value >= 2**63 else value


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """Return ``id``, ``fingerprint`` (long) and ``component_id`` for every row of ``docs``.

    A to Z are lower-cased, words are runs of characters other than ASCII white
    space, and a fingerprint bit is set if it is in over half of the hashes of
    all ``shingle``-word runs.  Rows are linked at ``distance`` or fewer
    differing bits; the component is the smallest id reachable.  Null and empty
    texts have fingerprint zero and are linked like others; rows with a null id
    take part and get their component's id.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.save(docs.select(F.col(id).cast("long").alias("_id"), F.col(text).alias("_text"))
                          .mapInArrow(_fingerprints("_text", shingle), "_id long, fingerprint long"), "fingerprints")
    different = scratch.save(prints.groupBy("fingerprint").agg(F.min("_id").alias("_id")), "different")
    links = close_links(different.select("fingerprint"), distance)
    groups = connected_components(different.select(F.col("fingerprint").alias("node")), links)
    # Written, so that a caller who reads the result twice does not plan and run all this again.
    members = scratch.save(groups.join(different.hint("merge"), groups["node"] == different["fingerprint"])
                           .select("fingerprint", "component", "_id"), "members")
    smallest = scratch.save(members.join(members.groupBy("component").agg(F.min("_id").alias("component_id")).hint("merge"), "component")
                            .select("fingerprint", "component_id"), "smallest")
    return (prints.join(smallest.hint("merge"), "fingerprint")
            .select(F.col("_id").alias(id), "fingerprint", "component_id"))
