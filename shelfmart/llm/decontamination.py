"""Benchmark decontamination by spaced seeds, tolerant of substituted words."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.llm import codes
from shelfmart.session import Scratch

#: Words that count (1) and are ignored (0) in a seed.  Their gaps differ, so that
#: one or two substituted words nearby never spoil every mask at every place.
MASKS = ("11111111", "1101100110111", "1110010111011", "10110111001111")
#: Items with fewer words are sought as a whole.
SHORTEST = min(map(len, MASKS))
#: Bits of the tables that keep other words and other texts of the corpus from being shuffled: 4 MB each.
FILTER_BITS = 25
#: Letters, digits and bytes beyond ASCII, lower-cased; all else separates words.
_NORMAL = np.where((np.arange(256) >= 128) | np.isin(np.arange(256), [ord(c) for c in "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]), codes.LOWER, 32).astype(np.uint8)


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = codes.utf8(column)
    code, _, _, first = codes.words(_NORMAL[data], offsets)
    return code, first


def _bit_table(rows: DataFrame, key: str):
    """Broadcast table with a bit set for the leading bits of every hash in ``key``.

    Its size is fixed; at most as many rows as it has words reach the driver.
    """
    slot = F.shiftrightunsigned(key, 64 - FILTER_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned({key}, {64 - FILTER_BITS}) & 63 as int))")
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    for part in rows.groupBy(F.shiftright(slot, 6).alias("part")).agg(F.bit_or(bit).alias("bits")).toLocalIterator():
        table[part["part"]] = part["bits"] % 2**64
    return rows.sparkSession.sparkContext.broadcast(table)


def _is_set(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes >> np.uint64(64 - FILTER_BITS)
    return (table[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def _maybe_listed(listed):
    """Column function: false only for hashes that are not in the broadcast table."""
    @F.pandas_udf("boolean")
    def check(hashes: pd.Series) -> pd.Series:
        return pd.Series(_is_set(listed.value, hashes.to_numpy(np.int64).view(np.uint64)))

    return check


def _seeds(short: Sequence[int], wanted=None):
    """Seeds of every item, or those of documents whose slot is set in ``wanted``.

    An item with one of the ``short`` numbers of words has one seed of all its words.
    """
    masks = [*enumerate(MASKS, 1), *((len(MASKS) + words, "1" * words) for words in short)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in codes.pieces(batches, "_text"):
            code, first = _words(batch.column("_text"))
            row = np.repeat(np.arange(batch.num_rows), np.diff(first))
            for number, mask in masks:
                n = max(0, len(code) - len(mask) + 1)
                seed = np.full(n, number, np.uint64)
                for at, counts in enumerate(mask):
                    if counts == "1":
                        seed = seed * np.uint64(codes.BASE) + code[at:at + n]
                seed = codes.mix(seed)
                keep = row[:n] == row[len(mask) - 1:]
                if wanted is not None:
                    keep &= _is_set(wanted.value, seed)
                elif len(mask) < SHORTEST:
                    keep &= np.diff(first)[row[:n]] == len(mask)
                at = np.flatnonzero(keep)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seed[at].view(np.int64)), batch.column("_id").take(pa.array(row[at])), pa.array(at - first[row[at]])],
                    names=["seed", "_id", "at"])

    return scan


def _codes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        code, first = _words(batch.column("_text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("_id"), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(code.view(np.int64)))],
            names=["item", "words"])


def _stretches(same: np.ndarray, penalty: int, least: int) -> Iterator[tuple[int, int, int]]:
    """Start, end and matches of separate stretches with ``least`` matches or more.

    The first has the most matches less ``penalty`` for each word that differs,
    the others are the best of what is left on either side.
    """
    open_parts = [(0, len(same))]
    while open_parts:
        lo, hi = open_parts.pop()
        if np.count_nonzero(same[lo:hi]) < least:
            continue
        total = np.concatenate([[0], np.cumsum(np.where(same[lo:hi], 1, -penalty))])
        end = int(np.argmax(total - np.minimum.accumulate(total)))
        start = int(np.argmin(total[:end + 1]))
        if matched := int(np.count_nonzero(same[lo + start:lo + end])):
            if matched >= least:
                yield lo + start, lo + end, matched
            open_parts += [(lo, lo + start), (lo + end, hi)]


def _verify(least: int, share: float, enough: int, penalty: int = 2):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in codes.pieces(batches, "_text"):
            code, first = _words(batch.column("_text"))
            code, found = code.view(np.int64), []
            for i, hits in enumerate(batch.column("hits")):
                own = code[first[i]:first[i + 1]]
                for hit in hits.as_py():
                    words, shift = np.array(hit["words"], np.int64), hit["shift"]
                    lo, hi = max(0, -shift), min(len(words), len(own) - shift)
                    same = words[lo:hi] == own[lo + shift:hi + shift]
                    needed = min(len(words), enough, max(least, math.ceil(share * len(words))))
                    for a, b, matched in _stretches(same, penalty, needed):
                        found.append((i, hit["item"], lo + a + shift, lo + b + shift, matched, matched / len(words)))
            row, item, start, end, matched, part = zip(*found, strict=True) if found else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id").take(pa.array(row, pa.int64())), pa.array(item, pa.int64()), pa.array(start, pa.int64()),
                 pa.array(end, pa.int64()), pa.array(matched, pa.int64()), pa.array(part, pa.float64())],
                names=["_id", "item", "start", "end", "matched", "share"])

    return check


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
                       item: str = "item_id", least: int = 8, share: float = 0.5, enough: int = 13) -> DataFrame:
    """Stretches of documents that repeat a benchmark item, but for single substituted words.

    Returns ``id, item, start, end, matched, share``: the words from ``start``
    up to ``end`` of the document (letters and digits, case ignored), how many
    equal the item's, and their share of the item.  A stretch counts from
    ``enough`` equal words on, however long the item is.  A shorter one counts
    if it has ``least`` equal words and ``share`` of the item, or all of it.  Null and empty texts, items and rows without an id match nothing;
    repeated items and documents give one row per distinct stretch.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "decontamination")
    source = docs.select(F.col(id).cast("long").alias("_id"), F.col(text).alias("_text")).filter("_id is not null and _text is not null")
    items = benchmark.select(F.col(item).cast("long").alias("_id"), F.col(text).alias("_text")).filter("_id is not null and _text is not null")

    schema = "seed long, _id long, at long"
    words = scratch.save(items.mapInArrow(_codes_of, "item long, words array<long>").distinct(), "items")
    short = sorted(r[0] for r in words.select(F.size("words").alias("n")).filter(F.col("n").between(1, SHORTEST - 1)).distinct().collect())
    asked = scratch.save(items.mapInArrow(_seeds(short), schema).withColumnsRenamed({"_id": "item", "at": "item_at"}), "seeds")
    hits = (source.mapInArrow(_seeds(short, _bit_table(asked, "seed")), schema).join(asked, "seed")
            .select("_id", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    hits = scratch.save(hits.join(words, "item").groupBy("_id").agg(F.collect_list(F.struct("item", "shift", "words")).alias("hits")), "hits")
    # Only texts that may have a hit are shuffled to meet their hits.
    maybe_hit = _maybe_listed(_bit_table(hits.select(F.xxhash64("_id").alias("key")), "key"))
    return (source.filter(maybe_hit(F.xxhash64("_id"))).join(hits, "_id")
            .mapInArrow(_verify(least, share, enough), "_id long, item long, start long, end long, matched long, share double").distinct()
            .withColumnsRenamed({"_id": id, "item": item}))
