"""Removal of long word sequences that an earlier document already has, by suffix automata.

An automaton of the whole corpus has no size bound, so it is never broadcast.
The corpus is split into reference shards by content: passages that could share
a window carry the same anchor (see ``windows``) and meet in one shard.  There
the passages stream through the shard's automaton in document order; their
matching statistics give the covered windows, then they join the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmart.llm import codes, windows
from shelfmart.session import Scratch


class SuffixAutomaton:
    """All subsequences of the sequences added so far."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, symbol: int) -> int:
        """The state reached by ``symbol`` whose longest member is one longer than ``state``'s."""
        target = self.next[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = copy
            state = self.link[state]
        return copy

    def add(self, sequence: Sequence[int]) -> None:
        last = 0
        for symbol in sequence:
            if symbol in self.next[last]:
                last = self._split(last, symbol)
                continue
            state, at = self._state(self.length[last] + 1, 0, {}), last
            while at >= 0 and symbol not in self.next[at]:
                self.next[at][symbol] = state
                at = self.link[at]
            if at >= 0:
                self.link[state] = self._split(at, symbol)
            last = state

    def matching(self, sequence: Sequence[int]) -> list[int]:
        """For each position, the length of the longest match that ends there."""
        state = length = 0
        found = []
        for symbol in sequence:
            while state and symbol not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.next[state]:
                state = self.next[state][symbol]
                length += 1
            found.append(length)
        return found


def _anchors(text: str, window: int, key: int):
    width = window - key + 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, _, _, offsets = codes.words(*codes.utf8(batch.column(text)))
            found = windows.units(code, offsets, window, key)
            order, row = (codes.numbers(batch.column(c))[found["sequence"]] for c in ("_order", "_row"))
            place = found["start"] * width + found["more"]
            # A copy in an earlier document of this batch proves a unit: it need not meet others and is dealt out evenly.
            by_order = np.argsort(order, kind="stable")
            first = np.empty_like(by_order)
            first[by_order] = by_order[codes.copies(found["key"][by_order], found["body"][by_order])[0]]
            sure = order > order[first]
            found["key"][sure] = codes.mix(row[sure].view(np.uint64) + codes.mix(place[sure].view(np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found["key"].view(np.int64)), pa.array(found["body"].view(np.int64)),
                 pa.array(order), pa.array(row), pa.array(place), pa.array(sure)],
                names=["key", "body", "_order", "_row", "place", "sure"])

    return scan


def _passages(text: str, window: int, width: int):
    """The words that the windows of each wanted anchor cover, as text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = codes.utf8(batch.column(text))
            _, start, end, first = codes.words(data, offsets)
            row, wanted = codes.list_column(batch.column("wanted"))
            place = codes.numbers(wanted.field("place"))
            word = first[row] + place // width
            body = codes.cut_out(data, start[word], end[word + window + place % width - 1])
            yield pa.RecordBatch.from_arrays(
                [wanted.field("key"), *(batch.column(c).take(pa.array(row)) for c in ("_order", "_row")),
                 pa.array(place // width), body.cast(pa.binary())],
                names=["key", "_order", "_row", "start", "body"])

    return cut


def _match(window: int):
    """Stream each shard's passages through its automaton in document order."""

    def shard(order: np.ndarray, passages: list[list[int]]) -> Iterator[tuple[int, int, int]]:
        automaton, k = SuffixAutomaton(), 0
        while k < len(order):
            end = int(np.searchsorted(order, order[k], "right"))
            for i in range(k, end) if k else ():
                ends = [p + 1 for p, n in enumerate(automaton.matching(passages[i])) if n >= window]
                if ends:
                    at = np.array(ends)
                    for a, b in zip(*windows.merged(at - window, at), strict=True):
                        yield i, int(a), int(b)
            for i in range(k, end) if end < len(order) else ():
                automaton.add(passages[i])
            k = end

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in codes.whole_groups(batches, "key", 1 << 12):
            code, _, _, first = codes.words(*codes.utf8(table["body"].combine_chunks()))
            key, order, row, start = (codes.numbers(table[c].combine_chunks()) for c in ("key", "_order", "_row", "start"))
            cuts = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]])
            found = []
            for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
                if order[lo] != order[hi - 1]:
                    own = [code[first[i]:first[i + 1]].tolist() for i in range(lo, hi)]
                    found += [(lo + i, a, b) for i, a, b in shard(order[lo:hi], own)]
            i, a, b = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([pa.array(row[i]), pa.array(start[i] + a), pa.array(start[i] + b)],
                                             names=["_row", "start", "end"])

    return find


def _remove(text: str, names: list[str]):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = codes.utf8(batch.column(text))
            _, start, end, first = codes.words(data, offsets)
            row, spans = codes.list_column(batch.column("_spans"))
            change = np.zeros(len(start) + 1, np.int32)
            np.add.at(change, first[row] + codes.numbers(spans.field("start")), 1)
            np.add.at(change, first[row] + codes.numbers(spans.field("end")), -1)
            keep = np.cumsum(change[:-1]) == 0
            kept_before = np.concatenate([[0], np.cumsum(keep)])[first]
            left = np.diff(kept_before)
            # Each kept word takes one byte more, which becomes the space behind it; a text's last one goes.
            joined = codes.cut_out(np.append(data, np.uint8(32)), start[keep], end[keep] + 1)
            flat, ends = codes.utf8(joined)
            flat = flat.copy()
            flat[ends[1:] - 1] = 32
            sizes = ends[kept_before]
            flat = np.delete(flat, sizes[1:][left > 0] - 1)
            sizes = sizes - np.concatenate([[0], np.cumsum(left > 0)])
            kept = pa.Array.from_buffers(pa.large_string(), len(left), [None, pa.py_buffer(sizes), pa.py_buffer(flat)])
            own = [batch.column(n) for n in names if n not in ("kept", "n_words", "n_removed")]
            yield pa.RecordBatch.from_arrays(
                [*own, kept.cast(pa.string()), pa.array(np.diff(first)), pa.array(np.diff(first) - left)], names=names)

    return cut


def remove_seen_passages(docs: DataFrame, order: str = "doc_id", text: str = "text",
                         window: int = 50, key: int = 25) -> DataFrame:
    """Remove words covered by a ``window``-word sequence that also starts in a document of smaller ``order``.

    Words are runs of characters other than ASCII white space, unchanged.
    Returns all columns of ``docs`` and ``kept`` (the remaining words joined by
    one space), ``n_words`` and ``n_removed``; columns of these names are
    replaced.  A null text has no words; a null ``order`` comes before all
    others; rows of equal ``order`` never remove each other's words.
    """
    docs = docs.drop("kept", "n_words", "n_removed", "_row", "_order", "_spans")
    width = window - key + 1
    keyed = (docs.withColumn("_order", F.coalesce(F.col(order).cast("long"), F.lit(-2**63)))
             .withColumn("_row", F.xxhash64(order, text)))
    scratch = Scratch(docs.sparkSession, "automata")

    same = Window.partitionBy("key", "body").orderBy("_order", "_row", "place")
    # Only the first document with some surroundings decides whether a key is mixed; the others are dealt out evenly.
    different = Window.partitionBy(F.when(F.col("known"), F.xxhash64("_row", "place")).otherwise(F.col("key")))
    anchors = (keyed.select("_order", "_row", text)
               .mapInArrow(_anchors(text, window, key), "key long, body long, _order long, _row long, place long, sure boolean")
               .withColumn("known", F.col("sure") | (F.col("_order") > F.first("_order").over(same)))
               .withColumn("mixed", F.min("body").over(different) != F.max("body").over(different))
               .filter("known or mixed").select("key", "_row", "place", "known"))
    anchors = scratch.save(anchors, "anchors")

    wanted = (anchors.filter("not known").groupBy("_row")
              .agg(F.collect_list(F.struct("key", "place")).alias("wanted")))
    matched = (keyed.select("_order", "_row", text).join(wanted, "_row")
               .mapInArrow(_passages(text, window, width), "key long, _order long, _row long, start long, body binary")
               .repartition("key").sortWithinPartitions("key", "_order")
               .mapInArrow(_match(window), "_row long, start long, end long"))
    known = anchors.filter("known").select(
        "_row", F.expr(f"place div {width}").alias("start"),
        F.expr(f"place div {width} + place % {width} + {window}").alias("end"))
    spans = known.union(matched).groupBy("_row").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    out = T.StructType([*docs.schema.fields, T.StructField("kept", T.StringType()),
                        T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return keyed.join(spans, "_row", "left").mapInArrow(_remove(text, out.names), out)
