"""Best-fit decreasing packing of tokenised documents into sequences of a fixed length.

Documents of equal length are interchangeable, so the packing is planned on the
number of pieces of each length alone: a table of at most ``capacity`` rows,
whatever the corpus.  The plan says which ranks of which length go into which
sequences, and Spark deals the pieces out by their rank.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.ordering import global_rank
from shelfmart.llm import codes
from shelfmart.session import Scratch

#: How the vocabulary's tokenizer splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a file of base64 tokens with ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def read_markers(described: str) -> dict[str, int]:
    """Marker texts that are one token each, such as the end of a text, from the tokenizer's JSON description."""
    return {token["content"]: token["id"] for token in json.loads(described)["added_tokens"]}


class OpenBins:
    """Sequences by remaining capacity, under a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [False] * (2 * self.leaves)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        at = room + self.leaves
        self.filled[at] = bool(self.ranges[room])
        while at > 1:
            at //= 2
            self.filled[at] = self.filled[2 * at] or self.filled[2 * at + 1]

    def put(self, room: int, first: int, count: int) -> None:
        """Add ``count`` sequences from ``first`` on that have ``room`` tokens left."""
        if room and count:
            self.ranges[room].append((first, count))
            self._mark(room)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """Room, first and count of sequences with the least room for ``length`` tokens."""
        at = length + self.leaves
        while not self.filled[at]:
            while at & 1:
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at + (not self.filled[2 * at])
        room = at - self.leaves
        first, count = self.ranges[room].pop()
        self._mark(room)
        return room, first, count


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length, longest first, each into the tightest open sequence.

    Rows are (length, rank, pieces, each, sequence, offset): ``pieces`` pieces
    from ``rank`` on go to consecutive sequences, ``each`` to a sequence, from
    ``offset`` on.  Ranks count all pieces, longest first.  As sequences with
    equal room are handled together, the plan's size follows the capacity only.
    """
    bins, plan, rank, opened = OpenBins(capacity), [], 0, 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            found = bins.take(length)
            each = (found[0] if found else capacity) // length
            room, first, count = found or (capacity, opened, -(-left // each))
            if not found:
                opened += count
            full = min(count, left // each)
            for sequences, own in ((full, each), (1 if full < count and left % each and full == left // each else 0, left % each)):
                if sequences:
                    plan.append((length, rank, sequences * own, own, first, capacity - room))
                    bins.put(room - own * length, first, sequences)
                    rank, left, first, count = rank + sequences * own, left - sequences * own, first + sequences, count - sequences
            bins.put(room, first, count)
    return plan


def _encoder(ranks: dict[bytes, int], markers: dict[str, int], described: str):
    """Function from a text to its token ids, with the faster of two equal tokenizers where it can."""
    fast = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=markers)
    slow = None

    def encode(text: str) -> list[int]:
        nonlocal slow
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:  # its pattern gives up on very long white space
            slow = slow or tokenizers.Tokenizer.from_str(described)
            return slow.encode(text, add_special_tokens=False).ids

    return encode


def _pieces(vocabulary, capacity: int, end: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(*vocabulary.value)
        for batch in batches:
            found: list[tuple[int, int, int, int, int]] = []
            for i, text in enumerate(batch.column("_text")):
                ids = encode(text.as_py() or "")
                ids.append(end)
                raw = np.array(ids, "<u4")
                start, stop = 0, (len(raw) - 1) % capacity + 1
                for piece in range(-(-len(raw) // capacity)):
                    found.append((i, piece, start, stop - start, zlib.crc32(raw[start:stop])))
                    start, stop = stop, stop + capacity
            row, piece, start, length, crc = np.array(found, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id").take(pa.array(row)), pa.array(piece.astype(np.int32)),
                 pa.array(start), pa.array(length), pa.array(crc)],
                names=["_id", "piece", "start", "length", "ids_crc32"])

    return scan


def token_pieces(docs: DataFrame, ranks_path: str, id: str = "doc_id", text: str = "text",
                 capacity: int = 2048, end: int = 0) -> DataFrame:
    """Tokenise each text, add the ``end`` token and cut what exceeds ``capacity``.

    Returns ``id, piece, start, length, ids_crc32``.  Only the first piece of a
    text may be shorter than ``capacity``.  A null text counts as empty and
    still yields its end token.  Markers in a text are single tokens, as the
    JSON file beside ``ranks_path`` lists them.
    """
    described = Path(ranks_path).with_suffix(".json").read_text("utf-8")
    vocabulary = docs.sparkSession.sparkContext.broadcast((read_ranks(ranks_path), read_markers(described), described))  # one vocabulary
    return (docs.select(F.col(id).cast("long").alias("_id"), F.col(text).alias("_text"))
            .mapInArrow(_pieces(vocabulary, capacity, end), "_id long, piece int, start long, length long, ids_crc32 long")
            .withColumnRenamed("_id", id))


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` between 1 and ``capacity``.

    The result is that of best-fit decreasing over all pieces; equal pieces
    take any of each other's places.  An empty input gives an empty result.
    """
    spark = pieces.sparkSession
    pieces = Scratch(spark, "packing").save(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    plan = spark.createDataFrame(best_fit_plan(counts, capacity),
                                 "length long, _first long, _pieces long, _each long, _sequence long, _offset long")
    place = F.col("_rank") - 1 - F.col("_first")
    others = [F.col(c) for c in pieces.columns if c != "length"]
    return (global_rank(pieces, [F.col("length").desc(), *others], "_rank")
            .join(F.broadcast(plan), "length").filter((place >= 0) & (place < F.col("_pieces")))
            .select(*pieces.columns, (F.col("_sequence") + F.floor(place / F.col("_each"))).alias("sequence_id"),
                    (F.col("_offset") + place % F.col("_each") * F.col("length")).alias("offset")))
