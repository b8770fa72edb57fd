"""Suffix-based removal of long byte strings that occur more than once in a corpus.

A byte goes when some ``window``-byte string that covers it also starts at any
other place.  A full suffix array of the corpus would ship ``window`` bytes for
every byte of text.  Only suffixes at content-selected anchors are shipped
instead (see ``windows``): they are dealt to tasks by their leading bytes and
sorted there, neighbours are compared, and only where an anchor's surroundings
differ between places are the windows around it sorted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmart.llm import codes, windows
from shelfmart.session import Scratch


def _anchors(text: str, window: int, key: int):
    width = window - key + 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = codes.utf8(batch.column(text))
            rows = codes.numbers(batch.column("_row"))
            for first, end in codes.runs(offsets, 1 << 22):
                part = data[offsets[first]:offsets[end]]
                found = windows.units(codes.BYTE_CODES[part], offsets[first:end + 1] - offsets[first], window, key)
                # Two copies of a unit prove the others here: those need not meet any more and are dealt out evenly.
                sure = codes.copies(found["key"], found["body"])[1] > 1
                place = found["start"] * width + found["more"]
                row = rows[first + found["sequence"]]
                found["key"][sure] = codes.mix(row[sure].view(np.uint64) + codes.mix(place[sure].view(np.uint64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found["key"].view(np.int64)), pa.array(found["body"].view(np.int64)),
                     pa.array(row), pa.array(place), pa.array(sure)], names=["key", "body", "_row", "place", "sure"])

    return scan


def _surroundings(text: str, window: int, width: int):
    """The bytes that the windows of each wanted anchor cover."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = codes.utf8(batch.column(text))
            row, wanted = codes.list_column(batch.column("wanted"))
            place = codes.numbers(wanted.field("place"))
            start = offsets[row] + place // width
            body = codes.cut_out(data, start, start + window + place % width)
            yield pa.RecordBatch.from_arrays(
                [wanted.field("key"), pa.array(codes.numbers(batch.column("_row"))[row]), pa.array(place // width),
                 wanted.field("known"), body.cast(pa.binary())],
                names=["key", "_row", "start", "known", "body"])

    return cut


def _compare(window: int):
    """Sort the windows of the anchors with equal leading bytes and keep those equal to a neighbour."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in codes.whole_groups(batches, "key"):
            data, offsets = codes.utf8(table["body"].combine_chunks())
            hashes, owner, at = [], [], []
            for first, end in codes.runs(offsets, 1 << 18):
                lo, hi = offsets[first], offsets[end]
                hashed = codes.Rolling(codes.BYTE_CODES[data[lo:hi]]).every(window)
                count = np.diff(offsets[first:end + 1]) - window + 1
                who = np.repeat(np.arange(first, end), count)
                place = np.arange(len(who)) - np.repeat(np.cumsum(count) - count, count)
                hashes.append(hashed[offsets[who] - lo + place])
                owner.append(who)
                at.append(place)
            value, who, place = np.concatenate(hashes), np.concatenate(owner), np.concatenate(at)
            order = np.argsort(value)
            same = np.concatenate([[False], value[order[1:]] == value[order[:-1]], [False]])
            twice = np.zeros(len(value) + 1, bool)
            twice[order] = same[1:] | same[:-1]
            twice[:-1] &= ~codes.numbers(table["known"].combine_chunks())[who]
            head = twice[:-1] & ~np.concatenate([[False], twice[:-2] & (who[1:] == who[:-1])])
            tail = twice[:-1] & ~np.concatenate([twice[1:-1] & (who[1:] == who[:-1]), [False]])
            head, tail = np.flatnonzero(head), np.flatnonzero(tail)
            start = codes.numbers(table["start"].combine_chunks())[who[head]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes.numbers(table["_row"].combine_chunks())[who[head]]),
                 pa.array(start + place[head]), pa.array(start + place[tail] + window)],
                names=["_row", "start", "end"])

    return find


def _remove(text: str, schema: pa.Schema):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = codes.utf8(batch.column(text))
            row, spans = codes.list_column(batch.column("_spans"))
            start, end = (codes.numbers(spans.field(k)) + offsets[row] for k in ("start", "end"))
            gap = np.arange(len(offsets) - 1)  # one more byte between texts keeps their spans apart
            start, end = windows.merged(start + gap[row], end + gap[row])
            owner = np.searchsorted(offsets[:-1] + gap, start, "right") - 1
            start, end = start - owner, end - owner
            change = np.zeros(len(data) + 1, np.int8)
            np.add.at(change, start, 1)
            np.add.at(change, end, -1)
            gone = np.cumsum(change[:-1], dtype=np.int8) > 0
            lost = np.bincount(owner, end - start, len(offsets) - 1).astype(np.int64)
            kept = np.concatenate([[0], np.cumsum(np.diff(offsets) - lost)])
            size = len(offsets) - 1
            values = pa.Array.from_buffers(pa.large_binary(), size, [None, pa.py_buffer(kept), pa.py_buffer(data[~gone])])
            firsts = np.searchsorted(owner, np.arange(size + 1))
            removed = pa.ListArray.from_arrays(
                pa.array(firsts, pa.int32()),
                pa.StructArray.from_arrays([pa.array(start - offsets[owner]), pa.array(end - offsets[owner])],
                                           names=["start", "end"]))
            own = [batch.column(name) for name in schema if name not in ("kept", "removed")]
            yield pa.RecordBatch.from_arrays([*own, values.cast(pa.binary()), removed], names=schema)

    return cut


def remove_repeated_bytes(docs: DataFrame, text: str = "text", window: int = 200, key: int = 100) -> DataFrame:
    """Cut every ``window``-byte string that occurs at two places or more out of all of them.

    Texts are read as UTF-8 bytes; matches never cross texts but may lie in one
    text, overlapping ones included.  Returns all columns of ``docs`` and
    ``kept`` (binary, the remaining bytes) and ``removed`` (the removed runs as
    start and end bytes); columns of these names are replaced.  A null text
    counts as empty; texts shorter than ``window`` stay whole; a repeated row
    is one more place, so both copies lose their repeated strings.
    """
    docs = docs.drop("kept", "removed", "_row", "_spans")
    width = window - key + 1
    keyed = docs.withColumn("_row", F.xxhash64(*[c for c, t in docs.dtypes if t in ("bigint", "int", "string")]))
    scratch = Scratch(docs.sparkSession, "suffixes")

    ordered = Window.partitionBy("key", "body").orderBy("_row", "place")
    # One row per distinct surroundings decides whether a key is mixed; its copies are dealt out evenly.
    different = Window.partitionBy(F.when(F.col("first"), F.col("key")).otherwise(F.xxhash64("_row", "place")))
    anchors = (keyed.select("_row", text)
               .mapInArrow(_anchors(text, window, key), "key long, body long, _row long, place long, sure boolean")
               .withColumn("first", F.row_number().over(ordered) == 1)
               .withColumn("known", F.col("sure") | ~F.col("first") | F.lead("place").over(ordered).isNotNull())
               .withColumn("mixed", F.min("body").over(different) != F.max("body").over(different))
               .filter("known or mixed")
               .select("key", "_row", "place", "known", (F.col("mixed") & F.col("first")).alias("wanted")))
    anchors = scratch.save(anchors, "anchors")

    wanted = (anchors.filter("wanted").groupBy("_row")
              .agg(F.collect_list(F.struct("key", "place", "known")).alias("wanted")))
    compared = (keyed.select("_row", text).join(wanted, "_row")
                .mapInArrow(_surroundings(text, window, width),
                                "key long, _row long, start long, known boolean, body binary")
                .repartition("key").sortWithinPartitions("key")
                .mapInArrow(_compare(window), "_row long, start long, end long"))
    known = anchors.filter("known").select(
        "_row", F.expr(f"place div {width}").alias("start"),
        F.expr(f"place div {width} + place % {width} + {window}").alias("end"))
    spans = known.union(compared).groupBy("_row").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    out = T.StructType([*docs.schema.fields, T.StructField("kept", T.BinaryType()), T.StructField("removed", T.ArrayType(span))])
    return keyed.join(spans, "_row", "left").mapInArrow(_remove(text, out.names), out)
