"""Vector compression: each vector becomes eight codebook indexes, learnt by k-means on integers.

A vector is cut into equal parts and each part position has its own codebook.
All distances that decide are exact integers, so the result does not depend on
how the rows are spread.  Most parts need no distance: every part keeps its
closest entries with lower bounds on their distances, and one outer bound for
all others.  After a round the bounds give way by as much as the entries moved.
Only where they no longer prove the assignment are distances computed, and only
to as many entries as the bounds leave open.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.llm import codes
from shelfmart.session import Scratch

#: Bounds are floating-point numbers: this much of a distance is left for their rounding.
_SLACK = 1e-9

_STATE = "vec_id long, label string, vector binary, near binary, bounds binary, open long, slot int, total long"


def integer_vectors(column: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a vector of finite numbers only, and the floor of ``scale`` times their components."""
    lengths = codes.numbers(column.value_lengths().fill_null(0))
    values = column.flatten()
    usable = np.isfinite(codes.numbers(values.cast(pa.float64())))  # a null becomes not a number
    owner = np.repeat(np.arange(len(column)), lengths)
    good = (lengths > 0) & (np.bincount(owner[~usable], minlength=len(column)) == 0)
    scaled = np.floor(codes.numbers(values.cast(pa.float64()))[good[owner]] * scale)
    if len(scaled) and np.abs(scaled).max() >= 2.0**28:
        raise ValueError("vector components are too large for exact squared distances")
    rows = np.flatnonzero(good)
    sizes = np.unique(lengths[rows])
    if len(sizes) > 1:
        raise ValueError(f"vectors differ in length: {sizes.tolist()}")
    return rows, scaled.astype(np.int64).reshape(len(rows), sizes[0] if len(sizes) else 0)


def squared(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows of two integer arrays of equal shape."""
    apart = vectors - entries
    return np.einsum("ij,ij->i", apart, apart)


class Bounds:
    """The closest entries of many parts of one position, in order, with lower bounds for the next ones.

    ``near[:, 0]`` is the assigned entry and ``low[:, 0]`` an upper bound of its
    distance.  ``low[:, i]`` are lower bounds for the other entries listed, and
    the last column is one for all entries that are not listed.
    """

    def __init__(self, near: np.ndarray, low: np.ndarray):
        self.near, self.low = near, low

    @classmethod
    def exact(cls, vectors: np.ndarray, book: np.ndarray, listed: int) -> Bounds:
        distance = np.stack([squared(vectors, entry) for entry in book], 1)
        order = np.argsort(distance, 1, kind="stable")  # equal distances: lower index first
        root = np.sqrt(np.take_along_axis(distance, order, 1).astype(float))
        outer = root[:, listed:listed + 1] if listed < len(book) else np.full((len(vectors), 1), np.inf)
        return cls(order[:, :listed].astype(np.uint8), np.hstack([root[:, :listed], outer]))

    def moved(self, by: np.ndarray) -> None:
        """Widen the bounds for entries that moved ``by`` each, and keep the lower ones in order."""
        self.low[:, 0] += by[self.near[:, 0]]
        self.low[:, 1:-1] -= by[self.near[:, 1:]]
        self.low[:, -1] -= by.max()
        self.low[:, 1:] = np.minimum.accumulate(self.low[:, :0:-1], 1)[:, ::-1]

    def settle(self, vectors: np.ndarray, book: np.ndarray) -> np.ndarray:
        """Assign every part its nearest entry; return how many listed entries each one had to compare."""
        limit = self.low[:, :1] * (1 + _SLACK) + _SLACK
        needed = (self.low[:, 1:] * (1 - _SLACK) <= limit).sum(1)
        listed = self.near.shape[1]
        if len(far := np.flatnonzero(needed == listed)):  # an entry that is not listed may be nearest
            again = Bounds.exact(vectors[far], book, listed)
            self.near[far], self.low[far] = again.near, again.low
        for count in range(1, listed):
            rows = np.flatnonzero(needed == count)
            if not len(rows):
                continue
            near = self.near[rows, :count + 1]
            distance = np.stack([squared(vectors[rows], book[near[:, i]]) for i in range(count + 1)], 1)
            order = np.lexsort((near, distance), axis=1)
            self.near[rows, :count + 1] = np.take_along_axis(near, order, 1)
            self.low[rows, :count + 1] = np.sqrt(np.take_along_axis(distance, order, 1).astype(float))
        return needed


def _changes(vectors: np.ndarray, before: np.ndarray | None, after: np.ndarray, entries: int) -> np.ndarray:
    """Per entry, what its sum of vectors (and, last, their number) gains by the new assignment."""
    counted = np.hstack([vectors, np.ones((len(vectors), 1), np.int64)])
    gain = np.zeros((entries, counted.shape[1]), np.int64)
    new = np.arange(len(after)) if before is None else np.flatnonzero(before != after)
    for entry in range(entries):
        gain[entry] += counted[new[after[new] == entry]].sum(0)
        if before is not None:
            gain[entry] -= counted[new[before[new] == entry]].sum(0)
    return gain


def _fixed(values: np.ndarray) -> pa.Array:
    """Each row of an array as one binary value."""
    values = np.ascontiguousarray(values)
    ends = np.arange(len(values) + 1, dtype=np.int32) * (values.nbytes // max(1, len(values)))
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(ends), pa.py_buffer(values)])


def _rows_of(column: pa.Array, kind: type, *shape: int) -> np.ndarray:
    data, _ = codes.utf8(column)
    return np.frombuffer(data.tobytes(), kind).reshape(len(column), *shape).copy()


def _assign(books: np.ndarray, by: np.ndarray | None, was_listed: int, listed: int):
    """Assign all parts; rows with a ``slot`` hold what the codebook sums gain in this task."""
    parts, entries, width = books.shape

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain, most = np.zeros((parts, entries, width + 1), np.int64), 0
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            vectors = _rows_of(batch.column("vector"), np.int32, parts, width).astype(np.int64)
            near, low = np.empty((n, parts, listed), np.uint8), np.empty((n, parts, listed + 1))
            if by is not None:
                old_near = _rows_of(batch.column("near"), np.uint8, parts, was_listed)
                old_low = _rows_of(batch.column("bounds"), np.float64, parts, was_listed + 1)
            for part in range(parts):
                own, before = vectors[:, part], None
                if by is None:
                    bounds = Bounds.exact(own, books[part], listed)
                else:
                    bounds, before = Bounds(old_near[:, part], old_low[:, part]), old_near[:, part, 0].copy()
                    bounds.moved(by[part])
                    most = max(most, int(np.quantile(bounds.settle(own, books[part]), 0.99)))
                # What is no longer listed falls under the outer bound.
                near[:, part] = bounds.near[:, :listed]
                low[:, part, :listed], low[:, part, listed] = bounds.low[:, :listed], bounds.low[:, listed:].min(1)
                gain[part] += _changes(own, before, near[:, part, 0], entries)
            none = pa.nulls(n, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("vector"), _fixed(near.reshape(n, -1)),
                 _fixed(low.reshape(n, -1)), none, pa.nulls(n, pa.int32()), none], schema=schema)
        slots = np.flatnonzero(gain)
        n = len(slots) + 1
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(n, f.type) for f in schema][:5] + [pa.array([most] + [None] * (n - 1), pa.int64()),
             pa.array(np.append(-1, slots), pa.int32()), pa.array(np.append(0, gain.ravel()[slots]))], schema=schema)

    schema = pa.schema([("vec_id", pa.int64()), ("label", pa.string()), ("vector", pa.binary()), ("near", pa.binary()),
                        ("bounds", pa.binary()), ("open", pa.int64()), ("slot", pa.int32()), ("total", pa.int64())])
    return scan


def _codes(books: np.ndarray, listed: int):
    parts, _, width = books.shape

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _rows_of(batch.column("vector"), np.int32, parts, width).astype(np.int64)
            code = _rows_of(batch.column("near"), np.uint8, parts, listed)[:, :, 0]
            error = sum((squared(vectors[:, p], books[p][code[:, p]]) for p in range(parts)), np.zeros(len(code), np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes().hex() for row in code], pa.string()), pa.array(error)],
                names=["vec_id", "label", "code", "error"])

    return scan


def _vectors(parts: int, scale: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, vectors = integer_vectors(batch.column("embedding"), scale)
            if len(rows) and vectors.shape[1] % parts:
                raise ValueError(f"vectors of {vectors.shape[1]} components cannot be cut into {parts} equal parts")
            at = pa.array(rows)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(at), batch.column("label").take(at), _fixed(vectors.astype(np.int32))],
                                             names=["vec_id", "label", "vector"])

    return scan


def compress(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = 8,
             entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks and encode all vectors; return ``id, label, code, error`` and the codebooks.

    Components count as the floor of ``scale`` times their value.  The books
    start as the parts of the ``entries`` smallest ids (equal ids: smallest
    vector) and take ``rounds`` rounds; an entry without members stays.
    ``code`` has two hex digits per part; ``error`` is the squared distance to
    the entries.  Vectors that are null or hold a null or non-finite component
    are left out; fewer vectors than ``entries`` make smaller books, none an
    empty result.  Vectors of different lengths fail the job, and so do components
    of 65536 or more at the usual scale, whose squared distances could pass 64 bits.
    """
    if entries > 256:
        raise ValueError("a code has two hex digits, for 256 entries at most")
    scratch = Scratch(vectors.sparkSession, "quantize")
    state = scratch.save(vectors.select(F.col(id).cast("long").alias("vec_id"), F.col(label).cast("string").alias("label"),
                                        F.col(vector).alias("embedding"))
                         .mapInArrow(_vectors(parts, scale), "vec_id long, label string, vector binary"), "vectors")
    first = [r["vector"] for r in state.orderBy("vec_id", "vector").limit(entries).collect()]
    if not first:
        coded = state.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
        return coded.withColumnRenamed("vec_id", id), np.empty((parts, 0, 0), np.int64)
    books = np.array([np.frombuffer(v, np.int32) for v in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    # A quarter of the entries is listed at first; later as many as the parts had to compare, but an eighth at least.
    was_listed = listed = max(1, len(first) // 4)
    sums, by = np.zeros((parts, len(first), books.shape[2] + 1), np.int64), None
    for done in range(rounds + 1):
        state = scratch.save(state.mapInArrow(_assign(books, by, was_listed, listed), _STATE).withColumn("kind", F.col("slot").isNotNull()),
                             "state", by=("kind",))
        gains = state.filter("kind").groupBy("slot").agg(F.sum("total").alias("total"), F.max("open").alias("open")).collect()  # one row per number in the books
        state, was_listed = state.filter("not kind"), listed
        scratch.drop_older(keep=2)
        if done == rounds:
            break
        for gain in gains:
            if gain["slot"] >= 0:
                sums.reshape(-1)[gain["slot"]] += gain["total"]
            elif by is not None:
                listed = min(listed, max(1, len(first) // 8, gain["open"] + 1))
        used = sums[:, :, -1:] > 0
        new = np.where(used, sums[:, :, :-1] // np.maximum(1, sums[:, :, -1:]), books)
        by, books = np.sqrt(((new - books) ** 2).sum(2).astype(float)) * (1 + _SLACK), new
    coded = state.mapInArrow(_codes(books, was_listed), "vec_id long, label string, code string, error long")
    return coded.withColumnRenamed("vec_id", id), books


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all numbers in the codebooks, by part, entry and position, as text with commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
