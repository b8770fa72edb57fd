"""Array helpers over Arrow text columns: byte buffers, word bounds and rolling hashes.

Everything here works on one Arrow batch inside a task.  Hashes are polynomial
over 64-bit integers, so the hash of any stretch comes from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
#: One random 64-bit value per byte value.
BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
IS_SPACE = np.isin(np.arange(256), (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D))
#: A to Z to lower case, other bytes unchanged.
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)

_powers: tuple[np.ndarray, np.ndarray] = (np.empty(0, np.uint64), np.empty(0, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse modulo 2**64 for i < n (kept between calls)."""
    global _powers
    if len(_powers[0]) < n:
        made = []
        for factor in (BASE, pow(BASE, -1, 2**64)):
            steps = np.full(max(n, 1 << 16), factor, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps))
        _powers = (made[0], made[1])
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of each hash."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Rolling:
    """Hashes of any stretch of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        power, self._inverse = powers(n + 1)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes * power[:n], out=self._sums[1:])

    def every(self, length: int) -> np.ndarray:
        """Hash of the ``length`` codes from each position on."""
        h = self._sums[length:] - self._sums[:-length]
        h *= self._inverse[:len(h)]
        return mix(h)

    def at(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each stretch from ``start`` up to ``end``."""
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts end to end, and the offset of each text (one more than texts); null is empty."""
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    kind = pa.large_binary() if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else pa.large_string()
    column = column.cast(kind)
    if column.null_count:
        column = pc.fill_null(column, b"" if kind == pa.large_binary() else "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None and raw.size else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def runs(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Consecutive sequences (first, end) that together hold about ``size`` items, at least one each."""
    first, n = 0, len(offsets) - 1
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(end, n)
        first = end


def pieces(batches: Iterator[pa.RecordBatch], text: str, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices with about ``size`` bytes of ``text``, one row at least.

    Arrays over all words of a slice take many times its bytes, so their memory
    follows ``size`` instead of the rows that Spark puts into a batch.
    """
    for batch in batches:
        lengths = numbers(pc.fill_null(pc.binary_length(batch.column(text)), 0))
        for first, end in runs(np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), size):
            yield batch.slice(first, end - first)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of bytes other than white space."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~IS_SPACE[data]
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False,
          size: int = 1 << 18) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts: code, start byte, end byte, and the offset of each text's first word.

    Words never run across texts.  Texts are hashed in pieces of about ``size``
    bytes, cut at white space, so that memory does not follow the longest text.
    """
    starts, ends, codes, counts = [], [], [], np.zeros(len(offsets), np.int64)
    for first, end in runs(offsets, size):
        lo, hi = int(offsets[first]), int(offsets[end])
        part = data[lo:hi]
        s, e = word_bounds(part)
        inner = offsets[first + 1:end] - lo
        inner = inner[(inner > 0) & (inner < len(part))]
        if len(inner):  # a word that touches the next text ends there
            cut = np.unique(inner[~IS_SPACE[part[inner]] & ~IS_SPACE[part[inner - 1]]])
            s, e = np.sort(np.concatenate([s, cut])), np.sort(np.concatenate([e, cut]))
        counts[first + 1:end + 1] = np.searchsorted(s, offsets[first + 1:end + 1] - lo) - np.searchsorted(s, offsets[first:end] - lo)
        k = 0
        while k < len(s):  # one round for all but very long texts
            till = max(k + 1, int(np.searchsorted(e, s[k] + 4 * size, "right")))
            a, b = int(s[k]), int(e[till - 1])
            symbols = part[a:b]
            rolling = Rolling(BYTE_CODES[LOWER[symbols] if lower else symbols])
            codes.append(rolling.at(s[k:till] - a, e[k:till] - a))
            k = till
        starts.append(s + lo)
        ends.append(e + lo)
    join = lambda x, kind: np.concatenate(x) if x else np.empty(0, kind)
    return join(codes, np.uint64), join(starts, np.int64), join(ends, np.int64), np.cumsum(counts)


def cut_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes from each start up to its end, as one binary value each."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.Array.from_buffers(pa.large_binary(), len(starts),
                                 [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at])])


def list_column(column: pa.Array) -> tuple[np.ndarray, pa.StructArray]:
    """Row number of each element of a list<struct> column, and the elements; a null list has none."""
    flat, rows = column.flatten(), pc.fill_null(pc.list_value_length(column), 0)
    return np.repeat(np.arange(len(column)), rows.to_numpy(zero_copy_only=False)), flat


def numbers(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, size: int = 1 << 15) -> Iterator[pa.Table]:
    """Tables of at least ``size`` rows (but for the last) that never split a key; rows must be sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = numbers(batch.column(key))
        new = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and numbers(held[-1].column(key))[-1] != keys[0]:
            new = np.concatenate([[0], new])
        if len(new) and sum(b.num_rows for b in held) + new[-1] >= size:
            yield pa.Table.from_batches([*held, batch.slice(0, new[-1])])
            held = [batch.slice(new[-1])]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def copies(key: np.ndarray, body: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows with a key and a body: the first row of the same pair, and how many such rows come before."""
    order = np.lexsort((body, key))
    new = np.ones(len(order), bool)
    new[1:] = (key[order[1:]] != key[order[:-1]]) | (body[order[1:]] != body[order[:-1]])
    head = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    first, before = np.empty_like(order), np.empty_like(order)
    first[order], before[order] = order[head], np.arange(len(order)) - head
    return first, before
