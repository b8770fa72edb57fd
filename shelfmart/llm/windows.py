"""Windows of a fixed length that occur in more than one place, found without shipping every suffix.

Every window is assigned to an anchor: the ``key`` consecutive symbols inside
it with the smallest hash.  Equal windows have equal anchors, so only windows
with the same anchor can be equal, and neighbouring windows mostly share one.
A *unit* is a run of neighbouring windows with one anchor; about one unit in
``(window - key) / 2`` symbols leaves the scan, whatever the text.
"""

from __future__ import annotations

import numpy as np

from shelfmart.llm.codes import Rolling, runs

#: Low bits of an ordering value that hold the position, so that the leftmost of equal hashes wins.
_PLACE = 20
_SEGMENT = 1 << 17


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _units_of(codes: np.ndarray, offsets: np.ndarray, window: int, key: int) -> tuple[np.ndarray, ...]:
    """Units of a few sequences: anchor hash, hash of the whole stretch, first window, last window."""
    n = len(codes) - window + 1
    if n <= 0:
        return tuple(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    change = np.zeros(len(codes) + 1, np.int32)
    long = np.diff(offsets) >= window
    np.add.at(change, offsets[:-1][long], 1)
    np.add.at(change, offsets[1:][long] - window + 1, -1)
    valid = np.cumsum(change[:n]) > 0
    rolling = Rolling(codes)
    keys = rolling.every(key)
    order = (keys >> np.uint64(_PLACE)) << np.uint64(_PLACE)
    order |= np.arange(len(order), dtype=np.uint64)
    least = _sliding_min(order, window - key + 1)[:n]
    new = np.ones(n + 1, bool)
    new[1:n] = (least[1:] != least[:-1]) | ~valid[:-1]
    first = np.flatnonzero(valid & new[:n])
    stop = np.ones(n, bool)
    stop[:-1] = new[1:n] | ~valid[1:]
    last = np.flatnonzero(valid & stop)
    anchor = (least[first] & np.uint64((1 << _PLACE) - 1)).astype(np.int64)
    return keys[anchor], rolling.at(first, last + window), first, last


def units(codes: np.ndarray, offsets: np.ndarray, window: int, key: int) -> dict[str, np.ndarray]:
    """Units of all sequences as columns ``sequence, key, body, start, more``.

    ``start`` is the first window's place in its sequence and ``more`` the
    number of further windows.  Sequences shorter than ``window`` have none;
    very long ones are read in overlapping segments.
    """
    found: list[tuple[np.ndarray, ...]] = []
    for first, end in runs(offsets, _SEGMENT):
        lo, hi = int(offsets[first]), int(offsets[end])
        for a in range(lo, max(lo + 1, hi - window + 1), 4 * _SEGMENT) if end == first + 1 else (lo,):
            b = min(hi, a + 4 * _SEGMENT + window - 1) if end == first + 1 else hi
            own = offsets[first:end + 1] - a if end > first + 1 else np.array([0, b - a])
            key_hash, body, start, last = _units_of(codes[a:b], own, window, key)
            sequence = first + np.searchsorted(own, start, "right") - 1 if end > first + 1 else np.full(len(start), first)
            found.append((sequence, key_hash, body, start + a - offsets[sequence], last - start))
    names = ("sequence", "key", "body", "start", "more")
    return {k: np.concatenate([f[i] for f in found]) if found else np.empty(0, np.int64) for i, k in enumerate(names)}


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of intervals as sorted intervals that do not touch."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > reach[:-1]
    at = np.flatnonzero(new)
    return starts[at], reach[np.append(at[1:] - 1, len(starts) - 1)]
