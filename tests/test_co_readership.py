"""Neighbours of books by shared readers: equal to counting every pair, with fewer pairs made."""

import random
from collections import Counter
from itertools import combinations

import pytest

from shelfmart.operators import affinity


def _made_up_ratings(seed: int) -> list[tuple[int | None, int | None]]:
    """Ratings invented for the test: favourites, a long tail, and three readers of nearly every book."""
    rng = random.Random(seed)
    rows = {(u, b) for u in range(300) for b in range(6) if rng.random() < 0.4}
    rows |= {(u, 6 + int(rng.paretovariate(0.7)) % 60) for u in range(300) for _ in range(5)}
    rows |= {(u, b) for u in (900, 901, 902) for b in range(66) if rng.random() < 0.9}
    return [*sorted(rows), (None, 3), (7, None), (None, None), (5000, 4000)]


def _every_pair(rows) -> tuple[dict[int, list[tuple[int, int]]], int]:
    """For each book its neighbours as (other book, shared readers), best first; and the number of pairs made."""
    read: dict[int, set[int]] = {}
    for user, book in rows:
        if user is not None and book is not None:
            read.setdefault(user, set()).add(book)
    shared = Counter(pair for books in read.values() for pair in combinations(sorted(books), 2))
    near: dict[int, list[tuple[int, int]]] = {}
    for (a, b), n in shared.items():
        near.setdefault(a, []).append((b, n))
        near.setdefault(b, []).append((a, n))
    return {book: sorted(o, key=lambda x: (-x[1], x[0])) for book, o in near.items()}, sum(shared.values())


@pytest.mark.parametrize("k, heads, most", [(3, 4, 256), (10, 40, 256), (2, 6, 5), (5, 1, 256)])
def test_neighbours_equal_those_of_a_full_count(spark, k, heads, most):
    rows = _made_up_ratings(k)
    near, _ = _every_pair(rows)
    found = affinity.co_readership_top_k(spark.createDataFrame(rows, "user_id long, book_id long"), k, heads, most)
    got = {(r.book_id, r.rank): (r.other_book_id, r.shared_users) for r in found.collect()}
    assert got == {(book, i + 1): other for book, others in near.items() for i, other in enumerate(others[:k])}


def test_no_ratings_have_no_neighbours(spark):
    assert affinity.co_readership_top_k(spark.createDataFrame([], "user_id long, book_id long")).isEmpty()


@pytest.mark.parametrize("block_items", [8, 2048])
def test_busy_readers_make_no_pairs_of_books_that_leave_them_out(spark, block_items):
    rows = [r for r in _made_up_ratings(1) if None not in r]
    rated = spark.createDataFrame(rows, "user_id long, book_id long")
    bounds = rated.select("book_id").distinct().selectExpr("book_id", "7 AS bound")
    flagged = affinity.leave_out_busy_readers(rated, bounds)
    out = {(r.user_id, r.book_id) for r in flagged.where("left_out").collect()}
    readers = Counter(b for _, b in rows)
    assert Counter(b for _, b in out) == {b: min(4, n) for b, n in readers.items()}

    pairs = affinity.co_pairs(flagged, "user_id", "book_id", "a", "b", block_items, skip="left_out")
    got = {(r.a, r.b): r.n for r in pairs.collect()}
    read: dict[int, list[int]] = {}
    for user, book in sorted(rows):
        read.setdefault(user, []).append(book)
    assert got == Counter((a, b) for u, books in read.items() for a, b in combinations(books, 2)
                          if not {(u, a), (u, b)} <= out)
    assert sum(got.values()) < 0.6 * _every_pair(rows)[1]
