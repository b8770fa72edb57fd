"""Vector compression against a plain integer k-means, on made-up vectors."""

import numpy as np
import pytest

from shelfmart.llm import groups, jobs, quantize

SCHEMA = "vec_id long, embedding array<float>, label int"


def _plain(rows, parts=8, entries=16, rounds=6):
    """(code, error) by id and the codebooks, every distance computed."""
    rows = sorted((i, np.floor(np.array(v, float) * 4096).astype(np.int64)) for i, v, _ in rows
                  if v is not None and None not in v and np.isfinite(v).all())
    x = np.array([v for _, v in rows]).reshape(len(rows), parts, -1)
    books = x[:entries].swapaxes(0, 1).copy()
    distance = lambda: ((x[:, :, None] - books[None]) ** 2).sum(3)
    for _ in range(rounds):
        code = distance().argmin(2)
        for p in range(parts):
            for e in set(code[:, p]):
                own = x[code[:, p] == e, p]
                books[p, e] = own.sum(0) // len(own)
    code, error = distance().argmin(2), distance().min(2).sum(1)
    return {i: (bytes(c.tolist()).hex(), int(e)) for (i, _), c, e in zip(rows, code, error, strict=True)}, books


@pytest.mark.parametrize("n", [3, 17, 900])
def test_codes_equal_plain_k_means(spark, tmp_path, n):
    rng = np.random.default_rng(n)
    vectors = rng.normal(size=(12, 32))[rng.integers(0, 12, n)] * 0.2 + rng.normal(size=(n, 32)) * 0.1
    vectors = np.round(vectors, 2)  # many ties
    vectors[n // 2:n // 2 + n // 4] = vectors[0]
    rows = [(i * 3 - 7, v.astype(np.float32).tolist(), None if i % 3 == 0 else int(i % 5 == 0)) for i, v in enumerate(vectors)]
    rows += [(5000, None, 1), (5001, [float("nan")] * 32, 1), (5002, [None] + [0.5] * 31, 1), (5003, [float("-inf")] * 32, None)]
    want, books = _plain(rows)
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = jobs.compressed_vectors_job(spark, str(tmp_path)).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got} == want and len(got) == n
    assert {r["codebooks_sha256"] for r in got} == {quantize.books_digest(books)}
    label = {i: k for i, _, k in rows}
    for r in got:
        assert r["label_error"] == sum(e for i, (_, e) in want.items() if label[i] == label[r["vec_id"]])


def test_no_usable_vector_gives_an_empty_result(spark, tmp_path):
    spark.createDataFrame([(1, None, 1), (2, [], 1)], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.compressed_vectors_job(spark, str(tmp_path)).count() == 0


def test_bounds_leave_most_distances_out():
    rng = np.random.default_rng(1)
    book = rng.integers(-4096, 4096, (16, 8))
    x = book[rng.integers(0, 16, 2000)] + rng.integers(-200, 200, (2000, 8))
    bounds = quantize.Bounds.exact(x, book, 4)
    new = book + rng.integers(-20, 20, book.shape)
    bounds.moved(np.sqrt(((new - book) ** 2).sum(1)))
    assert (bounds.settle(x, new) == 0).mean() > 0.9
    assert (bounds.near[:, 0] == ((x[:, None] - new[None]) ** 2).sum(2).argmin(1)).all()


def test_rows_find_their_groups_whether_frequent_or_not(spark, monkeypatch):
    monkeypatch.setattr(groups, "FREQUENT", 3)
    keys = ["a"] * 50 + ["b"] * 2 + ["c"] + ["", "none"]
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "i long, k string")
    sizes = spark.createDataFrame([("a", 50, "A"), ("b", 2, "B"), ("c", 1, None), ("", 1, "E")], "k string, n long, v string")
    got = {(r["i"], r["v"]) for r in groups.with_groups(rows, sizes, "k", "n", rows["i"]).collect()}
    assert got == {(i, {"a": "A", "b": "B", "": "E"}.get(k)) for i, k in enumerate(keys)}
