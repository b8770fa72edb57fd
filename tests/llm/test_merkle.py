"""The dataset manifest against a plain build of its trees, on made-up rows."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmart.llm import merkle

SCHEMA = "doc_id long, lang string, text string, leaf string, found string"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([_digest("".join(levels[-1][i:i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


def _path(levels, at):
    path = []
    for level in levels[:-1]:
        path.append(level[at ^ 1] if at ^ 1 < len(level) else "")
        at //= 2
    return path


def _expected(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[3])):
        groups[row[1]].append(row)
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _levels([r[3] for r in groups[g]]) for g in langs}
    above = _levels([trees[g][-1][0] for g in langs])
    for place, g in enumerate(langs):
        for at, (doc_id, _, _, leaf, found) in enumerate(groups[g]):
            lower, upper = _path(trees[g], at), _path(above, place)
            folded = merkle.fold(merkle.fold(found, at, lower), place, upper)
            yield doc_id, leaf, trees[g][-1][0], above[-1][0], _digest("".join(lower + upper)), folded, leaf == found


@pytest.mark.parametrize("levels", [2, 12])
def test_proofs_equal_a_plain_build(spark, monkeypatch, levels):
    # Small chunks make trees of several rounds from few rows; the tasks get them with the functions.
    monkeypatch.setattr(merkle, "LEVELS", levels)
    if levels == 2:
        monkeypatch.setattr(merkle, "_fold_chunks", _with_levels(levels))
    draw = random.Random(3)
    sizes = {"de": 77, "en": 64, None: 5, "": 1, "é": 2, "fr": 17}
    rows = [(i, lang) for lang, n in sizes.items() for i in draw.sample(range(1000), n)]
    rows += [(None, "de"), (None, "de"), rows[0], rows[0]]
    rows = [(i, lang, "x", _digest(f"{i} {lang}"), _digest(f"{i} {lang}" + "!" * (k % 7 == 0))) for k, (i, lang) in enumerate(rows)]
    got = merkle.prove(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(_expected(rows), key=str)


def _with_levels(levels):
    build = merkle._fold_chunks

    def patched(level, every):
        scan = build(level, every)

        def run(batches):
            merkle.LEVELS = levels
            yield from scan(batches)

        return run

    return patched


def test_missing_nodes_are_the_fewest_that_give_the_root():
    draw = random.Random(5)
    for size in (1, 2, 7, 16, 33):
        levels = _levels([_digest(str(i)) for i in range(size)])
        for _ in range(20):
            at = np.array(draw.sample(range(size), draw.randint(1, size)))
            missing = merkle.missing_nodes(at, size)
            known = {(0, int(i)) for i in at} | set(missing)
            for level in range(len(levels) - 1):
                for i in range(0, len(levels[level]), 2):
                    pair = {(level, j) for j in (i, i + 1) if j < len(levels[level])}
                    if pair <= known:
                        assert not (level + 1, i // 2) in missing
                        known.add((level + 1, i // 2))
            assert (len(levels) - 1, 0) in known
            # Each fetched node covers no leaf that is at hand.
            assert not any(int(i) >> level == j for level, j in missing for i in at)


def test_empty_table_and_value_codes(spark):
    assert merkle.prove(spark.createDataFrame([], SCHEMA)).count() == 0
    row = spark.range(1).select(merkle.row_digest(F.lit(12), F.lit(None).cast("string"), F.lit("é"), F.lit(""))).first()[0]
    assert row == _digest("2:12-2:é0:")
