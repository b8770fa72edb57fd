"""Removal of repeated strings and passages against plain searches over all windows."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfmart.llm import automata, codes, suffixes, windows


def _texts(seed: int) -> list[str | None]:
    """Made-up texts: shared passages, copies, one repeated word, odd characters, empty and null."""
    rng = random.Random(seed)
    vocabulary = ["a", "bé", "cat", "dog,", "Ünd", "x y", "z"]
    sentence = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared = [sentence(30) for _ in range(3)]
    texts = [rng.choice(["", sentence(9) + " "]) + rng.choice(shared)[rng.randrange(20):] + "\t" + sentence(rng.randrange(15)) for _ in range(30)]
    return [*texts, texts[0], texts[0], "la " * 60, "la " * 45, "", None, "  \n ", sentence(500)]


def _bytes_left(texts, window):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + window] for t in raw for i in range(len(t) - window + 1))
    out = []
    for t in raw:
        gone = set()
        for i in range(len(t) - window + 1):
            if seen[t[i:i + window]] > 1:
                gone.update(range(i, i + window))
        out.append((bytes(b for i, b in enumerate(t) if i not in gone), sum(i in gone and i - 1 not in gone for i in range(len(t)))))
    return out


def _words_left(texts, window):
    words, seen = [(t or "").encode().split() for t in texts], {}
    for i, own in enumerate(words):
        for p in range(len(own) - window + 1):
            seen.setdefault(tuple(own[p:p + window]), i)
    out = []
    for i, own in enumerate(words):
        gone = {q for p in range(len(own) - window + 1) if seen[tuple(own[p:p + window])] < i for q in range(p, p + window)}
        out.append((b" ".join(w for q, w in enumerate(own) if q not in gone).decode(), len(own), len(gone)))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_bytes_equal_a_search_over_all_strings(spark, seed):
    texts = _texts(seed)
    docs = spark.createDataFrame([(i, t, "old", None) for i, t in enumerate(texts)], "doc_id long, text string, kept string, place int").repartition(5)
    got = {r["doc_id"]: (bytes(r["kept"]), len(r["removed"])) for r in suffixes.remove_repeated_bytes(docs, window=40, key=20).collect()}
    assert got == dict(enumerate(_bytes_left(texts, 40)))


@pytest.mark.parametrize("seed", [1, 2])
def test_seen_passages_equal_a_search_over_all_windows(spark, seed):
    texts = _texts(seed)
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_words int").repartition(5)
    got = {r["doc_id"]: (r["kept"], r["n_words"], r["n_removed"]) for r in automata.remove_seen_passages(docs, window=10, key=5).collect()}
    assert got == dict(enumerate(_words_left(texts, 10)))


def test_empty_tables_stay_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert suffixes.remove_repeated_bytes(docs).count() == 0
    assert automata.remove_seen_passages(docs).count() == 0


def test_repeated_rows_count_as_two_places(spark):
    docs = spark.createDataFrame([(1, "abcdefgh" * 5), (1, "abcdefgh" * 5), (2, "zyx")], "doc_id long, text string")
    assert sorted(bytes(r["kept"]) for r in suffixes.remove_repeated_bytes(docs, window=30, key=10).collect()) == [b"", b"", b"zyx"]


def test_automaton_finds_the_longest_matches():
    rng = random.Random(5)
    for _ in range(50):
        known = [[rng.randrange(3) for _ in range(rng.randrange(12))] for _ in range(3)]
        automaton = automata.SuffixAutomaton()
        for sequence in known:
            automaton.add(sequence)
        asked = [rng.randrange(3) for _ in range(15)]
        holds = lambda part: any(k[i:i + len(part)] == part for k in known for i in range(len(k) - len(part) + 1))
        assert automaton.matching(asked) == [max(n for n in range(p + 2) if n == 0 or holds(asked[p + 1 - n:p + 1])) for p in range(len(asked))]


def test_units_cover_every_window_once():
    rng = random.Random(3)
    texts = [bytes(rng.choice(b"ab c") for _ in range(rng.randrange(60))) for _ in range(50)]
    data, offsets = codes.utf8(pa.array(texts, pa.binary()))
    found = windows.units(codes.BYTE_CODES[data], offsets, 10, 5)
    covered = [(s, p) for s, a, m in zip(found["sequence"], found["start"], found["more"]) for p in range(a, a + m + 1)]
    assert sorted(covered) == [(i, p) for i, t in enumerate(texts) for p in range(len(t) - 9)]


def test_very_long_texts_are_read_in_segments():
    codes_ = np.random.default_rng(1).integers(0, 2**62, 700_000).astype(np.uint64)
    found = windows.units(codes_, np.array([0, len(codes_)]), 50, 25)
    assert int((found["more"] + 1).sum()) == len(codes_) - 49
