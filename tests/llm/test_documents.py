"""Near-duplicates, packing, quality, languages and decontamination on small made-up rows."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfmart.llm import decontamination, languages, packing, quality, simhash
from shelfmart.operators.graph import connected_components

WORDS = "river stone market letter window garden summer winter paper silver music doctor yellow forest engine harbour".split()


def _sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(values: np.ndarray, distance: int) -> list[int]:
    near, label = np.bitwise_count(values[:, None] ^ values[None]) <= distance, np.arange(len(values))
    while True:
        best = np.where(near, label[None], len(values)).min(1)
        if (best == label).all():
            return label.tolist()
        label = best


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    texts = [None, "", " \t", "One two", "one  TWO", "É É É É É"]
    for _ in range(12):
        words = _sentence(rng, 150).split()
        texts += [" ".join(words), " ".join(words), " ".join([*words[:70], "other", *words[71:]])]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    prints = [_fingerprint(t) for t in texts]
    assert got == {i: (p, c) for i, (p, c) in enumerate(zip(prints, _components(np.array(prints, np.uint64), 4)))}


def test_groups_are_found_once_and_never_broadcast(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "a b c d e"), (3, "v w x y z")], "doc_id long, text string")
    found = simhash.near_duplicates(docs)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan
    assert plan.count("Scan parquet") == 2  # fingerprints and their groups, both written before
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {1: 1, 2: 1, 3: 3}


def test_dense_groups_of_fingerprints_lose_no_link(spark):
    rng = random.Random(2)
    values = sorted({c ^ sum({1 << rng.randrange(62) for _ in range(rng.randrange(5))}) for c in (5, 2**61) for _ in range(250)})
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    got = {r["node"]: r["component"] for r in connected_components(prints.select(F.col("fingerprint").alias("node")), simhash.close_links(prints, 4)).collect()}
    assert got == {v: values[c] for v, c in zip(values, _components(np.array(values), 4))}


def _best_fit(lengths: list[int], capacity: int) -> list[int]:
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= length]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else capacity) - length)
    return sorted(rooms)


def test_plan_equals_best_fit_one_piece_at_a_time():
    rng = random.Random(0)
    for _ in range(200):
        capacity = rng.choice([5, 16, 33, 100])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randrange(200))]
        used = Counter()
        for length, _, pieces, each, sequence, _ in packing.best_fit_plan(Counter(lengths), capacity):
            for k in range(pieces):
                used[sequence + k // each] += length
        assert sorted(capacity - u for u in used.values()) == _best_fit(lengths, capacity)


def test_pieces_hold_the_vocabularys_ids_and_fill_sequences_without_gaps(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rng = random.Random(4)
    texts = [None, "", "a <|endoftext|> b", "<|endoftext|><|endoftext|>\n x  <|endoftext|>", "Ünïcode 中文  \n\n x", "a" + " \n" * 1_000_000 + "b", *(_sentence(rng, rng.randrange(60)) for _ in range(40))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = packing.pack(packing.token_pieces(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), capacity=64), 64).toPandas()
    for i, own in rows.sort_values("piece").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 0], "<u4")
        assert own["length"].sum() == len(ids) and (own["length"].iloc[1:] == 64).all()
        assert [zlib.crc32(ids[a:a + n]) for a, n in zip(own["start"], own["length"])] == own["ids_crc32"].tolist()
    assert set(rows["doc_id"]) == set(range(len(texts)))
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 64


def test_quality_rules_separate_held_out_documents(spark):
    """Made-up good prose and junk of symbols, capitals and stuttering."""
    rng, docs, labels = random.Random(6), [], []
    for i in range(400):
        text = _sentence(rng, 60) + "."
        if i % 4 == 0:
            text = rng.choice([text.upper() + "!!", text.replace(" ", "*** "), "la " * 70])
        docs.append((i, text))
        labels.append((i, int(i % 4 != 0)))
    docs += [(900, None), (901, "")]
    labels += [(902, 1), (1, None)]
    scores = quality.quality_scores(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert len(scores) == len(docs) and all(0 <= r["score"] <= 1 for r in scores)
    held = [r for r in scores if r["held_out"] and r["doc_id"] < 400]
    assert sum(r["predicted"] == (r["doc_id"] % 4 != 0) for r in held) >= 0.95 * len(held) > 0


def test_quality_without_labels_keeps_everything(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert [r["predicted"] for r in quality.quality_scores(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()] == [1]


def test_languages_of_mixed_texts(spark):
    english = "the weather was good and they went with the children to the sea "
    german = "das wetter war schön und sie gingen mit den kindern an das meer "
    greek = "ο καιρός ήταν καλός και πήγαν με τα παιδιά στη θάλασσα "
    rows = [(1, english * 3, "en"), (2, german * 3, "de"), (3, greek * 3, "el"), (4, english + german * 3, None), (5, None, "en"),
            (6, "123 !", None), (7, greek, None), (8, "", None)]
    found = {r["doc_id"]: r for r in languages.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert [found[i]["lang_pred"] for i in range(1, 9)] == ["en", "de", "el", "de", "und", "und", "el", "und"]
    assert [s["lang"] for s in found[4]["spans"]] == ["en", "de"] and found[4]["spans"][1]["start"] == len(english)


def test_labels_equal_the_best_of_all_labellings():
    rng = np.random.default_rng(1)
    scores, first = rng.normal(size=(11, 2)), np.array([0, 5, 5, 11])
    got = languages.label_words(scores, first, 0.7)
    for a, b in ((0, 5), (5, 11)):
        value = lambda way: sum(scores[a + i, x] for i, x in enumerate(way)) - 0.7 * sum(x != y for x, y in zip(way, way[1:]))
        assert tuple(got[a:b]) == max((tuple(n >> i & 1 for i in range(b - a)) for n in range(1 << (b - a))), key=value)


@pytest.mark.parametrize("swapped", [(), (4,), (6, 13)])
def test_overlaps_survive_substituted_words(spark, swapped):
    rng = random.Random(8)
    item = _sentence(rng, 20).split()
    copy = ["other" if i in swapped else w for i, w in enumerate(item)]
    docs = [(1, _sentence(rng, 30) + ". " + " ".join(copy).upper() + ", " + _sentence(rng, 5)), (2, _sentence(rng, 80)), (3, None), (4, "")]
    found = decontamination.benchmark_overlaps(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(7, " ".join(item)), (8, None), (None, "x")], "item_id long, text string")).collect()
    assert [(r["doc_id"], r["item_id"], r["start"], r["matched"]) for r in found] == [(1, 7, 30, 20 - len(swapped))]


def test_overlaps_with_a_part_of_a_long_item(spark):
    rng = random.Random(9)
    item, other = _sentence(rng, 59).split(), _sentence(rng, 39).split()
    docs = [(1, " ".join([*_sentence(rng, 10).split(), *item[20:45], *_sentence(rng, 10).split()])),
            (2, " ".join([*other[:13], "added", *other[13:26], "added", *other[26:]])),
            (3, " ".join([*item[:15], *_sentence(rng, 20).split(), *item[35:]])),
            (4, " ".join([*_sentence(rng, 10).split(), *item[20:32], *_sentence(rng, 10).split()]))]
    found = decontamination.benchmark_overlaps(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other))], "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"], r["start"], r["matched"]) for r in found) == [
        (1, 7, 10, 25), (2, 8, 0, 13), (2, 8, 14, 13), (2, 8, 28, 13), (3, 7, 0, 15), (3, 7, 35, 24)]


def test_short_items_match_as_a_whole(spark):
    docs = [(1, "So what is the tallest tower, they asked"), (2, "What is the tall tower"), (3, "tower"), (4, "Zanzibar!")]
    items = [(7, "What is the tallest tower?"), (8, "zanzibar"), (9, ""), (10, "one two three four five six seven")]
    found = decontamination.benchmark_overlaps(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"], r["start"], r["end"], r["share"]) for r in found) == [(1, 7, 1, 6, 1.0), (4, 8, 0, 1, 1.0)]
