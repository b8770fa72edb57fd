"""Language identification of whole texts, mixed ones included.

Letter trigrams are counted per language over the labelled documents.  For each
word its script narrows the candidate languages and the counts score them; a
Viterbi pass with a penalty for every switch then labels spans of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.llm import codes

#: Trigrams are hashed to this many counters per language, which bounds the model.
SLOTS = 1 << 16
#: First code points of script ranges, in order, and the script that starts there (0: no letters of note).
SCRIPT_STARTS = (0x0000, 0x0370, 0x0400, 0x0530, 0x0590, 0x0600, 0x0780, 0x0900, 0x0980, 0x0B80, 0x0C00, 0x0E00, 0x0E80,
                 0x10A0, 0x1100, 0x1200, 0x1E00, 0x1F00, 0x2000, 0x3040, 0x3100, 0x3400, 0xA000, 0xAC00, 0xD7B0, 0xF900, 0xFB00)
SCRIPTS = (1, 2, 3, 4, 5, 6, 0, 7, 8, 9, 0, 10, 0, 11, 12, 13, 1, 2, 0, 14, 0, 15, 0, 12, 0, 15, 0)
N_SCRIPTS = 16


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Whether each code point is a letter, and its lower case."""
    every = [chr(c) for c in range(0x110000)]
    lower = [c.lower() for c in every]
    return np.array([c.isalpha() for c in every]), np.array([ord(low) if len(low) == 1 else ord(c) for c, low in zip(every, lower, strict=True)], np.uint32)


def _word_features(data: np.ndarray, offsets: np.ndarray):
    """Trigram slot of every letter, first letter of every word, its script, text and place in characters."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    firsts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]  # each text's first character
    is_letter, lower = _letters()
    inside = np.zeros(len(points) + 2, bool)
    inside[1:-1] = is_letter[points]
    low = np.zeros(len(points) + 2, np.uint64)
    low[1:-1] = np.where(inside[1:-1], lower[points], 0)
    place = np.flatnonzero(inside)
    new = ~inside[place - 1]
    new |= np.isin(place - 1, firsts)
    last = np.append(new[1:], True)
    before, after = np.where(new, np.uint64(0), low[place - 1]), np.where(last, np.uint64(0), low[np.minimum(place + 1, len(low) - 1)])
    slots = codes.mix((before * np.uint64(0x110000) + low[place]) * np.uint64(0x110000) + after) >> np.uint64(48)
    word = np.flatnonzero(new)
    script = np.array(SCRIPTS)[np.searchsorted(SCRIPT_STARTS, points[place[word] - 1], "right") - 1]
    start = place[word] - 1
    text = np.searchsorted(firsts, start, "right") - 1
    return slots.astype(np.int64), word, script, text, start - firsts[text], firsts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        data, offsets = codes.utf8(batch.column("_text"))
        names = batch.column("_lang").to_pylist()
        known = {name: i for i, name in enumerate(sorted(set(names)))}
        lang = np.array([known[name] for name in names], np.int64)
        for first, end in codes.runs(offsets, 1 << 21):
            slots, word, script, text, _, _ = _word_features(data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first])
            own = lang[first + text]
            letters = np.diff(np.append(word, len(slots)))
            seen = np.bincount(np.repeat(own, letters) * SLOTS + slots, minlength=len(known) * SLOTS).reshape(-1, SLOTS)
            scripts = np.bincount(own * N_SCRIPTS + script, minlength=len(known) * N_SCRIPTS).reshape(-1, N_SCRIPTS)
            for name, i in known.items():
                totals[name] = totals.get(name, 0) + np.concatenate([seen[i], scripts[i]])
    for name, counts in totals.items():
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(counts[at])], names=["lang", "slot", "n"])


def label_words(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of each word: highest total score less ``penalty`` for each switch within a text.

    ``scores`` has a row per word; ``first`` is each text's first word (and the
    end).  Texts advance side by side, one word a step.
    """
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    begin, count = first[:-1][order], count[order]
    stay = np.ones(scores.shape, bool)
    top = np.zeros(len(scores), np.int64)  # best language up to the word
    total = np.zeros((len(order), scores.shape[1]))
    live = np.searchsorted(-count, -np.arange(int(count[0]) if len(count) else 0), "left")
    for step, n in enumerate(live):
        at = begin[:n] + step
        if step:
            switched = total[:n].max(1, keepdims=True) - penalty
            stay[at] = total[:n] >= switched
            np.maximum(total[:n], switched, out=total[:n])
        total[:n] += scores[at]
        top[at] = total[:n].argmax(1)
    label = np.zeros(len(scores), np.int64)
    current = np.zeros(len(order), np.int64)
    for step in range(len(live) - 1, -1, -1):
        at = begin[:live[step]] + step
        done = count[:live[step]] == step + 1
        follow = current[:live[step]]
        nxt = np.minimum(at + 1, len(scores) - 1)
        current[:live[step]] = np.where(done | ~stay[nxt, follow], top[at], follow)
        label[at] = current[:live[step]]
    return label


def _predict(model, penalty: float):
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights, allowed = model.value
        for batch in batches:
            data, offsets = codes.utf8(batch.column("_text"))
            for first, end in codes.runs(offsets, 1 << 22):
                n = end - first
                slots, word, script, text, start, chars = _word_features(data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first])
                lang, score, spans = np.full(n, -1), np.zeros(n), pa.array([[]] * n, pa.list_(span))
                if len(word) and len(names):
                    scores = np.stack([np.add.reduceat(w[slots], word) for w in weights], 1) + allowed[script]
                    label = label_words(scores, np.searchsorted(text, np.arange(n + 1)), penalty)
                    letters = np.diff(np.append(word, len(slots)))
                    share = np.bincount(text * len(names) + label, letters, n * len(names)).reshape(n, -1)
                    lang = np.where(share.sum(1) > 0, share.argmax(1), -1)
                    score = share.max(1) / np.maximum(1, share.sum(1))
                    new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (label[1:] != label[:-1])]))
                    stop = np.append(new[1:], len(word)) - 1
                    spans = pa.ListArray.from_arrays(
                        pa.array(np.searchsorted(text[new], np.arange(n + 1)), pa.int32()),
                        pa.StructArray.from_arrays([pa.array(start[new]), pa.array(start[stop] + letters[stop]),
                                                    pa.array(np.array(names, object)[label[new]], pa.string())], fields=list(span)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_id").slice(first, n), pa.array(np.array([*names, "und"], object)[lang], pa.string()), pa.array(score), spans],
                    names=["_id", "lang_pred", "score", "spans"])

    return scan


def identify_languages(docs: DataFrame, held_out: Column | None = None, id: str = "doc_id", text: str = "text",
                       lang: str = "lang", penalty: float = 12.0) -> DataFrame:
    """Return ``id, lang_pred, score, spans`` for every row of ``docs``.

    Counts come from all rows with a ``lang`` for which ``held_out`` is not
    true.  ``lang_pred`` is the language of most letters, ``score`` its share of
    them and ``spans`` the labelled stretches in characters.  Texts that are
    null or have no letter, and all texts if no language is known, get ``und``
    with score 0 and no spans.
    """
    spark = docs.sparkSession
    known = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    if held_out is not None:
        known = known.filter(~F.coalesce(held_out, F.lit(False)))
    counts = (known.select(F.col(text).alias("_text"), F.col(lang).alias("_lang"))
              .mapInArrow(_count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
              .toPandas())  # at most a fixed number of counters per language
    names = sorted(counts["lang"].unique())
    table = np.zeros((len(names), SLOTS + N_SCRIPTS))
    table[np.searchsorted(names, counts["lang"]) if names else [], counts["slot"].to_numpy(np.int64)] = counts["n"]
    seen, scripts = table[:, :SLOTS] + 0.5, table[:, SLOTS:]
    weights = np.log(seen / seen.sum(1, keepdims=True)).astype(np.float32)
    used = scripts >= 0.01 * np.maximum(1, scripts.sum(1, keepdims=True))
    allowed = np.where(used | ~used.any(0), 0.0, -50.0).T
    model = spark.sparkContext.broadcast((names, weights, allowed))
    return (docs.select(F.col(id).cast("long").alias("_id"), F.col(text).alias("_text"))
            .mapInArrow(_predict(model, penalty), "_id long, lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>")
            .withColumnRenamed("_id", id))
