"""Text quality by a sparse ensemble of rules over document statistics.

Decision trees grown on labelled documents supply the rules (each path is a
conjunction of thresholds), a lasso logistic regression keeps the few that
matter, and the result is one Spark column expression over the statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.llm import codes
from shelfmart.session import Scratch

#: Shares are of bytes unless named otherwise; ``log_words`` is the logarithm of one more than the number of words.
STATISTICS = ("log_words", "word_length", "upper", "digits", "symbols", "stops", "spaces", "longest_word",
              "repeated_words", "stutter", "repeated_lines", "symbol_words", "lines_per_word")
_KIND = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "symbols": b"#$%&*+/<=>@[\\]^_`{|}~!?", "stops": b".,;:",
         "spaces": b" \t\r\n\v\f"}
_MASKS = {k: np.isin(np.arange(256), list(v)) for k, v in _KIND.items()}

Rule = tuple[tuple[str, str, float], ...]


def _repeated(owner: np.ndarray, code: np.ndarray, n: int) -> np.ndarray:
    """Per text, the share of its items that equal an earlier one."""
    both = np.sort(codes.mix(code ^ (owner.astype(np.uint64) * np.uint64(codes.BASE))) >> np.uint64(24) | (owner.astype(np.uint64) << np.uint64(40)))
    again = (both[1:][both[1:] == both[:-1]] >> np.uint64(40)).astype(np.int64)
    return np.bincount(again, minlength=n) / np.maximum(1, np.bincount(owner, minlength=n))


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in codes.pieces(batches, "_text"):
        data, offsets = codes.utf8(batch.column("_text"))
        n, size = batch.num_rows, np.maximum(1, np.diff(offsets))
        code, start, end, first = codes.words(data, offsets)
        words = np.diff(first)
        owner = np.repeat(np.arange(n), words)
        length = end - start
        per_word = lambda values: np.bincount(owner, values, n) / np.maximum(1, words)
        longest = np.zeros(n)
        np.maximum.at(longest, owner, length)

        def share(kind: str) -> np.ndarray:
            places = np.flatnonzero(_MASKS[kind][data])
            return np.diff(np.searchsorted(places, offsets)) / size

        breaks = np.union1d(np.flatnonzero(data == 10) + 1, offsets[:-1][np.diff(offsets) > 0]).astype(np.int64)
        line = np.searchsorted(start, np.append(breaks, len(data)))  # first word of each line
        sums = np.concatenate([[0], np.cumsum(code * (2 * (np.arange(len(code)) - line[np.searchsorted(line, np.arange(len(code)), "right") - 1]).astype(np.uint64) + np.uint64(1)))]).astype(np.uint64)
        full = np.flatnonzero(line[1:] > line[:-1])
        of = np.searchsorted(offsets, breaks[full], "right") - 1
        stats = {
            "log_words": np.log1p(words), "word_length": per_word(length), **{k: share(k) for k in _KIND},
            "longest_word": np.log1p(longest), "repeated_words": _repeated(owner, code, n),
            "stutter": np.bincount(owner[1:][(code[1:] == code[:-1]) & (owner[1:] == owner[:-1])], minlength=n) / np.maximum(1, words),
            "repeated_lines": _repeated(of, sums[line[full + 1]] - sums[line[full]], n),
            "symbol_words": per_word(_MASKS["symbols"][data[end - 1]] if len(end) else length),
            "lines_per_word": np.bincount(of, minlength=n) / np.maximum(1, words)}
        yield pa.RecordBatch.from_arrays(
            [*(c for name, c in zip(batch.schema.names, batch.columns, strict=True) if name != "_text"),
             *(pa.array(stats[k].astype(np.float64)) for k in STATISTICS)],
            names=[*(name for name in batch.schema.names if name != "_text"), *STATISTICS])


def text_statistics(docs: DataFrame, id: str = "doc_id", text: str = "text", also: Sequence[str] = ()) -> DataFrame:
    """``id``, the columns ``also`` and the ``STATISTICS`` of each whole text; a null text counts as empty."""
    types = dict(docs.dtypes)
    return (docs.select(F.col(id).cast("long").alias("_id"), *also, F.col(text).alias("_text"))
            .mapInArrow(_statistics, "_id long, " + "".join(f"{c} {types[c]}, " for c in also) + ", ".join(f"{k} double" for k in STATISTICS)).withColumnRenamed("_id", id))


def tree_rules(description: str) -> list[Rule]:
    """Every path from a root to a node below it, from Spark's description of a tree ensemble."""
    rules, path = [], []
    for depth, feature, sign, value in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.Ee]+)\)$", description, re.M):
        path = [*(p for p in path if p[0] < len(depth)), (len(depth), (STATISTICS[int(feature)], sign, float(value)))]
        rules.append(tuple(step for _, step in path))
    return list(dict.fromkeys(rules))


def holds(rule: Rule) -> Column:
    """1.0 where all of a rule's thresholds are met, else 0.0."""
    met = F.lit(True)
    for name, sign, value in rule:
        met = met & (F.col(name) <= value if sign == "<=" else F.col(name) > value)
    return met.cast("double")


def fit_rules(labelled: DataFrame, label: str = "quality", trees: int = 8, depth: int = 3,
              lasso: float = 0.0005, seed: int = 7) -> Column:
    """Learn the score column, the probability of label 1, from rows with ``STATISTICS`` and ``label``.

    Rows whose label is neither 0 nor 1 are ignored.  With rows of one label
    only, every score is that label; without rows it is 1.
    """
    rows = labelled.filter(F.col(label).isin(0, 1)).select(F.col(label).cast("double").alias("label"), *STATISTICS)
    rows = Scratch(labelled.sparkSession, "quality").save(rows, "labelled")
    seen = [r["label"] for r in rows.select("label").distinct().collect()]
    if len(seen) < 2:
        return F.lit(seen[0] if seen else 1.0)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird")
    grown = forest.fit(VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows))
    rules = tree_rules(grown.toDebugString)
    active = rows.select("label", *(holds(rule).alias(f"rule{i}") for i, rule in enumerate(rules)))
    active = VectorAssembler(inputCols=[f"rule{i}" for i in range(len(rules))], outputCol="features").transform(active)
    model = LogisticRegression(elasticNetParam=1.0, regParam=lasso, standardization=False, maxIter=50).fit(active)
    total = F.lit(float(model.intercept))
    for rule, weight in zip(rules, model.coefficients, strict=True):
        if weight:
            total = total + holds(rule) * float(weight)
    return 1 / (1 + F.exp(-total))


def quality_scores(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
                   label: str = "quality", threshold: float = 0.7, also: Sequence[str] = ()) -> DataFrame:
    """Return ``id, held_out, score, predicted`` and the columns ``also`` for every row of ``docs``.

    A quarter of the ids, by their checksum, is held out of learning.
    ``predicted`` is 1 from ``threshold`` on.  Empty and null texts are scored
    by their statistics, which are zero; labels without a document, or with
    another value than 0 and 1, teach nothing.
    """
    held_out = F.crc32(F.col(id).cast("string")) % 4 == 2
    stats = Scratch(docs.sparkSession, "quality").save(text_statistics(docs, id, text, also), "statistics")
    known = labels.select(F.col(id), F.col(label).alias("_label")).filter(~held_out)
    score = fit_rules(stats.join(known, id), "_label")
    return (stats.withColumn("score", score)
            .select(id, F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), *also))
