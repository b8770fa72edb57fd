"""One job per operator over the tables of a folder: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.llm import (
    automata, decontamination, groups, hosts, languages, neighbours, packing, pages, quality, quantize, simhash, suffixes,
)
from shelfmart.session import Scratch

#: Verdicts by host and path prefix, for hosts and all their subdomains.
URL_RULES: list[hosts.Rule] = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary() -> str:
    """Token ranks of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as tokens, packed into as few sequences of 2048 tokens as best fit finds."""
    return packing.pack(packing.token_pieces(_table(spark, folder, "documents"), vocabulary()))


def repeated_bytes_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document when repeated 200-byte strings are removed."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return suffixes.remove_repeated_bytes(docs).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def seen_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document when 50-word passages of earlier documents are removed."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return automata.remove_seen_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the item and the place."""
    return decontamination.benchmark_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return quality.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def judged_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, matching rule and verdict of every page's URL."""
    judged = hosts.judge_urls(_table(spark, folder, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth of them is held out of learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = languages.identify_languages(_table(spark, folder, "documents"), held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of every page."""
    return pages.extract_main_text(_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def compressed_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-part code and error of every vector, with the total error of its label and the codebooks' digest."""
    coded, books = quantize.compress(_table(spark, folder, "embeddings"))
    coded = Scratch(spark, "compressed").save(coded.withColumn("label", F.coalesce(F.concat(F.lit("="), "label"), F.lit(""))), "codes", rotate=False)
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    return groups.with_groups(coded, labels, "label", "n", F.col("vec_id")).select(
        "vec_id", "code", "error", "label_error", F.lit(quantize.books_digest(books)).alias("codebooks_sha256"))
