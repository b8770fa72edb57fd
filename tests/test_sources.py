"""CSV staging, insert-or-ignore and grouping sets on small made-up inputs."""

import tempfile

import pytest
from pyspark.sql import functions as F

from shelfmart.operators.catalog import grouping_counts
from shelfmart.operators.merge import insert_ignore
from shelfmart.sources.raw import stage_csv
from shelfmart.sources.schemas import TAG_NAMES, RATINGS_RAW


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = f"{folder}/data.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_unescapes_quotes_and_keeps_empty_names(spark):
    # A quoted empty field is an empty name; an unquoted empty field is null.
    path = _write('tag_id,count_label\n1,"say ""hi"", ok"\n2,""\n3,\n')
    rows = {r.tag_id: r.tag_name for r in stage_csv(spark, path, TAG_NAMES).collect()}
    assert rows[1] == 'say "hi", ok'
    assert rows[2] == ""
    assert rows[3] is None


def test_csv_bad_value_fails_the_read(spark):
    path = _write("user_id,book_id,rating\n1,2,5\nx,3,4\n")
    with pytest.raises(Exception):
        stage_csv(spark, path, RATINGS_RAW).collect()


def test_insert_ignore_keeps_existing_rows(spark):
    target = spark.createDataFrame([(1, "a")], "tag_id long, tag_name string")
    source = spark.createDataFrame([(1, "z"), (2, "c"), (2, "b")], "tag_id long, tag_name string")
    out = {r.tag_id: r.tag_name for r in insert_ignore(target, source, ["tag_id"]).collect()}
    assert out == {1: "a", 2: "b"}


def test_grouping_counts_cube_and_empty(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "x string, y int")
    sets = [["x", "y"], ["x"], ["y"], []]
    got = sorted((r.level, r.x or "", r.y or 0, r.n) for r in grouping_counts(df, ["x", "y"], sets).collect())
    assert got == sorted([(0, "a", 1, 1), (0, "a", 2, 1), (0, "b", 1, 1), (1, "a", 0, 2), (1, "b", 0, 1),
                          (2, "", 1, 2), (2, "", 2, 1), (3, "", 0, 3)])
    empty = grouping_counts(df.where(F.lit(False)), ["x", "y"], sets).collect()
    assert [(r.level, r.n) for r in empty] == [(3, 0)]
