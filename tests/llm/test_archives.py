"""ARC files made up for the tests, converted to WARC and read back."""

import gzip

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfmart.llm import archives

FIELDS = {1: b"", 2: b" 200 - - 0 x.arc"}


def _arc(path, version, records):
    """An archive of (url, date, block) records; odd line ends between them are legal."""
    about = b"%d 0 Test\nany field names\n" % version
    data = b"filedesc://x.arc 0.0.0.0 19990101 text/plain%s %d\n%s\n" % (FIELDS[version], len(about), about)
    for url, date, block in records:
        data += b"%s 192.0.2.7 %s text/html%s %d\n%s\n" % (url, date, FIELDS[version], len(block), block)
    path.mkdir(exist_ok=True)
    (path / f"v{version}.arc.gz").write_bytes(gzip.compress(data))


HTTP = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"
TRICKY = b"WARC/1.1\r\nWARC-Type: response\r\n\r\n\n\r\n\r\n\xff\x00 http://x 1 2 3 4\n"


def test_every_payload_comes_back_unchanged(spark, tmp_path):
    _arc(tmp_path / "arc", 1, [(b"http://a/ b", b"1999", HTTP + TRICKY), (b"http://b", b"20010203040506", HTTP), (b"dns:c", b"200102", b"192.0.2.9")])
    _arc(tmp_path / "arc", 2, [(b"http://d", b"19980101", HTTP + TRICKY), (b"http://e", b"2003", HTTP), (b"http://f", b"2003", HTTP + b"x" * 3_000_000)])
    archives.convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), least=1)
    read = archives.read_warc(spark, str(tmp_path / "warc"))
    got = {r["url"]: r for r in read.collect()}
    assert {u: (r["type"], r["date"], bytes(r["payload"])) for u, r in got.items()} == {
        "http://a/ b": ("revisit", "1999-01-01T00:00:00Z", b""), "http://b": ("response", "2001-02-03T04:05:06Z", b""),
        "dns:c": ("resource", "2001-02-01T00:00:00Z", b"192.0.2.9"), "http://d": ("response", "1998-01-01T00:00:00Z", TRICKY),
        "http://e": ("response", "2003-01-01T00:00:00Z", b""), "http://f": ("response", "2003-01-01T00:00:00Z", b"x" * 3_000_000)}
    assert got["http://a/ b"]["refers_to"] == got["http://d"]["record_id"] and got["http://a/ b"]["digest"] == archives.payload_digest(TRICKY)
    assert len({r["record_id"] for r in got.values()}) == 6 and got["http://b"]["head"] == HTTP.decode()
    sizes = {r["url"]: r["size"] for r in archives.with_originals(read).select("url", F.coalesce("size", "original.size").alias("size")).collect()}
    assert sizes["http://a/ b"] == sizes["http://d"] == len(TRICKY)


def test_first_by_the_given_order_keeps_the_payload(spark, tmp_path):
    _arc(tmp_path / "arc", 1, [(b"http://%d" % i, b"2000", HTTP + b"same") for i in (3, 1, 2)])
    archives.convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), order=F.col("url"))
    kinds = {r["url"]: r["type"] for r in archives.read_warc(spark, str(tmp_path / "warc"), payload=False).collect()}
    assert kinds == {"http://1": "response", "http://2": "revisit", "http://3": "revisit"}


@pytest.mark.parametrize("data", [b"http://a 1 2000 text/html ten\nx\n", b"http://a 1 2000 text/html 10\nx\n", b"http://a 1 someday text/html 1\nx\n"])
def test_archive_that_does_not_fit_its_lengths_fails(spark, tmp_path, data):
    (tmp_path / "bad.arc").write_bytes(data)
    with pytest.raises(PySparkException):
        archives.read_arc(spark, str(tmp_path)).collect()


def test_archive_without_records_is_empty(spark, tmp_path):
    _arc(tmp_path / "arc", 2, [])
    archives.convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    assert archives.with_originals(archives.read_warc(spark, str(tmp_path / "warc"))).count() == 0
