"""Web archives: legacy ARC files converted to WARC, and WARC files read back.

Both formats are a stream of records, each a header with the length of what
follows.  Spark reads an archive line by line, so a task holds one record at a
time, and the lines get their ends back before the lengths are counted.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.llm import codes
from shelfmart.llm.groups import with_groups
from shelfmart.session import Scratch

#: Profile of records that only name an earlier one with the same payload.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Writer options for archives: compressed as is usual, at the level that costs the least time.
COMPRESSION = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

_ARC = {"record_id": "string", "url": "string", "ip": "string", "date": "string", "mime": "string", "head": "string",
        "size": "long", "digest": "string", "payload": "binary"}
_WARC = {"record_id": "string", "type": "string", "url": "string", "date": "string", "refers_to": "string", "head": "string",
         "size": "long", "digest": "string", "payload": "binary"}
_ARROW = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}

#: Reads one record from a place in the buffer: (record or None, its end), or None if more bytes are needed.
Parser = Callable[[bytearray, int], tuple[tuple | None, int] | None]


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Header and payload of an HTTP response; anything else is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, gap, payload = block.partition(b"\r\n\r\n")
    return head + gap, payload


def warc_date(date: str) -> str:
    """A date of up to 14 digits as WARC writes it; missing parts are the first month, day, hour, minute and second."""
    if not re.fullmatch(r"\d{4}(\d\d){0,5}", date):
        raise ValueError(f"not an archive date: {date!r}")
    full = date + "00000101000000"[len(date):]
    return "{}-{}-{}T{}:{}:{}Z".format(full[:4], *(full[i:i + 2] for i in range(4, 14, 2)))


def _text(raw: bytes) -> str:
    return raw.decode("utf-8", "replace")


def arc_parser(archive: str) -> Parser:
    """Parser of one ARC file.  Its first record states the version, which decides the fields of a header line."""
    version, number = 1, 0

    def parse(buffer: bytearray, at: int) -> tuple[tuple | None, int] | None:
        nonlocal version, number
        end = buffer.find(b"\n", at)
        if end < 0:
            return None
        line = bytes(buffer[at:end]).rstrip(b"\r")
        if not line:
            return None, end + 1
        length = line.rsplit(b" ", 1)[-1]
        if not length.isdigit():
            raise ValueError(f"not an ARC header: {line[:200]!r}")
        start, end = end + 1, end + 1 + int(length)
        if len(buffer) < end:
            return None
        block = bytes(buffer[start:end])
        if line.startswith(b"filedesc:"):
            version = int(block.split(b" ", 1)[0])
            return None, end
        # Version 1: URL, IP address, date, type, length.  Version 2 has result code, checksum, location, offset and file name before the length.
        fields = line.rsplit(b" ", 4 if version == 1 else 9)
        if len(fields) != (5 if version == 1 else 10):
            raise ValueError(f"not a header of ARC version {version}: {line[:200]!r}")
        number += 1
        head, payload = split_http(block)
        url, ip, date, mime = map(_text, fields[:4])
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{number}')}>"
        return (record_id, url, ip, warc_date(date), mime, _text(head), len(payload), payload_digest(payload), payload), end

    return parse


def warc_parser(archive: str) -> Parser:
    """Parser of one WARC file."""
    def parse(buffer: bytearray, at: int) -> tuple[tuple | None, int] | None:
        if buffer[at:at + 2] == b"\r\n":
            return None, at + 2
        gap = buffer.find(b"\r\n\r\n", at)
        if gap < 0:
            return None
        first, *lines = _text(bytes(buffer[at:gap])).split("\r\n")
        if not first.startswith("WARC/"):
            raise ValueError(f"not a WARC header: {first[:200]!r}")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        end = gap + 4 + int(fields["content-length"])
        if len(buffer) < end:
            return None
        head, payload = split_http(bytes(buffer[gap + 4:end]))
        stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        revisit = fields["warc-type"] == "revisit"
        digest = stated if revisit else payload_digest(payload)
        if stated and stated != digest:
            raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")
        return (fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"), fields["warc-date"], fields.get("warc-refers-to"),
                _text(head), None if revisit else len(payload), digest, payload), end

    return parse


def _scan(parser: Callable[[str], Parser], columns: dict[str, str], wanted: list[str]):
    at_columns = [list(columns).index(name) for name in wanted]

    def emit(records: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in records], _ARROW[columns[name]]) for i, name in zip(at_columns, wanted, strict=True)],
                                          names=wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, parse, buffer, records, held = None, None, bytearray(), [], 0
        for batch in batches:
            names = codes.numbers(batch.column("archive"))
            cuts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), len(names)] if len(names) else [0]
            for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
                if names[lo] != archive:
                    if buffer.strip():
                        raise ValueError("an archive ends inside a record")
                    archive, buffer = names[lo], bytearray()
                    parse = parser(str(archive))
                buffer += b"\n".join(batch.column("line").slice(lo, hi - lo).to_pylist()) + b"\n"
                at = 0
                while at < len(buffer) and (found := parse(buffer, at)):
                    record, at = found
                    if record:
                        records.append(record)
                        held += len(record[-1])
                        if held > 1 << 22 or len(records) == 10_000:
                            yield emit(records)
                            records, held = [], 0
                del buffer[:at]
        if buffer.strip():
            raise ValueError("an archive ends inside a record")
        yield emit(records)

    return run


def _read(spark: SparkSession, path: str, parser: Callable[[str], Parser], columns: dict[str, str], payload: bool) -> DataFrame:
    place = F.col("_metadata.file_block_start")
    whole = F.when(place == 0, F.xxhash64("_metadata.file_path")).otherwise(
        F.raise_error(F.lit("compress large archives, so that Spark does not split them")).cast("long"))
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary").alias("line"), whole.alias("archive"))
    wanted = [name for name in columns if payload or name != "payload"]
    return lines.mapInArrow(_scan(parser, columns, wanted), ", ".join(f"{name} {columns[name]}" for name in wanted))


def read_arc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of ARC files of version 1 and 2, but for those that describe the file.

    Returns the WARC values made up for each (``record_id``, the same on every
    read, ``date`` and ``digest``), ``url, ip, mime``, the HTTP header ``head``
    and the ``payload`` with its ``size``.  A header or length that does not fit
    fails the read, as does a file that ends inside a record.
    """
    return _read(spark, path, arc_parser, _ARC, payload)


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of WARC files: ``record_id, type, url, date, refers_to, head, size, digest, payload``.

    The digest of every stored payload is computed again and must match; a
    revisit has its stated digest, no ``size`` and an empty payload.
    """
    return _read(spark, path, warc_parser, _WARC, payload)


def _field(name: str, value: Column | str) -> Column:
    """A header line, left out where the value is null."""
    value = F.lit(value) if isinstance(value, str) else value
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def convert_arc(spark: SparkSession, arc: str, warc: str, order: Column | None = None, least: int = 0) -> None:
    """Convert the ARC files under ``arc`` to compressed WARC files in the new folder ``warc``.

    Of records with the same payload of ``least`` bytes or more, the first by
    ``order`` (default: date) keeps it and the others become revisits that refer
    to it.  Equal places go by record id.  A first pass reads digests only.
    """
    order = F.col("date") if order is None else order
    first = F.min(F.struct(order.isNull().alias("none"), order.alias("order"), "record_id", "url", "date"))
    groups = (read_arc(spark, arc, payload=False).filter(F.col("size") >= least).groupBy("digest")
              .agg(first.alias("first"), F.count("*").alias("n")).filter("n > 1"))
    records = with_groups(read_arc(spark, arc), groups, "digest", "n", F.col("record_id"))
    revisit = F.col("first").isNotNull() & (F.col("first.record_id") != F.col("record_id")) & (F.col("size") >= least)
    http = F.col("head") != ""
    kind = F.when(revisit, "revisit").when(http, "response").otherwise("resource")
    earlier = lambda name: F.when(revisit, F.col(f"first.{name}"))
    block = F.concat(F.encode("head", "utf-8"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), _field("WARC-Type", kind), _field("WARC-Record-ID", F.col("record_id")), _field("WARC-Date", F.col("date")),
        _field("WARC-Target-URI", F.col("url")), _field("WARC-IP-Address", F.col("ip")), _field("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        _field("WARC-Refers-To", earlier("record_id")), _field("WARC-Refers-To-Target-URI", earlier("url")), _field("WARC-Refers-To-Date", earlier("date")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _field("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("mime"))),
        _field("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"))
    # The writer ends each row with the last of the four characters behind a record.
    record = F.concat(F.encode(header, "utf-8"), F.col("block"), F.lit(b"\r\n\r"))
    records.withColumn("block", block).select(record.cast("string")).write.option("lineSep", "\n").options(**COMPRESSION).text(warc)


def with_originals(records: DataFrame) -> DataFrame:
    """Add ``original``, the record (``record_id, head, size``) that each revisit refers to; null for others."""
    records = Scratch(records.sparkSession, "archives").save(records.drop("payload"), "records", rotate=False)
    asked = records.filter("refers_to is not null").groupBy("refers_to").agg(F.count("*").alias("n"))
    originals = records.select(F.col("record_id").alias("refers_to"), F.struct("record_id", "head", "size").alias("original")).join(asked, "refers_to")
    keyed = records.withColumn("refers_to", F.coalesce("refers_to", "record_id"))
    found = with_groups(keyed, originals, "refers_to", "n", F.col("record_id"))
    revisit = F.col("type") == "revisit"
    return found.withColumns({"refers_to": F.when(revisit, F.col("refers_to")), "original": F.when(revisit, F.col("original"))})
