"""A versioned Parquet table store on any Hadoop-compatible file system.

Each publish writes a brand-new version folder; nothing is overwritten in
place, so readers of the previous version are never disturbed.  A version is
visible only after Spark's job commit has written its ``_SUCCESS`` marker, so
a failed or interrupted write is never read.
"""

from __future__ import annotations

import json
import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a fully committed Spark write."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct sub-folders of ``path`` (empty when it is missing)."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself in the same run."""
    fs, hpath, _ = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath, _ = _fs(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a new file; false if there is one already."""
    fs, hpath, _ = _fs(spark, path)
    try:
        out = fs.create(hpath, False)
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName() or fs.exists(hpath):
            return False
        raise
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def files(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """Data files at or below ``path``, each with a text that changes with its content."""
    fs, hpath, _ = _fs(spark, path)
    found, listing = [], fs.listFiles(hpath, True)
    while listing.hasNext():
        status = listing.next()
        if not status.getPath().getName().startswith(("_", ".")):
            found.append((str(status.getPath().toString()), f"{status.getLen()} {status.getModificationTime()}"))
    return sorted(found)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Sizes and modification times of input files, for change detection."""
    parts = []
    for p in paths:
        fs, hpath, _ = _fs(spark, p)
        if not fs.exists(hpath):
            parts.append(f"{p}:missing")
            continue
        it = fs.listFiles(hpath, True)
        total, newest, count = 0, 0, 0
        while it.hasNext():
            st = it.next()
            total += int(st.getLen())
            newest = max(newest, int(st.getModificationTime()))
            count += 1
        parts.append(f"{p}:{count}:{total}:{newest}")
    return "|".join(parts)


def new_version_name(prefix: str = "v") -> str:
    """A sortable, unique version folder name."""
    seconds, nanos = divmod(time.time_ns(), 10**9)
    return f"{prefix}{time.strftime('%Y%m%d%H%M%S', time.gmtime(seconds))}{nanos:09d}-{uuid.uuid4().hex[:8]}"


class CommitLog:
    """Numbered commits of a warehouse; each names the folder of every table.

    A commit is one small file.  Creating it fails if the number is taken, so
    two writers never publish the same version, and all tables of a commit
    become visible together.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = f"{root.rstrip('/')}/log"

    def commits(self) -> list[dict]:
        """All finished commits in order: ``version``, ``key``, ``label`` and ``tables`` (name to folder)."""
        fs, hpath, _ = _fs(self.spark, self.root)
        names = sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath)) if fs.exists(hpath) else []
        found = []
        for name in names:
            if name.endswith(".json"):
                try:
                    found.append(json.loads(read_text(self.spark, f"{self.root}/{name}") or ""))
                except ValueError:  # still being written
                    continue
        return found

    def find(self, version: int | None = None) -> dict | None:
        """The commit with this number, or the latest one."""
        found = [c for c in self.commits() if version is None or c["version"] == version]
        return found[-1] if found else None

    def publish(self, label: str, key: str, tables: dict[str, str]) -> dict:
        """Commit ``tables`` unless the last commit with this ``label`` has the same ``key``; return it."""
        while True:
            commits = self.commits()
            same = [c for c in commits if c["label"] == label]
            if same and same[-1]["key"] == key:
                return same[-1]
            version = max((c["version"] for c in commits), default=0) + 1
            commit = {"version": version, "label": label, "key": key, "tables": tables}
            if create_text(self.spark, f"{self.root}/{version:08d}.json", json.dumps(commit)):
                return commit


def input_key_of(*parts: str) -> str:
    """Short stable digest of several input identities."""
    import hashlib

    return hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()[:16]
