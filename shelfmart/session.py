"""Session settings and shared-folder resolution."""

from __future__ import annotations

import hashlib
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI semantics (casts fail instead of
# producing nulls), UTC session time and adaptive execution with skew-join
# splitting, so hot keys are split at runtime.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(app_name: str = "shelfmart", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written intermediate tables.

    It is the folder named by ``spark.checkpoint.dir`` (or the context's
    checkpoint directory).  Jobs never fall back to a machine-local folder:
    on a cluster that would lose data together with an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def input_key(path: str) -> str:
    """Short stable digest of an input location, used to name derived folders."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


class Scratch:
    """Intermediate tables of one iterative job, written to the shared folder.

    Writing an iteration's result and reading it back cuts the lineage in a
    single job (a reliable checkpoint needs two) and survives lost executors.
    Folders are created by this object and only those are ever removed.
    """

    def __init__(self, spark: SparkSession, label: str):
        import uuid

        self.spark = spark
        self.path = f"{shared_dir(spark)}/shelfmart-scratch/{label}-{uuid.uuid4().hex[:12]}"
        self._n = 0
        self._written: list[str] = []

    def save(self, df, name: str = "t", rotate: bool = True, by: tuple[str, ...] = ()):
        """Write ``df``, in a folder for each value of ``by``, and return it read back.

        ``rotate`` lets ``drop_older`` remove it later.
        """
        self._n += 1
        path = f"{self.path}/{self._n:05d}-{name}"
        df.write.partitionBy(*by).parquet(path)
        if rotate:
            self._written.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    @contextmanager
    def bucketed(self, df, key: str, buckets: int):
        """``df`` written in ``buckets`` files by the hash of ``key``: joins and groupings by it move none of its rows.

        The catalog knows the table only within the ``with`` block.
        """
        self._n += 1
        path = f"{self.path}/{self._n:05d}-bucketed"
        name = "shelfmart_" + input_key(path)
        df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).option("path", path).saveAsTable(name)
        try:
            yield self.spark.table(name)
        finally:
            self.spark.sql(f"DROP TABLE {name}")

    def drop_older(self, keep: int = 4) -> None:
        """Remove all but the ``keep`` most recent tables this object wrote."""
        from shelfmart.sources.store import remove_own

        while len(self._written) > keep:
            remove_own(self.spark, self._written.pop(0))
