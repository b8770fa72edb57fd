"""Building, publishing and incrementally merging the warehouse.

Layout under a warehouse root (a folder in the cluster's shared storage)::

    tables/<name>/<key>-<try>/         a validated table built from the inputs named by key
    snapshots/<books key>/<version>/   quality snapshots of one dim_books
    log/<number>.json                  a commit: the folder of each of the seven tables
    builds/<version>/                  row counts of a published build
    ratings_merge/<key>/batches/b<N>-<try>/   rows of delta batch N, flagged accepted, validated
    ratings_merge/<key>/versions/b<N>-<try>/  fact_ratings and dim_users compacted up to batch N
    tags_merge/<key>/...                      the same for bridge_book_tags

Nothing is ever overwritten: a build, refresh or merge step writes a new
folder and becomes visible only once its commit marker exists, so readers of
the previous version are never disturbed and a failed job publishes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.operators import ingest
from shelfmart.operators.checks import IntegrityError, Rule, check_unique, enforce
from shelfmart.operators.ranking import quality_score
from shelfmart.session import Scratch, input_key, shared_dir
from shelfmart.sources import store
from shelfmart.sources.raw import raw_path, read_raw

WAREHOUSE_TABLES = (
    "dim_books", "dim_tags", "dim_users", "bridge_book_tags",
    "fact_ratings", "fact_to_read", "quality_snapshot",
)
BUILD_INPUTS = ("books_raw", "tag_names", "book_tags_raw", "ratings_raw", "to_read_raw")


#: Session setting that names the version which jobs read, and its words.
VERSION_SETTING = "spark.shelfmart.version"
LOADED, LATEST = "loaded", "latest"


def code_key() -> str:
    """Digest of the library's source, part of every materialized table's key.

    A new release of the loading or query code therefore never reuses tables
    an older release wrote into the same shared folder.
    """
    import hashlib
    from pathlib import Path

    global _CODE_KEY
    if _CODE_KEY is None:
        root = Path(__file__).resolve().parents[1]
        digest = hashlib.sha1()
        for path in sorted(root.rglob("*.py")):
            digest.update(str(path.relative_to(root)).encode("utf-8"))
            digest.update(path.read_bytes())
        _CODE_KEY = digest.hexdigest()[:12]
    return _CODE_KEY


_CODE_KEY: str | None = None


def default_root(spark: SparkSession, raw_dir: str) -> str:
    """Warehouse root for a raw-input folder, inside the shared checkpoint folder."""
    return f"{shared_dir(spark)}/shelfmart/warehouse-{input_key(raw_dir)}"


# Raw inputs and warehouse tables each table is built from.
_RAW_DEPS = {
    "dim_books": ("books_raw",),
    "dim_tags": ("tag_names",),
    "dim_users": ("ratings_raw", "to_read_raw"),
    "bridge_book_tags": ("book_tags_raw",),
    "fact_ratings": ("ratings_raw",),
    "fact_to_read": ("to_read_raw",),
}
_TABLE_DEPS = {
    "bridge_book_tags": ("dim_books", "dim_tags"),
    "fact_ratings": ("dim_books",),
    "fact_to_read": ("dim_books",),
}


class Warehouse:
    """Validated warehouse tables of one raw-input folder.

    Each table is materialized on first use under ``tables/<name>/<key>-<try>``
    where ``key`` identifies the raw files it was built from; it is written,
    checked against its rules from the written copy, and only then marked
    valid.  A table whose rules fail is removed again and raises, while the
    tables it does not depend on stay usable.

    ``version`` says what is read: the tables as first loaded (``loaded``), the
    ``latest`` commit or that with a given number.  It defaults to the session's
    setting ``spark.shelfmart.version``, else to the first load.
    """

    def __init__(self, spark: SparkSession, raw_dir: str, root: str | None = None, version: str | None = None):
        self.spark = spark
        self.raw_dir = raw_dir.rstrip("/")
        self.root = (root or default_root(spark, raw_dir)).rstrip("/")
        self.log = store.CommitLog(spark, self.root)
        self._keys: dict[str, str] = {}
        self._pinned = self._resolve(version or spark.conf.get(VERSION_SETTING, LOADED))

    def _resolve(self, version: str) -> dict[str, str]:
        """Folders of the wanted version, looked up once: later commits do not change what this object reads."""
        if version == LOADED:
            return {}
        commit = self.log.find(None if version == LATEST else int(version))
        if commit is None and version != LATEST:
            raise ValueError(f"{self.root} has no version {version}")
        return commit["tables"] if commit else {}

    def at(self, version: str) -> Warehouse:
        """The same warehouse at another version."""
        other = type(self)(self.spark, self.raw_dir, self.root, version)
        other._keys = self._keys
        return other

    # -- identities ------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.raw_dir, name)

    def _raw_print(self, name: str) -> str:
        if name not in self._keys:
            self._keys[name] = store.fingerprint(self.spark, [raw_path(self.raw_dir, name)])
        return self._keys[name]

    def table_key(self, name: str) -> str:
        """Identity of a table's content: of its folder in a committed version, else of what it is built from."""
        if name in self._pinned:
            return input_key(self._pinned[name])
        parts = [code_key()] + [self._raw_print(r) for r in _RAW_DEPS[name]]
        parts += [self.table_key(t) for t in _TABLE_DEPS.get(name, ())]
        return input_key(name + "|" + "|".join(parts))

    # -- materialization -------------------------------------------------
    def _valid_path(self, name: str) -> str | None:
        base = f"{self.root}/tables/{name}"
        key = self.table_key(name)
        for child in store.list_children(self.spark, base):
            if child.startswith(key + "-") and store.exists(self.spark, f"{base}/{child}/_VALID"):
                return f"{base}/{child}"
        return None

    def table_path(self, name: str) -> str:
        if name in self._pinned:
            return self._pinned[name]
        path = self._valid_path(name)
        if path is None:
            path = self._materialize(name)
        return path

    def table(self, name: str) -> DataFrame:
        if name == "quality_snapshot":
            return self.snapshot()
        return self.spark.read.parquet(self.table_path(name))

    def _build(self, name: str) -> DataFrame:
        if name == "dim_books":
            return ingest.load_books(self.raw("books_raw"))
        if name == "dim_tags":
            enforce(ingest.tags_rules(self.raw("tag_names"), self.raw("tag_names"))[:1])
            return ingest.load_tags(self.raw("tag_names"))
        if name == "dim_users":
            return ingest.load_users(self.raw("ratings_raw"), self.raw("to_read_raw"))
        if name == "bridge_book_tags":
            return ingest.load_book_tags(self.raw("book_tags_raw"), self.table("dim_books"))
        if name == "fact_ratings":
            return ingest.load_ratings(self.raw("ratings_raw"))
        if name == "fact_to_read":
            return ingest.load_to_read(self.raw("to_read_raw"))
        raise KeyError(name)

    def _rules(self, name: str, df: DataFrame) -> list[Rule]:
        if name == "dim_books":
            return ingest.books_rules(df)
        if name == "dim_tags":
            return [Rule("dim_tags.tag_id unique", check_unique(df, ["tag_id"]))]
        if name == "dim_users":
            return [Rule("dim_users.user_id unique", check_unique(df, ["user_id"]))]
        if name == "bridge_book_tags":
            return ingest.bridge_rules(df, self.table("dim_tags"))
        if name == "fact_ratings":
            return ingest.ratings_rules(df, self.table("dim_books"))
        if name == "fact_to_read":
            return ingest.to_read_rules(df, self.table("dim_books"))
        return []

    def _materialize(self, name: str) -> str:
        for dep in _TABLE_DEPS.get(name, ()):
            self.table_path(dep)
        path = f"{self.root}/tables/{name}/{self.table_key(name)}-{store.new_version_name('t')}"
        try:
            self._build(name).write.mode("errorifexists").parquet(path)
            enforce(self._rules(name, self.spark.read.parquet(path)))
        except Exception:
            store.remove_own(self.spark, path)
            raise
        store.write_text(self.spark, f"{path}/_VALID", self.table_key(name))
        return path

    # -- quality snapshot ------------------------------------------------
    def _snapshot_dir(self) -> str:
        return f"{self.root}/snapshots/{self.table_key('dim_books')}"

    def snapshot_path(self) -> str:
        if "quality_snapshot" in self._pinned:
            return self._pinned["quality_snapshot"]
        base = self._snapshot_dir()
        done = [v for v in store.list_children(self.spark, base) if store.exists(self.spark, f"{base}/{v}/_VALID")]
        if done:
            return f"{base}/{done[-1]}"
        return refresh_quality_snapshot(self)[1]

    def snapshot(self) -> DataFrame:
        return self.spark.read.parquet(self.snapshot_path())


class ShortExportsWarehouse(Warehouse):
    """Warehouse of the short exports, whose tag rows are keyed by the warehouse's own book ids."""

    def _build(self, name: str) -> DataFrame:
        if name == "bridge_book_tags":
            tags = self.raw("book_tags_raw").withColumnRenamed("goodreads_book_id", "book_id")
            return ingest.load_keyed_book_tags(tags, self.table("dim_books"))
        return super()._build(name)


def build_warehouse(wh: Warehouse) -> DataFrame:
    """Initial load of all raw exports, published as one build.

    Tables are materialized in dependency order, each checked before it is
    marked valid.  A commit in the warehouse's log then publishes them together;
    if any table fails, there is none and the previous version stays current.
    Unchanged inputs reuse the validated tables and their commit.
    """
    spark, wh = wh.spark, wh.at(LOADED)
    paths = {}
    for name in ("dim_books", "dim_tags", "dim_users", "bridge_book_tags", "fact_ratings", "fact_to_read"):
        paths[name] = wh.table_path(name)
    paths["quality_snapshot"] = wh.snapshot_path()
    # All seven row counts in one job, written straight into the manifest.
    per_table = [
        spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count", F.lit(paths[name]).alias("path"))
        for name in WAREHOUSE_TABLES
    ]
    manifest = per_table[0]
    for part in per_table[1:]:
        manifest = manifest.unionByName(part)
    manifest = manifest.coalesce(1)
    out = f"{wh.root}/builds/{store.new_version_name()}"
    manifest.write.mode("errorifexists").parquet(out)
    wh.log.publish("build", store.input_key_of(*[wh.table_key(name) for name in _RAW_DEPS]), paths)
    return spark.read.parquet(out).select("table_name", "row_count")


def publish_once(wh: Warehouse, name: str, key: str, df: DataFrame, cluster: list[str] | None = None) -> DataFrame:
    """Write ``df`` under ``outputs/<name>/<key>-<try>`` unless a committed copy exists; read it back.

    ``cluster`` range-partitions and sorts the rows by those columns, so keyed
    lookups skip row groups by their min/max statistics.
    """
    spark = wh.spark
    base = f"{wh.root}/outputs/{name}"
    for child in store.list_children(spark, base):
        if child.startswith(key + "-") and store.committed(spark, f"{base}/{child}"):
            return spark.read.parquet(f"{base}/{child}")
    path = f"{base}/{key}-{store.new_version_name('o')}"
    if cluster:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        df = df.repartitionByRange(parts, *cluster).sortWithinPartitions(*cluster)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def refresh_quality_snapshot(wh: Warehouse) -> tuple[DataFrame, str]:
    """Recompute the quality snapshot from dim_books as a new version.

    The new snapshot is written once into a new version folder, checked
    from the written copy (book_id unique) and only then marked valid;
    readers keep reading the previous valid version until then.
    """
    spark = wh.spark
    path = f"{wh._snapshot_dir()}/{store.new_version_name()}"
    try:
        quality_score(wh.table("dim_books")).write.mode("errorifexists").parquet(path)
        written = spark.read.parquet(path)
        enforce([Rule("quality_snapshot.book_id unique", check_unique(written, ["book_id"]))])
    except Exception:
        store.remove_own(spark, path)
        raise
    store.write_text(spark, f"{path}/_VALID", "quality_snapshot")
    return spark.read.parquet(path), path


def clustered_copies(wh: Warehouse, out_root: str) -> dict[str, str]:
    """Narrow copies for keyed lookups, range-clustered and sorted by their key.

    Sorting by key makes each Parquet row group cover a narrow key range, so a
    lookup by key skips almost every row group using min/max statistics.
    """
    spark = wh.spark
    version = store.new_version_name()
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    specs = {
        "ratings_by_book": (wh.table("fact_ratings"), ["book_id", "user_id"], ["book_id", "user_id", "rating"]),
        "ratings_by_user": (wh.table("fact_ratings"), ["user_id", "book_id"], ["user_id", "book_id", "rating"]),
        "bridge_by_tag": (wh.table("bridge_book_tags"), ["tag_id", "book_id"], ["tag_id", "book_id", "tag_count"]),
    }
    paths = {}
    for name, (df, key, cols) in specs.items():
        path = f"{out_root.rstrip('/')}/{version}/{name}"
        (df.select(*cols).repartitionByRange(n_parts, *key).sortWithinPartitions(*key)
         .write.mode("errorifexists").parquet(path))
        paths[name] = path
    return paths


# ------------------------------------------------------------- delta merges

def _contents(delta: DataFrame) -> dict[int, str]:
    """For each delivered batch (a handful) a text that is equal for equal rows in any order."""
    cells = [c for name in delta.columns if name != "batch_no" for c in (F.col(name).isNull(), F.col(name))]
    sums = delta.groupBy("batch_no").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*cells).cast("decimal(20,0)")).alias("sum"))
    return {r["batch_no"]: f"{r['n']} rows, {r['sum']}" for r in sums.collect()}


def _committed_batches(spark: SparkSession, base: str, marker: str = "_done") -> list[tuple[int, str]]:
    """(batch_no, folder) of every committed batch, ascending; the latest folder of each.

    A folder is ``b<batch>-<attempt>``; an attempt that stopped before writing
    its marker is ignored and a retry writes a fresh attempt folder.
    """
    done = {}
    for name in store.list_children(spark, base):  # attempts of a batch sort by time
        if name.startswith("b") and store.exists(spark, f"{base}/{name}/{marker}"):
            done[int(name[1:].split("-")[0])] = f"{base}/{name}"
    return sorted(done.items())


def _attempt_path(base: str, batch_no: int) -> str:
    return f"{base}/b{batch_no:06d}-{store.new_version_name('a')}"


class _OrderedMerge:
    """Ordered, resumable application of delta batches to one keyed table.

    Applying a batch validates it and records its change set (the rows it
    upserts) in a batch folder committed by a marker; that folder is the
    progress record.  After a stop the merge resumes with the first batch that
    has none, and a batch with the same rows is skipped, so re-applying changes
    nothing.  The marker also publishes the batch: a table version is the last
    compacted one before it with the later change sets applied (latest batch
    wins per key).  So a batch writes only its own rows, and every earlier
    version stays readable.  ``run`` compacts at its end.

    The marker holds a fingerprint of the delivered rows.  A batch that comes
    again with other rows was corrected: its new change set takes the place of
    the old one, and the stored change sets after it are applied again on top.
    """

    keys: list[str]
    table_name: str

    def __init__(self, wh: Warehouse, base: str):
        self.wh = wh
        self.spark = wh.spark
        self.base = base

    # -- to be provided by each table ----------------------------------
    def _rows(self, batch: DataFrame) -> DataFrame:
        """The batch's rows as stored: the changes, plus anything else the table needs."""
        raise NotImplementedError

    def _rules(self, rows: DataFrame) -> list[Rule]:
        return []

    def _changes(self, rows: DataFrame) -> DataFrame:
        return rows

    # -- state -------------------------------------------------------------
    def _done(self) -> list[tuple[int, str]]:
        return _committed_batches(self.spark, f"{self.base}/batches")

    def _made_of(self, batch_no: int) -> str:
        """Names the change sets up to a batch that a full table includes."""
        return store.input_key_of(*[path for b, path in self._done() if b <= batch_no])

    def _compactions(self) -> list[tuple[int, str]]:
        """Full tables, but for those that hold a change set which was corrected or came late."""
        return [(b, path) for b, path in _committed_batches(self.spark, f"{self.base}/versions")
                if store.read_text(self.spark, f"{path}/_done") == self._made_of(b)]

    def last_applied(self) -> int | None:
        done = self._done()
        return done[-1][0] if done else None

    def _base_table(self, name: str, batch_no: int | None = None) -> tuple[DataFrame, int]:
        comp = [c for c in self._compactions() if batch_no is None or c[0] <= batch_no]
        if comp:
            return self.spark.read.parquet(f"{comp[-1][1]}/{name}"), comp[-1][0]
        return self.wh.table(name), -1

    def changes(self, batch_no: int) -> DataFrame:
        """The rows that an applied batch sets."""
        return self._changes(self.spark.read.parquet(f"{dict(self._done())[batch_no]}/rows"))

    def pairs(self, batch_no: int) -> DataFrame:
        """Keys of the table as published after ``batch_no``; one that a batch set again is repeated."""
        table, upto = self._base_table(self.table_name, batch_no)
        pending = [f"{path}/rows" for b, path in self._done() if upto < b <= batch_no]
        keys = table.select(*self.keys)
        return keys.unionByName(self._changes(self.spark.read.parquet(*pending)).select(*self.keys)) if pending else keys

    def current(self, batch_no: int | None = None) -> DataFrame:
        """The table as published after ``batch_no`` (default: after the last applied batch)."""
        table, upto = self._base_table(self.table_name, batch_no)
        pending = [path for b, path in self._done() if b > upto and (batch_no is None or b <= batch_no)]
        if not pending:
            return table
        changes = self._changes(self.spark.read.parquet(*[f"{p}/rows" for p in pending]))
        value_cols = [c for c in table.columns if c not in self.keys]
        latest = changes.groupBy(*self.keys).agg(
            *[F.max_by(c, "batch_no").alias(c) for c in value_cols])
        return table.join(latest.select(*self.keys), self.keys, "left_anti").unionByName(latest.select(*table.columns))

    def _applied(self) -> dict[int, str]:
        """Fingerprint of every applied batch."""
        return {b: store.read_text(self.spark, f"{path}/_done") for b, path in self._done()}

    def apply_batch(self, batch_no: int, batch: DataFrame, content: str | None = None) -> bool:
        """Validate one batch, which may be empty, and record its changes, unless the same rows were applied already."""
        if content is None:
            content = _contents(batch.withColumn("batch_no", F.lit(batch_no))).get(batch_no, "no rows")
        if self._applied().get(batch_no) == content:
            return False
        path = _attempt_path(f"{self.base}/batches", batch_no)
        try:
            self._rows(batch).withColumn("batch_no", F.lit(batch_no)).write.parquet(f"{path}/rows")
            enforce(self._rules(self.spark.read.parquet(f"{path}/rows")))
        except Exception:
            store.remove_own(self.spark, path)
            raise
        store.write_text(self.spark, f"{path}/_done", content)
        return True

    def compact(self, pending: int = 1) -> None:
        """Write the current table in full once at least ``pending`` batches came after the last full one."""
        comp = self._compactions()
        later = [b for b, _ in self._done() if not comp or b > comp[-1][0]]
        if len(later) < max(1, pending):
            return
        last = later[-1]
        path = _attempt_path(f"{self.base}/versions", last)
        for name, df in self._current_tables().items():
            df.write.parquet(f"{path}/{name}")
        store.write_text(self.spark, f"{path}/_done", self._made_of(last))

    def _current_tables(self) -> dict[str, DataFrame]:
        return {self.table_name: self.current()}

    def run(self, delta: DataFrame) -> DataFrame:
        """Apply the batches of ``delta`` that are new or have other rows than before, in order."""
        applied = self._applied()
        contents = {b: content for b, content in _contents(delta).items() if applied.get(b) != content}
        if contents:
            delta = Scratch(self.spark, "delta").save(delta.where(F.col("batch_no").isin(*contents)), "batches", by=("batch_no",))
        for b in sorted(contents):
            self.apply_batch(b, delta.where(F.col("batch_no") == b), contents[b])
        self.compact()
        return self.current()


class RatingsMerge(_OrderedMerge):
    """Rating delta batches merged into fact_ratings, new users registered first."""

    keys = ["user_id", "book_id"]
    table_name = "fact_ratings"

    def __init__(self, wh: Warehouse, name: str = "ratings_merge"):
        wh = wh.at(LOADED)
        super().__init__(wh, f"{wh.root}/{name}/{wh.table_key('fact_ratings')}-{wh.table_key('dim_users')}")

    def _rows(self, batch: DataFrame) -> DataFrame:
        """Every row of the batch with ``accepted``: known book and a rating in 1..5.

        All rows are kept because every user id of a batch is registered,
        accepted or not; one write stores both the changes and the users.
        """
        books = self.wh.table("dim_books").select("book_id", F.lit(True).alias("_known"))
        rows = batch.join(books, "book_id", "left")
        accepted = ingest.valid_rating(F.col("rating")) & F.col("_known").isNotNull()
        return rows.select("user_id", "book_id", "rating", F.coalesce(accepted, F.lit(False)).alias("accepted"))

    def _changes(self, rows: DataFrame) -> DataFrame:
        return rows.where("accepted").select("user_id", "book_id", "rating", "batch_no")

    def _rules(self, rows: DataFrame) -> list[Rule]:
        return ingest.rating_delta_rules(self._changes(rows), per_batch=False)

    def current_users(self) -> DataFrame:
        users, upto = self._base_table("dim_users")
        pending = [path for b, path in self._done() if b > upto]
        if not pending:
            return users
        added = self.spark.read.parquet(*[f"{p}/rows" for p in pending]).select("user_id") \
            .where(F.col("user_id").isNotNull())
        return users.unionByName(added).distinct()

    def _current_tables(self) -> dict[str, DataFrame]:
        return {"fact_ratings": self.current(), "dim_users": self.current_users()}


class TagsMerge(_OrderedMerge):
    """Tag count delta batches merged into bridge_book_tags (counts replaced, null too)."""

    keys = ["book_id", "tag_id"]
    table_name = "bridge_book_tags"

    def __init__(self, wh: Warehouse, name: str = "tags_merge"):
        wh = wh.at(LOADED)
        super().__init__(wh, f"{wh.root}/{name}/{wh.table_key('bridge_book_tags')}")

    def _rows(self, batch: DataFrame) -> DataFrame:
        return ingest.tag_delta_source(batch, self.wh.table("dim_books")).select("book_id", "tag_id", "tag_count")

    def _rules(self, rows: DataFrame) -> list[Rule]:
        return ingest.tag_delta_rules(rows, self.wh.table("dim_tags"), per_batch=False)


__all__ = [
    "Warehouse", "ShortExportsWarehouse", "build_warehouse", "refresh_quality_snapshot",
    "clustered_copies", "publish_once", "RatingsMerge", "TagsMerge", "IntegrityError", "default_root",
]
