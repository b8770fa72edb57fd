"""Bringing a built warehouse up to date with later deliveries.

An update starts from the validated tables of the initial load.  Each table
that it changes is written to a new folder and checked there.  The manifest,
written last, publishes all tables together; until then readers see the
earlier versions.  An update whose inputs have not changed is not repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from shelfmart.operators import editions, ingest
from shelfmart.operators.checks import Rule, check_foreign_key, check_unique, enforce
from shelfmart.operators.ranking import quality_score
from shelfmart.plans.warehouse import LOADED, RatingsMerge, TagsMerge, Warehouse, _contents
from shelfmart.session import Scratch
from shelfmart.sources import store
from shelfmart.sources.raw import stage_csv
from shelfmart.sources.schemas import BOOK_TAGS_RAW, RATINGS_RAW

#: Label of the commits that a refresh makes.
REFRESH = "refresh"

KEYS = {
    "dim_books": ["book_id"],
    "dim_tags": ["tag_id"],
    "dim_users": ["user_id"],
    "bridge_book_tags": ["book_id", "tag_id"],
    "fact_ratings": ["user_id", "book_id"],
    "fact_to_read": ["user_id", "book_id"],
}

Tables = dict[str, DataFrame]
Step = tuple[str, Callable[[Tables], DataFrame]]


def _rules(name: str, tables: Tables) -> list[Rule]:
    table = tables[name]
    if name == "dim_books":
        return ingest.books_rules(table)
    if name == "fact_ratings":
        return ingest.ratings_rules(table, tables["dim_books"])
    if name == "fact_to_read":
        return ingest.to_read_rules(table, tables["dim_books"])
    unique = [Rule(f"{name} key unique", check_unique(table, KEYS.get(name, ["book_id"])))]
    if name != "bridge_book_tags":
        return unique
    return [*unique, *ingest.bridge_rules(table, tables["dim_tags"]),
            Rule("bridge_book_tags.book_id in dim_books", check_foreign_key(table, tables["dim_books"], "book_id"))]


def _counts(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: the table's rows before, rows after, and rows whose values differ."""
    def row(table: DataFrame, side: str) -> DataFrame:
        # Maps cannot be compared; their entries can.
        values = [F.map_entries(f.name).alias(f.name) if isinstance(f.dataType, MapType) else F.col(f.name)
                  for f in table.schema.fields if f.name not in KEYS[name]]
        return table.select(*KEYS[name], F.struct(F.lit(1), *values).alias(side))

    old, new = F.col("_old"), F.col("_new")
    return row(before, "_old").join(row(after, "_new"), KEYS[name], "full").agg(
        F.count(old).alias("rows_before"), F.count(new).alias("rows_after"),
        F.count(F.when(old.isNotNull() & new.isNotNull() & (old != new), 1)).alias("changed"),
    ).select(F.lit(name).alias("table_name"), "*")


def publish_update(wh: Warehouse, label: str, deliveries: list[str], steps: list[Step]) -> DataFrame:
    """Run ``steps`` in order, each making one table from the current ones, and publish the result.

    Returns the manifest: table_name, path, rows_before, rows_after and changed
    for each of the six tables.  A failed check removes what was written.
    """
    spark, wh = wh.spark, wh.at(LOADED)
    base = f"{wh.root}/{label}"
    key = store.input_key_of(*[wh.table_key(name) for name in KEYS], *[wh._raw_print(name) for name in deliveries])
    for child in store.list_children(spark, base):
        if child.startswith(key + "-") and store.committed(spark, f"{base}/{child}/manifest"):
            return spark.read.parquet(f"{base}/{child}/manifest")
    root = f"{base}/{key}-{store.new_version_name('u')}"
    tables = {name: wh.table(name) for name in KEYS}
    paths = {name: wh.table_path(name) for name in KEYS}
    before = dict(tables)
    try:
        for name, build in steps:
            paths[name] = f"{root}/{name}-{store.new_version_name('t')}"
            build(tables).write.parquet(paths[name])
            tables[name] = spark.read.parquet(paths[name])
            enforce(_rules(name, tables))
        manifest = None
        for name in KEYS:
            row = _counts(name, before[name], tables[name]).withColumn("path", F.lit(paths[name]))
            manifest = row if manifest is None else manifest.unionByName(row)
        if "quality_snapshot" in paths:
            manifest = manifest.withColumn("snapshot", F.lit(paths["quality_snapshot"]))
        manifest.coalesce(1).write.parquet(f"{root}/manifest")
    except Exception:
        store.remove_own(spark, root)
        raise
    return spark.read.parquet(f"{root}/manifest")


def _seed_steps(wh: Warehouse) -> list[Step]:
    """New catalog lines and what the other seed files, delivered again, add for them."""
    def books(tables: Tables) -> DataFrame:
        delivered = ingest.delivered_books(wh.raw("books_delta"))
        enforce(ingest.books_rules(delivered)[1:])
        return ingest.add_books(tables["dim_books"], delivered)

    def tags(tables: Tables) -> DataFrame:
        loaded = ingest.load_book_tags(wh.raw("book_tags_raw"), tables["dim_books"])
        return ingest.upsert(tables["bridge_book_tags"], loaded, KEYS["bridge_book_tags"], fail_on_repeat=False)

    return [("dim_books", books), ("bridge_book_tags", tags)]


def add_seed_load(wh: Warehouse) -> DataFrame:
    """Load all later catalog files: stored books stay as they are, new ones are added with their tags.

    Books are only ever added, so loading the files one after another or all
    at once gives the same tables.
    """
    return publish_update(wh, "seed_loads", ["books_delta", "book_tags_raw"], _seed_steps(wh))


def refresh_warehouse(wh: Warehouse) -> DataFrame:
    """Apply every delivered catalog, tag and rating batch and recompute the quality snapshot.

    One commit publishes all tables.  From then on whoever opens the latest
    version reads them; jobs that have already opened one keep it.
    """
    def tags(tables: Tables) -> DataFrame:
        return ingest.bridge_after_deltas(
            tables["bridge_book_tags"], wh.raw("book_tags_delta"), tables["dim_books"], tables["dim_tags"])

    def users(tables: Tables) -> DataFrame:
        return ingest.register_users(tables["dim_users"], wh.raw("ratings_delta"))

    def ratings(tables: Tables) -> DataFrame:
        return ingest.ratings_after_deltas(tables["fact_ratings"], wh.raw("ratings_delta"), tables["dim_books"])

    steps = _seed_steps(wh) + [
        ("bridge_book_tags", tags), ("dim_users", users), ("fact_ratings", ratings),
        ("quality_snapshot", lambda tables: quality_score(tables["dim_books"])),
    ]
    manifest = publish_update(wh, "refreshes", ["books_delta", "book_tags_raw", "book_tags_delta", "ratings_delta"], steps)
    rows = manifest.select("table_name", "path", "snapshot").collect()  # one row per table
    paths = {r["table_name"]: r["path"] for r in rows} | {"quality_snapshot": rows[0]["snapshot"]}
    wh.log.publish(REFRESH, store.input_key_of(*sorted(paths.values())), paths)
    return manifest


def refreshed(wh: Warehouse) -> Warehouse:
    """The warehouse as the last refresh published it, after a refresh if there is anything new."""
    refresh_warehouse(wh)
    return wh.at(str([c for c in wh.log.commits() if c["label"] == REFRESH][-1]["version"]))


def _merge_file(merge: RatingsMerge | TagsMerge, path: str, schema: StructType) -> tuple[str, int, int, int, int]:
    """Merge one CSV file as the next batch; return its row of the report, counted before the next file is read."""
    rows = Scratch(merge.spark, "files").save(stage_csv(merge.spark, path, schema), "rows", rotate=False)
    content = next(iter(_contents(rows.withColumn("batch_no", F.lit(0))).values()), "no rows")
    last = merge.last_applied() or 0
    batch_no = last if last and merge._applied()[last] == content else last + 1
    merge.apply_batch(batch_no, rows, content)
    pairs = merge.changes(batch_no).select(*merge.keys)
    present = merge.pairs(batch_no - 1).join(pairs, merge.keys, "left_semi").distinct()
    lines, changed, updated = (rows.agg(F.count(F.lit(1))).crossJoin(pairs.agg(F.count(F.lit(1))))
                               .crossJoin(present.agg(F.count(F.lit(1)))).first())
    return merge.table_name, batch_no, lines, changed - updated, updated


def merge_delta_files(wh: Warehouse, ratings: list[str], tags: list[str], name: str = "files_merge") -> DataFrame:
    """Merge CSV files of ratings and of tag counts, each in the given order, into the tables of the first load.

    The files hold no batch number: each is the next batch, unless it repeats
    the last one, which changes nothing.  Every value of a file is read before
    its merge, so a line that does not fit leaves the tables as they were.
    Returns table_name, batch_no, lines, inserted and updated for each file.
    """
    rating_merge, tag_merge = RatingsMerge(wh.at(LOADED), f"{name}/ratings"), TagsMerge(wh.at(LOADED), f"{name}/tags")
    report = []
    for merge, schema, files in ((rating_merge, RATINGS_RAW, ratings), (tag_merge, BOOK_TAGS_RAW, tags)):
        report += [_merge_file(merge, path, schema) for path in files]
        merge.compact()
    if not report:
        raise ValueError("no files to merge")
    return wh.spark.createDataFrame(report, "table_name string, batch_no int, lines long, inserted long, updated long")


def fold_editions(wh: Warehouse) -> dict[str, DataFrame]:
    """Publish a warehouse in which all editions of a work are one book; return its tables.

    The tables of the first load stay as they are.  The folded ones are checked
    like them and have a manifest of their own.
    """
    books = wh.at(LOADED).table("dim_books")
    steps: list[Step] = [
        ("dim_books", lambda tables: editions.remaining_books(books)),
        ("fact_ratings", lambda tables: editions.fold_ratings(tables["fact_ratings"], books)),
        ("fact_to_read", lambda tables: editions.fold_to_read(tables["fact_to_read"], books)),
        ("bridge_book_tags", lambda tables: editions.fold_tags(tables["bridge_book_tags"], books)),
    ]
    manifest = publish_update(wh, "works", [], steps)
    return {r["table_name"]: wh.spark.read.parquet(r["path"]) for r in manifest.select("table_name", "path").collect()}
