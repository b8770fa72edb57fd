"""Co-readership, tag affinity and per-user / per-book rating summaries.

Ratings are unique per (user, book) and bridge rows per (book, tag) -- the
warehouse checks both keys before publishing -- so counting rows of a
grouped join counts distinct users, books or tags without a distinct
aggregation or an extra shuffle.  Every
aggregation is partial before its shuffle, so hot books (one book may hold a
large share of all ratings) are reduced map-side; adaptive execution splits
skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.session import Scratch


def item_audience(fact_ratings: DataFrame, seed: int = 1) -> DataFrame:
    """Distinct users who rated the seed book."""
    return fact_ratings.where(F.col("book_id") == seed).select("user_id").distinct()


def shared_readers(fact_ratings: DataFrame, seed: int = 1) -> DataFrame:
    """For every other book, the number of distinct users who also rated the seed.

    The semi-join needs no distinct audience, so the seed's raters are not shuffled.
    """
    audience = fact_ratings.where(F.col("book_id") == seed).select("user_id")
    return (
        fact_ratings.where(F.col("book_id") != seed)
        .join(audience, "user_id", "left_semi")
        .groupBy("book_id")
        .agg(F.count(F.lit(1)).alias("shared_users"))
    )


def dense_rank_desc(df: DataFrame, value: str, max_rank: int | None, out: str = "rank") -> DataFrame:
    """Global dense rank of ``value`` descending, keeping ranks 1..max_rank.

    Only the distinct values are ranked: the top ``max_rank`` of them form a
    table of at most ``max_rank`` rows, which is broadcast back.  No window
    ever orders the full input in one partition.
    """
    values = df.select(value).distinct()
    if max_rank is not None:
        values = values.orderBy(F.col(value).desc()).limit(max_rank)
        ranked = values.withColumn(out, F.row_number().over(Window.orderBy(F.col(value).desc())))
        return df.join(F.broadcast(ranked), value)
    from shelfmart.functions.ordering import global_rank
    ranked = global_rank(values, [F.col(value).desc()], out)
    return df.join(ranked, value)


def also_read(fact_ratings: DataFrame, dim_books: DataFrame, seed: int = 1, max_rank: int | None = 20) -> DataFrame:
    """Books most often co-rated with the seed, dense-ranked by shared readers, ties kept."""
    shared = shared_readers(fact_ratings, seed)
    ranked = dense_rank_desc(shared, "shared_users", max_rank)
    return ranked.join(dim_books.select("book_id", "title"), "book_id", "left").select(
        "book_id", "title", "shared_users", F.col("rank").cast("int").alias("rank"))


def also_read_multi_hop(fact_ratings: DataFrame, seed: int = 1, max_hops: int = 3) -> DataFrame:
    """Books reachable from the seed through chains of shared readers, with minimal hops.

    A breadth-first search over the bipartite rating graph.  Users reached in an
    earlier hop are skipped: every book they rated was already reached.  Each
    hop's frontier is written to the shared folder and read back: Spark knows
    its size, and sorts no ratings to meet a few books.
    """
    spark = fact_ratings.sparkSession
    scratch = Scratch(spark, "hops")
    edges = fact_ratings.select("user_id", "book_id")
    visited_books = scratch.save(spark.range(1).select(F.lit(seed).cast("long").alias("book_id"), F.lit(0).alias("hops")), "seed")
    frontier = visited_books.select("book_id")
    visited_users = None
    for hop in range(1, max_hops + 1):
        users = edges.join(frontier, "book_id", "left_semi").select("user_id").distinct()
        if visited_users is not None:
            users = users.join(visited_users, "user_id", "left_anti")
        users = scratch.save(users, "users")
        visited_users = users if visited_users is None else visited_users.unionByName(users)
        reached = edges.join(users, "user_id", "left_semi").select("book_id").distinct()
        new_books = scratch.save(reached.join(visited_books.select("book_id"), "book_id", "left_anti"), "books")
        visited_books = visited_books.unionByName(new_books.withColumn("hops", F.lit(hop)))
        frontier = new_books
    return visited_books.where(F.col("hops") > 0)


# Most items of one group whose pairs a single join key enumerates.  A group
# holding more (one reader may have rated a third of all books) is cut into
# blocks of about this many items, and every pair of blocks becomes its own
# join key, so no task sees more than about PAIR_BLOCK_ITEMS^2 pairs.
PAIR_BLOCK_ITEMS = 2048


def co_pairs(pairs_of: DataFrame, group: str, item: str, a: str, b: str,
             block_items: int = PAIR_BLOCK_ITEMS, skip: str | None = None) -> DataFrame:
    """(a, b, n) with a < b: the number of groups holding both items.

    ``pairs_of`` holds each (group, item) once.  The self-join on the group
    key enumerates the pairs; its output is reduced by a partial aggregation
    inside the same task before any shuffle.  Groups with more than
    ``block_items`` items are split: their items are hashed into
    ceil(degree / block_items) blocks, an item of block i is sent to the keys
    (i, j) for every j >= i and to (h, i) for every h <= i, and each pair of
    items meets at exactly one key (lower block, higher block).  The table of
    split groups is written first, so Spark sees its size when it picks a join.

    ``skip`` names a boolean column: two rows of a group that both have it set
    are not counted.  In a split group such rows have blocks of their own,
    which never meet each other.
    """
    # Rows with a null group or item never form a pair.
    skipped = F.col(skip) if skip else F.lit(False)
    rows = (pairs_of.select(group, item, skipped.alias("_s"))
            .where(F.col(group).isNotNull() & F.col(item).isNotNull()))
    hot = (
        rows.groupBy(group).agg(F.count(F.lit(1)).alias("_d"), F.count_if("_s").alias("_n"))
        .where(F.col("_d") > block_items)
        .select(group, F.ceil((F.col("_d") - F.col("_n")) / block_items).cast("int").alias("_k"),
                F.ceil(F.col("_n") / block_items).cast("int").alias("_m"))
    )
    hot = Scratch(rows.sparkSession, "pairs").save(hot, "split-groups")
    apart = F.col("_s") & (F.col("_m") > 0)
    block = F.when(apart, F.col("_k") + F.pmod(F.xxhash64(F.col(item)), F.col("_m"))).otherwise(
        F.pmod(F.xxhash64(F.col(item)), F.col("_k")))
    tagged = (
        rows.join(hot, group, "left")
        .select(group, item, "_s", F.coalesce(F.col("_k"), F.lit(1)).alias("_k"), F.coalesce(F.col("_m"), F.lit(0)).alias("_m"))
        .where(F.col("_k") > 0)
        .withColumn("_blk", block.cast("int"))
    )
    # Every pair has a row without the flag, so only those look for partners.
    lower = tagged.where(~F.col("_s")).select(
        group, F.col(item).alias("_x"), F.col("_blk").alias("_i"),
        F.explode(F.sequence(F.col("_blk"), F.col("_k") + F.col("_m") - 1)).alias("_j"))
    upper = tagged.select(
        group, F.col(item).alias("_y"), F.col("_s").alias("_sy"), F.col("_blk").alias("_j"),
        F.explode(F.sequence(F.lit(0), F.least(F.col("_blk"), F.col("_k") - 1))).alias("_i"))
    # Within one block two rows without the flag meet twice; keep x < y there.
    # Across blocks an item sits in one block only, so x != y.
    joined = (
        lower.join(upper, [group, "_i", "_j"])
        .where((F.col("_i") < F.col("_j")) | F.col("_sy") | (F.col("_x") < F.col("_y")))
        .select(F.least("_x", "_y").alias(a), F.greatest("_x", "_y").alias(b))
    )
    return joined.groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))


# Every book is first compared with this many of the most rated books.  Most
# neighbours are among them, and the k-th best of these counts is the bound
# that all other books must reach.
HEAD_BOOKS = 40

# Most readers of one book that may be left out of the pair counts.
MOST_LEFT_OUT = 256


def _best(df: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("book_id").orderBy(F.col("n").desc(), F.col("other_book_id").asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def _both_ways(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Each counted pair as a row of either book."""
    mirrored = F.explode(F.array(
        F.struct(F.col(a).alias("book_id"), F.col(b).alias("other_book_id")),
        F.struct(F.col(b).alias("book_id"), F.col(a).alias("other_book_id"))))
    return pairs.select(mirrored.alias("p"), "n").select("p.book_id", "p.other_book_id", "n")


def leave_out_busy_readers(rated: DataFrame, bounds: DataFrame, most: int = MOST_LEFT_OUT) -> DataFrame:
    """``rated`` with a flag ``left_out`` for the readers of each book who rated the most books.

    ``bounds`` holds the count ``bound`` that a neighbour of a book must reach.
    Two thirds of bound - 1 readers are flagged, ``most`` at most: fewer than
    the bound, so whoever reaches it also shares a reader without the flag.
    A reader of D books costs D * D pairs, so the busiest ones save most.
    """
    busy = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("_d"))
    rows = rated.join(busy, "user_id").select("user_id", "book_id", F.struct("_d", "user_id").alias("_busy"))
    # The constant limit keeps at most this many readers of a book per task before the shuffle.
    w = Window.partitionBy("book_id").orderBy(F.col("_busy").desc())
    ranked = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= most)
    allowed = F.least(F.lit(most), F.floor((F.col("bound") - 1) * 2 / 3))
    last = ranked.join(bounds.select("book_id", allowed.alias("_allowed")), "book_id").where(
        F.col("_rn") <= F.col("_allowed")).groupBy("book_id").agg(F.min("_busy").alias("_last"))
    return rows.join(last, "book_id", "left").select(
        "user_id", "book_id", F.coalesce(F.col("_busy") >= F.col("_last"), F.lit(False)).alias("left_out"))


def co_readership_top_k(fact_ratings: DataFrame, k: int = 10, heads: int = HEAD_BOOKS,
                        most_left_out: int = MOST_LEFT_OUT) -> DataFrame:
    """For every book, the ``k`` books most often co-rated, ties by smaller id.

    The result is that of counting every pair, but most pairs are never made.
    The ``heads`` most rated books are counted with all books; a book's k-th
    best count among them is its bound.  The busiest readers of a book, fewer
    than its bound, are then left out while all other pairs are counted.  Only
    pairs that could still reach a bound have their left-out readers added.
    """
    scratch = Scratch(fact_ratings.sparkSession, "co-readership")
    rated = fact_ratings.select("user_id", "book_id").where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull())
    top = [r["book_id"] for r in rated.groupBy("book_id").count()
           .orderBy(F.col("count").desc(), "book_id").limit(heads).collect()]
    is_head = F.col("book_id").isin(top)
    with_heads = scratch.save(
        rated.join(rated.where(is_head).withColumnRenamed("book_id", "other_book_id"), "user_id")
        .where(F.col("book_id") != F.col("other_book_id"))
        .groupBy("book_id", "other_book_id").agg(F.count(F.lit(1)).alias("n")), "heads")
    others = with_heads.where(~is_head)
    bounds = _best(others, k).where(F.col("rank") == k).select("book_id", F.col("n").alias("bound"))

    rest = scratch.save(leave_out_busy_readers(rated.where(~is_head), bounds, most_left_out), "rest")
    left_out = rest.where("left_out").groupBy("book_id").agg(F.collect_list("user_id").alias("readers"))
    books = scratch.save(rest.select("book_id").distinct().join(bounds, "book_id", "left").join(left_out, "book_id", "left")
                         .select("book_id", F.coalesce("bound", F.lit(0)).alias("bound"),
                                 F.coalesce("readers", F.array().cast("array<long>")).alias("readers")), "books")
    pairs = co_pairs(rest, "user_id", "book_id", "b1", "b2", skip="left_out")
    for side in ("1", "2"):
        pairs = pairs.join(books.select(F.col("book_id").alias(f"b{side}"), F.col("bound").alias(f"bound{side}"),
                                        F.size("readers").alias(f"out{side}")), f"b{side}")
    possible = scratch.save(pairs.where(F.col("n") + F.least("out1", "out2") >= F.least("bound1", "bound2"))
                            .select("b1", "b2", "n"), "possible")
    for side in ("1", "2"):
        possible = possible.join(books.select(F.col("book_id").alias(f"b{side}"), F.col("readers").alias(f"readers{side}")), f"b{side}")
    counted = possible.withColumn("n", F.col("n") + F.size(F.array_intersect("readers1", "readers2")))

    # Head rows hold every book; a head's own neighbours outside the heads are the same rows turned round.
    found = (with_heads.select("book_id", "other_book_id", "n")
             .unionByName(others.select(F.col("other_book_id").alias("book_id"), F.col("book_id").alias("other_book_id"), "n"))
             .unionByName(_both_ways(counted, "b1", "b2")))
    return _best(found, k).select("book_id", F.col("rank").cast("int").alias("rank"), "other_book_id",
                                  F.col("n").cast("long").alias("shared_users"))


# Readers are compared over this many of the most liked books by which of them
# they like, not pair by pair: 2^10 combinations stand for any number of readers.
POPULAR_BOOKS = 10

# About so many (pair of books, reader) rows go into one task.
SHARED_PAIRS_A_TASK = 2_000_000


def _readers_by_two_books(readers: DataFrame) -> DataFrame:
    """(a, b, n): readers who share at least two of their ``books``, and how many.

    ``readers`` holds (user_id, mask, books), each reader's books from the least
    to the most liked.  A reader goes to the task of every book with the more
    liked ones in a list, so popular books gather no readers.  Two readers who
    share n books meet at n (n - 1) / 2 pairs of books.
    """
    pairs = readers.agg(F.sum(F.size("books").cast("long") * (F.size("books") - 1) / 2).alias("n")).first()["n"] or 0
    tasks = max(int(readers.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), int(pairs / SHARED_PAIRS_A_TASK) + 1)
    listed = (readers.where(F.size("books") > 1)
              .select(F.struct("user_id", "mask").alias("reader"), "books", F.posexplode("books").alias("_i", "book"))
              .select("book", "reader", F.slice("books", F.col("_i") + 2, F.size("books")).alias("others"))
              .where(F.size("others") > 0).repartition(tasks, "book"))
    both = (listed.select("book", "reader", F.explode("others").alias("other")).groupBy("book", "other")
            .agg(F.sort_array(F.collect_list("reader")).alias("readers")).where(F.size("readers") > 1))
    met = (both.select("readers", F.posexplode("readers").alias("_i", "a"))
           .select("a", F.explode(F.slice("readers", F.col("_i") + 2, F.size("readers"))).alias("b")))
    n = (F.sqrt(F.count(F.lit(1)) * 8 + 1) + 1) / 2
    return met.groupBy("a", "b").agg(n.cast("int").alias("n"))


def similar_readers(fact_ratings: DataFrame, k: int = 10, min_rating: int = 4,
                    popular: int = POPULAR_BOOKS) -> DataFrame:
    """For every user, the ``k`` users who share most highly rated books, ties by smaller id.

    The result is that of counting every pair, but only readers who share two
    books are paired up.  Each user carries a bit mask of the ``popular`` most
    liked books that they like, which adds these to any count.  A neighbour who
    shares one other book, or none, is found by mask: of each book's readers,
    and of all, the best k + 1 for a mask (the user may be among them) serve
    every user with that mask.
    """
    scratch = Scratch(fact_ratings.sparkSession, "similar-readers")
    liked = fact_ratings.where(F.col("rating") >= min_rating).select("user_id", "book_id").where(
        F.col("user_id").isNotNull() & F.col("book_id").isNotNull())
    likes = scratch.save(liked.groupBy("book_id").agg(F.count(F.lit(1)).alias("_n")), "likes")
    top = [r["book_id"] for r in likes.orderBy(F.col("_n").desc(), "book_id").limit(popular).collect()]
    bit = F.lit(0)
    for i, book in enumerate(top):
        bit = F.when(F.col("book_id") == book, F.lit(1 << i)).otherwise(bit)
    rest = F.when(~F.col("book_id").isin(top), F.struct("_n", "book_id"))
    readers = scratch.save(liked.join(likes, "book_id").groupBy("user_id").agg(
        F.bit_or(bit).alias("mask"), F.sort_array(F.collect_list(rest)).getField("book_id").alias("books")), "readers")

    # Every list of neighbours holds (-shared books, user): its order is that of the result.
    def nearest(groups: str, others: int) -> Column:
        """The first k + 1 users for ``mask``.  They are in the first k + 1 groups by smallest user, as any group has one."""
        def shared(g: Column) -> Column:
            return F.bit_count(g["mask"].bitwiseAND(F.col("mask"))) + others
        ordered = F.sort_array(F.transform(groups, lambda g: F.struct((-shared(g)).alias("s"), g["users"].alias("users"))))
        users = F.transform(F.slice(F.filter(ordered, lambda g: g["s"] < 0), 1, k + 1), lambda g: F.transform(
            g["users"], lambda u: F.struct(g["s"].alias("s"), u.alias("other_user_id"))))
        return F.slice(F.sort_array(F.flatten(users)), 1, k + 1).alias("near")

    def first_users(rows: DataFrame, *keys: str) -> DataFrame:
        """(keys, groups): the k + 1 smallest users of each mask."""
        w = Window.partitionBy(*keys, "mask").orderBy("user_id")
        first = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k + 1)
        if keys:  # Little data, but much work for each row: a fixed number of tasks is not merged.
            first = first.repartition(int(scratch.spark.conf.get("spark.sql.shuffle.partitions", "200")), *keys)
        return (first.groupBy(*keys, "mask").agg(F.sort_array(F.collect_list("user_id")).alias("users"))
                .groupBy(*keys).agg(F.collect_list(F.struct("mask", "users")).alias("groups")))

    by_mask = first_users(readers.select("user_id", "mask")).select("groups", F.explode("groups.mask").alias("mask"))
    # At most 2^popular masks with k + 1 users each.
    found = readers.join(F.broadcast(by_mask.select("mask", nearest("groups", 0))), "mask").select("user_id", "near")
    of_book = readers.select("user_id", "mask", F.explode("books").alias("book_id"))
    by_book = first_users(of_book, "book_id").select("book_id", "groups", F.explode("groups.mask").alias("mask"))
    found_by_book = of_book.join(by_book.select("book_id", "mask", nearest("groups", 1)), ["book_id", "mask"]).select("user_id", "near")

    shared = F.col("n") + F.bit_count(F.col("a.mask").bitwiseAND(F.col("b.mask")))
    both_ways = F.explode(F.array(F.struct(F.col("a.user_id").alias("user_id"), F.col("b.user_id").alias("other_user_id")),
                                  F.struct(F.col("b.user_id").alias("user_id"), F.col("a.user_id").alias("other_user_id"))))
    order = Window.partitionBy("user_id").orderBy("s", "other_user_id")
    counted = (_readers_by_two_books(readers).select(both_ways.alias("p"), (-shared).alias("s")).select("p.*", "s")
               .withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= k)
               .select("user_id", F.array(F.struct("s", "other_user_id")).alias("near")))

    # A neighbour found in several ways has the full count in one of them.
    return (found.unionByName(found_by_book).unionByName(counted).repartition("user_id")
            .select("user_id", F.inline("near")).where(F.col("user_id") != F.col("other_user_id"))
            .groupBy("user_id", "other_user_id").agg(F.min("s").alias("s"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("user_id", "rank", "other_user_id", (-F.col("s")).cast("long").alias("shared_books")))


def tag_cooccurrence(bridge: DataFrame) -> DataFrame:
    """Pairs of tags (tag_a < tag_b) with the number of books carrying both."""
    pairs = co_pairs(bridge.select("book_id", "tag_id"), "book_id", "tag_id", "tag_a", "tag_b")
    return pairs.select("tag_a", "tag_b", F.col("n").cast("long").alias("n_books"))


# About so many liked books have their tags counted in one task.
LIKED_BOOKS_A_TASK = 100_000


def user_tag_affinity(fact_ratings: DataFrame, bridge: DataFrame, k: int = 3, min_rating: int = 4) -> DataFrame:
    """Each user's ``k`` tags most often carried by books they rated ``min_rating`` or more.

    A liked book moves to its reader's task with all its tags in one row; they
    are counted there.
    """
    liked = fact_ratings.where(F.col("rating") >= min_rating).select("user_id", "book_id")
    tags = bridge.groupBy("book_id").agg(F.sort_array(F.collect_list("tag_id")).alias("tags"))
    tasks = max(int(liked.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), liked.count() // LIKED_BOOKS_A_TASK + 1)
    carried = liked.join(tags, "book_id").select("user_id", "tags").repartition(tasks, "user_id")
    counts = carried.select("user_id", F.explode("tags").alias("tag_id")).groupBy("user_id", "tag_id").agg(
        F.count(F.lit(1)).alias("n_books"))
    w = Window.partitionBy("user_id").orderBy(F.col("n_books").desc(), F.col("tag_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        .select("user_id", F.col("rank").cast("int").alias("rank"), "tag_id",
                F.col("n_books").cast("long").alias("n_books"))
    )


def tag_average_rating(fact_ratings: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per tag: rated books carrying it, their ratings and the mean rating.

    Ratings are first reduced to one row per book, so the join with the
    bridge moves per-book sums instead of individual ratings.
    """
    per_book = fact_ratings.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"))
    tags = bridge.select("book_id", "tag_id")
    return tags.join(per_book, "book_id").groupBy("tag_id").agg(
        F.count(F.lit(1)).alias("n_books"),
        F.sum("_n").cast("long").alias("n_ratings"),
        (F.sum("_s").cast("double") / F.sum("_n").cast("double")).alias("mean_rating"))


def user_rating_summary(dim_users: DataFrame, fact_ratings: DataFrame, fact_to_read: DataFrame) -> DataFrame:
    """Per registered user: ratings, mean rating and want-to-read entries."""
    r = fact_ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg(F.col("rating").cast("double")).alias("mean_rating"))
    t = fact_to_read.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_to_read"))
    return dim_users.select("user_id").join(r, "user_id", "left").join(t, "user_id", "left").select(
        "user_id",
        F.coalesce(F.col("n_ratings"), F.lit(0)).cast("long").alias("n_ratings"),
        "mean_rating",
        F.coalesce(F.col("n_to_read"), F.lit(0)).cast("long").alias("n_to_read"))


def book_rating_summary(fact_ratings: DataFrame) -> DataFrame:
    """Per rated book: count, mean and the 1..5 star histogram."""
    stars = [F.count(F.when(F.col("rating") == s, 1)).cast("long").alias(f"stars_{s}") for s in range(1, 6)]
    return fact_ratings.groupBy("book_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_ratings"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"), *stars)


def to_read_conversion(fact_to_read: DataFrame, fact_ratings: DataFrame) -> DataFrame:
    """Per wanted book: want-to-read pairs, how many became ratings, and the ratio."""
    rated = fact_ratings.select("user_id", "book_id", F.lit(1).alias("_rated"))
    joined = fact_to_read.select("user_id", "book_id").join(rated, ["user_id", "book_id"], "left")
    return joined.groupBy("book_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_to_read"),
        F.count("_rated").cast("long").alias("n_rated")).withColumn(
        "conversion", F.col("n_rated").cast("double") / F.col("n_to_read").cast("double"))


def high_quality_ratings(fact_ratings: DataFrame, snapshot: DataFrame, min_score: float = 80) -> DataFrame:
    """Ratings of books whose stored quality score is at least ``min_score``."""
    good = snapshot.where(F.col("quality_score") >= F.lit(min_score).cast("decimal(4,1)")).select("book_id")
    return fact_ratings.join(good, "book_id", "left_semi").select("user_id", "book_id", "rating")
