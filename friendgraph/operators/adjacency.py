"""The merged friend graph: edges, adjacency lists, degrees and friend pairs.

The clean graph is a *distinct directed edge table* ``(user_id, friend_id)``:
one row per id in a user's merged list. It is the shape every other job starts
from, because it spreads a popular user's list across partitions by
``(user, friend)`` hash instead of holding it as one value. Adjacency arrays
are built only where a result asks for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.operators.skew import HeavyKeys, split_join, top_keys

# Rows that an id of a list counts for where the list is copied to each pair of its user.
LIST_WEIGHT = 512


def friend_edges(parsed: DataFrame) -> DataFrame:
    """One ``(user_id, friend_id)`` row per friend of every parsed line (a bag)."""
    return parsed.select("user_id", F.explode("friends").alias("friend_id"))


def merged_edges(entries: DataFrame) -> DataFrame:
    """Distinct ``(user_id, friend_id)`` over an entry bag: the merged graph."""
    return entries.select("user_id", "friend_id").distinct()


def merge_adjacency(edges: DataFrame) -> DataFrame:
    """``(user_id, friends, friend_count)``: each user's ascending, duplicate-free friend list.

    ``collect_set`` de-duplicates map-side before the shuffle by user.
    """
    return (
        edges.groupBy("user_id")
        .agg(F.array_sort(F.collect_set("friend_id")).alias("friends"))
        .withColumn("friend_count", F.size("friends").cast("long"))
    )


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(user_id, degree)``: number of distinct ids in each user's merged list."""
    return edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))


def heavy_users(degrees: DataFrame) -> HeavyKeys:
    """The ``k`` users of largest degree (ties: larger id first), fetched once; at most k entries."""
    return HeavyKeys.of(top_keys(degrees, "user_id", "degree"))


def pair_links(edges: DataFrame) -> DataFrame:
    """``(user_a, user_b, a_lists_b, b_lists_a)`` for every unordered pair linked by an entry.

    One aggregation keyed by the pair (at most two rows per key, so no skew).
    A self entry gives ``(u, u, true, false)``.
    """
    a = F.least("user_id", "friend_id")
    b = F.greatest("user_id", "friend_id")
    return (
        edges.select(a.alias("user_a"), b.alias("user_b"), "user_id")
        .groupBy("user_a", "user_b")
        .agg(
            F.bool_or(F.col("user_id") == F.col("user_a")).alias("a_lists_b"),
            F.bool_or((F.col("user_id") == F.col("user_b")) & (F.col("user_a") != F.col("user_b"))).alias("b_lists_a"),
        )
    )


def friend_pairs(links: DataFrame) -> DataFrame:
    """Every friendship once: ``(user_a, user_b)`` with ``user_a <= user_b``."""
    return links.select("user_a", "user_b")


def two_way_pairs(links: DataFrame) -> DataFrame:
    """Pairs of different users who each list the other."""
    return links.where(F.col("a_lists_b") & F.col("b_lists_a")).select("user_a", "user_b")


def two_way_edges(links: DataFrame) -> DataFrame:
    """Both directions of every two-way friendship, as ``(user_id, friend_id)``."""
    pairs = two_way_pairs(links)
    return pairs.select(F.col("user_a").alias("user_id"), F.col("user_b").alias("friend_id")).unionByName(
        pairs.select(F.col("user_b").alias("user_id"), F.col("user_a").alias("friend_id"))
    )


def entries_of_links(links: DataFrame, *others: str) -> DataFrame:
    """``(user_id, friend_id)`` and the columns ``others`` for every entry behind the links of different users."""
    entry = lambda user, friend: F.struct(F.col(user).alias("user_id"), F.col(friend).alias("friend_id"))
    listed = F.array(F.when(F.col("a_lists_b"), entry("user_a", "user_b")), F.when(F.col("b_lists_a"), entry("user_b", "user_a")))
    return links.select(F.explode(listed).alias("_entry"), *others).where("_entry is not null").select("_entry.*", *others)


def pair_friend_lists(links: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Each pair with ``friends_a`` (if a lists b) and ``friends_b`` (if b lists a, b != a).

    The output itself repeats every list once per friendship, so its size is the
    sum of squared degrees; use :mod:`friendgraph.operators.mutual` to intersect.
    The shorter list of a pair goes to the user with the longer one, which is never
    sent with a pair. Pairs of a user with a long list are spread over several tasks,
    each with a copy of it. ``adjacency`` is read several times, so it should be stored.
    """
    sizes = adjacency.select("user_id", "friend_count")
    long_lists = HeavyKeys.of(top_keys(sizes.select("user_id", (F.col("friend_count") * LIST_WEIGHT).alias("ids")), "user_id", "ids"))
    for side in ("user_a", "user_b"):
        links = split_join(links, sizes.toDF(side, f"n_{side}"), side, long_lists, "left")
    a_longer = F.coalesce("n_user_a", F.lit(0)) > F.coalesce("n_user_b", F.lit(0))
    ends = links.select(
        "user_a", "user_b", "a_lists_b", "b_lists_a", a_longer.alias("a_longer"),
        F.when(a_longer, F.col("user_b")).otherwise(F.col("user_a")).alias("short"),
        F.when(a_longer, F.col("user_a")).otherwise(F.col("user_b")).alias("long"),
    )
    with_short = split_join(ends, adjacency.select(F.col("user_id").alias("short"), F.col("friends").alias("_short")), "short", long_lists, "left")
    joined = split_join(
        with_short, adjacency.select(F.col("user_id").alias("long"), F.col("friends").alias("_long")), "long", long_lists, "left",
        spread=["user_a", "user_b"],
    )
    return joined.select(
        "user_a",
        "user_b",
        F.when(F.col("a_lists_b"), F.when(F.col("a_longer"), F.col("_long")).otherwise(F.col("_short"))).alias("friends_a"),
        F.when(F.col("b_lists_a"), F.when(F.col("a_longer"), F.col("_short")).otherwise(F.col("_long"))).alias("friends_b"),
    )


def entry_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """``(user_id, friend_id, change)``: merged entries in only one of two graphs, ``added`` or ``removed``."""
    marked = earlier.withColumn("change", F.lit("removed")).unionByName(later.withColumn("change", F.lit("added")))
    found = marked.groupBy("user_id", "friend_id").agg(F.count(F.lit(1)).alias("_graphs"), F.min("change").alias("change"))
    return found.where("_graphs = 1").drop("_graphs")
