"""Triangles of the two-way friend graph.

A two-way friendship joins two different users who list each other; a
triangle is three users pairwise joined that way. Triangles are never listed:
the per-pair common-friend counts of the two-way graph (each triangle adds 1 to
each of its three pairs) give every other measure by sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.operators.common_friends import common_friend_counts


def two_way_mutual_counts(links: DataFrame) -> DataFrame:
    """``(user_a, user_b, mutual_count bigint)``: exact common two-way friends of every two-way pair."""
    return common_friend_counts(links.where("a_lists_b and b_lists_a"))


def triangles_per_user(links: DataFrame, pair_counts: DataFrame) -> DataFrame:
    """``(user_id, two_way_friends, triangles)`` for every user with a two-way friend.

    A user's triangles are half the sum of the counts of its pairs, since each
    of its triangles has two pairs through it.
    """
    ends = pair_counts.select(F.col("user_a").alias("user_id"), "mutual_count").unionByName(
        pair_counts.select(F.col("user_b").alias("user_id"), "mutual_count")
    )
    return ends.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("two_way_friends"),
        F.expr("sum(mutual_count) div 2").alias("triangles"),
    )


def total_triangles(pair_counts: DataFrame) -> DataFrame:
    """One row ``triangles``: a third of the sum of pair counts, 0 for an empty graph."""
    return pair_counts.agg(F.expr("coalesce(sum(mutual_count), 0) div 3").alias("triangles"))


def clustering_coefficient(per_user: DataFrame) -> DataFrame:
    """``(user_id, k, t, coefficient)``: 2t / (k(k-1)), null when k < 2."""
    k = F.col("two_way_friends")
    t = F.col("triangles")
    return per_user.select(
        "user_id",
        k.alias("k"),
        t.alias("t"),
        F.when(k >= 2, (F.lit(2.0) * t) / (k * (k - 1))).alias("coefficient"),
    )
