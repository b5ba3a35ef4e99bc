"""Keeping stored tables current as new deliveries of lines arrive.

Each upsert merges a delivery by key into a stored table. A delivery that is small beside the
table is stored beside it and merged with others later; where a bucket is rewritten, it holds
a delivered key (see :mod:`friendgraph.plans.stored_table`).
Reading the committed table back also cuts the lineage between deliveries.

Every upsert is idempotent: adjacency merges are set unions, profiles keep
the greatest line_id, and counts are recomputed from the stored lists, so
applying a delivery twice changes nothing. Skipped lines of a delivery are
written to ``<store>/rejected/kind=<kind>/delivery=<id>``, replaced when re-applied.

Counts and ages are recomputed for every user that a delivery names, whether or not
the stored lists already hold it. A run that stopped after the lists were committed is
therefore mended by applying its delivery again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.operators import adjacency as adj
from friendgraph.operators import profiles as prof
from friendgraph.operators.mutual import common_neighbour_rows, mutual_counts, with_zero_counts
from friendgraph.plans.stored_table import StoredTable
from friendgraph.session import materialize
from friendgraph.sources.friend_lines import friend_tokens, rejected_friend_lines
from friendgraph.sources.profile_lines import parse_profile_lines, rejected_profile_lines


def merge_lists(lists: DataFrame) -> DataFrame:
    """One row for each user of ``lists``, a stored adjacency that can hold a user several times."""
    whole = F.when(F.count(F.lit(1)) == 1, F.first("friends")).otherwise(F.array_sort(F.array_distinct(F.flatten(F.collect_list("friends")))))
    return lists.groupBy("user_id").agg(whole.alias("friends")).withColumn("friend_count", F.size("friends").cast("long"))


def adjacency_table(spark: SparkSession, store: str) -> StoredTable:
    return StoredTable(spark, f"{store}/adjacency", "user_id bigint, friends array<bigint>, friend_count bigint", merge=merge_lists)


def profiles_table(spark: SparkSession, store: str) -> StoredTable:
    """A stored profile is replaced only by a line with a greater line_id."""
    return StoredTable(spark, f"{store}/profiles", "user_id bigint, name string, dob_text string, line_id bigint", merge=prof.latest_profiles)


def counts_table(spark: SparkSession, store: str) -> StoredTable:
    return StoredTable(spark, f"{store}/counts", "user_a bigint, user_b bigint, mutual_count bigint", ("user_a", "user_b"))


def oldest_ages_table(spark: SparkSession, store: str) -> StoredTable:
    return StoredTable(spark, f"{store}/oldest_friend_age", "user_id bigint, max_friend_age int")


def _quarantine(store: str, kind: str, rejected: DataFrame, delivery_id: int) -> None:
    rejected.write.mode("overwrite").parquet(f"{store}/rejected/kind={kind}/delivery={int(delivery_id)}")


def replace_rows(table: StoredTable, fresh: DataFrame) -> DataFrame:
    """Put ``fresh`` in place of the stored rows with the same keys; returns the new table."""
    fresh = materialize(fresh, "fresh-rows")
    touched = table.buckets_of(fresh)
    kept = table.current(touched).join(fresh.select(*table.key), list(table.key), "left_anti")
    return table.replace(kept.unionByName(fresh), touched)


def store_friend_lines(spark: SparkSession, store: str, delivery: DataFrame, delivery_id: int, merge_now: bool = False) -> None:
    """Merge one delivery of friend-list lines into the stored adjacency at ``store``."""
    _quarantine(store, "friend_lines", rejected_friend_lines(delivery), delivery_id)
    adjacency_table(spark, store).add(adj.merge_adjacency(friend_tokens(delivery)), merge_now)


def upsert_merged_adjacency(spark: SparkSession, store: str, delivery: DataFrame, delivery_id: int) -> DataFrame:
    """As :func:`store_friend_lines`; returns the new table."""
    store_friend_lines(spark, store, delivery, delivery_id)
    return adjacency_table(spark, store).current()


def store_profile_lines(spark: SparkSession, store: str, delivery: DataFrame, delivery_id: int) -> None:
    """Merge one delivery of profile lines into the stored profiles at ``store``."""
    _quarantine(store, "profile_lines", rejected_profile_lines(delivery), delivery_id)
    profiles_table(spark, store).add(prof.latest_profiles(parse_profile_lines(delivery)))


def upsert_latest_profiles(spark: SparkSession, store: str, delivery: DataFrame, delivery_id: int) -> DataFrame:
    """As :func:`store_profile_lines`; returns the new table."""
    store_profile_lines(spark, store, delivery, delivery_id)
    return profiles_table(spark, store).current()


def delivered_users(delivery: DataFrame) -> DataFrame:
    """``user_id`` of users with an entry in a delivery of friend-list lines."""
    return friend_tokens(delivery).select("user_id").distinct()


def recount_pairs_of(adjacency: DataFrame, users: DataFrame) -> DataFrame:
    """``(user_a, user_b, mutual_count)`` of every pair touching ``users``, zeros included.

    A pair's count depends only on its two users' lists, so all other pairs keep theirs.
    """
    edges = adjacency.select("user_id", F.explode("friends").alias("friend_id"))
    touched = users.select("user_id").distinct()
    near = edges.join(touched, "user_id", "left_semi").unionByName(
        edges.join(touched.select(F.col("user_id").alias("friend_id")), "friend_id", "left_semi")
    )
    links = adj.pair_links(near.distinct())
    # Only the lists of the affected pairs' users are expanded or probed.
    ends = links.select(F.col("user_a").alias("user_id")).unionByName(links.select(F.col("user_b").alias("user_id")))
    pair_edges = edges.join(ends.distinct(), "user_id", "left_semi")
    degrees = adjacency.select("user_id", F.col("friend_count").alias("degree"))
    heavy = adj.heavy_users(degrees)
    rows = common_neighbour_rows(
        adj.two_way_pairs(links), pair_edges, degrees, heavy, heavy_listed=lambda: prof.heavy_friends(edges)
    )
    return with_zero_counts(adj.friend_pairs(links), mutual_counts(rows))


def refresh_mutual_friend_counts(spark: SparkSession, store: str, delivery: DataFrame, delivery_id: int) -> DataFrame:
    """Apply one friend-list delivery and bring the stored pair counts up to date; returns the counts."""
    store_friend_lines(spark, store, delivery, delivery_id, merge_now=True)
    after = adjacency_table(spark, store).current()
    return replace_rows(counts_table(spark, store), recount_pairs_of(after, delivered_users(delivery)))


def recompute_oldest_ages(adjacency: DataFrame, profiles: DataFrame, users: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """``(user_id, max_friend_age)`` of ``users``, from the stored lists and profiles."""
    touched = users.select("user_id").distinct()
    edges = adjacency.join(touched, "user_id", "left_semi").select("user_id", F.explode("friends").alias("friend_id"))
    return prof.oldest_friend_age(prof.friend_ages(edges, prof.profile_ages(profiles, as_of)))


def users_listing(adjacency: DataFrame, friends: DataFrame) -> DataFrame:
    """``user_id`` of users whose stored list holds any ``user_id`` of ``friends``."""
    edges = adjacency.select("user_id", F.explode("friends").alias("friend_id"))
    return edges.join(friends.select(F.col("user_id").alias("friend_id")).distinct(), "friend_id", "left_semi").select(
        "user_id"
    )
