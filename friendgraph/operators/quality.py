"""Input-quality reports: the dirt in friend lists and profiles that changes results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from friendgraph.functions.text import is_decimal_id, split_fields


def one_way_entries(links: DataFrame) -> DataFrame:
    """``(user_id, friend_id)`` entries of different users not returned by the friend."""
    one_way = links.where((F.col("user_a") != F.col("user_b")) & (F.col("a_lists_b") != F.col("b_lists_a")))
    return one_way.select(
        F.when(F.col("a_lists_b"), F.col("user_a")).otherwise(F.col("user_b")).alias("user_id"),
        F.when(F.col("a_lists_b"), F.col("user_b")).otherwise(F.col("user_a")).alias("friend_id"),
    )


def self_listing_users(edges: DataFrame) -> DataFrame:
    """``(user_id)`` of users whose merged list holds their own id."""
    return edges.where(F.col("user_id") == F.col("friend_id")).select("user_id")


def repeated_friend_entries(entry_bag: DataFrame) -> DataFrame:
    """``(user_id, friend_id, occurrences)`` for ids written more than once for one user."""
    counted = entry_bag.groupBy("user_id", "friend_id").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.where(F.col("occurrences") > 1)


def duplicate_profile_ids(parsed_with_line: DataFrame) -> DataFrame:
    """``(user_id, kept_lines, distinct_texts, winning_line_id)`` for ids with two or more kept lines."""
    per_user = parsed_with_line.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("kept_lines"),
        F.count_distinct("line").alias("distinct_texts"),
        F.max("line_id").alias("winning_line_id"),
    )
    return per_user.where(F.col("kept_lines") >= 2)


def unreadable_birth_dates(profiles: DataFrame, ages: DataFrame) -> DataFrame:
    """``(user_id, dob_text)`` of latest profiles whose birth date does not read as a date."""
    return profiles.join(ages.where(F.col("dob").isNull()), "user_id", "left_semi").select("user_id", "dob_text")


def friends_without_profile(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """``(friend_id, listed_by)`` for listed ids with no kept profile; the count is partial map-side."""
    listed = edges.groupBy("friend_id").agg(F.count(F.lit(1)).alias("listed_by"))
    known = profiles.select(F.col("user_id").alias("friend_id"))
    return listed.join(known, "friend_id", "left_anti")


def profiles_without_friend_lines(profiles: DataFrame, parsed_friends: DataFrame) -> DataFrame:
    """``(user_id)`` of profiled users who lead no kept friend-list line.

    The lists are looked at too, so that a bad id in one fails the job as elsewhere.
    """
    leaders = parsed_friends.where(F.size("friends") >= 0).select("user_id")
    return profiles.select("user_id").join(leaders, "user_id", "left_anti")


def summary_row(metrics: dict[str, DataFrame]) -> DataFrame:
    """One row with a bigint column per metric; each frame holds one row with one ``value``.

    The one-row frames are stacked and pivoted, so no cartesian join is needed.
    """
    names = list(metrics)
    stacked = None
    for name in names:
        part = metrics[name].select(F.lit(name).alias("metric"), F.col("value").cast("long").alias("value"))
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.groupBy().pivot("metric", names).agg(F.first("value")).select(
        *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names]
    )


def saved_count_changes(saved: DataFrame, current: DataFrame) -> DataFrame:
    """``(user_a, user_b, saved_count, current_count)`` for pairs whose saved and current counts differ.

    A pair saved several times is taken from its line of greatest line_id.
    """
    last_saved = saved.groupBy("user_a", "user_b").agg(
        F.max_by("mutual_count", "line_id").alias("saved_count")
    )
    now = current.select("user_a", "user_b", F.col("mutual_count").alias("current_count"))
    both = last_saved.join(now, ["user_a", "user_b"], "full")
    return both.where(~F.col("saved_count").eqNullSafe(F.col("current_count"))).select(
        "user_a", "user_b", "saved_count", "current_count"
    )


def lines_with_unreadable_ids(friend_lines: DataFrame, profile_lines: DataFrame, saved_counts: DataFrame) -> DataFrame:
    """``(source, line_id, file_name, line)`` of the lines that a parser keeps but fails on.

    Those are lines with the right number of fields, in which an id or a count is not a
    decimal integer of at most 64 bits.
    """

    def failing(lines: DataFrame, source: str, sep: str, fields: int, readable: Column) -> DataFrame:
        kept = lines.withColumn("_fields", split_fields("line", sep)).where(F.size("_fields") == fields)
        return kept.where(~readable).select(F.lit(source).alias("source"), "line_id", "file_name", "line")

    first, second = (F.get(F.col("_fields"), i) for i in (0, 1))
    friends = F.filter(F.split(second, ","), lambda t: t != "")
    pair = F.split(first, ",")
    return (
        failing(friend_lines, "friend_lines", "\t", 2, is_decimal_id(first) & F.forall(friends, is_decimal_id))
        .union(failing(profile_lines, "profile_lines", ",", 10, is_decimal_id(first)))
        .union(failing(saved_counts, "saved_pair_counts", "\t", 2, is_decimal_id(second) & (F.size(pair) == 2) & F.forall(pair, is_decimal_id)))
    )
