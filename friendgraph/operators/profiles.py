"""Profiles, ages, and attaching them to friends.

Profiles are joined to the graph only after the graph work is done (ids are
intersected first, details attached last), and ages are computed once per
profile, not once per friendship entry. Joins on a friend id use the heavy-key
split, because a popular user is listed by a large share of all users.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.functions.dates import as_of_column, lenient_mdy_date, whole_years_between
from friendgraph.operators.ranking import rows_at_group_max
from friendgraph.operators.skew import HeavyKeys, heavy_keys, lookup
from friendgraph.session import materialize


def latest_profiles(parsed: DataFrame) -> DataFrame:
    """``(user_id, name, dob_text, line_id)``: per user, the kept line with the greatest line_id."""
    latest = parsed.groupBy("user_id").agg(F.max_by(F.struct("name", "dob_text", "line_id"), "line_id").alias("_p"))
    return latest.select("user_id", "_p.name", "_p.dob_text", "_p.line_id")


def profiles_as_of(parsed: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """``(as_of, user_id, name, dob_text, line_id)``: each user's latest profile as it was known at each of ``dates``.

    A kept line is known from the UTC day of its ``file_time`` on. Per user, only the best
    line that became known between two dates is kept, so a user has at most one for each
    date, however often its profile was corrected.
    """
    if not dates:
        return parsed.select(F.lit(None).cast("date").alias("as_of"), "user_id", "name", "dob_text", "line_id").limit(0)
    days = F.array(*[F.lit(d) for d in sorted(set(dates))]).cast("array<date>")
    known_at = F.array_min(F.filter(days, lambda d: d >= F.to_date("file_time")))
    best = F.max_by(F.struct("line_id", "name", "dob_text"), "line_id").alias("best")
    each = parsed.withColumn("since", known_at).where("since is not null").groupBy("user_id", "since").agg(best)
    users = each.groupBy("user_id").agg(F.collect_list(F.struct("since", "best")).alias("lines"))
    dated = users.withColumn("as_of", F.explode(days))
    known = F.transform(F.filter("lines", lambda l: l["since"] <= F.col("as_of")), lambda l: l["best"])
    return dated.withColumn("p", F.array_max(known)).where("p is not null").select("as_of", "user_id", "p.name", "p.dob_text", "p.line_id")


def profile_ages(profiles: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """``(user_id, dob, age)``: lenient birth date and whole years at ``as_of`` (0 when unreadable)."""
    dob = lenient_mdy_date("dob_text")
    return profiles.select("user_id", dob.alias("dob")).select(
        "user_id", "dob", whole_years_between("dob", as_of_column(as_of)).alias("age")
    )


def heavy_friends(edges: DataFrame) -> HeavyKeys:
    """The most-listed ids of ``edges`` and their in-degrees (bounded, fetched once)."""
    return heavy_keys(edges, "friend_id")


def friend_profiles(edges: DataFrame, profiles: DataFrame, heavy: HeavyKeys | None = None) -> DataFrame:
    """``(user_id, friend_id, name, dob_text)`` for every merged entry; nulls without a profile."""
    dim = profiles.select(F.col("user_id").alias("friend_id"), "name", "dob_text")
    heavy = heavy if heavy is not None else heavy_friends(edges)
    return lookup(edges, dim, "friend_id", heavy).select("user_id", "friend_id", "name", "dob_text")


def friend_ages(edges: DataFrame, ages: DataFrame, heavy: HeavyKeys | None = None) -> DataFrame:
    """``(user_id, friend_id, age)`` for every merged entry; null age without a profile."""
    dim = ages.select(F.col("user_id").alias("friend_id"), "age")
    heavy = heavy if heavy is not None else heavy_friends(edges)
    return lookup(edges, dim, "friend_id", heavy).select("user_id", "friend_id", "age")


def oldest_friend_age(ages_of_friends: DataFrame) -> DataFrame:
    """``(user_id, max_friend_age)``: greatest friend age per user, null when no friend has a profile."""
    return ages_of_friends.groupBy("user_id").agg(F.max("age").alias("max_friend_age"))


def oldest_friends(
    ages_of_friends: DataFrame, profiles: DataFrame, heavy_users: HeavyKeys, heavy_listed: HeavyKeys
) -> DataFrame:
    """``(user_id, friend_id, age, name)``: the friends of greatest known age per user, ties kept.

    ``heavy_users`` are the users with the longest lists, ``heavy_listed`` the most-listed ids.
    """
    known = ages_of_friends.where(F.col("age").isNotNull())
    top = rows_at_group_max(known, "user_id", "age", heavy_users)
    names = profiles.select(F.col("user_id").alias("friend_id"), "name")
    return lookup(top, names, "friend_id", heavy_listed).select("user_id", "friend_id", "age", "name")


def attach_details(mutual: DataFrame, profiles: DataFrame) -> DataFrame:
    """Replace ``mutual_friends`` by ``details``: ascending ``struct(user_id, name, dob_text)`` per id.

    Lists are exploded to rows, names attached by a skew-safe join and the
    structs re-collected per pair; a pair with no mutual friend gets ``[]``.
    Other columns of ``mutual`` are kept. ``mutual`` is written once, to find the
    ids that are a mutual friend of very many pairs before the join.
    """
    mutual = materialize(mutual, "mutual-lists")
    keep = [c for c in mutual.columns if c not in ("mutual_friends",)]
    rows = mutual.select(*keep, F.explode_outer("mutual_friends").alias("friend_id"))
    dim = profiles.select(F.col("user_id").alias("friend_id"), "name", "dob_text")
    named = lookup(rows, dim, "friend_id")
    entry = F.when(
        F.col("friend_id").isNotNull(),
        F.struct(F.col("friend_id").alias("user_id"), F.col("name"), F.col("dob_text")),
    )
    return named.groupBy(*keep).agg(F.array_sort(F.collect_list(entry)).alias("details"))


def oldest_friend_age_at(edges: DataFrame, profiles: DataFrame, dates: Sequence[dt.date], heavy: HeavyKeys) -> DataFrame:
    """``(as_of, user_id, max_friend_age)``: :func:`oldest_friend_age` at each of ``dates``.

    The oldest friend is the one born first, at whatever date, so each user's friends are
    gone through once for all dates. Unreadable birth dates count as age 0.
    """
    born = profiles.select(F.col("user_id").alias("friend_id"), F.lit(True).alias("_known"), lenient_mdy_date("dob_text").alias("dob"))
    oldest = lookup(edges, born, "friend_id", heavy).groupBy("user_id").agg(
        F.min("dob").alias("dob"), F.bool_or(F.col("_known") & F.col("dob").isNull()).alias("_unreadable")
    )
    days = F.array(*[F.lit(d) for d in dates]).cast("array<date>")
    age = whole_years_between("dob", F.col("as_of"))
    greatest = F.when(F.col("_unreadable"), F.greatest(age, F.lit(0))).when(F.col("dob").isNotNull(), age)
    return oldest.withColumn("as_of", F.explode(days)).select("as_of", "user_id", greatest.alias("max_friend_age"))
