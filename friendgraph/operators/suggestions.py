"""People to suggest to each user: those who share the most friends with it.

Comparing every two users who list the same id costs the square of its listings, which
no cluster can pay for an id that a tenth of all users list. Listed ids are therefore
split in two. Users who share an id that isn't popular are compared pair by pair; the
work is the number of entries times ``POPULAR_FROM`` at most.

Users who share popular ids alone can't share more than a user lists of them. Where a
user's ``k``-th suggestion already shares more than that, they are all skipped. For the
other users they are looked up by *combination*: the set of popular ids that a user
lists. Many users have the same one, so that its best candidates, in the order of the
result, are found once for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from friendgraph.operators.skew import HeavyKeys, heavy_keys, split_join
from friendgraph.session import materialize

# Ids listed by more users than this are popular.
POPULAR_FROM = 500
# Candidates of a combination that are tried first, for each suggestion wanted.
FIRST_TRIED = 4


def _best(df: DataFrame, by: str, k: int, place: str) -> DataFrame:
    """The first ``k`` rows of each ``by``: most ``shared_friends`` first, then smaller ``suggested_id``."""
    order = Window.partitionBy(by).orderBy(F.desc("shared_friends"), "suggested_id")
    return df.withColumn(place, F.row_number().over(order)).where(F.col(place) <= k)


def _not_linked(df: DataFrame, links: DataFrame, a: Column, b: Column) -> DataFrame:
    """Rows of ``df`` whose users ``a`` and ``b`` don't list each other in either direction."""
    known = links.select(F.col("user_a").alias("_low"), F.col("user_b").alias("_high"))
    return df.withColumn("_low", F.least(a, b)).withColumn("_high", F.greatest(a, b)).join(known, ["_low", "_high"], "left_anti").drop("_low", "_high")


def users_by_combination(popular: DataFrame) -> DataFrame:
    """``(user_id, ids, combination)``: each user's popular ids and the number of that set.

    ``popular`` are the ``(user_id, friend_id)`` entries of popular ids.
    """
    sets = popular.groupBy("user_id").agg(F.array_sort(F.collect_set("friend_id")).alias("ids"))
    sets = materialize(sets, "popular-friends")
    numbered = materialize(sets.select("ids").distinct().withColumn("combination", F.monotonically_increasing_id()), "combinations")
    return materialize(sets.join(numbered, "ids").select("user_id", "ids", "combination"), "users-by-combination")


def pairs_by_other_friends(others: DataFrame, users: DataFrame, links: DataFrame, heavy: HeavyKeys) -> DataFrame:
    """``(user_id, suggested_id, shared_friends)`` of users who share an id that isn't popular, both ways round.

    ``others`` are the entries of these ids. Shared popular ids count as well.
    """
    entries = split_join(others, users.select("user_id", "ids"), "user_id", heavy, "left")
    side = lambda name: entries.select("friend_id", F.col("user_id").alias(f"user_{name}"), F.col("ids").alias(f"ids_{name}"))
    both = F.when(F.col("ids_a").isNull() | F.col("ids_b").isNull(), 0).otherwise(F.size(F.array_intersect("ids_a", "ids_b")))
    pairs = side("a").join(side("b"), "friend_id").where("user_a < user_b").select("user_a", "user_b", both.alias("popular"))
    pairs = pairs.groupBy("user_a", "user_b").agg((F.count(F.lit(1)) + F.max("popular")).alias("shared_friends"))
    pairs = pairs.join(links, ["user_a", "user_b"], "left_anti")
    directions = F.array(F.struct(F.col("user_a").alias("u"), F.col("user_b").alias("v")), F.struct(F.col("user_b").alias("u"), F.col("user_a").alias("v")))
    return pairs.select(F.explode(directions).alias("d"), "shared_friends").selectExpr("d.u as user_id", "d.v as suggested_id", "shared_friends")


def users_with_room(users: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """``(user_id, combination, least)``: users for whom sharing popular ids alone can be enough.

    ``found`` are their best ``k`` others so far, with ``rank``. Whoever shares fewer than ``least`` is too late.
    """
    last = found.where(F.col("rank") == k).select("user_id", F.col("shared_friends").alias("_last"))
    room = users.join(last, "user_id", "left").withColumn("least", F.greatest(F.coalesce("_last", F.lit(1)), F.lit(1)))
    return room.where(F.size("ids") >= F.col("least")).select("user_id", "combination", "least")


def _candidates(users: DataFrame, most: int) -> DataFrame:
    """``(combination, suggested_id, shared_friends, place)``: the first ``most`` users for each combination."""
    each = users.select("combination", "ids").distinct().select("combination", F.explode("ids").alias("id"))
    other = each.withColumnRenamed("combination", "_other")
    alike = each.join(other, "id").groupBy("combination", "_other").agg(F.count(F.lit(1)).alias("shared_friends"))
    # No more than the first ones of each combination can be among the first ones for another.
    first = Window.partitionBy("combination").orderBy("user_id")
    members = users.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= most)
    members = members.select(F.col("combination").alias("_other"), F.col("user_id").alias("suggested_id"))
    return _best(alike.join(members, "_other").drop("_other"), "combination", most, "place")


def by_popular_friends(room: DataFrame, users: DataFrame, found: DataFrame, links: DataFrame, k: int) -> DataFrame:
    """``(user_id, suggested_id, shared_friends)``: what users with room can gain from popular ids alone.

    Friends and users already found take up places among the candidates. Where too few
    are left, more candidates are tried, until there are enough or none left.
    """
    most, gained = FIRST_TRIED * k, None
    while not room.isEmpty():
        best = materialize(_candidates(users, most), "popular-candidates")
        tried = split_join(room, best, "combination", heavy_keys(room, "combination")).where("shared_friends >= least and suggested_id != user_id")
        tried = _not_linked(tried, links, F.col("user_id"), F.col("suggested_id"))
        tried = tried.join(found.select("user_id", "suggested_id"), ["user_id", "suggested_id"], "left_anti")
        tried = materialize(tried.select("user_id", "suggested_id", "shared_friends"), "popular-suggestions")
        gained = tried if gained is None else gained.union(tried)
        # The list of a combination goes on if it is full and its last candidate isn't too late.
        more = best.where(F.col("place") == most).select("combination", F.col("shared_friends").alias("_last"))
        enough = tried.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= k)
        room = room.join(more, "combination").where("_last >= least").join(enough, "user_id", "left_anti")
        room = materialize(room.select("user_id", "combination", "least"), "users-with-room")
        most *= 8
    return found.select("user_id", "suggested_id", "shared_friends").limit(0) if gained is None else gained.distinct()


def friend_suggestions(
    edges: DataFrame, links: DataFrame, heavy: HeavyKeys, heavy_listed: HeavyKeys, k: int = 10, popular_from: int = POPULAR_FROM
) -> DataFrame:
    """``(user_id, suggested_id, shared_friends, rank)``: each user's best ``k`` users that it isn't linked to.

    ``edges`` are the merged entries, ``links`` the pairs in which at least one lists the
    other. ``popular_from`` changes the way, never the result.
    """
    popular = edges.groupBy("friend_id").agg(F.count(F.lit(1)).alias("_listed")).where(F.col("_listed") > popular_from)
    marked = materialize(split_join(edges, popular, "friend_id", heavy_listed, "left"), "marked-entries")
    links = links.select("user_a", "user_b")
    users = users_by_combination(marked.where("_listed is not null"))
    pairs = pairs_by_other_friends(marked.where("_listed is null").select("user_id", "friend_id"), users, links, heavy)
    found = materialize(_best(pairs, "user_id", k, "rank"), "suggestions")
    gained = by_popular_friends(users_with_room(users, found, k), users, found, links, k)
    return _best(found.drop("rank").union(gained), "user_id", k, "rank").select("user_id", "suggested_id", "shared_friends", "rank")
