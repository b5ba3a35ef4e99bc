"""Over how many friendships two users know each other, for many pairs at once.

Most users reach most others within a few steps, through a handful of users with very
many friends. Searching on from such a *hub* would visit a good part of the graph for
every pair. So the steps from the hubs to all users are found first, for all hubs in the
same passes over the graph. They give each pair the shortest way that leads through a hub.

Whatever is shorter avoids all hubs. It is searched for from both users at once, on the
graph without hubs. Each step widens the side with fewer friends to visit, and a pair is
done when its sides meet or its way through a hub can't be beaten any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.operators.adjacency import out_degrees
from friendgraph.operators.skew import HeavyKeys, heavy_keys, split_join, top_keys
from friendgraph.session import materialize

# Users with the most friends; each has a bit of a 64-bit number.
HUBS = 60


def neighbours(links: DataFrame) -> DataFrame:
    """``(user_id, friend_id)`` in both directions of every link between different users."""
    different = links.where("user_a != user_b").select("user_a", "user_b")
    return different.union(different.select("user_b", "user_a")).toDF("user_id", "friend_id")


def steps_from_hubs(edges: DataFrame, hubs: DataFrame, heavy: HeavyKeys) -> DataFrame:
    """``(user_id, reached)``: for each user the ``(steps, hubs)`` by which hubs reach it first.

    ``hubs`` is ``(user_id, hubs)`` with one bit set for each; ``edges`` has both directions.
    Every round goes one step further from all hubs, until none reaches anybody new.
    """
    newest = materialize(hubs.select("user_id", "hubs"), "hub-steps")
    seen, rounds = newest, [newest.withColumn("steps", F.lit(0))]
    while not newest.isEmpty():
        onward = split_join(edges, newest, "user_id", heavy).groupBy("friend_id").agg(F.bit_or("hubs").alias("_hubs"))
        known = seen.groupBy("user_id").agg(F.bit_or("hubs").alias("_known"))
        onward = onward.withColumnRenamed("friend_id", "user_id").join(known, "user_id", "left")
        new = F.col("_hubs").bitwiseAND(F.bitwise_not(F.coalesce("_known", F.lit(0).cast("bigint"))))
        newest = materialize(onward.select("user_id", new.alias("hubs")).where("hubs != 0"), "hub-steps")
        seen = seen.union(newest)
        rounds.append(newest.withColumn("steps", F.lit(len(rounds))))
    every = rounds[0]
    for one in rounds[1:]:
        every = every.union(one)
    return every.groupBy("user_id").agg(F.collect_list(F.struct("steps", "hubs")).alias("reached"))


def ways_through_hubs(pairs: DataFrame, reached: DataFrame, heavy: HeavyKeys) -> DataFrame:
    """Add ``bound``, the shortest way through a hub (null: none), and ``apart``: no way at all can exist."""
    for user, name in (("user_a", "_a"), ("user_b", "_b")):
        pairs = split_join(pairs, reached.select(F.col("user_id").alias(user), F.col("reached").alias(name)), user, heavy, "left")
    meet = lambda a, b: F.when(a["hubs"].bitwiseAND(b["hubs"]) != 0, a["steps"] + b["steps"])
    bound = F.array_min(F.flatten(F.transform("_a", lambda a: F.transform("_b", lambda b: meet(a, b)))))
    # All users of a connected part are reached by the same hubs.
    every = lambda name: F.coalesce(F.aggregate(name, F.lit(0).cast("bigint"), lambda all_, r: all_.bitwiseOR(r["hubs"])), F.lit(0))
    return pairs.select("user_a", "user_b", bound.alias("bound"), (every("_a") != every("_b")).alias("apart"))


def _meet_in_the_middle(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """``(user_a, user_b, steps)`` of pairs with a way in ``edges`` shorter than ``bound`` (null: any way).

    A pair's two sides hold the users reached last from either end (``last``) and those before them.
    """
    key = ["user_a", "user_b"]
    degrees = materialize(out_degrees(edges), "friends-to-visit")
    edges = edges.withColumnRenamed("friend_id", "_next")
    with_degree = lambda side: split_join(side, degrees, "user_id", heavy_keys(side, "user_id"))
    ends = [pairs.select(*key, F.lit(end).alias("end"), F.col(f"user_{end}").alias("user_id"), F.lit(True).alias("last")) for end in "ab"]
    sides, met, steps = materialize(with_degree(ends[0].union(ends[1])), "search-sides"), None, 0
    while True:
        steps += 1
        # Both sides must have users left, and a way of this length must beat the bound.
        work = sides.where("last").groupBy(*key).agg(
            *[F.sum(F.when(F.col("end") == end, F.col("degree"))).alias(f"_{end}") for end in "ab"]
        )
        open_pairs = pairs.where(F.col("bound").isNull() | (F.col("bound") > steps)).join(work, key).where("_a is not null and _b is not null")
        pairs = materialize(open_pairs.select(*key, "bound", F.when(F.col("_a") <= F.col("_b"), "a").otherwise("b").alias("widened")), "open-pairs")
        if pairs.isEmpty():
            return met
        sides = sides.join(pairs.select(*key, "widened"), key)
        grown = sides.where("end = widened and last").select(*key, "end", "user_id")
        reached = split_join(grown, edges, "user_id", heavy_keys(grown, "user_id")).select(*key, "end", F.col("_next").alias("user_id")).distinct()
        # A user's friends are one step nearer, as near or one step further.
        near = sides.where("end = widened").select(*key, "user_id")
        reached = materialize(reached.join(near, [*key, "user_id"], "left_anti"), "reached-users")
        others = sides.where("end != widened and last").select(*key, "user_id")
        found = materialize(reached.join(others, [*key, "user_id"], "left_semi").select(*key, F.lit(steps).alias("steps")).distinct(), "met-pairs")
        met = found if met is None else met.union(found)
        pairs = pairs.drop("widened").join(found, key, "left_anti")
        kept = sides.where("end != widened or last").select(*key, "end", "user_id", (F.col("last") & (F.col("end") != F.col("widened"))).alias("last"), "degree")
        new = with_degree(reached.withColumn("last", F.lit(True))).select(kept.columns)
        sides = materialize(kept.union(new).join(found, key, "left_anti"), "search-sides")


def separations(pairs: DataFrame, links: DataFrame, hubs: int = HUBS) -> DataFrame:
    """``(user_a, user_b, separation)`` for distinct pairs of ids; null where no chain of links joins them.

    ``links`` has a row for each pair of users in which at least one lists the other.
    ``hubs`` (63 at most) changes the way, never the result.
    """
    edges = materialize(neighbours(links), "neighbours")
    degrees = materialize(out_degrees(edges), "neighbour-counts")
    heavy = HeavyKeys.of(top_keys(degrees, "user_id", "degree"))
    most = degrees.orderBy(F.desc("degree"), "user_id").limit(hubs).collect()
    bits = [(r.user_id, 1 << i) for i, r in enumerate(most)]
    top = edges.sparkSession.createDataFrame(bits, "user_id bigint, hubs bigint")
    asked = materialize(pairs.where("user_a != user_b").select("user_a", "user_b"), "asked-pairs")
    reached = materialize(steps_from_hubs(edges, top, heavy), "reached-by-hubs")
    asked = materialize(ways_through_hubs(asked, reached, heavy_keys(asked, "user_a")), "ways-through-hubs")

    names = F.broadcast(top.select("user_id"))
    rest = edges.join(names, "user_id", "left_anti").join(names.withColumnRenamed("user_id", "friend_id"), "friend_id", "left_anti")
    rest = materialize(rest.select("user_id", "friend_id"), "links-without-hubs")
    met = _meet_in_the_middle(asked.where("not apart").select("user_a", "user_b", "bound"), rest)
    found = asked if met is None else asked.join(met, ["user_a", "user_b"], "left")
    steps = F.col("bound") if met is None else F.coalesce("steps", "bound")
    same = pairs.where("user_a = user_b").select("user_a", "user_b", F.lit(0).alias("separation"))
    return found.select("user_a", "user_b", steps.cast("int").alias("separation")).union(same)
