"""How important each user is: it counts who lists it, not just how many (PageRank).

A user passes 85% of its importance on to those it lists, in equal parts, or to everybody
if it lists nobody. The rest is the same for all. Repeating this from any start comes ever
closer to the only importances that stay as they are.

How close is known at each step. If no importance changes by more than ``error`` times the
part that all users get, then none is further than ``error`` of itself from its final
value, as changes are passed on in the same way as importance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.operators.adjacency import out_degrees
from friendgraph.operators.skew import HeavyKeys, split_join
from friendgraph.session import materialize

PASSED_ON = 0.85


def user_importance(users: DataFrame, edges: DataFrame, heavy: HeavyKeys, error: float = 0.01) -> DataFrame:
    """``(user_id, importance)`` for every distinct ``user_id`` of ``users``, which must hold all ids of ``edges``.

    Entries of users who list themselves don't count. The values add up to 1.
    """
    edges = materialize(edges.where("user_id != friend_id").select("user_id", "friend_id"), "entries-of-others")
    listed = edges.groupBy(F.col("friend_id").alias("user_id")).agg(F.count(F.lit(1)).alias("_times"))
    known = users.select("user_id").distinct().join(out_degrees(edges), "user_id", "left").join(listed, "user_id", "left")
    known = materialize(known.select("user_id", "degree", F.coalesce("_times", F.lit(0)).alias("times")), "listed-users")
    n, times = known.agg(F.count(F.lit(1)), F.sum("times")).first()
    if not n:
        return known.select("user_id", F.lit(0.0).alias("importance"))
    base = (1 - PASSED_ON) / n
    # Close to the result where most friendships go both ways.
    start = base + PASSED_ON * (F.col("times") / times if times else F.lit(1 / n))
    state, change = materialize(known.select("user_id", "degree", start.alias("importance")), "importance"), None
    while change is None or change > error * base:
        to_all = state.where("degree is null").agg(F.sum("importance")).first()[0] or 0.0
        parts = state.where("degree is not null").select("user_id", (F.col("importance") / F.col("degree")).alias("part"))
        passed = split_join(edges, parts, "user_id", heavy).groupBy(F.col("friend_id").alias("user_id")).agg(F.sum("part").alias("part"))
        new = base + PASSED_ON * (F.coalesce("part", F.lit(0.0)) + to_all / n)
        state = state.join(passed, "user_id", "left").select("user_id", "degree", new.alias("importance"), F.abs(new - F.col("importance")).alias("change"))
        state = materialize(state, "importance")
        change = state.agg(F.max("change")).first()[0]
    return state.select("user_id", "importance")
