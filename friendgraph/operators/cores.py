"""How deep each user sits in the well-connected middle of the network (its core number).

A user's core number is the greatest ``k`` for which it belongs to a set of users who each
have ``k`` friends in the set. Peeling users off one by one finds it, but can't be
spread. Here every user starts with its number of friends and then, again and again, takes
the greatest ``h`` such that ``h`` of its friends have ``h`` or more. These numbers only
fall, and they come to rest at the core numbers (Lü et al., 2016).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from friendgraph.operators.skew import HeavyKeys, split_join
from friendgraph.session import materialize


def core_numbers(edges: DataFrame, degrees: DataFrame, heavy: HeavyKeys) -> DataFrame:
    """``(user_id, core)`` for every user of ``edges``, which has both directions of each friendship.

    A user's friends are counted by their number before they are brought together, so that
    a user with very many friends needs no more rows than their numbers differ.
    """
    cores = materialize(degrees.select("user_id", F.col("degree").alias("core")), "core-numbers")
    before, now = None, cores.agg(F.sum("core")).first()[0]
    from_top = Window.partitionBy("user_id").orderBy(F.desc("core"))
    while now != before:
        of_friends = split_join(edges, cores.withColumnRenamed("user_id", "friend_id"), "friend_id", heavy)
        counted = of_friends.groupBy("user_id", "core").agg(F.count(F.lit(1)).alias("friends"))
        reached = counted.select("user_id", F.least("core", F.sum("friends").over(from_top)).alias("core"))
        cores = materialize(reached.groupBy("user_id").agg(F.max("core").alias("core")), "core-numbers")
        before, now = now, cores.agg(F.sum("core")).first()[0]
    return cores
