"""Choose users who together reach as many people as possible, each time the one who adds the most.

What a user adds only falls as others are chosen. The users who add the most at one time
can therefore be compared among themselves, until the best of them adds less than somebody
outside may. For that it is enough to know how many people each combination of them
reaches: a small table, however long their lists are. Whoever has been reached is then
taken out of all lists, so that the work shrinks with every step.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.operators.skew import HeavyKeys, split_join
from friendgraph.session import materialize

# Combinations fetched at a time, at most: those of 20 users, or of more with few people to add.
MOST_COMBINATIONS = 1 << 20
USERS_IN_A_LONG = 63


def _compared(best: list) -> int:
    """How many of the ``best`` users can be compared within ``MOST_COMBINATIONS``."""
    people = np.cumsum([r.adds for r in best[:USERS_IN_A_LONG]])
    return max(MOST_COMBINATIONS.bit_length() - 1, int((people <= MOST_COMBINATIONS).sum()))


def widest_reach(edges: DataFrame, heavy_listed: HeavyKeys, k: int = 100) -> DataFrame:
    """``(rank, user_id, newly_reached, total_reached)`` of ``k`` users, or fewer if nobody is left to reach.

    A user reaches itself and all ids that it lists in ``edges``. Of users who add equally
    many, the smallest id is chosen.
    """
    spark = edges.sparkSession
    users = edges.select("user_id").distinct()
    left = edges.where("user_id != friend_id").select("user_id", "friend_id").union(users.select("user_id", "user_id"))
    left, chosen = materialize(left, "people-to-reach"), []
    while len(chosen) < k:
        adds = left.groupBy("user_id").agg(F.count(F.lit(1)).alias("adds"))
        best = adds.orderBy(F.desc("adds"), "user_id").limit(USERS_IN_A_LONG + 1).collect()
        if not best:
            break
        n = _compared(best)
        outside = [(-r.adds, r.user_id) for r in best[n : n + 1]]
        bits = spark.createDataFrame([(r.user_id, 1 << i) for i, r in enumerate(best[:n])], "user_id bigint, bit bigint")
        by_person = left.join(F.broadcast(bits), "user_id").groupBy("friend_id").agg(F.bit_or("bit").alias("users"))
        rows = by_person.groupBy("users").agg(F.count(F.lit(1)).alias("people")).collect()
        combinations, people = np.array([r.users for r in rows]), np.array([r.people for r in rows])

        new = []
        while len(chosen) + len(new) < k:
            less, user, bit = min((-int(people[combinations >> i & 1 == 1].sum()), r.user_id, i) for i, r in enumerate(best[:n]))
            if less == 0 or outside and (less, user) > outside[0]:
                break
            new.append((user, -less))
            people[combinations >> bit & 1 == 1] = 0
        chosen += new
        if len(chosen) < k:
            own = spark.createDataFrame([(user,) for user, _ in new], "user_id bigint")
            reached = left.join(F.broadcast(own), "user_id").select("friend_id").distinct()
            left = materialize(split_join(left, reached, "friend_id", heavy_listed, "left_anti"), "people-to-reach")
    totals = np.cumsum([added for _, added in chosen]).tolist()
    rows = [(i + 1, user, added, total) for i, ((user, added), total) in enumerate(zip(chosen, totals))]
    return spark.createDataFrame(rows, "rank int, user_id bigint, newly_reached bigint, total_reached bigint")
