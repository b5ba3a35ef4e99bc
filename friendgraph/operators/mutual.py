"""Mutual friends of friend pairs, without shipping whole lists.

The mutual friends of a two-way pair ``(a, b)`` are the ids in both merged
lists. Instead of bringing both lists to every pair (which costs the sum of
squared degrees), each pair is *oriented* to its endpoint of smaller degree
``x``; ``x``'s entries ``(x, c)`` are joined to the pair and kept when the
other endpoint ``y`` also lists ``c`` (a semi join on ``(y, c)``). The work is
the sum over pairs of the smaller degree, O(m^1.5) for m entries
(Chiba and Nishizeki 1985; Suri and Vassilvitskii 2011), and no row ever holds
a whole list.

Heavy users: the join of entries to pairs gives a row for each entry and pair of
``x``, which can be very many where neither is. ``x`` is therefore split by that
product: its entries are spread over several tasks and its pairs copied to each
(see :func:`friendgraph.operators.skew.split_join`).
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.operators.skew import HeavyKeys, rows_per_split, salted_join, split_join, top_keys
from friendgraph.session import materialize


def orient_pairs(pairs: DataFrame, degrees: DataFrame, heavy: HeavyKeys) -> DataFrame:
    """Add ``x`` (endpoint of smaller ``(degree, id)``), ``y`` (the other) and ``degree_x``.

    ``pairs`` has ``user_a``, ``user_b``; both endpoints must have a degree.
    """
    deg_a = degrees.select(F.col("user_id").alias("user_a"), F.col("degree").alias("_deg_a"))
    deg_b = degrees.select(F.col("user_id").alias("user_b"), F.col("degree").alias("_deg_b"))
    with_a = split_join(pairs, deg_a, "user_a", heavy)
    with_b = split_join(with_a, deg_b, "user_b", heavy)
    a_first = (F.col("_deg_a") < F.col("_deg_b")) | (
        (F.col("_deg_a") == F.col("_deg_b")) & (F.col("user_a") < F.col("user_b"))
    )
    return with_b.select(
        "user_a",
        "user_b",
        F.when(a_first, F.col("user_a")).otherwise(F.col("user_b")).alias("x"),
        F.when(a_first, F.col("user_b")).otherwise(F.col("user_a")).alias("y"),
        F.when(a_first, F.col("_deg_a")).otherwise(F.col("_deg_b")).alias("degree_x"),
    )


def common_neighbour_rows(
    pairs: DataFrame,
    edges: DataFrame,
    degrees: DataFrame,
    heavy: HeavyKeys,
    sample_size: int | None = None,
    heavy_listed: HeavyKeys | Callable[[], HeavyKeys] | None = None,
) -> DataFrame:
    """``(user_a, user_b, common_id, weight)``: one row per id listed by both users of a pair.

    ``edges`` are distinct ``(user_id, friend_id)`` entries, ``degrees`` their
    per-user counts and ``heavy`` the top users by degree (see
    :func:`friendgraph.operators.adjacency.heavy_users`). ``weight`` is 1.

    With ``sample_size`` the smaller list of a pair is hash-sampled down to
    about that many entries before probing, and each kept row carries weight
    ``1/rate``; summing weights then estimates the count without bias. Lists
    no longer than ``sample_size`` are not sampled, so their counts stay exact.

    ``heavy_listed`` (the most-listed ids and their in-degrees) lets the probe
    split its hot keys: a probe key ``(y, c)`` receives at most
    ``min(degree(y), in-degree(c))`` rows, so only heavy ``y`` with heavy ``c``
    can be hot, and those keys are salted. It may be given as a function, called
    only when some user's degree is large enough for a probe key to be hot.
    """
    # Written once: the pairs are counted before they are joined.
    oriented = materialize(orient_pairs(pairs, degrees, heavy), "oriented-pairs")
    entries = edges.select(F.col("user_id").alias("x"), F.col("friend_id").alias("common_id"))
    if sample_size is None:
        entries = entries.withColumn("weight", F.lit(1.0))
    else:
        xdeg = degrees.select(F.col("user_id").alias("x"), F.col("degree").alias("_deg"))
        entries = split_join(entries, xdeg, "x", heavy)
        rate = F.least(F.lit(1.0), F.lit(float(sample_size)) / F.col("_deg"))
        # Users sample their lists independently, so that errors do not add up over pairs.
        unit = F.xxhash64("x", "common_id").bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
        entries = entries.where(unit < rate).select("x", "common_id", (F.lit(1.0) / rate).alias("weight"))
    expanded = split_join(entries, oriented, "x", _heavy_by_output(oriented, sample_size))
    probe = edges.select(F.col("user_id").alias("y"), F.col("friend_id").alias("common_id"))
    hot = hot_probe_keys(heavy, heavy_listed, rows_per_split(edges)) if heavy_listed is not None else []
    kept = salted_join(expanded, probe, ["y", "common_id"], hot, "left_semi", spread=["user_a", "user_b"])
    return kept.select("user_a", "user_b", "common_id", "weight")


def _heavy_by_output(oriented: DataFrame, sample_size: int | None) -> HeavyKeys:
    """Users ``x`` whose entries times pairs are too many rows for one task."""
    entries = F.col("degree_x") if sample_size is None else F.least("degree_x", F.lit(sample_size))
    return HeavyKeys.of(top_keys(oriented.groupBy("x").agg(F.sum(entries).alias("_rows")), "x", "_rows"))


def hot_probe_keys(
    heavy: HeavyKeys, heavy_listed: HeavyKeys | Callable[[], HeavyKeys], per_split: int
) -> list[tuple]:
    """``((y, c), splits)`` for probe keys whose row bound ``min(degree(y), in-degree(c))`` exceeds ``per_split``."""
    if all(degree <= per_split for degree in heavy.weights.values()):
        return []
    if callable(heavy_listed):
        heavy_listed = heavy_listed()
    out = []
    for y, degree in heavy.weights.items():
        if degree <= per_split:
            continue
        for c, listed in heavy_listed.weights.items():
            bound = min(degree, listed)
            if bound > per_split:
                out.append(((y, c), math.ceil(bound / per_split)))
    return out


def mutual_lists(common_rows: DataFrame) -> DataFrame:
    """``(user_a, user_b, mutual_friends)``: ascending common ids per pair with at least one."""
    return common_rows.groupBy("user_a", "user_b").agg(F.array_sort(F.collect_list("common_id")).alias("mutual_friends"))


def mutual_counts(common_rows: DataFrame) -> DataFrame:
    """``(user_a, user_b, mutual_count)`` per pair with at least one common id (partial count map-side)."""
    return common_rows.groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("mutual_count"))


def with_empty_lists(pairs: DataFrame, lists: DataFrame) -> DataFrame:
    """Every row of ``pairs`` (other columns kept) with its list from ``lists``, empty when it has none."""
    empty = F.array().cast("array<bigint>")
    return pairs.join(lists, ["user_a", "user_b"], "left").select(
        *pairs.columns, F.coalesce(F.col("mutual_friends"), empty).alias("mutual_friends")
    )


def with_zero_counts(pairs: DataFrame, counts: DataFrame, value: str = "mutual_count") -> DataFrame:
    """Every pair of ``pairs`` with its count from ``counts``, 0 when it has none."""
    return pairs.join(counts, ["user_a", "user_b"], "left").select(
        "user_a", "user_b", F.coalesce(F.col(value), F.lit(0)).cast("long").alias(value)
    )
