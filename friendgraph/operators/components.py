"""Connected components of an edge table, computed by alternating star contractions.

Each round hangs every node's larger neighbours on its smallest neighbour (large
star), then every node's smaller neighbours on the smallest of them (small star).
The edges end as stars around the smallest node of each component after a number
of rounds that grows with the logarithm of the graph. No node's neighbours are
gathered anywhere: minima are partial aggregates, and a hub's edges are rows of an
ordinary join that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node that has an edge to another node.

    ``component`` is the smallest node reachable. Edges with a null end and
    edges from a node to itself are ignored; an empty table gives no rows. The
    edges of each round are written to the shared work folder, so a lost
    executor costs one round at most.
    """
    stars = materialize(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v")))
        .distinct(),
        "component-edges",
    )
    before, now = None, _state(stars)
    while now[0] and now != before:
        stars = materialize(_small_star(_large_star(stars)), "component-edges")
        before, now = now, _state(stars)
    nodes = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(nodes.select("component", "component").distinct())
