"""Top rows with ties, globally or per group, without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from friendgraph.operators.skew import HeavyKeys, split_join, top_keys


def rows_at_max(df: DataFrame, value: str) -> DataFrame:
    """Every row whose ``value`` equals the column's maximum, all ties kept.

    The maximum is a partial aggregate (one row) joined back by broadcast on the
    value, so ties of any number are filtered in parallel. No rows for an empty input.
    """
    top = df.agg(F.max(value).alias("_top"))
    return df.join(F.broadcast(top), F.col(value) == F.col("_top")).drop("_top")


def rows_at_group_max(df: DataFrame, group: str, value: str, heavy: HeavyKeys) -> DataFrame:
    """Rows whose ``value`` equals the greatest non-null ``value`` of their ``group``, ties kept.

    The per-group maximum is partially aggregated; joining it back uses the
    heavy-key split so a very large group is not funnelled into one task.
    """
    top = df.groupBy(group).agg(F.max(value).alias("_top"))
    joined = split_join(df, top, group, heavy)
    return joined.where(F.col(value) == F.col("_top")).drop("_top")


def rank_descending(df: DataFrame, value: str) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows with a strictly greater ``value``.

    Ranks are computed on the histogram of values (one row per distinct value),
    never by sorting all rows in one partition, then joined back by value.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    # One row per distinct value: the running sum over this small histogram is the only ordered step.
    running = Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(value, (F.coalesce(F.sum("_n").over(running), F.lit(0)) + 1).cast("int").alias("rank"))
    # Many rows can share one value (most friends share 0 mutual friends): the histogram
    # gives each value's row count, so the heaviest values are salted in the join back.
    heavy = HeavyKeys.of(top_keys(hist, value, "_n"))
    return split_join(df, ranks, value, heavy)
