"""Joins that stay balanced when one key holds a large share of the rows.

Friend graphs are heavily skewed: one user may lead a third of all lines or be
listed by millions. A plain shuffle join sends every row of such a key to one
task. Here the keys with more than ``rows_per_split`` rows are found first,
together with their weight (row count or degree). There can be only one for every
``rows_per_split`` rows, so they are fetched to the driver as a small table. Such a
key is *salted*: its rows on the big side are spread over
``ceil(weight / rows_per_split)`` sub-keys by a hash of other columns, and its
rows on the small side are copied once per sub-key. The join then runs on
``(key, salt)`` as one shuffle join in which no task receives more than about
``rows_per_split`` rows of any key. When no key is that heavy the join is
planned as an ordinary join.

``rows_per_split`` defaults to ``ROWS_PER_SPLIT`` and can be set per session
with the ``friendgraph.skew.rowsPerSplit`` configuration.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that one task should receive at most, before the key is split.
ROWS_PER_SPLIT = 1 << 20
ROWS_PER_SPLIT_CONF = "friendgraph.skew.rowsPerSplit"


@dataclass(frozen=True)
class HeavyKeys:
    """The heaviest keys of some table and their weights (see :func:`top_keys`)."""

    weights: dict

    @classmethod
    def of(cls, top: DataFrame) -> "HeavyKeys":
        """Fetch a ``(key, weight)`` frame of bounded size, such as :func:`top_keys` returns."""
        return cls({r[0]: int(r[1]) for r in top.collect()})

    def splits(self, per_split: int) -> dict:
        """Keys heavier than ``per_split`` and the number of splits each gets."""
        out = {}
        for key, weight in self.weights.items():
            n = math.ceil(weight / per_split)
            if n > 1:
                out[key] = n
        return out


def top_keys(counts: DataFrame, key: str, weight: str) -> DataFrame:
    """``(key, weight)`` of all keys that are heavy enough to be split.

    There is at most one for every ``rows_per_split`` rows counted in ``weight``.
    """
    return counts.where(F.col(weight) > rows_per_split(counts)).select(key, F.col(weight).alias("weight"))


def heavy_keys(df: DataFrame, key: str) -> HeavyKeys:
    """The keys of ``df`` with enough rows to be split (counts partially aggregated map-side)."""
    return HeavyKeys.of(top_keys(df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")), key, "_rows"))


def rows_per_split(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(ROWS_PER_SPLIT_CONF, str(ROWS_PER_SPLIT)))


def split_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    heavy: HeavyKeys,
    how: str = "inner",
    spread: Sequence[str] | None = None,
) -> DataFrame:
    """Join ``big`` to ``small`` on ``key``, splitting heavy keys over several tasks.

    Rows of ``big`` are spread over a heavy key's splits by a hash of
    ``spread`` (default: all other columns); rows of ``small`` for a heavy key
    are copied to every split, so ``small`` should hold few rows per heavy key.
    ``how`` is as in :func:`salted_join`; every row of ``big`` meets each matching
    row of ``small`` exactly once, as in an unsplit join.
    """
    splits = heavy.splits(rows_per_split(big))
    return salted_join(big, small, [key], [(k, n) for k, n in splits.items()], how, spread)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    splits: list[tuple],
    how: str = "inner",
    spread: Sequence[str] | None = None,
) -> DataFrame:
    """Join on ``keys`` where each listed key value ``(*key, n)`` is spread over ``n`` tasks.

    ``splits`` is a short list fetched from bounded heavy-key tables; with no
    entry the join is planned as an ordinary one. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``.
    """
    keys = list(keys)
    if not splits:
        return big.join(small, keys, how)
    schema = ", ".join(f"{k} bigint" for k in keys) + ", _splits int"
    table = F.broadcast(big.sparkSession.createDataFrame([(*k, n) if isinstance(k, tuple) else (k, n) for k, n in splits], schema))
    spread_cols = list(spread) if spread else [c for c in big.columns if c not in keys]
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread_cols]), F.col("_splits")).cast("int")
    big_salted = big.join(table, keys, "left").select(*big.columns, F.coalesce(bucket, F.lit(0)).alias("_salt"))
    copies = F.when(F.col("_splits").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("_splits") - 1))
    small_salted = small.join(table, keys, "left").select(*small.columns, F.explode(copies).alias("_salt"))
    return big_salted.join(small_salted, [*keys, "_salt"], how).drop("_salt")


def lookup(big: DataFrame, dim: DataFrame, key: str, heavy: HeavyKeys | None = None) -> DataFrame:
    """Left join ``big`` to a dimension ``dim`` (one row per ``key``), keeping every row of ``big``."""
    if heavy is None:
        heavy = heavy_keys(big, key)
    return split_join(big, dim, key, heavy, "left")
