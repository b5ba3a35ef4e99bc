"""Join many rows to a table of their distinct keys, however unevenly the keys are used."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than this part of all rows is dealt to several tasks. There are fewer such keys than parts.
PARTS = 1024


def join_by_use(rows: DataFrame, table: DataFrame, keys: Sequence[str], uses: str, spread: str) -> DataFrame:
    """Inner join of ``rows`` to ``table``, which has one row for each value of ``keys``.

    ``uses`` is the column of ``table`` that counts a key's rows in ``rows``; it is left
    out of the result. Rows of a much used key are dealt by a hash of their column
    ``spread``, and its row of ``table`` is copied to each share.
    """
    total = table.agg(F.sum(uses)).first()[0] or 0
    shares = F.ceil(F.col(uses) * PARTS / F.lit(max(total, 1)))
    much_used = F.broadcast(table.where(shares > 1).select(*keys, shares.cast("int").alias("_shares")))
    dealt = rows.join(much_used, list(keys), "left").withColumn("_share", F.coalesce(F.pmod(F.xxhash64(spread), F.col("_shares")), F.lit(0)).cast("int"))
    copied = table.withColumn("_share", F.explode(F.sequence(F.lit(0), F.greatest(shares.cast("int"), F.lit(1)) - 1))).drop(uses)
    return dealt.drop("_shares").join(copied, [*keys, "_share"]).drop("_share")
