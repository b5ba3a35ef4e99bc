"""Saved pair-count lines ``low,high<TAB>count`` left by an earlier counting run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.functions.text import parse_decimal_id, split_fields


def parse_saved_pair_counts(lines: DataFrame) -> DataFrame:
    """Kept lines as ``(line_id, user_a, user_b, mutual_count)``, smaller id first.

    Lines without exactly two tab fields (no tab, cut off after the tab, blank)
    are skipped. The pair must be two decimal integers and the count one; any
    other text in a kept line fails the job.
    """
    fields = lines.withColumn("_fields", split_fields("line", "\t")).where(F.size("_fields") == 2)
    pair = F.split(F.get(F.col("_fields"), 0), ",")
    checked_pair = F.when(F.size(pair) == 2, pair).otherwise(
        F.raise_error(F.concat(F.lit("saved pair is not two ids: "), F.get(F.col("_fields"), 0)))
    )
    parsed = fields.select(
        "line_id",
        F.transform(checked_pair, lambda t: parse_decimal_id(t, "saved pair")).alias("_ids"),
        parse_decimal_id(F.get(F.col("_fields"), 1), "saved count").alias("mutual_count"),
    )
    return parsed.select(
        "line_id",
        F.least(F.get(F.col("_ids"), 0), F.get(F.col("_ids"), 1)).alias("user_a"),
        F.greatest(F.get(F.col("_ids"), 0), F.get(F.col("_ids"), 1)).alias("user_b"),
        "mutual_count",
    )
