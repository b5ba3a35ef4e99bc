"""Loading the line tables and plain text files.

Every input is a *line table*: one row per line read, with a ``line_id`` that
increases in read order, the ``file_name`` it came from and the raw ``line``.
Line tables are usually stored as Parquet; :func:`read_line_files` builds the
same shape from plain text files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

FRIEND_LINES = "friend_lines"
PROFILE_LINES = "profile_lines"
SAVED_PAIR_COUNTS = "saved_pair_counts"
PAIR_REQUESTS = "pair_requests"
REPORT_DATES = "report_dates"

# Bits of line_id left for the line's position inside its file.
_POSITION_BITS = 40
# A URI with an empty authority is written both as "scheme:///path" and "scheme:/path".
_EMPTY_AUTHORITY = r"^([A-Za-z][A-Za-z0-9+.-]*):///"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def line_number(line_id: Column) -> Column:
    """Number within its file, from 1, of a line read by :func:`read_line_files`."""
    return line_id.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)) + 1


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files under ``path`` as a line table ``(line_id, file_name, file_time, line)``.

    Lines are numbered in read order: by file path, then by position in the
    file. Each input split is read by one task, in which positions increase
    line by line, so a small table of splits (rows and first position of
    each) gives every split its offset within its file. ``line_id`` is
    ``(file rank << 40) + line number in the file``. The text is scanned twice
    (once for the split table); store large inputs once as a line table.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.regexp_replace(F.col("_metadata.file_path"), _EMPTY_AUTHORITY, "$1:/").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    splits = lines.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first")
    )
    # One row per input split: numbering the splits is the only ordered step.
    in_file = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name",
        "_block",
        "_first",
        F.coalesce(F.sum("_rows").over(in_file), F.lit(0)).alias("_offset"),
        (F.dense_rank().over(Window.orderBy("file_name")) - 1).cast("long").alias("_file_rank"),
    )
    numbered = lines.join(offsets, ["file_name", "_block"])
    line_id = F.shiftleft(F.col("_file_rank"), _POSITION_BITS) + F.col("_offset") + (F.col("_pos") - F.col("_first"))
    return numbered.select(line_id.alias("line_id"), "file_name", "file_time", "line")
