"""Parsing jobs: typed rows from raw lines, and the quarantine of skipped lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from friendgraph.sources import friend_lines as fl
from friendgraph.sources import profile_lines as pl
from friendgraph.sources.tables import FRIEND_LINES, PROFILE_LINES, load_table
from friendgraph.plans.inputs import saved_pair_counts
from friendgraph.plans.sql_views import FRIEND_GRAPH_VIEWS, PROFILE_VIEWS


def read_friend_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend-list lines with exactly two tab fields, as ``(line_id, user_id, friends)``."""
    return fl.parse_friend_lines(load_table(spark, tables_dir, FRIEND_LINES))


READ_FRIEND_LINES_SQL = FRIEND_GRAPH_VIEWS + "\nSELECT line_id, user_id, friends FROM kept"


def rejected_friend_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend-list lines the parser skips, with their tab-field counts."""
    return fl.rejected_friend_lines(load_table(spark, tables_dir, FRIEND_LINES))


REJECTED_FRIEND_LINES_SQL = FRIEND_GRAPH_VIEWS + """
SELECT line_id, file_name, CAST(len(f) AS INTEGER) AS field_count, line FROM fl_fields WHERE len(f) <> 2"""


def read_profile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile lines with exactly ten fields, as ``(line_id, user_id, name, dob_text)``."""
    return pl.parse_profile_lines(load_table(spark, tables_dir, PROFILE_LINES))


READ_PROFILE_LINES_SQL = FRIEND_GRAPH_VIEWS + PROFILE_VIEWS + "\nSELECT line_id, user_id, name, dob_text FROM pkept"


def rejected_profile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile lines the parser skips, with their comma-field counts."""
    return pl.rejected_profile_lines(load_table(spark, tables_dir, PROFILE_LINES))


REJECTED_PROFILE_LINES_SQL = FRIEND_GRAPH_VIEWS + PROFILE_VIEWS + """
SELECT line_id, file_name, CAST(len(f) AS INTEGER) AS field_count, line FROM pl_fields WHERE len(f) <> 10"""


def read_saved_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved ``low,high<TAB>count`` lines as typed pair counts."""
    return saved_pair_counts(spark, tables_dir)


READ_SAVED_PAIR_COUNTS_SQL = r"""
WITH sp AS (
  SELECT line_id, regexp_replace(line, '(\t)+\z', '') AS stripped, line FROM saved_pair_counts
), sf AS (
  SELECT line_id, CASE WHEN stripped = '' AND line <> '' THEN CAST([] AS VARCHAR[])
                       ELSE string_split(stripped, chr(9)) END AS f FROM sp
)
SELECT line_id,
       least(CAST(string_split(f[1], ',')[1] AS BIGINT), CAST(string_split(f[1], ',')[2] AS BIGINT)) AS user_a,
       greatest(CAST(string_split(f[1], ',')[1] AS BIGINT), CAST(string_split(f[1], ',')[2] AS BIGINT)) AS user_b,
       CAST(f[2] AS BIGINT) AS mutual_count
FROM sf WHERE len(f) = 2"""
