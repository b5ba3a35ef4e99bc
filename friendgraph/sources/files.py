"""Typed rows straight from text files: friend lists, profiles and saved pair counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from friendgraph.sources.friend_lines import parse_friend_lines
from friendgraph.sources.pair_counts import parse_saved_pair_counts
from friendgraph.sources.profile_lines import parse_profile_lines
from friendgraph.sources.tables import read_line_files


def read_friend_list_files(spark: SparkSession, path: str) -> DataFrame:
    """``(line_id, user_id, friends)`` for every kept line of the friend-list files under ``path``."""
    return parse_friend_lines(read_line_files(spark, path))


def read_profile_files(spark: SparkSession, path: str) -> DataFrame:
    """``(line_id, user_id, name, dob_text)`` for every kept line of the profile files under ``path``."""
    return parse_profile_lines(read_line_files(spark, path))


def read_pair_count_files(spark: SparkSession, path: str) -> DataFrame:
    """``(line_id, user_a, user_b, mutual_count)`` for every kept line of saved count files under ``path``."""
    return parse_saved_pair_counts(read_line_files(spark, path))
