"""Jobs that write their result and return it as written.

Each function takes a tables folder and ``out``, a folder that must not exist yet; an
existing one is refused before any work. Without ``out`` the result goes to the shared
work folder and is deleted when the session ends. Text results are ``key<TAB>value``
lines ordered by the key as text, other results are Parquet tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.operators import render
from friendgraph.plans import graph, jobs, parsing, people, requests, text_lines
from friendgraph.session import delete_at_end, materialize, new_run_dir
from friendgraph.sources.pair_counts import parse_saved_pair_counts
from friendgraph.sources.tables import FRIEND_LINES, load_table, read_line_files
from friendgraph.sources.text_sink import new_folder, write_lines

Job = Callable[[SparkSession, str], DataFrame]


def _folder(spark: SparkSession, out: str | None) -> str:
    if out:
        return new_folder(spark, out)
    folder = new_run_dir(spark, "published")
    delete_at_end(spark, folder)
    return folder


def _as_table(job: Job, spark: SparkSession, tables_dir: str, out: str | None) -> DataFrame:
    """Write a job's rows as a table."""
    folder = _folder(spark, out)
    rows = job(spark, tables_dir)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def _with_lines(job: Job, lines: Callable[[DataFrame], DataFrame], spark: SparkSession, tables_dir: str, out: str | None) -> DataFrame:
    """Write a job's rows as text and return the rows themselves."""
    folder = _folder(spark, out)
    rows = materialize(job(spark, tables_dir), "published-rows")
    write_lines(lines(rows), folder)
    return rows


def _as_lines(job: Job, spark: SparkSession, tables_dir: str, out: str | None) -> DataFrame:
    """Write a job's ``(key, value, line)`` as text and return them from there."""
    folder = _folder(spark, out)
    write_lines(job(spark, tables_dir), folder)
    lines = spark.read.option("lineSep", "\n").text(folder).withColumnRenamed("value", "line")
    key = F.substring_index("line", "\t", 1)
    return lines.select(key.alias("key"), F.expr("substring(line, instr(line, '\t') + 1)").alias("value"), "line")


def merged_adjacency(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return _as_table(graph.merged_adjacency, spark, tables_dir, out)


def latest_profiles(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return _as_table(people.latest_profiles, spark, tables_dir, out)


def mutual_friends_all_pairs(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return _as_table(graph.mutual_friends_all_pairs, spark, tables_dir, out)


def rejected_friend_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return _as_table(parsing.rejected_friend_lines, spark, tables_dir, out)


def rejected_profile_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return _as_table(parsing.rejected_profile_lines, spark, tables_dir, out)


def mutual_friend_counts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Counts as lines from which :func:`friendgraph.plans.jobs.top_pairs_from_saved_counts` can go on."""
    folder = _folder(spark, out)
    jobs.write_mutual_friend_counts(load_table(spark, tables_dir, FRIEND_LINES), f"{folder}/counts")
    return parse_saved_pair_counts(read_line_files(spark, f"{folder}/counts")).select("user_a", "user_b", "mutual_count")


def most_connected_pairs(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """All counts as lines in ``counts``, and the top pairs found from these in ``top``."""
    folder = _folder(spark, out)
    return jobs.write_most_connected_pairs(spark, load_table(spark, tables_dir, FRIEND_LINES), f"{folder}/counts", f"{folder}/top")


def most_connected_pairs_restart(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return _with_lines(graph.most_connected_pairs_restart, render.pair_count_text, spark, tables_dir, out)


def mutual_friends_of_requested_pairs(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return _with_lines(requests.mutual_friends_of_requested_pairs, render.mutual_friends_text, spark, tables_dir, out)


def mutual_friend_details_of_pair(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return _with_lines(people.mutual_friend_details_of_pair, render.details_text, spark, tables_dir, out)


def mutual_friend_details_for_requests(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return _with_lines(people.mutual_friend_details_for_requests, render.details_text, spark, tables_dir, out)


def oldest_friend_age(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return _with_lines(people.oldest_friend_age, render.max_age_text, spark, tables_dir, out)


def oldest_friend_age_at(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """A folder of lines for each date, ``as_of=<date>``."""
    folder = _folder(spark, out)
    rows = materialize(people.oldest_friend_age_at(spark, tables_dir), "published-rows")
    key, age = F.col("user_id").cast("string"), F.coalesce(F.col("max_friend_age").cast("string"), F.lit(""))
    lines = rows.select("as_of", key.alias("key"), F.concat(key, F.lit("\t"), age).alias("line"))
    lines.orderBy("as_of", "key").select("as_of", "line").write.partitionBy("as_of").text(folder)
    return rows


def export_adjacency_text(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    keyed = lambda rows: rows.select(F.col("user_id").cast("string").alias("key"), "line")
    return _with_lines(graph.export_adjacency_text, keyed, spark, tables_dir, out)


def mutual_friends_text_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return _as_lines(text_lines.mutual_friends_text_lines, spark, tables_dir, out)


def pair_count_text_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return _as_lines(text_lines.pair_count_text_lines, spark, tables_dir, out)


def friend_details_text_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return _as_lines(text_lines.friend_details_text_lines, spark, tables_dir, out)


def max_age_text_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return _as_lines(text_lines.max_age_text_lines, spark, tables_dir, out)
