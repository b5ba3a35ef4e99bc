"""Jobs that read line tables and write their results.

Text results are written as ``key<TAB>value`` lines ordered by the key as
text, into folders that must not exist yet. Typed results (merged lists,
profiles, quarantined lines, all-pair mutual friends) are written as Parquet
tables. Inputs are line DataFrames, so the same jobs run on stored line
tables or on text files read with :func:`friendgraph.sources.read_line_files`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from friendgraph.operators import profiles as prof
from friendgraph.operators import render
from friendgraph.operators import requests as rq
from friendgraph.plans.graph import all_mutual_counts, all_mutual_lists, top_saved_pairs
from friendgraph.plans.inputs import FriendGraph, Profiles
from friendgraph.plans.people import details_of_pairs
from friendgraph.sources.friend_lines import rejected_friend_lines
from friendgraph.sources.pair_counts import parse_saved_pair_counts
from friendgraph.sources.profile_lines import rejected_profile_lines
from friendgraph.sources.tables import read_line_files
from friendgraph.sources.text_sink import new_folder, write_lines


def write_mutual_friends_of_requests(friend_lines: DataFrame, requests: DataFrame, out: str) -> None:
    """``low,high<TAB>f1,f2`` for every requested pair whose users are friends."""
    new_folder(friend_lines.sparkSession, out)
    pairs = rq.requested_pairs(requests)
    g = FriendGraph(friend_lines).of_users(rq.users_of_pairs(pairs))
    links = rq.requested_links(pairs, g.edges)
    write_lines(render.mutual_friends_text(rq.requested_mutual_lists(links, g.edges, g.degrees, g.heavy, lambda: g.heavy_listed)), out)


def write_mutual_friend_counts(friend_lines: DataFrame, counts_out: str) -> None:
    """``low,high<TAB>count`` for every friendship, zeros included."""
    new_folder(friend_lines.sparkSession, counts_out)
    write_lines(render.pair_count_text(all_mutual_counts(FriendGraph(friend_lines))), counts_out)


def top_pairs_from_saved_counts(spark: SparkSession, counts_dir: str, top_out: str) -> DataFrame:
    """Second stage: every pair tied at the greatest count of the saved count lines, written as text.

    Runs alone after a stop, from the folder the first stage wrote.
    """
    new_folder(spark, top_out)
    top = top_saved_pairs(parse_saved_pair_counts(read_line_files(spark, counts_dir)))
    write_lines(render.pair_count_text(top), top_out)
    return top


def write_most_connected_pairs(spark: SparkSession, friend_lines: DataFrame, counts_out: str, top_out: str) -> DataFrame:
    """Both stages: all counts to ``counts_out``, then the top pairs from those saved lines to ``top_out``."""
    new_folder(spark, top_out)
    write_mutual_friend_counts(friend_lines, counts_out)
    return top_pairs_from_saved_counts(spark, counts_out, top_out)


def write_mutual_friend_details(
    friend_lines: DataFrame, profile_lines: DataFrame, user_a: int, user_b: int, out: str
) -> None:
    """One ``low,high<TAB>[name:dob,...]`` line for a pair of friends (nothing if they are not friends)."""
    new_folder(friend_lines.sparkSession, out)
    lo, hi = sorted((int(user_a), int(user_b)))
    pair = friend_lines.sparkSession.createDataFrame([(lo, hi)], "user_a bigint, user_b bigint")
    g = FriendGraph(friend_lines).of_users(rq.users_of_pairs(pair))
    write_lines(render.details_text(details_of_pairs(g, Profiles(profile_lines), pair)), out)


def write_mutual_friend_details_for_requests(
    friend_lines: DataFrame, profile_lines: DataFrame, requests: DataFrame, out: str
) -> None:
    """``low,high<TAB>[name:dob,...]`` for every answerable requested pair."""
    new_folder(friend_lines.sparkSession, out)
    pairs = rq.requested_pairs(requests)
    g = FriendGraph(friend_lines).of_users(rq.users_of_pairs(pairs))
    details = details_of_pairs(g, Profiles(profile_lines), pairs)
    write_lines(render.details_text(details), out)


def write_oldest_friend_age(
    friend_lines: DataFrame, profile_lines: DataFrame, out: str, as_of: dt.date | str | None = None
) -> None:
    """``user<TAB>age`` for every user with friends, ordered by user id as text; empty age kept with its tab."""
    new_folder(friend_lines.sparkSession, out)
    g = FriendGraph(friend_lines)
    ages = Profiles(profile_lines).ages(as_of)
    oldest = prof.oldest_friend_age(prof.friend_ages(g.edges, ages, g.heavy_listed))
    write_lines(render.max_age_text(oldest), out)


def write_adjacency_text(friend_lines: DataFrame, out: str) -> None:
    """The merged lists as clean ``user<TAB>id,id`` lines."""
    new_folder(friend_lines.sparkSession, out)
    lines = render.adjacency_text(FriendGraph(friend_lines).adjacency)
    write_lines(lines.selectExpr("CAST(user_id AS STRING) AS key", "line"), out)


def write_merged_adjacency_table(friend_lines: DataFrame, out: str) -> None:
    new_folder(friend_lines.sparkSession, out)
    FriendGraph(friend_lines).adjacency.write.mode("errorifexists").parquet(out)


def write_mutual_friends_table(friend_lines: DataFrame, out: str) -> None:
    new_folder(friend_lines.sparkSession, out)
    all_mutual_lists(FriendGraph(friend_lines)).write.mode("errorifexists").parquet(out)


def write_latest_profiles_table(profile_lines: DataFrame, out: str) -> None:
    new_folder(profile_lines.sparkSession, out)
    Profiles(profile_lines).latest.write.mode("errorifexists").parquet(out)


def write_rejected_lines(friend_lines: DataFrame, profile_lines: DataFrame, out: str) -> None:
    """Quarantine: skipped friend-list and profile lines, each kind in its own table under ``out``."""
    new_folder(friend_lines.sparkSession, out)
    rejected_friend_lines(friend_lines).write.mode("errorifexists").parquet(f"{out}/friend_lines")
    rejected_profile_lines(profile_lines).write.mode("errorifexists").parquet(f"{out}/profile_lines")

