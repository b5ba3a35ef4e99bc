"""Jobs that write tables: what they write, and that they refuse an existing folder at once. All lines are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from conftest import line_table, spark_rows
from friendgraph.plans import jobs
from friendgraph.plans.graph import all_mutual_lists
from friendgraph.plans.inputs import FriendGraph, Profiles

FRIENDS = ["1\t2,3", "2\t1,3", "3\t1,2", "3\t4", "4\t", "5\t6\t7"]
PROFILES = ["1,Ann,,,,,,,,1/2/1990", "2,Bo,,,,,,,,2/2/1990", "1,Anna,,,,,,,,1/2/1991", "3,short"]


@pytest.fixture()
def lines(spark):
    return line_table(spark, FRIENDS), line_table(spark, PROFILES)


def test_tables_hold_what_the_batch_results_say(spark, scratch, lines):
    friends, profiles = lines
    expected = {
        "lists": (jobs.write_merged_adjacency_table, friends, FriendGraph(friends).adjacency),
        "mutual": (jobs.write_mutual_friends_table, friends, all_mutual_lists(FriendGraph(friends))),
        "profiles": (jobs.write_latest_profiles_table, profiles, Profiles(profiles).latest),
    }
    for name, (write, table, result) in expected.items():
        write(table, f"{scratch}/{name}")
        assert spark_rows(spark.read.parquet(f"{scratch}/{name}").select(*result.columns)) == spark_rows(result)


def test_skipped_lines_are_written_by_kind(spark, scratch, lines):
    jobs.write_rejected_lines(*lines, f"{scratch}/skipped")
    found = {k: [r.line_id for r in spark.read.parquet(f"{scratch}/skipped/{k}").collect()] for k in ("friend_lines", "profile_lines")}
    assert {k: sorted(v) for k, v in found.items()} == {"friend_lines": [4, 5], "profile_lines": [3]}


def test_details_of_requests_are_written_as_lines(spark, scratch, lines):
    requests = spark.createDataFrame([(1, 2, 1), (2, 2, 3), (3, 1, None), (4, 1, 4)], "request_id bigint, user_a bigint, user_b bigint")
    jobs.write_mutual_friend_details_for_requests(*lines, requests, f"{scratch}/details")
    assert [r.value for r in spark.read.text(f"{scratch}/details").collect()] == ["1,2\t[null:null]", "2,3\t[Anna:1/2/1991]"]


def test_an_existing_folder_is_refused_before_any_work(spark, lines):
    friends, profiles = lines
    requests = spark.createDataFrame([(1, 1, 2)], "request_id bigint, user_a bigint, user_b bigint")
    here = os.path.dirname(__file__)
    calls = [
        (jobs.write_mutual_friends_of_requests, friends, requests, here),
        (jobs.write_mutual_friend_counts, friends, here),
        (jobs.write_most_connected_pairs, spark, friends, f"{here}/new", here),
        (jobs.write_mutual_friend_details, friends, profiles, 1, 2, here),
        (jobs.write_mutual_friend_details_for_requests, friends, profiles, requests, here),
        (jobs.write_oldest_friend_age, friends, profiles, here),
        (jobs.write_adjacency_text, friends, here),
        (jobs.write_merged_adjacency_table, friends, here),
        (jobs.write_mutual_friends_table, friends, here),
        (jobs.write_latest_profiles_table, profiles, here),
        (jobs.write_rejected_lines, friends, profiles, here),
    ]
    context = spark.sparkContext
    context.setJobGroup("refused", "jobs that must not start")
    try:
        for write, *arguments in calls:
            with pytest.raises(AnalysisException):
                write(*arguments)
        assert context.statusTracker().getJobIdsForGroup("refused") == []
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
