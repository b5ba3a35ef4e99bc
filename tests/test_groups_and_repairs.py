"""Friend groups, lines to repair, first lines of friendships and lines of chosen users, on small made-up graphs."""

from __future__ import annotations

import pytest

from conftest import line_table
from friendgraph.operators.quality import lines_with_unreadable_ids
from friendgraph.plans.graph import friend_groups, mutual_friends_with_first_lines
from friendgraph.plans.inputs import FriendGraph


def test_groups_join_close_friends_only(spark, scratch):
    # 1-2-3 share most friends; 4 and 3 are friends with nothing in common; 9 is listed by nobody.
    lines = ["1\t2,3", "2\t1,3", "3\t1,2,4", "4\t3", "9\t1"]
    line_table(spark, lines).write.parquet(f"{scratch}/friend_lines.parquet")
    got = {tuple(r) for r in friend_groups(spark, scratch).collect()}
    assert got == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (9, 9, 1)}


def test_lines_with_bad_numbers_are_listed(spark):
    friends = line_table(spark, ["1\t2", "x\t2", "1\t2,,+3", "1\t2, 3", "1\t99999999999999999999", "no tab"])
    profiles = line_table(spark, ["1,n,,,,,,,,1/1/2000", "1a,n,,,,,,,,1/1/2000", "short"])
    counts = line_table(spark, ["1,2\t3", "1,2,3\t3", "1\t3", "1,2\tmany"])
    found = {(r.source, r.line_id) for r in lines_with_unreadable_ids(friends, profiles, counts).collect()}
    assert found == {("friend_lines", i) for i in (1, 3, 4)} | {("profile_lines", 1)} | {("saved_pair_counts", i) for i in (1, 2, 3)}


def test_friendships_name_their_first_line(spark):
    lines = line_table(spark, ["", "2\t1", "1\t2,3", "3\t1"])
    got = {(r.user_a, r.user_b): r.first_line for r in mutual_friends_with_first_lines(lines).collect()}
    assert got == {(1, 2): 2, (1, 3): 3}


@pytest.mark.parametrize("bad", ["7\t8,x", "y\t8", "7\t99999999999999999999", "7\t8-"])
def test_bad_ids_of_other_users_still_fail(spark, bad):
    users = spark.createDataFrame([(1,)], "user_id bigint")
    good = FriendGraph(line_table(spark, ["1\t2,-3,,+4", "7\t8"])).of_users(users).entry_bag
    assert {tuple(r) for r in good.collect()} == {(1, 2), (1, -3), (1, 4)}
    with pytest.raises(Exception):
        FriendGraph(line_table(spark, ["1\t2", bad])).of_users(users).entry_bag.collect()
