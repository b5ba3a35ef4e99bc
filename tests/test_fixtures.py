"""Hand-built graphs with known answers, including the odd rows the parsers must handle.

All ids, names and birth dates here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from conftest import line_table
from friendgraph.operators import profiles as prof
from friendgraph.operators.ranking import rows_at_max
from friendgraph.plans.graph import all_mutual_counts, all_mutual_lists
from friendgraph.plans.inputs import FriendGraph, Profiles
from friendgraph.sources.friend_lines import parse_friend_lines, rejected_friend_lines
from friendgraph.sources.profile_lines import parse_profile_lines

AS_OF = dt.date(2021, 2, 28)

CLEAN_FRIENDS = ["0\t1,2,3,4", "1\t0,2,3", "2\t0,1,3", "3\t0,1,2", "4\t0,10", "10\t4", "7\t"]
CLEAN_PROFILES = [
    "0,Ann,x,x,x,x,x,x,x,1/15/1950",
    "1,Bob,x,x,x,x,x,x,x,2/29/1980",
    "2,Cy,x,x,x,x,x,x,x,3/1/1990",
    "3,Dev,x,x,x,x,x,x,x,12/31/1999",
    "4,Eve,x,x,x,x,x,x,x,2/28/1940",
    "7,Gus,x,x,x,x,x,x,x,6/1/1930",
    "10,Flo,x,x,x,x,x,x,x,7/4/2000",
]


def mutual(spark, lines):
    g = FriendGraph(line_table(spark, lines))
    return {(r.user_a, r.user_b): list(r.mutual_friends) for r in all_mutual_lists(g).collect()}


def pair(spark, a, b):
    return spark.createDataFrame([(a, b)], "user_a bigint, user_b bigint")


def test_clean_graph_mutual_friends(spark):
    got = mutual(spark, CLEAN_FRIENDS)
    assert got == {
        (0, 1): [2, 3], (0, 2): [1, 3], (0, 3): [1, 2], (1, 2): [0, 3], (1, 3): [0, 2], (2, 3): [0, 1],
        (0, 4): [], (4, 10): [],
    }


def test_top_pairs_keep_every_tie(spark):
    g = FriendGraph(line_table(spark, CLEAN_FRIENDS))
    top = {(r.user_a, r.user_b, r.mutual_count) for r in rows_at_max(all_mutual_counts(g), "mutual_count").collect()}
    assert top == {(a, b, 2) for a, b in [(0, 1), (0, 2), (0, 3), (1, 2), (1, 3), (2, 3)]}


def test_ages_and_oldest_friend(spark):
    g = FriendGraph(line_table(spark, CLEAN_FRIENDS))
    p = Profiles(line_table(spark, CLEAN_PROFILES, "profiles.txt"))
    ages = {r.user_id: r.age for r in p.ages(AS_OF).collect()}
    assert ages == {0: 71, 1: 40, 2: 30, 3: 21, 4: 81, 7: 90, 10: 20}
    oldest = {r.user_id: r.max_friend_age for r in prof.oldest_friend_age(prof.friend_ages(g.edges, p.ages(AS_OF))).collect()}
    assert oldest == {0: 81, 10: 81, 1: 71, 2: 71, 3: 71, 4: 71}


def test_friend_without_profile_gives_null_not_failure(spark):
    g = FriendGraph(line_table(spark, CLEAN_FRIENDS))
    p = Profiles(line_table(spark, [x for x in CLEAN_PROFILES if not x.startswith("4,")], "profiles.txt"))
    oldest = {r.user_id: r.max_friend_age for r in prof.oldest_friend_age(prof.friend_ages(g.edges, p.ages(AS_OF))).collect()}
    assert oldest[0] == 40 and oldest[10] is None


@pytest.mark.parametrize(
    "lines,expected",
    [
        (["1\t2,3", "2\t1,3", "3\t1,2"], {(1, 2): 1, (1, 3): 1, (2, 3): 1}),
        (["70\t71,71", "71\t70"], {(70, 71): 0}),
        (["20\t21,22", "21\t22", "22\t20,21"], {(20, 21): 0, (20, 22): 1, (21, 22): 0}),
        (["30\t30,31", "31\t30,"], {(30, 30): 0, (30, 31): 1}),
        (["1\t2,10,9", "2\t1,10,9"], {(1, 2): 2, (1, 9): 0, (1, 10): 0, (2, 9): 0, (2, 10): 0}),
    ],
)
def test_counts_on_dirty_graphs(spark, lines, expected):
    g = FriendGraph(line_table(spark, lines))
    assert {(r.user_a, r.user_b): r.mutual_count for r in all_mutual_counts(g).collect()} == expected


def test_self_listing_user_is_its_own_mutual_friend(spark):
    assert mutual(spark, ["30\t30,31", "31\t30,"])[(30, 31)] == [30]


def test_field_rules_of_friend_lines(spark):
    lines = ["40\t41\t42", "", "50\t51\t\t", "80\t1,,02", "60\t,", "7\t", "\t\t"]
    parsed = {r.line_id: list(r.friends) for r in parse_friend_lines(line_table(spark, lines)).collect()}
    assert parsed == {2: [51], 3: [1, 2], 4: []}
    rejected = {r.line_id: r.field_count for r in rejected_friend_lines(line_table(spark, lines)).collect()}
    assert rejected == {0: 3, 1: 1, 5: 1, 6: 0}


def test_user_with_only_commas_has_no_pair_and_no_age(spark):
    g = FriendGraph(line_table(spark, ["60\t,"]))
    assert g.edges.count() == 0
    assert all_mutual_counts(g).count() == 0


@pytest.mark.parametrize("line", ["80\tabc", "x80\t,", "80\t1,2x"])
def test_non_integer_id_fails_the_job(spark, line):
    with pytest.raises(PySparkException):
        parse_friend_lines(line_table(spark, [line])).collect()
    with pytest.raises(PySparkException):
        FriendGraph(line_table(spark, [line])).edges.collect()


def test_profile_field_rules(spark):
    lines = [
        "5,A:B,x,x,x,x,x,x,x,1/2/1990",  # made-up profile with a colon in the name
        "6,Nine,x,x,x,x,x,x,1/2/1990",
        "6,Eleven,x,x,x,x,x,x,x,x,1/2/1990",
        "8,Empty,x,x,x,x,x,x,x,",
        "9,Old,x,x,x,x,x,x,x,1/1/1950",
        "09,New,x,x,x,x,x,x,x,1/1/1960",
    ]
    parsed = parse_profile_lines(line_table(spark, lines, "profiles.txt"))
    assert sorted(r.user_id for r in parsed.collect()) == [5, 9, 9]
    latest = {r.user_id: r.name for r in prof.latest_profiles(parsed).collect()}
    assert latest == {5: "A:B", 9: "New"}


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2/30/1990", dt.date(1990, 3, 2)),
        ("13/1/1990", dt.date(1991, 1, 1)),
        ("8/27/1970 junk", dt.date(1970, 8, 27)),
        ("05/03/1987", dt.date(1987, 5, 3)),
        ("10/22/57", dt.date(57, 10, 22)),
        ("junk", None),
        ("1943-03-15", None),
        ("N/A", None),
    ],
)
def test_lenient_birth_dates(spark, text, expected):
    profiles = spark.createDataFrame([(1, text)], "user_id bigint, dob_text string")
    row = prof.profile_ages(profiles, AS_OF).collect()[0]
    assert row.dob == expected
    if expected is None:
        assert row.age == 0
