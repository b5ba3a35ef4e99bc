"""Suggestions and separation of users against plain searches, on small made-up graphs with very popular users."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from friendgraph.operators import reach
from friendgraph.operators.adjacency import entry_changes, merge_adjacency, pair_links

from friendgraph.operators.separation import separations
from friendgraph.operators.skew import HeavyKeys
from friendgraph.operators.suggestions import friend_suggestions, users_by_combination, users_with_room

NONE = HeavyKeys({})


def made_up_entries(seed: int, users: int = 60, popular: int = 4) -> list[tuple[int, int]]:
    """Entries of a sparse graph in which some users are listed by, or list, a good part of all others."""
    draw = random.Random(seed)
    found = {(draw.randrange(users), draw.randrange(users)) for _ in range(2 * users)}
    found |= {(u, p) for p in range(popular) for u in range(users) if draw.random() < 0.5}
    return sorted(found | {(0, u) for u in range(users) if draw.random() < 0.4})


def suggested(entries: list[tuple[int, int]], k: int) -> set[tuple]:
    lists = defaultdict(set)
    for user, friend in entries:
        lists[user].add(friend)
    rows = set()
    for u, own in lists.items():
        others = [(-len(own & theirs), v) for v, theirs in lists.items() if v != u and own & theirs and v not in own and u not in theirs]
        rows |= {(u, v, -less, place) for place, (less, v) in enumerate(sorted(others)[:k], 1)}
    return rows


@pytest.mark.parametrize("popular_from,k", [(0, 3), (12, 3), (12, 1), (1000, 3)])
def test_suggestions_equal_a_comparison_of_all_users(spark, popular_from, k):
    entries = made_up_entries(popular_from + k)
    edges = spark.createDataFrame(entries, "user_id bigint, friend_id bigint")
    got = friend_suggestions(edges, pair_links(edges), NONE, NONE, k, popular_from).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == suggested(entries, k)


def test_users_with_better_suggestions_skip_those_by_popular_friends(spark):
    popular = spark.createDataFrame([(1, 90), (2, 90), (3, 90), (3, 91)], "user_id bigint, friend_id bigint")
    users = users_by_combination(popular)
    found = [(1, 7, 2, 1), (2, 7, 1, 1), (3, 7, 5, 1), (3, 8, 3, 2)]
    found = spark.createDataFrame(found, "user_id bigint, suggested_id bigint, shared_friends bigint, rank int")
    # At k = 1 user 1 shares two friends already and lists one popular id; user 3 shares five and lists two.
    assert {(r.user_id, r.least) for r in users_with_room(users, found, 1).collect()} == {(2, 1)}
    assert {(r.user_id, r.least) for r in users_with_room(users, found, 2).collect()} == {(1, 1), (2, 1)}


def steps_between(entries: list[tuple[int, int]], a: int, b: int) -> int | None:
    near = defaultdict(set)
    for u, v in entries:
        near[u].add(v)
        near[v].add(u)
    seen, last, steps = {a}, {a}, 0
    while last and b not in seen:
        last = {v for u in last for v in near[u]} - seen
        seen |= last
        steps += 1
    return steps if b in seen else None


@pytest.mark.parametrize("hubs", [0, 3])
def test_separation_equals_a_search_from_one_user(spark, hubs):
    chain = [(100 + i, 101 + i) for i in range(5)]
    entries = made_up_entries(hubs, users=40, popular=1) + chain + [(200, 201), (300, 300)]
    draw = random.Random(hubs)
    ids = sorted({u for e in entries for u in e} | {999})
    pairs = {tuple(sorted(draw.choices(ids, k=2))) for _ in range(150)} | {(100, 105), (0, 0), (999, 999), (100, 200), (300, 301)}
    edges = spark.createDataFrame(entries, "user_id bigint, friend_id bigint")
    asked = spark.createDataFrame(sorted(pairs), "user_a bigint, user_b bigint")
    got = separations(asked, pair_links(edges), hubs).collect()
    assert {tuple(r) for r in got} == {(a, b, steps_between(entries, a, b)) for a, b in pairs} and len(got) == len(pairs)


def peeled(entries: list[tuple[int, int]]) -> dict[int, int]:
    """Core numbers by taking away a user with the fewest friends left, again and again."""
    pairs = {(u, v) for u, v in entries if u != v and (v, u) in set(entries)}
    near, cores, least = {u: {v for w, v in pairs if w == u} for u, _ in pairs}, {}, 0
    while near:
        user = min(near, key=lambda u: len(near[u]))
        least = max(least, len(near[user]))
        cores[user] = least
        for other in near.pop(user):
            near[other].discard(user)
    return cores


def strengths_by_removal(entries: list[tuple[int, int]]) -> dict[tuple[int, int], int]:
    """Strengths by taking away a friendship with the fewest triangles left, again and again."""
    pairs = {(u, v) for u, v in entries if u != v and (v, u) in set(entries)}
    near = {u: {v for w, v in pairs if w == u} for u, _ in pairs}
    left, found, least = {(u, v) for u, v in pairs if u < v}, {}, 0
    while left:
        a, b = weakest = min(left, key=lambda p: len(near[p[0]] & near[p[1]]))
        found[weakest] = least = max(least, len(near[a] & near[b]))
        left.remove(weakest)
        near[a].remove(b)
        near[b].remove(a)
    return found


def test_changed_entries_turn_one_graph_into_the_other(spark):
    graph = lambda rows: spark.createDataFrame(rows, "user_id bigint, friend_id bigint")
    found = entry_changes(graph([(1, 2), (2, 1), (3, 3)]), graph([(2, 1), (1, 3), (3, 3)])).collect()
    assert {tuple(r) for r in found} == {(1, 2, "removed"), (1, 3, "added")}


def test_empty_graphs_have_no_suggestions_and_no_ways(spark):
    none = spark.createDataFrame([], "user_id bigint, friend_id bigint")
    assert friend_suggestions(none, pair_links(none), NONE, NONE).count() == merge_adjacency(none).count() == 0
    assert reach.widest_reach(none, NONE).count() == 0
    asked = spark.createDataFrame([(1, 2), (3, 3)], "user_a bigint, user_b bigint")
    assert {tuple(r) for r in separations(asked, pair_links(none)).collect()} == {(1, 2, None), (3, 3, 0)}
