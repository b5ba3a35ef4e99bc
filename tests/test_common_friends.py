"""Common friends of all pairs, and both lists of each pair, where one user has very many friends."""

from __future__ import annotations

import pytest
from conftest import line_table

from friendgraph.operators import adjacency as adj
from friendgraph.operators.common_friends import MANY_LINKS, common_friend_counts, common_friend_lists, owned_links
from friendgraph.plans import graph
from friendgraph.plans.inputs import FriendGraph

HUB = 1
OTHERS = range(2, MANY_LINKS + 20)


def hub_lines():
    """The hub and everyone list each other, and so do neighbours; the hub and user 2 list themselves."""
    near = {u: [v for v in (u - 1, u + 1) if v in OTHERS] for u in OTHERS}
    lists = {HUB: [HUB, *OTHERS]} | {u: [HUB, *near[u]] for u in OTHERS}
    lists[2].append(2)
    lists[5].remove(6)  # one way only
    return lists, [f"{u}\t{','.join(map(str, friends))}" for u, friends in lists.items()]


def test_a_user_with_very_many_friends_owns_no_links(spark):
    _, lines = hub_lines()
    links = FriendGraph(line_table(spark, lines)).links.where("user_a != user_b")
    popular = spark.createDataFrame([(HUB, len(OTHERS))], "user_id bigint, n_links bigint")
    owned = {r.user_id: list(r.later) for r in owned_links(links, popular).collect()}
    assert HUB not in owned
    assert owned[2] == [3, HUB] and max(map(len, owned.values())) == 2


def test_common_friends_around_a_hub(spark):
    lists, lines = hub_lines()
    links = FriendGraph(line_table(spark, lines)).links
    pairs = {tuple(sorted((u, v))) for u, friends in lists.items() for v in friends}
    both = lambda a, b: a != b and b in lists[a] and a in lists[b]
    expected = {(a, b): sorted(set(lists[a]) & set(lists[b])) if both(a, b) else [] for a, b in pairs}
    assert {(r.user_a, r.user_b): list(r.mutual_friends) for r in common_friend_lists(links).collect()} == expected
    counts = {(r.user_a, r.user_b): r.mutual_count for r in common_friend_counts(links).collect()}
    assert counts == {pair: len(ids) for pair, ids in expected.items()}


def test_the_longer_list_of_a_pair_is_joined_last(spark):
    lists, lines = hub_lines()
    g = FriendGraph(line_table(spark, lines))
    found = adj.pair_friend_lists(g.links, g.adjacency)
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    # Only pairs with the shorter list are sent to the user with the longer one.
    assert "long#" in joins[0] and "short#" in joins[1]
    for r in found.collect():
        assert r.friends_a == (sorted(lists[r.user_a]) if r.user_b in lists[r.user_a] else None)
        assert r.friends_b == (sorted(lists[r.user_b]) if r.user_a in lists[r.user_b] and r.user_a != r.user_b else None)


def test_top_friends_are_found_from_the_links_alone(spark, tmp_path, monkeypatch):
    lists, lines = hub_lines()
    line_table(spark, lines).write.parquet(str(tmp_path / "friend_lines.parquet"))
    monkeypatch.setattr(FriendGraph, "edges", property(lambda g: pytest.fail("the entries are stored as well")))
    found = {}
    for r in graph.top_mutual_friends_per_user(spark, str(tmp_path)).collect():
        found.setdefault(r.user_id, {})[r.friend_id] = r.mutual_count
    shared = lambda a, b: len(set(lists[a]) & set(lists[b])) if a in lists[b] else 0
    for user, friends in lists.items():
        counts = {f: shared(user, f) for f in friends if f != user}
        assert found[user] == {f: n for f, n in counts.items() if n == max(counts.values())}
