"""Random dirty friend lists against a plain-Python brute force.

The lines are generated by the test: one-way and self entries, repeated ids,
leading zeros, empty tokens, lists split over several lines, and skipped lines.
"""

from __future__ import annotations

import random

import pytest

from conftest import line_table
from friendgraph.operators import triangles as tri
from friendgraph.plans.graph import all_mutual_counts, all_mutual_lists
from friendgraph.plans.inputs import FriendGraph


def dirty_lines(seed: int, users: int = 30, entries: int = 160) -> list[str]:
    rng = random.Random(seed)
    lists = {}
    for _ in range(entries):
        a = rng.randrange(users)
        b = a if rng.random() < 0.05 else rng.randrange(users)
        lists.setdefault(a, []).append(b)
        if rng.random() < 0.8:
            lists.setdefault(b, []).append(a)
    lines = []
    for user, friends in lists.items():
        tokens = [("0" + str(f)) if rng.random() < 0.1 else str(f) for f in friends]
        if rng.random() < 0.2:
            tokens.insert(rng.randrange(len(tokens) + 1), "")
        cut = rng.randrange(len(tokens) + 1)
        lines.append(f"{user}\t{','.join(tokens[:cut])}")
        lines.append(f"{user}\t{','.join(tokens[cut:])}\t\t")
    lines += ["", "5\t6\t7", "9\t"]
    rng.shuffle(lines)
    return lines


def brute_force(lines: list[str]) -> dict:
    lists: dict[int, set[int]] = {}
    for line in lines:
        fields = line.split("\t")
        while fields and fields[-1] == "":
            fields.pop()
        if line == "":
            fields = [""]
        if len(fields) != 2:
            continue
        user = int(fields[0])
        for token in fields[1].split(","):
            if token:
                lists.setdefault(user, set()).add(int(token))
    pairs = {}
    for u, fs in lists.items():
        for f in fs:
            a, b = min(u, f), max(u, f)
            two_way = a != b and b in lists.get(a, set()) and a in lists.get(b, set())
            pairs[(a, b)] = sorted(lists[a] & lists[b]) if two_way else []
    return pairs, lists


@pytest.mark.parametrize("seed", [3, 4, 5])
def test_mutual_friends_match_brute_force(spark, seed):
    lines = dirty_lines(seed)
    expected, lists = brute_force(lines)
    g = FriendGraph(line_table(spark, lines))
    got = {(r.user_a, r.user_b): list(r.mutual_friends) for r in all_mutual_lists(g).collect()}
    assert got == expected
    counts = {(r.user_a, r.user_b): r.mutual_count for r in all_mutual_counts(g).collect()}
    assert counts == {p: len(m) for p, m in expected.items()}
    two_way = {u: {f for f in fs if f != u and u in lists.get(f, set())} for u, fs in lists.items()}
    tw_expected = {
        (a, b): len(two_way[a] & two_way[b]) for a in two_way for b in two_way[a] if a < b
    }
    tw = {(r.user_a, r.user_b): r.mutual_count for r in tri.two_way_mutual_counts(g.links).collect()}
    assert tw == tw_expected


def test_line_order_and_partitioning_change_nothing(spark):
    lines = dirty_lines(7)
    base = FriendGraph(line_table(spark, lines))
    expected = sorted(tuple(r) for r in all_mutual_counts(base).collect())
    reordered = line_table(spark, list(reversed(lines))).repartition(5, "line_id")
    got = sorted(tuple(r) for r in all_mutual_counts(FriendGraph(reordered)).collect())
    assert got == expected
