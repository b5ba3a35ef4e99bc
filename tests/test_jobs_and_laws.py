"""Written outputs, round-trip laws, skew salting, estimates and plan shape."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.errors import PySparkException

from conftest import line_table, spark_rows, tables_dir
from friendgraph.operators import triangles as tri
from friendgraph.plans import graph, jobs, requests
from friendgraph.plans.graph import all_mutual_counts, all_mutual_lists
from friendgraph.plans.inputs import FriendGraph, friend_graph
from friendgraph.sources.tables import read_line_files


def test_top_pairs_job_writes_counts_and_restarts_from_them(spark, scratch):
    lines = friend_graph(spark, tables_dir("sf0.001")).lines
    counts_dir, top_dir = os.path.join(scratch, "counts"), os.path.join(scratch, "top")
    top = jobs.write_most_connected_pairs(spark, lines, counts_dir, top_dir)
    expected = spark_rows(graph.most_connected_pairs(spark, tables_dir("sf0.001")))
    assert spark_rows(top) == expected
    written = [r.value for r in spark.read.text(top_dir).collect()]
    assert sorted(written) == sorted(f"{a},{b}\t{c}" for a, b, c in expected)
    again = jobs.top_pairs_from_saved_counts(spark, counts_dir, os.path.join(scratch, "top-again"))
    assert spark_rows(again) == expected
    with pytest.raises(PySparkException):
        jobs.write_mutual_friend_counts(lines, counts_dir)


def test_exported_adjacency_reads_back_unchanged(spark, scratch):
    lines = friend_graph(spark, tables_dir("odd")).lines
    out = os.path.join(scratch, "adjacency")
    jobs.write_adjacency_text(lines, out)
    again = FriendGraph(read_line_files(spark, out)).adjacency
    assert spark_rows(again) == spark_rows(FriendGraph(lines).adjacency)


def test_a_replaced_input_gives_the_new_result_in_the_same_session(spark, scratch):
    folder = os.path.join(scratch, "friend_lines.parquet")
    line_table(spark, ["1\t2,3", "2\t1,3", "3\t1,2"]).write.parquet(folder)
    assert graph.mutual_friend_counts(spark, scratch).count() == 3
    line_table(spark, ["1\t2", "2\t1"]).write.mode("overwrite").parquet(folder)
    assert [tuple(r) for r in graph.mutual_friend_counts(spark, scratch).collect()] == [(1, 2, 0)]


def random_symmetric_graph(seed: int, users: int, edges: int) -> list[str]:
    rng = random.Random(seed)
    adj = {u: set() for u in range(users)}
    for _ in range(edges):
        a, b = rng.sample(range(users), 2)
        adj[a].add(b)
        adj[b].add(a)
    return [f"{u}\t{','.join(str(f) for f in sorted(fs))}" for u, fs in adj.items() if fs]


@pytest.mark.parametrize("seed", [1, 2])
def test_counts_sum_to_three_times_triangles_on_symmetric_graphs(spark, seed):
    g = FriendGraph(line_table(spark, random_symmetric_graph(seed, 40, 160)))
    counts = all_mutual_counts(g)
    two_way = tri.two_way_mutual_counts(g.links)
    assert spark_rows(counts) == spark_rows(two_way)
    total = tri.total_triangles(two_way).collect()[0].triangles
    assert sum(r.mutual_count for r in counts.collect()) == 3 * total
    per_user = tri.triangles_per_user(g.links, two_way)
    assert sum(r.triangles for r in per_user.collect()) == 3 * total


def test_each_count_is_the_size_of_its_list(spark):
    g = friend_graph(spark, tables_dir("odd"))
    lists = {(r.user_a, r.user_b): len(r.mutual_friends) for r in all_mutual_lists(g).collect()}
    counts = {(r.user_a, r.user_b): r.mutual_count for r in all_mutual_counts(g).collect()}
    assert lists == counts


def hub_graph(spark):
    """A made-up graph of 12 users who are all friends and each have most of 6,000 others as friends."""
    rng = random.Random(5)
    friends = {hub: set(range(12)) - {hub} | {u for u in range(12, 6012) if rng.random() < 0.75} for hub in range(12)}
    for hub in range(12):
        for user in friends[hub]:
            friends.setdefault(user, set()).add(hub)
    return FriendGraph(line_table(spark, [f"{u}\t{','.join(map(str, listed))}" for u, listed in friends.items()]))


def test_users_are_split_by_the_rows_they_produce(spark):
    # Everyone is everyone's friend: 12 entries a user, but up to 11 times as many rows to compare.
    users = range(12)
    lines = [f"{u}\t{','.join(str(v) for v in users)}" for u in users]
    spark.conf.set("friendgraph.skew.rowsPerSplit", "20")
    try:
        counts = all_mutual_counts(FriendGraph(line_table(spark, lines)))
        plan = counts._jdf.queryExecution().optimizedPlan().toString()
        got = {(r.user_a, r.user_b): r.mutual_count for r in counts.collect()}
    finally:
        spark.conf.unset("friendgraph.skew.rowsPerSplit")
    assert "_salt" in plan
    assert got == {(a, b): 12 if a != b else 0 for a in users for b in users if a <= b}


PLAN_QUERIES = [
    graph.mutual_friend_counts,
    graph.most_connected_pairs,
    graph.top_mutual_friends_per_user,
    requests.mutual_friends_of_requested_pairs,
]


@pytest.mark.parametrize("query", PLAN_QUERIES, ids=lambda q: q.__name__)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, query):
    plan = query(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_reads_only_the_line_column(spark):
    plan = graph.merged_adjacency(spark, tables_dir("sf0.001"))
    text = friend_graph(spark, tables_dir("sf0.001")).entry_bag._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in text or "struct<line:string>" in text
    assert plan.count() > 0


def test_text_files_are_numbered_in_read_order(spark, scratch):
    first = os.path.join(scratch, "in", "a.txt")
    second = os.path.join(scratch, "in", "b.txt")
    os.makedirs(os.path.dirname(first))
    with open(first, "w") as fh:
        fh.write("".join(f"{i}\t{i + 1}\n" for i in range(500)))
    with open(second, "w") as fh:
        fh.write("7\t8\n9\t10\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = read_line_files(spark, os.path.join(scratch, "in")).orderBy("line_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.line for r in rows] == [f"{i}\t{i + 1}" for i in range(500)] + ["7\t8", "9\t10"]
    assert len({r.line_id for r in rows}) == len(rows)


def test_only_heavy_users_with_heavily_listed_ids_make_hot_probe_keys():
    from friendgraph.operators.mutual import hot_probe_keys
    from friendgraph.operators.skew import HeavyKeys

    users = HeavyKeys({1: 100, 2: 10})
    listed = HeavyKeys({5: 90, 6: 20})
    assert hot_probe_keys(users, listed, 30) == [((1, 5), 3)]


def test_inputs_are_parsed_once(spark):
    df = graph.mutual_friend_counts(spark, tables_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "friend_lines.parquet" not in plan
    assert "owned-links" in plan and "pair-links" in plan and "merged-edges" not in plan
