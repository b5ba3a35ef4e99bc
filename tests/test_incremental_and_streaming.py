"""Upserts and streams reach the batch result whatever the split, order or repetition of deliveries.

Friend lists and profiles here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from conftest import line_table, spark_rows
from friendgraph.operators import profiles as prof
from friendgraph.plans import incremental as inc
from friendgraph.plans.graph import all_mutual_counts
from friendgraph.plans.inputs import FriendGraph, Profiles

FRIEND_LINES = [
    "1\t2,3", "2\t1,3,4", "3\t1,2", "4\t2,5", "5\t4,6,1", "6\t5", "1\t5", "7\t", "2\t4,04",
    "8\t8,1", "3\t4", "4\t3", "9\tx\ty",
]
PROFILE_LINES = [
    "1,Ann,x,x,x,x,x,x,x,1/15/1950", "2,Bob,x,x,x,x,x,x,x,2/29/1980", "3,Cy,x,x,x,x,x,x,x,3/1/1990",
    "4,Dev,x,x,x,x,x,x,x,junk", "5,Eve,x,x,x,x,x,x,x,", "1,Ann2,x,x,x,x,x,x,x,1/15/1940",
    "6,Flo,x,x,x,x,x,x,x,7/4/2000", "2,Bob2,x,x,x,x,x,x,x,2/2/1930",
]
AS_OF = dt.date(2021, 2, 28)


def deliveries(spark, lines, sizes):
    """Split ``lines`` into consecutive deliveries of the given sizes (ids stay global)."""
    out, start = [], 0
    for n in sizes:
        out.append((start, line_table(spark, lines[start:start + n], f"file-{start}.txt", first_id=start)))
        start += n
    return out


def test_adjacency_upserts_in_any_split_equal_the_batch_merge(spark, scratch):
    expected = spark_rows(FriendGraph(line_table(spark, FRIEND_LINES)).adjacency)
    parts = deliveries(spark, FRIEND_LINES, [4, 5, 4])
    for first, delivery in parts + parts[:1]:
        result = inc.upsert_merged_adjacency(spark, scratch, delivery, first)
    assert spark_rows(result) == expected
    rejected = spark.read.parquet(os.path.join(scratch, "rejected"))
    assert sorted(r.line_id for r in rejected.collect()) == [7, 12]


def test_profile_upserts_keep_the_last_read_line_even_when_it_arrives_first(spark, scratch):
    expected = spark_rows(Profiles(line_table(spark, PROFILE_LINES)).latest)
    parts = deliveries(spark, PROFILE_LINES, [3, 3, 2])
    for first, delivery in list(reversed(parts)) + parts[:1]:
        result = inc.upsert_latest_profiles(spark, scratch, delivery, first)
    assert spark_rows(result) == expected


def test_count_refresh_after_each_delivery_equals_a_full_recount(spark, scratch):
    parts = deliveries(spark, FRIEND_LINES, [3, 3, 3, 4])
    for i, (first, delivery) in enumerate(parts):
        counts = inc.refresh_mutual_friend_counts(spark, scratch, delivery, first)
        so_far = line_table(spark, FRIEND_LINES[: sum([3, 3, 3, 4][: i + 1])])
        assert spark_rows(counts) == spark_rows(all_mutual_counts(FriendGraph(so_far)))


def test_counts_and_ages_recover_when_a_run_stopped_after_the_lists_were_stored(spark, scratch):
    delivery = line_table(spark, FRIEND_LINES)
    inc.upsert_merged_adjacency(spark, scratch, delivery, 0)  # the stopped run came this far
    counts = inc.refresh_mutual_friend_counts(spark, scratch, delivery, 0)
    assert spark_rows(counts) == spark_rows(all_mutual_counts(FriendGraph(delivery)))

    profiles = inc.upsert_latest_profiles(spark, scratch, line_table(spark, PROFILE_LINES), 0)
    lists = inc.adjacency_table(spark, scratch).current()
    ages = inc.recompute_oldest_ages(lists, profiles, inc.delivered_users(delivery), AS_OF)
    edges = FriendGraph(delivery).edges
    assert spark_rows(ages) == spark_rows(prof.oldest_friend_age(prof.friend_ages(edges, prof.profile_ages(profiles, AS_OF))))
    rejected = spark.read.parquet(os.path.join(scratch, "rejected")).select("kind").distinct()
    assert {r.kind for r in rejected.collect()} == {"friend_lines", "profile_lines"}


def land(spark, lines, folder, first):
    line_table(spark, lines, f"{folder}.txt", first_id=first).coalesce(1).write.parquet(folder)


def test_a_version_whose_write_never_ended_is_ignored(spark, scratch):
    table = inc.counts_table(spark, scratch)
    row = lambda *values: spark.createDataFrame([values], table.schema)
    table.replace(row(1, 2, 3), table.buckets_of(row(1, 2, 3)))
    # As if a run had stopped: rows of the next version are there, and its list isn't complete.
    row(1, 2, 9).withColumn("bucket", F.lit(0)).write.partitionBy("bucket").parquet(f"{table.path}/rows/commit=2")
    row(0, 2, 0).write.parquet(f"{table.path}/versions/v=2")
    os.remove(f"{table.path}/versions/v=2/_SUCCESS")
    assert table.versions() == [1] and [tuple(r) for r in table.current().collect()] == [(1, 2, 3)]
    table.replace(row(1, 2, 4), table.buckets_of(row(1, 2, 4)))
    assert [tuple(r) for r in table.current().collect()] == [(1, 2, 4)]


def test_an_upsert_leaves_the_files_of_untouched_buckets_alone(spark, scratch):
    table = inc.adjacency_table(spark, scratch)
    first = inc.upsert_merged_adjacency(spark, scratch, line_table(spark, [f"{u}\t{u + 1}" for u in range(300)]), 0)
    before, files = table.commits(), set(first.inputFiles())
    for i in range(3):
        after = inc.upsert_merged_adjacency(spark, scratch, line_table(spark, [f"7\t{i}"]), i + 1)
    [touched] = table.buckets_of(spark.createDataFrame([(7,)], "user_id bigint"))
    assert {b for b, c in table.commits().items() if c != before[b]} == {touched}
    assert len(set(after.inputFiles()) - files) == 1 and after.where("user_id = 7").first().friends == [0, 1, 2, 8]
    # Of the touched bucket only the last two states are kept.
    kept = glob.glob(f"{table.path}/rows/commit=*/bucket={touched}")
    assert len(kept) == 2 and after.count() == 300
