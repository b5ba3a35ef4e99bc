"""The parsed inputs of one run, built lazily from a folder of line tables.

``FriendGraph`` holds the lazy DataFrames every job shares (parsed lines,
merged edges, degrees, heavy users, pair links, profiles) so that one job's
plan reuses one definition of each. Intermediates that several steps reuse
(merged edges, degrees, pair links, two-way edges) are written once, the first
time a plan needs them, and the heavy-key tables are fetched; nothing else runs a Spark action.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from friendgraph.operators import adjacency as adj
from friendgraph.operators import profiles as prof
from friendgraph.operators.skew import HeavyKeys
from friendgraph.session import materialize
from friendgraph.sources.friend_lines import friend_lines_of, friend_tokens, parse_friend_lines
from friendgraph.sources.pair_counts import parse_saved_pair_counts
from friendgraph.sources.profile_lines import parse_profile_lines
from friendgraph.sources.tables import FRIEND_LINES, PAIR_REQUESTS, PROFILE_LINES, SAVED_PAIR_COUNTS, load_table


class FriendGraph:
    """Lazy views of the merged friend graph built from friend-list lines.

    What several steps reuse is written once as Parquet in the shared work
    folder, for this object alone: the next one reads the lines anew. Input that
    arrives in fewer splits than there are cores is spread over all of them.
    """

    def __init__(self, friend_lines: DataFrame):
        self.lines = friend_lines

    def of_users(self, users: DataFrame) -> "FriendGraph":
        """The graph of the lines of ``users`` (``user_id``) alone; other lines are only checked."""
        return FriendGraph(friend_lines_of(self._token_source, users))

    def entries_of(self, users: DataFrame) -> "FriendGraph":
        """The graph of the merged entries of ``users`` alone, taken from those of this graph."""
        part = FriendGraph(self.lines)
        part.edges = self.edges.join(users, "user_id", "left_semi")
        return part

    @cached_property
    def _token_source(self) -> DataFrame:
        cores = self.lines.sparkSession.sparkContext.defaultParallelism
        if self.lines.rdd.getNumPartitions() >= cores:
            return self.lines
        return self.lines.repartition(cores)

    @cached_property
    def parsed(self) -> DataFrame:
        return parse_friend_lines(self.lines)

    @cached_property
    def entry_bag(self) -> DataFrame:
        return friend_tokens(self._token_source).select("user_id", "friend_id")

    @cached_property
    def edges(self) -> DataFrame:
        """Merged entries, parsed and de-duplicated once and written for the steps that reuse them."""
        return materialize(adj.merged_edges(self.entry_bag), "merged-edges")

    @cached_property
    def adjacency(self) -> DataFrame:
        return adj.merge_adjacency(self.edges)

    @cached_property
    def degrees(self) -> DataFrame:
        return materialize(adj.out_degrees(self.edges), "degrees")

    @cached_property
    def heavy(self) -> HeavyKeys:
        """Top users by degree; fetched (one small job) the first time a plan needs them."""
        return adj.heavy_users(self.degrees)

    @cached_property
    def heavy_listed(self) -> HeavyKeys:
        """Most-listed ids and their in-degrees; fetched the first time a plan needs them."""
        return prof.heavy_friends(self.edges)

    @cached_property
    def links(self) -> DataFrame:
        """Linked pairs, from the merged entries if these are there already, else straight from the lines."""
        return materialize(adj.pair_links(self.__dict__.get("edges", self.entry_bag)), "pair-links")

    @cached_property
    def two_way_edges(self) -> DataFrame:
        return materialize(adj.two_way_edges(self.links), "two-way-edges")

    @cached_property
    def two_way_degrees(self) -> DataFrame:
        return materialize(adj.out_degrees(self.two_way_edges), "two-way-degrees")


class Profiles:
    """Lazy views of parsed and latest profiles."""

    def __init__(self, profile_lines: DataFrame):
        self.lines = profile_lines

    @cached_property
    def parsed(self) -> DataFrame:
        return parse_profile_lines(self.lines)

    @cached_property
    def latest(self) -> DataFrame:
        return prof.latest_profiles(self.parsed)

    def ages(self, as_of: dt.date | str | None = None) -> DataFrame:
        return prof.profile_ages(self.latest, as_of)


def friend_graph(spark: SparkSession, tables_dir: str) -> FriendGraph:
    return FriendGraph(load_table(spark, tables_dir, FRIEND_LINES))


def profiles(spark: SparkSession, tables_dir: str) -> Profiles:
    return Profiles(load_table(spark, tables_dir, PROFILE_LINES))


def pair_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, PAIR_REQUESTS)


def saved_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_saved_pair_counts(load_table(spark, tables_dir, SAVED_PAIR_COUNTS))
