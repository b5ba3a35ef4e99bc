"""Whole-graph jobs: merged lists, friend pairs, mutual friends and their counts.

Every function takes a SparkSession and the folder holding the line tables and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
DuckDB SQL over the raw tables (see ``sql_views``).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.operators import adjacency as adj
from friendgraph.operators import render
from friendgraph.operators.common_friends import common_friend_counts, common_friend_lists
from friendgraph.operators.components import connected_components
from friendgraph.operators.mutual import common_neighbour_rows, mutual_lists, with_empty_lists
from friendgraph.operators.ranking import rank_descending, rows_at_group_max, rows_at_max
from friendgraph.operators.requests import requested_links, requested_mutual_lists
from friendgraph.operators.skew import heavy_keys, lookup, split_join
from friendgraph.plans.inputs import FriendGraph, friend_graph, saved_pair_counts
from friendgraph.plans.sql_views import FRIEND_GRAPH_VIEWS
from friendgraph.session import materialize
from friendgraph.sources.friend_lines import friend_tokens
from friendgraph.sources.tables import line_number


def all_mutual_lists(g: FriendGraph) -> DataFrame:
    """Mutual friends of every friend pair (empty unless two-way)."""
    return common_friend_lists(g.links)


def all_mutual_counts(g: FriendGraph) -> DataFrame:
    """Mutual-friend count of every friend pair, zeros included."""
    return common_friend_counts(g.links)


def friend_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One edge row per friend token of every kept line (repeats kept)."""
    return friend_graph(spark, tables_dir).entry_bag


FRIEND_EDGES_SQL = FRIEND_GRAPH_VIEWS + "\nSELECT user_id, friend_id FROM bag"


def merged_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's ascending, duplicate-free friend list and its length."""
    return friend_graph(spark, tables_dir).adjacency


MERGED_ADJACENCY_SQL = FRIEND_GRAPH_VIEWS + "\nSELECT user_id, friends, friend_count FROM adj"


def friend_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every friendship once as ``(user_a <= user_b)``."""
    return adj.friend_pairs(friend_graph(spark, tables_dir).links)


FRIEND_PAIRS_SQL = FRIEND_GRAPH_VIEWS + "\nSELECT user_a, user_b FROM links"


def pair_friend_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both users' merged lists brought to each friendship, null for a side that does not list the other."""
    g = friend_graph(spark, tables_dir)
    return adj.pair_friend_lists(g.links, materialize(g.adjacency, "merged-lists"))


PAIR_FRIEND_LISTS_SQL = FRIEND_GRAPH_VIEWS + """
SELECT l.user_a, l.user_b,
       CASE WHEN l.a_lists_b THEN fa.friends END AS friends_a,
       CASE WHEN l.b_lists_a THEN fb.friends END AS friends_b
FROM links l LEFT JOIN adj fa ON fa.user_id = l.user_a LEFT JOIN adj fb ON fb.user_id = l.user_b"""


def mutual_friends_all_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mutual friends of every friendship, empty lists kept."""
    return all_mutual_lists(friend_graph(spark, tables_dir))


MUTUAL_FRIENDS_ALL_PAIRS_SQL = FRIEND_GRAPH_VIEWS + "\nSELECT user_a, user_b, mutual_friends FROM all_mutual"


def mutual_friend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of mutual friends of every friendship, zeros kept."""
    return all_mutual_counts(friend_graph(spark, tables_dir))


MUTUAL_FRIEND_COUNTS_SQL = FRIEND_GRAPH_VIEWS + "\nSELECT user_a, user_b, mutual_count FROM all_counts"


def most_connected_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every friendship whose mutual count equals the maximum, ties kept."""
    g = friend_graph(spark, tables_dir)
    # The counts feed both the maximum and the filter, so they are computed once.
    return rows_at_max(materialize(all_mutual_counts(g), "pair-counts"), "mutual_count")


MOST_CONNECTED_PAIRS_SQL = FRIEND_GRAPH_VIEWS + """
SELECT user_a, user_b, mutual_count FROM all_counts
WHERE mutual_count = (SELECT max(mutual_count) FROM all_counts)"""


def top_saved_pairs(saved: DataFrame) -> DataFrame:
    """Distinct pairs with a saved row at the greatest saved count."""
    return rows_at_max(saved, "mutual_count").select("user_a", "user_b", "mutual_count").distinct()


def most_connected_pairs_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-pairs stage rerun from count lines saved by an earlier run."""
    return top_saved_pairs(saved_pair_counts(spark, tables_dir))


MOST_CONNECTED_PAIRS_RESTART_SQL = r"""
WITH sp AS (
  SELECT line_id, regexp_replace(line, '(\t)+\z', '') AS stripped, line FROM saved_pair_counts
), sf AS (
  SELECT line_id, CASE WHEN stripped = '' AND line <> '' THEN CAST([] AS VARCHAR[])
                       ELSE string_split(stripped, chr(9)) END AS f FROM sp
), parsed AS (
  SELECT line_id,
         least(CAST(string_split(f[1], ',')[1] AS BIGINT), CAST(string_split(f[1], ',')[2] AS BIGINT)) AS user_a,
         greatest(CAST(string_split(f[1], ',')[1] AS BIGINT), CAST(string_split(f[1], ',')[2] AS BIGINT)) AS user_b,
         CAST(f[2] AS BIGINT) AS mutual_count
  FROM sf WHERE len(f) = 2
)
SELECT DISTINCT user_a, user_b, mutual_count FROM parsed
WHERE mutual_count = (SELECT max(mutual_count) FROM parsed)"""


def friend_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users have each number of distinct friends."""
    counts = adj.out_degrees(friend_graph(spark, tables_dir).edges).withColumnRenamed("degree", "friend_count")
    return counts.groupBy("friend_count").agg(F.count(F.lit(1)).alias("users"))


FRIEND_COUNT_DISTRIBUTION_SQL = FRIEND_GRAPH_VIEWS + """
SELECT friend_count, count(*) AS users FROM adj GROUP BY friend_count"""


def most_connected_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with the most distinct friends, ties kept."""
    return rows_at_max(friend_graph(spark, tables_dir).degrees.withColumnRenamed("degree", "friend_count"), "friend_count")


MOST_CONNECTED_USERS_SQL = FRIEND_GRAPH_VIEWS + """
SELECT user_id, friend_count FROM adj WHERE friend_count = (SELECT max(friend_count) FROM adj)"""


def mutual_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many friendships share each number of mutual friends."""
    counts = all_mutual_counts(friend_graph(spark, tables_dir))
    return counts.groupBy("mutual_count").agg(F.count(F.lit(1)).alias("pairs"))


MUTUAL_COUNT_HISTOGRAM_SQL = FRIEND_GRAPH_VIEWS + """
SELECT mutual_count, count(*) AS pairs FROM all_counts GROUP BY mutual_count"""


def top_mutual_friends_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every user, the friends sharing the most mutual friends with it, ties kept."""
    g = friend_graph(spark, tables_dir)
    links = g.links.where("user_a != user_b")
    # Counted pairs are joined to the links, which are half as many as the entries.
    scored = adj.entries_of_links(links.join(all_mutual_counts(g), ["user_a", "user_b"]), "mutual_count")
    return rows_at_group_max(scored, "user_id", "mutual_count", heavy_keys(adj.entries_of_links(links), "user_id"))


TOP_MUTUAL_FRIENDS_PER_USER_SQL = FRIEND_GRAPH_VIEWS + """
, scored AS (
  SELECT e.user_id, e.friend_id, c.mutual_count FROM edges e
  JOIN all_counts c ON c.user_a = least(e.user_id, e.friend_id) AND c.user_b = greatest(e.user_id, e.friend_id)
  WHERE e.user_id <> e.friend_id
)
SELECT user_id, friend_id, mutual_count FROM scored s
WHERE mutual_count = (SELECT max(mutual_count) FROM scored t WHERE t.user_id = s.user_id)"""


def ranked_friends(g: FriendGraph, user: DataFrame) -> DataFrame:
    """Friends of the single user in ``user`` (one ``user_id`` row) ranked by mutual count."""
    entries = g.edges.join(F.broadcast(user.select("user_id")), "user_id", "left_semi").where(
        F.col("user_id") != F.col("friend_id")
    )
    keyed = entries.select(
        "friend_id",
        F.least("user_id", "friend_id").alias("user_a"),
        F.greatest("user_id", "friend_id").alias("user_b"),
    )
    pairs = keyed.select("user_a", "user_b")
    lists = requested_mutual_lists(requested_links(pairs, g.edges), g.edges, g.degrees, g.heavy, lambda: g.heavy_listed)
    named = keyed.join(lists, ["user_a", "user_b"]).select(
        "friend_id",
        "mutual_friends",
        F.size("mutual_friends").cast("long").alias("mutual_count"),
    )
    return rank_descending(named, "mutual_count").select("friend_id", "mutual_friends", "mutual_count", "rank")


def most_connected_user(g: FriendGraph) -> DataFrame:
    """One row: the user with the most distinct friends (smallest id among ties)."""
    return g.degrees.orderBy(F.desc("degree"), F.asc("user_id")).limit(1).select("user_id")


def friends_ranked_for_user(spark: SparkSession, tables_dir: str, user_id: int | None = None) -> DataFrame:
    """All friends of one user ranked by mutual friends shared with it.

    Without ``user_id`` the user with the most distinct friends is ranked.
    """
    g = friend_graph(spark, tables_dir)
    user = most_connected_user(g) if user_id is None else spark.createDataFrame([(int(user_id),)], "user_id bigint")
    return ranked_friends(g, user)


FRIENDS_RANKED_FOR_USER_SQL = FRIEND_GRAPH_VIEWS + """
, u AS (SELECT user_id FROM adj ORDER BY friend_count DESC, user_id ASC LIMIT 1)
, mine AS (
  SELECT CASE WHEN m.user_a = u.user_id THEN m.user_b ELSE m.user_a END AS friend_id,
         m.mutual_friends, CAST(len(m.mutual_friends) AS BIGINT) AS mutual_count
  FROM all_mutual m, u
  WHERE (m.user_a = u.user_id OR m.user_b = u.user_id) AND m.user_a <> m.user_b
    AND EXISTS (SELECT 1 FROM edges e WHERE e.user_id = u.user_id
                AND e.friend_id = CASE WHEN m.user_a = u.user_id THEN m.user_b ELSE m.user_a END)
)
SELECT friend_id, mutual_friends, mutual_count,
       CAST(rank() OVER (ORDER BY mutual_count DESC) AS INTEGER) AS rank
FROM mine"""


def export_adjacency_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged lists as clean friend-list lines ``user<TAB>id,id``."""
    return render.adjacency_text(friend_graph(spark, tables_dir).adjacency)


EXPORT_ADJACENCY_TEXT_SQL = FRIEND_GRAPH_VIEWS + """
SELECT user_id, CAST(user_id AS VARCHAR) || chr(9) || array_to_string(friends, ',') AS line FROM adj"""


def mutual_friends_of_top_degree_pairs(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Mutual friends of every two of the ``k`` users with the most friends, friends or not; ties add users."""
    g = friend_graph(spark, tables_dir)
    least = g.degrees.orderBy(F.desc("degree")).limit(k).agg(F.min("degree").alias("_least"))
    top = g.degrees.join(F.broadcast(least), F.col("degree") >= F.col("_least")).select("user_id")
    top = materialize(top, "top-users")
    near = g.of_users(top)
    # Every two of them are a row of the result.
    a, b = (top.select(F.col("user_id").alias(name)) for name in ("user_a", "user_b"))
    pairs = materialize(a.join(b, F.col("user_a") < F.col("user_b")), "top-pairs")
    rows = common_neighbour_rows(pairs, near.edges, near.degrees, near.heavy, heavy_listed=lambda: near.heavy_listed)
    return with_empty_lists(pairs, mutual_lists(rows))


MUTUAL_FRIENDS_OF_TOP_DEGREE_PAIRS_SQL = FRIEND_GRAPH_VIEWS + """
, top AS (
  SELECT user_id, friends FROM adj
  WHERE friend_count >= (SELECT min(friend_count) FROM (SELECT friend_count FROM adj ORDER BY friend_count DESC LIMIT 100))
)
SELECT a.user_id AS user_a, b.user_id AS user_b, list_sort(list_intersect(a.friends, b.friends)) AS mutual_friends
FROM top a JOIN top b ON a.user_id < b.user_id"""


def close_friends(g: FriendGraph, min_overlap: Fraction) -> DataFrame:
    """Two-way pairs that share ``min_overlap`` (above 0) or more of all the ids in their two lists."""
    counts = common_friend_counts(g.links).where("mutual_count > 0")
    for user, degree in (("user_a", "_degree_a"), ("user_b", "_degree_b")):
        counts = split_join(counts, g.degrees.select(F.col("user_id").alias(user), F.col("degree").alias(degree)), user, g.heavy)
    either = F.col("_degree_a") + F.col("_degree_b") - F.col("mutual_count")
    # Whole numbers, so that an overlap of exactly the least share counts.
    close = F.col("mutual_count") * min_overlap.denominator >= either * min_overlap.numerator
    return counts.where(close).select("user_a", "user_b")


def friend_groups(spark: SparkSession, tables_dir: str, min_overlap: Fraction = Fraction(1, 5)) -> DataFrame:
    """Every user's group: users joined by chains of friends who have much of their friends in common."""
    g = friend_graph(spark, tables_dir)
    groups = connected_components(close_friends(g, min_overlap), "user_a", "user_b").withColumnRenamed("node", "user_id")
    groups = g.degrees.select("user_id").join(groups, "user_id", "left")
    groups = materialize(groups.select("user_id", F.coalesce("component", "user_id").alias("group_id")), "friend-groups")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return lookup(groups, sizes, "group_id").select("user_id", "group_id", "group_size")


def mutual_friends_with_first_lines(lines: DataFrame) -> DataFrame:
    """Mutual friends of every friendship, and the file and line that name it first.

    ``lines`` are those of :func:`friendgraph.sources.read_line_files`; files are in the order of their names.
    """
    pair = (F.least("user_id", "friend_id").alias("user_a"), F.greatest("user_id", "friend_id").alias("user_b"))
    first = friend_tokens(lines, ("file_name", "line_id")).groupBy(*pair).agg(F.min(F.struct("file_name", "line_id")).alias("_first"))
    return all_mutual_lists(FriendGraph(lines)).join(first, ["user_a", "user_b"]).select(
        "user_a", "user_b", "mutual_friends", F.col("_first.file_name").alias("first_file"), line_number(F.col("_first.line_id")).alias("first_line")
    )
