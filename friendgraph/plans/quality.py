"""Input-quality jobs: what in the raw lines changes or blanks results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.operators import quality as q
from friendgraph.plans.graph import all_mutual_counts
from friendgraph.plans.inputs import friend_graph, profiles, saved_pair_counts
from friendgraph.plans.sql_views import FRIEND_GRAPH_VIEWS, PROFILE_VIEWS
from friendgraph.sources.profile_lines import parse_profile_lines
from friendgraph.sources.tables import FRIEND_LINES, PROFILE_LINES, SAVED_PAIR_COUNTS, load_table


def lines_with_unreadable_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input lines whose bad numbers would make a job fail, to be repaired before the next run."""
    tables = (load_table(spark, tables_dir, name) for name in (FRIEND_LINES, PROFILE_LINES, SAVED_PAIR_COUNTS))
    return q.lines_with_unreadable_ids(*tables)


LINES_WITH_UNREADABLE_IDS_SQL = r"""
WITH lines AS (
  SELECT 'friend_lines' AS source, line_id, file_name, line, string_split(regexp_replace(line, '(\t)+\z', ''), chr(9)) AS f, 2 AS fields FROM friend_lines
  UNION ALL
  SELECT 'profile_lines', line_id, file_name, line, string_split(regexp_replace(line, ',+\z', ''), ','), 10 FROM profile_lines
  UNION ALL
  SELECT 'saved_pair_counts', line_id, file_name, line, string_split(regexp_replace(line, '(\t)+\z', ''), chr(9)), 2 FROM saved_pair_counts
), numbers AS (
  SELECT source, line_id, file_name, line, f,
         CASE source WHEN 'friend_lines' THEN list_concat([f[1]], list_filter(string_split(f[2], ','), lambda t: t <> ''))
                     WHEN 'profile_lines' THEN [f[1]]
                     ELSE list_concat([f[2]], string_split(f[1], ',')) END AS n
  FROM lines WHERE len(f) = fields
)
SELECT source, line_id, file_name, line FROM numbers
WHERE len(list_filter(n, lambda t: NOT regexp_full_match(t, '[+-]?[0-9]+') OR TRY_CAST(t AS BIGINT) IS NULL)) > 0
   OR (source = 'saved_pair_counts' AND len(n) <> 3)"""


def one_way_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries not returned by the other user."""
    return q.one_way_entries(friend_graph(spark, tables_dir).links)


ONE_WAY_ENTRIES_SQL = FRIEND_GRAPH_VIEWS + """
SELECT e.user_id, e.friend_id FROM edges e
WHERE e.user_id <> e.friend_id
  AND NOT EXISTS (SELECT 1 FROM edges r WHERE r.user_id = e.friend_id AND r.friend_id = e.user_id)"""


def self_listing_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who list themselves."""
    return q.self_listing_users(friend_graph(spark, tables_dir).edges)


SELF_LISTING_USERS_SQL = FRIEND_GRAPH_VIEWS + "\nSELECT user_id FROM edges WHERE user_id = friend_id"


def repeated_friend_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend ids written more than once for one user."""
    return q.repeated_friend_entries(friend_graph(spark, tables_dir).entry_bag)


REPEATED_FRIEND_ENTRIES_SQL = FRIEND_GRAPH_VIEWS + """
SELECT user_id, friend_id, count(*) AS occurrences FROM bag GROUP BY 1, 2 HAVING count(*) > 1"""


def duplicate_profile_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids with several kept profile lines, and the winning line."""
    parsed = parse_profile_lines(load_table(spark, tables_dir, PROFILE_LINES), keep_line=True)
    return q.duplicate_profile_ids(parsed)


DUPLICATE_PROFILE_IDS_SQL = FRIEND_GRAPH_VIEWS + PROFILE_VIEWS + """
SELECT user_id, count(*) AS kept_lines, count(DISTINCT line) AS distinct_texts, max(line_id) AS winning_line_id
FROM pkept GROUP BY user_id HAVING count(*) >= 2"""


def unreadable_birth_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest profiles whose birth date cannot be read."""
    p = profiles(spark, tables_dir)
    return q.unreadable_birth_dates(p.latest, p.ages())


UNREADABLE_BIRTH_DATES_SQL = FRIEND_GRAPH_VIEWS + PROFILE_VIEWS + """
SELECT l.user_id, l.dob_text FROM latest l JOIN dobs d ON d.user_id = l.user_id WHERE d.dob IS NULL"""


def friends_without_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed ids with no kept profile, and how many users list them."""
    return q.friends_without_profile(friend_graph(spark, tables_dir).edges, profiles(spark, tables_dir).latest)


FRIENDS_WITHOUT_PROFILE_SQL = FRIEND_GRAPH_VIEWS + PROFILE_VIEWS + """
SELECT friend_id, count(*) AS listed_by FROM edges
WHERE friend_id NOT IN (SELECT user_id FROM latest) GROUP BY friend_id"""


def profiles_without_friend_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiled users who lead no kept friend-list line."""
    return q.profiles_without_friend_lines(profiles(spark, tables_dir).latest, friend_graph(spark, tables_dir).parsed)


PROFILES_WITHOUT_FRIEND_LINES_SQL = FRIEND_GRAPH_VIEWS + PROFILE_VIEWS + """
SELECT user_id FROM latest WHERE user_id NOT IN (SELECT user_id FROM kept)"""


def _one(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("value"))


def input_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of counts describing how clean the inputs are."""
    g = friend_graph(spark, tables_dir)
    p = profiles(spark, tables_dir)
    metrics = {
        "friend_lines_read": _one(g.lines),
        "friend_lines_kept": _one(g.parsed),
        "profile_lines_read": _one(p.lines),
        "profile_lines_kept": _one(p.parsed),
        "users_with_friends": _one(g.degrees),
        "entries": g.degrees.agg(F.sum("degree").alias("value")),
        "one_way": _one(q.one_way_entries(g.links)),
        "self_entries": _one(q.self_listing_users(g.edges)),
        "pairs": _one(g.links),
        "profiled_users": _one(p.latest),
    }
    return q.summary_row(metrics)


INPUT_QUALITY_SUMMARY_SQL = FRIEND_GRAPH_VIEWS + PROFILE_VIEWS + """
SELECT (SELECT count(*) FROM friend_lines) AS friend_lines_read,
       (SELECT count(*) FROM kept) AS friend_lines_kept,
       (SELECT count(*) FROM profile_lines) AS profile_lines_read,
       (SELECT count(*) FROM pkept) AS profile_lines_kept,
       (SELECT count(*) FROM adj) AS users_with_friends,
       (SELECT coalesce(sum(friend_count), 0) FROM adj)::BIGINT AS entries,
       (SELECT count(*) FROM links WHERE user_a <> user_b AND a_lists_b <> b_lists_a) AS one_way,
       (SELECT count(*) FROM edges WHERE user_id = friend_id) AS self_entries,
       (SELECT count(*) FROM links) AS pairs,
       (SELECT count(*) FROM latest) AS profiled_users"""


def saved_count_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose saved count differs from the count over the current friend lists."""
    current = all_mutual_counts(friend_graph(spark, tables_dir))
    return q.saved_count_changes(saved_pair_counts(spark, tables_dir), current)


SAVED_COUNT_CHANGES_SQL = FRIEND_GRAPH_VIEWS + r"""
, sp AS (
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
), saved AS (
  SELECT user_a, user_b, arg_max(mutual_count, line_id) AS saved_count FROM parsed GROUP BY 1, 2
)
SELECT coalesce(s.user_a, c.user_a) AS user_a, coalesce(s.user_b, c.user_b) AS user_b,
       s.saved_count, c.mutual_count AS current_count
FROM saved s FULL OUTER JOIN all_counts c ON c.user_a = s.user_a AND c.user_b = s.user_b
WHERE s.saved_count IS DISTINCT FROM c.mutual_count"""
