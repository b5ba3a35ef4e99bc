"""Shared SQL views (DuckDB dialect) over the raw line tables.

Each query module states its result as SQL built on these views, as an
independent check of the Spark plan: the SQL intersects whole friend lists
(``list_intersect``) where the Spark plan joins oriented edges, and it parses
lines with DuckDB's own string functions. The views expect tables named
``friend_lines``, ``profile_lines``, ``saved_pair_counts`` and ``pair_requests``.
"""

# Parsed friend lines, merged entries, adjacency, pair links and all-pairs mutual lists.
FRIEND_GRAPH_VIEWS = r"""
WITH fl AS (
  SELECT line_id, file_name, line,
         regexp_replace(line, '(\t)+\z', '') AS stripped
  FROM friend_lines
), fl_fields AS (
  SELECT line_id, file_name, line,
         CASE WHEN stripped = '' AND line <> '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(stripped, chr(9)) END AS f
  FROM fl
), kept AS (
  SELECT line_id, CAST(f[1] AS BIGINT) AS user_id,
         list_transform(list_filter(string_split(f[2], ','), lambda t: t <> ''), lambda t: CAST(t AS BIGINT)) AS friends
  FROM fl_fields WHERE len(f) = 2
), bag AS (
  SELECT user_id, unnest(friends) AS friend_id FROM kept
), edges AS (
  SELECT DISTINCT user_id, friend_id FROM bag
), adj AS (
  SELECT user_id, list_sort(list(friend_id)) AS friends, CAST(count(*) AS BIGINT) AS friend_count
  FROM edges GROUP BY user_id
), links AS (
  SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
         bool_or(user_id = least(user_id, friend_id)) AS a_lists_b,
         bool_or(user_id = greatest(user_id, friend_id) AND user_id <> least(user_id, friend_id)) AS b_lists_a
  FROM edges GROUP BY 1, 2
), all_mutual AS (
  SELECT l.user_a, l.user_b,
         CASE WHEN l.a_lists_b AND l.b_lists_a
              THEN list_sort(list_intersect(fa.friends, fb.friends))
              ELSE CAST([] AS BIGINT[]) END AS mutual_friends
  FROM links l
  LEFT JOIN adj fa ON fa.user_id = l.user_a
  LEFT JOIN adj fb ON fb.user_id = l.user_b
), all_counts AS (
  SELECT user_a, user_b, CAST(len(mutual_friends) AS BIGINT) AS mutual_count FROM all_mutual
), tw_pairs AS (
  SELECT user_a, user_b FROM links WHERE a_lists_b AND b_lists_a
), tw_edges AS (
  SELECT user_a AS user_id, user_b AS friend_id FROM tw_pairs
  UNION ALL SELECT user_b, user_a FROM tw_pairs
), tw_adj AS (
  SELECT user_id, list(friend_id) AS friends FROM tw_edges GROUP BY user_id
), tw_counts AS (
  SELECT p.user_a, p.user_b, CAST(len(list_intersect(fa.friends, fb.friends)) AS BIGINT) AS mutual_count
  FROM tw_pairs p JOIN tw_adj fa ON fa.user_id = p.user_a JOIN tw_adj fb ON fb.user_id = p.user_b
)"""

# Parsed profile lines, the latest profile per user and ages at the run date.
PROFILE_VIEWS = r""", pl AS (
  SELECT line_id, file_name, line, regexp_replace(line, '(,)+\z', '') AS stripped
  FROM profile_lines
), pl_fields AS (
  SELECT line_id, file_name, line,
         CASE WHEN stripped = '' AND line <> '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(stripped, ',') END AS f
  FROM pl
), pkept AS (
  SELECT line_id, CAST(f[1] AS BIGINT) AS user_id, f[2] AS name, f[10] AS dob_text, line
  FROM pl_fields WHERE len(f) = 10
), latest AS (
  SELECT user_id, arg_max(name, line_id) AS name, arg_max(dob_text, line_id) AS dob_text, max(line_id) AS line_id
  FROM pkept GROUP BY user_id
), dob_parts AS (
  SELECT user_id,
         TRY_CAST(regexp_extract(dob_text, '^([0-9]+)/([0-9]+)/([0-9]+)', 1) AS INTEGER) AS m,
         TRY_CAST(regexp_extract(dob_text, '^([0-9]+)/([0-9]+)/([0-9]+)', 2) AS INTEGER) AS d,
         TRY_CAST(regexp_extract(dob_text, '^([0-9]+)/([0-9]+)/([0-9]+)', 3) AS INTEGER) AS y,
         regexp_matches(dob_text, '^[0-9]+/[0-9]+/[0-9]+') AS readable
  FROM latest
), dobs AS (
  SELECT user_id,
         CASE WHEN readable AND y BETWEEN 1 AND 9999 AND m BETWEEN 0 AND 120000 AND d BETWEEN 0 AND 3650000
              THEN CAST(CAST(make_date(y, 1, 1) + to_months(m - 1) AS DATE) + (d - 1) AS DATE) END AS dob
  FROM dob_parts
), ages AS (
  SELECT user_id, dob,
         CASE WHEN dob IS NULL THEN 0
              ELSE CAST(trunc(((year(current_date) * 10000 + month(current_date) * 100 + day(current_date))
                               - (year(dob) * 10000 + month(dob) * 100 + day(dob))) / 10000.0) AS INTEGER) END AS age
  FROM dobs
), f_ages AS (
  SELECT e.user_id, e.friend_id, a.age FROM edges e LEFT JOIN ages a ON a.user_id = e.friend_id
), max_ages AS (
  SELECT user_id, max(age) AS max_friend_age FROM f_ages GROUP BY user_id
)"""

# Requested pairs (both users given, smaller id first) and the ones linked by an entry.
REQUEST_VIEWS = r""", req AS (
  SELECT DISTINCT least(user_a, user_b) AS user_a, greatest(user_a, user_b) AS user_b
  FROM pair_requests WHERE user_b IS NOT NULL
), req_linked AS (
  SELECT m.* FROM all_mutual m JOIN req r ON r.user_a = m.user_a AND r.user_b = m.user_b
)"""
