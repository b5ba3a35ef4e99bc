"""Pair-request jobs: mutual friends and answers for the pairs someone asked about.

Only requested pairs are examined; the graph's entries are semi-joined to them
before any pair work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from friendgraph.operators import requests as rq
from friendgraph.plans.inputs import friend_graph, pair_requests
from friendgraph.plans.sql_views import FRIEND_GRAPH_VIEWS, REQUEST_VIEWS


def mutual_friends_of_requested_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mutual friends of each requested pair whose users are friends, empty lists kept."""
    pairs = rq.requested_pairs(pair_requests(spark, tables_dir))
    g = friend_graph(spark, tables_dir).of_users(rq.users_of_pairs(pairs))
    links = rq.requested_links(pairs, g.edges)
    return rq.requested_mutual_lists(links, g.edges, g.degrees, g.heavy, lambda: g.heavy_listed)


MUTUAL_FRIENDS_OF_REQUESTED_PAIRS_SQL = (
    FRIEND_GRAPH_VIEWS + REQUEST_VIEWS + "\nSELECT user_a, user_b, mutual_friends FROM req_linked"
)


def pair_request_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request answered: ordered users, friends or not, and the mutual count."""
    requests = pair_requests(spark, tables_dir)
    pairs = rq.requested_pairs(requests)
    g = friend_graph(spark, tables_dir).of_users(rq.users_of_pairs(pairs))
    links = rq.requested_links(pairs, g.edges)
    counts = rq.requested_mutual_counts(links, g.edges, g.degrees, g.heavy, lambda: g.heavy_listed)
    return rq.pair_request_answers(requests, links, counts)


PAIR_REQUEST_ANSWERS_SQL = FRIEND_GRAPH_VIEWS + """
SELECT r.request_id,
       CASE WHEN r.user_b IS NOT NULL THEN least(r.user_a, r.user_b) END AS user_low,
       CASE WHEN r.user_b IS NOT NULL THEN greatest(r.user_a, r.user_b) END AS user_high,
       CASE WHEN r.user_b IS NULL THEN NULL ELSE c.user_a IS NOT NULL END AS is_friend,
       c.mutual_count
FROM pair_requests r
LEFT JOIN all_counts c ON c.user_a = least(r.user_a, r.user_b) AND c.user_b = greatest(r.user_a, r.user_b)"""


def unanswerable_pair_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that get no answer row, with the reason."""
    requests = pair_requests(spark, tables_dir)
    pairs = rq.requested_pairs(requests)
    g = friend_graph(spark, tables_dir).of_users(rq.users_of_pairs(pairs))
    links = rq.requested_links(pairs, g.edges)
    return rq.unanswerable_requests(requests, links)


UNANSWERABLE_PAIR_REQUESTS_SQL = FRIEND_GRAPH_VIEWS + """
SELECT r.request_id, CASE WHEN r.user_b IS NULL THEN 'missing_user' ELSE 'not_friends' END AS reason
FROM pair_requests r
LEFT JOIN links l ON l.user_a = least(r.user_a, r.user_b) AND l.user_b = greatest(r.user_a, r.user_b)
WHERE r.user_b IS NULL OR l.user_a IS NULL"""
