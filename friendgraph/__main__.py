"""Command line for the text-in, text-out jobs.

    python -m friendgraph mutual-friends FRIENDS OUT --pair 0,1 --pair 20,28193
    python -m friendgraph top-pairs FRIENDS COUNTS_OUT TOP_OUT
    python -m friendgraph top-pairs-restart COUNTS_DIR TOP_OUT
    python -m friendgraph details FRIENDS PROFILES A B OUT
    python -m friendgraph oldest-friend-age FRIENDS PROFILES OUT [--as-of 2021-02-28]

FRIENDS and PROFILES are text files or folders of them, or stored line tables
(a path ending in ``.parquet``). Output folders must not exist yet. Run under
``spark-submit`` to use a cluster; without one a local session is started.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from friendgraph.plans import jobs
from friendgraph.sources.tables import read_line_files


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A line table from a stored ``.parquet`` table or from text files."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_line_files(spark, path)


def _pairs(spark: SparkSession, pairs: list[str]) -> DataFrame:
    rows = []
    for i, text in enumerate(pairs):
        a, b = (int(x) for x in text.split(","))
        rows.append((i, a, b))
    return spark.createDataFrame(rows, "request_id bigint, user_a bigint, user_b bigint")


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="friendgraph", description="Mutual-friend jobs over friend-list and profile text.")
    sub = p.add_subparsers(dest="command", required=True)
    m = sub.add_parser("mutual-friends", help="mutual friends of the given pairs of friends")
    m.add_argument("friends")
    m.add_argument("out")
    m.add_argument("--pair", action="append", default=[], help="a pair as 'a,b'; repeat for more")
    m.add_argument("--requests", help="a stored table of requests (request_id, user_a, user_b) instead of --pair")
    t = sub.add_parser("top-pairs", help="counts of every friendship, then the pairs tied at the maximum")
    t.add_argument("friends")
    t.add_argument("counts_out")
    t.add_argument("top_out")
    r = sub.add_parser("top-pairs-restart", help="the top pairs from counts saved by an earlier run")
    r.add_argument("counts_dir")
    r.add_argument("top_out")
    d = sub.add_parser("details", help="names and birth dates of one pair's mutual friends")
    d.add_argument("friends")
    d.add_argument("profiles")
    d.add_argument("user_a", type=int)
    d.add_argument("user_b", type=int)
    d.add_argument("out")
    o = sub.add_parser("oldest-friend-age", help="age of each user's oldest friend")
    o.add_argument("friends")
    o.add_argument("profiles")
    o.add_argument("out")
    o.add_argument("--as-of", help="date the ages are computed at (default: today)")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    args = parser().parse_args(argv)
    if spark is None:
        from friendgraph.session import build_session

        spark = SparkSession.getActiveSession() or build_session()
    if args.command == "mutual-friends":
        requests = spark.read.parquet(args.requests) if args.requests else _pairs(spark, args.pair)
        jobs.write_mutual_friends_of_requests(read_lines(spark, args.friends), requests, args.out)
    elif args.command == "top-pairs":
        jobs.write_most_connected_pairs(spark, read_lines(spark, args.friends), args.counts_out, args.top_out)
    elif args.command == "top-pairs-restart":
        jobs.top_pairs_from_saved_counts(spark, args.counts_dir, args.top_out)
    elif args.command == "details":
        jobs.write_mutual_friend_details(
            read_lines(spark, args.friends), read_lines(spark, args.profiles), args.user_a, args.user_b, args.out
        )
    elif args.command == "oldest-friend-age":
        jobs.write_oldest_friend_age(read_lines(spark, args.friends), read_lines(spark, args.profiles), args.out, args.as_of)


if __name__ == "__main__":
    main(sys.argv[1:])
