"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from friendgraph.session import build_session

LINE_TABLES = ("friend_lines", "profile_lines", "saved_pair_counts", "pair_requests", "report_dates")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "friendgraph-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="friendgraph-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A new folder for one test's written output."""
    return tempfile.mkdtemp(prefix="friendgraph-test-")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LINE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def normalise(value):
    """Hashable, order-insensitive form of a result value (lists keep their order)."""
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value.asDict().values())
    if isinstance(value, float):
        return round(value, 9)
    return value


def spark_rows(df) -> list:
    return sorted((normalise(list(r)) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list:
    return sorted((normalise(list(r)) for r in con.execute(sql).fetchall()), key=repr)


def line_table(spark, lines, file_name="delivery-1.txt", first_id=0):
    """A line table built by the test: one row per given line, ids in list order."""
    rows = [(first_id + i, file_name, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line string").selectExpr(
        "line_id", "file_name", "TIMESTAMP'2024-01-01 00:00:00' AS file_time", "line"
    )
