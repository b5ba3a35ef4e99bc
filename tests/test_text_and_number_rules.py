"""Rules for ids, dates and totals at their edges. All lines here are made up for the tests."""

from __future__ import annotations

import pytest

from conftest import line_table
from friendgraph.functions.dates import lenient_mdy_date
from friendgraph.operators.components import connected_components
from friendgraph.operators.quality import profiles_without_friend_lines
from friendgraph.operators.triangles import total_triangles
from friendgraph.sources.friend_lines import parse_friend_lines


def test_an_id_with_a_carriage_return_fails(spark):
    with pytest.raises(Exception, match="not a decimal integer"):
        parse_friend_lines(line_table(spark, ["1\t2,3\n"])).collect()


def test_a_bad_friend_id_fails_even_where_only_the_users_are_needed(spark):
    profiles = spark.createDataFrame([(5,)], "user_id bigint")
    with pytest.raises(Exception, match="not a decimal integer"):
        profiles_without_friend_lines(profiles, parse_friend_lines(line_table(spark, ["1\tabc"]))).collect()


def test_years_of_any_length_are_read(spark):
    texts = spark.createDataFrame([("1/1/0",), ("1/1/19900",), ("2/30/1990",), ("x/1/1990",)], "t string")
    read = [r[0] for r in texts.select(lenient_mdy_date("t").cast("string")).collect()]
    assert read == ["0000-01-01", "+19900-01-01", "1990-03-02", None]


def test_totals_stay_exact_beyond_double_precision(spark):
    counts = spark.createDataFrame([(1, 2, 3 * 9_007_199_254_740_993)], "user_a bigint, user_b bigint, mutual_count bigint")
    assert total_triangles(counts).first()[0] == 9_007_199_254_740_993


def test_components_of_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    hub = [(100, i) for i in range(101, 130)] + [(129, 50)]
    edges = spark.createDataFrame([*chain, *hub, (7, 7), (None, 3)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
    assert found == {**dict.fromkeys(range(10, 41), 10), **dict.fromkeys([50, *range(100, 130)], 50)}
    assert connected_components(edges.where("a < 0"), "a", "b").count() == 0
