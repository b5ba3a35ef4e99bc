"""Whitened vectors against numpy over the same rows. All vectors are made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from friendgraph.llm.whitening import on_grid, whitened_vectors

SCHEMA = "key int, vector array<bigint>, whitened string"


@pytest.mark.parametrize("count_copies", [False, True])
def test_whitening_equals_numpy_over_all_rows(spark, count_copies):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) * 50).astype(int) + 10**6
    # One vector is a third of all rows.
    rows = [(i, v.tolist(), "x") for i, v in enumerate(np.concatenate([vectors, np.repeat(vectors[:1], 150, axis=0)]))]
    odd = [(900, None, None), (901, [], None), (902, [1, None, 1, 1, 1, 1], None), (903, [1, 2], None), (None, rows[5][1], None)]
    found = whitened_vectors(spark.createDataFrame(rows + odd, SCHEMA), "key", components=4, count_copies=count_copies).collect()

    kept = rows + odd[-1:]
    assert Counter(r[0] for r in found) == Counter(r[0] for r in kept)
    x = np.array([v for _, v, _ in kept])
    fit = x if count_copies else np.unique(x, axis=0)
    total = fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, axes = (a[..., ::-1][..., :4] for a in np.linalg.eigh(covariance))
    by_id = {r[0]: r for r in found}
    got = np.array([by_id[i].whitened for i, _, _ in kept])
    want = (x - fit.mean(axis=0)) @ axes / np.sqrt(values)
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-8) and np.allclose(np.abs(got.T @ want), np.abs(want.T @ want), atol=1e-6)
    assert [by_id[i].deviation for i, _, _ in kept] == ((len(fit) * x - total) ** 2).sum(axis=1).tolist()
    assert np.allclose(found[0].explained, values / np.trace(covariance)) and found[0].identity_error < 1e-9
    assert {r[1] for r in found} == {len(fit)}


def test_vectors_that_do_not_vary_have_no_components(spark):
    same = spark.createDataFrame([(1, [3, 4], ""), (2, [3, 4], "")], SCHEMA)
    assert [(r[0], r.deviation, r.whitened) for r in whitened_vectors(same, "key").orderBy("key").collect()] == [(1, 0, []), (2, 0, [])]
    line = spark.createDataFrame([(i, [i, 2 * i], "") for i in range(9)], SCHEMA)
    assert {len(r.whitened) for r in whitened_vectors(line, "key").collect()} == {1}
    assert whitened_vectors(same.limit(0), "key").count() == 0


def test_grid_leaves_out_entries_without_a_whole_number(spark):
    vectors = [[0.5, -0.1], [float("nan")], [float("inf")], [None], [1e300], None, []]
    df = spark.createDataFrame([(v,) for v in vectors], "v array<double>")
    assert [r.x for r in df.select(on_grid(F.col("v"), 8).alias("x")).collect()] == [[4, -1], None, None, None, None, None, []]
