"""Whiten embeddings: turn them into uncorrelated components of equal spread.

Many embeddings are copies of others. Equal vectors are therefore grouped first, and
only distinct ones take part in the fit, each counted once or as often as it occurs.
Every task multiplies its centred vectors with each other, and the sums of these small
matrices give the covariance. Each distinct vector is whitened once and joined back to
the rows that hold it.

Vectors are of whole numbers (see :func:`on_grid`). So sums are exact, and a vector's
distance from the mean doesn't depend on how far from zero all of them lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from friendgraph.llm.hot_keys import join_by_use
from friendgraph.session import materialize

COMPONENTS = 16


class Moments(NamedTuple):
    """Total weight, weighted sums and covariance (divided by the weight) of some vectors."""

    weight: int
    sums: np.ndarray
    covariance: np.ndarray


def on_grid(vector: Column, steps: int) -> Column:
    """Entries of an array times ``steps``, rounded down; null if any is null, not finite or beyond 64 bits."""
    whole = F.transform(vector.cast("array<double>"), lambda c: F.floor(c * steps).try_cast("bigint"))
    finite = F.forall(vector.cast("array<double>"), lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) * steps < 2.0**63))
    return F.when(finite, whole)


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].flatten().to_numpy().reshape(batch.num_rows, -1)


def _centred(vectors: np.ndarray, weight: int, sums: np.ndarray) -> np.ndarray:
    """Distances from the mean; for whole numbers nothing is rounded before the division."""
    return (weight * vectors - sums) / weight


def moments(fit: DataFrame, vector: str, weight: str) -> Moments:
    """Moments of the vectors of one length in column ``vector``; ``fit`` must not be empty."""
    entry = fit.schema[vector].dataType.elementType.simpleString()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                weights = batch[weight].to_numpy()
                totals = np.append((_matrix(batch, vector) * weights[:, None]).sum(axis=0), weights.sum())
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals), dtype=np.int32)), pa.array(totals)], ["i", "total"])

    found = fit.select(vector, weight).mapInArrow(sums, f"i int, total {entry}").groupBy("i").agg(F.sum("total").alias("total"))
    totals = np.array([r.total for r in sorted(found.collect())])
    n, means = int(totals[-1]), totals[:-1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros((len(means), len(means)))
        for batch in batches:
            centred = _centred(_matrix(batch, vector), n, means) if batch.num_rows else np.zeros((0, len(means)))
            product += centred.T @ (centred * batch[weight].to_numpy()[:, None])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(product.size)), pa.array(product.ravel())], ["i", "total"])

    found = fit.select(vector, weight).mapInArrow(products, "i bigint, total double").groupBy("i").agg(F.sum("total").alias("total"))
    cells = found.toArrow()
    covariance = np.zeros(len(means) ** 2)
    covariance[cells["i"].to_numpy()] = cells["total"].to_numpy() / n
    return Moments(n, means, covariance.reshape(len(means), -1))


def principal_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """``(eigenvalues, unit eigenvectors as columns)``, greatest first, without those of value zero."""
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    kept = values > max(values[:1].max(initial=0), 0) * len(covariance) * np.finfo(float).eps
    return values[kept], vectors[:, kept]


def whitened_vectors(
    rows: DataFrame, id_col: str, vector_col: str = "vector", components: int = COMPONENTS, count_copies: bool = False
) -> DataFrame:
    """``(id, n, deviation, whitened, explained, identity_error)`` for each row with a vector.

    ``vector_col`` is an array of whole numbers. Rows whose vector is null, empty or
    holds a null are left out, and so are those of another length than most.
    ``n`` is the weight of all vectors of the fit: distinct ones count once, or with
    ``count_copies`` as often as they occur. ``deviation`` is the sum of the squares of
    ``n * entry - sum of all``, exact, and null beyond 64 bits. ``whitened`` has a value
    for each component, ``explained`` its part of the whole variance, and ``identity_error``
    is the largest difference between the covariance of ``whitened`` and the identity.
    There are fewer than ``components`` if the vectors don't vary in as many directions,
    and none if all are equal. An empty table gives no rows.
    """
    spark = rows.sparkSession
    usable = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector"))
    usable = usable.where((F.size("vector") > 0) & F.forall("vector", lambda c: c.isNotNull()))
    # Two hashes stand for a vector where it would be moved once more.
    keyed = lambda df: df.withColumn("key", F.xxhash64("vector")).withColumn("key2", F.xxhash64(F.lit(1), "vector"))
    distinct = materialize(keyed(usable.groupBy("vector").agg(F.count(F.lit(1)).alias("copies"))), "distinct-vectors")
    lengths = distinct.groupBy(F.size("vector").alias("length")).agg(F.sum("copies").alias("rows"))
    length = lengths.orderBy(F.desc("rows"), "length").first()
    if length is None:
        return spark.createDataFrame([], f"{id_col} {rows.schema[id_col].dataType.simpleString()}, {_RESULT}")
    fit = distinct.where(F.size("vector") == length.length).withColumn("weight", F.col("copies") if count_copies else F.lit(1).cast("bigint"))

    n, sums, covariance = moments(fit, "vector", "weight")
    values, vectors = principal_components(covariance, components)
    turn = vectors / np.sqrt(values)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = n * _matrix(batch, "vector") - sums if batch.num_rows else np.zeros((0, len(sums)), np.int64)
            fits = (away.astype(float) ** 2).sum(axis=1) < 2.0**63 * 0.999
            deviation = pa.array((away * away).sum(axis=1), mask=~fits)
            white = (away / n) @ turn
            ends = pa.array(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1])
            white = pa.ListArray.from_arrays(ends, pa.array(white.ravel()))
            kept = [batch[c] for c in ("key", "key2", "copies", "weight")]
            yield pa.RecordBatch.from_arrays([*kept, deviation, white], ["key", "key2", "copies", "weight", "deviation", "whitened"])

    schema = "key bigint, key2 bigint, copies bigint, weight bigint, deviation bigint, whitened array<double>"
    white = materialize(fit.mapInArrow(whiten, schema), "whitened-vectors")
    error = 0.0
    if len(values):
        error = float(np.abs(moments(white, "whitened", "weight").covariance - np.eye(len(values))).max())
    found = join_by_use(keyed(usable).drop("vector"), white.drop("weight"), ["key", "key2"], "copies", "id")
    explained = F.array(*[F.lit(float(v)) for v in values / np.trace(covariance)]) if len(values) else F.array().cast("array<double>")
    return found.select(
        F.col("id").alias(id_col), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error")
    )


_RESULT = "n bigint, deviation bigint, whitened array<double>, explained array<double>, identity_error double"
