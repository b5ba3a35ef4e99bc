"""Near-duplicate documents by SimHash fingerprints, linked with BK-trees.

A document's fingerprint has a bit for each bit of a 64-bit shingle hash: set
where more than half of its shingles have it set. Two documents are linked when
their fingerprints differ in few bits, and documents linked over any number of
steps form a group.

Links are searched among distinct fingerprints, so exact copies cost nothing.
A BK-tree over all fingerprints would have to be sent to every task, and its
searches visit a good part of the tree once fingerprints are many. The trees are
therefore sharded so that no link is lost: of ``max_bits + 1`` bands of bits, two
fingerprints within ``max_bits`` agree in at least one; the other bits are
banded once more in the same way. Each pair of agreeing bands is a shard key, and
each key has a small tree of its own, in which a search follows only the edges
within the radius. A tree reports a spanning set of links, never all its pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.operators.components import connected_components
from friendgraph.session import materialize
from friendgraph.sources.tables import load_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Shard keys searched by one task, which bounds the rows it holds.
ROWS_PER_SEARCH = 200_000


def text_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text, A-Z lower-cased and cut at ASCII white space.

    Fewer words than a shingle count as one shingle; no words (and null) give 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-shingle_words])).tolist()
    digest = xxhash.xxh64_intdigest
    shingles = [digest(joined[s:e], HASH_SEED) for s, e in zip(starts, (ends[shingle_words - 1 :] - 1).tolist())]
    bits = np.unpackbits(np.array(shingles, ">u8").view(np.uint8)).reshape(-1, 64)
    votes = bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(votes * 2 > len(shingles)).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints of a text column as signed 64-bit integers; see :func:`text_fingerprint`."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        found = [text_fingerprint(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return of(text)


def _bands(bits: range, n: int) -> list[range]:
    cuts = [bits.start + len(bits) * i // n for i in range(n + 1)]
    return [range(a, b) for a, b in zip(cuts, cuts[1:])]


def shard_keys(bits: Column, max_bits: int) -> Column:
    """Array of shard keys: fingerprints within ``max_bits`` of each other share at least one."""
    part = lambda value, r: F.shiftrightunsigned(value, r.start).bitwiseAND(F.lit((1 << len(r)) - 1))
    keys = []
    for outer in _bands(range(64), max_bits + 1):
        # The other bits, closed up: those above the band move down onto it.
        low = bits.bitwiseAND(F.lit((1 << outer.start) - 1)) if outer.start else F.lit(0).cast("bigint")
        high = F.shiftleft(F.shiftrightunsigned(bits, outer.stop), outer.start) if outer.stop < 64 else F.lit(0).cast("bigint")
        rest = low.bitwiseOR(high)
        for inner in _bands(range(64 - len(outer)), max_bits + 1):
            keys.append(F.xxhash64(F.lit(len(keys)), part(bits, outer), part(rest, inner)))
    return F.array(*keys)


def tree_links(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of some distinct fingerprints, the first index of its group within them.

    Builds a BK-tree (a node's children are keyed by their distance to it) and
    searches it for all fingerprints at once: from a node, a search goes on only
    into children whose key is within ``max_bits`` of its own distance.
    """
    group = np.arange(len(prints))

    def link(node: int, found: np.ndarray) -> None:
        groups = np.unique(group[found])
        least = min(groups[0], group[node])
        if groups[-1] != least or group[node] != least:
            group[np.isin(group, np.append(groups, group[node]))] = least

    # An entry is a subtree that is not yet split into its node and children, and the searches that reach it.
    everything = np.arange(len(prints))
    open_subtrees = [(everything, everything)]
    while open_subtrees:
        members, searches = open_subtrees.pop()
        node = members[0]
        away = np.bitwise_count(prints[searches] ^ prints[node]).astype(np.int16)
        if (away <= max_bits).any():
            link(node, searches[away <= max_bits])
        rest = members[1:]
        keys = np.bitwise_count(prints[rest] ^ prints[node]).astype(np.int16)
        for key in np.unique(keys):
            reach = searches[np.abs(away - key) <= max_bits]
            if len(reach):
                open_subtrees.append((rest[keys == key], reach))
    return group


def _search_shards(max_bits: int):
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("shard", kind="stable")
        prints, ids = rows["bits"].to_numpy().view(np.uint64), rows["id"].to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], np.diff(rows["shard"].to_numpy()) != 0)))
        sizes = np.diff(np.append(starts, len(rows)))
        links = []
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
            group = tree_links(prints[start : start + size], max_bits)
            own = ids[start : start + size]
            linked = group != np.arange(size)
            if linked.any():
                links.append(np.stack([own[linked], own[group[linked]]], axis=1))
        found = np.concatenate(links) if links else np.empty((0, 2), np.int64)
        return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

    return search


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all rows ``(id, bits)`` with fingerprints within ``max_bits``.

    ``bits`` must be distinct. Pairs already connected inside a shard are not repeated.
    """
    keyed = prints.select("id", "bits", F.explode(shard_keys(F.col("bits"), max_bits)).alias("shard"))
    searches = prints.count() * (max_bits + 1) ** 2 // ROWS_PER_SEARCH + prints.sparkSession.sparkContext.defaultParallelism
    return (
        keyed.groupBy(F.pmod("shard", F.lit(searches)).alias("search"))
        .applyInPandas(_search_shards(max_bits), "a bigint, b bigint")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``(id, fingerprint, component_id)``, one row per row of ``docs``.

    ``fingerprint`` is 16 hex digits; ``component_id`` is the smallest id reachable
    over fingerprints that differ in at most ``max_bits`` bits. Documents without
    words have fingerprint zero and are linked like any other. Rows without an id
    take the component of an equal fingerprint that has one, else null.
    """
    own = materialize(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("bits")), "fingerprints")
    distinct = materialize(own.groupBy("bits").agg(F.min("id").alias("id")), "distinct-fingerprints")
    links = fingerprint_links(distinct.where("id is not null"), max_bits)
    components = connected_components(links, "a", "b")
    placed = distinct.join(components, distinct.id == components.node, "left").select(
        "bits", F.coalesce("component", "id").alias("component_id")
    )
    return own.join(placed, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_document_of_each_group(docs: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """The rows of ``docs`` with the smallest id of their near-duplicate group, each once.

    An id given twice stays once; rows without an id all stay, as no group can
    name them. Columns are those of ``docs``.
    """
    groups = near_duplicate_groups(docs, id_col, **settings)
    firsts = groups.where(F.col(id_col) == F.col("component_id")).select(id_col)
    named = docs.join(firsts, id_col, "left_semi").dropDuplicates([id_col])
    return named.unionByName(docs.where(F.col(id_col).isNull()))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return near_duplicate_groups(load_table(spark, tables_dir, "documents"))
