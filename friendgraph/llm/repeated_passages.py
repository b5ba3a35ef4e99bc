"""Remove passages that documents repeat from earlier ones.

A passage is ``WINDOW`` consecutive words. Of its runs of ``RUN_WORDS`` words, the one with
the smallest hash is its anchor. Equal passages have equal anchors at the same place, so a
passage can only recur where its anchor does:

1. Anchors are counted over all documents. Most occur once and are done with.
2. Around every recurring anchor, the piece of text that holds its passages is cut out.
   Where all pieces of an anchor are the same (by 128 bits of hash), the first one is the
   first occurrence of all its passages.
3. Pieces of the other anchors share only some passages. Each of their passages is
   reduced to 128 bits of hash, and the first place of every hash is kept. Passages are
   dealt by their own hash, so an anchor with many different pieces is spread.
4. Documents lose the words of all occurrences but the first.

Only passages around recurring anchors are looked at one by one, and equal ones are
reduced to the first before they are dealt.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.session import materialize
from friendgraph.sources.tables import load_table

WINDOW = 20
# Shorter runs recur by chance in ordinary prose, longer ones leave more anchors to count.
RUN_WORDS = 10


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text, cut at ASCII white space."""
    return text.split() if text else []


def _run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` codes (``uint64``)."""
    hashes = np.zeros(len(codes) - length + 1, np.uint64)
    for k in range(length):
        hashes = (hashes ^ codes[k : k + len(hashes)]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(31)
    return hashes


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbours, from those of 2, 4, 8 and so on."""
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:])


def anchors(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each anchor, and the first and last passage that it stands for."""
    n = len(words) - WINDOW + 1
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    codes = _run_hashes(np.fromiter(map(zlib.crc32, words), np.uint64, len(words)), RUN_WORDS)
    # The upper half of the hash decides and the place breaks ties, so the least value tells its place.
    half = np.uint64(32)
    ranked = (codes >> half << half) | np.arange(len(codes), dtype=np.uint64)
    owner = (_sliding_min(ranked, WINDOW - RUN_WORDS + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
    return codes[owner[first]].view(np.int64), first, np.append(first[1:], n) - 1


def _sha256(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = map(words_of, batch.column(1).cast(pa.binary()).to_pylist())
        rows = [(len(w), _sha256(w), anchors(w)[0]) for w in words]
        codes = pa.array([r[2] for r in rows], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string()), codes], ["id", "n_words", "sha256", "codes"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of documents ``(id, text, codes)`` around the anchors named in ``codes``."""
    for batch in batches:
        for first in range(0, len(batch), 1000):
            out: list[tuple] = []
            for doc_id, text, codes in zip(*(c.to_pylist() for c in batch.slice(first, 1000).columns)):
                words, wanted = words_of(text.encode()), set(codes)
                for code, start, end in zip(*(a.tolist() for a in anchors(words))):
                    if code in wanted:
                        out.append((doc_id, start, end - start + 1, code, b" ".join(words[start : end + WINDOW])))
            columns = list(zip(*out)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["id", "start", "passages", "code", "piece"])


def passage_hashes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of 64 bits of every passage of some words."""
    codes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.uint64).reshape(-1, 2)
    high, low = (_run_hashes(codes[:, k], WINDOW).view(np.int64) for k in (0, 1))
    return high, low


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages of documents ``(id, text, pieces)`` in those pieces that are not the same everywhere."""
    for batch in batches:
        for first in range(0, len(batch), 200):
            ids, starts, high, low = [], [], [], []
            for doc_id, text, pieces in zip(*(c.to_pylist() for c in batch.slice(first, 200).columns)):
                words = words_of(text.encode())
                wanted = np.zeros(len(words), bool)
                for piece in pieces:
                    if not piece["same"]:
                        wanted[piece["start"] : piece["start"] + piece["passages"]] = True
                at = np.flatnonzero(wanted[: max(0, len(words) - WINDOW + 1)])
                if len(at):
                    hashes = passage_hashes(words)
                    ids.append(np.full(len(at), doc_id, np.int64))
                    starts.append(at.astype(np.int32))
                    high.append(hashes[0][at])
                    low.append(hashes[1][at])
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (high, low, ids, starts)], ["high", "low", "id", "start"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents ``(id, text, pieces, fresh)`` without the words of their pieces' passages, but for those that start in ``fresh``."""
    for batch in batches:
        out = []
        for doc_id, text, pieces, fresh in zip(*(c.to_pylist() for c in batch.columns)):
            words, fresh = words_of(text.encode()), set(fresh)
            covered = bytearray(len(words))
            for piece in pieces:
                start, passages = piece["start"], piece["passages"]
                # Passages overlap, so a piece that is the same everywhere is covered from end to end.
                spans = [(start, passages)] if piece["same"] else [(at, 1) for at in range(start, start + passages) if at not in fresh]
                for at, n in spans:
                    covered[at : at + n + WINDOW - 1] = b"\1" * (n + WINDOW - 1)
            kept = [w for w, gone in zip(words, covered) if not gone]
            out.append((doc_id, _sha256(words), len(words) - len(kept), b" ".join(kept).decode()))
        columns = [pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 4, (pa.int64(), pa.string(), pa.int64(), pa.string()))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "sha256", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """``(survey, changed)``: all documents, and the new texts of those that lose words.

    ``survey`` is ``(id, n_words, sha256)`` with a row for each row of ``docs``; the checksum is
    of the document's words joined by single spaces. ``changed`` is ``(id, sha256, n_removed,
    kept)``, where ``sha256`` is the checksum in ``survey`` and ``kept`` the words left, joined
    likewise. A word goes if a passage over it also starts earlier: in a document with a
    smaller id, or before in the same one. Passages are judged on the texts as given.
    Null texts have no words. Rows without an id are left as they are, and equal rows
    with the same id are one document.
    """
    own = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    survey = materialize(own.mapInArrow(_survey, "id bigint, n_words bigint, sha256 string, codes array<bigint>"), "passage-anchors", "zstd")
    occurrences = survey.where("id is not null").select("id", F.explode("codes").alias("code"))
    recurring = occurrences.groupBy("code").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("code")
    suspects = occurrences.join(recurring, "code").groupBy("id").agg(F.collect_set("code").alias("codes"))

    texts = materialize(own.where("text is not null").join(suspects, "id").select("id", "text", "codes"), "repeating-documents", "zstd")
    cut = texts.mapInArrow(_cut, "id bigint, start int, passages int, code bigint, piece binary")
    cut = cut.withColumn("piece_hash", F.xxhash64("piece"))
    pieces = materialize(cut.drop("piece"), "passage-pieces", "zstd")

    place = F.struct("id", "start")
    kinds = pieces.groupBy("code").agg((F.min("piece_hash") == F.max("piece_hash")).alias("same"), F.min(place).alias("first"))
    # The first of pieces that are all the same stays as it is.
    suspect = pieces.join(kinds, "code").where(~F.col("same") | (place != F.col("first")))
    suspect = suspect.groupBy("id").agg(F.collect_set(F.struct("start", "passages", "same")).alias("pieces"))
    suspect = materialize(suspect, "suspect-pieces", "zstd")

    differing = texts.join(suspect.where(F.exists("pieces", lambda p: ~p["same"])), "id")
    passages = differing.select("id", "text", "pieces").mapInArrow(_passages, "high bigint, low bigint, id bigint, start int")
    firsts = passages.groupBy("high", "low").agg(F.min(place).alias("first"))
    firsts = firsts.groupBy("first.id").agg(F.collect_list("first.start").alias("fresh"))
    fresh = F.coalesce("fresh", F.array().cast("array<int>"))
    passages_of = F.aggregate("pieces", F.lit(0), lambda n, piece: n + piece["passages"])
    repeats = suspect.join(firsts, "id", "left").withColumn("fresh", fresh).where(F.size("fresh") < passages_of)
    changed = texts.join(repeats, "id").select("id", "text", "pieces", "fresh").mapInArrow(_remove, "id bigint, sha256 string, n_removed bigint, kept string")
    return survey.drop("codes"), changed


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words every document has and loses, and a checksum of those it keeps."""
    survey, changed = remove_repeated_passages(load_table(spark, tables_dir, "documents"))
    changed = changed.select("id", "sha256", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")).distinct()
    return survey.join(changed, ["id", "sha256"], "left").select(
        F.col("id").alias("doc_id"), "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("kept_sha256", "sha256").alias("kept_sha256")
    )
