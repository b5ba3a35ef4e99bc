"""Tokenized corpora in a compact binary file format.

Token ids are replaced by their frequency rank in the corpus and written in
byte-aligned variable length: one to four bytes a token, least significant first,
with the lengths of four tokens in a control byte of a separate stream. A reader
looks the control bytes up in a table and gathers all values of a block at once.

A corpus is a folder of Parquet tables, so writes are committed by Spark and every
store that Spark reaches can hold it:

``blocks``    a row for each run of documents: ``part`` and ``start`` (tokens of the
              part before it), ``doc_ids``, ``lengths`` (tokens of each document),
              ``n_tokens``, ``control`` and ``data`` (the two streams)
``ranks``     ``token_id`` of each ``rank``

Over ``part`` and ``start``, documents are in the order they were written in: by
ascending id, unless another order is asked for.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.session import delete_at_end, materialize, new_run_dir
from friendgraph.sources.tables import load_table

END_ID = 1
# A block ends with the document that brings it to this many tokens.
BLOCK_TOKENS = 1 << 18
# Words whose ids a Python worker remembers before it starts afresh.
CACHED_WORDS = 2_000_000

_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1  # bytes of each of a control byte's four tokens


def encode_ranks(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data stream of some unsigned 32-bit values."""
    values = values.astype("<u4")
    sizes = 1 + (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    used = np.arange(4) < sizes[:, None]
    quads = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    quads[: len(values)] = sizes - 1
    control = (quads.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values of a control and a data stream, by table lookup."""
    sizes = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    starts = np.cumsum(sizes) - sizes
    stream = np.frombuffer(data, np.uint8)
    values = np.zeros(n, np.uint32)
    for k in range(int(sizes.max(initial=0))):
        longer = slice(None) if k == 0 else np.flatnonzero(sizes > k)
        values[longer] |= stream[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return values


class WordTokenizer:
    """Encodes texts with a tokenizer that drops white space and never joins over it.

    Such a tokenizer encodes a text as its words one after the other, so the ids
    of a word are remembered. A word's closing punctuation and the case of its ASCII
    letters are set aside first, which the tokenizer does as well; texts that may hold
    the tokenizer's own control tokens keep their case.
    """

    CLOSING = b".,;:!?"

    def __init__(self, definition: str, dtype: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = dtype
        self.known: dict[bytes, bytes] = {}

    def _learn(self, words: set[bytes]) -> None:
        new = list(words)
        for word, found in zip(new, self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)):
            self.known[word] = np.array(found.ids, self.dtype).tobytes()

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Ids of each text as packed integers; a null text is an empty one."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        split = [(t if b"<|" in t else t.lower()).split() if t else [] for t in texts]
        missing = set().union(*split).difference(self.known)
        parts = {}
        for word in missing:
            core = word.rstrip(self.CLOSING)
            if core != word and core and core.decode()[-1].isalpha():
                parts[word] = (core, word[len(core) :])
        whole = missing.difference(parts)
        whole.update(*parts.values())
        self._learn(whole.difference(self.known))
        for word, (core, closing) in parts.items():
            self.known[word] = self.known[core] + self.known[closing]
        ids = self.known.__getitem__
        return [b"".join(map(ids, words)) for words in split]


_tokenizers: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str, dtype: str) -> WordTokenizer:
    """This worker's tokenizer, kept between tasks with the words it knows."""
    key = hash((definition, dtype))
    if key not in _tokenizers:
        _tokenizers[key] = WordTokenizer(definition, dtype)
    return _tokenizers[key]


RAW_BLOCKS = pa.schema(
    [("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("ids", pa.binary())]
)
RAW_BLOCKS_DDL = "part int, start bigint, doc_ids array<bigint>, lengths array<int>, ids binary"


def _to_blocks(definition, dtype: str, end_id: int) -> Callable:
    """Turns sorted documents ``(id, text)`` into rows of :data:`RAW_BLOCKS`."""
    width = np.dtype(dtype).itemsize
    end = np.array([end_id], dtype).tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value, dtype)
        part, start, size, doc_ids, ids = TaskContext.get().partitionId(), 0, 0, [], []

        def row() -> pa.RecordBatch:
            columns = [[part], [start], [doc_ids], [[len(x) // width for x in ids]], [b"".join(ids)]]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, RAW_BLOCKS)], schema=RAW_BLOCKS)

        for batch in batches:
            for first in range(0, len(batch), 500):
                piece = batch.slice(first, 500)
                texts = piece.column(1).cast(pa.binary()).to_pylist()
                for doc_id, found in zip(piece.column(0).to_pylist(), tokenizer.encode(texts)):
                    doc_ids.append(doc_id)
                    ids.append(found + end)
                    size += len(ids[-1]) // width
                    if size >= BLOCK_TOKENS:
                        yield row()
                        start, size, doc_ids, ids = start + size, 0, [], []
        if doc_ids:
            yield row()

    return blocks


def _count_ids(dtype: str, vocabulary: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for ids in batch.column(0).to_pylist():
                counts += np.bincount(np.frombuffer(ids, dtype), minlength=vocabulary)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(counts[seen])], ["token_id", "n"])

    return count


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = END_ID,
    order_col: str | None = None,
) -> None:
    """Tokenize ``docs`` and write them to the new folder ``path`` in ascending order of ``order_col``, by default the id.

    Each document ends with ``end_id``. Null and empty texts are that id alone;
    by default, rows without an id come first and rows that share an id follow each other. The
    tokenizer must drop white space and not join words (see :class:`WordTokenizer`).
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    vocabulary = max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1)
    dtype = "<u2" if vocabulary <= 1 << 16 else "<u4"
    shared = spark.sparkContext.broadcast(definition)

    own_id = F.col(id_col).cast("bigint")
    place = F.col(order_col) if order_col else own_id
    ordered = docs.select(own_id.alias("id"), F.col(text_col).alias("text"), place.alias("place"))
    ordered = ordered.repartitionByRange("place").sortWithinPartitions("place", "id", F.xxhash64("text")).select("id", "text")
    raw = materialize(ordered.mapInArrow(_to_blocks(shared, dtype, end_id), RAW_BLOCKS_DDL), "token-blocks", compression="zstd")

    # At most one row for each id of the vocabulary.
    counts = raw.select("ids").mapInArrow(_count_ids(dtype, vocabulary), "token_id int, n bigint").groupBy("token_id").agg(F.sum("n").alias("n"))
    by_rank = [r.token_id for r in sorted(counts.collect(), key=lambda r: (-r.n, r.token_id))]
    rank_of = np.zeros(vocabulary, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))
    ranks = spark.sparkContext.broadcast(rank_of)

    def compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                ids = np.frombuffer(row.column(4)[0].as_py(), dtype)
                streams = [pa.array([x], pa.binary()) for x in encode_ranks(ranks.value[ids])]
                columns = [*row.columns[:4], pa.array([len(ids)], pa.int64()), *streams]
                yield pa.RecordBatch.from_arrays(columns, ["part", "start", "doc_ids", "lengths", "n_tokens", "control", "data"])

    blocks = raw.mapInArrow(compact, "part int, start bigint, doc_ids array<bigint>, lengths array<int>, n_tokens bigint, control binary, data binary")
    blocks.write.option("compression", "zstd").parquet(f"{path}/blocks")
    table = pa.table({"rank": pa.array(range(len(by_rank)), pa.int32()), "token_id": pa.array(by_rank, pa.int32())})
    spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/ranks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder: ``(doc_id, start, n_tokens, ids)``.

    ``start`` counts the ids of all documents before, and ``ids`` holds the
    document's ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    by_rank = np.zeros(0, np.uint32)
    if ranks := spark.read.parquet(f"{path}/ranks").collect():  # bounded by the vocabulary
        by_rank = np.array([r.token_id for r in sorted(ranks)], "<u4")
    token_of = spark.sparkContext.broadcast(by_rank)

    # A row for each task that wrote, whatever the size of the corpus.
    sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    first_of = dict(zip((r.part for r in sizes), np.cumsum([0, *(r.n for r in sizes)]).tolist()))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                part, start, doc_ids, lengths, n, control, data = (c[i].as_py() for c in batch.columns)
                ids = token_of.value[decode_ranks(control, data, n)]
                offsets = np.concatenate(([0], np.cumsum(lengths)))
                buffers = [None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(ids)]
                starts = pa.array(first_of[part] + start + offsets[:-1])
                columns = [pa.array(doc_ids, pa.int64()), starts, pa.array(lengths, pa.int64()), pa.Array.from_buffers(pa.binary(), len(lengths), buffers)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    return blocks.select("part", "start", "doc_ids", "lengths", "n_tokens", "control", "data").mapInArrow(
        documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def token_digests(docs: DataFrame, tokenizer_file: str, order_col: str | None = None) -> DataFrame:
    """Write ``docs`` as token files, read them back and return ``(doc_id, start, n_tokens, ids_crc32)``.

    The files go to a folder of this run under the shared work folder.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "token-files")
    write_token_files(docs, path, tokenizer_file, order_col=order_col)
    delete_at_end(spark, path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def default_tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document in the token files of the corpus."""
    return token_digests(load_table(spark, tables_dir, "documents"), default_tokenizer_file())
