"""Find passages of benchmark items in documents, allowing for edits.

Texts are compared as words, lower-cased and without ASCII punctuation. In scripts written
without spaces, every character is a word. An item occurs in a document if some stretch of
it is within 0.2 edits a word of the item; items of fewer than five words occur as they are.

Windows as long as an item are embedded by a CGK random walk: at each step the word
under the cursor is written out, and a random bit drawn for that step and word says
whether the cursor moves on. Edits then show up as few differing places in the
embedding, whatever they shift. Sampled places make the keys of a locality-sensitive
hash, repeated with new bits until a match at the limit is found with the target
recall. Every candidate is confirmed by its exact edit distance.

Windows are only embedded around runs of words taken from an item: with so few edits
some run is left unbroken, so no match is lost. Long items are searched in pieces: one
of them always has no more than its share of the edits, and leads to the whole item.
"""

from __future__ import annotations

import math
import re
import unicodedata
import uuid
from collections import defaultdict
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.llm.names import unused_name
from friendgraph.session import materialize
from friendgraph.sources.tables import load_table

EDITS_PER_WORD = 0.2
# Shorter items leave no room for an edit and are looked up word for word.
LEAST_WORDS = 5
# Longer items are searched in pieces of this many words at most.
PIECE_WORDS = 100
# Items searched at a time, which bounds what is sent to every task.
BLOCK_ITEMS = 20_000
TARGET_RECALL = 0.99
SAMPLED_PLACES = 3
# Share of places in which embeddings still agree at the edit limit; tests measure the recall that it leads to.
AGREEING_PLACES = 0.5
SEED = 7

_PUNCTUATION = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
_MARKS = "".join(c for c in map(chr, range(0x0E00, 0x3100)) if unicodedata.category(c)[0] == "M")
_CHARACTER = re.compile(f"[{_UNSPACED}][{_MARKS}]*")
_WIDE_PUNCTUATION = re.compile("[\u3000-\u3004\u3008-\u3020\u3030\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")


def words_of(text: str | None) -> list[bytes]:
    if not text:
        return []
    if not text.isascii() and _CHARACTER.search(text):
        text = _CHARACTER.sub(r" \g<0> ", _WIDE_PUNCTUATION.sub(" ", text))
    return text.lower().encode().translate(_PUNCTUATION).split()


def closest_stretch(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Fewest edits between ``item`` and any stretch of ``words``, and the word that ends it.

    Bit-parallel: one step for each word, with the column of the edit table in two integers.
    """
    masks: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item.tolist()):
        masks[word] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits, best = full, 0, len(item), (len(item), -1)
    for at, word in enumerate(words.tolist()):
        same = masks.get(word, 0) if word else 0
        diagonal = (((same & up) + up) ^ up) | same | down
        right, left = down | ~(diagonal | up) & full, diagonal & up
        edits += bool(right & top) - bool(left & top)
        right, left = right << 1 & full, left << 1 & full
        up, down = (left | ~(diagonal | right)) & full, diagonal & right
        best = min(best, (edits, at), key=lambda b: b[0])
    return best


def closest_stretches(item: np.ndarray, at: list[int], slack: int, words: np.ndarray, first: int, end: int) -> list[tuple[list[int], int, int]]:
    """The places ``at`` where ``item`` may start, in groups, each with the fewest edits near them and the word that ends them.

    Only ``words[first:end]`` are looked at.
    """
    found, covered = [], -math.inf
    for start in sorted(set(at)):
        if start <= covered:
            found[-1][0].append(start)
            continue
        covered = start + len(item)
        low = max(first, start - slack)
        edits, last = closest_stretch(item, words[low : min(end, covered + len(item) + slack)])
        found.append(([start], edits, low + last))
    return found


class PassageIndex:
    """Benchmark items by the keys of their embeddings."""

    def __init__(self, items: list[tuple[int, str]]):
        split = [(item_id, words) for item_id, text in items if (words := words_of(text))]
        texts = [(item_id, words) for item_id, words in split if len(words) >= LEAST_WORDS]
        self.item_ids = [item_id for item_id, _ in texts]
        self.vocabulary = {word: i + 1 for i, word in enumerate(sorted({w for _, words in texts for w in words}))}
        self.items = [np.array([self.vocabulary[w] for w in words]) for _, words in texts]

        phrases: dict[tuple[int, ...], list[int]] = defaultdict(list)
        for item_id, words in split:
            if len(words) < LEAST_WORDS:
                phrases[tuple(self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words)].append(item_id)
        # For each length, the phrases in the order of their codes, with the items that they are.
        self.phrases = []
        for n in sorted(set(map(len, phrases))):
            own = np.array([p for p in phrases if len(p) == n])
            codes = self.run_codes(own.ravel(), n)[::n]
            order = np.argsort(codes)
            self.phrases.append((codes[order], own[order], [phrases[tuple(p)] for p in own[order].tolist()]))
        if not self.items:
            return
        self.limits = [int(len(item) * EDITS_PER_WORD) for item in self.items]
        self.pieces, self.piece_of = [], []
        for i, item in enumerate(self.items):
            at = 0
            for piece in np.array_split(item, -(-len(item) // PIECE_WORDS)):
                self.pieces.append(piece)
                self.piece_of.append((i, at, int(len(piece) * EDITS_PER_WORD)))
                at += len(piece)
        lengths = np.array([len(piece) for piece in self.pieces])
        self.longest = int(lengths.max())

        # Runs that edits leave unbroken, by their length, and for each the pieces' lengths, its place in them and their edit limits.
        runs: dict[int, dict[int, set]] = defaultdict(lambda: defaultdict(set))
        for piece, (_, _, limit) in zip(self.pieces, self.piece_of):
            run = -(-(len(piece) - limit) // (limit + 1))
            for at, code in enumerate(self.run_codes(piece, run).tolist()):
                runs[run][code].add((len(piece), at, limit))
        self.runs = []
        for run, places in runs.items():
            may_start = np.zeros(1 << 22, bool)
            may_start[np.array(list(places), np.uint64) & np.uint64((1 << 22) - 1)] = True
            self.runs.append((run, dict(places), may_start))

        repeats = math.ceil(math.log(1 - TARGET_RECALL) / math.log(1 - AGREEING_PLACES**SAMPLED_PLACES))
        random = np.random.default_rng(SEED)
        # The bit of a step and word is the highest one of ``factor * word + summand``.
        self.factors, self.summands = random.integers(0, 1 << 64, (2, repeats, 2 * self.longest), np.uint64)
        # Places as a share of the walk, so that pieces of any length are sampled alike.
        self.places = np.sort(random.random((repeats, SAMPLED_PLACES)), axis=1)
        self.keys: list[dict[int, list[int]]] = [defaultdict(list) for _ in range(repeats)]
        words, starts = np.concatenate(self.pieces).astype(np.uint64), np.cumsum(lengths) - lengths
        for r, found in enumerate(self.keys):
            for i, key in enumerate(self.embedding_keys(words, starts, lengths, r).tolist()):
                found[key].append(i)

    def run_codes(self, words: np.ndarray, length: int) -> np.ndarray:
        """A hash of each run of ``length`` words."""
        code = np.zeros(max(0, len(words) - length + 1), np.uint64)
        for k in range(length):
            code = (code ^ words[k : k + len(code)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(29)
        return code

    def embedding_keys(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, r: int) -> np.ndarray:
        """Hash of the sampled places of the ``r``-th embedding of each window of ``words``; past its end stands 0."""
        cursor, ends = starts.copy(), starts + lengths
        stops = (self.places[r] * (1.5 * lengths)[:, None]).astype(np.int64)
        key = lengths.astype(np.uint64)
        for step in range(int(stops.max()) + 1):
            word = words[np.minimum(cursor, len(words) - 1)]
            word[cursor >= ends] = 0
            for place in range(SAMPLED_PLACES):
                here = stops[:, place] == step
                if here.any():
                    key[here] = (key[here] * np.uint64(0x9E3779B97F4A7C15)) ^ word[here] ^ np.uint64((place + 1) << 40)
            cursor += (self.factors[r, step] * word + self.summands[r, step] >> np.uint64(63)).astype(np.int64)
        return key

    def add_phrases(self, words: np.ndarray, owners: list[int], found: list[list[dict]]) -> None:
        """Add the first place of each short item in each text to ``found``."""
        for codes, phrases, item_ids in self.phrases:
            n = phrases.shape[1]
            runs = self.run_codes(words, n)
            which = np.minimum(np.searchsorted(codes, runs), len(codes) - 1)
            at = np.flatnonzero(codes[which] == runs)
            at = at[(words[at[:, None] + np.arange(n)] == phrases[which[at]]).all(axis=1)]
            owner = np.searchsorted(owners, at, "right") - 1
            for i in np.unique(owner * len(codes) + which[at], return_index=True)[1].tolist():
                last = int(at[i]) + n - 1 - owners[owner[i]]
                found[owner[i]] += [{"item_id": x, "edits": 0, "item_words": n, "last_word": last} for x in item_ids[which[at[i]]]]

    def search(self, texts: list[str | None]) -> list[list[dict]]:
        """Items that occur in each text, with their edits and the word that ends them."""
        found: list[list[dict]] = [[] for _ in texts]
        if not self.items and not self.phrases:
            return found
        gap = [b""] * (PIECE_WORDS + 1)
        stream, owners, ends = [], [], []
        for text in texts:
            words = words_of(text)
            owners.append(len(stream))
            stream += words
            ends.append(len(stream))
            stream += gap
        words = np.fromiter(map(self.vocabulary.get, stream, repeat(0)), np.int64, len(stream))
        self.add_phrases(words, owners, found)
        if not self.items:
            return found
        windows = set()
        for run, places, may_start in self.runs:
            codes = self.run_codes(words, run)
            seeds = np.flatnonzero(may_start[codes & np.uint64((1 << 22) - 1)])
            # Windows start within the text that holds the run; the gap keeps their ends out of the next one.
            windows |= {
                (length, min(max(owners[owner], seed - at + shift), ends[owner] - 1))
                for seed, owner in zip(seeds.tolist(), (np.searchsorted(owners, seeds, "right") - 1).tolist())
                for length, at, limit in places.get(int(codes[seed]), ())
                for shift in range(-limit, limit + 1)
            }
        if not windows:
            return found
        lengths, starts = np.array(sorted(windows)).T
        candidates: dict[tuple[int, int], list[int]] = defaultdict(list)
        codes = words.astype(np.uint64)
        for first in range(0, len(starts), 20_000):
            s, n = starts[first : first + 20_000], lengths[first : first + 20_000]
            owner = np.searchsorted(owners, s, "right") - 1
            for r, pieces in enumerate(self.keys):
                for at, key in enumerate(self.embedding_keys(codes, s, n, r).tolist()):
                    for piece in pieces.get(key, ()):
                        candidates[int(owner[at]), piece].append(int(s[at]))

        may_start: dict[tuple[int, int], list[int]] = defaultdict(list)
        for (owner, piece), at in candidates.items():
            item, offset, slack = self.piece_of[piece]
            if len(self.pieces[piece]) < len(self.items[item]):
                near = closest_stretches(self.pieces[piece], at, slack, words, owners[owner], ends[owner])
                at = [start - offset for starts, edits, _ in near if edits <= slack for start in starts]
            may_start[owner, item] += at
        for (owner, item), at in sorted(may_start.items()):
            # The start of a piece may be off by the edits before it and by its own.
            slack = self.limits[item] + (PIECE_WORDS if len(self.items[item]) > PIECE_WORDS else 0)
            near = closest_stretches(self.items[item], at, slack, words, owners[owner], ends[owner])
            edits, last = min(((edits, last) for _, edits, last in near), default=(math.inf, 0))
            if edits <= self.limits[item]:
                found[owner].append({"item_id": self.item_ids[item], "edits": edits, "item_words": len(self.items[item]), "last_word": last - owners[owner]})
        return found


# The index of each run's latest block.
_indexes: dict[str, tuple[int, PassageIndex]] = {}


def _occurrences(text: Column, items: list[tuple[int, str]], spark: SparkSession, run: str, block: int) -> Column:
    shared = spark.sparkContext.broadcast(items)
    fields = [("item_id", pa.int64()), ("edits", pa.int32()), ("item_words", pa.int32()), ("last_word", pa.int32())]

    @F.arrow_udf("array<struct<item_id: bigint, edits: int, item_words: int, last_word: int>>")
    def search(texts: pa.Array) -> pa.Array:
        if _indexes.get(run, (None,))[0] != block:
            _indexes.pop(run, None)
            _indexes[run] = block, PassageIndex(shared.value)
        found = [x for i in range(0, len(texts), 2000) for x in _indexes[run][1].search(texts.slice(i, 2000).to_pylist())]
        return pa.array(found, pa.list_(pa.struct(fields)))

    # Else a filter on the result would have every text searched twice.
    return search.asNondeterministic()(text)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", result_col: str = "_passages") -> DataFrame:
    """All columns of ``docs`` with ``result_col``: the benchmark items that occur in the text.

    An entry has ``item_id``, ``edits``, ``item_words`` and ``last_word`` (where the closest
    stretch ends, counted in words from 0). ``benchmark`` is ``(item_id, text)``. If it has more
    than ``BLOCK_ITEMS`` items, they are searched in blocks, and what one block finds is
    written before the next. Null and empty texts hold nothing, and items without
    words occur nowhere.
    """
    spark, run = docs.sparkSession, uuid.uuid4().hex
    items = benchmark.where("text is not null").select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))

    def occurrences(block: int) -> Column:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        return _occurrences(F.col(text_col), sorted((r.item_id or 0, r.text) for r in own), spark, run, block)

    if blocks == 1:
        return docs.withColumn(result_col, occurrences(0))
    row = unused_name(docs, "_row")
    numbered = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "documents-to-search")
    parts = [materialize(numbered.select(row, occurrences(b).alias("found")).where(F.size("found") > 0), "passages") for b in range(blocks)]
    found = reduce(DataFrame.union, parts).groupBy(row).agg(F.flatten(F.collect_list("found")).alias(result_col))
    none = F.array().cast(found.schema[result_col].dataType)
    joined = numbered.drop(result_col).join(found, row, "left")
    return joined.withColumn(result_col, F.coalesce(F.col(result_col), none)).drop(row)


def documents_without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item occurs."""
    name = unused_name(docs, "_passages")
    return benchmark_passages(docs, benchmark, result_col=name).where(F.size(name) == 0).select(*docs.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A row for each benchmark item that occurs in a document."""
    found = benchmark_passages(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.inline("_passages"))
