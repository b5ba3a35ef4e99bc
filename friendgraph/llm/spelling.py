"""Group spelling variants: words that differ by one letter from a much more frequent word.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Every vocabulary word's edits are generated and looked up in Bloom filters of the
vocabulary, which nearly all fail. The few that pass are joined to the vocabulary itself,
which leaves out those that only seemed to be words.

A word's hash is a sum over its letters, so that the hash of an edit follows from the
word's own by arithmetic and no edited text is ever built. An insertion is the deletion
seen from the longer word, and a replacement is looked up from one of its two words only.

Filters are kept apart by word length and made of 64-bit blocks, each word in one block.
The block table is sent to the tasks in slices of bounded size, one after the other, so
a larger vocabulary takes more passes, never more memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.session import materialize

# Letters of words: A-Z, a-z and those of Latin-1.
WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 7
MIN_COUNT = 2
# How many times more frequent than a variant its form must be.
FORM_RATIO = 10
# Bits of filter for each word; about 1 in 300 edits that are no words pass.
BITS_PER_WORD = 24
# 64-bit blocks sent to the tasks at a time (64 MB).
BLOCKS_PER_PASS = 1 << 23
# Edits looked up at a time, which bounds a task's memory.
EDITS_AT_A_TIME = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def _mix(value: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


def _letter_values(letters: np.ndarray) -> np.ndarray:
    return _mix(letters.astype(np.uint64) + np.uint64(_BASE))


def _powers(n: int) -> np.ndarray:
    powers = np.full(n, _BASE, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(length, places in words, letters as a matrix)`` for each length, in parts of bounded size."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths[lengths > 0]).tolist():
        places = np.flatnonzero(lengths == length)
        for at in range(0, len(places), max(1, EDITS_AT_A_TIME // length)):
            part = places[at : at + max(1, EDITS_AT_A_TIME // length)]
            joined = "".join([words[i] for i in part]).encode("utf-32-le")
            yield length, part, np.frombuffer(joined, np.uint32).reshape(len(part), length)


def word_keys(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word: the sum of its letters' values times powers of a fixed odd number."""
    keys = np.zeros(len(words), np.uint64)
    for length, places, letters in _by_length(words):
        keys[places] = (_letter_values(letters) * _powers(length)).sum(axis=1, dtype=np.uint64)
    return keys


def edit_keys(letters: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of edits of words of one length: ``(change of length, row of the word, hash)``.

    Gives all deletions, and replacements by a greater letter of ``alphabet``.
    """
    length = letters.shape[1]
    powers, values = _powers(length), _letter_values(letters)
    terms = values * powers
    whole = terms.sum(axis=1, dtype=np.uint64)
    if length > 1:
        upto = np.cumsum(terms, axis=1, dtype=np.uint64)
        shorter = (upto - terms) + (whole[:, None] - upto) * _BASE_INVERSE
        # Either of two equal neighbours gives the same word.
        new = np.ones(letters.shape, bool)
        new[:, 1:] = letters[:, 1:] != letters[:, :-1]
        yield -1, np.nonzero(new)[0], shorter[new]
    rest = whole[:, None] - terms
    for letter, value in zip(alphabet.tolist(), _letter_values(alphabet)):
        lower = letters < letter
        yield 0, np.nonzero(lower)[0], (rest + value * powers)[lower]


class WordFilter:
    """Where the words of each length are in the block table, and which bits of a block they set."""

    def __init__(self, words_by_length: dict[int, int]):
        self.first, self.blocks, self.total = {}, {}, 0
        for length, n in sorted(words_by_length.items()):
            self.first[length], self.blocks[length] = self.total, max(1, math.ceil(n * BITS_PER_WORD / 64))
            self.total += self.blocks[length]

    def places(self, length: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(block, bits)`` of words of one length, given by their hashes."""
        mixed = _mix(keys)
        block = self.first[length] + (mixed >> np.uint64(32)).astype(np.int64) * self.blocks[length] // (1 << 32)
        bits = np.zeros(len(keys), np.uint64)
        for shift in (0, 6, 12, 18, 24):
            bits |= np.uint64(1) << ((mixed >> np.uint64(shift)) & np.uint64(63))
        return block, bits


def _block_rows(words: WordFilter):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, lengths = batch["key"].to_numpy().view(np.uint64), batch["letters"].to_numpy()
            for length in np.unique(lengths).tolist():
                block, bits = words.places(length, keys[lengths == length])
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    return rows


def _passing_edits(words: WordFilter, start: int, table, alphabet: np.ndarray):
    """Pairs of hashes ``(a, b)``: vocabulary words and their edits that the table slice from ``start`` may hold."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = table.value
        for batch in batches:
            for length, places, letters in _by_length(batch["word"].to_pylist()):
                own = batch["key"].to_numpy()[places]
                for change, row, keys in edit_keys(letters, alphabet):
                    if length + change not in words.first:
                        continue
                    block, bits = words.places(length + change, keys)
                    block -= start
                    here = np.flatnonzero((block >= 0) & (block < len(blocks)))
                    here = here[(blocks[block[here]] & bits[here]) == bits[here]]
                    if len(here):
                        yield pa.RecordBatch.from_arrays([pa.array(own[row[here]]), pa.array(keys[here].view(np.int64))], ["a", "b"])

    return search


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for every two near words of ``vocabulary`` (``word``, ``n``), both ways round.

    Words must be distinct and not null.
    """
    spark = vocabulary.sparkSession

    @F.arrow_udf("bigint")
    def key(words: pa.Array) -> pa.Array:
        return pa.array(word_keys(words.to_pylist()).view(np.int64))

    known = materialize(vocabulary.select("word", "n", key("word").alias("key"), F.length("word").alias("letters")), "vocabulary")
    words = WordFilter({r.letters: r.n for r in known.groupBy("letters").agg(F.count(F.lit(1)).alias("n")).collect()})
    # One row for each letter of the script.
    alphabet = known.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(r.letter) for r in alphabet if r.letter), np.uint32)
    blocks = known.select("key", "letters").mapInArrow(_block_rows(words), "block bigint, bits bigint")
    blocks = materialize(blocks.groupBy("block").agg(F.bit_or("bits").alias("bits")), "word-filter")

    passed = None
    for start in range(0, words.total, BLOCKS_PER_PASS):
        end = min(start + BLOCKS_PER_PASS, words.total)
        filled = blocks.where(F.col("block").between(start, end - 1)).toArrow()
        table = np.zeros(end - start, np.uint64)
        table[filled["block"].to_numpy() - start] = filled["bits"].to_numpy().view(np.uint64)
        sent = spark.sparkContext.broadcast(table)
        # Words whose edits can be in this slice.
        lengths = [n for n, first in words.first.items() if first < end and first + words.blocks[n] > start]
        near = known.where(F.col("letters").isin(sorted({*lengths, *(n + 1 for n in lengths)})))
        # Spread over all cores: looking up the edits is the main work.
        near = near.select("word", "key").repartition(max(spark.sparkContext.defaultParallelism, known.rdd.getNumPartitions()))
        found = materialize(near.mapInArrow(_passing_edits(words, start, sent, alphabet), "a bigint, b bigint"), "near-words")
        sent.unpersist()
        passed = found if passed is None else passed.union(found)
    if passed is None:
        return known.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n"))

    side = lambda name: known.select(F.col("key").alias(name), F.struct("word", "n").alias(f"{name}_word"))
    pairs = passed.distinct().join(side("b"), "b").join(side("a"), "a").where(F.levenshtein("a_word.word", "b_word.word", 1) == 1)
    both = F.explode(F.array(F.struct(F.col("a_word").alias("x"), F.col("b_word").alias("y")), F.struct(F.col("b_word").alias("x"), F.col("a_word").alias("y"))))
    return pairs.select(both.alias("p")).selectExpr("p.x.word", "p.x.n", "p.y.word as near", "p.y.n as near_n")


def last_forms(forms: DataFrame, longest: int) -> DataFrame:
    """``(word, root)``: the end of the chain of forms that starts at each word of ``forms`` (``word``, ``form``).

    ``longest`` bounds the steps of a chain; every round doubles the steps taken.
    """
    ends = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(longest, 1)))):
        ends = materialize(ends, "word-roots")
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        ends = ends.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))
    return ends


def document_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, word)``: every run of letters of every text, with A-Z lower-cased; a null text has none."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate(F.col(text_col), upper, upper.lower()), F.lit(WORD_PATTERN), F.lit(0))
    return docs.select(F.col(id_col), F.explode(runs).alias("word"))


def spelling_variants(
    words: DataFrame, word_col: str = "word", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, form_ratio: int = FORM_RATIO
) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every distinct word of ``words``, a row for each occurrence.

    Words with fewer letters or occurrences than stated are left out, and so are nulls.
    ``n`` counts a word's occurrences and ``n_near`` its near words. ``form`` is the most
    frequent of these, on a tie the first in code-point order, if it occurs at least
    ``form_ratio`` (2 or more) times as often, else null. ``root`` is the last of the
    chain of forms, or the word itself. An empty table gives no rows.
    """
    counted = words.groupBy(F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("n"))
    vocabulary = materialize(counted.where((F.length("word") >= max(min_letters, 1)) & (F.col("n") >= min_count)), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_pairs(vocabulary).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    chosen = -F.col("best.less") >= form_ratio * F.col("n")
    near = materialize(
        near.select("word", "n_near", F.when(chosen, F.col("best.near")).alias("form"), F.when(chosen, -F.col("best.less")).alias("form_n")), "word-forms"
    )
    # Each step of a chain multiplies the count, which bounds its length.
    most = vocabulary.agg(F.max("n")).first()[0] or 1
    roots = last_forms(near.where("form is not null"), int(math.log(most, form_ratio)) + 1)
    return vocabulary.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n"
    )
