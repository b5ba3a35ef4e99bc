"""Language of a text: known words first, shorter and shorter character runs for the rest.

A word's evidence is its log frequency in each language. A word that the model does
not know is scored by the longest character runs of it that the model does know. The
languages' totals over all words give a probability, of which the greatest is the score.

The model is learned from labelled documents. It holds at most ``MODEL_KEYS`` words and
as many character runs, so it can be sent to every task.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.llm.names import unused_name
from friendgraph.sources.tables import load_table

# Labelled documents that a model learns from, about; a larger table is thinned by a hash of the id.
SAMPLE_DOCS = 10_000
LEAST_DOCS = 200
# Most frequent words, and most frequent character runs, that a model keeps if not told otherwise.
MODEL_KEYS = 60_000
LONGEST_RUN = 5
# Scores of unknown words that a Python worker remembers before it starts afresh.
CACHED_WORDS = 1_000_000
UNDETERMINED = "und"

_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def runs_of(word: str, length: int) -> list[str]:
    """The word's character runs of one length, with its start and end marked."""
    marked = f"<{word}>"
    return [marked[i : i + length] for i in range(len(marked) - length + 1)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (length 0) and character runs by language, for each input batch."""
    for batch in batches:
        by_lang: dict[str, Counter] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            by_lang.setdefault(lang, Counter()).update(words_of(text))
        for lang, words in by_lang.items():
            counts = Counter({(0, word): n for word, n in words.items()})
            for word, n in words.items():
                for length in range(1, LONGEST_RUN + 1):
                    for run in runs_of(word, length):
                        counts[length, run] += n
            columns = [pa.array([lang] * len(counts)), pa.array([k[0] for k in counts], pa.int32()), pa.array([k[1] for k in counts]), pa.array(counts.values())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "length", "key", "n"])


class LanguageModel:
    """Log frequencies of words and character runs in each language."""

    def __init__(self, rows: list[tuple[int, str, dict[str, int]]]):
        """``rows`` are ``(length, key, {language: count})``, with length 0 for words."""
        self.languages = sorted({lang for _, _, counts in rows for lang in counts})
        place = {lang: i for i, lang in enumerate(self.languages)}
        counts = np.zeros((len(rows), len(place)))
        lengths = np.array([length for length, _, _ in rows])
        for i, (_, _, found) in enumerate(rows):
            for lang, n in found.items():
                counts[i, place[lang]] = n
        for length in set(lengths.tolist()):
            own = lengths == length
            counts[own] = np.log((counts[own] + 0.5) / (counts[own].sum(axis=0) + 0.5 * own.sum()))
        self.scores = counts.astype(np.float32)
        self.keys = {(length, key): i for i, (length, key, _) in enumerate(rows)}

    def unknown_word(self, word: str) -> np.ndarray:
        """Mean score of the longest runs of ``word`` that are known; nothing known says nothing."""
        for length in range(min(LONGEST_RUN, len(word) + 2), 0, -1):
            if known := [self.keys[k] for run in runs_of(word, length) if (k := (length, run)) in self.keys]:
                return self.scores[known].mean(axis=0)
        return np.zeros(len(self.languages), np.float32)


class _WordScores(dict):
    """Row of each word in ``table``; a word met for the first time gets a row of its own."""

    def __init__(self, model: LanguageModel):
        words = {key: i for (length, key), i in model.keys.items() if length == 0}
        super().__init__(zip(words, range(len(words))))
        self.model = model
        self.table = np.zeros((len(words) + CACHED_WORDS, len(model.languages)), np.float32)
        self.table[: len(words)] = model.scores[list(words.values())]
        self.learned = len(words)

    def __missing__(self, word: str) -> int:
        self.table[len(self)] = self.model.unknown_word(word)
        self[word] = len(self)
        return self[word]

    def judge(self, text: str | None) -> tuple[str | None, float]:
        words = words_of(text) if text else []
        if not any(c.isalpha() for word in words for c in word):
            return UNDETERMINED, 0.0
        if not self.model.languages:
            return None, 0.0
        total = np.zeros(len(self.model.languages))
        for start in range(0, len(words), 100_000):
            part = words[start : start + 100_000]
            if len(self) + len(part) > len(self.table):
                for word in list(self)[self.learned :]:
                    del self[word]
            total += self.table[list(map(self.__getitem__, part))].sum(axis=0, dtype=np.float64)
        chances = np.exp(total - total.max())
        best = int(chances.argmax())
        return self.model.languages[best], float(chances[best] / chances.sum())


def learn_languages(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample_docs: int = SAMPLE_DOCS, model_keys: int = MODEL_KEYS
) -> LanguageModel:
    """A model of the languages named in ``lang_col``; rows without a language or text are left out.

    With more than ``sample_docs`` rows, those with the lowest hashes of their id are
    used, but about ``LEAST_DOCS`` at least of every language that has as many. No
    labelled rows give a model without languages. The model keeps the ``model_keys`` most
    frequent words and as many character runs; it judges any other word by its runs.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    # One row a language.
    sizes = {r.lang: r.n for r in rows.groupBy(F.col(lang_col).alias("lang")).agg(F.count(F.lit(1)).alias("n")).collect()}
    share = min(1.0, sample_docs / max(1, sum(sizes.values())))
    rare = {lang: min(1.0, LEAST_DOCS / n) for lang, n in sizes.items() if LEAST_DOCS / n > share}
    shares = F.create_map(*[F.lit(x) for pair in rare.items() for x in pair]) if rare else F.lit(None).cast("map<string, double>")
    lowest = F.coalesce(F.try_element_at(shares, F.col(lang_col)), F.lit(share)) * (1 << 30)
    sample = rows.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) <= lowest).select(lang_col, text_col)
    counts = sample.mapInArrow(_count, "lang string, length int, key string, n bigint").groupBy("length", "key", "lang").agg(F.sum("n").alias("n"))
    keys = counts.groupBy("length", "key").agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("counts"))
    most = lambda kind: keys.where(kind).orderBy(F.desc("total"), "length", "key").limit(model_keys).select("length", "key", "counts")
    return LanguageModel([tuple(r) for kind in (F.col("length") == 0, F.col("length") > 0) for r in most(kind).collect()])


_scores: dict[str, _WordScores] = {}


def language(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a text column.

    Null texts and texts without a letter are ``und`` with score 0. A model without
    languages gives a null ``lang_pred``.
    """
    shared = spark.sparkContext.broadcast(model)
    name = uuid.uuid4().hex

    @F.arrow_udf("lang_pred string, score double")
    def judge(texts: pa.Array) -> pa.Array:
        if name not in _scores:
            _scores.clear()
            _scores[name] = _WordScores(shared.value)
        found = [_scores[name].judge(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    return judge(text)


def held_out(id_col: Column) -> Column:
    """Whether a document is kept from learning: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(id_col.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", result_col: str = "_language") -> DataFrame:
    """All columns of ``docs`` with ``result_col``, the struct of :func:`language`.

    The model learns from the labelled rows that are not held out.
    """
    model = learn_languages(docs.where(~held_out(F.col(id_col))), id_col, text_col, lang_col)
    return docs.withColumn(result_col, language(F.col(text_col), model, docs.sparkSession))


def documents_with_language(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose language is recognised: likelier than all others together.

    Rows without text or letters go. If no row is labelled, those are the only ones to go.
    """
    name = unused_name(docs, "_language")
    found = identify_languages(docs, result_col=name)
    known = (F.col(name)["lang_pred"] != UNDETERMINED) & (F.col(name)["score"] >= least_score)
    unlabelled = F.col(name)["lang_pred"].isNull()
    return found.where(known | unlabelled).select(*docs.columns)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document and whether it was held out from learning."""
    found = identify_languages(load_table(spark, tables_dir, "documents"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "_language.lang_pred", "_language.score")
