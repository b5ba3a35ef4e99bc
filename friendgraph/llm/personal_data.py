"""Find personal data in texts.

Addresses, IP numbers, payment cards and phone numbers with a fixed form are found by
rule. Other spans (long numbers and random-looking keys) have no such form. For them,
weak labelers vote: one looks at the span's form, one at lists of known beginnings and
endings, one at the words before it. No labeler is right all the time and no span is
labelled by hand, so expectation-maximisation estimates how far each can be trusted from
how they agree. The resulting probabilities train a logistic regression on features of
the span and of the words before it, which decides on the spans without a fixed form.
Only such spans take part, as those of a fixed form would teach what is decided already.

Votes and features are small codes. Models are fitted to how often each combination
occurs in the corpus, which is a table of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.session import materialize
from friendgraph.sources.tables import load_table

# In the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "number", "key")
RULED = 4  # the first kinds are found by rule

_BEFORE_AT = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_DIGITS = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_KEY = re.compile(r"\b[A-Za-z0-9_-]{24,}")

# Labelers' lists: numbers of card issuers (first digits, from and to, and lengths), beginnings of
# keys that services give out, and words that announce personal data.
CARD_ISSUERS = (
    (4, 4, (13, 16, 19)),
    (51, 55, (16,)),
    (2221, 2720, (16,)),
    (34, 34, (15,)),
    (37, 37, (15,)),
    (6011, 6011, (16, 19)),
    (644, 659, (16, 19)),
    (3528, 3589, (16, 17, 18, 19)),
    (300, 305, (14, 16, 17, 18, 19)),
    (36, 36, (14, 16, 17, 18, 19)),
    (38, 39, (16, 17, 18, 19)),
    (62, 62, (16, 17, 18, 19)),
)
KEY_BEGINNINGS = ("sk-", "sk_", "pk_", "rk_", "ghp_", "gho_", "github_pat_", "glpat-", "xoxb-", "xoxp-", "AKIA", "ASIA", "AIza", "eyJ", "npm_", "hf_")
ANNOUNCING = re.compile(r"(mail|phone|tel|call|fax|card|iban|account|token|key|secret|password|ssn|passport)\W{0,6}$", re.IGNORECASE)
YES, NO, ABSTAIN = 2, 1, 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part, ``@`` and a domain with a dot; each ``@`` is tried once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _BEFORE_AT:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) for d in reversed(digits)]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(doubled)) % 10 == 0


def find_spans(text: str) -> list[tuple[int, int, int, int, int]]:
    """Candidates ``(start, kind, end, features, votes)`` of a text, with the kind's place in ``KINDS``.

    Spans of ruled kinds always count. Others don't overlap them and are yet to be judged.
    """
    ruled = [(start, 0, end) for start, end in emails(text)]
    loose = []
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m.group().split(".")):
            ruled.append((m.start(), 1, m.end()))
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 9:
            digits = re.sub("[^0-9]", "", m.group())
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                ruled.append((m.start(), 2, m.end()))
            elif 9 <= len(digits) <= 19:
                loose.append((m.start(), 4, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m.group()) <= 15:
                ruled.append((m.start(), 3, m.end()))
    for m in _KEY.finditer(text):
        if sum(c.isdigit() for c in m.group()) >= 4 and any(c.isalpha() for c in m.group()):
            loose.append((m.start(), 5, m.end()))
    free, last = [], 0
    for span in sorted(loose, key=lambda s: (s[0], -s[2])):
        if span[0] >= last and not any(s < span[2] and span[0] < e for s, _, e in ruled):
            free.append(span)
            last = span[2]
    judged = [(s, kind, e, votes_on(text, s, e, kind)) for s, kind, e in free]
    return sorted([(*span, 0, 0) for span in ruled] + [(s, kind, e, features_of(text[s:e], votes), votes) for s, kind, e, votes in judged])


def features_of(span: str, votes: int) -> int:
    """Code of a span's features: length, share of digits, separators, letter case, and what lists and context say."""
    digits = sum(c.isdigit() for c in span) / len(span)
    parts = (min(len(span) // 6, 7), int(digits * 3.99), any(c in " -.()@_" for c in span), any(c.isupper() for c in span))
    return (((parts[0] * 4 + parts[1]) * 2 + parts[2]) * 2 + parts[3]) * 9 + votes % 9


def of_card_issuer(digits: str) -> bool:
    return any(len(digits) in lengths and low <= int(digits[: len(str(low))]) <= high for low, high, lengths in CARD_ISSUERS)


def votes_on(text: str, start: int, end: int, kind: int) -> int:
    """The labelers' votes on a span without a fixed form, as digits of base 3: its form, lists, the words before it."""
    span = text[start:end]
    if KINDS[kind] == "number":
        # Grouped digits are written for people to read, as in phone and account numbers.
        form = YES if len(re.findall("[0-9]{2,}", span)) > 2 else NO
        known = YES if of_card_issuer(re.sub("[^0-9]", "", span)) else NO
    else:
        form = YES if re.fullmatch("[0-9a-f]{32,}", span) or len(set(span)) > 14 else NO
        known = YES if span.startswith(KEY_BEGINNINGS) else ABSTAIN
    before = text[max(0, start - 24) : start]
    context = YES if ANNOUNCING.search(before) or before.endswith('= "') else NO
    return form * 9 + known * 3 + context


def vote_probabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Chance that a span is personal data, for each combination of votes.

    Alternates between the chances given each labeler's hit and false-alarm rate, and
    those rates given the chances. Starts from the share of votes in favour.
    """
    votes = np.stack([votes // 9, votes // 3 % 3, votes % 3], axis=1)
    cast, yes = votes != ABSTAIN, votes == YES
    chance = (yes.sum(axis=1) + 0.5) / (cast.sum(axis=1) + 1)
    for _ in range(rounds):
        rates = []
        for weight in (counts * chance, counts * (1 - chance)):
            # A few votes are added that trust every labeler, which also keeps the rates off 0 and 1.
            trusted = np.array([1.0, 2.0]) if rates else np.array([2.0, 1.0])
            rates.append(((weight @ yes) + trusted[0]) / ((weight @ cast) + trusted.sum()))
        share = (counts @ chance + 1) / (counts.sum() + 2)
        odds = np.log(share / (1 - share)) + np.where(
            cast, np.where(yes, np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))), 0
        ).sum(axis=1)
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def _inputs(features: np.ndarray) -> np.ndarray:
    own, known, context = features // 9, features // 3 % 3, features % 3
    length, digits, separated, upper = own // 16, own // 4 % 4, own // 2 % 2, own % 2
    return np.column_stack([np.eye(8)[length], np.eye(4)[digits], separated, upper, np.eye(3)[known], np.eye(3)[context], np.ones(len(features))])


def accepted_features(features: np.ndarray, votes: np.ndarray, counts: np.ndarray, steps: int = 500) -> list[int]:
    """Codes of the features that the span classifier takes for personal data."""
    if not len(features):
        return []
    chance, x = vote_probabilities(votes, counts), _inputs(features)
    weights, share = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(steps):
        predicted = 1 / (1 + np.exp(-x @ weights))
        weights -= 2.0 * (x.T @ (share * (predicted - chance)) + 1e-4 * weights)
    codes = np.unique(features)
    return codes[_inputs(codes) @ weights > 0].tolist()


_SPANS = "array<struct<start: int, kind: int, end: int, features: int, votes: int>>"
_SPAN_TYPE = pa.list_(pa.struct([(name, pa.int32()) for name in ("start", "kind", "end", "features", "votes")]))


def _found(text: Column) -> Column:
    """Column of :func:`find_spans`; a null text has no spans."""
    names = ("start", "kind", "end", "features", "votes")

    @F.arrow_udf(_SPANS)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(names, s)) for s in find_spans(t.as_py() or "")] for t in texts], _SPAN_TYPE)

    return find(text)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans)`` for every row of ``docs``.

    ``spans`` is ``array<struct<start, kind, end>>`` in code points, the end exclusive,
    sorted by start and kind (a place in ``KINDS``). Null and empty texts have none.
    """
    found = materialize(docs.select(F.col(id_col), _found(F.col(text_col)).alias("found")), "personal-data")
    # At most 1,152 codes of features with 27 combinations of votes.
    seen = found.select(F.inline("found")).where(F.col("kind") >= RULED).groupBy("features", "votes").agg(F.count(F.lit(1)).alias("n")).collect()
    features, votes, counts = (np.array([r[i] for r in sorted(seen)], np.int64) for i in range(3))
    accepted = accepted_features(features, votes, counts)
    keep = lambda s: (s["kind"] < RULED) | s["features"].isin(accepted)
    spans = F.transform(F.filter("found", keep), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return found.select(id_col, spans.alias("spans"))


def documents_with_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the ruled kinds in every document, a checksum of their spans, and all spans."""
    found = personal_data(load_table(spark, tables_dir, "documents"))
    kinds = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
    of_kind = lambda i: F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("bigint")
    return found.select(
        "doc_id",
        *[of_kind(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:RULED])],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < RULED)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
