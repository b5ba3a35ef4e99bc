"""Document fingerprints by winnowing.

Every run of ``run_words`` words is hashed. Of every ``window`` consecutive hashes the
smallest is chosen, the rightmost on a tie, with its position. Texts that share a
passage of ``run_words + window - 1`` words therefore always share a chosen hash.

All of it is done with column expressions. A hash keeps its 34 highest bits; the other
30 hold its position, counted down, so that the smallest value is the rightmost of the
smallest hashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_WORDS = 4
WINDOW = 8
_POSITION_BITS = 30
_POSITIONS = (1 << _POSITION_BITS) - 1


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def fingerprint(text: Column, run_words: int = RUN_WORDS, window: int = WINDOW) -> Column:
    """The chosen hashes of a text with their positions, as ``array<bigint>`` in text order.

    See :func:`hashes` and :func:`positions`. Words are cut at ASCII white space. A text
    with fewer words than a run has one hash, over all its words; null and empty texts
    have that of no words.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+"), lambda w: w != "")

    def hashed(words: Column) -> Column:
        run = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(run_words)])
        packed = lambda i: F.shiftleft(F.shiftrightunsigned(run(i), _POSITION_BITS), _POSITION_BITS).bitwiseOR(F.lit(_POSITIONS) - i)
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - run_words, F.lit(0))), packed)

    def chosen(values: Column) -> Column:
        windows = F.sequence(F.lit(1), F.greatest(F.size(values) - window + 1, F.lit(1)))
        return F.array_distinct(F.transform(windows, lambda i: F.array_min(F.slice(values, i, window))))

    return _bind(_bind(words, hashed), chosen)


def hashes(fingerprint: Column) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(F.transform(fingerprint, lambda v: F.shiftrightunsigned(v, _POSITION_BITS)))


def positions(fingerprint: Column) -> Column:
    """For each entry of a fingerprint, the word at which its run starts, counted from 0."""
    return F.transform(fingerprint, lambda v: (F.lit(_POSITIONS) - v.bitwiseAND(F.lit(_POSITIONS))).cast("int"))


def as_text(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of hashes in common, from 0 to 1: twice the common ones over those of both sides."""
    return 2 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))
