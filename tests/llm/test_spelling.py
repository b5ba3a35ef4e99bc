"""Spelling variants against comparing every two words. All words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from friendgraph.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words: list[str | None], min_letters: int, min_count: int, ratio: int) -> set[tuple]:
    count = {w: n for w, n in Counter(words).items() if w and len(w) >= min_letters and n >= min_count}
    near = {w: [v for v in count if one_edit_apart(w, v)] for w in count}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-count[v], v), default=None)
        if best and count[best] >= ratio * count[word]:
            form[word] = best
    rows = set()
    for word, n in count.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), count[form[word]] if word in form else None))
    return rows


def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch):
    # Few letters and short words give many near words; a small slice makes several passes.
    monkeypatch.setattr(spelling, "BLOCKS_PER_PASS", 16)
    draw = random.Random(5)
    kinds = ["".join(draw.choices("abé", k=draw.randint(0, 6))) for _ in range(300)]
    words = [w for w in kinds for _ in range(int(draw.paretovariate(0.5)) % 3000)] + [None, None, "z" * 3000, "z" * 3001, "y" + "z" * 3000]
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    for min_letters, min_count, ratio in ((1, 1, 2), (3, 2, 10)):
        got = spelling.spelling_variants(df, min_letters=min_letters, min_count=min_count, form_ratio=ratio).collect()
        want = expected(words, min_letters, min_count, ratio)
        assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert max(Counter(r.root for r in got).values()) > 2


def test_edit_hashes_are_those_of_the_edited_words():
    letters = np.array([[ord(c) for c in "abba"]], np.uint32)
    found = {int(k) for _, _, keys in spelling.edit_keys(letters, np.array([ord("b"), ord("c")], np.uint32)) for k in keys}
    edits = ["bba", "aba", "abb", "bbba", "cbba", "acba", "abca", "abbb", "abbc"]
    assert found == {int(k) for k in spelling.word_keys(edits)}


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Élan élan NAÏVE-x2y", 0), (2, None, 0), (3, "", 0)], "doc_id bigint, text string, word int")
    rows = spelling.document_words(docs).collect()
    assert [(r.doc_id, r.word) for r in rows] == [(1, w) for w in ("Élan", "élan", "naÏve", "x", "y")]
    assert spelling.spelling_variants(spelling.document_words(docs.limit(0))).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([("alone" * 2,)] * 2, "word string")).collect()[0].root == "alone" * 2
