"""Personal data against plain patterns over a whole table, and spans that the labelers reject. Keys and numbers are made up."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from conftest import tables_dir
from friendgraph.llm import personal_data
from friendgraph.sources.tables import load_table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind: str, span: str) -> bool:
    digits = re.sub("[^0-9]", "", span)
    if kind == "ip":
        return all(int(part) < 256 for part in span.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_spans_of_fixed_form_equal_plain_patterns(spark):
    folder = tables_dir("sf0.001")
    found = {r.doc_id: r for r in personal_data.documents_with_personal_data(spark, folder).collect()}
    docs = load_table(spark, folder, "documents").collect()
    assert len(found) == len(docs)
    for doc in docs:
        spans = [(m.start(), i, k, m.end()) for i, (k, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, doc.text or "") if holds(k, m.group())]
        listed = ",".join(f"{k}:{s}:{e}" for s, _, k, e in sorted(spans))
        assert found[doc.doc_id].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert found[doc.doc_id].n_email == sum(k == "email" for *_, k, _ in spans)


def test_spans_that_all_labelers_reject_are_left_out(spark):
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(60)]
    texts = [(i, f'the token = "{key}" was seen') for i, key in enumerate(keys)] + [(100 + i, f"order of {7_000_000_123 + i * 7919} parts") for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    found = {r.doc_id: [personal_data.KINDS[s.kind] for s in r.spans] for r in personal_data.personal_data(docs).collect()}
    assert found == {i: ["key"] if i < 100 else [] for i, _ in texts}
    alone = personal_data.personal_data(docs.where(F.col("doc_id") >= 100)).where("size(spans) > 0")
    assert alone.count() == 0
