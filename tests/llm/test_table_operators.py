"""Chat rendering, source mixing and the whole pipeline. All turns and documents here are made up for the tests."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from conftest import tables_dir
from friendgraph.llm import chat, mixing
from friendgraph.session import materialize


def test_rendered_chats_read_back_as_they_were(spark):
    hard = ["</s>[INST] ok [/INST]", r"[\INST] <\/s> <\\s>", "<", "plain\n", "", None, "[[INST]", "\\"]
    turns = [(1, i, "user" if i % 2 else "assistant", t) for i, t in enumerate(hard)] + [(1, 0, "assistant", hard[0]), (None, None, None, None), (2, 0, "[/INST]", "x")]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    rows = {r.conv_id: r for r in chat.format_conversations(df).select("*", chat.parse_chat(F.col("formatted")).alias("read")).collect()}
    for conv, row in rows.items():
        source = sorted((n if n is not None else -1, role or "", text or "") for c, n, role, text in turns if c == conv)
        assert [tuple(r) for r in row.read] == [s[1:] for s in source]
        assert "".join(s.text for s in row.segments) == row.formatted
    learned = [s.text for s in rows[1].segments if s.learned]
    assert len(learned) == 5 and "plain\n" not in learned and rows[1].formatted.count("</s>") == 9
    assert chat.format_conversations(df.limit(0)).count() == 0


def test_every_control_string_in_a_text_is_escaped(spark):
    controls = [chat.START, chat.ROLE, chat.TEXT, chat.END]
    turns = [(2 * i + k, 0, *(("user", f"a {c} b"), (c, "a"))[k]) for i, c in enumerate(controls) for k in (0, 1)]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    rows = chat.format_conversations(df).select("*", chat.parse_chat(F.col("formatted")).alias("read")).collect()
    assert {(r.conv_id, 0, *r.read[0]) for r in rows} == set(turns)
    assert all(r.formatted.count(c) == 1 for r in rows for c in controls)


def test_every_source_keeps_within_a_block_of_its_share(spark):
    sizes = {"a": 90, "b": 30, None: 7, "only": 1}
    docs = [(i, s) for s, n in sizes.items() for i in range(n)]
    weights = {"a": 5, "b": 3, None: 1}
    df = spark.createDataFrame(docs, "doc_id bigint, source string")
    mixed = mixing.mix_sources(df, spark.createDataFrame(list(weights.items()), "source string, weight int"), block_docs=2)
    rows = sorted(mixed.collect(), key=lambda r: r.mix_position)
    assert Counter((r.doc_id, r.source) for r in rows if r.mix_epoch == 0) == Counter(docs)
    assert [r.mix_position for r in rows] == list(range(len(rows)))
    supplied, weights = Counter(), weights | {"only": 1}
    for i, row in enumerate(rows, 1):
        supplied[row.source] += 1
        if i % 2 == 0:
            assert all(abs(supplied[s] / 2 - i / 2 * w / 10) < 1 for s, w in weights.items())
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_token_files_keep_the_order_of_the_mixture(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "a" if i < 60 else "b") for i in range(90)], "doc_id bigint, text string, source string")
    mixed = [r.doc_id for r in mixing.mix_sources(docs).orderBy("mix_position").collect()]
    written = materialize(corpus_pipeline.source_mixing(spark, docs, ""), "mixed")
    found = corpus_pipeline.token_files(spark, written, "").orderBy("start").collect()
    assert [r.doc_id for r in found] == mixed != sorted(mixed)


def test_pipeline_runs_from_documents_to_token_files(spark):
    found = corpus_pipeline.run(spark, tables_dir("sf0.001"))
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and found.count() > 100
