"""Operators on texts, compared with plain versions of their definitions.

All texts, names, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from friendgraph.llm import decontaminate, language, personal_data, repeated_passages, simhash, token_files, url_filter, winnowing

SCHEMA = "doc_id bigint, text string, lang string, source string, _language string"
WORDS = [a + b for a in ("ba", "ko", "li", "mu", "te", "sa") for b in ("n", "rim", "do", "lek", "pa", "st")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary, copied, slightly changed, null, empty, blank and very long texts; a column named like an internal one."""
    long = prose(1, 200)
    texts = [long, long, long.replace("ban", "BAN"), None, "", " \n\t", "one", prose(2, 90), prose(3, 20_000), "x" * 50_000, prose(2, 90) + " " + prose(2, 90), "123 !?"]
    return spark.createDataFrame([(i, t, "en", "s", "own") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_close_fingerprints_are_linked_over_any_number_of_steps():
    rng = np.random.default_rng(3)
    prints = np.unique(np.concatenate([rng.integers(0, 2**64, 200, np.uint64), *[c ^ (np.uint64(1) << rng.integers(0, 64, 40, np.uint64)) for c in rng.integers(0, 2**64, 5, np.uint64)]]))
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 3).tolist():
            old, new = sorted((group[i], group[j]), reverse=True)
            group = [new if g == old else g for g in group]
    assert simhash.tree_links(prints, 3).tolist() == group


def test_copies_form_a_group_and_one_stays(docs, empty):
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert [found[i].component_id for i in (0, 1, 2)] == [0, 0, 0]
    assert [found[i].component_id for i in (3, 4, 5)] == [3, 3, 3] and found[3].fingerprint == "0" * 16
    kept = simhash.one_document_of_each_group(docs.union(docs))
    assert kept.columns == docs.columns and {0, 3, 6} <= {r.doc_id for r in kept.collect()}
    assert kept.where("doc_id in (0, 1, 2)").count() == 1
    assert simhash.one_document_of_each_group(empty).count() == 0


def test_token_files_return_every_id(spark, docs, empty, scratch):
    from tokenizers import Tokenizer

    file = token_files.default_tokenizer_file()
    tokenizer = Tokenizer.from_file(file)
    rows = docs.union(spark.createDataFrame([(-5, "It's <|endoftext|> É, é don't!! 12.5 x.", "", "", "")], SCHEMA))
    path = os.path.join(scratch, "tokens")
    token_files.write_token_files(rows, path, file)
    start = 0
    read = sorted(token_files.read_token_files(spark, path).collect())
    for row, source in zip(read, sorted(rows.collect()), strict=True):
        expected = [*tokenizer.encode(source.text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens) == (source.doc_id, start, len(expected))
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        start += len(expected)
    assert token_files.token_digests(empty, file).count() == 0


def test_values_of_every_length_round_trip():
    values = np.array([0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for n in range(len(values) + 1):
        assert token_files.decode_ranks(*token_files.encode_ranks(values[:n]), n).tolist() == values[:n].tolist()


def test_held_out_documents_get_their_language(spark, docs, empty):
    endings = {"aa": ("ing", "the", "ow"), "bb": ("ung", "sch", "ei")}
    rng = random.Random(5)
    made = [(i, " ".join(rng.choice("bdfgkl") + rng.choice(endings[lang]) + rng.choice(endings[lang]) for _ in range(12)), lang, "s", "") for i in range(200) for lang in [rng.choice(["aa", "bb"])]]
    found = language.identify_languages(spark.createDataFrame(made, SCHEMA).withColumnRenamed("_language", "other"))
    wrong = found.where(language.held_out(F.col("doc_id")) & (F.col("_language.lang_pred") != F.col("lang")))
    assert wrong.count() == 0
    plain = docs.drop("_language")
    assert {r.doc_id for r in plain.exceptAll(language.documents_with_language(plain)).collect()} >= {3, 4, 5, 11}
    assert language.documents_with_language(empty.drop("_language")).count() == 0


def test_edited_passages_are_found_and_clean_texts_are_not(spark, docs, empty):
    items = [(i, prose(100 + i, 25)) for i in range(40)]
    rng, rows = random.Random(9), []
    for i, item in items:
        words = item.split()
        for _ in range(3):
            words[rng.randrange(len(words))] = "changed"
        del words[10]
        rows.append((i, prose(200 + i, 80) + " " + " ".join(words).upper() + ". " + prose(300 + i, 60), "", "", ""))
    benchmark = spark.createDataFrame([*items, (98, None), (99, "too short")], "item_id bigint, text string")
    found = decontaminate.benchmark_passages(spark.createDataFrame(rows, SCHEMA), benchmark).select("doc_id", F.inline("_passages")).collect()
    assert all(r.doc_id == r.item_id for r in found) and len(found) >= 38
    assert decontaminate.documents_without_passages(docs, benchmark).count() == docs.count()
    assert decontaminate.documents_without_passages(docs, benchmark.limit(0)).columns == docs.columns
    assert decontaminate.documents_without_passages(empty, benchmark).count() == 0


def test_a_text_does_not_hold_what_the_next_one_begins_with():
    item = prose(100, 25)
    for before in ("", "one ", prose(7, 3) + " "):
        texts = [prose(5, 60), before + item + " " + prose(6, 60), prose(8, 60), None, item]
        found = decontaminate.PassageIndex([(1, item)]).search(texts)
        assert [len(f) for f in found] == [0, 1, 0, 0, 1]
        assert found[1][0]["last_word"] == len(before.split()) + 24


def test_short_items_and_scripts_without_spaces_are_searched():
    chinese, thai = "河水从高山上流下来经过三个村庄最后进入大海", "แม่น้ำไหลลงมาจากภูเขาสูง"
    items = [(1, chinese), (2, thai), (3, "Ban kon"), (4, "lirim"), (5, "!?"), (6, "ban, kon")]
    texts = ["天气很好。" + chinese.replace("三", "五") + "，我们回家。", "ก่อน" + thai + "หลัง", "x ban kon ban kon", "ban", "kon LIRIM.", "天气很好"]
    for own in (items, items[2:]):
        found = [sorted((f["item_id"], f["edits"], f["last_word"]) for f in text) for text in decontaminate.PassageIndex(own).search(texts)]
        assert found[2:] == [[(3, 0, 2), (6, 0, 2)], [], [(4, 0, 1)], []]
        assert [[f[:2] for f in text] for text in found[:2]] == ([[(1, 1)], [(2, 0)]] if own is items else [[], []])


def edited(words: list[str], edits: int, rng: random.Random) -> list[str]:
    """``words`` with that many words inserted, deleted or replaced at places spread over them."""
    words = list(words)
    for at in sorted(rng.sample(range(len(words)), edits), reverse=True):
        removed, added = rng.choice([(0, 1), (1, 0), (1, 1)])
        words[at : at + removed] = [f"new{at}"] * added
    return words


@pytest.mark.parametrize("length", [5, 10, 25, 50, 250])
def test_items_with_as_many_edits_as_allowed_are_found(length):
    rng = random.Random(length)
    items = [[rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(length)] for _ in range(60)]
    texts = [" ".join([prose(i, 30), *edited(item, length // 5, rng), prose(i + 100, 30)]) for i, item in enumerate(items)]
    found = decontaminate.PassageIndex(list(enumerate(map(" ".join, items)))).search(texts)
    assert all(f["item_id"] == i and f["edits"] <= length // 5 for i, own in enumerate(found) for f in own)
    assert sum(map(bool, found)) >= 0.95 * len(items)


def test_a_very_long_item_is_found_whole_only_and_one_short_item_adds_few_windows():
    long, items = prose(11, 20_000).split(), [(i, prose(i, 25)) for i in range(20, 40)]
    index = decontaminate.PassageIndex([(1, " ".join(long)), (2, "ban kon lin mun ten"), *items])
    assert index.factors.nbytes + sum(may_start.nbytes for *_, may_start in index.runs) < 50_000_000
    half = " ".join(long[:9_000])
    text = " ".join(["x"] * 50 + long[:7_000] + long[7_100:] + ["y"])
    assert [[(f["item_id"], f["edits"], f["last_word"]) for f in own if f["item_id"] == 1] for own in index.search([half, text])] == [[], [(1, 100, 19_949)]]


def test_blocks_of_items_find_what_one_block_finds(spark, docs, monkeypatch):
    benchmark = spark.createDataFrame([(1, prose(1, 200)), (2, prose(2, 60)), (3, "one"), (4, None), (5, "nowhere at all")], "item_id int, text string")
    found = lambda: sorted((r.doc_id, sorted(p.item_id for p in r._passages)) for r in decontaminate.benchmark_passages(docs, benchmark).collect())
    expected = found()
    assert {i for _, own in expected for i in own} == {1, 2, 3}
    monkeypatch.setattr(decontaminate, "BLOCK_ITEMS", 1)
    assert found() == expected


def test_closest_stretch_is_the_edit_distance_to_any_part():
    rng = random.Random(4)
    for _ in range(200):
        item, words = ([rng.randrange(1, 5) for _ in range(n)] for n in (rng.randrange(1, 9), rng.randrange(0, 20)))
        row = [0] * (len(words) + 1)
        for i, a in enumerate(item, 1):
            before, row = row, [i]
            for j, b in enumerate(words, 1):
                row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (a != b)))
        assert decontaminate.closest_stretch(np.array(item), np.array(words, int))[0] == min(row)


def test_personal_data_of_fixed_form(spark, docs, empty):
    text = "a.b@c.d_x@y.zz é 1.2.3.4.5 300.1.1.1 é 4111 1111 1111 1111 +1 (743) 555-3824 +12 @ x@y"
    rows = spark.createDataFrame([(1, text, "", "", ""), (2, None, "", "", "")], SCHEMA)
    found = {r.doc_id: [(personal_data.KINDS[s.kind], text[s.start : s.end]) for s in r.spans] for r in personal_data.personal_data(rows).collect()}
    assert found[1] == [("email", "a.b@c.d"), ("email", "_x@y.zz"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (743) 555-3824 ".strip())]
    assert found[2] == [] and personal_data.personal_data(empty).count() == 0
    assert personal_data.personal_data(docs).count() == docs.count()


def test_labelers_that_agree_outvote_one_that_does_not():
    votes, counts = np.array([26, 13, 22, 17]), np.array([50.0, 50.0, 3.0, 3.0])
    chance = personal_data.vote_probabilities(votes, counts)
    assert chance[0] > 0.9 > 0.1 > chance[1]


def test_only_the_first_of_repeated_passages_stays(docs, empty):
    survey, changed = repeated_passages.remove_repeated_passages(docs.union(docs.limit(1)))
    got = {r.id: r.kept for r in changed.collect() if r.n_removed}
    seen, expected = set(), {}
    for row in sorted(docs.collect()):
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            passage = tuple(words[i : i + 20])
            if passage in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(passage)
        if any(gone):
            expected[row.doc_id] = " ".join(w for w, g in zip(words, gone) if not g)
    assert got == expected and survey.count() == docs.count() + 1
    survey, changed = repeated_passages.remove_repeated_passages(empty)
    assert survey.count() == changed.count() == 0


def test_a_line_between_many_different_neighbours_is_spread(spark):
    """Passages around one common line are dealt by themselves, and those that recur are still found."""
    line = prose(50, 12)
    texts = [f"{prose(1000 + i % 290, 15)} {line} {prose(2000 + i % 290, 15)}" for i in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    _, changed = repeated_passages.remove_repeated_passages(df)
    assert {r.id: r.kept for r in changed.collect() if r.n_removed} == {i: "" for i in range(290, 300)}
    plan = changed._jdf.queryExecution().toString()
    assert "FlatMapGroups" not in plan and "hashpartitioning(high" in plan


def test_winnowing_chooses_the_rightmost_smallest_hash_of_each_window(spark, docs):
    prints = docs.select("doc_id", "text", winnowing.fingerprint(F.col("text")).alias("p"))
    rows = {r.doc_id: r for r in prints.select("*", winnowing.positions(F.col("p")).alias("at"), winnowing.hashes(F.col("p")).alias("h")).collect()}
    words = (rows[0].text or "").split()
    runs = spark.createDataFrame([(i, *words[i : i + 4]) for i in range(len(words) - 3)], "i int, a string, b string, c string, d string")
    hashed = [r[0] >> 30 for r in runs.orderBy("i").select(F.xxhash64("a", "b", "c", "d")).collect()]
    chosen = sorted({min(range(i, i + 8), key=lambda k: (hashed[k], -k)) for i in range(len(hashed) - 7)})
    assert rows[0].at == chosen and rows[0].h == rows[1].h != rows[7].h
    assert rows[3].h == rows[4].h == rows[5].h and len(rows[3].h) == 1


def test_the_longest_rule_decides_and_others_are_learned(spark):
    urls = ["HTTP://A.Example.ORG/es/1?q", "https://example.org/en/12", "http://notexample.org/x", "http://x.com/de/a#b", "http://x.com/fr/", "http://com", None, "no address", "http://x.net/de/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = [tuple(r)[2:] for r in url_filter.judge_pages(pages).orderBy("page_id").collect()]
    assert found[:5] == [("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"), ("notexample.org", "/x", "org/", "allow"), ("x.com", "/de/a", "com/de/", "block"), ("x.com", "/fr/", "com/fr/", "allow")]
    assert [f[:3] for f in found[5:]] == [("com", "", None), ("", "", None), ("", "", None), ("x.net", "/de/a", None)]
    assert found[8][3] == "block" and url_filter.judge_pages(pages.limit(0)).count() == 0
