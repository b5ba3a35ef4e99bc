"""Clashing column names, very uneven classes and many sources. All rows are made up for the tests."""

from __future__ import annotations

import time
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from friendgraph.llm import language, mixing, url_filter
from friendgraph.session import materialize

ENGLISH, GERMAN = "the house and the garden are near the old river", "das haus und der garten sind nahe am alten fluss"


def test_columns_with_internal_names_pass_all_filtering_stages(spark):
    names = ["weight", "cycle", "slots", "n_docs", "_source", "_part", "row", "end", "_language", "_passages", "mix_position"]
    docs = spark.range(40).select(
        F.col("id").alias("doc_id"),
        F.expr(f"concat_ws(' ', '{ENGLISH}', transform(sequence(1, 60), i -> left(sha2(cast(id * 99 + i as string), 256), 6)))").alias("text"),
        F.lit("en").alias("lang"),
        F.when(F.col("id") < 30, "a").otherwise("b").alias("source"),
        F.lit(0).cast("bigint").alias("n_chars"),
        *[(F.col("id") + i).alias(name) for i, name in enumerate(names)],
    )
    benchmark = spark.createDataFrame([(1, "a passage that no document of this table holds at all")], "item_id bigint, text string")
    folder = materialize(benchmark, "benchmark").inputFiles()[0].rsplit("/", 2)[0]
    benchmark.write.mode("overwrite").parquet(f"{folder}/benchmark.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = materialize(stage(spark, left, folder), "stage")
        kept = [c for c in docs.columns if c != "mix_position" or name != "source mixing"]
        assert {tuple(r) for r in left.select(kept).collect()} == {tuple(r) for r in docs.select(kept).collect()}, name
        assert left.columns == docs.columns
    pages = docs.selectExpr("concat('http://x.org/', doc_id) as url", "1 as _match", "2 as _raw", "3 as _host", "4 as row")
    judged = url_filter.judge_pages(pages).first()
    assert (judged["_match"], judged["_raw"], judged["_host"], judged["row"]) == (1, 2, "x.org", 4)


def test_few_addresses_on_most_pages_still_train_the_classifier(spark):
    urls = ["http://a.com/fr/x"] * 3000 + ["http://b.com/de/y"] * 20 + ["http://c.net/fr/x", "http://c.net/de/y"]
    judged = url_filter.judge_pages(spark.createDataFrame([(u,) for u in urls], "url string"), sample_pages=200)
    found = Counter((r.url, r["_verdict"]) for r in judged.collect())
    assert found == Counter({(urls[0], "allow"): 3000, (urls[3000], "block"): 20, (urls[-2], "allow"): 1, (urls[-1], "block"): 1})


def test_a_rare_language_is_learned_from_a_small_sample(spark):
    rows = [(i, f"{ENGLISH} {i}", "en") for i in range(20_000)] + [(i, f"{GERMAN} {i}", "de") for i in range(20_000, 20_040)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), sample_docs=500)
    assert model.languages == ["de", "en"]


def test_thousands_of_sources_are_mixed_in_reasonable_time(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "cast(pow(id, 0.96) % 2500 as int) as source")
    start = time.monotonic()
    mixed = mixing.mix_sources(docs).select("doc_id", "mix_epoch", "mix_position").collect()
    assert time.monotonic() - start < 90
    assert Counter(r.doc_id for r in mixed if r.mix_epoch == 0) == Counter(range(20_000))
    assert len({r.mix_position for r in mixed}) == len(mixed)


def test_tiny_sources_end_and_large_weights_keep_their_shares(spark):
    docs = spark.range(20_001).selectExpr("id as doc_id", "if(id = 0, 'tiny', 'large') as source")
    assert mixing.mix_sources(docs).where("doc_id = 0").count() == mixing.MOST_EPOCHS
    weights = spark.createDataFrame([("tiny", 30_000_000), ("large", 10_000_000)], "source string, weight bigint")
    first = mixing.mix_sources(docs.limit(3000), weights).where("mix_position < 4000").groupBy("source").count().collect()
    assert {r.source: r["count"] for r in first} == {"tiny": 3000, "large": 1000}
