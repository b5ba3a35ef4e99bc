"""Allow or block web pages by their address.

Rules decide where they apply. For all other pages a logistic regression decides, on
hashed character runs of host and path. It learns from the pages that the rules judge.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.sources.tables import load_table

ALLOW, BLOCK = "allow", "block"
# Labelled pages that the classifier learns from, about, and part of these that either verdict has at least.
SAMPLE_PAGES = 20_000
LEAST_PART = 0.1
FEATURES = 1 << 15
RUN_LENGTHS = (3, 4, 5)


class Rule(NamedTuple):
    """A verdict on a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both are empty if it is null or has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Struct of ``name`` and ``verdict`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def address_runs(host: Column, path: Column) -> Column:
    """Character runs of host and path, each marked with where it is from."""

    def runs(mark: str, text: Column, length: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - length + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), text.substr(i, F.lit(length))))

    ended = lambda text: F.concat(F.lit("^"), text, F.lit("$"))
    return F.concat(*[runs(mark, ended(text), n) for mark, text in (("h", host), ("p", path)) for n in RUN_LENGTHS])


def judge_pages(pages: DataFrame, url_col: str = "url", rules: tuple[Rule, ...] = RULES, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """All columns of ``pages`` with ``_host``, ``_path``, ``_rule`` and ``_verdict``, which replace columns of these names.

    ``_rule`` names the longest rule that fits, else it is null and the classifier
    decides. If the rules judge no pages, or all alike, that verdict (or allow) holds
    for the others. Null addresses are judged by their empty host and path.
    """
    host, path = host_and_path(F.col(url_col))
    # Whole rows travel in one column, so that none of theirs can be taken for one of the classifier's.
    row = F.struct(*[pages[c] for c in pages.columns if c.lower() not in ("_host", "_path", "_rule", "_verdict")])
    split = pages.select(row.alias("row"), host.alias("_host"), path.alias("_path"))
    ruled = split.withColumn("_match", matching_rule(F.col("_host"), F.col("_path"), rules))

    labelled = ruled.where("_match is not null").select("_host", "_path", (F.col("_match.verdict") == ALLOW).cast("double").alias("label"))
    seen = {r.label: r.n for r in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    verdict = F.lit(BLOCK if list(seen) == [0.0] else ALLOW)
    if len(seen) == 2:
        hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_runs", outputCol="_features")
        features = lambda df: hashing.transform(df.withColumn("_runs", address_runs(F.col("_host"), F.col("_path"))))
        # Pages are drawn one by one, as few addresses can make up most of them.
        part = {label: max(n / sum(seen.values()), LEAST_PART) for label, n in seen.items()}
        sample = labelled.sampleBy("label", {label: min(1.0, sample_pages * part[label] / n) for label, n in seen.items()}, seed=1)
        model = LogisticRegression(featuresCol="_features", probabilityCol="_chance", predictionCol="_predicted", rawPredictionCol="_raw", maxIter=25, regParam=0.01).fit(features(sample))
        ruled = model.transform(features(ruled))
        verdict = F.when(vector_to_array("_chance")[1] >= 0.5, ALLOW).otherwise(BLOCK)
    return ruled.select(
        "row.*", "_host", "_path", F.col("_match.name").alias("_rule"), F.coalesce("_match.verdict", verdict).alias("_verdict")
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    judged = judge_pages(load_table(spark, tables_dir, "pages").select("page_id", "url"))
    return judged.selectExpr("page_id", "_host as host", "_path as path", "_rule as rule", "_verdict as verdict")
