"""From raw documents to token files: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. All but the last
return the columns of ``docs``. Every stage's rows are written before the next begins,
so a lost executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.llm.decontaminate import documents_without_passages
from friendgraph.llm.language import documents_with_language
from friendgraph.llm.mixing import mix_sources
from friendgraph.llm.simhash import one_document_of_each_group
from friendgraph.llm.token_files import default_tokenizer_file, token_digests
from friendgraph.session import materialize
from friendgraph.sources.tables import load_table


def recognised_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognised language."""
    return documents_with_language(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return one_document_of_each_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return documents_without_passages(docs, load_table(spark, tables_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Interleave the sources, repeating documents of small ones until all have their target share.

    Rows are in the order of the mixture, which the written files keep.
    """
    return mix_sources(docs).orderBy("mix_position").select(*docs.columns)


def token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token files and return each document's place and checksum in them.

    ``docs`` is read from Parquet files, and the token files keep the order of its rows there.
    """
    # File names are numbered in order; beyond 99,999 the numbers grow longer.
    name = F.col("_metadata.file_name")
    place = F.struct(F.length(name).alias("length"), name.alias("name"), F.col("_metadata.row_index").alias("row"))
    return token_digests(docs.withColumn("_place", place), default_tokenizer_file(), order_col="_place")


STAGES = [
    ("language identification", recognised_language),
    ("near-duplicate removal", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("token files", token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
