"""Preparation of a text corpus for language-model training, in stages.

Each stage takes the documents that the one before it kept. Between stages they
are written as Parquet to the shared folder of ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharelens.llm import decontaminate, jaccard_join, language_id, mixing, queries, suffix_dedup
from sharelens.llm.rows import staged


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach.

    Texts without letters go, and those whose likeliest language has a probability below 0.3.
    """
    return language_id.with_known_language(docs, language_id.fit_languages(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of the lowest id of each group of near-duplicates."""
    return jaccard_join.one_of_each(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without strings of 400 bytes that repeat; those with no text left go."""
    return suffix_dedup.without_repeated_strings(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents repeated to meet the weights of their sources."""
    sized = docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(queries.WORD)), F.lit(0)).cast("long"))
    return mixing.mixed_texts(mixing.mix_sources(sized, queries.source_weights(docs)))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("repeated_strings", without_repeats),
    ("benchmark", without_benchmark),
    ("mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
