"""Ready-made corpus jobs of ``(spark, tables_dir)``.

``tables_dir`` holds ``documents``, ``pages``, ``benchmark`` and ``labels`` as Parquet.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharelens.llm import chunk_dedup, decontaminate, jaccard_join, language_id, main_text, mixing, suffix_dedup, token_counts, toxicity, warc
from sharelens.llm.rows import join_counted, labelled_sample, staged
from sharelens.session import shared_dir

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What chunk deduplication leaves of every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return chunk_dedup.remove_repeated_passages(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that repeat."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 5, 2, 1 and so on for the sources by code point, null last."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(by_name) % 3
    return docs.select("source").distinct().select(
        "source", F.when(place == 1, 5.0).when(place == 2, 2.0).otherwise(1.0).alias("weight")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document in a mix of 150% of the corpus, at most two epochs a source."""
    docs = _table(spark, tables_dir, "documents")
    sized = staged(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    ))
    return mixing.mix_sources(sized, source_weights(sized)).select("doc_id", "size", "source_size", "target", "taken", "source")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of near-duplicates of every document."""
    return jaccard_join.similar_documents(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, and how much of it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return decontaminate.benchmark_leaks(docs, _table(spark, tables_dir, "benchmark")).select("doc_id", "item_id", "score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document by a network that has not seen a third of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    net = language_id.fit_languages(docs.where(~held_out))
    told = docs.select("doc_id", held_out.alias("held_out"), language_id.language_of(net, "text").alias("told"))
    return told.select("doc_id", "held_out", F.col("told.lang").alias("lang_pred"), "told.score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model that has not seen the labels of a fifth of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = _table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "toxic")
    # Labels are chosen by id, so that only the texts of chosen ones are fetched.
    known = docs.where("text is not null").select("doc_id").join(labels, "doc_id")
    chosen = staged(labelled_sample(known, "doc_id", "toxic", toxicity.PER_LABEL))
    model = toxicity.fit_toxicity(join_counted(docs, chosen, "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", main_text.extract_main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def section_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document, in the vocabulary that ``TOKENIZER_DIR`` holds."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts.count_section_tokens(_table(spark, tables_dir, "documents"), ranks)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What web archives of all pages hold, read back from their bundles."""
    pages = _table(spark, tables_dir, "pages")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    index = warc.write_archive(pages, shared_dir(spark, "warc"), date)
    return warc.read_archive(index).select(
        F.col("record").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
