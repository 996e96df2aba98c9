"""Corpus jobs over a folder of tables: ``(spark, folder) -> DataFrame`` for each operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import decontaminate, licenses, line_quality, main_text, mixture, near_duplicates, pii, secret_scan, token_files, toxicity
from reelrank.session import work_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    out = line_quality.judge(_table(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return out.select(*first, "n_repeated_lines", "left_share")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    drawn = mixture.draw(_table(spark, folder, "documents"))
    return drawn.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "copies")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-duplicates of every document, on three-word shingles at 85 percent."""
    found = near_duplicates.linked_components(_table(spark, folder, "documents"), shingle=3, percent=85)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents, then read back where each document lies."""
    files = work_folder(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write(_table(spark, folder, "documents"), files, tokenizer, end_id=2)
    return token_files.index(spark, files)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from the labels learned from."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    units = toxicity.lexicon(documents, _table(spark, folder, "labels").where(~held_out))
    return toxicity.score(documents, units).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = licenses.scan(_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"), F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return decontaminate.leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    found = pii.find(_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, pii.PATTERNS), F.sha2(pii.joined(F.col("fixed")), 256).alias("base_sha256"),
                        pii.joined(F.col("spans")).alias("spans"))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    documents = _table(spark, folder, "documents")
    found = secret_scan.scan(documents, secret_scan.train(documents))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_start = F.array_sort(F.transform(F.concat("known", "learned"), lambda s, i: F.struct(
        s["start"].alias("start"), i.alias("i"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select("doc_id", *(count(k) for k, *_ in secret_scan.FORMATS),
                        F.sha2(pii.joined(F.col("known")), 256).alias("base_sha256"), pii.joined(by_start).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
