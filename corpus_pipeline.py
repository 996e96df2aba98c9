"""Training corpus from a table of documents: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, folder)`` and returns a table, which is written as
Parquet and read again as the next stage's ``docs``.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelrank.llm import decontaminate, line_quality, mixture, near_duplicates, token_files
from reelrank.session import work_folder

END_ID = 2


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return line_quality.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.keep_one(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixture.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the token files and returns where each document lies in them."""
    files = work_folder(spark, "token-files")
    token_files.write(docs, files, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), END_ID)
    return token_files.index(spark, files)


STAGES = [
    ("quality rules", drop_poor),
    ("near-duplicates", drop_copies),
    ("benchmark decontamination", drop_leaks),
    ("source mixture", mix_sources),
    ("token files", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = work_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
