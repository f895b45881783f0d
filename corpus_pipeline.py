"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept, and all but the last
return them with their own columns. Stages are written as Parquet in the shared
folder and read again, so a failure never repeats a stage that is done. Null and
empty texts are kept until the last stage, where they are an end token each; rows
without doc_id go with the near duplicates.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ltvcurves.llm.decontaminate import find_leaks
from ltvcurves.llm.near_duplicates import group_near_duplicates
from ltvcurves.llm.packing import pack_documents
from ltvcurves.llm.quality import keep_good
from ltvcurves.llm.substring_dedup import remove_repeats
from ltvcurves.session import run_dir


def keep_columns(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply an operator that adds columns, with the documents' own columns out of the way of their names."""
    names = [c if c in ("doc_id", "text") else f"own_{i}" for i, c in enumerate(docs.columns)]
    return operator(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality scorer judges noisy or abusive."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return keep_columns(docs, lambda frame: keep_good(frame, labels))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates (five-word shingles, similarity 0.8)."""
    groups = group_near_duplicates(docs, 5, 80)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 13 or more words that an earlier document holds; documents that are nothing else go."""
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    left = keep_columns(docs, lambda frame: remove_repeats(frame).where("n_removed = 0 or n_removed < n_words").withColumn("text", text))
    return left.withColumn("n_chars", F.length("text").cast("long"))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of 4096 ids, as pieces of documents."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
