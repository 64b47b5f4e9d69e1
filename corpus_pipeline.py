"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, tables_dir) and works on all documents that the
stage before it kept.  All but the last return documents with their columns;
the last returns token pieces with their place in training sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import disclosure, jobs, near_duplicates, packing, phrase_index, target_likeness
from tallyspark.session import shared_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; NULL and empty texts are among them."""
    judged = target_likeness.judge_documents(docs, jobs.trusted_texts(spark, tables_dir, docs))
    return judged.where("kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest doc_id of every group of near duplicates.

    Rows without doc_id stay; rows that repeat a doc_id are one document and stay or go together.
    """
    groups = near_duplicates.near_duplicates(docs, shingle_words=5, percent=80)
    return docs.join(groups.where("NOT kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which 5% or more repeats benchmark texts.  The text alone decides."""
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = phrase_index.benchmark_overlap(texts, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    keys = found.where("contaminated").select(F.col("doc_id").alias("_text_key")).distinct()
    return docs.join(keys, F.xxhash64("text") == F.col("_text_key"), "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and the terms that reveal it; every document stays."""
    hidden = disclosure.sanitise_texts(docs)
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else hidden


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut and pack all documents into sequences of 1,024 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark copies", drop_benchmark_copies),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared folder and read again."""
    folder = shared_path(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
