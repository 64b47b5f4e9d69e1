"""Corpus jobs: each applies one operator to a whole table below ``tables_dir``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import near_duplicates as near
from tallyspark.llm import (disclosure, line_quality, packing, phrase_index, repeated_text, set_join, sharding,
                            target_likeness, token_counts, url_filter, whitening)

# Labelled documents from which the trusted n-gram shares are counted, at most.
TRUSTED_DOCUMENTS = 50_000


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by a similarity of 0.8 or more over four-word shingles."""
    return near.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4, percent=80)


def trusted_texts(spark: SparkSession, tables_dir: str, docs: DataFrame, limit: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """Up to ``limit`` of the documents labelled as good, picked by their id's hash.

    The limit bounds what is sent to the executors, which is the ids alone; the
    texts stay where they are read.
    """
    good = _table(spark, tables_dir, "labels").where("quality = 1 AND doc_id IS NOT NULL").select("doc_id")
    return docs.join(F.broadcast(good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)), "doc_id", "left_semi")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and the verdict on every document, against the documents labelled as good."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return target_likeness.judge_documents(docs, trusted_texts(spark, tables_dir, docs)).drop("text")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats 13-word runs of benchmark items."""
    found = phrase_index.benchmark_overlap(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 1,024 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in eight equal shards, and its shard once there are nine."""
    placed = sharding.shard_documents(_table(spark, tables_dir, "documents"), [1.0] * 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def line_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learnt from labelled documents outside the held-out fifth."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = line_quality.learn_line_model(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return (line_quality.score_documents(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of unigram pieces of every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).drop("text")


URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
             "net/fr/": "block"}
UNWANTED_SITE_WORDS = r"(^|-)(ads|bets?|betting|casino|loans?|pills|poker|porn|viagra|xxx)(-|$)"


def unwanted_sites(pages: DataFrame) -> DataFrame:
    """The hosts of the pages that name an unwanted trade in one of their labels."""
    host, _ = url_filter.url_parts(F.col("url"))
    return (pages.select(host.alias("key")).distinct()
            .where(F.exists(F.split("key", "\\."), lambda label: label.rlike(UNWANTED_SITE_WORDS))))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url may be used, by rule or by the list of unwanted sites."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES, unwanted_sites(pages))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data of every document, and the terms that reveal it."""
    found = disclosure.with_disclosures(_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [count(kind) for kind in disclosure.PATTERNS]
    base = F.filter("spans", lambda x: x["kind"] != "term")
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are cut out."""
    return repeated_text.remove_repeats(_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's place on the 16 leading components of all distinct embeddings, one row per component."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors, components=16)
    explained = F.array(*[F.lit(x) for x in model.explained]) if model else F.array().cast("array<double>")
    rows = whitening.whiten_vectors(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("bigint").alias("n"),
                       "deviation", "whitened", explained[F.col("at")].alias("explained"),
                       F.lit(model.identity_error if model else 0.0).alias("identity_error"))


def similar_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by a similarity of 0.8 or more over five-word shingles."""
    return set_join.join_similar_sets(_table(spark, tables_dir, "documents"), shingle_words=5, percent=80)
