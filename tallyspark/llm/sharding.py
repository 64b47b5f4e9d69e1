"""Weighted rendezvous hashing: which shard a record belongs to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.numbering import number_rows


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard of a key, among shards 0 to len(weights) - 1 with the given positive weights.

    Every shard draws a number from the key's hash, and the smallest wins.  A
    shard's draw does not depend on the others: a new shard takes records only
    for itself, and a removed one gives up only its own.  A shard of twice
    the weight gets twice the records.  All NULL keys share one shard.
    """
    def draw(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 11)
        return F.struct((-F.log((bits + 0.5) / 2.0 ** 53) / weight).alias("draw"), F.lit(shard).alias("shard"))

    draws = [draw(shard, weight) for shard, weight in enumerate(weights)]
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def shard_documents(docs: DataFrame, weights: Sequence[float], more: Sequence[float] = (1.0,)) -> DataFrame:
    """Place every document in a shard and number the documents of each shard.

    Takes (doc_id, text, ...).  Returns doc_id, size (UTF-8 bytes of the text
    plus 1; 1 for NULL), text_crc32 (0 for NULL and empty texts), shard, slot
    (0, 1, ... within the shard) and grown_shard, the shard once shards of the
    weights ``more`` are added.  Only the doc_id decides on the shard, so
    repeated doc_ids stay together.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                         F.crc32(text).alias("text_crc32"), rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
                         rendezvous_shard(F.col("doc_id"), [*weights, *more]).alias("grown_shard"))
    return number_rows(placed, "shard", ["doc_id", "text_crc32", "size"], "slot")
