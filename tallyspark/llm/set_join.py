"""Similarity join of word-sequence sets: shared partitions of the shingle domain give the candidates."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.components import connected_components
from tallyspark.llm.near_duplicates import set_keys, shingle_sets
from tallyspark.llm.storage import stored
from tallyspark.llm.words import mix, slices

# Up to so many differing shingles, subsets of the parts are enumerated; beyond, the parts themselves.
ENUMERATED = 2
CHOSEN_PARTS = 2
COUNT_BITS = 8
# A holder is first compared with the smallest one if they share one in CLOSE of its signatures.
CLOSE = 5


@cache
def size_bands(percent: int, largest: int) -> np.ndarray:
    """The last size of each band; similar sets lie in the same band or in neighbouring ones."""
    ends = [1]
    while ends[-1] < largest * 100 // percent + 1:
        ends.append((ends[-1] + 1) * 100 // percent)
    return np.array(ends)


@cache
def part_subsets(end: int, percent: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of parts for sets of up to ``end`` shingles, and the two parts of each enumerated subset (one: twice itself).

    With k differing shingles at most k parts differ.  Few parts are taken two at
    a time, k + 2 in all.  Otherwise there are a quarter more parts than k + 1, so
    that the poorest can be left out.
    """
    k = 2 * end * (100 - percent) // (100 + percent)
    if k == 0:
        return 1, np.zeros(1, int), np.zeros(1, int)
    if k <= ENUMERATED:
        pairs = np.array(list(combinations(range(k + CHOSEN_PARTS), CHOSEN_PARTS)))
        return k + CHOSEN_PARTS, pairs[:, 0], pairs[:, 1]
    n = k + 1 + k // 4
    return n, np.arange(n), np.arange(n)


def set_signatures(shingles: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of all sets: row and value.  Two sets that are similar enough share one of them at least.

    Every set joins those of its own band and, apart from them, the next band.
    Signatures are ranked by the number of shingles they stand for.  Similar sets
    differ in k parts at most, so the richest k + 1 (or all but as many as
    certainly agree, less one) are enough: the richest that both share is among
    them.  This leaves out nearly all empty parts, which unlike sets have in common.
    """
    sizes = np.diff(offsets)
    bands = size_bands(percent, int(sizes.max(initial=1)))
    own = np.searchsorted(bands, sizes)
    mixed, high = mix(shingles), shingles >> np.uint64(32)
    found = []
    for band in np.unique(np.concatenate([own[sizes > 0], own[sizes > 0] + 1])).tolist():
        rows = np.flatnonzero((sizes > 0) & ((own == band) | (own == band - 1)))
        size, end = sizes[rows], int(bands[band])
        n, first, second = part_subsets(end, percent)
        flat = np.repeat(offsets[:-1][rows] - np.cumsum(size) + size, size) + np.arange(size.sum())
        part = np.repeat(np.arange(len(rows)) * n, size) + ((high[flat] * np.uint64(n)) >> np.uint64(32)).astype(np.int64)
        sums = np.zeros(len(rows) * n, np.uint64)
        np.add.at(sums, part, mixed[flat])
        counts = np.bincount(part, minlength=len(sums)).reshape(-1, n)
        sums = sums.reshape(-1, n)
        pair = first != second
        names = mix(np.arange(len(first), dtype=np.uint64) + np.uint64(band << 32))
        values = mix((sums[:, first] + sums[:, second] * pair.astype(np.uint64)) ^ names)
        rich = np.minimum(counts[:, first] + counts[:, second] * pair, (1 << COUNT_BITS) - 1).astype(np.uint64)
        ranked = np.sort(~(rich << np.uint64(64 - COUNT_BITS) | values >> np.uint64(COUNT_BITS)), axis=1)
        differ = (100 - percent) * (size + np.minimum(end, size * 100 // percent)) // (100 + percent)
        agree = n - differ if not pair.any() else (n - differ) * (n - differ - 1) // 2
        row, rank = np.nonzero(np.arange(len(first)) <= (len(first) - agree)[:, None])
        found.append((rows[row], ranked[row, rank]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _signed_sets(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Per row its doc_id, set size, set key and signatures (both NULL without words)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, offsets = shingle_sets(batch.column("text"), shingle_words)
            counts = np.diff(offsets)
            keys = np.zeros((len(counts), 2), np.uint64)
            if len(shingles):
                keys[counts > 0] = set_keys(shingles, offsets[:-1][counts > 0])
            row, values = set_signatures(shingles, offsets, percent)
            order = np.argsort(row, kind="stable")
            at = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(counts)))])
            lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values[order].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array([k.tobytes() for k in keys], pa.binary(), mask=counts == 0), lists],
                ["doc_id", "n_shingles", "set_key", "signatures"])

    return (docs.select(F.col("doc_id").cast("bigint"), "text")
            .mapInArrow(sign, "doc_id bigint, n_shingles bigint, set_key binary, signatures array<bigint>"))


def _shingles_of(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """(vertex, shingles): the whole sets of the wanted vertices."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, offsets = shingle_sets(batch.column("text"), shingle_words)
            sets = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("vertex"), sets], ["vertex", "shingles"])

    return (docs.select(F.col("doc_id").cast("bigint").alias("vertex"), "text").join(wanted, "vertex", "left_semi")
            .mapInArrow(read, "vertex bigint, shingles array<bigint>"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(sets.select(F.col("vertex").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("vertex").alias("b"), F.col("shingles").alias("set_b")), "b")
            .where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b").distinct())


def join_similar_sets(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word sequences have a Jaccard similarity of ``percent`` or more.

    Takes (doc_id, text, ...) and returns one row per input row: doc_id,
    n_shingles and component_id, the smallest doc_id reachable over links.

    1. Rows with equal sets become one vertex, named by their smallest doc_id.
    2. Every vertex gets signatures from parts of the shingle domain, one of which
       each similar vertex shares.
    3. The holders of a signature are compared with its smallest vertex if they
       share more signatures with it, so pairs grow with the holders.  Where a
       signature still joins several groups, its holders are compared across these
       groups if their rarest shingles allow a link.
    4. Only links that the whole sets confirm count.

    A text without words has no set and is a group of its own, as is a row
    without doc_id, whose component_id is NULL.  Texts that share their smallest
    doc_id, which takes a repeated doc_id, count as one document.
    """
    signed = stored(_signed_sets(docs, shingle_words, percent))
    vertices = stored(signed.where("set_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("vertex")))
    holders = (signed.join(vertices.withColumnRenamed("vertex", "doc_id"), ["doc_id", "set_key"], "left_semi")
               .select(F.col("doc_id").alias("vertex"), F.size("signatures").alias("width"), F.explode("signatures").alias("signature")))
    shared = stored(holders.groupBy("signature").agg(F.min("vertex").alias("low"), F.max("vertex").alias("high"))
                    .where("low < high").select("signature", "low"))
    members = stored(holders.join(shared, "signature"))
    sets = stored(_shingles_of(docs, members.select("vertex").distinct(), shingle_words))
    near_lowest = (members.where("vertex <> low").groupBy("vertex", "width", "low").agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") * CLOSE >= F.col("width")).select(F.col("low").alias("a"), F.col("vertex").alias("b")))
    links = stored(_similar(near_lowest, sets, percent))
    members = members.join(connected_components(links), "vertex", "left").select(
        "signature", "vertex", F.coalesce("component", "vertex").alias("component"))
    links = stored(links.union(_similar(_pairs_between_groups(members, sets, percent), sets, percent)))
    rows = signed.select("doc_id", "n_shingles", "set_key").join(vertices.select("set_key", "vertex"), "set_key", "left")
    rows = rows.join(connected_components(links), "vertex", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "vertex", "doc_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id"))


def _pairs_between_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of holders of one signature that are in no common group yet and may still be similar enough.

    Two sets that are similar enough share one of their rarest shingles, as many
    as may differ and one more.  Texts that have only common passages between them
    do not, so groups of them cause no pairs.
    """
    groups = members.groupBy("signature", "component").agg(F.count(F.lit(1)).alias("size"))
    mixed = (groups.groupBy("signature").agg(F.max_by("component", F.struct("size", "component")).alias("main"),
                                             F.count(F.lit(1)).alias("groups")).where("groups > 1"))
    open_ = (members.join(mixed.select("signature", "main"), "signature").groupBy("vertex", "component")
             .agg(F.max(F.col("component") != F.col("main")).alias("outside")))
    shingles = stored(sets.join(open_, "vertex").select("vertex", "component", "outside", F.size("shingles").alias("n"),
                                                        F.explode("shingles").alias("shingle")))
    common = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    rarest = Window.partitionBy("vertex").orderBy(F.coalesce("texts", F.lit(1)), "shingle")
    first = stored(shingles.join(common, "shingle", "left").withColumn("left", F.col("n") + 1 - F.row_number().over(rarest))
                   .where((F.col("texts") > 1) & (100 * F.col("left") >= percent * F.col("n"))).drop("texts"))
    other = first.where("outside").select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("vertex", "component", "n", "left")])
    enough = (100 + percent) * F.least("left", "other_left") >= percent * (F.col("n") + F.col("other_n"))
    return (first.join(other, "shingle").where(enough & (F.col("component") != F.col("other_component")))
            .select(F.least("vertex", "other_vertex").alias("a"), F.greatest("vertex", "other_vertex").alias("b")).distinct())
