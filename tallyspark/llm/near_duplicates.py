"""Near-duplicate documents: min-max hashing finds candidates, full word sets confirm them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.components import connected_components
from tallyspark.llm.words import BASE, SPACED_LOWER, find_words, mix, sequences, slices, text_buffer
from tallyspark.llm.storage import stored

# 32 bands of 4 values: two documents at a similarity of 0.8 share no band once in 20 million pairs.
BANDS, BAND_VALUES = 32, 4
HUBS = 4
CACHED_SHINGLES = 1 << 15


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted and end to end, and the offsets between texts.

    A text with fewer words than ``length`` has its whole word sequence as
    its one shingle; a text without words has none.
    """
    data, offsets = text_buffer(texts)
    words = find_words(data, offsets, SPACED_LOWER)
    hashes, whole = sequences(words, length)
    parts, rows = [hashes[whole]], [words.row[:len(hashes)][whole]]
    counts = words.per_row()
    firsts = np.cumsum(counts) - counts
    for short in range(1, length):
        row = np.flatnonzero(counts == short)
        total = np.full(len(row), short, np.uint64)
        for k in range(short):
            total = total * np.uint64(BASE) + words.hash[firsts[row] + k]
        parts.append(mix(total))
        rows.append(row)
    hashes, row = np.concatenate(parts), np.concatenate(rows)
    order = np.argsort(hashes)
    order = order[np.argsort(row[order], kind="stable")]
    hashes, row = hashes[order], row[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(np.bincount(row[new], minlength=len(texts)))])


def set_keys(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 128-bit key of each shingle set: equal sets have equal keys."""
    sums = [np.add.reduceat(mix(shingles ^ np.uint64(salt)), starts) for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F)]
    return np.stack(sums, 1)


def minmax_bands(shingles: np.ndarray, starts: np.ndarray, bands: int, values: int) -> np.ndarray:
    """One 64-bit key per set and band, from the minimum and maximum under each permutation.

    One multiplication per shingle gives two values of the signature.
    """
    random = np.random.default_rng(2024)
    n_hashes = bands * values // 2
    factors = random.integers(0, 1 << 63, n_hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = random.integers(0, 1 << 63, n_hashes, dtype=np.uint64)
    signature = np.empty((len(starts), 2 * n_hashes), np.uint64)
    lo = 0
    while lo < len(starts):  # as many sets at a time as fit the processor's cache
        hi = max(lo + 1, int(np.searchsorted(starts, starts[lo] + CACHED_SHINGLES)) - 1)
        hi = len(starts) if starts[-1] < starts[lo] + CACHED_SHINGLES else hi
        some = shingles[starts[lo]:starts[hi] if hi < len(starts) else len(shingles)]
        at = starts[lo:hi] - starts[lo]
        for k in range(n_hashes):
            permuted = some * factors[k] + shifts[k]
            signature[lo:hi, 2 * k] = np.minimum.reduceat(permuted, at)
            signature[lo:hi, 2 * k + 1] = np.maximum.reduceat(permuted, at)
        lo = hi
    keys = np.zeros((len(starts), bands), np.uint64) + np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(values):
        keys = keys * np.uint64(BASE) + mix(signature[:, k::values])
    return mix(keys)


SIGNATURES = "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>"


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per row: doc_id, the size and key of its shingle set, and its band keys (NULL without words)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, offsets = shingle_sets(batch.column("text"), shingle_words)
            counts = np.diff(offsets)
            some = np.flatnonzero(counts)
            keys, bands = [None] * len(counts), [None] * len(counts)
            if len(some):
                starts = offsets[:-1][some]
                for row, key, band in zip(some.tolist(), set_keys(shingles, starts),
                                          minmax_bands(shingles, starts, BANDS, BAND_VALUES).view(np.int64), strict=True):
                    keys[row], bands[row] = key.tobytes(), band
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sign, SIGNATURES)


def _full_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """The whole shingle sets of the wanted (vertex, set_key) rows."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, offsets = shingle_sets(batch.column("text"), shingle_words)
            keys = [x.tobytes() for x in set_keys(shingles, offsets[:-1])] if len(shingles) else []
            mine = pa.array([k == w for k, w in zip(keys, batch.column("set_key").to_pylist(), strict=False)], pa.bool_())
            sets = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(shingles.view(np.int64)))
            if keys:  # a repeated doc_id can bring texts that belong to another set
                yield pa.RecordBatch.from_arrays([batch.column("vertex"), sets], ["vertex", "shingles"]).filter(mine)

    texts = docs.select(F.col("doc_id").cast("bigint").alias("vertex"), "text").where("text is not null")
    return (texts.join(wanted, "vertex").select("vertex", "set_key", "text")
            .mapInArrow(read, "vertex bigint, shingles array<bigint>").dropDuplicates(["vertex"]))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Takes (doc_id, text, ...) and returns one row per input row: doc_id,
    n_shingles, component_id (the smallest doc_id reachable over links) and
    kept (whether the row is that document).

    1. Every text gets a min-max signature.  Rows with equal shingle sets
       collapse to their smallest doc_id before anything else, so groups of
       copies of any size cost one vertex.
    2. Vertices that share a band form a bucket.  Within a bucket, members are
       first compared with a few hubs only, which joins nearly all of a group of
       near copies.  Then the members left outside are compared with those of
       other components that share their rare shingles, so no link that joins
       two groups is missed.
    3. A link counts only if the full shingle sets confirm it.

    Texts without words have no set, link with nothing and are kept.  A row
    without doc_id links with nothing, has component_id NULL and is kept.
    Rows that repeat a doc_id count as one document of several texts.
    """
    signed = stored(signatures(docs, shingle_words))
    vertices = (signed.where("set_key is not null and doc_id is not null").groupBy("set_key")
                .agg(F.min("doc_id").alias("vertex"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n")))
    vertices = stored(vertices)
    buckets = vertices.select("vertex", "n", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = stored(buckets.join(shared, "band"))
    wanted = vertices.join(members.select("vertex").distinct(), "vertex", "left_semi").select("vertex", "set_key")
    sets = stored(_full_sets(docs, wanted, shingle_words))
    links = stored(_confirmed(_hub_pairs(members), sets, percent))
    label = connected_components(links)
    members = members.drop("members").join(label, "vertex", "left").withColumn("component", F.coalesce("component", "vertex"))
    links = stored(links.union(_confirmed(_remaining_pairs(members, sets, percent), sets, percent)))
    label = connected_components(links)
    rows = signed.select("doc_id", "n_shingles", "set_key").join(vertices.select("set_key", "vertex"), "set_key", "left")
    rows = rows.join(label, "vertex", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "vertex", "doc_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id"),
                       F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _hub_pairs(members: DataFrame) -> DataFrame:
    """Each member of a bucket with up to HUBS members of it: pairs grow with the bucket, not its square."""
    members = members.withColumn("slot", F.when(F.col("members") <= HUBS, F.col("vertex"))
                                 .otherwise(F.pmod(F.xxhash64("vertex"), F.lit(HUBS))))
    hubs = members.groupBy("band", "slot").agg(F.min("vertex").alias("hub")).select("band", "hub")
    return (members.join(hubs, "band").where("vertex != hub")
            .select(F.least("vertex", "hub").alias("a"), F.greatest("vertex", "hub").alias("b")).distinct())


def _remaining_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of one component's outsiders with other components that may still be similar enough.

    Most members of a large bucket are linked by now.  For buckets that still
    hold several components, each member's shingles are ranked from the rarest
    on.  Two sets that are similar enough share one of their first shingles, and
    have enough shingles left from the first shared one on.  Texts that only
    have common passages between them fail this, so they are not paired.
    """
    parts = members.groupBy("band", "component").agg(F.count(F.lit(1)).alias("size"))
    main = (parts.groupBy("band").agg(F.max(F.struct("size", "component")).alias("main"), F.count(F.lit(1)).alias("parts"))
            .where("parts > 1").select("band", F.col("main.component").alias("main")))
    mixed = (members.join(main, "band").groupBy("vertex")
             .agg(F.first("component").alias("component"), F.max(F.col("component") != F.col("main")).alias("outside")))
    shingles = stored(sets.join(mixed, "vertex").select(
        "vertex", "component", "outside", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")))
    counts = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    rarest = Window.partitionBy("vertex").orderBy(F.coalesce("texts", F.lit(1)), "shingle")
    first = stored(shingles.join(counts, "shingle", "left").withColumn("rank", F.row_number().over(rarest))
                   .where((F.col("texts") > 1) & (100 * (F.col("n") - F.col("rank") + 1) >= percent * F.col("n"))))
    other = first.where("outside").select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("vertex", "component", "n", "rank")])
    left = F.least(F.col("n") - F.col("rank"), F.col("other_n") - F.col("other_rank")) + 1
    return (first.join(other, "shingle")
            .where((F.col("component") != F.col("other_component"))
                   & ((100 + percent) * left >= percent * (F.col("n") + F.col("other_n"))))
            .select(F.least("vertex", "other_vertex").alias("a"), F.greatest("vertex", "other_vertex").alias("b")).distinct())


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    first = sets.select(F.col("vertex").alias("a"), F.col("shingles").alias("set_a"))
    second = sets.select(F.col("vertex").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(second, "b").join(first, "a")
            .where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b"))
