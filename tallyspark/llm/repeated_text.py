"""Passages that an earlier document already holds, found with suffix arrays and cut out."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.suffixes import common_prefixes, load_words, suffix_array
from tallyspark.llm.words import mix, slices, text_buffer
from tallyspark.llm.storage import stored

SEED_BYTES = 24
BUCKET_BYTES = 16 << 20
HASH_BITS = np.uint64(0xFFFFFFFFFFFF0000)


def seed_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split all strings of ``length`` bytes into runs that share a seed.

    The seed of a string is the smallest hash among its substrings of SEED_BYTES
    bytes, so equal strings have equal seeds wherever they stand.  Returns per
    run its seed, text row, and the first and last start of its strings.
    """
    if len(data) < length:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    words = load_words(data)
    grams = words[:len(data) - SEED_BYTES + 1].copy()
    for k in range(8, SEED_BYTES, 8):
        grams = mix(grams) + words[k:k + len(grams)]
    low, span = mix(grams), 1
    window = length - SEED_BYTES + 1
    while span < window:
        step = min(span, window - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    row = np.searchsorted(offsets, np.arange(len(low)), "right") - 1
    inside = np.arange(len(low)) + length <= offsets[row + 1]  # else the string would cross its text's end
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (low[1:] != low[:-1])
    begins = offsets[:-1][(np.diff(offsets) >= length)]
    new[begins] = True
    first = np.flatnonzero(new)
    last = np.concatenate([first[1:], [len(low)]]) - 1
    last = np.minimum(last, offsets[row[first] + 1] - length)
    return mix(low[first]), row[first], first, last


def _by_bucket(seeds: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The positions of the seeds of each bucket that has any."""
    bucket = (seeds >> np.uint64(16)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    bounds = np.flatnonzero(np.diff(bucket[order])) + 1
    for some in np.split(order, bounds):
        if len(some):
            yield int(bucket[some[0]]), some


FINDINGS = "block int, owners binary, found binary"


def _to_blocks(owners: np.ndarray, found: np.ndarray, blocks: int) -> pa.Table:
    """Findings on their way back to their documents: one row per block of documents that has any.

    Each column of ``owners`` (int64) and ``found`` (uint32) is one finding.
    """
    rows = [(block, owners[:, some].tobytes(), found[:, some].tobytes())
            for block, some in _by_bucket(mix(owners.view(np.uint64).sum(0)), blocks)]
    types = {"block": pa.int32(), "owners": pa.binary(), "found": pa.binary()}
    return pa.table({name: pa.array([row[k] for row in rows], kind) for k, (name, kind) in enumerate(types.items())})


def _by_owner(table: pa.Table, keys: int, width: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The owners in a block, ``keys`` numbers each, and the findings of each, ``width`` numbers each."""
    owners = np.concatenate([np.frombuffer(x, np.int64).reshape(keys, -1) for x in table["owners"].to_pylist()], 1)
    found = np.concatenate([np.frombuffer(x, np.uint32).reshape(width, -1) for x in table["found"].to_pylist()], 1)
    order = np.lexsort(owners)
    owners = owners[:, order]
    first = np.flatnonzero(np.concatenate([[True], (owners[:, 1:] != owners[:, :-1]).any(0)]))
    return owners[:, first], np.split(found[:, order], first[1:], 1)


def _short(seeds: np.ndarray) -> np.ndarray:
    """The upper half of each seed: enough to know the seeds of one text apart."""
    return (seeds >> np.uint64(32)).astype(np.uint32)


def _shared_seeds(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """(doc_id, seeds): the seeds of each document that another document has too, shortened."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            seeds, row, _, _ = seed_runs(*text_buffer(batch.column("text")), length)
            ids, rows = batch.column("doc_id").to_numpy(), []
            for bucket, some in _by_bucket(seeds, buckets):
                present, at = np.unique(row[some], return_inverse=True)
                for lo in range(0, len(present), 1 << 16):  # a seed's last 16 bits make room for its document's number
                    mine = (at >= lo) & (at < lo + (1 << 16))
                    packed = np.unique((seeds[some][mine] & HASH_BITS) | (at[mine] - lo).astype(np.uint64))
                    rows.append((bucket, ids[present[lo:lo + (1 << 16)]].tobytes(), packed.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                list(zip(*rows, strict=True)) or [[], [], []], (pa.int32(), pa.binary(), pa.binary()), strict=True)],
                ["bucket", "ids", "seeds"])

    def match(table: pa.Table) -> pa.Table:
        ids, seeds = [], []
        for i, s in zip(table["ids"].to_pylist(), table["seeds"].to_pylist(), strict=True):
            packed = np.frombuffer(s, np.uint64)
            ids.append(np.frombuffer(i, np.int64)[(packed & ~HASH_BITS).astype(np.int64)])
            seeds.append(packed & HASH_BITS)
        ids, seeds = np.concatenate(ids), np.concatenate(seeds)
        order = np.argsort(seeds, kind="stable")
        ids, seeds = ids[order], seeds[order]
        starts = np.flatnonzero(np.concatenate([[True], seeds[1:] != seeds[:-1]]))
        several = np.minimum.reduceat(ids, starts) < np.maximum.reduceat(ids, starts)
        shared = np.repeat(several, np.diff(np.append(starts, len(seeds))))
        return _to_blocks(ids[shared][None], _short(seeds[shared])[None], buckets)

    def gather(table: pa.Table) -> pa.Table:
        (ids,), seeds = _by_owner(table, 1, 1)
        return pa.table({"doc_id": pa.array(ids), "seeds": pa.array([x.tobytes() for x in seeds], pa.binary())})

    return (docs.mapInArrow(find, "bucket int, ids binary, seeds binary").groupBy("bucket")
            .applyInArrow(match, FINDINGS).groupBy("block").applyInArrow(gather, "doc_id bigint, seeds binary"))


def _pieces(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """The stretches of text around shared seeds, dealt by seed, so that equal strings meet in one bucket."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_buffer(batch.column("text"))
            seeds, row, first, last = seed_runs(data, offsets, length)
            keep = np.zeros(len(seeds), bool)
            at = np.searchsorted(row, np.arange(batch.num_rows + 1))
            for k, shared in enumerate(batch.column("seeds").to_pylist()):
                keep[at[k]:at[k + 1]] = np.isin(_short(seeds[at[k]:at[k + 1]]), np.frombuffer(shared, np.uint32))
            seeds, row, first, end = seeds[keep], row[keep], first[keep], last[keep] + length
            ids, keys, rows = batch.column("doc_id").to_numpy(), batch.column("text_key").to_numpy(), []
            for bucket, some in _by_bucket(seeds, buckets):
                table = np.stack([seeds[some].view(np.int64), ids[row[some]], keys[row[some]], first[some] - offsets[row[some]],
                                  end[some] - first[some]])
                text = b"".join([data[a:b].tobytes() for a, b in zip(first[some].tolist(), end[some].tolist(), strict=True)])
                rows.append((bucket, table.tobytes(), pa.compress(text, "zstd", asbytes=True), len(text)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                list(zip(*rows, strict=True)) or [[], [], [], []], (pa.int32(), pa.binary(), pa.binary(), pa.int64()),
                strict=True)], ["bucket", "pieces", "text", "size"])

    return docs.mapInArrow(cut, "bucket int, pieces binary, text binary, size bigint")


def earlier_strings(pieces: list[bytes], ids: np.ndarray, length: int) -> list[np.ndarray]:
    """Per piece, the starts of its strings of ``length`` bytes that occur in a piece of a smaller id.

    A suffix array of all pieces puts equal strings side by side; a common
    prefix of ``length`` bytes or more joins neighbours to one group.
    """
    sizes = np.array([len(piece) for piece in pieces])
    begins = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"".join(pieces), np.uint8)
    order = suffix_array(text, length)
    owner = np.searchsorted(begins, order, "right") - 1
    whole = order + length <= begins[owner] + sizes[owner]
    order, owner = order[whole], owner[whole]
    new = common_prefixes(text, order, length) < length
    starts = np.flatnonzero(new)
    least = np.minimum.reduceat(ids[owner], starts)[np.cumsum(new) - 1]
    late = least < ids[owner]
    order, owner = order[late], owner[late]
    by_owner = np.lexsort((order, owner))
    return np.split(order[by_owner] - begins[owner[by_owner]], np.searchsorted(owner[by_owner], np.arange(1, len(pieces))))


def _repeats(pieces: DataFrame, length: int, blocks: int) -> DataFrame:
    """(doc_id, text_key, spans): the merged byte ranges that repeat strings of a document with a smaller id."""

    def search(table: pa.Table) -> pa.Table:
        columns, variants, variant_of = [], {}, []
        for record, packed, size in zip(*[table[name].to_pylist() for name in ("pieces", "text", "size")], strict=True):
            rows = np.frombuffer(record, np.int64).reshape(5, -1)
            text, ends = pa.decompress(packed, size, "zstd", asbytes=True), np.cumsum(rows[4]).tolist()
            columns.append(rows)
            variant_of += [variants.setdefault((seed, text[end - n:end]), len(variants))
                           for seed, end, n in zip(rows[0].tolist(), ends, rows[4].tolist(), strict=True)]
        _, ids, keys, start, size = np.concatenate(columns, 1)
        variant = np.array(variant_of)
        least = np.full(len(variants), np.iinfo(np.int64).max)
        np.minimum.at(least, variant, ids)
        copy = ids > least[variant]  # the same piece stands in a smaller document: all of it repeats
        found = [np.stack([ids[copy], keys[copy], start[copy], start[copy] + size[copy]])]
        seeds = np.array([seed for seed, _ in variants])
        _, group, count = np.unique(seeds, return_inverse=True, return_counts=True)
        differing = np.flatnonzero(count[group] > 1)  # one seed with different surroundings
        if len(differing):
            texts = [piece for _, piece in variants]
            late = earlier_strings([texts[k] for k in differing.tolist()], least[differing], length)
            where = dict(zip(differing.tolist(), late, strict=True))
            for k in np.flatnonzero(~copy).tolist():
                starts = where.get(variant_of[k], ())
                if len(starts):
                    breaks = np.flatnonzero(np.diff(starts) > 1)
                    a = start[k] + starts[np.concatenate([[0], breaks + 1])]
                    b = start[k] + starts[np.append(breaks, len(starts) - 1)] + length
                    found.append(np.stack([np.full(len(a), ids[k]), np.full(len(a), keys[k]), a, b]))
        found = np.concatenate(found, 1)
        return _to_blocks(found[:2], found[2:].astype(np.uint32), blocks)

    def gather(table: pa.Table) -> pa.Table:
        (ids, keys), spans = _by_owner(table, 2, 2)
        merged = [merge_spans(x.T.astype(np.int64)).tobytes() for x in spans]
        return pa.table({"doc_id": pa.array(ids), "text_key": pa.array(keys), "spans": pa.array(merged, pa.binary())})

    return (pieces.groupBy("bucket").applyInArrow(search, FINDINGS)
            .groupBy("block").applyInArrow(gather, "doc_id bigint, text_key bigint, spans binary"))


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sorted (start, end) ranges without overlaps; touching ranges become one."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.flatnonzero(np.concatenate([[True], spans[1:, 0] > reach[:-1]]))
    return np.stack([spans[first, 0], reach[np.append(first[1:], len(spans)) - 1]], 1)


def remove_repeats(docs: DataFrame, length: int = 50, with_text: bool = False) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that starts in an earlier document too.

    Takes (doc_id, text, ...); earlier means a smaller doc_id.  Texts are judged
    as UTF-8 bytes and as they came in, not as they are after removal; matches
    never cross documents.  Returns per row doc_id, n_bytes, n_removed, n_spans
    (removed runs), kept_sha256 of the remaining bytes and, ``with_text``, those
    bytes as ``kept``.  NULL texts are empty.  Rows without doc_id stay whole and
    serve as no one's source; rows of one doc_id do not affect each other.

    1. Each string has a seed, a short substring picked by its hash.  Seeds that
       only one document has rule most of the text out.
    2. The text around shared seeds is dealt by seed, so equal strings meet.
       Equal pieces collapse to the smallest document's; suffix arrays compare
       those that differ.
    3. The ranges found return to their documents, packed by block of documents.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    long_ones = rows.where((F.octet_length("text") >= length) & F.col("doc_id").isNotNull())
    size = long_ones.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(size // BUCKET_BYTES) + 1
    seeds = _shared_seeds(long_ones, length, buckets)
    candidates = stored(long_ones.join(seeds, "doc_id").withColumn("text_key", F.xxhash64("text")))
    spans = _repeats(_pieces(candidates, length, buckets), length, buckets)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_buffer(batch.column("text"))
            out = []
            for k, spans in enumerate(batch.column("spans").to_pylist()):
                text = data[offsets[k]:offsets[k + 1]].tobytes()
                merged = np.frombuffer(spans, np.int64).reshape(-1, 2)
                bounds = [0, *merged.ravel().tolist(), len(text)]
                kept = b"".join([text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)])
                out.append((len(text) - len(kept), len(merged), hashlib.sha256(kept).hexdigest(), kept if with_text else None))
            removed, n, digest, kept = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(removed, pa.int64()), pa.array(n, pa.int64()),
                 pa.array(digest), pa.array(kept, pa.binary())],
                ["_id", "_key", "n_removed", "n_spans", "sha256", "kept"])

    shortened = (candidates.select("doc_id", "text_key", "text").dropDuplicates(["doc_id", "text_key"])
                 .join(spans, ["doc_id", "text_key"])
                 .mapInArrow(cut, "_id bigint, _key bigint, n_removed bigint, n_spans bigint, sha256 string, kept binary"))
    text = [F.encode("text", "utf-8").alias("whole")] if with_text else []
    every = rows.select("doc_id", F.xxhash64("text").alias("text_key"), F.octet_length("text").cast("bigint").alias("n_bytes"),
                        F.sha2("text", 256).alias("whole_sha256"), *text)
    joined = every.join(shortened, (F.col("doc_id") == F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    zero = F.lit(0).cast("bigint")
    return joined.select("doc_id", "n_bytes", F.coalesce("n_removed", zero).alias("n_removed"),
                         F.coalesce("n_spans", zero).alias("n_spans"), F.coalesce("sha256", "whole_sha256").alias("kept_sha256"),
                         *([F.coalesce("kept", "whole").alias("kept")] if with_text else []))
