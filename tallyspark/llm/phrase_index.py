"""A positional inverted index over documents, searched for phrases of benchmark texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.words import ALPHANUMERIC_LOWER, find_words, slices, text_buffer
from tallyspark.llm.storage import stored

INDEX = ("doc_ids array<bigint>, word_starts array<bigint>, terms array<bigint>, posting_starts array<bigint>, "
         "postings array<int>")
# Items are searched for in blocks of about this many characters, one after the other.  The driver and each
# task hold the phrases of one block, about 17 bytes for each of its characters.
ITEM_BLOCK_CHARS = 4 << 20
# Shards take several megabytes each, and the shards of one file are in memory together.
SHARDS_PER_FILE = 4


def build_index(docs: DataFrame) -> DataFrame:
    """Postings of every word of every document, one row per shard of about 4 MB of text.

    A shard holds its documents' ids and first word positions, its distinct
    terms (as sorted hashes) and, per term, the sorted positions where it
    occurs.  A document lies wholly in one shard, so a search needs no shuffle.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(*text_buffer(batch.column("text")), ALPHANUMERIC_LOWER)
            order = np.argsort(words.hash, kind="stable")
            ranked = words.hash[order]
            starts = np.flatnonzero(np.concatenate([np.ones(min(1, len(ranked)), bool), ranked[1:] != ranked[:-1]]))
            columns = [batch.column("doc_id"), np.concatenate([[0], np.cumsum(words.per_row())]),
                       ranked[starts].view(np.int64), np.append(starts, len(ranked)), order.astype(np.int32)]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns],
                ["doc_ids", "word_starts", "terms", "posting_starts", "postings"])

    rows = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(index, INDEX)
    return rows.withColumn("shard", F.monotonically_increasing_id())


@dataclass
class Phrases:
    """Phrases of one length: the term hashes of each and the item that it belongs to."""

    terms: np.ndarray
    item: np.ndarray


def item_phrases(texts: pa.Array, length: int) -> list[Phrases]:
    """All runs of ``length`` words in the items; a shorter item is one phrase of all its words."""
    words = find_words(*text_buffer(texts), ALPHANUMERIC_LOWER)
    counts = words.per_row()
    found = []
    for size in np.unique(np.minimum(counts[counts > 0], length)).tolist():
        starts = np.arange(len(words.hash) - size + 1)
        fits = words.row[starts] == words.row[starts + size - 1]
        fits &= (counts[words.row[starts]] == size) if size < length else (counts[words.row[starts]] >= size)
        starts = starts[fits]
        found.append(Phrases(words.hash[starts[:, None] + np.arange(size)], words.row[starts]))
    return found


def match_phrases(shard: dict[str, np.ndarray], phrases: Phrases, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrase numbers and start positions of all matches in one shard.

    Candidates come from each phrase's rarest term.  The position lists of its
    other terms, shifted by their offset in the phrase, are then intersected
    from the rarest on.  A term may lie up to ``slop`` words off its place.
    """
    terms, starts = shard["terms"].view(np.uint64), shard["posting_starts"]
    size = phrases.terms.shape[1]
    if not len(terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    count = np.where(terms[at] == phrases.terms, starts[at + 1] - starts[at], 0)
    phrase = np.flatnonzero((count > 0).all(1))
    rarest = np.argsort(count[phrase], axis=1, kind="stable")
    lists, many = at[phrase, rarest[:, 0]], count[phrase, rarest[:, 0]]
    owner = np.repeat(np.arange(len(phrase)), many)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
    start = shard["postings"][starts[lists][owner] + nth].astype(np.int64) - rarest[owner, 0]
    keys = (np.repeat(np.arange(len(terms)), np.diff(starts)) << 32) + shard["postings"]
    bounds = shard["word_starts"]
    document = np.searchsorted(bounds, start, "right") - 1
    keep = (start >= 0) & (start + size <= bounds[np.minimum(document + 1, len(bounds) - 1)])
    owner, start = owner[keep], start[keep]
    for k in range(1, size):
        offset = rarest[owner, k]
        wanted = (at[phrase[owner], offset] << 32) + start + offset
        near = np.searchsorted(keys, wanted - slop)
        keep = (near < len(keys)) & (keys[np.minimum(near, len(keys) - 1)] <= wanted + slop)
        owner, start = owner[keep], start[keep]
    return phrase[owner], start


HITS = "shard bigint, row bigint, spans array<struct<first:bigint,last:bigint>>, items array<string>"


def _search(index: DataFrame, item_ids: list[list[str | None]], phrases: list[Phrases], slop: int) -> DataFrame:
    """Per document with matches: the word ranges they cover and the items they come from.

    ``item_ids`` holds, for each text searched for, the ids of the items with it.
    """
    shared = index.sparkSession.sparkContext.broadcast((item_ids, phrases))  # at most one block of items

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, phrases = shared.value
        for batch in batches:
            for k in range(batch.num_rows):
                shard = {name: batch.column(name)[k].values.to_numpy() for name in
                         ("word_starts", "terms", "posting_starts", "postings")}
                bounds = shard["word_starts"]
                steps, pairs = np.zeros(bounds[-1] + 1, np.int64), [np.zeros((0, 2), np.int64)]
                for some in phrases:
                    phrase, start = match_phrases(shard, some, slop)
                    np.add.at(steps, start, 1)
                    np.add.at(steps, start + some.terms.shape[1], -1)
                    row = np.searchsorted(bounds, start, "right") - 1
                    pairs.append(np.unique(np.stack([row, some.item[phrase]], 1), axis=0))
                pairs = np.concatenate(pairs)
                covered = np.cumsum(steps[:-1]) > 0
                for row in np.unique(pairs[:, 0]).tolist():
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered[bounds[row]:bounds[row + 1]], [False]])))
                    spans = [{"first": a, "last": b} for a, b in edges.reshape(-1, 2).tolist()]
                    items = [name for text in pairs[pairs[:, 0] == row, 1].tolist() for name in names[text]]
                    found.append((batch.column("shard")[k].as_py(), row, spans, items))
                    if len(found) >= 1000:
                        yield flush()
        yield flush()

    found: list[tuple] = []
    schema = pa.schema([("shard", pa.int64()), ("row", pa.int64()),
                        ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                        ("items", pa.list_(pa.string()))])

    def flush() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pylist([dict(zip(schema.names, x, strict=True)) for x in found], schema)
        found.clear()
        return batch

    hits = stored(index.mapInArrow(search, HITS))
    shared.destroy()
    return hits


def benchmark_overlap(docs: DataFrame, items: DataFrame, length: int = 13, slop: int = 0,
                      percent: int = 5) -> DataFrame:
    """Find every run of ``length`` item words that occurs in a document.

    Takes documents (doc_id, text) and items (item_id, text).  Words are
    lower-cased runs of letters a-z, digits and non-ASCII characters.  An item
    with fewer words than ``length`` counts as one phrase.  With ``slop`` above
    0, words of a phrase may lie up to that many places off (proximity matches).

    Returns one row per document row: doc_id, n_words, n_hit (words inside any
    match), items (ids of the items found, sorted), spans (the word ranges hit,
    last one exclusive) and contaminated (a hit, and ``percent`` of the words
    or more).  Texts that are NULL or have no words contain and match nothing;
    repeated rows are judged one by one.
    """
    index = stored(build_index(docs), SHARDS_PER_FILE)
    # Equal texts are searched for once; the struct keeps items without an id.
    texts = stored(items.where("text IS NOT NULL").groupBy("text")
                   .agg(F.collect_set(F.struct(F.col("item_id").cast("string").alias("id"))).alias("items")))
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // ITEM_BLOCK_CHARS) + 1
    found = []
    for k in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()
        phrases = item_phrases(pa.array([r.text for r in rows], pa.string()), length)
        found.append(_search(index, [[i.id for i in r["items"]] for r in rows], phrases, slop))
    hits = (reduce(DataFrame.union, found).groupBy("shard", "row")
            .agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    documents = index.select("shard", F.posexplode(F.arrays_zip(
        "doc_ids", F.slice("word_starts", F.lit(2), F.size("doc_ids")).alias("ends"), F.slice("word_starts", F.lit(1), F.size("doc_ids")).alias("starts"))).alias("row", "d"))
    documents = documents.select("shard", F.col("row").cast("bigint"), F.col("d.doc_ids").alias("doc_id"),
                                 (F.col("d.ends") - F.col("d.starts")).alias("n_words"))
    # spans of different blocks may overlap: count each word once
    covered = F.expr("aggregate(spans, struct(0L AS upto, 0L AS n), (s, x) -> struct(greatest(s.upto, x.last) AS upto, "
                     "s.n + greatest(0L, x.last - greatest(s.upto, x.first)) AS n), s -> s.n)")
    return (documents.join(hits, ["shard", "row"], "left")
            .select("doc_id", "n_words", F.coalesce(covered, F.lit(0).cast("bigint")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.coalesce("spans", F.array().cast("array<struct<first:bigint,last:bigint>>")).alias("spans"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))))
