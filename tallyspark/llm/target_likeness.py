"""Quality rules: counts that betray junk, then likeness to trusted texts over hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.words import SPACED, WordRule, find_words, mix, sequences, slices, text_buffer

# n-grams are four consecutive UTF-8 bytes, counted in 2**15 buckets
GRAM_BYTES, BUCKET_BITS = 4, 15
SYMBOLS = b"#*$%&|<>"
MIN_WORDS, MAX_REPEAT_PERCENT, REPEAT_WORDS = 10, 20, 5
MIN_LOG_RATIO = -0.5
# the counts take about 60 bytes of memory for each byte of text judged at once
JUDGED_BYTES = 1 << 20
LINES = WordRule(np.arange(256) != 10, np.arange(256, dtype=np.uint8))


def gram_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the n-gram that starts at each byte (n-grams of a batch, text ends included)."""
    if len(data) < GRAM_BYTES:
        return np.zeros(0, np.uint32)
    n = len(data) - GRAM_BYTES + 1
    grams = np.zeros(n, np.uint32)
    for k in range(GRAM_BYTES):
        grams |= data[k:k + n].astype(np.uint32) << np.uint32(8 * k)
    return (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def _inside(offsets: np.ndarray, n: int) -> np.ndarray:
    """Which of the first ``n`` positions start an n-gram that ends in the same text."""
    inside = np.ones(n, bool)
    for k in range(1, GRAM_BYTES):
        at = offsets[1:] - k
        inside[at[(at >= 0) & (at < n)]] = False
    return inside


def gram_counts(texts: DataFrame) -> DataFrame:
    """(bucket, n): how often n-grams of each bucket occur in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in slices(batches, limit=JUDGED_BYTES):
            data, offsets = text_buffer(batch.column("text"))
            buckets = gram_buckets(data)
            total += np.bincount(buckets[_inside(offsets, len(buckets))], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    return texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))


def log_ratios(trusted: DataFrame, corpus: DataFrame) -> np.ndarray:
    """Per bucket, the log of its share in trusted texts over its share in the corpus.

    Both multinomials are counted over all texts, with one added to every
    bucket.  The result has 2**15 numbers at any corpus size.
    """
    shares = []
    for texts in (trusted, corpus):
        counts = np.ones(1 << BUCKET_BITS)
        for row in gram_counts(texts).collect():  # at most one row per bucket
            counts[row.bucket] += row.n
        shares.append(counts / counts.sum())
    return np.log(shares[0] / shares[1])


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values between consecutive offsets."""
    total = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The rule counts of every text, over whole texts."""
    data, offsets = text_buffer(texts)
    words = find_words(data, offsets, SPACED)
    n_words = words.per_row()
    characters = SPACED.inside[data] & ((data & 0xC0) != 0x80)
    lines = find_words(data, offsets, LINES)
    with_word = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    row = lines.row[with_word]
    distinct = np.unique(mix(lines.hash[with_word] ^ mix(row.astype(np.uint64))), return_index=True)[1]
    repeated = np.bincount(row, minlength=len(texts)) - np.bincount(row[distinct], minlength=len(texts))
    windows, whole = sequences(words, REPEAT_WORDS)
    at = np.flatnonzero(whole)
    _, group, size = np.unique(mix(windows[at] ^ mix(words.row[at].astype(np.uint64))), return_inverse=True,
                               return_counts=True)
    twice = at[size[group] > 1]
    steps = np.zeros(len(words.hash) + 1, np.int64)
    steps[twice] += 1
    np.subtract.at(steps, twice + REPEAT_WORDS, 1)
    covered = np.cumsum(steps[:-1]) > 0
    return {"n_words": n_words, "word_chars": _sums(characters, offsets),
            "n_symbols": _sums(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), offsets), "n_dup_lines": repeated,
            "n_repeat_words": np.bincount(words.row[covered], minlength=len(texts))}


def mean_log_ratio(texts: pa.Array, ratios: np.ndarray) -> np.ndarray:
    """Mean log ratio of each text's n-grams; 0 for a text shorter than one n-gram."""
    data, offsets = text_buffer(texts)
    buckets = gram_buckets(data)
    inside = _inside(offsets, len(buckets))
    gain = np.zeros(len(data))
    gain[:len(buckets)] = np.where(inside, ratios[buckets], 0.0)
    return _sums(gain, offsets) / np.maximum(np.diff(offsets) - GRAM_BYTES + 1, 1)


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judge_documents(docs: DataFrame, trusted: DataFrame, min_log_ratio: float = MIN_LOG_RATIO) -> DataFrame:
    """Judge every document by fixed rules and by its likeness to trusted texts.

    ``trusted`` holds texts known to be good.  Returns all columns of
    ``docs`` but those named like results, plus the rule counts, base_failed
    (under 10 words, or over 20% of the words in repeated five-word
    windows), log_ratio (mean log-likelihood ratio per n-gram between the
    trusted and the corpus multinomial) and kept: not base_failed, and a log
    ratio of at least ``min_log_ratio``.  The same text always gets the same
    verdict.  NULL and empty texts have no words and fail.  Without trusted texts
    only the fixed rules decide.
    """
    ratios = log_ratios(trusted, docs) if not trusted.isEmpty() else np.zeros(1 << BUCKET_BITS)
    shared = docs.sparkSession.sparkContext.broadcast(ratios)  # 256 KB at any corpus size
    docs = docs.drop(*COUNTS, "base_failed", "log_ratio", "kept")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=JUDGED_BYTES):
            counts = text_statistics(batch.column("text"))
            added = [pa.array(counts[name]) for name in COUNTS] + [pa.array(mean_log_ratio(batch.column("text"), shared.value))]
            yield pa.RecordBatch.from_arrays(batch.columns + added, batch.schema.names + COUNTS + ["log_ratio"])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
                       + [f"{name} bigint" for name in COUNTS] + ["log_ratio double"])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (docs.mapInArrow(judge, schema).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_log_ratio)))
