"""Spelling variants: words one edit apart, found through an index of variable-length grams."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored
from tallyspark.llm.words import WordRule, find_words, mix, slices, text_buffer

# words are runs of A-Z, a-z and the letters U+00C0 to U+00FF, which UTF-8 writes as byte C3 and another one
_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_LETTERS = WordRule((_LOWER >= 97) & (_LOWER <= 122) | (_BYTES >= 128), _BYTES)
_ACCENT = 0xC3
# A gram grows from the least length on while one word in FREQUENT or more holds it.
# Words are padded, so that their first and last letters have grams of their own.
LEAST_GRAM, LARGEST_GRAM, FREQUENT = 2, 4, 500
PAD = "\0" * (LARGEST_GRAM - 1)
CLOSE_CUTS = 32


def document_words(docs: DataFrame) -> DataFrame:
    """(doc_id, word, n): every word of each whole text and how often the text has it, A-Z lower-cased.

    NULL, empty and letterless texts have no rows.  Rows that repeat a doc_id
    are separate texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_buffer(batch.column("text"))
            accented = data == _ACCENT
            kept = (data < 128) | accented
            kept[1:] |= accented[:-1]
            data = np.where(kept, _LOWER[data], 0).astype(np.uint8)
            words = find_words(data, offsets, _LETTERS)
            _, first, n = np.unique(mix(words.hash ^ mix(words.row.astype(np.uint64))), return_index=True, return_counts=True)
            bounds = np.stack([words.start[first], words.end[first]], 1)
            runs = pa.array([data[a:b].tobytes() for a, b in bounds.tolist()], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(words.row[first])), runs, pa.array(n)],
                                             ["doc_id", "word", "n"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, word string, n bigint")


def frequent_grams(words: DataFrame) -> frozenset[str]:
    """The grams too common to tell words apart, which the index therefore makes longer.

    Every word counts.  As each of them is in one word of FREQUENT at least,
    their number is bounded by the length of a mean word, not by the number of words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = Counter(gram for word in batch.column(0).to_pylist() for gram in _grams(PAD + word + PAD))
            yield pa.RecordBatch.from_arrays([pa.array(list(grams), pa.string()), pa.array(list(grams.values()), pa.int64())],
                                             ["gram", "n"])

    total = words.count()
    counts = words.select("word").mapInArrow(count, "gram string, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    return frozenset(r.gram for r in counts.where(F.col("n") * FREQUENT >= total).collect())


def _grams(padded: str) -> set[str]:
    return {padded[i:i + size] for size in range(LEAST_GRAM, LARGEST_GRAM) for i in range(len(padded) - size + 1)}


def _coarse(distance: int) -> bool:
    """Whether a cut so far from the word's end counts: the further, the fewer, so that long words have few."""
    return distance % (1 << max(0, (distance // CLOSE_CUTS).bit_length())) == 0


def gram_cuts(word: str, frequent: frozenset[str]) -> set[int]:
    """Where grams read from the left end.

    A gram starts at every place and grows while it is frequent.  Each end
    depends on the letters before it alone, so an edit moves no cut to its left.
    """
    cuts = {0}
    padded, before = PAD + word, len(PAD)
    for i in range(len(padded) - LEAST_GRAM + 1):
        for end in range(i + LEAST_GRAM, min(i + LARGEST_GRAM, len(padded)) + 1):
            if end == i + LARGEST_GRAM or padded[i:end] not in frequent:
                if end > before and _coarse(end - before):
                    cuts.add(end - before)
                break
    return cuts


def intact_parts(word: str, frequent: frozenset[str], mirrored: frozenset[str]) -> set[tuple[int, int]]:
    """The (end of the first grams, start of the last grams) that single edits leave intact, for every place of an edit.

    ``mirrored`` holds the frequent grams backwards.  Two words that are one edit
    apart agree in both parts for the place of that edit.
    """
    n = len(word)
    left = gram_cuts(word, frequent)
    right = {n - cut for cut in gram_cuts(word[::-1], mirrored)}
    before, at = [], 0
    for place in range(n + 1):
        at = place if place in left else at
        before.append(at)
    parts, at = set(), n
    for place in range(n, -1, -1):
        if place < n:
            parts.add((before[place], at))  # the letter here is replaced or deleted
        at = place if place in right else at
        parts.add((before[place], at))  # a letter is inserted here
    return parts


def gram_index(words: DataFrame, frequent: frozenset[str]) -> DataFrame:
    """(part, word, n): each word under a key of every pair of parts that an edit can leave intact.

    The key joins the lists of all grams outside the edit, so a list holds only
    words that differ within one gram's length, and its size is bounded by the
    alphabet, not by the number of words.
    """
    mirrored = frozenset(gram[::-1] for gram in frequent)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices([whole], "word", 1 << 18):
                rows, keys = [], []
                for row, word in enumerate(batch.column("word").to_pylist()):
                    parts = intact_parts(word, frequent, mirrored)
                    ends, starts = _checksums(word, {a for a, _ in parts}), _checksums(word[::-1], {len(word) - b for _, b in parts})
                    keys += [(ends[a] << 32 | starts[len(word) - b]) - (1 << 63) for a, b in parts]
                    rows += [row] * len(parts)
                found = batch.take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), *found.columns], ["part", "word", "n"])

    return words.select("word", "n").mapInArrow(index, "part bigint, word string, n bigint")


def _checksums(word: str, lengths: set[int]) -> dict[int, int]:
    """The checksum of the word's first letters, for each of the lengths."""
    sums, total, start = {}, 0, 0
    for end in sorted(lengths):
        total = zlib.crc32(word[start:end].encode("utf-32-le"), total)
        sums[end], start = total, end
    return sums


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): all pairs of the distinct ``words`` that one inserted, deleted or replaced letter sets apart."""
    index = stored(gram_index(words, frequent_grams(words)))
    pairs = index.alias("a").join(index.alias("b"), F.col("a.part") == F.col("b.part"))  # both sides are shuffled as one
    return (pairs.where((F.col("a.word") != F.col("b.word")) & (F.levenshtein("a.word", "b.word", 1) == 1))
            .select("a.word", F.col("b.word").alias("near"), F.col("b.n").alias("near_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following (word, form) from form to form ends.  Each pass doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Group rare spellings with the common word they stand for.

    Takes (word, n) rows, in which a word may repeat, and looks at words of at
    least ``min_length`` characters and ``min_count`` occurrences in total.
    Returns for each: word, form (the most frequent word one edit away, ties: the
    smallest, if it is ``times`` as frequent or more), root (the last form reached
    from it; the word itself without a form), n, n_near (number of words one edit
    away) and form_n.  NULL words and counts are ignored; no words give no rows.
    """
    counted = stored(words.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n"))
                     .where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(counted).groupBy("word").agg(best, F.size(F.collect_set("near")).cast("bigint").alias("n_near"))
    common = -F.col("best.n") >= times * F.col("n")
    found = stored(counted.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.n")).alias("form_n")))
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
