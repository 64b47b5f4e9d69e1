"""Words and word sequences of many texts at once, as numpy arrays.

A task receives its documents as Arrow batches.  Here the words of such a
batch are found and hashed directly on the UTF-8 bytes, without one Python
object per word.  A word rule says which bytes belong to words; bytes of
non-ASCII characters always do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SLICE_BYTES = 4 << 20
BASE = 0x9E3779B97F4A7C15
# a lone space between two words; texts without neighbouring white space have no others
NEAR_SPACES = re.compile(r"\s\s")
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


@dataclass(frozen=True)
class WordRule:
    """Which bytes form words, and what each byte is read as."""

    inside: np.ndarray
    reads_as: np.ndarray


def word_rule(separators: bytes, lower: bool = True) -> WordRule:
    inside = np.ones(256, bool)
    inside[np.frombuffer(separators, np.uint8)] = False
    reads_as = np.arange(256, dtype=np.uint8)
    if lower:
        reads_as[65:91] += 32
    return WordRule(inside, reads_as)


SPACES = b" \t\n\x0b\x0c\r"
# words end at white space; letters keep their case, or A-Z are lower-cased
SPACED = word_rule(SPACES, lower=False)
SPACED_LOWER = word_rule(SPACES)
# words are runs of a-z, digits and non-ASCII characters, once A-Z are lower-cased
ALPHANUMERIC_LOWER = word_rule(bytes(b for b in range(128) if not chr(b).isalnum()))


@dataclass
class Words:
    """The words of some texts in order: text row, byte range and 64-bit hash of each."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    n_rows: int

    def per_row(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.n_rows)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i < n."""
    if not _POWERS or len(_POWERS[0]) < n:
        inverse = pow(BASE, -1, 1 << 64)
        _POWERS[:] = [np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, x, np.uint64)]))
                      for x in (BASE, inverse)]
    return _POWERS[0], _POWERS[1]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and the offset of each text in it (NULL is empty)."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, rule: WordRule) -> Words:
    """All words of the texts in ``data``; none crosses from one text into the next."""
    inside = rule.inside[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    begins = offsets[:-1][np.diff(offsets) > 0]
    first[begins] = inside[begins]
    last[begins[1:] - 1] = inside[begins[1:] - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(start), np.uint64)
    lo = 0
    while lo < len(start):  # blocks of whole words bound the memory of the per-byte sums
        hi = max(lo + 1, int(np.searchsorted(end, start[lo] + BLOCK_BYTES, "right")))
        a, b = start[lo], end[hi - 1]
        power, inverse = _powers(int(b - a))
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum((rule.reads_as[data[a:b]].astype(np.uint64) + np.uint64(1)) * power[:b - a], out=sums[1:])
        s, e = start[lo:hi] - a, end[lo:hi] - a
        hashes[lo:hi] = (sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64)
        lo = hi
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(row, start, end, mix(hashes), len(offsets) - 1)


def sequences(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``length`` words from each position on, and whether they lie in one text."""
    n = len(words.hash) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(BASE) + words.hash[k:k + n]
    return mix(total), words.row[:n] == words.row[length - 1:]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows of about ``limit`` text bytes; a longer text stands alone."""
    for batch in batches:
        _, offsets = text_buffer(batch.column(column))
        lo = 0
        while lo < batch.num_rows:
            hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
            yield batch.slice(lo, hi - lo)
            lo = hi
