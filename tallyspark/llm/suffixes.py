"""Suffix sorting of byte strings in two stages, and common prefixes of neighbours."""

from __future__ import annotations

import numpy as np


def load_words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number, with zeros past the end."""
    words = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    for step, bits in ((1, 8), (2, 16), (4, 32)):
        words = (words[:-step] << np.uint64(bits)) | words[step:]
    return words[:len(text)]


def _sort_directly(words: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes, eight at a time, going on only with ties."""
    order = positions[np.argsort(words[positions], kind="stable")]
    key = words[order]
    tied_with_last = np.zeros(len(order), bool)
    tied_with_last[1:] = key[1:] == key[:-1]
    for offset in range(8, depth, 8):
        member = tied_with_last.copy()
        member[:-1] |= tied_with_last[1:]
        at = np.flatnonzero(member)
        if not len(at):
            break
        group = np.cumsum(~tied_with_last[at])
        further = order[at] + offset
        key = np.where(further < len(words), words[np.minimum(further, len(words) - 1)], 0)
        rank = np.lexsort((key, group))
        order[at], key = order[at][rank], key[rank]
        tied_with_last[at[1:]] &= key[1:] == key[:-1]
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """All suffix positions of ``text``, ordered by at least their first ``depth`` bytes.

    Only suffixes smaller than the one that starts a byte later are sorted
    directly.  A scan over the buckets of first bytes, smallest first, then puts
    the others in place: a sorted suffix's predecessor comes next in its bucket.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    change = np.flatnonzero(text[1:] != text[:-1])
    after = np.searchsorted(change, np.arange(n))
    smaller = np.zeros(n, bool)
    inside = after < len(change)
    at = change[after[inside]]
    smaller[inside] = text[at] < text[at + 1]
    direct = _sort_directly(load_words(text), np.flatnonzero(smaller), depth)
    bounds = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))
    result = []
    for byte in range(256):
        def induce(suffixes: np.ndarray) -> np.ndarray:
            """Hand the suffixes' predecessors to their buckets; return those of this bucket."""
            before = suffixes[suffixes > 0] - 1
            before = before[~smaller[before]]
            first = text[before]
            for other in np.unique(first[first > byte]).tolist():
                induced[other].append(before[first == other])
            return before[first == byte]

        waiting, k = induced[byte], 0
        while k < len(waiting):
            more = induce(waiting[k])
            if len(more):
                waiting.append(more)
            k += 1
        sorted_ones = direct[bounds[byte]:bounds[byte + 1]]
        induce(sorted_ones)
        result += [*waiting, sorted_ones]
        induced[byte] = []
    return np.concatenate(result)


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """How many bytes, up to ``limit``, each suffix of ``order`` shares with the one before it."""
    shared = np.zeros(len(order), np.int64)
    going = np.arange(1, len(order))
    for k in range(limit):
        a, b = order[going] + k, order[going - 1] + k
        inside = np.maximum(a, b) < len(text)
        going, a, b = going[inside], a[inside], b[inside]
        going = going[text[a] == text[b]]
        if not len(going):
            break
        shared[going] = k + 1
    return shared
