"""Packing tokenized documents into sequences of a fixed number of tokens."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyspark.llm.numbering import number_rows
from tallyspark.llm.words import LONE_SPACE, NEAR_SPACES, slices
from tallyspark.llm.storage import stored

CACHED_CHUNKS = 500_000


# Up to this character, letters and digits are the same to all Unicode versions.
PLAIN_END = "\u0250"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(path: str) -> dict[bytes, int]:
    """The byte strings of a byte-level BPE file's ordinary tokens, by id."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in printable}
    # the file shows other bytes as the characters from 256 on
    shown |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(printable))}
    special = {token["content"] for token in content["added_tokens"]}
    return {bytes(shown[c] for c in token): k for token, k in content["model"]["vocab"].items() if token not in special}


class ChunkTokenizer:
    """Token ids of texts under a byte-level BPE tokenizer, remembering the ids of frequent chunks.

    Such a tokenizer never joins a word with the one before it, so a text may
    be cut at every lone space, and the ids of its chunks put end to end are
    the ids of the text.  New plain chunks are encoded many at a time by a faster
    encoder over the same tokens.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        ranks = byte_ranks(path)
        self.encoder = tiktoken.Encoding("chunks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.begins_chunk = np.zeros(max(ranks.values()) + 1, bool)
        self.begins_chunk[[k for token, k in ranks.items() if token.startswith(b" ")]] = True
        self.known: dict[str, bytes] = {}

    def _learn(self, chunks: set[str], known: dict[str, bytes]) -> None:
        """Add the ids of new chunks to ``known``."""
        plain, others = [], []
        for chunk in chunks:
            simple = chunk[:1] == " " and max(chunk) < PLAIN_END and "<|" not in chunk and chunk.split() == [chunk[1:]]
            (plain if simple else others).append(chunk)
        for lo in range(0, len(plain), 10_000):
            some = plain[lo:lo + 10_000]
            ids = np.array(self.encoder.encode_ordinary("".join(some)), "<u4")
            bounds = (4 * np.append(np.flatnonzero(self.begins_chunk[ids]), len(ids))).tolist()
            found = ids.tobytes()
            known.update(zip(some, [found[a:b] for a, b in zip(bounds, bounds[1:], strict=False)], strict=True))
        for chunk, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            known[chunk] = np.array(found.ids, "<u4").tobytes()

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        split = []
        for text in texts:
            chunks = LONE_SPACE.split(text) if NEAR_SPACES.search(text) else text.split(" ")
            split.append([chunks[0], *[" " + chunk for chunk in chunks[1:]]])
        wanted = set().union(*split)
        known, missing = self.known, wanted.difference(self.known)
        if len(known) + len(missing) > CACHED_CHUNKS:
            known = {chunk: known[chunk] for chunk in wanted.difference(missing)}
        self._learn(missing, known)
        # these texts may need more chunks than are remembered for the next ones
        self.known = known if len(known) <= CACHED_CHUNKS else {}
        for chunks in split:
            yield b"".join(map(known.__getitem__, chunks))


_LOADED: dict[str, ChunkTokenizer] = {}


def chunk_tokenizer(path: str) -> ChunkTokenizer:
    """The tokenizer of a file, loaded once per worker process."""
    if path not in _LOADED:
        _LOADED[path] = ChunkTokenizer(path)
    return _LOADED[path]


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenize documents, end each with ``end_id`` and cut those longer than ``capacity``.

    Returns doc_id, piece (from 0), start (tokens of the document before it),
    length and ids_crc32.  All pieces of a cut document are full but the first.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = chunk_tokenizer(tokenizer_file), np.array([end_id], "<u4").tobytes()
        for batch in slices(batches):
            rows: list[tuple] = []
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for row, ids in enumerate(tokenizer.ids(texts)):
                ids += end
                n = len(ids) // 4
                first = n % capacity or capacity
                bounds = [0, *range(first, n + 1, capacity)]
                rows += [(row, k, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for k, (a, b) in
                         enumerate(zip(bounds, bounds[1:], strict=False))]
            row, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)),
                                              pa.array(start), pa.array(length), pa.array(crc)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def reduce_by_dominance(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Fix sequences that some best packing contains, and take their pieces out of ``counts``.

    ``counts[s]`` is the number of pieces of length s.  For the longest pieces
    first: a piece that no other fits beside stays alone; a piece and one that
    fills the sequence exactly go together; and where only one more piece
    fits, the longest that fits does.  Each such set dominates every other set
    that holds the piece: whatever else could lie there also fits wherever
    the fixed pieces would have gone.  Returns (lengths, number of sequences).
    """
    fixed = []
    changed = True
    while changed:
        changed = False
        for size in np.flatnonzero(counts)[::-1].tolist():
            while counts[size]:
                room = capacity - size
                counts[size] -= 1
                others = np.flatnonzero(counts[:room + 1])
                smallest = int(others[0]) if len(others) else 0
                second = smallest if smallest and counts[smallest] > 1 else int(others[1]) if len(others) > 1 else capacity
                counts[size] += 1
                if not smallest:
                    pieces, n = [size], int(counts[size]) if size > room else 1
                elif int(others[-1]) == room or smallest + second > room:
                    mate = int(others[-1])
                    pieces, n = [size, mate], int(counts[size] // 2 if mate == size else min(counts[size], counts[mate]))
                else:
                    break
                for piece in pieces:
                    counts[piece] -= n
                fixed.append((pieces, n))
                changed = True
    return fixed


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Best-fit decreasing over counts of lengths: each piece goes where the least room is left.

    Sequences with the same content are handled as one, so the work depends
    on the number of lengths, not of pieces.
    """
    open_: dict[int, list[tuple[tuple, int]]] = {}
    for size in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[size])
        while left:
            room = min((r for r in open_ if r >= size), default=capacity)
            content, n = open_[room].pop() if room in open_ else ((), left)
            if room in open_ and not open_[room]:
                del open_[room]
            each = min(room // size, left)
            used = min(n, left // each)
            if content and n > used:
                open_.setdefault(room, []).append((content, n - used))
            open_.setdefault(room - each * size, []).append(((content, size, each), used))
            left -= used * each
    packed = []
    for content, n in (x for groups in open_.values() for x in groups):
        pieces: list[int] = []
        while content:
            content, size, each = content
            pieces = [size] * each + pieces
        packed.append((pieces, n))
    return packed


def plan_places(counts: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go: (length, first, last, sequence, offset) per run of pieces of one length.

    Piece ``first + k`` of that length goes into sequence ``sequence + k``.
    """
    counts = counts.copy()
    sequence, taken, places = 0, np.zeros(capacity + 1, np.int64), []
    for pieces, n in reduce_by_dominance(counts, capacity) + best_fit(counts, capacity):
        offset = 0
        for size in pieces:
            places.append((size, int(taken[size]), int(taken[size]) + n - 1, sequence, offset))
            taken[size] += n
            offset += size
        sequence += n
    return places


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to pieces of 1 to ``capacity`` tokens.

    Takes rows with doc_id, piece and length.  Only the number of pieces of
    each length decides on the packing, so the plan is made from at most
    ``capacity`` counts; the pieces stay distributed.
    """
    pieces = stored(pieces)
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect():  # one row per length
        counts[row.length] = row.n
    places = pieces.sparkSession.createDataFrame(
        plan_places(counts, capacity), "length bigint, first bigint, last bigint, sequence bigint, offset bigint")
    ranked = number_rows(pieces, "length", ["doc_id", "piece", "ids_crc32"], "nth")
    # the plan's size is bounded by the number of lengths, whatever the number of pieces
    return (ranked.join(F.broadcast(places), "length").where("nth BETWEEN first AND last")
            .withColumn("sequence_id", F.col("sequence") + F.col("nth") - F.col("first"))
            .drop("nth", "first", "last", "sequence"))


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as possible.

    Takes (doc_id, text, ...); a NULL text is empty and has only its end token.
    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset (its place in the sequence, without gaps).
    """
    return (pack_pieces(token_pieces(docs, tokenizer_file, end_id, capacity), capacity)
            .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))
