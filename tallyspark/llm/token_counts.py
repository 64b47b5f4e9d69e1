"""How many pieces a unigram tokenizer makes of a text, without making them."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tallyspark.llm.words import LONE_SPACE, NEAR_SPACES, slices

CACHED_WORDS = 500_000
SPACE = "▁"
UNKNOWN_PENALTY = 10.0


def read_vocabulary(path: str) -> dict[str, float]:
    """The ordinary pieces of a SentencePiece model and their scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return {model.id_to_piece(k): model.get_score(k) for k in range(model.get_piece_size())
            if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))}


class PieceCounter(dict):
    """Piece counts of words under a unigram vocabulary, each worked out once and remembered.

    One automaton reports every vocabulary piece that ends at a character.  The
    dynamic program keeps, per character, the best score up to it and that
    segmentation's number of pieces.  Of equal scores the one whose last piece is
    longest stands, as in the tokenizer.  A character without a piece of its
    own scores 10 below the worst piece and counts one piece per UTF-8 byte.
    """

    def __init__(self, vocabulary: dict[str, float]):
        super().__init__()
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in vocabulary):
            raise ValueError("pieces that cross words or lines are not supported")
        self.unknown = min(vocabulary.values()) - UNKNOWN_PENALTY
        self.single = {piece for piece in vocabulary if len(piece) == 1}
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()

    def __missing__(self, word: str) -> int:
        if "\n" in word:  # a line end is always a piece of its own
            parts = word.split("\n")
            return sum(map(self.__getitem__, parts)) + len(parts) - 1
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = n = self._count(word)
        return n

    def _count(self, word: str) -> int:
        ending: list[list[tuple[int, float]]] = [[] for _ in range(len(word) + 1)]
        for last, piece in self.pieces.iter(word):  # of pieces with one end, the longest comes first
            ending[last + 1].append(piece)
        scores, counts = [0.0], [0]
        for end, char in enumerate(word, 1):
            best, count = float("-inf"), 0
            for length, score in ending[end]:
                if scores[end - length] + score > best:
                    best, count = scores[end - length] + score, counts[end - length] + 1
            if char not in self.single and scores[-1] + self.unknown > best:
                best, count = scores[-1] + self.unknown, counts[-1] + len(char.encode())
            scores.append(best)
            counts.append(count)
        return counts[-1]

    def text_pieces(self, text: str) -> int:
        """The number of pieces of a whole text, with a space put before it."""
        if not text:
            return 0
        words = LONE_SPACE.split(text) if NEAR_SPACES.search(text) else text.split(" ")
        return sum([self[SPACE + word.replace(" ", SPACE)] for word in words])


_LOADED: dict[str, PieceCounter] = {}


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Add n_tokens: the pieces of each whole text under the vocabulary of a SentencePiece model.

    The vocabulary is read as a unigram model with the file's scores.  NULL and
    empty texts have no pieces.  A column named n_tokens is replaced.
    """
    docs = docs.drop("n_tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_file not in _LOADED:
            _LOADED[model_file] = PieceCounter(read_vocabulary(model_file))
        counter = _LOADED[model_file]
        for batch in slices(batches):
            counts = [counter.text_pieces(text or "") for text in batch.column("text").to_pylist()]
            yield batch.append_column("n_tokens", pa.array(counts, pa.int64()))

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + ["n_tokens bigint"])
    return docs.mapInArrow(count, schema)
