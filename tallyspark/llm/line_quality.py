"""Text quality from a conditional random field that labels every line good or bad."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.words import SPACED, WordRule, find_words, slices, text_buffer

# The model is fitted on so many labelled documents at most, each of so many lines at most.
TRAIN_DOCUMENTS, TRAIN_LINES = 2000, 64
STEPS, LEARNING_RATE, PENALTY = 120, 0.3, 1e-3
LINES = WordRule(np.arange(256) != 10, np.arange(256, dtype=np.uint8))
OWN_FEATURES = 10
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"!#$%&*+<=>@^_`{|}~", np.uint8))
CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)
DIGITS = (np.arange(256) >= 48) & (np.arange(256) <= 57)


@dataclass
class TextLines:
    """The lines of some texts that hold a character: text row, length in bytes and features."""

    row: np.ndarray
    length: np.ndarray
    features: np.ndarray


def _between(flags: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[end] - total[start]


def read_lines(texts: pa.Array) -> TextLines:
    """Describe every line by itself and by the lines before and after it."""
    data, offsets = text_buffer(texts)
    lines, words = find_words(data, offsets, LINES), find_words(data, offsets, SPACED)
    n, length = len(lines.start), lines.end - lines.start
    line = np.searchsorted(lines.start, words.start, "right") - 1
    n_words = np.maximum(np.bincount(line, minlength=n), 1)
    pairs = np.unique(np.stack([line.astype(np.uint64), words.hash], 1), axis=0) if len(line) else np.zeros((0, 2), np.uint64)
    same = np.zeros(len(line), bool)
    same[1:] = (words.hash[1:] == words.hash[:-1]) & (line[1:] == line[:-1])
    size = words.end - words.start
    first = np.unique(np.stack([lines.row.astype(np.uint64), lines.hash], 1), axis=0, return_index=True)[1] if n else []
    repeated = np.ones(n, bool)
    repeated[first] = False
    own = np.stack([
        np.minimum(_between(SYMBOLS[data], lines.start, lines.end) / n_words, 4),
        _between(CAPITALS[data], lines.start, lines.end) / np.maximum(length, 1) * 4,
        _between(DIGITS[data], lines.start, lines.end) / np.maximum(length, 1) * 4,
        1 - np.bincount(pairs[:, 0].astype(np.int64), minlength=n) / n_words,
        np.bincount(line, weights=same, minlength=n) / n_words * 4,
        np.minimum(np.bincount(line, weights=size, minlength=n) / n_words / 8, 4),
        np.bincount(line, weights=size <= 3, minlength=n) / n_words * 2,
        repeated, np.log1p(n_words) / 4, np.ones(n)], 1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    if n > 1:
        joined = (lines.row[1:] == lines.row[:-1])[:, None]
        before[1:], after[:-1] = own[:-1] * joined, own[1:] * joined
    return TextLines(lines.row, length, np.concatenate([own, before, after], 1))


@dataclass
class LineModel:
    """Weights of the chain: features for a good line, and scores of neighbouring labels."""

    weights: np.ndarray
    steps: np.ndarray  # [label of a line, label of the next]
    share_good: float


def good_line_chances(row: np.ndarray, emission: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once.

    Returns each line's chance to be good, and each pair of labels' expected
    number of occurrences over neighbouring lines.
    """
    n = len(row)
    if not n:
        return np.zeros(0), np.zeros((2, 2))
    _, start, count = np.unique(row, return_index=True, return_counts=True)
    longest_first = np.argsort(-count, kind="stable")
    start, count = start[longest_first], count[longest_first]
    active = np.searchsorted(-count, -np.arange(count[0]), "left")  # chains longer than each position
    local = np.exp(np.stack([-emission / 2, emission / 2], 1).clip(-30, 30))
    move = np.exp(steps)
    forward, backward = np.empty((n, 2)), np.ones((n, 2))
    state = local[start]
    forward[start] = state / state.sum(1, keepdims=True)
    for k in range(1, count[0]):
        at = start[:active[k]] + k
        state = (forward[at - 1] @ move) * local[at]
        forward[at] = state / state.sum(1, keepdims=True)
    pairs = np.zeros((2, 2))
    for k in range(count[0] - 1, 0, -1):
        at = start[:active[k]] + k
        later = local[at] * backward[at]
        joint = forward[at - 1][:, :, None] * move * later[:, None, :]
        pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        state = later @ move.T
        backward[at - 1] = state / state.sum(1, keepdims=True)
    chance = forward * backward
    return chance[:, 1] / chance.sum(1), pairs


def fit_line_model(row: np.ndarray, features: np.ndarray, good: np.ndarray) -> LineModel:
    """Fit the chain by its likelihood, each line bearing the label of its document.

    ``good`` holds 1 or 0 per line.  Good and bad documents weigh the same in total.
    """
    weights, steps = np.zeros(features.shape[1]), np.zeros((2, 2))
    same = row[1:] == row[:-1]
    seen = np.zeros((2, 2))
    np.add.at(seen, (good[:-1][same], good[1:][same]), 1)
    first, second = [np.zeros(len(weights) + 4) for _ in range(2)]
    balance = np.where(good == 1, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9))
    for step in range(1, STEPS + 1):
        chance, pairs = good_line_chances(row, features @ weights, steps)
        slope = np.concatenate([features.T @ ((good - chance) * balance) / len(row) - PENALTY * weights,
                                ((seen - pairs) / len(row) - 10 * PENALTY * steps).ravel()])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        move = LEARNING_RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        weights, steps = weights + move[:-4], steps + move[-4:].reshape(2, 2)
    return LineModel(weights, steps, float(good[np.unique(row, return_index=True)[1]].mean()))


def learn_line_model(docs: DataFrame, labels: DataFrame) -> LineModel | None:
    """Fit a model on up to TRAIN_DOCUMENTS of the labelled documents, picked by their id's hash.

    ``labels`` has doc_id and quality (1 good, 0 bad).  Of a document with more than
    TRAIN_LINES lines, so many from its middle are taken.  Only line features of the
    sample reach the driver.  Returns None if no labelled document has a line.
    """
    sample = (labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_DOCUMENTS))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = read_lines(batch.column("text"))
            at = np.concatenate([[0], np.cumsum(np.bincount(lines.row, minlength=batch.num_rows))])
            some = np.flatnonzero(np.diff(at))
            start = at[:-1] + np.maximum(np.diff(at) - TRAIN_LINES, 0) // 2
            features = [lines.features[start[k]:min(start[k] + TRAIN_LINES, at[k + 1])].astype(np.float32).tobytes()
                        for k in some.tolist()]
            yield pa.RecordBatch.from_arrays([batch.column("quality").take(pa.array(some)), pa.array(features, pa.binary())],
                                             ["quality", "features"])

    chosen = (docs.join(F.broadcast(sample), "doc_id").select("text", F.col("quality").cast("int"))
              .mapInArrow(describe, "quality int, features binary").orderBy("features").collect())
    if not chosen:
        return None
    features = [np.frombuffer(r.features, np.float32).reshape(-1, 3 * OWN_FEATURES).astype(float) for r in chosen]
    counts = [len(f) for f in features]
    return fit_line_model(np.repeat(np.arange(len(chosen)), counts), np.concatenate(features),
                          np.repeat([r.quality for r in chosen], counts))


def score_documents(docs: DataFrame, model: LineModel | None) -> DataFrame:
    """Add score: the mean chance of a document's lines to be good, weighted by their length.

    Every line of the whole text counts.  A text without lines (NULL, empty or
    only line ends) gets the share of good documents the model has seen; without
    a model every score is 0.5.  A column named score is replaced.
    """
    docs = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = np.full(batch.num_rows, model.share_good if model else 0.5)
            if model:
                lines = read_lines(batch.column("text"))
                chance, _ = good_line_chances(lines.row, lines.features @ model.weights, model.steps)
                total = np.bincount(lines.row, weights=lines.length, minlength=batch.num_rows)
                some = total > 0
                scores[some] = (np.bincount(lines.row, weights=chance * lines.length, minlength=batch.num_rows)[some]
                                / total[some]).clip(0, 1)
            yield batch.append_column("score", pa.array(scores))

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + ["score double"])
    return docs.mapInArrow(score, schema)
