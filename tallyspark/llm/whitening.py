"""Whitened embeddings: leading components with unit variance and no correlation."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.eigen import leading_eigenvectors
from tallyspark.llm.storage import stored

# Entries are read in steps of 1/64 and shifted to be positive, so that sums are exact
# in any order and vectors that differ by less count once.
STEPS, SHIFT = 64, 1_000_000
LARGEST = 1e12
# components with less than this share of the variance hold nothing but rounding
LEAST_SHARE = 1e-11
SAFE = 1 << 62


def grid_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The whole-number entries of all vectors, end to end, their lengths, and which vectors can be used."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = column.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    usable = np.abs(entries) <= LARGEST
    bad = np.bincount(np.repeat(np.arange(len(lengths)), lengths)[~usable], minlength=len(lengths))
    grid = np.floor(STEPS * np.where(usable, entries, 0.0)).astype(np.int64) + SHIFT
    return grid, lengths, (lengths > 0) & (bad == 0)


def distinct_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Each usable vector once, as whole numbers ``x``; copies are dropped before anything is shuffled."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid, lengths, usable = grid_vectors(batch.column(0))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(grid))
            yield pa.RecordBatch.from_arrays([lists.filter(pa.array(usable))], ["x"])

    return vectors.select(column).mapInArrow(read, "x array<bigint>").distinct()


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def exact_offsets(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """n * x - sums, exact; Python's integers take over where 64 bits are too few."""
    if n * max(int(np.abs(x).max(initial=0)), 1) < SAFE:
        return n * x - np.array(sums, np.int64)
    return n * x.astype(object) - np.array(sums, object)


def squared_lengths(offsets: np.ndarray) -> list[int | None]:
    """The exact sum of each row's squares; None where it exceeds 64 bits."""
    if offsets.dtype != object and (offsets.astype(float) ** 2).sum(1).max(initial=0) < SAFE:
        return (offsets * offsets).sum(1).tolist()
    total = [sum(int(v) ** 2 for v in row) for row in offsets]
    return [t if t < 1 << 63 else None for t in total]


def covariance(fit: DataFrame, n: int, sums: list[int], axes: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the distinct vectors, or of their projections on ``axes``, over all of them.

    Each task centres its vectors and adds up their products; one number per
    pair of dimensions comes back from all tasks together.
    """
    shared = fit.sparkSession.sparkContext.broadcast(axes)  # dimensions x components

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                centred = (exact_offsets(_matrix(batch.column(0)), n, sums) / n).astype(float)
                centred = centred if shared.value is None else centred @ shared.value
                total = centred.T @ centred + (0.0 if total is None else total)
        if total is not None:
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "v"])

    cells = fit.mapInArrow(multiply, "i bigint, j bigint, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    size = int(cells["i"].max()) + 1
    result = np.zeros((size, size))
    result[cells["i"], cells["j"]] = cells["v"]
    return (result + result.T) / (2 * n)


@dataclass
class Whitening:
    """What all vectors share: number and sums of the distinct vectors, and the components."""

    n: int
    sums: list[int]
    axes: np.ndarray  # dimensions x components, each unit vector over its standard deviation
    explained: list[float]
    identity_error: float


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 16) -> Whitening | None:
    """Learn the components from every distinct vector; None if none of them varies.

    Vectors of another length than most (ties: the longer) are left out.  The
    distinct vectors are stored once and read three times: for sums, covariance
    and the check of the result.  The driver holds matrices of the vectors' length only.
    """
    fit = stored(distinct_vectors(vectors, column))
    size = fit.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if size is None:
        return None
    fit, n = fit.where(F.size("x") == size["size"]), size["count"]
    entries = fit.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("s"))
    sums = [int(r.s) for r in sorted(entries.collect())]
    spread = covariance(fit, n, sums)
    values, axes = leading_eigenvectors(spread, components)
    real = values > LEAST_SHARE * np.trace(spread)
    if not real.any():
        return None
    axes = axes[:, real] / np.sqrt(values[real])
    error = np.abs(covariance(fit, n, sums, axes) - np.eye(axes.shape[1])).max()
    return Whitening(n, sums, axes, (values[real] / np.trace(spread)).tolist(), float(error))


def whiten_vectors(vectors: DataFrame, model: Whitening | None, column: str = "embedding") -> DataFrame:
    """Add to every usable vector ``whitened`` (one number per component) and ``deviation``.

    deviation is the sum over the dimensions of (n * x - sums)**2, NULL beyond 64
    bits.  Rows whose vector is NULL, empty, of another length, or holds a NULL,
    infinite or NaN entry or one beyond 1e12 are left out.  Without a model no row
    is returned.  Columns named like the results are replaced.
    """
    vectors = vectors.drop(*{"whitened", "deviation"} - {column})
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema if f.name != column]
                       + ["deviation bigint", "whitened array<double>"])
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches if model else ():
            grid, lengths, usable = grid_vectors(batch.column(column))
            usable &= lengths == len(model.sums)
            offsets = exact_offsets(grid[np.repeat(usable, lengths)].reshape(-1, len(model.sums)), model.n, model.sums)
            whitened = (offsets / model.n).astype(float) @ model.axes
            at = np.arange(0, whitened.size + 1, whitened.shape[1])
            kept = batch.filter(pa.array(usable)).drop_columns([column])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(squared_lengths(offsets), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(whitened.ravel()))],
                [*kept.schema.names, "deviation", "whitened"])

    return vectors.mapInArrow(project, schema)
