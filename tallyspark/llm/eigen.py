"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix is reduced to three diagonals by Householder reflections.  Counting
the negative pivots of the shifted diagonals (Sturm's count) tells how many
eigenvalues lie below a number, so bisection finds each by itself.  Inverse
iteration gives the vectors, and vectors of close eigenvalues are kept
orthogonal to each other.
"""

from __future__ import annotations

import numpy as np

BISECTIONS, ITERATIONS = 120, 4
CLUSTER_GAP = 1e-3
EPSILON = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and reflections (one a row) of the reduced matrix."""
    a = np.array(matrix, float)
    n = len(a)
    mirrors = np.zeros((max(n - 2, 0), n))
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if not length:
            continue
        v /= length
        mirrors[k, k + 1:] = v
        rest = a[k + 1:, k + 1:]
        w = rest @ v
        w -= (v @ w) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        column = a[k + 1:, k]
        column -= 2 * (v @ column) * v
        a[k, k + 1:] = column
    return np.diag(a).copy(), np.diag(a, 1).copy(), mirrors


def count_below(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each of the ``shifts``."""
    tiny = np.finfo(float).tiny / EPSILON
    count, pivot = np.zeros(len(shifts), int), np.ones(len(shifts))
    for d, b in zip(diagonal, np.concatenate([[0.0], beside]), strict=True):
        pivot = d - shifts - b * b / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling."""
    n = len(diagonal)
    reach = np.abs(np.concatenate([beside, [0.0]])) + np.abs(np.concatenate([[0.0], beside]))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    margin = EPSILON * n * max(abs(low[0]), abs(high[0]))
    low, high = low - margin, high + margin
    wanted = n - np.arange(k)  # the largest is the n-th from below
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        above = count_below(diagonal, beside, middle) >= wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    return (low + high) / 2


def solve_shifted(diagonal: np.ndarray, beside: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solve (T - shift) x = right by elimination that swaps neighbouring rows; pivots are ``least`` in size at least."""
    n = len(diagonal)
    rows = [(0.0, 0.0, 0.0)] * n
    x = right.tolist()
    d, b = (diagonal - shift).tolist(), [*beside.tolist(), 0.0]
    now = (d[0], b[0], 0.0)
    for k in range(n - 1):
        below = (b[k], d[k + 1], b[k + 1])
        if abs(below[0]) > abs(now[0]):
            now, below, x[k], x[k + 1] = below, now, x[k + 1], x[k]
        pivot = now[0] if abs(now[0]) > least else least
        rows[k] = (pivot, now[1], now[2])
        factor = below[0] / pivot
        now = (below[1] - factor * now[1], below[2] - factor * now[2], 0.0)
        x[k + 1] -= factor * x[k]
    rows[-1] = (now[0] if abs(now[0]) > least else least, 0.0, 0.0)
    x += [0.0, 0.0]
    for k in range(n - 1, -1, -1):
        x[k] = (x[k] - rows[k][1] * x[k + 1] - rows[k][2] * x[k + 2]) / rows[k][0]
    return np.array(x[:n])


def leading_eigenvectors(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    n = len(matrix)
    k = min(k, n)
    size = float(np.abs(matrix).max(initial=0.0))
    if not k or not size:
        return np.zeros(k), np.eye(n, k)
    diagonal, beside, mirrors = tridiagonal(matrix / size)
    values = largest_eigenvalues(diagonal, beside, k)
    random = np.random.default_rng(7)
    vectors = np.zeros((n, k))
    first = 0  # of the present cluster
    for j, value in enumerate(values):
        if j and values[j - 1] - value > CLUSTER_GAP * abs(values[0]):
            first = j
        cluster = vectors[:, first:j]
        x = random.standard_normal(n)
        for _ in range(ITERATIONS):
            x = solve_shifted(diagonal, beside, value, x / np.linalg.norm(x), EPSILON)
            x /= np.abs(x).max()
            for _ in range(2):  # once more removes what rounding left
                x -= cluster @ (cluster.T @ x)
        vectors[:, j] = x / np.linalg.norm(x)
    for v in mirrors[::-1]:
        vectors -= 2 * np.outer(v, v @ vectors)
    return values * size, vectors
