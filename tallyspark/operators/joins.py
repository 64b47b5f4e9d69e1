"""Join helpers that broadcast a dimension only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (terms documents, meter rows, taxonomy) shipped to every
# executor.  Beyond it the join is left to the planner: a shuffle join whose
# skewed partitions adaptive execution splits.
DEFAULT_BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 256 << 20


def broadcast_rows_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("tallyspark.broadcast.maxRows", None)
    return int(value) if value else DEFAULT_BROADCAST_ROWS


_CHECKED: dict[tuple[int, int, int], bool] = {}


def is_small(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows and BROADCAST_BYTES bytes as JSON text (remembered per session and plan)."""
    limit = max_rows if max_rows is not None else broadcast_rows_limit(df)
    key = (id(df.sparkSession), df.semanticHash(), limit)
    small = _CHECKED.get(key)
    if small is None:
        size = F.sum(F.octet_length(F.to_json(F.struct("*"))).cast("long"))
        rows, n_bytes = df.limit(limit + 1).agg(F.count(F.lit(1)), size).first()
        small = rows <= limit and (n_bytes or 0) <= BROADCAST_BYTES
        _CHECKED[key] = small
    return small


def checked_broadcast(df: DataFrame, max_rows: int | None = None, bound_by: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast if it holds at most ``max_rows`` rows.

    The bounded count reads at most ``max_rows + 1`` rows of the dimension, so
    the check costs little; a dimension that outgrows the bound is joined by
    shuffle instead of exhausting executor memory.  ``bound_by`` names a
    table with at least as many rows as ``df`` (the one it was derived from
    with one row per key), so that the projections of one dimension used by
    the steps of a job are checked once.
    """
    return F.broadcast(df) if is_small(bound_by if bound_by is not None else df, max_rows) else df
