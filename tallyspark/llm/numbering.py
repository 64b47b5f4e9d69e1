"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 100_000


def number_rows(rows: DataFrame, group: str, key: list[str], name: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``name``: the rows of each ``group`` numbered from 0 without gaps.

    Rows are dealt by their key's hash over blocks of about ``block_rows`` rows.
    Each block is numbered by itself and shifted by the size of the group's
    earlier blocks, so a group that holds most rows is spread over many tasks.
    ``rows`` is read twice and must give the same rows each time.
    """
    blocks = int(rows.count() // block_rows) + 1
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(*key), F.lit(blocks)))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_n"))
    shifts = sizes.select(group, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    inside = Window.partitionBy(group, "_block").orderBy(*key)
    return (rows.join(shifts, [group, "_block"]).withColumn(name, F.col("_shift") + F.row_number().over(inside) - 1)
            .drop("_block", "_shift"))
