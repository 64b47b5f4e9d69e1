"""Stored tables: idempotent appends and month-partition replacement.

Writes use Spark's job-level output commit, so a failed write leaves no
partial output and a rerun of the same step converges to the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

COMMIT = {"mapreduce.fileoutputcommitter.algorithm.version": "1"}


def read_store(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing was stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def not_stored(df: DataFrame, path: str, key_cols: list[str]) -> DataFrame:
    """The rows of ``df`` whose key the table at ``path`` does not hold yet."""
    existing = read_store(df.sparkSession, path, df.schema)
    if existing is None:
        return df
    stored = existing.select(*[existing[c].alias(f"stored_{c}") for c in key_cols]).distinct()
    same = None
    for c in key_cols:
        cond = df[c].eqNullSafe(stored[f"stored_{c}"])
        same = cond if same is None else same & cond
    return df.join(stored, same, "left_anti")


def append(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Append the rows of ``df`` to the table at ``path``."""
    writer = df.write.mode("append").options(**COMMIT)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    df.sparkSession.catalog.refreshByPath(path)


def append_new(df: DataFrame, path: str, key_cols: list[str], partition_by: str | None = None) -> None:
    """Append the rows of ``df`` whose key is not stored yet.

    Rows are keyed by ``key_cols``, so running the same load twice appends
    nothing the second time.
    """
    append(not_stored(df, path, key_cols), path, partition_by)


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**COMMIT)
       .partitionBy(partition_by).parquet(path))
    df.sparkSession.catalog.refreshByPath(path)


def overwrite_table(df: DataFrame, path: str, partition_by: str) -> None:
    """Replace the whole table at ``path``, partitions without new rows included."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static").options(**COMMIT)
       .partitionBy(partition_by).parquet(path))
    df.sparkSession.catalog.refreshByPath(path)


def clear_partition(spark: SparkSession, path: str, partition_col: str, value: str, schema) -> None:
    """Leave partition ``partition_col=value`` present but empty.

    Dynamic overwrite cannot touch a partition for which there are no new
    rows, so a refreshed month whose result is now empty is overwritten with
    an empty file of the table's schema instead.
    """
    cols = [f for f in schema.fields if f.name != partition_col]
    from pyspark.sql.types import StructType
    empty = spark.createDataFrame([], StructType(cols))
    empty.coalesce(1).write.mode("overwrite").options(**COMMIT).parquet(f"{path}/{partition_col}={value}")
    # the table's cached file listing still names the replaced files
    spark.catalog.refreshByPath(path)
