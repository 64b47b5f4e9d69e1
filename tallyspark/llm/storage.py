"""Intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tallyspark.session import shared_path

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """``df`` written as a table below the shared folder and read back.

    This cuts the lineage, so a lost executor costs no earlier step, and lets
    Spark delete the step's shuffle files at once.  Later joins are planned from
    the table's true size.  Parquet holds at least a hundred rows in memory while
    writing, and thousands while reading, but never rows of two files; for rows of
    several megabytes ``rows_per_file`` bounds both.
    """
    spark = df.sparkSession
    path = shared_path(spark, "intermediate", uuid.uuid4().hex)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
