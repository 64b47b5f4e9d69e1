"""Read the billing tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its explicit schema.

    The schema is given, not inferred, so column pruning and filter pushdown
    reach the Parquet scan and a drifting file fails loudly.
    """
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def scan_events(spark: SparkSession, folder: str) -> DataFrame:
    """The event log (eight columns)."""
    return read_table(spark, folder, "usage_events")


def read_plans(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "billing_plans")


def read_companies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "company_contracts")


def read_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_taxonomy")
