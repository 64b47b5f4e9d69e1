"""Terms documents stored as JSON files, and appends to the event table.

A plan file is one JSON array of plan documents; its position in the array
is the plan's ``plan_idx`` ("first plan" means lowest position), so files are
read whole and exploded with their positions rather than split by line.
Company files are JSON arrays of company documents (a single object is
accepted too).  Tier bounds may be numbers or the text 'unlimited'; both are
kept as text and validated where they are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark import schemas
from tallyspark.functions import periods


def _whole_files(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("content")))


def read_plan_documents(spark: SparkSession, path: str) -> DataFrame:
    """Plans from JSON files holding one array each; ``plan_idx`` is the array position.

    With several files, positions continue across files in path order.
    Malformed files raise.
    """
    files = _whole_files(spark, path)
    parsed = files.select("source_file", F.from_json("content", T.ArrayType(schemas.PLAN_DOCUMENT),
                                                     {"mode": "FAILFAST"}).alias("docs"))
    exploded = parsed.select("source_file", F.posexplode("docs").alias("pos", "doc"))
    sizes = parsed.select("source_file", F.size("docs").alias("n"))
    from pyspark.sql import Window
    offsets = sizes.withColumn("offset", F.coalesce(F.sum("n").over(
        Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = exploded.join(offsets.select("source_file", "offset"), "source_file")
    return out.select((F.col("offset") + F.col("pos")).cast("long").alias("plan_idx"), "doc.*")


def read_company_documents(spark: SparkSession, path: str) -> DataFrame:
    """Company documents from JSON files (an array of documents, or one document per file)."""
    files = _whole_files(spark, path)
    as_array = F.when(F.ltrim("content").startswith("["),
                      F.from_json("content", T.ArrayType(schemas.COMPANIES), {"mode": "FAILFAST"})) \
        .otherwise(F.array(F.from_json("content", schemas.COMPANIES, {"mode": "FAILFAST"})))
    return files.select(F.explode(as_array).alias("doc")).select("doc.*")


def append_events(events: DataFrame, target: str) -> None:
    """Append event rows to the event table at ``target``, partitioned by UTC month.

    Rows the table cannot hold (no event name or arrival time) are rejected:
    the append raises before writing anything.
    """
    rejected = events.where(F.col("event_name").isNull() | F.col("ingested_at").isNull()).limit(1).count()
    if rejected:
        raise ValueError("events without event_name or ingested_at cannot be appended")
    rows = events.select(*schemas.EVENT_COLUMNS).withColumn("event_month", periods.month_start())
    (rows.write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "1")
     .partitionBy("event_month").parquet(target))
