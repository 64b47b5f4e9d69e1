"""Monthly distinct sessions of the default event, kept current as events stream in.

Spark rejects streaming distinct aggregates, so the count is built from two
stateful steps: ``dropDuplicates`` on (company, month, session) and a count
per (company, month).  No watermark is set: an event however late still
restates its month, which is what billing needs; the deduplication state
therefore holds every counted session and belongs in the RocksDB state store
on a cluster.  The result table is rewritten whole on every micro-batch
(complete mode); it has one row per company-month, not per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.functions import periods
from tallyspark.operators.plan_terms import DEFAULT_EVENT, non_empty
from tallyspark.streaming.tables import stream_table

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def session_counts(stream: DataFrame, event_name: str = DEFAULT_EVENT) -> DataFrame:
    """Streaming (company_id, month, sessions) over a stream of event rows."""
    ev = stream.where(non_empty(F.col("company_id")) & F.col("event_timestamp").isNotNull()
                      & (F.col("event_name") == F.lit(event_name)) & F.col("session_id").isNotNull())
    keyed = ev.select("company_id", periods.month_start().alias("month"), "session_id")
    distinct = keyed.dropDuplicates(["company_id", "month", "session_id"])
    return distinct.groupBy("company_id", "month").agg(F.count(F.lit(1)).alias("sessions"))


def run_monthly_sessions(spark: SparkSession, source: str, checkpoint: str, target: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Process every file of the event table at ``source`` and keep ``target`` current.

    Progress and state live in ``checkpoint``; a restart resumes from it
    without double counting.  Returns when all available files are processed.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    counts = session_counts(stream_table(spark, source, schemas.EVENTS, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").option("mapreduce.fileoutputcommitter.algorithm.version", "1").parquet(target)
        batch.sparkSession.catalog.refreshByPath(target)

    query = (counts.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
