"""Continuous ingest of uploaded event files with the batch acceptance rules.

Each micro-batch of newly arrived file rows goes through the same parser
and the same idempotent load as the batch ingest, so a micro-batch replayed
after a failure appends nothing twice; the streaming checkpoint records which
source files were taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark import schemas
from tallyspark.sources import event_files
from tallyspark.streaming.tables import stream_table


def run_file_ingest(spark: SparkSession, source: str, checkpoint: str, events_path: str, quarantine_path: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Ingest every file of the uploads table at ``source``; return when done."""
    def load(batch: DataFrame, batch_id: int) -> None:
        event_files.load_event_files(batch, events_path, quarantine_path)

    query = (stream_table(spark, source, schemas.EVENT_FILES, max_files_per_trigger).writeStream.foreachBatch(load)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
