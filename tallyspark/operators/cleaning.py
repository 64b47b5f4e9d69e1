"""A clean event log for billing: one row per event, repaired keys, and every stored row accounted for."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark import schemas

EDGE_SPACES = " \t\r\n"
REPAIRED = ("company_id", "service_name")
EVENT_KEYS = [c for c in schemas.EVENT_COLUMNS if c != "ingested_at"]
# A task keeps all its different events in memory, about 300 bytes each and twice.
EVENTS_PER_TASK = 250_000

CLEAN_EVENTS_SQL = """
WITH repaired AS (
  SELECT nullif(translate(trim(company_id, E' \\t\\r\\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS company_id,
         event_timestamp,
         nullif(translate(trim(service_name, E' \\t\\r\\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS service_name,
         event_name, flow_id, form_name, session_id, ingested_at
  FROM usage_events
)
SELECT company_id, event_timestamp, service_name, event_name, flow_id, form_name, session_id,
       min(ingested_at) AS ingested_at, count(*) AS copies
FROM repaired WHERE company_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY company_id, event_timestamp, service_name, event_name, flow_id, form_name, session_id
"""


def repaired_key(text: F.Column) -> F.Column:
    """``text`` without spaces, tabs and line breaks at its ends and with A-Z as a-z; NULL if nothing is left."""
    return F.nullif(F.translate(F.btrim(text, F.lit(EDGE_SPACES)), ascii_uppercase, ascii_lowercase), F.lit(""))


def repair_events(events: DataFrame) -> DataFrame:
    """Events with repaired company ids and service names; other columns stay as stored."""
    return events.select(*[repaired_key(F.col(c)).alias(c) if c in REPAIRED else F.col(c) for c in schemas.EVENT_COLUMNS])


def clean_events(events: DataFrame) -> DataFrame:
    """One row per event that can be billed, with its earliest arrival and the number of stored ``copies``.

    Rows are the same event when all columns but the arrival time are equal, NULL
    counting as equal to NULL.  Few events have copies, so rows are dealt to tasks by
    event before they are grouped, in parts whose size does not depend on the log's.
    """
    usable = repair_events(events).where("company_id IS NOT NULL AND event_timestamp IS NOT NULL")
    parts = max(events.sparkSession.sparkContext.defaultParallelism, events.count() // EVENTS_PER_TASK + 1)
    return usable.repartition(parts, *EVENT_KEYS).groupBy(*EVENT_KEYS).agg(F.min("ingested_at").alias("ingested_at"), F.count(F.lit(1)).alias("copies")) \
        .select(*schemas.EVENT_COLUMNS, "copies")


def unusable_events(events: DataFrame) -> DataFrame:
    """The stored rows that cannot be billed, as they are, with the ``reason``."""
    reason = (F.when(repaired_key(F.col("company_id")).isNull(), F.lit("no company_id"))
               .when(F.col("event_timestamp").isNull(), F.lit("no event_timestamp")))
    return events.select(*schemas.EVENT_COLUMNS, reason.alias("reason")).where("reason IS NOT NULL")
