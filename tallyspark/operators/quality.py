"""Data-quality views of the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.operators.joins import checked_broadcast
from tallyspark.operators.plan_terms import non_empty


EVENT_QUALITY_SQL = """
WITH groups AS (
  SELECT company_id, event_timestamp, service_name, event_name, flow_id, form_name, session_id, ingested_at,
         COUNT(*) AS n
  FROM usage_events GROUP BY ALL
)
SELECT CAST(date_trunc('month', ingested_at) AS DATE) AS arrival_month,
       CAST(SUM(n) AS BIGINT) AS rows,
       CAST(SUM(n - 1) AS BIGINT) AS repeated_rows,
       CAST(SUM(CASE WHEN company_id IS NULL OR company_id = '' THEN n ELSE 0 END) AS BIGINT) AS missing_company,
       CAST(SUM(CASE WHEN event_timestamp IS NULL THEN n ELSE 0 END) AS BIGINT) AS missing_timestamp,
       CAST(SUM(CASE WHEN session_id IS NULL THEN n ELSE 0 END) AS BIGINT) AS missing_session,
       CAST(SUM(CASE WHEN event_name NOT IN (SELECT raw_event_name FROM event_taxonomy) THEN n ELSE 0 END) AS BIGINT)
         AS unmapped_events,
       CAST(SUM(CASE WHEN event_timestamp IS NOT NULL
                      AND ingested_at >= date_trunc('month', event_timestamp) + INTERVAL 1 MONTH
                     THEN n ELSE 0 END) AS BIGINT) AS closed_month_arrivals,
       CAST(SUM(CASE WHEN ingested_at < event_timestamp THEN n ELSE 0 END) AS BIGINT) AS early_arrivals
FROM groups GROUP BY 1
"""

UNMAPPED_EVENT_NAMES_SQL = """
SELECT event_name, COUNT(*) AS rows, COUNT(DISTINCT NULLIF(company_id, '')) AS companies,
       MIN(event_timestamp) AS first_seen, MAX(event_timestamp) AS last_seen
FROM usage_events
WHERE event_name NOT IN (SELECT raw_event_name FROM event_taxonomy)
GROUP BY 1
"""


def event_quality_report(events: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per arrival month: repeated rows, missing keys, unmapped names, late and early arrivals.

    Repeated rows are found by grouping on all eight columns (one shuffle of
    the log); every other measure is summed over those groups, so the log is
    read once.
    """
    groups = events.groupBy(*schemas.EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    tax = checked_broadcast(taxonomy.select(F.col("raw_event_name").alias("_raw")).distinct())
    g = groups.join(tax, groups["event_name"] == tax["_raw"], "left")
    n = F.col("n")
    ts, arrived = F.col("event_timestamp"), F.col("ingested_at")
    next_month = F.add_months(F.trunc(F.to_date(ts), "MM"), 1).cast("timestamp_ntz")

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("long")

    return (g.groupBy(F.trunc(F.to_date(arrived), "MM").alias("arrival_month"))
            .agg(F.sum(n).cast("long").alias("rows"),
                 F.sum(n - 1).cast("long").alias("repeated_rows"),
                 rows_where(~non_empty(F.col("company_id"))).alias("missing_company"),
                 rows_where(ts.isNull()).alias("missing_timestamp"),
                 rows_where(F.col("session_id").isNull()).alias("missing_session"),
                 rows_where(F.col("_raw").isNull()).alias("unmapped_events"),
                 rows_where(ts.isNotNull() & (arrived >= next_month)).alias("closed_month_arrivals"),
                 rows_where(arrived < ts).alias("early_arrivals")))


def unmapped_event_names(events: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Raw event names of the log that the taxonomy does not map."""
    tax = checked_broadcast(taxonomy.select(F.col("raw_event_name").alias("event_name")).distinct())
    unmapped = events.join(tax, "event_name", "left_anti")
    return (unmapped.groupBy("event_name")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.nullif(F.col("company_id"), F.lit(""))).alias("companies"),
                 F.min("event_timestamp").alias("first_seen"), F.max("event_timestamp").alias("last_seen")))
