"""Event selection: billing filters, period selection, internal services, billable events.

Date bounds are turned into ranges on the zone-less timestamp itself, so they
reach the Parquet scan as pushed filters instead of a per-row date function.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.functions import periods
from tallyspark.operators import metering
from tallyspark.operators.joins import checked_broadcast
from tallyspark.operators.plan_terms import DEFAULT_EVENT, plan_meters

INTERNAL_SERVICES = ["gateway", "client_api", "onboarding"]


# Events of the busiest company (most stored events, ties by id) in the first
# quarter of 2025, both ends inclusive.
BUSIEST_COMPANY_QUARTER_EVENTS_SQL = """
SELECT company_id, event_timestamp, service_name, event_name, flow_id, form_name, session_id, ingested_at
FROM usage_events
WHERE company_id = (SELECT company_id FROM usage_events WHERE company_id IS NOT NULL AND company_id <> ''
                    GROUP BY company_id ORDER BY COUNT(*) DESC, company_id LIMIT 1)
  AND CAST(event_timestamp AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
"""

SECOND_QUARTER_2025_EVENTS_SQL = """
SELECT company_id, event_timestamp, service_name, event_name, flow_id, form_name, session_id, ingested_at
FROM usage_events
WHERE CAST(date_trunc('quarter', event_timestamp) AS DATE) = DATE '2025-04-01'
"""

CUSTOMER_SERVICE_EVENTS_SQL = """
SELECT company_id, event_timestamp, COALESCE(NULLIF(service_name, ''), 'unknown') AS service_name, event_name,
       flow_id, form_name, session_id, ingested_at
FROM usage_events
WHERE COALESCE(NULLIF(service_name, ''), 'unknown') NOT IN ('gateway', 'client_api', 'onboarding')
"""


def ts_literal(day: dt.date) -> F.Column:
    """Midnight UTC of ``day`` as a zone-less timestamp literal."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def filter_events(events: DataFrame, company_id: str | None = None, service: str | None = None,
                  date_from: str | None = None, date_to: str | None = None) -> DataFrame:
    """Keep events matching every given filter; the date range is inclusive at both ends.

    Empty or absent arguments are ignored.  Dates must be 'YYYY-MM-DD'.
    """
    cond = None

    def add(c):
        nonlocal cond
        cond = c if cond is None else cond & c

    if company_id:
        add(F.col("company_id") == F.lit(company_id))
    if service:
        add(F.col("service_name") == F.lit(service))
    partitioned = "event_month" in events.columns
    if date_from:
        start = periods.parse_date(date_from, "date_from")
        add(F.col("event_timestamp") >= ts_literal(start))
        if partitioned:
            add(F.col("event_month") >= F.lit(start.replace(day=1)))
    if date_to:
        end = periods.parse_date(date_to, "date_to") + dt.timedelta(days=1)
        add(F.col("event_timestamp") < ts_literal(end))
        if partitioned:
            add(F.col("event_month") < F.lit(periods.next_period(end.replace(day=1), "MONTH")))
    return events if cond is None else events.where(cond)


def filter_period(events: DataFrame, unit: str, period_start) -> DataFrame:
    """Events of the month, quarter or year starting on ``period_start``.

    A date that starts no period of ``unit`` matches nothing.
    """
    unit = periods.normalize_unit(unit)
    start = periods.parse_date(period_start, "period_start")
    if not periods.is_period_start(start, unit):
        return events.where(F.lit(False))
    end = periods.next_period(start, unit)
    cond = (F.col("event_timestamp") >= ts_literal(start)) & (F.col("event_timestamp") < ts_literal(end))
    if "event_month" in events.columns:
        # month partitions of a partitioned event table are pruned as well
        cond = cond & (F.col("event_month") >= F.lit(start)) & (F.col("event_month") < F.lit(end))
    return events.where(cond)


def exclude_internal_services(events: DataFrame) -> DataFrame:
    """Drop internal services; a NULL or empty service is kept as 'unknown'."""
    service = F.coalesce(F.nullif(F.col("service_name"), F.lit("")), F.lit("unknown"))
    out = events.withColumn("service_name", service)
    return out.where(~F.col("service_name").isin(INTERNAL_SERVICES))


def billable_events(events: DataFrame, plans: DataFrame) -> DataFrame:
    """Events that count under their company's meter, or the default event without a plan.

    Custom meters keep the events satisfying their stored filter; one branch
    per distinct filter text is unioned to the single-pass part.
    """
    pm = plan_meters(plans).select("company_id", "meter_source", "meters", "custom_filter")
    ev = events.where(F.col("company_id").isNotNull() & (F.col("company_id") != ""))
    joined = ev.join(checked_broadcast(pm, bound_by=plan_meters(plans)), "company_id", "left")
    keep = (F.when(F.col("meter_source").isNull(), F.col("event_name") == F.lit(DEFAULT_EVENT))
             .when(F.col("meter_source") != "custom", F.size(metering.matching_meters(F.col("meters"))) > 0)
             .otherwise(F.lit(False)))
    out = joined.where(F.coalesce(keep, F.lit(False))).select(*schemas.EVENT_COLUMNS)
    custom = pm.where(F.col("meter_source") == "custom").select(
        "company_id", F.lit("").alias("custom_aggregate"), "custom_filter")
    texts = sorted({r["custom_filter"] for r in custom.select("custom_filter").distinct().collect()}, key=str)
    pairs = [{"custom_aggregate": "", "custom_filter": t} for t in texts]
    if pairs:
        sub = metering.custom_scope(ev, custom, pairs, bound_by=plan_meters(plans))
        for _, branch in metering.custom_branches(sub, pairs):
            out = out.unionByName(branch.select(*schemas.EVENT_COLUMNS))
    return out
