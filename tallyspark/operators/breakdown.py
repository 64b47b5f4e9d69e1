"""Drill-down of one billing period per service, for every company at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.functions import periods
from tallyspark.operators import filters, metering
from tallyspark.operators.joins import checked_broadcast
from tallyspark.operators.plan_terms import METER_ENTRY, governing_plans, non_empty, summed_weights


def _period_events(events, unit, period_start, service=None, date_from=None, date_to=None):
    ev = filters.filter_period(events, unit, period_start)
    ev = filters.filter_events(ev, service=service, date_from=date_from, date_to=date_to)
    return ev.where(non_empty(F.col("company_id")))


def breakdown_actions(events: DataFrame, plans: DataFrame, unit: str, period_start,
                      service: str | None = None) -> DataFrame:
    """Per company and service (NULL and empty kept apart): the plan's action count in one period.

    The count follows the plan's weighted actions, else its own SQL, else
    distinct sessions of the default event; companies without a plan use the
    default.  ``active_days`` counts distinct days, across services, of the
    company's events that pass the plan's filter: its weighted event names, else
    its own filter text, else none.
    """
    ev = _period_events(events, unit, period_start, service)
    br = F.col("billing_rules")
    wa = br["weighted_actions"]
    has_wa = F.coalesce(F.size(wa), F.lit(0)) > 0
    has_sql = metering.has_custom_sql()
    empty = F.array().cast(f"array<{METER_ENTRY}>")
    meters = governing_plans(plans).select(
        "company_id",
        F.when(has_wa, summed_weights(wa, "event_name", "weight"))
         .when(has_sql, empty).otherwise(metering.default_meters()).alias("meters"),
        (has_wa | has_sql).alias("filtered"))
    # Unmatched events are kept (NULL entry) because without a filter active days count every event of the company.
    valid = metering.valid_events(ev).select("company_id", "service_name", "event_name", "session_id",
                                             periods.event_date().alias("day"))
    joined = valid.join(checked_broadcast(meters, bound_by=governing_plans(plans)), "company_id", "left")
    entries = F.coalesce(F.col("meters"), metering.default_meters())
    # every event paired with each meter entry of its company; pairs that do not match keep no name,
    # and carry their day only where the plan has no filter
    exploded = joined.select("company_id", "service_name", "event_name", "session_id", "day", "filtered",
                             F.explode_outer(entries).alias("entry"))
    e = F.col("entry")
    hit = F.coalesce((e["kind"] == "event") & (e["match_value"] == F.col("event_name")), F.lit(False))
    passes = hit | ~F.coalesce(F.col("filtered"), F.lit(False))
    exploded = exploded.withColumn("m", F.when(hit, e)).withColumn("day", F.when(passes, F.col("day")))
    name = F.col("m.match_value")
    # a group's day set holds at most the days of one period, however many events it has
    per_name = (exploded.groupBy("company_id", "service_name", name.alias("name"), F.col("m.weight").alias("weight"))
                .agg(F.count_distinct(F.when(name.isNotNull(), F.col("session_id"))).alias("sessions"),
                     F.collect_set("day").alias("days")))
    per_service = (per_name.groupBy("company_id", "service_name")
                   .agg(F.sum(F.when(F.col("name").isNotNull(), F.col("weight") * F.col("sessions")))
                        .cast(schemas.QUANTITY).alias("action_count"),
                        F.array_distinct(F.flatten(F.collect_list("days"))).alias("days")))
    custom = metering.sql_meters(governing_plans(plans).where(~has_wa))
    custom_counts = _custom_by_service(ev, custom, governing_plans(plans))
    # every company with events in the period has rows here, so its days are found without a join
    company = Window.partitionBy("company_id")
    active_days = F.size(F.array_distinct(F.flatten(F.collect_list("days").over(company)))).cast("long")
    rows = per_service.unionByName(custom_counts).withColumn("active_days", active_days)
    return (rows.where(F.col("action_count") > 0)
            .select("company_id", "service_name", "action_count", "active_days"))


def _custom_by_service(ev: DataFrame, custom: DataFrame, bound_by: DataFrame) -> DataFrame:
    found = custom.select("custom_aggregate", "custom_filter").distinct().collect()
    pairs = [{"custom_aggregate": a, "custom_filter": f}
             for a, f in sorted({(r["custom_aggregate"], r["custom_filter"]) for r in found}, key=str)]
    out = ev.sparkSession.createDataFrame([], "company_id string, service_name string, action_count decimal(18,4), days array<date>")
    if not pairs:
        return out
    sub = metering.custom_scope(ev, custom, pairs, bound_by)
    for pair, branch in metering.custom_branches(sub, pairs):
        out = out.unionByName(branch.groupBy("company_id", "service_name").agg(
            F.expr(pair["custom_aggregate"]).cast(schemas.QUANTITY).alias("action_count"),
            F.collect_set(periods.event_date()).alias("days")))
    return out


BREAKDOWN_MODES = ("service_pricing", "service_name_filters", "weighted", "non_internal")


def breakdown_meters(plans: DataFrame) -> DataFrame:
    """Per metered company: its breakdown mode and the services or event names it keeps."""
    br = F.col("billing_rules")
    sp, snf = br["service_pricing"], br["service_name_filters"]
    wa, we = br["weighted_actions"], br["weighted_events"]
    mode = (F.when(F.coalesce(F.size(sp), F.lit(0)) > 0, F.lit("service_pricing"))
             .when(snf.isNotNull(), F.lit("service_name_filters"))
             .when((F.coalesce(F.size(wa), F.lit(0)) > 0) | we.isNotNull(), F.lit("weighted"))
             .otherwise(F.lit("non_internal")))

    def entries(kind, values):
        return F.transform(F.array_distinct(values), lambda v: F.struct(
            F.lit(kind).alias("kind"), v.alias("match_value"), F.lit(1).cast(schemas.QUANTITY).alias("weight")))

    names = F.when(F.coalesce(F.size(wa), F.lit(0)) > 0, F.transform(wa, lambda x: x["event_name"])) \
        .otherwise(F.map_keys(we))
    meters = (F.when(mode == "service_pricing", entries("service", F.map_keys(sp)))
               .when(mode == "service_name_filters", entries("service", snf))
               .when(mode == "weighted", entries("event", names)))
    return governing_plans(plans).select("company_id", mode.alias("mode"), meters.alias("meters"))


def breakdown_sessions(events: DataFrame, plans: DataFrame, unit: str, period_start, service: str | None = None,
                       date_from: str | None = None, date_to: str | None = None) -> DataFrame:
    """Unweighted distinct sessions per company and service in one period, by breakdown mode.

    Modes, first that applies: priced services; listed services; weighted
    event names; otherwise every non-internal service (also for companies
    without a plan).  A NULL or empty service is reported as 'unknown'.
    """
    ev = _period_events(events, unit, period_start, service, date_from, date_to)
    ev = metering.valid_events(ev).select(
        "company_id", "event_name", "service_name", "session_id", periods.event_date().alias("day"),
        F.coalesce(F.nullif(F.col("service_name"), F.lit("")), F.lit("unknown")).alias("shown_service"))
    bm = checked_broadcast(breakdown_meters(plans), bound_by=governing_plans(plans))
    joined = ev.join(bm, "company_id", "left")
    keep = (F.when(F.col("mode").isNull() | (F.col("mode") == "non_internal"),
                   ~F.col("shown_service").isin(filters.INTERNAL_SERVICES))
             .otherwise(F.size(metering.matching_meters(F.col("meters"))) > 0))
    kept = (joined.where(F.coalesce(keep, F.lit(False)))
            .drop("service_name").withColumnRenamed("shown_service", "service_name"))
    counts = (kept.groupBy("company_id", "service_name")
              .agg(F.count_distinct("session_id").alias("action_count"),
                   F.min("day").alias("first_day"), F.max("day").alias("last_day")))
    # the company's span over all kept events, computed on the small aggregated rows
    company = Window.partitionBy("company_id")
    span = (F.datediff(F.max("last_day").over(company), F.min("first_day").over(company)) + 1).cast("int")
    return (counts.withColumn("span_days", span).where(F.col("action_count") > 0)
            .select("company_id", "service_name", "action_count", "span_days"))
