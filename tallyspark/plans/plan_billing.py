"""The plan billing report: meter, roll months up to periods, then price.

One job bills every company.  The event log is scanned once for all
non-custom meters (joined on company to a one-row-per-company meter table),
aggregated to (company, month, meter) with exact distinct sessions, and only
these small monthly rows are rolled up and priced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.functions import periods, tiers
from tallyspark.operators import filters, metering, rating
from tallyspark.operators.joins import checked_broadcast
from tallyspark.operators.plan_terms import METER_ENTRY, plan_meters


def report_meters(plans: DataFrame) -> DataFrame:
    """Per metered company: its meter array by the billing precedence.

    Custom meters get an empty array (they are counted by their SQL); entries
    of service-priced plans are tagged 'priced_service' so that their usage
    stays per service.
    """
    pm = plan_meters(plans)
    empty = F.array().cast(f"array<{METER_ENTRY}>")
    meters = (F.when(F.col("meter_source") == "custom", empty)
               .when(F.col("meter_source") == "service_pricing",
                     F.transform("meters", lambda m: m.withField("kind", F.lit("priced_service"))))
               .otherwise(F.col("meters")))
    return pm.select("company_id", "meter_source", meters.alias("meters"))


def monthly_plan_usage(events: DataFrame, plans: DataFrame) -> DataFrame:
    """Monthly usage by the billing precedence, before pricing.

    Columns: company_id, month, meter_key, usage, first_day, last_day.
    ``meter_key`` is the service for service-priced plans (one row per priced
    service) and NULL otherwise; companies without a plan are metered by the
    default event.  The event log is scanned once for all non-custom meters;
    custom SQL meters add their own (checkpointed) branch.
    """
    meters = report_meters(plans)
    bound = plan_meters(plans)
    mm = metering.meter_monthly(events, meters, include_unmetered=True, bound_by=bound)
    key = F.when(F.col("kind") == "priced_service", F.col("match_value"))
    usage = (mm.groupBy("company_id", "month", key.alias("meter_key"))
             .agg(F.sum(F.col("weight") * F.col("sessions")).cast(schemas.QUANTITY).alias("usage"),
                  F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")))
    custom = metering.custom_monthly(events, metering.custom_meters(plans, by_precedence=True),
                                     metering.custom_sql_texts(plans, by_precedence=True), bound_by=bound)
    custom = custom.select("company_id", "month", F.lit(None).cast("string").alias("meter_key"), "usage",
                           "first_day", "last_day")
    return usage.unionByName(custom)


def price_period_total(n: F.Column, levels: str = "levels") -> F.Column:
    """Payment of a period's total: flat, marginal or volume by the plan's model."""
    has_levels = F.coalesce(F.size(levels), F.lit(0)) > 0
    model = F.col("pricing_model")
    base = F.col("SingalActionCost")
    return (F.when(~has_levels | (model == "flat"), n * base)
             .when(model == "tiered_marginal", tiers.marginal_cost(n, F.col(levels)))
             .otherwise(n * tiers.volume_rate(n, F.col(levels), base))).cast(schemas.AMOUNT)


def plan_billing_report(events: DataFrame, plans: DataFrame, unit: str = "MONTH", company_id: str | None = None,
                        service: str | None = None, date_from: str | None = None,
                        date_to: str | None = None) -> DataFrame:
    """Bill every company under its plan per month, quarter or year.

    Filters apply to events before metering, so tiers and minimums see only
    the selected events.  A quarter is priced as one total against the plan's
    levels (levels are monthly, so this is an approximation, kept because
    it is how plans are billed).  Service-priced plans price each
    service's count at its own price instead.
    """
    unit = periods.normalize_unit(unit)
    ev = filters.filter_events(events, company_id, service, date_from, date_to)
    monthly = monthly_plan_usage(ev, plans)
    pm = plan_meters(plans)
    per_key = (monthly.groupBy("company_id", periods.period_start(F.col("month"), unit).alias("period_start"),
                               "meter_key")
               .agg(F.sum("usage").alias("n"), F.min("first_day").alias("first_day"),
                    F.max("last_day").alias("last_day")))
    prices = checked_broadcast(pm.select("company_id", "service_pricing"), bound_by=pm)
    price = F.coalesce(F.try_element_at(F.col("service_pricing"), F.col("meter_key")), F.lit(0).cast(schemas.MONEY))
    lines = per_key.join(prices, "company_id", "left").withColumn(
        "line_amount", F.when(F.col("meter_key").isNotNull(), F.col("n") * price))
    rolled = (lines.groupBy("company_id", "period_start")
              .agg(F.sum("n").cast(schemas.QUANTITY).alias("transaction_count"),
                   F.sum("line_amount").cast(schemas.AMOUNT).alias("service_amount"),
                   (F.datediff(F.max("last_day"), F.min("first_day")) + 1).cast("int").alias("active_days"))
              .where(F.col("transaction_count") != 0))
    terms = checked_broadcast(pm.select("company_id", "meter_source", "SingalActionCost", "minMonthlyCost",
                                        "currency", "levels", "pricing_model", F.lit(True).alias("has_plan")),
                              bound_by=pm)
    priced = rolled.join(terms, "company_id", "left")
    payment = F.when(F.col("meter_source") == "service_pricing", F.col("service_amount")) \
        .otherwise(price_period_total(F.col("transaction_count")))
    minimum = rating.minimum_charge(F.col("active_days"), F.col("minMonthlyCost"))
    return priced.select(
        "company_id", "period_start", periods.time_label(F.col("period_start"), unit).alias("time_label"),
        "transaction_count", "active_days",
        F.when(F.col("has_plan"), rating.floored_total(minimum, payment)).alias("total_payment"),
        F.when(F.col("has_plan"), F.coalesce(F.col("currency"), F.lit("USD"))).alias("currency"))
