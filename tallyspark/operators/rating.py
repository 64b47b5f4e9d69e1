"""Rating plan usage: flat, volume and marginal level pricing, minimums, service prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.functions import periods, tiers
from tallyspark.operators import metering
from tallyspark.operators.joins import checked_broadcast
from tallyspark.operators.plan_terms import governing_plans

FLAT_PRICE_SQL = """
WITH plan AS (
  SELECT bqCompanyId AS company_id, arg_min(SingalActionCost, plan_idx) AS price
  FROM billing_plans WHERE bqCompanyId IS NOT NULL AND bqCompanyId <> '' GROUP BY 1
), usage AS (
  SELECT company_id, CAST(date_trunc('month', event_timestamp) AS DATE) AS month,
         COUNT(DISTINCT session_id) AS transaction_count
  FROM usage_events
  WHERE company_id IS NOT NULL AND company_id <> '' AND event_timestamp IS NOT NULL
    AND event_name = 'send_create_session_request'
  GROUP BY 1, 2 HAVING COUNT(DISTINCT session_id) > 0
)
SELECT u.company_id, u.month, u.transaction_count,
       CAST(CAST(u.transaction_count AS DECIMAL(20,0)) * CAST(p.price AS DECIMAL(18,6)) AS DECIMAL(28,6)) AS payment
FROM usage u JOIN plan p USING (company_id)
"""


def minimum_charge(active_days: F.Column, monthly_minimum: F.Column) -> F.Column:
    """One monthly minimum per started 30 days of the active span: ceil(days / 30) x minimum.

    A 31-day span therefore owes two minimums; that is the rule as billed, not
    one floor per calendar month.
    """
    starts = F.floor((active_days.cast("long") + F.lit(29)) / F.lit(30))
    return (starts.cast("decimal(20,0)") * monthly_minimum).cast(schemas.AMOUNT)


def floored_total(minimum: F.Column, payment: F.Column) -> F.Column:
    """greatest(minimum, payment rounded half-up to cents); a NULL minimum does not apply."""
    return F.greatest(minimum, F.round(payment, 2)).cast(schemas.CENTS)


def _priced_usage(events: DataFrame, plans: DataFrame) -> DataFrame:
    usage = metering.usage_by_event(events)
    gp = governing_plans(plans).select("company_id", "SingalActionCost", "levels", "minMonthlyCost")
    return usage.join(checked_broadcast(gp, bound_by=governing_plans(plans)), "company_id").withColumnRenamed(
        "sessions", "transaction_count")


def _payment(df: DataFrame, expr: F.Column) -> DataFrame:
    return df.select("company_id", "month", "transaction_count", expr.cast(schemas.AMOUNT).alias("payment"))


def price_flat(events: DataFrame, plans: DataFrame) -> DataFrame:
    """Monthly default-event sessions times the plan's single unit price."""
    df = _priced_usage(events, plans)
    n = F.col("transaction_count").cast("decimal(20,0)")
    return _payment(df, n * F.col("SingalActionCost"))


def price_volume(events: DataFrame, plans: DataFrame) -> DataFrame:
    """All units at the rate of the single level containing the count, else the base price."""
    df = _priced_usage(events, plans)
    n = F.col("transaction_count").cast("decimal(20,0)")
    return _payment(df, n * tiers.volume_rate(n, F.col("levels"), F.col("SingalActionCost")))


def price_marginal(events: DataFrame, plans: DataFrame) -> DataFrame:
    """Units fill levels in stored order; plans without levels price at the base price."""
    df = _priced_usage(events, plans)
    n = F.col("transaction_count").cast("decimal(20,0)")
    has_levels = F.coalesce(F.size("levels"), F.lit(0)) > 0
    return _payment(df, F.when(has_levels, tiers.marginal_cost(n, F.col("levels")))
                    .otherwise(n * F.col("SingalActionCost")))


def apply_minimum(events: DataFrame, plans: DataFrame) -> DataFrame:
    """Flat monthly payments raised to the span-based monthly minimum.

    Sessions and the day span of the default event come from one
    aggregation, so the log is read once.
    """
    ev = metering.valid_events(events).where(F.col("event_name") == F.lit(metering.DEFAULT_EVENT))
    day = periods.event_date()
    monthly = (ev.groupBy("company_id", periods.month_start().alias("month"))
               .agg(F.count_distinct("session_id").alias("transaction_count"),
                    (F.datediff(F.max(day), F.min(day)) + 1).cast("int").alias("active_days"))
               .where(F.col("transaction_count") > 0))
    gp = governing_plans(plans).select("company_id", "SingalActionCost", "minMonthlyCost")
    df = monthly.join(checked_broadcast(gp, bound_by=governing_plans(plans)), "company_id")
    payment = (F.col("transaction_count").cast("decimal(20,0)") * F.col("SingalActionCost")).cast(schemas.AMOUNT)
    minimum = minimum_charge(F.col("active_days"), F.col("minMonthlyCost"))
    return df.select("company_id", "month", payment.alias("payment"), "active_days",
                     minimum.alias("minimum_charge"), floored_total(minimum, payment).alias("total_payment"))


def price_service_periods(monthly: DataFrame, plans: DataFrame, unit: str) -> DataFrame:
    """Price per-service monthly counts of service-priced plans, per period.

    ``monthly`` has company_id, month, match_value (service), sessions,
    first_day, last_day from the meter kernel.
    """
    unit = periods.normalize_unit(unit)
    gp = governing_plans(plans).select("company_id", F.col("billing_rules.service_pricing").alias("prices"),
                                       "minMonthlyCost", "currency")
    df = monthly.withColumn("period_start", periods.period_start(F.col("month"), unit))
    per_service = (df.groupBy("company_id", "period_start", "match_value")
                   .agg(F.sum("sessions").alias("service_count"),
                        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")))
    priced = per_service.join(checked_broadcast(gp, bound_by=governing_plans(plans)), "company_id")
    line = (F.col("service_count").cast("decimal(20,0)")
            * F.coalesce(F.try_element_at(F.col("prices"), F.col("match_value")), F.lit(0).cast(schemas.MONEY)))
    out = (priced.groupBy("company_id", "period_start", "minMonthlyCost", "currency")
           .agg(F.sum(F.when(F.col("service_count") > 0, F.col("service_count"))).alias("service_total"),
                F.sum(line).cast(schemas.AMOUNT).alias("amount"),
                (F.datediff(F.max("last_day"), F.min("first_day")) + 1).cast("int").alias("active_days")))
    out = out.where(F.col("service_total") > 0)
    minimum = minimum_charge(F.col("active_days"), F.col("minMonthlyCost"))
    return out.select("company_id", "period_start",
                      F.col("service_total").cast("decimal(18,2)").alias("transaction_count"),
                      "amount", "active_days",
                      floored_total(minimum, F.col("amount")).alias("total_payment"),
                      F.coalesce(F.col("currency"), F.lit("USD")).alias("currency"))


def price_per_service(events: DataFrame, plans: DataFrame, unit: str = "MONTH") -> DataFrame:
    """Per period: Σ service sessions x service price, then the span-based minimum."""
    monthly = metering.meter_monthly(events, metering.service_price_meters(plans))
    return price_service_periods(monthly, plans, unit)
