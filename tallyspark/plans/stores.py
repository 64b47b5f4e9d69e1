"""Stored results: monthly usage store, late-month restatement, month-end close.

The usage store holds **unpriced** monthly counts, so a price change needs no
recount; distinct counts do not add across months, which is why the store is
refreshed by month from the event log rather than patched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.functions import periods
from tallyspark.operators import filters, metering
from tallyspark.operators.joins import checked_broadcast
from tallyspark.operators.plan_terms import plan_meters
from tallyspark.plans import contract_billing, plan_billing
from tallyspark.session import checkpointed
from tallyspark.sources import stores

USAGE_STORE = ("company_id string, month date, meter_key string, usage decimal(18,4), "
               "first_active_day date, last_active_day date, meter_fingerprint string")
USAGE_COLUMNS = ["company_id", "month", "meter_key", "usage", "first_active_day", "last_active_day",
                 "meter_fingerprint"]


def meter_fingerprints(plans: DataFrame) -> DataFrame:
    """SHA-256 of each metered company's meter definition (what is counted, not prices)."""
    pm = plan_meters(plans)
    definition = F.struct(F.col("meter_source"), F.array_sort(F.col("meters")).alias("meters"),
                          F.col("custom_aggregate"), F.col("custom_filter"))
    return pm.select("company_id", F.sha2(F.to_json(definition), 256).alias("meter_fingerprint"))


def default_fingerprint() -> F.Column:
    definition = F.struct(F.lit("default").alias("meter_source"),
                          F.array_sort(metering.default_meters()).alias("meters"),
                          F.lit(None).cast("string").alias("custom_aggregate"),
                          F.lit(None).cast("string").alias("custom_filter"))
    return F.sha2(F.to_json(definition), 256)


def monthly_usage_rows(events: DataFrame, plans: DataFrame) -> DataFrame:
    """Rows of the usage store: positive monthly usage per company (or per priced service)."""
    usage = plan_billing.monthly_plan_usage(events, plans)
    rows = usage.where(F.col("usage") > 0).select(
        "company_id", "month", "meter_key", "usage",
        F.col("first_day").alias("first_active_day"), F.col("last_day").alias("last_active_day"))
    prints = checked_broadcast(meter_fingerprints(plans))
    out = rows.join(prints, "company_id", "left")
    return out.select(*USAGE_COLUMNS[:-1],
                      F.coalesce(F.col("meter_fingerprint"), default_fingerprint()).alias("meter_fingerprint"))


def _months_filter(events: DataFrame, months: list[dt.date]) -> DataFrame:
    cond = None
    for m in months:
        c = ((F.col("event_timestamp") >= filters.ts_literal(m))
             & (F.col("event_timestamp") < filters.ts_literal(periods.next_period(m, "MONTH"))))
        cond = c if cond is None else cond | c
    return events.where(cond)


def materialize_monthly_usage(events: DataFrame, plans: DataFrame, target: str,
                              months: list | None = None) -> DataFrame:
    """Refresh the usage store at ``target`` (partitioned by month) and return the refreshed rows.

    With ``months`` only those months are recomputed and replaced (a month
    whose usage is now empty is emptied); without, the whole store is
    rewritten.  Rerunning the same refresh leaves the store unchanged.
    """
    spark = events.sparkSession
    if months is None:
        rows = monthly_usage_rows(events, plans)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "static").options(**stores.COMMIT)
         .partitionBy("month").parquet(target))
        spark.catalog.refreshByPath(target)
        return spark.read.schema(USAGE_STORE).parquet(target).select(*USAGE_COLUMNS)
    wanted = sorted({periods.parse_date(m if isinstance(m, (str, dt.date)) else str(m), "month") for m in months})
    for m in wanted:
        if m.day != 1:
            raise ValueError(f"months to refresh must be first days of months, got {m}")
    rows = monthly_usage_rows(_months_filter(events, wanted), plans)
    rows = checkpointed(rows)
    stores.overwrite_partitions(rows, target, "month")
    present = {r["month"] for r in rows.select("month").distinct().collect()}
    for m in wanted:
        if m not in present:
            stores.clear_partition(spark, target, "month", m.isoformat(), rows.schema)
    stored = spark.read.schema(USAGE_STORE).parquet(target).select(*USAGE_COLUMNS)
    return stored.where(F.col("month").isin(wanted))


def restate_late_months(events: DataFrame, plans: DataFrame, since) -> DataFrame:
    """Usage rows of every company-month touched by events ingested after ``since``.

    Touched months are recomputed over all their events, whatever their
    arrival; a touched month whose usage is now zero gives one row with
    meter_key NULL and usage 0 so the store can be cleared.
    """
    since_ts = F.lit(str(since)).cast("timestamp_ntz")
    valid = events.where(F.col("company_id").isNotNull() & F.col("event_timestamp").isNotNull())
    touched = (valid.where(F.col("ingested_at") > since_ts)
               .groupBy("company_id", periods.month_start().alias("month"))
               .agg(F.count(F.lit(1)).alias("late_events")))
    touched_b = checked_broadcast(touched)
    scoped = (valid.withColumn("_month", periods.month_start())
              .join(touched_b.select("company_id", F.col("month").alias("_month")), ["company_id", "_month"],
                    "left_semi").drop("_month"))
    rows = monthly_usage_rows(scoped, plans)
    joined = touched_b.join(rows, ["company_id", "month"], "left")
    return joined.select(
        "company_id", "month", "meter_key",
        F.coalesce(F.col("usage"), F.lit(0).cast(schemas.QUANTITY)).cast(schemas.QUANTITY).alias("usage"),
        "first_active_day", "last_active_day", F.col("late_events").cast("long").alias("late_events"))


def run_restatement(spark: SparkSession, events: DataFrame, plans: DataFrame, store: str, checkpoint_path: str,
                    since=None) -> DataFrame:
    """Restate late months in the usage store and advance the arrival checkpoint.

    The checkpoint (the greatest ``ingested_at`` read) is written only after
    the store is updated, so a restart after a failure recomputes the same
    months from the same checkpoint and converges to the same store.
    """
    if since is None:
        saved = stores.read_store(spark, checkpoint_path, "checkpoint timestamp_ntz")
        row = saved.first() if saved is not None else None
        since = row["checkpoint"] if row is not None else dt.datetime(1900, 1, 1)
    rows = checkpointed(restate_late_months(events, plans, since))
    months = [r["month"] for r in rows.select("month").distinct().collect()]
    if months:
        materialize_monthly_usage(events, plans, store, months)
    newest = events.agg(F.max("ingested_at").alias("checkpoint"))
    newest.coalesce(1).write.mode("overwrite").options(**stores.COMMIT).parquet(checkpoint_path)
    return rows


INVOICE_COLUMNS = ["company_id", "company_name", "currency", "contract_idx", "target_month", "billing_model_applied",
                   "invoice_status", "raw_database_counts", "minimum_fee_enforced", "final_invoice_amount"]
INVOICES = ("company_id string, company_name string, currency string, contract_idx int, target_month date, "
            "billing_model_applied string, invoice_status string, raw_database_counts map<string,bigint>, "
            "minimum_fee_enforced decimal(18,6), final_invoice_amount decimal(28,6)")


def write_invoices(invoices: DataFrame, target: str) -> None:
    """Store every invoice, partitioned by target_month, replacing the stored table."""
    (invoices.write.mode("overwrite").option("partitionOverwriteMode", "static").options(**stores.COMMIT)
     .partitionBy("target_month").parquet(target))
    invoices.sparkSession.catalog.refreshByPath(target)


def close_billing_month(events: DataFrame, companies: DataFrame, taxonomy: DataFrame, target_month,
                        target: str) -> DataFrame:
    """Month-end run: store the invoices of ``target_month``, replacing any earlier run of it."""
    month = contract_billing.month_start_arg(target_month)
    spark = events.sparkSession
    rows = checkpointed(contract_billing.invoices_for_month(events, companies, taxonomy, month))
    if rows.isEmpty():
        stores.clear_partition(spark, target, "target_month", month.isoformat(), rows.schema)
    else:
        stores.overwrite_partitions(rows, target, "target_month")
    stored = spark.read.schema(INVOICES).parquet(target).select(*INVOICE_COLUMNS)
    return stored.where(F.col("target_month") == F.lit(month))


def stale_usage_months(usage_store: DataFrame, events: DataFrame, plans: DataFrame, changes: DataFrame,
                       companies: DataFrame) -> DataFrame:
    """Usage months to recount once the pending term changes are applied.

    The usage store keeps counts, not prices, with a fingerprint of the meter
    that counted them.  A change batch that only touches prices leaves the
    store valid.  One that changes what a company counts makes all its stored
    months stale, and also those months that only the new meter counts; only
    events of such companies are read to find them.
    Columns: company_id, month, stored_fingerprint (NULL: not stored), new_fingerprint.
    """
    from tallyspark.operators import changes as term_changes
    stored = usage_store.select("company_id", "month", F.col("meter_fingerprint").alias("stored_fingerprint")).distinct()
    after = checkpointed(term_changes.plans_after_changes(changes, plans, companies).select(
        "plan_idx", *[f.name for f in schemas.PLAN_FIELDS]))
    used = stored.select("company_id", F.col("stored_fingerprint").alias("used")).unionByName(
        meter_fingerprints(plans).withColumnRenamed("meter_fingerprint", "used")).distinct()
    planned = meter_fingerprints(after).withColumnRenamed("meter_fingerprint", "planned")
    old, new = F.coalesce("used", default_fingerprint()), F.coalesce("planned", default_fingerprint())
    changed = checkpointed(used.join(planned, "company_id", "full_outer").where(old != new)
                           .select("company_id", new.alias("new_fingerprint")).distinct())
    counted = monthly_usage_rows(events.join(changed, "company_id", "left_semi"), after).select("company_id", "month")
    months = stored.select("company_id", "month").unionByName(counted).distinct().join(changed, "company_id")
    return (months.join(stored, ["company_id", "month"], "left")
            .where(~F.col("stored_fingerprint").eqNullSafe(F.col("new_fingerprint")))
            .select("company_id", "month", "stored_fingerprint", "new_fingerprint"))
