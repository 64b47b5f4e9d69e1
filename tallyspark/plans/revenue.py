"""Finance views of contract invoices: how revenue moves, and credits for failed sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.operators.invoicing import SUCCESS
from tallyspark.operators.joins import checked_broadcast
from tallyspark.plans import contract_billing

ERROR_EVENTS = ("error_reported", "liveness_timeout")


def revenue_movements(invoices: DataFrame) -> DataFrame:
    """Each month's change in revenue per currency, by what customers did.

    Takes monthly invoices.  Months after the earliest and before the latest
    invoiced one are compared with the month before.  Movements: 'unclear' (an
    invoice of either month needs review), 'lost', 'new', 'returned', 'grown',
    'reduced' and 'unchanged'.  Customers without revenue in both months have none.
    """
    month = F.col("target_month")
    paid = invoices.groupBy("company_id", "currency", month.alias("month")).agg(
        F.coalesce(F.sum("final_invoice_amount"), F.lit(0)).cast("decimal(38,6)").alias("revenue"),
        F.max(~F.col("invoice_status").eqNullSafe(SUCCESS)).alias("unclear"))
    whole = Window.partitionBy("company_id")
    paid = paid.withColumn("first_month", F.min(F.when(F.col("revenue") != 0, F.col("month"))).over(whole))
    # Each invoiced month counts for itself and as the month before the next one.
    role = F.explode(F.array(F.lit(0), F.lit(1))).alias("later")
    pairs = paid.select("*", role).groupBy("company_id", "currency", "first_month", F.add_months("month", F.col("later")).alias("month")).agg(
        F.coalesce(F.sum(F.when(F.col("later") == 0, F.col("revenue"))), F.lit(0)).alias("now"),
        F.coalesce(F.sum(F.when(F.col("later") == 1, F.col("revenue"))), F.lit(0)).alias("before"),
        F.max("unclear").alias("unclear"), F.min("later").alias("later"))
    now, before = F.col("now"), F.col("before")
    movement = (F.when(F.col("unclear"), "unclear").when((now == 0) & (before == 0), None).when(now == 0, "lost")
                .when((before == 0) & (F.col("month") == F.col("first_month")), "new").when(before == 0, "returned")
                .when(now > before, "grown").when(now < before, "reduced").otherwise("unchanged"))
    moved = pairs.groupBy("month", "currency", movement.alias("movement")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum(now - before).cast("decimal(38,6)").alias("change"),
        F.min("later").alias("later"))
    # A month is an invoiced one if any of its rows is; the few grouped rows hold the earliest and the latest.
    every = Window.partitionBy()
    invoiced = F.when(F.col("later") == 0, F.col("month"))
    return (moved.withColumn("earliest", F.min(invoiced).over(every)).withColumn("latest", F.max(invoiced).over(every))
            .where("month > earliest AND month < latest AND movement IS NOT NULL")
            .select("month", "currency", "movement", "customers", "change"))


def failed_sessions(events: DataFrame, taxonomy: DataFrame, error_events: tuple[str, ...] = ERROR_EVENTS) -> DataFrame:
    """Sessions (company_id, session_id) with an error event and no mapped event later than their last one."""
    names = taxonomy.select(F.col("raw_event_name").alias("event_name"), F.lit(True).alias("mapped")).distinct()
    at = F.col("event_timestamp")
    known = events.where("session_id IS NOT NULL AND event_timestamp IS NOT NULL").join(checked_broadcast(names), "event_name", "left")
    return (known.groupBy("company_id", "session_id")
            .agg(F.max(F.when(F.col("event_name").isin(*error_events), at)).alias("error"),
                 F.max(F.when(F.col("mapped"), at)).alias("went_on"))
            .where("error IS NOT NULL AND (went_on IS NULL OR went_on <= error)").select("company_id", "session_id"))


def failed_session_credits(events: DataFrame, companies: DataFrame, taxonomy: DataFrame,
                           error_events: tuple[str, ...] = ERROR_EVENTS) -> DataFrame:
    """Every invoice beside what it would be if failed sessions were not counted.

    Their events stay, without their session, so months and minimum fees
    remain, and prepaid wallets get back what failed sessions had used.
    """
    theirs = events.join(checked_broadcast(companies.select("company_id"), bound_by=companies), "company_id", "left_semi")
    failed = failed_sessions(theirs, taxonomy, error_events).withColumn("failed", F.lit(True))
    without = theirs.join(failed, ["company_id", "session_id"], "left").withColumn(
        "session_id", F.when(F.col("failed").isNull(), F.col("session_id"))).drop("failed")
    key = ["company_id", "contract_idx", "month"]
    billed = contract_billing.invoice_months(events, companies, taxonomy)
    corrected = contract_billing.invoice_months(without, companies, taxonomy).select(
        *key, F.col("total_usage").alias("sound_actions"), F.col("amount").alias("corrected_amount"), F.col("invoice_status").alias("new_status"))
    sound = (F.col("invoice_status") == SUCCESS) & (F.col("new_status") == SUCCESS)
    return billed.join(corrected, key).select(
        "company_id", "contract_idx", F.col("month").alias("target_month"), F.col("total_usage").alias("billed_actions"),
        (F.col("total_usage") - F.col("sound_actions")).alias("failed_actions"), F.col("amount").alias("invoiced_amount"),
        "corrected_amount", F.when(sound, F.col("amount") - F.col("corrected_amount")).cast(schemas.AMOUNT).alias("credit"),
        "currency")
