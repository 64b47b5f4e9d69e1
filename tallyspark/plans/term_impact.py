"""Bills under other terms: after pending changes, under the next contract, or once a plan finds its customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.operators.joins import checked_broadcast
from tallyspark.operators.plan_terms import non_empty
from tallyspark.plans import contract_billing, plan_billing


def monthly_bills(events: DataFrame, plans: DataFrame, companies: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Every company's monthly total on both billing paths: company_id, path, month, total, currency."""
    by_plan = plan_billing.plan_billing_report(events, plans, "MONTH").select(
        "company_id", F.lit("plan").alias("path"), F.col("period_start").alias("month"),
        F.col("total_payment").cast(schemas.AMOUNT).alias("total"), "currency")
    total = F.when(F.count_if(F.col("amount").isNull()) == 0, F.sum("amount")).cast(schemas.AMOUNT)
    by_contract = (contract_billing.invoice_months(events, companies, taxonomy).groupBy("company_id", "month")
                   .agg(total.alias("total"), F.max("currency").alias("currency")))
    return by_plan.unionByName(by_contract.withColumn("path", F.lit("contract")))


def changed_companies(plans: DataFrame, final_plans: DataFrame, final_companies: DataFrame,
                      companies: DataFrame) -> DataFrame:
    """The warehouse ids whose plans or company document the applied changes touched."""
    same_plans = final_plans.where("status = 'unchanged'").select("plan_idx")
    same_companies = final_companies.where("status = 'unchanged'").select("company_id")
    ids = (plans.join(same_plans, "plan_idx", "left_anti").select(F.col("bqCompanyId").alias("company_id"))
           .union(final_plans.where("status <> 'unchanged'").select("bqCompanyId"))
           .union(companies.join(same_companies, "company_id", "left_anti").select("company_id"))
           .union(final_companies.where("status <> 'unchanged'").select("company_id")))
    return ids.where(non_empty(F.col("company_id"))).distinct()


def rebill_after_changes(events: DataFrame, taxonomy: DataFrame, plans: DataFrame, companies: DataFrame,
                         final_plans: DataFrame, final_companies: DataFrame) -> DataFrame:
    """Monthly totals of every company before and after its terms changed.

    ``final_plans`` and ``final_companies`` are the snapshots that applying the
    changes left, with their status.  Only companies with changed documents are
    metered again; the others keep their bill.  A missing bill counts as 0 in the
    difference, which is NULL where a bill has no total or the currency changes.
    """
    changed = changed_companies(plans, final_plans, final_companies, companies)
    touched = checked_broadcast(changed)
    bills = monthly_bills(events, plans, companies, taxonomy).join(
        checked_broadcast(changed.withColumn("changed", F.lit(True)), bound_by=changed), "company_id", "left")
    again = monthly_bills(events.join(touched, "company_id", "left_semi"), final_plans, final_companies, taxonomy)
    bill = F.struct("total", "currency")
    versions = (bills.select("company_id", "path", "month", bill.alias("before"), F.when(F.col("changed").isNull(), bill).alias("after"))
                .unionByName(again.select("company_id", "path", "month", F.lit(None).cast("struct<total:decimal(28,6),currency:string>")
                                          .alias("before"), bill.alias("after"))))
    both = versions.groupBy("company_id", "path", "month").agg(
        F.first("before", ignorenulls=True).alias("before"), F.first("after", ignorenulls=True).alias("after"))
    before, after = F.col("before"), F.col("after")
    difference = (F.when(before.isNull(), after["total"]).when(after.isNull(), -before["total"])
                  .when(before["currency"].eqNullSafe(after["currency"]), after["total"] - before["total"]))
    return both.select(
        "company_id", "path", "month", before["total"].alias("total_before"), after["total"].alias("total_after"),
        before["currency"].alias("currency_before"), after["currency"].alias("currency_after"),
        difference.cast(schemas.AMOUNT).alias("difference"))


def renewal_impact(events: DataFrame, companies: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Past invoices of every contract that has a successor, beside those under the successor's terms.

    The successor's rules count the same events, in the earlier contract's own
    dates, so a prepaid wallet starts full in its first month.
    """
    contracts = F.col("contract_configurations")
    followed = companies.where(F.size(contracts) > 1)

    def renewed(contract: F.Column, following: F.Column) -> F.Column:
        return (following.withField("contract_start_date", contract["contract_start_date"])
                .withField("contract_end_date", contract["contract_end_date"]))

    earlier = F.slice(contracts, F.lit(1), F.size(contracts) - 1)
    later = F.slice(contracts, F.lit(2), F.size(contracts) - 1)
    invoices = [contract_billing.invoice_months(events, followed.withColumn("contract_configurations", terms), taxonomy).select(
        "company_id", "contract_idx", "month", "currency", F.col("total_usage").alias(f"{name}_actions"),
        F.col("amount").alias(f"{name}_amount"), F.col("invoice_status").alias(f"{name}_status"))
        for name, terms in (("old", earlier), ("new", F.zip_with(earlier, later, renewed)))]
    sound = (F.col("old_status") == "SUCCESS") & (F.col("new_status") == "SUCCESS")
    return invoices[0].join(invoices[1].withColumnRenamed("currency", "new_currency"), ["company_id", "contract_idx", "month"], "full").select(
        "company_id", "contract_idx", "month", "old_actions", "new_actions", "old_amount", "new_amount", "old_status",
        "new_status", F.when(sound, F.col("new_amount") - F.col("old_amount")).cast(schemas.AMOUNT).alias("difference"),
        F.coalesce("currency", "new_currency").alias("currency"))


def comparable_name(name: str) -> F.Column:
    """A name in lower case with single spaces; NULL if it is blank."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " ")), F.lit(""))


def recover_unlinked_plans(events: DataFrame, plans: DataFrame, companies: DataFrame) -> DataFrame:
    """Plans without a warehouse id, the customer whose document has the same name, and what they failed to bill.

    status: 'no_match', 'ambiguous' (several documents or unlinked plans share
    the name), 'has_plan' (the customer is billed by another plan) or 'found'.
    """
    unlinked = plans.where(~F.coalesce(non_empty(F.col("bqCompanyId")), F.lit(False))).withColumn("name", comparable_name("companyname"))
    documents = companies.select("company_id", comparable_name("company_name").alias("name")).where("name IS NOT NULL")
    documents = documents.groupBy("name").agg(F.count(F.lit(1)).alias("documents"), F.min("company_id").alias("company_id"))
    sharing = unlinked.where("name IS NOT NULL").groupBy("name").agg(F.count(F.lit(1)).alias("sharing"))
    linked = plans.where(non_empty(F.col("bqCompanyId"))).select(F.col("bqCompanyId").alias("company_id"), F.lit(True).alias("linked")).distinct()
    status = (F.when(F.col("documents").isNull(), "no_match").when((F.col("documents") > 1) | (F.col("sharing") > 1), "ambiguous")
              .when(F.col("linked"), "has_plan").otherwise("found"))
    judged = (unlinked.join(documents, "name", "left").join(sharing, "name", "left").join(linked, "company_id", "left")
              .withColumn("status", status))
    found = judged.where("status = 'found'").withColumn("bqCompanyId", F.col("company_id")).select(plans.columns)
    theirs = events.join(checked_broadcast(found.select(F.col("bqCompanyId").alias("company_id"))), "company_id", "left_semi")
    missed = (plan_billing.plan_billing_report(theirs, found, "MONTH").groupBy("company_id")
              .agg(F.count(F.lit(1)).alias("months"), F.sum("total_payment").alias("payment")))
    is_found = F.col("status") == "found"
    return judged.join(missed, "company_id", "left").select(
        "plan_idx", "companyname", "status", F.when(F.col("status").isin("has_plan", "found"), F.col("company_id")).alias("company_id"),
        F.when(is_found, F.coalesce("months", F.lit(0))).cast("long").alias("missed_months"),
        F.when(is_found, F.coalesce("payment", F.lit(0))).cast("decimal(38,2)").alias("missed_payment"),
        F.coalesce("currency", F.lit("USD")).alias("currency"))
