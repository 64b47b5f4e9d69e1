"""Contract invoicing jobs: monthly invoices, the payment table and finance views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.functions import periods
from tallyspark.operators import contracts, filters, invoicing, metering
from tallyspark.operators.joins import checked_broadcast
from tallyspark.operators.plan_terms import governing_plans
from tallyspark.session import checkpointed


DATED_MINIMUM_STATEMENT_SQL = """
WITH usage AS (
  SELECT company_id, CAST(date_trunc('month', event_timestamp) AS DATE) AS month,
         COUNT(DISTINCT CASE WHEN event_name = 'send_create_session_request' THEN session_id END) AS sessions
  FROM usage_events
  WHERE company_id IS NOT NULL AND company_id <> '' AND event_timestamp IS NOT NULL AND company_id IN (SELECT company_id FROM minimum_schedule)
  GROUP BY 1, 2
), ranked AS (
  SELECT u.*, s.unit_price, s.monthly_floor, s.currency,
         ROW_NUMBER() OVER (PARTITION BY u.company_id, u.month
                            ORDER BY s.effective_from DESC, s.monthly_floor DESC, s.unit_price DESC) AS rn
  FROM usage u JOIN minimum_schedule s ON s.company_id = u.company_id AND s.effective_from <= u.month
)
SELECT company_id, month, CAST(year(month) AS INTEGER) AS year, CAST(month(month) AS INTEGER) AS month_of_year,
       sessions AS transaction_count,
       CAST(GREATEST(CAST(sessions AS DECIMAL(20, 0)) * CAST(unit_price AS DECIMAL(18, 6)), monthly_floor)
            AS DECIMAL(28, 6)) AS payment,
       currency
FROM ranked WHERE rn = 1
"""

UNPRICED_USAGE_SQL = """
SELECT company_id, CAST(date_trunc('month', event_timestamp) AS DATE) AS month,
       COUNT(DISTINCT session_id) AS sessions,
       company_id IN (SELECT company_id FROM company_contracts) AS has_contract_document
FROM usage_events
WHERE company_id IS NOT NULL AND company_id <> '' AND event_timestamp IS NOT NULL AND event_name = 'send_create_session_request'
  AND company_id NOT IN (SELECT bqCompanyId FROM billing_plans WHERE bqCompanyId IS NOT NULL)
GROUP BY 1, 2 HAVING COUNT(DISTINCT session_id) > 0
"""


UNCOVERED_USAGE_SQL = f"""
WITH assigned AS ({contracts.EVENT_CONTRACTS_SQL})
SELECT company_id, CAST(date_trunc('month', event_timestamp) AS DATE) AS month,
       COUNT(*) AS uncovered_events, COUNT(DISTINCT session_id) AS uncovered_sessions,
       MIN(CAST(event_timestamp AS DATE)) AS first_day, MAX(CAST(event_timestamp AS DATE)) AS last_day
FROM assigned
WHERE contract_status = 'NO_ACTIVE_CONTRACT' AND event_timestamp IS NOT NULL
GROUP BY 1, 2
"""


def invoice_months(events: DataFrame, companies: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """All contract-month invoices with their inputs (see ``invoicing.contract_months``)."""
    rule_usage = contracts.usage_by_rule(events, companies, taxonomy)
    return invoicing.contract_months(rule_usage, companies)


def monthly_invoices(events: DataFrame, companies: DataFrame, taxonomy: DataFrame) -> DataFrame:
    return invoicing.monthly_invoices(invoice_months(events, companies, taxonomy))


def payment_table(events: DataFrame, companies: DataFrame, taxonomy: DataFrame, unit: str = "MONTH",
                  service: str | None = None) -> DataFrame:
    """Invoice each month under the contract in force, then sum to the period.

    With ``service`` the events are restricted first, so tiers and wallets
    see only that service: the result is a service view, not an invoice.
    """
    unit = periods.normalize_unit(unit)
    ev = filters.filter_events(events, service=service)
    months = invoice_months(ev, companies, taxonomy)
    start = periods.period_start(F.col("month"), unit)
    out = (months.groupBy("company_id", start.alias("period_start"))
           .agg(F.sum("total_usage").cast("long").alias("num_transactions"),
                F.when(F.count_if(F.col("amount").isNull()) > 0, F.lit(None))
                 .otherwise(F.round(F.sum("amount"), 2)).cast(schemas.CENTS).alias("total_payment"),
                F.max(F.col("invoice_status") != F.lit(invoicing.SUCCESS)).alias("needs_review"),
                F.max("currency").alias("currency")))
    return out.select("company_id", "period_start", periods.time_label(F.col("period_start"), unit).alias("time_label"),
                      "num_transactions", "total_payment", "needs_review", "currency")


def month_start_arg(value) -> dt.date:
    """A target month must be a first day of month; anything else fails the job."""
    day = periods.parse_date(value, "target_month")
    if day.day != 1:
        raise ValueError(f"target_month must be the first day of a month, got {day.isoformat()}")
    return day


def contract_term_bounds(companies: DataFrame, month: dt.date) -> DataFrame:
    """Per company, the earliest start among its contracts in force during ``month``.

    An invoice of the month depends only on events of its contract's term
    (its own month and, for wallets, the contract's earlier months), so no
    event before this date can change the month's invoices.
    """
    end = periods.next_period(month, "MONTH") - dt.timedelta(days=1)
    terms = companies.select("company_id", F.explode("contract_configurations").alias("c"))
    active = terms.where((F.col("c.contract_start_date") <= F.lit(end))
                         & (F.col("c.contract_end_date") >= F.lit(month)))
    return active.groupBy("company_id").agg(F.min("c.contract_start_date").alias("term_start"))


def invoices_for_month(events: DataFrame, companies: DataFrame, taxonomy: DataFrame, target_month) -> DataFrame:
    """Invoices of one month, computed over every earlier event of the contracts in force.

    Events after the month cannot change it, and neither can events before
    the start of the contracts in force: the earliest such start reaches the
    scan as a pushed filter, and each company's own start is applied by a
    join to one row per company.
    """
    month = month_start_arg(target_month)
    bounds = contract_term_bounds(companies, month)
    earliest = bounds.agg(F.min("term_start").alias("d")).first()["d"] or month
    window = events.where((F.col("event_timestamp") >= filters.ts_literal(earliest))
                          & (F.col("event_timestamp") < filters.ts_literal(periods.next_period(month, "MONTH"))))
    scoped = (window.join(checked_broadcast(bounds, bound_by=companies), "company_id")
              .where(periods.event_date() >= F.col("term_start")).drop("term_start"))
    inv = monthly_invoices(scoped, companies, taxonomy)
    return inv.where(F.col("target_month") == F.lit(month))


def revenue_by_currency(invoices: DataFrame) -> DataFrame:
    """Monthly invoice totals per currency; amounts are never added across currencies."""
    return (invoices.groupBy("target_month", "currency")
            .agg(F.count(F.lit(1)).alias("invoice_count"),
                 F.count_distinct("company_id").alias("companies"),
                 F.sum("final_invoice_amount").cast("decimal(38,6)").alias("total_amount"),
                 F.count_if(F.col("invoice_status") != F.lit(invoicing.SUCCESS)).alias("review_count")))


def uncovered_usage(events: DataFrame, companies: DataFrame) -> DataFrame:
    """Usage of contract customers on days no contract covers (therefore not invoiced)."""
    ac = contracts.active_contract(events, companies)
    gaps = ac.where((F.col("contract_status") == contracts.NO_ACTIVE_CONTRACT) & F.col("event_timestamp").isNotNull())
    day = periods.event_date()
    return (gaps.groupBy("company_id", periods.month_start().alias("month"))
            .agg(F.count(F.lit(1)).alias("uncovered_events"),
                 F.count_distinct("session_id").alias("uncovered_sessions"),
                 F.min(day).alias("first_day"), F.max(day).alias("last_day")))


def unpriced_usage(events: DataFrame, plans: DataFrame, companies: DataFrame) -> DataFrame:
    """Metered companies without any plan, per month, flagging those with a contract document."""
    plan_ids = plans.where(F.col("bqCompanyId").isNotNull()).select(F.col("bqCompanyId").alias("company_id")).distinct()
    orphan_events = events.join(checked_broadcast(plan_ids), "company_id", "left_anti")
    usage = metering.usage_by_event(orphan_events)
    docs = checked_broadcast(companies.select("company_id", F.lit(True).alias("has_contract_document")),
                             bound_by=companies)
    out = usage.join(docs, "company_id", "left")
    return out.select("company_id", "month", "sessions",
                      F.coalesce(F.col("has_contract_document"), F.lit(False)).alias("has_contract_document"))


def events_on_both_paths(events: DataFrame, plans: DataFrame, companies: DataFrame) -> DataFrame:
    """Events of companies that have both a metered plan and a company document."""
    both = governing_plans(plans).select("company_id").join(companies.select("company_id"), "company_id", "left_semi")
    return events.join(checked_broadcast(both), "company_id", "left_semi")


def plan_contract_reconciliation(plan_report: DataFrame, invoices: DataFrame, plans: DataFrame,
                                 companies: DataFrame) -> DataFrame:
    """Plan bill against contract invoices per company-month, for companies on both paths.

    ``plan_report`` is the monthly plan billing report.
    """
    both = checked_broadcast(
        governing_plans(plans).select("company_id")
        .join(companies.select("company_id", F.col("currency").alias("contract_currency")), "company_id"))
    ids = both.select("company_id")
    plan_side = plan_report.join(ids, "company_id", "left_semi").select(
        "company_id", F.col("period_start").alias("month"),
        F.col("total_payment").alias("plan_total"), F.col("currency").alias("plan_currency"))
    contract_side = (invoices.join(ids, "company_id", "left_semi")
                     .groupBy("company_id", F.col("target_month").alias("month"))
                     .agg(F.when(F.count_if(F.col("final_invoice_amount").isNull()) > 0, F.lit(None))
                          .otherwise(F.sum("final_invoice_amount")).cast(schemas.AMOUNT).alias("contract_total")))
    joined = plan_side.join(contract_side, ["company_id", "month"], "full_outer").join(both, "company_id")
    same = F.col("plan_currency") == F.col("contract_currency")
    diff = F.when(F.coalesce(same, F.lit(False)), F.col("plan_total") - F.col("contract_total"))
    return joined.select("company_id", "month", "plan_total", "plan_currency", "contract_total", "contract_currency",
                         diff.cast(schemas.AMOUNT).alias("difference"))


def dated_minimum_statement(events: DataFrame, schedule: DataFrame) -> DataFrame:
    """Monthly statement of customers on a dated minimum schedule.

    The row in force for a month is the latest ``effective_from`` on or before
    its first day (ties: greater floor, then greater unit price); months
    before any row give nothing.
    """
    companies = schedule.select("company_id").distinct()
    scoped = events.join(checked_broadcast(companies), "company_id", "left_semi")
    usage = metering.usage_by_event(scoped, keep_idle=True)
    sched = schedule.select(F.col("company_id").alias("sched_company"), "effective_from", "unit_price",
                            "monthly_floor", F.col("currency").alias("sched_currency"))
    pairs = usage.join(sched, (F.col("company_id") == F.col("sched_company"))
                       & (F.col("effective_from") <= F.col("month")))
    pick = F.max_by(F.struct("unit_price", "monthly_floor", "sched_currency"),
                    F.struct("effective_from", "monthly_floor", "unit_price"))
    best = pairs.groupBy("company_id", "month", "sessions").agg(pick.alias("row"))
    payment = F.greatest(F.col("sessions").cast("decimal(20,0)") * F.col("row.unit_price"), F.col("row.monthly_floor"))
    return best.select("company_id", "month", F.year("month").alias("year"), F.month("month").alias("month_of_year"),
                       F.col("sessions").alias("transaction_count"), payment.cast(schemas.AMOUNT).alias("payment"),
                       F.col("row.sched_currency").alias("currency"))


def restatement_invoice_delta(events: DataFrame, companies: DataFrame, taxonomy: DataFrame, since) -> DataFrame:
    """Invoice amounts before and after the events that arrived after ``since``.

    Late events restate invoices that may already have been sent; finance
    issues a credit or debit note for each difference.  Both invoice runs
    are limited to companies with late events (wallets carry a late month
    into every later month of its contract, so all their months are
    recomputed).  One row per company, contract and month whose amount or
    status changed; an invoice that did not exist before has NULL
    amount_before.
    """
    since_ts = F.lit(str(since)).cast("timestamp_ntz")
    late = (events.where((F.col("ingested_at") > since_ts) & F.col("company_id").isNotNull())
            .select("company_id").distinct())
    scoped = events.join(late, "company_id", "left_semi")
    keys = ["company_id", "contract_idx", "target_month"]
    before = monthly_invoices(scoped.where(F.col("ingested_at") <= since_ts), companies, taxonomy).select(
        *keys, F.col("final_invoice_amount").alias("amount_before"), F.col("invoice_status").alias("status_before"))
    after = monthly_invoices(scoped, companies, taxonomy).select(
        *keys, "currency", F.col("final_invoice_amount").alias("amount_after"),
        F.col("invoice_status").alias("status_after"))
    joined = after.join(before, keys, "full_outer")
    changed = ~F.col("amount_before").eqNullSafe(F.col("amount_after")) | \
        ~F.col("status_before").eqNullSafe(F.col("status_after"))
    return joined.where(changed).select(
        *keys, "currency", "status_before", "status_after", "amount_before", "amount_after",
        (F.coalesce(F.col("amount_after"), F.lit(0)) - F.coalesce(F.col("amount_before"), F.lit(0)))
        .cast(schemas.AMOUNT).alias("difference"))


def contract_coverage_gaps(events: DataFrame, companies: DataFrame) -> DataFrame:
    """Runs of consecutive days on which a contract customer has events but no contract covers them.

    Uncovered events are first reduced to one row per company and day, so the
    window that numbers the days holds at most one row per calendar day of a
    company, however many events it has.  A run is a maximal sequence of
    consecutive uncovered days with events (gaps and islands: day minus its
    rank is constant within a run).
    Columns: company_id, gap_start, gap_end, days_with_events, uncovered_events.
    """
    from pyspark.sql import Window
    ac = contracts.active_contract(events, companies)
    gaps = ac.where((F.col("contract_status") == contracts.NO_ACTIVE_CONTRACT) & F.col("event_timestamp").isNotNull())
    days = gaps.groupBy("company_id", periods.event_date().alias("day")).agg(F.count(F.lit(1)).alias("events"))
    order = Window.partitionBy("company_id").orderBy("day")
    runs = days.withColumn("run", F.date_sub(F.col("day"), F.row_number().over(order).cast("int")))
    return (runs.groupBy("company_id", "run")
            .agg(F.min("day").alias("gap_start"), F.max("day").alias("gap_end"),
                 F.count(F.lit(1)).alias("days_with_events"), F.sum("events").alias("uncovered_events"))
            .drop("run"))


def days_in_force(companies: DataFrame) -> DataFrame:
    """(company_id, contract_idx, first_day, last_day): the days on which each contract is the one in force.

    Terms may overlap, and the first listed contract then counts.  That can change
    only on a day on which some contract starts or has just ended, so a company's
    terms are cut at those days instead of listing every day.
    """
    docs = companies.select("company_id", F.col("contract_configurations").alias("contracts"))
    ends = F.transform("contracts", lambda c: F.date_add(c["contract_end_date"], 1))
    cuts = F.array_sort(F.array_distinct(F.array_compact(F.concat(F.transform("contracts", lambda c: c["contract_start_date"]), ends))))
    parts = docs.withColumn("cuts", cuts).select("company_id", "contracts", "cuts", F.posexplode("cuts").alias("at", "first_day"))
    parts = parts.withColumn("contract_idx", contracts.covering_contract(F.col("contracts"), F.col("first_day")))
    return parts.where("contract_idx IS NOT NULL").select(
        "company_id", "contract_idx", "first_day", F.date_sub(F.get("cuts", F.col("at") + 1), 1).alias("last_day"))


def unbilled_minimums(events: DataFrame, companies: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Billed months in which a contract was in force but had no event, with what its minimum terms charge.

    A month counts as billed once any company has an invoice for it; the latest
    such month may be unfinished and is left out.
    """
    usage = contracts.usage_by_rule(events, companies, taxonomy)
    invoiced = checkpointed(usage.select("company_id", "contract_idx", "month").distinct())
    months = invoiced.select("month").distinct()
    months = months.join(months.agg(F.max("month").alias("latest")), F.col("month") < F.col("latest")).select("month")
    bounds = months.agg(F.min("month").alias("low"), F.last_day(F.max("month")).alias("high"))
    spans = days_in_force(companies).join(F.broadcast(bounds), F.expr("first_day <= high AND last_day >= low"))
    spans = spans.select("company_id", "contract_idx", F.greatest("first_day", "low").alias("first_day"),
                         F.least("last_day", "high").alias("last_day"))
    each = F.sequence(F.trunc("first_day", "month"), F.trunc("last_day", "month"), F.expr("INTERVAL 1 MONTH"))
    days = F.datediff(F.least("last_day", F.last_day("month")), F.greatest("first_day", "month")) + 1
    covered = (spans.select("*", F.explode(each).alias("month")).join(F.broadcast(months), "month")
               .groupBy("company_id", "contract_idx", "month").agg(F.sum(days).cast("int").alias("days_in_force")))
    silent = covered.join(invoiced, ["company_id", "contract_idx", "month"], "left_anti")
    rules = contracts.contract_rules(companies).select("company_id", "contract_idx", "rule_idx")
    unused = silent.join(rules, ["company_id", "contract_idx"]).withColumn("usage", F.lit(0).cast("long"))
    owed = invoicing.contract_months(unused.drop("days_in_force"), companies)
    return owed.join(silent, ["company_id", "contract_idx", "month"]).select(
        "company_id", "company_name", "currency", "contract_idx", "month", "billing_model", "days_in_force", "invoice_status",
        F.col("amount").alias("amount_owed"))
