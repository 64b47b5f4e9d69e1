"""Runnable jobs: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding the billing tables as ``<name>.parquet``.
Parameters that a caller would normally choose (unit, period, month) take
the defaults documented on each job; the operators accept any value.
Jobs that store results write below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import filters, metering, plan_terms, rating
from tallyspark.plans import plan_billing
from tallyspark.sources import tables as T

# Defaults of the parameterised jobs.
REPORT_UNIT = "QUARTER"
BREAKDOWN_UNIT = "MONTH"
BREAKDOWN_PERIOD = "2025-03-01"
FILTER_DATE_FROM = "2025-01-01"
FILTER_DATE_TO = "2025-03-31"
PERIOD_UNIT = "QUARTER"
PERIOD_START = "2025-04-01"
CLOSE_MONTH = "2025-06-01"
RESTATE_AFTER = "2026-05-15 00:00:00"
LAST_COMPLETE_MONTH = "2026-06-01"


def _events(spark, d):
    return T.scan_events(spark, d)


def _plans(spark, d, changed_terms=False):
    """The plans as given or, with ``changed_terms``, as the applied term changes left them."""
    return _snapshot(spark, d, "plans_snapshot") if changed_terms else T.read_plans(spark, d)


def _snapshot(spark, d, name):
    from tallyspark.session import shared_path
    return spark.read.parquet(shared_path(spark, _store_key(d), name))


# --- selection -------------------------------------------------------------

def busiest_company(events: DataFrame) -> str | None:
    """The company with the most stored events (ties: the smallest id)."""
    from pyspark.sql import functions as F
    top = (events.where("company_id IS NOT NULL AND company_id <> ''").groupBy("company_id").count()
           .orderBy(F.desc("count"), "company_id").first())
    return top["company_id"] if top else None


def filter_events(spark: SparkSession, tables_dir: str, company_id: str | None = None,
                  date_from: str = FILTER_DATE_FROM, date_to: str = FILTER_DATE_TO) -> DataFrame:
    """Events of one company, by default the busiest, within inclusive dates."""
    events = _events(spark, tables_dir)
    return filters.filter_events(events, company_id=company_id or busiest_company(events), date_from=date_from,
                                 date_to=date_to)


def filter_period(spark: SparkSession, tables_dir: str, unit: str = PERIOD_UNIT, period: str = PERIOD_START) -> DataFrame:
    """Events of the month, quarter or year that starts on ``period``."""
    return filters.filter_period(_events(spark, tables_dir), unit, period)


def exclude_internal_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.exclude_internal_services(_events(spark, tables_dir))


def billable_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.billable_events(_events(spark, tables_dir), _plans(spark, tables_dir))


def period_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month, quarter start and label of every timestamped event."""
    from pyspark.sql import functions as F
    from tallyspark.functions import periods
    ev = _events(spark, tables_dir).where(F.col("event_timestamp").isNotNull())
    return periods.period_columns(ev, PERIOD_UNIT).select(
        "company_id", "event_timestamp", "session_id", "year", "month", "period_start", "time_label")


# --- plan terms ------------------------------------------------------------

def resolve_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_terms.resolve_meters(_plans(spark, tables_dir))


def attach_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_terms.attach_plan(_events(spark, tables_dir), _plans(spark, tables_dir))


def company_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_terms.company_directory(_plans(spark, tables_dir), T.read_companies(spark, tables_dir))


def lookup_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up every plan record id referenced by the term change requests."""
    from pyspark.sql import functions as F
    changes = T.read_table(spark, tables_dir, "term_changes").where(F.col("target") == "plan")
    return plan_terms.lookup_companies(_plans(spark, tables_dir),
                                       changes.select(F.col("record_id").alias("requested_id")))


def implied_unit_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_terms.implied_unit_price(_plans(spark, tables_dir))


# --- metering ----------------------------------------------------------------

def usage_by_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metering.usage_by_event(_events(spark, tables_dir))


def usage_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metering.usage_weighted(_events(spark, tables_dir), _plans(spark, tables_dir))


def usage_by_service_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metering.usage_by_service_set(_events(spark, tables_dir), _plans(spark, tables_dir))


def usage_per_service_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metering.usage_per_service_month(_events(spark, tables_dir), _plans(spark, tables_dir), REPORT_UNIT)


def usage_per_service_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metering.usage_per_service_period(_events(spark, tables_dir), _plans(spark, tables_dir), REPORT_UNIT)


def usage_custom_expr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metering.usage_custom_expr(_events(spark, tables_dir), _plans(spark, tables_dir))


def rollup_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metering.rollup_periods(metering.usage_by_event(_events(spark, tables_dir)), REPORT_UNIT)


def active_days_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metering.active_days_distinct(_events(spark, tables_dir), REPORT_UNIT)


def active_days_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metering.active_days_span(_events(spark, tables_dir), REPORT_UNIT)


def approx_session_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metering.approx_session_counts(_events(spark, tables_dir))


# --- rating ------------------------------------------------------------------

def price_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating.price_flat(_events(spark, tables_dir), _plans(spark, tables_dir))


def price_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating.price_volume(_events(spark, tables_dir), _plans(spark, tables_dir))


def price_marginal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating.price_marginal(_events(spark, tables_dir), _plans(spark, tables_dir))


def apply_minimum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating.apply_minimum(_events(spark, tables_dir), _plans(spark, tables_dir))


def price_per_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating.price_per_service(_events(spark, tables_dir), _plans(spark, tables_dir), REPORT_UNIT)


def plan_billing_report(spark: SparkSession, tables_dir: str, unit: str = REPORT_UNIT, company_id: str | None = None,
                        service: str | None = None, date_from: str | None = None, date_to: str | None = None,
                        changed_terms: bool = False) -> DataFrame:
    """Plan billing report per month, quarter or year, of every company or one.

    With ``changed_terms`` it bills by the plans that ``apply_term_changes`` stored.
    """
    return plan_billing.plan_billing_report(_events(spark, tables_dir), _plans(spark, tables_dir, changed_terms), unit,
                                            company_id, service, date_from, date_to)


def billing_kpis(spark: SparkSession, tables_dir: str, **choices) -> DataFrame:
    """Totals of the plan billing report, which takes the ``choices``."""
    from tallyspark.plans import report_views
    return report_views.billing_kpis(plan_billing_report(spark, tables_dir, **choices))


def format_report(spark: SparkSession, tables_dir: str, **choices) -> DataFrame:
    """The plan billing report as text for export; it takes the ``choices``."""
    from tallyspark.plans import report_views
    return report_views.format_report(plan_billing_report(spark, tables_dir, **choices))


# --- contracts ---------------------------------------------------------------

def _companies(spark, d):
    return T.read_companies(spark, d)


def _taxonomy(spark, d):
    return T.read_taxonomy(spark, d)


def _contract_inputs(spark, d, changed_terms=False):
    companies = _snapshot(spark, d, "companies_snapshot") if changed_terms else _companies(spark, d)
    return _events(spark, d), companies, _taxonomy(spark, d)


def flatten_contract_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tallyspark.operators import contracts
    return contracts.flatten_contract_terms(_companies(spark, tables_dir))


def classify_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tallyspark.operators import contracts
    return contracts.classify_events(_events(spark, tables_dir), _taxonomy(spark, tables_dir))


def active_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tallyspark.operators import contracts
    return contracts.active_contract(_events(spark, tables_dir), _companies(spark, tables_dir))


def latest_contract_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tallyspark.operators import contracts
    return contracts.latest_contract_events(_events(spark, tables_dir), _companies(spark, tables_dir))


def match_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tallyspark.operators import contracts
    return contracts.match_rules(*_contract_inputs(spark, tables_dir))


def usage_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tallyspark.operators import contracts
    return contracts.usage_by_rule(*_contract_inputs(spark, tables_dir))


def contract_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tallyspark.operators import contracts
    return contracts.contract_transactions(*_contract_inputs(spark, tables_dir))


def usage_matrix_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tallyspark.operators import contracts
    usage = contracts.usage_by_rule(*_contract_inputs(spark, tables_dir))
    return contracts.usage_matrix_wide(usage, _companies(spark, tables_dir))


def pool_shared_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tallyspark.operators import contracts
    usage = contracts.usage_by_rule(*_contract_inputs(spark, tables_dir))
    return contracts.pool_shared_buckets(usage, _companies(spark, tables_dir))


def price_graduated(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tallyspark.operators import contracts, invoicing
    usage = contracts.usage_by_rule(*_contract_inputs(spark, tables_dir))
    return invoicing.price_graduated(usage, _companies(spark, tables_dir))


def _months(spark, d):
    from tallyspark.plans import contract_billing
    return contract_billing.invoice_months(*_contract_inputs(spark, d))


def invoice_pooled(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tallyspark.operators import invoicing
    return invoicing.invoice_pooled(_months(spark, tables_dir))


def invoice_itemized(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tallyspark.operators import invoicing
    return invoicing.invoice_itemized(_months(spark, tables_dir))


def invoice_deductible(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tallyspark.operators import invoicing
    return invoicing.invoice_deductible(_months(spark, tables_dir))


def wallet_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tallyspark.operators import invoicing
    return invoicing.wallet_drawdown(_months(spark, tables_dir))


def invoice_prepaid(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tallyspark.operators import invoicing
    return invoicing.invoice_prepaid(_months(spark, tables_dir))


def payment_table(spark: SparkSession, tables_dir: str, unit: str = REPORT_UNIT, service: str | None = None,
                  changed_terms: bool = False) -> DataFrame:
    """Payments of every contract customer per month, quarter or year.

    With ``changed_terms`` it bills by the contracts that ``apply_term_changes`` stored.
    """
    from tallyspark.plans import contract_billing
    return contract_billing.payment_table(*_contract_inputs(spark, tables_dir, changed_terms), unit=unit, service=service)


def revenue_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tallyspark.plans import contract_billing
    return contract_billing.revenue_by_currency(contract_billing.monthly_invoices(*_contract_inputs(spark, tables_dir)))


def uncovered_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tallyspark.plans import contract_billing
    return contract_billing.uncovered_usage(_events(spark, tables_dir), _companies(spark, tables_dir))


def unpriced_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tallyspark.plans import contract_billing
    return contract_billing.unpriced_usage(_events(spark, tables_dir), _plans(spark, tables_dir),
                                           _companies(spark, tables_dir))


def plan_contract_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly plan bill against contract invoices for companies billed both ways."""
    from tallyspark.plans import contract_billing
    events, companies, taxonomy = _contract_inputs(spark, tables_dir)
    plans = _plans(spark, tables_dir)
    events = contract_billing.events_on_both_paths(events, plans, companies)
    report = plan_billing.plan_billing_report(events, plans, "MONTH")
    invoices = contract_billing.monthly_invoices(events, companies, taxonomy)
    return contract_billing.plan_contract_reconciliation(report, invoices, plans, companies)


def dated_minimum_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tallyspark.plans import contract_billing
    return contract_billing.dated_minimum_statement(_events(spark, tables_dir),
                                                    T.read_table(spark, tables_dir, "minimum_schedule"))


# --- uploaded files, stores and streams ------------------------------------------

def _store_key(tables_dir: str) -> str:
    import hashlib
    return hashlib.sha256(tables_dir.encode("utf-8")).hexdigest()[:16]


def _event_file_stores(spark, tables_dir):
    from tallyspark.session import shared_path
    key = _store_key(tables_dir)
    return shared_path(spark, key, "ingested_events"), shared_path(spark, key, "quarantine")


def ingest_event_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every uploaded file into the event store; return the stored rows of those files."""
    from pyspark.sql import functions as F
    from tallyspark.sources import event_files
    files = T.read_table(spark, tables_dir, "event_files")
    events_path, quarantine_path = _event_file_stores(spark, tables_dir)
    event_files.load_event_files(files, events_path, quarantine_path)
    stored = spark.read.parquet(events_path)
    loaded = files.select(F.col("file_name").alias("source_file"))
    return stored.join(loaded, "source_file", "left_semi").select(*event_files.INGESTED_COLUMNS)


def quarantine_event_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every uploaded file; return the quarantined files and records."""
    from tallyspark.sources import event_files
    files = T.read_table(spark, tables_dir, "event_files")
    events_path, quarantine_path = _event_file_stores(spark, tables_dir)
    event_files.load_event_files(files, events_path, quarantine_path)
    stored = spark.read.parquet(quarantine_path)
    return stored.join(files.select("file_name"), "file_name", "left_semi").select(*event_files.QUARANTINE_COLUMNS)


def streaming_monthly_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the event log through the live session counter; return its current table."""
    from tallyspark.session import shared_path
    from tallyspark.streaming import sessions
    key = _store_key(tables_dir)
    target = shared_path(spark, key, "live_monthly_sessions")
    sessions.run_monthly_sessions(spark, T.table_path(tables_dir, "usage_events"),
                                  shared_path(spark, key, "live_monthly_sessions_checkpoint"), target)
    return spark.read.parquet(target)


def stream_event_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the uploaded files into the event store; return the stored rows of those files."""
    from pyspark.sql import functions as F
    from tallyspark.session import shared_path
    from tallyspark.sources import event_files
    from tallyspark.streaming import files as file_stream
    key = _store_key(tables_dir)
    events_path = shared_path(spark, key, "streamed_events")
    quarantine_path = shared_path(spark, key, "streamed_quarantine")
    file_stream.run_file_ingest(spark, T.table_path(tables_dir, "event_files"),
                                shared_path(spark, key, "streamed_events_checkpoint"), events_path, quarantine_path)
    files = T.read_table(spark, tables_dir, "event_files").select(F.col("file_name").alias("source_file"))
    stored = spark.read.parquet(events_path)
    return stored.join(files, "source_file", "left_semi").select(*event_files.INGESTED_COLUMNS)


def _usage_store(spark, tables_dir):
    from tallyspark.session import shared_path
    return shared_path(spark, _store_key(tables_dir), "monthly_usage")


def materialize_monthly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the whole unpriced monthly usage store; return its rows."""
    from tallyspark.plans import stores
    return stores.materialize_monthly_usage(_events(spark, tables_dir), _plans(spark, tables_dir),
                                            _usage_store(spark, tables_dir))


def restate_late_months(spark: SparkSession, tables_dir: str, since: str = RESTATE_AFTER) -> DataFrame:
    """Restate the company-months touched by events that arrived after ``since``."""
    from tallyspark.plans import stores
    from tallyspark.session import shared_path
    return stores.run_restatement(spark, _events(spark, tables_dir), _plans(spark, tables_dir),
                                  _usage_store(spark, tables_dir),
                                  shared_path(spark, _store_key(tables_dir), "restatement_checkpoint"),
                                  since=since)


def monthly_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice every company-month and store the invoices table; return its rows."""
    from tallyspark.plans import contract_billing, stores
    from tallyspark.session import shared_path
    target = shared_path(spark, _store_key(tables_dir), "invoices")
    stores.write_invoices(contract_billing.monthly_invoices(*_contract_inputs(spark, tables_dir)), target)
    return spark.read.schema(stores.INVOICES).parquet(target).select(*stores.INVOICE_COLUMNS)


def close_billing_month(spark: SparkSession, tables_dir: str, month: str = CLOSE_MONTH,
                        changed_terms: bool = False) -> DataFrame:
    """Close the month that starts on ``month``: store its invoices, replacing an earlier close of it."""
    from tallyspark.plans import stores
    from tallyspark.session import shared_path
    target = shared_path(spark, _store_key(tables_dir), "closed_invoices")
    return stores.close_billing_month(*_contract_inputs(spark, tables_dir, changed_terms), month, target)


def event_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tallyspark.operators import quality
    return quality.event_quality_report(_events(spark, tables_dir), _taxonomy(spark, tables_dir))


def unmapped_event_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tallyspark.operators import quality
    return quality.unmapped_event_names(_events(spark, tables_dir), _taxonomy(spark, tables_dir))


def breakdown_actions(spark: SparkSession, tables_dir: str, unit: str = BREAKDOWN_UNIT,
                      period: str = BREAKDOWN_PERIOD) -> DataFrame:
    """Plan action counts per company and service for one period."""
    from tallyspark.operators import breakdown
    return breakdown.breakdown_actions(_events(spark, tables_dir), _plans(spark, tables_dir), unit, period)


def breakdown_sessions(spark: SparkSession, tables_dir: str, unit: str = BREAKDOWN_UNIT,
                       period: str = BREAKDOWN_PERIOD) -> DataFrame:
    """Distinct sessions per company and service for one period."""
    from tallyspark.operators import breakdown
    return breakdown.breakdown_sessions(_events(spark, tables_dir), _plans(spark, tables_dir), unit, period)


# --- terms upkeep --------------------------------------------------------------

def validate_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tallyspark.operators import terms
    return terms.validate_plans(_plans(spark, tables_dir))


def validate_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tallyspark.operators import terms
    return terms.validate_contracts(_companies(spark, tables_dir))


def flatten_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tallyspark.operators import terms
    return terms.flatten_plans(_plans(spark, tables_dir))


def normalize_plan_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tallyspark.operators import terms
    return terms.normalize_plan_forms(T.read_table(spark, tables_dir, "plan_forms"))


def assign_plan_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tallyspark.operators import plan_ids
    return plan_ids.assign_plan_ids(T.read_table(spark, tables_dir, "plan_forms"), _plans(spark, tables_dir))


def _change_inputs(spark, d):
    return (T.read_table(spark, d, "term_changes"), _plans(spark, d), _companies(spark, d))


def apply_term_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all change batches: store outcomes and both new snapshots; return the outcomes."""
    from tallyspark.operators import changes
    from tallyspark.session import checkpointed, shared_path
    from tallyspark.sources import stores
    change_rows, plans, companies = _change_inputs(spark, tables_dir)
    key = _store_key(tables_dir)
    evaluated = checkpointed(changes.evaluate_changes(change_rows, plans, companies))
    outcomes = evaluated.select("change_id", "batch_id", "target", "op", "record_id", "outcome")
    outcomes.write.mode("overwrite").options(**stores.COMMIT).parquet(shared_path(spark, key, "change_outcomes"))
    changes.plan_snapshot(evaluated, plans).write.mode("overwrite").options(**stores.COMMIT).parquet(
        shared_path(spark, key, "plans_snapshot"))
    changes.company_snapshot(evaluated, companies).write.mode("overwrite").options(**stores.COMMIT).parquet(
        shared_path(spark, key, "companies_snapshot"))
    for name in ("change_outcomes", "plans_snapshot", "companies_snapshot"):
        spark.catalog.refreshByPath(shared_path(spark, key, name))
    return spark.read.parquet(shared_path(spark, key, "change_outcomes"))


def plans_after_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tallyspark.operators import changes
    return changes.plan_summary(changes.plans_after_changes(*_change_inputs(spark, tables_dir)))


def companies_after_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tallyspark.operators import changes
    return changes.company_summary(changes.companies_after_changes(*_change_inputs(spark, tables_dir)))


def stale_usage_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months of the usage store to recount after the pending term changes; fills a missing store first."""
    from tallyspark.plans import stores
    from tallyspark.sources.stores import read_store
    change_rows, plans, companies = _change_inputs(spark, tables_dir)
    store = read_store(spark, _usage_store(spark, tables_dir), stores.USAGE_STORE)
    if store is None:
        store = materialize_monthly_usage(spark, tables_dir)
    return stores.stale_usage_months(store, _events(spark, tables_dir), plans, change_rows, companies)


def restatement_invoice_delta(spark: SparkSession, tables_dir: str, since: str = RESTATE_AFTER) -> DataFrame:
    """Invoice changes caused by events that arrived after ``since``."""
    from tallyspark.plans import contract_billing
    return contract_billing.restatement_invoice_delta(*_contract_inputs(spark, tables_dir), since)


def plan_level_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level definitions of every stored plan that change what it bills."""
    from tallyspark.operators import terms
    return terms.plan_level_issues(_plans(spark, tables_dir))


def contract_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days on which contract customers have events no contract covers."""
    from tallyspark.plans import contract_billing
    return contract_billing.contract_coverage_gaps(_events(spark, tables_dir), _companies(spark, tables_dir))


def clean_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the event log for billing: store the clean events by month and the unusable rows; return the clean events."""
    from pyspark.sql import functions as F
    from tallyspark.functions import periods
    from tallyspark.operators import cleaning
    from tallyspark.session import shared_path
    from tallyspark.sources import stores
    events, key = _events(spark, tables_dir), _store_key(tables_dir)
    target = shared_path(spark, key, "clean_events")
    clean = cleaning.clean_events(events)
    months = clean.withColumn("month", periods.month_start()).hint("rebalance", "month")
    stores.overwrite_table(months, target, "month")
    stores.overwrite_table(cleaning.unusable_events(events), shared_path(spark, key, "unusable_events"), "reason")
    return spark.read.schema(clean.schema).parquet(target).select(*[F.col(c) for c in clean.columns])


def session_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many started checks were completed, and how long they took, per company, component and month."""
    from tallyspark.operators import sessions
    return sessions.session_completion(_events(spark, tables_dir), _taxonomy(spark, tables_dir))


def invoice_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sessions behind every invoiced count."""
    from tallyspark.operators import sessions
    return sessions.invoice_sessions(*_contract_inputs(spark, tables_dir))


def invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contract invoice as the lines that add up to it."""
    from tallyspark.operators import invoicing
    return invoicing.invoice_lines(_months(spark, tables_dir))


def unbilled_minimums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What customers owe for contract months without any event."""
    from tallyspark.plans import contract_billing
    return contract_billing.unbilled_minimums(*_contract_inputs(spark, tables_dir))


def stream_prepaid_wallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the event log through the prepaid wallets; return their balances."""
    from tallyspark.session import shared_path
    from tallyspark.streaming import wallets
    key = _store_key(tables_dir)
    target = shared_path(spark, key, "prepaid_wallets")
    wallets.run_wallet_changes(spark, T.table_path(tables_dir, "usage_events"), _companies(spark, tables_dir),
                               _taxonomy(spark, tables_dir), shared_path(spark, key, "prepaid_wallets_checkpoint"), target)
    return wallets.wallet_balances(spark.read.schema(wallets.CHANGES).parquet(target), _companies(spark, tables_dir))


# --- what other terms would bill ---------------------------------------------------

def rebill_after_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the pending term changes, store the resulting documents, and compare every monthly bill under both."""
    from tallyspark.plans import term_impact
    apply_term_changes(spark, tables_dir)
    events, companies, taxonomy = _contract_inputs(spark, tables_dir)
    return term_impact.rebill_after_changes(
        events, taxonomy, _plans(spark, tables_dir), companies, _plans(spark, tables_dir, changed_terms=True),
        _snapshot(spark, tables_dir, "companies_snapshot"))


def plan_level_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a fault of a plan's price levels changes what the customer pays."""
    from tallyspark.plans import level_impact
    return level_impact.plan_level_impact(_events(spark, tables_dir), _plans(spark, tables_dir))


def renewal_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past usage of every contract that has a successor, billed under both."""
    from tallyspark.plans import term_impact
    return term_impact.renewal_impact(*_contract_inputs(spark, tables_dir))


def recover_unlinked_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plans that bill nothing for want of a warehouse id, with their likely customer and missed payments."""
    from tallyspark.plans import term_impact
    return term_impact.recover_unlinked_plans(_events(spark, tables_dir), _plans(spark, tables_dir),
                                              _companies(spark, tables_dir))


def revenue_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue changes per currency, by new, returned, grown, reduced and lost customers."""
    from tallyspark.plans import contract_billing, revenue
    return revenue.revenue_movements(contract_billing.monthly_invoices(*_contract_inputs(spark, tables_dir)))


def failed_session_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contract invoice with and without the sessions that broke off with an error."""
    from tallyspark.plans import revenue
    return revenue.failed_session_credits(*_contract_inputs(spark, tables_dir))


def forecast_usage(spark: SparkSession, tables_dir: str, last_month: str = LAST_COMPLETE_MONTH) -> DataFrame:
    """Every customer's billable usage of the three months after ``last_month``, with a backtest."""
    from pyspark.sql import functions as F
    from tallyspark.plans import forecast
    report = plan_billing_report(spark, tables_dir, unit="MONTH")
    usage = report.select("company_id", F.col("period_start").alias("month"), F.col("transaction_count").alias("usage"))
    return forecast.forecast_usage(usage, last_month)
