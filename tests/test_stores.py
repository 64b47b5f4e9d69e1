"""Stored results: usage store refresh, late-month restatement and month-end close."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import contract_billing, stores
from tallyspark.sources import tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    folder = f"{data_root}/sf0.01"
    return tables.scan_events(spark, folder), tables.read_plans(spark, folder)


def test_refresh_replaces_only_named_months_and_empties_them(spark, inputs):
    events, plans = inputs
    target = tempfile.mkdtemp(prefix="tallyspark-test-") + "/usage"
    full = _rows(stores.materialize_monthly_usage(events, plans, target))
    jan, feb = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    # January's events disappear (say, a correction); February is refreshed unchanged
    without_jan = events.where(~((F.col("event_timestamp") >= "2025-01-01") & (F.col("event_timestamp") < "2025-02-01")))
    refreshed = stores.materialize_monthly_usage(without_jan, plans, target, months=[jan, "2025-02-01"]).collect()
    assert not [r for r in refreshed if r.month == jan]
    stored = spark.read.schema(stores.USAGE_STORE).parquet(target).select(*stores.USAGE_COLUMNS)
    assert _rows(stored) == [r for r in full if r[1] != jan]
    assert any(r[1] == feb for r in full)
    again = stores.materialize_monthly_usage(without_jan, plans, target, months=[jan, feb])
    assert _rows(spark.read.schema(stores.USAGE_STORE).parquet(target).select(*stores.USAGE_COLUMNS)) == \
        [r for r in full if r[1] != jan]
    assert again.count() == len(refreshed)


def test_restatement_rows_store_and_checkpoint(spark, inputs):
    events, plans = inputs
    work = tempfile.mkdtemp(prefix="tallyspark-test-")
    full = {(r.company_id, r.month, r.meter_key): r
            for r in stores.monthly_usage_rows(events, plans).collect()}
    since = dt.datetime(2026, 5, 15)
    rows = stores.run_restatement(spark, events, plans, f"{work}/usage", f"{work}/checkpoint", since=since).collect()
    late = (events.where(F.col("company_id").isNotNull() & F.col("event_timestamp").isNotNull()
                         & (F.col("ingested_at") > F.lit(since)))
            .groupBy("company_id", F.trunc(F.to_date("event_timestamp"), "MM").alias("month")).count().collect())
    assert {(r.company_id, r.month) for r in rows} == {(r.company_id, r.month) for r in late}
    counts = {(r.company_id, r.month): r["count"] for r in late}
    for r in rows:
        assert r.late_events == counts[(r.company_id, r.month)]
        if r.meter_key is not None or r.usage != 0:
            stored = full[(r.company_id, r.month, r.meter_key)]
            assert (r.usage, r.first_active_day, r.last_active_day) == (
                stored.usage, stored.first_active_day, stored.last_active_day)
    newest = events.agg(F.max("ingested_at")).first()[0]
    assert spark.read.parquet(f"{work}/checkpoint").first().checkpoint == newest
    # a rerun from the recorded checkpoint finds nothing new
    assert stores.run_restatement(spark, events, plans, f"{work}/usage", f"{work}/checkpoint").count() == 0


def test_close_month_is_idempotent_and_checks_its_argument(spark, data_root):
    folder = f"{data_root}/sf0.01"
    args = (tables.scan_events(spark, folder), tables.read_companies(spark, folder), tables.read_taxonomy(spark, folder))
    target = tempfile.mkdtemp(prefix="tallyspark-test-") + "/invoices"
    first = _rows(stores.close_billing_month(*args, "2025-06-01", target).drop("raw_database_counts"))
    stores.close_billing_month(*args, "2025-07-01", target)
    second = _rows(stores.close_billing_month(*args, "2025-06-01", target).drop("raw_database_counts"))
    assert first == second and first
    stored = spark.read.schema(stores.INVOICES).parquet(target)
    assert {r.target_month for r in stored.select("target_month").distinct().collect()} == {
        dt.date(2025, 6, 1), dt.date(2025, 7, 1)}
    with pytest.raises(ValueError):
        contract_billing.month_start_arg("2025-06-15")


def test_restatement_invoice_delta_matches_two_full_runs(spark, data_root):
    folder = f"{data_root}/sf0.01"
    events = tables.scan_events(spark, folder)
    companies, taxonomy = tables.read_companies(spark, folder), tables.read_taxonomy(spark, folder)
    since = dt.datetime(2026, 4, 1)
    delta = {(r.company_id, r.contract_idx, r.target_month): (r.amount_before, r.amount_after)
             for r in contract_billing.restatement_invoice_delta(events, companies, taxonomy, since).collect()}

    def amounts(df):
        return {(r.company_id, r.contract_idx, r.target_month): (r.final_invoice_amount, r.invoice_status)
                for r in df.collect()}

    before = amounts(contract_billing.monthly_invoices(events.where(F.col("ingested_at") <= since), companies,
                                                        taxonomy))
    after = amounts(contract_billing.monthly_invoices(events, companies, taxonomy))
    expected = {k: (before.get(k, (None, None))[0], after.get(k, (None, None))[0])
                for k in set(before) | set(after) if before.get(k) != after.get(k)}
    assert delta == expected and delta
