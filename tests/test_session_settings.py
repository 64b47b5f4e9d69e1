"""Results must not depend on session settings: the time zone (timestamps are zone-less UTC) or ANSI mode."""

import pytest

from tallyspark import jobs

DATE_SENSITIVE = ["usage_by_event", "rollup_periods", "active_days_span", "period_labels", "filter_events",
                  "filter_period", "event_quality_report", "active_contract", "usage_by_rule", "plan_billing_report",
                  "ingest_event_files", "dated_minimum_statement", "breakdown_sessions", "uncovered_usage"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("name", DATE_SENSITIVE)
def test_same_result_in_any_session_zone(spark, data_root, name):
    folder = f"{data_root}/sf0.01"
    job = getattr(jobs, name)
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = _rows(job(spark, folder))
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        elsewhere = _rows(job(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert in_utc == elsewhere and in_utc


ARRAY_AND_CAST_HEAVY = ["companies_after_changes", "validate_contracts", "validate_plans", "resolve_meters",
                        "plan_billing_report", "usage_by_rule", "invoice_itemized", "normalize_plan_forms",
                        "flatten_contract_terms", "flatten_plans", "breakdown_actions", "price_marginal"]


@pytest.mark.parametrize("name", ARRAY_AND_CAST_HEAVY)
def test_same_result_with_ansi_mode_off(spark, data_root, name):
    folder = f"{data_root}/odd"
    job = getattr(jobs, name)
    original = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = _rows(job(spark, folder))
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = _rows(job(spark, folder))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", original)
    assert strict == lenient and strict
