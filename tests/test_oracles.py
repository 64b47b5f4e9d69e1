"""Queries against their SQL statements, run by DuckDB over the same Parquet tables."""

from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from tallyspark import jobs
from tallyspark.functions import periods
from tallyspark.operators import cleaning, contracts, filters, metering, plan_terms, quality, rating, sessions
from tallyspark.plans import contract_billing

TABLES = ["usage_events", "billing_plans", "company_contracts", "event_taxonomy", "minimum_schedule"]

CASES = {
    "usage_by_event": (jobs.usage_by_event, metering.SESSIONS_BY_EVENT_SQL),
    "rollup_periods": (jobs.rollup_periods, metering.QUARTERLY_SESSION_ROLLUP_SQL),
    "active_days_distinct": (jobs.active_days_distinct, metering.QUARTERLY_ACTIVE_DAYS_SQL),
    "active_days_span": (jobs.active_days_span, metering.QUARTERLY_ACTIVE_SPAN_SQL),
    "price_flat": (jobs.price_flat, rating.FLAT_PRICE_SQL),
    "filter_events": (jobs.filter_events, filters.BUSIEST_COMPANY_QUARTER_EVENTS_SQL),
    "filter_period": (jobs.filter_period, filters.SECOND_QUARTER_2025_EVENTS_SQL),
    "exclude_internal_services": (jobs.exclude_internal_services, filters.CUSTOMER_SERVICE_EVENTS_SQL),
    "period_labels": (jobs.period_labels, periods.QUARTER_LABELS_SQL),
    "classify_events": (jobs.classify_events, contracts.CLASSIFIED_EVENTS_SQL),
    "active_contract": (jobs.active_contract, contracts.EVENT_CONTRACTS_SQL),
    "latest_contract_events": (jobs.latest_contract_events, contracts.LAST_CONTRACT_EVENTS_SQL),
    "uncovered_usage": (jobs.uncovered_usage, contract_billing.UNCOVERED_USAGE_SQL),
    "event_quality_report": (jobs.event_quality_report, quality.EVENT_QUALITY_SQL),
    "unmapped_event_names": (jobs.unmapped_event_names, quality.UNMAPPED_EVENT_NAMES_SQL),
    "attach_plan": (jobs.attach_plan, plan_terms.ATTACHED_PLANS_SQL),
    "company_directory": (jobs.company_directory, plan_terms.CUSTOMER_DIRECTORY_SQL),
    "dated_minimum_statement": (jobs.dated_minimum_statement, contract_billing.DATED_MINIMUM_STATEMENT_SQL),
    "unpriced_usage": (jobs.unpriced_usage, contract_billing.UNPRICED_USAGE_SQL),
    "clean_event_log": (jobs.clean_event_log, cleaning.CLEAN_EVENTS_SQL),
    "session_completion": (jobs.session_completion, sessions.SESSION_COMPLETION_SQL),
}


def _norm(value):
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, float):
        return round(value, 9)
    return value


def _duckdb_rows(folder, sql):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(v) for v in row) for row in cur.fetchall())


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, name, sf):
    job, sql = CASES[name]
    folder = f"{data_root}/{sf}"
    df = job(spark, folder)
    cols, expected = _duckdb_rows(folder, sql)
    assert df.columns == cols
    got = Counter(tuple(_norm(v) for v in row) for row in df.collect())
    assert sum(expected.values()) > 0
    assert got == expected
