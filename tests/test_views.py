"""Report views and finance queries, recomputed in plain Python from their verified inputs."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyspark.operators import contracts, plan_terms
from tallyspark.plans import contract_billing, plan_billing, report_views
from tallyspark.sources import tables


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def report(spark, folder):
    return plan_billing.plan_billing_report(tables.scan_events(spark, folder), tables.read_plans(spark, folder),
                                            "QUARTER").collect()


def _half_up(value, places):
    return Decimal(value).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_kpis(spark, report):
    df = spark.createDataFrame(report)
    got = {r.company_id: r for r in report_views.billing_kpis(df).collect()}
    by_company = defaultdict(list)
    for r in report:
        by_company[r.company_id].append(r)
    assert set(got) == set(by_company)
    for company, rows in by_company.items():
        total = sum((r.total_payment or Decimal(0) for r in rows), Decimal(0))
        first = min(rows, key=lambda r: r.period_start)
        k = got[company]
        assert k.total_transactions == sum(r.transaction_count for r in rows)
        assert (k.total_payment, k.period_count) == (total, len(rows))
        assert k.mean_payment == _half_up(total / len(rows), 6)
        assert k.currency == (first.currency or "USD")


def _grouped(value, places, keep_zeros):
    text = f"{_half_up(value, places):,.{places}f}"
    if not keep_zeros and "." in text:
        text = text.rstrip("0").rstrip(".")
    return text


def test_export_text(spark, report):
    got = {(r.company_id, r.period_start): r for r in report_views.format_report(spark.createDataFrame(report)).collect()}
    for r in report:
        row = got[(r.company_id, r.period_start)]
        assert row.transactions_text == _grouped(r.transaction_count, 3, keep_zeros=False)
        if r.total_payment is None:
            assert row.payment_text is None
        else:
            symbol = {"USD": "$", "ILS": "₪"}.get(r.currency, r.currency)
            assert row.payment_text == symbol + _grouped(r.total_payment, 2, keep_zeros=True)


def test_implied_unit_price(spark, folder):
    got = {r.plan_idx: r for r in plan_terms.implied_unit_price(tables.read_plans(spark, folder)).collect()}
    for p in pq.read_table(f"{folder}/billing_plans.parquet").to_pylist():
        row = got[p["plan_idx"]]
        actions = p["minimumMonthlyActions"]
        if actions is not None and actions > 0 and p["minMonthlyCost"] is not None:
            implied = _half_up(p["minMonthlyCost"] / actions, 4)
            assert (row.implied_unit_price, row.changed) == (implied, implied != p["SingalActionCost"])
        else:
            assert (row.implied_unit_price, row.changed) == (p["SingalActionCost"], False)


def test_flattened_terms(spark, folder):
    got = sorted((r.company_id, r.contract_idx, r.rule_idx, r.tier_idx, r.up_to_num_actions, r.up_to_valid)
                 for r in contracts.flatten_contract_terms(tables.read_companies(spark, folder)).collect())
    expected = []
    for doc in pq.read_table(f"{folder}/company_contracts.parquet").to_pylist():
        for ci, c in enumerate(doc["contract_configurations"] or []):
            for ri, r in enumerate(c["payment_rules"] or []):
                for ti, t in enumerate(r["tiers"] or []):
                    text = t["up_to_num_actions"]
                    plain = text is not None and text.replace(".", "", 1).isdigit() and not text.startswith(".") \
                        and not text.endswith(".")
                    value = Decimal(text).quantize(Decimal("0.0001")) if plain else None
                    expected.append((doc["company_id"], ci, ri, ti, value, text == "unlimited" or plain))
    assert got == sorted(expected)


def test_uncovered_usage(spark, folder):
    events, companies = tables.scan_events(spark, folder), tables.read_companies(spark, folder)
    gaps = [r for r in contracts.active_contract(events, companies).collect()
            if r.contract_status == "NO_ACTIVE_CONTRACT" and r.event_timestamp is not None]
    expected = defaultdict(list)
    for r in gaps:
        expected[(r.company_id, r.event_timestamp.date().replace(day=1))].append(r)
    got = {(r.company_id, r.month): r for r in contract_billing.uncovered_usage(events, companies).collect()}
    assert set(got) == set(expected)
    for key, rows in expected.items():
        g = got[key]
        assert g.uncovered_events == len(rows)
        assert g.uncovered_sessions == len({r.session_id for r in rows if r.session_id is not None})
        assert (g.first_day, g.last_day) == (min(r.event_timestamp.date() for r in rows),
                                             max(r.event_timestamp.date() for r in rows))


@pytest.fixture(scope="module")
def invoices(spark, folder):
    inputs = (tables.scan_events(spark, folder), tables.read_companies(spark, folder), tables.read_taxonomy(spark, folder))
    return contract_billing.monthly_invoices(*inputs).collect(), contract_billing.invoice_months(*inputs).collect()


def test_revenue_by_currency(spark, invoices):
    rows, _ = invoices
    got = {(r.target_month, r.currency): r for r in contract_billing.revenue_by_currency(
        spark.createDataFrame(rows)).collect()}
    groups = defaultdict(list)
    for r in rows:
        groups[(r.target_month, r.currency)].append(r)
    assert set(got) == set(groups)
    for key, members in groups.items():
        amounts = [r.final_invoice_amount for r in members if r.final_invoice_amount is not None]
        g = got[key]
        assert (g.invoice_count, g.companies) == (len(members), len({r.company_id for r in members}))
        assert g.total_amount == (sum(amounts, Decimal(0)) if amounts else None)
        assert g.review_count == sum(r.invoice_status != "SUCCESS" for r in members)


def test_payment_table(spark, folder, invoices):
    _, months = invoices
    inputs = (tables.scan_events(spark, folder), tables.read_companies(spark, folder), tables.read_taxonomy(spark, folder))
    got = {(r.company_id, r.period_start): r for r in contract_billing.payment_table(*inputs, unit="quarter").collect()}
    groups = defaultdict(list)
    for m in months:
        groups[(m.company_id, dt.date(m.month.year, 3 * ((m.month.month - 1) // 3) + 1, 1))].append(m)
    assert set(got) == set(groups)
    for key, members in groups.items():
        g = got[key]
        amounts = [m.amount for m in members]
        total = None if any(a is None for a in amounts) else _half_up(sum(amounts, Decimal(0)), 2)
        assert (g.num_transactions, g.total_payment) == (sum(m.total_usage for m in members), total)
        assert g.needs_review == any(m.invoice_status != "SUCCESS" for m in members)
        assert g.time_label == f"{key[1].year}-Q{(key[1].month - 1) // 3 + 1}"


def test_lookup_and_directory(spark, folder):
    plans = tables.read_plans(spark, folder)
    stored = pq.read_table(f"{folder}/billing_plans.parquet").to_pylist()
    some = stored[0]["companyID"]
    requested = spark.createDataFrame([(some,), (some,), ("no-such-plan",), (some + " ",)], "requested_id string")
    got = sorted((r.requested_id, r.found, r.plan_idx) for r in plan_terms.lookup_companies(plans, requested).collect())
    expected = sorted([(some, True, p["plan_idx"]) for p in stored if p["companyID"] == some]
                      + [("no-such-plan", False, None), (some + " ", False, None)], key=str)
    assert sorted(got, key=str) == expected
    metered = plan_terms.company_directory(plans, tables.read_companies(spark, folder), metered_only=True)
    plan_rows = {r.company_id: r.company_name for r in metered.where(F.col("source") == "plan").collect()}
    first = {}
    for p in sorted(stored, key=lambda p: p["plan_idx"]):
        if p["bqCompanyId"]:
            first.setdefault(p["bqCompanyId"], p["companyname"])
    assert plan_rows == first


def test_breakdown_actions_recomputed(spark, data_root):
    from tallyspark.operators import breakdown
    sf = f"{data_root}/sf0.1"
    events, plans = tables.scan_events(spark, sf), tables.read_plans(spark, sf)
    got = {(r.company_id, r.service_name): (r.action_count, r.active_days) for r in
           breakdown.breakdown_actions(events, plans, "MONTH", "2025-03-01").collect()}
    governing = {}
    for p in sorted(pq.read_table(f"{sf}/billing_plans.parquet").to_pylist(), key=lambda p: p["plan_idx"]):
        if p["bqCompanyId"]:
            governing.setdefault(p["bqCompanyId"], p)
    period = [e for e in pq.read_table(f"{sf}/usage_events.parquet").to_pylist()
              if e["company_id"] and e["event_timestamp"] is not None
              and e["event_timestamp"].date().replace(day=1) == dt.date(2025, 3, 1)]
    days = defaultdict(set)
    sessions = defaultdict(set)
    for e in period:
        days[e["company_id"]].add(e["event_timestamp"].date())
        if e["session_id"] is not None:
            sessions[(e["company_id"], e["service_name"], e["event_name"])].add(e["session_id"])
    expected, custom = {}, {}
    for company in days:
        rules = (governing.get(company) or {}).get("billing_rules") or {}
        weights = defaultdict(Decimal)
        if rules.get("weighted_actions"):
            for w in rules["weighted_actions"]:
                weights[w["event_name"]] += w["weight"]
        elif rules.get("action_expression") or rules.get("additional_filters"):
            custom[company] = rules
            continue
        else:
            weights["send_create_session_request"] = Decimal(1)
        totals = defaultdict(Decimal)
        for (c, service, name), members in sessions.items():
            if c == company and name in weights:
                totals[service] += weights[name] * len(members)
        if rules.get("weighted_actions"):
            days[company] = {e["event_timestamp"].date() for e in period if e["company_id"] == company and e["event_name"] in weights}
        for service, total in totals.items():
            if total > 0:
                expected[(company, service)] = (total, len(days[company]))
    spark.createDataFrame(period, schema=events.schema).createOrReplaceTempView("period_events")
    for company, rules in custom.items():
        aggregate = rules.get("action_expression") or \
            "COUNT(DISTINCT CASE WHEN event_name = 'send_create_session_request' THEN session_id END)"
        condition = (rules.get("additional_filters") or "").strip()
        condition = condition[3:].strip() if condition.upper().startswith("AND") else condition
        where = f"company_id = '{company}'" + (f" AND ({condition})" if condition else "")
        n_days = spark.sql(f"SELECT COUNT(DISTINCT date(event_timestamp)) FROM period_events WHERE {where}").first()[0]
        for r in spark.sql(f"SELECT service_name, {aggregate} AS n FROM period_events WHERE {where} "
                           f"GROUP BY service_name").collect():
            if r.n > 0:
                expected[(company, r.service_name)] = (Decimal(r.n), n_days)
    assert got == expected


def test_breakdown_sessions_recomputed(spark, data_root):
    from tallyspark.operators import breakdown
    sf = f"{data_root}/sf0.1"
    got = {(r.company_id, r.service_name): (r.action_count, r.span_days) for r in breakdown.breakdown_sessions(
        tables.scan_events(spark, sf), tables.read_plans(spark, sf), "MONTH", "2025-03-01").collect()}
    governing = {}
    for p in sorted(pq.read_table(f"{sf}/billing_plans.parquet").to_pylist(), key=lambda p: p["plan_idx"]):
        if p["bqCompanyId"]:
            governing.setdefault(p["bqCompanyId"], p)

    def keeps(company, e):
        rules = (governing.get(company) or {}).get("billing_rules") or {}
        if rules.get("service_pricing"):
            return e["service_name"] in dict(rules["service_pricing"])
        if rules.get("service_name_filters") is not None:
            return e["service_name"] in rules["service_name_filters"]
        if rules.get("weighted_actions") or rules.get("weighted_events") is not None:
            names = [w["event_name"] for w in rules["weighted_actions"]] if rules.get("weighted_actions") \
                else list(dict(rules["weighted_events"]))
            return e["event_name"] in names
        return (e["service_name"] or "unknown") not in ("gateway", "client_api", "onboarding")

    sessions, days = defaultdict(set), defaultdict(set)
    for e in pq.read_table(f"{sf}/usage_events.parquet").to_pylist():
        c = e["company_id"]
        if not c or e["event_timestamp"] is None or e["event_timestamp"].date().replace(day=1) != dt.date(2025, 3, 1):
            continue
        if keeps(c, e):
            days[c].add(e["event_timestamp"].date())
            shown = e["service_name"] or "unknown"
            sessions.setdefault((c, shown), set())
            if e["session_id"] is not None:
                sessions[(c, shown)].add(e["session_id"])
    expected = {k: (len(v), (max(days[k[0]]) - min(days[k[0]])).days + 1) for k, v in sessions.items() if v}
    assert got == expected


def test_reconciliation(spark, folder):
    events, plans = tables.scan_events(spark, folder), tables.read_plans(spark, folder)
    companies, taxonomy = tables.read_companies(spark, folder), tables.read_taxonomy(spark, folder)
    report = plan_billing.plan_billing_report(events, plans, "MONTH")
    invoices = contract_billing.monthly_invoices(events, companies, taxonomy)
    got = {(r.company_id, r.month): r for r in
           contract_billing.plan_contract_reconciliation(report, invoices, plans, companies).collect()}
    metered = {p["bqCompanyId"] for p in pq.read_table(f"{folder}/billing_plans.parquet").to_pylist() if p["bqCompanyId"]}
    currency = {d["company_id"]: d["currency"] for d in pq.read_table(f"{folder}/company_contracts.parquet").to_pylist()}
    both = metered & set(currency)
    plan_side = {(r.company_id, r.period_start): r for r in report.collect() if r.company_id in both}
    contract_side = defaultdict(list)
    for r in invoices.collect():
        if r.company_id in both:
            contract_side[(r.company_id, r.target_month)].append(r.final_invoice_amount)
    assert set(got) == set(plan_side) | set(contract_side)
    for key, row in got.items():
        plan_row = plan_side.get(key)
        amounts = contract_side.get(key)
        contract_total = None if not amounts or any(a is None for a in amounts) else sum(amounts, Decimal(0))
        plan_total = plan_row.total_payment if plan_row else None
        plan_currency = plan_row.currency if plan_row else None
        same = plan_currency is not None and plan_currency == currency[key[0]]
        diff = plan_total - contract_total if same and plan_total is not None and contract_total is not None else None
        assert (row.plan_total, row.plan_currency, row.contract_total, row.contract_currency, row.difference) == (
            plan_total, plan_currency, contract_total, currency[key[0]], diff)


def test_coverage_gaps_are_runs_of_uncovered_days(spark, folder):
    events, companies = tables.scan_events(spark, folder), tables.read_companies(spark, folder)
    uncovered = defaultdict(lambda: defaultdict(int))
    for r in contracts.active_contract(events, companies).collect():
        if r.contract_status == "NO_ACTIVE_CONTRACT" and r.event_timestamp is not None:
            uncovered[r.company_id][r.event_timestamp.date()] += 1
    expected = set()
    for company, days in uncovered.items():
        ordered = sorted(days)
        start = prev = ordered[0]
        for day in ordered[1:] + [None]:
            if day is not None and day == prev + dt.timedelta(days=1):
                prev = day
                continue
            span = [d for d in ordered if start <= d <= prev]
            expected.add((company, start, prev, len(span), sum(days[d] for d in span)))
            start = prev = day
    got = {(r.company_id, r.gap_start, r.gap_end, r.days_with_events, r.uncovered_events)
           for r in contract_billing.contract_coverage_gaps(events, companies).collect()}
    assert got == expected and got
