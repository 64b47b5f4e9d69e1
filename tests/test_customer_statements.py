"""Clean events, session views, invoice lines, silent months and wallet streams, on invented rows and on whole tables."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark import jobs
from tallyspark.operators import breakdown, changes, cleaning, contracts, invoicing, sessions, terms
from tallyspark.plans import contract_billing
from tallyspark.sources import tables
from tallyspark.streaming import wallets
from tests.conftest import contract, event_rows, plan, rule, tier

EVENTS = [
    ("\tC1 ", "2026-01-01 00:00:00", "OCR\n", "x", None, None, "s", "2026-01-05 00:00:00"),
    ("c1", "2026-01-01 00:00:00", "ocr", "x", None, None, "s", "2026-01-02 00:00:00"),
    ("c1", "2026-01-01 00:00:00", "ocr", "x", "", None, "s", "2026-01-02 00:00:00"),
    ("É", "2026-01-01 00:00:00", " ", "x", None, None, None, "2026-01-02 00:00:00"),
    (" \r\n", "2026-01-01 00:00:00", "ocr", "x", None, None, "s", None),
    ("c1", None, "ocr", "x", None, None, "s", "2026-01-02 00:00:00"),
]


def test_cleaning_accounts_for_every_row(spark):
    events = event_rows(spark, EVENTS)
    clean = cleaning.clean_events(events)
    assert {(r.company_id, r.service_name, r.flow_id, r.ingested_at.day, r.copies) for r in clean.collect()} == {
        ("c1", "ocr", None, 2, 2), ("c1", "ocr", "", 2, 1), ("É", None, None, 2, 1)}
    assert Counter(r.reason for r in cleaning.unusable_events(events).collect()) == {"no company_id": 1, "no event_timestamp": 1}
    again = cleaning.clean_events(clean.drop("copies"))
    assert again.where("copies <> 1").count() == 0 and again.drop("copies").exceptAll(clean.drop("copies")).count() == 0


def test_clean_log_is_replaced_whole(spark, data_root):
    folder = f"{data_root}/sf0.001"
    first = jobs.clean_event_log(spark, folder).count()
    assert jobs.clean_event_log(spark, folder).count() == first


def test_medians_are_exact(spark):
    rows = [("a", "1.5"), ("a", "1.25"), ("b", "3"), ("b", "3"), ("b", "9"), ("b", "100.000001"), (None, "7"), ("c", None)]
    rows += [("d", f"{k % 7}.{k:03}") for k in range(101)]
    table = spark.createDataFrame([(k, v and Decimal(v)) for k, v in rows], "k string, v decimal(24,6)")
    values = defaultdict(list)
    for k, v in rows:
        if v:
            values[k].append(float(v))
    expected = {k: (sorted(v)[(len(v) - 1) // 2] + sorted(v)[len(v) // 2]) / 2 for k, v in values.items()}
    assert {r.k: r.median for r in sessions.exact_medians(table, ["k"], "v").collect()} == pytest.approx(expected)


MODELS = ["volume_tiered", "itemized_usage", "sum_minus_minimum", "prepaid_with_overage"]


def test_lines_follow_the_tiers(spark, make_companies):
    tiers = [tier(10, "unlimited", 1), tier(0, "10", 3)]
    rules = [rule("ocr_started", tiers=tiers, overage=2), rule(None, "liveness", tiers=tiers)]
    companies = make_companies([(m, "USD", [contract("2026-01-01", "2026-12-31", m, rules, fee=20, wallet=5, min_actions=16)])
                                for m in MODELS])
    usage = spark.createDataFrame([(m, 0, r, dt.date(2026, 1, 1), n) for m in MODELS for r, n in ((0, 12), (1, 3))],
                                  "company_id string, contract_idx int, rule_idx int, month date, usage long")
    months = invoicing.contract_months(usage, companies)
    lines = defaultdict(set)
    for r in invoicing.invoice_lines(months).collect():
        lines[r.company_id].add((r.line_type, r.rule_idx, r.tier_idx, int(r.quantity), int(r.unit_price), int(r.line_amount)))
    assert lines == {
        "volume_tiered": {("usage", 0, 1, 10, 3, 30), ("usage", 0, 0, 6, 1, 6)},
        "itemized_usage": {("usage", 0, 1, 10, 3, 30), ("usage", 0, 0, 2, 1, 2), ("usage", 1, 1, 3, 3, 9)},
        "sum_minus_minimum": {("usage", 0, 1, 10, 3, 30), ("usage", 0, 0, 2, 1, 2), ("usage", 1, 1, 3, 3, 9),
                              ("deductible", None, None, 1, -20, -20)},
        "prepaid_with_overage": {("fee", None, None, 1, 20, 20), ("overage", 0, None, 10, 2, 20)}}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_lines_and_sessions_add_up_to_the_invoices(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    totals = defaultdict(Decimal)
    for r in jobs.invoice_lines(spark, folder).collect():
        totals[r.company_id, r.contract_idx, r.target_month] += r.line_amount
    invoices = [r for r in jobs.monthly_invoices(spark, folder).collect() if r.final_invoice_amount]
    assert {(r.company_id, r.contract_idx, r.target_month): r.final_invoice_amount for r in invoices} == {
        k: v for k, v in totals.items() if v}
    counts = Counter((r.company_id, r.contract_idx, r.month, r.rule_idx) for r in jobs.invoice_sessions(spark, folder).collect())
    usage = {(r.company_id, r.contract_idx, r.month, r.rule_idx): r.usage for r in jobs.usage_by_rule(spark, folder).collect()}
    assert counts == {k: n for k, n in usage.items() if n}


def test_invoiced_sessions_show_their_events(spark, golden_events, taxonomy, make_companies):
    companies = make_companies([("c1", "USD", [contract("2026-01-01", "2026-12-31", "volume_tiered", [rule("ocr_started"), rule(None, "ocr")])])])
    found = sessions.invoice_sessions(golden_events.union(golden_events), companies, taxonomy)
    assert {(r.rule_idx, r.session_id, r.month.month): (r.first_event_at.minute, r.last_event_at.minute, r.events) for r in found.collect()} == {
        (0, "s1", 1): (0, 5, 2), (1, "s1", 1): (0, 5, 2), (0, "s2", 1): (0, 0, 1), (0, "s3", 1): (59, 59, 1), (1, "s3", 1): (59, 59, 1),
        (0, "s3", 2): (0, 0, 1), (1, "s3", 2): (0, 0, 1)}


def test_silent_months_owe_their_minimum(spark, data_root):
    """Every day of every billed month is looked up by itself."""
    folder = f"{data_root}/odd"
    events, companies, taxonomy = tables.scan_events(spark, folder), tables.read_companies(spark, folder), tables.read_taxonomy(spark, folder)
    invoices = contract_billing.monthly_invoices(events, companies, taxonomy).collect()
    months = sorted({r.target_month for r in invoices})[:-1]
    invoiced = {(r.company_id, r.contract_idx, r.target_month) for r in invoices}
    expected = Counter()
    for c in companies.collect():
        for month in months:
            day = month
            while day.month == month.month:
                terms_ = [(k, x) for k, x in enumerate(c.contract_configurations or []) if x.contract_start_date and x.contract_end_date
                          and x.contract_start_date <= day <= x.contract_end_date]
                if terms_ and terms_[0][1].payment_rules and (c.company_id, terms_[0][0], month) not in invoiced:
                    expected[c.company_id, terms_[0][0], month] += 1
                day += dt.timedelta(1)
    found = contract_billing.unbilled_minimums(events, companies, taxonomy).collect()
    assert {(r.company_id, r.contract_idx, r.month): r.days_in_force for r in found} == expected and expected
    for r in found:
        terms_ = next(c for c in companies.collect() if c.company_id == r.company_id).contract_configurations[r.contract_idx]
        if r.billing_model != "volume_tiered" and r.invoice_status == "SUCCESS":
            assert r.amount_owed == (terms_.minimum_monthly_fee or 0)


def test_overlapping_terms_count_once(make_companies):
    companies = make_companies([("a", "USD", [contract("2026-01-10", "2026-01-20", "volume_tiered", [rule("ocr_started")]),
                                              contract("2026-01-01", "2026-01-31", "volume_tiered", [rule("ocr_started")]),
                                              contract("2026-03-01", "2026-02-01", "volume_tiered", [rule("ocr_started")])])])
    found = {(r.contract_idx, r.first_day.day, r.last_day.day) for r in contract_billing.days_in_force(companies).collect()}
    assert found == {(1, 1, 9), (0, 10, 20), (1, 21, 31)}


WALLET_EVENTS = [
    ("p", "2026-05-02 08:00:00", "ocr", "send_create_session_request", None, None, "a"),
    ("p", "2026-05-01 08:00:00", "ocr", "send_create_session_request", None, None, "a"),
    ("p", "2026-05-01 09:00:00", "ocr", "send_create_session_request", None, None, "b"),
    ("p", "2026-05-09 09:00:00", "ocr", "send_create_session_request", None, None, "c"),
    ("p", "2026-06-01 09:00:00", "ocr", "send_create_session_request", None, None, "c"),
    ("q", "2026-05-09 09:00:00", "ocr", "heartbeat", None, None, "c"),
]


@pytest.mark.parametrize("order", [1, -1])
def test_wallets_do_not_depend_on_arrival_order(spark, tmp_path, taxonomy, make_companies, order):
    terms_ = [contract("2026-01-01", "2026-12-31", "prepaid_with_overage", [rule("ocr_started")], wallet=2)]
    companies = make_companies([("p", "USD", terms_), ("q", "USD", terms_), ("r", "USD", terms_)])
    log, target, checkpoint = (str(tmp_path / name) for name in ("log", "changes", "checkpoint"))
    for row in WALLET_EVENTS[::order]:
        event_rows(spark, [row, row]).coalesce(1).write.mode("append").parquet(log)
        wallets.run_wallet_changes(spark, log, companies, taxonomy, checkpoint, target)  # a restart for every file
    changes_ = spark.read.schema(wallets.CHANGES).parquet(target)
    assert {tuple(r) for r in wallets.wallet_balances(changes_, companies).collect()} == {
        ("p", 0, 2, 4, 0, dt.date(2026, 5, 9)), ("q", 0, 2, 0, 2, None)}


def test_a_batch_moves_actions_to_earlier_days_only(spark):
    def may(day):
        return dt.date(2026, 5, day)

    schema = "company_id string, contract_idx int, month date, rule_idx int, session_id string, day date"
    known = spark.createDataFrame([("p", 0, may(1), 0, s, may(day)) for s, day in (("a", 9), ("a", 5), ("b", 3))], schema)
    days = spark.createDataFrame([("p", 0, may(1), 0, "a", may(4)), ("p", 0, may(1), 0, "b", may(3)), ("p", 0, may(1), 0, "c", may(5)),
                                  ("q", 0, may(1), wallets.NO_RULE, wallets.NO_SESSION, may(2))], schema)
    assert {tuple(r) for r in wallets.day_changes(days, known).collect()} == {("p", 0, may(4), 1), ("p", 0, may(5), 0), ("q", 0, may(2), 0)}


def test_cleaning_tasks_do_not_grow_with_the_log(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "EVENTS_PER_TASK", 20)
    row = ("c", "2026-01-01 00:00:00", "ocr", "x", None, None)
    events = event_rows(spark, [(*row, f"s{k}") for k in range(2000)]).coalesce(1)
    clean = cleaning.clean_events(events)
    assert clean.count() == 2000
    assert max(r["count"] for r in clean.groupBy(F.spark_partition_id()).count().collect()) < 100


def test_streams_read_tables_of_several_files(spark, data_root, tmp_path):
    for name in ("usage_events", "event_files", "company_contracts", "event_taxonomy"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.streaming_monthly_sessions, jobs.stream_event_files, jobs.stream_prepaid_wallets):
        parts, whole = (Counter(map(tuple, job(spark, folder).collect())) for folder in (str(tmp_path), f"{data_root}/sf0.001"))
        assert parts == whole and parts


def test_missing_contract_fields_are_reported(spark, make_companies):
    odd = list(contract("2026-01-01", "2026-12-31", "volume_tiered", [(*rule("ocr_started")[:6], None)]))
    odd[5] = None
    companies = make_companies([("a", "USD", [tuple(odd)]), ("b", "USD", None)])
    assert {(r.company_id, r.contract_idx, r.rule_idx, r.field, r.code) for r in terms.validate_contracts(companies).collect()} == {
        ("a", 0, None, "fixed_yearly_fee", "missing"), ("a", 0, 0, "tiers", "missing"), ("b", None, None, "contract_configurations", "missing")}


def test_companies_without_contracts_are_not_applied(spark, make_companies, make_plans):
    payload = '{"company_id": "n", "company_name": "N", "currency": "USD", "active": true}'
    rows = [(1, 1, dt.datetime(2026, 1, 1), "company", "create", "n", payload)]
    requests = spark.createDataFrame(rows, "change_id long, batch_id long, submitted_at timestamp_ntz, target string, op string, "
                                           "record_id string, payload string")
    evaluated = changes.evaluate_changes(requests, make_plans([]), make_companies([]))
    assert [r.outcome for r in evaluated.collect()] == ["invalid"]


def test_active_days_follow_the_plans_filter(spark, make_plans):
    events = event_rows(spark, [(c, f"2026-01-0{day} 00:00:00", "ocr", name, None, None, "s") for c in ("w", "f", "n")
                                for day, name in ((1, "send_create_session_request"), (2, "heartbeat"))])
    plans = make_plans([plan(1, "w", rules={"weighted_actions": [("send_create_session_request", 2)]}), plan(2, "n"),
                        plan(3, "f", rules={"additional_filters": "AND event_name <> 'heartbeat'"})])
    found = breakdown.breakdown_actions(events, plans, "MONTH", "2026-01-01").collect()
    assert {r.company_id: (int(r.action_count), r.active_days) for r in found} == {"w": (2, 1), "f": (1, 1), "n": (1, 2)}


def test_pools_take_the_first_members_place(spark, make_companies):
    companies = make_companies([("a", "USD", [contract("2026-01-01", "2026-12-31", "itemized_usage", [
        rule("ocr_started"), rule("ocr_ended", bucket="x"), rule("bio_ended", bucket="x"), rule("otp_started", bucket="")])])])
    usage = spark.createDataFrame([("a", 0, r, dt.date(2026, 1, 1), 10 ** r) for r in range(4)],
                                  "company_id string, contract_idx int, rule_idx int, month date, usage long")
    pools = contracts.pool_shared_buckets(usage, companies).collect()
    assert {(r.first_rule_idx, r.pool_name, r.rule_count, r.pool_usage) for r in pools} == {(0, None, 1, 1), (1, "x", 2, 110), (3, None, 1, 1000)}
    costs = {r.rule_idx: int(r.cost) for r in invoicing.price_graduated(usage, companies).collect()}
    assert costs == {0: 1, 1: 10, 2: 100, 3: 1000}
