"""Rating and invoicing goldens: level and tier arithmetic, minimums, the four invoice models."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tests.conftest import contract, event_rows, plan, rule, tier

from tallyspark.functions import tiers
from tallyspark.operators import invoicing, rating
from tallyspark.plans import contract_billing, plan_billing

L3 = [(1, 0, 3500, 3.4), (2, 3501, 6500, 3.1), (3, 6501, 10000, 2.7)]
L4 = [(1, 1500, 3500, 5), (2, 3501, 6500, 4.5), (3, 6501, 10000, 4), (4, 10001, None, 3.5)]
T4 = [tier(0, 3500, 5), tier(3500, 6500, 4.5), tier(6500, 10000, 4), tier(10000, "unlimited", 3.5)]

LEVEL_TYPE = "array<struct<level:int,from:bigint,to:bigint,actionCost:decimal(18,6),actionCurrency:string>>"
TIER_TYPE = "array<struct<from_num_actions:decimal(18,4),up_to_num_actions:string,price_per_unit:decimal(18,6)>>"


def level_rows(spark, levels, counts, base="5"):
    lv = [(l[0], l[1], l[2], Decimal(str(l[3])), "USD") for l in levels]
    return spark.createDataFrame([(Decimal(str(n)), lv, Decimal(base)) for n in counts],
                                 f"n decimal(18,4), levels {LEVEL_TYPE}, base decimal(18,6)")


@pytest.mark.parametrize("n,expected", [(1000, "5000"), (3500, "17500"), (3500.5, "17502.5"), (3501, "15754.5"),
                                        (10001, "35003.5")])
def test_volume(spark, n, expected):
    df = level_rows(spark, L4, [n])
    got = df.select((F.col("n") * tiers.volume_rate(F.col("n"), F.col("levels"), F.col("base"))).alias("p")).first().p
    assert got == Decimal(expected)


@pytest.mark.parametrize("levels,n,expected", [(L3, 3501, "11903.4"), (L3, 4000, "13450.3"), (L3, 10001, "30653.4"),
                                               (L3, 20000, "30653.4"), (L4, 3000, "14500.5")])
def test_marginal(spark, levels, n, expected):
    df = level_rows(spark, levels, [n])
    assert df.select(tiers.marginal_cost(F.col("n"), F.col("levels")).alias("p")).first().p == Decimal(expected)


def test_marginal_skips_non_positive_width_and_keeps_stored_order(spark):
    levels = [(1, 10, 5, 100), (2, 0, 9, 1), (3, 0, None, 2)]
    df = level_rows(spark, levels, [15])
    assert df.select(tiers.marginal_cost(F.col("n"), F.col("levels")).alias("p")).first().p == Decimal("20")


@pytest.mark.parametrize("n,expected", [(0, "0"), (3500, "17500"), (3501, "17504.5"), (7000, "33000"),
                                        (12000, "52000")])
def test_graduated(spark, n, expected):
    df = spark.createDataFrame([(n, T4)], f"n bigint, t {TIER_TYPE}")
    assert df.select(tiers.graduated_cost(F.col("n"), F.col("t")).alias("c")).first().c == Decimal(expected)


def test_graduated_sorts_by_lower_bound_and_rejects_bad_bounds(spark):
    shuffled = [T4[2], T4[0], T4[3], T4[1]]
    bad = [tier(0, "10,000", 5)]
    df = spark.createDataFrame([(7000, shuffled, bad, None)], f"n bigint, t {TIER_TYPE}, b {TIER_TYPE}, e {TIER_TYPE}")
    row = df.select(tiers.graduated_cost(F.col("n"), F.col("t")).alias("c"),
                    tiers.graduated_cost(F.col("n"), F.col("b")).alias("bad"),
                    tiers.graduated_cost(F.col("n"), F.col("e")).alias("none")).first()
    assert (row.c, row.bad, row.none) == (Decimal("33000"), None, Decimal("0"))
    vast = spark.createDataFrame([(7000, [tier(0, "9" * 15, 5)])], f"n bigint, t {TIER_TYPE}")
    assert vast.select(tiers.graduated_cost(F.col("n"), F.col("t"))).first()[0] == Decimal("35000")


def test_graduated_never_falls_as_usage_grows(spark):
    df = spark.range(0, 13000, 250).select(F.col("id").alias("n"), F.lit(None).cast(TIER_TYPE).alias("x"))
    t4 = spark.createDataFrame([(T4,)], f"t {TIER_TYPE}")
    costs = [r.c for r in df.crossJoin(t4).orderBy("n").select(tiers.graduated_cost(F.col("n"), F.col("t")).alias("c"))
             .collect()]
    assert all(a <= b for a, b in zip(costs, costs[1:]))


@pytest.mark.parametrize("days,expected", [(0, "250.00"), (30, "2000.00"), (31, "4000.00"), (92, "8000.00"),
                                           (365, "26000.00")])
def test_minimum_per_started_thirty_days(spark, days, expected):
    df = spark.createDataFrame([(days,)], "d int")
    minimum = rating.minimum_charge(F.col("d"), F.lit(Decimal("2000")).cast("decimal(18,6)"))
    got = df.select(rating.floored_total(minimum, F.lit(Decimal("250")).cast("decimal(28,6)")).alias("t")).first().t
    assert got == Decimal(expected)


def test_flat_price_documentation_example(spark, make_plans):
    rows = [("c1", f"2026-01-{1 + i % 28:02d} 10:00:00", "ocr", "send_create_session_request", "1", None, f"s{i}")
            for i in range(1243)]
    events = event_rows(spark, rows)
    out = rating.price_flat(events, make_plans([plan(0, "c1", price="2.5")])).first()
    assert (out.transaction_count, out.payment) == (1243, Decimal("3107.5"))


def test_per_service_pricing_with_span_minimum(spark, make_plans):
    def rows(days):
        out = [("c1", "2026-01-01 10:00:00", "ocr", "x", "1", None, f"o{i}") for i in range(1000)]
        out += [("c1", "2026-01-01 11:00:00", "liveness", "x", "1", None, f"l{i}") for i in range(500)]
        out += [("c1", (dt.datetime(2026, 1, 1) + dt.timedelta(days=days - 1)).isoformat(sep=" "), "ocr", "x", "1",
                 None, "o0")]
        return event_rows(spark, out)
    plans = make_plans([plan(0, "c1", minimum="2250", rules={"service_pricing": {"ocr": 2, "liveness": 1}})])
    assert rating.price_per_service(rows(30), plans, "YEAR").first().total_payment == Decimal("2500.00")
    assert rating.price_per_service(rows(31), plans, "YEAR").first().total_payment == Decimal("4500.00")


def test_plan_report_without_plan_is_unpriced(spark, golden_events, make_plans):
    report = plan_billing.plan_billing_report(golden_events, make_plans([plan(0, "zz")]), "MONTH")
    rows = {(r.company_id, r.period_start): r for r in report.collect()}
    assert rows[("c1", dt.date(2026, 1, 1))].total_payment is None
    assert rows[("c1", dt.date(2026, 1, 1))].transaction_count == Decimal("3")


def test_plan_report_volume_plan(spark, golden_events, make_plans):
    plans = make_plans([plan(0, "c1", price="6", minimum="0", levels=[(1, 5, 8, 5), (2, 0, 2, 1)])])
    report = plan_billing.plan_billing_report(golden_events, plans, "QUARTER").first()
    # 4 sessions over the quarter, below every level's start except 0-2: base price 6
    assert (report.transaction_count, report.total_payment, report.currency) == (Decimal("4"), Decimal("24.00"), "USD")


# --- contract invoices -------------------------------------------------------------

def _rule_usage(spark, rows):
    return spark.createDataFrame([(c, ci, ri, dt.date.fromisoformat(m), n) for c, ci, ri, m, n in rows],
                                 "company_id string, contract_idx int, rule_idx int, month date, usage bigint")


def _months(spark, make_companies, contracts, usage):
    companies = make_companies([("k1", "USD", contracts)])
    return {(r.contract_idx, r.month.isoformat()): r
            for r in invoicing.contract_months(_rule_usage(spark, usage), companies).collect()}


def test_deductible_worked_example(spark, make_companies):
    rules = [rule("ocr_started", tiers=[tier(0, "unlimited", 1)])] + \
        [rule(e, tiers=[tier(0, "unlimited", 0.5)]) for e in ("liveness_started", "stt_started", "bio_ended")]
    usage = [("k1", 0, i, "2026-01-01", n) for i, n in enumerate([2769, 1895, 1717, 1681])]
    row = _months(spark, make_companies, [contract("2026-01-01", "2026-12-31", "sum_minus_minimum", rules, fee=2250)],
                  usage)[(0, "2026-01-01")]
    assert (row.raw_cost, row.amount, row.invoice_status) == (Decimal("5415.5"), Decimal("3165.5"), "SUCCESS")


def test_pooled_sums_rules_on_first_tiers(spark, make_companies):
    rules = [rule("ocr_started", tiers=T4), rule("liveness_started", tiers=[tier(0, "unlimited", 99)])]
    row = _months(spark, make_companies, [contract("2026-01-01", "2026-12-31", "volume_tiered", rules)],
                  [("k1", 0, 0, "2026-01-01", 2000), ("k1", 0, 1, "2026-01-01", 2000)])[(0, "2026-01-01")]
    assert row.amount == Decimal("19750")


def test_pooled_action_minimum(spark, make_companies):
    rules = [rule("ocr_started", tiers=[tier(0, "unlimited", 2.5)])]
    row = _months(spark, make_companies, [contract("2026-01-01", "2026-12-31", "volume_tiered", rules,
                                                   min_actions=800)],
                  [("k1", 0, 0, "2026-01-01", 100)])[(0, "2026-01-01")]
    assert (row.billable_usage, row.amount) == (800, Decimal("2000"))


@pytest.mark.parametrize("bucket,expected", [(None, "20000"), ("pool", "19750")])
def test_itemized_buckets(spark, make_companies, bucket, expected):
    rules = [rule("ocr_started", bucket=bucket, tiers=T4), rule("liveness_started", bucket=bucket, tiers=T4)]
    row = _months(spark, make_companies, [contract("2026-01-01", "2026-12-31", "itemized_usage", rules)],
                  [("k1", 0, 0, "2026-01-01", 2000), ("k1", 0, 1, "2026-01-01", 2000)])[(0, "2026-01-01")]
    assert row.amount == Decimal(expected)


@pytest.mark.parametrize("price,expected,status", [
    (2, ["100", "100", "4100", "1100"], ["SUCCESS"] * 4),
    (None, ["100", "100", "0", "0"], ["SUCCESS", "SUCCESS"] + ["MANUAL_REVIEW_REQUIRED_NO_OVERAGE_PRICE"] * 2)])
def test_prepaid_wallet_sequence(spark, make_companies, price, expected, status):
    rules = [rule(service="ocr", overage=price)]
    months = ["2026-01-01", "2026-02-01", "2026-03-01", "2026-04-01"]
    usage = [("k1", 0, 0, m, n) for m, n in zip(months, [4000, 5000, 3000, 500])]
    got = _months(spark, make_companies, [contract("2026-01-01", "2026-12-31", "prepaid_with_overage", rules,
                                                   fee=100, wallet=10000)], usage)
    assert [got[(0, m)].amount for m in months] == [Decimal(x) for x in expected]
    assert [got[(0, m)].invoice_status for m in months] == status
    assert [got[(0, m)].overage_actions for m in months] == [0, 0, 2000, 500]


def test_unknown_model_and_invalid_tier(spark, make_companies):
    contracts = [contract("2026-01-01", "2026-06-30", "Volume_Tiered", [rule("ocr_started")]),
                 contract("2026-07-01", "2026-12-31", "volume_tiered", [rule("ocr_started", tiers=[tier(0, "Unlimited", 1)])])]
    got = _months(spark, make_companies, contracts, [("k1", 0, 0, "2026-01-01", 5), ("k1", 1, 0, "2026-07-01", 5)])
    assert (got[(0, "2026-01-01")].amount, got[(0, "2026-01-01")].invoice_status) == (None, "UNKNOWN_BILLING_MODEL")
    assert (got[(1, "2026-07-01")].amount, got[(1, "2026-07-01")].invoice_status) == (None, "INVALID_TIER")


def test_dated_minimum_statement(spark):
    rows = [("m1", f"2026-02-{1 + i % 27:02d} 10:00:00", "ocr", "send_create_session_request", "1", None, f"f{i}")
            for i in range(900)]
    rows += [("m1", f"2026-03-{1 + i % 27:02d} 10:00:00", "ocr", "send_create_session_request", "1", None, f"m{i}")
             for i in range(900)]
    schedule = spark.createDataFrame(
        [("m1", dt.date(2026, 2, 1), Decimal("2.5"), Decimal("2000"), "ILS"),
         ("m1", dt.date(2026, 3, 1), Decimal("2.5"), Decimal("2700"), "ILS")],
        "company_id string, effective_from date, unit_price decimal(18,6), monthly_floor decimal(18,6), currency string")
    got = {r.month: r.payment for r in contract_billing.dated_minimum_statement(event_rows(spark, rows), schedule).collect()}
    assert got == {dt.date(2026, 2, 1): Decimal("2250"), dt.date(2026, 3, 1): Decimal("2700")}


def test_report_agrees_with_each_meter_query(spark, data_root):
    """Monthly report counts equal the standalone query of each company's meter source."""
    from tallyspark.operators import metering, plan_terms
    from tallyspark.sources import tables
    folder = f"{data_root}/sf0.1"
    events, plans = tables.scan_events(spark, folder), tables.read_plans(spark, folder)
    report = {(r.company_id, r.period_start): r for r in
              plan_billing.plan_billing_report(events, plans, "MONTH").collect()}
    sources = {r.company_id: r.meter_source for r in plan_terms.plan_meters(plans).collect()}
    filters = {r.company_id: r.match_value for r in plan_terms.resolve_meters(plans).collect()
               if r.meter_source == "event_name_filter"}
    expected = {}
    for r in metering.usage_weighted(events, plans).collect():
        if sources.get(r.company_id) in ("weighted_actions", "weighted_events"):
            expected[(r.company_id, r.month)] = r.usage
    for r in metering.usage_by_service_set(events, plans).collect():
        if sources.get(r.company_id) == "service_name_filters":
            expected[(r.company_id, r.month)] = r.usage
    for r in metering.usage_custom_expr(events, plans).collect():
        if sources.get(r.company_id) == "custom":
            expected[(r.company_id, r.month)] = r.usage
    for r in metering.usage_by_event(events).collect():
        if sources.get(r.company_id) in (None, "default"):
            expected[(r.company_id, r.month)] = r.sessions
    for name in set(filters.values()):
        for r in metering.usage_by_event(events, name).collect():
            if filters.get(r.company_id) == name:
                expected[(r.company_id, r.month)] = r.sessions
    for r in rating.price_per_service(events, plans, "MONTH").collect():
        expected[(r.company_id, r.period_start)] = r.transaction_count
        assert report[(r.company_id, r.period_start)].total_payment == r.total_payment
        assert report[(r.company_id, r.period_start)].active_days == r.active_days
    expected = {k: Decimal(v) for k, v in expected.items() if v != 0}
    got = {k: r.transaction_count for k, r in report.items()}
    assert got == expected
    assert all((r.total_payment is None) == (sources.get(r.company_id) is None) for r in report.values())


def test_month_close_equals_full_history(spark, data_root):
    """Invoices of one month from the bounded scan equal those computed over the whole log."""
    from tallyspark.sources import tables
    folder = f"{data_root}/sf0.1"
    inputs = (tables.scan_events(spark, folder), tables.read_companies(spark, folder), tables.read_taxonomy(spark, folder))
    for month in (dt.date(2025, 6, 1), dt.date(2026, 2, 1)):
        bounded = contract_billing.invoices_for_month(*inputs, month)
        full = contract_billing.monthly_invoices(*inputs).where(F.col("target_month") == F.lit(month))

        def rows(df):
            return sorted((r.company_id, r.contract_idx, r.invoice_status, r.final_invoice_amount,
                           tuple(sorted(r.raw_database_counts.items()))) for r in df.collect())

        assert rows(bounded) == rows(full) and rows(full)


def test_apply_minimum_equals_flat_price_and_span(spark, data_root):
    from tallyspark.operators import metering
    from tallyspark.sources import tables
    folder = f"{data_root}/sf0.01"
    events, plans = tables.scan_events(spark, folder), tables.read_plans(spark, folder)
    flat = {(r.company_id, r.month): r.payment for r in rating.price_flat(events, plans).collect()}
    span = {(r.company_id, r.period_start): r.span_days for r in metering.active_days_span(events, "MONTH").collect()}
    got = {(r.company_id, r.month): (r.payment, r.active_days) for r in rating.apply_minimum(events, plans).collect()}
    assert got == {k: (v, span[k]) for k, v in flat.items()}
