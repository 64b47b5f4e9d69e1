"""Bills under other terms, level faults, revenue movements and credits, against plain recomputation."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tallyspark import jobs
from tallyspark.plans import contract_billing, level_impact, plan_billing, revenue, term_impact
from tallyspark.sources import tables
from tests.conftest import contract, event_rows, plan, rule, tier


def tables_of(spark, folder):
    return (tables.scan_events(spark, folder), tables.read_plans(spark, folder), tables.read_companies(spark, folder),
            tables.read_taxonomy(spark, folder))


# --- faults of price levels ---

def price(levels, n, model, base):
    """The payment of ``n`` actions; levels are (from, to, cost) in stored order."""
    if model == "tiered_marginal":
        left, cost = n, Decimal(0)
        for low, high, unit in levels:
            if high is None or high - low + 1 > 0:
                take = left if high is None else min(left, high - low + 1)
                left, cost = left - take, cost + take * unit
        return cost
    return n * next((unit for low, high, unit in levels if low <= n and (high is None or n <= high)), base)


def faults_of(levels):
    """(issue, level_idx, mended levels) of each fault, and the well-formed levels."""
    order = sorted(range(len(levels)), key=lambda k: (levels[k][0], k))
    ends = {k: levels[after][0] - 1 for k, after in zip(order, order[1:])} | {order[-1]: None}
    faults = [("unordered", None, [levels[k] for k in order])] if order != sorted(order) else []
    for k, (low, high, unit) in enumerate(levels):
        end = ends[k]
        if high == end:
            continue
        if end is None:
            issue = "bounded_last"
        elif high is None:
            issue = "open_early"
        elif high > end:
            issue = "overlap"
        elif not any(a <= end and (b is None or end <= b) for a, b, _ in levels):
            issue = "gap"
        else:
            continue
        faults.append((issue, k, levels[:k] + [(low, end, unit)] + levels[k + 1:]))
    return faults, [(levels[k][0], ends[k], levels[k][2]) for k in order]


def test_level_faults_are_priced_one_by_one(spark, data_root, make_plans):
    events = tables.scan_events(spark, f"{data_root}/sf0.001")
    ids = sorted(r[0] for r in events.where("company_id <> ''").select("company_id").distinct().collect())
    rng = random.Random(5)
    stored = {}
    for k, company in enumerate(ids):
        levels, low = [], rng.choice([0, 1])
        for _ in range(rng.randint(1, 4)):
            high = low + rng.randint(0, 6)
            levels.append((low, None if rng.random() < 0.2 else high, Decimal(rng.randint(1, 9))))
            low = max(0, high + rng.choice([1, 1, 1, 0, -2, 3]))
        if rng.random() < 0.3:
            rng.shuffle(levels)
        stored[company] = (levels, rng.choice(["tiered_marginal", "tiered_volume", None, "flat"]))
    plans = make_plans([plan(k, c, levels=[(i, *lv) for i, lv in enumerate(stored[c][0])], rules={"pricing_model": stored[c][1]})
                        for k, c in enumerate(ids)])
    expected = {}
    for r in plan_billing.plan_billing_report(events, plans, "MONTH").collect():
        levels, model = stored[r.company_id]
        if model == "flat":
            continue
        n, (faults, well_formed) = r.transaction_count, faults_of(levels)
        minimum = 20 * ((r.active_days + 29) // 30)
        right = max(price(well_formed, n, model, Decimal("2.5")), minimum)
        for issue, at, mended in faults:
            if price(mended, n, model, Decimal("2.5")) != price(levels, n, model, Decimal("2.5")):
                expected[r.company_id, r.period_start, issue, at] = (right, r.total_payment - right)
    got = {(r.company_id, r.month, r.issue, r.level_idx): (r.well_formed_payment, r.difference)
           for r in level_impact.plan_level_impact(events, plans).collect()}
    assert got == expected
    assert {key[2] for key in got} == {"unordered", "bounded_last", "open_early", "overlap", "gap"}


def test_levels_without_start_or_price_are_left_out(spark, make_plans):
    broken = plan(0, "a", levels=[(1, 0, 5, 1)])
    broken[10][0] = (1, None, 5, Decimal(1), "USD")
    plans = make_plans([broken, plan(1, "b", levels=[]), plan(2, "c"), plan(3, "d", levels=[(1, 0, None, 1)])])
    assert level_impact.level_faults(plans).count() == 0


# --- other terms ---

def test_rebilling_equals_two_full_runs(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = jobs.rebill_after_changes(spark, folder).collect()
    events, plans, companies, taxonomy = tables_of(spark, folder)
    after_plans, after_companies = (jobs._snapshot(spark, folder, name) for name in ("plans_snapshot", "companies_snapshot"))
    before, after = ({(r.company_id, r.path, r.month): (r.total, r.currency) for r in bills.collect()} for bills in (
        term_impact.monthly_bills(events, plans, companies, taxonomy),
        term_impact.monthly_bills(events, after_plans, after_companies, taxonomy)))
    expected = {}
    for key in before.keys() | after.keys():
        old, new = before.get(key), after.get(key)
        (a, x), (b, y) = old or (None, None), new or (None, None)
        comparable = not (old and a is None or new and b is None or old and new and x != y)
        expected[key] = (a, b, x, y, (b or 0) - (a or 0) if comparable else None)
    assert len(rows) == len(expected)
    assert {(r.company_id, r.path, r.month): tuple(r)[3:] for r in rows} == expected
    assert any(r.difference for r in rows)


def test_renewal_bills_old_events_under_new_rules(spark, make_companies, taxonomy):
    events = event_rows(spark, [
        ("a", "2026-01-05 00:00:00", "ocr", "send_create_session_request", None, None, "s1"),
        ("a", "2026-01-06 00:00:00", "ocr", "send_create_session_request", None, None, "s2"),
        ("a", "2026-01-06 00:00:00", "liveness", "check_liveness_request", None, None, "s2"),
        ("a", "2026-03-01 00:00:00", "ocr", "send_create_session_request", None, None, "s3"),
        ("b", "2026-01-05 00:00:00", "ocr", "send_create_session_request", None, None, "s1")])
    old = contract("2026-01-01", "2026-02-28", "itemized_usage", [rule("ocr_started", tiers=[tier(0, "unlimited", 2)])])
    new = contract("2026-03-01", "2026-12-31", "prepaid_with_overage", [rule("liveness_started", overage=3)], fee=10, wallet=0)
    none = contract("2027-01-01", "2027-12-31", "itemized_usage", [])
    companies = make_companies([("a", "USD", [old, new, none]), ("b", "USD", [old]), ("c", "USD", None)])
    got = {(r.company_id, r.contract_idx, r.month.month): tuple(r)[3:10] for r in
           term_impact.renewal_impact(events, companies, taxonomy).collect()}
    assert got == {("a", 0, 1): (2, 1, 4, 13, "SUCCESS", "SUCCESS", 9), ("a", 1, 3): (0, None, 10, None, "SUCCESS", None, None)}


def test_unlinked_plans_find_their_customer(spark, make_companies, make_plans, golden_events):
    def named(idx, name, company=None):
        return (idx, name, *plan(idx, company)[2:])

    plans = make_plans([named(0, " name \tC1\n"), named(1, "Name c9", ""), named(2, "name c2"), named(3, "NAME C2"),
                        named(4, "Name c3"), named(5, None), named(6, " "), named(7, "x", "c3"), named(8, "name c4")])
    companies = make_companies([(c, "USD", None) for c in ("c1", "c2", "c3", "c4")])
    got = {r.plan_idx: tuple(r)[2:6] for r in term_impact.recover_unlinked_plans(golden_events, plans, companies).collect()}
    none = ("no_match", None, None, None)
    assert got == {0: ("found", "c1", 2, Decimal(60)), 1: none, 2: ("ambiguous", None, None, None), 3: ("ambiguous", None, None, None),
                   4: ("has_plan", "c3", None, None), 5: none, 6: none, 8: ("found", "c4", 0, Decimal(0))}


# --- revenue ---

@pytest.fixture(scope="module")
def invoices(spark, data_root):
    events, _, companies, taxonomy = tables_of(spark, f"{data_root}/sf0.01")
    return contract_billing.monthly_invoices(events, companies, taxonomy).drop("raw_database_counts")


def after(month):
    return (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)


def test_revenue_movements_add_up(spark, invoices):
    rows = [r for r in invoices.collect() if (int(r.company_id[-2:], 16) + r.target_month.month) % 4]  # leaves gaps to return from
    made = spark.createDataFrame(rows, invoices.schema)
    paid, unclear, currency = defaultdict(Decimal), set(), {}
    for r in rows:
        paid[r.company_id, r.target_month] += r.final_invoice_amount or 0
        currency[r.company_id] = r.currency
        if r.invoice_status != "SUCCESS":
            unclear.add((r.company_id, r.target_month))
    expected = defaultdict(lambda: (0, Decimal(0)))
    last, latest = min(r.target_month for r in rows), max(r.target_month for r in rows)
    earlier = set()
    while (month := after(last)) < latest:
        earlier |= {c for c in currency if paid.get((c, last))}
        for c in currency:
            old, new = paid.get((c, last), 0), paid.get((c, month), 0)
            if (c, last) in unclear or (c, month) in unclear:
                kind = "unclear"
            elif not old and not new:
                continue
            elif not new:
                kind = "lost"
            elif not old:
                kind = "returned" if c in earlier else "new"
            else:
                kind = "grown" if new > old else "reduced" if new < old else "unchanged"
            n, change = expected[month, currency[c], kind]
            expected[month, currency[c], kind] = (n + 1, change + new - old)
        last = month
    got = {(r.month, r.currency, r.movement): (r.customers, r.change) for r in revenue.revenue_movements(made).collect()}
    assert got == expected
    assert {key[2] for key in got} >= {"new", "lost", "returned", "grown", "reduced"}


def test_credits_equal_invoices_without_failed_sessions(spark, data_root):
    events, _, companies, taxonomy = tables_of(spark, f"{data_root}/sf0.001")
    mapped = {r.raw_event_name for r in taxonomy.collect()}
    error, other = {}, {}
    rows = events.collect()
    for r in rows:
        if r.session_id is None or r.event_timestamp is None:
            continue
        for last, counts in ((error, r.event_name in revenue.ERROR_EVENTS), (other, r.event_name in mapped)):
            if counts:
                key = (r.company_id, r.session_id)
                last[key] = max(last.get(key, r.event_timestamp), r.event_timestamp)
    failed = {key for key, at in error.items() if key not in other or other[key] <= at}
    sound = spark.createDataFrame([(*r[:6], None if (r.company_id, r.session_id) in failed else r.session_id, r.ingested_at)
                                   for r in rows], events.schema)
    key = ("company_id", "contract_idx", "target_month")
    full, corrected = ({tuple(r[k] for k in key): r for r in contract_billing.monthly_invoices(e, companies, taxonomy).collect()}
                       for e in (events, sound))
    got = {tuple(r[k] for k in key): r for r in revenue.failed_session_credits(events, companies, taxonomy).collect()}
    assert got.keys() == full.keys() and failed
    for k, r in got.items():
        a, b = full[k], corrected[k]
        billed = sum(a.raw_database_counts.values())
        fine = a.invoice_status == b.invoice_status == "SUCCESS"
        assert (r.billed_actions, r.failed_actions) == (billed, billed - sum(b.raw_database_counts.values()))
        assert (r.invoiced_amount, r.corrected_amount) == (a.final_invoice_amount, b.final_invoice_amount)
        assert r.credit == (a.final_invoice_amount - b.final_invoice_amount if fine else None)
    assert any(r.credit for r in got.values())
