"""Terms upkeep: validation, editor forms, record ids and change batches."""

import datetime as dt
import json
import random
import re
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tests.conftest import contract, plan, rule, tier

from tallyspark import schemas
from tallyspark.operators import changes, plan_ids, plan_terms, terms
from tallyspark.sources import tables


def test_plan_violations(spark, make_plans):
    bad_levels = [(i, i * 10, i * 10 + 9, 1) for i in range(1, 9)]
    rows = [plan(0, "a", currency="usd", levels=bad_levels, rules={"pricing_model": "tiered",
                                                                   "weighted_actions": [("", -1), ("x", 1)]}),
            plan(1, "b", levels=[])]
    got = sorted((r.plan_idx, r.field, r.code) for r in terms.validate_plans(make_plans(rows)).collect())
    assert (0, "currency", "bad_currency") in got
    assert (0, "levels", "too_many_levels") in got
    assert (0, "billing_rules.pricing_model", "bad_pricing_model") in got
    assert (0, "billing_rules.weighted_actions[0]", "bad_weighted_action") in got
    assert (0, "levels[0].actionCurrency", "bad_currency") in got
    assert not [g for g in got if g[0] == 1]


def test_contract_violations(spark, make_companies):
    rules = [rule(), rule("ocr_begun"), rule(service="mobile_form"),
             rule("ocr_started", tiers=[tier(900, "100", 1), tier(0, "10,000", 1), tier(0, "unlimited", 1)])]
    docs = make_companies([("k1", "EUR", [contract("2026-02-01", "2026-01-01", "Volume_Tiered", rules),
                                          contract("2026-01-01", "2026-12-31", "itemized_usage", [])])])
    got = {(r.contract_idx, r.rule_idx, r.tier_idx, r.code) for r in terms.validate_contracts(docs).collect()}
    assert got == {(None, None, None, "bad_currency"), (0, None, None, "end_before_start"),
                   (0, None, None, "bad_billing_model"), (0, 0, None, "no_target"), (0, 1, None, "bad_event_name"),
                   (0, 2, None, "form_name_required"), (0, 3, 0, "inverted_tier"), (0, 3, 1, "bad_bound"),
                   (1, None, None, "empty_rules")}


def test_flatten_plans_defaults(spark, make_plans):
    row = terms.flatten_plans(make_plans([plan(0, None, currency=None, levels=[(1, 0, None, 1), (2, 5, 9, 1)],
                                               rules={"service_pricing": {"ocr": 2}})])).first()
    assert (row.bqCompanyId, row.currency, row.level_to, row.type_of_action) == ("", "ILS", ["", "9"], "")
    assert [(e.service_name, e.price) for e in row.price_entries] == [("ocr", Decimal("2"))]


def test_normalize_forms(spark, data_root):
    forms = tables.read_table(spark, f"{data_root}/sf0.1", "plan_forms")
    out = {r.form_id: r for r in terms.normalize_plan_forms(forms).collect()}
    raw = {r["form_id"]: r for r in pq.read_table(f"{data_root}/sf0.1/plan_forms.parquet").to_pylist()}
    for form_id, r in raw.items():
        n = out[form_id]
        assert n.services == [s.strip() for s in r["services"].split(",") if s.strip()]
        assert [lv.level for lv in n.levels] == list(range(1, len(r["levels"]) + 1))
        prices = r["billing_rules"]["service_pricing"]
        if n.has_billing_rules and prices:
            expected = {}
            for entry in prices:
                if entry["service_name"].strip():
                    expected[entry["service_name"].strip()] = Decimal(entry["price"] or "0")
            assert n.service_pricing == expected
        assert n.bqCompanyId == (r["bqCompanyId"] or None)


def _sequential_ids(forms, stored):
    used = set(stored)
    out = {}
    for f in sorted([f for f in forms if f["mode"] == "create"], key=lambda f: (f["submitted_at"], f["form_id"])):
        base = re.sub(r"[^a-z0-9_]", "", re.sub(r"\s+", "_", f["companyname"].lower()))
        candidate, k = base, 0
        while candidate in used:
            k += 1
            candidate = f"{base}_{k:03d}"
        used.add(candidate)
        out[f["form_id"]] = candidate
    return out


def test_assign_ids_matches_sequential(spark, data_root):
    for sf in ("sf0.01", "sf0.1", "odd"):
        folder = f"{data_root}/{sf}"
        got = {r.form_id: r.companyID for r in plan_ids.assign_plan_ids(
            tables.read_table(spark, folder, "plan_forms"), tables.read_plans(spark, folder)).collect()}
        forms = pq.read_table(f"{folder}/plan_forms.parquet").to_pylist()
        stored = [r["companyID"] for r in pq.read_table(f"{folder}/billing_plans.parquet").to_pylist()
                  if r["companyID"] is not None]
        assert got == _sequential_ids(forms, stored)


def test_assign_ids_collisions(spark, make_plans):
    # made-up names: 'Acme' twice, then a form literally named 'Acme 001'
    def form(i, name, minute):
        return (i, dt.datetime(2026, 1, 1, 0, minute), "create", None, name, "", "", "USD", "0", "0", "1", "0", [],
                (None, [], "", ""), "")
    forms = spark.createDataFrame([form(1, "Acme", 1), form(2, "ACME", 2), form(3, "Acme 001", 3),
                                   form(4, "Solo  Co", 4), form(5, "Solo Co", 5)], schemas.PLAN_FORMS)
    stored = make_plans([plan(0, "x", companyID="acme"), plan(1, "y", companyID="solo_co_001")])
    got = {r.form_id: r.companyID for r in plan_ids.assign_plan_ids(forms, stored).collect()}
    assert got == {1: "acme_001", 2: "acme_002", 3: "acme_001_001", 4: "solo_co", 5: "solo_co_002"}


def test_assign_ids_when_names_look_like_given_ids(spark, make_plans):
    """Many small families of made-up names, of which any may be another one's numbered id."""
    rng = random.Random(7)
    endings = ["", "", "", " 001", " 002", " 003", " 005", " 001 001", " 001 002", " 002 001 001", " 000", " 0001", " 12"]
    named = [f"{rng.choice(['Co', 'חברה'])}{n if n % 9 else ''}{rng.choice(endings)}" for n in range(150) for _ in range(rng.randint(1, 9))]
    rng.shuffle(named)
    forms = [{"form_id": i, "submitted_at": dt.datetime(2026, 1, 1, 0, rng.randint(0, 59)), "mode": "create", "companyname": name}
             for i, name in enumerate(named)]
    stored = [f"co{rng.randint(1, 149)}{rng.choice(['', '_001', '_002', '_001_001', '_004'])}" for _ in range(100)] + ["_002", ""]
    rows = spark.createDataFrame([tuple(f.values()) for f in forms], "form_id long, submitted_at timestamp_ntz, mode string, companyname string")
    plans = make_plans([plan(i, "x", companyID=s) for i, s in enumerate(stored) if s] + [plan(999, "x")])
    got = {r.form_id: r.companyID for r in plan_ids.assign_plan_ids(rows, plans).collect()}
    assert got == _sequential_ids(forms, [s for s in stored if s] + ["plan_999"])


def test_assign_ids_of_one_very_common_slug(spark, make_plans):
    """Names without Latin letters share the empty slug; one more form is named like its second id."""
    n = 100_000
    forms = spark.range(n + 1).select(
        F.col("id").alias("form_id"), F.timestamp_seconds(F.col("id")).cast("timestamp_ntz").alias("submitted_at"),
        F.lit("create").alias("mode"), F.when(F.col("id") == n, "_001").otherwise("חברה").alias("companyname"))
    got = plan_ids.assign_plan_ids(forms, make_plans([plan(0, "x")]))
    assert got.select("companyID").distinct().count() == n + 1
    assert [r.companyID for r in got.where(f"form_id IN (0, 1, {n - 1}, {n})").orderBy("form_id").collect()] == [
        "", "_001", f"_{n - 1}", "_001_001"]


def _plan_payload(company_id, name="P", cost=1.5, **extra):
    doc = {"companyname": name, "companyID": company_id, "bqCompanyId": "b", "services": [],
           "annualFixedPayment": 0, "minimumMonthlyActions": 0, "SingalActionCost": cost, "currency": "USD",
           "minMonthlyCost": 10, "levels": [], "typeOfAction": {"openAccount": True}}
    doc.update(extra)
    return json.dumps(doc)


def test_change_batches(spark, make_plans, make_companies):
    stored_plans = make_plans([plan(0, "b0", companyID="p0"), plan(7, "b1", companyID="p1")])
    stored_docs = make_companies([("k1", "USD", [])])
    rows = [
        (0, 0, "plan", "create", "p_new", _plan_payload("p_new")),
        (1, 0, "plan", "replace", "p_gone", _plan_payload("p_gone")),
        (2, 0, "plan", "create", "p0", _plan_payload("p0")),
        (3, 1, "plan", "replace", "p1", _plan_payload("p1", name="First")),
        (4, 1, "plan", "delete", "p1", None),
        (5, 1, "plan", "replace", "p0", _plan_payload("p0", cost="1.5")),
        (6, 1, "plan", "replace", "p_new", _plan_payload("other")),
        (7, 2, "plan", "delete", "p0", None),
        (8, 3, "plan", "create", "p0", _plan_payload("p0", name="Again")),
        (9, 3, "plan", "replace", "p_new", _plan_payload("p_new", name="Renamed")),
        (10, 3, "company", "create", "k1", json.dumps({"company_id": "k1", "company_name": "K", "currency": "USD",
                                                        "contract_configurations": []})),
        (11, 4, "company", "delete", "k1", None),
        (12, 4, "plan", "create", "p_bad", '{"companyID": "p_bad", "levels": ['),
    ]
    changes_df = spark.createDataFrame([(c, b, dt.datetime(2026, 1, 1), t, o, r, p) for c, b, t, o, r, p in rows],
                                       schemas.TERM_CHANGES)
    outcomes = {r.change_id: r.outcome for r in changes.apply_term_changes(changes_df, stored_plans,
                                                                           stored_docs).collect()}
    assert outcomes == {0: "applied", 1: "not_found", 2: "duplicate_id", 3: "invalid", 4: "invalid", 5: "invalid",
                        6: "invalid", 7: "applied", 8: "applied", 9: "applied", 10: "duplicate_id", 11: "applied",
                        12: "invalid"}
    snapshot = {r.companyID: r for r in changes.plan_summary(
        changes.plans_after_changes(changes_df, stored_plans, stored_docs)).collect()}
    assert (snapshot["p1"].status, snapshot["p1"].plan_idx) == ("unchanged", 7)
    assert (snapshot["p0"].status, snapshot["p0"].companyname, snapshot["p0"].last_change_id) == ("created", "Again", 8)
    assert (snapshot["p_new"].status, snapshot["p_new"].companyname) == ("created", "Renamed")
    assert snapshot["p0"].plan_idx > 7 and snapshot["p_new"].plan_idx > 7
    assert snapshot["p_new"].plan_idx < snapshot["p0"].plan_idx
    docs = changes.company_summary(changes.companies_after_changes(changes_df, stored_plans, stored_docs)).collect()
    assert docs == []


def test_resolve_meters_precedence(spark, make_plans):
    plans = make_plans([plan(0, "a", rules={"service_pricing": {}, "weighted_actions": [("x", 1), ("x", 2)],
                                            "service_name_filters": ["ocr"]}),
                        plan(1, "b", rules={"weighted_events": {}}),
                        plan(2, "c", rules={"action_expression": "COUNT(*)"}),
                        plan(3, "d"), plan(4, "")])
    got = sorted((r.company_id, r.meter_source, r.kind, r.match_value, r.weight)
                 for r in plan_terms.resolve_meters(plans).collect())
    assert got == [("a", "weighted_actions", "event", "x", Decimal("3")),
                   ("b", "weighted_events", "event", None, None),
                   ("c", "custom", "custom", None, None),
                   ("d", "default", "event", "send_create_session_request", Decimal("1"))]


def test_stale_usage_months(spark, golden_events, make_plans, make_companies):
    from tallyspark.plans import stores
    plans = make_plans([plan(0, "c1", rules={"service_name_filters": ["ocr"]}, companyID="p_c1"),
                        plan(1, "c2", companyID="p_c2")])
    docs = make_companies([])
    meter_change = _plan_payload("p_c1", name="C1", bqCompanyId="c1", billing_rules={"service_name_filters": ["liveness"]})
    price_change = _plan_payload("p_c2", name="C2", cost=9, bqCompanyId="c2")
    batch = spark.createDataFrame([(0, 0, dt.datetime(2026, 3, 1), "plan", "replace", "p_c1", meter_change),
                                   (1, 0, dt.datetime(2026, 3, 1), "plan", "replace", "p_c2", price_change)],
                                  schemas.TERM_CHANGES)
    store = stores.monthly_usage_rows(golden_events, plans)
    stale = stores.stale_usage_months(store, golden_events, plans, batch, docs).collect()
    assert sorted((r.company_id, r.month) for r in stale) == [("c1", dt.date(2026, 1, 1)), ("c1", dt.date(2026, 2, 1))]
    assert all(r.stored_fingerprint != r.new_fingerprint for r in stale)
    empty = store.where("company_id <> 'c1'")  # only the new meter counts these months
    added = stores.stale_usage_months(empty, golden_events, plans, batch, docs).collect()
    assert {r.company_id for r in added} == {"c1"} and all(r.stored_fingerprint is None for r in added)


def test_plan_level_issues(spark, make_plans):
    plans = make_plans([plan(0, "a", levels=[(2, 10, 20, 1), (1, 0, 9, 2), (3, 25, None, 1)]),
                        plan(1, "b", levels=[(1, 0, None, 1), (2, 5, 9, 1)]),
                        plan(2, "c", levels=[(1, 0, 10, 1), (2, 11, None, 1)])])
    got = sorted((r.plan_idx, r.level_pos, r.issue) for r in terms.plan_level_issues(plans).collect())
    assert got == [(0, 0, "out_of_order"), (0, 1, "out_of_order"), (0, 2, "gap"),
                   (1, 0, "open_not_last"), (1, 1, "bounded_last"), (1, 1, "overlap")]
