"""Contract metering: assignment, rule matching and zero-filled rule usage.

Small cases are checked by hand; the full tables are checked against a
brute-force Python evaluation of the same rules.
"""

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
from tests.conftest import contract, event_rows, rule

from tallyspark.operators import contracts
from tallyspark.sources import tables

JAN, FEB, MAR = dt.date(2026, 1, 1), dt.date(2026, 2, 1), dt.date(2026, 3, 1)


def test_rule_usage_zero_filled(spark, golden_events, make_companies, taxonomy):
    rules = [rule("ocr_started"), rule("bio_ended", flows=["8", "10"])]
    companies = make_companies([("c1", "USD", [contract("2026-01-01", "2026-12-31", "itemized_usage", rules)])])
    got = {(r.rule_idx, r.month): r.usage
           for r in contracts.usage_by_rule(golden_events, companies, taxonomy).collect()}
    assert got == {(0, JAN): 3, (0, FEB): 1, (0, MAR): 0, (1, JAN): 0, (1, FEB): 1, (1, MAR): 0}


def test_service_rule_ignores_event_and_form_rule(spark, golden_events, make_companies, taxonomy):
    rules = [rule("bio_ended", service="ocr"), rule(service="mobile_form", form="single"),
             rule(service="mobile_form", form="joint")]
    companies = make_companies([("c2", "USD", [contract("2026-01-01", "2026-12-31", "itemized_usage", rules)])])
    got = {(r.rule_idx, r.month): r.usage
           for r in contracts.usage_by_rule(golden_events, companies, taxonomy).collect()}
    assert got == {(0, JAN): 0, (1, JAN): 1, (2, JAN): 0}


def test_active_contract_first_listed_and_statuses(spark, make_companies):
    ev = event_rows(spark, [
        ("k1", "2026-01-10 10:00:00", "ocr", "x", "1", None, "a"),
        ("k1", "2026-03-10 10:00:00", "ocr", "x", "1", None, "b"),
        ("k1", "2027-01-01 00:00:00", "ocr", "x", "1", None, "c"),
        ("k2", "2026-01-10 10:00:00", "ocr", "x", "1", None, "d"),
        (None, "2026-01-10 10:00:00", "ocr", "x", "1", None, "e"),
        ("k1", None, "ocr", "x", "1", None, "f", "2026-01-01 00:00:00"),
    ])
    companies = make_companies([("k1", "USD", [
        contract("2026-02-01", "2026-12-31", "itemized_usage", [rule("ocr_started")]),
        contract("2026-01-01", "2026-06-30", "itemized_usage", [rule("ocr_started")]),
        contract("2026-12-31", "2026-01-01", "itemized_usage", [rule("ocr_started")])])])
    got = {r.session_id: (r.contract_idx, r.contract_status)
           for r in contracts.active_contract(ev, companies).collect()}
    assert got == {"a": (1, "OK"), "b": (0, "OK"), "c": (None, "NO_ACTIVE_CONTRACT"), "d": (None, "NO_COMPANY"),
                   "e": (None, "NO_COMPANY"), "f": (None, "NO_ACTIVE_CONTRACT")}


def test_latest_contract_events(spark, make_companies):
    ev = event_rows(spark, [("k1", "2026-01-10 10:00:00", "ocr", "x", "1", None, "a"),
                            ("k1", "2026-08-10 10:00:00", "ocr", "x", "1", None, "b")])
    companies = make_companies([("k1", "USD", [contract("2026-01-01", "2026-12-31", "itemized_usage", []),
                                               contract("2026-06-01", "2026-12-31", "itemized_usage", [])])])
    got = [(r.session_id, r.contract_idx) for r in contracts.latest_contract_events(ev, companies).collect()]
    assert got == [("b", 1)]


def _brute_force_rule_usage(folder):
    """Python evaluation of contract assignment, rule matching and zero filling."""
    tax = {r["raw_event_name"]: r["billable_event"] for r in pq.read_table(f"{folder}/event_taxonomy.parquet").to_pylist()}
    docs = {r["company_id"]: r["contract_configurations"] or []
            for r in pq.read_table(f"{folder}/company_contracts.parquet").to_pylist()}
    sessions = defaultdict(set)
    months = set()
    for e in pq.read_table(f"{folder}/usage_events.parquet").to_pylist():
        contracts_ = docs.get(e["company_id"])
        if contracts_ is None or e["event_timestamp"] is None:
            continue
        day = e["event_timestamp"].date()
        idx = next((i for i, c in enumerate(contracts_)
                    if c["contract_start_date"] <= day <= c["contract_end_date"]), None)
        if idx is None:
            continue
        month = day.replace(day=1)
        months.add((e["company_id"], idx, month))
        for ri, r in enumerate(contracts_[idx]["payment_rules"] or []):
            if r["service_name"]:
                hit = r["service_name"] == e["service_name"]
            elif r["event_name"]:
                hit = r["event_name"] == tax.get(e["event_name"])
            else:
                hit = False
            if r["flow_id"]:
                hit = hit and e["flow_id"] in r["flow_id"]
            if r["form_name"]:
                hit = hit and r["form_name"] == e["form_name"]
            if hit and e["session_id"] is not None:
                sessions[(e["company_id"], idx, ri, month)].add(e["session_id"])
    out = {}
    for company, idx, month in months:
        for ri, _ in enumerate(docs[company][idx]["payment_rules"] or []):
            out[(company, idx, ri, month)] = len(sessions.get((company, idx, ri, month), ()))
    return out


def test_rule_usage_matches_brute_force(spark, data_root):
    for sf in ("sf0.01", "odd"):
        folder = f"{data_root}/{sf}"
        got = contracts.usage_by_rule(tables.scan_events(spark, folder), tables.read_companies(spark, folder),
                                      tables.read_taxonomy(spark, folder)).collect()
        assert {(r.company_id, r.contract_idx, r.rule_idx, r.month): r.usage for r in got} == \
            _brute_force_rule_usage(folder)
        assert len(got) == len({(r.company_id, r.contract_idx, r.rule_idx, r.month) for r in got})


def test_contract_transactions_aliases(spark, make_companies, taxonomy):
    ev = event_rows(spark, [("k1", "2026-01-10 10:00:00", "face_match", "face_match_responded_for_images", "8", None,
                             "a"),
                            ("k1", "2026-01-11 10:00:00", "face_match", "face_match_responded_for_images", "9", None,
                             "b")])
    rules = [rule("bio_ended", flows=["8"]), rule("bio_ended", flows=["9"]), rule(service="ocr"), rule()]
    companies = make_companies([("k1", "USD", [contract("2026-01-01", "2026-12-31", "itemized_usage", rules)])])
    row = contracts.contract_transactions(ev, companies, taxonomy).first()
    assert (row.year, row.month) == (2026, 1)
    assert row.counts == {"bio_ended_count_0": 1, "bio_ended_count_1": 1, "ocr_count": 0, "rule_count": 0}


def test_match_rules_matches_brute_force(spark, data_root):
    from collections import Counter
    folder = f"{data_root}/odd"
    tax = {r["raw_event_name"]: r["billable_event"]
           for r in pq.read_table(f"{folder}/event_taxonomy.parquet").to_pylist()}
    docs = {r["company_id"]: r["contract_configurations"] or []
            for r in pq.read_table(f"{folder}/company_contracts.parquet").to_pylist()}
    expected = Counter()
    for e in pq.read_table(f"{folder}/usage_events.parquet").to_pylist():
        for ci, c in enumerate(docs.get(e["company_id"], [])):
            for ri, r in enumerate(c["payment_rules"] or []):
                if r["service_name"]:
                    hit = r["service_name"] == e["service_name"]
                elif r["event_name"]:
                    hit = r["event_name"] == tax.get(e["event_name"])
                else:
                    hit = False
                hit = hit and (not r["flow_id"] or e["flow_id"] in r["flow_id"])
                hit = hit and (not r["form_name"] or r["form_name"] == e["form_name"])
                if hit:
                    expected[(e["company_id"], ci, ri, e["event_timestamp"], e["session_id"])] += 1
    got = Counter((r.company_id, r.contract_idx, r.rule_idx, r.event_timestamp, r.session_id)
                  for r in contracts.match_rules(tables.scan_events(spark, folder), tables.read_companies(spark, folder),
                                                 tables.read_taxonomy(spark, folder)).collect())
    assert got == expected


def test_contract_transactions_match_brute_force(spark, data_root):
    folder = f"{data_root}/odd"
    tax = {r["raw_event_name"]: r["billable_event"]
           for r in pq.read_table(f"{folder}/event_taxonomy.parquet").to_pylist()}
    docs = {r["company_id"]: r["contract_configurations"] or []
            for r in pq.read_table(f"{folder}/company_contracts.parquet").to_pylist()}
    sessions, months = defaultdict(set), set()
    for e in pq.read_table(f"{folder}/usage_events.parquet").to_pylist():
        contracts_ = docs.get(e["company_id"])
        if not contracts_ or e["event_timestamp"] is None:
            continue
        last = contracts_[-1]
        day = e["event_timestamp"].date()
        if not last["contract_start_date"] <= day <= last["contract_end_date"]:
            continue
        key = (e["company_id"], len(contracts_) - 1, day.year, day.month)
        months.add(key)
        for ri, r in enumerate(last["payment_rules"] or []):
            hit = (r["service_name"] == e["service_name"]) if r["service_name"] else \
                (r["event_name"] == tax.get(e["event_name"])) if r["event_name"] else False
            hit = hit and (not r["flow_id"] or e["flow_id"] in r["flow_id"])
            hit = hit and (not r["form_name"] or r["form_name"] == e["form_name"])
            if hit and e["session_id"] is not None:
                sessions[key + (ri,)].add(e["session_id"])
    expected = {}
    for key in months:
        rules = docs[key[0]][-1]["payment_rules"] or []
        names = [(r["service_name"] + "_count") if r["service_name"] else
                 (r["event_name"] + "_count") if r["event_name"] else "rule_count" for r in rules]
        expected[key] = {(f"{a}_{i}" if names.count(a) > 1 else a): len(sessions.get(key + (i,), ()))
                         for i, a in enumerate(names)}
    got = {(r.company_id, r.contract_idx, r.year, r.month): dict(r.counts) for r in contracts.contract_transactions(
        tables.scan_events(spark, folder), tables.read_companies(spark, folder),
        tables.read_taxonomy(spark, folder)).collect()}
    assert got == expected


def test_wide_matrix_holds_rule_usage_under_aliases(spark, data_root):
    folder = f"{data_root}/sf0.01"
    companies = tables.read_companies(spark, folder)
    usage = contracts.usage_by_rule(tables.scan_events(spark, folder), companies, tables.read_taxonomy(spark, folder))
    rules = {(r.company_id, r.contract_idx, r.rule_idx): r.alias for r in contracts.contract_rules(companies).collect()}
    wide = contracts.usage_matrix_wide(usage, companies).collect()
    cells = {}
    for row in wide:
        for name, value in row.asDict().items():
            if name not in ("company_id", "contract_idx", "year", "month") and value is not None:
                cells[(row.company_id, row.contract_idx, row.year, row.month, name)] = value
    expected = {(r.company_id, r.contract_idx, r.month.year, r.month.month,
                 rules[(r.company_id, r.contract_idx, r.rule_idx)]): r.usage for r in usage.collect()}
    assert cells == expected


def test_rule_targets(spark, taxonomy, make_companies):
    """A service outranks an event; flows and forms narrow a rule; one event can match several rules."""
    events = event_rows(spark, [
        ("m", "2026-01-03 08:00:00", "liveness", "check_liveness_request", "5", None, "p"),
        ("m", "2026-01-04 08:00:00", "liveness", "liveness_complete_result_response", "6", None, "q"),
        ("m", "2026-01-05 08:00:00", "mobile_form", "mobile_form_loaded", None, "business", "r"),
    ])
    rules = [rule("otp_started", service="liveness"), rule("liveness_started", flows=["5", "7"]), rule("liveness_ended", flows=["5"]),
             rule("mobile_form_loaded", form="joint"), rule("mobile_form_loaded", form="business"), rule()]
    companies = make_companies([("m", "ILS", [contract("2026-01-01", "2026-01-31", "volume_tiered", rules)])])
    usage = {r.rule_idx: r.usage for r in contracts.usage_by_rule(events, companies, taxonomy).collect()}
    assert {k: usage[k] for k in range(5)} == {0: 2, 1: 1, 2: 0, 3: 0, 4: 1}
    assert usage.get(5, 0) == 0
