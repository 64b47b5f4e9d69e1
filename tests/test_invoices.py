"""Invoices of every billing model on the real tables, recomputed in plain Python."""

import re
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyspark.operators import contracts, invoicing
from tallyspark.sources import tables

PLAIN = re.compile(r"^[0-9]+(\.[0-9]+)?$")


def graduated(n, tiers):
    """Tiers sorted by lower bound (ties by position), filled while units remain."""
    if tiers is None:
        return Decimal(0)
    if any(not (t["up_to_num_actions"] == "unlimited" or PLAIN.match(t["up_to_num_actions"] or "")) for t in tiers):
        return None
    ordered = sorted(enumerate(tiers), key=lambda p: (p[1]["from_num_actions"] is not None, p[1]["from_num_actions"]
                                                      or 0, p[0]))
    remaining, cost = Decimal(n), Decimal(0)
    for _, t in ordered:
        if remaining <= 0:
            continue
        if t["up_to_num_actions"] == "unlimited":
            take = remaining
        else:
            if t["from_num_actions"] is None:
                return None
            take = min(remaining, Decimal(t["up_to_num_actions"]) - t["from_num_actions"])
        if t["price_per_unit"] is None:
            return None
        cost += take * t["price_per_unit"]
        remaining -= take
    return cost


def alias_of(rule):
    if rule["service_name"]:
        return rule["service_name"] + "_count"
    if rule["event_name"]:
        return rule["event_name"] + "_count"
    return "rule_count"


def expected_invoices(usage_rows, folder):
    docs = {d["company_id"]: d for d in pq.read_table(f"{folder}/company_contracts.parquet").to_pylist()}
    by_month = defaultdict(dict)
    for r in usage_rows:
        by_month[(r.company_id, r.contract_idx, r.month)][r.rule_idx] = r.usage
    history = defaultdict(int)
    out = {}
    for key in sorted(by_month, key=lambda k: (k[0], k[1], k[2])):
        company, ci, month = key
        c = docs[company]["contract_configurations"][ci]
        rules, usage = c["payment_rules"], by_month[key]
        model, fee = c["billing_model"], c["minimum_monthly_fee"] or Decimal(0)
        total = sum(usage.values())
        status, amount = "SUCCESS", None
        if model == "volume_tiered":
            raw = graduated(max(total, c["minimum_monthly_actions"] or 0), rules[0]["tiers"])
            amount = None if raw is None else max(raw, fee)
        elif model == "itemized_usage":
            pools = defaultdict(list)
            for i, rule in enumerate(rules):
                pools[("b", rule["shared_bucket_name"]) if rule["shared_bucket_name"] else ("r", i)].append(i)
            costs = [graduated(sum(usage[i] for i in members), rules[min(members)]["tiers"])
                     for members in pools.values()]
            amount = None if any(x is None for x in costs) else max(sum(costs, Decimal(0)), fee)
        elif model == "sum_minus_minimum":
            costs = [graduated(usage[i], rule["tiers"]) for i, rule in enumerate(rules)]
            amount = None if any(x is None for x in costs) else max(sum(costs, Decimal(0)) - fee, fee)
        elif model == "prepaid_with_overage":
            remaining = max(0, (c["prepaid_action_wallet"] or 0) - history[(company, ci)])
            over = max(0, total - remaining)
            price = rules[0]["overage_price_per_unit"]
            if over == 0:
                amount = fee
            elif price is not None:
                amount = fee + over * price
            else:
                amount, status = Decimal(0), "MANUAL_REVIEW_REQUIRED_NO_OVERAGE_PRICE"
        else:
            status = "UNKNOWN_BILLING_MODEL"
        if model in ("volume_tiered", "itemized_usage", "sum_minus_minimum") and amount is None:
            status = "INVALID_TIER"
        history[(company, ci)] += total
        names = [alias_of(r) for r in rules]
        counts = {(f"{a}_{i}" if names.count(a) > 1 else a): usage[i] for i, a in enumerate(names)}
        out[key] = (amount, status, fee, counts)
    return out


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_every_model_matches_python(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    companies = tables.read_companies(spark, folder)
    usage = contracts.usage_by_rule(tables.scan_events(spark, folder), companies, tables.read_taxonomy(spark, folder))
    usage_rows = usage.collect()
    got = {(r.company_id, r.contract_idx, r.target_month):
           (r.final_invoice_amount, r.invoice_status, r.minimum_fee_enforced, dict(r.raw_database_counts))
           for r in invoicing.monthly_invoices(invoicing.contract_months(
               spark.createDataFrame(usage_rows, usage.schema), companies)).collect()}
    expected = expected_invoices(usage_rows, folder)
    assert set(got) == set(expected)
    mismatched = [k for k in expected if got[k] != expected[k]]
    assert not mismatched, [(k, got[k], expected[k]) for k in mismatched[:3]]
