"""Properties that must hold for any input, checked on generated and real data."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tests.conftest import contract, rule

from tallyspark.functions import tiers
from tallyspark.operators import invoicing
from tallyspark.plans import plan_billing
from tallyspark.sources import tables

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(usage=st.lists(st.integers(min_value=0, max_value=5000), min_size=1, max_size=8),
       wallet=st.integers(min_value=0, max_value=12000))
def test_total_overage_is_usage_beyond_wallet(spark, make_companies, usage, wallet):
    months = [dt.date(2026 + i // 12, i % 12 + 1, 1) for i in range(len(usage))]
    companies = make_companies([("k1", "USD", [contract("2026-01-01", "2027-12-31", "prepaid_with_overage",
                                                        [rule(service="ocr", overage=1)], fee=0, wallet=wallet)])])
    rule_usage = spark.createDataFrame([("k1", 0, 0, m, n) for m, n in zip(months, usage)],
                                       "company_id string, contract_idx int, rule_idx int, month date, usage bigint")
    rows = invoicing.wallet_drawdown(invoicing.contract_months(rule_usage, companies)).collect()
    assert sum(r.overage_actions for r in rows) == max(0, sum(usage) - wallet)


LEVEL_TYPE = "array<struct<level:int,from:bigint,to:bigint,actionCost:decimal(18,6),actionCurrency:string>>"


@SLOW
@given(bounds=st.lists(st.tuples(st.integers(0, 500), st.integers(0, 500), st.integers(1, 9)), min_size=1,
                       max_size=5))
def test_marginal_price_never_falls_with_usage(spark, bounds):
    levels = [(i + 1, lo, hi, Decimal(price), "USD") for i, (lo, hi, price) in enumerate(bounds)]
    df = spark.createDataFrame([(n, levels) for n in range(0, 1200, 37)], f"n bigint, levels {LEVEL_TYPE}")
    costs = [r.c for r in df.orderBy("n").select(
        tiers.marginal_cost(F.col("n").cast("decimal(18,4)"), F.col("levels")).alias("c")).collect()]
    assert all(a <= b for a, b in zip(costs, costs[1:]))


def test_one_company_bill_does_not_depend_on_others(spark, data_root):
    folder = f"{data_root}/sf0.01"
    events, plans = tables.scan_events(spark, folder), tables.read_plans(spark, folder)
    company = (events.where("company_id <> ''").groupBy("company_id").count()
               .orderBy(F.desc("count"), "company_id").first().company_id)
    alone = plan_billing.plan_billing_report(events.where(F.col("company_id") == company), plans, "MONTH")
    together = plan_billing.plan_billing_report(events, plans, "MONTH").where(F.col("company_id") == company)
    assert sorted(alone.collect()) == sorted(together.collect()) and alone.count() > 0


TEXT = st.one_of(st.none(), st.text(alphabet="abcXYZ_-05 אב", min_size=0, max_size=8))
MOMENT = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2030, 12, 31))
OFFSET = st.integers(min_value=-12 * 60, max_value=14 * 60)


def _stamp(moment, form, offset):
    if form == "spaced":
        return moment.replace(microsecond=0).strftime("%Y-%m-%d %H:%M:%S"), moment.replace(microsecond=0)
    if form == "zulu":
        return moment.strftime("%Y-%m-%dT%H:%M:%S.%fZ"), moment
    local = moment + dt.timedelta(minutes=offset)
    sign = "+" if offset >= 0 else "-"
    text = local.strftime("%Y-%m-%dT%H:%M:%S") + f"{sign}{abs(offset) // 60:02d}:{abs(offset) % 60:02d}"
    return text, moment.replace(microsecond=0)


@SLOW
@given(events=st.lists(st.tuples(TEXT, TEXT, TEXT, MOMENT, st.sampled_from(["spaced", "zulu", "offset"]), OFFSET),
                       min_size=0, max_size=6),
       layout=st.sampled_from(["array", "indented", "lines"]), blanks=st.integers(min_value=0, max_value=2))
def test_file_ingest_round_trip(spark, events, layout, blanks):
    import json
    from tallyspark import schemas
    from tallyspark.sources import event_files
    objects, expected = [], []
    for company, service, session, moment, form, offset in events:
        text, utc = _stamp(moment, form, offset)
        objects.append({"company_id": company, "event_timestamp": text, "service_name": service,
                        "event_name": "otp_session_init", "session_id": session})
        expected.append((company, utc, service, "otp_session_init", None, None, session,
                         utc.date().replace(day=1), "f"))
    if layout == "lines":
        content = ("\n" * (blanks + 1)).join(json.dumps(o, ensure_ascii=False) for o in objects)
    else:
        content = json.dumps(objects, ensure_ascii=False, indent=2 if layout == "indented" else None)
    files = spark.createDataFrame([("f", dt.datetime(2026, 1, 1), content)], schemas.EVENT_FILES)
    got = [tuple(r) for r in event_files.ingest_event_files(files).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert event_files.quarantine_event_files(files).count() == 0
