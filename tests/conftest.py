import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from tallyspark import schemas


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyspark-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


def event_rows(spark, rows):
    """Events from (company, timestamp, service, event, flow, form, session[, ingested]) tuples."""
    out = []
    for r in rows:
        r = list(r) + [None] * (8 - len(r))
        out.append((r[0], ts(r[1]), r[2], r[3], r[4], r[5], r[6], ts(r[7]) if r[7] else ts(r[1]) or ts("2026-01-01 00:00:00")))
    return spark.createDataFrame(out, schemas.EVENTS)


# The metering example rows used throughout the tests (invented ids):
# c1 has sessions s1..s5 over January to March 2026, one NULL session and an
# internal service; c2 has one mobile-form session.
GOLDEN_EVENTS = [
    ("c1", "2026-01-01 00:00:00", "ocr", "send_create_session_request", "11", None, "s1"),
    ("c1", "2026-01-01 00:05:00", "ocr", "ocr_session_init_request", "11", None, "s1"),
    ("c1", "2026-01-01 00:06:00", "liveness", "check_liveness_request", "11", None, "s1"),
    ("c1", "2026-01-15 12:00:00", "gateway", "send_create_session_request", "8", None, "s2"),
    ("c1", "2026-01-31 23:59:59", "ocr", "send_create_session_request", "8", None, "s3"),
    ("c1", "2026-02-01 00:00:00", "ocr", "send_create_session_request", "8", None, "s3"),
    ("c1", "2026-02-02 09:00:00", "face_match", "face_match_responded_for_images", "8", None, "s3"),
    ("c1", "2026-02-02 10:00:00", "face_match", "face_match_responded_for_images", "9", None, "s4"),
    ("c1", "2026-02-03 10:00:00", "ocr", "send_create_session_request", "8", None, None),
    ("c1", "2026-03-05 10:00:00", None, "heartbeat", None, None, "s5"),
    ("c2", "2026-01-10 10:00:00", "mobile_form", "mobile_form_loaded", "8", "single", "s1"),
]


@pytest.fixture()
def golden_events(spark):
    return event_rows(spark, GOLDEN_EVENTS)


TAXONOMY_ROWS = [
    ("send_create_session_request", "ocr_started", "ocr_started"),
    ("ocr_session_init_request", "ocr_started", "ocr_started"),
    ("client_session_data_request", "ocr_ended", "ocr_ended"),
    ("liveness_session_init_request", "liveness_started", "liveness_started"),
    ("check_liveness_request", "liveness_started", "liveness_started"),
    ("liveness_complete_result_response", "liveness_ended", "liveness_ended"),
    ("stt_recording_started", "stt_started", "stt_started"),
    ("stt_upload_video_end", "stt_ended", "stt_ended"),
    ("stt_next_process_started", "stt_ended", "stt_ended"),
    ("face_match_responded_for_images", "bio_ended", "bio_ended"),
    ("mobile_form_loaded", "mobile_form_loaded", "stt_form_started"),
    ("otp_session_init", "otp_started", "otp_started"),
]


@pytest.fixture()
def taxonomy(spark):
    return spark.createDataFrame(TAXONOMY_ROWS, schemas.TAXONOMY)


def plan(idx, company, price="2.5", minimum="20", levels=None, rules=None, currency="USD", companyID=None):
    """A plan row; levels are (level, from, to, cost) tuples and rules a billing_rules dict."""
    lv = None if levels is None else [
        (l[0], l[1], l[2], Decimal(str(l[3])), currency) for l in levels]
    br = None
    if rules is not None:
        br = (rules.get("pricing_model"),
              [(n, Decimal(str(w)), n) for n, w in rules["weighted_actions"]] if "weighted_actions" in rules else None,
              {k: Decimal(str(v)) for k, v in rules["service_pricing"].items()} if "service_pricing" in rules else None,
              rules.get("event_name_filter"), rules.get("service_name_filters"), rules.get("action_expression"),
              rules.get("additional_filters"),
              {k: Decimal(str(v)) for k, v in rules["weighted_events"].items()} if "weighted_events" in rules else None)
    flags = tuple([False] * 8)
    return (idx, f"Company {idx}", companyID or f"plan_{idx}", company, ["OCR"], 0, 0,
            Decimal(price), currency, Decimal(minimum), lv, br, flags)


@pytest.fixture()
def make_plans(spark):
    def build(rows):
        return spark.createDataFrame(rows, schemas.PLANS)
    return build


def tier(lo, hi, price):
    return (Decimal(str(lo)), hi if hi is None or isinstance(hi, str) else str(hi), Decimal(str(price)))


def rule(event=None, service=None, flows=None, form=None, bucket=None, overage=None, tiers=None):
    return (event, service, flows, form, bucket, None if overage is None else Decimal(str(overage)),
            tiers if tiers is not None else [tier(0, "unlimited", 1)])


def contract(start, end, model, rules, fee=None, min_actions=None, wallet=None):
    return (dt.date.fromisoformat(start), dt.date.fromisoformat(end), model, min_actions,
            None if fee is None else Decimal(str(fee)), Decimal("0"), wallet, rules)


@pytest.fixture()
def make_companies(spark):
    def build(rows):
        return spark.createDataFrame([(cid, f"Name {cid}", cur, True, contracts) for cid, cur, contracts in rows],
                                     schemas.COMPANIES)
    return build
