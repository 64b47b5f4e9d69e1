"""Uploaded event files and the streaming jobs, checked by exact round trips."""

import datetime as dt
import json
import re
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.operators import metering
from tallyspark.sources import event_files, tables
from tallyspark.streaming import files as file_stream
from tallyspark.streaming import sessions as session_stream

# Made-up upload texts for the test, dirty on purpose.
GOOD_ARRAY = json.dumps([
    {"company_id": "k1", "event_timestamp": "2026-01-31T23:30:00Z", "service_name": "ocr",
     "event_name": "send_create_session_request", "flow_id": 11, "form_name": None, "session_id": "s1",
     "client_version": "7.6.2"},
    {"company_id": "k1", "event_timestamp": "2026-02-01T01:30:00.123456789+03:00", "service_name": "ocr",
     "event_name": "send_create_session_request", "flow_id": "8", "session_id": None},
    {"company_id": "k1", "event_timestamp": "01/02/2026 10:00", "event_name": "heartbeat"},
], indent=2)
GOOD_LINES = "\n".join([
    '{"company_id": "k2", "event_timestamp": "2026-03-01 00:00:00", "event_name": "otp_session_init"}',
    "   ",
    '{"company_id": "k2", "event_timestamp": "not-a-date", "event_name": "otp_session_init"}',
    "",
    '{"company_id": "k2", "event_name": "otp_session_init"}',
    '{"company_id": "k2", "event_timestamp": "2026-02-30T10:00:00Z", "event_name": "otp_session_init"}',
])
TRUNCATED_LINES = '{"company_id": "k3", "event_timestamp": "2026-03-01 00:00:00"}\n{"company_id": "k3", "event_ti'
TRUNCATED_ARRAY = '[{"company_id": "k4", "event_timestamp": "2026-03-01 00:00:00"}, {"company_id": "k4"'
TRAILING_TEXT = '[{"company_id": "k5", "event_timestamp": "2026-03-01 00:00:00"}] trailing'
TWO_ON_A_LINE = ('{"company_id": "k6", "event_timestamp": "2026-03-01 00:00:00"} '
                 '{"company_id": "k6", "event_timestamp": "2026-03-01 00:00:00"}')
NOT_OBJECTS = '[1, 2]'


def _files(spark, rows):
    return spark.createDataFrame([(name, dt.datetime(2026, 3, 2), text) for name, text in rows], schemas.EVENT_FILES)


def test_layouts_rejections_and_timestamps(spark):
    files = _files(spark, [("a.json", GOOD_ARRAY), ("b.ndjson", GOOD_LINES), ("c.ndjson", TRUNCATED_LINES),
                           ("d.json", TRUNCATED_ARRAY), ("e.ndjson", ""), ("f.json", TRAILING_TEXT),
                           ("g.ndjson", TWO_ON_A_LINE), ("h.json", NOT_OBJECTS)])
    accepted = sorted(event_files.ingest_event_files(files).collect(), key=lambda r: (r.source_file, r.event_timestamp))
    assert [(r.source_file, r.company_id, r.event_timestamp, r.flow_id, r.session_id, r.event_month)
            for r in accepted] == [
        ("a.json", "k1", dt.datetime(2026, 1, 31, 22, 30, 0, 123456), "8", None, dt.date(2026, 1, 1)),
        ("a.json", "k1", dt.datetime(2026, 1, 31, 23, 30), "11", "s1", dt.date(2026, 1, 1)),
        ("b.ndjson", "k2", dt.datetime(2026, 3, 1), None, None, dt.date(2026, 3, 1)),
    ]
    rejected = sorted((r.file_name, r.record_no or 0, r.reason)
                      for r in event_files.quarantine_event_files(files).collect())
    assert rejected == [("a.json", 3, "bad_timestamp"), ("b.ndjson", 2, "bad_timestamp"),
                        ("b.ndjson", 3, "bad_timestamp"), ("b.ndjson", 4, "bad_timestamp"),
                        ("c.ndjson", 0, "malformed_json"), ("d.json", 0, "malformed_json"),
                        ("f.json", 0, "malformed_json"), ("g.ndjson", 0, "malformed_json"),
                        ("h.json", 0, "malformed_json")]


ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:?\d{2})$")
SPACED = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$")


def _python_timestamp(text):
    if not isinstance(text, str):
        return None
    try:
        m = ISO.match(text)
        if m:
            frac = (m.group(7) or ".")[1:7].ljust(6, "0")
            value = dt.datetime(*map(int, m.groups()[:6]), int(frac))
            zone = m.group(8).replace(":", "")
            if zone != "Z":
                sign = -1 if zone[0] == "-" else 1
                value -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[3:5]))
            return value
        m = SPACED.match(text)
        return dt.datetime(*map(int, m.groups())) if m else None
    except ValueError:
        return None


def _text(v):
    return None if v is None else str(v)


def _python_ingest(path):
    accepted, rejected = [], []
    for f in pq.read_table(path).to_pylist():
        content = f["content"]
        try:
            objs = json.loads(content) if content.lstrip().startswith("[") else \
                [json.loads(line) for line in content.split("\n") if line.strip()]
            ok = isinstance(objs, list) and all(isinstance(o, dict) for o in objs)
        except ValueError:
            ok = False
        if not ok:
            rejected.append((f["file_name"], None, "malformed_json"))
            continue
        for i, o in enumerate(objs, 1):
            value = _python_timestamp(o.get("event_timestamp"))
            if value is None:
                rejected.append((f["file_name"], i, "bad_timestamp"))
                continue
            accepted.append((_text(o.get("company_id")), value, _text(o.get("service_name")),
                             _text(o.get("event_name")), _text(o.get("flow_id")), _text(o.get("form_name")),
                             _text(o.get("session_id")), value.date().replace(day=1), f["file_name"]))
    return sorted(accepted, key=str), sorted(rejected, key=str)


def test_matches_python_parser_on_tables(spark, data_root):
    for sf in ("sf0.01", "odd"):
        folder = f"{data_root}/{sf}"
        files = tables.read_table(spark, folder, "event_files")
        accepted, rejected = _python_ingest(f"{folder}/event_files.parquet")
        assert sorted((tuple(r) for r in event_files.ingest_event_files(files).collect()), key=str) == accepted
        assert sorted((tuple(r) for r in event_files.quarantine_event_files(files).collect()), key=str) == rejected


def test_load_twice_appends_nothing(spark, data_root):
    folder = f"{data_root}/sf0.01"
    files = tables.read_table(spark, folder, "event_files")
    out = tempfile.mkdtemp(prefix="tallyspark-test-")
    event_files.load_event_files(files, f"{out}/events", f"{out}/quarantine")
    first = spark.read.parquet(f"{out}/events").count(), spark.read.parquet(f"{out}/quarantine").count()
    event_files.load_event_files(files, f"{out}/events", f"{out}/quarantine")
    second = spark.read.parquet(f"{out}/events").count(), spark.read.parquet(f"{out}/quarantine").count()
    assert first == second and first[0] == event_files.ingest_event_files(files).count()


def test_stopped_load_is_completed_without_repeats(spark, data_root, monkeypatch):
    """A load may stop before or after its events are written; the next one ends with the same tables."""
    files = tables.read_table(spark, f"{data_root}/sf0.001", "event_files")
    wanted = event_files.ingest_event_files(files).count(), event_files.quarantine_event_files(files).count()
    assert min(wanted) > 0
    append = event_files.stores.append
    for stop_at in (2, 3, 4, 5):
        out = tempfile.mkdtemp(prefix="tallyspark-test-")
        calls = []

        def stopping(*args, stop_at=stop_at, calls=calls, **options):
            calls.append(args)
            if len(calls) == stop_at:
                raise InterruptedError
            append(*args, **options)

        monkeypatch.setattr(event_files.stores, "append", stopping)
        with pytest.raises(InterruptedError):
            event_files.load_event_files(files, f"{out}/events", f"{out}/quarantine")
        monkeypatch.setattr(event_files.stores, "append", append)
        event_files.load_event_files(files, f"{out}/events", f"{out}/quarantine")
        assert (spark.read.parquet(f"{out}/events").count(), spark.read.parquet(f"{out}/quarantine").count()) == wanted


def test_file_stream_equals_batch_across_restart(spark, data_root):
    folder = f"{data_root}/sf0.01"
    files = tables.read_table(spark, folder, "event_files").orderBy("received_at").collect()
    src = tempfile.mkdtemp(prefix="tallyspark-test-")
    out = tempfile.mkdtemp(prefix="tallyspark-test-")
    half = len(files) // 2
    spark.createDataFrame(files[:half], schemas.EVENT_FILES).coalesce(1).write.mode("append").parquet(src)
    args = (spark, src, f"{out}/checkpoint", f"{out}/events", f"{out}/quarantine")
    file_stream.run_file_ingest(*args, max_files_per_trigger=1)
    spark.createDataFrame(files[half:], schemas.EVENT_FILES).coalesce(1).write.mode("append").parquet(src)
    file_stream.run_file_ingest(*args, max_files_per_trigger=1)
    file_stream.run_file_ingest(*args)
    streamed = spark.read.parquet(f"{out}/events").select(*event_files.INGESTED_COLUMNS)
    batch = event_files.ingest_event_files(tables.read_table(spark, folder, "event_files"))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_session_stream_counts_late_events(spark, data_root):
    folder = f"{data_root}/sf0.01"
    events = tables.scan_events(spark, folder)
    cut = events.agg(F.expr("percentile_approx(ingested_at, 0.5)").alias("t")).first().t
    src = tempfile.mkdtemp(prefix="tallyspark-test-")
    out = tempfile.mkdtemp(prefix="tallyspark-test-")
    events.where(F.col("ingested_at") <= cut).coalesce(1).write.mode("append").parquet(src)
    args = (spark, src, f"{out}/checkpoint", f"{out}/sessions")
    session_stream.run_monthly_sessions(*args)
    # the later half includes events far behind their month, and repeated rows
    events.where(F.col("ingested_at") > cut).unionByName(events.limit(50)).coalesce(1).write.mode("append").parquet(src)
    session_stream.run_monthly_sessions(*args)
    streamed = spark.read.parquet(f"{out}/sessions")
    batch = metering.usage_by_event(events)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_plan_and_company_documents_round_trip(spark, data_root):
    import os
    from tallyspark.sources import documents
    folder = f"{data_root}/sf0.01"
    out = tempfile.mkdtemp(prefix="tallyspark-test-")
    plans = tables.read_plans(spark, folder).orderBy("plan_idx")
    docs = [json.loads(r) for r in plans.drop("plan_idx").toJSON().collect()]
    with open(os.path.join(out, "plans.json"), "w", encoding="utf-8") as fh:
        json.dump(docs, fh, ensure_ascii=False, indent=2)
    back = documents.read_plan_documents(spark, os.path.join(out, "plans.json"))
    positions = {r.plan_idx: i for i, r in enumerate(plans.select("plan_idx").collect())}

    def rendered(df, renumber=False):
        rows = df.select("plan_idx", F.to_json(F.struct(*[c for c in df.columns if c != "plan_idx"])).alias("j"))
        return sorted((positions[r.plan_idx] if renumber else r.plan_idx, r.j) for r in rows.collect())

    assert rendered(back) == rendered(plans, renumber=True)
    companies = tables.read_companies(spark, folder)
    with open(os.path.join(out, "companies.json"), "w", encoding="utf-8") as fh:
        json.dump([json.loads(r) for r in companies.toJSON().collect()], fh, ensure_ascii=False, indent=2)
    again = documents.read_company_documents(spark, os.path.join(out, "companies.json"))

    def as_json(df):
        return sorted(r.j for r in df.select(F.to_json(F.struct(*df.columns)).alias("j")).collect())

    assert as_json(again) == as_json(companies)


def test_append_events_partitions_by_month(spark, golden_events):
    from tallyspark.sources import documents
    out = tempfile.mkdtemp(prefix="tallyspark-test-")
    documents.append_events(golden_events, f"{out}/events")
    stored = spark.read.parquet(f"{out}/events")
    assert stored.count() == golden_events.count()
    assert {r.event_month for r in stored.select("event_month").distinct().collect()} == {
        dt.date(2026, 1, 1), dt.date(2026, 2, 1), dt.date(2026, 3, 1)}


def test_reads_event_files_from_a_folder(spark):
    import os
    folder = tempfile.mkdtemp(prefix="tallyspark-test-")
    with open(os.path.join(folder, "a.json"), "w", encoding="utf-8") as fh:
        fh.write(GOOD_ARRAY)
    with open(os.path.join(folder, "b.ndjson"), "w", encoding="utf-8") as fh:
        fh.write(GOOD_LINES)
    with open(os.path.join(folder, "c.ndjson"), "w", encoding="utf-8") as fh:
        fh.write(TRUNCATED_LINES)
    files = event_files.read_event_files(spark, folder)
    assert files.count() == 3 and files.where("received_at IS NULL").count() == 0
    got = sorted((os.path.basename(r.source_file), r.event_timestamp)
                 for r in event_files.read_events_json(spark, folder).collect())
    assert got == [("a.json", dt.datetime(2026, 1, 31, 22, 30, 0, 123456)), ("a.json", dt.datetime(2026, 1, 31, 23, 30)),
                   ("b.ndjson", dt.datetime(2026, 3, 1))]
