"""Physical plans: no Cartesian products or Python in the event path, pruned and pushed scans."""

import contextlib
import io

import pytest

from tallyspark import jobs

NEVER = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]

EVENT_JOBS = ["usage_by_event", "usage_weighted", "usage_by_service_set", "usage_per_service_month",
              "usage_per_service_period", "plan_billing_report", "price_volume", "price_marginal", "apply_minimum",
              "breakdown_actions", "breakdown_sessions", "billable_events", "active_contract", "match_rules",
              "usage_by_rule", "contract_transactions", "payment_table", "revenue_by_currency",
              "event_quality_report", "approx_session_counts", "uncovered_usage", "unpriced_usage",
              "dated_minimum_statement", "ingest_event_files", "validate_contracts"]


def formatted_plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", EVENT_JOBS)
def test_no_cartesian_or_python(spark, data_root, name):
    plan = formatted_plan(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
    assert not [op for op in NEVER if op in plan]


def _event_scans(plan):
    blocks = plan.split("\n\n")
    return [b for b in blocks if "Scan parquet" in b and "usage_events" in b]


def test_scan_reads_only_needed_columns(spark, data_root):
    scans = _event_scans(formatted_plan(jobs.usage_by_event(spark, f"{data_root}/sf0.01")))
    assert scans
    for scan in scans:
        schema = [line for line in scan.splitlines() if line.startswith("ReadSchema")][0]
        assert "ingested_at" not in schema and "flow_id" not in schema


def test_period_filter_reaches_the_scan(spark, data_root):
    scans = _event_scans(formatted_plan(jobs.filter_period(spark, f"{data_root}/sf0.01")))
    pushed = [line for scan in scans for line in scan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and all("event_timestamp" in line and "GreaterThanOrEqual" in line for line in pushed)


def test_report_scans_the_log_a_bounded_number_of_times(spark, data_root):
    plan = formatted_plan(jobs.plan_billing_report(spark, f"{data_root}/sf0.01"))
    # one scan for every non-custom meter; custom SQL meters read it once more
    assert 1 <= len(_event_scans(plan)) <= 2


def test_month_partitions_are_pruned(spark, golden_events):
    import tempfile
    from tallyspark.operators import filters
    from tallyspark.sources import documents
    target = tempfile.mkdtemp(prefix="tallyspark-test-") + "/events"
    documents.append_events(golden_events, target)
    stored = spark.read.parquet(target)
    plan = formatted_plan(filters.filter_period(stored, "MONTH", "2026-02-01"))
    partition_filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert partition_filters and "event_month" in partition_filters[0]
    assert filters.filter_period(stored, "MONTH", "2026-02-01").count() == 4
