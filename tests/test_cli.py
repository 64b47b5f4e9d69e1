"""The command-line entry point runs a job and writes its result."""

import tempfile

import pytest

from tallyspark import jobs
from tallyspark.__main__ import job_names, main


def test_cli_writes_a_job_result(spark, data_root):
    assert "plan_billing_report" in job_names() and "busiest_company" not in job_names()
    out = tempfile.mkdtemp(prefix="tallyspark-test-") + "/usage"
    assert main(["usage_by_event", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["company_id", "month", "sessions"]


def test_cli_reports_one_company_by_month(spark, data_root):
    folder = f"{data_root}/sf0.001"
    company = spark.read.parquet(f"{folder}/billing_plans.parquet").where("bqCompanyId <> ''").first().bqCompanyId
    out = tempfile.mkdtemp(prefix="tallyspark-test-") + "/report"
    assert main(["plan_billing_report", folder, "--unit", "MONTH", "--company-id", company, "--out", out]) == 0
    rows = spark.read.parquet(out)
    assert {r.company_id for r in rows.collect()} <= {company}
    with pytest.raises(SystemExit):
        main(["usage_by_event", folder, "--unit", "MONTH"])


def test_billing_by_changed_terms(spark, data_root):
    folder = f"{data_root}/sf0.001"
    jobs.apply_term_changes(spark, folder)
    given, changed = (jobs.plan_billing_report(spark, folder, changed_terms=on) for on in (False, True))
    assert changed.columns == given.columns and changed.exceptAll(given).count() > 0
    assert jobs.payment_table(spark, folder, changed_terms=True).columns == jobs.payment_table(spark, folder).columns
    assert jobs.payment_table(spark, folder, changed_terms=True).count() > 0
