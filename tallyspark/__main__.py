"""Run one job from the command line.

    python -m tallyspark JOB TABLES_DIR [--out PATH] [--master URL] [--show N] [choices]

JOB is any job of ``tallyspark.jobs`` (for example plan_billing_report).
With --out the result is written there as Parquet; otherwise its first rows
are printed.  Choices are a job's own parameters, for example a monthly report
of one company: --unit MONTH --company-id ID --date-from 2025-01-01.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tallyspark import jobs
from tallyspark.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, value in vars(jobs).items()
                  if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == jobs.__name__
                  and name != "busiest_company")


CHOICES = {"unit": "MONTH, QUARTER or YEAR", "company_id": "one company only", "service": "one service only",
           "date_from": "first day", "date_to": "last day", "period": "first day of the period",
           "month": "first day of the month to close", "since": "time after which events count as late"}


def chosen(job, args: argparse.Namespace) -> dict:
    """The choices given, as arguments of ``job``; ValueError for one that it does not take."""
    given = {name: getattr(args, name) for name in [*CHOICES, "changed_terms"] if getattr(args, name)}
    taken = inspect.signature(job).parameters
    if "choices" in taken:
        taken = inspect.signature(jobs.plan_billing_report).parameters
    unknown = [name for name in given if name not in taken]
    if unknown:
        raise ValueError(f"{job.__name__} takes no {', '.join(unknown)}")
    return given


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tallyspark", description="Run one billing job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--checkpoint-dir", help="shared folder for stored results, if the session names none")
    for name, meaning in CHOICES.items():
        parser.add_argument(f"--{name.replace('_', '-')}", help=meaning)
    parser.add_argument("--changed-terms", action="store_true", help="bill by the stored results of apply_term_changes")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    try:
        choices = chosen(job, args)
    except ValueError as error:
        parser.error(str(error))
    spark = build_session(args.master, extra={"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None)
    result = job(spark, args.tables_dir, **choices)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
