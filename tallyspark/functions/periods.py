"""Calendar periods of UTC timestamps: month, quarter and year.

Event timestamps are zone-less values holding UTC, so ``to_date`` and
``trunc`` on them never consult the session time zone.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS = {"MONTH": "MM", "QUARTER": "quarter", "YEAR": "year"}


QUARTER_LABELS_SQL = """
SELECT company_id, event_timestamp, session_id,
       CAST(year(event_timestamp) AS INTEGER) AS year, CAST(month(event_timestamp) AS INTEGER) AS month,
       CAST(date_trunc('quarter', event_timestamp) AS DATE) AS period_start,
       strftime(event_timestamp, '%Y') || '-Q' || CAST(quarter(event_timestamp) AS VARCHAR) AS time_label
FROM usage_events
WHERE event_timestamp IS NOT NULL
"""


def normalize_unit(unit: str) -> str:
    """MONTH, QUARTER or YEAR in any letter case; anything else raises."""
    if not isinstance(unit, str) or unit.upper() not in UNITS:
        raise ValueError(f"unit must be MONTH, QUARTER or YEAR, got {unit!r}")
    return unit.upper()


def parse_date(value, name: str = "date") -> dt.date:
    """A 'YYYY-MM-DD' string or a date; anything else raises."""
    if isinstance(value, dt.datetime):
        raise ValueError(f"{name} must be a date, got a timestamp")
    if isinstance(value, dt.date):
        return value
    if not isinstance(value, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        raise ValueError(f"{name} must be 'YYYY-MM-DD', got {value!r}")
    try:
        return dt.date.fromisoformat(value)
    except ValueError as exc:
        raise ValueError(f"{name} must be 'YYYY-MM-DD', got {value!r}") from exc


def event_date(ts: Column | str = "event_timestamp") -> Column:
    """UTC calendar date of a zone-less UTC timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(col)


def month_start(ts: Column | str = "event_timestamp") -> Column:
    return F.trunc(event_date(ts), "MM")


def period_start(day: Column, unit: str) -> Column:
    """First day of the month, calendar quarter or year containing ``day``."""
    return F.trunc(day, UNITS[normalize_unit(unit)])


def time_label(start: Column, unit: str) -> Column:
    """'YYYY-MM', 'YYYY-Qn' or 'YYYY' for a period's first day."""
    unit = normalize_unit(unit)
    if unit == "MONTH":
        return F.format_string("%04d-%02d", F.year(start), F.month(start))
    if unit == "QUARTER":
        return F.format_string("%04d-Q%d", F.year(start), F.quarter(start))
    return F.format_string("%04d", F.year(start))


def is_period_start(day: dt.date, unit: str) -> bool:
    """Whether ``day`` is the first day of a month, calendar quarter or year."""
    unit = normalize_unit(unit)
    if day.day != 1:
        return False
    if unit == "QUARTER":
        return day.month in (1, 4, 7, 10)
    if unit == "YEAR":
        return day.month == 1
    return True


def next_period(day: dt.date, unit: str) -> dt.date:
    """First day of the period after the one starting on ``day``."""
    months = {"MONTH": 1, "QUARTER": 3, "YEAR": 12}[normalize_unit(unit)]
    total = day.year * 12 + (day.month - 1) + months
    return dt.date(total // 12, total % 12 + 1, 1)


def period_columns(df, unit: str = "MONTH", ts_col: str = "event_timestamp"):
    """Add year, month, period_start and time_label of ``ts_col``."""
    day = event_date(ts_col)
    start = period_start(day, unit)
    return (df.withColumn("year", F.year(day))
              .withColumn("month", F.month(day))
              .withColumn("period_start", start)
              .withColumn("time_label", time_label(start, unit)))
