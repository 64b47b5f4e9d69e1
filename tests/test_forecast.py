"""Usage forecasts against a fit with numpy, and their quality on the given tables."""

import calendar
import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pytest

from tallyspark import jobs
from tallyspark.plans import forecast

SCHEMA = "company_id string, month date, usage decimal(18,4)"
LAST = "2026-06-01"


def month(back):
    """The month that lies ``back`` months before June 2026."""
    n = 2026 * 12 + 5 - back
    return dt.date(n // 12, n % 12 + 1, 1)


def days(m):
    return calendar.monthrange(m.year, m.month)[1]


def usage_rows(series):
    """Rows from {company: {months back: usage}}."""
    return [(c, month(back), Decimal(str(n))) for c, known in series.items() for back, n in known.items()]


def run(spark, series, last=LAST):
    df = spark.createDataFrame(usage_rows(series), SCHEMA)
    return {(r.company_id, r.month): r for r in forecast.forecast_usage(df, last).collect()}


SERIES = {
    "steady": {back: 100 - 2 * back for back in range(20)},
    "new": {0: 8, 1: 6.5, 4: 2},
    "started in the backtest": {2: 5},
    "left": {back: 9 for back in range(12, 20)},
    "after the last month": {-1: 50},
    "rare": {11: 1, 300: 2},
}


def expected(series, company, shift, step):
    """The same prediction by a fit over all customers' daily totals."""
    def per_day(c, position):  # position 0 is the oldest month of the history
        back = shift + 11 - position
        return series[c].get(back, 0) / days(month(back))
    line = np.polyfit(range(12), [sum(per_day(c, p) for c in series) for p in range(12)], 1)
    known = [back for back in series[company] if back >= shift]
    if not known:
        return 0.0
    months = min(max(max(known) - shift + 1, 6), 12)
    daily = sum(per_day(company, p) for p in range(12)) / months
    trend = max(np.polyval(line, 11 + step), 0) / np.polyval(line, 11 - (months - 1) / 2)
    return daily * trend * days(month(shift - step))


def test_predictions_follow_the_common_trend(spark):
    got = run(spark, SERIES)
    assert {c for c, _ in got} == {"steady", "new", "started in the backtest", "rare"}
    assert len(got) == 4 * 6
    for (company, when), row in got.items():
        back = next(b for b in range(-3, 3) if month(b) == when)
        shift = 3 if back >= 0 else 0
        assert row.kind == ("backtest" if shift else "forecast")
        assert row.predicted == pytest.approx(expected(SERIES, company, shift, shift - back), rel=1e-6), (company, when)
        assert row.actual == (Decimal(str(SERIES[company].get(back, 0))) if shift else None)


def test_backtest_does_not_see_the_months_it_predicts(spark):
    changed = {c: {back: n * 7 + 1 if back < 3 else n for back, n in known.items()} for c, known in SERIES.items()}
    before, after = run(spark, SERIES), run(spark, changed)
    assert before.keys() == after.keys()
    for key, row in before.items():
        if row.kind == "backtest":
            assert row.predicted == after[key].predicted
    assert after["steady", month(-1)].predicted > before["steady", month(-1)].predicted


def test_falling_usage_is_never_predicted_below_zero(spark):
    got = run(spark, {"c": {back: 1 + 40 * max(back - 8, 0) for back in range(15)}})
    assert len(got) == 6 and all(r.predicted >= 0 for r in got.values())


def test_no_usage_gives_no_rows(spark):
    assert forecast.forecast_usage(spark.createDataFrame([], SCHEMA), LAST).count() == 0


@pytest.mark.parametrize("last", [LAST, "2026-02-01"])
def test_backtest_beats_repeating_the_last_known_month(spark, data_root, last):
    folder = os.path.join(data_root, "sf0.01")
    usage = {(r.company_id, r.period_start): float(r.transaction_count)
             for r in jobs.plan_billing_report(spark, folder, unit="MONTH").collect()}
    rows = [r for r in jobs.forecast_usage(spark, folder, last).collect() if r.kind == "backtest"]
    first = min(r.month for r in rows)
    before = (first - dt.timedelta(days=1)).replace(day=1)
    assert all(float(r.actual) == usage.get((r.company_id, r.month), 0) for r in rows)
    error = sum(abs(float(r.actual) - r.predicted) for r in rows)
    repeated = sum(abs(float(r.actual) - usage.get((r.company_id, before), 0)) for r in rows)
    assert error <= 0.95 * repeated
