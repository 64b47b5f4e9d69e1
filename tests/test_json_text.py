import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.json_text import allow_repeated_keys, array_elements, single_value
from tallyspark.functions.periods import parse_date
from tallyspark.operators import metering
from tests.conftest import event_rows


def test_only_one_whole_value_is_read(spark):
    texts = {'{"a": 1}': True, '{"a": 1}\n': True, '[{"a": 1}]': True, '[{"a": 1}]]': False, '[{"a": 1}]] junk': False,
             '{"a": 1}] junk': False, '{"a": 1}{"b": 2}': False, '{"a": 1}, {"b": 2}': False, "": False, '{"a": 1} junk}': False}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", single_value(F.col("text")).isNotNull().alias("ok"))
    assert {r.text: r.ok for r in rows.collect()} == texts


def test_week_dates_are_refused():
    assert parse_date("2025-01-31") == dt.date(2025, 1, 31)
    with pytest.raises(ValueError):
        parse_date("2025-W01-1")


def test_session_estimates_at_all_sizes(spark):
    template = event_rows(spark, [("c", "2026-01-05 00:00:00", "ocr", "send_create_session_request", None, None, "s")])
    sizes = {"a": 1, "b": 50, "c": 5000, "d": 300_000}
    events = None
    for company, n in sizes.items():
        some = (template.drop("session_id", "company_id").crossJoin(spark.range(n))
                .withColumn("company_id", F.lit(company)).withColumn("session_id", F.concat(F.lit("s"), "id")).select(template.columns))
        events = some if events is None else events.union(some)
    found = {r.company_id: r.sessions_estimate for r in metering.approx_session_counts(events).collect()}
    assert all(abs(found[c] - n) <= 0.05 * n for c, n in sizes.items())


def test_array_elements_end_where_the_text_ends(spark):
    good = {'[{"a":1},{"a":"x"}]': 2, " [ ] ": 0, '[{"a":1,"a":2}]\n': 1, "[[1],2]": 2}
    bad = ['[{"a":1}]]', '[{"a":1}]] junk', '[{"a":1},]', '[{"a":1}', '[{"a":1}][{"a":2}]', '[{"a":1} {"a":2}]', "[,]", ""]
    allow_repeated_keys(spark)
    texts = spark.createDataFrame([(t,) for t in [*good, *bad]], "t string")
    found = {r.t: r.n for r in texts.select("t", F.size(array_elements(F.col("t"))).alias("n")).collect()}
    assert found == good | {t: None for t in bad} or found == good | {t: -1 for t in bad}
