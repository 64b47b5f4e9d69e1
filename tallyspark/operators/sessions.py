"""Views of single verification sessions: completed checks, and the sessions behind a bill."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.functions import periods
from tallyspark.operators.contracts import classify_events, rule_events
from tallyspark.operators.plan_terms import non_empty

COMPONENTS = ("ocr", "liveness", "stt")
SECONDS = "decimal(24,6)"

SESSION_COMPLETION_SQL = """
WITH checks AS (
  SELECT e.company_id, e.session_id, e.event_timestamp AS moment, split_part(t.billable_event, '_', 1) AS component,
         t.billable_event LIKE '%started' AS is_start
  FROM usage_events e JOIN event_taxonomy t ON t.raw_event_name = e.event_name
  WHERE t.billable_event IN ('ocr_started', 'ocr_ended', 'liveness_started', 'liveness_ended', 'stt_started', 'stt_ended')
    AND e.company_id <> '' AND e.event_timestamp IS NOT NULL AND e.session_id IS NOT NULL
), starts AS (
  SELECT company_id, session_id, component, min(moment) AS start FROM checks WHERE is_start GROUP BY ALL
), runs AS (
  SELECT s.company_id, s.component, s.session_id, s.start, min(c.moment) AS finish
  FROM starts s LEFT JOIN checks c ON c.company_id = s.company_id AND c.session_id = s.session_id
   AND c.component = s.component AND NOT c.is_start AND c.moment >= s.start
  GROUP BY ALL
)
SELECT company_id, component, CAST(date_trunc('month', start) AS DATE) AS month, count(*) AS started,
       count(finish) AS completed, count(finish) / count(*) AS completion_rate,
       median(date_diff('microsecond', start, finish)) / 1e6 AS median_seconds
FROM runs GROUP BY ALL
"""


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The exact median of a decimal column per group, as ``median``; NULL values are ignored.

    Equal values are counted first.  The counts per whole number tell in which
    whole numbers the middle values lie, and only there the values themselves are
    ordered.  So no group is sorted in one place, however many rows it has.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("whole", F.floor("value"))
    group = Window.partitionBy(*keys)
    below = group.orderBy("whole").rowsBetween(Window.unboundedPreceding, -1)
    wholes = counts.groupBy(*keys, "whole").agg(F.sum("n").alias("n"))
    wholes = wholes.select(*keys, "whole", F.coalesce(F.sum("n").over(below), F.lit(0)).alias("before"),
                           F.col("n").alias("inside"), F.sum("n").over(group).alias("total"))
    first, second = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")  # the same place for an odd number
    middle = wholes.where((F.col("before") < second) & (F.col("before") + F.col("inside") >= first))
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"m.{k}")) for k in [*keys, "whole"]]
    near = counts.alias("c").join(middle.alias("m"), same).select("c.*", "m.before", "m.total")
    until = Window.partitionBy(*keys, "whole").orderBy("value")
    near = near.withColumn("last", F.col("before") + F.sum("n").over(until))
    holds = [(F.col("last") >= place) & (F.col("last") - F.col("n") < place) for place in (first, second)]
    return near.groupBy(*keys).agg(((F.max(F.when(holds[0], F.col("value"))) + F.max(F.when(holds[1], F.col("value"))))
                                    .cast("double") / 2).alias("median"))


def session_completion(events: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per company, component and month: sessions started and completed, and their median length in seconds.

    A session counts in the month of its first start.  It is complete with the
    first end at or after that start, in whatever month.
    """
    names = [f"{c}_{step}" for c in COMPONENTS for step in ("started", "ended")]
    checks = classify_events(events, taxonomy).where(
        F.col("billable_event").isin(names) & non_empty(F.col("company_id")) & F.col("event_timestamp").isNotNull()
        & F.col("session_id").isNotNull())
    session = ["company_id", "component", "session_id"]
    times = checks.select("company_id", F.substring_index("billable_event", "_", 1).alias("component"), "session_id",
                          F.col("billable_event").endswith("_started").alias("starts"), F.col("event_timestamp").alias("at")).distinct()
    begun = times.withColumn("start", F.min(F.when(F.col("starts"), F.col("at"))).over(Window.partitionBy(*session)))
    runs = (begun.where("start IS NOT NULL").groupBy(*session, "start")
            .agg(F.min(F.when(~F.col("starts") & (F.col("at") >= F.col("start")), F.col("at"))).alias("finish")))
    seconds = (F.col("finish") - F.col("start")).cast("interval second").cast(SECONDS)
    runs = runs.select("company_id", "component", periods.month_start("start").alias("month"), seconds.alias("seconds"))
    keys = ["company_id", "component", "month"]
    counts = runs.groupBy(*keys).agg(F.count(F.lit(1)).alias("started"), F.count("seconds").alias("completed"))
    return counts.join(exact_medians(runs, keys, "seconds"), keys, "left").select(
        *keys, "started", "completed", (F.col("completed") / F.col("started")).alias("completion_rate"),
        F.col("median").alias("median_seconds"))


def invoice_sessions(events: DataFrame, companies: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """The sessions behind every invoiced count, with their first and last matching event and the number of events.

    Stored rows that differ in nothing but their arrival are one event.  A session
    has a row for every rule and month it is billed under.
    """
    matched = rule_events(events, companies, taxonomy).where(F.col("rule_idx").isNotNull() & F.col("session_id").isNotNull())
    event = [c for c in schemas.EVENT_COLUMNS if c != "ingested_at"]
    keys = ["company_id", "contract_idx", "month", "rule_idx", "session_id"]
    return (matched.groupBy(*dict.fromkeys([*keys, *event])).agg(F.lit(1).alias("one")).groupBy(*keys)
            .agg(F.min("event_timestamp").alias("first_event_at"), F.max("event_timestamp").alias("last_event_at"),
                 F.count(F.lit(1)).alias("events")))
