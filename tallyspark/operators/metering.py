"""Metering: exact distinct-session counts per company, month and meter.

Counts are billed, so they are exact.  Every distinct count is a single
``count_distinct`` over ``session_id``: Spark's plan for it shuffles first on
(group keys, session_id), which spreads a company holding a large share of
all events over every partition, and then combines small partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.functions import periods
from tallyspark.operators.joins import checked_broadcast
from tallyspark.operators.plan_terms import DEFAULT_EVENT, governing_plans, non_empty, plan_meters

SESSIONS_BY_EVENT_SQL = """
SELECT company_id,
       CAST(date_trunc('month', event_timestamp) AS DATE) AS month,
       COUNT(DISTINCT CASE WHEN event_name = 'send_create_session_request' THEN session_id END) AS sessions
FROM usage_events
WHERE company_id IS NOT NULL AND company_id <> '' AND event_timestamp IS NOT NULL
GROUP BY 1, 2
HAVING COUNT(DISTINCT CASE WHEN event_name = 'send_create_session_request' THEN session_id END) > 0
"""


QUARTERLY_SESSION_ROLLUP_SQL = """
WITH monthly AS (
  SELECT company_id, CAST(date_trunc('month', event_timestamp) AS DATE) AS month,
         COUNT(DISTINCT session_id) AS sessions
  FROM usage_events
  WHERE company_id IS NOT NULL AND company_id <> '' AND event_timestamp IS NOT NULL AND event_name = 'send_create_session_request'
  GROUP BY 1, 2 HAVING COUNT(DISTINCT session_id) > 0
)
SELECT company_id, CAST(date_trunc('quarter', month) AS DATE) AS period_start,
       strftime(month, '%Y') || '-Q' || CAST(quarter(month) AS VARCHAR) AS time_label,
       CAST(SUM(sessions) AS BIGINT) AS transaction_count
FROM monthly GROUP BY 1, 2, 3
"""

QUARTERLY_ACTIVE_DAYS_SQL = """
SELECT company_id, CAST(date_trunc('quarter', event_timestamp) AS DATE) AS period_start,
       COUNT(DISTINCT CAST(event_timestamp AS DATE)) AS active_days
FROM usage_events
WHERE company_id IS NOT NULL AND company_id <> '' AND event_timestamp IS NOT NULL AND event_name = 'send_create_session_request'
GROUP BY 1, 2
"""

QUARTERLY_ACTIVE_SPAN_SQL = """
SELECT company_id, CAST(date_trunc('quarter', event_timestamp) AS DATE) AS period_start,
       CAST(date_diff('day', MIN(CAST(event_timestamp AS DATE)), MAX(CAST(event_timestamp AS DATE))) + 1 AS INTEGER)
         AS span_days
FROM usage_events
WHERE company_id IS NOT NULL AND company_id <> '' AND event_timestamp IS NOT NULL AND event_name = 'send_create_session_request'
GROUP BY 1, 2
"""


def valid_events(events: DataFrame) -> DataFrame:
    """Events that can be billed: a non-empty company and a timestamp."""
    return events.where(non_empty(F.col("company_id")) & F.col("event_timestamp").isNotNull())


def usage_by_event(events: DataFrame, event_name: str = DEFAULT_EVENT, keep_idle: bool = False) -> DataFrame:
    """Distinct non-NULL sessions per company and UTC month having ``event_name``.

    With ``keep_idle`` every company-month with any event appears (0 where no
    session counts); otherwise only months with at least one session.
    """
    ev = valid_events(events).select("company_id", periods.month_start().alias("month"),
                                     "event_name", "session_id")
    if keep_idle:
        counted = F.when(F.col("event_name") == F.lit(event_name), F.col("session_id"))
        return ev.groupBy("company_id", "month").agg(F.count_distinct(counted).alias("sessions"))
    out = (ev.where(F.col("event_name") == F.lit(event_name))
             .groupBy("company_id", "month")
             .agg(F.count_distinct("session_id").alias("sessions")))
    return out.where(F.col("sessions") > 0)


def event_days(events: DataFrame, unit: str, event_name: str) -> DataFrame:
    """Valid events named ``event_name`` with their UTC day and period start."""
    unit = periods.normalize_unit(unit)
    day = periods.event_date()
    return (valid_events(events).where(F.col("event_name") == F.lit(event_name))
            .select("company_id", periods.period_start(day, unit).alias("period_start"), day.alias("day")))


def active_days_distinct(events: DataFrame, unit: str = "MONTH", event_name: str = DEFAULT_EVENT) -> DataFrame:
    """Number of distinct UTC days with ``event_name`` per company and period."""
    return (event_days(events, unit, event_name).groupBy("company_id", "period_start")
            .agg(F.count_distinct("day").alias("active_days")))


def active_days_span(events: DataFrame, unit: str = "MONTH", event_name: str = DEFAULT_EVENT) -> DataFrame:
    """Last minus first UTC day with ``event_name``, plus one, per company and period."""
    return (event_days(events, unit, event_name).groupBy("company_id", "period_start")
            .agg((F.datediff(F.max("day"), F.min("day")) + 1).cast("int").alias("span_days")))


def rollup_periods(monthly: DataFrame, unit: str = "MONTH", value_col: str = "sessions",
                   out_col: str = "transaction_count") -> DataFrame:
    """Sum monthly counts to the period; a session active in two months counts twice."""
    unit = periods.normalize_unit(unit)
    start = periods.period_start(F.col("month"), unit)
    return (monthly.groupBy("company_id", start.alias("period_start"))
            .agg(F.sum(value_col).alias(out_col))
            .withColumn("time_label", periods.time_label(F.col("period_start"), unit))
            .select("company_id", "period_start", "time_label", out_col))


def approx_session_counts(events: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct sessions per company and month, for dashboards only.

    One HyperLogLog sketch of 2**``precision`` registers per group, filled in
    one pass and combined before the shuffle.  Its standard error is about 0.8%;
    small groups come out exact.
    """
    ev = valid_events(events).where(F.col("session_id").isNotNull())
    sketch = F.hll_sketch_agg("session_id", precision)
    return (ev.groupBy("company_id", periods.month_start().alias("month"))
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("sessions_estimate")))


# ---------------------------------------------------------------------------
# Meter kernel: events joined to per-company meter arrays.
# ---------------------------------------------------------------------------

def default_meters() -> F.Column:
    """The meter of a company without a plan: sessions with the default event."""
    return F.array(F.struct(F.lit("event").alias("kind"), F.lit(DEFAULT_EVENT).alias("match_value"),
                            F.lit(1).cast(schemas.QUANTITY).alias("weight")))


def with_row(array_col: F.Column, *cols: str) -> F.Column:
    """Each element of ``array_col`` paired with the row's own ``cols``: array<struct<m, e>>.

    Lambdas over the result need no outer column.  Spark may infer a filter
    from a predicate over an array and push it to the side of a join that
    holds the array; a lambda that refers to the other side's columns would
    then fail, so matching runs on these pairs instead.
    """
    row = F.struct(*[F.col(c) for c in cols])
    return F.zip_with(array_col, F.array_repeat(row, F.size(array_col)),
                      lambda m, e: F.struct(m.alias("m"), e.alias("e")))


def meter_matches_row(pair) -> F.Column:
    """Whether a (meter entry, event values) pair from ``with_row`` matches."""
    m, e = pair["m"], pair["e"]
    return (F.when(m["kind"] == "event", m["match_value"] == e["event_name"])
             .when(m["kind"].isin("service", "priced_service"), m["match_value"] == e["service_name"])
             .otherwise(F.lit(False)))


def matching_meters(meters: F.Column) -> F.Column:
    """The meter entries of ``meters`` that the current event row matches."""
    pairs = with_row(meters, "event_name", "service_name")
    return F.transform(F.filter(pairs, meter_matches_row), lambda p: p["m"])


def metered_events(events: DataFrame, company_meters: DataFrame, include_unmetered: bool = False,
                   keep: tuple[str, ...] = (), bound_by: DataFrame | None = None) -> DataFrame:
    """Valid events paired with each meter entry of their company that they match.

    ``company_meters`` holds one row per company with an array ``meters`` of
    (kind, match_value, weight).  The join is on company only; matching runs
    inside the row, so a company's many events never fan out over its meter
    rows.  With ``include_unmetered`` companies absent from ``company_meters``
    are metered by the default event.
    """
    extra = [c for c in keep if c not in ("event_name", "service_name")]
    ev = valid_events(events).select("company_id", periods.month_start().alias("month"),
                                     periods.event_date().alias("day"), "event_name", "service_name", "session_id",
                                     *extra)
    cm = checked_broadcast(company_meters.select("company_id", "meters"), bound_by=bound_by)
    joined = ev.join(cm, "company_id", "left" if include_unmetered else "inner")
    meters = F.coalesce(F.col("meters"), default_meters()) if include_unmetered else F.col("meters")
    # One row per (event, meter entry of its company), then an equality filter on plain columns: the
    # filter refers to the generated entry, so it stays above the explode and inside generated code.
    extra_cols = [c for c in ("event_name", "service_name") if c not in keep]
    exploded = joined.select("company_id", "month", "day", "session_id", *keep, *extra_cols,
                             F.explode_outer(meters).alias("m"))
    m = F.col("m")
    match = (F.when(m["kind"] == "event", m["match_value"] == F.col("event_name"))
              .when(m["kind"].isin("service", "priced_service"), m["match_value"] == F.col("service_name"))
              .otherwise(F.lit(False)))
    return exploded.where(F.coalesce(match, F.lit(False))).select(
        "company_id", "month", "day", "session_id", *keep, "m")


def meter_monthly(events: DataFrame, company_meters: DataFrame, include_unmetered: bool = False,
                  bound_by: DataFrame | None = None) -> DataFrame:
    """Per company, month and meter entry: distinct sessions and first/last active day.

    Columns: company_id, month, kind, match_value, weight, sessions, first_day, last_day.
    Events with a NULL session mark active days but are never counted.
    """
    me = metered_events(events, company_meters, include_unmetered, bound_by=bound_by)
    return (me.groupBy("company_id", "month", F.col("m.kind").alias("kind"),
                       F.col("m.match_value").alias("match_value"), F.col("m.weight").alias("weight"))
            .agg(F.count_distinct("session_id").alias("sessions"),
                 F.min("day").alias("first_day"), F.max("day").alias("last_day")))


def _plan_arrays(plans: DataFrame) -> DataFrame:
    gp = governing_plans(plans)
    return gp.select("company_id", "plan_idx", "billing_rules")


def weighted_meters(plans: DataFrame) -> DataFrame:
    """Plans that weight event names: weighted_actions when non-empty, else weighted_events."""
    from tallyspark.operators.plan_terms import summed_weights
    br = F.col("billing_rules")
    wa, we = br["weighted_actions"], br["weighted_events"]
    meters = (F.when(F.coalesce(F.size(wa), F.lit(0)) > 0, summed_weights(wa, "event_name", "weight"))
               .when(we.isNotNull(), summed_weights(F.map_entries(we), "key", "value")))
    return _plan_arrays(plans).select("company_id", meters.alias("meters")).where(F.col("meters").isNotNull())


def service_set_meters(plans: DataFrame) -> DataFrame:
    """Plans that bill a non-empty list of services; a repeated service counts once."""
    snf = F.col("billing_rules.service_name_filters")
    meters = F.transform(F.array_distinct(snf), lambda s: F.struct(
        F.lit("service").alias("kind"), s.alias("match_value"), F.lit(1).cast(schemas.QUANTITY).alias("weight")))
    return (_plan_arrays(plans).where(F.coalesce(F.size(snf), F.lit(0)) > 0)
            .select("company_id", meters.alias("meters")))


def service_price_meters(plans: DataFrame) -> DataFrame:
    """Plans with a non-empty service price list: one meter entry per priced service."""
    sp = F.col("billing_rules.service_pricing")
    meters = F.transform(F.map_keys(sp), lambda s: F.struct(
        F.lit("service").alias("kind"), s.alias("match_value"), F.lit(1).cast(schemas.QUANTITY).alias("weight")))
    return (_plan_arrays(plans).where(F.coalesce(F.size(sp), F.lit(0)) > 0)
            .select("company_id", meters.alias("meters"), sp.alias("service_pricing")))


def usage_weighted(events: DataFrame, plans: DataFrame) -> DataFrame:
    """Monthly Σ weight × distinct sessions per listed event name."""
    mm = meter_monthly(events, weighted_meters(plans)).where(F.col("sessions") > 0)
    return (mm.groupBy("company_id", "month")
            .agg(F.sum(F.col("weight") * F.col("sessions")).cast(schemas.QUANTITY).alias("usage")))


def usage_by_service_set(events: DataFrame, plans: DataFrame) -> DataFrame:
    """Monthly Σ over listed services of distinct sessions using that service."""
    mm = meter_monthly(events, service_set_meters(plans))
    out = mm.groupBy("company_id", "month").agg(F.sum("sessions").alias("usage"))
    return out.where(F.col("usage") > 0)


def usage_per_service_month(events: DataFrame, plans: DataFrame, unit: str = "MONTH") -> DataFrame:
    """Per period and priced service: the sum of monthly distinct session counts."""
    unit = periods.normalize_unit(unit)
    mm = meter_monthly(events, service_price_meters(plans))
    out = (mm.groupBy("company_id", periods.period_start(F.col("month"), unit).alias("period_start"),
                      F.col("match_value").alias("service_name"))
             .agg(F.sum("sessions").alias("service_count")))
    return out.where(F.col("service_count") > 0)


def usage_per_service_period(events: DataFrame, plans: DataFrame, unit: str = "MONTH") -> DataFrame:
    """Per period and priced service: distinct sessions over the whole period, with the
    company-period's active-day span across all priced services."""
    unit = periods.normalize_unit(unit)
    me = metered_events(events, service_price_meters(plans)).select(
        "company_id", periods.period_start(F.col("month"), unit).alias("period_start"), "day", "session_id",
        F.col("m.match_value").alias("service_name"))
    counts = (me.groupBy("company_id", "period_start", "service_name")
              .agg(F.count_distinct("session_id").alias("service_count"),
                   F.min("day").alias("first_day"), F.max("day").alias("last_day")))
    # the span over all priced services, computed on the small aggregated rows
    period = Window.partitionBy("company_id", "period_start")
    span = (F.datediff(F.max("last_day").over(period), F.min("first_day").over(period)) + 1).cast("int")
    return (counts.withColumn("span_days", span).where(F.col("service_count") > 0)
            .select("company_id", "period_start", "service_name", "service_count", "span_days"))


# ---------------------------------------------------------------------------
# Custom meters: a plan's own aggregate and filter, stored as Spark SQL text.
# ---------------------------------------------------------------------------

def has_custom_sql(rules: F.Column | None = None) -> F.Column:
    br = rules if rules is not None else F.col("billing_rules")
    return (F.coalesce(F.length(br["action_expression"]), F.lit(0)) > 0) | \
        (F.coalesce(F.length(br["additional_filters"]), F.lit(0)) > 0)


def sql_meters(governing: DataFrame) -> DataFrame:
    """(company_id, custom_aggregate, custom_filter) of governing plans carrying SQL text.

    The filter is ``additional_filters`` without its leading 'AND' (NULL: every
    event); the aggregate defaults to distinct sessions of the default event.
    """
    br = F.col("billing_rules")
    stripped = F.trim(F.regexp_replace(F.coalesce(br["additional_filters"], F.lit("")), r"(?i)^\s*AND\s+", ""))
    return governing.where(has_custom_sql()).select(
        "company_id",
        F.coalesce(F.nullif(br["action_expression"], F.lit("")),
                   F.lit(f"COUNT(DISTINCT CASE WHEN event_name = '{DEFAULT_EVENT}' THEN session_id END)"))
        .alias("custom_aggregate"),
        F.nullif(stripped, F.lit("")).alias("custom_filter"))


def custom_sql_texts(plans: DataFrame, by_precedence: bool = False) -> list[dict]:
    """The distinct (aggregate, filter) SQL texts of plans that carry their own SQL.

    Read straight from the plans carrying SQL text (a superset of the
    governing ones), so finding them takes no shuffle; only these texts reach
    the driver.
    """
    from tallyspark.operators.plan_terms import CUSTOM_AGGREGATE_SQL, CUSTOM_FILTER_SQL, METER_SOURCE_SQL
    candidates = plans.where(has_custom_sql()).withColumn("meter_source", F.expr(METER_SOURCE_SQL))
    if by_precedence:
        candidates = candidates.where(F.col("meter_source") == "custom")
    else:
        candidates = candidates.withColumn("meter_source", F.lit("custom"))
    rows = candidates.select(F.expr(CUSTOM_AGGREGATE_SQL).alias("a"), F.expr(CUSTOM_FILTER_SQL).alias("f")).distinct().collect()
    return [{"custom_aggregate": a, "custom_filter": f} for a, f in sorted({(r.a, r.f) for r in rows}, key=str)]


def custom_meters(plans: DataFrame, by_precedence: bool = False) -> DataFrame:
    """Companies whose plan carries its own SQL: (company_id, custom_aggregate, custom_filter).

    With ``by_precedence`` only plans whose meter source resolves to 'custom'
    are kept; otherwise every governing plan with SQL text.
    """
    if by_precedence:
        pm = plan_meters(plans).where(F.col("meter_source") == "custom")
        return pm.select("company_id", "custom_aggregate", "custom_filter")
    return sql_meters(governing_plans(plans))


def custom_scope(events: DataFrame, meters: DataFrame, pairs: list[dict],
                 bound_by: DataFrame | None = None) -> DataFrame:
    """Events of companies with custom SQL meters, with their aggregate and filter texts.

    With more than one distinct SQL text the subset is checkpointed once, so
    the one-branch-per-text evaluation reads the log once instead of once
    per text.
    """
    sub = events.join(checked_broadcast(meters, bound_by=bound_by), "company_id")
    if len(pairs) > 1:
        from tallyspark.session import checkpointed
        sub = checkpointed(sub)
    return sub


def custom_branches(sub: DataFrame, pairs: list[dict]):
    """(pair, rows of ``sub`` under that pair's companies that satisfy its filter), per pair."""
    for pair in pairs:
        branch = sub.where((F.col("custom_aggregate") == F.lit(pair["custom_aggregate"]))
                           & F.col("custom_filter").eqNullSafe(F.lit(pair["custom_filter"])))
        if pair["custom_filter"]:
            branch = branch.where(F.coalesce(F.expr(pair["custom_filter"]), F.lit(False)))
        yield pair, branch


def custom_monthly(events: DataFrame, meters: DataFrame, pairs: list[dict] | None = None,
                   bound_by: DataFrame | None = None) -> DataFrame:
    """Evaluate each company's stored aggregate over its filtered monthly events.

    Only the distinct SQL texts reach the driver (to build one branch per
    distinct (aggregate, filter) pair); event rows never do.
    Columns: company_id, month, usage, first_day, last_day.
    """
    if pairs is None:
        found = meters.select("custom_aggregate", "custom_filter").distinct().collect()
        pairs = [{"custom_aggregate": a, "custom_filter": f}
                 for a, f in sorted({(r["custom_aggregate"], r["custom_filter"]) for r in found}, key=str)]
    spark = events.sparkSession
    if not pairs:
        return spark.createDataFrame(
            [], "company_id string, month date, usage decimal(18,4), first_day date, last_day date")
    ev = events.where(F.col("company_id").isNotNull() & F.col("event_timestamp").isNotNull())
    sub = custom_scope(ev, meters, pairs, bound_by).withColumn("month", periods.month_start()).withColumn(
        "day", periods.event_date())
    out = None
    for pair, branch in custom_branches(sub, pairs):
        part = branch.groupBy("company_id", "month").agg(
            F.expr(pair["custom_aggregate"]).cast(schemas.QUANTITY).alias("usage"),
            F.min("day").alias("first_day"), F.max("day").alias("last_day"))
        out = part if out is None else out.unionByName(part)
    return out


def usage_custom_expr(events: DataFrame, plans: DataFrame) -> DataFrame:
    """Monthly usage of plans that define their own aggregate and filter in SQL."""
    return custom_monthly(events, custom_meters(plans), custom_sql_texts(plans),
                          bound_by=governing_plans(plans)).select("company_id", "month", "usage")
