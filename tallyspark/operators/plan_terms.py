"""Plan documents: the governing plan per metered company and what it counts.

A company is metered when a plan names it in ``bqCompanyId`` (non-empty); when
several plans name the same id, the first listed (lowest ``plan_idx``) wins.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.operators.joins import checked_broadcast

DEFAULT_EVENT = "send_create_session_request"

METER_ENTRY = "struct<kind:string,match_value:string,weight:decimal(18,4)>"


ATTACHED_PLANS_SQL = """
WITH companies AS (
  SELECT DISTINCT company_id FROM usage_events WHERE company_id IS NOT NULL AND company_id <> ''
), first_plan AS (
  SELECT bqCompanyId AS company_id, MIN(plan_idx) AS plan_idx
  FROM billing_plans WHERE bqCompanyId IS NOT NULL AND bqCompanyId <> '' GROUP BY 1
)
SELECT c.company_id, f.plan_idx IS NOT NULL AS has_plan, f.plan_idx, p.companyID, p.currency,
       p.billing_rules.pricing_model AS pricing_model
FROM companies c LEFT JOIN first_plan f USING (company_id) LEFT JOIN billing_plans p ON p.plan_idx = f.plan_idx
"""

CUSTOMER_DIRECTORY_SQL = """
SELECT 'plan' AS source, companyID AS company_id, companyname AS company_name FROM billing_plans
UNION ALL
SELECT 'company' AS source, company_id, company_name FROM company_contracts
"""


def non_empty(col) -> F.Column:
    return col.isNotNull() & (col != F.lit(""))


_GOVERNING: "weakref.WeakKeyDictionary[DataFrame, DataFrame]" = weakref.WeakKeyDictionary()
_METERS: "weakref.WeakKeyDictionary[DataFrame, DataFrame]" = weakref.WeakKeyDictionary()


def governing_plans(plans: DataFrame) -> DataFrame:
    """One plan per non-empty bqCompanyId: the lowest plan_idx, as ``company_id``.

    Built once per input DataFrame and reused by every step of a job.
    """
    if plans in _GOVERNING:
        return _GOVERNING[plans]
    metered = plans.where("bqCompanyId IS NOT NULL AND bqCompanyId <> ''")
    cols = ", ".join(f"`{c}`" for c in plans.columns)
    best = metered.groupBy("bqCompanyId").agg(F.expr(f"min_by(struct({cols}), plan_idx)").alias("p"))
    out = best.select(F.col("bqCompanyId").alias("company_id"), "p.*")
    _GOVERNING[plans] = out
    return out


def meter_source_col(rules: F.Column | None = None) -> F.Column:
    """The billing precedence: which part of ``billing_rules`` a plan counts by."""
    br = rules if rules is not None else F.col("billing_rules")
    custom = (F.coalesce(F.length(br["action_expression"]), F.lit(0)) > 0) | \
             (F.coalesce(F.length(br["additional_filters"]), F.lit(0)) > 0)
    return (F.when(F.coalesce(F.size(br["service_pricing"]), F.lit(0)) > 0, F.lit("service_pricing"))
             .when(F.coalesce(F.size(br["weighted_actions"]), F.lit(0)) > 0, F.lit("weighted_actions"))
             .when(custom, F.lit("custom"))
             .when(br["weighted_events"].isNotNull(), F.lit("weighted_events"))
             .when(br["service_name_filters"].isNotNull(), F.lit("service_name_filters"))
             .when(F.coalesce(F.length(br["event_name_filter"]), F.lit(0)) > 0, F.lit("event_name_filter"))
             .otherwise(F.lit("default")))


def _entry(kind, value, weight) -> F.Column:
    return F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("match_value"),
                    weight.cast(schemas.QUANTITY).alias("weight"))


def summed_weights(entries: F.Column, name_field: str, weight_field: str) -> F.Column:
    """Distinct names of an array of (name, weight) with the weights of a repeated name added."""
    names = F.array_distinct(F.transform(entries, lambda e: e[name_field]))
    return F.transform(names, lambda n: _entry(
        "event", n,
        F.aggregate(F.filter(entries, lambda e: e[name_field].eqNullSafe(n)),
                    F.lit(0).cast(schemas.QUANTITY),
                    lambda acc, e: (acc + e[weight_field]).cast(schemas.QUANTITY))))


def meter_entries_col(source: F.Column, rules: F.Column | None = None) -> F.Column:
    """Array of (kind, match_value, weight) a plan counts, by its meter source.

    A chosen but empty list or map yields an empty array: it counts nothing.
    ``custom`` meters carry no entries; their SQL text is applied separately.
    """
    br = rules if rules is not None else F.col("billing_rules")
    one = F.lit(1)
    return (F.when(source == "service_pricing",
                   F.transform(F.map_keys(br["service_pricing"]), lambda k: _entry("service", k, one)))
             .when(source == "weighted_actions", summed_weights(br["weighted_actions"], "event_name", "weight"))
             .when(source == "weighted_events",
                   summed_weights(F.map_entries(br["weighted_events"]), "key", "value"))
             .when(source == "service_name_filters",
                   F.transform(F.array_distinct(br["service_name_filters"]), lambda s: _entry("service", s, one)))
             .when(source == "event_name_filter", F.array(_entry("event", br["event_name_filter"], one)))
             .when(source == "default", F.array(_entry("event", F.lit(DEFAULT_EVENT), one)))
             .otherwise(F.array().cast(f"array<{METER_ENTRY}>")))


# The billing precedence, as one SQL expression over ``billing_rules``.
METER_SOURCE_SQL = """
CASE WHEN coalesce(size(billing_rules.service_pricing), 0) > 0 THEN 'service_pricing'
     WHEN coalesce(size(billing_rules.weighted_actions), 0) > 0 THEN 'weighted_actions'
     WHEN coalesce(length(billing_rules.action_expression), 0) > 0
       OR coalesce(length(billing_rules.additional_filters), 0) > 0 THEN 'custom'
     WHEN billing_rules.weighted_events IS NOT NULL THEN 'weighted_events'
     WHEN billing_rules.service_name_filters IS NOT NULL THEN 'service_name_filters'
     WHEN coalesce(length(billing_rules.event_name_filter), 0) > 0 THEN 'event_name_filter'
     ELSE 'default' END
"""


def _entry_sql(kind: str, value: str, weight: str) -> str:
    return (f"named_struct('kind', '{kind}', 'match_value', CAST({value} AS STRING), "
            f"'weight', CAST({weight} AS DECIMAL(18,4)))")


def _summed_sql(entries: str, name: str, weight: str) -> str:
    return (f"transform(array_distinct(transform({entries}, e -> e.{name})), n -> "
            + _entry_sql("event", "n", f"aggregate(filter({entries}, e -> e.{name} <=> n), CAST(0 AS DECIMAL(18,4)), "
                                        f"(acc, e) -> CAST(acc + e.{weight} AS DECIMAL(18,4)))") + ")")


# What each meter source counts, as one SQL expression of ``meter_source``.
METER_ENTRIES_SQL = f"""
CASE meter_source
  WHEN 'service_pricing' THEN transform(map_keys(billing_rules.service_pricing), k -> {_entry_sql("service", "k", "1")})
  WHEN 'weighted_actions' THEN {_summed_sql("billing_rules.weighted_actions", "event_name", "weight")}
  WHEN 'weighted_events' THEN {_summed_sql("map_entries(billing_rules.weighted_events)", "key", "value")}
  WHEN 'service_name_filters' THEN transform(array_distinct(billing_rules.service_name_filters),
                                             s -> {_entry_sql("service", "s", "1")})
  WHEN 'event_name_filter' THEN array({_entry_sql("event", "billing_rules.event_name_filter", "1")})
  WHEN 'default' THEN array({_entry_sql("event", f"'{DEFAULT_EVENT}'", "1")})
  ELSE CAST(array() AS ARRAY<{METER_ENTRY}>) END
"""

CUSTOM_AGGREGATE_SQL = f"""
CASE WHEN meter_source = 'custom' THEN coalesce(nullif(billing_rules.action_expression, ''),
  'COUNT(DISTINCT CASE WHEN event_name = ''{DEFAULT_EVENT}'' THEN session_id END)') END
"""

CUSTOM_FILTER_SQL = r"""
CASE WHEN meter_source = 'custom'
     THEN nullif(trim(regexp_replace(coalesce(billing_rules.additional_filters, ''), '(?i)^\\s*AND\\s+', '')), '') END
"""


def plan_meters(plans: DataFrame) -> DataFrame:
    """One row per metered company with its governing plan's meter.

    Columns: company_id, plan_idx, meter_source, meters (array of
    kind/match_value/weight), custom_aggregate, custom_filter, plus the
    plan's pricing fields.  This compact, one-row-per-company table is what
    the event log is joined to.  Built once per input DataFrame.
    """
    if plans in _METERS:
        return _METERS[plans]
    gp = governing_plans(plans)
    out = (gp.withColumn("meter_source", F.expr(METER_SOURCE_SQL))
             .select("company_id", "plan_idx", "meter_source", F.expr(METER_ENTRIES_SQL).alias("meters"),
                     F.expr(CUSTOM_AGGREGATE_SQL).alias("custom_aggregate"),
                     F.expr(CUSTOM_FILTER_SQL).alias("custom_filter"),
                     "SingalActionCost", "minMonthlyCost", "currency", "levels",
                     F.col("billing_rules.pricing_model").alias("pricing_model"),
                     F.col("billing_rules.service_pricing").alias("service_pricing")))
    _METERS[plans] = out
    return out


def resolve_meters(plans: DataFrame) -> DataFrame:
    """What every metered plan counts: one row per distinct match value.

    kind 'event' rows match ``event_name``, kind 'service' rows match
    ``service_name``, a 'custom' row stands for the plan's own SQL.  A chosen
    but empty list or map gives one row with NULL match_value and weight.
    """
    pm = plan_meters(plans)
    kind_of_source = (F.when(F.col("meter_source").isin("service_pricing", "service_name_filters"), F.lit("service"))
                       .when(F.col("meter_source") == "custom", F.lit("custom"))
                       .otherwise(F.lit("event")))
    rows = pm.select("company_id", "plan_idx", "meter_source", kind_of_source.alias("source_kind"),
                     F.explode_outer("meters").alias("m"))
    return rows.select("company_id", "plan_idx", "meter_source",
                       F.coalesce(F.col("m.kind"), F.col("source_kind")).alias("kind"),
                       F.col("m.match_value").alias("match_value"),
                       F.col("m.weight").alias("weight"))


def attach_plan(events: DataFrame, plans: DataFrame) -> DataFrame:
    """Every distinct non-empty company of the log with its governing plan, if any."""
    companies = events.where(non_empty(F.col("company_id"))).select("company_id").distinct()
    gp = governing_plans(plans).select("company_id", "plan_idx", "companyID", "currency",
                                       F.col("billing_rules.pricing_model").alias("pricing_model"))
    joined = companies.join(checked_broadcast(gp), "company_id", "left")
    return joined.select("company_id", F.col("plan_idx").isNotNull().alias("has_plan"),
                         "plan_idx", "companyID", "currency", "pricing_model")


def company_directory(plans: DataFrame, companies: DataFrame, metered_only: bool = False) -> DataFrame:
    """Customers with id and name from plans and company documents."""
    if metered_only:
        plan_rows = governing_plans(plans).select(
            F.lit("plan").alias("source"), "company_id", F.col("companyname").alias("company_name"))
    else:
        plan_rows = plans.select(F.lit("plan").alias("source"), F.col("companyID").alias("company_id"),
                                 F.col("companyname").alias("company_name"))
    doc_rows = companies.select(F.lit("company").alias("source"), "company_id", "company_name")
    return plan_rows.unionByName(doc_rows)


def lookup_companies(plans: DataFrame, requested: DataFrame) -> DataFrame:
    """Look up many plan record ids at once; ids with no plan are flagged.

    ``requested`` has one column ``requested_id``; repeats count once.
    """
    ids = requested.select(F.col("requested_id").cast("string")).distinct()
    found = plans.select(F.col("companyID").alias("requested_id"), "plan_idx", "companyname", "bqCompanyId",
                         "currency")
    joined = ids.join(found, "requested_id", "left")
    return joined.select("requested_id", F.col("plan_idx").isNotNull().alias("found"),
                         "plan_idx", "companyname", "bqCompanyId", "currency")


def implied_unit_price(plans: DataFrame) -> DataFrame:
    """Unit price implied by the monthly minimum over the minimum monthly actions."""
    actions = F.col("minimumMonthlyActions")
    positive = actions.isNotNull() & (actions > 0) & F.col("minMonthlyCost").isNotNull()
    implied = F.round(F.col("minMonthlyCost") / actions.cast("decimal(20,0)"), 4).cast(schemas.MONEY)
    price = F.when(positive, implied).otherwise(F.col("SingalActionCost"))
    changed = F.when(positive, ~implied.eqNullSafe(F.col("SingalActionCost"))).otherwise(F.lit(False))
    return plans.select("plan_idx", "companyID", "SingalActionCost",
                        price.alias("implied_unit_price"), changed.alias("changed"))
