"""Contract metering: taxonomy, contract assignment, rule matching and rule usage.

Company documents are one row per company holding their dated contracts and
payment rules as nested arrays.  Events join them on company only; choosing
the contract in force and the rules an event satisfies happens inside the
row with higher-order functions, so no event is ever paired with every rule
of every contract by a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.functions import periods, tiers
from tallyspark.operators.joins import checked_broadcast
from tallyspark.operators.plan_terms import non_empty

NO_ACTIVE_CONTRACT = "NO_ACTIVE_CONTRACT"
NO_COMPANY = "NO_COMPANY"



CLASSIFIED_EVENTS_SQL = """
SELECT e.company_id, e.event_timestamp, e.service_name, e.event_name, e.flow_id, e.form_name, e.session_id,
       e.ingested_at, t.billable_event
FROM usage_events e LEFT JOIN event_taxonomy t ON t.raw_event_name = e.event_name
"""

EVENT_CONTRACTS_SQL = """
SELECT e.company_id, e.event_timestamp, e.service_name, e.event_name, e.flow_id, e.form_name, e.session_id,
       e.ingested_at,
       CASE WHEN c.company_id IS NOT NULL AND e.company_id <> '' THEN CAST(list_min(list_filter(
         range(len(c.contract_configurations)),
         lambda i: c.contract_configurations[i + 1].contract_start_date <= CAST(e.event_timestamp AS DATE)
          AND CAST(e.event_timestamp AS DATE) <= c.contract_configurations[i + 1].contract_end_date)) AS INTEGER)
       END AS contract_idx,
       CASE WHEN c.company_id IS NULL OR e.company_id = '' THEN 'NO_COMPANY'
            WHEN e.event_timestamp IS NULL OR list_min(list_filter(
              range(len(c.contract_configurations)),
              lambda i: c.contract_configurations[i + 1].contract_start_date <= CAST(e.event_timestamp AS DATE)
               AND CAST(e.event_timestamp AS DATE) <= c.contract_configurations[i + 1].contract_end_date)) IS NULL
            THEN 'NO_ACTIVE_CONTRACT' ELSE 'OK' END AS contract_status
FROM usage_events e LEFT JOIN company_contracts c ON c.company_id = e.company_id
"""


LAST_CONTRACT_EVENTS_SQL = """
SELECT e.company_id, e.event_timestamp, e.service_name, e.event_name, e.flow_id, e.form_name, e.session_id,
       e.ingested_at, CAST(len(c.contract_configurations) - 1 AS INTEGER) AS contract_idx
FROM usage_events e JOIN company_contracts c ON c.company_id = e.company_id
WHERE len(c.contract_configurations) > 0 AND e.event_timestamp IS NOT NULL
  AND CAST(e.event_timestamp AS DATE) >= c.contract_configurations[-1].contract_start_date
  AND CAST(e.event_timestamp AS DATE) <= c.contract_configurations[-1].contract_end_date
"""


def flatten_contract_terms(companies: DataFrame) -> DataFrame:
    """One row per tier of every rule of every contract, with 0-based positions.

    'unlimited', or a number of 10^14 or more, becomes an open (NULL) bound; any other text that is not a
    plain non-negative number is NULL with ``up_to_valid`` false.
    """
    c = companies.select("company_id", F.posexplode("contract_configurations").alias("contract_idx", "c"))
    r = c.select("company_id", "contract_idx", "c", F.posexplode("c.payment_rules").alias("rule_idx", "r"))
    t = r.select("*", F.posexplode("r.tiers").alias("tier_idx", "t"))
    up_to = F.col("t.up_to_num_actions")
    return t.select(
        "company_id", "contract_idx", "rule_idx", "tier_idx",
        F.col("c.contract_start_date").alias("contract_start_date"),
        F.col("c.contract_end_date").alias("contract_end_date"),
        F.col("c.billing_model").alias("billing_model"),
        F.col("r.event_name").alias("event_name"), F.col("r.service_name").alias("service_name"),
        F.col("r.flow_id").alias("flow_id"), F.col("r.form_name").alias("form_name"),
        F.col("r.shared_bucket_name").alias("shared_bucket_name"),
        F.col("t.from_num_actions").alias("from_num_actions"),
        F.when(up_to == F.lit("unlimited"), F.lit(None).cast(schemas.QUANTITY))
         .otherwise(tiers.plain_number(up_to)).alias("up_to_num_actions"),
        tiers.up_to_valid(up_to).alias("up_to_valid"),
        F.col("t.price_per_unit").alias("price_per_unit"))


def classify_events(events: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Every event with the billable event its raw name stands for (NULL if none)."""
    tax = checked_broadcast(taxonomy.select(F.col("raw_event_name").alias("_raw"), "billable_event"))
    return events.join(tax, events["event_name"] == tax["_raw"], "left").drop("_raw")


def rule_alias(rule) -> F.Column:
    """Name of a rule's count: '<service>_count', else '<event>_count', else 'rule_count'."""
    return (F.when(non_empty(rule["service_name"]), F.concat(rule["service_name"], F.lit("_count")))
             .when(non_empty(rule["event_name"]), F.concat(rule["event_name"], F.lit("_count")))
             .otherwise(F.lit("rule_count")))


def rule_matches(rule, event) -> F.Column:
    """Whether an event satisfies a payment rule.

    A rule with a service matches on service (its event is then ignored),
    otherwise on the billable event; a rule with neither matches nothing.  A
    non-empty flow list and a non-empty form name further restrict it.
    ``event`` is the struct of the event's values paired with the rule (see
    ``matching_rules``), so no lambda refers to the row's own columns.
    """
    target = (F.when(non_empty(rule["service_name"]), rule["service_name"] == event["service_name"])
               .when(non_empty(rule["event_name"]), rule["event_name"] == event["billable_event"])
               .otherwise(F.lit(False)))
    flow_ok = F.when(F.coalesce(F.size(rule["flow_id"]), F.lit(0)) > 0,
                     F.array_contains(rule["flow_id"], event["flow_id"])).otherwise(F.lit(True))
    form_ok = F.when(non_empty(rule["form_name"]), rule["form_name"] == event["form_name"]).otherwise(F.lit(True))
    return F.coalesce(target & flow_ok & form_ok, F.lit(False))


EVENT_MATCH_FIELDS = ("service_name", "billable_event", "flow_id", "form_name")


def matching_rules(items: F.Column, rule_of=lambda x: x) -> F.Column:
    """The elements of ``items`` whose rule (``rule_of(element)``) the current event row satisfies."""
    row = F.struct(*[F.col(c) for c in EVENT_MATCH_FIELDS])
    pairs = F.zip_with(items, F.array_repeat(row, F.size(items)), lambda x, e: F.struct(x.alias("x"), e.alias("e")))
    return F.transform(F.filter(pairs, lambda p: rule_matches(rule_of(p["x"]), p["e"])), lambda p: p["x"])


def covering_contract(contracts: F.Column, day: F.Column) -> F.Column:
    """0-based position of the first contract with start <= day <= end, else NULL.

    The day is paired with each contract outside the lambda (see
    ``metering.with_row``), so a filter on the result can never be pushed to
    the side of a join that holds only the contracts.
    """
    covers = F.zip_with(contracts, F.array_repeat(day, F.size(contracts)),
                        lambda c, d: F.coalesce((c["contract_start_date"] <= d) & (d <= c["contract_end_date"]),
                                                F.lit(False)))
    position = F.array_position(covers, True)
    return F.when(position > 0, (position - 1).cast("int"))


def _documents(companies: DataFrame) -> DataFrame:
    return companies.select("company_id", F.col("contract_configurations").alias("contracts"))


def active_contract(events: DataFrame, companies: DataFrame) -> DataFrame:
    """Every event with the contract in force on its UTC date, or a status saying why not."""
    docs = checked_broadcast(_documents(companies).withColumn("has_document", F.lit(True)), bound_by=companies)
    joined = events.join(docs, "company_id", "left")
    idx = covering_contract(F.col("contracts"), periods.event_date())
    status = (F.when(F.col("has_document").isNull() | ~non_empty(F.col("company_id")), F.lit(NO_COMPANY))
               .when(idx.isNull(), F.lit(NO_ACTIVE_CONTRACT))
               .otherwise(F.lit("OK")))
    out = joined.withColumn("contract_status", status)
    return out.select(*schemas.EVENT_COLUMNS,
                      F.when(F.col("contract_status") == "OK", idx).cast("int").alias("contract_idx"),
                      "contract_status")


def latest_contract_events(events: DataFrame, companies: DataFrame) -> DataFrame:
    """Events within the term of their company's last listed contract, whatever its dates."""
    docs = (_documents(companies).where(F.coalesce(F.size("contracts"), F.lit(0)) > 0)
            .select("company_id", F.element_at("contracts", -1).alias("last"),
                    (F.size("contracts") - 1).cast("int").alias("contract_idx")))
    joined = events.join(checked_broadcast(docs, bound_by=companies), "company_id")
    day = periods.event_date()
    kept = joined.where((F.col("last.contract_start_date") <= day) & (day <= F.col("last.contract_end_date")))
    return kept.select(*schemas.EVENT_COLUMNS, "contract_idx")


def _all_rules(contracts: F.Column) -> F.Column:
    return F.flatten(F.transform(contracts, lambda c, ci: F.transform(
        c["payment_rules"], lambda r, ri: F.struct(ci.alias("contract_idx"), ri.alias("rule_idx"), r.alias("r")))))


def match_rules(events: DataFrame, companies: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Every (event, rule) pair where the event satisfies a rule of any contract of its company."""
    docs = checked_broadcast(_documents(companies).select("company_id", _all_rules(F.col("contracts")).alias("rules")),
                             bound_by=companies)
    ev = classify_events(events, taxonomy).join(docs, "company_id")
    pairs = ev.select("*", F.explode_outer(matching_rules(F.col("rules"), lambda x: x["r"])).alias("m"))
    pairs = pairs.where(F.col("m").isNotNull())
    return pairs.select("company_id", F.col("m.contract_idx").cast("int").alias("contract_idx"),
                        F.col("m.rule_idx").cast("int").alias("rule_idx"),
                        "event_timestamp", "service_name", "event_name", "flow_id", "form_name", "session_id")


def contract_rules(companies: DataFrame) -> DataFrame:
    """One row per payment rule with its contract's terms and a unique count alias.

    Aliases repeated within a contract get '_<rule_idx>' appended.
    """
    c = companies.select("company_id", "company_name", F.col("currency").alias("company_currency"),
                         F.posexplode("contract_configurations").alias("contract_idx", "c"))
    r = c.select("*", F.posexplode("c.payment_rules").alias("rule_idx", "r"))
    base = rule_alias(F.col("r"))
    same = Window.partitionBy("company_id", "contract_idx", "alias")
    out = r.select(
        "company_id", "company_name", "company_currency",
        F.col("contract_idx").cast("int").alias("contract_idx"), F.col("rule_idx").cast("int").alias("rule_idx"),
        F.col("c.billing_model").alias("billing_model"),
        F.col("c.minimum_monthly_actions").alias("minimum_monthly_actions"),
        F.col("c.minimum_monthly_fee").alias("minimum_monthly_fee"),
        F.col("c.prepaid_action_wallet").alias("prepaid_action_wallet"),
        F.col("r.shared_bucket_name").alias("shared_bucket_name"),
        F.col("r.overage_price_per_unit").alias("overage_price_per_unit"),
        F.col("r.tiers").alias("tiers"), base.alias("alias"))
    return out.withColumn("alias", F.when(F.count(F.lit(1)).over(same) > 1,
                                          F.concat(F.col("alias"), F.lit("_"), F.col("rule_idx").cast("string")))
                          .otherwise(F.col("alias")))


def _monthly_hits(counts: DataFrame) -> DataFrame:
    """Per (company, contract, month): a map rule_idx -> distinct sessions of the matched rules.

    Months whose events matched no rule still appear, with an empty map.  The
    map holds at most one entry per rule of the contract.
    """
    entry = F.when(F.col("rule_idx").isNotNull(), F.struct("rule_idx", "usage"))
    return (counts.groupBy("company_id", "contract_idx", "month")
            .agg(F.map_from_entries(F.collect_list(entry)).alias("hits")))


def _zero_filled(counts: DataFrame, companies: DataFrame) -> DataFrame:
    """Every rule of the contract for every present (company, contract, month), 0 when unmatched.

    The rules are walked inside the row from the company document, so the
    aggregated counts are not joined back to themselves (which would make
    the optimiser aggregate, and read, the event log twice).
    """
    docs = checked_broadcast(_documents(companies), bound_by=companies)
    joined = _monthly_hits(counts).join(docs, "company_id")
    rules = F.get(F.col("contracts"), F.col("contract_idx"))["payment_rules"]
    out = joined.select("company_id", "contract_idx", "month", "hits", F.posexplode(rules).alias("rule_idx", "r"))
    return out.select("company_id", "contract_idx", F.col("rule_idx").cast("int").alias("rule_idx"), "month",
                      F.coalesce(F.element_at(F.col("hits"), F.col("rule_idx")), F.lit(0)).cast("long")
                      .alias("usage"))


def _rule_pairs(df: DataFrame, rules: F.Column, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each event with every rule it matches; other pairs keep a NULL rule and session.

    Each event row is paired with the contract's few rules and matched on
    plain columns (the filter stays above the explode and inside generated
    code).  Pairs that do not match stay, so a month whose events match no rule
    still appears; partial aggregation collapses those rows before the shuffle.
    """
    pairs = df.select("company_id", "contract_idx", "month", "session_id", *EVENT_MATCH_FIELDS, *extra,
                      F.posexplode_outer(rules).alias("rule_idx", "r"))
    hit = rule_matches(F.col("r"), F.struct(*[F.col(c) for c in EVENT_MATCH_FIELDS]))
    return pairs.select("company_id", "contract_idx", "month", F.when(hit, F.col("rule_idx")).cast("int").alias("rule_idx"),
                        F.when(hit, F.col("session_id")).alias("session_id"),
                        *EVENT_MATCH_FIELDS, *extra)


def _rule_sessions(df: DataFrame, rules: F.Column) -> DataFrame:
    """Distinct sessions per (company, contract, month, matched rule)."""
    return (_rule_pairs(df, rules).groupBy("company_id", "contract_idx", "month", "rule_idx")
            .agg(F.count_distinct("session_id").alias("usage")))


def _events_in_force(events: DataFrame, companies: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Events under the contract in force on their date, with its position, their month and all contracts."""
    ev = events.where(F.col("event_timestamp").isNotNull() & non_empty(F.col("company_id"))).select(
        "company_id", "event_timestamp", "service_name", "event_name", "flow_id", "form_name", "session_id")
    docs = checked_broadcast(_documents(companies), bound_by=companies)
    joined = classify_events(ev, taxonomy).join(docs, "company_id")
    idx = covering_contract(F.col("contracts"), periods.event_date())
    assigned = joined.withColumn("contract_idx", idx.cast("int")).where(F.col("contract_idx").isNotNull())
    return assigned.withColumn("month", periods.month_start())


RULES_IN_FORCE = "get(contracts, contract_idx).payment_rules"


def rule_events(events: DataFrame, companies: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Every event with each rule it is billed under, by the contract in force on its date.

    A rule that an event does not match gives a row with NULL rule_idx and
    session_id.  Works on a stream of events as well.
    """
    return _rule_pairs(_events_in_force(events, companies, taxonomy), F.expr(RULES_IN_FORCE), ("event_name", "event_timestamp"))


def usage_by_rule(events: DataFrame, companies: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Monthly distinct sessions per payment rule of the contract in force, zero-filled.

    A company-month appears for a contract when at least one of its events is
    assigned to that contract; every rule of the contract then has a row.
    """
    return _zero_filled(_rule_sessions(_events_in_force(events, companies, taxonomy), F.expr(RULES_IN_FORCE)), companies)


def contract_transactions(events: DataFrame, companies: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Monthly count map per company over the term of its last listed contract."""
    kept = latest_contract_events(events, companies)
    docs = checked_broadcast(_documents(companies).select(
        "company_id", F.element_at("contracts", -1)["payment_rules"].alias("rules")), bound_by=companies)
    joined = classify_events(kept, taxonomy).join(docs, "company_id")
    assigned = joined.withColumn("month", periods.month_start())
    hits = _monthly_hits(_rule_sessions(assigned, F.col("rules"))).join(docs, "company_id")
    aliases = F.transform("rules", rule_alias)
    unique = F.transform(aliases, lambda a, i: F.when(F.size(F.filter(aliases, lambda b: b == a)) > 1,
                                                       F.concat(a, F.lit("_"), i.cast("string"))).otherwise(a))
    counts = F.coalesce(F.map_from_entries(F.transform("rules", lambda r, i: F.struct(
        F.get(unique, i).alias("alias"),
        F.coalesce(F.element_at(F.col("hits"), i), F.lit(0)).cast("long").alias("usage")))),
        F.create_map().cast("map<string,bigint>"))
    return hits.select("company_id", "contract_idx", F.year("month").alias("year"),
                       F.month("month").alias("month"), counts.alias("counts"))


def usage_matrix_wide(rule_usage: DataFrame, companies: DataFrame) -> DataFrame:
    """Pivot rule usage to one column per rule alias per company, contract and month.

    Aliases not used by a contract are NULL.  The columns are the distinct
    aliases of the terms, in order; usage is not counted to find them.
    """
    rules = contract_rules(companies).select("company_id", "contract_idx", "rule_idx", "alias")
    aliases = [row["alias"] for row in rules.select("alias").distinct().orderBy("alias").collect()]
    named = rule_usage.join(rules, ["company_id", "contract_idx", "rule_idx"])
    return (named.groupBy("company_id", "contract_idx", F.year("month").alias("year"),
                          F.month("month").alias("month"))
            .pivot("alias", aliases).agg(F.first("usage")))


def pool_shared_buckets(rule_usage: DataFrame, companies: DataFrame) -> DataFrame:
    """Rules sharing a non-empty bucket name form one pool per contract-month."""
    rules = contract_rules(companies).select("company_id", "contract_idx", "rule_idx", "shared_bucket_name")
    df = rule_usage.join(rules, ["company_id", "contract_idx", "rule_idx"])
    bucket = F.when(non_empty(F.col("shared_bucket_name")), F.col("shared_bucket_name"))
    key = F.coalesce(F.concat(F.lit("b:"), bucket), F.concat(F.lit("r:"), F.col("rule_idx").cast("string")))
    return (df.groupBy("company_id", "contract_idx", "month", key.alias("pool_key"))
            .agg(F.min("rule_idx").alias("first_rule_idx"), F.first(bucket, ignorenulls=True).alias("pool_name"),
                 F.count(F.lit(1)).cast("int").alias("rule_count"), F.sum("usage").cast("long").alias("pool_usage"))
            .drop("pool_key"))
