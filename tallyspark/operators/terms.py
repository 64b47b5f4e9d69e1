"""Terms-table upkeep: validation, the editor's flat form, form normalisation, record ids.

Validation rules are column expressions that return an array of violations
for one document, so the same rules check the stored tables and the JSON
payloads of change requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.functions import tiers
from tallyspark.operators.plan_terms import non_empty

# Allowed values of the terms schemas.
PLAN_CURRENCIES = ["ILS", "USD", "EUR"]
CONTRACT_CURRENCIES = ["ILS", "USD"]
PRICING_MODELS = ["flat", "tiered_volume", "tiered_marginal"]
BILLING_MODELS = ["volume_tiered", "itemized_usage", "prepaid_with_overage", "sum_minus_minimum"]
BILLABLE_EVENTS = ["ocr_started", "ocr_ended", "liveness_started", "liveness_ended", "stt_started", "stt_ended",
                   "bio_ended", "mobile_form_loaded", "otp_started"]
CONTRACT_SERVICES = ["ocr", "liveness", "video_statement", "face_match", "mobile_form"]
MAX_LEVELS = 7
PLAN_REQUIRED = ["companyname", "companyID", "services", "annualFixedPayment", "minimumMonthlyActions",
                 "SingalActionCost", "currency", "minMonthlyCost", "levels", "typeOfAction"]
# Editor action types that the form keeps as a plan flag.
FORM_FLAGS = ["sessionReturnToCustomer", "anyTouchAnyCharge", "usingOneServiceOrMore"]

PLAN_VIOLATION = "struct<field:string,code:string>"
CONTRACT_VIOLATION = "struct<contract_idx:int,rule_idx:int,tier_idx:int,field:string,code:string>"


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _in(values) -> str:
    return "(" + ", ".join(_q(v) for v in values) + ")"


def _nonempty(expr: str) -> str:
    return f"({expr} IS NOT NULL AND {expr} <> '')"


def _when(cond: str, struct: str) -> str:
    return f"CASE WHEN {cond} THEN {struct} END"


def _nested_sql(array_expr: str, var: str, index: str, items: list[str], item_type: str) -> str:
    """Violations of every element of an array: flatten(transform(arr, (var, index) -> compact(items)))."""
    body = f"array_compact(array({', '.join(items)}))"
    return (f"coalesce(flatten(transform({array_expr}, ({var}, {index}) -> {body})), "
            f"CAST(array() AS ARRAY<{item_type}>))")


def _path_sql(prefix: str, index: str, suffix: str = "") -> str:
    return f"concat('{prefix}[', CAST({index} AS STRING), ']{suffix}')"


def plan_violations_sql(doc: str) -> str:
    """SQL expression: array of (field, code) violations of the plan document in column ``doc``.

    Generated as text so that building it is one call, however many rules.
    """
    def v(field_sql, code):
        return f"named_struct('field', {field_sql}, 'code', {_q(code)})"

    top = [_when(f"{doc}.`{name}` IS NULL", v(_q(name), "missing")) for name in PLAN_REQUIRED]
    top.append(_when(f"{doc}.currency IS NOT NULL AND {doc}.currency NOT IN {_in(PLAN_CURRENCIES)}",
                     v(_q("currency"), "bad_currency")))
    top.append(_when(f"coalesce(size({doc}.levels), 0) > {MAX_LEVELS}", v(_q("levels"), "too_many_levels")))
    model = f"{doc}.billing_rules.pricing_model"
    top.append(_when(f"{model} IS NOT NULL AND {model} NOT IN {_in(PRICING_MODELS)}",
                     v(_q("billing_rules.pricing_model"), "bad_pricing_model")))
    level_items = [
        _when("lv.`level` IS NULL", v(_path_sql("levels", "i", ".level"), "missing")),
        _when("lv.`from` IS NULL", v(_path_sql("levels", "i", ".from"), "missing")),
        _when("lv.actionCost IS NULL", v(_path_sql("levels", "i", ".actionCost"), "missing")),
        _when(f"NOT coalesce(lv.actionCurrency IN {_in(PLAN_CURRENCIES)}, false)",
              v(_path_sql("levels", "i", ".actionCurrency"), "bad_currency")),
    ]
    weighted_items = [
        _when(f"NOT {_nonempty('w.event_name')} OR w.weight IS NULL OR w.weight <= 0",
              v(_path_sql("billing_rules.weighted_actions", "i"), "bad_weighted_action")),
    ]
    return (f"concat(array_compact(array({', '.join(top)})), "
            f"{_nested_sql(f'{doc}.levels', 'lv', 'i', level_items, PLAN_VIOLATION)}, "
            f"{_nested_sql(f'{doc}.billing_rules.weighted_actions', 'w', 'i', weighted_items, PLAN_VIOLATION)})")


def plan_violations(doc: str) -> F.Column:
    """Array of (field, code) violations of the plan document in column ``doc``."""
    return F.expr(plan_violations_sql(doc))


def validate_plans(plans: DataFrame) -> DataFrame:
    """One row per violation of the plan schema."""
    doc = F.struct(*[F.col(c) for c in plans.columns])
    return (plans.withColumn("doc", doc).select("plan_idx", "companyID", F.explode(plan_violations("doc")).alias("v"))
            .select("plan_idx", "companyID", "v.field", "v.code"))


def contract_violations_sql(doc: str) -> str:
    """SQL expression: array of (contract_idx, rule_idx, tier_idx, field, code) violations of the
    company document in column ``doc``."""
    def v(code, field, ci="NULL", ri="NULL", ti="NULL"):
        return (f"named_struct('contract_idx', CAST({ci} AS INT), 'rule_idx', CAST({ri} AS INT), "
                f"'tier_idx', CAST({ti} AS INT), 'field', {_q(field)}, 'code', {_q(code)})")

    top = [_when(f"{doc}.company_name IS NULL", v("missing", "company_name")),
           _when(f"{doc}.currency IS NULL", v("missing", "currency")),
           _when(f"{doc}.contract_configurations IS NULL", v("missing", "contract_configurations")),
           _when(f"{doc}.currency IS NOT NULL AND {doc}.currency NOT IN {_in(CONTRACT_CURRENCIES)}",
                 v("bad_currency", "currency"))]
    tier_items = [
        _when("t.from_num_actions IS NULL", v("missing", "from_num_actions", "ci", "ri", "ti")),
        _when("t.price_per_unit IS NULL", v("missing", "price_per_unit", "ci", "ri", "ti")),
        _when("NOT coalesce(t.up_to_num_actions = 'unlimited' OR t.up_to_num_actions RLIKE '^[0-9]+(\\\\.[0-9]+)?$', false)",
              v("bad_bound", "up_to_num_actions", "ci", "ri", "ti")),
        _when("t.up_to_num_actions RLIKE '^[0-9]+(\\\\.[0-9]+)?$' AND "
              "try_cast(t.up_to_num_actions AS DECIMAL(18,4)) < t.from_num_actions",
              v("inverted_tier", "up_to_num_actions", "ci", "ri", "ti")),
    ]
    rule_items = [
        _when(f"NOT {_nonempty('r.event_name')} AND NOT {_nonempty('r.service_name')}",
              v("no_target", "event_name", "ci", "ri")),
        _when(f"{_nonempty('r.event_name')} AND r.event_name NOT IN {_in(BILLABLE_EVENTS)}",
              v("bad_event_name", "event_name", "ci", "ri")),
        _when(f"{_nonempty('r.service_name')} AND r.service_name NOT IN {_in(CONTRACT_SERVICES)}",
              v("bad_service_name", "service_name", "ci", "ri")),
        _when(f"r.service_name = 'mobile_form' AND NOT {_nonempty('r.form_name')}",
              v("form_name_required", "form_name", "ci", "ri")),
        _when("r.tiers IS NULL", v("missing", "tiers", "ci", "ri")),
    ]
    rule_body = (f"concat(array_compact(array({', '.join(rule_items)})), "
                 f"{_nested_sql('r.tiers', 't', 'ti', tier_items, CONTRACT_VIOLATION)})")
    rules = (f"coalesce(flatten(transform(c.payment_rules, (r, ri) -> {rule_body})), "
             f"CAST(array() AS ARRAY<{CONTRACT_VIOLATION}>))")
    contract_items = [
        _when("c.contract_start_date IS NULL", v("missing", "contract_start_date", "ci")),
        _when("c.contract_end_date IS NULL", v("missing", "contract_end_date", "ci")),
        _when("c.billing_model IS NULL", v("missing", "billing_model", "ci")),
        _when("c.fixed_yearly_fee IS NULL", v("missing", "fixed_yearly_fee", "ci")),
        _when("c.payment_rules IS NULL", v("missing", "payment_rules", "ci")),
        _when("c.contract_end_date < c.contract_start_date", v("end_before_start", "contract_end_date", "ci")),
        _when(f"c.billing_model IS NOT NULL AND c.billing_model NOT IN {_in(BILLING_MODELS)}",
              v("bad_billing_model", "billing_model", "ci")),
        _when("size(c.payment_rules) = 0", v("empty_rules", "payment_rules", "ci")),
    ]
    contract_body = f"concat(array_compact(array({', '.join(contract_items)})), {rules})"
    contracts = (f"coalesce(flatten(transform({doc}.contract_configurations, (c, ci) -> {contract_body})), "
                 f"CAST(array() AS ARRAY<{CONTRACT_VIOLATION}>))")
    return f"concat(array_compact(array({', '.join(top)})), {contracts})"


def contract_violations(doc: str) -> F.Column:
    """Array of violations of the company document in column ``doc``."""
    return F.expr(contract_violations_sql(doc))


def validate_contracts(companies: DataFrame) -> DataFrame:
    """One row per violation of the company-document schema."""
    doc = F.struct(*[F.col(c) for c in companies.columns])
    return (companies.withColumn("doc", doc).select("company_id", F.explode(contract_violations("doc")).alias("v"))
            .select("company_id", "v.contract_idx", "v.rule_idx", "v.tier_idx", "v.field", "v.code"))


def flatten_plans(plans: DataFrame) -> DataFrame:
    """Stored plans in the editor's flat form (weighted and custom meters are not carried)."""
    br = F.col("billing_rules")
    blank = F.lit("")

    def joined(arr):
        return F.coalesce(F.array_join(arr, ", "), blank)

    flags = F.col("typeOfAction")
    first_flag = F.coalesce(*[F.when(flags[name], F.lit(name)) for name in schemas.ACTION_FLAGS], blank)
    entries = F.transform(F.map_entries(br["service_pricing"]), lambda e: F.struct(
        e["key"].alias("service_name"), e["value"].alias("price")))
    return plans.select(
        "plan_idx", F.coalesce("companyname", blank).alias("companyname"),
        F.coalesce("bqCompanyId", blank).alias("bqCompanyId"), joined(F.col("services")).alias("services"),
        F.coalesce("currency", F.lit("ILS")).alias("currency"),
        F.coalesce("annualFixedPayment", F.lit(0)).cast("long").alias("annualFixedPayment"),
        F.coalesce("minimumMonthlyActions", F.lit(0)).cast("long").alias("minimumMonthlyActions"),
        F.coalesce("SingalActionCost", F.lit(0)).cast(schemas.MONEY).alias("SingalActionCost"),
        F.coalesce("minMonthlyCost", F.lit(0)).cast(schemas.MONEY).alias("minMonthlyCost"),
        F.coalesce(F.transform("levels", lambda lv: F.coalesce(lv["to"].cast("string"), blank)),
                   F.array().cast("array<string>")).alias("level_to"),
        F.coalesce(br["pricing_model"], blank).alias("pricing_model"),
        F.coalesce(entries, F.array().cast("array<struct<service_name:string,price:decimal(18,6)>>"))
        .alias("price_entries"),
        joined(br["service_name_filters"]).alias("service_name_filters"),
        F.coalesce(br["event_name_filter"], blank).alias("event_name_filter"),
        first_flag.alias("type_of_action"))


def form_number(text: F.Column, to_type: str) -> F.Column:
    """Editor number: '' is 0, a plain decimal its value, anything else NULL."""
    return F.when(text == "", F.lit(0).cast(to_type)).otherwise(tiers.plain_number(text, to_type))


def split_list(text: F.Column) -> F.Column:
    """Comma list: items trimmed, empty items dropped."""
    return F.filter(F.transform(F.split(text, ","), lambda s: F.trim(s)), lambda s: s != "")


def normalize_plan_forms(forms: DataFrame) -> DataFrame:
    """Flat editor submissions turned into plan documents."""
    br = F.col("billing_rules")
    sp = br["service_pricing"]
    has_prices = F.coalesce(F.size(sp), F.lit(0)) > 0
    has_rules = (non_empty(br["pricing_model"]) | non_empty(br["event_name_filter"])
                 | non_empty(br["service_name_filters"]) | has_prices)
    named = F.filter(sp, lambda e: F.trim(e["service_name"]) != "")
    names = F.array_distinct(F.transform(named, lambda e: F.trim(e["service_name"])))
    last_price = F.transform(names, lambda n: F.struct(n.alias("key"), form_number(
        F.element_at(F.filter(named, lambda e: F.trim(e["service_name"]) == n), -1)["price"], "decimal(18,6)")
        .alias("value")))
    price_map = F.when(has_prices, F.map_from_entries(last_price))
    levels = F.transform("levels", lambda lv, i: F.struct(
        (i + 1).cast("int").alias("level"), form_number(lv["from"], "decimal(18,4)").alias("from"),
        F.when(lv["to"] == "", F.lit(None).cast("decimal(18,4)"))
         .otherwise(form_number(lv["to"], "decimal(18,4)")).alias("to"),
        form_number(lv["actionCost"], "decimal(18,6)").alias("actionCost"),
        lv["actionCurrency"].alias("actionCurrency")))

    def when_rules(col):
        return F.when(has_rules, col)

    return forms.select(
        "form_id", "companyID", "companyname", F.nullif(F.col("bqCompanyId"), F.lit("")).alias("bqCompanyId"),
        split_list(F.col("services")).alias("services"), "currency",
        form_number(F.col("annualFixedPayment"), "decimal(18,6)").alias("annualFixedPayment"),
        form_number(F.col("minimumMonthlyActions"), "decimal(18,6)").alias("minimumMonthlyActions"),
        form_number(F.col("SingalActionCost"), "decimal(18,6)").alias("SingalActionCost"),
        form_number(F.col("minMonthlyCost"), "decimal(18,6)").alias("minMonthlyCost"),
        levels.alias("levels"), has_rules.alias("has_billing_rules"),
        when_rules(F.nullif(br["pricing_model"], F.lit(""))).alias("pricing_model"),
        when_rules(price_map).alias("service_pricing"),
        when_rules(F.when(non_empty(br["service_name_filters"]), split_list(br["service_name_filters"])))
        .alias("service_name_filters"),
        when_rules(F.nullif(br["event_name_filter"], F.lit(""))).alias("event_name_filter"),
        F.when(F.col("typeOfAction").isin(FORM_FLAGS), F.col("typeOfAction")).alias("flag"))


def plan_level_issues(plans: DataFrame) -> DataFrame:
    """Level definitions that change what a plan bills, one row per level and issue.

    Issues: 'out_of_order' (stored order differs from ascending ``from``; the
    marginal model fills levels in stored order), 'overlap' (starts at or below
    the furthest end of the levels before), 'gap' (starts more than one unit after it;
    counts in the gap fall back to the base price under volume pricing),
    'open_not_last' (an unbounded level followed by others) and
    'bounded_last' (units past the last level are free under marginal
    pricing).  Levels are compared in ascending ``from`` order; positions are
    0-based stored positions.
    """
    from pyspark.sql import Window
    levels = plans.select("plan_idx", "companyID", F.posexplode("levels").alias("pos", "lv"))
    by_from = Window.partitionBy("plan_idx").orderBy(F.col("lv.from").asc_nulls_last(), "pos")
    before = by_from.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (levels.withColumn("rank", F.row_number().over(by_from) - 1)
              .withColumn("prev_to", F.max("lv.to").over(before))
              .withColumn("prev_open", F.coalesce(F.max(F.col("lv.to").isNull()).over(before), F.lit(False)))
              .withColumn("is_last", F.lead("pos").over(by_from).isNull()))
    frm, to = F.col("lv.from"), F.col("lv.to")
    issue = F.array_compact(F.array(
        F.when(F.col("rank") != F.col("pos"), F.lit("out_of_order")),
        F.when(F.col("prev_open") | (frm <= F.col("prev_to")), F.lit("overlap")),
        F.when(~F.col("prev_open") & (frm > F.col("prev_to") + 1), F.lit("gap")),
        F.when(to.isNull() & ~F.col("is_last"), F.lit("open_not_last")),
        F.when(to.isNotNull() & F.col("is_last"), F.lit("bounded_last"))))
    return (ranked.select("plan_idx", "companyID", F.col("pos").cast("int").alias("level_pos"),
                          F.explode(issue).alias("issue")))
