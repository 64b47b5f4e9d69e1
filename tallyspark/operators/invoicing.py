"""Contract invoicing: graduated tiers, pools, the four billing models and wallets.

All models run in one plan over the rule usage (itself one scan of the event
log): rules are grouped into pools whose key depends on the model, each pool
is priced on its first rule's tiers, pools are summed per contract-month,
and the model's formula is applied.  Prepaid wallets use a running sum over
the contract's earlier months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.functions import tiers
from tallyspark.operators.contracts import contract_rules
from tallyspark.operators.plan_terms import non_empty

POOLED = "volume_tiered"
ITEMIZED = "itemized_usage"
DEDUCTIBLE = "sum_minus_minimum"
PREPAID = "prepaid_with_overage"
TIERED_MODELS = [POOLED, ITEMIZED, DEDUCTIBLE]

SUCCESS = "SUCCESS"
NEEDS_OVERAGE_PRICE = "MANUAL_REVIEW_REQUIRED_NO_OVERAGE_PRICE"
UNKNOWN_MODEL = "UNKNOWN_BILLING_MODEL"
INVALID_TIER = "INVALID_TIER"

CONTRACT_KEYS = ["company_id", "contract_idx", "month"]


def price_graduated(rule_usage: DataFrame, companies: DataFrame) -> DataFrame:
    """Cost of each rule's monthly usage under its own tiers."""
    rules = contract_rules(companies).select("company_id", "contract_idx", "rule_idx", "tiers")
    df = rule_usage.join(rules, ["company_id", "contract_idx", "rule_idx"])
    return df.select("company_id", "contract_idx", "rule_idx", "month", "usage",
                     tiers.graduated_cost(F.col("usage"), F.col("tiers")).alias("cost"))


def _null_if_any_null(values: F.Column) -> F.Column:
    return F.when(F.count_if(values.isNull()) > 0, F.lit(None)).otherwise(F.sum(values))


def contract_months(rule_usage: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per company, contract and month with every model's inputs and amount.

    Columns: company_id, company_name, currency, contract_idx, month,
    billing_model, total_usage, billable_usage, raw_cost, fee, counts
    (alias -> usage), historical_usage, wallet_remaining, overage_actions,
    overage_price, charges (the units each tier took, as the model prices them),
    amount, invoice_status.
    """
    rules = contract_rules(companies)
    df = rule_usage.join(rules, ["company_id", "contract_idx", "rule_idx"])
    model = F.col("billing_model")
    bucket = F.when(non_empty(F.col("shared_bucket_name")), F.col("shared_bucket_name"))
    # Pool key: the whole contract for pooled and prepaid models, the bucket
    # (or the rule) for itemized, the rule otherwise.
    pool_key = (F.when(model.isin(POOLED, PREPAID), F.lit("all"))
                 .when(model == ITEMIZED, F.coalesce(F.concat(F.lit("b:"), bucket),
                                                     F.concat(F.lit("r:"), F.col("rule_idx").cast("string"))))
                 .otherwise(F.concat(F.lit("r:"), F.col("rule_idx").cast("string"))))
    terms = ["company_name", "company_currency", "billing_model", "minimum_monthly_actions", "minimum_monthly_fee",
             "prepaid_action_wallet"]
    pools = (df.groupBy(*CONTRACT_KEYS, *terms, pool_key.alias("pool_key"))
             .agg(F.sum("usage").cast("long").alias("pool_usage"),
                  F.min_by(F.struct("rule_idx", "tiers", "overage_price_per_unit"), F.col("rule_idx")).alias("first"),
                  F.collect_list(F.struct("alias", "usage")).alias("entries")))
    effective = F.when(model == POOLED,
                       F.greatest(F.col("pool_usage"), F.coalesce(F.col("minimum_monthly_actions"), F.lit(0))))\
        .otherwise(F.col("pool_usage"))
    pools = (pools.withColumn("effective_usage", effective.cast("long"))
             .withColumn("pool_cost", tiers.graduated_cost(F.col("effective_usage"), F.col("first.tiers")))
             .withColumn("pool_charges", F.struct(F.col("first.rule_idx").alias("rule_idx"), tiers.graduated_units(
                 F.col("effective_usage"), F.col("first.tiers")).alias("units"))))
    months = (pools.groupBy(*CONTRACT_KEYS, *terms)
              .agg(F.sum("pool_usage").cast("long").alias("total_usage"),
                   F.max("effective_usage").cast("long").alias("billable_usage"),
                   _null_if_any_null(F.col("pool_cost")).cast(schemas.AMOUNT).alias("raw_cost"),
                   F.max(F.col("first.overage_price_per_unit")).alias("overage_price"),
                   F.collect_list("pool_charges").alias("charges"),
                   F.map_from_entries(F.flatten(F.collect_list("entries"))).alias("counts")))
    contract = Window.partitionBy("company_id", "contract_idx").orderBy("month") \
        .rowsBetween(Window.unboundedPreceding, -1)
    wallet = F.coalesce(F.col("prepaid_action_wallet"), F.lit(0))
    months = (months
              .withColumn("fee", F.coalesce(F.col("minimum_monthly_fee"), F.lit(0)).cast(schemas.MONEY))
              .withColumn("historical_usage", F.coalesce(F.sum("total_usage").over(contract), F.lit(0)).cast("long"))
              .withColumn("wallet_remaining", F.greatest(F.lit(0), wallet - F.col("historical_usage")).cast("long"))
              .withColumn("overage_actions",
                          F.greatest(F.lit(0), F.col("total_usage") - F.col("wallet_remaining")).cast("long")))
    raw, fee = F.col("raw_cost"), F.col("fee")
    over, price = F.col("overage_actions"), F.col("overage_price")
    prepaid_amount = (F.when(over == 0, fee)
                       .when(price.isNotNull(), fee + over.cast("decimal(20,0)") * price)
                       .otherwise(F.lit(0)))
    amount = (F.when(model == PREPAID, prepaid_amount)
               .when(model.isin(*TIERED_MODELS) & raw.isNull(), F.lit(None))
               .when(model.isin(POOLED, ITEMIZED), F.greatest(raw, fee))
               .when(model == DEDUCTIBLE, F.greatest(raw - fee, fee)))
    status = (F.when(model == PREPAID,
                     F.when((over > 0) & price.isNull(), F.lit(NEEDS_OVERAGE_PRICE)).otherwise(F.lit(SUCCESS)))
               .when(model.isin(*TIERED_MODELS),
                     F.when(raw.isNull(), F.lit(INVALID_TIER)).otherwise(F.lit(SUCCESS)))
               .otherwise(F.lit(UNKNOWN_MODEL)))
    return months.select(
        "company_id", "company_name", F.col("company_currency").alias("currency"), "contract_idx", "month",
        "billing_model", "total_usage", "billable_usage", "raw_cost", "fee", "counts", "historical_usage",
        "wallet_remaining", "overage_actions", "overage_price", "charges", amount.cast(schemas.AMOUNT).alias("amount"),
        status.alias("invoice_status"))


def _for_model(months: DataFrame, model: str) -> DataFrame:
    return months.where(F.col("billing_model") == model)


def invoice_pooled(months: DataFrame) -> DataFrame:
    """volume_tiered: all rules summed, raised to the action minimum, first rule's tiers, fee floor."""
    return _for_model(months, POOLED).select(*CONTRACT_KEYS, "total_usage", "billable_usage", "raw_cost", "fee",
                                             "amount")


def invoice_itemized(months: DataFrame) -> DataFrame:
    """itemized_usage: each rule or bucket on its own tiers, summed, fee floor."""
    return _for_model(months, ITEMIZED).select(*CONTRACT_KEYS, "total_usage", "raw_cost", "fee", "amount")


def invoice_deductible(months: DataFrame) -> DataFrame:
    """sum_minus_minimum: rule costs summed, the fee deducted and also charged as the floor."""
    return _for_model(months, DEDUCTIBLE).select(*CONTRACT_KEYS, "total_usage", "raw_cost", "fee", "amount")


def wallet_drawdown(months: DataFrame) -> DataFrame:
    """prepaid_with_overage: usage drawn before each month, what remains, and the overage."""
    return _for_model(months, PREPAID).select(
        *CONTRACT_KEYS, F.col("total_usage").alias("month_usage"), "historical_usage", "wallet_remaining",
        "overage_actions")


def invoice_prepaid(months: DataFrame) -> DataFrame:
    """prepaid_with_overage: fee plus overage at the first rule's price, or review."""
    return _for_model(months, PREPAID).select(*CONTRACT_KEYS, "overage_actions", "fee", "amount", "invoice_status")


def monthly_invoices(months: DataFrame) -> DataFrame:
    """Every company-contract-month invoice, routed to its billing model."""
    return months.select(
        "company_id", "company_name", "currency", "contract_idx", F.col("month").alias("target_month"),
        F.col("billing_model").alias("billing_model_applied"), "invoice_status",
        F.col("counts").alias("raw_database_counts"), F.col("fee").alias("minimum_fee_enforced"),
        F.col("amount").alias("final_invoice_amount"))


LINE = "struct<line_type:string,rule_idx:int,tier_idx:int,quantity:decimal(18,4),unit_price:decimal(28,6),line_amount:decimal(28,6)>"


def _line(line_type: str, quantity, unit_price: F.Column, rule_idx=None) -> F.Column:
    """A line of one price, or NULL if its amount is 0."""
    amount = (quantity * unit_price).cast(schemas.AMOUNT)
    line = F.struct(F.lit(line_type).alias("line_type"), F.lit(rule_idx).alias("rule_idx"), F.lit(None).alias("tier_idx"),
                    quantity.alias("quantity"), unit_price.alias("unit_price"), amount.alias("line_amount"))
    return F.when(amount != 0, line.cast(LINE))


def invoice_lines(months: DataFrame) -> DataFrame:
    """Every invoice that has an amount, as the lines that add up to it.

    Tiered models have a usage line per tier that took units, the deducted fee
    and what is missing to the minimum; prepaid contracts have the fee and the
    overage.  Lines of one invoice are made within its row.
    """
    def usage_line(pool):
        return F.transform(pool["units"], lambda t: F.struct(
            F.lit("usage").alias("line_type"), pool["rule_idx"].alias("rule_idx"), t["tier_idx"].alias("tier_idx"),
            t["quantity"].alias("quantity"), t["unit_price"].alias("unit_price"),
            (t["quantity"] * t["unit_price"]).cast(schemas.AMOUNT).alias("line_amount")).cast(LINE))

    billed = months.where(F.col("amount").isNotNull() & (F.col("invoice_status") == SUCCESS))
    one, fee, model = F.lit(1).cast(schemas.QUANTITY), F.col("fee"), F.col("billing_model")
    deducted = F.when(model == DEDUCTIBLE, fee).otherwise(F.lit(0)).cast(schemas.AMOUNT)
    billed = billed.withColumn("usage_lines", F.flatten(F.transform("charges", usage_line)))
    used = F.aggregate("usage_lines", F.lit(0).cast(schemas.AMOUNT), lambda total, x: (total + x["line_amount"]).cast(schemas.AMOUNT))
    missing = F.greatest(F.lit(0).cast(schemas.AMOUNT), (fee - (used - deducted)).cast(schemas.AMOUNT))
    tiered = F.concat("usage_lines", F.array(_line("deductible", one, -deducted), _line("minimum", one, missing)))
    over = F.when(F.col("overage_actions") > 0, F.struct(
        F.lit("overage").alias("line_type"), F.lit(0).alias("rule_idx"), F.lit(None).alias("tier_idx"),
        F.col("overage_actions").alias("quantity"), F.col("overage_price").alias("unit_price"),
        (F.col("overage_actions").cast("decimal(20,0)") * F.col("overage_price")).cast(schemas.AMOUNT).alias("line_amount")).cast(LINE))
    lines = F.array_compact(F.when(model == PREPAID, F.array(_line("fee", one, fee), over)).otherwise(tiered))
    return (billed.select("company_id", "contract_idx", F.col("month").alias("target_month"), "currency", F.explode(lines).alias("line"))
            .select("company_id", "contract_idx", "target_month", "line.*", "currency"))
