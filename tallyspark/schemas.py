"""Explicit schemas of the billing tables; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 6)          # prices, fees
QUANTITY = T.DecimalType(18, 4)       # weighted counts, weights, tier bounds
AMOUNT = T.DecimalType(28, 6)         # unrounded amounts
CENTS = T.DecimalType(28, 2)          # rounded amounts

EVENT_COLUMNS = ["company_id", "event_timestamp", "service_name", "event_name",
                 "flow_id", "form_name", "session_id", "ingested_at"]

EVENTS = T.StructType([
    T.StructField("company_id", T.StringType()),
    T.StructField("event_timestamp", T.TimestampNTZType()),
    T.StructField("service_name", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("flow_id", T.StringType()),
    T.StructField("form_name", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

EVENT_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])

LEVEL = T.StructType([
    T.StructField("level", T.IntegerType()),
    T.StructField("from", T.LongType()),
    T.StructField("to", T.LongType()),
    T.StructField("actionCost", MONEY),
    T.StructField("actionCurrency", T.StringType()),
])

WEIGHTED_ACTION = T.StructType([
    T.StructField("event_name", T.StringType()),
    T.StructField("weight", QUANTITY),
    T.StructField("display_name", T.StringType()),
])

BILLING_RULES = T.StructType([
    T.StructField("pricing_model", T.StringType()),
    T.StructField("weighted_actions", T.ArrayType(WEIGHTED_ACTION)),
    T.StructField("service_pricing", T.MapType(T.StringType(), MONEY)),
    T.StructField("event_name_filter", T.StringType()),
    T.StructField("service_name_filters", T.ArrayType(T.StringType())),
    T.StructField("action_expression", T.StringType()),
    T.StructField("additional_filters", T.StringType()),
    T.StructField("weighted_events", T.MapType(T.StringType(), QUANTITY)),
])

ACTION_FLAGS = ["sessionReturnToCustomer", "oneComponentWorkedWithoutReturn", "chargeRegardlessOfReturn",
                "anyTouchAnyCharge", "comboDependent", "usingOneServiceOrMore", "openAccount",
                "notDetailedInAgreement"]

TYPE_OF_ACTION = T.StructType([T.StructField(name, T.BooleanType()) for name in ACTION_FLAGS])

PLAN_FIELDS = [
    T.StructField("companyname", T.StringType()),
    T.StructField("companyID", T.StringType()),
    T.StructField("bqCompanyId", T.StringType()),
    T.StructField("services", T.ArrayType(T.StringType())),
    T.StructField("annualFixedPayment", T.LongType()),
    T.StructField("minimumMonthlyActions", T.LongType()),
    T.StructField("SingalActionCost", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("minMonthlyCost", MONEY),
    T.StructField("levels", T.ArrayType(LEVEL)),
    T.StructField("billing_rules", BILLING_RULES),
    T.StructField("typeOfAction", TYPE_OF_ACTION),
]

PLAN_DOCUMENT = T.StructType(PLAN_FIELDS)
PLANS = T.StructType([T.StructField("plan_idx", T.LongType())] + PLAN_FIELDS)

TIER = T.StructType([
    T.StructField("from_num_actions", QUANTITY),
    T.StructField("up_to_num_actions", T.StringType()),
    T.StructField("price_per_unit", MONEY),
])

PAYMENT_RULE = T.StructType([
    T.StructField("event_name", T.StringType()),
    T.StructField("service_name", T.StringType()),
    T.StructField("flow_id", T.ArrayType(T.StringType())),
    T.StructField("form_name", T.StringType()),
    T.StructField("shared_bucket_name", T.StringType()),
    T.StructField("overage_price_per_unit", MONEY),
    T.StructField("tiers", T.ArrayType(TIER)),
])

CONTRACT = T.StructType([
    T.StructField("contract_start_date", T.DateType()),
    T.StructField("contract_end_date", T.DateType()),
    T.StructField("billing_model", T.StringType()),
    T.StructField("minimum_monthly_actions", T.LongType()),
    T.StructField("minimum_monthly_fee", MONEY),
    T.StructField("fixed_yearly_fee", MONEY),
    T.StructField("prepaid_action_wallet", T.LongType()),
    T.StructField("payment_rules", T.ArrayType(PAYMENT_RULE)),
])

COMPANIES = T.StructType([
    T.StructField("company_id", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("contract_configurations", T.ArrayType(CONTRACT)),
])

TAXONOMY = T.StructType([
    T.StructField("raw_event_name", T.StringType()),
    T.StructField("billable_event", T.StringType()),
    T.StructField("enum_name", T.StringType()),
])

TERM_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
    T.StructField("target", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("record_id", T.StringType()),
    T.StructField("payload", T.StringType()),
])

FORM_LEVEL = T.StructType([
    T.StructField("from", T.StringType()),
    T.StructField("to", T.StringType()),
    T.StructField("actionCost", T.StringType()),
    T.StructField("actionCurrency", T.StringType()),
])

PLAN_FORMS = T.StructType([
    T.StructField("form_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
    T.StructField("mode", T.StringType()),
    T.StructField("companyID", T.StringType()),
    T.StructField("companyname", T.StringType()),
    T.StructField("bqCompanyId", T.StringType()),
    T.StructField("services", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("annualFixedPayment", T.StringType()),
    T.StructField("minimumMonthlyActions", T.StringType()),
    T.StructField("SingalActionCost", T.StringType()),
    T.StructField("minMonthlyCost", T.StringType()),
    T.StructField("levels", T.ArrayType(FORM_LEVEL)),
    T.StructField("billing_rules", T.StructType([
        T.StructField("pricing_model", T.StringType()),
        T.StructField("service_pricing", T.ArrayType(T.StructType([
            T.StructField("service_name", T.StringType()),
            T.StructField("price", T.StringType()),
        ]))),
        T.StructField("service_name_filters", T.StringType()),
        T.StructField("event_name_filter", T.StringType()),
    ])),
    T.StructField("typeOfAction", T.StringType()),
])

MINIMUM_SCHEDULE = T.StructType([
    T.StructField("company_id", T.StringType()),
    T.StructField("effective_from", T.DateType()),
    T.StructField("unit_price", MONEY),
    T.StructField("monthly_floor", MONEY),
    T.StructField("currency", T.StringType()),
])

TABLES = {
    "usage_events": EVENTS,
    "event_files": EVENT_FILES,
    "billing_plans": PLANS,
    "company_contracts": COMPANIES,
    "event_taxonomy": TAXONOMY,
    "term_changes": TERM_CHANGES,
    "plan_forms": PLAN_FORMS,
    "minimum_schedule": MINIMUM_SCHEDULE,
}
