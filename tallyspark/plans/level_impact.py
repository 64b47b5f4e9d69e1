"""What faults in a plan's price levels cost the customer or the vendor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.operators import rating
from tallyspark.operators.joins import checked_broadcast
from tallyspark.operators.plan_terms import plan_meters
from tallyspark.plans import plan_billing


def level_faults(plans: DataFrame) -> DataFrame:
    """Every fault of the levels that plans are priced by, with the levels mended.

    Well-formed levels are sorted by ``from``, each ends one unit before the next
    starts, and the last is open.  Issues: 'unordered' (level_idx NULL), and by
    0-based stored position 'bounded_last', 'open_early', 'overlap', and 'gap'
    where no other level holds the units between.  Plans with a level that lacks
    its start or price are left out.

    Columns: company_id, plan_idx, pricing_model, SingalActionCost,
    minMonthlyCost, levels, issue, level_idx, mended (only this fault set right)
    and well_formed (all set right).
    """
    leveled = plan_meters(plans).where(
        (F.col("meter_source") != "service_pricing") & (F.size("levels") > 0) & ~F.col("pricing_model").eqNullSafe("flat")
        & ~F.exists("levels", lambda lv: lv["from"].isNull() | lv["actionCost"].isNull()))
    terms = leveled.select("company_id", "plan_idx", "pricing_model", "SingalActionCost", "minMonthlyCost", "levels")
    each = terms.select("company_id", F.posexplode("levels").alias("pos", "lv")).withColumn("from", F.col("lv.from"))
    by_from = Window.partitionBy("company_id").orderBy("from", "pos")
    below = Window.partitionBy("company_id").orderBy("from").rangeBetween(Window.unboundedPreceding, -1)
    open_end = F.lit((1 << 63) - 1)
    each = (each.withColumn("rank", F.row_number().over(by_from) - 1)
            .withColumn("end", F.lead("from").over(by_from) - 1)
            .withColumn("reach", F.max(F.coalesce("lv.to", open_end)).over(below))
            .withColumn("bridged", F.coalesce(F.lead("reach").over(by_from) >= F.col("end"), F.lit(False))))
    to, end = F.col("lv.to"), F.col("end")
    issue = (F.when(end.isNull(), F.when(to.isNotNull(), "bounded_last"))
             .when(to.isNull(), "open_early").when(to > end, "overlap").when((to < end) & ~F.col("bridged"), "gap"))
    fault = F.when(issue.isNotNull(), F.struct(issue.alias("issue"), F.col("pos").alias("level_idx"), end.alias("end")))
    ranked = each.groupBy("company_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "lv", "end"))).alias("ranked"),
        F.collect_list(fault).alias("faults"), F.max(F.col("rank") != F.col("pos")).alias("unordered"))
    order = F.struct(F.lit("unordered").alias("issue"), F.lit(None).cast("int").alias("level_idx"),
                     F.lit(None).cast("long").alias("end"))
    found = ranked.select(
        "company_id", F.transform("ranked", lambda x: x["lv"]).alias("in_order"),
        F.transform("ranked", lambda x: x["lv"].withField("to", x["end"])).alias("well_formed"),
        F.explode(F.concat("faults", F.when(F.col("unordered"), F.array(order)).otherwise(F.array().cast(
            "array<struct<issue:string,level_idx:int,end:bigint>>")))).alias("fault"))
    at = F.col("fault.level_idx")
    level = F.get("levels", at).withField("to", F.col("fault.end"))
    one_mended = F.concat(F.slice("levels", F.lit(1), at), F.array(level), F.slice("levels", at + 2, F.size("levels")))
    return found.join(terms, "company_id").select(
        *terms.columns, "fault.issue", "fault.level_idx", F.when(at.isNull(), F.col("in_order")).otherwise(one_mended).alias("mended"),
        "well_formed")


def plan_level_impact(events: DataFrame, plans: DataFrame) -> DataFrame:
    """Months whose payment a fault of the plan's levels changes, with the bill under well-formed levels.

    A month is listed under each fault that changes its payment by itself; the
    difference covers all faults together.  Usage is metered once and every
    version of the levels prices the same monthly totals.
    """
    bills = plan_billing.plan_billing_report(events, plans, "MONTH")
    faults = checked_broadcast(level_faults(plans))
    n = F.col("transaction_count")
    priced = bills.join(faults, "company_id").select(
        "company_id", "plan_idx", F.col("period_start").alias("month"), "issue", "level_idx", "transaction_count",
        "total_payment", "currency", rating.minimum_charge(F.col("active_days"), F.col("minMonthlyCost")).alias("minimum"),
        *[plan_billing.price_period_total(n, levels).alias(f"by_{levels}") for levels in ("levels", "mended", "well_formed")])
    well_formed = rating.floored_total(F.col("minimum"), F.col("by_well_formed"))
    return priced.where(~F.col("by_levels").eqNullSafe(F.col("by_mended"))).select(
        "company_id", "plan_idx", "month", "issue", "level_idx", "transaction_count", "total_payment",
        well_formed.alias("well_formed_payment"),
        (F.col("total_payment") - well_formed).cast(schemas.CENTS).alias("difference"), "currency")
