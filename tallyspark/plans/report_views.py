"""Views over the plan billing report: headline figures and display text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark import schemas


def billing_kpis(report: DataFrame) -> DataFrame:
    """Totals, period count, mean payment per period and currency of the earliest period."""
    total = F.coalesce(F.sum("total_payment"), F.lit(0)).cast(schemas.CENTS)
    out = (report.groupBy("company_id")
           .agg(F.sum("transaction_count").cast(schemas.QUANTITY).alias("total_transactions"),
                total.alias("total_payment"),
                F.count(F.lit(1)).alias("period_count"),
                F.min_by("currency", "period_start").alias("first_currency")))
    mean = F.round(F.col("total_payment") / F.col("period_count").cast("decimal(20,0)"), 6).cast(schemas.AMOUNT)
    return out.select("company_id", "total_transactions", "total_payment", "period_count", mean.alias("mean_payment"),
                      F.coalesce(F.col("first_currency"), F.lit("USD")).alias("currency"))


def currency_symbol(code: F.Column) -> F.Column:
    """'$' for USD, '₪' for ILS, otherwise the code itself."""
    return F.when(code == "USD", F.lit("$")).when(code == "ILS", F.lit("₪")).otherwise(code)


def grouped_number(value: F.Column, max_decimals: int) -> F.Column:
    """en-US text: rounded half-up to ``max_decimals``, thousands grouped, trailing fractional zeros dropped."""
    text = F.format_number(F.round(value, max_decimals), max_decimals)
    return F.regexp_replace(text, r"\.?0+$", "") if max_decimals > 0 else text


def format_report(report: DataFrame) -> DataFrame:
    """Display text of counts and money in en-US format with currency symbols."""
    money = F.format_number(F.round(F.col("total_payment"), 2), 2)
    payment_text = F.when(F.col("total_payment").isNotNull(),
                          F.concat(F.coalesce(currency_symbol(F.col("currency")), F.lit("")), money))
    return report.select("company_id", "period_start", "time_label",
                         grouped_number(F.col("transaction_count"), 3).alias("transactions_text"),
                         payment_text.alias("payment_text"))
