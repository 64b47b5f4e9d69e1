"""Forecast of every customer's monthly usage, with a backtest of the same method.

A customer's usage per day over the past year is carried along a line fitted
to the usage of all customers together: single customers use too little to
show a trend of their own, while the whole grows or shrinks steadily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.session import checkpointed

HISTORY = 12      # months that a prediction rests on
LEAST_HISTORY = 6  # months that a newer customer's usage is spread over, at least
HORIZON = 3       # months predicted


def forecast_usage(usage: DataFrame, last_month: str) -> DataFrame:
    """Predict the three months after ``last_month``, and the three up to it from the usage before them.

    ``usage`` has company_id, month and usage; rows of one month add up, and
    months without a row count as 0.  ``last_month`` is the first day of the last
    complete month; later usage is ignored.  Customers without usage in the
    twelve months up to it are left out.
    """
    last = F.lit(last_month).cast("date")
    back = F.months_between(last, F.trunc("month", "month")).cast("int")
    shift = F.explode(F.create_map(F.lit("backtest"), F.lit(HORIZON), F.lit("forecast"), F.lit(0))).alias("kind", "shift")
    # ahead: months after the last one that the prediction may use
    known = (usage.where("usage <> 0").select("company_id", "usage", F.trunc("month", "month").alias("month"), back.alias("back"), shift)
             .where("back >= 0").withColumn("ahead", F.col("shift") - F.col("back")))
    # Decimals add up to the same sum in any order, so a rerun predicts the same.
    daily = (F.col("usage") / F.dayofmonth(F.last_day("month"))).cast("decimal(28,10)")
    recent = F.col("ahead").between(1 - HISTORY, 0)
    customers = checkpointed(known.groupBy("company_id", "kind", "shift").agg(
        F.coalesce(F.sum(F.when(recent, daily)), F.lit(0)).alias("daily"),
        F.coalesce(F.sum(F.when(recent, daily * (2 * F.col("ahead") + HISTORY - 1))), F.lit(0)).alias("tilt"),
        F.min(F.when(F.col("ahead") <= 0, F.col("ahead"))).alias("first"),
        (F.min("back") < HISTORY).alias("active"),
        F.array(*[F.coalesce(F.sum(F.when(F.col("ahead") == step, F.col("usage"))), F.lit(0)).cast(schemas.QUANTITY)
                  for step in range(1, HORIZON + 1)]).alias("actual")))
    # Least-squares line through the monthly totals; 0 is the middle of the history.
    squares = sum((month - (HISTORY - 1) / 2) ** 2 for month in range(HISTORY))
    line = customers.groupBy("kind").agg((F.sum("daily").cast("double") / HISTORY).alias("level"),
                                         (F.sum("tilt").cast("double") / 2 / squares).alias("slope"))

    def total(position):
        return F.greatest(F.col("level") + F.col("slope") * position, F.lit(0.0))

    months = F.least(F.greatest(1 - F.col("first"), F.lit(LEAST_HISTORY)), F.lit(HISTORY))
    middle = total((HISTORY - months) / 2)
    days = F.dayofmonth(F.last_day("month"))
    trend = F.when(middle > 0, total(F.col("step") + (HISTORY - 1) / 2) / middle).otherwise(1.0)
    predicted = F.coalesce(F.greatest(F.col("daily").cast("double") / months * trend * days, F.lit(0.0)), F.lit(0.0))
    return (customers.where("active").join(F.broadcast(line), "kind")  # one row for each kind
            .select("*", F.posexplode("actual").alias("step0", "used")).withColumn("step", F.col("step0") + 1)
            .withColumn("month", F.add_months(last, F.col("step") - F.col("shift")))
            .select("company_id", "month", "kind", predicted.alias("predicted"),
                    F.when(F.col("kind") == "backtest", F.col("used")).alias("actual")))
