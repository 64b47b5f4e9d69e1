"""Prepaid wallets, kept current as events stream in.

An action is one session billed under one rule in one month, and it counts on
the day of its earliest event.  A late event can move an action to an earlier
day, so each micro-batch stores the first day of its actions, compares them with
those of the batches before it, and stores the changes: an action more on a day,
or one less where it counted before.  Both are stored under the batch's number.
A batch that is repeated after a stop replaces what it had stored, so nothing is
lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.functions import periods
from tallyspark.operators import contracts
from tallyspark.operators.invoicing import PREPAID
from tallyspark.sources.stores import COMMIT, overwrite_table
from tallyspark.streaming.tables import stream_table

ACTION = ["company_id", "contract_idx", "month", "rule_idx", "session_id"]
ACTION_DAYS = "company_id string, contract_idx int, rule_idx int, session_id string, day date, batch long, month date"
CHANGES = "company_id string, contract_idx int, day date, actions long"
# events that match no rule stand for the contract itself, which then has a wallet without any action
NO_RULE, NO_SESSION = -1, ""


def prepaid_companies(companies: DataFrame) -> DataFrame:
    """Companies with a prepaid contract."""
    return companies.where(F.exists("contract_configurations", lambda c: c["billing_model"] == PREPAID))


def action_days(events: DataFrame, companies: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """The day of every event that uses a prepaid wallet, by action."""
    matched = contracts.rule_events(events, prepaid_companies(companies), taxonomy)
    found = F.col("rule_idx").isNotNull() & F.col("session_id").isNotNull()
    return matched.select("company_id", "contract_idx", "month", F.when(found, F.col("rule_idx")).otherwise(NO_RULE).alias("rule_idx"),
                          F.when(found, F.col("session_id")).otherwise(NO_SESSION).alias("session_id"), periods.event_date().alias("day"))


def day_changes(days: DataFrame, known: DataFrame) -> DataFrame:
    """How the first ``days`` of some actions change the number of actions per day, given the days ``known`` before."""
    before = known.groupBy(*ACTION).agg(F.min("day").alias("before"))
    moved = days.join(before, ACTION, "left").where("before IS NULL OR day < before")
    counts = (F.col("rule_idx") != NO_RULE).cast("long")
    changes = F.array(F.struct(F.col("day"), counts.alias("actions")), F.struct(F.col("before").alias("day"), (-counts).alias("actions")))
    return (moved.select("company_id", "contract_idx", F.inline(changes)).where("day IS NOT NULL")
            .groupBy("company_id", "contract_idx", "day").agg(F.sum("actions").alias("actions")))


def run_wallet_changes(spark: SparkSession, source: str, companies: DataFrame, taxonomy: DataFrame, checkpoint: str,
                       target: str, max_files_per_trigger: int | None = None) -> None:
    """Process all event files now in ``source``, which a restart does not read again, and store the daily changes in ``target``.

    The first days of all actions are kept beside it, in ``<target>_actions``, by
    batch and month; a batch reads only the months that it has events of.
    """
    actions = f"{target}_actions"
    days = action_days(stream_table(spark, source, schemas.EVENTS, max_files_per_trigger), companies, taxonomy)

    def store(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy(*ACTION).agg(F.min("day").alias("day")).hint("rebalance", "month")
        overwrite_table(first, f"{actions}/batch={batch_id}", "month")
        stored = batch.sparkSession.read.schema(ACTION_DAYS).parquet(actions)
        new = stored.where(F.col("batch") == batch_id)
        months = [row.month for row in new.select("month").distinct().collect()]
        known = stored.where((F.col("batch") < batch_id) & F.col("month").isin(months))
        day_changes(new.drop("batch"), known).write.mode("overwrite").options(**COMMIT).parquet(f"{target}/batch={batch_id}")

    (days.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def wallet_balances(changes: DataFrame, companies: DataFrame) -> DataFrame:
    """What each prepaid wallet holds after all stored changes, and the day on which overage began.

    Works on the daily numbers of a contract, not on its sessions.
    """
    docs = companies.select("company_id", F.posexplode("contract_configurations").alias("contract_idx", "c"))
    wallets = docs.where(F.col("c.billing_model") == PREPAID).where(F.size("c.payment_rules") > 0).select(
        "company_id", "contract_idx", F.coalesce("c.prepaid_action_wallet", F.lit(0)).alias("wallet"))
    daily = changes.groupBy("company_id", "contract_idx", "day").agg(F.sum("actions").alias("actions"))
    until = Window.partitionBy("company_id", "contract_idx").orderBy("day")
    used = daily.join(wallets, ["company_id", "contract_idx"]).withColumn("used", F.sum("actions").over(until))
    return (used.groupBy("company_id", "contract_idx", "wallet")
            .agg(F.sum("actions").alias("used_actions"), F.min(F.when(F.col("used") > F.col("wallet"), F.col("day"))).alias("overage_from"))
            .select("company_id", "contract_idx", "wallet", "used_actions",
                    F.greatest(F.lit(0), F.col("wallet") - F.col("used_actions")).cast("long").alias("remaining_actions"), "overage_from"))
