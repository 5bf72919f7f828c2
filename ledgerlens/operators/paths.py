"""Common sequences of plan upgrades, add-ons and downgrades.

Paths are grown one step at a time.  For every customer and path only the earliest
time at which the customer has completed it is kept: whatever can follow the path at
all can follow it from there.  A path is grown only while enough customers follow it,
since a longer path never has more followers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.predicates import is_revenue
from ledgerlens.session import ensure_checkpoint_dir

PLAN_CHANGES = ("Upgrade", "Downgrade", "Add-on")
MIN_CUSTOMERS = 10
MIN_PERCENT = 1


def plan_steps(tx: DataFrame) -> DataFrame:
    """Each customer's plan changes, such as ``Pro Upgrade``, with their times; repeats count once."""
    changes = tx.where(is_revenue() & F.col("transaction_type").isin(*PLAN_CHANGES) & F.col("subscription_plan").isNotNull())
    step = F.concat_ws(" ", "subscription_plan", "transaction_type").alias("step")
    return changes.select("customer_id", "timestamp", step).distinct()


def upgrade_paths(tx: DataFrame, min_customers: int = MIN_CUSTOMERS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Paths of any length that enough customers follow, with the number and share of those customers.

    A customer follows a path if it took the steps in this order at rising times,
    other steps between them or not.  A path needs ``min_customers`` followers and
    ``min_percent`` percent of all customers with a step.
    """
    ensure_checkpoint_dir(tx.sparkSession)
    steps = plan_steps(tx).checkpoint()
    everyone = steps.select("customer_id").distinct().count()
    needed = max(min_customers, -(-everyone * min_percent // 100))
    reached = steps.groupBy("customer_id", F.array("step").alias("path")).agg(F.min("timestamp").alias("reached_at"))
    levels = []
    while not levels or not levels[-1].isEmpty():
        common = reached.groupBy("path").agg(F.count("*").alias("customers")).where(F.col("customers") >= needed).checkpoint()
        if not levels:  # a step that is rare alone is in no common path
            steps = steps.join(common.select(F.col("path")[0].alias("step")), "step", "left_semi")
        levels.append(common)
        reached = (
            reached.join(common, "path", "left_semi").join(steps, "customer_id").where("timestamp > reached_at")
            .groupBy("customer_id", F.concat("path", F.array("step")).alias("path"))
            .agg(F.min("timestamp").alias("reached_at"))
            .checkpoint()
        )
    return reduce(DataFrame.unionAll, levels).select(
        F.array_join("path", " > ").alias("path"),
        F.size("path").cast("bigint").alias("steps"),
        "customers",
        (F.col("customers") / F.lit(everyone)).alias("share"),
    )
