"""The derived tables (marts): built as a whole, or brought up to date after a load.

An update looks only at transactions that a load changed.  Sums are computed anew
for the months and segments those belong to.  Cohort tables count customers, so
there the changed customers' old counts are subtracted and their new ones added.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import month_of, percent
from ledgerlens.functions.predicates import is_revenue, is_subscription
from ledgerlens.operators import customers, retention, revenue
from ledgerlens.session import ensure_checkpoint_dir
from ledgerlens.sources.store import publish_folder

# Columns of the ledger that a mart depends on.
USED_COLUMNS = (
    "transaction_id", "timestamp", "customer_id", "amount", "transaction_type", "category", "region", "customer_type",
)


def _replace(rows: DataFrame, root: str, name: str) -> None:
    """Write a mart beside the stored one and put it in its place once it is complete."""
    target = f"{root.rstrip('/')}/{name}"
    staged = f"{target}.staged-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(staged)
    publish_folder(rows.sparkSession, staged, target)


def changed_rows(before: DataFrame, after: DataFrame, transaction_ids: DataFrame) -> DataFrame:
    """Old and new rows of the transactions that really changed, with ``sign`` -1 and 1.

    ``transaction_ids`` lists those that may have changed, such as the ids of a
    load; only they are compared.  A row that is equal in both ledgers cancels out.
    """
    ids = transaction_ids.select("transaction_id").distinct()
    old, new = (rows.select(*USED_COLUMNS).join(ids, "transaction_id", "left_semi") for rows in (before, after))
    signed = old.withColumn("sign", F.lit(-1)).unionAll(new.withColumn("sign", F.lit(1)))
    return signed.groupBy(*USED_COLUMNS).agg(F.sum("sign").alias("sign")).where("sign <> 0")


def _cohort_counts(tx: DataFrame, of_customers: DataFrame, sign: int) -> DataFrame:
    own = tx.join(of_customers, "customer_id", "left_semi")
    return retention.monthly_cohort_retention(own).select(
        "cohort_month", "months_since_first", (F.col("active_customers") * sign).alias("active_customers")
    )


def update_marts(before: DataFrame, after: DataFrame, transaction_ids: DataFrame, root: str) -> None:
    """Bring the marts under ``root`` from the ledger ``before`` a load to the one ``after`` it.

    Both ledgers have one row per transaction.  Months and segments without a
    changed transaction keep their stored values; without any change no table is
    written.  Afterwards the marts equal what
    :func:`ledgerlens.sources.store.materialize_marts` makes of ``after``.  Each
    table is replaced as a whole once its new version is complete, and running the
    update again after a stop is not safe for the cohorts: rebuild the marts then.
    """
    spark = after.sparkSession
    ensure_checkpoint_dir(spark)
    changed = changed_rows(before, after, transaction_ids).checkpoint()
    subscriptions = changed.where(is_subscription())
    months = [r.month for r in subscriptions.select(month_of("timestamp").alias("month")).distinct().collect()]
    if months:
        stored = spark.read.parquet(f"{root}/monthly_metrics")
        anew = revenue.monthly_metrics(after.where(month_of("timestamp").isin(months)))
        monthly = stored.where(~F.col("month").isin(months)).unionByName(anew)

        touched = subscriptions.select("customer_id").distinct()
        stored = spark.read.parquet(f"{root}/cohort_retention").select("cohort_month", "months_since_first", "active_customers")
        cohorts = (
            stored.unionAll(_cohort_counts(before, touched, -1)).unionAll(_cohort_counts(after, touched, 1))
            .groupBy("cohort_month", "months_since_first").agg(F.sum("active_customers").alias("active_customers"))
            .where("active_customers <> 0")
        )
        size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
        cohorts = cohorts.withColumn("cohort_size", size)
        _replace(monthly, root, "monthly_metrics")
        _replace(
            cohorts.withColumn("retention_rate", percent(F.col("active_customers"), F.col("cohort_size"))), root, "cohort_retention"
        )
    segments = changed.where(is_revenue()).select(
        F.col("customer_type").alias("_type"), F.col("region").alias("_region")
    ).distinct().checkpoint()
    if not segments.isEmpty():
        same = F.expr("customer_type <=> _type AND region <=> _region")
        stored = spark.read.parquet(f"{root}/customer_segments")
        anew = customers.customer_segments(after.join(segments, same, "left_semi"), sales_only=False)
        _replace(stored.join(segments, same, "left_anti").unionByName(anew), root, "customer_segments")
