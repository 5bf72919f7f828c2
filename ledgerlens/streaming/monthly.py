"""Monthly MRR and active subscribers kept current from a stream of ledger rows.

Each micro-batch reduces its Subscription rows to one total per month and
customer and stores those totals as its share of the state.  It then stores a new
version of the monthly table, in which the months that the batch touched are
computed from the totals of all batches, so late rows count in their own month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import month_of
from ledgerlens.functions.predicates import is_subscription
from ledgerlens.streaming.batches import read_batches, read_version, write_batch, write_version
from ledgerlens.streaming.runner import run_to_end, start

TOTALS_SCHEMA = "month date, customer_id string, amount double"
METRICS_SCHEMA = "month date, mrr double, active_customers bigint"


def stream_monthly_metrics(rows: DataFrame, state_dir: str, checkpoint: str, once: bool = True):
    """Keep the monthly table under ``state_dir`` current as ledger rows stream in."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        totals = (
            batch.where(is_subscription())
            .groupBy(month_of("timestamp").alias("month"), "customer_id")
            .agg(F.sum("amount").alias("amount"))
        )
        write_batch(totals, f"{state_dir}/totals", batch_id)
        spark = batch.sparkSession
        months = [r.month for r in spark.read.parquet(f"{state_dir}/totals/batch={batch_id}").select("month").distinct().collect()]
        touched = F.col("month").isin(months) if months else F.lit(False)
        before = read_version(spark, f"{state_dir}/metrics", METRICS_SCHEMA, before=batch_id)
        anew = _metrics(read_batches(spark, f"{state_dir}/totals", TOTALS_SCHEMA).where(touched))
        write_version(before.where(~touched).unionByName(anew).coalesce(1), f"{state_dir}/metrics", batch_id)

    query = start(rows, checkpoint, foreach_batch=apply, once=once)
    if once:
        run_to_end(query)
    return query


def _metrics(totals: DataFrame) -> DataFrame:
    customers = totals.groupBy("month", "customer_id").agg(F.sum("amount").alias("amount"))
    return customers.groupBy("month").agg(
        F.sum("amount").alias("mrr"), F.count("customer_id").alias("active_customers")
    )


def read_monthly_metrics(spark: SparkSession, state_dir: str) -> DataFrame:
    """MRR and distinct subscribers per month as stored by the last batch."""
    return read_version(spark, f"{state_dir}/metrics", METRICS_SCHEMA)
