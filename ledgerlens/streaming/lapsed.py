"""Failed customer payments that no retry collected in time, kept current from the ledger stream.

A payment and its retries share the part of the id after the first underscore.
Every batch stores its earliest failures and retries, and then a new version of the
list of lapsed payments, made from those of all batches.  So rows count in whatever
order they arrive: a late retry withdraws a payment reported before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import epoch_micros
from ledgerlens.functions.predicates import is_completed, is_revenue, label_is
from ledgerlens.schema import RETRY_ID_PREFIX
from ledgerlens.streaming.batches import read_batches, read_version, write_batch, write_version
from ledgerlens.streaming.runner import run_to_end, start

DAYS_TO_COLLECT = 7
LAPSED_SCHEMA = "transaction_id string, customer_id string, amount double, failed_at timestamp, lapsed_at timestamp"
_FACTS_SCHEMA = "key string, payment string, first struct<micros: bigint, customer_id: string, amount: double>"


def _earliest(facts: DataFrame) -> DataFrame:
    """The earliest failure of every payment, and the earliest retry of every key (``payment`` is null)."""
    return facts.groupBy("key", "payment").agg(F.min("first").alias("first"))


def stream_lapsed_payments(
    rows: DataFrame, state_dir: str, checkpoint: str, as_of, days: int = DAYS_TO_COLLECT, once: bool = True
):
    """Keep the list of payments that lapsed by ``as_of`` under ``state_dir`` while ledger rows stream in.

    A failed payment has a Failed row booked as Revenue and is no retry itself.
    It is collected by a Completed row of its retry at most ``days`` after its
    earliest failure.  Repeated rows, late rows and the split into batches do not
    change the final list; a batch replayed after a stop writes the same version.
    """
    is_retry = F.col("transaction_id").startswith(RETRY_ID_PREFIX)
    facts = rows.where((is_retry & is_completed()) | (~is_retry & label_is("payment_status", "Failed") & is_revenue())).select(
        F.expr("substr(transaction_id, instr(transaction_id, '_') + 1)").alias("key"),
        F.when(~is_retry, F.col("transaction_id")).alias("payment"),
        F.struct(F.unix_micros("timestamp").alias("micros"), "customer_id", "amount").alias("first"),
    )
    to_collect = days * 86_400_000_000
    last = epoch_micros(as_of) - to_collect

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(_earliest(batch), f"{state_dir}/facts", batch_id)
        known = _earliest(read_batches(batch.sparkSession, f"{state_dir}/facts", _FACTS_SCHEMA))
        retried = F.min(F.when(F.col("payment").isNull(), F.col("first.micros"))).over(Window.partitionBy("key"))
        failed = known.withColumn("retried", retried).where("payment IS NOT NULL").select("payment", "retried", "first.*")
        lapsed = failed.where(
            (F.col("micros") <= last) & (F.col("retried").isNull() | (F.col("retried") > F.col("micros") + to_collect))
        )
        current = lapsed.select(
            F.col("payment").alias("transaction_id"), "customer_id", "amount", F.timestamp_micros("micros").alias("failed_at"),
            F.timestamp_micros(F.col("micros") + to_collect).alias("lapsed_at"),
        )
        write_version(current, f"{state_dir}/lapsed", batch_id)

    query = start(facts, checkpoint, foreach_batch=apply, once=once)
    if once:
        run_to_end(query)
    return query


def read_lapsed_payments(spark: SparkSession, state_dir: str) -> DataFrame:
    """The list as of the last batch, one row per payment."""
    return read_version(spark, f"{state_dir}/lapsed", LAPSED_SCHEMA)


# The final list for payments lapsed by 2026-07-01 (DuckDB).
LAPSED_PAYMENTS_SQL = """
WITH failed AS (
  SELECT transaction_id, customer_id, amount, "timestamp" AS failed_at FROM txn_ledger
  WHERE NOT starts_with(transaction_id, 'RETRY_') AND payment_status = 'Failed' AND category = 'Revenue'
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY "timestamp", customer_id, amount) = 1
), retried AS (
  SELECT transaction_id, MIN("timestamp") AS retried_at FROM txn_ledger
  WHERE starts_with(transaction_id, 'RETRY_') AND payment_status = 'Completed' GROUP BY 1
)
SELECT f.transaction_id, f.customer_id, f.amount, f.failed_at, f.failed_at + INTERVAL 168 HOURS AS lapsed_at
FROM failed f
LEFT JOIN retried r ON r.transaction_id = 'RETRY_' || substr(f.transaction_id, instr(f.transaction_id, '_') + 1)
  AND r.retried_at <= f.failed_at + INTERVAL 168 HOURS
WHERE r.transaction_id IS NULL AND f.failed_at + INTERVAL 168 HOURS <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
"""
