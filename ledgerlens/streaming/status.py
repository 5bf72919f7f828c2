"""Applying the payment status feed to a stored ledger as events arrive.

The ledger is stored once, by month.  Each micro-batch rewrites the months in which
an event changes a transaction.  Every row keeps the event that it was last given, so
late and redelivered events, and events of the same time in different batches, give
the same ledger as one merge of the whole feed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schema import LEDGER_COLUMNS, struct_for
from ledgerlens.session import ensure_checkpoint_dir
from ledgerlens.sources.store import LAYOUT_COLUMNS, PARTITION_COLUMN, publish_folder, with_changes, write_ledger
from ledgerlens.streaming.runner import run_to_end, start

EVENT_TYPE = (
    T.StructType().add("updated_at", T.TimestampType()).add("event_id", T.StringType()).add("payment_status", T.StringType())
)


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    schema = struct_for(LEDGER_COLUMNS).add("event", EVENT_TYPE).add(PARTITION_COLUMN, "date")
    return spark.read.schema(schema).parquet(folder)


def _store_once(ledger: DataFrame, folder: str) -> None:
    """Store the ledger unless it is there; the folder gets its name only when it is complete."""
    spark = ledger.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return
    staged = f"{folder}-{uuid.uuid4().hex[:12]}"
    write_ledger(ledger.select(*LEDGER_COLUMNS, F.lit(None).cast(EVENT_TYPE).alias("event")), staged)
    publish_folder(spark, staged, folder)


def apply_events(events: DataFrame, folder: str) -> None:
    """Give the stored transactions their latest event among ``events``, unless they had a later one.

    Months without a changed transaction keep their files.  Months are replaced one
    after another; applying the same events again completes a write that stopped.
    """
    spark = events.sparkSession
    ensure_checkpoint_dir(spark)
    latest = events.groupBy("transaction_id").agg(
        F.max(F.struct("updated_at", "event_id", "payment_status")).alias("next")
    ).where("next.updated_at IS NOT NULL")
    newer = F.expr("CASE WHEN event IS NOT NULL THEN next > event ELSE updated_at IS NULL OR next.updated_at > updated_at END")
    stored = _stored(spark, folder)
    changes = (
        stored.select("transaction_id", "updated_at", "event", *LAYOUT_COLUMNS).join(latest, "transaction_id").where(newer)
        .select("transaction_id", *LAYOUT_COLUMNS, F.col("next").alias("change")).checkpoint()
    )
    months = [r[0] for r in changes.select(PARTITION_COLUMN).distinct().collect()]
    if not months:
        return
    merged = with_changes(stored.where(F.col(PARTITION_COLUMN).isin(months)), changes).withColumns({
        "payment_status": F.when(F.col("change").isNotNull(), F.col("change.payment_status")).otherwise(F.col("payment_status")),
        "updated_at": F.coalesce("change.updated_at", "updated_at"),
        "event": F.coalesce("change", "event"),
    })
    write_ledger(merged.drop("change"), folder, replace_months_only=True)


def stream_status_upsert(ledger: DataFrame, updates: DataFrame, state_dir: str, checkpoint: str, once: bool = True):
    """Keep the ledger stored under ``state_dir`` equal to ``ledger`` merged with every event seen.

    ``ledger`` has one row per transaction id (see
    :func:`ledgerlens.operators.ledger.dedupe_ledger`); ``updates`` is the
    streaming feed.
    """
    folder = f"{state_dir}/ledger"
    _store_once(ledger, folder)

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_events(batch, folder)

    query = start(updates, checkpoint, foreach_batch=apply, once=once)
    if once:
        run_to_end(query)
    return query


def current_ledger(spark: SparkSession, state_dir: str, columns) -> DataFrame:
    """The stored ledger as of the last batch, one row per transaction id."""
    return _stored(spark, f"{state_dir}/ledger").select(*columns)
