"""Passing each event on once while a feed streams in with repeats.

Events are remembered until they are older than a delay, counted back from the latest
event seen.  An older row is late: it is passed on with a mark, because its event may
have been passed on before and forgotten.  So the memory stays as small as the delay
allows, and no event is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.streaming.batches import read_batches, read_version, write_batch, write_version
from ledgerlens.streaming.runner import run_to_end, start

DELAY_DAYS = 30
EVENT_COLUMNS = ("event_id", "transaction_id", "payment_status", "updated_at")
PASSED_SCHEMA = "event_id string, transaction_id string, payment_status string, updated_at timestamp, late boolean"
RECENT_SCHEMA = "event_id string, time_us bigint"
# Rows whose running maximum is computed in one task.
CHUNK_ROWS = 100_000


def mark_late(rows: DataFrame, latest_before: int | None, delay_us: int) -> DataFrame:
    """Mark rows more than the delay older than the latest row above them.

    ``rows`` have their place as ``file`` and ``row_index`` and their time as
    ``time_us``.  The latest time is found per chunk of rows first, so that no task
    orders a whole batch; only one row per chunk is ordered in one place.
    """
    rows = rows.withColumn("chunk", F.floor(F.col("row_index") / CHUNK_ROWS))
    above = Window.rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy("file", "chunk").agg(F.max("time_us").alias("latest")).select(
        "file", "chunk", F.max("latest").over(above.orderBy("file", "chunk")).alias("latest_in_chunks_above")
    )
    in_chunk = F.max("time_us").over(above.partitionBy("file", "chunk").orderBy("row_index"))
    latest = F.greatest(in_chunk, "latest_in_chunks_above", F.lit(latest_before).cast("bigint"))
    return rows.join(chunks, ["file", "chunk"]).withColumn("late", F.coalesce(F.col("time_us") < latest - delay_us, F.lit(False)))


def stream_pass_once(events: DataFrame, state_dir: str, checkpoint: str, delay_days: int = DELAY_DAYS, once: bool = True):
    """Pass the events of a stream of Parquet files on to ``state_dir``, each event id once.

    A batch stores what it passes on and the events to remember after it, both under
    its own number, so a batch that is repeated after a stop replaces its own output.
    Rows without an event id cannot be told apart and are all passed on.
    """
    delay_us = delay_days * 24 * 3600 * 1_000_000
    placed = events.select(
        *EVENT_COLUMNS, F.unix_micros("updated_at").alias("time_us"), F.col("_metadata.row_index").alias("row_index"),
        F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("file"),
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        recent = read_version(spark, f"{state_dir}/recent", RECENT_SCHEMA, before=batch_id)
        marked = mark_late(batch, recent.agg(F.max("time_us")).first()[0], delay_us)
        place = F.struct("file", "row_index")
        first = marked.groupBy("event_id", F.when(F.col("event_id").isNull(), place).alias("unnamed")).agg(
            F.min_by(F.struct(*EVENT_COLUMNS[1:], "late"), place).alias("event")
        )
        passed = first.join(recent, "event_id", "left_anti").select("event_id", "event.*")
        write_batch(passed, f"{state_dir}/passed", batch_id)
        stored = spark.read.schema(PASSED_SCHEMA).parquet(f"{state_dir}/passed/batch={batch_id}")
        known = recent.unionAll(stored.select("event_id", F.unix_micros("updated_at")))
        latest = known.agg(F.max("time_us")).first()[0]
        kept = known.where(F.col("time_us") >= latest - delay_us) if latest is not None else known
        write_version(kept, f"{state_dir}/recent", batch_id)

    query = start(placed, checkpoint, foreach_batch=apply, once=once)
    if once:
        run_to_end(query)
    return query


def passed_events(spark: SparkSession, state_dir: str) -> DataFrame:
    """The events passed on so far."""
    return read_batches(spark, f"{state_dir}/passed", PASSED_SCHEMA)
