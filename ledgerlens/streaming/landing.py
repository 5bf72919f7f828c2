"""Continuous loading of raw CSV rows into the ledger, with a quarantine.

Each micro-batch is parsed and judged like a batch load.  Accepted rows are
appended to the ledger partitioned by month and load batch, rejected rows to
the quarantine partitioned by load batch; both writes overwrite only the
current batch's partitions, so a batch replayed after a stop replaces its
own rows and every raw row ends up stored exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import month_of
from ledgerlens.schema import SOURCE_COLUMNS, struct_for
from ledgerlens.sources.landing import judge_rows
from ledgerlens.streaming.runner import run_to_end, start

LINEAGE_COLUMNS = ("source_file", "line_no", "load_batch")


def stream_load_landing(raw: DataFrame, ledger_dir: str, quarantine_dir: str, checkpoint: str,
                        once: bool = True):
    """Load a stream of raw rows (``txn_landing`` layout) into ledger and quarantine folders."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        judged = judge_rows(batch, keep_text=True).withColumn("load_batch", F.lit(batch_id).cast("bigint"))
        (
            judged.where(F.col("accepted"))
            .select(*SOURCE_COLUMNS, "source_file", "line_no", "load_batch",
                    month_of("timestamp").alias("txn_month"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("txn_month", "load_batch")
            .parquet(ledger_dir)
        )
        (
            judged.where(~F.col("accepted"))
            .select("source_file", "line_no", "original.*", "reasons", "load_batch")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_batch")
            .parquet(quarantine_dir)
        )

    query = start(raw, checkpoint, foreach_batch=apply, once=once)
    if once:
        run_to_end(query)
    return query


def loaded_rows(spark: SparkSession, ledger_dir: str, quarantine_dir: str) -> DataFrame:
    """Every raw row processed so far, judged: stored rows as accepted, quarantined ones re-parsed."""
    accepted_schema = struct_for(SOURCE_COLUMNS).add("source_file", "string").add("line_no", "long")
    accepted = spark.read.schema(accepted_schema).parquet(ledger_dir).select(
        "source_file",
        "line_no",
        *SOURCE_COLUMNS,
        F.lit(True).alias("accepted"),
        F.array().cast("array<string>").alias("reasons"),
    )
    texts = ", ".join(f"`{c}` string" for c in SOURCE_COLUMNS)
    quarantined = spark.read.schema(f"source_file string, line_no bigint, {texts}").parquet(quarantine_dir)
    rejected = judge_rows(quarantined.select("source_file", "line_no", *SOURCE_COLUMNS))
    return accepted.unionByName(rejected)
