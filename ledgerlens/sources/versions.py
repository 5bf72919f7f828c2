"""Stored versions of the ledger, and what changed between two of them.

A version keeps digests beside its rows: one per month and group of transactions.
A comparison reads the digests first, and rows only where these differ.

Rows are stored in buckets of transaction ids, and a catalog table over the files says so.
Joins by id, to merge a load into a version or to compare two, then need no shuffle of it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import month_of
from ledgerlens.schema import LEDGER_COLUMNS, struct_for
from ledgerlens.sources.store import CLUSTER_COLUMNS, PARTITION_COLUMN

# Groups of transactions per month, by a hash of their ids.
GROUPS = 256


def _group():
    return F.pmod(F.xxhash64("transaction_id"), F.lit(GROUPS)).alias("id_group")


def _table(folder: str) -> str:
    """Name of the catalog table over the version in ``folder``."""
    return f"ledger_version_{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:32]}"


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows with their month; a catalog that lacks the table gives them too, but not their buckets."""
    if spark.catalog.tableExists(_table(folder)):
        return spark.table(_table(folder))
    return spark.read.schema(struct_for(LEDGER_COLUMNS).add(PARTITION_COLUMN, "date")).parquet(f"{folder}/rows")


def store_version(ledger: DataFrame, folder: str) -> DataFrame:
    """Store a ledger with one row per transaction in the new folder ``folder``; returns the stored rows.

    There are as many buckets as the session has shuffle partitions, so a ledger that was
    just grouped or joined by transaction id is written without another shuffle.
    """
    spark = ledger.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = ledger.select(*LEDGER_COLUMNS).repartition(buckets, "transaction_id")
    (
        rows.withColumn(PARTITION_COLUMN, month_of("timestamp")).write.partitionBy(PARTITION_COLUMN)
        .bucketBy(buckets, "transaction_id").sortBy(*CLUSTER_COLUMNS, "timestamp").option("path", f"{folder}/rows").saveAsTable(_table(folder))
    )
    # A hash skips nulls, so which columns are null is hashed too.
    row = F.xxhash64(*LEDGER_COLUMNS, *[F.col(c).isNull() for c in LEDGER_COLUMNS])
    digests = _rows(spark, folder).groupBy(PARTITION_COLUMN, _group()).agg(
        F.count("*").alias("row_count"), F.sum(row.cast("decimal(20,0)")).alias("digest")
    )
    digests.write.parquet(f"{folder}/digests")
    return read_version(spark, folder)


def read_version(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger as it was stored in ``folder``."""
    return _rows(spark, folder).select(*LEDGER_COLUMNS)


def differing_parts(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Months and groups of transactions whose digests differ between two stored versions."""
    both = spark.read.parquet(f"{old}/digests").unionAll(spark.read.parquet(f"{new}/digests"))
    same = both.groupBy(PARTITION_COLUMN, "id_group", "row_count", "digest").agg(F.count("*").alias("versions"))
    return same.where("versions = 1").select(PARTITION_COLUMN, "id_group").distinct()


def compare_versions(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Transactions that were added, removed or changed from the version ``old`` to ``new``.

    ``changed_columns`` names the differing columns of a changed transaction.  Two
    nulls are equal, and so are 0.0 and -0.0.  Only months with a difference are read.
    Every task gets the differing parts, of which a month has ``GROUPS`` at most.
    """
    parts = differing_parts(spark, old, new)
    months = [r[0] for r in parts.select(PARTITION_COLUMN).distinct().collect()]

    def rows(folder: str, name: str) -> DataFrame:
        stored = _rows(spark, folder).where(F.col(PARTITION_COLUMN).isin(months) if months else F.lit(False))
        differing = stored.select("*", _group()).join(F.broadcast(parts), [PARTITION_COLUMN, "id_group"], "left_semi")
        return differing.select("transaction_id", F.struct(*LEDGER_COLUMNS).alias(name))

    both = rows(old, "old").join(rows(new, "new"), "transaction_id", "full")
    in_both = F.col("old").isNotNull() & F.col("new").isNotNull()
    differing = [F.when(in_both & ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in LEDGER_COLUMNS]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(
        "transaction_id",
        change.alias("change"),
        F.array_compact(F.array(*differing)).alias("changed_columns"),
        F.col("old.amount").alias("old_amount"),
        F.col("new.amount").alias("new_amount"),
    ).where("change <> 'changed' OR size(changed_columns) > 0")
