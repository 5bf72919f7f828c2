"""Stored ledger: clustered month-partitioned Parquet, loads, scans and marts.

The stored layout is Parquet partitioned by ``txn_month`` (the first day of
the UTC month of ``timestamp``) and, inside each partition, sorted by region,
customer type, transaction type and time, so both partition pruning and
row-group statistics cut the data a query reads.
"""

from __future__ import annotations

import dataclasses
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import month_of, utc_instant
from ledgerlens.operators import customers, retention, revenue
from ledgerlens.schema import LOAD_REQUIRED, SOURCE_COLUMNS, struct_for
from ledgerlens.sources.landing import JUDGED_LANDING_ROWS_SQL, judge_rows

log = logging.getLogger(__name__)

PARTITION_COLUMN = "txn_month"
CLUSTER_COLUMNS = ("region", "customer_type", "transaction_type")
# Stored rows are in this order.
LAYOUT_COLUMNS = (PARTITION_COLUMN, *CLUSTER_COLUMNS, "timestamp")
# Upper bound of rows per written file, so a busy month becomes several files.
MAX_RECORDS_PER_FILE = 5_000_000


class LoadRejected(ValueError):
    """Raised when a full-replace load finds missing or unparseable required values."""

    def __init__(self, report: "LoadReport"):
        super().__init__(f"load rejected, previous table kept: {report}")
        self.report = report


@dataclasses.dataclass
class LoadReport:
    """What a load read, stored and set aside, with its null and parse warnings."""

    rows_read: int = 0
    rows_stored: int = 0
    rows_rejected: int = 0
    column_count: int = 0
    null_counts: dict = dataclasses.field(default_factory=dict)
    unparseable: dict = dataclasses.field(default_factory=dict)


def _is_path(target: str) -> bool:
    return "/" in target or ":" in target


def publish_folder(spark: SparkSession, staged: str, target: str) -> None:
    """Put a completely written folder in the place of ``target``.

    The table that was there moves to ``<target>.previous-<id>``, from where it
    can be restored; nothing deletes it.
    """
    jvm = spark._jvm.org.apache.hadoop.fs
    new, old = jvm.Path(staged), jvm.Path(target.rstrip("/"))
    files = old.getFileSystem(spark._jsc.hadoopConfiguration())
    previous = jvm.Path(f"{target.rstrip('/')}.previous-{uuid.uuid4().hex[:12]}")
    replaced = files.exists(old)
    if replaced and not files.rename(old, previous):
        raise OSError(f"cannot move {target} aside; the new table is complete in {staged}")
    if not files.rename(new, old):
        if replaced:
            files.rename(previous, old)
        raise OSError(f"cannot publish {staged} as {target}")


def write_ledger(
    tx: DataFrame,
    target: str,
    mode: str = "overwrite",
    observation: Observation | None = None,
    replace_months_only: bool = False,
) -> None:
    """Store ledger rows partitioned by month and clustered for pruning.

    Rows are range-partitioned on (month, region, customer type, transaction
    type, time), so a busy month or a hot segment is split across tasks by
    time rather than landing in one, and each task writes sorted files.
    ``mode="overwrite"`` replaces the whole table: a path target is written
    beside the old table and takes its place once complete, so a failed write
    leaves the old one; ``"append"`` adds rows.
    A path target gets Parquet files; a ``db.table`` target becomes a catalog
    table, creating the database if it is missing.  ``observation`` receives
    the stored row count as ``n``; it is attached after the range shuffle, so
    the sampling pass that picks the ranges is not counted.
    ``replace_months_only`` overwrites just the months present in ``tx`` and
    keeps the others.  Files are replaced once all new ones are complete, so ``tx``
    may read the months that it replaces.  Rows that have the month column already
    come from :func:`with_changes`, in order, and are written as they are.
    """
    laid_out = tx
    if PARTITION_COLUMN not in tx.columns:
        laid_out = (
            tx.withColumn(PARTITION_COLUMN, month_of("timestamp"))
            .repartitionByRange(*LAYOUT_COLUMNS)
            .sortWithinPartitions(*LAYOUT_COLUMNS)
        )
    if observation is not None:
        laid_out = laid_out.observe(observation, F.count("*").alias("n"))
    writer = (
        laid_out.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic" if replace_months_only else "static")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(PARTITION_COLUMN)
    )
    if _is_path(target) and mode == "overwrite" and not replace_months_only:
        staged = f"{target.rstrip('/')}.{uuid.uuid4().hex[:12]}"
        writer.parquet(staged)
        publish_folder(tx.sparkSession, staged, target)
    elif _is_path(target):
        writer.parquet(target)
    else:
        spark = tx.sparkSession
        if "." in target:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {target.rsplit('.', 1)[0]}")
        writer.format("parquet").saveAsTable(target)


def with_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored rows, in the order for writing them again, with their ``change`` or null.

    ``changes`` has at most one row for a transaction, with its id, its ``change``
    and its stored layout columns.  These bring both together in the one shuffle
    that the order needs anyway; a join by id would shuffle the ledger once more.
    """
    same_row = Window.partitionBy(*LAYOUT_COLUMNS, "transaction_id")
    both = stored.withColumn("is_stored", F.lit(True)).unionByName(changes, allowMissingColumns=True)
    return (
        both.repartitionByRange(*LAYOUT_COLUMNS).withColumn("change", F.max("change").over(same_row))
        .where("is_stored").drop("is_stored")
    )


def scan_ledger(spark: SparkSession, target: str, columns, start=None, end=None) -> DataFrame:
    """Read a stored ledger, touching only the month partitions within ``[start, end]``.

    A filter on ``timestamp`` alone prunes no partition, so the month bounds
    are added on the partition column as well; both bounds are inclusive UTC
    times.
    """
    schema = struct_for(columns).add(PARTITION_COLUMN, T.DateType())
    if _is_path(target):
        df = spark.read.schema(schema).parquet(target)
    else:
        df = spark.table(target)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(PARTITION_COLUMN) >= month_of(utc_instant(start)))
        cond = cond & (F.col("timestamp") >= utc_instant(start))
    if end is not None:
        cond = cond & (F.col(PARTITION_COLUMN) <= month_of(utc_instant(end)))
        cond = cond & (F.col("timestamp") <= utc_instant(end))
    return df.where(cond).select(*columns)


def _validation_counts(judged: DataFrame) -> dict:
    aggs = [F.count("*").alias("rows")]
    for c in LOAD_REQUIRED:
        aggs.append(F.count_if(F.col(f"original.{c}").isNull() | (F.col(f"original.{c}") == "")).alias(f"null_{c}"))
    unparsed_time = F.col("original.timestamp").isNotNull() & F.col("timestamp").isNull()
    aggs.append(F.count_if(unparsed_time).alias("bad_timestamp"))
    aggs.append(F.count_if(F.col("original.amount").isNotNull() & F.col("amount").isNull()).alias("bad_amount"))
    aggs.append(F.count_if(~F.col("accepted")).alias("rejected"))
    return judged.agg(*aggs).first().asDict()


def load_ledger_replace(raw: DataFrame, target: str) -> LoadReport:
    """All-or-nothing full replace of the stored ledger from raw CSV rows.

    One validating pass counts nulls per critical column (logged as
    warnings) and unparseable values.  Any missing or unparseable required
    value rejects the whole load before anything is written, so the previous
    table stays as it was.  Otherwise the parsed ten columns replace the
    table, partitioned by month and clustered; the report gives rows read,
    rows stored and the column count.
    """
    judged = judge_rows(raw, keep_text=True)
    counts = _validation_counts(judged)
    report = LoadReport(
        rows_read=counts["rows"],
        column_count=len(SOURCE_COLUMNS),
        null_counts={c: counts[f"null_{c}"] for c in LOAD_REQUIRED},
        unparseable={"timestamp": counts["bad_timestamp"], "amount": counts["bad_amount"]},
        rows_rejected=counts["rejected"],
    )
    for column, nulls in report.null_counts.items():
        if nulls:
            log.warning("%d rows have no %s", nulls, column)
    if report.rows_rejected:
        raise LoadRejected(report)
    stored = Observation("stored")
    write_ledger(judged.select(*SOURCE_COLUMNS), target, observation=stored)
    report.rows_stored = stored.get["n"]
    return report


def load_ledger(spark: SparkSession, csv_path: str, target: str) -> LoadReport:
    """Full-replace load of headed CSV export files into the stored ledger.

    Reads the files as text (a missing path is an error), then runs
    :func:`load_ledger_replace`: null warnings, strict parsing, rejection of
    the whole load on a bad required value, and a clustered, month-partitioned
    replace.
    """
    from ledgerlens.sources.csv_files import read_ledger_csv

    return load_ledger_replace(read_ledger_csv(spark, csv_path), target)


def load_ledger_quarantine(raw: DataFrame, ledger_target: str, quarantine_target: str) -> tuple[DataFrame, LoadReport]:
    """Store the rows that parse and set the others aside with their reasons.

    Accepted rows are appended to the stored ledger (ten columns, partitioned
    by month); rejected rows are appended to the quarantine table with their
    original text, source file, line number and reasons.  Row counts are
    observed during the two writes, with no extra pass.  Returns the judged
    rows (one per input row) and the report.
    """
    judged = judge_rows(raw, keep_text=True)
    accepted, rejected = Observation("accepted"), Observation("rejected")
    write_ledger(
        judged.where(F.col("accepted")).select(*SOURCE_COLUMNS),
        ledger_target,
        mode="append",
        observation=accepted,
    )
    (
        judged.where(~F.col("accepted"))
        .select("source_file", "line_no", "original.*", "reasons")
        .observe(rejected, F.count("*").alias("n"))
        .write.mode("append")
        .parquet(quarantine_target)
    )
    n_ok, n_bad = accepted.get["n"], rejected.get["n"]
    report = LoadReport(
        rows_read=n_ok + n_bad, rows_stored=n_ok, rows_rejected=n_bad, column_count=len(SOURCE_COLUMNS)
    )
    return judged.drop("original"), report


def upsert_stored_ledger(spark: SparkSession, target: str, updates: DataFrame, columns) -> DataFrame:
    """Merge a status feed into a stored ledger (one row per id) and write it in place.

    Only the month partitions holding a transaction whose status actually
    changes are rewritten.  The changes are found with a join of the latest
    events against the stored ids and kept in the shared folder; the rows of
    their months are then read, changed and written in one go.  Re-applying the
    same feed changes no row and rewrites nothing.
    """
    from ledgerlens.operators.ledger import latest_status_events
    from ledgerlens.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    stored = spark.read.schema(struct_for(columns).add(PARTITION_COLUMN, T.DateType())).parquet(target)
    newer = F.col("event_updated_at").isNotNull() & (
        F.col("updated_at").isNull() | (F.col("event_updated_at") > F.col("updated_at"))
    )
    change = F.struct(F.col("event_updated_at").alias("updated_at"), F.col("event_status").alias("payment_status"))
    changes = (
        stored.select("transaction_id", "updated_at", *LAYOUT_COLUMNS)
        .join(latest_status_events(updates), "transaction_id")
        .where(newer)
        .select("transaction_id", *LAYOUT_COLUMNS, change.alias("change"))
        .checkpoint()
    )
    touched = [r[0] for r in changes.select(PARTITION_COLUMN).distinct().collect()]
    if touched:
        merged = with_changes(stored.where(F.col(PARTITION_COLUMN).isin(touched)), changes)
        changed = {
            c: F.when(F.col("change").isNotNull(), F.col(f"change.{c}")).otherwise(F.col(c))
            for c in ("payment_status", "updated_at")
        }
        write_ledger(merged.withColumns(changed).drop("change"), target, replace_months_only=True)
    return scan_ledger(spark, target, columns)


def materialize_marts(tx: DataFrame, root: str) -> DataFrame:
    """Save the three documented derived tables under ``root``, replacing older versions.

    ``monthly_metrics``, ``cohort_retention`` (by first subscription month)
    and ``customer_segments`` (all Revenue-category rows).  Each takes the place
    of its older version once it is complete.  Returns each table's name and the
    number of rows stored, read back from the files.
    """
    marts = {
        "monthly_metrics": revenue.monthly_metrics(tx),
        "cohort_retention": retention.monthly_cohort_retention(tx),
        "customer_segments": customers.customer_segments(tx, sales_only=False),
    }
    spark = tx.sparkSession
    stored = []
    for name, df in marts.items():
        path = f"{root.rstrip('/')}/{name}"
        staged = f"{path}.staged-{uuid.uuid4().hex[:12]}"
        df.write.parquet(staged)
        publish_folder(spark, staged, path)
        stored.append(
            spark.read.parquet(path).agg(F.count("*").alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
        )
    out = stored[0]
    for df in stored[1:]:
        out = out.unionByName(df)
    return out


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB).

# A full replace stores every parsed row, or nothing when any row is rejected.
LOAD_REPLACE_RESULT_SQL = """
SELECT transaction_id, date_trunc('second', "timestamp") AS "timestamp", customer_id, amount,
       transaction_type, subscription_plan, category, region, payment_status, customer_type
FROM txn_ledger
"""

SCAN_FIRST_HALF_2025_SQL = """
SELECT * FROM txn_ledger
WHERE "timestamp" BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00'
                      AND TIMESTAMPTZ '2025-06-30 23:59:59.999999+00'
"""

MART_ROW_COUNTS_SQL = """
SELECT 'monthly_metrics' AS table_name, COUNT(*) AS row_count FROM (
  SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month
  FROM txn_ledger WHERE transaction_type = 'Subscription' GROUP BY 1)
UNION ALL
SELECT 'cohort_retention', COUNT(*) FROM (
  WITH s AS (
    SELECT customer_id, CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month
    FROM txn_ledger WHERE transaction_type = 'Subscription'
  ), f AS (SELECT customer_id, MIN(month) AS cohort_month FROM s GROUP BY 1)
  SELECT DISTINCT f.cohort_month, date_diff('month', f.cohort_month, s.month) AS k
  FROM s JOIN f ON s.customer_id = f.customer_id
  WHERE date_diff('month', f.cohort_month, s.month) BETWEEN 0 AND 12)
UNION ALL
SELECT 'customer_segments', COUNT(*) FROM (
  SELECT DISTINCT customer_type, region FROM txn_ledger WHERE category = 'Revenue')
"""
