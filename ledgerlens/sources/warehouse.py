"""The ledger as a warehouse: catalog table, incremental merges, strict loads and a star schema.

The catalog table is a name over the stored ledger's month-partitioned Parquet
files.  A merge reads the whole table once, for the transactions it may change, and
writes only the months in which one of them really changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import month_of
from ledgerlens.operators.ledger import extend_ledger, upsert_status_updates
from ledgerlens.schema import LEDGER_COLUMNS, LEDGER_SCHEMA, SOURCE_COLUMNS, STRICT_REQUIRED, struct_for
from ledgerlens.session import ensure_checkpoint_dir
from ledgerlens.sources.landing import judge_rows
from ledgerlens.sources.store import LAYOUT_COLUMNS, PARTITION_COLUMN, scan_ledger, with_changes, write_ledger

# Dimension table of the star schema -> ledger column it describes.
DIMENSIONS = {"customer": "customer_id", "product": "subscription_plan", "geography": "region"}


def _described(rows: DataFrame, columns, *others: str) -> DataFrame:
    """The named columns with their documented descriptions, and ``others`` as they are."""
    return rows.select(*[F.col(f.name).alias(f.name, metadata=f.metadata) for f in struct_for(columns)], *others)


def publish_table(rows: DataFrame, table: str, folder: str) -> DataFrame:
    """Store ledger ``rows`` in ``folder`` and make the catalog table ``table`` show them.

    The new files take the place of the old ones once they are complete; the
    version before moves aside (see :func:`ledgerlens.sources.store.publish_folder`).
    """
    spark = rows.sparkSession
    write_ledger(_described(rows, LEDGER_COLUMNS), folder)
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=folder, source="parquet")
    return _current(spark, table)


def _current(spark: SparkSession, table: str) -> DataFrame:
    """The table's ledger columns, with every month that its folder holds."""
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*LEDGER_COLUMNS)


def latest_exports(judged: DataFrame) -> DataFrame:
    """One accepted row per transaction id: that of the last file, then of the last line."""
    latest = F.max(F.struct("source_file", "line_no", *SOURCE_COLUMNS[1:])).alias("latest")
    accepted = judged.where("accepted").groupBy("transaction_id").agg(latest)
    return accepted.select("transaction_id", *[f"latest.{c}" for c in SOURCE_COLUMNS[1:]])


def merge_export_rows(ledger: DataFrame, judged: DataFrame, loaded_at) -> DataFrame:
    """Ledger rows (one per id) updated with the accepted export rows; new ids are added.

    An exported row replaces the ten source columns, empty ones included, and the
    fields derived from them; ``created_at`` stays as the ledger has it.
    """
    new = extend_ledger(latest_exports(judged), loaded_at)
    both = ledger.select("transaction_id", F.struct(*LEDGER_COLUMNS).alias("old")).join(
        new.select("transaction_id", F.struct(*LEDGER_COLUMNS).alias("new")), "transaction_id", "full"
    )

    def pick(column: str):
        first, second = ("old", "new") if column == "created_at" else ("new", "old")
        return F.when(F.col(first).isNotNull(), F.col(f"{first}.{column}")).otherwise(F.col(f"{second}.{column}"))

    return both.select(*[pick(c).alias(c) for c in LEDGER_COLUMNS])


def store_rejected(judged: DataFrame, folder: str) -> None:
    """Append the rejected rows with their original text, file, line and reasons."""
    rejected = judged.where("NOT accepted").select("source_file", "line_no", "original.*", "reasons")
    rejected.write.mode("append").parquet(folder)


def changed_transactions(ledger: DataFrame, judged: DataFrame, loaded_at, updates: DataFrame | None = None) -> DataFrame:
    """Rows that a load adds or changes, as they are after it, with the stored row as ``stored``.

    Accepted export rows are merged first, then the payment status events in
    ``updates``.  Only transactions named by either are looked at.
    """
    named = judged.where("accepted").select("transaction_id")
    if updates is not None:
        named = named.unionAll(updates.select("transaction_id"))
    known = ledger.join(named.distinct(), "transaction_id", "left_semi").checkpoint()
    merged = merge_export_rows(known, judged, loaded_at)
    if updates is not None:
        merged = upsert_status_updates(merged, updates)
    row = F.struct(*LEDGER_COLUMNS)
    stored = known.select("transaction_id", row.alias("stored"))
    return merged.join(stored, "transaction_id", "left").where(~row.eqNullSafe(F.col("stored")))


def merge_load(judged: DataFrame, table: str, folder: str, loaded_at, updates: DataFrame | None = None) -> DataFrame:
    """Merge accepted export rows, and status events if given, into ``table``, stored in ``folder``.

    Months without a changed transaction keep their files, and merging the same
    input again writes nothing.  A changed month is replaced as a whole.  Months
    are replaced one after another: after a stop in between, run the merge again.
    """
    spark = judged.sparkSession
    ensure_checkpoint_dir(spark)
    ledger = _current(spark, table)
    changed = changed_transactions(ledger, judged, loaded_at, updates).checkpoint()
    times = changed.select("timestamp", F.col("stored.timestamp").alias("stored_at"))
    moves = times.select(month_of("timestamp").alias("new"), month_of("stored_at").alias("old")).distinct().collect()
    months = {m for move in moves for m in move if m is not None}
    if not months:
        return ledger
    in_months = spark.table(table).where(F.col(PARTITION_COLUMN).isin(list(months))).select(*LEDGER_COLUMNS, PARTITION_COLUMN)
    new = changed.select(*LEDGER_COLUMNS, month_of("timestamp").alias(PARTITION_COLUMN))
    replaced = changed.where("stored IS NOT NULL").select("stored.*", F.lit(True).alias("change"))
    replaced = replaced.withColumn(PARTITION_COLUMN, month_of("timestamp")).select("transaction_id", *LAYOUT_COLUMNS, "change")
    both = in_months.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    rewritten = with_changes(both, replaced).where("is_new OR change IS NULL")
    left = list(months - {move.new for move in moves})
    if left:  # months that transactions only moved out of: the write skips those that are empty now
        filled = {r[0] for r in rewritten.where(F.col(PARTITION_COLUMN).isin(left)).select(PARTITION_COLUMN).distinct().collect()}
    write_ledger(_described(rewritten, LEDGER_COLUMNS, PARTITION_COLUMN), folder, replace_months_only=True)
    for month in set(left) - filled if left else ():
        nothing = spark.createDataFrame([], LEDGER_SCHEMA)
        nothing.write.mode("overwrite").parquet(f"{folder}/{PARTITION_COLUMN}={month.isoformat()}")
    return _current(spark, table)


def merge_exports(raw: DataFrame, table: str, folder: str, rejected_folder: str, loaded_at,
                  updates: DataFrame | None = None) -> DataFrame:
    """Merge raw export rows, then status events if given, into ``table``; bad rows go to ``rejected_folder``."""
    judged = judge_rows(raw, keep_text=True)
    store_rejected(judged, rejected_folder)
    return merge_load(judged, table, folder, loaded_at, updates)


def load_ledger_strict(raw: DataFrame, target: str, rejected_folder: str) -> DataFrame:
    """Store export rows that fill all seven required columns, and set the others aside.

    Columns are stored with their types and descriptions.  Returns one row per
    column: what it is, how many stored rows fill it, and how many input rows
    were unusable because of it.
    """
    judged = judge_rows(raw, keep_text=True, required=STRICT_REQUIRED)
    write_ledger(_described(judged.where("accepted"), SOURCE_COLUMNS), target)
    store_rejected(judged, rejected_folder)
    stored = scan_ledger(raw.sparkSession, target, SOURCE_COLUMNS)

    def listed(rows: DataFrame, count, name: str) -> DataFrame:
        counts = rows.agg(*[count(c).alias(c) for c in SOURCE_COLUMNS])
        return counts.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias(name))
                                                for c in SOURCE_COLUMNS])))

    filled = listed(stored, F.count, "filled_rows")
    missing = listed(judged, lambda c: F.count_if(F.array_contains("reasons", c)), "rejected_rows")
    columns = raw.sparkSession.createDataFrame(
        [(i, f.name, f.dataType.simpleString(), f.name in STRICT_REQUIRED, f.metadata["comment"])
         for i, f in enumerate(stored.schema, 1)],
        "position int, column_name string, data_type string, required boolean, description string",
    )
    return columns.join(filled, "column_name").join(missing, "column_name").select(
        *columns.columns, "filled_rows", "rejected_rows"
    )


def build_star_schema(tx: DataFrame, root: str) -> None:
    """Store a fact table of all ledger rows and its three dimension tables under ``root``.

    A dimension has one member per distinct value, null included.  Keys are
    numbered when the dimension is stored and read back for the facts, so they
    cannot differ between the two.
    """
    spark = tx.sparkSession
    facts = tx
    for name, column in DIMENSIONS.items():
        members = tx.select(F.col(column).alias("member")).distinct()
        members.withColumn(f"{name}_key", F.monotonically_increasing_id()).write.parquet(f"{root}/{name}")
        stored = spark.read.parquet(f"{root}/{name}")
        facts = facts.join(stored, facts[column].eqNullSafe(stored["member"])).drop(column, "member")
    facts.write.parquet(f"{root}/transaction_facts")


def star_schema_totals(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows and total amount of every member of every dimension, from the stored tables."""
    facts = spark.read.parquet(f"{root}/transaction_facts")
    totals = None
    for name in DIMENSIONS:
        key = f"{name}_key"
        sums = facts.groupBy(key).agg(F.count("*").alias("fact_rows"), F.sum("amount").alias("amount"))
        named = sums.join(spark.read.parquet(f"{root}/{name}"), key).select(
            F.lit(name).alias("dimension"), "member", "fact_rows", "amount"
        )
        totals = named if totals is None else totals.union(named)
    return totals


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB).

STAR_SCHEMA_TOTALS_SQL = """
SELECT 'customer' AS dimension, customer_id AS member, COUNT(*) AS fact_rows, SUM(amount) AS amount
FROM txn_ledger GROUP BY customer_id
UNION ALL
SELECT 'product', subscription_plan, COUNT(*), SUM(amount) FROM txn_ledger GROUP BY subscription_plan
UNION ALL
SELECT 'geography', region, COUNT(*), SUM(amount) FROM txn_ledger GROUP BY region
"""
