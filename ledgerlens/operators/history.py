"""The ledger over time: payment statuses as known on past dates, and the versions of each customer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import month_of, utc_instant
from ledgerlens.session import new_work_dir


def ledger_as_known(ledger: DataFrame, updates: DataFrame, report_dates: Sequence[str]) -> DataFrame:
    """Payment status of every transaction as it was known at each report date (00:00 UTC).

    A ledger row states its status from ``updated_at`` on, or from
    ``created_at`` or ``timestamp`` where that is missing; an event of the status
    feed states its own from ``updated_at`` on.  The latest statement up to a
    report date counts; of several at that time the last text in code point
    order, and a missing status only if there is no text.  Events of unknown
    transactions are ignored, repeated rows change nothing, and a transaction
    without a statement by a report date has no row for it.

    Ledger and feed are read once and shuffled once for all report dates: each
    date's latest statement is a maximum, so it is combined before the shuffle.
    """
    stated_at = F.coalesce("updated_at", "created_at", "timestamp")
    statements = ledger.select(
        "transaction_id", stated_at.alias("stated_at"), "payment_status", F.lit(True).alias("in_ledger")
    ).unionAll(updates.select("transaction_id", "updated_at", "payment_status", F.lit(False)))
    statement = F.struct("stated_at", "payment_status")
    latest = statements.groupBy("transaction_id").agg(
        F.max("in_ledger").alias("in_ledger"),
        *(
            F.max(F.when(F.col("stated_at") <= utc_instant(date), statement)).alias(f"latest_{i}")
            for i, date in enumerate(report_dates)
        ),
    )
    known = F.array(*(
        F.struct(F.lit(date).cast("date").alias("report_date"), F.col(f"latest_{i}").alias("latest"))
        for i, date in enumerate(report_dates)
    ))
    return (
        latest.where("in_ledger").select("transaction_id", F.inline(known)).where("latest IS NOT NULL")
        .select("report_date", "transaction_id", "latest.payment_status", "latest.stated_at")
    )


# The same for the report dates 2025-07-01, 2025-10-01, 2026-01-01 and 2026-04-01 (DuckDB).
LEDGER_AS_KNOWN_SQL = """
WITH statements AS (
  SELECT transaction_id, COALESCE(updated_at, created_at, "timestamp") AS stated_at, payment_status FROM txn_ledger
  UNION ALL
  SELECT transaction_id, updated_at, payment_status FROM status_updates
  WHERE transaction_id IN (SELECT transaction_id FROM txn_ledger)
), dates AS (
  SELECT unnest([DATE '2025-07-01', DATE '2025-10-01', DATE '2026-01-01', DATE '2026-04-01']) AS report_date
)
SELECT report_date, transaction_id, payment_status, stated_at
FROM statements JOIN dates ON timezone('UTC', stated_at) <= report_date
QUALIFY row_number() OVER (
  PARTITION BY report_date, transaction_id ORDER BY stated_at DESC, payment_status DESC NULLS LAST) = 1
"""


def customer_moments(tx: DataFrame) -> DataFrame:
    """Every customer and timestamp with the type and region valid then and the number of that version.

    A value holds until the customer's next row with another one; missing labels
    change nothing, and of rows with one timestamp the last text in code point
    order counts.  Rows are put in order within one month of a customer at a time;
    what holds at a month's start comes from one row for each month before, so a
    customer with very many rows is split over tasks.
    """
    labels = ("customer_type", "region")
    key = ["customer_id", "month"]
    in_month = Window.partitionBy(*key).orderBy("timestamp")
    months_before = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    moments = (
        tx.groupBy("customer_id", "timestamp")
        .agg(*(F.max(c).alias(c) for c in labels), F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("amount"))
        .withColumn("month", month_of("timestamp"))
        .withColumns({c: F.last(c, ignorenulls=True).over(in_month) for c in labels})
    )
    at_start = (
        moments.groupBy(*key).agg(F.max_by(F.struct(*labels), "timestamp").alias("end"))
        .select(
            *key, F.count("end").over(months_before).alias("earlier_months"),
            *(F.last(f"end.{c}", ignorenulls=True).over(months_before).alias(f"{c}_before") for c in labels),
        )
    )
    valid = moments.join(at_start, key).withColumns({c: F.coalesce(c, f"{c}_before") for c in labels})
    before = F.coalesce(F.lag(F.struct(*labels)).over(in_month), F.struct(*(F.col(f"{c}_before").alias(c) for c in labels)))
    first = (F.col("earlier_months") == 0) & (F.row_number().over(in_month) == 1)
    found = valid.withColumn("opens", (first | ~F.struct(*labels).eqNullSafe(before)).cast("bigint")).select(
        *key, "timestamp", *labels, "transactions", "amount", "opens"
    )
    # Stored, because it is read twice, and so that no task sorts for this and for the numbers at once.
    path = new_work_dir(tx.sparkSession, "customer-moments")
    found.write.parquet(path)
    marked = tx.sparkSession.read.schema(found.schema).parquet(path)
    opened_before = marked.groupBy(*key).agg(F.sum("opens").alias("opens")).select(
        *key, F.coalesce(F.sum("opens").over(months_before), F.lit(0)).alias("versions_before")
    )
    version_no = F.col("versions_before") + F.sum("opens").over(in_month)
    return marked.join(opened_before, key).select(
        "customer_id", "timestamp", version_no.alias("version_no"), *labels, "transactions", "amount"
    )


def customer_versions(moments: DataFrame) -> DataFrame:
    """One row per version of a customer, with its period of validity and what was booked in it."""
    versions = moments.groupBy("customer_id", "version_no").agg(
        F.max("customer_type").alias("customer_type"), F.max("region").alias("region"), F.min("timestamp").alias("valid_from"),
        F.sum("transactions").alias("transactions"), F.sum("amount").alias("amount"),
    )
    following = versions.select("customer_id", (F.col("version_no") - 1).alias("version_no"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, ["customer_id", "version_no"], "left").select(
        "customer_id", "version_no", "customer_type", "region", "valid_from", "valid_to", "transactions", "amount"
    )


CUSTOMER_VERSIONS_SQL = """
WITH moments AS (
  SELECT customer_id, "timestamp" AS moment, MAX(customer_type) AS customer_type, MAX(region) AS region,
         COUNT(*) AS transactions, SUM(amount) AS amount
  FROM txn_ledger GROUP BY ALL
), valid AS (
  SELECT customer_id, moment, transactions, amount,
         last_value(customer_type IGNORE NULLS) OVER w AS customer_type, last_value(region IGNORE NULLS) OVER w AS region
  FROM moments WINDOW w AS (PARTITION BY customer_id ORDER BY moment)
), marked AS (
  SELECT *, lag(moment) OVER w IS NULL OR customer_type IS DISTINCT FROM lag(customer_type) OVER w
            OR region IS DISTINCT FROM lag(region) OVER w AS opens
  FROM valid WINDOW w AS (PARTITION BY customer_id ORDER BY moment)
), numbered AS (
  SELECT *, SUM(CAST(opens AS BIGINT)) OVER (PARTITION BY customer_id ORDER BY moment) AS version_no FROM marked
), versions AS (
  SELECT customer_id, CAST(version_no AS BIGINT) AS version_no, MAX(customer_type) AS customer_type, MAX(region) AS region,
         MIN(moment) AS valid_from, CAST(SUM(transactions) AS BIGINT) AS transactions, SUM(amount) AS amount
  FROM numbered GROUP BY ALL
)
SELECT customer_id, version_no, customer_type, region, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version_no) AS valid_to, transactions, amount
FROM versions
"""
