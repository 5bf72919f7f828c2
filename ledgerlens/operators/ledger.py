"""Ledger maintenance: de-duplication, status merges, derived fields, sampling
and payment-retry follow-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import month_of, percent, utc_date, utc_instant
from ledgerlens.functions.predicates import label_is
from ledgerlens.schema import RETRY_ID_PREFIX, SOURCE_COLUMNS

# Load time stamped on rows by extend_ledger when none is given.
DEFAULT_LOADED_AT = "2026-07-02 00:00:00"


def dedupe_ledger(tx: DataFrame) -> DataFrame:
    """Keep one current row per transaction id.

    The winner has the latest ``updated_at`` (null counts as earliest), then
    the latest ``created_at``; remaining ties are broken by the other columns,
    so the result does not depend on partitioning and identical copies give
    exactly that row.  The maximum of one struct per id is combined map-side,
    so exact repeats collapse before the shuffle.
    """
    others = [c for c in tx.columns if c not in ("transaction_id", "updated_at", "created_at")]
    order = ["updated_at", "created_at"] + others
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("best")
    return tx.groupBy("transaction_id").agg(best).select(
        *[F.col("transaction_id") if c == "transaction_id" else F.col(f"best.{c}").alias(c) for c in tx.columns]
    )


def latest_status_events(updates: DataFrame) -> DataFrame:
    """Latest status event per transaction: greatest ``updated_at``, then greatest ``event_id``.

    Redelivered copies of an event change nothing, since a maximum ignores
    repeats.
    """
    latest = F.max(F.struct("updated_at", "event_id", "payment_status")).alias("event")
    return updates.groupBy("transaction_id").agg(latest).select(
        "transaction_id",
        F.col("event.updated_at").alias("event_updated_at"),
        F.col("event.event_id").alias("event_id"),
        F.col("event.payment_status").alias("event_status"),
    )


def apply_status_events(ledger: DataFrame, latest: DataFrame) -> DataFrame:
    """Give each ledger row its latest event's status when the event is newer.

    ``latest`` has one row per transaction id (:func:`latest_status_events`).
    Events for ids the ledger lacks are dropped; an event not later than the
    row's ``updated_at`` leaves the row unchanged, so re-applying a feed is a
    no-op.
    """
    joined = ledger.join(latest, "transaction_id", "left")
    newer = F.col("event_updated_at").isNotNull() & (
        F.col("updated_at").isNull() | (F.col("event_updated_at") > F.col("updated_at"))
    )
    replaced = {
        "payment_status": F.when(newer, F.col("event_status")).otherwise(F.col("payment_status")),
        "updated_at": F.when(newer, F.col("event_updated_at")).otherwise(F.col("updated_at")),
    }
    return joined.select(*[replaced.get(c, F.col(c)).alias(c) for c in ledger.columns])


def upsert_status_updates(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge a payment status feed into a ledger with one row per transaction id."""
    return apply_status_events(ledger, latest_status_events(updates))


def extend_ledger(tx: DataFrame, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Add the extended schema's fields to the ten source columns.

    ``is_recurring`` marks Subscription rows (null when the type is null),
    ``fiscal_period`` is the UTC calendar quarter as ``Q3 2024`` and both audit
    times are the load time.
    """
    day = utc_date("timestamp")
    loaded = utc_instant(loaded_at)
    return tx.select(
        *SOURCE_COLUMNS,
        (F.col("transaction_type") == F.lit("Subscription")).alias("is_recurring"),
        F.when(day.isNotNull(), F.format_string("Q%d %04d", F.quarter(day), F.year(day))).alias("fiscal_period"),
        loaded.alias("created_at"),
        loaded.alias("updated_at"),
    )


def _after_first_underscore(text):
    return F.substr(text, F.instr(text, "_") + 1)


def payment_retry_recovery(tx: DataFrame) -> DataFrame:
    """Per month of failure: failed payments, how many a retry later collected, and the share.

    A failed payment is a distinct non-retry id with a Failed row, dated by its
    earliest failure; it is recovered when ``RETRY_`` plus the text after its
    first underscore has a Completed row.
    """
    tid = F.col("transaction_id")
    failed = (
        tx.where(label_is("payment_status", "Failed") & ~tid.startswith(RETRY_ID_PREFIX))
        .groupBy("transaction_id")
        .agg(F.min("timestamp").alias("failed_at"))
        .select(
            month_of("failed_at").alias("month"),
            F.concat(F.lit(RETRY_ID_PREFIX), _after_first_underscore(tid)).alias("retry_key"),
        )
    )
    retried = (
        tx.where(label_is("payment_status", "Completed") & tid.startswith(RETRY_ID_PREFIX))
        .select(tid.alias("retry_key"))
        .distinct()
        .withColumn("recovered", F.lit(True))
    )
    per_month = (
        failed.join(retried, "retry_key", "left")
        .groupBy("month")
        .agg(
            F.count("*").alias("failed_payments"),
            F.count_if(F.col("recovered").isNotNull()).alias("recovered_payments"),
        )
    )
    return per_month.select(
        "*", percent(F.col("recovered_payments"), F.col("failed_payments")).alias("recovery_rate_pct")
    )


def sample_ledger_rows(tx: DataFrame, n: int, seed: int = 42, oversample: float = 1.2) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn uniformly, repeatable for a seed, ordered by time.

    Each row gets a 64-bit hash of the seed and its values, which orders the
    rows in a random but partitioning-independent way; the sample is the
    ``n`` rows with the smallest hashes.  To keep the final ordering step
    small at any table size, a first pass counts the rows and a hash
    threshold keeps a little more than ``n`` candidates; if too few pass, the
    threshold is widened.  Identical rows share a hash, so the sample never
    holds a row more often than the table does.
    """
    if n <= 0:
        return tx.limit(0)
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in tx.columns])
    keyed = tx.withColumn("_sample_key", key)
    total = tx.count()
    candidates = keyed
    if total > n:
        fraction = min(1.0, n * oversample / total + 64.0 / total)
        while fraction < 1.0:
            threshold = -(2**63) + int(fraction * 2**64)
            candidates = keyed.where(F.col("_sample_key") < F.lit(threshold))
            if candidates.count() >= n:
                break
            fraction = min(1.0, fraction * 2)
        else:
            candidates = keyed
    tie_break = [F.col(c).asc_nulls_first() for c in tx.columns]
    ordered = candidates.orderBy(F.col("_sample_key"), *tie_break)
    return _first_n_in_order(ordered, n).drop("_sample_key").orderBy("timestamp")


def _first_n_in_order(ordered: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows of a globally sorted DataFrame, without a single-task top-n.

    Each sorted row gets its partition number and position (the two halves
    of ``monotonically_increasing_id``); the rows are checkpointed so both
    uses below see the same numbering.  Per-partition row counts (one row
    per partition) give each partition's starting offset, and rows whose
    global position is below ``n`` are kept.  The offsets table has one row
    per partition, so broadcasting it is bounded by the partition count.
    """
    from ledgerlens.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(ordered.sparkSession)
    numbered = (
        ordered.withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", 33))
        .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_part"), 33))
        .drop("_mid")
        .checkpoint(eager=True)
    )
    sizes = numbered.groupBy("_part").agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    kept = numbered.join(F.broadcast(offsets), "_part").where(F.col("_offset") + F.col("_pos") < n)
    return kept.drop("_part", "_pos", "_offset")


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB).

DEDUPE_LEDGER_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
  FROM txn_ledger
) WHERE rn = 1
"""

UPSERT_STATUS_UPDATES_SQL = """
WITH l AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
    FROM txn_ledger
  ) WHERE rn = 1
), e AS (
  SELECT transaction_id, payment_status AS s, updated_at AS u FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC, event_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM status_updates)
  ) WHERE rn = 1
)
SELECT l.transaction_id, l."timestamp", l.customer_id, l.amount, l.transaction_type,
       l.subscription_plan, l.category, l.region,
       CASE WHEN e.u IS NOT NULL AND (l.updated_at IS NULL OR e.u > l.updated_at)
            THEN e.s ELSE l.payment_status END AS payment_status,
       l.customer_type, l.is_recurring, l.fiscal_period, l.created_at,
       CASE WHEN e.u IS NOT NULL AND (l.updated_at IS NULL OR e.u > l.updated_at)
            THEN e.u ELSE l.updated_at END AS updated_at
FROM l LEFT JOIN e ON e.transaction_id = l.transaction_id
"""

EXTEND_LEDGER_SQL = """
SELECT transaction_id, "timestamp", customer_id, amount, transaction_type, subscription_plan,
       category, region, payment_status, customer_type,
       transaction_type = 'Subscription' AS is_recurring,
       'Q' || quarter(timezone('UTC', "timestamp")) || ' ' || strftime(timezone('UTC', "timestamp"), '%Y')
         AS fiscal_period,
       TIMESTAMPTZ '2026-07-02 00:00:00+00' AS created_at,
       TIMESTAMPTZ '2026-07-02 00:00:00+00' AS updated_at
FROM txn_ledger
"""

PAYMENT_RETRY_RECOVERY_SQL = """
WITH failed AS (
  SELECT transaction_id, MIN("timestamp") AS failed_at FROM txn_ledger
  WHERE payment_status = 'Failed' AND NOT starts_with(transaction_id, 'RETRY_')
  GROUP BY 1
), done AS (
  SELECT DISTINCT transaction_id FROM txn_ledger
  WHERE payment_status = 'Completed' AND starts_with(transaction_id, 'RETRY_')
), f AS (
  SELECT CAST(date_trunc('month', timezone('UTC', failed_at)) AS DATE) AS month,
         EXISTS (SELECT 1 FROM done
                 WHERE done.transaction_id = 'RETRY_' || substr(failed.transaction_id,
                        strpos(failed.transaction_id, '_') + 1)) AS recovered
  FROM failed
)
SELECT month, COUNT(*) AS failed_payments, COUNT(*) FILTER (WHERE recovered) AS recovered_payments,
       ROUND(100.0 * COUNT(*) FILTER (WHERE recovered) / COUNT(*), 2) AS recovery_rate_pct
FROM f GROUP BY 1
"""
