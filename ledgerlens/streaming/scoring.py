"""Scoring failed payments as ledger rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.anomaly import model_centres, nearest_centroid
from ledgerlens.streaming.runner import run_to_end, start

SCORED_COLUMNS = ("transaction_id", "timestamp", "amount", "centroid_id")


def scored_failures(rows: DataFrame, centres, status: str = "Failed") -> DataFrame:
    """Failed rows of a (streaming) ledger with their nearest centroid; stateless."""
    return rows.where(F.col("payment_status") == F.lit(status)).select(
        "transaction_id", "timestamp", "amount", nearest_centroid(F.col("amount"), centres).alias("centroid_id")
    )


def stream_score_failed_payments(rows: DataFrame, model: DataFrame, sink: str, checkpoint: str,
                                 once: bool = True):
    """Append every arriving failed payment, scored, to a Parquet sink.

    The model is read once when the query starts (it is small and static) and
    compiled into the scoring expression.  The file sink commits each batch
    in its metadata log together with the checkpoint, so after a stop and
    restart every row is in the sink exactly once.
    """
    query = start(scored_failures(rows, model_centres(model)), checkpoint, sink=sink, once=once,
                  name=None)
    if once:
        run_to_end(query)
    return query


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB): the sink's final content.

SCORED_FAILURES_SQL = """
SELECT t.transaction_id, t."timestamp", t.amount,
       (SELECT c.centroid_id FROM amount_clusters c
        ORDER BY ABS(t.amount - c.centre), c.centroid_id LIMIT 1) AS centroid_id
FROM txn_ledger t
WHERE t.payment_status = 'Failed'
"""
