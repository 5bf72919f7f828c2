"""Approximate aggregates for very large ledgers.

Both use fixed-size mergeable sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for quantiles), so the map-side partial results
stay small whatever the group size, and a hot group costs no more memory
than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import month_of
from ledgerlens.functions.predicates import is_revenue, is_subscription

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Size (as a power of two) of the stored distinct-count summaries: relative standard deviation 0.8 %.
SUMMARY_LOG_SIZE = 14
# Quantile sketch accuracy: the rank error is at most rows / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_monthly_active_customers(tx: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact monthly subscription revenue with an approximate distinct subscriber count."""
    return (
        tx.where(is_subscription())
        .groupBy(month_of("timestamp").alias("month"))
        .agg(
            F.sum("amount").alias("mrr"),
            F.approx_count_distinct("customer_id", rsd).alias("active_customers_approx"),
        )
    )


def approx_amount_quantiles(tx: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of Revenue-category amounts per type."""
    probs = list(QUANTILES.values())
    per_type = (
        tx.where(is_revenue())
        .groupBy("transaction_type")
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx("amount", probs, accuracy).alias("q"),
        )
    )
    return per_type.select(
        "transaction_type",
        "row_count",
        *[F.col("q")[i].alias(name) for i, name in enumerate(QUANTILES)],
    )


def monthly_customer_summaries(tx: DataFrame, log_size: int = SUMMARY_LOG_SIZE) -> DataFrame:
    """One mergeable summary of the distinct subscribing customers per month.

    Summaries are meant to be stored: a month's summary has at most
    ``2 ** log_size`` bytes, however many customers it counts.
    """
    customers = F.hll_sketch_agg(F.xxhash64("customer_id"), F.lit(log_size))
    subscribed = tx.where(is_subscription() & F.col("customer_id").isNotNull())
    return subscribed.groupBy(month_of("timestamp").alias("month")).agg(customers.alias("customers"))


def active_customers_any_span(summaries: DataFrame) -> DataFrame:
    """Approximate distinct customers of every span between two summarized months, both included.

    Summaries are merged month by month from each first month on.  Spans and
    summaries grow with the calendar, not with the ledger.
    """
    months = [r.month for r in summaries.select("month").collect()]
    if not months:
        return summaries.select(F.col("month").alias("first_month"), F.col("month").alias("last_month"),
                                F.hll_sketch_estimate("customers").alias("active_customers_approx"))
    starts = F.explode(F.filter(F.lit(months), lambda start: start <= F.col("month")))
    spans = summaries.select(starts.alias("first_month"), F.col("month").alias("last_month"), "customers")
    merged = F.hll_union_agg("customers").over(Window.partitionBy("first_month").orderBy("last_month"))
    return spans.select("first_month", "last_month", F.hll_sketch_estimate(merged).alias("active_customers_approx"))
