"""Customer metrics: segments, customer value, lifetime value and acquisition cost.

Distinct customer counts are exact.  Spark plans them as an aggregate on
(group, customer) combined map-side before the shuffle, so one customer
holding a large share of the rows still arrives as one row per group and map
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import month_of, round2, utc_date
from ledgerlens.functions.predicates import (
    is_completed,
    is_revenue,
    is_sale,
    is_subscription,
    label_is,
)


def _segment_totals(rows: DataFrame, keys, revenue_name="total_revenue") -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("amount").alias(revenue_name),
    )


def customer_segments(tx: DataFrame, sales_only: bool = True) -> DataFrame:
    """Customers and revenue per customer type and region, largest revenue first.

    With ``sales_only`` (the segmentation query) only Subscription, One-Time
    Purchase, Upgrade and Add-on rows count; without it every Revenue-category
    row does, so refunds and downgrades reduce revenue (the documented
    ``customer_segments`` table).  Null keys form groups of their own.  Region
    is recorded per transaction, so a customer seen in several regions counts
    once in each.
    """
    cond = is_revenue() & is_sale() if sales_only else is_revenue()
    totals = _segment_totals(tx.where(cond), ["customer_type", "region"])
    return totals.select(
        "customer_type",
        "region",
        "customer_count",
        "total_revenue",
        (F.col("total_revenue") / F.col("customer_count")).alias("avg_revenue_per_customer"),
    ).orderBy(F.col("total_revenue").desc())


def segment_revenue(tx: DataFrame) -> DataFrame:
    """Completed Revenue-category amounts, net of refunds, per customer type."""
    totals = _segment_totals(tx.where(is_revenue() & is_completed()), ["customer_type"])
    return totals.select(
        "customer_type",
        "total_revenue",
        "customer_count",
        (F.col("total_revenue") / F.col("customer_count")).alias("avg_revenue_per_customer"),
    ).orderBy(F.col("total_revenue").desc())


def region_segments(tx: DataFrame, region: str = "US") -> DataFrame:
    """Customers and revenue per customer type within one region (exact match)."""
    rows = tx.where(is_revenue() & label_is("region", region))
    return _segment_totals(rows, ["customer_type"], "revenue").select(
        "customer_type", "customer_count", "revenue"
    )


def customer_value(tx: DataFrame) -> DataFrame:
    """Per customer and recorded type: sales revenue and the days between first and last sale.

    A customer recorded under two types has two rows; a null type is a group
    of its own.
    """
    rows = tx.where(is_revenue() & is_sale())
    per_customer = rows.groupBy("customer_id", "customer_type").agg(
        F.sum("amount").alias("total_revenue"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    first, last = utc_date("first_ts"), utc_date("last_ts")
    return per_customer.select(
        "customer_id",
        "customer_type",
        "total_revenue",
        first.alias("first_date"),
        last.alias("last_date"),
        F.datediff(last, first).cast("bigint").alias("days_active"),
    )


def clv(tx: DataFrame, days_per_month: float = 30.0) -> DataFrame:
    """Estimated lifetime value per customer type.

    Mean customer revenue times mean lifetime in thirty-day months, where the
    lifetime mean counts only customers active on more than one day.  This
    multiplies lifetime revenue (not monthly revenue) by lifetime months, as
    the documented formula does; :func:`customer_value` gives the plain
    totals.  The null type and types without a multi-day customer are left
    out; largest value first.
    """
    cv = customer_value(tx).where(F.col("customer_type").isNotNull())
    active_days = F.when(F.col("days_active") > 0, F.col("days_active"))
    per_type = cv.groupBy("customer_type").agg(
        F.count_distinct("customer_id").alias("customer_count"),
        F.avg("total_revenue").alias("avg_revenue_per_customer"),
        F.avg(active_days).alias("avg_lifetime_days"),
    )
    return (
        per_type.where(F.col("avg_lifetime_days").isNotNull())
        .select(
            "*",
            (F.col("avg_revenue_per_customer") * F.col("avg_lifetime_days") / days_per_month).alias(
                "estimated_ltv"
            ),
        )
        .orderBy(F.col("estimated_ltv").desc())
    )


def first_subscription_month(tx: DataFrame) -> DataFrame:
    """Month of each customer's earliest Subscription row, any category or status."""
    return (
        tx.where(is_subscription())
        .groupBy("customer_id")
        .agg(F.min("timestamp").alias("first_ts"))
        .select("customer_id", month_of("first_ts").alias("first_month"))
    )


def cac(tx: DataFrame) -> DataFrame:
    """Customer acquisition cost per month: marketing spend over new subscribers.

    Marketing spend is the absolute sum of Marketing Cost amounts (sign errors
    count as spend); new subscribers are customers whose first Subscription
    row falls in the month.  Only months with both appear; unrounded.
    """
    spend = (
        tx.where(label_is("category", "Marketing Cost"))
        .groupBy(month_of("timestamp").alias("month"))
        .agg(F.sum(F.abs("amount")).alias("marketing_expense"))
    )
    new = (
        first_subscription_month(tx)
        .groupBy(F.col("first_month").alias("month"))
        .agg(F.count("*").alias("new_customer_count"))
    )
    return spend.join(new, "month").select(
        "month",
        "marketing_expense",
        "new_customer_count",
        (F.col("marketing_expense") / F.col("new_customer_count")).alias("cac"),
    )


def ltv_cac_ratio(ltv: DataFrame, costs: DataFrame) -> DataFrame:
    """Mean lifetime value over mean acquisition cost per customer type.

    ``ltv`` has ``customer_type, lifetime_value`` and ``costs`` has
    ``customer_type, customer_acquisition_cost``; every row counts, nulls are
    skipped in the means.  Types present in both (exact labels, null left
    out) appear, largest ratio first; the ratio is null when a mean is null
    or the cost is 0.
    """
    value = (
        ltv.where(F.col("customer_type").isNotNull())
        .groupBy("customer_type")
        .agg(F.avg("lifetime_value").alias("avg_ltv"))
    )
    cost = (
        costs.where(F.col("customer_type").isNotNull())
        .groupBy("customer_type")
        .agg(F.avg("customer_acquisition_cost").alias("avg_cac"))
    )
    return _ratio(value.join(cost, "customer_type"))


def _ratio(joined: DataFrame) -> DataFrame:
    return joined.select(
        "customer_type",
        "avg_ltv",
        "avg_cac",
        round2(F.try_divide(F.col("avg_ltv"), F.col("avg_cac"))).alias("ltv_cac_ratio"),
    ).orderBy(F.col("ltv_cac_ratio").desc_nulls_last())


def ltv_cac_ratio_from_ledger(tx: DataFrame) -> DataFrame:
    """LTV:CAC per customer type from the ledger alone.

    Value is each customer's sales revenue (:func:`customer_value`, null type
    left out); cost is the CAC of the customer's first subscription month
    (:func:`cac`), null when that month has no CAC or the customer never
    subscribed.
    """
    cv = customer_value(tx).where(F.col("customer_type").isNotNull())
    firsts = first_subscription_month(tx)
    monthly = cac(tx).select(F.col("month").alias("first_month"), "cac")
    rows = cv.join(firsts, "customer_id", "left").join(monthly, "first_month", "left")
    per_type = rows.groupBy("customer_type").agg(
        F.avg("total_revenue").alias("avg_ltv"),
        F.avg("cac").alias("avg_cac"),
    )
    return _ratio(per_type)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB).

CUSTOMER_SEGMENTS_SALES_SQL = """
SELECT customer_type, region,
       COUNT(DISTINCT customer_id) AS customer_count,
       SUM(amount) AS total_revenue,
       SUM(amount) / COUNT(DISTINCT customer_id) AS avg_revenue_per_customer
FROM txn_ledger
WHERE category = 'Revenue'
  AND transaction_type IN ('Subscription', 'One-Time Purchase', 'Upgrade', 'Add-on')
GROUP BY 1, 2
ORDER BY total_revenue DESC
"""

CUSTOMER_SEGMENTS_ALL_REVENUE_SQL = """
SELECT customer_type, region,
       COUNT(DISTINCT customer_id) AS customer_count,
       SUM(amount) AS total_revenue,
       SUM(amount) / COUNT(DISTINCT customer_id) AS avg_revenue_per_customer
FROM txn_ledger
WHERE category = 'Revenue'
GROUP BY 1, 2
ORDER BY total_revenue DESC
"""

SEGMENT_REVENUE_SQL = """
SELECT customer_type, SUM(amount) AS total_revenue,
       COUNT(DISTINCT customer_id) AS customer_count,
       SUM(amount) / COUNT(DISTINCT customer_id) AS avg_revenue_per_customer
FROM txn_ledger
WHERE category = 'Revenue' AND payment_status = 'Completed'
GROUP BY 1
ORDER BY total_revenue DESC
"""

REGION_SEGMENTS_US_SQL = """
SELECT customer_type, COUNT(DISTINCT customer_id) AS customer_count, SUM(amount) AS revenue
FROM txn_ledger
WHERE category = 'Revenue' AND region = 'US'
GROUP BY 1
"""

CUSTOMER_VALUE_SQL = """
WITH s AS (
  SELECT customer_id, customer_type, amount, CAST(timezone('UTC', "timestamp") AS DATE) AS d
  FROM txn_ledger
  WHERE category = 'Revenue'
    AND transaction_type IN ('Subscription', 'One-Time Purchase', 'Upgrade', 'Add-on')
)
SELECT customer_id, customer_type, SUM(amount) AS total_revenue,
       MIN(d) AS first_date, MAX(d) AS last_date,
       CAST(date_diff('day', MIN(d), MAX(d)) AS BIGINT) AS days_active
FROM s GROUP BY 1, 2
"""

CLV_SQL = """
WITH s AS (
  SELECT customer_id, customer_type, amount, CAST(timezone('UTC', "timestamp") AS DATE) AS d
  FROM txn_ledger
  WHERE category = 'Revenue'
    AND transaction_type IN ('Subscription', 'One-Time Purchase', 'Upgrade', 'Add-on')
), cv AS (
  SELECT customer_id, customer_type, SUM(amount) AS total_revenue,
         date_diff('day', MIN(d), MAX(d)) AS days_active
  FROM s GROUP BY 1, 2
)
SELECT customer_type,
       COUNT(DISTINCT customer_id) AS customer_count,
       AVG(total_revenue) AS avg_revenue_per_customer,
       AVG(days_active) FILTER (WHERE days_active > 0) AS avg_lifetime_days,
       AVG(total_revenue) * AVG(days_active) FILTER (WHERE days_active > 0) / 30 AS estimated_ltv
FROM cv
WHERE customer_type IS NOT NULL
GROUP BY 1
HAVING COUNT(*) FILTER (WHERE days_active > 0) > 0
ORDER BY estimated_ltv DESC
"""

CAC_SQL = """
WITH t AS (
  SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month, *
  FROM txn_ledger
), spend AS (
  SELECT month, SUM(ABS(amount)) AS marketing_expense FROM t
  WHERE category = 'Marketing Cost' GROUP BY 1
), firsts AS (
  SELECT customer_id, MIN(month) AS month FROM t
  WHERE transaction_type = 'Subscription' GROUP BY 1
), new AS (
  SELECT month, COUNT(*) AS new_customer_count FROM firsts GROUP BY 1
)
SELECT spend.month, marketing_expense, new_customer_count,
       marketing_expense / new_customer_count AS cac
FROM spend JOIN new ON spend.month = new.month
"""

LTV_CAC_RATIO_SQL = """
WITH v AS (
  SELECT customer_type, AVG(lifetime_value) AS avg_ltv FROM lifetime_values
  WHERE customer_type IS NOT NULL GROUP BY 1
), c AS (
  SELECT customer_type, AVG(customer_acquisition_cost) AS avg_cac FROM acquisition_costs
  WHERE customer_type IS NOT NULL GROUP BY 1
)
SELECT v.customer_type, avg_ltv, avg_cac, ROUND(avg_ltv / NULLIF(avg_cac, 0), 2) AS ltv_cac_ratio
FROM v JOIN c ON v.customer_type = c.customer_type
ORDER BY ltv_cac_ratio DESC NULLS LAST
"""

LTV_CAC_RATIO_FROM_LEDGER_SQL = """
WITH t AS (
  SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month, *
  FROM txn_ledger
), cv AS (
  SELECT customer_id, customer_type, SUM(amount) AS total_revenue FROM t
  WHERE category = 'Revenue'
    AND transaction_type IN ('Subscription', 'One-Time Purchase', 'Upgrade', 'Add-on')
    AND customer_type IS NOT NULL
  GROUP BY 1, 2
), firsts AS (
  SELECT customer_id, MIN(month) AS month FROM t
  WHERE transaction_type = 'Subscription' GROUP BY 1
), spend AS (
  SELECT month, SUM(ABS(amount)) AS marketing_expense FROM t
  WHERE category = 'Marketing Cost' GROUP BY 1
), new AS (
  SELECT month, COUNT(*) AS n FROM firsts GROUP BY 1
), monthly AS (
  SELECT spend.month, marketing_expense / n AS cac FROM spend JOIN new ON spend.month = new.month
), per_type AS (
  SELECT cv.customer_type, AVG(cv.total_revenue) AS avg_ltv, AVG(monthly.cac) AS avg_cac
  FROM cv LEFT JOIN firsts ON cv.customer_id = firsts.customer_id
          LEFT JOIN monthly ON firsts.month = monthly.month
  GROUP BY 1
)
SELECT customer_type, avg_ltv, avg_cac, ROUND(avg_ltv / NULLIF(avg_cac, 0), 2) AS ltv_cac_ratio
FROM per_type
ORDER BY ltv_cac_ratio DESC NULLS LAST
"""
