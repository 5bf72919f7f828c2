"""Dashboard datasets built from the monthly metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import month_of, percent, round2
from ledgerlens.functions.predicates import is_in, is_revenue, is_subscription
from ledgerlens.operators import retention
from ledgerlens.schema import COGS_CATEGORIES, EXPENSE_CATEGORIES

DRILL_DOWN = ("region", "customer_type", "subscription_plan")


def kpi_summary(tx: DataFrame) -> DataFrame:
    """One row per month of the monthly metrics with ARR, ARPU, churn and gross margin beside it.

    Each value is the one its own metric reports for the month, null where
    that metric has no row.  MRR, subscribers, ARR, ARPU and the gross-margin
    sums come from one conditional aggregate over one scan; churn needs the
    customer-month relation and is joined on month (one row per month, so
    the join is broadcast).
    """
    sub, rev = is_subscription(), is_revenue()
    sub_rev = sub & rev
    cogs = is_in("category", COGS_CATEGORIES) & (F.col("amount") < 0)
    monthly = (
        tx.where(sub | rev | cogs)
        .groupBy(month_of("timestamp").alias("month"))
        .agg(
            F.sum(F.when(sub, F.col("amount"))).alias("mrr"),
            F.count_distinct(F.when(sub, F.col("customer_id"))).alias("active_customers"),
            F.sum(F.when(sub_rev, F.col("amount"))).alias("sub_revenue"),
            F.count_distinct(F.when(sub_rev, F.col("customer_id"))).alias("sub_revenue_customers"),
            F.sum(F.when(rev, F.col("amount"))).alias("total_revenue"),
            F.sum(F.when(cogs, F.abs("amount"))).alias("total_cogs"),
        )
        .where(F.col("mrr").isNotNull())
    )
    profit = F.col("total_revenue") - F.col("total_cogs")
    margin = F.when(
        F.col("total_revenue").isNotNull() & F.col("total_cogs").isNotNull(),
        round2(F.try_divide(profit * 100.0, F.col("total_revenue"))),
    )
    churn = retention.churn_rate(tx).select("month", "churn_rate_pct")
    return monthly.join(churn, "month", "left").select(
        "month",
        "mrr",
        "active_customers",
        (F.col("sub_revenue") * 12.0).alias("arr"),
        F.try_divide(F.col("sub_revenue"), F.col("sub_revenue_customers")).alias("arpu"),
        "churn_rate_pct",
        margin.alias("gross_margin_pct"),
    )


def revenue_breakdown(tx: DataFrame, dims=DRILL_DOWN) -> DataFrame:
    """Revenue and distinct customers by region, customer type and plan, with subtotals.

    Level 0 groups by all dimensions, each further level rolls up one more
    from the right, and the last is the grand total; ``level`` tells a
    rolled-up null from a null value.  Customers are counted afresh at every
    level.  Rows are first reduced to one per (dimensions, customer), so the
    roll-up expands that relation rather than the raw ledger.
    """
    per_customer = (
        tx.where(is_revenue())
        .groupBy(*dims, "customer_id")
        .agg(F.sum("amount").alias("revenue"))
    )
    rolled = per_customer.rollup(*dims).agg(
        F.sum("revenue").alias("revenue"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.grouping_id().alias("gid"),
    )
    return rolled.select(
        *dims,
        F.bit_count("gid").cast("int").alias("level"),
        "revenue",
        "customer_count",
    )


def expense_breakdown(tx: DataFrame) -> DataFrame:
    """Monthly spend per expense category and region, with each line's share of the month.

    Spend is the negated sum of amounts over rows of the six expense
    categories (outflows are negative, so spend is positive; a sign-flipped
    row reduces it).  ``share_pct`` is the line's percent of the month's
    total spend, null when that total is 0.  The month totals are a window
    over the grouped lines, which hold at most categories x regions rows per
    month.
    """
    lines = (
        tx.where(is_in("category", EXPENSE_CATEGORIES))
        .groupBy(month_of("timestamp").alias("month"), "category", "region")
        .agg((-F.sum("amount")).alias("expense"))
    )
    month_total = F.sum("expense").over(Window.partitionBy("month"))
    return lines.select(
        "month", "category", "region", "expense", percent(F.col("expense"), month_total).alias("share_pct")
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB).

KPI_SUMMARY_SQL = """
WITH t AS (
  SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month, *
  FROM txn_ledger
), mm AS (
  SELECT month, SUM(amount) AS mrr, COUNT(DISTINCT customer_id) AS active_customers
  FROM t WHERE transaction_type = 'Subscription' GROUP BY 1
), sr AS (
  SELECT month, 12 * SUM(amount) AS arr, SUM(amount) / COUNT(DISTINCT customer_id) AS arpu
  FROM t WHERE transaction_type = 'Subscription' AND category = 'Revenue' GROUP BY 1
), a AS (
  SELECT DISTINCT customer_id, month FROM t WHERE transaction_type = 'Subscription'
), cnt AS (SELECT month, COUNT(*) AS n FROM a GROUP BY 1),
kept AS (
  SELECT a.month, COUNT(*) AS retained FROM a JOIN a p
    ON p.customer_id = a.customer_id AND p.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
  GROUP BY 1
), churn AS (
  SELECT c.month, ROUND(100.0 * (c.n - COALESCE(k.retained, 0)) / p.n, 2) AS churn_rate_pct
  FROM cnt c JOIN cnt p ON p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
  LEFT JOIN kept k ON k.month = c.month
), rev AS (
  SELECT month, SUM(amount) AS r FROM t WHERE category = 'Revenue' GROUP BY 1
), cogs AS (
  SELECT month, SUM(ABS(amount)) AS c FROM t
  WHERE category IN ('Infrastructure Cost', 'Customer Support', 'Operational Expense') AND amount < 0
  GROUP BY 1
), gm AS (
  SELECT rev.month, ROUND(100 * (r - c) / NULLIF(r, 0), 2) AS gross_margin_pct
  FROM rev JOIN cogs ON rev.month = cogs.month
)
SELECT mm.month, mm.mrr, mm.active_customers, sr.arr, sr.arpu, churn.churn_rate_pct,
       gm.gross_margin_pct
FROM mm LEFT JOIN sr ON sr.month = mm.month
LEFT JOIN churn ON churn.month = mm.month
LEFT JOIN gm ON gm.month = mm.month
"""

REVENUE_BREAKDOWN_SQL = """
SELECT region, customer_type, subscription_plan,
       CAST(bit_count(GROUPING(region, customer_type, subscription_plan)) AS INTEGER) AS level,
       SUM(amount) AS revenue, COUNT(DISTINCT customer_id) AS customer_count
FROM txn_ledger
WHERE category = 'Revenue'
GROUP BY ROLLUP (region, customer_type, subscription_plan)
"""

EXPENSE_BREAKDOWN_SQL = """
WITH lines AS (
  SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month, category, region,
         -SUM(amount) AS expense
  FROM txn_ledger
  WHERE category IN ('Marketing Cost', 'Operational Expense', 'Infrastructure Cost',
                     'Customer Support', 'R&D', 'Administrative')
  GROUP BY 1, 2, 3
)
SELECT month, category, region, expense,
       ROUND(100.0 * expense / NULLIF(SUM(expense) OVER (PARTITION BY month), 0), 2) AS share_pct
FROM lines
"""
