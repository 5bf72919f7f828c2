"""Retention, churn and cohort metrics over customer-months.

Everything here starts from a customer-month aggregate: rows are grouped by
(customer, month) with map-side combining, so a customer with millions of
rows becomes one row per month before any shuffle.  Per-customer windows then
run over at most one row per month and customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import month_index, month_of, percent, utc_date
from ledgerlens.functions.predicates import is_in, is_revenue, is_subscription
from ledgerlens.schema import ANNUAL_PLANS

MONTH = "month"


def _month_over_month(rows: DataFrame) -> DataFrame:
    """Per month: customers active now, active the month before, and active in both.

    Each row marks its customer active in its month and "active last month"
    in the following month; one aggregate per (customer, month) and one per
    month then give all three counts without a self-join or window.
    """
    m = month_of("timestamp")
    marks = rows.select(
        "customer_id",
        F.inline(
            F.array(
                F.struct(m.alias(MONTH), F.lit(True).alias("now"), F.lit(False).alias("before")),
                F.struct(F.add_months(m, 1).alias(MONTH), F.lit(False).alias("now"), F.lit(True).alias("before")),
            )
        ),
    )
    per_customer = marks.groupBy("customer_id", MONTH).agg(
        F.max("now").alias("now"), F.max("before").alias("before")
    )
    return per_customer.groupBy(MONTH).agg(
        F.count_if(F.col("now")).alias("current"),
        F.count_if(F.col("before")).alias("previous"),
        F.count_if(F.col("now") & F.col("before")).alias("retained"),
    )


def monthly_retention(tx: DataFrame, base: str = "current") -> DataFrame:
    """Share of a month's subscribers who were also active the calendar month before.

    Active means a Subscription row booked as Revenue.  ``base="current"``
    divides by this month's customers, as the data dictionary does (the first
    month and any month after a gap give 0); ``base="prior"`` divides by last
    month's customers and is null when there were none.
    """
    counts = _month_over_month(tx.where(is_subscription() & is_revenue())).where(F.col("current") > 0)
    if base == "current":
        rate = percent(F.col("retained"), F.col("current"))
    elif base == "prior":
        rate = percent(F.col("retained"), F.col("previous"))
    else:
        raise ValueError(f"unknown base {base!r}")
    return counts.select(
        MONTH,
        F.col("current").alias("current_customers"),
        F.col("retained").alias("retained_customers"),
        rate.alias("retention_rate"),
    )


def churn_rate(tx: DataFrame, method: str = "as_written") -> DataFrame:
    """Monthly customer churn rate over the previous month's subscribers.

    Over Subscription rows of any category.  ``method="as_written"`` counts
    current minus retained customers, which is what the documented query
    computes (it counts arrivals); ``method="lost"`` counts customers active
    last month and not this month.  Only months whose previous calendar month
    had subscribers appear.
    """
    counts = _month_over_month(tx.where(is_subscription())).where(
        (F.col("current") > 0) & (F.col("previous") > 0)
    )
    if method == "as_written":
        churned = F.col("current") - F.col("retained")
    elif method == "lost":
        churned = F.col("previous") - F.col("retained")
    else:
        raise ValueError(f"unknown method {method!r}")
    return counts.select(
        MONTH,
        F.col("current").alias("current_customers"),
        churned.alias("churned_customers"),
        percent(churned, F.col("previous")).alias("churn_rate_pct"),
    )


def _cohorts(tx: DataFrame, day_grain: bool, horizon: int = 12) -> DataFrame:
    """(cohort key, offset, active customers, cohort size) over Subscription rows."""
    cm = (
        tx.where(is_subscription())
        .groupBy("customer_id", month_of("timestamp").alias(MONTH))
        .agg(F.min("timestamp").alias("first_ts_in_month"))
    )
    first_ts = F.min("first_ts_in_month").over(Window.partitionBy("customer_id"))
    cm = cm.select(MONTH, first_ts.alias("first_ts"))
    first_day = utc_date("first_ts")
    cohort = first_day if day_grain else F.trunc(first_day, "month")
    offset = (month_index(F.col(MONTH)) - month_index(first_day)).cast("bigint")
    counts = (
        cm.select(cohort.alias("cohort"), offset.alias("months_since_first"))
        .where(F.col("months_since_first").between(0, horizon))
        .groupBy("cohort", "months_since_first")
        .agg(F.count("*").alias("active_customers"))
    )
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers")))
    return counts.select("*", size.over(Window.partitionBy("cohort")).alias("cohort_size"))


def cohort_retention(tx: DataFrame, horizon: int = 12) -> DataFrame:
    """Subscriber cohorts keyed by first subscription **day**, labelled by month.

    This is what the retention query computes: a customer's cohort is the
    UTC date of its first Subscription row, offsets count calendar-month
    boundaries, and the label is the cohort date as ``yyyy-MM``.  The date
    itself is not returned, so one label repeats once per start day and
    identical rows can occur.  :func:`monthly_cohort_retention` is the
    month-keyed table.
    """
    c = _cohorts(tx, day_grain=True, horizon=horizon)
    return c.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        "months_since_first",
        "active_customers",
        "cohort_size",
        percent(F.col("active_customers"), F.col("cohort_size")).alias("retention_rate"),
    )


def monthly_cohort_retention(tx: DataFrame, horizon: int = 12) -> DataFrame:
    """Subscriber cohorts by first subscription month: active share 0 to ``horizon`` months on."""
    c = _cohorts(tx, day_grain=False, horizon=horizon)
    return c.select(
        F.col("cohort").alias("cohort_month"),
        "months_since_first",
        "active_customers",
        "cohort_size",
        percent(F.col("active_customers"), F.col("cohort_size")).alias("retention_rate"),
    )


def cohort_revenue_retention(tx: DataFrame, horizon: int = 12) -> DataFrame:
    """Revenue of each monthly subscriber cohort 0 to 12 months on, relative to month 0.

    Cohorts are as in :func:`monthly_cohort_retention`; revenue is every
    Revenue-category amount of the cohort's customers.  The ratio is null
    when month 0 has no revenue row or sums to 0.
    """
    sub, rev = is_subscription(), is_revenue()
    cm = (
        tx.where(sub | rev)
        .groupBy("customer_id", month_of("timestamp").alias(MONTH))
        .agg(
            F.sum(F.when(rev, F.col("amount"))).alias("revenue"),
            F.max(rev).alias("has_revenue"),
            F.max(sub).alias("has_sub"),
        )
    )
    first = F.min(F.when(F.col("has_sub"), F.col(MONTH))).over(Window.partitionBy("customer_id"))
    cm = cm.select("*", first.alias("cohort_month"))
    offset = (month_index(F.col(MONTH)) - month_index(F.col("cohort_month"))).cast("bigint")
    per_offset = (
        cm.where(F.col("has_revenue") & F.col("cohort_month").isNotNull())
        .select("cohort_month", offset.alias("months_since_first"), "revenue")
        .where(F.col("months_since_first").between(0, horizon))
        .groupBy("cohort_month", "months_since_first")
        .agg(F.sum("revenue").alias("revenue"))
    )
    base = F.max(F.when(F.col("months_since_first") == 0, F.col("revenue"))).over(
        Window.partitionBy("cohort_month")
    )
    return per_offset.select(
        "cohort_month",
        "months_since_first",
        "revenue",
        percent(F.col("revenue"), base).alias("revenue_retention"),
    )


def cohort_ltv_curve(tx: DataFrame, horizon: int = 12) -> DataFrame:
    """Cumulative revenue per customer of each monthly subscriber cohort, 0 to ``horizon`` months on.

    Cohorts are as in :func:`monthly_cohort_retention`; revenue is every
    Revenue-category amount of the cohort's customers (refunds reduce it).
    For each offset with revenue rows, ``cumulative_revenue`` sums the
    cohort's revenue up to that offset and ``ltv_per_customer`` divides it
    by the cohort size.  The running sum is a window over the per-cohort
    offsets, at most ``horizon + 1`` rows per cohort.
    """
    sub, rev = is_subscription(), is_revenue()
    cm = (
        tx.where(sub | rev)
        .groupBy("customer_id", month_of("timestamp").alias(MONTH))
        .agg(
            F.sum(F.when(rev, F.col("amount"))).alias("revenue"),
            F.max(rev).alias("has_revenue"),
            F.max(sub).alias("has_sub"),
        )
    )
    first = F.min(F.when(F.col("has_sub"), F.col(MONTH))).over(Window.partitionBy("customer_id"))
    cm = cm.select("*", first.alias("cohort_month"))
    sizes = (
        cm.where(F.col(MONTH) == F.col("cohort_month"))
        .groupBy("cohort_month")
        .agg(F.count("*").alias("cohort_size"))
    )
    offset = (month_index(F.col(MONTH)) - month_index(F.col("cohort_month"))).cast("bigint")
    per_offset = (
        cm.where(F.col("has_revenue") & F.col("cohort_month").isNotNull())
        .select("cohort_month", offset.alias("months_since_first"), "revenue")
        .where(F.col("months_since_first").between(0, horizon))
        .groupBy("cohort_month", "months_since_first")
        .agg(F.sum("revenue").alias("revenue"))
    )
    running = Window.partitionBy("cohort_month").orderBy("months_since_first").rowsBetween(
        Window.unboundedPreceding, 0
    )
    curve = per_offset.select(
        "cohort_month", "months_since_first", F.sum("revenue").over(running).alias("cumulative_revenue")
    )
    return curve.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since_first",
        "cohort_size",
        "cumulative_revenue",
        (F.col("cumulative_revenue") / F.col("cohort_size")).alias("ltv_per_customer"),
    )


def cohort_churn_curve(tx: DataFrame, horizon: int = 12) -> DataFrame:
    """Share of each monthly subscriber cohort still paying, without a gap, k months on.

    A customer's cohort is the month of its first Subscription row; it
    survives to offset k when it has a Subscription row in every month from
    the cohort month to k months later.  The length of that first unbroken
    run comes from the gaps-and-islands rule over the customer's subscription
    months (month index minus row number is constant within a run), so the
    work is a window over at most one row per customer and month.  Offsets 0
    to ``horizon`` with at least one survivor are returned.
    """
    months = tx.where(is_subscription()).select("customer_id", month_of("timestamp").alias(MONTH)).distinct()
    ordered = Window.partitionBy("customer_id").orderBy(MONTH)
    idx = month_index(F.col(MONTH))
    runs = months.select(
        "customer_id",
        MONTH,
        (idx - F.row_number().over(ordered)).alias("run"),
        F.min(MONTH).over(Window.partitionBy("customer_id")).alias("cohort_month"),
    )
    first_run = (
        runs.withColumn("first_run", F.min("run").over(Window.partitionBy("customer_id")))
        .where(F.col("run") == F.col("first_run"))
        .groupBy("customer_id", "cohort_month")
        .agg(F.count("*").alias("run_length"))
    )
    survived = first_run.select(
        "cohort_month",
        F.explode(F.sequence(F.lit(0), F.least(F.col("run_length"), F.lit(horizon + 1)) - 1)).alias("k"),
    )
    counts = survived.groupBy("cohort_month", F.col("k").cast("bigint").alias("months_since_first")).agg(
        F.count("*").alias("surviving_customers")
    )
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("surviving_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return counts.select(
        "cohort_month",
        "months_since_first",
        "surviving_customers",
        size.alias("cohort_size"),
        percent(F.col("surviving_customers"), size).alias("survival_rate"),
    )


def net_revenue_retention(tx: DataFrame, months: int = 12, base: str = "survivors") -> DataFrame:
    """Net revenue retention ``months`` on, per base month.

    Over Subscription rows booked as Revenue, ``r(c, m)`` is customer c's
    total in month m.  ``base="survivors"`` compares only customers with
    revenue in both months, as the documented query does, so lost customers
    drop out of the base.  ``base="all"`` keeps every customer of the base
    month (lost ones count 0) and covers the months at least ``months``
    before the latest month.

    The month shift is an equi-join on (customer, shifted month) between two
    customer-month aggregates, never a range join.
    """
    r = (
        tx.where(is_subscription() & is_revenue())
        .groupBy("customer_id", month_of("timestamp").alias(MONTH))
        .agg(F.sum("amount").alias("r"))
    )
    start = r.select("customer_id", F.col(MONTH).alias("cohort_month"), F.col("r").alias("r0"),
                     F.add_months(MONTH, months).alias("later_month"))
    later = r.select("customer_id", F.col(MONTH).alias("later_month"), F.col("r").alias("r1"))
    if base == "survivors":
        joined = start.join(later, ["customer_id", "later_month"], "inner")
    elif base == "all":
        latest = r.select(F.max(MONTH)).scalar()
        joined = start.where(F.col("later_month") <= latest).join(
            later, ["customer_id", "later_month"], "left"
        )
    else:
        raise ValueError(f"unknown base {base!r}")
    totals = joined.groupBy("cohort_month").agg(
        F.sum("r0").alias("cohort_initial_revenue"),
        F.coalesce(F.sum("r1"), F.lit(0.0)).alias("cohort_current_revenue"),
    )
    return totals.select(
        "cohort_month",
        F.lit(months).cast("bigint").alias("months_since_cohort"),
        "cohort_initial_revenue",
        "cohort_current_revenue",
        percent(F.col("cohort_current_revenue"), F.col("cohort_initial_revenue")).alias(
            "net_revenue_retention"
        ),
    )


def customer_month_activity(tx: DataFrame) -> DataFrame:
    """Per customer and month: row count, subscription and revenue totals, subscriber flag.

    ``first_subscription_month`` is the customer's earliest month with a
    Subscription row of any category, null if it never had one.  This is the
    relation the retention, churn and movement metrics are built from.
    """
    sub = is_subscription()
    zero = F.lit(0.0)
    cm = tx.groupBy("customer_id", month_of("timestamp").alias(MONTH)).agg(
        F.count("*").alias("row_count"),
        F.coalesce(F.sum(F.when(sub & is_revenue(), F.col("amount"))), zero).alias("subscription_revenue"),
        F.coalesce(F.sum(F.when(is_revenue(), F.col("amount"))), zero).alias("total_revenue"),
        F.max(sub).alias("is_subscriber"),
    )
    first = F.min(F.when(F.col("is_subscriber"), F.col(MONTH))).over(Window.partitionBy("customer_id"))
    return cm.select("*", first.alias("first_subscription_month"))


def subscription_history(tx: DataFrame) -> DataFrame:
    """Each customer's unbroken subscription periods.

    A customer on an annual plan whose payments never lie less than twelve months
    apart pays by the year: each payment covers its month and the next eleven.
    Any other payment covers its own month.  Repeated rows change nothing.
    """
    months = (
        tx.where(is_subscription() & is_revenue())
        .groupBy("customer_id", month_of("timestamp").alias("month"))
        .agg(F.max(is_in("subscription_plan", ANNUAL_PLANS)).alias("annual_plan"))
    )
    # A customer has one row per month here, however many payments.
    customer = Window.partitionBy("customer_id")
    in_order = customer.orderBy("month")
    gaps = months.withColumn("gap", month_index("month") - month_index(F.lag("month").over(in_order)))
    by_year = F.max("annual_plan").over(customer) & (F.coalesce(F.min("gap").over(customer), F.lit(12)) >= 12)
    covers = F.when(F.col("annual"), 12).otherwise(1)
    begins = F.coalesce(F.col("gap") > covers, F.lit(True)).cast("bigint")
    return (
        gaps.withColumn("annual", by_year)
        .withColumn("period_no", F.sum(begins).over(in_order))
        .groupBy("customer_id", "period_no", "annual")
        .agg(F.min("month").alias("start_month"), F.add_months(F.max("month"), covers - 1).alias("end_month"))
        .withColumn("months", (month_index("end_month") - month_index("start_month") + 1).cast("bigint"))
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB).

MONTHLY_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month
  FROM txn_ledger WHERE transaction_type = 'Subscription' AND category = 'Revenue'
), cur AS (
  SELECT a.month, COUNT(*) AS current_customers, COUNT(p.customer_id) AS retained_customers
  FROM a LEFT JOIN a p
    ON p.customer_id = a.customer_id AND p.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
  GROUP BY 1
)
SELECT month, current_customers, retained_customers,
       ROUND(100.0 * retained_customers / current_customers, 2) AS retention_rate
FROM cur
"""

MONTHLY_RETENTION_PRIOR_SQL = """
WITH a AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month
  FROM txn_ledger WHERE transaction_type = 'Subscription' AND category = 'Revenue'
), cur AS (
  SELECT a.month, COUNT(*) AS current_customers, COUNT(p.customer_id) AS retained_customers
  FROM a LEFT JOIN a p
    ON p.customer_id = a.customer_id AND p.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
  GROUP BY 1
), cnt AS (SELECT month, COUNT(*) AS n FROM a GROUP BY 1)
SELECT cur.month, current_customers, retained_customers,
       ROUND(100.0 * retained_customers / prev.n, 2) AS retention_rate
FROM cur LEFT JOIN cnt prev ON prev.month = CAST(cur.month - INTERVAL 1 MONTH AS DATE)
"""

CHURN_RATE_SQL = """
WITH a AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month
  FROM txn_ledger WHERE transaction_type = 'Subscription'
), cnt AS (SELECT month, COUNT(*) AS n FROM a GROUP BY 1),
kept AS (
  SELECT a.month, COUNT(*) AS retained FROM a JOIN a p
    ON p.customer_id = a.customer_id AND p.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
  GROUP BY 1
)
SELECT c.month, c.n AS current_customers, c.n - COALESCE(k.retained, 0) AS churned_customers,
       ROUND(100.0 * (c.n - COALESCE(k.retained, 0)) / p.n, 2) AS churn_rate_pct
FROM cnt c JOIN cnt p ON p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
LEFT JOIN kept k ON k.month = c.month
"""

CHURN_RATE_LOST_SQL = """
WITH a AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month
  FROM txn_ledger WHERE transaction_type = 'Subscription'
), cnt AS (SELECT month, COUNT(*) AS n FROM a GROUP BY 1),
kept AS (
  SELECT a.month, COUNT(*) AS retained FROM a JOIN a p
    ON p.customer_id = a.customer_id AND p.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
  GROUP BY 1
)
SELECT c.month, c.n AS current_customers, p.n - COALESCE(k.retained, 0) AS churned_customers,
       ROUND(100.0 * (p.n - COALESCE(k.retained, 0)) / p.n, 2) AS churn_rate_pct
FROM cnt c JOIN cnt p ON p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
LEFT JOIN kept k ON k.month = c.month
"""

COHORT_RETENTION_BY_DAY_SQL = """
WITH s AS (
  SELECT customer_id, CAST(timezone('UTC', "timestamp") AS DATE) AS d
  FROM txn_ledger WHERE transaction_type = 'Subscription'
), f AS (SELECT customer_id, MIN(d) AS f FROM s GROUP BY 1),
act AS (
  SELECT DISTINCT s.customer_id, f.f,
         (year(s.d) * 12 + month(s.d)) - (year(f.f) * 12 + month(f.f)) AS k
  FROM s JOIN f ON s.customer_id = f.customer_id
), g AS (
  SELECT f, k, COUNT(DISTINCT customer_id) AS active_customers FROM act
  WHERE k BETWEEN 0 AND 12 GROUP BY 1, 2
)
SELECT strftime(g.f, '%Y-%m') AS cohort_month, CAST(g.k AS BIGINT) AS months_since_first,
       g.active_customers, z.active_customers AS cohort_size,
       ROUND(100.0 * g.active_customers / z.active_customers, 2) AS retention_rate
FROM g JOIN g z ON z.f = g.f AND z.k = 0
"""

MONTHLY_COHORT_RETENTION_SQL = """
WITH s AS (
  SELECT customer_id, CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month
  FROM txn_ledger WHERE transaction_type = 'Subscription'
), f AS (SELECT customer_id, MIN(month) AS cohort_month FROM s GROUP BY 1),
act AS (
  SELECT DISTINCT s.customer_id, f.cohort_month,
         CAST(date_diff('month', f.cohort_month, s.month) AS BIGINT) AS k
  FROM s JOIN f ON s.customer_id = f.customer_id
), g AS (
  SELECT cohort_month, k, COUNT(*) AS active_customers FROM act
  WHERE k BETWEEN 0 AND 12 GROUP BY 1, 2
), size AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY 1)
SELECT g.cohort_month, g.k AS months_since_first, g.active_customers, size.cohort_size,
       ROUND(100.0 * g.active_customers / size.cohort_size, 2) AS retention_rate
FROM g JOIN size ON size.cohort_month = g.cohort_month
"""

COHORT_REVENUE_RETENTION_SQL = """
WITH t AS (
  SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month, *
  FROM txn_ledger
), f AS (
  SELECT customer_id, MIN(month) AS cohort_month FROM t
  WHERE transaction_type = 'Subscription' GROUP BY 1
), g AS (
  SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, t.month) AS BIGINT) AS k,
         SUM(t.amount) AS revenue
  FROM t JOIN f ON t.customer_id = f.customer_id
  WHERE t.category = 'Revenue'
  GROUP BY 1, 2
)
SELECT g.cohort_month, g.k AS months_since_first, g.revenue,
       ROUND(100.0 * g.revenue / NULLIF(z.revenue, 0), 2) AS revenue_retention
FROM g LEFT JOIN g z ON z.cohort_month = g.cohort_month AND z.k = 0
WHERE g.k BETWEEN 0 AND 12
"""

NET_REVENUE_RETENTION_SQL = """
WITH r AS (
  SELECT customer_id, CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month,
         SUM(amount) AS r
  FROM txn_ledger WHERE transaction_type = 'Subscription' AND category = 'Revenue'
  GROUP BY 1, 2
)
SELECT a.month AS cohort_month, CAST(12 AS BIGINT) AS months_since_cohort,
       SUM(a.r) AS cohort_initial_revenue, SUM(b.r) AS cohort_current_revenue,
       ROUND(100.0 * SUM(b.r) / NULLIF(SUM(a.r), 0), 2) AS net_revenue_retention
FROM r a JOIN r b
  ON a.customer_id = b.customer_id AND b.month > a.month
WHERE date_diff('month', a.month, b.month) = 12
GROUP BY 1
"""

NET_REVENUE_RETENTION_FULL_SQL = """
WITH r AS (
  SELECT customer_id, CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month,
         SUM(amount) AS r
  FROM txn_ledger WHERE transaction_type = 'Subscription' AND category = 'Revenue'
  GROUP BY 1, 2
)
SELECT a.month AS cohort_month, CAST(12 AS BIGINT) AS months_since_cohort,
       SUM(a.r) AS cohort_initial_revenue, COALESCE(SUM(b.r), 0) AS cohort_current_revenue,
       ROUND(100.0 * COALESCE(SUM(b.r), 0) / NULLIF(SUM(a.r), 0), 2) AS net_revenue_retention
FROM r a LEFT JOIN r b
  ON a.customer_id = b.customer_id AND b.month = CAST(a.month + INTERVAL 12 MONTH AS DATE)
WHERE CAST(a.month + INTERVAL 12 MONTH AS DATE) <= (SELECT MAX(month) FROM r)
GROUP BY 1
"""

COHORT_LTV_CURVE_SQL = """
WITH t AS (
  SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month, *
  FROM txn_ledger
), f AS (
  SELECT customer_id, MIN(month) AS cohort_month FROM t
  WHERE transaction_type = 'Subscription' GROUP BY 1
), sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY 1),
g AS (
  SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, t.month) AS BIGINT) AS k,
         SUM(t.amount) AS revenue
  FROM t JOIN f ON t.customer_id = f.customer_id
  WHERE t.category = 'Revenue'
  GROUP BY 1, 2
)
SELECT g.cohort_month, g.k AS months_since_first, sizes.cohort_size,
       SUM(g.revenue) OVER (PARTITION BY g.cohort_month ORDER BY g.k
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue,
       SUM(g.revenue) OVER (PARTITION BY g.cohort_month ORDER BY g.k
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sizes.cohort_size
         AS ltv_per_customer
FROM g JOIN sizes ON sizes.cohort_month = g.cohort_month
WHERE g.k BETWEEN 0 AND 12
"""

COHORT_CHURN_CURVE_SQL = """
WITH m AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month
  FROM txn_ledger WHERE transaction_type = 'Subscription'
), r AS (
  SELECT customer_id, month,
         year(month) * 12 + month(month) - row_number() OVER (PARTITION BY customer_id ORDER BY month) AS run,
         MIN(month) OVER (PARTITION BY customer_id) AS cohort_month
  FROM m
), f AS (
  SELECT customer_id, cohort_month, COUNT(*) AS run_length FROM r
  WHERE run = (SELECT MIN(run) FROM r r2 WHERE r2.customer_id = r.customer_id)
  GROUP BY 1, 2
), s AS (
  SELECT cohort_month, CAST(k AS BIGINT) AS months_since_first, COUNT(*) AS surviving_customers
  FROM f, UNNEST(generate_series(0, LEAST(run_length, 13) - 1)) AS g(k)
  GROUP BY 1, 2
)
SELECT s.cohort_month, s.months_since_first, s.surviving_customers, z.surviving_customers AS cohort_size,
       ROUND(100.0 * s.surviving_customers / z.surviving_customers, 2) AS survival_rate
FROM s JOIN s z ON z.cohort_month = s.cohort_month AND z.months_since_first = 0
"""

CUSTOMER_MONTH_ACTIVITY_SQL = """
WITH cm AS (
  SELECT customer_id, CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month,
         COUNT(*) AS row_count,
         COALESCE(SUM(amount) FILTER (WHERE transaction_type = 'Subscription' AND category = 'Revenue'), 0)
           AS subscription_revenue,
         COALESCE(SUM(amount) FILTER (WHERE category = 'Revenue'), 0) AS total_revenue,
         COALESCE(BOOL_OR(transaction_type = 'Subscription'), false) AS is_subscriber
  FROM txn_ledger GROUP BY 1, 2
)
SELECT cm.*, f.first_subscription_month
FROM cm LEFT JOIN (
  SELECT customer_id, MIN(month) AS first_subscription_month FROM cm WHERE is_subscriber GROUP BY 1
) f ON f.customer_id = cm.customer_id
"""
