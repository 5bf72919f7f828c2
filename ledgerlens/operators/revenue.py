"""Revenue metrics per calendar month.

Each metric is one filtered scan and one grouped aggregate: the filters reach
the Parquet scan, only the columns used are read, and the aggregate is
combined map-side before the shuffle, so a hot customer or a busy month costs
no more than any other.  Months are UTC calendar months keyed by their first
day; months with no qualifying row have no output row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import month_of, round2, utc_date, utc_instant
from ledgerlens.functions.dates import period_of
from ledgerlens.functions.predicates import (
    is_completed,
    is_in,
    is_revenue,
    is_subscription,
    label_is,
)
from ledgerlens.schema import ANNUAL_PLANS, CATEGORIES, COGS_CATEGORIES

MONTH = "month"


def _month() -> Column:
    return month_of("timestamp").alias(MONTH)


def mrr(tx: DataFrame, basis: str = "all") -> DataFrame:
    """Monthly recurring revenue: the sum of Subscription amounts per month.

    ``basis`` picks which subscription rows count:

    * ``"all"``: every Subscription row, whatever its category or status.  A
      failed payment and its completed retry both count.
    * ``"revenue"``: Subscription rows booked under the Revenue category.
    * ``"completed"``: as ``"revenue"``, and the payment is Completed.
    """
    cond = is_subscription()
    if basis in ("revenue", "completed"):
        cond = cond & is_revenue()
    if basis == "completed":
        cond = cond & is_completed()
    elif basis not in ("all", "revenue"):
        raise ValueError(f"unknown basis {basis!r}")
    return tx.where(cond).groupBy(_month()).agg(F.sum("amount").alias("mrr"))


def monthly_metrics(tx: DataFrame) -> DataFrame:
    """Subscription revenue and distinct subscribing customers per month."""
    return (
        tx.where(is_subscription())
        .groupBy(_month())
        .agg(
            F.sum("amount").alias("mrr"),
            F.count_distinct("customer_id").alias("active_customers"),
        )
    )


def arr(tx: DataFrame) -> DataFrame:
    """Annual recurring revenue: twelve times the month's Subscription revenue."""
    return (
        tx.where(is_subscription() & is_revenue())
        .groupBy(_month())
        .agg((F.sum("amount") * 12.0).alias("arr"))
    )


def arpu(tx: DataFrame, exclude_free: bool = False) -> DataFrame:
    """Average revenue per user: Subscription revenue over distinct customers, unrounded.

    Free-plan customers pay 0 and still count as users unless ``exclude_free``
    leaves their rows out; rows with no plan always stay.
    """
    cond = is_subscription() & is_revenue()
    if exclude_free:
        cond = cond & ~label_is("subscription_plan", "Free")
    return (
        tx.where(cond)
        .groupBy(_month())
        .agg((F.sum("amount") / F.count_distinct("customer_id")).alias("arpu"))
    )


def mrr_by_plan(tx: DataFrame, month) -> DataFrame:
    """Subscription revenue per plan in one calendar month; a null plan is one group.

    The month is applied as a timestamp range, so Parquet statistics can skip
    row groups outside it.
    """
    first = dt.date.fromisoformat(str(month)[:10]).replace(day=1)
    following = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    in_month = (F.col("timestamp") >= utc_instant(first)) & (F.col("timestamp") < utc_instant(following))
    return (
        tx.where(is_subscription() & in_month)
        .groupBy("subscription_plan")
        .agg(F.sum("amount").alias("mrr"))
    )


def revenue_trend(tx: DataFrame, start, end, grain: str = "month") -> DataFrame:
    """Revenue-category total per period between two inclusive UTC bounds.

    The bounds are taken literally: an end written as a date means its
    midnight, so the rest of that day is outside.  The key column is named
    after the grain (``month``, ``quarter``, ``day`` or ``year``).
    """
    cond = is_revenue() & F.col("timestamp").between(utc_instant(start), utc_instant(end))
    return (
        tx.where(cond)
        .groupBy(period_of("timestamp", grain).alias(grain))
        .agg(F.sum("amount").alias("revenue"))
    )


def recognized_revenue(tx: DataFrame, completed_only: bool = False) -> DataFrame:
    """Revenue recognized per month and plan.

    Over Revenue-category rows, Subscription and Refund amounts are summed;
    other types add 0, so a group holding only them still appears with 0.0.
    ``completed_only`` keeps Completed payments only, as recognition rules
    require; by default every status counts.
    """
    cond = is_revenue()
    if completed_only:
        cond = cond & is_completed()
    recognized = F.when(is_in("transaction_type", ("Subscription", "Refund")), F.col("amount"))
    return (
        tx.where(cond)
        .groupBy(month_of("timestamp").alias("recognition_month"), "subscription_plan")
        .agg(F.coalesce(F.sum(recognized), F.lit(0.0)).alias("recognized_revenue"))
    )


def _service_months(annual_plans=ANNUAL_PLANS, annual_months: int = 12) -> Column:
    return F.when(is_in("subscription_plan", annual_plans), F.lit(annual_months)).otherwise(
        F.lit(1)
    )


def _completed_subscriptions(tx: DataFrame) -> DataFrame:
    return tx.where(is_subscription() & is_revenue() & is_completed())


def recognition_schedule(tx: DataFrame, annual_plans=ANNUAL_PLANS, annual_months: int = 12) -> DataFrame:
    """Spread each completed subscription payment evenly over its service months.

    Annual plans (Enterprise and Custom) are recognized over twelve months from
    the collection month, every other plan (a missing plan included) in the
    collection month alone.  Each stored row is one payment, so a repeated row
    yields repeated schedule rows.
    """
    if annual_months < 1:
        raise ValueError("annual_months must be at least 1")
    n = _service_months(annual_plans, annual_months)
    return (
        _completed_subscriptions(tx)
        .select(
            month_of("timestamp").alias("collection_month"),
            "transaction_id",
            "customer_id",
            F.col("amount"),
            n.alias("n"),
        )
        .select(
            "collection_month",
            "transaction_id",
            "customer_id",
            F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("k"),
            (F.col("amount") / F.col("n")).alias("recognized_amount"),
        )
        .select(
            "collection_month",
            "transaction_id",
            "customer_id",
            F.add_months("collection_month", F.col("k")).alias("recognition_month"),
            "recognized_amount",
        )
    )


def deferred_revenue(tx: DataFrame, annual_plans=ANNUAL_PLANS, annual_months: int = 12) -> DataFrame:
    """Per collection month, the share of completed subscription payments deferred to
    later months and the share recognized in the month itself.

    This is the recognition schedule summed in closed form (``amount / n`` now,
    the rest later), so no row is expanded.  It is a flow per collection month,
    not a running balance; deferred plus current equals completed MRR.
    """
    n = _service_months(annual_plans, annual_months)
    return (
        _completed_subscriptions(tx)
        .groupBy(month_of("timestamp").alias("collection_month"))
        .agg(
            F.sum(F.col("amount") * (n - 1) / n).alias("deferred_revenue"),
            F.sum(F.col("amount") / n).alias("current_recognized_revenue"),
        )
    )


def deferred_revenue_rollforward(tx: DataFrame, annual_plans=ANNUAL_PLANS, annual_months: int = 12) -> DataFrame:
    """Deferred revenue balance per calendar month: carried in, collected, recognized, carried out.

    Payments are those of :func:`recognition_schedule`.  They are first summed
    per collection month and service length, so only that small table is spread
    over the service months.  Months without payments are listed too.
    """
    n = _service_months(annual_plans, annual_months)
    paid = _completed_subscriptions(tx).groupBy(month_of("timestamp").alias("paid_in"), n.alias("n")).agg(
        F.sum("amount").alias("amount")
    )
    k, amount = F.col("k"), F.col("amount")
    flows = (
        paid.select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("k"))
        .groupBy(F.add_months("paid_in", k).alias(MONTH))
        .agg(
            F.sum(F.when(k == 0, amount).otherwise(0.0)).alias("collected"),
            F.sum(amount / F.col("n")).alias("recognized"),
            F.sum(amount * (F.col("n") - 1 - k) / F.col("n")).alias("closing_deferred"),
        )
    )
    bounds = flows.agg(F.min(MONTH).alias("lo"), F.max(MONTH).alias("hi")).where("lo IS NOT NULL")
    months = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias(MONTH))
    filled = months.join(flows, MONTH, "left").na.fill(0.0)
    # One row per month, so a window without a key stays small.
    opening = F.lag("closing_deferred", 1, 0.0).over(Window.orderBy(MONTH)).alias("opening_deferred")
    return filled.select(MONTH, opening, "collected", "recognized", "closing_deferred")


def normalized_mrr(tx: DataFrame, annual_plans=ANNUAL_PLANS, annual_months: int = 12) -> DataFrame:
    """Recurring revenue per service month, with annual payments spread over their months.

    Completed subscription payments booked as Revenue are recognized evenly
    over their service months (twelve for annual plans, one otherwise), and
    each month reports what is recognized in it, so an annual plan
    contributes every month instead of spiking once a year.  This equals the
    recognition schedule summed per recognition month, computed in closed
    form: each collection month adds ``amount / n`` from its first service
    month and removes it after the last, and a running sum over the (small)
    monthly table gives the level; no payment is expanded into n rows.
    """
    n = _service_months(annual_plans, annual_months)
    steps = (
        _completed_subscriptions(tx)
        .groupBy(month_of("timestamp").alias("start"), n.alias("n"))
        .agg(F.sum(F.col("amount") / n).alias("per_month"))
        .select(
            F.inline(
                F.array(
                    F.struct(F.col("start").alias(MONTH), F.col("per_month").alias("delta"), F.lit(1).alias("opens")),
                    F.struct(F.add_months("start", F.col("n")).alias(MONTH), (-F.col("per_month")).alias("delta"),
                             F.lit(-1).alias("opens")),
                )
            )
        )
        .groupBy(MONTH)
        .agg(F.sum("delta").alias("delta"), F.sum("opens").alias("opens"))
    )
    running = Window.orderBy(MONTH).rowsBetween(Window.unboundedPreceding, 0)
    levels = steps.select(
        MONTH,
        F.sum("delta").over(running).alias("mrr"),
        F.sum("opens").over(running).alias("open_payments"),
    )
    bounds = steps.agg(F.min(MONTH).alias("lo"), F.max(MONTH).alias("hi"))
    months = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", F.add_months("hi", -1), F.expr("INTERVAL 1 MONTH"))).alias(MONTH)
    )
    carried = months.join(levels, MONTH, "left").select(
        MONTH,
        F.last("mrr", ignorenulls=True).over(running).alias("mrr"),
        F.last("open_payments", ignorenulls=True).over(running).alias("open_payments"),
    )
    return carried.where(F.col("open_payments") > 0).select(MONTH, "mrr")


def gross_margin(tx: DataFrame) -> DataFrame:
    """Monthly gross margin for months with both revenue and cost of goods sold.

    Revenue is every Revenue-category amount, net of refunds.  Cost of goods
    sold is the absolute sum of negative Infrastructure Cost, Customer Support
    and Operational Expense amounts.  Both come from one conditional
    aggregate; a null sum marks a month lacking one side.
    """
    cogs = is_in("category", COGS_CATEGORIES) & (F.col("amount") < 0)
    monthly = (
        tx.where(is_revenue() | cogs)
        .groupBy(_month())
        .agg(
            F.sum(F.when(is_revenue(), F.col("amount"))).alias("total_revenue"),
            F.sum(F.when(cogs, F.abs("amount"))).alias("total_cogs"),
        )
        .where(F.col("total_revenue").isNotNull() & F.col("total_cogs").isNotNull())
    )
    profit = F.col("total_revenue") - F.col("total_cogs")
    return monthly.select(
        MONTH,
        "total_revenue",
        "total_cogs",
        profit.alias("gross_profit"),
        round2(F.try_divide(profit * 100.0, F.col("total_revenue"))).alias("gross_margin_pct"),
    )


def quick_ratio(tx: DataFrame, fill_missing: bool = False) -> DataFrame:
    """SaaS quick ratio: (new + expansion) over (churn + contraction) revenue.

    Over Revenue-category rows: new is Subscription and One-Time Purchase,
    expansion is Upgrade and Add-on, churn is absolute Refund and contraction
    absolute Downgrade amounts.  By default only months with all four parts
    appear; ``fill_missing`` counts a missing part as 0.  The ratio is rounded
    to two places and null when losses are 0.
    """
    parts = {
        "new_revenue": (is_in("transaction_type", ("Subscription", "One-Time Purchase")), F.col("amount")),
        "expansion_revenue": (is_in("transaction_type", ("Upgrade", "Add-on")), F.col("amount")),
        "churn_revenue": (label_is("transaction_type", "Refund"), F.abs("amount")),
        "contraction_revenue": (label_is("transaction_type", "Downgrade"), F.abs("amount")),
    }
    monthly = (
        tx.where(is_revenue())
        .groupBy(_month())
        .agg(*[F.sum(F.when(c, v)).alias(name) for name, (c, v) in parts.items()])
    )
    present = [F.col(name).isNotNull() for name in parts]
    if fill_missing:
        keep = present[0] | present[1] | present[2] | present[3]
        monthly = monthly.where(keep).fillna(0.0, subset=list(parts))
    else:
        monthly = monthly.where(present[0] & present[1] & present[2] & present[3])
    growth = F.col("new_revenue") + F.col("expansion_revenue")
    loss = F.col("churn_revenue") + F.col("contraction_revenue")
    return monthly.select(
        MONTH,
        *parts,
        growth.alias("growth_mrr"),
        loss.alias("loss_mrr"),
        round2(F.try_divide(growth, loss)).alias("quick_ratio"),
    )


def mrr_movements(tx: DataFrame) -> DataFrame:
    """Monthly MRR movements: new, expansion, contraction and churned recurring revenue.

    Over Revenue-category rows, ``s(c, m)`` is customer c's Subscription total
    in month m and ``first(c)`` its first such month.  New MRR is ``s`` in the
    first month; expansion and contraction are Upgrade and absolute Downgrade
    amounts after it; churned MRR in m is last month's ``s`` of customers with
    no Subscription row in m.  Every month from the first to the last
    Subscription month appears, gaps included, with 0.0 for empty measures.

    The work is one customer-month aggregate (combined map-side, so a hot
    customer collapses to one row per month) and windows over it per customer.
    """
    sub = is_subscription()
    cm = (
        tx.where(is_revenue())
        .groupBy("customer_id", _month())
        .agg(
            F.sum(F.when(sub, F.col("amount"))).alias("s"),
            F.max(sub).alias("has_sub"),
            F.sum(F.when(label_is("transaction_type", "Upgrade"), F.col("amount"))).alias("up"),
            F.sum(F.when(label_is("transaction_type", "Downgrade"), F.abs("amount"))).alias("down"),
        )
    )
    by_customer = Window.partitionBy("customer_id")
    later = by_customer.orderBy(MONTH).rowsBetween(1, Window.unboundedFollowing)
    sub_month = F.when(F.col("has_sub"), F.col(MONTH))
    cm = cm.select(
        "*",
        F.min(sub_month).over(by_customer).alias("first_month"),
        F.min(sub_month).over(later).alias("next_sub_month"),
    )
    established = F.col("first_month") < F.col(MONTH)
    zero = F.lit(0.0)
    following = F.add_months(F.col(MONTH), 1)
    lapses = F.col("has_sub") & (F.col("next_sub_month").isNull() | (F.col("next_sub_month") != following))
    measures = ["new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr"]
    # Each customer-month contributes to its own month and, when the customer
    # lapses, its subscription total to the next month as churn: one pass.
    contributions = cm.select(
        F.inline(
            F.array(
                F.struct(
                    F.col(MONTH).alias(MONTH),
                    F.when(F.col(MONTH) == F.col("first_month"), F.col("s")).otherwise(zero).alias("new_mrr"),
                    F.when(established, F.coalesce("up", zero)).otherwise(zero).alias("expansion_mrr"),
                    F.when(established, F.coalesce("down", zero)).otherwise(zero).alias("contraction_mrr"),
                    zero.alias("churned_mrr"),
                    F.col("has_sub").alias("sub_month"),
                ),
                F.struct(
                    following.alias(MONTH),
                    zero.alias("new_mrr"),
                    zero.alias("expansion_mrr"),
                    zero.alias("contraction_mrr"),
                    F.when(lapses, F.col("s")).otherwise(zero).alias("churned_mrr"),
                    F.lit(False).alias("sub_month"),
                ),
            )
        )
    )
    totals = contributions.groupBy(MONTH).agg(
        *[F.sum(m).alias(m) for m in measures], F.max("sub_month").alias("sub_month")
    )
    span = totals.where(F.col("sub_month")).agg(F.min(MONTH).alias("lo"), F.max(MONTH).alias("hi"))
    spine = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias(MONTH)
    )
    return (
        spine.join(totals, MONTH, "left")
        .select(MONTH, *[F.coalesce(F.col(m), zero).alias(m) for m in measures])
    )


def prorated_mrr(tx: DataFrame) -> DataFrame:
    """MRR with each Subscription, Upgrade or Downgrade prorated over one month of service.

    A Revenue-category row on day d of an n-day month puts ``(n - d + 1) / n``
    of its amount in that month and the rest in the next, so every row
    reaches two months (a day-1 row gives the next month a zero share).
    Amounts are first summed per day, so the expansion touches one row per
    calendar day instead of one per transaction.
    """
    daily = (
        tx.where(is_revenue() & is_in("transaction_type", ("Subscription", "Upgrade", "Downgrade")))
        .groupBy(utc_date("timestamp").alias("day"))
        .agg(F.sum("amount").alias("amount"))
    )
    d = F.dayofmonth("day")
    n = F.dayofmonth(F.last_day("day"))
    month = F.trunc("day", "month")
    shares = daily.select(
        F.inline(
            F.array(
                F.struct(month.alias(MONTH), (F.col("amount") * (n - d + 1) / n).alias("share")),
                F.struct(F.add_months(month, 1).alias(MONTH), (F.col("amount") * (d - 1) / n).alias("share")),
            )
        )
    )
    return shares.groupBy(MONTH).agg(F.sum("share").alias("mrr"))


# Output column for each accounting category, in documented order.
PNL_COLUMNS = {
    "Revenue": "revenue",
    "Marketing Cost": "marketing_cost",
    "Operational Expense": "operational_expense",
    "Infrastructure Cost": "infrastructure_cost",
    "Customer Support": "customer_support",
    "R&D": "r_and_d",
    "Administrative": "administrative",
}


def profit_and_loss(tx: DataFrame) -> DataFrame:
    """Monthly profit and loss: signed total per accounting category, and the net.

    Rows with a null or unknown category are left out.  A conditional sum per
    category (rather than ``pivot``) keeps it to one pass without a distinct
    scan for the pivot values.
    """
    cols = [
        F.coalesce(F.sum(F.when(label_is("category", cat), F.col("amount"))), F.lit(0.0)).alias(name)
        for cat, name in PNL_COLUMNS.items()
    ]
    monthly = tx.where(is_in("category", CATEGORIES)).groupBy(_month()).agg(*cols)
    net = sum((F.col(name) for name in PNL_COLUMNS.values()), F.lit(0.0))
    return monthly.select("*", net.alias("net"))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, over the stored tables as views) stating what each
# metric returns, written independently of the DataFrame code above.

MRR_ALL_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month,
       SUM(amount) AS mrr
FROM txn_ledger
WHERE transaction_type = 'Subscription'
GROUP BY 1
"""

MRR_REVENUE_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month,
       SUM(amount) AS mrr
FROM txn_ledger
WHERE transaction_type = 'Subscription' AND category = 'Revenue'
GROUP BY 1
"""

MRR_COMPLETED_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month,
       SUM(amount) AS mrr
FROM txn_ledger
WHERE transaction_type = 'Subscription' AND category = 'Revenue'
  AND payment_status = 'Completed'
GROUP BY 1
"""

MONTHLY_METRICS_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month,
       SUM(amount) AS mrr,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS active_customers
FROM txn_ledger
WHERE transaction_type = 'Subscription'
GROUP BY 1
"""

ARR_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month,
       12 * SUM(amount) AS arr
FROM txn_ledger
WHERE transaction_type = 'Subscription' AND category = 'Revenue'
GROUP BY 1
"""

ARPU_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month,
       SUM(amount) / COUNT(DISTINCT customer_id) AS arpu
FROM txn_ledger
WHERE transaction_type = 'Subscription' AND category = 'Revenue'
GROUP BY 1
"""

ARPU_PAYING_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month,
       SUM(amount) / COUNT(DISTINCT customer_id) AS arpu
FROM txn_ledger
WHERE transaction_type = 'Subscription' AND category = 'Revenue'
  AND subscription_plan IS DISTINCT FROM 'Free'
GROUP BY 1
"""

MRR_BY_PLAN_MARCH_2025_SQL = """
SELECT subscription_plan, SUM(amount) AS mrr
FROM txn_ledger
WHERE transaction_type = 'Subscription'
  AND CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) = DATE '2025-03-01'
GROUP BY 1
"""

REVENUE_TREND_2025_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month,
       SUM(amount) AS revenue
FROM txn_ledger
WHERE category = 'Revenue'
  AND timezone('UTC', "timestamp") BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'
GROUP BY 1
"""

REVENUE_TREND_QUARTERLY_2023_2025_SQL = """
SELECT CAST(date_trunc('quarter', timezone('UTC', "timestamp")) AS DATE) AS quarter,
       SUM(amount) AS revenue
FROM txn_ledger
WHERE category = 'Revenue'
  AND timezone('UTC', "timestamp") BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'
GROUP BY 1
"""

RECOGNIZED_REVENUE_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS recognition_month,
       subscription_plan,
       SUM(CASE WHEN transaction_type IN ('Subscription', 'Refund') THEN amount ELSE 0.0 END)
         AS recognized_revenue
FROM txn_ledger
WHERE category = 'Revenue'
GROUP BY 1, 2
"""

RECOGNIZED_REVENUE_COMPLETED_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS recognition_month,
       subscription_plan,
       SUM(CASE WHEN transaction_type IN ('Subscription', 'Refund') THEN amount ELSE 0.0 END)
         AS recognized_revenue
FROM txn_ledger
WHERE category = 'Revenue' AND payment_status = 'Completed'
GROUP BY 1, 2
"""

RECOGNITION_SCHEDULE_SQL = """
WITH payments AS (
  SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS collection_month,
         transaction_id, customer_id, amount,
         CASE WHEN subscription_plan IN ('Enterprise', 'Custom') THEN 12 ELSE 1 END AS n
  FROM txn_ledger
  WHERE transaction_type = 'Subscription' AND category = 'Revenue'
    AND payment_status = 'Completed'
)
SELECT collection_month, transaction_id, customer_id,
       CAST(collection_month + to_months(CAST(k AS INTEGER)) AS DATE) AS recognition_month,
       amount / n AS recognized_amount
FROM payments, UNNEST(generate_series(0, n - 1)) AS g(k)
"""

DEFERRED_REVENUE_SQL = """
WITH payments AS (
  SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS collection_month,
         amount,
         CASE WHEN subscription_plan IN ('Enterprise', 'Custom') THEN 12 ELSE 1 END AS n
  FROM txn_ledger
  WHERE transaction_type = 'Subscription' AND category = 'Revenue'
    AND payment_status = 'Completed'
)
SELECT collection_month,
       SUM(amount * (n - 1) / n) AS deferred_revenue,
       SUM(amount / n) AS current_recognized_revenue
FROM payments
GROUP BY 1
"""

NORMALIZED_MRR_SQL = """
WITH payments AS (
  SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS collection_month, amount,
         CASE WHEN subscription_plan IN ('Enterprise', 'Custom') THEN 12 ELSE 1 END AS n
  FROM txn_ledger
  WHERE transaction_type = 'Subscription' AND category = 'Revenue' AND payment_status = 'Completed'
)
SELECT CAST(collection_month + to_months(CAST(k AS INTEGER)) AS DATE) AS month, SUM(amount / n) AS mrr
FROM payments, UNNEST(generate_series(0, n - 1)) AS g(k)
GROUP BY 1
"""

GROSS_MARGIN_SQL = """
WITH t AS (
  SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month, *
  FROM txn_ledger
), rev AS (
  SELECT month, SUM(amount) AS total_revenue FROM t WHERE category = 'Revenue' GROUP BY 1
), cogs AS (
  SELECT month, SUM(ABS(amount)) AS total_cogs FROM t
  WHERE category IN ('Infrastructure Cost', 'Customer Support', 'Operational Expense')
    AND amount < 0
  GROUP BY 1
)
SELECT rev.month, total_revenue, total_cogs,
       total_revenue - total_cogs AS gross_profit,
       ROUND(100 * (total_revenue - total_cogs) / NULLIF(total_revenue, 0), 2) AS gross_margin_pct
FROM rev JOIN cogs ON rev.month = cogs.month
"""

QUICK_RATIO_SQL = """
WITH t AS (
  SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month, *
  FROM txn_ledger WHERE category = 'Revenue'
), n AS (
  SELECT month, SUM(amount) AS v FROM t
  WHERE transaction_type IN ('Subscription', 'One-Time Purchase') GROUP BY 1
), e AS (
  SELECT month, SUM(amount) AS v FROM t WHERE transaction_type IN ('Upgrade', 'Add-on') GROUP BY 1
), c AS (
  SELECT month, SUM(ABS(amount)) AS v FROM t WHERE transaction_type = 'Refund' GROUP BY 1
), d AS (
  SELECT month, SUM(ABS(amount)) AS v FROM t WHERE transaction_type = 'Downgrade' GROUP BY 1
)
SELECT n.month, n.v AS new_revenue, e.v AS expansion_revenue, c.v AS churn_revenue,
       d.v AS contraction_revenue, n.v + e.v AS growth_mrr, c.v + d.v AS loss_mrr,
       ROUND((n.v + e.v) / NULLIF(c.v + d.v, 0), 2) AS quick_ratio
FROM n JOIN e ON n.month = e.month JOIN c ON n.month = c.month JOIN d ON n.month = d.month
"""

QUICK_RATIO_FILLED_SQL = """
WITH t AS (
  SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month, *
  FROM txn_ledger WHERE category = 'Revenue'
), parts AS (
  SELECT month,
    COALESCE(SUM(amount) FILTER (WHERE transaction_type IN ('Subscription', 'One-Time Purchase')), 0) AS new_revenue,
    COALESCE(SUM(amount) FILTER (WHERE transaction_type IN ('Upgrade', 'Add-on')), 0) AS expansion_revenue,
    COALESCE(SUM(ABS(amount)) FILTER (WHERE transaction_type = 'Refund'), 0) AS churn_revenue,
    COALESCE(SUM(ABS(amount)) FILTER (WHERE transaction_type = 'Downgrade'), 0) AS contraction_revenue,
    COUNT(*) FILTER (WHERE transaction_type IN
      ('Subscription', 'One-Time Purchase', 'Upgrade', 'Add-on', 'Refund', 'Downgrade')) AS n
  FROM t GROUP BY 1
)
SELECT month, CAST(new_revenue AS DOUBLE) AS new_revenue,
       CAST(expansion_revenue AS DOUBLE) AS expansion_revenue,
       CAST(churn_revenue AS DOUBLE) AS churn_revenue,
       CAST(contraction_revenue AS DOUBLE) AS contraction_revenue,
       new_revenue + expansion_revenue AS growth_mrr,
       churn_revenue + contraction_revenue AS loss_mrr,
       ROUND((new_revenue + expansion_revenue) / NULLIF(churn_revenue + contraction_revenue, 0), 2)
         AS quick_ratio
FROM parts WHERE n > 0
"""

MRR_MOVEMENTS_SQL = """
WITH t AS (
  SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month, *
  FROM txn_ledger WHERE category = 'Revenue'
), s AS (
  SELECT customer_id, month, SUM(amount) AS s FROM t
  WHERE transaction_type = 'Subscription' GROUP BY 1, 2
), f AS (
  SELECT customer_id, MIN(month) AS first_month FROM s GROUP BY 1
), months AS (
  SELECT CAST(m AS DATE) AS month
  FROM (SELECT MIN(month) AS lo, MAX(month) AS hi FROM s) b,
       UNNEST(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS g(m)
  WHERE lo IS NOT NULL
), new_m AS (
  SELECT s.month, SUM(s.s) AS v FROM s JOIN f ON s.customer_id = f.customer_id
  WHERE s.month = f.first_month GROUP BY 1
), exp_m AS (
  SELECT t.month, SUM(amount) AS v FROM t JOIN f ON t.customer_id = f.customer_id
  WHERE transaction_type = 'Upgrade' AND f.first_month < t.month GROUP BY 1
), con_m AS (
  SELECT t.month, SUM(ABS(amount)) AS v FROM t JOIN f ON t.customer_id = f.customer_id
  WHERE transaction_type = 'Downgrade' AND f.first_month < t.month GROUP BY 1
), churn_m AS (
  SELECT CAST(p.month + INTERVAL 1 MONTH AS DATE) AS month, SUM(p.s) AS v
  FROM s p LEFT JOIN s c
    ON c.customer_id = p.customer_id AND c.month = CAST(p.month + INTERVAL 1 MONTH AS DATE)
  WHERE c.customer_id IS NULL GROUP BY 1
)
SELECT months.month,
       CAST(COALESCE(new_m.v, 0) AS DOUBLE) AS new_mrr,
       CAST(COALESCE(exp_m.v, 0) AS DOUBLE) AS expansion_mrr,
       CAST(COALESCE(con_m.v, 0) AS DOUBLE) AS contraction_mrr,
       CAST(COALESCE(churn_m.v, 0) AS DOUBLE) AS churned_mrr
FROM months
LEFT JOIN new_m ON new_m.month = months.month
LEFT JOIN exp_m ON exp_m.month = months.month
LEFT JOIN con_m ON con_m.month = months.month
LEFT JOIN churn_m ON churn_m.month = months.month
"""

PRORATED_MRR_SQL = """
WITH t AS (
  SELECT timezone('UTC', "timestamp") AS ts, amount FROM txn_ledger
  WHERE category = 'Revenue' AND transaction_type IN ('Subscription', 'Upgrade', 'Downgrade')
), p AS (
  SELECT CAST(date_trunc('month', ts) AS DATE) AS month, amount,
         day(ts) AS d, day(last_day(ts)) AS n
  FROM t
)
SELECT month, SUM(share) AS mrr FROM (
  SELECT month, amount * (n - d + 1) / n AS share FROM p
  UNION ALL
  SELECT CAST(month + INTERVAL 1 MONTH AS DATE), amount * (d - 1) / n FROM p
) GROUP BY 1
"""

PROFIT_AND_LOSS_SQL = """
WITH t AS (
  SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month, category, amount
  FROM txn_ledger
  WHERE category IN ('Revenue', 'Marketing Cost', 'Operational Expense', 'Infrastructure Cost',
                     'Customer Support', 'R&D', 'Administrative')
), m AS (
  SELECT month,
    COALESCE(SUM(amount) FILTER (WHERE category = 'Revenue'), 0) AS revenue,
    COALESCE(SUM(amount) FILTER (WHERE category = 'Marketing Cost'), 0) AS marketing_cost,
    COALESCE(SUM(amount) FILTER (WHERE category = 'Operational Expense'), 0) AS operational_expense,
    COALESCE(SUM(amount) FILTER (WHERE category = 'Infrastructure Cost'), 0) AS infrastructure_cost,
    COALESCE(SUM(amount) FILTER (WHERE category = 'Customer Support'), 0) AS customer_support,
    COALESCE(SUM(amount) FILTER (WHERE category = 'R&D'), 0) AS r_and_d,
    COALESCE(SUM(amount) FILTER (WHERE category = 'Administrative'), 0) AS administrative
  FROM t GROUP BY 1
)
SELECT *, revenue + marketing_cost + operational_expense + infrastructure_cost
          + customer_support + r_and_d + administrative AS net
FROM m
"""

DEFERRED_REVENUE_ROLLFORWARD_SQL = """
WITH p AS (
  SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS c, amount,
         CASE WHEN subscription_plan IN ('Enterprise', 'Custom') THEN 12 ELSE 1 END AS n
  FROM txn_ledger
  WHERE transaction_type = 'Subscription' AND category = 'Revenue' AND payment_status = 'Completed'
), parts AS (
  SELECT c, CAST(c + to_months(CAST(k AS INTEGER)) AS DATE) AS m, amount / n AS part
  FROM (SELECT *, unnest(range(n)) AS k FROM p)
), months AS (
  SELECT CAST(unnest(generate_series((SELECT MIN(c) FROM p), (SELECT MAX(m) FROM parts), INTERVAL 1 MONTH)) AS DATE) AS month
), by_pair AS (SELECT c, m, SUM(part) AS part FROM parts GROUP BY 1, 2)
SELECT month,
       COALESCE((SELECT SUM(part) FROM by_pair WHERE c < month AND m >= month), 0.0) AS opening_deferred,
       COALESCE((SELECT SUM(part) FROM by_pair WHERE c = month), 0.0) AS collected,
       COALESCE((SELECT SUM(part) FROM by_pair WHERE m = month), 0.0) AS recognized,
       COALESCE((SELECT SUM(part) FROM by_pair WHERE c <= month AND m > month), 0.0) AS closing_deferred
FROM months
"""
