"""How customers of each plan would react to other prices, judged by their reactions to discounts.

A case is a customer's month in a plan.  The chance of a payment in the month after
depends on the price paid, relative to the highest the customer has paid in that
plan; one logistic curve per plan is fitted to all cases.  Cases of one customer
resemble each other, so the ranges treat each customer, not each case, as one
observation.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import month_index, month_of, utc_instant
from ledgerlens.functions.predicates import is_completed, is_revenue, is_subscription
from ledgerlens.operators.retention import subscription_history
from ledgerlens.session import ensure_checkpoint_dir

PRICE_CHANGES = (-20, -10, 0, 10, 20)
NORMAL_90 = 1.6448536269514722
MAX_STEPS = 100
PRECISION = 1e-10


def price_cases(tx: DataFrame, until: str) -> DataFrame:
    """Customer-months per plan with their ``price``, its log ratio ``x`` to the highest price, and whether they ``stayed``.

    Only completed payments of at least one dollar before ``until`` (first day of a
    month) count; the month before ``until`` shows who stayed and has no cases.
    Customers who pay by the year are left out.
    """
    paid = tx.where(
        is_subscription() & is_revenue() & is_completed() & F.col("subscription_plan").isNotNull()
        & (F.col("amount") >= 1) & (F.col("timestamp") < utc_instant(until))
    )
    yearly = subscription_history(tx).where("annual").select("customer_id").distinct()
    months = (
        paid.groupBy("customer_id", "subscription_plan", month_index(month_of("timestamp")).alias("t"))
        .agg(F.round(F.max("amount")).alias("price"))
        .join(yearly, "customer_id", "left_anti")
    )
    # From here a customer has one row per plan and month.
    next_month = Window.partitionBy("customer_id").orderBy("t").rangeBetween(1, 1)
    day = dt.date.fromisoformat(until)
    top_price = F.max("price").over(Window.partitionBy("customer_id", "subscription_plan"))
    return (
        months.withColumn("stayed", (F.count(F.lit(1)).over(next_month) > 0).cast("double"))
        .where(F.col("t") < day.year * 12 + day.month - 2)
        .withColumn("x", F.log(F.col("price") / top_price))
    )


@dataclass
class Curve:
    """Chance of staying 1 / (1 + exp(-(a + b x))), with the covariances of a and b."""

    a: float = 0.0
    b: float = 0.0
    likelihood: float = -math.inf
    step: tuple[float, float] = (0.0, 0.0)
    information: tuple[float, float, float] = (0.0, 0.0, 0.0)
    covariance: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def tried(self) -> tuple[float, float]:
        return self.a + self.step[0], self.b + self.step[1]

    def settled(self) -> bool:
        return self.likelihood > -math.inf and max(map(abs, self.step)) < PRECISION

    def learn(self, row) -> None:
        """Take the tried step if it fits the cases no worse, and plan the next; else try half of it."""
        if row.likelihood < self.likelihood:
            self.step = self.step[0] / 2, self.step[1] / 2
            return
        self.a, self.b = self.tried()
        self.likelihood, self.information = row.likelihood, (row.aa, row.ab, row.bb)
        aa, ab, bb = self._inverse()
        self.step = aa * row.a + ab * row.b, ab * row.a + bb * row.b

    def _inverse(self) -> tuple[float, float, float]:
        aa, ab, bb = self.information
        size = aa * bb - ab * ab
        return bb / size, -ab / size, aa / size

    def spread(self, row) -> None:
        """Covariances from the summed squares of each customer's pull on a and b."""
        aa, ab, bb = self._inverse()
        left = (aa * row.aa + ab * row.ab, aa * row.ab + ab * row.bb, ab * row.aa + bb * row.ab, ab * row.ab + bb * row.bb)
        self.covariance = (left[0] * aa + left[1] * ab, left[0] * ab + left[1] * bb, left[2] * ab + left[3] * bb)


def _chance(x: str = "x") -> str:
    return f"(1 / (1 + exp(-(a + b * {x}))))"


def _with_curves(rows: DataFrame, values: dict[str, tuple], how: str = "inner") -> DataFrame:
    """``rows`` with the numbers of their plan's curve; there is one curve per plan label."""
    names = ("a", "b", "var_a", "cov_ab", "var_b")
    size = len(next(iter(values.values()), names))
    schema = ", ".join(["subscription_plan string", *(f"{name} double" for name in names[:size])])
    curves = rows.sparkSession.createDataFrame([(plan, *numbers) for plan, numbers in values.items()], schema)
    return rows.join(F.broadcast(curves), "subscription_plan", how)


def fit_price_curves(cases: DataFrame, points: DataFrame) -> dict[str, Curve]:
    """The most likely curve of each plan that has exactly one.

    There is none if every case ended alike or if some price ratio parts those who
    stayed from those who left.  ``points`` holds the cases counted by plan and ratio.
    Newton's steps are summed on the executors; one row per plan comes back.
    """
    overlap = points.groupBy("subscription_plan").agg(
        *(f(F.when(F.col(kind) > 0, F.col("x"))).alias(f"{name}_{kind}")
          for kind in ("stays", "leaves") for name, f in (("low", F.min), ("high", F.max)))
    ).where("low_stays < high_leaves AND low_leaves < high_stays")
    curves = {row.subscription_plan: Curve() for row in overlap.select("subscription_plan").collect()}
    p = _chance()
    for _ in range(MAX_STEPS):
        moving = {plan: curve.tried() for plan, curve in curves.items() if not curve.settled()}
        if not moving:
            break
        sums = _with_curves(points, moving).groupBy("subscription_plan").agg(
            F.expr("sum(-stays * log1p(exp(-(a + b * x))) - leaves * log1p(exp(a + b * x)))").alias("likelihood"),
            F.expr(f"sum(stays - cases * {p})").alias("a"), F.expr(f"sum((stays - cases * {p}) * x)").alias("b"),
            *(F.expr(f"sum(cases * {p} * (1 - {p}) * {by})").alias(name) for name, by in (("aa", "1"), ("ab", "x"), ("bb", "x * x"))),
        )
        for row in sums.collect():
            curves[row.subscription_plan].learn(row)
    pulls = (
        _with_curves(cases, {plan: (curve.a, curve.b) for plan, curve in curves.items()})
        .groupBy("subscription_plan", "customer_id")
        .agg(F.expr(f"sum(stayed - {p})").alias("u"), F.expr(f"sum((stayed - {p}) * x)").alias("v"))
        .groupBy("subscription_plan").agg(F.expr("sum(u * u)").alias("aa"), F.expr("sum(u * v)").alias("ab"), F.expr("sum(v * v)").alias("bb"))
    )
    for row in pulls.collect():
        curves[row.subscription_plan].spread(row)
    return curves


def price_change_scenarios(tx: DataFrame, until: str, changes=PRICE_CHANGES) -> DataFrame:
    """Expected share of customers staying, and revenue relative to today's, per plan and price change in percent.

    ``stay_low`` and ``stay_high`` bound the share with 90 % confidence.  All
    four are null for plans whose cases do not settle a curve.
    """
    ensure_checkpoint_dir(tx.sparkSession)
    cases = price_cases(tx, until).checkpoint()
    points = cases.groupBy("subscription_plan", "x").agg(
        F.count(F.lit(1)).alias("cases"), F.sum("stayed").alias("stays"), F.sum(1 - F.col("stayed")).alias("leaves"),
        F.sum("price").alias("price"),
    ).checkpoint()
    curves = {plan: (c.a, c.b, *c.covariance) for plan, c in fit_price_curves(cases, points).items()}
    p, now = _chance("(x + shift)"), _chance()
    change = F.explode(F.array(*(F.lit(c) for c in changes))).alias("price_change_pct")
    summed = (
        _with_curves(points, curves, "left").select("*", change)
        .withColumn("shift", F.expr("ln(1 + price_change_pct / 100D)"))
        .groupBy("subscription_plan", "price_change_pct", "var_a", "cov_ab", "var_b")
        .agg(
            F.expr(f"sum(cases * {p}) / sum(cases)").alias("stay_rate"),
            F.expr(f"sum(price * exp(shift) * {p}) / sum(price * {now})").alias("revenue_index"),
            F.expr(f"sum(cases * {p} * (1 - {p})) / sum(cases)").alias("da"),
            F.expr(f"sum(cases * {p} * (1 - {p}) * (x + shift)) / sum(cases)").alias("db"),
        )
    )
    # The range is taken on the scale of log odds, so that it stays between 0 and 1.
    error = "sqrt(greatest(0D, da * da * var_a + 2 * da * db * cov_ab + db * db * var_b))"
    reach = f"{NORMAL_90}D * try_divide({error}, stay_rate * (1 - stay_rate))"

    def bound(sign: str):
        return F.expr(f"CASE WHEN stay_rate IS NOT NULL THEN 1 / (1 + try_divide(1 - stay_rate, stay_rate) * exp({sign}{reach})) END")

    return summed.select(
        "subscription_plan", "price_change_pct", "stay_rate", "revenue_index",
        bound("").alias("stay_low"), bound("-").alias("stay_high"),
    )
