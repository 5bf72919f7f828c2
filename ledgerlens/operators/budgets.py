"""Actual figures against a budget."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import month_of, utc_instant

LINE = ("category", "region")


def budget_vs_actual(tx: DataFrame, budget: DataFrame, year: int) -> DataFrame:
    """Budget, actual and their difference per category and region, for each month of ``year`` and the year to date.

    ``budget`` has columns ``month`` (first day), ``category``, ``region`` and
    ``budget``; several rows for one month and line add up.  Every line with a
    budget or a transaction in the year has all twelve months, with 0.0 where nothing
    was planned or booked.  Costs are negative, so a positive variance is good for
    them too.  A null region is a value of its own; rows without a category are left out.
    """
    nothing = F.lit(0.0)
    at = F.col("timestamp")
    booked = (
        tx.where((at >= utc_instant(dt.date(year, 1, 1))) & (at < utc_instant(dt.date(year + 1, 1, 1))))
        .groupBy(month_of("timestamp").alias("month"), *LINE).agg(F.sum("amount").alias("actual"))
        .select("month", *LINE, nothing.alias("budget"), "actual")
    )
    planned = budget.where(F.year("month") == year).select("month", *LINE, "budget", nothing.alias("actual"))
    entries = booked.unionByName(planned).where("category IS NOT NULL")
    # One row per line and month from here on; a line's twelve months fit in one row.
    sums = [
        F.struct(
            F.lit(dt.date(year, month, 1)).alias("month"),
            *(F.coalesce(F.sum(F.when(F.month("month") == month, F.col(name))), nothing).alias(name) for name in ("budget", "actual")),
        )
        for month in range(1, 13)
    ]
    lines = entries.groupBy(*LINE).agg(F.array(*sums).alias("months")).select(*LINE, F.inline("months"))
    to_date = Window.partitionBy(*LINE).orderBy("month")
    return (
        lines.withColumn("variance", F.col("actual") - F.col("budget"))
        .withColumn("ytd_budget", F.sum("budget").over(to_date))
        .withColumn("ytd_actual", F.sum("actual").over(to_date))
        .withColumn("ytd_variance", F.col("ytd_actual") - F.col("ytd_budget"))
        .select("month", *LINE, "budget", "actual", "variance", "ytd_budget", "ytd_actual", "ytd_variance")
    )
