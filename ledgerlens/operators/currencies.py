"""Revenue earned in several currencies, at the rates of the day and at constant rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import utc_date
from ledgerlens.functions.predicates import is_revenue


def constant_currency_revenue(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """Monthly revenue per currency: as earned, in USD at each day's rate, and in USD at the currency's last rate.

    ``tx`` carries a ``currency``.  ``rates`` holds ``currency``, ``valid_from`` (date)
    and ``usd_per_unit``; a rate applies from 00:00 UTC of its date until the next one,
    the first also to all earlier times.  Amounts in a currency without a rate have
    null USD figures.
    """
    in_order = Window.partitionBy("currency").orderBy("valid_from")
    periods = rates.select(
        "currency", "usd_per_unit",
        F.when(F.row_number().over(in_order) > 1, F.col("valid_from")).alias("start"),
        F.lead("valid_from").over(in_order).alias("end"),
        F.last("usd_per_unit").over(in_order.rowsBetween(0, Window.unboundedFollowing)).alias("last_rate"),
    )
    # Rates change at midnight, so one row per day and currency meets them, not every transaction.
    days = tx.where(is_revenue()).groupBy("currency", utc_date("timestamp").alias("day")).agg(F.sum("amount").alias("amount"))
    valid = (
        (days.currency == periods.currency)
        & (periods.start.isNull() | (days.day >= periods.start)) & (periods.end.isNull() | (days.day < periods.end))
    )
    return (
        days.join(periods, valid, "left")
        .groupBy(F.trunc(days.day, "month").alias("month"), days.currency)
        .agg(
            F.sum("amount").alias("local_revenue"), F.sum(F.col("amount") * F.col("usd_per_unit")).alias("usd_revenue"),
            F.sum(F.col("amount") * F.col("last_rate")).alias("usd_constant"),
        )
    )
