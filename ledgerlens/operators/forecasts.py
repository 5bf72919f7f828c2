"""Revenue forecast by segment whose parts add up to the total.

Every group gets a trend of its own; the months' pattern within the year comes
from the total alone, because single segments are too small to show one.  Each
parent's forecast is then shared out among its parts in proportion to theirs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import month_index, month_of, utc_instant
from ledgerlens.functions.predicates import is_revenue

TOTAL, REGION, SEGMENT = 0, 1, 2
# Pulls the pattern within the year towards none; counts like this many years without one.
FLAT_YEARS = 3


def _group_totals(tx: DataFrame, day: dt.date, horizon: int, history: int) -> DataFrame:
    """Monthly revenue of the total, the regions and the segments, as one array per group from ``-history`` on."""
    end = dt.date(day.year + (day.month - 1 + horizon) // 12, (day.month - 1 + horizon) % 12 + 1, 1)
    monthly = (
        tx.where(is_revenue() & (F.col("timestamp") < utc_instant(end)))
        .groupBy(month_of("timestamp").alias("month"), "region", "customer_type")
        .agg(F.sum("amount").alias("revenue"))
        .withColumn("t", month_index("month") - (day.year * 12 + day.month - 1))
    )
    t = F.col("t")
    return monthly.rollup("region", "customer_type").agg(
        F.expr(f"CASE grouping_id() WHEN 3 THEN {TOTAL} WHEN 1 THEN {REGION} ELSE {SEGMENT} END").alias("level"),
        F.min("t").alias("first_row"),
        F.min(F.when((t >= -history) & (t < 0), t)).alias("start"),
        F.array(*(
            F.coalesce(F.sum(F.when(t == month, F.col("revenue"))), F.lit(0.0)) for month in range(-history, horizon)
        )).alias("series"),
    ).where("first_row < 0")


def _shared_out(parent: Column, parts: Window) -> Column:
    """The part's share of ``parent``; equal shares where no part expects anything."""
    together = F.sum("own").over(parts)
    return parent * F.when(together > 0, F.col("own") / together).otherwise(1 / F.count(F.lit(1)).over(parts))


def forecast_segment_revenue(
    tx: DataFrame, as_of: str, horizon: int = 6, history: int = 36, half_life: float = 24.0
) -> DataFrame:
    """Expected and actual revenue per month from ``as_of`` (first day of a month), region and customer type.

    The trend is a least-squares line through the last ``history`` months, where a
    month counts half as much as one ``half_life`` months later.  Only rows before
    ``as_of`` shape the forecast; groups that first appear later have none.
    ``level`` 0 is the total, 1 a region, 2 a region's customer type; a null label
    is a group of its own.  A trend below zero counts as zero.
    """
    groups = _group_totals(tx, dt.date.fromisoformat(as_of), horizon, history)
    # One row per group of labels: few, however large the ledger.
    everything = Window.partitionBy(F.lit(0))
    start = F.max(F.when(F.col("level") == TOTAL, F.col("start"))).over(everything)
    groups = groups.withColumn("start", F.coalesce(start, F.lit(-1)))

    def over_history(term: str) -> Column:
        weighted = f"pow(2D, t / {half_life}D) * ({term})"
        return F.expr(f"aggregate(sequence(start, -1), 0D, (total, t) -> total + {weighted})")

    value = f"series[t + {history}]"
    fitted = (
        groups.select(
            "*", over_history("1").alias("w"), over_history("t").alias("wt"), over_history("t * t").alias("wtt"),
            over_history(value).alias("wy"), over_history(f"t * {value}").alias("wty"),
        )
        .withColumn("slope", F.expr("CASE WHEN start < -1 THEN (w * wty - wt * wy) / (w * wtt - wt * wt) ELSE 0D END"))
        .withColumn("base", F.expr("(wy - slope * wt) / w"))
    )
    # The same month of earlier years, relative to the trend at that time.
    earlier = f"filter(transform(sequence(1, {max(1, history // 12)}), year -> k - 12 * year), t -> t >= start)"
    relative = f"CASE WHEN base + slope * t > 0 THEN {value} / (base + slope * t) ELSE 1D END"
    season = F.expr(f"aggregate({earlier}, {FLAT_YEARS}D, (total, t) -> total + {relative}) / (size({earlier}) + {FLAT_YEARS})")
    level = F.col("level")
    months = F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("k")
    trend = F.greatest(F.lit(0.0), F.expr("base + slope * k"))
    own = fitted.select("*", months).withColumn("own", trend * F.when(level == TOTAL, season).otherwise(1.0))
    in_month = Window.partitionBy("k")
    total = F.max(F.when(level == TOTAL, F.col("own"))).over(in_month)
    regions = own.withColumn(
        "expected", F.when(level == TOTAL, F.col("own")).when(level == REGION, _shared_out(total, Window.partitionBy("k", "level")))
    )
    region = F.max(F.when(level == REGION, F.col("expected"))).over(Window.partitionBy("k", "region"))
    segments = _shared_out(region, Window.partitionBy("k", "level", "region"))
    return regions.select(
        F.add_months(F.lit(as_of).cast("date"), F.col("k")).alias("month"), "level", "region", "customer_type",
        F.when(level == SEGMENT, segments).otherwise(F.col("expected")).alias("expected_revenue"),
        F.expr(f"series[k + {history}]").alias("actual_revenue"),
    )
