"""Segment forecasts and price scenarios, checked by their laws and against plain recomputation."""

import datetime as dt
import math

import numpy as np
import pytest
from frames import tables_dir
from pyspark.sql import functions as F

from ledgerlens.operators import budgets, currencies, forecasts, pricing
from ledgerlens.sources.tables import read_table

AS_OF = "2026-01-01"


@pytest.fixture(scope="module")
def forecast(spark):
    tx = read_table(spark, tables_dir("sf0.1"), "txn_ledger")
    return forecasts.forecast_segment_revenue(tx, AS_OF).collect()


def test_parts_of_the_forecast_add_up(forecast):
    months = {r.month for r in forecast}
    assert months == {dt.date(2026, m, 1) for m in range(1, 7)}
    for month in months:
        rows = [r for r in forecast if r.month == month]
        total = next(r.expected_revenue for r in rows if r.level == 0)
        assert math.isclose(sum(r.expected_revenue for r in rows if r.level == 1), total, rel_tol=1e-9)
        for region in (r for r in rows if r.level == 1):
            parts = [r.expected_revenue for r in rows if r.level == 2 and r.region == region.region]
            assert abs(sum(parts) - region.expected_revenue) <= 1e-9 * total


def test_forecast_beats_last_years_months_at_each_level(spark, forecast):
    year_before = (
        read_table(spark, tables_dir("sf0.1"), "txn_ledger")
        .where("category = 'Revenue' AND timestamp >= '2025-01-01' AND timestamp < '2025-07-01'")
        .rollup(F.month("timestamp").alias("m"), "region", "customer_type")
        .agg(F.grouping_id().alias("g"), F.sum("amount").alias("y")).where("m IS NOT NULL").collect()
    )
    last = {({3: 0, 1: 1, 0: 2}[r.g], r.m, r.region, r.customer_type): r.y for r in year_before}
    for level in (0, 1, 2):
        rows = [r for r in forecast if r.level == level]
        repeated = [last.get((level, r.month.month, r.region, r.customer_type), 0.0) for r in rows]
        error = np.mean([abs(r.expected_revenue - r.actual_revenue) for r in rows])
        assert error < 0.7 * np.mean([abs(y - r.actual_revenue) for y, r in zip(repeated, rows)])


def test_forecast_ignores_later_rows_and_knows_short_histories(spark):
    def rows(*months):
        return [(dt.datetime(y, m, 15), 100.0 * (i + 1), "Revenue", region, None)
                for i, (y, m) in enumerate(months) for region in ("US", None)]

    schema = "timestamp timestamp, amount double, category string, region string, customer_type string"
    early = rows((2025, 10), (2025, 11), (2025, 12))
    tx = spark.createDataFrame(early + rows((2026, 1)) + [(dt.datetime(2026, 2, 1), 5.0, "Revenue", "EU", "SMB")], schema)
    both = [forecasts.forecast_segment_revenue(t, AS_OF, 2).collect() for t in (tx, spark.createDataFrame(early, schema))]
    expected = [{(r.month.month, r.level, r.region, r.customer_type): r.expected_revenue for r in got} for got in both]
    assert expected[0] == expected[1]
    assert len(expected[0]) == 2 * 5
    assert expected[0][1, 0, None, None] == pytest.approx(800.0)
    assert expected[0][2, 1, "US", None] == pytest.approx(500.0)
    one_month = spark.createDataFrame(rows((2025, 12)), schema)
    assert {r.expected_revenue for r in forecasts.forecast_segment_revenue(one_month, AS_OF).collect()} == {100.0, 200.0}
    long_ago = spark.createDataFrame(rows((1970, 1)), schema)
    assert {r.expected_revenue for r in forecasts.forecast_segment_revenue(long_ago, AS_OF).collect()} == {0.0}
    assert forecasts.forecast_segment_revenue(tx.limit(0), AS_OF).count() == 0


def _cases(spark, a, b, customers=4000):
    """Made-up payments: each month's chance of a payment in the next follows a known curve of the price."""
    rng = np.random.default_rng(3)
    rows = []
    for customer in range(customers):
        price, t = 100.0, 0
        while t < 24:
            rows.append((f"C{customer}", dt.datetime(2024 + t // 12, t % 12 + 1, 5), price, "Basic"))
            if rng.random() > 1 / (1 + math.exp(-(a + b * math.log(price / 100.0)))):
                break
            price, t = float(rng.choice([60.0, 80.0, 100.0])), t + 1
    rows.append(("alone", dt.datetime(2024, 3, 5), 10.0, "Pro"))
    schema = "customer_id string, timestamp timestamp, amount double, subscription_plan string"
    return spark.createDataFrame(rows, schema).withColumns({
        "transaction_type": F.lit("Subscription"), "category": F.lit("Revenue"), "payment_status": F.lit("Completed"),
    })


def test_price_scenarios_recover_a_known_effect(spark):
    tx = _cases(spark, a=1.0, b=-1.5)
    got = {(r.subscription_plan, r.price_change_pct): r for r in pricing.price_change_scenarios(tx, "2026-01-01").collect()}
    assert len(got) == 10
    # One case cannot settle a curve.
    assert all(got["Pro", c][2:] == (None,) * 4 for c in pricing.PRICE_CHANGES)
    xs = np.array([r.x for r in pricing.price_cases(tx, "2026-01-01").where("subscription_plan = 'Basic'").collect()])
    for change in pricing.PRICE_CHANGES:
        row = got["Basic", change]
        truth = np.mean(1 / (1 + np.exp(-(1.0 - 1.5 * (xs + math.log(1 + change / 100))))))
        assert row.stay_low < row.stay_rate < row.stay_high
        assert abs(row.stay_rate - truth) < 0.03
    assert got["Basic", 0].revenue_index == pytest.approx(1.0)


def test_price_curve_is_the_most_likely_one(spark):
    cases = pricing.price_cases(_cases(spark, 0.5, -1.0, customers=300), "2026-01-01").cache()
    points = cases.groupBy("subscription_plan", "x").agg(
        F.count("*").alias("cases"), F.sum("stayed").alias("stays"), F.sum(1 - F.col("stayed")).alias("leaves"))
    curves = pricing.fit_price_curves(cases, points)
    assert set(curves) == {"Basic"}
    rows = cases.where("subscription_plan = 'Basic'").collect()
    x, y = np.array([r.x for r in rows]), np.array([r.stayed for r in rows])
    left = y - 1 / (1 + np.exp(-(curves["Basic"].a + curves["Basic"].b * x)))
    # At the maximum, what the curve leaves unexplained is zero on average and unrelated to the price.
    assert abs(left.sum()) < 1e-6 and abs((left * x).sum()) < 1e-6


def test_budget_lines_without_bookings_and_bookings_without_budget(spark):
    tx = spark.createDataFrame(
        [(dt.datetime(2025, 3, 2), 50.0, "Revenue", None), (dt.datetime(2024, 3, 2), 9.0, "Revenue", "US")],
        "timestamp timestamp, amount double, category string, region string")
    budget = spark.createDataFrame([(dt.date(2025, 2, 1), "R&D", "US", -20.0)], "month date, category string, region string, budget double")
    got = {(r.category, r.region, r.month.month): r for r in budgets.budget_vs_actual(tx, budget, 2025).collect()}
    assert len(got) == 24
    assert got["R&D", "US", 2].variance == got["R&D", "US", 12].ytd_variance == 20.0
    assert (got["Revenue", None, 2].ytd_actual, got["Revenue", None, 3].ytd_actual, got["Revenue", None, 12].actual) == (0.0, 50.0, 0.0)


def test_currency_amounts_take_the_rate_of_their_day(spark):
    tx = spark.createDataFrame(
        [(dt.datetime(2025, 5, day), 100.0, "Revenue", currency) for day, currency in ((1, "EUR"), (9, "EUR"), (10, "EUR"), (3, "XXX"))],
        "timestamp timestamp, amount double, category string, currency string")
    rates = spark.createDataFrame(
        [("EUR", dt.date(2025, 5, 5), 1.0), ("EUR", dt.date(2025, 5, 10), 2.0)], "currency string, valid_from date, usd_per_unit double")
    got = {r.currency: r for r in currencies.constant_currency_revenue(tx, rates).collect()}
    assert got["EUR"][2:] == (300.0, 400.0, 600.0)
    assert got["XXX"][2:] == (100.0, None, None)
