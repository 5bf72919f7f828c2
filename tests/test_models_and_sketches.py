"""Jobs without a single exact answer, checked by their defining properties."""

import math

import numpy as np
import pytest
from frames import tables_dir
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerlens.operators import anomaly, ledger, models, revenue, sketches
from ledgerlens.sources.tables import read_table


def _ledger(spark, scale="sf0.01"):
    return read_table(spark, tables_dir(scale), "txn_ledger")


def test_amount_clusters_are_a_fixed_point(spark):
    tx = _ledger(spark, "sf0.001")
    model = anomaly.fit_amount_clusters(tx, k=3, seed=42).orderBy("centroid_id").collect()
    assert [r.centroid_id for r in model] == [1, 2, 3]
    centres = [r.centre for r in model]
    assert centres == sorted(centres)
    amounts = np.array([r.amount for r in tx.select("amount").collect()])
    nearest = np.argmin(np.abs(amounts[:, None] - np.array(centres)[None, :]), axis=1)
    for i, row in enumerate(model):
        mine = amounts[nearest == i]
        assert len(mine) == row.size > 0
        assert math.isclose(mine.mean(), row.centre, rel_tol=1e-6, abs_tol=1e-9)
    assert sum(r.size for r in model) == len(amounts)


def test_approx_distinct_within_tolerance(spark):
    tx = _ledger(spark)
    got = {r.month: r for r in sketches.approx_monthly_active_customers(tx).collect()}
    exact = {r.month: r for r in revenue.monthly_metrics(tx).collect()}
    assert got.keys() == exact.keys()
    for month, row in exact.items():
        approx = got[month].active_customers_approx
        assert abs(approx - row.active_customers) <= max(2, 0.05 * row.active_customers)
        assert math.isclose(got[month].mrr, row.mrr, rel_tol=1e-9, abs_tol=1e-6)


def test_approx_quantiles_within_rank_tolerance(spark):
    tx = _ledger(spark)
    got = {r.transaction_type: r for r in sketches.approx_amount_quantiles(tx).collect()}
    amounts = {}
    for r in tx.where(F.col("category") == "Revenue").select("transaction_type", "amount").collect():
        amounts.setdefault(r.transaction_type, []).append(r.amount)
    assert got.keys() == amounts.keys()
    for ttype, values in amounts.items():
        values = sorted(values)
        n = len(values)
        assert got[ttype].row_count == n
        for name, q in sketches.QUANTILES.items():
            target = math.ceil(q * n)
            value = getattr(got[ttype], name)
            first = values.index(value) + 1
            last = n - values[::-1].index(value)
            assert first <= target + 0.01 * n and last >= target - 0.01 * n, (ttype, name)


def test_sample_is_exact_size_repeatable_and_partitioning_free(spark):
    tx = _ledger(spark)
    n = 500
    a = ledger.sample_ledger_rows(tx, n, seed=42)
    b = ledger.sample_ledger_rows(tx.repartition(7), n, seed=42)
    rows = a.collect()
    assert len(rows) == n
    stamps = [r.timestamp for r in rows]
    assert stamps == sorted(stamps)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(tx).count() == 0
    other = ledger.sample_ledger_rows(tx, n, seed=7)
    assert other.exceptAll(a).count() > 0
    whole = ledger.sample_ledger_rows(tx.limit(100), n, seed=42)
    assert whole.count() == 100


def test_sample_holds_the_rows_with_the_smallest_hashes(spark):
    tx = _ledger(spark)
    key = F.xxhash64(F.lit(3), *tx.columns)
    top_n = tx.orderBy(key, *tx.columns).limit(700)
    sample = ledger.sample_ledger_rows(tx, 700, seed=3)
    assert sample.count() == 700
    assert top_n.exceptAll(sample).count() == 0 and sample.exceptAll(top_n).count() == 0


def test_churn_model_beats_base_rate_on_held_out_months(spark):
    # Stays are mostly memoryless in this ledger, so the bar is the base-rate
    # predictor: better ranking than chance and lower held-out log-loss.
    tx = _ledger(spark)
    features = models.churn_features(tx).cache()
    cutoff = F.lit("2025-07-01").cast("date")
    model = models.train_churn_model(features, "2025-07-01")
    base_rate = features.where(F.col("churned").isNotNull() & (F.col("month") < cutoff)).agg(
        F.avg(F.col("churned").cast("double"))
    ).first()[0]
    held_out = features.where(F.col("churned").isNotNull() & (F.col("month") >= cutoff)).withColumn(
        "label", F.col("churned").cast("double")
    )
    scored = model.transform(held_out)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC", rawPredictionCol="probability_churn").evaluate(
        scored
    )
    p = F.least(F.greatest(F.col("probability_churn"), F.lit(1e-9)), F.lit(1 - 1e-9))
    y = F.col("label")
    model_loss = scored.agg(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p)))).first()[0]
    base_loss = held_out.agg(
        F.avg(-(y * math.log(base_rate) + (1 - y) * math.log(1 - base_rate)))
    ).first()[0]
    features.unpersist()
    assert auc > 0.52, auc
    assert model_loss < base_loss, (model_loss, base_loss)


def test_churn_predictions_cover_current_subscribers(spark):
    tx = _ledger(spark, "sf0.001")
    got = models.predict_churn(tx, "2026-06-01").collect()
    subscribers = (
        tx.where((F.col("transaction_type") == "Subscription")
                 & (F.col("timestamp") >= F.lit("2026-06-01").cast("timestamp"))
                 & (F.col("timestamp") < F.lit("2026-07-01").cast("timestamp")))
        .select("customer_id").distinct().count()
    )
    assert len(got) == subscribers
    assert all(0.0 <= r.churn_probability <= 1.0 for r in got)


def test_forecast_matches_weighted_least_squares_over_all_months(spark):
    tx = _ledger(spark)
    got = models.forecast_mrr(tx, "2026-06-01", horizon=3, half_life=6).orderBy("month").collect()
    history = [r for r in revenue.mrr(tx, "all").collect() if "2000-01-01" <= str(r.month) <= "2026-06-01"]
    assert len(history) == got[0].history_months > 40
    t = np.array([(r.month.year - 2026) * 12 + r.month.month - 6 for r in history], dtype=float)
    slope, intercept = np.polyfit(t, [r.mrr for r in history], 1, w=np.sqrt(2 ** (t / 6)))
    for i, row in enumerate(got, start=1):
        assert math.isclose(row.forecast_mrr, intercept + slope * i, rel_tol=1e-6)


def test_clusters_that_still_move_are_an_error(spark):
    with pytest.raises(RuntimeError, match="still move"):
        anomaly.fit_amount_clusters(_ledger(spark), max_iter=0)


def test_recording_delay_profile_against_brute_force(spark):
    from ledgerlens.operators import quality

    tx = _ledger(spark)
    got = {r.month: r for r in quality.recording_delay_profile(tx).collect()}
    delays = {}
    for r in tx.where(F.col("created_at").isNotNull()).select(
        F.trunc(F.to_date(F.col("timestamp")), "month").alias("m"),
        ((F.unix_micros("created_at") - F.unix_micros("timestamp")) / 1e6).alias("d"),
    ).collect():
        delays.setdefault(r.m, []).append(r.d)
    assert got.keys() == delays.keys()
    for month, values in delays.items():
        values = sorted(values)
        n = len(values)
        row = got[month]
        assert row.rows == n and row.early_rows == sum(v < 0 for v in values)
        assert row.late_share_pct == round(100.0 * sum(v > 86400 for v in values) / n, 2)
        for value, q in ((row.median_delay_seconds, 0.5), (row.p95_delay_seconds, 0.95)):
            target = math.ceil(q * n)
            first = values.index(value) + 1
            last = n - values[::-1].index(value)
            assert first <= target + max(1, 0.01 * n) and last >= target - max(1, 0.01 * n)
