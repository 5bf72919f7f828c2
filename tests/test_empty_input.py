"""Operators on an empty ledger: grouped results are empty, trainers refuse clearly."""

import pytest

from ledgerlens.operators import anomaly, customers, ledger, models, quality, reports, retention, revenue
from ledgerlens.schema import LEDGER_SCHEMA


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], LEDGER_SCHEMA)


@pytest.mark.parametrize(
    "operator",
    [
        revenue.monthly_metrics, revenue.mrr_movements, revenue.normalized_mrr, revenue.prorated_mrr,
        revenue.gross_margin, customers.cac, customers.clv, customers.ltv_cac_ratio_from_ledger,
        retention.monthly_retention, retention.cohort_retention, retention.cohort_churn_curve,
        retention.net_revenue_retention, reports.kpi_summary, reports.revenue_breakdown,
        ledger.dedupe_ledger, ledger.payment_retry_recovery,
    ],
)
def test_grouped_results_are_empty(empty, operator):
    assert operator(empty).count() == 0


def test_checks_report_zero_violations(empty):
    rows = quality.quality_report(empty).collect()
    assert len(rows) == 23 and all(r.violations == 0 for r in rows)


def test_trainers_refuse_empty_input(empty):
    with pytest.raises(ValueError):
        anomaly.fit_amount_clusters(empty)
    with pytest.raises(ValueError):
        models.predict_churn(empty, "2026-06-01")
    with pytest.raises(ValueError):
        models.forecast_mrr(empty, "2026-06-01")
