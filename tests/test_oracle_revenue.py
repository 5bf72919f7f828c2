"""Revenue jobs against independently written SQL, at scale 0.01."""

import pytest
from frames import tables_dir
from frames import diff, rows_of

from ledgerlens.operators import revenue as r
from ledgerlens.plans import jobs

CASES = {
    "mrr": (jobs.mrr, r.MRR_ALL_SQL, ()),
    "mrr_revenue": (jobs.mrr_revenue, r.MRR_REVENUE_SQL, ()),
    "mrr_completed": (jobs.mrr_completed, r.MRR_COMPLETED_SQL, ()),
    "monthly_metrics": (jobs.monthly_metrics, r.MONTHLY_METRICS_SQL, ()),
    "arr": (jobs.arr, r.ARR_SQL, ()),
    "arpu": (jobs.arpu, r.ARPU_SQL, ()),
    "arpu_paying": (jobs.arpu_paying, r.ARPU_PAYING_SQL, ()),
    "mrr_by_plan": (jobs.mrr_by_plan, r.MRR_BY_PLAN_MARCH_2025_SQL, ()),
    "revenue_trend": (jobs.revenue_trend, r.REVENUE_TREND_2025_SQL, ()),
    "revenue_trend_quarterly": (jobs.revenue_trend_quarterly, r.REVENUE_TREND_QUARTERLY_2023_2025_SQL, ()),
    "recognized_revenue": (jobs.recognized_revenue, r.RECOGNIZED_REVENUE_SQL, ()),
    "recognized_revenue_completed": (jobs.recognized_revenue_completed, r.RECOGNIZED_REVENUE_COMPLETED_SQL, ()),
    "recognition_schedule": (jobs.recognition_schedule, r.RECOGNITION_SCHEDULE_SQL, ()),
    "deferred_revenue": (jobs.deferred_revenue, r.DEFERRED_REVENUE_SQL, ()),
    "normalized_mrr": (jobs.normalized_mrr, r.NORMALIZED_MRR_SQL, ()),
    "gross_margin": (jobs.gross_margin, r.GROSS_MARGIN_SQL, ("gross_margin_pct",)),
    "quick_ratio": (jobs.quick_ratio, r.QUICK_RATIO_SQL, ("quick_ratio",)),
    "quick_ratio_filled": (jobs.quick_ratio_filled, r.QUICK_RATIO_FILLED_SQL, ("quick_ratio",)),
    "mrr_movements": (jobs.mrr_movements, r.MRR_MOVEMENTS_SQL, ()),
    "prorated_mrr": (jobs.prorated_mrr, r.PRORATED_MRR_SQL, ()),
    "profit_and_loss": (jobs.profit_and_loss, r.PROFIT_AND_LOSS_SQL, ()),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck_sf001, name):
    job, sql, rounded = CASES[name]
    got = job(spark, tables_dir("sf0.01"))
    columns = got.columns
    expected = duck_sf001.execute(sql).fetchdf()
    assert list(expected.columns) == columns
    left = rows_of([r.asDict() for r in got.collect()], columns)
    right = rows_of(expected.to_dict("records"), columns)
    problem = diff(left, right, columns, rounded)
    assert problem is None, problem
