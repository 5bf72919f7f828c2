"""Customer, retention and cohort jobs against independently written SQL, at scale 0.01."""

import pytest
from frames import tables_dir
from frames import diff, rows_of

from ledgerlens.operators import customers as c
from ledgerlens.operators import retention as r
from ledgerlens.plans import jobs

CASES = {
    "customer_segments": (jobs.customer_segments, c.CUSTOMER_SEGMENTS_SALES_SQL, ()),
    "customer_segments_all_revenue": (jobs.customer_segments_all_revenue, c.CUSTOMER_SEGMENTS_ALL_REVENUE_SQL, ()),
    "segment_revenue": (jobs.segment_revenue, c.SEGMENT_REVENUE_SQL, ()),
    "region_segments": (jobs.region_segments, c.REGION_SEGMENTS_US_SQL, ()),
    "customer_value": (jobs.customer_value, c.CUSTOMER_VALUE_SQL, ()),
    "clv": (jobs.clv, c.CLV_SQL, ()),
    "cac": (jobs.cac, c.CAC_SQL, ()),
    "ltv_cac_ratio": (jobs.ltv_cac_ratio, c.LTV_CAC_RATIO_SQL, ("ltv_cac_ratio",)),
    "ltv_cac_ratio_from_ledger": (jobs.ltv_cac_ratio_from_ledger, c.LTV_CAC_RATIO_FROM_LEDGER_SQL, ("ltv_cac_ratio",)),
    "monthly_retention": (jobs.monthly_retention, r.MONTHLY_RETENTION_SQL, ("retention_rate",)),
    "monthly_retention_prior": (jobs.monthly_retention_prior, r.MONTHLY_RETENTION_PRIOR_SQL, ("retention_rate",)),
    "churn_rate": (jobs.churn_rate, r.CHURN_RATE_SQL, ("churn_rate_pct",)),
    "churn_rate_lost": (jobs.churn_rate_lost, r.CHURN_RATE_LOST_SQL, ("churn_rate_pct",)),
    "cohort_retention": (jobs.cohort_retention, r.COHORT_RETENTION_BY_DAY_SQL, ("retention_rate",)),
    "monthly_cohort_retention": (jobs.monthly_cohort_retention, r.MONTHLY_COHORT_RETENTION_SQL, ("retention_rate",)),
    "cohort_ltv_curve": (jobs.cohort_ltv_curve, r.COHORT_LTV_CURVE_SQL, ()),
    "cohort_churn_curve": (jobs.cohort_churn_curve, r.COHORT_CHURN_CURVE_SQL, ("survival_rate",)),
    "cohort_revenue_retention": (jobs.cohort_revenue_retention, r.COHORT_REVENUE_RETENTION_SQL, ("revenue_retention",)),
    "net_revenue_retention": (jobs.net_revenue_retention, r.NET_REVENUE_RETENTION_SQL, ("net_revenue_retention",)),
    "net_revenue_retention_full": (jobs.net_revenue_retention_full, r.NET_REVENUE_RETENTION_FULL_SQL, ("net_revenue_retention",)),
    "customer_month_activity": (jobs.customer_month_activity, r.CUSTOMER_MONTH_ACTIVITY_SQL, ()),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck_sf001, name):
    job, sql, rounded = CASES[name]
    got = job(spark, tables_dir("sf0.01"))
    columns = got.columns
    expected = duck_sf001.execute(sql).fetchdf()
    assert list(expected.columns) == columns
    left = rows_of([row.asDict() for row in got.collect()], columns)
    right = rows_of(expected.to_dict("records"), columns)
    problem = diff(left, right, columns, rounded)
    assert problem is None, problem
