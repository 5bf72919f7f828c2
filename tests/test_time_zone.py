"""Results are UTC calendar results whatever the session time zone."""

import pytest
from frames import tables_dir

from ledgerlens.plans import jobs

JOBS = [
    jobs.monthly_metrics,
    jobs.revenue_trend,
    jobs.mrr_by_plan,
    jobs.cohort_retention,
    jobs.customer_value,
    jobs.prorated_mrr,
    jobs.profile_ledger,
    jobs.extend_ledger,
    jobs.check_timeliness,
    jobs.load_ledger_quarantine,
    jobs.fiscal_period_mismatches,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_in_another_session_zone(spark, job):
    tables = tables_dir("sf0.001")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = sorted(map(tuple, job(spark, tables).collect()), key=repr)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = sorted(map(tuple, job(spark, tables).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == expected
