"""Quality, maintenance, anomaly and report jobs against independently written SQL, at scale 0.01."""

import pytest
from frames import tables_dir
from frames import diff, rows_of

from ledgerlens.operators import anomaly as a
from ledgerlens.operators import history as h
from ledgerlens.operators import ledger as g
from ledgerlens.operators import quality as q
from ledgerlens.operators import reports as p
from ledgerlens.plans import jobs

CASES = {
    "customer_history": (jobs.customer_history, h.CUSTOMER_VERSIONS_SQL, ()),
    "null_row_count": (jobs.null_row_count, q.NULL_ROW_COUNT_SQL, ()),
    "critical_null_counts": (jobs.critical_null_counts, q.CRITICAL_NULL_COUNTS_SQL, ()),
    "profile_ledger": (jobs.profile_ledger, q.PROFILE_LEDGER_SQL, ()),
    "check_completeness": (jobs.check_completeness, q.CHECK_COMPLETENESS_SQL, ()),
    "check_unique_ids": (jobs.check_unique_ids, q.CHECK_UNIQUE_IDS_SQL, ()),
    "check_domains": (jobs.check_domains, q.CHECK_DOMAINS_SQL, ()),
    "check_formats": (jobs.check_formats, q.CHECK_FORMATS_SQL, ()),
    "check_consistency": (jobs.check_consistency, q.CHECK_CONSISTENCY_SQL, ()),
    "check_timeliness": (jobs.check_timeliness, q.CHECK_TIMELINESS_SQL, ()),
    "quality_report": (jobs.quality_report, q.QUALITY_REPORT_SQL, ()),
    "fiscal_period_mismatches": (jobs.fiscal_period_mismatches, q.FISCAL_PERIOD_MISMATCHES_SQL, ()),
    "superseded_versions": (jobs.superseded_versions, q.SUPERSEDED_VERSIONS_SQL, ()),
    "dedupe_ledger": (jobs.dedupe_ledger, g.DEDUPE_LEDGER_SQL, ()),
    "extend_ledger": (jobs.extend_ledger, g.EXTEND_LEDGER_SQL, ()),
    "payment_retry_recovery": (jobs.payment_retry_recovery, g.PAYMENT_RETRY_RECOVERY_SQL, ("recovery_rate_pct",)),
    "score_amounts": (jobs.score_amounts, a.SCORE_AMOUNTS_SQL, ()),
    "payment_anomalies": (jobs.payment_anomalies, a.PAYMENT_ANOMALIES_SQL, ()),
    "payment_anomalies_by_id": (jobs.payment_anomalies_by_id, a.PAYMENT_ANOMALIES_BY_ID_SQL, ()),
    "kpi_summary": (jobs.kpi_summary, p.KPI_SUMMARY_SQL, ("churn_rate_pct", "gross_margin_pct")),
    "revenue_breakdown": (jobs.revenue_breakdown, p.REVENUE_BREAKDOWN_SQL, ()),
    "expense_breakdown": (jobs.expense_breakdown, p.EXPENSE_BREAKDOWN_SQL, ("share_pct",)),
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
