"""Streaming and merge jobs against independently written SQL, at scale 0.01."""

import pytest
from frames import tables_dir
from frames import diff, rows_of

from ledgerlens.operators import history, ledger, revenue
from ledgerlens.plans import jobs
from ledgerlens.sources import landing
from ledgerlens.streaming import lapsed, scoring

CASES = {
    "ledger_as_known": (jobs.ledger_as_known, history.LEDGER_AS_KNOWN_SQL),
    "stream_lapsed_payments": (jobs.stream_lapsed_payments, lapsed.LAPSED_PAYMENTS_SQL),
    "upsert_status_updates": (jobs.upsert_status_updates, ledger.UPSERT_STATUS_UPDATES_SQL),
    "stream_score_failed_payments": (jobs.stream_score_failed_payments, scoring.SCORED_FAILURES_SQL),
    "stream_monthly_metrics": (jobs.stream_monthly_metrics, revenue.MONTHLY_METRICS_SQL),
    "stream_load_landing": (jobs.stream_load_landing, landing.JUDGED_LANDING_ROWS_SQL),
    "stream_status_upsert": (jobs.stream_status_upsert, ledger.UPSERT_STATUS_UPDATES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck_sf001, name):
    job, sql = CASES[name]
    got = job(spark, tables_dir("sf0.01"))
    columns = got.columns
    expected = duck_sf001.execute(sql).fetchdf()
    assert list(expected.columns) == columns
    left = rows_of([row.asDict() for row in got.collect()], columns)
    right = rows_of(expected.to_dict("records"), columns)
    problem = diff(left, right, columns)
    assert problem is None, problem
