"""Loading, scanning and mart jobs against independently written SQL, at scale 0.01."""

import pytest
from frames import tables_dir
from frames import diff, rows_of

from ledgerlens.plans import jobs
from ledgerlens.sources import landing, store

CASES = {
    "load_ledger_quarantine": (jobs.load_ledger_quarantine, landing.JUDGED_LANDING_ROWS_SQL),
    "load_ledger_replace": (jobs.load_ledger_replace, store.LOAD_REPLACE_RESULT_SQL),
    "scan_ledger_months": (jobs.scan_ledger_months, store.SCAN_FIRST_HALF_2025_SQL),
    "materialize_marts": (jobs.materialize_marts, store.MART_ROW_COUNTS_SQL),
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
