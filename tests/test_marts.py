"""Marts brought up to date after a load, against marts built anew."""

import os

import pytest
from frames import diff, rows_of, tables_dir
from pyspark.sql import functions as F

from ledgerlens.operators.ledger import dedupe_ledger
from ledgerlens.plans import jobs
from ledgerlens.session import new_work_dir
from ledgerlens.sources import marts, store
from ledgerlens.sources.tables import read_table

MARTS = ("monthly_metrics", "cohort_retention", "customer_segments")


def stored(spark, root, name):
    table = spark.read.parquet(f"{root}/{name}")
    return rows_of([r.asDict() for r in table.collect()], table.columns), table.columns


def assert_same_marts(spark, left, right):
    for name in MARTS:
        (a, columns), (b, others) = stored(spark, left, name), stored(spark, right, name)
        assert columns == others
        assert diff(a, b, columns) is None, name


@pytest.fixture(scope="module")
def ledger(spark):
    return dedupe_ledger(read_table(spark, tables_dir("sf0.001"), "txn_ledger")).persist()


def test_updated_marts_equal_rebuilt_ones(spark, ledger):
    """Transactions move to other months, customers and segments; some are new and some only seem to change."""
    root, rebuilt = new_work_dir(spark, "t-marts"), new_work_dir(spark, "t-rebuilt")
    kind = F.pmod(F.xxhash64("transaction_id"), F.lit(40))
    before = ledger.where(kind != 0)
    after = (
        ledger.withColumn("timestamp", F.when(kind == 1, F.expr("timestamp - interval 70 days")).otherwise(F.col("timestamp")))
        .withColumn("amount", F.when(kind == 2, F.col("amount") + 7).otherwise(F.col("amount")))
        .withColumn("region", F.when(kind == 3, F.lit(None)).otherwise(F.col("region")))
        .withColumn("transaction_type", F.when(kind == 4, F.lit("Refund")).otherwise(F.col("transaction_type")))
        .withColumn("updated_at", F.current_timestamp())
    )
    touched = ledger.where(kind < 8)
    store.materialize_marts(before, root).collect()
    marts.update_marts(before, after, touched.unionAll(touched), root)
    store.materialize_marts(after, rebuilt).collect()
    assert_same_marts(spark, root, rebuilt)


def test_load_without_changes_writes_nothing(spark, ledger):
    root = new_work_dir(spark, "t-marts")
    store.materialize_marts(ledger, root).collect()
    folders = sorted(os.listdir(root))
    marts.update_marts(ledger, ledger.withColumn("updated_at", F.current_timestamp()), ledger, root)
    assert sorted(os.listdir(root)) == folders


def test_only_changed_months_get_new_values(spark, ledger):
    before = ledger.where("NOT (transaction_type = 'Subscription' AND date_format(timestamp, 'yyyy-MM') = '2025-03' AND hash(transaction_id) % 3 = 0)")
    root = new_work_dir(spark, "t-marts")
    store.materialize_marts(before, root).collect()
    old = {r.month: r for r in spark.read.parquet(f"{root}/monthly_metrics").collect()}
    marts.update_marts(before, ledger, ledger, root)
    new = {r.month: r for r in spark.read.parquet(f"{root}/monthly_metrics").collect()}
    assert [str(month) for month in new if new[month] != old.get(month)] == ["2025-03-01"]


def test_job_shows_months_before_and_after_the_merge(spark):
    got = {r.month: r for r in jobs.update_marts(spark, tables_dir("sf0.001")).collect()}
    merged = jobs.revenue.monthly_metrics(jobs.merge_exports(spark, tables_dir("sf0.001"))).collect()
    assert {r.month for r in merged} <= set(got)
    for r in merged:
        assert got[r.month].mrr == pytest.approx(r.mrr) and got[r.month].active_customers == r.active_customers
    assert any(r.mrr != r.mrr_before for r in got.values())
