"""Upgrade paths, spans of active customers and stored ledger versions.

The small ledgers are made up for these tests.
"""

import datetime as dt
import itertools
import os
import random
from collections import defaultdict

import pytest
from frames import tables_dir
from pyspark.sql import functions as F

from ledgerlens.operators import paths, sketches
from ledgerlens.operators.ledger import dedupe_ledger
from ledgerlens.plans import jobs
from ledgerlens.schema import LEDGER_COLUMNS, LEDGER_SCHEMA
from ledgerlens.session import new_work_dir
from ledgerlens.sources import versions
from ledgerlens.sources.tables import read_table


def _changes(spark, rows):
    schema = "customer_id string, day int, subscription_plan string, transaction_type string, category string"
    return spark.createDataFrame(rows, schema).withColumn("timestamp", F.expr("timestamp_seconds(day * 86400)"))


def test_upgrade_paths_equal_a_count_of_all_subsequences(spark):
    draw = random.Random(5)
    rows = [(f"C{draw.randrange(6)}", draw.randrange(9), draw.choice(["Pro", "Basic", None]), draw.choice(["Upgrade", "Add-on", "Refund"]),
             draw.choice(["Revenue"] * 5 + ["R&D"])) for _ in range(160)]
    steps = defaultdict(set)
    for customer, day, plan, kind, category in rows:
        if plan and kind != "Refund" and category == "Revenue":
            steps[customer].add((day, f"{plan} {kind}"))
    followers = defaultdict(set)
    for customer, taken in steps.items():
        for size in range(1, len({day for day, _ in taken}) + 1):
            for chosen in itertools.combinations(sorted(taken), size):
                if all(a[0] < b[0] for a, b in itertools.pairwise(chosen)):
                    followers[" > ".join(step for _, step in chosen)].add(customer)
    expected = {(p, p.count(">") + 1, len(c), len(c) / len(steps)) for p, c in followers.items() if len(c) >= 3}
    got = paths.upgrade_paths(_changes(spark, rows + rows[:40]), min_customers=3)
    assert set(map(tuple, got.collect())) == expected and max(e[1] for e in expected) >= 3
    assert paths.upgrade_paths(_changes(spark, rows), min_customers=2, min_percent=90).where("share < 0.9").count() == 0
    assert paths.upgrade_paths(_changes(spark, rows[:0])).count() == 0


def test_customers_of_any_span_are_close_to_the_exact_count(spark, duck_sf001):
    exact = duck_sf001.execute("""
        WITH s AS (SELECT DISTINCT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS m, customer_id
                   FROM txn_ledger WHERE transaction_type = 'Subscription'), months AS (SELECT DISTINCT m FROM s)
        SELECT a.m, b.m, COUNT(DISTINCT customer_id) FROM months a JOIN months b ON a.m <= b.m JOIN s ON s.m BETWEEN a.m AND b.m
        GROUP BY 1, 2""").fetchall()
    got = {(r.first_month, r.last_month): r.active_customers_approx for r in jobs.active_customers_any_span(spark, tables_dir("sf0.01")).collect()}
    assert len(got) == len(exact)
    assert all(abs(got[first, last] - n) <= max(2, 0.05 * n) for first, last, n in exact)
    tx = read_table(spark, tables_dir("sf0.001"), "txn_ledger")
    assert sketches.active_customers_any_span(sketches.monthly_customer_summaries(tx.limit(0))).count() == 0


@pytest.fixture(scope="module")
def two_versions(spark):
    """A stored ledger, and one in which three transactions of it differ and one is new."""
    work = new_work_dir(spark, "t-versions")
    old = dedupe_ledger(read_table(spark, tables_dir("sf0.001"), "txn_ledger"))
    old = versions.store_version(old, f"{work}/old")
    gone, moved, zero, *_ = old.where("timestamp >= '2025-03-01' AND timestamp < '2025-04-01'").orderBy("transaction_id").limit(3).collect()
    tid = F.col("transaction_id")
    new = old.where(tid != gone[0]).withColumns({
        "timestamp": F.when(tid == moved[0], F.lit(dt.datetime(2025, 6, 2))).otherwise(F.col("timestamp")),
        "region": F.when(tid == moved[0], None).otherwise(F.col("region")),
        "amount": F.when(tid == zero[0], -1.5).otherwise(F.col("amount")),
    })
    added = {**gone.asDict(), "transaction_id": "REV_MADE_UP"}
    new = new.unionAll(spark.createDataFrame([tuple(added[c] for c in LEDGER_COLUMNS)], LEDGER_SCHEMA))
    versions.store_version(new, f"{work}/new")
    expected = {
        (gone[0], "removed", (), gone.amount, None), ("REV_MADE_UP", "added", (), None, gone.amount),
        (moved[0], "changed", ("timestamp",) + (("region",) if moved.region else ()), moved.amount, moved.amount),
        (zero[0], "changed", ("amount",), zero.amount, -1.5),
    }
    return f"{work}/old", f"{work}/new", expected


def _listed(rows):
    return {(r.transaction_id, r.change, tuple(r.changed_columns), r.old_amount, r.new_amount) for r in rows.collect()}


def test_versions_differ_where_their_rows_do(spark, two_versions):
    old, new, expected = two_versions
    assert _listed(versions.compare_versions(spark, old, new)) == expected
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert _listed(versions.compare_versions(spark, new, old)) == {(t, swap[c], d, b, a) for t, c, d, a, b in expected}
    assert versions.compare_versions(spark, old, old).count() == 0


def test_stored_versions_are_compared_without_a_shuffle(spark, two_versions, monkeypatch):
    old, new, expected = two_versions
    plan = versions.compare_versions(spark, old, new)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange hashpartitioning(transaction_id" not in plan
    monkeypatch.setattr(versions, "_table", lambda folder: "no_such_table")  # as in a session with another catalog
    assert _listed(versions.compare_versions(spark, old, new)) == expected


def test_a_comparison_reads_months_with_differences_only(spark, two_versions):
    old, new, expected = two_versions
    months = {str(r[0]) for r in versions.differing_parts(spark, old, new).select("txn_month").distinct().collect()}
    assert months == {"2025-03-01", "2025-06-01"}
    for folder in (old, new):  # months without a difference can even be unreadable
        for month in os.listdir(f"{folder}/rows"):
            for name in os.listdir(f"{folder}/rows/{month}") if "=" in month and month[-10:] not in months else ():
                if name.endswith(".parquet"):
                    open(f"{folder}/rows/{month}/{name}", "w").close()
                    open(f"{folder}/rows/{month}/.{name}.crc", "w").close()
    assert _listed(versions.compare_versions(spark, old, new)) == expected
