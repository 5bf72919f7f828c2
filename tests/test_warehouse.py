"""Catalog merges, strict loads, the star schema and customer histories.

All rows below are made up for these tests.
"""

import datetime as dt

import pytest
from frames import diff, rows_of, tables_dir
from pyspark.sql import functions as F

from ledgerlens.operators import labels, models, retention, revenue
from ledgerlens.operators.ledger import dedupe_ledger, upsert_status_updates
from ledgerlens.plans import jobs
from ledgerlens.schema import LEDGER_COLUMNS, LEDGER_SCHEMA, SOURCE_COLUMNS
from ledgerlens.session import new_work_dir
from ledgerlens.sources import warehouse
from ledgerlens.sources.landing import judge_rows
from ledgerlens.sources.tables import read_table


def _row(**given):
    row = dict.fromkeys(LEDGER_COLUMNS)
    row.update(transaction_id="REV_1", timestamp=dt.datetime(2024, 1, 5, 12), customer_id="CUST_1", amount=120.0,
               transaction_type="Subscription", subscription_plan="Pro", category="Revenue", payment_status="Completed")
    row.update(given)
    return tuple(row[c] for c in LEDGER_COLUMNS)


def _ledger(spark, *rows):
    return spark.createDataFrame([_row(**r) for r in rows], LEDGER_SCHEMA)


@pytest.mark.parametrize("job, sql", [
    (jobs.deferred_revenue_rollforward, revenue.DEFERRED_REVENUE_ROLLFORWARD_SQL),
    (jobs.build_star_schema, warehouse.STAR_SCHEMA_TOTALS_SQL),
])
def test_matches_reference_sql(spark, duck_sf001, job, sql):
    got = job(spark, tables_dir("sf0.01"))
    expected = duck_sf001.execute(sql).fetchdf()
    assert list(expected.columns) == got.columns
    problem = diff(rows_of([r.asDict() for r in got.collect()], got.columns),
                   rows_of(expected.to_dict("records"), got.columns), got.columns)
    assert problem is None, problem


def test_rollforward_balances(spark):
    tx = _ledger(spark, {"subscription_plan": "Custom"}, {"timestamp": dt.datetime(2025, 3, 1), "amount": 10.0})
    rows = revenue.deferred_revenue_rollforward(tx).orderBy("month").collect()
    assert [r.month for r in (rows[0], rows[-1])] == [dt.date(2024, 1, 1), dt.date(2025, 3, 1)] and len(rows) == 15
    assert rows[0].closing_deferred == pytest.approx(110) and rows[-1].closing_deferred == 0.0
    for row in rows:
        assert row.opening_deferred + row.collected - row.recognized == pytest.approx(row.closing_deferred, abs=1e-9)


def test_star_schema_gives_back_the_ledger(spark):
    tx = _ledger(spark, {}, {}, {"region": "EU", "customer_id": None}, {"region": "eu", "subscription_plan": None})
    root = new_work_dir(spark, "t-star")
    warehouse.build_star_schema(tx, root)
    facts = spark.read.parquet(f"{root}/transaction_facts")
    for name, column in warehouse.DIMENSIONS.items():
        members = spark.read.parquet(f"{root}/{name}")
        assert members.count() == members.select(f"{name}_key").distinct().count()
        facts = facts.join(members.withColumnRenamed("member", column), f"{name}_key")
    back = facts.select(*LEDGER_COLUMNS)
    assert back.exceptAll(tx).count() == 0 and back.count() == tx.count()


def test_labels_take_their_documented_form(spark):
    tx = _ledger(
        spark,
        {"customer_type": "mid market", "region": "ＥＵ", "customer_id": "  cust_12 \n", "category": "r & d"},
        {"customer_type": "MID–MARKET", "region": "UK", "transaction_type": "one time purchase", "category": None},
    )
    fixed = labels.standardize_labels(tx)
    first, second = fixed.collect()
    assert (first.customer_type, first.region, first.customer_id, first.category) == ("Mid-Market", "EU", "CUST_12", "R&D")
    assert (second.customer_type, second.region, second.transaction_type, second.category) == (
        "Mid-Market", "UK", "One-Time Purchase", None)
    assert fixed.columns == tx.columns
    assert labels.standardize_labels(fixed).exceptAll(fixed).count() == 0


def test_subscription_periods(spark):
    def paid(customer, plan, *months):
        return [{"customer_id": customer, "subscription_plan": plan, "timestamp": dt.datetime(2023 + m // 12, m % 12 + 1, 9)}
                for m in months]

    tx = _ledger(spark, *paid("monthly", "Pro", 0, 1, 1, 3), *paid("yearly", "Custom", 0, 12, 30),
                 *paid("often", "Enterprise", 0, 12, 13))
    got = {(r.customer_id, r.period_no): (r.annual, r.start_month.isoformat()[:7], r.end_month.isoformat()[:7], r.months)
           for r in retention.subscription_history(tx).collect()}
    assert got == {
        ("monthly", 1): (False, "2023-01", "2023-02", 2), ("monthly", 2): (False, "2023-04", "2023-04", 1),
        ("yearly", 1): (True, "2023-01", "2024-12", 24), ("yearly", 2): (True, "2025-07", "2026-06", 12),
        ("often", 1): (False, "2023-01", "2023-01", 1), ("often", 2): (False, "2024-01", "2024-02", 2),
    }


def test_customer_forecast_beats_repeating_the_past_year(spark):
    tx = read_table(spark, tables_dir("sf0.01"), "txn_ledger")
    got = models.forecast_customer_value(tx, "2025-07-01")
    errors = got.agg(
        F.avg(F.abs(F.col("expected_revenue") - F.col("actual_revenue"))), F.avg(F.abs(F.col("past_revenue") - F.col("actual_revenue"))),
        F.abs(F.sum("expected_revenue") - F.sum("actual_revenue")), F.abs(F.sum("past_revenue") - F.sum("actual_revenue")),
    ).first()
    assert errors[0] < errors[1] and errors[2] < errors[3]
    known = models.forecast_customer_value(tx.where("timestamp < timestamp_seconds(1751328000)"), "2025-07-01")
    both = got.join(known.select("customer_id", F.col("expected_revenue").alias("again")), "customer_id")
    assert both.count() == got.count() == known.count()
    assert both.where("abs(expected_revenue - again) > 1e-6 OR expected_revenue IS NULL").count() == 0


def test_merging_exports_updates_adds_and_repeats_without_change(spark):
    tx, raw = (read_table(spark, tables_dir("sf0.001"), t) for t in ("txn_ledger", "txn_landing"))
    ledger = dedupe_ledger(tx)
    merged = jobs.merge_exports(spark, tables_dir("sf0.001"))
    exported = judge_rows(raw).where("accepted").select("transaction_id").distinct()
    ids = ledger.select("transaction_id").union(exported).distinct().count()
    assert merged.count() == ids == merged.select("transaction_id").distinct().count()
    assert merged.join(exported, "transaction_id", "left_anti").exceptAll(ledger).count() == 0
    again = warehouse.merge_export_rows(merged, judge_rows(raw), jobs.LOADED_AT)
    assert again.exceptAll(merged).count() == 0
    kept = merged.join(ledger.select("transaction_id", F.col("created_at").alias("was")), "transaction_id")
    assert kept.where("NOT created_at <=> was").count() == 0


def test_a_merge_rewrites_changed_months_only(spark):
    work = new_work_dir(spark, "t-months")
    day = dt.datetime
    old = _ledger(spark, {"updated_at": day(2024, 1, 6)}, {"transaction_id": "REV_2", "timestamp": day(2024, 2, 1)},
                  {"transaction_id": "REV_3", "timestamp": day(2024, 3, 1)}, {"transaction_id": "REV_4", "timestamp": day(2024, 4, 1)})
    warehouse.publish_table(old, "monthly_ledger", f"{work}/ledger")

    def files():
        return {f for f in spark.read.parquet(f"{work}/ledger").inputFiles()}

    # Made-up exports: REV_2 moves to May and leaves February empty, REV_5 is new, the last row has no amount.
    lines = [("REV_2", "2024-05-03 10:00:00", "5"), ("REV_5", "2024-04-03 10:00:00", "6"), ("REV_6", "2024-03-03 10:00:00", None)]
    raw = spark.createDataFrame(
        [("a.csv", n, tid, at, "CUST_1", amount, "Refund", None, "Revenue", None, "Failed", None) for n, (tid, at, amount) in enumerate(lines)],
        "source_file string, line_no long, " + ", ".join(f"{c} string" for c in SOURCE_COLUMNS))
    events = spark.createDataFrame([("e1", "REV_5", "Completed", day(2027, 1, 1)), ("e2", "REV_1", "Failed", day(1999, 1, 1)), ("e3", "REV_9", "Failed", day(2027, 1, 1))],
                                   "event_id string, transaction_id string, payment_status string, updated_at timestamp")
    first = files()
    expected = upsert_status_updates(warehouse.merge_export_rows(old, judge_rows(raw), jobs.LOADED_AT), events).collect()
    merged = warehouse.merge_exports(raw, "monthly_ledger", f"{work}/ledger", f"{work}/bad", jobs.LOADED_AT, events)
    assert sorted(map(str, merged.collect())) == sorted(map(str, expected)) and len(expected) == 5
    second = files()
    assert {f.split("txn_month=")[1][:7] for f in first & second} == {"2024-01", "2024-03"}
    warehouse.merge_exports(raw, "monthly_ledger", f"{work}/ledger", f"{work}/bad", jobs.LOADED_AT, events)
    assert files() == second


def test_a_failed_merge_leaves_the_table(spark):
    folder = new_work_dir(spark, "t-publish")
    old = _ledger(spark, {})
    warehouse.publish_table(old, "kept_ledger", folder)
    broken = old.withColumn("amount", F.raise_error(F.lit("stopped")).cast("double"))
    with pytest.raises(Exception, match="stopped"):
        warehouse.publish_table(broken, "kept_ledger", folder)
    assert spark.table("kept_ledger").select(*LEDGER_COLUMNS).exceptAll(old).count() == 0
    new = warehouse.publish_table(_ledger(spark, {"amount": 7.0}), "kept_ledger", folder)
    assert [r.amount for r in new.collect()] == [7.0]


def test_refreshed_warehouse(spark):
    folder = tables_dir("sf0.001")
    merged = upsert_status_updates(jobs.merge_exports(spark, folder), read_table(spark, folder, "status_updates"))
    expected = {r.month: (pytest.approx(r.mrr), r.active_customers) for r in revenue.monthly_metrics(merged).collect()}
    completed = {r.month: r.mrr for r in revenue.mrr(merged, basis="completed").collect()}
    got = jobs.refresh_warehouse(spark, folder).collect()
    assert {r.month: (r.mrr, r.active_customers) for r in got} == expected
    assert all(r.completed_mrr == (pytest.approx(completed[r.month]) if r.month in completed else None) for r in got)


def test_strict_load(spark):
    good = ("a.csv", 1, "REV_1", "2024-01-05 10:00:00", "CUST_1", "5", "Refund", None, "Revenue", None, "Failed", "")
    bad = ("a.csv", 2, "REV_2", "soon", "CUST_1", "5", None, "Pro", "Revenue", None, "Failed", "B2C")
    raw = spark.createDataFrame([good, bad], "source_file string, line_no long, " + ", ".join(f"{c} string" for c in SOURCE_COLUMNS))
    work = new_work_dir(spark, "t-strict")
    got = {r.column_name: r for r in warehouse.load_ledger_strict(raw, f"{work}/ledger", f"{work}/bad").collect()}
    assert [c for c in SOURCE_COLUMNS if got[c].rejected_rows] == ["timestamp", "transaction_type"]
    assert [c for c in SOURCE_COLUMNS if not got[c].filled_rows] == ["subscription_plan", "region", "customer_type"]
    assert spark.read.parquet(f"{work}/ledger").schema["amount"].metadata["comment"] == got["amount"].description
    assert spark.read.parquet(f"{work}/bad").first().reasons == ["timestamp", "transaction_type"]
    none = warehouse.load_ledger_strict(raw.where("line_no = 2"), f"{work}/none", f"{work}/bad")
    assert none.agg(F.sum("filled_rows")).first()[0] == 0
