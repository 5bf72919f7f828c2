"""Round trips and plan checks for storing, scanning and exporting ledgers."""

import datetime as dt
import glob
import os

import pytest
from frames import tables_dir
from pyspark.sql import functions as F

from ledgerlens.functions import month_of
from ledgerlens.schema import LANDING_SCHEMA, LEDGER_COLUMNS, SOURCE_COLUMNS
from ledgerlens.session import new_work_dir
from ledgerlens.sources import csv_files, store
from ledgerlens.sources.tables import read_table


def test_scan_reads_only_months_in_range(spark):
    ledger = read_table(spark, tables_dir("sf0.001"), "txn_ledger")
    target = new_work_dir(spark, "scan-test")
    store.write_ledger(ledger, target)
    scanned = store.scan_ledger(spark, target, LEDGER_COLUMNS, "2025-01-01 00:00:00", "2025-06-30 23:59:59.999999")
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(txn_month" in plan
    months = [d for d in os.listdir(target) if d.startswith("txn_month=")]
    assert len(months) > 6
    expected = ledger.where(
        F.col("timestamp").between(F.timestamp_micros(F.lit(1735689600000000)),
                                   F.timestamp_micros(F.lit(1751327999999999)))
    )
    assert scanned.exceptAll(expected).count() == 0
    assert expected.exceptAll(scanned).count() == 0


def test_export_round_trip_and_order(spark):
    ledger = read_table(spark, tables_dir("sf0.001"), "txn_ledger")
    path = new_work_dir(spark, "export-test")
    csv_files.export_ledger_csv(ledger, path)
    parts = sorted(glob.glob(os.path.join(path, "part-*.csv")))
    assert parts
    stamps = []
    for part in parts:
        one = csv_files.read_ledger_csv(spark, part).select("timestamp").collect()
        stamps.extend(r[0] for r in one)
    assert stamps == sorted(stamps)
    back = csv_files.read_ledger_csv(spark, path).drop("source_file", "line_no")
    assert back.count() == ledger.count()
    # Reading back through the loader's parser gives the ledger's values, to the second.
    parsed = back.select(
        *[F.col(c) for c in SOURCE_COLUMNS if c not in ("timestamp", "amount")],
        F.col("amount").cast("double").alias("amount"),
        F.to_timestamp("timestamp").alias("ts_text"),
    )
    original = ledger.select(
        *[F.col(c) for c in SOURCE_COLUMNS if c not in ("timestamp", "amount")],
        "amount",
        F.date_trunc("second", "timestamp").alias("ts_text"),
    )
    assert parsed.exceptAll(original).count() == 0
    assert original.exceptAll(parsed).count() == 0


def test_export_then_replace_load_restores_ledger(spark):
    ledger = read_table(spark, tables_dir("sf0.001"), "txn_ledger")
    path = new_work_dir(spark, "export-load-test")
    csv_files.export_ledger_csv(ledger, path)
    target = new_work_dir(spark, "reload-test")
    report = store.load_ledger(spark, path, target)
    assert report.rows_read == report.rows_stored == ledger.count()
    back = store.scan_ledger(spark, target, SOURCE_COLUMNS)
    original = ledger.select(*SOURCE_COLUMNS).withColumn("timestamp", F.date_trunc("second", "timestamp"))
    assert back.exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0


def test_rejected_replace_keeps_previous_table(spark):
    # Raw CSV rows made up for this test: one good load, then one with junk values.
    good = spark.createDataFrame(
        [("f.csv", 2, "REV_000000000001", "2024-01-05 10:00:00", "CUST_000001", "50.00",
          "Subscription", "Pro", "Revenue", "US", "Completed", "SMB")],
        LANDING_SCHEMA,
    )
    target = new_work_dir(spark, "replace-test")
    store.load_ledger_replace(good, target)
    bad = spark.createDataFrame(
        [("g.csv", 2, "REV_000000000002", "N/A", "CUST_000002", "$5",
          "Subscription", "Pro", "Revenue", "US", "Completed", "SMB"),
         ("g.csv", 3, "REV_000000000003", "2024-02-05 10:00:00", "CUST_000003", "7.5",
          "Subscription", "Pro", "Revenue", "US", "Completed", "SMB")],
        LANDING_SCHEMA,
    )
    try:
        store.load_ledger_replace(bad, target)
        raise AssertionError("a load with unparseable values must be rejected")
    except store.LoadRejected as rejected:
        assert rejected.report.unparseable == {"timestamp": 1, "amount": 1}
    rows = store.scan_ledger(spark, target, SOURCE_COLUMNS).collect()
    assert [r.transaction_id for r in rows] == ["REV_000000000001"]
    assert rows[0].timestamp.astimezone(dt.timezone.utc) == dt.datetime(2024, 1, 5, 10, tzinfo=dt.timezone.utc)


def test_quarantine_reasons_and_text(spark):
    # Raw CSV rows made up for this test, each broken in a different way.
    raw = spark.createDataFrame(
        [
            ("f.csv", 2, "REV_000000000001", "2024-01-05T10:00:00.123456Z", "CUST_000001", " 1234.50 ",
             "Subscription", "Pro", "Revenue", " US", "Completed", "SMB"),
            ("f.csv", 3, None, "18/05/2026 20:14", "CUST_000002", "1,234.50",
             "Refund", None, "Revenue", "EU", "Completed", "B2C"),
            ("f.csv", 4, "transaction_id", "timestamp", "customer_id", "amount",
             "transaction_type", "subscription_plan", "category", "region", "payment_status", "customer_type"),
            ("f.csv", 5, "REV_000000000005", "2024-02-30 10:00:00", "", "NaN",
             "Subscription", "Pro", "Revenue", "US", "Completed", "SMB"),
        ],
        LANDING_SCHEMA,
    )
    ledger_dir, quarantine_dir = new_work_dir(spark, "q-ledger"), new_work_dir(spark, "q-bad")
    judged, report = store.load_ledger_quarantine(raw, ledger_dir, quarantine_dir)
    got = {r.line_no: r for r in judged.collect()}
    assert got[2].accepted and got[2].reasons == [] and got[2].amount == 1234.5 and got[2].region == " US"
    assert got[2].timestamp.astimezone(dt.timezone.utc) == dt.datetime(
        2024, 1, 5, 10, 0, 0, 123456, tzinfo=dt.timezone.utc)
    assert got[3].reasons == ["transaction_id", "timestamp", "amount"]
    assert got[4].reasons == ["timestamp", "amount"]
    assert got[5].reasons == ["timestamp", "customer_id", "amount"]
    assert (report.rows_read, report.rows_stored, report.rows_rejected) == (4, 1, 3)
    quarantined = spark.read.parquet(quarantine_dir)
    assert quarantined.where(F.col("line_no") == 3).first().amount == "1,234.50"
    assert spark.read.parquet(ledger_dir).count() == 1


def test_conform_schema_profiles(spark):
    from ledgerlens.sources.conform import SchemaViolation, conform_schema

    # Raw rows made up for this test: the second lacks a category, which only the strict profile requires.
    raw = spark.createDataFrame(
        [
            ("f.csv", 2, "REV_000000000001", "2024-01-05 10:00:00", "CUST_000001", "50.00",
             "Subscription", "Pro", "Revenue", "US", "Completed", "SMB"),
            ("f.csv", 3, "REV_000000000002", "2024-01-06T10:00:00Z", "CUST_000002", "7",
             "Subscription", "Pro", None, "US", "Completed", "SMB"),
        ],
        LANDING_SCHEMA,
    )
    loaded = conform_schema(raw, "load")
    assert loaded.columns == list(SOURCE_COLUMNS)
    assert [f.dataType.typeName() for f in loaded.schema.fields][1:4] == ["timestamp", "string", "double"]
    assert loaded.schema["amount"].metadata["comment"] == "Transaction amount"
    try:
        conform_schema(raw, "strict")
        raise AssertionError("a missing category breaks the strict profile")
    except SchemaViolation as violation:
        assert violation.counts["category"] == 1
    ledger = read_table(spark, tables_dir("sf0.001"), "txn_ledger")
    assert conform_schema(ledger, "extended", check=False).columns == list(LEDGER_COLUMNS)


def test_status_merge_rewrites_only_touched_months(spark):
    import datetime as dt

    from ledgerlens.operators.ledger import dedupe_ledger, upsert_status_updates

    ledger_rows = dedupe_ledger(read_table(spark, tables_dir("sf0.001"), "txn_ledger"))
    target = new_work_dir(spark, "merge-test")
    store.write_ledger(ledger_rows, target)
    one = ledger_rows.where(F.col("payment_status") == "Pending").orderBy("transaction_id").first()
    # A made-up status event for one stored transaction, one day after its last change.
    later = (one.updated_at or one.timestamp) + dt.timedelta(days=1)
    updates = spark.createDataFrame(
        [("evt_test", one.transaction_id, "Completed", later)],
        "event_id string, transaction_id string, payment_status string, updated_at timestamp",
    )
    month_dir = [d for d in os.listdir(target) if d.startswith("txn_month=")]
    before = {d: sorted(os.listdir(os.path.join(target, d))) for d in month_dir}
    merged = store.upsert_stored_ledger(spark, target, updates, LEDGER_COLUMNS)
    after = {d: sorted(os.listdir(os.path.join(target, d))) for d in month_dir}
    changed = [d for d in month_dir if before[d] != after[d]]
    assert len(changed) == 1
    expected = upsert_status_updates(ledger_rows, updates)
    assert merged.exceptAll(expected).count() == 0 and expected.exceptAll(merged).count() == 0
    again = store.upsert_stored_ledger(spark, target, updates, LEDGER_COLUMNS)
    assert again.exceptAll(expected).count() == 0


def test_command_line_lists_every_job():
    from ledgerlens.plans.__main__ import available_jobs

    names = set(available_jobs())
    assert {"mrr", "monthly_metrics", "load_ledger_quarantine", "stream_monthly_metrics", "normalized_mrr"} <= names
    assert len(names) >= 77


def test_csv_round_trip_of_awkward_text(spark):
    import datetime as dt

    from ledgerlens.schema import SOURCE_SCHEMA

    # Made-up rows for this test whose text needs quoting, keeps its spaces,
    # or is empty rather than missing; amounts include very large and tiny values.
    ts = dt.datetime(2024, 3, 1, 12, 30, 45, 123456, tzinfo=dt.timezone.utc)
    rows = [
        ("REV_000000000001", ts, "CUST_000001", 12345678901.25, 'Subscription,"Pro plan", note', "Pro",
         "Revenue", " US", "Completed", "SMB"),
        ("REV_000000000002", ts, "CUST_000002", 0.0001, "line one\nline two", None, "Revenue",
         "EU ", "Pending", ""),
        ("REV_000000000003", ts, "CUST_000003", -59.005, "Refund", "Basic", "Revenue", None, "Failed", "B2C"),
    ]
    df = spark.createDataFrame(rows, SOURCE_SCHEMA)
    path = new_work_dir(spark, "csv-awkward")
    csv_files.export_ledger_csv(df, path)
    back = {r.transaction_id: r for r in csv_files.read_ledger_csv(spark, path).collect()}
    for original in rows:
        got = back[original[0]]
        assert got.timestamp == "2024-03-01 12:30:45"
        assert float(got.amount) == original[3] and "E" not in got.amount
        for i, name in enumerate(SOURCE_COLUMNS):
            if name not in ("timestamp", "amount"):
                # An empty field means null to the loader, so empty text reads back as null.
                want = None if original[i] == "" else original[i]
                assert getattr(got, name) == want, name


def test_failed_write_keeps_the_stored_ledger(spark, tmp_path):
    tx = read_table(spark, tables_dir("sf0.001"), "txn_ledger").select(*SOURCE_COLUMNS)
    target = str(tmp_path / "ledger")
    store.write_ledger(tx, target)
    broken = tx.withColumn("amount", F.expr("if(amount > 50, cast(raise_error('made to fail') AS double), amount)"))
    with pytest.raises(Exception, match="made to fail"):
        store.write_ledger(broken, target)
    assert store.scan_ledger(spark, target, SOURCE_COLUMNS).count() == tx.count()
    store.write_ledger(tx.limit(10), target)
    assert store.scan_ledger(spark, target, SOURCE_COLUMNS).count() == 10


@pytest.mark.parametrize("good", [True, False])
def test_landing_rows_that_are_all_good_or_all_bad(spark, tmp_path, good):
    from ledgerlens.sources.landing import judge_rows
    from ledgerlens.streaming import landing as landing_stream

    rows = read_table(spark, tables_dir("sf0.001"), "txn_landing")
    keys = judge_rows(rows).where(F.col("accepted") == good).select("source_file", "line_no")
    rows.join(keys, ["source_file", "line_no"], "left_semi").select(rows.columns).write.parquet(str(tmp_path / "raw"))
    raw = spark.readStream.schema(rows.schema).parquet(str(tmp_path / "raw"))
    folders = [str(tmp_path / name) for name in ("ledger", "quarantine")]
    landing_stream.stream_load_landing(raw, *folders, str(tmp_path / "checkpoint"))
    loaded = landing_stream.loaded_rows(spark, *folders)
    assert loaded.count() == keys.count() and loaded.where(F.col("accepted") != good).count() == 0


def test_changes_meet_stored_rows_in_the_shuffle_that_orders_them(spark):
    rows = read_table(spark, tables_dir("sf0.001"), "txn_ledger").dropDuplicates(["transaction_id"])
    rows = rows.withColumn("txn_month", month_of("timestamp")).withColumn("region", F.expr("nullif(region, 'US')"))
    chosen = F.col("transaction_id").endswith("7")
    changes = rows.where(chosen).select("transaction_id", *store.LAYOUT_COLUMNS, F.col("transaction_id").alias("change"))
    merged = store.with_changes(rows, changes)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rangepartitioning") == 1 and "Join" not in plan
    assert merged.count() == rows.count()
    assert merged.where(~F.col("change").eqNullSafe(F.when(chosen, F.col("transaction_id")))).count() == 0
