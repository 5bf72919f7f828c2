"""Stop, restart and replay behaviour of the streaming jobs."""

import datetime as dt
import itertools
import os

import pytest
from frames import tables_dir
from pyspark.sql import functions as F

from ledgerlens.operators import ledger as ledger_ops
from ledgerlens.operators import revenue
from ledgerlens.session import new_work_dir
from ledgerlens.sources.landing import judge_rows
from ledgerlens.sources.tables import read_table
from ledgerlens.streaming import landing, lapsed, monthly, once, status


def _halves(spark, name):
    rows = read_table(spark, tables_dir("sf0.001"), name)
    first, second = rows.randomSplit([0.5, 0.5], seed=7)
    return rows, first, second


def _source(spark, df, folder, files):
    df.repartition(files).write.mode("append").parquet(folder)


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def _forget_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_monthly_metrics_resume_and_replay(spark):
    rows, first, second = _halves(spark, "txn_ledger")
    work = new_work_dir(spark, "t-monthly")
    src, ckpt = f"{work}/src", f"{work}/ckpt"
    _source(spark, first, src, 3)
    monthly.stream_monthly_metrics(_stream(spark, src, rows.schema), work, ckpt)
    _source(spark, second, src, 3)
    _forget_last_commit(ckpt)
    monthly.stream_monthly_metrics(_stream(spark, src, rows.schema), work, ckpt)
    versions = [name for name in os.listdir(f"{work}/metrics") if name.startswith("version-")]
    assert len(versions) == len(os.listdir(f"{work}/totals"))  # the table is stored after every batch
    got = monthly.read_monthly_metrics(spark, work)
    expected = revenue.monthly_metrics(rows)
    assert got.count() == expected.count()
    joined = got.join(expected.withColumnsRenamed({"mrr": "e_mrr", "active_customers": "e_n"}), "month")
    assert joined.where((F.abs(F.col("mrr") - F.col("e_mrr")) > 1e-6) | (F.col("active_customers") != F.col("e_n"))).count() == 0


def test_landing_resume_and_replay(spark):
    rows, first, second = _halves(spark, "txn_landing")
    work = new_work_dir(spark, "t-landing")
    src, ckpt = f"{work}/src", f"{work}/ckpt"
    _source(spark, first, src, 2)
    landing.stream_load_landing(_stream(spark, src, rows.schema), f"{work}/ledger", f"{work}/bad", ckpt)
    _forget_last_commit(ckpt)
    _source(spark, second, src, 2)
    landing.stream_load_landing(_stream(spark, src, rows.schema), f"{work}/ledger", f"{work}/bad", ckpt)
    got = landing.loaded_rows(spark, f"{work}/ledger", f"{work}/bad")
    assert got.count() == rows.count()
    assert got.select("source_file", "line_no").distinct().count() == rows.count()
    assert _same(got, judge_rows(rows))


def test_status_upsert_resume_and_replay(spark):
    ledger_rows = ledger_ops.dedupe_ledger(read_table(spark, tables_dir("sf0.001"), "txn_ledger"))
    updates, first, second = _halves(spark, "status_updates")
    work = new_work_dir(spark, "t-status")
    src, ckpt = f"{work}/src", f"{work}/ckpt"
    _source(spark, second, src, 2)
    status.stream_status_upsert(ledger_rows, _stream(spark, src, updates.schema), work, ckpt)
    _forget_last_commit(ckpt)
    _source(spark, first, src, 2)
    status.stream_status_upsert(ledger_rows, _stream(spark, src, updates.schema), work, ckpt)
    got = status.current_ledger(spark, work, ledger_rows.columns)
    expected = ledger_ops.upsert_status_updates(ledger_rows, updates)
    assert _same(got, expected)


def test_continuous_scoring_until_stopped(spark):
    from ledgerlens.operators import anomaly
    from ledgerlens.streaming import scoring

    rows = read_table(spark, tables_dir("sf0.001"), "txn_ledger")
    model = read_table(spark, tables_dir("sf0.001"), "amount_clusters")
    work = new_work_dir(spark, "t-continuous")
    src = f"{work}/src"
    _source(spark, rows, src, 2)
    query = scoring.stream_score_failed_payments(
        _stream(spark, src, rows.schema), model, f"{work}/sink", f"{work}/ckpt", once=False
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark.read.parquet(f"{work}/sink")
    expected = rows.where(F.col("payment_status") == "Failed").select(
        "transaction_id", "timestamp", "amount",
        anomaly.nearest_centroid(F.col("amount"), anomaly.model_centres(model)).alias("centroid_id"),
    )
    assert _same(got.select(*expected.columns), expected)


def test_a_status_batch_updates_the_stored_ledger_in_its_months_only(spark):
    ledger_rows = ledger_ops.dedupe_ledger(read_table(spark, tables_dir("sf0.001"), "txn_ledger"))
    one = ledger_rows.where(F.col("payment_status") == "Pending").orderBy("transaction_id").first()
    later = (one.updated_at or one.timestamp) + dt.timedelta(days=1)
    # Made-up status events of the same time for one stored transaction, one per batch; the greatest event id counts.
    batches = [("evt_2", "Completed"), ("evt_3", "Disputed"), ("evt_1", "Failed")]
    work = new_work_dir(spark, "t-status-one")
    src, ckpt = f"{work}/src", f"{work}/ckpt"
    schema = "event_id string, transaction_id string, payment_status string, updated_at timestamp"
    status.stream_status_upsert(ledger_rows, _stream_of(spark, spark.createDataFrame([], schema), f"{work}/none"), work, f"{work}/ckpt-0")
    before = set(_files(f"{work}/ledger"))
    for (event_id, given), expected in zip(batches, ("Completed", "Disputed", "Disputed")):
        _source(spark, spark.createDataFrame([(event_id, one.transaction_id, given, later)], schema), src, 1)
        status.stream_status_upsert(ledger_rows, _stream(spark, src, spark.read.parquet(src).schema), work, ckpt)
        stored = spark.read.parquet(f"{work}/ledger").where(F.col("transaction_id") == one.transaction_id)
        assert [(r.payment_status, r.updated_at) for r in stored.collect()] == [(expected, later)]
    month = f"txn_month={one.timestamp:%Y-%m}-01"
    assert {f for f in before if month not in f} == {f for f in _files(f"{work}/ledger") if month not in f and "_SUCCESS" not in f} | {f for f in before if "_SUCCESS" in f}
    assert _same(status.current_ledger(spark, work, ledger_rows.columns), ledger_ops.upsert_status_updates(ledger_rows, spark.read.parquet(src)))


def _stream_of(spark, df, folder):
    _source(spark, df, folder, 1)
    return _stream(spark, folder, df.schema)


def _files(folder):
    return [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names]


def _stop_within_write(module, monkeypatch):
    """Make the module's next batch store half of its rows and then stop."""
    write = module.write_batch

    def stop(rows, folder, batch_id):
        write(rows.sample(0.5, seed=1), folder, batch_id)
        raise RuntimeError("stopped within a write")

    monkeypatch.setattr(module, "write_batch", stop)


def test_monthly_metrics_survive_a_stop_within_a_write(spark, monkeypatch):
    rows, first, second = _halves(spark, "txn_ledger")
    work = new_work_dir(spark, "t-monthly-crash")
    src, ckpt = f"{work}/src", f"{work}/ckpt"
    _source(spark, first, src, 2)
    monthly.stream_monthly_metrics(_stream(spark, src, rows.schema), work, ckpt)
    _source(spark, second, src, 2)
    _stop_within_write(monthly, monkeypatch)
    with pytest.raises(Exception, match="stopped within a write"):
        monthly.stream_monthly_metrics(_stream(spark, src, rows.schema), work, ckpt)
    monkeypatch.undo()
    monthly.stream_monthly_metrics(_stream(spark, src, rows.schema), work, ckpt)
    got = monthly.read_monthly_metrics(spark, work)
    expected = revenue.monthly_metrics(rows)
    joined = got.join(expected.withColumnsRenamed({"mrr": "e_mrr", "active_customers": "e_n"}), "month")
    assert got.count() == expected.count() == joined.count()
    assert joined.where((F.abs(F.col("mrr") - F.col("e_mrr")) > 1e-6) | (F.col("active_customers") != F.col("e_n"))).count() == 0


def test_status_upsert_survives_a_stop_within_a_write(spark, monkeypatch):
    ledger_rows = ledger_ops.dedupe_ledger(read_table(spark, tables_dir("sf0.001"), "txn_ledger"))
    updates, first, second = _halves(spark, "status_updates")
    work = new_work_dir(spark, "t-status-crash")
    src, ckpt = f"{work}/src", f"{work}/ckpt"
    _source(spark, first, src, 1)
    status.stream_status_upsert(ledger_rows, _stream(spark, src, updates.schema), work, ckpt)
    _source(spark, second, src, 1)
    write = status.write_ledger

    def stop(rows, folder, replace_months_only):
        write(rows.where("month(timestamp) % 2 = 0"), folder, replace_months_only=replace_months_only)
        raise RuntimeError("stopped within a write")

    monkeypatch.setattr(status, "write_ledger", stop)
    with pytest.raises(Exception, match="stopped within a write"):
        status.stream_status_upsert(ledger_rows, _stream(spark, src, updates.schema), work, ckpt)
    monkeypatch.undo()
    status.stream_status_upsert(ledger_rows, _stream(spark, src, updates.schema), work, ckpt)
    got = status.current_ledger(spark, work, ledger_rows.columns)
    assert _same(got, ledger_ops.upsert_status_updates(ledger_rows, updates))


# Made-up payments, one batch each: (id, customer, amount, days after 1 March, status, category).
PAYMENT_BATCHES = [
    [("REV_A", "C1", 5.0, 0, "Failed", "Revenue"), ("REV_B", "C2", 6.0, 0, "Failed", "Revenue"), ("EXP_C", "C3", -7.0, 0, "Failed", "R&D")],
    [("RETRY_B", "C2", 6.0, 8, "Completed", "Revenue"), ("REV_D", "C4", 1.0, 1, "Failed", "Revenue")],
    [("RETRY_A", "C1", 5.0, 7, "Completed", "Revenue"), ("REV_D", "C9", 2.0, 1, "Failed", "Revenue"), ("REV_E", "C5", 3.0, 90, "Failed", "Revenue")],
    [("RETRY_D", "C4", 1.0, 3, "Failed", "Revenue"), ("REV_B", "C0", 9.0, 4, "Failed", "Revenue"), ("REV_B", "C2", 6.0, 0, "Failed", "Revenue")],
]


def test_lapsed_payments_after_every_batch(spark):
    """The list is right after each batch, a late retry withdraws a payment, and a replayed batch changes nothing."""
    work = new_work_dir(spark, "t-lapsed")
    src, ckpt = f"{work}/src", f"{work}/ckpt"
    lists = []
    for rows in PAYMENT_BATCHES:
        for replay in (False, True):
            if replay:
                _forget_last_commit(ckpt)
            else:
                frame = spark.createDataFrame(rows, "transaction_id string, customer_id string, amount double, day int, payment_status string, category string")
                _source(spark, frame.withColumn("timestamp", F.expr("timestamp '2026-03-01 00:00:00 UTC' + make_dt_interval(day)")).drop("day"), src, 1)
            lapsed.stream_lapsed_payments(_stream(spark, src, spark.read.parquet(src).schema), work, ckpt, "2026-05-01")
            lists.append({(r.transaction_id, r.customer_id, r.amount) for r in lapsed.read_lapsed_payments(spark, work).collect()})
    a, b, d = ("REV_A", "C1", 5.0), ("REV_B", "C2", 6.0), ("REV_D", "C4", 1.0)
    expected = [{a, b}, {a, b, d}, {b, d}, {b, d}]
    assert lists == [found for found in expected for _ in range(2)]


# Made-up feed: (event id, day), three files in this order; events are remembered for ten days.
FEED = [
    [("a", 1), ("b", 5), ("a", 1), ("c", 12), ("a", 1), ("d", 2)],
    [("b", 5), ("a", 1), ("e", 3), ("f", 13), ("c", 12), ("g", 3)],
    [("h", 40), ("f", 13), ("i", 30), ("i", 30), ("j", 29), ("h", 40)],
]


@pytest.mark.parametrize("files_per_batch, chunk_rows", [(1, 2), (3, 100)])
def test_events_pass_once_and_are_forgotten_after_the_delay(spark, monkeypatch, files_per_batch, chunk_rows):
    monkeypatch.setattr(once, "CHUNK_ROWS", chunk_rows)
    work = new_work_dir(spark, "t-once")
    src, ckpt = f"{work}/src", f"{work}/ckpt"
    schema = "event_id string, transaction_id string, payment_status string, updated_at timestamp"
    for n, rows in enumerate(FEED):
        days = [(event, "REV_1", None, dt.datetime(2026, 1, 1) + dt.timedelta(days=day)) for event, day in rows]
        spark.createDataFrame(days, schema).coalesce(1).write.mode("append").parquet(src)
        for name in _files(src):  # file times have a resolution too coarse for a test
            if os.path.getmtime(name) > 2_000:
                os.utime(name, (1_000 + n, 1_000 + n))
        if (n + 1) % files_per_batch == 0:
            for replay in (False, True):
                if replay:
                    _forget_last_commit(ckpt)
                stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(src)
                once.stream_pass_once(stream, work, ckpt, delay_days=10)
    latest, expected = 0, {}
    for event, day in itertools.chain(*FEED):
        expected.setdefault(event, day < latest - 10)
        latest = max(latest, day)
    got = once.passed_events(spark, work)
    on_time = [r.event_id for r in got.where("NOT late").collect()]
    assert sorted(on_time) == sorted(e for e, late in expected.items() if not late)
    assert {r.event_id for r in got.collect()} == set(expected)
    seen = {r.event_id: r["count"] for r in got.groupBy("event_id").count().collect()}
    assert all(seen[e] <= sum(e == event for event, _ in itertools.chain(*FEED)) for e in seen)
    last = max(int(v.removeprefix("version-")) for v in os.listdir(f"{work}/recent"))
    assert {r.event_id for r in spark.read.parquet(f"{work}/recent/version-{last}").collect()} == {"h", "i"}


def test_lapsed_payments_store_one_fact_for_each_payment_of_a_batch(spark):
    work = new_work_dir(spark, "t-lapsed-facts")
    tx = read_table(spark, tables_dir("sf0.001"), "txn_ledger").where("payment_status = 'Failed' AND category = 'Revenue'")
    _source(spark, tx.unionAll(tx), f"{work}/src", 1)
    lapsed.stream_lapsed_payments(_stream(spark, f"{work}/src", tx.schema), work, f"{work}/ckpt", "2026-07-01")
    assert spark.read.parquet(f"{work}/facts").where("payment IS NOT NULL").count() == tx.where(
        "NOT startswith(transaction_id, 'RETRY_')").select("transaction_id").distinct().count() > 0
