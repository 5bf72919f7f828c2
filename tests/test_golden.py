"""Hand-computed results on a small ledger built in the test, including odd rows."""

import datetime as dt

import pytest

from ledgerlens.operators import anomaly, customers, retention, revenue
from ledgerlens.schema import LEDGER_SCHEMA

UTC = dt.timezone.utc

# Thirteen made-up transactions over three months, written for this test.
GOLDEN = [
    ("REV_000000000001", "2023-01-05 10:00:00", "CUST_000001", 50.00, "Subscription", "Pro", "Revenue", "US", "Completed", "SMB"),
    ("REV_000000000002", "2023-01-05 12:00:00", "CUST_000003", 0.00, "Subscription", "Free", "Revenue", "US", "Completed", "B2C"),
    ("EXP_000000000003", "2023-01-20 09:00:00", "CUST_000001", -90.00, "Downgrade", "Pro", "Marketing Cost", "US", "Completed", "SMB"),
    ("REV_000000000004", "2023-01-31 20:00:00", "CUST_000002", 240.00, "Subscription", "Enterprise", "Revenue", "EU", "Completed", "Enterprise"),
    ("REV_000000000005", "2023-02-01 08:00:00", "CUST_000002", 240.00, "Subscription", "Enterprise", "Revenue", "EU", "Failed", "Enterprise"),
    ("RETRY_000000000005", "2023-02-03 08:00:00", "CUST_000002", 240.00, "Subscription", "Enterprise", "Revenue", "EU", "Completed", "Enterprise"),
    ("REV_000000000007", "2023-02-10 11:00:00", "CUST_000004", 20.00, "Subscription", "Basic", "Revenue", None, "Completed", None),
    ("REV_000000000008", "2023-02-11 11:00:00", "CUST_000001", -25.00, "Refund", "Pro", "Revenue", "US", "Completed", "SMB"),
    ("REV_000000000009", "2023-02-12 11:00:00", "CUST_000002", 30.00, "Upgrade", "Enterprise", "Revenue", "EU", "Completed", "Enterprise"),
    ("REV_00000000000A", "2023-02-13 11:00:00", "CUST_000001", -15.00, "Downgrade", "Pro", "Revenue", "US", "Completed", "SMB"),
    ("EXP_00000000000B", "2023-02-14 11:00:00", "CUST_000001", -98.00, "Downgrade", "Pro", "Infrastructure Cost", "US", "Completed", "SMB"),
    ("REV_00000000000C", "2023-12-31 15:00:00", "CUST_000004", 40.00, "Add-on", "Basic", "Revenue", None, "Pending", None),
    ("REV_00000000000D", "2024-01-07 10:00:00", "CUST_000001", 60.00, "Subscription", "Pro", "Revenue", "US", "Completed", "SMB"),
]

JAN, FEB, DEC, JAN24 = dt.date(2023, 1, 1), dt.date(2023, 2, 1), dt.date(2023, 12, 1), dt.date(2024, 1, 1)


def _rows(raw):
    out = []
    for r in raw:
        ts = dt.datetime.fromisoformat(r[1]).replace(tzinfo=UTC)
        out.append((r[0], ts, *r[2:], None, None, None, None))
    return out


@pytest.fixture(scope="module")
def tx(spark):
    return spark.createDataFrame(_rows(GOLDEN), LEDGER_SCHEMA)


def _by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_mrr_bases(tx):
    for basis, expected in (("all", [290, 500, 60]), ("revenue", [290, 500, 60]), ("completed", [290, 260, 60])):
        got = _by(revenue.mrr(tx, basis), "month")
        assert sorted(got) == [JAN, FEB, JAN24]
        assert [got[m].mrr for m in (JAN, FEB, JAN24)] == pytest.approx(expected)


def test_monthly_metrics_and_arpu(tx):
    got = _by(revenue.monthly_metrics(tx), "month")
    assert [got[m].active_customers for m in (JAN, FEB, JAN24)] == [3, 2, 1]
    arpu = _by(revenue.arpu(tx), "month")
    assert [arpu[m].arpu for m in (JAN, FEB, JAN24)] == pytest.approx([290 / 3, 250, 60])
    paying = _by(revenue.arpu(tx, exclude_free=True), "month")
    assert paying[JAN].arpu == pytest.approx(145)


def test_revenue_trend_leaves_out_last_day(tx):
    got = _by(revenue.revenue_trend(tx, "2023-01-01 00:00:00", "2023-12-31 00:00:00"), "month")
    assert {m: r.revenue for m, r in got.items()} == pytest.approx({JAN: 290, FEB: 490})


def test_recognized_revenue(tx):
    got = {k: r.recognized_revenue for k, r in _by(revenue.recognized_revenue(tx), "recognition_month", "subscription_plan").items()}
    assert got == pytest.approx({
        (JAN, "Enterprise"): 240, (JAN, "Free"): 0, (JAN, "Pro"): 50,
        (FEB, "Basic"): 20, (FEB, "Enterprise"): 480, (FEB, "Pro"): -25,
        (DEC, "Basic"): 0, (JAN24, "Pro"): 60,
    })


def test_deferred_revenue_and_schedule(tx):
    got = _by(revenue.deferred_revenue(tx), "collection_month")
    assert [got[m].deferred_revenue for m in (JAN, FEB, JAN24)] == pytest.approx([220, 220, 0])
    assert [got[m].current_recognized_revenue for m in (JAN, FEB, JAN24)] == pytest.approx([70, 40, 60])
    schedule = revenue.recognition_schedule(tx).where("transaction_id = 'REV_000000000004'").collect()
    assert len(schedule) == 12 and {r.recognized_amount for r in schedule} == {20.0}
    assert max(r.recognition_month for r in schedule) == dt.date(2023, 12, 1)


def test_gross_margin_and_quick_ratio(tx):
    gm = revenue.gross_margin(tx).collect()
    assert len(gm) == 1 and gm[0].month == FEB
    assert (gm[0].total_revenue, gm[0].total_cogs, gm[0].gross_profit, gm[0].gross_margin_pct) == pytest.approx((490, 98, 392, 80.0))
    qr = revenue.quick_ratio(tx).collect()
    assert len(qr) == 1 and qr[0].month == FEB
    assert (qr[0].new_revenue, qr[0].expansion_revenue, qr[0].churn_revenue, qr[0].contraction_revenue, qr[0].quick_ratio) == pytest.approx((500, 30, 25, 15, 13.25))
    filled = _by(revenue.quick_ratio(tx, fill_missing=True), "month")
    assert sorted(filled) == [JAN, FEB, DEC, JAN24]
    assert filled[JAN].quick_ratio is None and filled[JAN].new_revenue == pytest.approx(290)


def test_customer_segments(tx):
    got = {k: r.total_revenue for k, r in _by(customers.customer_segments(tx), "customer_type", "region").items()}
    assert got == pytest.approx({("Enterprise", "EU"): 750, ("SMB", "US"): 110, (None, None): 60, ("B2C", "US"): 0})
    ordered = [r.total_revenue for r in customers.customer_segments(tx).collect()]
    assert ordered == sorted(ordered, reverse=True)


def test_cohorts(tx):
    daily = sorted(tuple(r) for r in retention.cohort_retention(tx).collect())
    assert daily == sorted([
        ("2023-01", 0, 2, 2, 100.0), ("2023-01", 12, 1, 2, 50.0),
        ("2023-01", 0, 1, 1, 100.0), ("2023-01", 1, 1, 1, 100.0), ("2023-02", 0, 1, 1, 100.0),
    ])
    monthly = sorted(tuple(r) for r in retention.monthly_cohort_retention(tx).collect())
    assert monthly == [(JAN, 0, 3, 3, 100.0), (JAN, 1, 1, 3, 33.33), (JAN, 12, 1, 3, 33.33), (FEB, 0, 1, 1, 100.0)]


def test_retention_and_churn(tx):
    current = _by(retention.monthly_retention(tx), "month")
    assert [current[m].retention_rate for m in (JAN, FEB, JAN24)] == [0.0, 50.0, 0.0]
    prior = _by(retention.monthly_retention(tx, base="prior"), "month")
    assert [prior[m].retention_rate for m in (JAN, FEB, JAN24)] == [None, 33.33, None]
    churn = retention.churn_rate(tx).collect()
    assert [(r.month, r.churned_customers, r.churn_rate_pct) for r in churn] == [(FEB, 1, 33.33)]
    lost = retention.churn_rate(tx, method="lost").collect()
    assert [(r.month, r.churned_customers, r.churn_rate_pct) for r in lost] == [(FEB, 2, 66.67)]


def test_net_revenue_retention(tx):
    survivors = retention.net_revenue_retention(tx).collect()
    assert [(r.cohort_month, r.cohort_initial_revenue, r.cohort_current_revenue, r.net_revenue_retention) for r in survivors] == [(JAN, 50.0, 60.0, 120.0)]
    full = retention.net_revenue_retention(tx, base="all").collect()
    assert [(r.cohort_month, r.cohort_initial_revenue, r.net_revenue_retention) for r in full] == [(JAN, 290.0, 20.69)]


def test_cac_and_clv(tx):
    cac = customers.cac(tx).collect()
    assert [(r.month, r.marketing_expense, r.new_customer_count, r.cac) for r in cac] == [(JAN, 90.0, 3, 30.0)]
    clv = {r.customer_type: r.estimated_ltv for r in customers.clv(tx).collect()}
    assert clv == pytest.approx({"SMB": 110 * 367 / 30, "Enterprise": 300.0})


def test_anomaly_join_repeats_and_by_id(spark, tx):
    model = spark.createDataFrame([(1, 240.0), (2, 1000.0)], "centroid_id bigint, centre double")
    assert anomaly.payment_anomalies(tx, model).count() == 3
    by_id = anomaly.payment_anomalies(tx, model, match="id").collect()
    assert [r.transaction_id for r in by_id] == ["REV_000000000005"]


def test_odd_rows_repeat_and_variant_labels(spark):
    # Made-up odd rows: an exact repeat, a variant type label, a null type and a padded customer id.
    odd = GOLDEN[:1] + GOLDEN[:1] + [
        ("REV_0000000000E1", "2023-01-09 10:00:00", "CUST_000009", 70.0, "subscription", "Pro", "Revenue", "US", "Completed", "SMB"),
        ("REV_0000000000E2", "2023-01-09 11:00:00", "CUST_000009", 80.0, None, "Pro", "Revenue", "US", "Completed", "SMB"),
        ("REV_0000000000E3", "2023-01-09 12:00:00", "CUST_000001 ", 5.0, "Subscription", "Pro", "Revenue", "US", "Completed", "SMB"),
    ]
    tx = spark.createDataFrame(_rows(odd), LEDGER_SCHEMA)
    got = revenue.monthly_metrics(tx).collect()
    assert [(r.month, r.mrr, r.active_customers) for r in got] == [(JAN, 105.0, 2)]


def test_cohort_churn_curve(tx):
    got = sorted(tuple(r) for r in retention.cohort_churn_curve(tx).collect())
    assert got == [(JAN, 0, 3, 3, 100.0), (JAN, 1, 1, 3, 33.33), (FEB, 0, 1, 1, 100.0)]


def test_cohort_ltv_curve(tx):
    got = sorted(tuple(r) for r in retention.cohort_ltv_curve(tx).collect())
    expected = [
        (JAN, 0, 3, 290.0, 290 / 3), (JAN, 1, 3, 760.0, 760 / 3), (JAN, 12, 3, 820.0, 820 / 3),
        (FEB, 0, 1, 20.0, 20.0), (FEB, 10, 1, 60.0, 60.0),
    ]
    assert [r[:3] for r in got] == [e[:3] for e in expected]
    assert [r[3:] for r in got] == [pytest.approx(e[3:]) for e in expected]
