"""Versions of customers whose labels change, on a small made-up ledger."""

from frames import tables_dir
from pyspark.sql import functions as F

from ledgerlens.operators import history
from ledgerlens.sources.tables import read_table

ROWS = [
    ("C1", "2025-01-05", None, "EU", 1.0), ("C1", "2025-01-20", "SMB", None, 2.0), ("C1", "2025-03-01", None, None, 3.0),
    ("C1", "2025-03-01", None, None, 3.0), ("C1", "2025-04-01", "SMB", "US", 4.0), ("C1", "2025-04-01", None, "EU", 5.0),
    ("C1", "2025-06-01", "B2C", "EU", 6.0), ("C2", "2025-02-01", None, None, 7.0),
]


def test_versions_last_until_a_label_changes(spark):
    tx = spark.createDataFrame(ROWS, "customer_id string, day string, customer_type string, region string, amount double")
    moments = history.customer_moments(tx.withColumn("timestamp", F.expr("to_timestamp(day || ' 00:00:00 UTC')")))
    versions = history.customer_versions(moments).withColumns({c: F.date_format(c, "yyyy-MM-dd") for c in ("valid_from", "valid_to")})
    assert sorted(map(tuple, versions.collect())) == [
        ("C1", 1, None, "EU", "2025-01-05", "2025-01-20", 1, 1.0),
        ("C1", 2, "SMB", "EU", "2025-01-20", "2025-04-01", 3, 8.0),
        ("C1", 3, "SMB", "US", "2025-04-01", "2025-06-01", 2, 9.0),
        ("C1", 4, "B2C", "EU", "2025-06-01", None, 1, 6.0),
        ("C2", 1, None, None, "2025-02-01", None, 1, 7.0),
    ]


def test_customer_moments_are_worked_out_once(spark):
    tx = read_table(spark, tables_dir("sf0.001"), "txn_ledger")
    assert not set(history.customer_moments(tx).inputFiles()) & set(tx.inputFiles())
