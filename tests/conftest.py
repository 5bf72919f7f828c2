import os
import sys
import tempfile

import duckdb
import pytest

sys.path.insert(0, os.path.dirname(__file__))

from frames import tables_dir

TABLES = ("txn_ledger", "txn_landing", "status_updates", "acquisition_costs",
          "lifetime_values", "amount_clusters")


@pytest.fixture(scope="session")
def spark():
    from ledgerlens.session import build_session

    scratch = tempfile.mkdtemp(prefix="ledgerlens-test-")
    session = build_session(
        master="local[4]",
        app_name="ledgerlens-tests",
        shuffle_partitions=4,
        extra={"spark.checkpoint.dir": scratch, "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck_sf001():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir("sf0.01"), f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()
