"""Stream state kept as one small table per micro-batch.

A batch writes its own folder and touches no other.  A batch that stopped half-way
is replayed under the same id and writes that folder anew, so every batch counts
exactly once, and what a batch writes depends on the batch alone.  Readers combine
the folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Store what a batch adds to the state; a replay replaces it."""
    rows.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows of all batches so far; empty before the first one."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).drop("batch")


def _newest(spark: SparkSession, folder: str, before: int | None) -> str | None:
    """Path of the newest complete version, or of the newest one from a batch earlier than ``before``."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path(folder)):
        return None
    names = [status.getPath().getName() for status in files.listStatus(path(folder))]
    batches = sorted((int(name.removeprefix("version-")) for name in names if name.startswith("version-")), reverse=True)
    for batch_id in batches:
        version = f"{folder}/version-{batch_id}"
        if (before is None or batch_id < before) and files.exists(path(f"{version}/_SUCCESS")):
            return version
    return None


def write_version(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Store the whole table as it is after a batch; a replay replaces this version, earlier ones stay."""
    rows.write.mode("overwrite").parquet(f"{folder}/version-{batch_id}")


def read_version(spark: SparkSession, folder: str, schema: str, before: int | None = None) -> DataFrame:
    """The table after the last batch, or after the last one earlier than ``before``; empty if there is none."""
    version = _newest(spark, folder, before)
    return spark.read.schema(schema).parquet(version) if version else spark.createDataFrame([], schema)
