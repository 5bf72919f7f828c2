"""Session construction and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "ledgerlens",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
    input_bytes: int | None = None,
) -> SparkSession:
    """Return a session configured the way the operators expect.

    Adaptive execution is on so that shuffle partitions coalesce and skewed
    joins split at run time; the session time zone is UTC, although every
    operator derives UTC calendar fields without relying on it.  On a cluster
    pass ``master=None`` and let ``spark-submit`` decide.

    ``input_bytes`` (the size of the ledger to read) sizes the shuffles for
    it: adaptive execution starts from one partition per 128 MB of input and
    coalesces what the aggregates leave, and scans split files into 256 MB
    partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if input_bytes:
        conf.update(sizing_for(input_bytes))
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def sizing_for(input_bytes: int, partition_bytes: int = 128 << 20, split_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle and scan settings for reading ``input_bytes`` of ledger.

    Adaptive execution starts from one shuffle partition per
    ``partition_bytes`` of input (at least 200) and coalesces what the
    map-side aggregates leave; scans read ``split_bytes`` per task.
    """
    initial = max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(initial),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
    }


def shared_root(spark: SparkSession) -> str:
    """Folder for intermediate tables, stream checkpoints and job outputs.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that folder
    is used as it is.  Only a local session without the setting gets a new
    private temporary folder, which is then also made the checkpoint folder
    so that ``DataFrame.checkpoint()`` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="ledgerlens-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """Return a fresh, not yet existing folder path under :func:`shared_root`."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable by pointing it at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(shared_root(spark), "rdd-checkpoints"))
