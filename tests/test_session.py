"""Session sizing and shared folders."""

from ledgerlens.session import new_work_dir, shared_root, sizing_for


def test_sizing_scales_with_input():
    small = sizing_for(10 << 20)
    assert small["spark.sql.shuffle.partitions"] == "200"
    large = sizing_for(100 << 40)
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20)
    assert large["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == large["spark.sql.shuffle.partitions"]
    assert large["spark.sql.files.maxPartitionBytes"] == str(256 << 20)


def test_work_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
