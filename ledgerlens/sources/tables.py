"""Access to tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of a stored table in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table; columns the query does not use are pruned at the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_glob(tables_dir: str, name: str) -> str:
    """Glob that matches a stored table whether it is one Parquet file or a folder of part files.

    A file stream source needs a folder or a glob; a one-character class
    turns the plain path into a glob without matching anything else.
    """
    stem = f"{name}.parquet"
    return f"{tables_dir.rstrip('/')}/{stem[:-2]}[{stem[-2]}]{stem[-1]}"


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a stored table as a stream of its files, with the schema of the stored data."""
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_glob(tables_dir, name))
