"""Headed CSV files: the staging format the loader reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import utc_text
from ledgerlens.schema import SOURCE_COLUMNS

# CSV dialect shared by writer and reader: RFC 4180 quoting (a quote inside a
# quoted field is doubled), no trimming, empty field for null.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "multiLine": "true",
}


def plain_decimal(x: Column) -> Column:
    """Text of a double as a plain decimal number that reads back as the same double.

    Spark writes very large and very small doubles in scientific notation;
    those are rendered through a wide decimal and trailing zeros dropped.
    """
    text = x.cast("string")
    small = F.regexp_replace(x.cast("decimal(38,30)").cast("string"), r"\.?0+$", "")
    large = F.regexp_replace(x.cast("decimal(38,10)").cast("string"), r"\.?0+$", "")
    widened = F.when(F.abs(x) < 1, small).otherwise(large)
    return F.when(text.contains("E"), widened).otherwise(text)


def export_ledger_csv(tx: DataFrame, path: str) -> None:
    """Write the ten source columns as headed CSV files in ascending timestamp order.

    A global sort range-partitions the rows by time, and part files are
    numbered in range order, so reading the files in name order gives rows in
    time order.  Timestamps are written as UTC ``yyyy-MM-dd HH:mm:ss`` (any
    fraction of a second dropped) and amounts as plain decimals.  Text keeps
    its spaces and is quoted when it holds a comma, quote or line break; a
    null is an empty field, which is also how an empty text reads back.
    """
    rendered = {"timestamp": utc_text("timestamp", fraction=False), "amount": plain_decimal(F.col("amount"))}
    out = tx.orderBy("timestamp").select(*[rendered.get(c, F.col(c)).alias(c) for c in SOURCE_COLUMNS])
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV exports in the raw-row layout: every field as text, plus its file.

    The result has the columns of the raw landing rows, so it feeds the
    loaders in :mod:`ledgerlens.sources.store` directly; ``line_no`` is null
    because a distributed CSV read does not number lines.  A missing path is
    an error.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS])
    df = spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
    return df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        *SOURCE_COLUMNS,
    )
