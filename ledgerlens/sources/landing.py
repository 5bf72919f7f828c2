"""Parsing raw CSV rows into typed ledger rows, and judging them.

Raw rows carry every field as text (``txn_landing`` layout: ``source_file,
line_no`` and the ten source columns).  Parsing is strict and done with
built-in expressions, so it runs in generated code on the executors:

* text fields are kept as they are, except that an empty field is null;
* ``timestamp`` is UTC in the form ``yyyy-MM-dd HH:mm:ss`` or
  ``yyyy-MM-ddTHH:mm:ss``, optionally with up to six fractional digits and a
  trailing ``Z``; anything else (day-first dates, ``N/A``) is unparseable;
* ``amount`` is a plain decimal number after trimming surrounding spaces:
  an optional minus sign, digits, and optionally a point and digits.
  Thousands separators, currency signs, ``NaN`` and junk are unparseable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.schema import LOAD_REQUIRED, SOURCE_COLUMNS

# Accepted timestamp text: date, space or T, clock, optional fraction, optional Z.
TIMESTAMP_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-5][0-9])(\.[0-9]{1,6})?Z?\z"
)
# Accepted amount text after trimming spaces.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

JUDGED_COLUMNS = ("source_file", "line_no") + SOURCE_COLUMNS + ("accepted", "reasons")


def _text(name: str) -> Column:
    return F.nullif(F.col(name), F.lit(""))


def parse_timestamp(text: Column) -> Column:
    """UTC timestamp from strict ISO-like text; null when the text does not parse."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, TIMESTAMP_PATTERN, i)

    seconds = F.concat(part(6), part(7))
    parsed = F.try_make_timestamp(
        part(1).cast("int"),
        part(2).cast("int"),
        part(3).cast("int"),
        part(4).cast("int"),
        part(5).cast("int"),
        seconds.cast("decimal(8,6)"),
        F.lit("UTC"),
    )
    return F.when(text.rlike(TIMESTAMP_PATTERN), parsed)


def parse_amount(text: Column) -> Column:
    """Double from plain decimal text (surrounding spaces allowed); null otherwise."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(AMOUNT_PATTERN), trimmed.cast("double"))


def judge_rows(raw: DataFrame, keep_text: bool = False, required=LOAD_REQUIRED) -> DataFrame:
    """Parse raw rows and mark each accepted or not, with the reasons.

    A row is rejected when a ``required`` column (by default its transaction
    id, timestamp, customer id or amount) is missing or unparseable; ``reasons``
    names those columns in that order and is empty for accepted rows.  Every input row gives one output
    row; repeated ids are all accepted.  ``keep_text`` adds the original ten
    text fields as a struct column ``original``, for quarantining.
    """
    texts = {c: _text(c) for c in SOURCE_COLUMNS}
    parsed = dict(texts)
    parsed["timestamp"] = parse_timestamp(texts["timestamp"])
    parsed["amount"] = parse_amount(texts["amount"])
    failing = F.filter(
        F.array(*[F.when(parsed[c].isNull(), F.lit(c)) for c in required]),
        lambda x: x.isNotNull(),
    )
    return raw.select(
        "source_file",
        F.col("line_no").cast("bigint").alias("line_no"),
        *[parsed[c].alias(c) for c in SOURCE_COLUMNS],
        (F.size(failing) == 0).alias("accepted"),
        failing.alias("reasons"),
        *([F.struct(*SOURCE_COLUMNS).alias("original")] if keep_text else []),
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB): every landing row parsed and judged.

JUDGED_LANDING_ROWS_SQL = """
WITH r AS (
  SELECT source_file, line_no,
         NULLIF(transaction_id, '') AS transaction_id, NULLIF("timestamp", '') AS ts_text,
         NULLIF(customer_id, '') AS customer_id, NULLIF(amount, '') AS amount_text,
         NULLIF(transaction_type, '') AS transaction_type,
         NULLIF(subscription_plan, '') AS subscription_plan, NULLIF(category, '') AS category,
         NULLIF(region, '') AS region, NULLIF(payment_status, '') AS payment_status,
         NULLIF(customer_type, '') AS customer_type
  FROM txn_landing
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(ts_text,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-5][0-9](\\.[0-9]{1,6})?Z?')
         THEN TRY_CAST(replace(replace(ts_text, 'T', ' '), 'Z', '') || '+00' AS TIMESTAMPTZ) END AS ts,
    CASE WHEN regexp_full_match(trim(amount_text), '-?[0-9]+(\\.[0-9]+)?')
         THEN CAST(trim(amount_text) AS DOUBLE) END AS amt
  FROM r
), j AS (
  SELECT *, list_filter([
      CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
      CASE WHEN ts IS NULL THEN 'timestamp' END,
      CASE WHEN customer_id IS NULL THEN 'customer_id' END,
      CASE WHEN amt IS NULL THEN 'amount' END], lambda x: x IS NOT NULL) AS reasons
  FROM p
)
SELECT source_file, line_no, transaction_id, ts AS "timestamp", customer_id, amt AS amount,
       transaction_type, subscription_plan, category, region, payment_status, customer_type,
       len(reasons) = 0 AS accepted, reasons
FROM j
"""
