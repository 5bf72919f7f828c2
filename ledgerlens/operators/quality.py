"""Data-quality rules and profiles.

Every rule is a row predicate; a check counts the rows that break it.  All
counting rules of a report are evaluated in one aggregate over one scan and
turned into ``rule, column, violations`` rows afterwards, so adding a rule
adds a column to the aggregate, not a pass over the data.  Only the id
uniqueness check needs a shuffle (an exact distinct count).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import month_of, percent, utc_date, utc_text
from ledgerlens.functions.dates import MICROS_PER_SECOND, epoch_micros
from ledgerlens.functions.predicates import is_revenue, sql_name, sql_string
from ledgerlens.schema import (
    CATEGORIES,
    CUSTOMER_TYPES,
    EXPENSE_CATEGORIES,
    LOAD_REQUIRED,
    PAYMENT_STATUSES,
    REGIONS,
    SALE_TYPES,
    STRICT_REQUIRED,
    SUBSCRIPTION_PLANS,
    TRANSACTION_TYPES,
)

# Full-match patterns for ids: a known prefix plus 12 upper-case hex digits,
# and CUST_ plus at least six ASCII digits.
TRANSACTION_ID_PATTERN = r"^(?:REV_|EXP_|RETRY_)[0-9A-F]{12}\z"
CUSTOMER_ID_PATTERN = r"^CUST_[0-9]{6,}\z"

# Documented value list of each categorical column.
DOMAINS = {
    "transaction_type": TRANSACTION_TYPES,
    "category": CATEGORIES,
    "payment_status": PAYMENT_STATUSES,
    "region": REGIONS,
    "customer_type": CUSTOMER_TYPES,
    "subscription_plan": SUBSCRIPTION_PLANS,
}

# Default reference time for the timeliness rule and the allowed recording delay.
DEFAULT_AS_OF = "2026-07-01 00:00:00"
RECORDING_DELAY_SECONDS = 86_400

# A rule is (rule name, column name, SQL predicate true for a violating row).
Rule = tuple[str, str, str]
REPORT_SCHEMA = "rule string, column string, violations bigint"


def _in_list(values) -> str:
    return "(" + ", ".join(sql_string(v) for v in values) + ")"


def _count_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Evaluate counting rules in one aggregate and return one row per rule."""
    counts = df.agg(
        *[F.expr(f"count_if(coalesce({cond}, false))").alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)]
    )
    entries = ", ".join(f"{sql_string(rule)}, {sql_string(col)}, r{i}" for i, (rule, col, _) in enumerate(rules))
    return counts.select(F.expr(f"stack({len(rules)}, {entries}) AS (rule, column, violations)"))


def completeness_rules(columns=STRICT_REQUIRED) -> list[Rule]:
    """A required column is null."""
    return [("completeness", c, f"{sql_name(c)} IS NULL") for c in columns]


def domain_rules(domains=None) -> list[Rule]:
    """A categorical value is present but not in its documented list."""
    domains = DOMAINS if domains is None else domains
    return [
        ("domain", c, f"{sql_name(c)} IS NOT NULL AND {sql_name(c)} NOT IN {_in_list(values)}")
        for c, values in domains.items()
    ]


def format_rules() -> list[Rule]:
    """Id and customer patterns, zero amounts and amounts with more than two decimals."""
    return [
        ("format", "transaction_id",
         f"transaction_id IS NOT NULL AND NOT transaction_id RLIKE {sql_string(TRANSACTION_ID_PATTERN)}"),
        ("format", "customer_id",
         f"customer_id IS NOT NULL AND NOT customer_id RLIKE {sql_string(CUSTOMER_ID_PATTERN)}"),
        ("format", "amount_zero", "amount = 0"),
        # A double whose shortest decimal form has at most two decimals is
        # unchanged by rounding to two places.
        ("format", "amount_decimals", "amount <> round(amount, 2)"),
    ]


def consistency_rules() -> list[Rule]:
    """Plan on subscriptions, id prefix against category, amount sign against the flow."""
    expense = f"category IN {_in_list(EXPENSE_CATEGORIES)}"
    return [
        (
            "consistency",
            "subscription_plan",
            "transaction_type = 'Subscription'"
            f" AND NOT coalesce(subscription_plan IN {_in_list(SUBSCRIPTION_PLANS)}, false)",
        ),
        (
            "consistency",
            "transaction_id",
            "((startswith(transaction_id, 'REV_') OR startswith(transaction_id, 'RETRY_'))"
            f" AND coalesce({expense}, false))"
            " OR (startswith(transaction_id, 'EXP_') AND coalesce(category = 'Revenue', false))",
        ),
        (
            "consistency",
            "amount",
            f"(amount > 0 AND (coalesce({expense}, false)"
            " OR coalesce(transaction_type IN ('Refund', 'Downgrade'), false)))"
            f" OR (amount < 0 AND coalesce(transaction_type IN {_in_list(SALE_TYPES)}, false)"
            " AND coalesce(category = 'Revenue', false))",
        ),
    ]


def timeliness_rules(as_of=DEFAULT_AS_OF, max_delay_seconds: int = RECORDING_DELAY_SECONDS) -> list[Rule]:
    """A timestamp after ``as_of``, or a row recorded more than the allowed delay after its event."""
    return [
        ("timeliness", "timestamp", f"`timestamp` > timestamp_micros({epoch_micros(as_of)})"),
        (
            "timeliness",
            "created_at",
            f"unix_micros(created_at) - unix_micros(`timestamp`) > {max_delay_seconds * MICROS_PER_SECOND}",
        ),
    ]


def check_completeness(df: DataFrame, columns=STRICT_REQUIRED) -> DataFrame:
    """Rows with a null in each required column (strict schema by default)."""
    return _count_rules(df, completeness_rules(columns))


def check_unique_ids(df: DataFrame) -> DataFrame:
    """Surplus rows per repeated transaction id: non-null ids minus distinct ids."""
    counts = df.agg(
        (F.count("transaction_id") - F.count_distinct("transaction_id")).alias("violations")
    )
    return counts.select(
        F.lit("unique_id").alias("rule"), F.lit("transaction_id").alias("column"), "violations"
    )


def check_domains(df: DataFrame) -> DataFrame:
    """Rows whose categorical value is present but not in its documented list."""
    return _count_rules(df, domain_rules())


def check_formats(df: DataFrame) -> DataFrame:
    """Id and customer patterns, zero amounts and amounts with more than two decimals."""
    return _count_rules(df, format_rules())


def check_consistency(df: DataFrame) -> DataFrame:
    """Plan on subscriptions, id prefix against category, and amount sign against the flow."""
    return _count_rules(df, consistency_rules())


def check_timeliness(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Future timestamps and rows recorded more than 24 hours after the event."""
    return _count_rules(df, timeliness_rules(as_of))


def quality_report(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All ledger rules in one report: one aggregate for the counting rules plus the id check."""
    rules = (
        completeness_rules()
        + domain_rules()
        + format_rules()
        + consistency_rules()
        + timeliness_rules(as_of)
    )
    return _count_rules(df, rules).unionByName(check_unique_ids(df))


def recording_delay_profile(tx: DataFrame, accuracy: int = 10_000,
                            max_delay_seconds: int = RECORDING_DELAY_SECONDS) -> DataFrame:
    """Per event month: how long rows took to be recorded, against the 24-hour target.

    The delay is ``created_at - timestamp`` in seconds over rows with both
    times.  The median and 95th percentile come from a mergeable quantile
    sketch (rank error at most rows / ``accuracy``), so a busy month costs
    no more memory than a quiet one; ``late_share_pct`` (recorded more than
    24 hours after the event) and ``early_rows`` (recorded before it) are
    exact.
    """
    delay = (F.unix_micros("created_at") - F.unix_micros("timestamp")) / float(MICROS_PER_SECOND)
    rows = tx.where(F.col("created_at").isNotNull() & F.col("timestamp").isNotNull()).select(
        month_of("timestamp").alias("month"), delay.alias("delay")
    )
    per_month = rows.groupBy("month").agg(
        F.count("*").alias("rows"),
        F.percentile_approx("delay", [0.5, 0.95], accuracy).alias("q"),
        F.count_if(F.col("delay") > max_delay_seconds).alias("late"),
        F.count_if(F.col("delay") < 0).alias("early_rows"),
    )
    return per_month.select(
        "month",
        "rows",
        F.col("q")[0].alias("median_delay_seconds"),
        F.col("q")[1].alias("p95_delay_seconds"),
        percent(F.col("late"), F.col("rows")).alias("late_share_pct"),
        "early_rows",
    )


def fiscal_period_mismatches(tx: DataFrame) -> DataFrame:
    """Per event month: stored quarter labels that are missing or disagree with the UTC quarter.

    The expected label is ``Q<quarter> <year>`` of the timestamp.
    ``other_spelling_same_quarter`` counts labels written ``FY<year>-Q<quarter>``
    for the right quarter; ``mismatched`` counts every present label that is
    not the expected text (those included).
    """
    day = utc_date("timestamp")
    expected = F.format_string("Q%d %04d", F.quarter(day), F.year(day))
    other_spelling = F.format_string("FY%04d-Q%d", F.year(day), F.quarter(day))
    label = F.col("fiscal_period")
    return tx.groupBy(month_of("timestamp").alias("month")).agg(
        F.count("*").alias("rows"),
        F.count_if(label.isNull()).alias("missing_fiscal_period"),
        F.count_if(label.isNotNull() & (label != expected)).alias("mismatched"),
        F.count_if(label == other_spelling).alias("other_spelling_same_quarter"),
    )


def superseded_versions(tx: DataFrame) -> DataFrame:
    """Transactions stored in more than one distinct version, oldest and newest side by side.

    Versions are ordered by ``updated_at`` then ``created_at`` (nulls
    first) and then the status text; exact repeats count as stored rows but
    not as versions.  One aggregate per transaction id, combined map-side.
    """
    version = F.struct(*[F.col(c) for c in tx.columns])
    order = F.struct("updated_at", "created_at", "payment_status")
    per_id = tx.groupBy("transaction_id").agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct(version).alias("distinct_versions"),
        F.min(order).alias("first"),
        F.max(order).alias("latest"),
    )
    first_at, latest_at = F.col("first.updated_at"), F.col("latest.updated_at")
    return per_id.where(F.col("distinct_versions") > 1).select(
        "transaction_id",
        "stored_rows",
        "distinct_versions",
        F.col("first.payment_status").alias("first_status"),
        F.col("latest.payment_status").alias("latest_status"),
        first_at.alias("first_updated_at"),
        latest_at.alias("latest_updated_at"),
        ((F.unix_micros(latest_at) - F.unix_micros(first_at)) / float(MICROS_PER_SECOND)).alias(
            "seconds_between"
        ),
    )


def null_row_count(df: DataFrame) -> DataFrame:
    """Rows missing a transaction id, timestamp or amount (customer id is not checked)."""
    missing = F.col("transaction_id").isNull() | F.col("timestamp").isNull() | F.col("amount").isNull()
    return df.agg(F.count_if(missing).alias("null_count"))


def critical_null_counts(df: DataFrame, columns=LOAD_REQUIRED) -> DataFrame:
    """Null count of each critical column present in the input; a warning, never a rejection."""
    present = [c for c in columns if c in df.columns]
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in present])
    entries = [F.struct(F.lit(c).alias("column"), F.col(c).alias("null_count")) for c in present]
    return counts.select(F.inline(F.array(*entries)))


def profile_ledger(tx: DataFrame) -> DataFrame:
    """Summary profile as ``metric, value`` text rows.

    Size, column count, UTC time range, distinct customers, revenue and
    expense rows (everything not exactly Revenue is an expense row), and the
    row count of each customer type and plan.
    """
    totals = tx.agg(
        F.count("*").alias("rows"),
        F.min("timestamp").alias("lo"),
        F.max("timestamp").alias("hi"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_if(is_revenue()).alias("revenue_rows"),
    )
    def entry(metric: str, value: Column) -> Column:
        return F.struct(F.lit(metric).alias("metric"), value.cast("string").alias("value"))

    summary = totals.select(
        F.inline(
            F.array(
                entry("row_count", F.col("rows")),
                entry("column_count", F.lit(len(tx.columns))),
                entry("min_timestamp", utc_text("lo")),
                entry("max_timestamp", utc_text("hi")),
                entry("distinct_customers", F.col("customers")),
                entry("revenue_rows", F.col("revenue_rows")),
                entry("expense_rows", F.col("rows") - F.col("revenue_rows")),
            )
        )
    )
    labels = tx.select(
        F.inline(
            F.array(
                F.struct(F.lit("customer_type").alias("dim"), F.col("customer_type").alias("label")),
                F.struct(F.lit("subscription_plan").alias("dim"), F.col("subscription_plan").alias("label")),
            )
        )
    ).where(F.col("label").isNotNull())
    per_label = labels.groupBy("dim", "label").count().select(
        F.concat_ws("=", "dim", "label").alias("metric"), F.col("count").cast("string").alias("value")
    )
    return summary.unionByName(per_label)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB).

NULL_ROW_COUNT_SQL = """
SELECT COUNT(*) AS null_count FROM txn_landing
WHERE transaction_id IS NULL OR "timestamp" IS NULL OR amount IS NULL
"""

CRITICAL_NULL_COUNTS_SQL = """
SELECT 'transaction_id' AS "column", COUNT(*) FILTER (WHERE transaction_id IS NULL) AS null_count FROM txn_landing
UNION ALL SELECT 'timestamp', COUNT(*) FILTER (WHERE "timestamp" IS NULL) FROM txn_landing
UNION ALL SELECT 'customer_id', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM txn_landing
UNION ALL SELECT 'amount', COUNT(*) FILTER (WHERE amount IS NULL) FROM txn_landing
"""

CHECK_COMPLETENESS_SQL = """
SELECT 'completeness' AS rule, c AS "column", n AS violations FROM (
  SELECT 'transaction_id' AS c, COUNT(*) FILTER (WHERE transaction_id IS NULL) AS n FROM txn_ledger
  UNION ALL SELECT 'timestamp', COUNT(*) FILTER (WHERE "timestamp" IS NULL) FROM txn_ledger
  UNION ALL SELECT 'customer_id', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM txn_ledger
  UNION ALL SELECT 'amount', COUNT(*) FILTER (WHERE amount IS NULL) FROM txn_ledger
  UNION ALL SELECT 'transaction_type', COUNT(*) FILTER (WHERE transaction_type IS NULL) FROM txn_ledger
  UNION ALL SELECT 'category', COUNT(*) FILTER (WHERE category IS NULL) FROM txn_ledger
  UNION ALL SELECT 'payment_status', COUNT(*) FILTER (WHERE payment_status IS NULL) FROM txn_ledger
)
"""

CHECK_UNIQUE_IDS_SQL = """
SELECT 'unique_id' AS rule, 'transaction_id' AS "column",
       COUNT(transaction_id) - COUNT(DISTINCT transaction_id) AS violations
FROM txn_ledger
"""

CHECK_DOMAINS_SQL = """
SELECT 'domain' AS rule, c AS "column", n AS violations FROM (
  SELECT 'transaction_type' AS c, COUNT(*) FILTER (WHERE transaction_type NOT IN
    ('Subscription', 'Refund', 'One-Time Purchase', 'Upgrade', 'Downgrade', 'Add-on')) AS n FROM txn_ledger
  UNION ALL SELECT 'category', COUNT(*) FILTER (WHERE category NOT IN ('Revenue', 'Marketing Cost',
    'Operational Expense', 'Infrastructure Cost', 'Customer Support', 'R&D', 'Administrative')) FROM txn_ledger
  UNION ALL SELECT 'payment_status', COUNT(*) FILTER (WHERE payment_status NOT IN
    ('Completed', 'Pending', 'Failed', 'Refunded', 'Disputed')) FROM txn_ledger
  UNION ALL SELECT 'region', COUNT(*) FILTER (WHERE region NOT IN ('US', 'EU', 'APAC', 'LATAM', 'MEA')) FROM txn_ledger
  UNION ALL SELECT 'customer_type', COUNT(*) FILTER (WHERE customer_type NOT IN
    ('B2C', 'SMB', 'Mid-Market', 'Enterprise')) FROM txn_ledger
  UNION ALL SELECT 'subscription_plan', COUNT(*) FILTER (WHERE subscription_plan NOT IN
    ('Free', 'Basic', 'Pro', 'Enterprise', 'Custom')) FROM txn_ledger
)
"""

CHECK_FORMATS_SQL = """
SELECT 'format' AS rule, c AS "column", n AS violations FROM (
  SELECT 'transaction_id' AS c, COUNT(*) FILTER (WHERE NOT regexp_full_match(transaction_id,
    '(REV_|EXP_|RETRY_)[0-9A-F]{12}')) AS n FROM txn_ledger
  UNION ALL SELECT 'customer_id', COUNT(*) FILTER (WHERE NOT regexp_full_match(customer_id,
    'CUST_[0-9]{6,}')) FROM txn_ledger
  UNION ALL SELECT 'amount_zero', COUNT(*) FILTER (WHERE amount = 0) FROM txn_ledger
  UNION ALL SELECT 'amount_decimals', COUNT(*) FILTER (WHERE
    length(split_part(CAST(amount AS VARCHAR), '.', 2)) > 2) FROM txn_ledger
)
"""

CHECK_CONSISTENCY_SQL = """
SELECT 'consistency' AS rule, c AS "column", n AS violations FROM (
  SELECT 'subscription_plan' AS c, COUNT(*) FILTER (WHERE transaction_type = 'Subscription'
    AND (subscription_plan IS NULL OR subscription_plan NOT IN ('Free', 'Basic', 'Pro', 'Enterprise', 'Custom')))
    AS n FROM txn_ledger
  UNION ALL SELECT 'transaction_id', COUNT(*) FILTER (WHERE
    ((starts_with(transaction_id, 'REV_') OR starts_with(transaction_id, 'RETRY_'))
      AND category IN ('Marketing Cost', 'Operational Expense', 'Infrastructure Cost',
                       'Customer Support', 'R&D', 'Administrative'))
    OR (starts_with(transaction_id, 'EXP_') AND category = 'Revenue')) FROM txn_ledger
  UNION ALL SELECT 'amount', COUNT(*) FILTER (WHERE
    (amount > 0 AND (category IN ('Marketing Cost', 'Operational Expense', 'Infrastructure Cost',
                                  'Customer Support', 'R&D', 'Administrative')
                     OR transaction_type IN ('Refund', 'Downgrade')))
    OR (amount < 0 AND category = 'Revenue'
        AND transaction_type IN ('Subscription', 'One-Time Purchase', 'Upgrade', 'Add-on'))) FROM txn_ledger
)
"""

CHECK_TIMELINESS_SQL = """
SELECT 'timeliness' AS rule, c AS "column", n AS violations FROM (
  SELECT 'timestamp' AS c, COUNT(*) FILTER (WHERE "timestamp" > TIMESTAMPTZ '2026-07-01 00:00:00+00') AS n
  FROM txn_ledger
  UNION ALL SELECT 'created_at', COUNT(*) FILTER (WHERE created_at IS NOT NULL
    AND epoch_us(created_at) - epoch_us("timestamp") > 86400000000) FROM txn_ledger
)
"""

QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [
        CHECK_COMPLETENESS_SQL,
        CHECK_UNIQUE_IDS_SQL,
        CHECK_DOMAINS_SQL,
        CHECK_FORMATS_SQL,
        CHECK_CONSISTENCY_SQL,
        CHECK_TIMELINESS_SQL,
    ]
)

PROFILE_LEDGER_SQL = """
SELECT 'row_count' AS metric, CAST(COUNT(*) AS VARCHAR) AS value FROM txn_ledger
UNION ALL SELECT 'column_count', '14'
UNION ALL SELECT 'min_timestamp', strftime(timezone('UTC', MIN("timestamp")), '%Y-%m-%d %H:%M:%S.%f') FROM txn_ledger
UNION ALL SELECT 'max_timestamp', strftime(timezone('UTC', MAX("timestamp")), '%Y-%m-%d %H:%M:%S.%f') FROM txn_ledger
UNION ALL SELECT 'distinct_customers', CAST(COUNT(DISTINCT customer_id) AS VARCHAR) FROM txn_ledger
UNION ALL SELECT 'revenue_rows', CAST(COUNT(*) FILTER (WHERE category = 'Revenue') AS VARCHAR) FROM txn_ledger
UNION ALL SELECT 'expense_rows', CAST(COUNT(*) FILTER (WHERE category IS DISTINCT FROM 'Revenue') AS VARCHAR) FROM txn_ledger
UNION ALL SELECT 'customer_type=' || customer_type, CAST(COUNT(*) AS VARCHAR) FROM txn_ledger
  WHERE customer_type IS NOT NULL GROUP BY customer_type
UNION ALL SELECT 'subscription_plan=' || subscription_plan, CAST(COUNT(*) AS VARCHAR) FROM txn_ledger
  WHERE subscription_plan IS NOT NULL GROUP BY subscription_plan
"""

FISCAL_PERIOD_MISMATCHES_SQL = """
WITH t AS (
  SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month, fiscal_period,
         'Q' || quarter(timezone('UTC', "timestamp")) || ' ' || strftime(timezone('UTC', "timestamp"), '%Y') AS expected,
         'FY' || strftime(timezone('UTC', "timestamp"), '%Y') || '-Q' || quarter(timezone('UTC', "timestamp")) AS other
  FROM txn_ledger
)
SELECT month, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE fiscal_period IS NULL) AS missing_fiscal_period,
       COUNT(*) FILTER (WHERE fiscal_period IS NOT NULL AND fiscal_period <> expected) AS mismatched,
       COUNT(*) FILTER (WHERE fiscal_period = other) AS other_spelling_same_quarter
FROM t GROUP BY 1
"""

SUPERSEDED_VERSIONS_SQL = """
WITH r AS (
  SELECT *,
    row_number() OVER (PARTITION BY transaction_id
      ORDER BY updated_at ASC NULLS FIRST, created_at ASC NULLS FIRST, payment_status ASC NULLS FIRST) AS up,
    row_number() OVER (PARTITION BY transaction_id
      ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST, payment_status DESC NULLS LAST) AS down
  FROM txn_ledger
), v AS (
  SELECT transaction_id, COUNT(*) AS stored_rows,
         COUNT(DISTINCT (transaction_id, "timestamp", customer_id, amount, transaction_type, subscription_plan,
                         category, region, payment_status, customer_type, is_recurring, fiscal_period,
                         created_at, updated_at)) AS distinct_versions,
         first(payment_status) FILTER (WHERE up = 1) AS first_status,
         first(payment_status) FILTER (WHERE down = 1) AS latest_status,
         first(updated_at) FILTER (WHERE up = 1) AS first_updated_at,
         first(updated_at) FILTER (WHERE down = 1) AS latest_updated_at
  FROM r GROUP BY 1
)
SELECT transaction_id, stored_rows, distinct_versions, first_status, latest_status,
       first_updated_at, latest_updated_at,
       (epoch_us(latest_updated_at) - epoch_us(first_updated_at)) / 1e6 AS seconds_between
FROM v WHERE distinct_versions > 1
"""
