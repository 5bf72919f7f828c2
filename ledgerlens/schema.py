"""Ledger layout and the documented label vocabularies.

Labels are compared exactly everywhere: case, surrounding spaces and Unicode
variants make a different label.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Transaction types, in documented order.
TRANSACTION_TYPES = ("Subscription", "Refund", "One-Time Purchase", "Upgrade", "Downgrade", "Add-on")
# Accounting categories, in documented order; every category but Revenue is an expense.
CATEGORIES = (
    "Revenue",
    "Marketing Cost",
    "Operational Expense",
    "Infrastructure Cost",
    "Customer Support",
    "R&D",
    "Administrative",
)
EXPENSE_CATEGORIES = CATEGORIES[1:]
# Payment statuses, in documented order.
PAYMENT_STATUSES = ("Completed", "Pending", "Failed", "Refunded", "Disputed")
# Sales regions, in documented order.
REGIONS = ("US", "EU", "APAC", "LATAM", "MEA")
# Customer segments, in documented order.
CUSTOMER_TYPES = ("B2C", "SMB", "Mid-Market", "Enterprise")
# Subscription plans, in documented order.
SUBSCRIPTION_PLANS = ("Free", "Basic", "Pro", "Enterprise", "Custom")

# Types that bring money in (the segmentation query's sale filter).
SALE_TYPES = ("Subscription", "One-Time Purchase", "Upgrade", "Add-on")
# Expense categories counted as cost of goods sold in the gross margin.
COGS_CATEGORIES = ("Infrastructure Cost", "Customer Support", "Operational Expense")
# Plans billed annually, recognized over twelve months.
ANNUAL_PLANS = ("Enterprise", "Custom")

# Transaction id prefixes: revenue, expense and payment retry.
REVENUE_ID_PREFIX = "REV_"
EXPENSE_ID_PREFIX = "EXP_"
RETRY_ID_PREFIX = "RETRY_"

# The ten columns of a CSV export, in file order.
SOURCE_COLUMNS = (
    "transaction_id",
    "timestamp",
    "customer_id",
    "amount",
    "transaction_type",
    "subscription_plan",
    "category",
    "region",
    "payment_status",
    "customer_type",
)
# The four columns added by the extended schema.
EXTENDED_COLUMNS = ("is_recurring", "fiscal_period", "created_at", "updated_at")
LEDGER_COLUMNS = SOURCE_COLUMNS + EXTENDED_COLUMNS

# Columns the loader refuses to store empty, and the critical-null warning set.
LOAD_REQUIRED = ("transaction_id", "timestamp", "customer_id", "amount")
# Columns the documented (strict) schema marks required.
STRICT_REQUIRED = LOAD_REQUIRED + ("transaction_type", "category", "payment_status")

_TYPES = {
    "transaction_id": T.StringType(),
    "timestamp": T.TimestampType(),
    "customer_id": T.StringType(),
    "amount": T.DoubleType(),
    "transaction_type": T.StringType(),
    "subscription_plan": T.StringType(),
    "category": T.StringType(),
    "region": T.StringType(),
    "payment_status": T.StringType(),
    "customer_type": T.StringType(),
    "is_recurring": T.BooleanType(),
    "fiscal_period": T.StringType(),
    "created_at": T.TimestampType(),
    "updated_at": T.TimestampType(),
}

# Plain-language descriptions attached to stored columns.
DESCRIPTIONS = {
    "transaction_id": "Unique transaction identifier",
    "timestamp": "Transaction datetime",
    "customer_id": "Customer identifier",
    "amount": "Transaction amount",
    "transaction_type": "Type of transaction",
    "subscription_plan": "Subscription plan type",
    "category": "Transaction category",
    "region": "Geographic region",
    "payment_status": "Payment status",
    "customer_type": "Type of customer",
    "is_recurring": "True for Subscription rows",
    "fiscal_period": "Calendar quarter of the timestamp, as 'Q3 2024'",
    "created_at": "When the row was recorded",
    "updated_at": "When the row last changed",
}


def struct_for(columns) -> T.StructType:
    """Spark schema for the named ledger columns, in the given order."""
    return T.StructType(
        [T.StructField(c, _TYPES[c], True, {"comment": DESCRIPTIONS[c]}) for c in columns]
    )


SOURCE_SCHEMA = struct_for(SOURCE_COLUMNS)
LEDGER_SCHEMA = struct_for(LEDGER_COLUMNS)
# Raw CSV rows: every field as text, plus where the row came from.
LANDING_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS]
)
