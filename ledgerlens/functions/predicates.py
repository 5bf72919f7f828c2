"""Exact label predicates.

A null label matches nothing; the predicates return false rather than null so
that they can be negated and combined safely.  Each predicate is one SQL
expression, parsed once on the JVM side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.schema import SALE_TYPES


def sql_string(value: str) -> str:
    """A SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(column: str) -> str:
    """A quoted SQL column reference."""
    return "`" + column.replace("`", "``") + "`"


def label_is(column: str, value: str) -> Column:
    """True when the column equals the label exactly; false for null."""
    return F.expr(f"coalesce({sql_name(column)} = {sql_string(value)}, false)")


def is_in(column: str, values) -> Column:
    """True when the column is exactly one of the labels; false for null."""
    listed = ", ".join(sql_string(v) for v in values)
    return F.expr(f"coalesce({sql_name(column)} IN ({listed}), false)")


def is_subscription() -> Column:
    """Transaction type is exactly Subscription."""
    return label_is("transaction_type", "Subscription")


def is_revenue() -> Column:
    """Category is exactly Revenue."""
    return label_is("category", "Revenue")


def is_completed() -> Column:
    """Payment status is exactly Completed."""
    return label_is("payment_status", "Completed")


def is_sale() -> Column:
    """Type is a sale: Subscription, One-Time Purchase, Upgrade or Add-on."""
    return is_in("transaction_type", SALE_TYPES)
