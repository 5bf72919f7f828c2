"""Column expressions shared by the operators."""

from ledgerlens.functions.dates import (
    month_index,
    month_of,
    period_of,
    utc_date,
    utc_instant,
    utc_text,
)
from ledgerlens.functions.numeric import percent, round2
from ledgerlens.functions.predicates import is_in, label_is

__all__ = [
    "is_in",
    "label_is",
    "month_index",
    "month_of",
    "percent",
    "period_of",
    "round2",
    "utc_date",
    "utc_instant",
    "utc_text",
]
