"""Correcting misspelt labels and customer ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.quality import DOMAINS

# White space of any kind: control characters that count as such, and all Unicode separators.
SPACES = r"\x09-\x0D\x1C-\x1F\x85\p{Z}"
# Dashes of any kind; the minus sign, soft hyphen and hyphen bullet are not in Unicode's dash class.
DASHES = r"\p{Pd}−­⁃"
# Full-width forms stand at a fixed distance from the ordinary characters ! to ~.
ORDINARY = "".join(map(chr, range(0x21, 0x7F)))
FULL_WIDTH = "".join(chr(ord(c) + 0xFEE0) for c in ORDINARY)


def _spelling(label: Column) -> Column:
    """What is left of a label once case, white space, dashes and character width are ignored."""
    return F.lower(F.translate(F.regexp_replace(label, f"[{SPACES}{DASHES}]", ""), FULL_WIDTH, ORDINARY))


def standardize_labels(tx: DataFrame) -> DataFrame:
    """Give misspelt labels their documented form, so that their rows count in every metric.

    ``mid market`` becomes ``Mid-Market``.  Labels that match no documented value
    and nulls stay as they are.  Customer ids lose surrounding white space, and
    their prefix becomes ``CUST_``.
    """
    corrected = {}
    for column, allowed in DOMAINS.items():
        known = F.create_map(*[part for value in allowed for part in (_spelling(F.lit(value)), F.lit(value))])
        corrected[column] = F.coalesce(F.try_element_at(known, _spelling(F.col(column))), F.col(column))
    trimmed = F.regexp_replace("customer_id", rf"^[{SPACES}]+|[{SPACES}]+\z", "")
    corrected["customer_id"] = F.regexp_replace(trimmed, "^(?i)cust_", "CUST_")
    return tx.withColumns(corrected)
