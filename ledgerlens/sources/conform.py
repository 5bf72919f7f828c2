"""Conforming rows to a declared ledger schema.

Three profiles declare the ledger: ``load`` (the ten source columns, four
required), ``strict`` (the ten columns, seven required, as the data
dictionary documents) and ``extended`` (fourteen columns, seven required).
Conforming selects and types the profile's columns, attaches the column
descriptions, and refuses input with a missing or unparseable required value.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schema import (
    DESCRIPTIONS,
    LEDGER_COLUMNS,
    LOAD_REQUIRED,
    SOURCE_COLUMNS,
    STRICT_REQUIRED,
    struct_for,
)
from ledgerlens.sources.landing import parse_amount, parse_timestamp


@dataclasses.dataclass(frozen=True)
class Profile:
    """Columns of a schema profile, and which of them must be filled."""

    columns: tuple
    required: tuple


PROFILES = {
    "load": Profile(SOURCE_COLUMNS, LOAD_REQUIRED),
    "strict": Profile(SOURCE_COLUMNS, STRICT_REQUIRED),
    "extended": Profile(LEDGER_COLUMNS, STRICT_REQUIRED),
}


class SchemaViolation(ValueError):
    """Raised when rows miss a required value or hold an unparseable one."""

    def __init__(self, counts: dict):
        bad = {k: v for k, v in counts.items() if v}
        super().__init__(f"rows violate the declared schema: {bad}")
        self.counts = counts


def _typed(df: DataFrame, name: str, target: T.DataType) -> Column:
    """Column as its declared type; text is parsed strictly, other types are cast."""
    source = df.schema[name].dataType
    col = F.col(name)
    if isinstance(source, T.StringType):
        text = F.nullif(col, F.lit(""))
        if isinstance(target, T.TimestampType):
            return parse_timestamp(text)
        if isinstance(target, T.DoubleType):
            return parse_amount(text)
        if isinstance(target, T.BooleanType):
            return F.try_cast(text, "boolean")
        return text
    return col.try_cast(target)


def conform_schema(df: DataFrame, profile: str = "load", check: bool = True) -> DataFrame:
    """Select, type and describe the profile's columns; fail on bad required values.

    The check is one aggregate over the input (null or unparseable count per
    required column); with ``check=False`` it is left to the caller, for
    example to a quarantine step.
    """
    declared = PROFILES[profile]
    schema = struct_for(declared.columns)
    typed = df.select(
        *[
            _typed(df, f.name, f.dataType).alias(f.name, metadata={"comment": DESCRIPTIONS[f.name]})
            for f in schema.fields
        ]
    )
    if check:
        counts = typed.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in declared.required]).first()
        counts = counts.asDict()
        if any(counts.values()):
            raise SchemaViolation(counts)
    return typed
