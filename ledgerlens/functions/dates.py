"""UTC calendar fields that do not depend on the session time zone.

Spark renders a ``timestamp`` in the session zone, so ``trunc`` or
``date_format`` on it shift with ``spark.sql.session.timeZone``.  The ledger
is defined in UTC, so these helpers work from microseconds since the epoch,
which every zone agrees on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _utc_date_sql(column: str) -> str:
    name = "`" + column.replace("`", "``") + "`"
    return f"date_from_unix_date(CAST(floor(unix_micros({name}) / {MICROS_PER_DAY}) AS INT))"


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp (a column name or a Column)."""
    if isinstance(ts, str):
        return F.expr(_utc_date_sql(ts))
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_of(ts) -> Column:
    """First day of the UTC calendar month of a timestamp, as a DATE."""
    if isinstance(ts, str):
        return F.expr(f"trunc({_utc_date_sql(ts)}, 'month')")
    return F.trunc(utc_date(ts), "month")


def period_of(ts, grain: str) -> Column:
    """First day of the UTC day, month, quarter or year of a timestamp."""
    if grain == "day":
        return utc_date(ts)
    if grain not in ("month", "quarter", "year"):
        raise ValueError(f"unknown grain {grain!r}; use day, month, quarter or year")
    return F.trunc(utc_date(ts), grain)


def month_index(d) -> Column:
    """Months since year 0 of a date; differences count calendar-month boundaries."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d) - 1


def _as_utc(value) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def epoch_micros(value) -> int:
    """Microseconds since the epoch of a UTC time given as text, date or datetime."""
    delta = _as_utc(value) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def utc_instant(value) -> Column:
    """Literal timestamp for a UTC time given as text, date or datetime."""
    return F.expr(f"timestamp_micros({epoch_micros(value)})")


def utc_text(ts, fraction: bool = True) -> Column:
    """Timestamp as 'yyyy-MM-dd HH:mm:ss[.SSSSSS]' text in UTC."""
    micros = F.unix_micros(_col(ts))
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    seconds = F.floor(of_day / MICROS_PER_SECOND).cast("long")
    clock = F.format_string(
        "%02d:%02d:%02d",
        F.floor(seconds / 3600).cast("int"),
        F.floor(F.pmod(seconds, 3600) / 60).cast("int"),
        F.pmod(seconds, 60).cast("int"),
    )
    text = F.concat_ws(" ", F.date_format(utc_date(ts), "yyyy-MM-dd"), clock)
    if fraction:
        text = F.format_string("%s.%06d", text, F.pmod(micros, F.lit(MICROS_PER_SECOND)))
    return F.when(_col(ts).isNotNull(), text)
