"""Order-insensitive comparison of query results."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, float)
                 else (False, "num", round(x, 4)) for x in row)


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=_key)


def close(a, b, rounded: bool) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        tol = 0.0100001 if rounded else 1e-6 * max(1.0, abs(a), abs(b))
        return abs(a - b) <= tol
    return a == b


def diff(left, right, columns, rounded_cols=()):
    """Return a description of the first difference, or None when equal as multisets."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} != {len(right)}"
    rounded = [c in rounded_cols for c in columns]
    for i, (a, b) in enumerate(zip(left, right)):
        for j, c in enumerate(columns):
            if not close(a[j], b[j], rounded[j]):
                return f"row {i} column {c}: {a[j]!r} != {b[j]!r}\n  {a}\n  {b}"
    return None
