"""Compare a Spark result with a DuckDB result as bags of rows.

Used by the test suite to check jobs against their reference SQL.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}"))
        elif isinstance(v, (int, bool)):
            out.append((1, f"{float(v):.4f}"))
        else:
            out.append((2, str(v)))
    return out


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in pdf.astype(object).itertuples(index=False)]
    return sorted(rows, key=_sort_key)


def same_bag(left: pd.DataFrame, right: pd.DataFrame, rel: float = 1e-9,
             abs_tol: float = 1e-6) -> tuple[bool, str]:
    """True when both frames hold the same rows (order ignored, floats close)."""
    if len(left.columns) != len(right.columns):
        return False, f"column counts differ: {list(left.columns)} vs {list(right.columns)}"
    a, b = rows_of(left), rows_of(right)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        for j, (u, v) in enumerate(zip(x, y)):
            if u is None or v is None:
                if u is not v and not (u is None and v is None):
                    return False, f"row {i} col {j}: {u!r} vs {v!r}\n{x}\n{y}"
                continue
            if isinstance(u, (int, float)) and isinstance(v, (int, float)) \
                    and not isinstance(u, bool):
                if not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"row {i} col {j}: {u!r} vs {v!r}\n{x}\n{y}"
            elif u != v:
                return False, f"row {i} col {j}: {u!r} vs {v!r}\n{x}\n{y}"
    return True, f"{len(a)} rows match"


def duckdb_views(con, folder: str, names=None) -> None:
    """Register every ``<name>.parquet`` of a folder as a DuckDB view."""
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            name = f[:-len(".parquet")]
            if names is None or name in names:
                con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM "
                            f"read_parquet('{os.path.join(folder, f)}')")
