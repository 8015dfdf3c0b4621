"""Row filters: comparisons, ranges, windows and days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(value, like: str | None = None) -> Column:
    col = value if isinstance(value, Column) else F.lit(value)
    return col.cast(like) if like else col


def filter_between(df: DataFrame, c: str | Column, lo, hi, cast: str | None = None) -> DataFrame:
    """Keep rows with ``lo <= c <= hi`` (both ends included)."""
    return df.filter(_col(c).between(_lit(lo, cast), _lit(hi, cast)))


def filter_window(df: DataFrame, ts: str | Column, start, end,
                  cast: str | None = "timestamp_ntz", month_partition: str | None = None) -> DataFrame:
    """Keep rows in the half-open window ``[start, end)``; a missing end is open.

    On a table partitioned by the month of ``ts``, name that column in
    ``month_partition``: the matching month range is added so the scan skips
    other partitions (a filter on the timestamp alone prunes none).
    """
    col = _col(ts)
    cond = col >= _lit(start, cast)
    if end is not None:
        cond = cond & (col < _lit(end, cast))
    if month_partition is not None:
        part = F.col(month_partition)
        months = part >= F.trunc(F.to_date(_lit(start, cast)), "MM")
        if end is not None:
            months = months & (part <= F.trunc(F.to_date(_lit(end, cast)), "MM"))
        cond = months & cond
    return df.filter(cond)


def filter_day(df: DataFrame, ts: str | Column, day) -> DataFrame:
    """Keep rows on one calendar day, as a range on the raw time so it pushes down."""
    start = F.lit(str(day)).cast("date").cast("timestamp_ntz")
    end = F.date_add(F.lit(str(day)).cast("date"), 1).cast("timestamp_ntz")
    col = _col(ts)
    return df.filter((col >= start) & (col < end))


def filter_compare(df: DataFrame, c: str | Column, op: str, value) -> DataFrame:
    """Keep rows where ``c <op> value`` for op in =, <, <=, >, >=.

    Equality with a floating-point zero is written as the range
    ``[-0.0, 0.0]`` so that minus zero matches also when the predicate is
    pushed into the Parquet reader.
    """
    col = _col(c)
    if op == "=" and isinstance(value, float) and value == 0.0:
        return df.filter((col >= F.lit(-0.0)) & (col <= F.lit(0.0)))
    other = value if isinstance(value, Column) else F.lit(value)
    ops = {"=": col == other, "<": col < other, "<=": col <= other,
           ">": col > other, ">=": col >= other}
    return df.filter(ops[op])
