"""Casts and NULL handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Fixed-point type of staged money columns and distances.
MONEY = "decimal(18,3)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_cast(c: str | Column, dtype: str | DataType) -> Column:
    """Cast that yields NULL on input it cannot convert."""
    return _col(c).try_cast(dtype)


def to_money(c: str | Column, dtype: str = MONEY) -> Column:
    """Double to a fixed-point decimal, rounded half away from zero.

    The decimal value is taken from the shortest text form of the double, so
    2.675 stays 2.675 instead of its binary neighbour 2.67499...
    """
    return _col(c).cast(dtype)


def nan_to_null(c: str | Column) -> Column:
    """Turn floating-point NaN into NULL, keeping other values."""
    col = _col(c)
    return F.when(~F.isnan(col), col)
