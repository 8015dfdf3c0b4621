"""Aggregations.  All are hash aggregates with a map-side partial step, so a
hot key is combined inside each task before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mean_of(c: str | Column) -> Column:
    """Mean over non-NULL values as a double: the sum as double over the count.

    NULL when no value is present.
    """
    col = F.col(c) if isinstance(c, str) else c
    n = F.count(col)
    return F.when(n > 0, F.sum(col).cast("double") / n)


def keyed_reduce(df: DataFrame, keys: Sequence[str | Column], amount: str | Column,
                 amount_name: str = "revenue", count_name: str = "count") -> DataFrame:
    """Per key, the sum of ``amount`` (NULLs ignored) and the row count.

    Spark runs this as a partial aggregate in every task, a shuffle on the
    keys, and a final merge: the partial-and-final reduction of a
    ``reduceByKey`` without leaving the JVM.
    """
    col = F.col(amount) if isinstance(amount, str) else amount
    return df.groupBy(*keys).agg(F.sum(col).alias(amount_name),
                                 F.count(F.lit(1)).alias(count_name))
