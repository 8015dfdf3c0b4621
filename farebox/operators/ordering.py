"""Sorting, previews and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under a total order.

    Spark plans ``orderBy().limit(k)`` as a per-task top-k followed by a
    merge of ``k`` rows per task, never a full sort.
    """
    return df.orderBy(*order).limit(k)
