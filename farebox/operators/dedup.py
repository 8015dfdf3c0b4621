"""Deduplication: keep one row per key with a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedup_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order``.

    Filtering ``row_number() = 1`` lets Spark insert a group limit before the
    shuffle, so each task forwards at most one row per key it holds: a key
    with many copies costs no more network than a key with one.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("__rn", F.row_number().over(w))
              .filter(F.col("__rn") == 1)
              .drop("__rn"))


def dedup_composite(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per composite key, NULL equal to NULL.

    The survivor is made deterministic by ordering on the non-key columns.
    """
    rest = [c for c in df.columns if c not in set(keys)]
    order = [F.col(c).asc_nulls_last() for c in rest] or [F.lit(1)]
    return dedup_first(df, keys, order)
