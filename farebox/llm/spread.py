"""Joins in which one key may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 10_000  # into which all joined rows would be cut


def join_spread(rows: DataFrame, entries: DataFrame, keys: Sequence[str], by: str, count: str = "n",
                smallest: int = 1) -> DataFrame:
    """Inner join of many rows with one entry per key, whose rows go to several tasks.

    ``count`` tells how many rows an entry meets.  An entry that meets over a ten
    thousandth of all rows is repeated, once for each such part, and its rows
    choose a part by the column ``by``.  There are fewer than ``PARTS`` entries of
    this kind, so that their keys can be broadcast.  A part stands for at least
    ``smallest`` rows, which bounds the repeated entries where these are wide.
    """
    total = entries.agg(F.sum(count)).first()[0] or 1
    placed = entries.withColumn("parts", F.ceil(F.least(F.col(count) * PARTS / F.lit(total), F.col(count) / smallest)))
    frequent = placed.filter("parts > 1").select(*keys, "parts")
    return (rows.join(F.broadcast(frequent), list(keys), "left")
            .withColumn("part", F.pmod(F.xxhash64(by), F.coalesce("parts", F.lit(1)))).drop("parts")
            .join(placed.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts"),
                  [*keys, "part"]).drop("part"))
