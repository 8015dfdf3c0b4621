"""Numbers for the rows of a large table in sorted order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import new_workspace


def with_rank(rows: DataFrame, *order: F.Column, name: str = "rank") -> DataFrame:
    """Add each row's number in the given order, from 1.

    Tasks sort one range of the order each; a row's number is its place in its
    range after the rows of all ranges before.  Rows equal in the whole order
    get different numbers, and the order may end in a random column to spread
    them over several ranges.
    """
    folder = new_workspace(rows.sparkSession, "ranked")
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn(name, F.monotonically_increasing_id()).write.parquet(folder))
    placed = rows.sparkSession.read.parquet(folder).withColumn("range of rows", F.shiftright(name, 33))
    before = Window.orderBy("range of rows").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, which are as many as the sort had tasks.
    ranges = (placed.groupBy("range of rows").agg(F.count("*").alias("size of range"))
              .withColumn("rows before", F.coalesce(F.sum("size of range").over(before), F.lit(0))))
    within = F.col(name).bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.join(F.broadcast(ranges), "range of rows")
            .withColumn(name, F.col("rows before") + within + 1).drop("range of rows", "rows before", "size of range"))
