"""Connected components of a large graph, by alternating stars.

In turn, every node links its larger neighbours to its smallest one, and every
node links its smaller neighbours and itself to the smallest.  The number of
passes grows with the logarithm of the node count, and no node's neighbours are
ever gathered in one row.  Each pass ends in a checkpoint, so that a lost
executor costs one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every linked node.

    ``links`` has two columns of numbers.  Links of a node to itself, repeated
    and reversed links are allowed; those with a null are ignored.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    edges = (links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
             .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
             .distinct().checkpoint())
    before = None
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                edges.select("low", "low").distinct())
        before = state


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("least"))
    return (both.filter("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", "least")).distinct()
