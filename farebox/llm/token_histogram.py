"""Token totals of a corpus for every context limit.

Documents are counted by their encoded length.  From this exact histogram,
running sums from the longest length downwards give, for each length taken as
a context limit, how many documents reach it and how many tokens remain when
all texts are cut there.

Defined results: null and empty texts have length 0; an empty table gives an
empty histogram; repeated rows count each.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.batches import bounded_batches
from farebox.session import checkpoint_root, ship_package

# How the rank files of this vocabulary family split a text.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LENGTHS_PER_BLOCK = 1024


def encoded_lengths(docs: DataFrame, ranks: bytes, text_col: str = "text") -> DataFrame:
    """One ``length`` per row: the tokens of its whole text.

    ``ranks`` is the content of a rank file: a base64 token and its rank a line.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (line.split() for line in shared.value.splitlines() if line)
        encoding = tiktoken.Encoding("lengths", pat_str=SPLIT, special_tokens={},
                                     mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs})
        for batch in batches:
            for part in bounded_batches(batch, 0):
                texts = part.column(0).to_pylist()
                yield pa.RecordBatch.from_pydict({"length": pa.array(
                    [len(encoding.encode_ordinary(t)) if t else 0 for t in texts], pa.int64())})

    return docs.select(text_col).mapInArrow(measure, "length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct length with the totals for that context limit.

    ``documents`` and ``tokens`` are those of exactly this length,
    ``documents_within`` those no longer than it, ``share_within`` their share
    of all documents (so the first length at or above 0.5 is the median), and
    ``truncated_tokens`` the corpus total when every text is cut at this length.
    """
    checkpoint_root(lengths.sparkSession)
    counts = (lengths.groupBy("length").agg(F.count("*").alias("documents"))
              .withColumn("block", F.floor(F.col("length") / LENGTHS_PER_BLOCK)).checkpoint())
    # Sums over the blocks above each block, then within the block: no task
    # holds more than one block's lengths or one row per block.
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = (counts.groupBy("block").agg(F.sum("documents").alias("n"),
                                          F.sum(F.col("documents") * F.col("length")).alias("t"))
              .select("block",
                      F.coalesce(F.sum("n").over(above), F.lit(0)).alias("n_above"),
                      F.sum("n").over(everything).alias("n_all"),
                      F.sum("t").over(everything).alias("t_all"),
                      F.coalesce(F.sum("t").over(above), F.lit(0)).alias("t_above")))
    longer = (Window.partitionBy("block").orderBy(F.desc("length"))
              .rowsBetween(Window.unboundedPreceding, -1))
    tokens = F.col("documents") * F.col("length")
    n_longer = F.col("n_above") + F.coalesce(F.sum("documents").over(longer), F.lit(0))
    t_longer = F.col("t_above") + F.coalesce(F.sum(tokens).over(longer), F.lit(0))
    return (counts.join(blocks, "block")
            .select("length", "documents", tokens.alias("tokens"), "n_all", "t_all",
                    n_longer.alias("n_longer"), t_longer.alias("t_longer"))
            .select("length", "documents", "tokens",
                    (F.col("n_all") - F.col("n_longer")).alias("documents_within"),
                    ((F.col("n_all") - F.col("n_longer")) / F.col("n_all")).alias("share_within"),
                    (F.col("t_all") - F.col("t_longer") + F.col("n_longer") * F.col("length"))
                    .alias("truncated_tokens")))
