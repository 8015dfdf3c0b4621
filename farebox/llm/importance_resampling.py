"""Draw the documents that look most like a target text collection.

Every run of one word, or of up to two, is a feature, and features are counted in
buckets by their CRC.  A bucket's gain is the logarithm of its share in the target
over its share in the corpus; a document's weight is the mean gain of its features.
Adding random noise to the weights and taking the highest sums draws documents in
proportion to their importance, without replacement.

A few frequent words and pairs make up most of a text.  They are the head of the
vocabulary: their buckets are broadcast, with the CRC state after each head word,
from which the CRC of a pair that starts with it continues.  All other features, the
tail, take their CRC directly.  Both ways give the same bucket, so totals are exact
whatever the head holds.

Defined results: null and empty texts have no features and weight 0; documents of
fewer words than wanted are never drawn; a null identifier is read as an empty one;
repeated rows count each.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.batches import bounded_batches
from farebox.llm.ranking import with_rank
from farebox.session import new_workspace, ship_package

BUCKETS = 10_000
MIN_WORDS = 20
HEAD_SHARE = 1 / 20_000  # of a batch's features, from which one may belong to the head
HEAD_FEATURES = 50_000  # at most, about 5 MB
PIECE_BYTES = 1 << 20  # of a long text, whose words are held at once

# Digits, letters (lower-cased if ASCII) and everything beyond ASCII make up words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                    for b in range(256))


def word_pieces(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text, a bounded piece at a time."""
    data = (text or "").encode("utf-8").translate(_WORD_BYTES)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + PIECE_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def features(text: str | None, max_words: int) -> Iterator[list]:
    """Words, and pairs of neighbouring words if wanted, piece by piece."""
    last: list[bytes] = []
    for words in word_pieces(text):
        yield words
        if max_words > 1 and words:
            linked = last + words
            yield list(zip(linked, linked[1:]))
            last = words[-1:]


class Buckets(dict):
    """Buckets of features, kept for the head and computed for the tail."""

    def __init__(self, head: list, buckets: int):
        self.size = buckets
        self.states = {f: crc32(f + b" ") for f in head if isinstance(f, bytes)}
        super().__init__((f, self[f]) for f in head)

    def __missing__(self, feature: bytes | tuple[bytes, bytes]) -> int:
        if isinstance(feature, bytes):
            return crc32(feature) % self.size
        first, second = feature
        state = self.states.get(first)
        return crc32(second, crc32(first + b" ") if state is None else state) % self.size

    def of(self, found: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, found), np.int64, len(found))


def head_features(texts: DataFrame, max_words: int = 1) -> list:
    """The most frequent features of a column of texts.

    Only features with a certain share of some batch are counted: one with that
    share of all texts has it in at least one batch.
    """
    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_batches(batch, 0):
                counts: Counter = Counter()
                for text in part.column(0).to_pylist():
                    for found in features(text, max_words):
                        counts.update(found)
                least = counts.total() * HEAD_SHARE
                kept = [(f, n) for f, n in counts.items() if n > 1 and n >= least]
                yield pa.RecordBatch.from_pydict({
                    "feature": pa.array([f if isinstance(f, bytes) else b" ".join(f) for f, _ in kept], pa.binary()),
                    "n": pa.array([n for _, n in kept], pa.int64())})

    counted = (texts.mapInArrow(frequent, "feature binary, n long").groupBy("feature").agg(F.sum("n").alias("n"))
               .orderBy(F.desc("n"), "feature").limit(HEAD_FEATURES))
    found = [tuple(row.feature.split(b" ")) for row in counted.collect()]
    return [f if len(f) > 1 else f[0] for f in found]


def bucket_totals(texts: DataFrame, head: list, buckets: int = BUCKETS, max_words: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    shared = texts.sparkSession.sparkContext.broadcast(head)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, totals = Buckets(shared.value, buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for part in bounded_batches(batch, 0):
                for text in part.column(0).to_pylist():
                    for found in features(text, max_words):
                        np.add.at(totals, known.of(found), 1)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": totals[used]})

    totals = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of target share over source share, each bucket counted once more."""
    size, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((float(t) + 1) * (all_source + size) / ((float(s) + 1) * (all_target + size))))
                     for s, t in zip(source, target)], np.int64)


def weigh(docs: DataFrame, head: list, gains: np.ndarray, max_words: int = 1) -> DataFrame:
    """``id``, ``n_words``, ``n_features`` and ``weight`` of rows of ``id`` and ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast((head, gains))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, gains = shared.value
        known = Buckets(head, len(gains))
        for batch in batches:
            for part in bounded_batches(batch, 1):
                rows = []
                for text in part.column(1).to_pylist():
                    sizes, total = [0, 0], 0
                    for found in features(text, max_words):
                        sizes[bool(found) and isinstance(found[0], tuple)] += len(found)
                        total += int(gains[known.of(found)].sum())
                    rows.append((sizes[0], sum(sizes), total // max(1, sum(sizes))))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(column, pa.int64()) for column in np.array(rows, np.int64).reshape(-1, 3).T)],
                    names=["id", "n_words", "n_features", "weight"])

    schema = docs.select("id").schema
    for name in ("n_words", "n_features", "weight"):
        schema = schema.add(name, "long")
    return docs.mapInArrow(measure, schema)


def noise(key: F.Column) -> F.Column:
    """Thousandths of a Gumbel-distributed number that follows from a key."""
    share = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, seed: str = "2024", max_words: int = 1,
             buckets: int = BUCKETS, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text",
             target_col: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Documents that are drawn have a rank, from 1 for the highest score; of equal
    scores the smaller identifier comes first.  ``percent`` of the documents that
    have ``min_words`` are drawn.
    """
    if max_words not in (1, 2):
        raise ValueError("features are words, or words and pairs")
    spark: SparkSession = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    head = head_features(rows.select("text"), max_words)
    gains = bucket_gains(bucket_totals(rows.select("text"), head, buckets, max_words),
                         bucket_totals(target.select(target_col), head, buckets, max_words))
    folder = new_workspace(spark, "resampling")
    weigh(rows, head, gains, max_words).write.parquet(folder)
    weighed = spark.read.parquet(folder)
    drawn = weighed.filter(F.col("n_words") >= min_words).count() * percent // 100
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    scored = weighed.withColumn("score", F.col("weight") + noise(key))
    ranked = with_rank(scored, F.desc(F.col("n_words") >= min_words), F.desc("score"), F.asc("id"))
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
