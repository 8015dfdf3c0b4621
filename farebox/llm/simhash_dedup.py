"""Near-duplicates by SimHash fingerprints, found with Golay-code keys.

A 64-bit fingerprint is cut into three segments.  Where two fingerprints differ
in at most three bits, one segment is equal and another differs in at most one
bit, or each segment differs in exactly one.  The perfect binary Golay code maps
every 23-bit word to one codeword; a segment's keys are the codewords of the
segment and of all words one bit away, so two segments within one bit of each
other share a key.  Fingerprints that share a combined key are compared bit by
bit, and only the links that hold a group together are kept.

Defined results: a text without words (null, empty or blank) has fingerprint
zero and is linked like any other; a text of fewer words than a shingle is one
shingle; repeated rows share a fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from farebox.llm.batches import bounded_batches, whole_groups
from farebox.llm.components import connected_components
from farebox.llm.places import with_place, without
from farebox.session import new_workspace, ship_package

SEED = 42
MAX_DISTANCE = 3  # the keys below are complete up to this many differing bits
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and number of bits
GOLAY_POLYNOMIAL = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Bit k is set if it is set in more than half of the shingles' hashes."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
    size = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - size + 1].tolist(), (starts[size:] - 1).tolist())
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at:at + 4096].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(rows: DataFrame, shingle_words: int) -> DataFrame:
    """Replace the ``text`` of every row by its ``fingerprint`` (as a signed number)."""
    ship_package(rows.sparkSession)
    rows = rows.select("text", *[c for c in rows.columns if c != "text"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_batches(batch, 0):
                values = [fingerprint(t, shingle_words) for t in part.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], pa.array(np.array(values, np.uint64).view(np.int64))],
                    names=[*part.schema.names[1:], "fingerprint"])

    return rows.mapInArrow(measure, rows.drop("text").withColumn("fingerprint", F.lit(0).cast("long")).schema)


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the code's polynomial."""
    for bit in range(22, 10, -1):
        words = np.where(words >> bit & 1, words ^ GOLAY_POLYNOMIAL << bit - 11, words)
    return words


@cache
def _error_patterns() -> np.ndarray:
    """The one pattern of at most three bits for each of the 2,048 remainders."""
    bits = [0, *(1 << np.arange(23)).tolist()]
    errors = np.unique([a | b | c for a in bits for b in bits for c in bits])
    patterns = np.zeros(2048, np.int64)
    patterns[_syndrome(errors)] = errors
    return patterns


def codeword_index(words: np.ndarray) -> np.ndarray:
    """Number of the codeword within three bits of each 23-bit word."""
    return (words ^ _error_patterns()[_syndrome(words)]) >> 11


def candidate_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and the row each belongs to, for an array of unsigned fingerprints."""
    exact, own, near = [], [], []
    for start, size in SEGMENTS:
        segment = (values >> np.uint64(start)).astype(np.int64) & (1 << size) - 1
        flips = np.array([0, *(1 << np.arange(size)).tolist()])
        codes = np.sort(codeword_index(segment[:, None] ^ flips), axis=1)
        first = np.hstack([np.ones((len(values), 1), bool), codes[:, 1:] != codes[:, :-1]])
        exact.append(segment)
        own.append(codeword_index(segment))
        near.append((np.nonzero(first)[0], codes[first]))  # rows and their nearby codewords
    keys, rows = [], []
    for family, (same, close) in enumerate(permutations(range(3), 2)):
        row, code = near[close]
        keys.append(family << 40 | exact[same][row] << 12 | code)
        rows.append(row)
    # One bit in each segment: one side varies the first two, the other the third.
    row, code = near[2]
    keys.append(6 << 40 | own[0][row] << 24 | own[1][row] << 12 | code)
    rows.append(row)
    counts = np.bincount(near[1][0], minlength=len(values))
    starts = np.cumsum(counts) - counts
    row, code = near[0]
    times = counts[row]
    row, code = np.repeat(row, times), np.repeat(code, times)
    within = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
    keys.append(6 << 40 | code << 24 | near[1][1][starts[row] + within] << 12 | own[2][row])
    rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def _tree(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join all values reachable in steps of ``distance`` bits."""
    links, left = [], values
    while len(left):
        open_ends, left = [left[0]], left[1:]
        while open_ends and len(left):
            value = open_ends.pop()
            close = np.bitwise_count(left ^ value) <= distance
            links += ((int(value), int(other)) for other in left[close])
            open_ends += list(left[close])
            left = left[~close]
    return links


def linked_fingerprints(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links between distinct fingerprints that keep every group in one piece."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be from 0 to {MAX_DISTANCE}")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for at in range(0, len(values), 4096):
                part = values[at:at + 4096]
                keys, rows = candidate_keys(part)
                yield pa.RecordBatch.from_pydict({"key": keys, "fingerprint": part[rows].view(np.int64)})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            keys, values = (c.to_numpy() for c in rows.columns)
            values = values.view(np.uint64)
            new = np.hstack([True, (keys[1:] != keys[:-1]) | (values[1:] != values[:-1])])
            keys, values = keys[new], values[new]
            starts = np.flatnonzero(np.hstack([True, keys[1:] != keys[:-1]]))
            sizes = np.diff([*starts, len(keys)])
            pairs = starts[sizes == 2]
            close = np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= distance
            links = [values[pairs[close]], values[pairs[close] + 1]]
            larger = [link for at, size in zip(starts[sizes > 2], sizes[sizes > 2])
                      for link in _tree(values[at:at + size], distance)]
            more = np.array(larger, np.uint64).reshape(-1, 2)
            yield pa.RecordBatch.from_pydict({
                name: np.concatenate([links[k], more[:, k]]).view(np.int64) for k, name in enumerate("ab")})

    return (distinct.mapInArrow(expand, "key long, fingerprint long")
            .repartition("key").sortWithinPartitions("key", "fingerprint")
            .mapInArrow(compare, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = MAX_DISTANCE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``place``, ``fingerprint``, ``component_id`` and ``first`` of every row.

    Rows whose fingerprints differ in at most ``distance`` bits are linked; the
    component's id is the smallest row id that links can reach, and ``first`` is
    the place of its row.
    """
    return _components(with_place(docs).select(F.col(id_col).alias("id"), "place", F.col(text_col).alias("text")),
                       shingle_words, distance)


def _components(rows: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    spark = rows.sparkSession
    path = new_workspace(spark, "simhash")
    with_fingerprints(rows, shingle_words).write.parquet(path)
    marked = spark.read.parquet(path)
    distinct = marked.groupBy("fingerprint").agg(F.min(F.struct("id", "place")).alias("least"))
    roots = connected_components(linked_fingerprints(distinct.select("fingerprint"), distance))
    grouped = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    firsts = grouped.groupBy("root").agg(F.min("least").alias("least"))
    components = grouped.select("fingerprint", "root").join(firsts, "root")
    return marked.join(components, "fingerprint").select(
        "id", "place", "fingerprint", F.col("least.id").alias("component_id"), F.col("least.place").alias("first"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = MAX_DISTANCE,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The first row of each component, with the columns of ``docs`` as they are."""
    name = "place of the row"
    placed = with_place(docs, name)
    rows = placed.select(F.col(id_col).alias("id"), F.col(name).alias("place"), F.col(text_col).alias("text"))
    return without(placed, name, _components(rows, shingle_words, distance).filter("place != first"))
