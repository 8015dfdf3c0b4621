"""Text scores by an interpolated word-pair model.

The probability of a word after another mixes three estimates: its share among
the words that followed that context, its share among all words, and an equal
share for every known word.  The mixture depends on how often the context was
seen.  Its weights are learned by expectation-maximisation on a fold of the
training documents whose own counts are deleted from the estimates.

Counts of words and pairs grow with the corpus and are never gathered whole.
Documents are worked on in chunks.  A chunk sends the hash keys of its words and
pairs with their counts, packed in one row per range of keys; a task adds up one
range over all chunks and sends each chunk the totals of its keys.

Defined results: a null text is an empty text, which is the end token alone; a
word never seen in training gets the equal share; repeated rows count and are
scored each; with no training documents every estimate is that equal share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.batches import bounded_batches
from farebox.llm.places import with_place
from farebox.session import checkpoint_root, join_path, new_workspace, ship_package, shuffle_files_removed

CHUNK_BYTES = 4 << 20  # mean text size of a chunk
KEYS_PER_RANGE = 2_000_000
HASHED_BYTES = 1 << 19  # of text at a time
FACTOR = np.uint64(0x9E3779B97F4A7C15)

# Bytes as they are hashed: A to Z in lower case, and white space as one value.
# It and the end token's value stand in no UTF-8 text.
SPACE, END = 0xFE, b" \xff "
_LETTERS = np.arange(256, dtype=np.uint64)
_LETTERS[65:91] += np.uint64(32)
_LETTERS[list(b" \t\n\r\x0b\x0c")] = SPACE
_POWERS = np.cumprod(np.full(1024, FACTOR))
TEST_FOLD, WEIGHT_FOLD = 1, 0  # of five; the first is never learned from
EM_STEPS = 50
RATIO_STEP = 0.05  # of the logarithms that held-out pairs are counted by

COUNTS = "train binary, deleted binary"


def hashed_tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and end, and the number of these per text.

    A word's hash is a polynomial of its bytes, so all words of a block of texts
    are hashed at once.
    """
    hashes, sizes, block, held = [], [], [], 0
    for number, text in enumerate(texts, 1):
        block.append((text or "").encode("utf-8"))
        held += len(block[-1])
        if held < HASHED_BYTES and number < len(texts):
            continue
        letters = _LETTERS[np.frombuffer(b"".join(t + END for t in block), np.uint8)]
        inside = letters != SPACE
        starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
        widths = np.diff(np.append(starts, len(letters)))
        places = np.arange(len(letters) - starts[0]) - np.repeat(starts - starts[0], widths)
        powers = np.cumprod(np.full(widths.max(), FACTOR)) if widths.max() > len(_POWERS) else _POWERS
        values = (letters[starts[0]:] + np.uint64(1)) * powers[places]
        values[~inside[starts[0]:]] = 0
        words = np.add.reduceat(values, starts - starts[0])
        hashes.append((words ^ words >> np.uint64(32)) * FACTOR)
        ends = np.flatnonzero(letters[starts] == END[1])
        sizes.append(np.diff(np.append(-1, ends)))
        block, held = [], 0
    return np.concatenate(hashes), np.concatenate(sizes)


class Counts:
    """Words and pairs of some texts, with their counts among those texts.

    A key's lowest bit tells pairs (1) from words (0).
    """

    def __init__(self, texts: list[str | None], folds: np.ndarray):
        hashed, self.sizes = hashed_tokens(texts)
        ends = np.cumsum(self.sizes)
        self.starts = ends - self.sizes
        # The first word follows the end of another text.
        self.before = np.arange(-1, len(hashed) - 1)
        self.before[self.starts] = ends - 1
        pairs = hashed[self.before] * FACTOR + hashed
        pairs = (pairs ^ pairs >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        keys = np.concatenate([hashed & ~np.uint64(1), pairs | np.uint64(1)])
        self.folds = np.repeat(folds, self.sizes)
        self.places, self.keys = pd.factorize(keys)
        both = np.tile(self.folds, 2)
        self.train = np.bincount(self.places[both != TEST_FOLD], minlength=len(self.keys))
        self.deleted = np.bincount(self.places[both == WEIGHT_FOLD], minlength=len(self.keys))

    def ranges(self, count: int) -> Iterator[tuple[int, ...]]:
        """Number and packed content of each range of keys."""
        order = np.argsort(self.keys)
        keys, train, deleted = self.keys[order], self.train[order], self.deleted[order]
        numbers = (keys >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
        cuts = np.searchsorted(numbers, np.arange(count + 1, dtype=np.uint64))
        for number, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if a < b:
                yield number, keys[a:b].tobytes(), pack(train[a:b]), pack(deleted[a:b])

    def correct(self, totals: pa.Table) -> None:
        """Replace the counts by those of the whole corpus.

        These come per range of keys, for the chunk's keys in rising order.
        """
        ranges = np.argsort(totals.column("range").to_numpy())
        order = np.argsort(self.keys)
        for counts, name in ((self.train, "train"), (self.deleted, "deleted")):
            packed = totals.column(name).take(pa.array(ranges)).to_pylist()
            counts[order] = np.concatenate([unpack(p) for p in packed])

    def of_tokens(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token, the count of its pair, of its context and of the word."""
        word, pair = counts[self.places].reshape(2, -1)
        return pair, word[self.before], word


def pack(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs, first bytes first: the
    others are mostly zero and compress to nothing.  The last byte is the width."""
    values = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    width = values.itemsize
    return values.view(np.uint8).reshape(-1, width).T.tobytes() + bytes([width])


def unpack(packed: bytes) -> np.ndarray:
    width = packed[-1]
    planes = np.frombuffer(packed, np.uint8, len(packed) - 1).reshape(width, -1)
    return np.ascontiguousarray(planes.T).view(f"<u{width}").ravel().astype(np.int64)


def add_up_range(pieces: pa.Table) -> pa.Table:
    """Totals of one range of keys, for each chunk in the order of its own keys.

    The first row also has the range's number of known words and of their tokens.
    """
    keys = [np.frombuffer(k, np.uint64) for k in pieces.column("keys").to_pylist()]
    places, known = pd.factorize(np.concatenate(keys))
    totals = [np.bincount(places, np.concatenate([unpack(c) for c in pieces.column(name).to_pylist()]), len(known))
              .astype(np.int64) for name in ("train", "deleted")]
    words = known & np.uint64(1) == 0
    sums = [int((totals[0][words] > 0).sum()), int(totals[0][words].sum()), int(totals[1][words].sum())]
    places = np.split(places, np.cumsum([len(k) for k in keys])[:-1])
    by_chunk: dict[int, list[int]] = {}
    for piece, chunk in enumerate(pieces.column("chunk").to_pylist()):
        by_chunk.setdefault(chunk, []).append(piece)
    rows = []
    for own in by_chunk.values():
        at = places[own[0]]
        if len(own) > 1:  # a chunk whose rows were read in several parts
            _, first = np.unique(np.concatenate([keys[k] for k in own]), return_index=True)
            at = np.concatenate([places[k] for k in own])[first]
        rows.append([pack(total[at]) for total in totals])
    names = ("words", "tokens", "deleted_tokens")
    return pa.table({"range": [pieces.column("range")[0].as_py()] * len(rows), "chunk": list(by_chunk)}
                    | {n: pa.array(c, pa.binary()) for n, c in zip(("train", "deleted"), zip(*rows))}
                    | {n: pa.array([s] + [0] * (len(rows) - 1), pa.int64()) for n, s in zip(names, sums)})


def estimates(pair, context, word, tokens: int, words: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Share of the pair in its context, of the word in all tokens, and the equal share."""
    return pair / np.maximum(context, 1), word / max(tokens, 1), 1 / (words + 1)


def context_level(context: np.ndarray) -> np.ndarray:
    """0 for an unseen context, else one more than the binary logarithm of its count."""
    return np.frexp(context.astype(float))[1]


def learn_weights(held: pa.Table) -> np.ndarray:
    """Weights of the three estimates by context level.

    ``held`` counts held-out pairs by ``level`` and by the rounded logarithms of
    the first two estimates over the third.
    """
    level, number = (held.column(c).to_numpy() for c in ("level", "number"))
    ratios = [10 ** (held.column(c).to_numpy() * RATIO_STEP) for c in ("pair", "word")]
    values = np.column_stack([*ratios, np.ones(len(level))])
    weights = np.full((64, 3), 1 / 3)
    for _ in range(EM_STEPS):
        shares = values * weights[level]
        shares *= (number / shares.sum(1))[:, None]
        # One imagined pair for the equal share keeps unseen words possible.
        sums = np.column_stack([np.bincount(level, s, 64) for s in shares.T]) + [0, 0, 1]
        weights = sums / sums.sum(1, keepdims=True)
    # A level without held-out pairs takes the weights of the level below.
    for missing in np.setdiff1d(np.arange(1, 64), level):
        weights[missing] = weights[missing - 1]
    return weights


def in_chunks(placed: DataFrame, text_col: str, rows: int, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Add the ``chunk`` of each row with a ``place``: neighbours in a file.

    A chunk has ``rows`` rows.  Where long texts stand together it is cut by running
    bytes, so that only its last text can take it over twice ``chunk_bytes``.
    """
    block = F.xxhash64("place.file", F.floor(F.col("place.row") / rows))
    before = Window.partitionBy("block").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (placed.select(block.alias("block"), F.col("place.row").alias("row"),
                          F.octet_length(text_col).cast("long").alias("bytes"))
            .withColumn("part", F.floor(F.coalesce(F.sum("bytes").over(before), F.lit(0)) / (2 * chunk_bytes)))
            .filter("part > 0").groupBy("block", "part").agg(F.min("row").alias("row"))
            .groupBy("block").agg(F.collect_list("row").alias("cuts")))
    part = F.size(F.filter("cuts", lambda cut: cut <= F.col("place.row")))
    # One number for every few megabytes of long texts.
    return (placed.withColumn("block", block).join(F.broadcast(cuts.checkpoint()), "block", "left")
            .withColumn("chunk", F.when(F.col("cuts").isNull(), F.col("block")).otherwise(F.xxhash64("block", part)))
            .drop("block", "cuts"))


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of every row: ``id``, ``fold``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` (smoothed single words) and ``score``, the
    last two as base-10 logarithms of the text's probability."""
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    size = docs.agg(F.count("*").alias("rows"), F.sum(F.octet_length(text_col)).alias("bytes")).first()
    total = size.bytes or 0
    per_chunk = max(1, size.rows * CHUNK_BYTES // max(total, CHUNK_BYTES))
    ranges = 1 + total // 4 // KEYS_PER_RANGE
    placed = with_place(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    rows = in_chunks(placed, "text", per_chunk).select(
        "id", "text", (F.crc32(F.col("id").cast("string").cast("binary")) % 5).alias("fold"), "chunk").fillna(2, ["fold"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_batches(batch, 1, CHUNK_BYTES):
                chunks = part.column(3).to_numpy()
                cuts = [0, *(np.flatnonzero(np.diff(chunks)) + 1), len(chunks)]
                for a, b in zip(cuts[:-1], cuts[1:]):
                    own = part.slice(a, b - a)
                    packed = Counts(own.column(1).to_pylist(), own.column(2).to_numpy()).ranges(ranges)
                    for number, *content in packed:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([x], t) for x, t in zip((number, chunks[a], *content),
                                                              (pa.int64(), pa.int64(), *[pa.binary()] * 3))],
                            names=["range", "chunk", "keys", "train", "deleted"])

    path = join_path(new_workspace(spark, "language-model"), "totals")
    with shuffle_files_removed(spark):
        (rows.mapInArrow(send, f"range long, chunk long, keys binary, {COUNTS}").groupBy("range")
         .applyInArrow(add_up_range, f"range long, chunk long, {COUNTS}, words long, tokens long, deleted_tokens long")
         .write.parquet(path))
    totals = spark.read.parquet(path)
    words, tokens, deleted = totals.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("words", "tokens", "deleted_tokens"))).first()

    def on_chunks(work, schema: str) -> DataFrame:
        """Apply ``work`` to the corpus counts and the rows of every chunk."""
        def both(texts: pa.Table, own_totals: pa.Table) -> pa.Table:
            counts = Counts(texts.column("text").to_pylist(), texts.column("fold").to_numpy())
            counts.correct(own_totals)
            return work(counts, texts)

        return (rows.groupBy("chunk").cogroup(totals.select("chunk", "range", "train", "deleted").groupBy("chunk"))
                .applyInArrow(both, schema))

    def held_out(counts: Counts, _: pa.Table) -> pa.Table:
        pair, context, word = (c[counts.folds == WEIGHT_FOLD] for c in counts.of_tokens(counts.train - counts.deleted))
        by_pair, by_word, equal = estimates(pair, context, word, tokens - deleted, words)
        with np.errstate(divide="ignore"):
            # A share of zero gets a logarithm so low that it stays zero.
            ratios = [np.maximum(np.round(np.log10(share / equal) / RATIO_STEP), -10_000) for share in (by_pair, by_word)]
        table = pa.table({"level": context_level(context), "pair": ratios[0], "word": ratios[1]})
        counted = table.group_by(["level", "pair", "word"]).aggregate([([], "count_all")])
        return counted.rename_columns(["level", "pair", "word", "number"])

    with shuffle_files_removed(spark):
        held = (on_chunks(held_out, "level int, pair double, word double, number long")
                .groupBy("level", "pair", "word").agg(F.sum("number").alias("number")).toArrow())
    weights = learn_weights(held)

    def score(counts: Counts, texts: pa.Table) -> pa.Table:
        pair, context, word = counts.of_tokens(counts.train)
        shares = estimates(pair, context, word, tokens, words)
        mixed = sum(w * s for w, s in zip(weights[context_level(context)].T, shares))
        base = np.log10((word + 0.5) / (tokens + 0.5 * (words + 1)))
        add = lambda values: np.add.reduceat(values, counts.starts)
        return pa.table({"id": texts.column("id"), "fold": texts.column("fold"), "n_tokens": counts.sizes,
                         "n_known": add((word > 0).astype(np.int64)),
                         "train_tokens": np.full(len(counts.sizes), tokens),
                         "base_score": add(base), "score": add(np.log10(mixed))})

    kind = rows.schema["id"].dataType.simpleString()
    return on_chunks(score, f"id {kind}, fold long, n_tokens long, n_known long, train_tokens long, "
                            "base_score double, score double")
