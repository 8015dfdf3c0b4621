"""Find long passages that repeat across documents, exactly or nearly.

Two kinds of spans are compared.  Paragraphs are long lines, and runs of shorter
lines up to a blank or a long one, so wrapped text, lists and verse count as well.
They get MinHash signatures of their word shingles; the bands are tuned so that a pair of the wanted similarity
is missed once in a thousand times at most, and paragraphs that share a band are
verified by their exact Jaccard similarity.  A passage can also stand in the
middle of different paragraphs.  For that, fixed spans of words start where a
shingle's hash is the smallest around, which is the same place in every copy, so
equal passages of 50 words or more always have an equal span.  At most 25 words
of such a passage stand before its first or after its last equal span.  They are
compared word by word: a word counts as repeated if another document has the same
words from there up to the span.

Linked spans form groups by connected components.  The document with
the smallest id keeps its spans of a group and the others lose theirs;
overlapping spans of a document are joined.

Short paragraphs count too, from five words on, which is one shingle.

Defined results: null and empty texts have no spans; a passage that repeats only
within one document is left alone; repeated rows with one identifier count as
one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from farebox.llm.batches import bounded_batches, whole_groups
from farebox.llm.components import connected_components
from farebox.session import join_path, new_workspace, ship_package, shuffle_files_removed

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SPAN_WORDS = 25  # also of a line that is a paragraph by itself
RUN_WORDS = 200  # longer runs of short lines are cut
CUT_LINES = 8  # of which one, on average, starts a new paragraph in such a run
MAX_MISSED = 1e-3
EDGE_SPANS = 4000  # whose surroundings are worked on at a time


def tuned_bands(similarity: float = SIMILARITY, missed: float = MAX_MISSED, rows: int = 2) -> int:
    """Bands of ``rows`` hashes that miss a pair this similar rarely enough."""
    return int(np.ceil(np.log(missed) / np.log(1 - similarity ** rows)))


BAND_ROWS = 2
_MULTIPLIERS = np.random.default_rng(11).integers(1 << 62, size=(tuned_bands(), BAND_ROWS), dtype=np.uint64) | np.uint64(1)


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words, from the words' hashes."""
    out = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for k in range(SHINGLE_WORDS):
        out = (out ^ words[k:k + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def smallest_of_runs(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` neighbouring values."""
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def anchors(shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where spans start: at the smallest hash of each run of 26 shingles.

    Runs lie within one text; a text's shingles with a whole span after them go
    from its start to its end in ``ends``.  A shorter text has one run.
    """
    size = SPAN_WORDS + 1
    # The position breaks ties, and tells where the smallest hash stands.
    marked = shingles >> np.uint64(32) << np.uint64(32) | np.arange(len(shingles), dtype=np.uint64)
    found = []
    if len(shingles) >= size:
        inside = np.zeros(len(shingles) + 1, np.int64)
        long = ends - starts >= size
        np.add.at(inside, starts[long], 1)
        np.add.at(inside, ends[long] - size + 1, -1)
        found.append(smallest_of_runs(marked, size)[np.cumsum(inside)[:len(shingles) - size + 1] > 0])
    short = (ends > starts) & (ends - starts < size)
    found.append(smallest_of_slices(marked, starts[short], ends[short]))
    return np.unique(np.concatenate(found) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def smallest_of_slices(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The smallest value of each slice; slices are in order and not empty."""
    if not len(starts):
        return values[:0]
    cuts = np.column_stack([starts, ends]).ravel()
    return np.minimum.reduceat(np.append(values, values[-1:]), cuts)[::2]


def span_contents(shingles: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes of the spans of 25 words that start at the given places."""
    content = np.zeros(len(at), np.uint64)
    for k in range(0, SPAN_WORDS, SHINGLE_WORDS):
        content = (content ^ shingles[at + k]) * np.uint64(0xD6E8FEB86659FD93)
        content ^= content >> np.uint64(32)
    return content


def paragraphs(text: str | None) -> tuple[list[bytes], list[tuple[int, int]]]:
    """The words of a text, and where its paragraphs start and end among them.

    A long run of short lines is cut where a line's hash says so, which is the
    same place in every copy.
    """
    words: list[bytes] = []
    cuts = [0]
    for line in (text or "").encode("utf-8").lower().split(b"\n"):
        own = line.split()
        long = len(own) >= SPAN_WORDS
        if (long or not own or len(words) - cuts[-1] >= RUN_WORDS
                and xxh3_64_intdigest(b" ".join(own)) % CUT_LINES == 0):
            cuts.append(len(words))
        words += own
        if long:
            cuts.append(len(words))
    cuts.append(len(words))
    return words, [(a, b) for a, b in zip(cuts[:-1], cuts[1:]) if b - a >= SHINGLE_WORDS]


def find_spans(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first word, number of words and content hash of all spans,
    and the bands of the paragraphs among them, which come first."""
    words: list[bytes] = []
    text_starts, lines = [], []  # of paragraphs: text, first word, words, content hash
    for number, text in enumerate(texts):
        text_starts.append(len(words))
        own, parts = paragraphs(text)
        lines += [(number, len(words) + a, b - a, xxh3_64_intdigest(b" ".join(own[a:b]))) for a, b in parts]
        words += own
    text_starts = np.array(text_starts)
    text_ends = np.append(text_starts[1:], len(words))
    shingles = shingle_hashes(word_hashes(words))

    line_text, line_first, line_size, line_content = np.array(lines, np.uint64).reshape(-1, 4).T
    first = line_first.astype(np.int64)
    last = first + line_size.astype(np.int64) - SHINGLE_WORDS + 1
    keys = []
    for band in _MULTIPLIERS:
        key = np.full(len(lines), len(keys), np.uint64)
        for multiplier in band:
            mixed = shingles * multiplier
            key = key * np.uint64(31) + smallest_of_slices(mixed ^ mixed >> np.uint64(32), first, last)
        keys.append(key)

    at = anchors(shingles, text_starts, np.maximum(text_ends - SPAN_WORDS + 1, text_starts))
    content = span_contents(shingles, at)
    text_of = np.searchsorted(text_starts, at, side="right") - 1
    numbers = np.concatenate([line_text.astype(np.int64), text_of])
    return (numbers, np.concatenate([first, at]) - text_starts[numbers],
            np.concatenate([line_size.astype(np.int64), np.full(len(at), SPAN_WORDS)]),
            np.concatenate([line_content, content]), np.column_stack(keys))


def spans(docs: DataFrame) -> DataFrame:
    """All spans of the rows' texts (``id``, ``text``)."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_batches(batch, 1):
                numbers, first, size, content, bands = find_spans(part.column(1).to_pylist())
                cuts = np.arange(len(bands) + 1) * bands.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(content.view(np.int64)), part.column(0).take(pa.array(numbers)),
                     pa.array(first.astype(np.int32)), pa.array(size.astype(np.int32)),
                     pa.concat_arrays([pa.ListArray.from_arrays(cuts.astype(np.int32), bands.view(np.int64).ravel()),
                                       pa.nulls(len(numbers) - len(bands), pa.list_(pa.int64()))])],
                    names=["content", "id", "first", "size", "bands"])

    return docs.mapInArrow(find, "content long, id long, first int, size int, bands array<long>")


def paragraph_texts(docs: DataFrame) -> DataFrame:
    """Content hash and words of all paragraphs."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_batches(batch, 1):
                lines = {}
                for text in part.column(1).to_pylist():
                    words, parts = paragraphs(text)
                    for a, b in parts:
                        line = b" ".join(words[a:b])
                        lines[xxh3_64_intdigest(line)] = line
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.fromiter(lines, np.uint64, len(lines)).view(np.int64)), pa.array(lines.values(), pa.binary())],
                    names=["content", "line"])

    return docs.mapInArrow(find, "content long, line binary")


def rarest_shingles(sets: list[np.ndarray], similarity: float) -> list[np.ndarray]:
    """Of each set, so many of its rarest members that similar sets have one in common.

    Sets of this similarity share all but a few members.  In one order for all
    sets, at least one shared member is therefore among the first few of both.
    """
    sizes = np.array([len(s) for s in sets])
    _, numbers, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.lexsort((numbers, counts[numbers], np.repeat(np.arange(len(sets)), sizes)))
    starts = np.cumsum(sizes) - sizes
    kept = sizes - np.ceil(similarity * sizes).astype(np.int64) + 1
    return [numbers[order[a:a + n]] for a, n in zip(starts, kept)]


def _similar(lines: list[bytes], similarity: float) -> list[tuple[int, int]]:
    """Links by exact Jaccard similarity that join all lines reachable over such links."""
    sets = [np.unique(shingle_hashes(word_hashes(line.split()))) for line in lines]
    rare = rarest_shingles(sets, similarity)
    holders: dict[int, list[int]] = {}
    for number, members in enumerate(rare):
        for member in members.tolist():
            holders.setdefault(member, []).append(number)
    links, left = [], np.ones(len(lines), bool)
    for start in range(len(lines)):
        open_ends = [start] if left[start] else []
        left[start] = False
        while open_ends:
            at = open_ends.pop()
            near = set()
            for member in rare[at].tolist():
                # Lines that are linked already need no further link.
                holders[member] = [k for k in holders[member] if left[k]]
                near.update(holders[member])
            if not near:
                continue
            found = np.array(sorted(near))
            sizes = np.array([len(sets[k]) for k in found])
            shared = np.add.reduceat(np.isin(np.concatenate([sets[k] for k in found]), sets[at]),
                                     np.cumsum(sizes) - sizes, dtype=np.int64)
            close = found[shared >= similarity * (sizes + len(sets[at]) - shared)]
            links += ((at, int(k)) for k in close)
            open_ends += close.tolist()
            left[close] = False
    return links


def similar_paragraphs(docs: DataFrame, found: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links between contents of different paragraphs that are similar enough."""
    # One column per band keeps this a hash aggregate, which combines copies
    # of a common line before they are shuffled.
    keys = (found.filter("bands is not null").groupBy("content")
            .agg(*[F.first(F.col("bands")[k]).alias(f"band_{k}") for k in range(len(_MULTIPLIERS))])
            .select("content", F.explode(F.array(*[f"band_{k}" for k in range(len(_MULTIPLIERS))])).alias("band")))

    def colliding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            bands, contents = (c.to_numpy().view(np.uint64) for c in rows.columns)
            starts = np.flatnonzero(np.append(True, bands[1:] != bands[:-1]))
            sizes = np.diff(np.append(starts, len(bands)))
            # A bucket is named for its members, so that the same ones under
            # another band are verified once.
            names = np.repeat(np.add.reduceat(contents * np.uint64(0x9E3779B97F4A7C15), starts), sizes)
            shared = np.repeat(sizes > 1, sizes)
            yield pa.RecordBatch.from_pydict({"bucket": names[shared].view(np.int64),
                                              "content": contents[shared].view(np.int64)})

    path = join_path(new_workspace(docs.sparkSession, "paragraphs"), "collisions")
    (keys.select("band", "content").repartition("band").sortWithinPartitions("band")
     .mapInArrow(colliding, "bucket long, content long").distinct().write.parquet(path))
    collisions = docs.sparkSession.read.parquet(path)
    lines = (paragraph_texts(docs)
             .join(collisions.select("content").distinct().hint("shuffle_hash"), "content", "left_semi")
             .groupBy("content").agg(F.first("line").alias("line")))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            buckets, contents = rows.column(0).to_numpy(), rows.column(1).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(buckets)) + 1), len(buckets)]
            links = [(contents[a + i], contents[a + j]) for a, b in zip(cuts[:-1], cuts[1:])
                     for i, j in _similar(rows.column(2)[a:b].to_pylist(), similarity)]
            yield pa.RecordBatch.from_pydict(
                {name: pa.array([link[k] for link in links], pa.int64()) for k, name in enumerate("ab")})

    return (collisions.join(lines, "content").select("bucket", "content", "line")
            .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(verify, "a long, b long").distinct())


def words_around(hashes: np.ndarray, first: np.ndarray, content: np.ndarray,
                 side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the 25 words before (side -1) or after (1) each span, and hashes
    of all words from there up to the span."""
    places, runs = [], []
    run = content * (side + 4).astype(np.uint64)
    at = np.where(side < 0, first - 1, first + SPAN_WORDS)
    for _ in range(SPAN_WORDS):
        inside = (at >= 0) & (at < len(hashes))
        at, side = at[inside], side[inside]
        run = (run[inside] ^ hashes[at]) * np.uint64(0x9E3779B97F4A7C15)
        run ^= run >> np.uint64(29)
        places.append(at)
        runs.append(run)
        at = at + side
    return np.concatenate(places), np.concatenate(runs)


def open_sides(equal: DataFrame) -> DataFrame:
    """The sides of equal spans (``id``, ``first``, ``content``, ``stays``) where more words may repeat.

    Where another equal span adjoins, it covers the words in between, unless it stays
    and this one does not.  Covered sides matter only as the other copy of an open
    one.  Copies with the same spans next to them have the same words there, so the
    first and the last of them will do.
    """
    order = Window.partitionBy("id").orderBy("first")

    def next_to(step: int) -> F.Column:
        distance = F.lead("first", step).over(order) - F.col("first")
        covers = F.col("stays") | ~F.lead("stays", step).over(order)
        near = order.rangeBetween(*sorted((step, 2 * SPAN_WORDS * step)))
        return F.struct(F.bit_xor("content").over(near).alias("next"),
                        (covers & (F.abs(distance) <= SPAN_WORDS)).alias("covered"))

    sides = (equal.distinct().select("*", next_to(-1).alias("before"), next_to(1).alias("after"))
             .select("id", "first", "content", F.explode(F.array(
                 F.struct(F.lit(-1).alias("side"), F.col("before").alias("beside")),
                 F.struct(F.lit(1).alias("side"), F.col("after").alias("beside")))).alias("s"))
             .select("id", "first", "content", "s.side", "s.beside.*"))
    place = F.struct("id", "first")
    is_open = F.coalesce(~F.col("covered"), F.lit(True))
    covered = (sides.filter(~is_open).groupBy("content", "side", "next")
               .agg(F.min(place).alias("least"), F.max(place).alias("most"))
               .select("content", "side", F.explode(F.array_distinct(F.array("least", "most"))).alias("place"))
               .select("place.id", "place.first", "content", "side"))
    ends = sides.filter(is_open).select("id", "first", "content", "side")
    return ends.unionByName(covered.join(ends.select("content", "side").distinct(), ["content", "side"], "left_semi"))


def edge_words(docs: DataFrame, equal: DataFrame) -> DataFrame:
    """The words around equal spans (as for ``open_sides``), by ``content``
    that is equal where all words up to an equal span are."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_batches(batch, 1):
                held, rows = [], 0
                for number, text, first, content, side in zip(*(column.to_pylist() for column in part.columns)):
                    hashes = word_hashes(text.encode("utf-8").lower().split())
                    first, content, side = np.array(first), np.array(content).view(np.uint64), np.array(side)
                    # Another row with the same identifier can have other words there.
                    inside = first + SPAN_WORDS <= len(hashes)
                    first, content, side = first[inside], content[inside], side[inside]
                    same = span_contents(shingle_hashes(hashes), first) == content
                    spans = first[same], content[same], side[same]
                    for k in range(0, len(spans[0]), EDGE_SPANS):
                        places, runs = words_around(hashes, *(c[k:k + EDGE_SPANS] for c in spans))
                        held.append((runs.view(np.int64), np.full(len(runs), number), places.astype(np.int32)))
                        rows += len(runs)
                        if rows >= EDGE_SPANS * SPAN_WORDS:
                            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], names=names)
                            held, rows = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], names=names)

    names = ["content", "id", "first"]
    by_text = open_sides(equal).groupBy("id").agg(F.collect_list(F.struct("first", "content", "side")).alias("spans"))
    return (docs.filter("text is not null").join(by_text.hint("shuffle_hash"), "id")
            .select("id", "text", "spans.first", "spans.content", "spans.side")
            .mapInArrow(find, "content long, id long, first int"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      similarity: float = SIMILARITY) -> DataFrame:
    """``id``, ``first_word``, ``last_word`` and ``stays`` of repeated passages.

    A passage stays in the document with the smallest id; removing the others
    leaves it in that document alone.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = join_path(new_workspace(spark, "paragraphs"), "spans")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    spans(rows).write.parquet(path)
    found = spark.read.parquet(path)

    folder = new_workspace(spark, "paragraphs")
    with shuffle_files_removed(spark):
        roots = connected_components(similar_paragraphs(rows, found, similarity))
        groups = found.groupBy("content").agg(F.min("id").alias("least"), F.max("id").alias("most"))
        linked = groups.join(roots, F.col("content") == F.col("node")).groupBy("root").agg(
            F.min("least").alias("least"), F.max("most").alias("most"))
        alone = groups.filter("most > least").join(roots, F.col("content") == F.col("node"), "left_anti")
        repeated = (roots.join(linked.filter("most > least"), "root").select(F.col("node").alias("content"), "least")
                    .union(alone.select("content", "least")))
        # Few spans repeat: a hash table of those avoids sorting all the others.
        (found.join(repeated.hint("shuffle_hash"), "content")
         .select("id", "first", (F.col("first") + F.col("size") - 1).alias("last"), (F.col("id") == F.col("least")).alias("stays"),
                 F.when(F.col("bands").isNull(), F.col("content")).alias("equal")).write.parquet(join_path(folder, "members")))
        members = spark.read.parquet(join_path(folder, "members"))
        equal = members.filter("equal is not null").select("id", "first", F.col("equal").alias("content"), "stays")
        edge_words(rows, equal).write.parquet(join_path(folder, "edges"))
        edges = spark.read.parquet(join_path(folder, "edges"))
        shared = edges.groupBy("content").agg(F.min("id").alias("least"), F.max("id").alias("most")).filter("most > least")
        (edges.join(shared.hint("shuffle_hash"), "content")
         .select("id", "first", F.col("first").alias("last"), (F.col("id") == F.col("least")).alias("stays"))
         .distinct().write.parquet(join_path(folder, "repeated-edges")))
    members = members.drop("equal").union(spark.read.parquet(join_path(folder, "repeated-edges")))

    before = Window.partitionBy("id", "stays").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("id", "stays").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)
    return (members.withColumn("new", (F.col("first") > F.coalesce(F.max("last").over(before), F.lit(-2)) + 1).cast("int"))
            .withColumn("stretch", F.sum("new").over(upto))
            .groupBy("id", "stays", "stretch")
            .agg(F.min("first").alias("first_word"), F.max("last").alias("last_word"))
            .select("id", "first_word", "last_word", "stays"))
