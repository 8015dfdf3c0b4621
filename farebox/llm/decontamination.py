"""Find benchmark passages in documents, also where words were substituted.

Words are compared through spaced seeds: masks that take five words of a window
and ignore the others.  Seeds of the benchmark and of the documents meet in a
join.  Around each hit the passage is laid over the document, and the equal
words of its best stretch are counted, so a part of a long passage is found too.
The two masks are chosen so that a passage of 15 words or more always keeps a hit
when up to a fifth of its words are substituted, wherever these stand.

Everything runs on DataFrame functions.  Defined results: null and empty texts
match nothing; a passage of fewer than six words is too short for a mask and is
found where exactly its words stand; a passage that stands in a document several
times is reported for each place; repeated documents are reported each; repeated
benchmark rows count once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.places import with_place, without

MASKS = ("111101", "10011101")
WHOLE = ("1", "11", "111", "1111", "11111")  # for passages that no mask fits
MIN_SIMILARITY = 0.8
STRETCH_WORDS = 20  # of a passage that suffice, or all words of a shorter one
SEEDS_PER_BLOCK = 500_000  # about 25 MB when broadcast

WORD_HASHES = r"""transform(split(regexp_replace(lower({text}), '^[^\\p{{L}}\\p{{N}}]+', ''),
                                 '[^\\p{{L}}\\p{{N}}]+'), w -> xxhash64(w))"""


def _seeds(words: str, at: str, masks: Sequence[str]) -> F.Column:
    """One hash per mask of the words from position ``at``; null beyond the end."""
    hashes = []
    for mask in masks:
        taken = ", ".join(f"{words}[{at} + {k}]" for k, bit in enumerate(mask) if bit == "1")
        number = (*MASKS, *WHOLE).index(mask)
        hashes.append(f"if({at} + {len(mask)} <= size({words}), xxhash64({number}, {taken}), null)")
    return F.expr(f"array({', '.join(hashes)})")


def _with_seeds(df: DataFrame, words: str, at: str, masks: Sequence[str] = MASKS) -> DataFrame:
    shortest = min(map(len, masks))
    return (df.filter(F.size(words) >= shortest)
            .withColumn(at, F.explode(F.expr(f"sequence(0, size({words}) - {shortest})")))
            .withColumn("seed", F.explode(_seeds(words, at, masks))))


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", passage_col: str = "text") -> DataFrame:
    """``id``, ``place``, ``item``, ``first_word`` and ``similarity`` of each passage found.

    ``first_word`` is where the passage begins in the document, or would begin
    if only a part of it is there, and ``similarity`` the share of equal words in
    the passage's best stretch.
    """
    rows = with_place(docs).select(F.col(id_col).alias("id"), "place", F.col(text_col).alias("text"))
    return _find(rows, benchmark.select(F.col(item_col).alias("item"), F.col(passage_col).alias("passage")))


def _find(rows: DataFrame, benchmark: DataFrame) -> DataFrame:
    passages = (benchmark.distinct()
                .select("item", F.xxhash64("item", "passage").alias("item_key"),
                        F.array_remove(F.expr(WORD_HASHES.format(text="passage")), F.xxhash64(F.lit("")))
                        .alias("item_words")))
    short = (passages.filter(F.size("item_words").between(1, len(WHOLE))).withColumn("item_at", F.lit(0))
             .withColumn("seed", F.get(_seeds("item_words", "item_at", WHOLE), F.size("item_words") - 1)))
    seeds = (_with_seeds(passages, "item_words", "item_at").filter("seed is not null").unionByName(short)
             .select("seed", "item_key", "item_at", F.size("item_words").alias("length")))
    found = seeds.agg(F.count("*").alias("n"),
                      F.collect_set(F.when(F.col("length") <= len(WHOLE), F.col("length"))).alias("short")).first()
    masks = [*MASKS, *(WHOLE[length - 1] for length in sorted(found.short))]
    blocks = 1 + found.n // SEEDS_PER_BLOCK
    block = F.pmod(F.xxhash64("item_key", "item_at", "seed"), F.lit(blocks))

    places = _with_seeds(rows.select("id", "place", F.expr(WORD_HASHES.format(text="text")).alias("words")),
                         "words", "at", masks)
    # The benchmark is a stated set of queries: each block of it is small enough
    # to broadcast and meets all documents.
    hits = reduce(DataFrame.union, [
        places.join(F.broadcast(seeds.filter(block == number)), "seed")
        .withColumn("start", F.col("at") - F.col("item_at"))
        .select("id", "place", "item_key", "start",
                F.expr("slice(words, greatest(start, 0) + 1, length + least(start, 0))").alias("found"))
        for number in range(blocks)])
    equal = F.expr("""transform(sequence(0, size(found) - 1),
                                k -> cast(found[k] = item_words[k - least(start, 0)] as int))""")
    best = F.expr("""array_max(transform(sequence(0, greatest(size(equal) - stretch, 0)),
                                         k -> aggregate(slice(equal, k + 1, stretch), 0, (n, x) -> n + x)))""")
    # Exploding an array of one value computes it once; a plain column would be
    # computed again wherever the next expression uses it.
    return (hits.join(passages, "item_key").withColumn("equal", F.explode(F.array(equal)))
            .withColumn("stretch", F.least(F.size("item_words"), F.lit(STRETCH_WORDS)))
            .select("id", "place", "item", F.col("start").alias("first_word"),
                    F.explode(F.array(best / F.col("stretch"))).alias("similarity"))
            .filter(F.col("similarity") >= MIN_SIMILARITY).distinct())


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                      item_col: str = "item_id", passage_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with their columns as they are."""
    name = "place of the row"
    placed = with_place(docs, name)
    rows = placed.select(F.lit(None).alias("id"), F.col(name).alias("place"), F.col(text_col).alias("text"))
    found = _find(rows, benchmark.select(F.col(item_col).alias("item"), F.col(passage_col).alias("passage")))
    return without(placed, name, found.select("place").distinct())
