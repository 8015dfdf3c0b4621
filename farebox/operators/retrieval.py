"""Exact nearest-neighbour retrieval by cosine similarity.

Questions are a stated query set: blocks of them are shipped to every task and
meet the whole store.  Each task scores its share of the store against a block
with one matrix product per Arrow batch and keeps only its own best ``k`` per
question, so the shuffle carries at most ``tasks * questions * k`` candidates; a
final per-question ranking picks the global top ``k``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import ship_package

QUESTIONS_PER_BLOCK = 10_000

SCORES_AT_ONCE = 5_000_000  # 40 MB

CANDIDATE_SCHEMA = "question_id bigint, vec_id bigint, similarity double"


def _usable(vectors: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """Rows whose vector is there, not empty, and free of NULL and NaN."""
    broken = F.exists(vec_col, lambda x: x.isNull() | F.isnan(x))
    return vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).cast("array<double>").alias("vector")) \
                  .filter((F.size("vector") > 0) & ~broken)


def _unit_rows(vectors: pd.Series) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Vectors by length: {length: (row positions, unit vectors)}; zero vectors are left out."""
    lengths = vectors.map(len).to_numpy()
    out = {}
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = np.stack(vectors.to_numpy()[rows])
        norms = np.linalg.norm(matrix, axis=1)
        out[int(length)] = rows[norms > 0], matrix[norms > 0] / norms[norms > 0, None]
    return out


class BestRows:
    """The ``k`` best rows of each question so far: highest score, then smallest id."""

    def __init__(self, questions: int, k: int):
        self.k = k
        self.questions = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0)
        self.least = np.full(questions, -np.inf)  # score that a further row must reach

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in rows with their ``scores``, one column per question."""
        enough = self.least
        if len(ids) > self.k:
            enough = np.maximum(enough, np.partition(scores, -self.k, axis=0)[-self.k])
        rows, questions = np.nonzero(scores >= enough)
        found = (np.concatenate(pair) for pair in (
            (self.questions, questions), (self.ids, ids[rows]), (self.scores, scores[rows, questions])))
        questions, ids, scores = found
        order = np.lexsort((ids, -scores, questions))
        rank = np.arange(len(order)) - np.searchsorted(questions[order], questions[order])
        kept = order[rank < self.k]
        self.questions, self.ids, self.scores = questions[kept], ids[kept], scores[kept]
        last = order[rank == self.k - 1]
        self.least[questions[last]] = scores[last]


def top_k_cosine(questions: DataFrame, store: DataFrame, k: int, id_col: str = "vec_id",
                 vec_col: str = "embedding") -> DataFrame:
    """For each question, the ``k`` store rows most similar by cosine.

    Returns ``question_id, rank, vec_id, similarity``.  Vectors that are NULL,
    hold a NULL or NaN, have zero norm or differ in length from the question
    are left out of that pair.  Ties go to the smaller id.
    """
    ship_package(store.sparkSession)
    asked = _usable(questions, id_col, vec_col)
    blocks = 1 + asked.count() // QUESTIONS_PER_BLOCK
    candidates = reduce(DataFrame.union, [
        _candidates(asked.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block), _usable(store, id_col, vec_col), k)
        for block in range(blocks)])
    w = Window.partitionBy("question_id").orderBy(F.col("similarity").desc(), F.col("vec_id").asc())
    ranked = candidates.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("question_id", F.col("rank").cast("int").alias("rank"),
                         "vec_id", "similarity")


def _candidates(questions: DataFrame, store: DataFrame, k: int) -> DataFrame:
    """Every task's ``k`` best store rows for each question of one block."""
    rows = questions.toPandas()
    shipped = store.sparkSession.sparkContext.broadcast((rows["id"].to_numpy(), _unit_rows(rows["vector"])))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        question_ids, groups = shipped.value
        best = {length: BestRows(len(asked), k) for length, (_, asked) in groups.items()}
        for batch in batches:
            ids = batch["id"].to_numpy()
            for length, (rows, vectors) in _unit_rows(batch["vector"]).items():
                if length not in groups or not len(groups[length][1]):
                    continue
                asked = groups[length][1]
                step = max(1, SCORES_AT_ONCE // len(asked))
                for start in range(0, len(rows), step):
                    part = slice(start, start + step)
                    best[length].add(ids[rows[part]], vectors[part] @ asked.T)
        for length, found in best.items():
            yield pd.DataFrame({"question_id": question_ids[groups[length][0][found.questions]],
                                "vec_id": found.ids, "similarity": found.scores})

    return store.mapInPandas(score, CANDIDATE_SCHEMA)


def chunk_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    chunk_words: int = 200) -> DataFrame:
    """Split documents into chunks of ``chunk_words`` words: ``doc_id, chunk, words``.

    The words are split once per document, before its chunks are listed.  An
    empty text is one chunk of one empty word.
    """
    split = docs.select(F.col(id_col).cast("long").alias(id_col),
                        F.split(F.trim(F.coalesce(text_col, F.lit(""))), r"\s+").alias("all_words"))
    last = F.ceil(F.size("all_words") / F.lit(chunk_words)).cast("int") - 1
    return (split.withColumn("chunk", F.explode(F.sequence(F.lit(0), last)))
            .select(id_col, "chunk", F.slice("all_words", F.col("chunk") * chunk_words + 1, chunk_words).alias("words")))


def embed_documents(docs: DataFrame, embedder, id_col: str = "doc_id", text_col: str = "text",
                    chunk_words: int = 200) -> DataFrame:
    """Split documents into chunks of ``chunk_words`` words and embed each.

    The caller's ``embedder(list_of_texts) -> list_of_vectors`` runs on Arrow
    batches in the executors.  Returns ``doc_id, chunk, text, embedding``.
    """
    ship_package(docs.sparkSession)
    chunks = chunk_documents(docs, id_col, text_col, chunk_words).select(
        id_col, "chunk", F.array_join("words", " ").alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(embedding=[np.asarray(v, dtype=np.float32) for v in embedder(batch["text"].tolist())])

    return chunks.mapInPandas(run, f"{id_col} long, chunk int, text string, embedding array<float>")


def hash_documents(docs: DataFrame, dim: int, id_col: str = "doc_id", text_col: str = "text",
                   chunk_words: int = 200) -> DataFrame:
    """Chunks with an embedding that needs no model: counts of hashed words in
    ``dim`` buckets, scaled to unit length.  Returns the same columns."""
    chunks = chunk_documents(docs, id_col, text_col, chunk_words).select(
        id_col, "chunk", F.array_join("words", " ").alias("text"),
        F.transform("words", F.lower).alias("words"))
    counted = HashingTF(inputCol="words", outputCol="counts", numFeatures=dim).transform(chunks)
    scaled = Normalizer(inputCol="counts", outputCol="unit", p=2.0).transform(counted)
    return scaled.select(id_col, "chunk", "text", vector_to_array("unit", "float32").alias("embedding"))
