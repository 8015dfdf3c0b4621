"""The document vector store that retrieval reads.

Documents are split into chunks of whole words covering the entire text, and
every chunk is embedded.  The embedder is a parameter: any callable from a
list of texts to a list of vectors, run on the executors.  Without one, chunks
are embedded by hashing their words, so the store can be built and tested
without a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.retrieval import embed_documents, hash_documents
from farebox.plans.common import Workspace
from farebox.sinks.tables import replace_table
from farebox.sources.files import read_table


def document_embeddings(spark: SparkSession, sf_dir: str, chunk_words: int = 200,
                        dim: int = 64, embedder=None) -> DataFrame:
    """Replace the vector store with one embedded row per document chunk."""
    ws = Workspace(spark, "document_embeddings")
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    store = embed_documents(docs, embedder, chunk_words=chunk_words) if embedder \
        else hash_documents(docs, dim, chunk_words=chunk_words)
    return replace_table(store, ws.path("document_store"))
