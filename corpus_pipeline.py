"""Turn the documents table into an encoded training corpus.

Each stage works on all rows that the one before it kept.  Its result is written
as Parquet and read again, so a stage that fails can be repeated on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.llm import jobs
from farebox.session import join_path, new_workspace
from farebox.sources.files import read_table

STAGES = [
    ("quality classifier", jobs.keep_good_documents),
    ("exact deduplication", jobs.keep_one_of_equal),
    ("near-deduplication", jobs.keep_one_of_similar),
    ("benchmark decontamination", jobs.keep_uncontaminated),
    ("encoding and decoding", jobs.encode_kept),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder = new_workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = join_path(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
