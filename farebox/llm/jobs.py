"""The jobs over the tables of a data folder, each a function of
``(spark, sf_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import (
    bpe, decontamination, fill_in_middle, importance_resampling, interpolated_lm, license_scan, line_dedup,
    paragraph_dedup, quality_classifier, simhash_dedup, stream_dedup, token_histogram, url_filters,
)
from farebox.llm.license_texts import NOTICES, PHRASES
from farebox.sources.files import read_table

MIN_QUALITY = 0.3

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _vocabulary(name: str, folder: str | None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filters.judge_urls(read_table(spark, sf_dir, "pages", ["page_id", "url"]), rules,
                                  keep=("page_id",))


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    vocabulary = _vocabulary("word_bpe_49k.json", tokenizer_dir).decode("utf-8")
    return bpe.encode_texts(docs, vocabulary).select(
        "doc_id", F.floor(F.length("token_ids") / 4).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def token_length_totals(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Exact histogram of encoded document lengths with totals for every context limit."""
    docs = read_table(spark, sf_dir, "documents", ["text"])
    return token_histogram.length_histogram(
        token_histogram.encoded_lengths(docs, _vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir)))


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named or quoted in each document."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    found = license_scan.scan_licenses(docs, NOTICES, PHRASES).withColumns({
        "phrases": F.filter("matches", lambda m: m.phrase),
        "labelled": F.filter("matches", lambda m: m.covered >= license_scan.MIN_COVERED)})

    def labels(matches: str) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(matches).label)), ",")

    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.col("phrases").first).alias("first_word"),
        F.array_max(F.col("phrases").first).alias("last_word"),
        labels("phrases").alias("base_labels"), labels("labelled").alias("labels"),
        F.coalesce(F.array_max(F.col("matches").covered), F.lit(0.0)).alias("score"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near-duplicates of each document."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    return simhash_dedup.near_duplicates(docs).select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of equal documents and the one of each group that stays."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    return stream_dedup.duplicate_groups(docs).select(
        F.col("id").alias("doc_id"), F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("place") == F.col("keep.place")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages that stand in documents, also with substituted words."""
    found = decontamination.find_passages(read_table(spark, sf_dir, "documents", ["doc_id", "text"]),
                                          read_table(spark, sf_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "first_word", "similarity")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of each document, learned from four fifths of the labels."""
    scores = quality_classifier.score_documents(read_table(spark, sf_dir, "documents", ["doc_id", "text"]),
                                                read_table(spark, sf_dir, "labels", ["doc_id", "quality"]))
    return scores.select(F.col("id").alias("doc_id"),
                         (quality_classifier.fold_of(F.col("id")) == 0).alias("held_out"), "score",
                         (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of each document under a word-pair model of the corpus."""
    scores = interpolated_lm.score_texts(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
    return scores.select(F.col("id").alias("doc_id"), (F.col("fold") == interpolated_lm.TEST_FOLD).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Long passages that stand in several documents, and which copy stays."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    return paragraph_dedup.repeated_passages(docs).withColumnRenamed("id", "doc_id")


def target_like_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weight of each document by its likeness to the benchmark, and the tenth that is drawn."""
    drawn = importance_resampling.resample(read_table(spark, sf_dir, "documents", ["doc_id", "text"]),
                                           read_table(spark, sf_dir, "benchmark", ["text"]))
    return drawn.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")


def infilling_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document rearranged for filling in its middle, and of the text restored from that."""
    rows = fill_in_middle.rearrange(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
    return rows.select(
        F.col("id").alias("doc_id"), F.col("n_units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def remaining_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines that each document loses to an earlier one, and a digest of what remains."""
    rows = line_dedup.drop_repeated_lines(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
    return rows.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return quality_classifier.drop_low_quality(
        docs, read_table(spark, sf_dir, "labels", ["doc_id", "quality"]), MIN_QUALITY)


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal documents."""
    return stream_dedup.drop_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near-duplicates."""
    return simhash_dedup.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_kept(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids and the text decoded from them."""
    return bpe.encode_texts(docs, _vocabulary("word_bpe_49k.json", None).decode("utf-8"))
