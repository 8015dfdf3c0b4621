"""Fetch books by key from a book service, run after run.

Three tables last from run to run: the log of requests, the number of requests
of each run, and the books found.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.plans.api_ingest import BOOK_RECORD
from farebox.plans.common import Workspace
from farebox.sources.paths import path_exists
from farebox.sources.request_log import fetch_missing, request_log

BOOK_FIELDS = ("title", "number_of_pages", "publish_date")


def fetch_books(ws: Workspace, keys: DataFrame, answer: Callable[[DataFrame], DataFrame]) -> int:
    """Ask for the books of ``keys`` (column ``resource``) that are still unanswered
    and add those found to the books table; returns the number of requests."""
    def store(answers: DataFrame, run: int) -> None:
        books = answers.filter("status = 200").select(F.col("resource").alias("bib_key"), F.from_json("body", BOOK_RECORD).alias("book"))
        books.select("bib_key", *[f"book.{name}" for name in BOOK_FIELDS]).write.mode("overwrite").parquet(
            ws.path(f"books/run={run}"))

    return fetch_missing(keys, answer, ws.path("requests"), store)


def fetched_books(ws: Workspace) -> DataFrame:
    """One row per key ever asked for: since when, how often, with what outcome, and the book."""
    asked = request_log(ws.spark, ws.path("requests")).groupBy(F.col("resource").alias("bib_key")).agg(
        F.min("run").alias("first_run"), F.count("*").cast("int").alias("times_asked"),
        F.max_by("status", "run").alias("status"))
    outcome = F.when(F.col("status") == 200, "found").when(F.col("status") == 404, "unknown").otherwise("failed")
    schema = "bib_key string, title string, number_of_pages long, publish_date string"
    books = (ws.spark.read.schema(schema).parquet(ws.path("books")) if path_exists(ws.spark, ws.path("books"))
             else ws.spark.createDataFrame([], schema))
    return asked.withColumn("outcome", outcome).join(books.select("bib_key", *BOOK_FIELDS), "bib_key", "left").select(
        "bib_key", "first_run", "times_asked", "outcome", *BOOK_FIELDS)
