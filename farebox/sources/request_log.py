"""Fetch single resources from a service, asking only for what is missing.

A log of all requests lasts from run to run.  A resource that got an answer is
never asked for again; that it does not exist (status 404) is an answer too.
Failed requests are sent again by the next run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import join_path
from farebox.sinks.tables import read_or_none
from farebox.sources.paths import path_exists

ANSWERS = (200, 404)


def requests_sent(spark: SparkSession, folder: str) -> DataFrame:
    """``run`` and the number of ``requests`` of each finished run."""
    found = read_or_none(spark, join_path(folder, "runs"))
    return found if found is not None else spark.createDataFrame([], "run int, requests long")


def request_log(spark: SparkSession, folder: str) -> DataFrame:
    """``run``, ``resource``, ``status`` and ``body`` of every request of finished runs."""
    path, schema = join_path(folder, "answers"), "resource string, status int, body string, run int"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).join(requests_sent(spark, folder).select("run"), "run", "left_semi")


def fetch_missing(wanted: DataFrame, answer: Callable[[DataFrame], DataFrame], folder: str,
                  keep: Callable[[DataFrame, int], None] | None = None) -> int:
    """Ask for the wanted resources (column ``resource``) that no earlier run got an
    answer for; returns the number of requests.

    ``answer`` turns a table of resources into one with ``status`` and ``body``.
    ``keep`` gets this run's answers and number, to store what it needs of them.
    The run counts once all of this is done: after a failure it is repeated
    under the same number and replaces what it had stored.
    """
    spark = wanted.sparkSession
    run = requests_sent(spark, folder).count() + 1
    answered = request_log(spark, folder).filter(F.col("status").isin(*ANSWERS)).select("resource")
    missing = wanted.select("resource").filter("resource is not null").distinct().join(answered, "resource", "left_anti")
    path = join_path(folder, "answers", f"run={run}")
    answer(missing).select("resource", "status", "body").write.mode("overwrite").parquet(path)
    answers = spark.read.parquet(path)
    if keep:
        keep(answers, run)
    count = answers.count()
    spark.createDataFrame([(run, count)], "run int, requests long").coalesce(1).write.mode("append").parquet(
        join_path(folder, "runs"))
    return count
