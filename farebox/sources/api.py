"""API responses: captured response tables and a distributed page fetcher.

A captured response table has one row per HTTP response with ``endpoint``,
``resource`` (the feed or request), ``page``, ``status``, ``fetched_at`` and
``body``.  ``fetch_pages`` produces that shape from a live API by fetching
pages on the executors in bounded waves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.session import checkpoint_root, ship_package

PAGE_SCHEMA = "resource string, page int, status int, body string"

TASKS_PER_CORE = 4  # that the requests of a wave are dealt to at most


def successful_pages(responses: DataFrame, endpoint: str) -> DataFrame:
    """Successful responses of one endpoint, one per (resource, page).

    A page fetched successfully more than once counts once: the earliest
    fetch is kept.
    """
    ok = responses.filter((F.col("endpoint") == endpoint) & (F.col("status") == 200))
    w = Window.partitionBy("resource", "page").orderBy("fetched_at", "response_id")
    return ok.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def pages_before_first_empty(pages: DataFrame, empty: Column | None = None) -> DataFrame:
    """Pages of each resource up to, not including, its first empty page.

    A resource without an empty page keeps all of its pages.
    """
    is_empty = empty if empty is not None else (F.json_array_length("body") == 0)
    first_empty = (pages.filter(is_empty).groupBy("resource")
                        .agg(F.min("page").alias("__first_empty")))
    joined = pages.join(first_empty, "resource", "left")
    return (joined.filter(F.col("__first_empty").isNull() | (F.col("page") < F.col("__first_empty")))
                  .drop("__first_empty"))


def answered_by(fetch: Callable[[str, int], tuple[int, str]]) -> Callable[[DataFrame], DataFrame]:
    """Answer page requests on the executors with ``fetch(resource, page)``,
    which returns a status and a body."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(r, int(p), *fetch(r, int(p))) for r, p in zip(batch["resource"], batch["page"])]
            yield pd.DataFrame(rows, columns=["resource", "page", "status", "body"])

    def answer(requests: DataFrame) -> DataFrame:
        ship_package(requests.sparkSession)
        return requests.mapInPandas(run, PAGE_SCHEMA)

    return answer


def fetch_pages(spark: SparkSession, resources: Sequence[str] | DataFrame,
                answer: Callable[[DataFrame], DataFrame], wave_size: int = 8) -> DataFrame:
    """Fetch pages 1, 2, ... of each resource up to its first empty page.

    ``resources`` is a list, or a table with a column ``resource``.
    ``answer`` turns requests (``resource``, ``page``) into responses with a
    status and a body; see ``answered_by`` for a live service.  Each wave asks
    for ``wave_size`` pages per open resource in one Spark job and is
    checkpointed, so every page is fetched once even if a later step fails.
    The requests of a wave are dealt to a few tasks per core, however many there
    are, and the open resources stay on the executors.

    A status other than 200 before a resource's first empty page fails the job.
    What the service answers beyond that page has no effect.
    """
    checkpoint_root(spark)
    no_records = (F.coalesce(F.trim("body"), F.lit("")) == "") | (F.json_array_length("body") == 0)
    empty = (F.col("status") == 200) & F.coalesce(no_records, F.lit(False))
    waves = [spark.createDataFrame([], PAGE_SCHEMA + ", empty boolean")]
    if not isinstance(resources, DataFrame):
        resources = spark.createDataFrame([(r,) for r in resources], "resource string")
    open_resources, first = resources.select("resource").distinct().checkpoint(), 1
    most_tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    while count := open_resources.count():
        pages = F.explode(F.sequence(F.lit(first), F.lit(first + wave_size - 1))).alias("page")
        requests = open_resources.select("resource", pages).repartition(min(count * wave_size, most_tasks))
        wave = answer(requests).withColumn("empty", empty).checkpoint(eager=True)
        waves.append(wave)
        found = wave.groupBy("resource").agg(
            F.min(F.when(F.col("empty"), F.col("page"))).alias("end"),
            F.min(F.when(F.col("status") != 200, F.struct("page", "status"))).alias("error")).checkpoint()
        failed = found.filter("error is not null and (end is null or error.page < end)").first()
        if failed:
            raise RuntimeError(f"fetch of {failed.resource} page {failed.error.page} returned {failed.error.status}")
        open_resources = found.filter("end is null").select("resource")
        first += wave_size
    return pages_before_first_empty(reduce(DataFrame.unionByName, waves), F.col("empty")).drop("empty")


def fetch_resources(spark: SparkSession, requests: DataFrame,
                    fetch: Callable[[str], tuple[int, str]], column: str = "resource") -> DataFrame:
    """Fetch one response per request (books by key, a search, a player
    profile) on the executors; returns ``resource, status, body``.

    A status other than 200 fails the job.  Parse the bodies with
    ``json_object_values`` or ``from_json`` afterwards.
    """
    ship_package(spark)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for resource in batch["resource"]:
                status, body = fetch(resource)
                if status != 200:
                    raise RuntimeError(f"fetch of {resource} returned {status}")
                rows.append((resource, int(status), body))
            yield pd.DataFrame(rows, columns=["resource", "status", "body"])

    return requests.select(F.col(column).alias("resource")).mapInPandas(
        run, "resource string, status int, body string")
