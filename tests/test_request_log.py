"""Fetching single resources run after run; the services are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.plans.book_fetch import fetch_books, fetched_books
from farebox.plans.common import Workspace
from farebox.sources.request_log import request_log, requests_sent

BOOK = '{"title": "T", "number_of_pages": 12, "authors": [{"name": "A"}]}'


def service(failing=()):
    """Knows keys that start with k; those in ``failing`` give an error."""
    def answer(requests):
        status = F.when(F.col("resource").isin(*failing), 500).when(F.col("resource").startswith("k"), 200).otherwise(404)
        return requests.withColumn("status", status).withColumn("body", F.when(F.col("status") == 200, BOOK))
    return answer


def keys(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "resource string")


def test_later_runs_ask_only_for_keys_without_an_answer(spark, tmp_path):
    ws = Workspace(spark, "books", root=str(tmp_path))
    assert fetch_books(ws, keys(spark, "k1", "k2", "k2", "x", None), service(failing=["k2"])) == 3
    assert fetch_books(ws, keys(spark, "k1", "k2", "x", "k3"), service()) == 2
    assert fetch_books(ws, keys(spark, "k1", "k2", "x", "k3"), service()) == 0
    assert {tuple(r)[:5] for r in fetched_books(ws).collect()} == {
        ("k1", 1, 1, "found", "T"), ("k2", 1, 2, "found", "T"), ("x", 1, 1, "unknown", None), ("k3", 2, 1, "found", "T")}
    assert [r.requests for r in requests_sent(spark, ws.path("requests")).orderBy("run").collect()] == [3, 2, 0]


def test_a_run_that_fails_is_repeated_as_if_it_had_not_been(spark, tmp_path):
    ws = Workspace(spark, "books", root=str(tmp_path))

    def broken(requests):
        return service()(requests).withColumn("body", F.raise_error(F.lit("no connection")).cast("string"))

    with pytest.raises(Exception, match="no connection"):
        fetch_books(ws, keys(spark, "k1"), broken)
    assert request_log(spark, ws.path("requests")).count() == 0
    assert fetch_books(ws, keys(spark, "k1"), service()) == 1
    assert [(r.first_run, r.times_asked) for r in fetched_books(ws).collect()] == [(1, 1)]
