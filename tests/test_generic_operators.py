"""Generic operators on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farebox.functions.codes import VENDOR_NAMES, map_codes
from farebox.functions.time import format_time, truncate_time
from farebox.operators import aggregates as agg
from farebox.operators import joins


def test_joins_and_aggregates(spark):
    fact = spark.createDataFrame([(1, 5.0), (2, 7.0), (2, 1.0), (9, 3.0)], "zone int, amount double")
    zones = spark.createDataFrame([(1, "A"), (2, "B")], "id int, name string")
    left = joins.left_lookup(fact, zones, fact["zone"] == zones["id"])
    assert left.filter(F.col("name").isNull()).count() == 1
    pairs = spark.createDataFrame([(1, 2), (1, 9)], "pu int, do int")
    both = joins.role_join(pairs, zones, "id", {"p": ("pu", {"name": "pu_name"}),
                                                "d": ("do", {"name": "do_name"})}, how="inner")
    assert [tuple(r) for r in both.select("pu_name", "do_name").collect()] == [("A", "B")]
    assert joins.anti_join(fact, zones.withColumnRenamed("id", "zone"), "zone").count() == 1
    newer = joins.scalar_subquery_filter(fact, fact.filter("zone = 1"), "amount")
    assert sorted(r.amount for r in newer.collect()) == [7.0]
    means = fact.groupBy("zone").agg(agg.mean_of("amount").alias("mean"))
    assert {r.zone: r.mean for r in means.collect()}[2] == 4.0


def test_codes_and_time_functions(spark):
    df = spark.createDataFrame([(1,), (3,), (None,)], "v int")
    names = [r[0] for r in df.select(map_codes("v", VENDOR_NAMES)).collect()]
    assert names == ["Creative Mobile Technologies", None, None]
    t = spark.createDataFrame([(dt.datetime(2022, 3, 13, 2, 30, 15),)], "t timestamp_ntz")
    row = t.select(truncate_time("t", "hour").alias("h"), truncate_time("t", "month").alias("m"),
                   format_time("t", "yyyy-MM").alias("f")).first()
    assert row.h == dt.datetime(2022, 3, 13, 2, 0) and row.m == dt.datetime(2022, 3, 1)
    assert row.f == "2022-03"
