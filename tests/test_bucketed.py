"""Tables dealt to files by a key: layout, appends and joins without a shuffle."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from farebox.session import setting
from farebox.sinks.bucketed import append_bucketed, bucket_layout, read_bucketed


def rows(spark, start, end):
    return spark.range(start, end).select(F.sha2(F.col("id").cast("string"), 256).alias("key"), "id",
                                          (F.col("id") % 2).cast("int").alias("part"))


def test_rows_are_appended_and_the_catalog_stays_as_it_was(spark, tmp_path):
    path = str(tmp_path / "table")
    assert read_bucketed(spark, path) is None
    before = spark.catalog.listTables()
    append_bucketed(rows(spark, 0, 50), path, "key", buckets=3, partition_by=["part"])
    append_bucketed(rows(spark, 50, 80), path, "key", partition_by=["part"])
    table = read_bucketed(spark, path, partition_by=["part"])
    assert bucket_layout(spark, path) == ("key", 3) and spark.catalog.listTables() == before
    assert sorted(r.id for r in table.collect()) == list(range(80))
    assert "Exchange" not in table.groupBy("key").count()._jdf.queryExecution().executedPlan().toString()


def test_an_empty_table_has_no_rows_yet(spark, tmp_path):
    path = str(tmp_path / "it's empty")
    append_bucketed(rows(spark, 0, 0), path, "key", partition_by=["part"])
    assert read_bucketed(spark, path, partition_by=["part"]) is None
    append_bucketed(rows(spark, 0, 4), path, "key", partition_by=["part"])
    assert read_bucketed(spark, path, partition_by=["part"]).count() == 4


def test_more_tasks_than_buckets_write_a_large_load(spark, tmp_path):
    path = str(tmp_path / "large")
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k"):
        append_bucketed(rows(spark, 0, 20_000), path, "key", buckets=2, partition_by=["part"])
    files = [name for _, _, names in os.walk(path) for name in names if name.endswith(".parquet")]
    assert len({name.split("-")[1] for name in files}) > 8
    table = read_bucketed(spark, path, partition_by=["part"])
    assert table.count() == table.select("key").distinct().count() == 20_000
