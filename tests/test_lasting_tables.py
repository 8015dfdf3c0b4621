"""Loads that run again and again on tables that last, on made-up rows and on
the smallest data folder."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from farebox.functions.hashing import row_hash_hex, surrogate_key
from farebox.operators import quality
from farebox.plans import for_hire, restatements, warehouse
from farebox.plans.common import Workspace
from farebox.sinks.tables import check_contract, clustered_by_time

FACT = "trip_id string, pickup_datetime timestamp_ntz, amount int"


def _fact(spark, rows, schema=FACT):
    table = spark.createDataFrame([(r[0], None, *r[2:]) for r in rows], schema)
    times = spark.createDataFrame([(r[0], r[1]) for r in rows], "trip_id string, at string")
    return table.join(times, "trip_id").withColumn("pickup_datetime", F.col("at").cast("timestamp_ntz")).drop("at")


def test_a_later_load_without_a_column_keeps_its_values(spark, tmp_path):
    ws, path = Workspace(spark, "merge_test"), str(tmp_path / "fact")
    warehouse.merge_fact_increment(ws, path, _fact(spark, [("a", "2022-01-01 00:00:00", 1)]))
    wider = _fact(spark, [("b", "2022-01-02 00:00:00", 2, 7)], FACT + ", surcharge int")
    assert warehouse.merge_fact_increment(ws, path, wider) == {"inserted": 1, "replaced": 0}
    warehouse.merge_fact_increment(ws, path, _fact(spark, [("c", "2022-01-03 00:00:00", 3)]))
    rows = {r.trip_id: (r.amount, r.surcharge) for r in warehouse.stored_fact(spark, path).collect()}
    assert rows == {"a": (1, None), "b": (2, 7), "c": (3, None)}


def test_the_fact_lasts_from_run_to_run(spark, small_dir, tmp_path):
    path = str(tmp_path / "fct_trips")
    first = warehouse.incremental_fact_rerun(spark, small_dir, target=path)
    rows = sorted(map(str, first.collect()))
    again = warehouse.trip_fact_incremental(spark, small_dir, target=path)
    assert sorted(map(str, again.collect())) == rows


def test_mart_questions_read_an_existing_mart(spark, small_dir, tmp_path):
    mart = str(tmp_path / "mart")
    warehouse.monthly_zone_revenue(spark, small_dir).write.parquet(mart)
    nowhere = str(tmp_path / "no_input_tables")
    assert warehouse.mart_row_count(spark, nowhere, mart=mart).first()[0] == spark.read.parquet(mart).count()
    assert warehouse.trips_in_month(spark, nowhere, mart=mart).count() == 1
    assert warehouse.best_month_by_zone(spark, nowhere, mart=mart).count() > 0


def test_zone_service_mix_counts_every_trip(spark, small_dir):
    mix = for_hire.zone_service_mix(spark, small_dir)
    sums = mix.agg(F.sum("fhv_trips"), F.sum(F.col("yellow_trips") + F.col("green_trips"))).first()
    assert sums[0] == for_hire.stage_fhv_trips(spark, small_dir).count()
    assert sums[1] == warehouse.trips_clean(spark, small_dir).count()


def test_equal_zeros_get_equal_ids(spark):
    rows = spark.createDataFrame([(0.0, "-0.0"), (-0.0, "-0.0"), (0.0, "0.0")], "fare double, note string")
    ids = [r[0] for r in rows.select(row_hash_hex(["fare"])).collect()]
    assert len(set(ids)) == 1
    assert rows.select(surrogate_key(["fare", "note"])).distinct().count() == 2


def test_a_month_is_stored_in_few_files(spark, tmp_path):
    path = str(tmp_path / "months")
    trips = spark.range(0, 8000, 1, 16).selectExpr(
        "date_add(date'2022-01-01', cast(id % 4 as int) * 31) as month", "id")
    clustered_by_time(trips, "month", "id").write.partitionBy("month").parquet(path)
    files = [name for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")]
    assert len(files) == 4


def test_contract_breaches_and_the_rows_that_fail_a_check(spark):
    rows = spark.createDataFrame([(1, "a"), (1, None), (3, "b")], "id int, name string")
    with pytest.raises(ValueError, match="id"):
        check_contract(rows, spark.createDataFrame([], "id long, name string").schema)
    check_contract(rows, rows.schema)
    assert [r.id for r in quality.not_null("name").violations(rows).collect()] == [1]
    assert [(r.id, r.occurrences) for r in quality.unique("id").violations(rows).collect()] == [(1, 2)]
    parents = spark.createDataFrame([(1,)], "key int")
    assert [r.id for r in quality.relationships("id", parents, "key").violations(rows).collect()] == [3]
    assert [r.name for r in quality.accepted_values("name", ["a"]).violations(rows).collect()] == ["b"]


def test_restatements_lead_from_the_first_report_to_the_last(spark, small_dir, tmp_path):
    months = ["2022-01", "2022-02", "2022-03"]
    target = str(tmp_path / "mart")
    rows = restatements.revenue_restatements(spark, small_dir, months, target=target).collect()
    assert rows and all(r.revenue_month < r.load_month for r in rows)
    again = restatements.revenue_restatements(spark, small_dir, months, target=target)
    assert again.count() == len(rows)  # loading the months again restates nothing
    files = [F.col("file_name").contains(m) for m in months]
    green, yellow = (spark.read.parquet(f"{small_dir}/{s}_trips.parquet").filter(files[0] | files[1] | files[2])
                     for s in ("green", "yellow"))
    trips = warehouse.clean_trips(warehouse.union_trips(warehouse.stage_green(green), warehouse.stage_yellow(yellow)))
    mart = spark.read.parquet(target + "/fct_monthly_zone_revenue")
    assert mart.agg(F.sum("total_monthly_trips")).first()[0] == trips.count()
