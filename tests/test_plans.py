"""Physical plans: filters reach the scan, dimensions are broadcast, partitions
are pruned, and duplicate removal limits rows before the shuffle."""

from __future__ import annotations

import pytest

from farebox.plans import trip_questions, warehouse


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def explain(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_filters_and_columns_reach_the_scan(spark, sf_dir):
    text = explain(trip_questions.short_trip_count(spark, sf_dir))
    assert "PushedFilters" in text and "LessThanOrEqual(trip_distance,1.0)" in text
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz,trip_distance:double>" in text


def test_zone_lookup_is_broadcast(spark, sf_dir):
    text = explain(warehouse.fact_rows(spark, sf_dir))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_dedup_limits_groups_before_shuffle(spark, sf_dir):
    text = explain(warehouse.clean_trips(warehouse.trips_unioned(spark, sf_dir)))
    assert "WindowGroupLimit" in text


def test_partitioned_read_prunes_partitions(spark, sf_dir):
    text = explain(trip_questions.vendors_in_dropoff_range(spark, sf_dir, partitioned=True))
    assert "PartitionFilters" in text and "dropoff_date" in text


def test_incremental_load_equals_full_build(spark, small_dir):
    full = warehouse.trip_fact(spark, small_dir)
    incremental = warehouse.trip_fact_incremental(spark, small_dir, cutoff="2023-01-01 00:00:00")
    assert full.exceptAll(incremental).count() == 0 and incremental.exceptAll(full).count() == 0


def test_mart_counts_sum_to_fact(spark, small_dir):
    from pyspark.sql import functions as F
    fact = warehouse.fact_rows(spark, small_dir)
    mart = warehouse.monthly_revenue(fact)
    assert mart.agg(F.sum("total_monthly_trips")).first()[0] == fact.count()


def test_schema_evolution_adds_nulls_to_old_rows(spark, small_dir):
    from pyspark.sql import functions as F
    out = warehouse.fact_schema_evolution(spark, small_dir)
    assert out.columns[-1] == "congestion_surcharge" and len(out.columns) == 28
    cutoff = F.lit("2023-07-01 00:00:00").cast("timestamp_ntz")
    old = out.filter(F.col("pickup_datetime") < cutoff)
    assert old.filter(F.col("congestion_surcharge").isNotNull()).count() == 0
    assert out.filter((F.col("pickup_datetime") >= cutoff) & F.col("congestion_surcharge").isNotNull()).count() > 0


def test_window_filter_prunes_month_partitions(spark, small_dir):
    from farebox.operators.filters import filter_window
    from farebox.plans.common import Workspace

    ws = Workspace(spark, "window_prune_test")
    warehouse.write_fact(ws, warehouse.fact_rows(spark, small_dir))
    stored = spark.read.parquet(ws.path("fct_trips"))
    window = filter_window(stored, "pickup_datetime", "2022-06-10", "2022-07-01",
                           month_partition="pickup_month")
    text = explain(window)
    pruned = [line for line in text.splitlines()
              if line.startswith("PartitionFilters:") and "pickup_month" in line]
    assert pruned and ">=" in pruned[0]
    plain = stored.filter("pickup_datetime >= '2022-06-10' AND pickup_datetime < '2022-07-01'")
    assert window.count() == plain.count() > 0
