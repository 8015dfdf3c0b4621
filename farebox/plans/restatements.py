"""Monthly loads of the trip fact and mart, with a record of what late trips
change in revenue that has been reported before.

Files arrive month by month, and each holds some trips of earlier months.  The
fact and the mart last from load to load, both partitioned by month; a load
rewrites only the months that its trips were picked up in.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.dedup import dedup_first
from farebox.operators.loads import restrict_to_partitions
from farebox.plans import warehouse
from farebox.plans.common import Workspace
from farebox.sinks.tables import clustered_by_time, read_or_none, replace_table, write_partitions
from farebox.sources.files import read_table

FACT_MONTH = "pickup_month"
KEY = ["pickup_zone", "revenue_month", "service_type"]
RESTATEMENTS = ("load_month date, pickup_zone string, revenue_month date, service_type string, trips_before bigint, "
                "trips_after bigint, amount_before decimal(28,3), amount_after decimal(28,3)")


def surviving_trips(trips: DataFrame) -> DataFrame:
    """One row per trip: the earliest drop-off, then the highest total amount."""
    order = [F.col("dropoff_datetime").asc_nulls_last(), F.col("total_amount").desc_nulls_last()]
    rest = [F.col(c).asc_nulls_last() for c in trips.columns if c not in warehouse.TRIP_KEY]
    return dedup_first(trips, warehouse.TRIP_KEY, order + rest)


def _monthly_files(spark: SparkSession, sf_dir: str) -> dict[str, list[str]]:
    """Names of the green and yellow files of each month (``yyyy-MM``), in month order."""
    names = [read_table(spark, sf_dir, f"{s}_trips", ["file_name"]).distinct() for s in ("green", "yellow")]
    months: dict[str, list[str]] = {}
    for month, name in sorted(names[0].union(names[1]).select(
            F.regexp_extract("file_name", r"(\d{4}-\d{2})", 1), "file_name").collect()):
        months.setdefault(month, []).append(name)
    return months


def delivered_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact rows of all files with their ``file_name``, repeats included."""
    green, yellow = (read_table(spark, sf_dir, f"{service}_trips") for service in ("green", "yellow"))
    unioned = warehouse.union_trips(warehouse.stage_green(green, carry=["file_name"]),
                                    warehouse.stage_yellow(yellow, carry=["file_name"]))
    zones = warehouse.zone_dimension(read_table(spark, sf_dir, "taxi_zones"))
    return warehouse.build_fact(warehouse.key_trips(unioned), zones, extra=["file_name"]).withColumn(
        FACT_MONTH, F.trunc(F.to_date("pickup_datetime"), "MM"))


def picked_up_months(delivered: DataFrame, files: Sequence[str]) -> DataFrame:
    """Pickup months of the trips in each of ``files``, from one pass over ``delivered_trips``."""
    return delivered.filter(F.col("file_name").isin(*files)).select("file_name", FACT_MONTH).distinct().checkpoint()


def load_month(ws: Workspace, delivered: DataFrame, picked_up: DataFrame, month: str, files: Sequence[str]) -> None:
    """Load one month's files of ``delivered_trips`` into the fact, bring the mart up
    to date and record the restatements.

    ``picked_up`` has the ``picked_up_months`` of these files, and maybe of others.

    Loading a month again changes nothing.  The report of a load is written before
    the mart, so a load that stopped in between finds the same changes again and
    replaces its own report.
    """
    spark = ws.spark
    fact_path, mart_path = ws.path("fct_trips"), ws.path("fct_monthly_zone_revenue")
    loaded = F.col("file_name").isin(*files)
    trips = delivered.filter(loaded).drop("file_name")
    fact, mart = read_or_none(spark, fact_path), read_or_none(spark, mart_path)
    if fact is not None:
        trips = restrict_to_partitions(fact, FACT_MONTH, picked_up.filter(loaded)).unionByName(trips)
    # Stored once in columns: the mart needs few of them, and the fact's own files are replaced below.
    merged = replace_table(surviving_trips(trips), Workspace(spark, "merged_trips").path(month))
    after = warehouse.monthly_revenue(merged).checkpoint()
    before = after.limit(0) if mart is None else restrict_to_partitions(mart, "revenue_month", after)
    changes = restated(before, after, month).checkpoint()
    if not changes.isEmpty():
        changes.write.mode("overwrite").parquet(ws.path(f"restatements/load={month}"))
    write_partitions(clustered_by_time(merged, FACT_MONTH, "pickup_datetime"), fact_path, [FACT_MONTH])
    write_partitions(after.coalesce(1), mart_path, ["revenue_month"])


def restated(before: DataFrame, after: DataFrame, month: str) -> DataFrame:
    """Keys of months before ``month`` whose trips or total amount changed."""
    first = F.lit(dt.date.fromisoformat(f"{month}-01"))
    old, new = (mart.select(*KEY, F.col("total_monthly_trips").alias(f"trips_{name}"),
                            F.col("revenue_monthly_total_amount").alias(f"amount_{name}"))
                for mart, name in ((before, "before"), (after, "after")))
    both = new.join(old, KEY, "left").fillna(0, ["trips_before"]).filter(F.col("revenue_month") < first)
    changed = (F.col("trips_before") != F.col("trips_after")) | ~F.col("amount_before").eqNullSafe(F.col("amount_after"))
    return both.filter(changed).select(first.alias("load_month"), *KEY, "trips_before", "trips_after",
                                       "amount_before", "amount_after")


def revenue_restatements(spark: SparkSession, sf_dir: str, months: Sequence[str] | None = None,
                         target: str | None = None) -> DataFrame:
    """Load monthly files in order and report the restated revenue.

    By default every month for which there is a file.  ``target`` is the folder
    of the lasting tables; by default it is new.
    """
    ws = Workspace(spark, "revenue_restatements", root=target)
    files, delivered = _monthly_files(spark, sf_dir), delivered_trips(spark, sf_dir)
    months = list(files) if months is None else months
    picked_up = picked_up_months(delivered, [name for month in months for name in files.get(month, [])])
    for month in months:
        load_month(ws, delivered, picked_up, month, files.get(month, []))
    stored = read_or_none(spark, ws.path("restatements"))
    return stored.drop("load") if stored is not None else spark.createDataFrame([], RESTATEMENTS)
