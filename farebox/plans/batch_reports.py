"""Revenue reports computed straight from the raw trip tables.

Monthly revenue per zone id, hourly revenue per zone for each service, the
two services side by side, a keyed partial-and-final reduction, and batch
scoring with a stand-in model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.time import truncate_time
from farebox.operators.aggregates import keyed_reduce
from farebox.operators.joins import full_outer_join
from farebox.operators.projection import common_columns
from farebox.operators.scoring import DistanceDurationModel, batch_score
from farebox.plans.common import Workspace
from farebox.sinks.tables import replace_table
from farebox.sources.files import read_table
from farebox.sources.schemas import TIME_COLUMNS


MONTHLY_MEASURES = [("fare", "fare_amount"), ("extra", "extra"), ("mta_tax", "mta_tax"),
                    ("tip_amount", "tip_amount"), ("tolls_amount", "tolls_amount"),
                    ("improvement_surcharge", "improvement_surcharge"),
                    ("total_amount", "total_amount"),
                    ("congestion_surcharge", "congestion_surcharge")]


def _renamed(spark: SparkSession, sf_dir: str, service: str) -> DataFrame:
    pickup, dropoff = TIME_COLUMNS[service]
    return read_table(spark, sf_dir, f"{service}_trips").withColumnsRenamed(
        {pickup: "pickup_datetime", dropoff: "dropoff_datetime"})


def raw_trips_union(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Green and yellow trips on their shared columns, tagged by service."""
    green, yellow = common_columns(_renamed(spark, sf_dir, "green"),
                                   _renamed(spark, sf_dir, "yellow"))
    return (green.withColumn("service_type", F.lit("green"))
                 .unionByName(yellow.withColumn("service_type", F.lit("yellow"))))


def monthly_location_revenue_rows(trips: DataFrame) -> DataFrame:
    """Monthly sums and means per pickup zone id and service."""
    return (trips.groupBy(F.col("PULocationID").alias("revenue_zone"),
                          truncate_time("pickup_datetime", "month").alias("revenue_month"),
                          "service_type")
                 .agg(*[F.sum(src).alias(f"revenue_monthly_{name}") for name, src in MONTHLY_MEASURES],
                      F.avg("passenger_count").alias("avg_monthly_passenger_count"),
                      F.avg("trip_distance").alias("avg_monthly_trip_distance")))


def monthly_location_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly revenue per pickup zone id and service; written as Parquet."""
    ws = Workspace(spark, "monthly_location_revenue")
    report = monthly_location_revenue_rows(raw_trips_union(spark, sf_dir))
    # Four output files; repartition (not coalesce) keeps the final
    # aggregation parallel and shuffles only the small aggregated result.
    return replace_table(report.repartition(4), ws.path("revenue"))


def hourly_revenue(trips: DataFrame, pickup: str, since: str) -> DataFrame:
    """Hourly amount and trip count per pickup zone id from ``since`` on."""
    rows = trips.filter(F.col(pickup) >= F.lit(since).cast("timestamp_ntz"))
    return (rows.groupBy(truncate_time(pickup, "hour").alias("hour"),
                         F.col("PULocationID").alias("zone"))
                .agg(F.sum("total_amount").alias("amount"),
                     F.count(F.lit(1)).alias("number_records")))


def _hourly_reports(spark: SparkSession, sf_dir: str, ws: Workspace,
                    since: str) -> dict[str, DataFrame]:
    reports = {}
    for service in ("green", "yellow"):
        trips = read_table(spark, sf_dir, f"{service}_trips")
        report = hourly_revenue(trips, TIME_COLUMNS[service][0], since)
        reports[service] = replace_table(report, ws.path(f"report/revenue/{service}"))
    return reports


def hourly_zone_revenue(spark: SparkSession, sf_dir: str,
                        since: str = "2020-01-01 00:00:00") -> DataFrame:
    """Hourly revenue per zone id for each service; one Parquet report each."""
    ws = Workspace(spark, "hourly_zone_revenue")
    reports = _hourly_reports(spark, sf_dir, ws, since)
    return (reports["green"].select(F.lit("green").alias("service_type"), "*")
            .unionByName(reports["yellow"].select(F.lit("yellow").alias("service_type"), "*")))


def side_by_side(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Align two hourly reports on (hour, zone), then add zone attributes.

    A pair missing from one service keeps NULL measures for it; only zones
    in the lookup are kept.
    """
    g = green.withColumnsRenamed({"amount": "green_amount", "number_records": "green_number_records"})
    y = yellow.withColumnsRenamed({"amount": "yellow_amount",
                                   "number_records": "yellow_number_records"})
    joined = full_outer_join(g, y, ["hour", "zone"]).withColumnRenamed("zone", "location_id")
    out = joined.join(zones, joined["location_id"] == zones["LocationID"], "inner")
    return out.select("hour", "location_id", "green_amount",
                      "green_number_records", "yellow_amount", "yellow_number_records",
                      "Borough", "Zone", "service_zone")


def hourly_revenue_side_by_side(spark: SparkSession, sf_dir: str,
                                since: str = "2020-01-01 00:00:00") -> DataFrame:
    """Green and yellow hourly zone revenue in one row with zone attributes."""
    ws = Workspace(spark, "hourly_revenue_side_by_side")
    reports = _hourly_reports(spark, sf_dir, ws, since)
    joined = side_by_side(reports["green"], reports["yellow"], read_table(spark, sf_dir, "taxi_zones"))
    return replace_table(joined, ws.path("report/revenue/total"))


def hourly_revenue_reduce(spark: SparkSession, sf_dir: str,
                          since: str = "2020-01-01 00:00:00") -> DataFrame:
    """Green hourly revenue per zone by a keyed partial-and-final reduction."""
    green = read_table(spark, sf_dir, "green_trips",
                       ["lpep_pickup_datetime", "PULocationID", "total_amount"])
    rows = green.filter(F.col("lpep_pickup_datetime") >= F.lit(since).cast("timestamp_ntz"))
    return keyed_reduce(rows, [truncate_time("lpep_pickup_datetime", "hour").alias("hour"),
                               F.col("PULocationID").alias("zone")],
                        "total_amount", "revenue", "count")


def trip_duration_scoring(spark: SparkSession, sf_dir: str,
                          minutes_per_mile: float = 5.0) -> DataFrame:
    """Green trips with ``predicted_duration`` from the stand-in model."""
    green = read_table(spark, sf_dir, "green_trips")
    return batch_score(green, DistanceDurationModel(minutes_per_mile),
                       ["VendorID", "lpep_pickup_datetime", "PULocationID", "DOLocationID",
                        "trip_distance"])
