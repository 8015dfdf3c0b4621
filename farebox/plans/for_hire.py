"""For-hire trips: staging, and their share of all pickups per zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans.warehouse import clean_trips, trips_unioned, zone_dimension
from farebox.sources.files import read_table

KINDS = ("yellow_trips", "green_trips", "fhv_trips")


def whole_number(c: str) -> Column:
    """A floating-point id as an integer; NULL if it is not a whole number."""
    number = F.col(c).try_cast("int")
    return F.when(number == F.col(c), number)


def stage_fhv(raw: DataFrame) -> DataFrame:
    """Typed snake-case columns of the for-hire trips that name a dispatching base."""
    return raw.filter(F.col("dispatching_base_num").isNotNull()).select(
        "dispatching_base_num", "pickup_datetime", F.col("dropOff_datetime").alias("dropoff_datetime"),
        whole_number("PUlocationID").alias("pickup_location_id"),
        whole_number("DOlocationID").alias("dropoff_location_id"),
        F.col("SR_Flag").cast("int").alias("sr_flag"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"))


def stage_fhv_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged for-hire trips."""
    return stage_fhv(read_table(spark, sf_dir, "fhv_trips"))


def monthly_pickups(trips: DataFrame, kind: Column) -> DataFrame:
    """Trips of each kind per pickup zone id and month."""
    return trips.groupBy("pickup_location_id", F.trunc(F.to_date("pickup_datetime"), "MM").alias("pickup_month"),
                         kind.alias("kind")).agg(F.count("*").alias("trips"))


def zone_service_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly pickups per zone name for the three kinds of trips side by side.

    Trips are counted per zone id first, so the lookup of names meets few rows.
    """
    taxis = monthly_pickups(clean_trips(trips_unioned(spark, sf_dir)), F.lower("service_type"))
    hired = monthly_pickups(stage_fhv_trips(spark, sf_dir), F.lit("fhv"))
    zones = zone_dimension(read_table(spark, sf_dir, "taxi_zones"))
    named = taxis.union(hired).join(zones, F.col("pickup_location_id") == F.col("location_id"), "left")
    counts = [F.coalesce(F.sum(F.when(F.concat("kind", F.lit("_trips")) == kind, F.col("trips"))), F.lit(0)).alias(kind)
              for kind in KINDS]
    return (named.groupBy(F.coalesce("zone", F.lit("Unknown Zone")).alias("pickup_zone"), "pickup_month").agg(*counts)
            .withColumn("fhv_share", F.col("fhv_trips") / sum(F.col(k) for k in KINDS)))
