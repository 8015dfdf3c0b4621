"""Analytical questions over the raw trip tables.

Each job reads only the columns it needs; time filters are written as
ranges on the raw timestamp so they reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.time import duration_hours
from farebox.operators.filters import filter_between, filter_day
from farebox.plans.common import Workspace
from farebox.sinks.tables import replace_table
from farebox.sources.files import read_table
from farebox.sources.schemas import TIME_COLUMNS


def _zones(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "taxi_zones")


def short_trip_count(spark: SparkSession, sf_dir: str, lo: str = "2022-11-01 00:00:00",
                     hi: str = "2022-12-01 00:00:00") -> DataFrame:
    """Green trips of at most one mile picked up in ``[lo, hi]`` (both included)."""
    green = read_table(spark, sf_dir, "green_trips")
    rows = filter_between(green, "lpep_pickup_datetime", lo, hi, cast="timestamp_ntz") \
        .filter(F.col("trip_distance") <= 1.0)
    return rows.agg(F.count(F.lit(1)).alias("trips"))


def longest_trip_by_day(spark: SparkSession, sf_dir: str, lo: str | None = None,
                        hi: str | None = None) -> DataFrame:
    """Largest green trip distance under 100 miles per pickup day, highest first."""
    green = read_table(spark, sf_dir, "green_trips").filter(F.col("trip_distance") < 100)
    if lo is not None and hi is not None:
        green = filter_between(green, "lpep_pickup_datetime", lo, hi, cast="timestamp_ntz")
    return (green.groupBy(F.date_format("lpep_pickup_datetime", "yyyy-MM-dd").alias("pickup_day"))
                 .agg(F.max("trip_distance").alias("max_distance"))
                 .orderBy(F.col("max_distance").desc(), "pickup_day"))


def zone_revenue_on_day(spark: SparkSession, sf_dir: str, day: str = "2022-11-18") -> DataFrame:
    """Total amount per pickup zone name of green trips picked up on ``day``."""
    green = filter_day(read_table(spark, sf_dir, "green_trips"), "lpep_pickup_datetime", day)
    zones = _zones(spark, sf_dir)
    joined = green.join(zones, green["PULocationID"] == zones["LocationID"], "inner")
    return (joined.groupBy("Zone").agg(F.sum("total_amount").alias("total_amount"))
                  .orderBy(F.col("total_amount").desc_nulls_last(), F.col("Zone").asc_nulls_last()))


def dropoff_zone_tips(spark: SparkSession, sf_dir: str, lo: str = "2022-11-01 00:00:00",
                      hi: str = "2022-12-01 00:00:00", pickup_zone: str | None = None) -> DataFrame:
    """Total tips per drop-off zone name of green trips picked up in ``[lo, hi]``.

    Both zone ids must match the lookup; ``pickup_zone`` optionally keeps
    only trips from one pickup zone name.
    """
    green = filter_between(read_table(spark, sf_dir, "green_trips"),
                           "lpep_pickup_datetime", lo, hi, cast="timestamp_ntz")
    zones = _zones(spark, sf_dir)
    pu = zones.select(F.col("LocationID").alias("pu_id"), F.col("Zone").alias("pu_zone"))
    do = zones.select(F.col("LocationID").alias("do_id"), F.col("Zone").alias("Zone"))
    joined = (green.join(pu, green["PULocationID"] == pu["pu_id"], "inner")
                   .join(do, green["DOLocationID"] == do["do_id"], "inner"))
    if pickup_zone is not None:
        joined = joined.filter(F.col("pu_zone") == F.lit(pickup_zone))
    return (joined.groupBy("Zone").agg(F.sum("tip_amount").alias("tips"))
                  .orderBy(F.col("tips").desc_nulls_last(), F.col("Zone").asc_nulls_last()))


def _loaded(spark: SparkSession, sf_dir: str, name: str, job: str) -> DataFrame:
    """Load a raw table into a native table first, then query that."""
    ws = Workspace(spark, job)
    return replace_table(read_table(spark, sf_dir, name), ws.path(name))


def distinct_pickup_zones(spark: SparkSession, sf_dir: str, source: str = "in_place") -> DataFrame:
    """Distinct pickup zone ids of yellow trips, ids outside the lookup included.

    ``source='table'`` loads the files into a table first; both give the
    same rows.
    """
    yellow = (read_table(spark, sf_dir, "yellow_trips") if source == "in_place"
              else _loaded(spark, sf_dir, "yellow_trips", "distinct_pickup_zones"))
    return yellow.select("PULocationID").distinct()


def zero_fare_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Yellow trips with a fare of exactly zero (minus zero included).

    Zero is tested as the range ``[-0.0, 0.0]``: an equality pushed into the
    Parquet reader misses row groups holding only ``-0.0``, while the range
    is both exact and still pushed down.
    """
    yellow = read_table(spark, sf_dir, "yellow_trips", ["fare_amount"])
    fare = F.col("fare_amount")
    return yellow.filter((fare >= F.lit(-0.0)) & (fare <= F.lit(0.0))) \
                 .agg(F.count(F.lit(1)).alias("trips"))


def trips_on_day(spark: SparkSession, sf_dir: str, day: str = "2023-11-15") -> DataFrame:
    """Yellow pickups on one calendar day."""
    yellow = filter_day(read_table(spark, sf_dir, "yellow_trips"), "tpep_pickup_datetime", day)
    return yellow.agg(F.count(F.lit(1)).alias("trips"))


def longest_trip_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Longest yellow trip in hours (whole epoch seconds over 3600)."""
    yellow = read_table(spark, sf_dir, "yellow_trips")
    return yellow.agg(F.max(duration_hours("tpep_pickup_datetime", "tpep_dropoff_datetime"))
                      .alias("max_hours"))


def least_frequent_zones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Yellow pickups per zone name, least frequent first; unmatched trips vanish."""
    yellow = read_table(spark, sf_dir, "yellow_trips", ["PULocationID"])
    zones = _zones(spark, sf_dir)
    joined = yellow.join(zones, yellow["PULocationID"] == zones["LocationID"], "inner")
    return (joined.groupBy("Zone").agg(F.count(F.lit(1)).alias("count"))
                  .orderBy("count", F.col("Zone").asc_nulls_last()))


def trip_row_count(spark: SparkSession, sf_dir: str, source: str = "in_place") -> DataFrame:
    """Row count of each raw trip table, queried in place or after loading."""
    parts = []
    for name in ("yellow_trips", "green_trips", "fhv_trips"):
        df = (read_table(spark, sf_dir, name) if source == "in_place"
              else _loaded(spark, sf_dir, name, "trip_row_count"))
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                       .select(F.lit(name).alias("source"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fhv_dispatched_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For-hire trips that name a dispatching base (blanks count as named)."""
    fhv = read_table(spark, sf_dir, "fhv_trips", ["dispatching_base_num"])
    return fhv.filter(F.col("dispatching_base_num").isNotNull()) \
              .agg(F.count(F.lit(1)).alias("trips"))


# --------------------------------------------------------------------------
# Partitioned and clustered yellow trips
# --------------------------------------------------------------------------

def write_partitioned_clustered(yellow: DataFrame, path: str,
                                partitions: int | None = None) -> DataFrame:
    """Write trips partitioned by drop-off date, ordered by vendor inside.

    Range partitioning on (date, vendor, pickup time) gives each task a
    narrow slice of dates, so each task writes few files, and a hot date is
    split over several tasks instead of landing in one.
    """
    spark = yellow.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    with_day = yellow.withColumn("dropoff_date", F.to_date("tpep_dropoff_datetime"))
    (with_day.repartitionByRange(n, "dropoff_date", "VendorID", "tpep_pickup_datetime")
             .sortWithinPartitions("dropoff_date", F.col("VendorID").asc_nulls_first())
             .write.mode("overwrite").partitionBy("dropoff_date").parquet(path))
    return spark.read.parquet(path)


def partitioned_clustered_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Yellow trips stored by drop-off date and clustered by vendor, read back."""
    ws = Workspace(spark, "partitioned_clustered_trips")
    yellow = read_table(spark, sf_dir, "yellow_trips")
    stored = write_partitioned_clustered(yellow, ws.path("yellow_tripdata_partitioned_clustered"))
    return stored.select(*yellow.columns, "dropoff_date")


def vendors_in_dropoff_range(spark: SparkSession, sf_dir: str, lo: str = "2023-03-01",
                             hi: str = "2023-03-15", partitioned: bool = False) -> DataFrame:
    """Distinct vendors with drop-offs on dates in ``[lo, hi]``.

    On the plain table the date range becomes a timestamp range that the
    reader can use; on the partitioned table it prunes partitions.
    """
    if partitioned:
        stored = partitioned_clustered_trips(spark, sf_dir)
        rows = stored.filter(F.col("dropoff_date").between(F.lit(lo).cast("date"),
                                                           F.lit(hi).cast("date")))
    else:
        yellow = read_table(spark, sf_dir, "yellow_trips", ["VendorID", "tpep_dropoff_datetime"])
        start = F.lit(lo).cast("date").cast("timestamp_ntz")
        end = F.date_add(F.lit(hi).cast("date"), 1).cast("timestamp_ntz")
        rows = yellow.filter((F.col("tpep_dropoff_datetime") >= start) &
                             (F.col("tpep_dropoff_datetime") < end))
    return rows.select("VendorID").distinct()


def zone_pair_fares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Median fare and duration from one zone to another, over trips with a fare that moved forward in time.

    Medians come from mergeable sketches, so a busy pair is summed up inside each
    task; at most one value in ten thousand lies between them and the exact ones.
    """
    trips = [read_table(spark, sf_dir, f"{service}_trips").select(
        "PULocationID", "DOLocationID", "fare_amount", F.col(pickup).alias("pickup"), F.col(dropoff).alias("dropoff"))
        for service in ("green", "yellow") for pickup, dropoff in [TIME_COLUMNS[service]]]
    minutes = F.timestamp_diff("MICROSECOND", F.col("pickup"), F.col("dropoff")) / 60e6
    pairs = (trips[0].union(trips[1]).filter("fare_amount > 0 AND NOT isnan(fare_amount) AND dropoff > pickup")
             .groupBy("PULocationID", "DOLocationID")
             .agg(F.count("*").alias("trips"), F.percentile_approx("fare_amount", 0.5, 10_000).alias("median_fare"),
                  F.percentile_approx(minutes, 0.5, 10_000).alias("median_minutes")))
    zones = _zones(spark, sf_dir)
    return (pairs.join(zones.select(F.col("LocationID").alias("PULocationID"), F.col("Zone").alias("pickup_zone")), "PULocationID", "left")
            .join(zones.select(F.col("LocationID").alias("DOLocationID"), F.col("Zone").alias("dropoff_zone")), "DOLocationID", "left")
            .select("PULocationID", "DOLocationID", "pickup_zone", "dropoff_zone", "trips", "median_fare", "median_minutes"))
