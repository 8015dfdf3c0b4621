"""Account for every raw trip row: what reached the trip fact, and why the rest did not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans import warehouse
from farebox.sources.files import read_table
from farebox.sources.schemas import TIME_COLUMNS

COUNTS = ("raw_rows", "no_vendor_rows", "duplicate_rows", "fact_trips")


def file_accounts(trips: DataFrame) -> DataFrame:
    """Fate of the rows of each file: one row per service and file.

    ``trips`` has the trip key, the drop-off time and ``file_name``.  Of rows with one
    key the earliest drop-off survives, and of equal ones the first file's.
    """
    files = ["service_type", "file_name"]
    # Per key and file only the earliest drop-off can survive, so repeats are
    # counted where they are, and the survivor is found among few rows.
    latest = F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")
    known = trips.filter("vendor_id is not null")
    survivors = known.groupBy(*warehouse.TRIP_KEY).agg(
        F.min(F.struct(F.coalesce("dropoff_datetime", latest), "file_name")).alias("first")).groupBy(
        "service_type", F.col("first.file_name").alias("file_name")).agg(F.count("*").alias("fact_trips"))
    rows = trips.groupBy(*files).agg(F.count("*").alias("raw_rows"), F.count_if(F.isnull("vendor_id")).alias("no_vendor_rows"))
    return (rows.join(survivors, files, "left").fillna(0, ["fact_trips"])
            .withColumn("duplicate_rows", F.col("raw_rows") - F.col("no_vendor_rows") - F.col("fact_trips"))
            .select(*files, *COUNTS))


def raw_trip_accounting(spark: SparkSession, sf_dir: str, fact: DataFrame | None = None) -> DataFrame:
    """Rows of each monthly file by fate; fails if they don't add up to the trip fact.

    ``fact`` is the stored trip fact; by default its trips are derived anew.
    """
    services = []
    for service, (pickup, dropoff) in TIME_COLUMNS.items():
        if service in ("green", "yellow"):
            services.append(read_table(spark, sf_dir, f"{service}_trips").select(
                F.lit(service.capitalize()).alias("service_type"), "file_name", F.col("VendorID").alias("vendor_id"),
                F.col("PULocationID").alias("pickup_location_id"), F.col(pickup).alias("pickup_datetime"),
                F.col(dropoff).alias("dropoff_datetime")))
    accounts = file_accounts(services[0].union(services[1])).checkpoint()
    counted = accounts.agg(F.coalesce(F.sum("fact_trips"), F.lit(0))).first()[0]
    stored = (fact if fact is not None else warehouse.fact_rows(spark, sf_dir)).count()
    if counted != stored:
        raise ValueError(f"the files account for {counted} trips, but the trip fact has {stored}")
    return accounts
