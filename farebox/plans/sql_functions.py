"""The trip models' rules as SQL functions, and a report written in SQL with them.

After ``publish_functions`` any SQL text of the session can call ``vendor_name(id)``
and ``trip_minutes(pickup, dropoff)``.  Spark puts their bodies into the query, so
they cost no more than the expressions they stand for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.functions.codes import VENDOR_NAMES
from farebox.plans import warehouse

# Whole minutes since 1970, rounded down, of a zone-less time.
MINUTE = "cast(floor(timestampdiff(SECOND, timestamp_ntz'0001-01-01 00:00:00', {}) / 60) as bigint)"

VENDOR_REPORT = """
SELECT vendor_name(vendor_id) AS vendor_name, service_type, CAST(trunc(pickup_datetime, 'MM') AS DATE) AS pickup_month,
       count(*) AS trips, avg(trip_minutes(pickup_datetime, dropoff_datetime)) AS avg_duration_minutes
FROM {trips}
GROUP BY ALL
"""


def publish_functions(spark: SparkSession) -> None:
    """Define the functions for all SQL texts of the session."""
    names = " ".join(f"WHEN {code} THEN '{name}'" for code, name in VENDOR_NAMES.items())
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION vendor_name(id INT COMMENT 'vendor code of a trip') RETURNS STRING "
              f"COMMENT 'Company name of a taxi vendor, NULL if unknown' RETURN CASE id {names} END")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION trip_minutes(pickup TIMESTAMP_NTZ, dropoff TIMESTAMP_NTZ) RETURNS BIGINT "
              "COMMENT 'Minute boundaries between pickup and drop-off' "
              f"RETURN {MINUTE.format('dropoff')} - {MINUTE.format('pickup')}")


def vendor_trip_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly trips and mean duration per vendor name and service."""
    publish_functions(spark)
    return spark.sql(VENDOR_REPORT, trips=warehouse.trips_clean(spark, sf_dir))
