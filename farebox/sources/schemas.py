"""Declared schemas of the raw inputs, in file order."""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BinaryType, BooleanType, DataType, DateType, DecimalType, DoubleType, FloatType,
    IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType, TimestampType,
)

_SIMPLE_TYPES: dict[str, DataType] = {
    "int": IntegerType(), "bigint": LongType(), "double": DoubleType(), "float": FloatType(),
    "string": StringType(), "boolean": BooleanType(), "date": DateType(),
    "timestamp": TimestampType(), "timestamp_ntz": TimestampNTZType(), "binary": BinaryType(),
}


def struct(columns: str) -> StructType:
    """A flat schema from ``"name type, name type, ..."`` with simple types."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", columns.strip()):
        name, dtype = part.strip().split(None, 1)
        dtype = dtype.strip().lower()
        m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", dtype)
        fields.append(StructField(name, DecimalType(int(m[1]), int(m[2])) if m
                                  else _SIMPLE_TYPES[dtype], True))
    return StructType(fields)

# Raw green trips: 20 columns in file order.
GREEN_RAW = struct(
    "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, RatecodeID int, PULocationID int, DOLocationID int, "
    "passenger_count int, trip_distance double, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
    "total_amount double, payment_type int, trip_type int, congestion_surcharge double")

# Raw yellow trips: 18 columns in file order.
YELLOW_RAW = struct(
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count int, trip_distance double, RatecodeID int, store_and_fwd_flag string, "
    "PULocationID int, DOLocationID int, payment_type int, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double")

# Raw for-hire trips.
FHV_RAW = struct(
    "dispatching_base_num string, pickup_datetime timestamp_ntz, dropOff_datetime timestamp_ntz, "
    "PUlocationID double, DOlocationID double, SR_Flag int, Affiliated_base_number string")

ZONES = struct("LocationID int, Borough string, Zone string, service_zone string")

RAW_SCHEMAS = {"green": GREEN_RAW, "yellow": YELLOW_RAW, "fhv": FHV_RAW}

# Pickup and drop-off columns of each service.
TIME_COLUMNS = {
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "fhv": ("pickup_datetime", "dropOff_datetime"),
}

# Money columns of the staged models.
MONEY_COLUMNS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                 "ehail_fee", "improvement_surcharge", "total_amount")
