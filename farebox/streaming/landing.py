"""Land the trips of both topics in one lasting table, each trip once.

Producers resend messages, possibly much later, so a trip can arrive in any number
of micro-batches.  Every batch stores what it saw in a folder of its own, and then
computes the days of its trips anew from the folders of all batches.  A batch that
is repeated after a failure replaces its folder, so nothing counts twice, and no
state grows with the stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.functions.json import is_json_object
from farebox.functions.time import from_epoch_millis, instant_to_wall_clock, parse_time
from farebox.session import join_path
from farebox.sinks.tables import overwrite_partitions
from farebox.streaming.trips import GREEN_TRIP_FIELDS, RIDE_FIELDS

MEASURES = ("passenger_count", "trip_distance", "tip_amount", "total_amount")
TRIP = ("topic", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", *MEASURES)
TRIP_FIELDS = ("topic string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, PULocationID int, "
               "DOLocationID int, passenger_count double, trip_distance double, tip_amount double, total_amount double, "
               "first_published_at timestamp, deliveries bigint")
DAY = "pickup_date"


def decoded_trips(messages: DataFrame) -> DataFrame:
    """Trips of both topics with common columns and their publish time.

    Messages that are not one JSON object or lack a valid pickup time are left out.
    """
    green = F.from_json("value", GREEN_TRIP_FIELDS)
    ride = F.from_json("value", RIDE_FIELDS)
    is_ride = F.col("topic") == "rides"
    both = messages.filter(is_json_object("value")).select(
        "topic", "timestamp", F.when(~is_ride, green).alias("green"), F.when(is_ride, ride).alias("ride"))

    def common(name: str) -> F.Column:
        value = F.coalesce(F.col("green")[name], F.col("ride")[name]) if name in RIDE_FIELDS else F.col("green")[name]
        # Texts like "NaN" and "Infinity" decode to numbers that JSON does not have.
        return F.when(F.abs(value) < float("inf"), value).alias(name)

    pickup = F.coalesce(parse_time(F.col("green.lpep_pickup_datetime")),
                        instant_to_wall_clock(from_epoch_millis(F.col("ride.tpep_pickup_datetime"))))
    return both.select("topic", pickup.alias("pickup_datetime"),
                       parse_time(F.col("green.lpep_dropoff_datetime")).alias("dropoff_datetime"),
                       common("PULocationID"), common("DOLocationID"), *map(common, MEASURES),
                       "timestamp").filter("pickup_datetime is not null")


def batch_lander(folder: str) -> Callable[[DataFrame, int], None]:
    """Bring the trips table below ``folder`` up to date with a micro-batch."""
    batches, table = join_path(folder, "batches"), join_path(folder, "trips")

    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = decoded_trips(batch).groupBy(*TRIP).agg(
            F.min("timestamp").alias("first_published_at"), F.count("*").alias("deliveries"))
        path = join_path(batches, f"batch={batch_id}")
        seen.withColumn(DAY, F.to_date("pickup_datetime")).write.mode("overwrite").partitionBy(DAY).parquet(path)
        schema = f"{TRIP_FIELDS}, {DAY} date"
        days = [r[0] for r in spark.read.schema(schema).parquet(path).select(DAY).distinct().collect()]
        if days:
            every = spark.read.schema(f"{schema}, batch int").parquet(batches).filter(F.col(DAY).isin(days))
            overwrite_partitions(every.groupBy(*TRIP, DAY).agg(
                F.min("first_published_at").alias("first_published_at"), F.sum("deliveries").alias("deliveries")), table, [DAY])

    return land


def landing_job(stream: DataFrame, folder: str, available_now: bool = False) -> StreamingQuery:
    """Start landing a stream of messages; its checkpoint lies beside the table."""
    writer = stream.writeStream.foreachBatch(batch_lander(folder)).option("checkpointLocation", join_path(folder, "checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def landed_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The trips table: one row per trip with its first publish time and number of deliveries."""
    return spark.read.schema(f"{TRIP_FIELDS}, {DAY} date").parquet(join_path(folder, "trips")).drop(DAY)
