"""Trip stream reports that need no running stream: publishing a month of
trips as messages, and the top windows and sessions of a captured topic
computed in batch with the same transforms the stream jobs use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.ordering import top_k
from farebox.plans.common import Workspace
from farebox.sources.files import read_table
from farebox.streaming import trips
from farebox.streaming.jobs import publish_json
from farebox.streaming.sources import captured_batch


def publish_trip_stream(spark: SparkSession, sf_dir: str,
                        file_name: str = "green_tripdata_2022-10.parquet",
                        fmt: str = "parquet", **options: str) -> DataFrame:
    """Publish one month of green trips as JSON messages and read them back.

    Without broker options the topic is a folder of message files.  The
    number of messages sent must equal the rows read.
    """
    month = read_table(spark, sf_dir, "green_trips").filter(F.col("file_name") == file_name)
    if fmt == "kafka":
        sent = publish_json(month, "kafka", "green-trips", **options)
        return spark.createDataFrame([(sent,)], "messages bigint")
    path = options.get("path") or Workspace(spark, "publish_trip_stream").path("green-trips")
    sent = publish_json(month, fmt, "green-trips", path=path)
    if sent == 0:
        return spark.createDataFrame([], "payload string")
    published = spark.read.format(fmt).load(path)
    read_back = published.count()
    if read_back != sent:
        raise AssertionError(f"sent {sent} messages but the topic holds {read_back}")
    return published.select(F.col("value").alias("payload"))


def _green_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    messages = read_table(spark, sf_dir, "trip_messages")
    decoded = trips.decode_json(captured_batch(messages, "green-trips"), trips.GREEN_TRIP_FIELDS)
    return trips.with_event_time(decoded, delay=None)


def busiest_zone_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pickup zone and 5-minute window with the most trips."""
    counts = trips.tumbling_counts(_green_messages(spark, sf_dir))
    return top_k(counts, [F.col("num_trips").desc(), F.col("window_start").asc(),
                          F.col("PULocationID").asc_nulls_last()], 1)


def largest_zone_sessions(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` largest pickup-zone sessions by trip count."""
    sessions = trips.session_counts(_green_messages(spark, sf_dir))
    return top_k(sessions, [F.col("num_trips").desc(), F.col("window_start").asc(),
                            F.col("PULocationID").asc_nulls_last()], k)


def best_tip_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The event-time hour with the most tips."""
    hours = trips.tumbling_sum(_green_messages(spark, sf_dir)).filter(F.col("total_tip").isNotNull())
    return top_k(hours, [F.col("total_tip").desc(), F.col("window_start").asc()], 1)
