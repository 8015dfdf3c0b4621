"""A trip duration model: trained on past months, scored on later ones.

The model is a gradient-boosted tree ensemble on what is known at pickup.  It is
fitted to the absolute error, so refunds and meters left running weigh little.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans.common import Workspace
from farebox.sources.files import read_table

INPUTS = ["VendorID", "lpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance"]
FEATURES = ["vendor", "hour", "weekday", "pickup_zone", "dropoff_zone", "distance"]
MISSING = -1.0  # stands for NULL and NaN

# Trips outside these bounds are metering errors and are not learned from.
LEARNED_MINUTES = (1, 180)
LONGEST_MILES = 100


def with_features(trips: DataFrame) -> DataFrame:
    """Add the features of a trip; missing inputs get their own value."""
    values = {"vendor": F.col("VendorID"), "hour": F.hour("lpep_pickup_datetime"),
              "weekday": F.dayofweek("lpep_pickup_datetime"), "pickup_zone": F.col("PULocationID"),
              "dropoff_zone": F.col("DOLocationID"),
              # least() passes over NULL, so missing distances must not reach it.
              "distance": F.when(F.isnotnull("trip_distance") & ~F.isnan("trip_distance"), F.least("trip_distance", F.lit(float(LONGEST_MILES))))}
    return trips.withColumns({n: F.coalesce(v.cast("double"), F.lit(MISSING)) for n, v in values.items()})


def minutes_between(start: str, end: str) -> F.Column:
    return F.timestamp_diff("SECOND", F.col(start), F.col(end)) / 60


def train(trips: DataFrame) -> PipelineModel:
    """Fit the model to trips with known pickup and drop-off times."""
    minutes = minutes_between("lpep_pickup_datetime", "lpep_dropoff_datetime")
    learned = with_features(trips).withColumn("minutes", minutes).filter(F.col("minutes").between(*LEARNED_MINUTES))
    trees = GBTRegressor(featuresCol="features", labelCol="minutes", predictionCol="predicted_duration",
                         lossType="absolute", maxIter=20, maxDepth=5, seed=1)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees]).fit(learned)


def median_error(scored: DataFrame, prediction) -> float | None:
    """Median of the absolute error over trips with a distance, to a hundredth of a minute.

    Trips are counted by their rounded error first, so the median is taken over
    few rows however many trips there are.
    """
    duration = minutes_between("lpep_pickup_datetime", "lpep_dropoff_datetime")
    counts = (scored.filter("trip_distance is not null").groupBy(F.round(F.abs(prediction - duration), 2).alias("error"))
              .agg(F.count("*").alias("trips")))
    return counts.agg(F.percentile("error", F.lit(0.5), F.col("trips"))).first()[0]


def trip_duration_model(spark: SparkSession, sf_dir: str, cut_month: str = "2023-07",
                        minutes_per_mile: float = 5.0) -> DataFrame:
    """Train on the files before ``cut_month``, save the model, and score the
    later files with the saved one.

    The median errors of the model and of a fixed pace of ``minutes_per_mile``
    are stored beside it as ``errors``.
    """
    ws = Workspace(spark, "trip_duration_model")
    trips = read_table(spark, sf_dir, "green_trips")
    month = F.regexp_extract("file_name", r"(\d{4}-\d{2})", 1)
    train(trips.filter(month < cut_month)).write().save(ws.path("model"))
    scored = PipelineModel.load(ws.path("model")).transform(with_features(trips.filter(month >= cut_month)))
    errors = [("model", median_error(scored, F.col("predicted_duration"))),
              ("fixed pace", median_error(scored, F.col("trip_distance") * minutes_per_mile))]
    spark.createDataFrame(errors, "predictor string, median_minutes double").write.parquet(ws.path("errors"))
    return scored.select(*INPUTS, "predicted_duration")
