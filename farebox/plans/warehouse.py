"""The trip warehouse: staging, union, cleaning, star schema and revenue mart.

Lineage::

    green_trips  -> stage_green  \\
                                   trips_unioned -> trips_clean -> trip_fact -> monthly_zone_revenue
    yellow_trips -> stage_yellow /                                 ^
    taxi_zones   -> zone_dimension ------------------------------/

The models are lazy functions of DataFrames.  The jobs write the fact once
(partitioned by pickup month) and build the mart from the stored fact.  The
shuffles are the deduplication on the trip key, the layout of the stored fact by
month, and the final aggregate, which combines hot zones inside each task first.
The first two move only staged columns; ids, labels and zone names come after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.casts import safe_cast, to_money
from farebox.functions.codes import PAYMENT_DESCRIPTIONS, VENDOR_NAMES, map_codes
from farebox.functions.hashing import surrogate_key
from farebox.functions.time import duration_minutes
from farebox.operators import quality as q
from farebox.operators.aggregates import mean_of
from farebox.operators.dedup import dedup_first
from farebox.operators.filters import filter_window
from farebox.operators.joins import role_join
from farebox.operators.loads import (
    add_new_columns, newer_than_target, restrict_to_partitions, upsert_rows,
)
from farebox.plans.common import Workspace, record_checks
from farebox.session import smaller_tasks
from farebox.sinks.tables import (
    brought_together, check_contract, clustered_by_time, overwrite_partitions, read_or_none, replace_table,
)
from farebox.sources.files import read_table
from farebox.sources.schemas import struct

STAGED_GREEN = struct(
    "vendor_id int, rate_code_id int, pickup_location_id int, dropoff_location_id int, "
    "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, store_and_fwd_flag string, "
    "passenger_count int, trip_distance decimal(18,3), trip_type int, fare_amount decimal(18,3), "
    "extra decimal(18,3), mta_tax decimal(18,3), tip_amount decimal(18,3), "
    "tolls_amount decimal(18,3), ehail_fee decimal(18,3), improvement_surcharge decimal(18,3), "
    "total_amount decimal(18,3), payment_type int")

FACT_SCHEMA = struct(
    "trip_id string, vendor_id int, service_type string, rate_code_id int, "
    "pickup_location_id int, pickup_borough string, pickup_zone string, "
    "dropoff_location_id int, dropoff_borough string, dropoff_zone string, "
    "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, store_and_fwd_flag string, "
    "passenger_count int, trip_distance decimal(18,3), trip_type int, trip_duration_minutes bigint, "
    "fare_amount decimal(18,3), extra decimal(18,3), mta_tax decimal(18,3), "
    "tip_amount decimal(18,3), tolls_amount decimal(18,3), ehail_fee decimal(18,3), "
    "improvement_surcharge decimal(18,3), total_amount decimal(18,3), payment_type int, "
    "payment_type_description string")

CLEAN_COLUMNS = [
    "trip_id", "vendor_id", "service_type", "rate_code_id", "pickup_location_id",
    "dropoff_location_id", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
    "passenger_count", "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
    "payment_type", "payment_type_description"]

# Key of one trip across services: at most one clean row per value.
TRIP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]

MART_MEASURES = [("fare", "fare_amount"), ("extra", "extra"), ("mta_tax", "mta_tax"),
                 ("tip_amount", "tip_amount"), ("tolls_amount", "tolls_amount"),
                 ("ehail_fee", "ehail_fee"), ("improvement_surcharge", "improvement_surcharge"),
                 ("total_amount", "total_amount")]

SERVICE_TYPES = ("Green", "Yellow")


# --------------------------------------------------------------------------
# Models: pure functions of DataFrames
# --------------------------------------------------------------------------

def stage_green(raw: DataFrame, start=None, end=None, carry=()) -> DataFrame:
    """19 canonical columns from raw green trips; rows without a vendor dropped.

    Rate code, trip type and payment type use NULL-on-failure casts; money
    and distance become decimal(18,3).  ``[start, end)`` optionally limits
    the pickup time.  Raw columns named in ``carry`` are kept at the end.
    """
    df = raw.filter(F.col("VendorID").isNotNull())
    if start is not None:
        df = filter_window(df, "lpep_pickup_datetime", start, end)
    return df.select(
        F.col("VendorID").cast("int").alias("vendor_id"),
        safe_cast("RatecodeID", "int").alias("rate_code_id"),
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        F.col("lpep_pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("lpep_dropoff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast("string").alias("store_and_fwd_flag"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        to_money("trip_distance").alias("trip_distance"),
        safe_cast("trip_type", "int").alias("trip_type"),
        *[to_money(c).alias(c) for c in ("fare_amount", "extra", "mta_tax", "tip_amount",
                                         "tolls_amount", "ehail_fee", "improvement_surcharge",
                                         "total_amount")],
        safe_cast("payment_type", "int").alias("payment_type"),
        *[F.col(c) for c in carry],
    )


def stage_yellow(raw: DataFrame, start=None, end=None, carry=()) -> DataFrame:
    """17 canonical columns from raw yellow trips; rows without a vendor dropped.

    Raw columns named in ``carry`` are kept at the end.
    """
    df = raw.filter(F.col("VendorID").isNotNull())
    if start is not None:
        df = filter_window(df, "tpep_pickup_datetime", start, end)
    return df.select(
        F.col("VendorID").cast("int").alias("vendor_id"),
        F.col("RatecodeID").cast("int").alias("rate_code_id"),
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        F.col("tpep_pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast("string").alias("store_and_fwd_flag"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        to_money("trip_distance").alias("trip_distance"),
        *[to_money(c).alias(c) for c in ("fare_amount", "extra", "mta_tax", "tip_amount",
                                         "tolls_amount", "improvement_surcharge", "total_amount")],
        F.col("payment_type").cast("int").alias("payment_type"),
        *[F.col(c) for c in carry],
    )


def union_trips(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Tag staged trips by service and union them (20 columns, no dedup).

    Yellow rows get trip_type 1 and an e-hail fee of 0.
    """
    g = green.withColumn("service_type", F.lit("Green"))
    y = yellow.withColumns({
        "trip_type": F.lit(1).cast("int"),
        "ehail_fee": F.lit(0).cast("decimal(18,3)"),
        "service_type": F.lit("Yellow"),
    })
    base = [f.name for f in STAGED_GREEN.fields]
    extra = [c for c in green.columns if c not in base and c in yellow.columns]
    cols = base + ["service_type"] + extra
    return g.select(*cols).unionByName(y.select(*cols))


def key_trips(unioned: DataFrame) -> DataFrame:
    """Add the trip id and the payment description; a NULL payment type is 0."""
    return unioned.withColumns({
        "trip_id": surrogate_key(TRIP_KEY),
        "payment_type": F.coalesce(F.col("payment_type"), F.lit(0)),
    }).withColumn("payment_type_description",
                  map_codes("payment_type", PAYMENT_DESCRIPTIONS, default="Unknown"))


def clean_trips(unioned: DataFrame, by_month: bool = False) -> DataFrame:
    """Deduplicate, key and label unioned trips.

    One row per (vendor, pickup time, pickup zone, service): the earliest
    drop-off survives, NULL last; remaining columns break ties so the
    survivor is deterministic.  With ``by_month`` the trips of a pickup month
    are brought together.

    The id and the description follow from other columns, so they are added
    after the shuffles instead of being moved by them.
    """
    extra = [c for c in unioned.columns if c not in CLEAN_COLUMNS]
    derived = ["trip_id", "payment_type_description"]
    tie_breakers = [c for c in CLEAN_COLUMNS + extra
                    if c not in TRIP_KEY + derived + ["dropoff_datetime"]]
    order = [F.col("dropoff_datetime").asc_nulls_last()] + \
            [F.col(c).asc_nulls_last() for c in tie_breakers]
    # A missing payment type counts as 0 when trips are compared, too.
    paid = unioned.withColumn("payment_type", F.coalesce(F.col("payment_type"), F.lit(0)))
    trips = dedup_first(paid, TRIP_KEY, order)
    if by_month:
        trips = brought_together(trips.withColumn("pickup_month", pickup_month()), "pickup_month")
    return key_trips(trips).select(*CLEAN_COLUMNS, *extra)


def pickup_month() -> Column:
    """First day of the month of the pickup, by which the stored fact is partitioned."""
    return F.trunc(F.to_date("pickup_datetime"), "MM")


def zone_dimension(zones: DataFrame) -> DataFrame:
    """``location_id, borough, zone, service_zone`` from the zone lookup, unchanged."""
    return zones.select(F.col("LocationID").cast("int").alias("location_id"),
                        F.col("Borough").alias("borough"), F.col("Zone").alias("zone"),
                        F.col("service_zone").alias("service_zone"))


def vendor_dimension(unioned: DataFrame) -> DataFrame:
    """Distinct vendors seen in the trips, with their company names."""
    return (unioned.select("vendor_id").distinct()
            .withColumn("vendor_name", map_codes("vendor_id", VENDOR_NAMES)))


def build_fact(clean: DataFrame, zones_dim: DataFrame, extra=()) -> DataFrame:
    """27-column trip fact: both zone roles (left joins) and trip duration.

    Columns named in ``extra`` follow the 27.
    """
    joined = role_join(clean, zones_dim, "location_id", {
        "pu": ("pickup_location_id", {"borough": "pickup_borough", "zone": "pickup_zone"}),
        "do": ("dropoff_location_id", {"borough": "dropoff_borough", "zone": "dropoff_zone"}),
    }, how="left")
    joined = joined.withColumn("trip_duration_minutes",
                               duration_minutes("pickup_datetime", "dropoff_datetime"))
    return joined.select(*[F.col(f.name).cast(f.dataType) for f in FACT_SCHEMA.fields],
                         *[F.col(c) for c in extra])


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per pickup zone name, month and service from the fact.

    A NULL zone name counts as 'Unknown Zone'; ids sharing a name merge.
    Sums of a group with only NULLs stay NULL.
    """
    grouped = fact.groupBy(
        F.coalesce(F.col("pickup_zone"), F.lit("Unknown Zone")).alias("pickup_zone"),
        F.trunc(F.to_date("pickup_datetime"), "MM").alias("revenue_month"),
        F.col("service_type"),
    )
    return grouped.agg(
        *[F.sum(src).alias(f"revenue_monthly_{name}") for name, src in MART_MEASURES],
        F.count(F.lit(1)).alias("total_monthly_trips"),
        mean_of("passenger_count").alias("avg_monthly_passenger_count"),
        mean_of("trip_distance").alias("avg_monthly_trip_distance"),
    )


# --------------------------------------------------------------------------
# Declared tests
# --------------------------------------------------------------------------

def clean_checks() -> list[q.Check]:
    return [q.not_null("trip_id"), q.not_null("vendor_id"), q.not_null("service_type"),
            q.not_null("pickup_datetime"), q.not_null("total_amount"), q.unique("trip_id"),
            q.accepted_values("service_type", SERVICE_TYPES)]


def fact_checks(zones_dim: DataFrame) -> list[q.Check]:
    return [q.not_null("trip_id"), q.not_null("vendor_id"), q.not_null("service_type"),
            q.not_null("pickup_datetime"), q.not_null("total_amount"), q.unique("trip_id"),
            q.accepted_values("service_type", SERVICE_TYPES),
            q.relationships("pickup_location_id", zones_dim, "location_id"),
            q.relationships("dropoff_location_id", zones_dim, "location_id")]


def mart_checks() -> list[q.Check]:
    return [q.unique_combination(["pickup_zone", "revenue_month", "service_type"]),
            q.not_null("pickup_zone"), q.not_null("revenue_month"), q.not_null("service_type"),
            q.not_null("revenue_monthly_total_amount"), q.not_null("total_monthly_trips"),
            q.accepted_values("service_type", SERVICE_TYPES)]


def zone_checks() -> list[q.Check]:
    return [q.unique("location_id"), q.not_null("location_id")]


# --------------------------------------------------------------------------
# Jobs over a folder of input tables
# --------------------------------------------------------------------------

def _unioned(spark: SparkSession, sf_dir: str, start=None, end=None) -> DataFrame:
    green = stage_green(read_table(spark, sf_dir, "green_trips"), start, end)
    yellow = stage_yellow(read_table(spark, sf_dir, "yellow_trips"), start, end)
    return union_trips(green, yellow)


def _zones(spark: SparkSession, sf_dir: str) -> DataFrame:
    return zone_dimension(read_table(spark, sf_dir, "taxi_zones"))


def stage_green_trips(spark: SparkSession, sf_dir: str, start=None, end=None) -> DataFrame:
    """Staged green trips; vendor and pickup time are checked for NULLs."""
    staged = stage_green(read_table(spark, sf_dir, "green_trips"), start, end)
    record_checks(Workspace(spark, "stage_green_trips"), "stg_green_tripdata", staged,
                  [q.not_null("vendor_id"), q.not_null("pickup_datetime")])
    return staged


def stage_yellow_trips(spark: SparkSession, sf_dir: str, start=None, end=None) -> DataFrame:
    """Staged yellow trips; vendor and pickup time are checked for NULLs."""
    staged = stage_yellow(read_table(spark, sf_dir, "yellow_trips"), start, end)
    record_checks(Workspace(spark, "stage_yellow_trips"), "stg_yellow_tripdata", staged,
                  [q.not_null("vendor_id"), q.not_null("pickup_datetime")])
    return staged


def trips_unioned(spark: SparkSession, sf_dir: str, start=None, end=None) -> DataFrame:
    """Staged green and yellow trips in one table tagged by service."""
    return _unioned(spark, sf_dir, start, end)


def trips_clean(spark: SparkSession, sf_dir: str, start=None, end=None) -> DataFrame:
    """Clean trips: one row per trip key, with trip_id and payment description.

    The clean trips are written once; the declared tests then run on the
    stored table, so the deduplication is not computed again for them.
    """
    ws = Workspace(spark, "trips_clean")
    clean = replace_table(clean_trips(_unioned(spark, sf_dir, start, end)), ws.path("int_trips"))
    record_checks(ws, "int_trips", clean, clean_checks())
    return clean


def clean_trip_quality_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report of the declared tests of the clean trips.

    The clean trips are written once, so the check passes read the stored
    table instead of deduplicating again for each pass.
    """
    ws = Workspace(spark, "clean_trip_quality_checks")
    clean = replace_table(clean_trips(_unioned(spark, sf_dir)), ws.path("int_trips"))
    return q.run_checks(clean, clean_checks())


def zone_dimension_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the zone dimension after its seed tests; return it read back."""
    ws = Workspace(spark, "zone_dimension")
    dim = _zones(spark, sf_dir)
    record_checks(ws, "taxi_zone_lookup", dim, zone_checks())
    return replace_table(dim.coalesce(1), ws.path("dim_zones"))


def vendor_dimension_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct vendors of the unioned trips with names; vendor_id is tested."""
    dim = vendor_dimension(_unioned(spark, sf_dir))
    ws = Workspace(spark, "vendor_dimension")
    stored = replace_table(dim.coalesce(1), ws.path("dim_vendors"))
    record_checks(ws, "dim_vendors", stored, [q.unique("vendor_id"), q.not_null("vendor_id")])
    return stored


def fact_rows(spark: SparkSession, sf_dir: str, by_month: bool = False) -> DataFrame:
    """The trip fact as a lazy plan (not written).

    With ``by_month`` the trips of a pickup month are brought together before
    zone names and other derived columns widen them, ready for ``write_fact``.
    """
    return build_fact(clean_trips(_unioned(spark, sf_dir), by_month), _zones(spark, sf_dir))


def write_fact(ws: Workspace, fact: DataFrame, by_month: bool = False) -> DataFrame:
    """Enforce the fact's column contract, write it partitioned by pickup
    month, and return the stored table.

    Each month gets few files, busy months are split over tasks, and row groups
    are ordered by pickup time so time filters skip them.  Set ``by_month`` for
    rows that are already brought together by pickup month.
    """
    check_contract(fact, FACT_SCHEMA)
    path = ws.path("fct_trips")
    rows = clustered_by_time(fact.withColumn("pickup_month", pickup_month()), "pickup_month", "pickup_datetime",
                             together=by_month)
    # The id, the label and the names more than double the width of rows that were shuffled without them.
    with smaller_tasks(ws.spark, 3 if by_month else 1):
        rows.write.mode("overwrite").partitionBy("pickup_month").parquet(path)
    return ws.spark.read.parquet(path).select(*FACT_SCHEMA.fieldNames())


def trip_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build, contract-check, write and test the 27-column trip fact.

    Rows are tested while they are written; only the uniqueness of the trip id
    takes a scan of the stored fact.
    """
    ws = Workspace(spark, "trip_fact")
    checks = fact_checks(_zones(spark, sf_dir))
    fact, seen = q.count_while_written(fact_rows(spark, sf_dir, by_month=True), checks)
    stored = write_fact(ws, fact, by_month=True)
    record_checks(ws, "fct_trips", stored, checks, seen=seen)
    return stored


def fact_quality_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report of the fact's declared tests (relationships to the zone dimension)."""
    ws = Workspace(spark, "fact_quality_checks")
    stored = write_fact(ws, fact_rows(spark, sf_dir, by_month=True), by_month=True)
    return q.run_checks(stored, fact_checks(_zones(spark, sf_dir)))


def _build_mart(spark: SparkSession, sf_dir: str, ws: Workspace) -> DataFrame:
    """Stage, union, clean and write the fact, then write the monthly mart."""
    fact = write_fact(ws, fact_rows(spark, sf_dir, by_month=True), by_month=True)
    mart = monthly_revenue(fact)
    return replace_table(mart, ws.path("fct_monthly_zone_revenue"))


def monthly_zone_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The flagship mart: monthly revenue per pickup zone name and service."""
    ws = Workspace(spark, "monthly_zone_revenue")
    mart = _build_mart(spark, sf_dir, ws)
    record_checks(ws, "fct_monthly_zone_revenue", mart, mart_checks())
    return mart


def mart_quality_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report of the mart's declared tests."""
    ws = Workspace(spark, "mart_quality_checks")
    return q.run_checks(_build_mart(spark, sf_dir, ws), mart_checks())


def stored_mart(spark: SparkSession, sf_dir: str, mart: str | None, job: str) -> DataFrame:
    """The mart stored at ``mart``, or a new one built from the input tables."""
    return spark.read.parquet(mart) if mart else _build_mart(spark, sf_dir, Workspace(spark, job))


def mart_row_count(spark: SparkSession, sf_dir: str, mart: str | None = None) -> DataFrame:
    """Number of rows of the monthly zone revenue mart."""
    return stored_mart(spark, sf_dir, mart, "mart_row_count").agg(F.count(F.lit(1)).alias("rows"))


def best_month_by_zone(spark: SparkSession, sf_dir: str, service: str = "Green",
                       year: int = 2022, mart: str | None = None) -> DataFrame:
    """Each zone's best monthly total revenue in one year (not the yearly sum)."""
    revenue = stored_mart(spark, sf_dir, mart, "best_month_by_zone")
    lo, hi = f"{year:04d}-01-01", f"{year:04d}-12-01"
    rows = revenue.filter((F.col("service_type") == service) &
                       F.col("revenue_month").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    return (rows.groupBy(F.year("revenue_month").alias("revenue_year"), "pickup_zone", "service_type")
                .agg(F.max("revenue_monthly_total_amount").alias("max_monthly_total"))
                .orderBy(F.col("max_monthly_total").desc_nulls_last(), "pickup_zone"))


def trips_in_month(spark: SparkSession, sf_dir: str, service: str = "Green",
                   month: str = "2022-10", mart: str | None = None) -> DataFrame:
    """Trips of one service in one month, summed over the mart's zones."""
    revenue = stored_mart(spark, sf_dir, mart, "trips_in_month")
    label = F.date_format("revenue_month", "yyyy-MM")
    return (revenue.filter((F.col("service_type") == service) & (label == month))
                .groupBy(label.alias("revenue_year_month"), "service_type")
                .agg(F.sum("total_monthly_trips").cast("long").alias("trips")))


# --------------------------------------------------------------------------
# Incremental loading of the fact
# --------------------------------------------------------------------------

def merge_fact_increment(ws: Workspace, path: str, source: DataFrame,
                         ts: str = "pickup_datetime", key: str = "trip_id",
                         part: str = "pickup_month") -> dict[str, int]:
    """Merge source trips newer than the target's latest pickup, by ``key``;
    returns the rows inserted and replaced.

    The target is partitioned by pickup month.  A trip's key includes its
    pickup time, so a replaced row always lives in a month the increment
    touches: only those months are rewritten.  The target keeps every column it
    has ever had: a column that one side lacks is NULL in its rows.
    """
    spark = ws.spark
    stored = stored_fact(spark, path)
    increment = newer_than_target(stored, source, ts, partition=part).withColumn(
        part, F.trunc(F.to_date(ts), "MM"))
    # The increment feeds the month list, the joins and the union: compute it
    # once (only new trips) instead of once per use.
    increment = increment.checkpoint(eager=True)
    if stored is None:
        clustered_by_time(increment, part, ts).write.mode("overwrite").partitionBy(part).parquet(path)
        return {"inserted": increment.count(), "replaced": 0}
    touched = restrict_to_partitions(add_new_columns(stored, increment), part, increment)
    replaced = increment.join(touched.select(key), key, "left_semi").count()
    counts = {"inserted": increment.count() - replaced, "replaced": replaced}
    if any(counts.values()):
        merged = upsert_rows(touched, add_new_columns(increment, touched).select(*touched.columns), key)
        overwrite_partitions(clustered_by_time(merged, part, ts), path, [part])
    return counts


def stored_fact(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored fact with all columns of all its files, or None."""
    if read_or_none(spark, path) is None:
        return None
    return spark.read.option("mergeSchema", "true").parquet(path)


def trip_fact_incremental(spark: SparkSession, sf_dir: str, cutoff: str = "2023-07-01 00:00:00",
                          target: str | None = None) -> DataFrame:
    """First run loads trips before ``cutoff``; the second run merges the full
    input with a strict high-water mark on the pickup time.

    ``target`` names a fact that lasts from call to call; by default it is new.
    """
    ws = Workspace(spark, "trip_fact_incremental")
    path = target or ws.path("fct_trips")
    fact = fact_rows(spark, sf_dir)
    merge_fact_increment(ws, path, fact.filter(F.col("pickup_datetime") < F.lit(cutoff).cast("timestamp_ntz")))
    merge_fact_increment(ws, path, fact)
    return stored_fact(spark, path).select(*FACT_SCHEMA.fieldNames())


def incremental_fact_rerun(spark: SparkSession, sf_dir: str, cutoff: str = "2023-07-01 00:00:00",
                           target: str | None = None) -> DataFrame:
    """Load the same increment twice; the second time must change nothing.

    The rows that each run inserted and replaced are stored as ``merge_runs``.
    """
    ws = Workspace(spark, "incremental_fact_rerun")
    path = target or ws.path("fct_trips")
    fact = fact_rows(spark, sf_dir)
    first = fact.filter(F.col("pickup_datetime") < F.lit(cutoff).cast("timestamp_ntz"))
    runs = [merge_fact_increment(ws, path, source) for source in (first, fact, fact)]
    report = [(number, run["inserted"], run["replaced"]) for number, run in enumerate(runs, 1)]
    spark.createDataFrame(report, "run int, inserted long, replaced long").write.parquet(ws.path("merge_runs"))
    if any(runs[-1].values()):
        raise AssertionError(f"loading the same increment again changed the fact: {runs[-1]}")
    return stored_fact(spark, path).select(*FACT_SCHEMA.fieldNames())


def fact_schema_evolution(spark: SparkSession, sf_dir: str,
                          cutoff: str = "2023-07-01 00:00:00") -> DataFrame:
    """Merge a source carrying a new ``congestion_surcharge`` column into the
    fact; rows of the first load read NULL in it."""
    ws = Workspace(spark, "fact_schema_evolution")
    path = ws.path("fct_trips")
    fact = fact_rows(spark, sf_dir)
    merge_fact_increment(ws, path, fact.filter(
        F.col("pickup_datetime") < F.lit(cutoff).cast("timestamp_ntz")))
    source = _fact_with_surcharge(spark, sf_dir).filter(
        F.col("pickup_datetime") >= F.lit(cutoff).cast("timestamp_ntz"))
    merge_fact_increment(ws, path, source)
    return stored_fact(spark, path).select(*source.columns)


def _fact_with_surcharge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fact plus the survivor's raw congestion surcharge as decimal(18,3)."""
    carry = ("congestion_surcharge",)
    green = stage_green(read_table(spark, sf_dir, "green_trips"), carry=carry)
    yellow = stage_yellow(read_table(spark, sf_dir, "yellow_trips"), carry=carry)
    clean = clean_trips(union_trips(green, yellow))
    fact = build_fact(clean, _zones(spark, sf_dir), extra=carry)
    return fact.withColumn("congestion_surcharge", to_money("congestion_surcharge"))


# --------------------------------------------------------------------------
# Source freshness
# --------------------------------------------------------------------------

def freshness(df: DataFrame, source: str, ts: str, now, warn_hours: float = 24.0,
              error_hours: float = 48.0) -> DataFrame:
    """Age of the newest ``ts`` at ``now`` with a pass, warn or error status.

    An empty table has no newest row and is an error.
    """
    from farebox.functions.time import epoch_micros

    now_col = F.lit(str(now)).cast("timestamp_ntz")
    newest = df.agg(F.max(ts).alias("max_pickup"))
    age = (epoch_micros(now_col) - epoch_micros("max_pickup")) / F.lit(3_600_000_000.0)
    return newest.select(
        F.lit(source).alias("source"), "max_pickup", age.alias("age_hours")
    ).withColumn("status", F.when(F.col("age_hours").isNull() | (F.col("age_hours") > error_hours),
                                  F.lit("error"))
                            .when(F.col("age_hours") > warn_hours, F.lit("warn"))
                            .otherwise(F.lit("pass")))


def source_freshness(spark: SparkSession, sf_dir: str, now=None) -> DataFrame:
    """Freshness of the newest pickup of each raw trip source.

    ``now`` is a zone-less timestamp; by default the current UTC time.
    """
    import datetime as dt

    if now is None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    green = read_table(spark, sf_dir, "green_trips", ["lpep_pickup_datetime"])
    yellow = read_table(spark, sf_dir, "yellow_trips", ["tpep_pickup_datetime"])
    return (freshness(green, "green_trips", "lpep_pickup_datetime", now)
            .unionByName(freshness(yellow, "yellow_trips", "tpep_pickup_datetime", now)))
