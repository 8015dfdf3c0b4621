"""Edge cases on small hand-built rows (all rows here are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from farebox.functions.hashing import row_hash_hex
from farebox.functions.time import duration_hours, duration_minutes, parse_time
from farebox.operators import quality as dq
from farebox.operators.dedup import dedup_first
from farebox.operators.joins import full_outer_join, lookup_with_default
from farebox.plans import warehouse
from farebox.sources.api import answered_by, fetch_pages
from farebox.sources.files import months_between, parquet_drift_scan

T = dt.datetime


def test_dedup_keeps_earliest_dropoff_nulls_last(spark):
    rows = [(1, T(2022, 1, 1, 10, 0), None), (1, T(2022, 1, 1, 10, 0), T(2022, 1, 1, 10, 20)),
            (1, T(2022, 1, 1, 10, 0), T(2022, 1, 1, 10, 10))]
    df = spark.createDataFrame(rows, "k int, pickup timestamp_ntz, dropoff timestamp_ntz")
    out = dedup_first(df, ["k", "pickup"], [F.col("dropoff").asc_nulls_last()]).collect()
    assert [r["dropoff"] for r in out] == [T(2022, 1, 1, 10, 10)]


def test_lookup_with_default_maps_null_and_unknown(spark):
    fact = spark.createDataFrame([(None,), (9,), (1,)], "payment_type int")
    dim = spark.createDataFrame([(i, f"d{i}") for i in range(1, 7)], "code int, description string")
    out = lookup_with_default(fact, dim, "payment_type", "code", "description").collect()
    assert sorted((r[0], r[1]) for r in out) == [(0, "Unknown"), (1, "d1"), (9, "Unknown")]


def test_full_outer_join_keeps_missing_side_null(spark):
    g = spark.createDataFrame([(1, 5, 10.0)], "hour int, zone int, green double")
    y = spark.createDataFrame([(2, 5, 3.0)], "hour int, zone int, yellow double")
    out = {(r.hour, r.zone): (r.green, r.yellow) for r in full_outer_join(g, y, ["hour", "zone"]).collect()}
    assert out == {(1, 5): (10.0, None), (2, 5): (None, 3.0)}


def _raw_green(spark, rows):
    from farebox.sources.schemas import GREEN_RAW
    return spark.createDataFrame(rows, GREEN_RAW)


def _green_row(vendor, pickup, pu, ehail=None, total=10.0, passengers=1):
    return (vendor, pickup, pickup + dt.timedelta(minutes=5), "N", 1, pu, 1, passengers, 1.0, 8.0,
            0.5, 0.5, 1.0, 0.0, ehail, 0.3, total, 1, 1, 0.0)


def test_mart_unknown_zone_and_null_ehail_sum(spark):
    green = _raw_green(spark, [_green_row(2, T(2022, 3, 1, 8), 999), _green_row(2, T(2022, 3, 2, 8), 999)])
    zones = spark.createDataFrame([(1, "B", "Z", "S")], "LocationID int, Borough string, Zone string, service_zone string")
    from farebox.sources.schemas import YELLOW_RAW
    yellow = spark.createDataFrame([], YELLOW_RAW)
    clean = warehouse.clean_trips(warehouse.union_trips(warehouse.stage_green(green), warehouse.stage_yellow(yellow)))
    mart = warehouse.monthly_revenue(warehouse.build_fact(clean, warehouse.zone_dimension(zones))).collect()
    assert len(mart) == 1
    row = mart[0]
    assert row.pickup_zone == "Unknown Zone"
    assert row.revenue_monthly_ehail_fee is None
    assert row.total_monthly_trips == 2
    assert row.revenue_monthly_total_amount == Decimal("20.000")


def test_safe_cast_gives_null(spark):
    from farebox.functions.casts import safe_cast
    assert spark.range(1).select(safe_cast(F.lit("x"), "int")).first()[0] is None


def test_digest_without_separator_collides(spark):
    df = spark.createDataFrame([(1, 23), (12, 3)], "a int, b int")
    plain = {r[0] for r in df.select(row_hash_hex(["a", "b"])).collect()}
    separated = {r[0] for r in df.select(row_hash_hex(["a", "b"], sep="|")).collect()}
    assert len(plain) == 1 and len(separated) == 2


def test_duration_counts_minute_boundaries(spark):
    df = spark.createDataFrame([(T(2022, 1, 1, 0, 0, 59), T(2022, 1, 1, 0, 1, 1)),
                                (T(2022, 1, 1, 0, 5), T(2022, 1, 1, 0, 2)), (None, T(2022, 1, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(duration_minutes("a", "b")).collect()]
    assert got == [1, -3, None]
    hours = df.select(duration_hours("a", "b")).first()[0]
    assert abs(hours - 2 / 3600) < 1e-12


def test_parse_time_is_strict(spark):
    df = spark.createDataFrame([("2022-10-02 17:30:58",), ("2022-10-02 17:30:58.250000",), ("x",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_time("t")).collect()]
    assert got == [T(2022, 10, 2, 17, 30, 58), None, None, None]


def test_drift_scan_widens_bigint_and_double(spark, tmp_path):
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    spark.createDataFrame([(1,)], "x bigint").write.parquet(a)
    spark.createDataFrame([(2.5, 7)], "x double, y int").write.parquet(b)
    out = parquet_drift_scan(spark, [[a], [b]])
    assert dict(out.dtypes)["x"] == "double"
    assert sorted((r.x, r.y) for r in out.collect()) == [(1.0, None), (2.5, 7)]


def test_month_range_includes_both_ends():
    assert months_between("2023-12-15", "2024-02-01") == [(2023, 12), (2024, 1), (2024, 2)]


def test_fetch_pages_stops_at_first_empty_page(spark):
    # Made-up service: beyond the empty page it has a stray page and then errors.
    pages = {1: '[{"a": 1}]', 2: '[{"a": 2}]', 3: "[]", 5: '[{"a": 5}]'}

    def fetch(resource, page):
        return (200, pages[page]) if page in pages else (404, "no such page")

    for wave_size in (2, 8):
        out = fetch_pages(spark, ["feed"], answered_by(fetch), wave_size=wave_size)
        assert sorted(r.page for r in out.collect()) == [1, 2]


def test_freshness_levels(spark):
    now = T(2024, 1, 3, 0, 0)
    for hours, status in [(23, "pass"), (25, "warn"), (49, "error")]:
        df = spark.createDataFrame([(now - dt.timedelta(hours=hours),)], "p timestamp_ntz")
        assert warehouse.freshness(df, "s", "p", now).first().status == status
    empty = spark.createDataFrame([], "p timestamp_ntz")
    assert warehouse.freshness(empty, "s", "p", now).first().status == "error"


def test_checks_report_failures(spark):
    df = spark.createDataFrame([(1, "Green"), (1, "Red"), (None, "Yellow")], "id int, service string")
    parent = spark.createDataFrame([(1,)], "id int")
    report = dq.run_checks(df, [dq.not_null("id"), dq.unique("id"),
                                dq.accepted_values("service", ["Green", "Yellow"]),
                                dq.relationships("id", parent, "id"),
                                dq.custom("more_than_one_row", lambda d: F.count(F.lit(1)) > 1)])
    got = [(r.check, r.column, r.failures, r.passed) for r in report.collect()]
    assert got == [("not_null", "id", 1, False), ("unique", "id", 1, False),
                   ("accepted_values", "service", 1, False), ("relationships", "id", 0, True),
                   ("more_than_one_row", "", 0, True)]


def test_zero_fare_counts_minus_zero_through_parquet(spark, tmp_path):
    from farebox.plans.trip_questions import zero_fare_count

    folder = tmp_path / "data"
    rows = [(-0.0,), (-0.0,), (1.0,)]
    target = str(folder / "yellow_trips.parquet")
    spark.createDataFrame(rows, "fare_amount double").coalesce(1).write.parquet(target)
    spark.createDataFrame([(-0.0,)], "fare_amount double").coalesce(1).write.mode("append").parquet(target)
    spark.createDataFrame([(0.0,)], "fare_amount double").coalesce(1).write.mode("append").parquet(target)
    assert zero_fare_count(spark, str(folder)).first().trips == 4


def test_fetch_pages_fails_on_http_error(spark):
    def fetch(resource, page):
        # Made-up responses: page 2 answers with a server error.
        return (503, "unavailable") if page == 2 else (200, '[{"a": 1}]')

    try:
        fetch_pages(spark, ["feed"], answered_by(fetch), wave_size=2).collect()
    except Exception as error:
        assert "503" in str(error)
        return
    raise AssertionError("a failed fetch must fail the job")


def test_fetch_pages_waves_over_several_feeds(spark):
    # Made-up feeds: "a" has 5 pages of rows, "b" has 1, "c" has none.
    last = {"a": 5, "b": 1, "c": 0}

    def fetch(resource, page):
        return 200, ('[{"p": %d}]' % page) if page <= last[resource] else "[]"

    out = fetch_pages(spark, ["a", "b", "c"], answered_by(fetch), wave_size=2)
    got = sorted((r.resource, r.page) for r in out.collect())
    assert got == [("a", 1), ("a", 2), ("a", 3), ("a", 4), ("a", 5), ("b", 1)]


def test_many_feeds_are_asked_by_a_few_tasks(spark):
    tasks = []

    def answer(requests):
        # Made-up service: every feed has one page of one record.
        tasks.append(requests.rdd.getNumPartitions())
        return requests.selectExpr("resource", "page", "200 as status", "if(page = 1, '[{}]', '[]') as body")

    feeds = spark.range(100).selectExpr("cast(id as string) as resource")
    assert fetch_pages(spark, feeds.union(feeds), answer).count() == 100
    assert tasks and max(tasks) <= 4 * spark.sparkContext.defaultParallelism
