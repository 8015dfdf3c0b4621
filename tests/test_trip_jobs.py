"""Jobs on raw trips that the tests make up, with results computed by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from farebox.operators import quality
from farebox.plans import duration_model, restatements, sql_functions, trip_accounts, trip_questions, warehouse
from farebox.sources.schemas import RAW_SCHEMAS, TIME_COLUMNS


def day(text):
    return dt.datetime.fromisoformat(text)


def raw_tables(spark, folder, green=(), yellow=()):
    """Raw trip tables with the given fields; the zones are 1 (A) and 2 (B)."""
    for service, trips in (("green", green), ("yellow", yellow)):
        pickup, dropoff = TIME_COLUMNS[service]
        schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in RAW_SCHEMAS[service].fields)}, file_name string"
        names = [part.split("`")[1] if "`" in part else "file_name" for part in schema.split(", ")]
        rows = []
        for month, start, end, fields in trips:
            known = {"VendorID": 1, "PULocationID": 1, "DOLocationID": 2, pickup: day(start), dropoff: day(end) if end else None,
                     "file_name": f"{service}_tripdata_{month}.parquet"} | fields
            rows.append(tuple(known.get(name) for name in names))
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{service}_trips.parquet")
    spark.createDataFrame([(1, "X", "A", "s"), (2, "X", "B", "s")], "LocationID int, Borough string, Zone string, service_zone string"
                          ).write.parquet(f"{folder}/taxi_zones.parquet")
    return str(folder)


LATE = [("2022-01", "2021-12-31 23:00:00", "2021-12-31 23:10:00", {"total_amount": 5.0}),
        ("2022-01", "2022-01-05 10:00:00", "2022-01-05 10:10:00", {"total_amount": 10.0}),
        ("2022-02", "2022-01-31 22:00:00", "2022-01-31 22:10:00", {"total_amount": 7.5}),
        ("2022-02", "2022-02-03 09:00:00", "2022-02-03 09:10:00", {"total_amount": 1.0})]
RESTATED = {("2022-01-01", "2021-12-01", 0, 1, None, 5.0), ("2022-02-01", "2022-01-01", 1, 2, 10.0, 17.5)}


def report(rows):
    return {(str(r.load_month), str(r.revenue_month), r.trips_before, r.trips_after,
             r.amount_before and float(r.amount_before), float(r.amount_after)) for r in rows}


def test_every_load_reports_what_late_trips_change(spark, tmp_path):
    data = raw_tables(spark, tmp_path / "data", green=LATE)
    target = str(tmp_path / "target")
    for _ in range(2):
        rows = restatements.revenue_restatements(spark, data, target=target).collect()
        assert report(rows) == RESTATED and len(rows) == 2


def test_a_load_that_stopped_before_the_mart_reports_once(spark, tmp_path, monkeypatch):
    data, target = raw_tables(spark, tmp_path / "data", green=LATE), str(tmp_path / "target")
    restatements.revenue_restatements(spark, data, ["2022-01"], target=target)

    def stop(*_args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(restatements, "write_partitions", stop)
        restatements.revenue_restatements(spark, data, ["2022-02"], target=target)
    rows = restatements.revenue_restatements(spark, data, ["2022-02"], target=target).collect()
    assert report(rows) == RESTATED and len(rows) == 2


def test_a_load_compares_its_trips_once(spark, tmp_path, monkeypatch):
    data, compared, survive = raw_tables(spark, tmp_path / "data", green=LATE), [], restatements.surviving_trips
    monkeypatch.setattr(restatements, "surviving_trips", lambda trips: compared.append(trips) or survive(trips))
    assert report(restatements.revenue_restatements(spark, data).collect()) == RESTATED
    assert len(compared) == 2  # for the files of two months


def test_loads_find_the_stored_months_without_reading_the_files_again(spark, tmp_path, monkeypatch):
    data, months, restrict = raw_tables(spark, tmp_path / "data", green=LATE), [], restatements.restrict_to_partitions
    monkeypatch.setattr(restatements, "restrict_to_partitions",
                        lambda table, part, values: months.append((part, values)) or restrict(table, part, values))
    assert report(restatements.revenue_restatements(spark, data).collect()) == RESTATED
    touched = [values for part, values in months if part == restatements.FACT_MONTH]
    assert [{str(r.pickup_month) for r in values.collect()} for values in touched] == [{"2022-01-01", "2022-02-01"}]
    assert not any(values.inputFiles() for values in touched)


def test_loads_keep_repeated_trips_once_and_trips_without_a_pickup_time(spark, tmp_path):
    lacking = {"lpep_pickup_datetime": None, "total_amount": 2.0}
    data = raw_tables(spark, tmp_path / "data", green=[*LATE, *LATE, ("2022-01", LATE[0][1], None, lacking)])
    target = str(tmp_path / "target")
    assert report(restatements.revenue_restatements(spark, data, target=target).collect()) == RESTATED
    fact = spark.read.parquet(f"{target}/fct_trips")
    assert fact.count() == 5 and fact.filter("pickup_datetime IS NULL").count() == 1


def test_the_stored_fact_shuffles_no_derived_columns(spark, small_dir):
    rows = warehouse.fact_rows(spark, small_dir, by_month=True)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("AS trip_id") < plan.index("RebalancePartitions") < plan.index("Window ")
    below = plan[plan.index("RebalancePartitions"):plan.index("Window ")]
    assert not any(name in below for name in ("trip_id", "pickup_zone", "payment_type_description"))
    assert rows.schema == warehouse.fact_rows(spark, small_dir).schema


def test_a_missing_payment_type_counts_as_zero_among_copies_of_a_trip(spark, tmp_path):
    start, end = "2022-01-05 10:00:00", "2022-01-05 10:10:00"
    data = raw_tables(spark, tmp_path, yellow=[
        ("2022-01", start, end, {"payment_type": 1}), ("2022-01", start, end, {"payment_type": None}),
        ("2022-01", start, None, {"VendorID": 2, "PULocationID": None}), ("2022-01", start, end, {"VendorID": 2, "PULocationID": None})])
    rows = warehouse.trip_fact(spark, data).orderBy("vendor_id").collect()
    assert [(r.vendor_id, r.payment_type, r.payment_type_description) for r in rows] == [(1, 0, "Unknown"), (2, 0, "Unknown")]
    assert str(rows[1].dropoff_datetime) == end and len({r.trip_id for r in rows}) == 2


def test_the_fact_is_tested_while_it_is_written(spark, tmp_path, monkeypatch):
    start, end = "2022-01-05 10:00:00", "2022-01-05 10:10:00"
    data = raw_tables(spark, tmp_path, yellow=[
        ("2022-01", start, end, {"PULocationID": 999}), ("2022-01", start, end, {"DOLocationID": None, "total_amount": 3.0})])
    reports, record = [], warehouse.record_checks
    monkeypatch.setattr(warehouse, "record_checks", lambda ws, name, table, checks, **more: reports.append(
        (record(ws, name, table, checks, **more).collect(), quality.run_checks(table, checks).collect(), more["seen"].get)))
    warehouse.trip_fact(spark, data)
    (written, scanned, counted), = reports
    assert sorted(written) == sorted(scanned) and sum(r.failures for r in written) == 2
    assert len(counted) == len(written) - 1  # all but uniqueness


def test_missing_distances_have_a_value_of_their_own(spark):
    trips = spark.createDataFrame([(None,), (float("nan"),), (250.0,), (3.0,)], "trip_distance double").selectExpr(
        "*", "1 VendorID", "timestamp_ntz'2022-01-01 10:00:00' lpep_pickup_datetime", "1 PULocationID", "2 DOLocationID",
        "timestamp_ntz'2022-01-01 10:05:00' lpep_dropoff_datetime", "coalesce(trip_distance, 9) predicted")
    assert [r.distance for r in duration_model.with_features(trips).collect()] == [-1.0, -1.0, 100.0, 3.0]
    assert duration_model.median_error(trips.filter("not isnan(trip_distance)"), trips.predicted) == pytest.approx((2 + 245) / 2)


def test_every_row_has_one_fate(spark, tmp_path):
    trip = ("2022-01-05 10:00:00", "2022-01-05 10:10:00", {})
    data = raw_tables(spark, tmp_path, yellow=[
        ("2022-02", *trip), ("2022-01", *trip), ("2022-01", *trip), ("2022-01", trip[0], None, {}),
        ("2022-02", trip[0], "2022-01-05 10:09:00", {"PULocationID": 2}), ("2022-01", trip[0], trip[1], {"PULocationID": 2}),
        ("2022-03", trip[0], trip[1], {"VendorID": None})])
    rows = trip_accounts.raw_trip_accounting(spark, data)
    assert {tuple(r)[1:] for r in rows.collect()} == {
        ("yellow_tripdata_2022-01.parquet", 4, 0, 3, 1), ("yellow_tripdata_2022-02.parquet", 2, 0, 1, 1),
        ("yellow_tripdata_2022-03.parquet", 1, 1, 0, 0)}
    with pytest.raises(ValueError, match="2 trips"):
        trip_accounts.raw_trip_accounting(spark, data, fact=spark.range(3))


def test_fares_and_minutes_are_medians_of_the_pair(spark, tmp_path):
    start = "2022-01-05 10:00:00"
    data = raw_tables(spark, tmp_path, green=[("2022-01", start, "2022-01-05 10:01:30", {"fare_amount": 4.0})], yellow=[
        *(("2022-01", start, f"2022-01-05 10:{m}:00", {"fare_amount": f}) for m, f in ((10, 6.0), (20, 9.0))),
        ("2022-01", start, "2022-01-05 10:10:00", {"fare_amount": float("nan")}), ("2022-01", start, start, {"fare_amount": 3.0}),
        ("2022-01", start, "2022-01-05 10:10:00", {"fare_amount": 2.0, "PULocationID": 999})])
    assert {tuple(r) for r in trip_questions.zone_pair_fares(spark, data).collect()} == {
        (1, 2, "A", "B", 3, 6.0, 10.0), (999, 2, None, "B", 1, 2.0, 10.0)}


def test_sql_functions_follow_the_models_rules(spark):
    sql_functions.publish_functions(spark)
    row = spark.sql("""SELECT vendor_name(2), vendor_name(77), vendor_name(NULL), trip_minutes(NULL, timestamp_ntz'2022-01-01'),
        trip_minutes(timestamp_ntz'2022-01-01 00:00:59', timestamp_ntz'2022-01-01 00:01:01'),
        trip_minutes(timestamp_ntz'2022-01-01 00:01:01', timestamp_ntz'2022-01-01 00:00:59'),
        trip_minutes(timestamp_ntz'1969-12-31 23:59:59.5', timestamp_ntz'1970-01-01 00:00:00')""").first()
    assert tuple(row) == ("VeriFone Inc.", None, None, None, 1, -1, 1)
