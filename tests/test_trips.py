"""Staging and the monthly mart on hand-made edge rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from faregrid.operators import trips as T
from faregrid.operators.staging import GREEN, YELLOW, clean_trips, stage_trips, tag_feed
from faregrid.plans.common import ntz, union_all

GREEN_RAW = (
    "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, store_and_fwd_flag string, "
    "RatecodeID double, PULocationID int, DOLocationID int, passenger_count string, trip_distance double, "
    "fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, ehail_fee double, "
    "improvement_surcharge double, total_amount double, payment_type double, trip_type double, "
    "congestion_surcharge double, source_file string"
)
YELLOW_RAW = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count double, "
    "trip_distance double, RatecodeID double, store_and_fwd_flag string, PULocationID int, DOLocationID int, "
    "payment_type long, fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double, Airport_fee double, source_file string"
)


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def green_row(pickup, passengers, dist, flag, pu, do, fare, tip, total):
    return (2, ts(pickup), ts(pickup), flag, 1.0, pu, do, passengers, dist, fare, 0.0, 0.5, tip, 0.0, None, 1.0, total, 1.0, 1.0, 0.0, "green_tripdata_2024-01.parquet")


@pytest.fixture
def edge_trips(spark):
    green = spark.createDataFrame(
        [
            green_row("2024-01-05 08:00:00", "2.0", 1.5, "Y", 1, 2, 10.10, 2.00, 12.10),
            green_row("2024-01-31 23:59:59", None, -3.0, None, 2, 999, -5.00, None, -5.00),
            green_row("2024-01-10 12:00:00", "1", 9.0, "N", None, 2, 50.00, 5.00, 55.00),
            green_row("2024-02-01 00:00:00", "1", 2.0, "y", 1, 1, 7.00, None, 7.00),
            green_row(None, "1", 1.0, "N", 1, 2, 3.00, 0.0, 3.00),
        ],
        GREEN_RAW,
    )
    yellow = spark.createDataFrame(
        [(1, ts("2024-01-15 09:00:00"), ts("2024-01-15 09:30:00"), -1.0, 4.0, 1.0, "N", 264, 265, 1, 20.0, 0.0, 0.5, 1.0, 0.0, 1.0, 21.0, 0.0, float("nan"), "yellow_tripdata_2024-01.parquet")],
        YELLOW_RAW,
    )
    return yellow, green


def test_staging_rules(spark, edge_trips):
    yellow, green = edge_trips
    zones = spark.createDataFrame([(1, "Manhattan", "Alpha", "Yellow Zone"), (2, "Queens ", "Beta, East", "Boro Zone")], "LocationID int, Borough string, Zone string, service_zone string")
    rows = stage_trips(green, zones, GREEN).orderBy("pickup_datetime").collect()
    assert len(rows) == 4
    first = [r for r in rows if r.pickup_datetime == ts("2024-01-05 08:00:00")][0]
    assert first.passenger_count == 2 and first.store_and_fwd_flag == 1 and first.pickup_zone == "Alpha"
    assert first.dropoff_borough == "Queens " and first.fare_amount == Decimal("10.1")
    refund = [r for r in rows if r.pickup_datetime == ts("2024-01-31 23:59:59")][0]
    assert refund.passenger_count == 0 and refund.trip_distance == 0 and refund.total_amount == 0
    assert refund.tip_amount is None and refund.dropoff_zone is None and refund.store_and_fwd_flag == 0
    y = stage_trips(yellow, zones, YELLOW).collect()[0]
    assert y.passenger_count == -1 and y.airport_fee is None and y.pickup_zone is None


def test_fraction_in_a_code_is_an_error(spark, edge_trips):
    yellow, _ = edge_trips
    bad = yellow.withColumn("RatecodeID", yellow["RatecodeID"] + 0.5)
    with pytest.raises(Exception, match="fraction"):
        clean_trips(bad, YELLOW).collect()


def test_monthly_summary_on_edge_rows(spark, edge_trips):
    yellow, green = edge_trips
    trips = union_all([tag_feed(clean_trips(yellow, YELLOW), "YELLOW"), tag_feed(clean_trips(green, GREEN), "GREEN")])
    now = dt.datetime(2024, 3, 1, 12, 0, 0)
    rows = T.sort_monthly_summary(T.monthly_summary(trips, ntz(now))).collect()
    got = [(r.trip_id[:16], r.trip_month, r.taxi_type, r.total_trips, r.total_passengers, r.total_tip_amount, r.total_revenue) for r in rows]
    assert got == [
        ("A27021C2DC00BB4F", "2024-01", "GREEN", 2, 2, Decimal("2"), Decimal("12.1")),
        ("C09A7B3203152343", "2024-01", "YELLOW", 1, -1, Decimal("1"), Decimal("21")),
        ("AD4D786FBABFC2C2", "2024-02", "GREEN", 1, 1, None, Decimal("7")),
        ("CD9FCBF0C0B40BF7", None, "GREEN", 1, 1, Decimal("0"), Decimal("3")),
    ]
    assert {r.refresh_date for r in rows} == {now}
    got_schema = [(f.name, f.dataType) for f in T.monthly_summary(trips, ntz(now)).schema.fields]
    assert got_schema == [(f.name, f.dataType) for f in T.MONTHLY_SUMMARY_SCHEMA.fields]


def test_days_without_trips_reports_each_gap(spark):
    trips = spark.createDataFrame(
        [(ts("2024-01-01 10:00:00"),), (ts("2024-01-03 23:59:59"),), (ts("2023-12-31 12:00:00"),), (None,)],
        "pickup_datetime timestamp_ntz",
    )
    empty = spark.createDataFrame([], "pickup_datetime timestamp_ntz")
    got = sorted((r.taxi_type, r.trip_date.isoformat()) for r in T.days_without_trips(spark, {"YELLOW": trips, "GREEN": empty}, "2024-01-01", "2024-01-05").collect())
    assert got == [("GREEN", f"2024-01-0{d}") for d in range(1, 6)] + [("YELLOW", "2024-01-02"), ("YELLOW", "2024-01-04"), ("YELLOW", "2024-01-05")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_staged_plus_quarantined_rows_equal_the_input(spark, scale):
    from faregrid.operators.staging import quarantined_trips
    from tests.conftest import data_dir

    for feed in (YELLOW, GREEN):
        raw = spark.read.parquet(f"{data_dir(scale)}/{feed.raw_table}.parquet")
        assert clean_trips(raw, feed).count() + quarantined_trips(raw, feed).count() == raw.count()


def test_monthly_mart_refuses_a_repeated_key_and_keeps_the_old_mart(spark, edge_trips, warehouse_root):
    from faregrid.operators.quality import DataTestFailed
    from faregrid.plans.trips import write_monthly_summary
    from faregrid.sources.tables import Warehouse

    yellow, green = edge_trips
    trips = union_all([tag_feed(clean_trips(yellow, YELLOW), "YELLOW"), tag_feed(clean_trips(green, GREEN), "GREEN")])
    summary = T.monthly_summary(trips, ntz(dt.datetime(2024, 3, 1)))
    assert write_monthly_summary(spark, summary, warehouse_root).count() == 4
    with pytest.raises(DataTestFailed):
        write_monthly_summary(spark, summary.unionByName(summary.limit(1)), warehouse_root)
    with pytest.raises(DataTestFailed):
        write_monthly_summary(spark, summary.drop("refresh_date"), warehouse_root)
    assert Warehouse(spark, warehouse_root).read("mart_monthly_trip_summary").count() == 4


def test_incremental_merge_equals_a_rebuild_and_is_idempotent(spark, edge_trips, warehouse_root):
    from pyspark.sql import functions as F

    from faregrid.plans.incremental import TRIPS_BY_MONTH, file_trips, merge_monthly_summary, touched_trips
    from faregrid.sources.tables import Warehouse

    late = ~(F.col("pickup_datetime") < F.lit("2024-01-20").cast("timestamp_ntz")) | F.col("pickup_datetime").isNull()
    everything = union_all(
        file_trips(raw.withColumn("source_file", F.lit("x")), feed) for raw, feed in zip(edge_trips, (YELLOW, GREEN))
    ).withColumn("source_file", F.when(late, "late.parquet").otherwise("early.parquet"))
    new = everything.where("source_file = 'late.parquet'")
    old = dt.datetime(2024, 1, 25)
    merge_monthly_summary(spark, everything.where("source_file = 'early.parquet'"), warehouse_root, old)
    once = merge_monthly_summary(spark, new, warehouse_root, dt.datetime(2024, 3, 1))
    twice = merge_monthly_summary(spark, new, warehouse_root, dt.datetime(2024, 3, 1))
    cols = [c for c in T.MONTHLY_SUMMARY_SCHEMA.names if c != "refresh_date"]
    full = T.sort_monthly_summary(T.monthly_summary(everything, ntz(old))).select(cols).collect()
    assert once.select(cols).collect() == full and twice.select(cols).collect() == full
    stamps = {(r.trip_month, r.taxi_type): r.refresh_date for r in once.collect()}
    assert stamps[("2024-01", "YELLOW")] == old  # untouched by the new rows
    assert stamps[("2024-01", "GREEN")] == dt.datetime(2024, 3, 1)  # a late January trip arrived

    stored = Warehouse(spark, warehouse_root).read(TRIPS_BY_MONTH)
    read = touched_trips(stored, new)
    january = touched_trips(stored, everything.where("taxi_type = 'YELLOW' and source_file = 'early.parquet'"))
    assert january.count() == stored.where("taxi_type = 'YELLOW' and trip_month = '2024-01'").count()
    for trips in (read, january):
        plan = trips._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [" in plan and "taxi_type" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
        assert "Filter (" not in plan  # no row is read and then thrown away


def test_duration_ignores_the_session_time_zone(spark):
    """A 20-minute trip across the hour that New York skips in March."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        trip = spark.sql(
            "SELECT timestamp_ntz'2024-03-10 01:50:00' pickup_datetime, timestamp_ntz'2024-03-10 02:10:00' dropoff_datetime, 'YELLOW' taxi_type"
        )
        row = T.trip_duration_stats(trip).first()
        assert (row.avg_minutes, row.max_minutes, row.negative_duration_trips) == (20.0, 20.0, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
