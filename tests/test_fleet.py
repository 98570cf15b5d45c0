"""Peaks, unusual fares and the pickup forecast."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from faregrid.operators import fleet
from faregrid.plans import trips as jobs
from faregrid.plans.common import clean_unified
from tests.conftest import data_dir


def at(text):
    return dt.datetime.fromisoformat(text)


def test_peaks_of_hand_made_trips(spark):
    rows = [
        ("A", at("2024-01-01 23:00:00"), at("2024-01-02 01:00:00")),
        ("A", at("2024-01-01 23:30:00"), at("2024-01-02 00:30:00")),
        ("A", at("2024-01-02 01:00:00"), at("2024-01-02 02:00:00")),  # starts as another ends
        ("A", at("2024-01-03 05:00:00"), at("2024-01-05 05:00:00")),  # no pickup on the 4th
        ("A", at("2024-01-05 05:00:00"), at("2024-01-05 06:00:00")),
        ("A", at("2024-01-06 05:00:00"), at("2024-01-06 05:00:00")),  # takes no time
        ("A", at("2024-01-07 05:00:00"), None),
        ("B", at("2024-01-01 08:00:00"), at("2024-01-01 09:00:00")),
        ("B", at("2024-01-01 08:00:00"), at("2024-01-01 09:00:00")),
    ]
    trips = spark.createDataFrame(rows, "taxi_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    got = {(r.taxi_type, r.trip_date.day): (r.peak_trips, r.peak_at) for r in fleet.peak_trips_under_way(trips).collect()}
    assert got == {
        ("A", 1): (2, at("2024-01-01 23:30:00")),
        ("A", 2): (2, at("2024-01-02 00:00:00")),
        ("A", 3): (1, at("2024-01-03 05:00:00")),
        ("A", 5): (1, at("2024-01-05 00:00:00")),
        ("B", 1): (2, at("2024-01-01 08:00:00")),
    }


@pytest.mark.parametrize("broadcast_routes", [0, 100])
def test_outliers_use_the_lower_middle_fare_of_each_direction(spark, broadcast_routes):
    fares = [(1, 2, "10"), (1, 2, "12"), (1, 2, "30"), (1, 2, "30.01"), (1, 2, "0"), (2, 1, "100"), (2, 1, None), (3, 3, "2"), (3, 3, "6.01"), (3, 3, "6.01")]
    fares += [(1, 2, "10"), (3, 3, "2"), (3, 3, "2")]
    rows = [("A", at("2024-01-01 08:00:00"), None, p, d, None, fare and Decimal(fare)) for p, d, fare in fares]
    trips = spark.createDataFrame(
        rows,
        "taxi_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_location_id long, "
        "dropoff_location_id long, trip_distance decimal(28,10), fare_amount decimal(28,10)",
    )
    got = fleet.route_fare_outliers(trips, 2.5, broadcast_routes).collect()
    assert sorted((r.pickup_location_id, r.fare_amount, r.usual_fare, r.route_trips) for r in got) == [
        (1, Decimal("30.01"), Decimal(12), 5), (3, Decimal("6.01"), Decimal(2), 5), (3, Decimal("6.01"), Decimal(2), 5),
    ]


def test_the_forecast_follows_hours_and_weekdays(spark):
    """A made-up feed: a trip at 8 on weekdays, and five each weekday at 8 elsewhere."""
    days = spark.range(700).select(F.date_add(F.lit("2023-01-01").cast("date"), F.col("id").cast("int")).cast("timestamp_ntz").alias("day"))
    weekdays = days.where(F.weekday("day") < 5).select((F.col("day") + F.expr("interval 500 minutes")).alias("pickup_datetime"))
    trips = weekdays.select(F.lit("A").alias("taxi_type"), F.explode(F.expr("array(1L, 2L, 2L, 2L, 2L, 2L)")).alias("pickup_location_id"), "pickup_datetime")
    got = fleet.pickup_demand_forecast(trips, "2024-11")
    assert got.count() == 2 * 30 * 24
    by = {(r.pickup_location_id, r.pickup_hour): r for r in got.collect()}
    monday, sunday = by[2, at("2024-11-04 08:00:00")], by[2, at("2024-11-03 08:00:00")]
    assert monday.actual_trips == 5 and 4 < monday.predicted_trips < 5
    assert sunday.actual_trips == 0 and 0 < sunday.predicted_trips < 2
    assert by[2, at("2024-11-04 09:00:00")].predicted_trips == 0
    assert by[1, at("2024-11-04 08:00:00")].predicted_trips == pytest.approx(monday.predicted_trips / 5)


@pytest.mark.parametrize("month", ["2024-12", "2024-11"])
def test_the_forecast_is_as_good_as_a_plain_average(spark, month):
    source = data_dir("sf0.1")
    start = F.lit(f"{month}-01").cast("date")
    window = clean_unified(spark, source).where((F.col("pickup_datetime") < start) & (F.col("pickup_datetime") >= F.date_sub(start, 300)))
    plain = window.groupBy("taxi_type", "pickup_location_id", F.hour("pickup_datetime").alias("hour")).agg((F.count("*") / 300).alias("plain"))
    forecast = jobs.pickup_demand_forecast(spark, source, month).withColumn("hour", F.hour("pickup_hour"))
    both = forecast.join(plain, ["taxi_type", "pickup_location_id", "hour"], "left").fillna(0.0, ["plain"])
    errors = both.agg(
        F.sum(F.pow(F.col("predicted_trips") - F.col("actual_trips"), 2)).alias("ours"),
        F.sum(F.pow(F.col("plain") - F.col("actual_trips"), 2)).alias("plain"),
        F.sum("actual_trips").alias("trips"),
    ).first()
    print(month, errors)
    assert errors.trips > 0
    assert errors.ours <= 1.01 * errors.plain


def test_later_trips_change_no_forecast(spark):
    trips = clean_unified(spark, data_dir("sf0.001"))
    columns = ["taxi_type", "pickup_location_id", "pickup_hour", "predicted_trips"]
    full = fleet.pickup_demand_forecast(trips, "2024-06").select(*columns)
    past = fleet.pickup_demand_forecast(trips.where("pickup_datetime < '2024-06-01'"), "2024-06").select(*columns)
    assert full.exceptAll(past).isEmpty() and full.count() == past.count() > 0
