"""Trip jobs: staging, the trip fact table and the trip marts.

Each job takes the folder holding the input tables and returns a DataFrame.
Jobs whose result is a stored table write it to the warehouse (a new version
that replaces the old one) and return the written rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.operators import fleet
from faregrid.operators import trips as T
from faregrid.operators.quality import DataTest, enforce_contract, gate, run_tests
from faregrid.operators.staging import (
    GREEN,
    YELLOW,
    attach_zones,
    clean_for_hire,
    clean_trips,
    quarantined_trips,
    stage_for_hire,
    stage_trips,
    tag_feed,
)
from faregrid.plans.common import (
    clean_feeds,
    clean_unified,
    load_time,
    ntz,
    raw_feed,
    staged_feeds,
    union_all,
    warehouse,
    zones,
)
from faregrid.plans.ingest import load_linked_files
from faregrid.sources.tables import read_source


def _stage(spark, source_dir, feed, table, warehouse_root):
    staged = stage_trips(raw_feed(spark, source_dir, feed.label), zones(spark, source_dir), feed)
    return warehouse(spark, warehouse_root).replace(staged, table)


def stage_yellow_trips(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Type, clean and zone-enrich yellow trips; replace the staged yellow table."""
    return _stage(spark, source_dir, YELLOW, "stg_yellow_trips", warehouse_root)


def stage_green_trips(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Type, clean and zone-enrich green trips; replace the staged green table."""
    return _stage(spark, source_dir, GREEN, "stg_green_trips", warehouse_root)


def stage_fhv_trips(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Type, clean and zone-enrich for-hire trips; replace the staged for-hire table."""
    staged = stage_for_hire(read_source(spark, source_dir, "fhv_tripdata"), zones(spark, source_dir))
    return warehouse(spark, warehouse_root).replace(staged, "stg_fhv_trips")


def unified_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both staged feeds as one trip fact table, tagged by feed."""
    return union_all(staged_feeds(spark, source_dir).values())


def quarantine_invalid_trips(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Raw taxi trips that staging drops for a missing location id, with the
    reason; written to the quarantine table so no row is lost silently."""
    rows = union_all(quarantined_trips(raw_feed(spark, source_dir, f.label), f) for f in (YELLOW, GREEN))
    return warehouse(spark, warehouse_root).replace(rows, "quarantined_trips")


# Data tests of the monthly mart's key.
MONTHLY_KEY_TESTS = [DataTest("not_null", "trip_id"), DataTest("unique", "trip_id")]


MONTHLY_MART = "mart_monthly_trip_summary"


def write_monthly_summary(spark, summary: DataFrame, warehouse_root: str | None) -> DataFrame:
    """Enforce the mart's declared schema, write a new version, test its key on the
    written rows (a few hundred, so the trips are aggregated only once) and
    only then make it the current mart."""
    enforce_contract(summary, T.MONTHLY_SUMMARY_SCHEMA, "monthly trip summary")

    def key_tests(written: DataFrame) -> None:
        gate(run_tests(written, MONTHLY_KEY_TESTS), MONTHLY_KEY_TESTS, "monthly trip summary")

    return warehouse(spark, warehouse_root).replace(summary, MONTHLY_MART, validate=key_tests)


def monthly_trip_summary(
    spark: SparkSession,
    source_dir: str,
    warehouse_root: str | None = None,
    now: _dt.datetime | None = None,
) -> DataFrame:
    """Trips, passengers, distance, fare, tip and revenue per pickup month and
    feed, written as the monthly mart with its declared schema and returned in
    mart order."""
    summary = T.monthly_summary(clean_unified(spark, source_dir), ntz(load_time(now)))
    written = write_monthly_summary(spark, summary, warehouse_root)
    return T.sort_monthly_summary(written)


def monthly_summary_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and revenue per pickup month, feed and pickup borough."""
    z = zones(spark, source_dir)
    trips = union_all(attach_zones(t, z, roles=("pickup",)) for t in clean_feeds(spark, source_dir).values())
    return T.monthly_summary_by_borough(trips)


def daily_trip_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and revenue per pickup day and feed, with ISO weekday and week."""
    return T.daily_trip_counts(clean_unified(spark, source_dir))


def weekly_trip_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per calendar week and feed."""
    return T.weekly_trip_counts(clean_unified(spark, source_dir))


def hourly_pickup_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips by weekday and hour of pickup per feed."""
    return T.hourly_pickup_profile(clean_unified(spark, source_dir))


def rolling_7day_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily trips and the trailing seven-day total per feed."""
    return T.rolling_7day_trips(clean_unified(spark, source_dir))


def days_without_trips(
    spark: SparkSession, source_dir: str, start: str = "2024-01-01", end: str = "2024-12-31"
) -> DataFrame:
    """Days in ``[start, end]`` with no staged trip of a feed."""
    return T.days_without_trips(spark, clean_feeds(spark, source_dir), start, end)


def trip_duration_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip duration per month and feed, with negative durations counted."""
    return T.trip_duration_stats(clean_unified(spark, source_dir))


def airport_trips_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yellow trips that paid an airport fee, and the fees, per month."""
    return T.airport_trips_monthly(clean_trips(raw_feed(spark, source_dir, "YELLOW"), YELLOW))


def trip_distance_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged trip distances in one-mile buckets per feed."""
    return T.trip_distance_histogram(clean_unified(spark, source_dir))


def top_pickup_zones(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The n busiest pickup zones per month and feed."""
    return T.top_pickup_zones(clean_unified(spark, source_dir), zones(spark, source_dir), n)


def top_routes(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The n most frequent zone pairs per feed, with revenue."""
    return T.top_routes(clean_unified(spark, source_dir), n)


def borough_flow_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips between pickup and drop-off boroughs per month and feed."""
    return T.borough_flow_matrix(unified_trips(spark, source_dir))


def code_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per month by vendor, rate code, payment type and trip type, labelled."""
    return T.code_mix_by_month(clean_feeds(spark, source_dir), read_source(spark, source_dir, "trip_codes"))


def monthly_revenue_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month revenue change per feed, from the monthly totals."""
    summary = T.monthly_totals(clean_unified(spark, source_dir))
    return T.monthly_revenue_change(summary)


def tip_rate_by_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tips relative to fares per month, feed and payment type."""
    return T.tip_rate_by_payment(clean_unified(spark, source_dir))


def unknown_zone_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location ids in staged trips that the zone lookup does not know."""
    return T.unknown_zone_report(clean_unified(spark, source_dir), zones(spark, source_dir))


def refund_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Negative amounts that staging clamps, per feed and month, from raw rows."""
    raws = {label: raw_feed(spark, source_dir, label) for label in ("YELLOW", "GREEN")}
    return T.refund_report(raws, {"YELLOW": YELLOW.pickup_raw, "GREEN": GREEN.pickup_raw})


def fare_percentiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile fare per month and feed."""
    return T.fare_percentiles(clean_unified(spark, source_dir))


def distinct_routes_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct zone pairs per month and feed."""
    return T.distinct_routes(clean_unified(spark, source_dir))


def frequent_pickup_zones_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup zones holding at least one percent of their feed's trips."""
    return T.frequent_pickup_zones(clean_unified(spark, source_dir))


def zone_net_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickups minus drop-offs per zone, month and feed: where vehicles accumulate."""
    return T.zone_net_flow(clean_unified(spark, source_dir), zones(spark, source_dir))


def trip_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar dimension over every day from the first to the last staged pickup."""
    from faregrid.operators.calendar import calendar_between

    return calendar_between(T.pickup_date_range(clean_unified(spark, source_dir)))


def vendor_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and revenue per month, feed and vendor, with the vendor's name."""
    return T.vendor_monthly_revenue(clean_unified(spark, source_dir), read_source(spark, source_dir, "trip_codes"))


def feed_share_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each feed's share of the trips per month and pickup borough."""
    for_hire = clean_for_hire(read_source(spark, source_dir, "fhv_tripdata"))
    return T.feed_share_by_borough(clean_unified(spark, source_dir), for_hire, zones(spark, source_dir))


def peak_trips_under_way(spark: SparkSession, source_dir: str) -> DataFrame:
    """The least number of vehicles that each day needed, per feed."""
    taxi = clean_unified(spark, source_dir)
    for_hire = clean_for_hire(read_source(spark, source_dir, "fhv_tripdata")).withColumn("taxi_type", F.lit("FHV"))
    times = ["taxi_type", "pickup_datetime", "dropoff_datetime"]
    return fleet.peak_trips_under_way(taxi.select(*times).unionByName(for_hire.select(*times)))


def route_fare_outliers(spark: SparkSession, source_dir: str, factor: float = 3) -> DataFrame:
    """Trips charged more than ``factor`` times the usual fare of their route."""
    return fleet.route_fare_outliers(clean_unified(spark, source_dir), factor)


def pickup_demand_forecast(spark: SparkSession, source_dir: str, month: str = "2024-12") -> DataFrame:
    """Pickups to expect per zone and hour of ``month``, beside those that took place."""
    return fleet.pickup_demand_forecast(clean_unified(spark, source_dir), month)


def total_amount_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charged totals against the sum of their charges, per feed and month."""
    raws = {label: raw_feed(spark, source_dir, label) for label in ("YELLOW", "GREEN")}
    return T.total_amount_check(raws, {"YELLOW": YELLOW.pickup_raw, "GREEN": GREEN.pickup_raw})


def yellow_year_over_year(spark: SparkSession, warehouse_root: str | None = None) -> DataFrame:
    """Yellow trips and revenue per month against a year earlier, staged from the
    raw table that all loads share, whatever format their files had."""
    raw = warehouse(spark, warehouse_root).read("raw_yellow_tripdata", merge_schema=True)
    return T.year_over_year(clean_trips(raw, YELLOW))


def monthly_summary_from_links(
    spark: SparkSession,
    pages: DataFrame,
    stored_files: dict[str, str],
    warehouse_root: str | None = None,
    now: _dt.datetime | None = None,
) -> DataFrame:
    """The whole trip build: load the files that ``pages`` link to (see
    :func:`faregrid.plans.ingest.load_linked_files`), stage the raw tables and
    replace the monthly mart."""
    wh = warehouse(spark, warehouse_root)
    load_linked_files(spark, pages, stored_files, wh.root, now)
    trips = [
        tag_feed(clean_trips(wh.read(f"raw_{feed.raw_table}", merge_schema=True), feed), feed.label)
        for feed in (YELLOW, GREEN)
        if wh.latest_version(f"raw_{feed.raw_table}")
    ]
    if not trips:
        empty = spark.createDataFrame([], T.MONTHLY_SUMMARY_SCHEMA)
        return write_monthly_summary(spark, empty, wh.root)
    summary = T.monthly_summary(union_all(trips), ntz(load_time(now)))
    return T.sort_monthly_summary(write_monthly_summary(spark, summary, wh.root))
