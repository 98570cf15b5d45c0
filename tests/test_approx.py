"""Approximate trip statistics stay within their stated error at sf0.01."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from faregrid.plans import raw as PR
from faregrid.plans import trips as PT
from faregrid.plans.common import clean_unified
from faregrid.functions import month_key
from tests.conftest import data_dir


def test_fare_percentiles_are_within_the_rank_bound(spark):
    src = data_dir("sf0.01")
    got = {(r.trip_month, r.taxi_type): r for r in PT.fare_percentiles_approx(spark, src).collect()}
    trips = clean_unified(spark, src).where(F.col("pickup_datetime").isNotNull() & F.col("fare_amount").isNotNull())
    groups = {}
    for r in trips.select(month_key("pickup_datetime").alias("m"), "taxi_type", F.col("fare_amount").cast("double").alias("f")).collect():
        groups.setdefault((r.m, r.taxi_type), []).append(r.f)
    assert set(groups) == set(got)
    for key, fares in groups.items():
        fares.sort()
        n = len(fares)
        assert got[key].trips == n
        for q, v in ((0.5, got[key].p50), (0.9, got[key].p90), (0.99, got[key].p99)):
            ranks = [i + 1 for i, x in enumerate(fares) if x == v]
            assert ranks, (key, q, v)
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (key, q)


def test_distinct_counts_are_within_five_percent(spark):
    src = data_dir("sf0.01")
    got = {(r.trip_month, r.taxi_type): r.routes for r in PT.distinct_routes_approx(spark, src).collect()}
    exact = (
        clean_unified(spark, src)
        .groupBy(month_key("pickup_datetime").alias("m"), "taxi_type")
        .agg(F.count_distinct(F.struct("pickup_location_id", "dropoff_location_id")).alias("n"))
        .collect()
    )
    for r in exact:
        assert abs(got[(r.m, r.taxi_type)] - r.n) <= 0.05 * r.n
    bases = {r.trip_month: r.bases for r in PR.fhv_active_bases_approx(spark, src).collect()}
    fhv = spark.read.parquet(f"{src}/fhv_tripdata.parquet")
    for r in fhv.groupBy(month_key("pickup_datetime").alias("m")).agg(F.count_distinct(F.upper(F.trim("dispatching_base_num"))).alias("n")).collect():
        assert abs(bases[r.m] - r.n) <= 0.05 * r.n
