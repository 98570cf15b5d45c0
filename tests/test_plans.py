"""Physical plans: built-in expressions only, broadcast zone joins, filters at the
scan, and no window that gathers all rows in one partition."""

from __future__ import annotations

import contextlib
import io

import pytest

from faregrid.plans import audit, trips
from tests.conftest import data_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_zone_joins_are_broadcast_and_filters_reach_the_scan(spark):
    text = plan(trips.borough_flow_matrix(spark, data_dir("sf0.01")))
    assert text.count("BroadcastHashJoin") >= 4  # two roles, two feeds
    assert "SortMergeJoin" not in text
    assert "PushedFilters: [IsNotNull(PULocationID), IsNotNull(DOLocationID)]" in text
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,PULocationID:int,DOLocationID:int>" in text


def test_marts_without_zone_text_do_not_join_zones(spark):
    text = plan(trips.daily_trip_counts(spark, data_dir("sf0.01")))
    assert "Join" not in text
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,PULocationID:int,DOLocationID:int,total_amount:double>" in text


def test_top_k_reports_limit_each_group_before_the_shuffle(spark):
    for job in (trips.top_routes, trips.top_pickup_zones):
        text = plan(job(spark, data_dir("sf0.01")))
        assert text.count("WindowGroupLimit") >= 2, job.__name__
