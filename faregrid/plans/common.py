"""Shared plumbing of the jobs: input tables, the clock and the warehouse."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.operators.staging import GREEN, YELLOW, clean_trips, stage_trips, tag_feed
from faregrid.sources.tables import Warehouse, read_source


def load_time(now: _dt.datetime | None = None) -> _dt.datetime:
    """The job's clock: the caller's ``now`` or the current local time."""
    return now if now is not None else _dt.datetime.now()


def ntz(now: _dt.datetime) -> Column:
    """A zone-less timestamp literal of a Python datetime, to the microsecond."""
    return F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    return Warehouse(spark, root)


def zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "taxi_zones")


def raw_feed(spark: SparkSession, source_dir: str, label: str) -> DataFrame:
    feed = YELLOW if label == "YELLOW" else GREEN
    return read_source(spark, source_dir, feed.raw_table)


def clean_feeds(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Staged trips of both feeds without zone columns, tagged by feed.

    Marts that read no zone text use these: the zone lookup is keyed by a
    unique ``LocationID`` (enforced when it is loaded), so the left joins of
    staging change no row count and can be left out of their plans.
    """
    return {
        "YELLOW": tag_feed(clean_trips(raw_feed(spark, source_dir, "YELLOW"), YELLOW), "YELLOW"),
        "GREEN": tag_feed(clean_trips(raw_feed(spark, source_dir, "GREEN"), GREEN), "GREEN"),
    }


def union_all(frames) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def clean_unified(spark: SparkSession, source_dir: str) -> DataFrame:
    return union_all(clean_feeds(spark, source_dir).values())


def staged_feeds(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Staged trips of both feeds with zone columns, tagged by feed."""
    z = zones(spark, source_dir)
    return {
        "YELLOW": tag_feed(stage_trips(raw_feed(spark, source_dir, "YELLOW"), z, YELLOW), "YELLOW"),
        "GREEN": tag_feed(stage_trips(raw_feed(spark, source_dir, "GREEN"), z, GREEN), "GREEN"),
    }
