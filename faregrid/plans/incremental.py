"""Merging newly arrived trip files into the monthly mart.

Cleaned trips are kept in a table of their own, a partition for each file, month and
feed.  New files are added to it, each once.  Then only the months and feeds that they
touch are recomputed, from all trips of those months (earlier files and late rows
included), and no other partition is read.  The other mart rows keep their values and
refresh time.

The merged mart is written as a new version, its key is tested, and only then does it
become current, so a failed merge leaves the old mart in place and a repeated merge of
the same files gives the same mart.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.functions import month_key
from faregrid.operators import trips as T
from faregrid.operators.merge import delete_insert
from faregrid.operators.staging import UNIFIED_COLUMNS, clean_trips, tag_feed
from faregrid.plans.common import load_time, ntz, warehouse
from faregrid.plans.trips import MONTHLY_MART, write_monthly_summary

TRIPS_BY_MONTH = "trips_by_month"


def file_trips(raw: DataFrame, feed) -> DataFrame:
    """Cleaned trips of one feed with the file they came in."""
    return tag_feed(clean_trips(raw, feed, keep=("source_file",)), feed.label, (*UNIFIED_COLUMNS, "source_file"))


def touched_trips(stored: DataFrame, new_trips: DataFrame) -> DataFrame:
    """Stored trips of the months and feeds that occur in ``new_trips``.  These are few
    values, so they become a filter that picks the partitions to read."""
    touched = new_trips.select("taxi_type", month_key("pickup_datetime").alias("trip_month")).distinct().collect()
    feeds = []
    for feed in sorted({r.taxi_type for r in touched}):
        months = [r.trip_month for r in touched if r.taxi_type == feed]
        month = F.col("trip_month")
        chosen = month.isin([m for m in months if m is not None])
        feeds.append((F.col("taxi_type") == feed) & (chosen | month.isNull() if None in months else chosen))
    return stored.where(reduce(lambda a, b: a | b, feeds, F.lit(False)))


def merge_monthly_summary(
    spark: SparkSession, new_trips: DataFrame, warehouse_root: str | None = None, now: _dt.datetime | None = None
) -> DataFrame:
    """Store the trips of new files (see :func:`file_trips`), then replace the mart's rows
    by ``trip_id`` for every month and feed that they touch, and insert new ones."""
    wh = warehouse(spark, warehouse_root)
    wh.append_files(new_trips.withColumn("trip_month", month_key("pickup_datetime")), TRIPS_BY_MONTH, "source_file", ("trip_month", "taxi_type"))
    recomputed = T.monthly_summary(touched_trips(wh.read(TRIPS_BY_MONTH), new_trips), ntz(load_time(now)))
    # Every touched month and feed has stored trips (the new ones), so replacing by
    # the recomputed keys replaces exactly the touched rows.
    if wh.latest_version(MONTHLY_MART):
        recomputed = delete_insert(wh.read(MONTHLY_MART), recomputed, ["trip_id"])
    return T.sort_monthly_summary(write_monthly_summary(spark, recomputed, warehouse_root))
