"""Jobs over the raw trip files: quality profiles, copies, late files, for-hire bases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faregrid.operators import profiling as R
from faregrid.plans.common import union_all, warehouse
from faregrid.sources.tables import read_source

# Raw trip tables per feed label, with each table's pickup column.
RAW_FEEDS = (
    ("YELLOW", "yellow_tripdata", "tpep_pickup_datetime"),
    ("GREEN", "green_tripdata", "lpep_pickup_datetime"),
    ("FHV", "fhv_tripdata", "pickup_datetime"),
)


def raw_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per column of each raw trip feed."""
    return union_all(R.null_profile(read_source(spark, source_dir, t), t) for _, t, _ in RAW_FEEDS)


def trip_duplicate_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated rows per feed and file."""
    return union_all(R.duplicate_summary(read_source(spark, source_dir, t), label) for label, t, _ in RAW_FEEDS)


def late_trip_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips delivered in a file of another month, per feed and file."""
    return union_all(
        R.late_rows(read_source(spark, source_dir, t), label, pickup) for label, t, pickup in RAW_FEEDS
    )


def distinct_yellow_trips(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Write a de-duplicated copy of the yellow trip files (every column equal,
    NULLs equal); copies collapse in a partial aggregate before the shuffle."""
    trips = read_source(spark, source_dir, "yellow_tripdata")
    return warehouse(spark, warehouse_root).replace(trips.distinct(), "yellow_tripdata_distinct")


def fhv_base_monthly_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """For-hire trips per month and dispatching base."""
    return R.fhv_base_monthly_trips(read_source(spark, source_dir, "fhv_tripdata"))


def fhv_active_bases_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct active bases per month of for-hire trips."""
    return R.fhv_active_bases(read_source(spark, source_dir, "fhv_tripdata"))
