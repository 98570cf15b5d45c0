"""The calendar dimension: one row per day with its date attributes."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.functions import iso_weekday, iso_year, week_of_year

DEFAULT_START = "2000-01-01"
DEFAULT_END = "2099-12-31"


def date_spine(spark: SparkSession, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Every date from ``start`` to ``end`` inclusive, as column ``date``.

    Built from ``spark.range`` so the days are generated in parallel; reversed
    bounds are an error rather than a one-row or backwards series.
    """
    lo = _dt.date.fromisoformat(start)
    hi = _dt.date.fromisoformat(end)
    if hi < lo:
        raise ValueError(f"calendar end {end} is before start {start}")
    days = (hi - lo).days + 1
    return spark.range(days).select(F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("date"))


def calendar_dimension(spark: SparkSession, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Date plus year, month, day, quarter, WEEK (7-day blocks from 1 January),
    ISODOW (Monday 1), day of year and ISO year."""
    d = F.col("date")
    return date_spine(spark, start, end).select(
        d.alias("DATE"),
        F.year(d).alias("YEAR"),
        F.month(d).alias("MONTH"),
        F.dayofmonth(d).alias("DAY"),
        F.quarter(d).alias("QUARTER"),
        week_of_year(d).alias("WEEK"),
        iso_weekday(d).alias("ISODOW"),
        F.dayofyear(d).alias("DOY"),
        iso_year(d).alias("ISO_YEAR_NUM"),
    )


def calendar_between(bounds: DataFrame) -> DataFrame:
    """The calendar rows from ``first_date`` to ``last_date`` of a one-row frame.

    The days are generated with ``sequence`` and exploded from that single row,
    so no bound passes through the driver; the span is bounded by the dates
    themselves (about 365 rows a year).
    """
    days = bounds.where(F.col("first_date").isNotNull()).select(
        F.explode(F.sequence(F.col("first_date"), F.col("last_date"))).alias("date")
    )
    d = F.col("date")
    return days.select(
        d.alias("DATE"),
        F.year(d).alias("YEAR"),
        F.month(d).alias("MONTH"),
        F.dayofmonth(d).alias("DAY"),
        F.quarter(d).alias("QUARTER"),
        week_of_year(d).alias("WEEK"),
        iso_weekday(d).alias("ISODOW"),
        F.dayofyear(d).alias("DOY"),
        iso_year(d).alias("ISO_YEAR_NUM"),
    )
