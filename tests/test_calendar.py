"""The calendar dimension's size and boundary rows."""

from __future__ import annotations

import datetime as dt

import pytest

from faregrid.operators.calendar import calendar_dimension, date_spine


def test_default_range_has_one_row_per_day(spark):
    assert calendar_dimension(spark).count() == 36525


def test_boundary_rows(spark):
    rows = {r.DATE: tuple(r)[1:] for r in calendar_dimension(spark).collect()}
    assert rows[dt.date(2000, 1, 1)] == (2000, 1, 1, 1, 1, 6, 1, 1999)
    assert rows[dt.date(2000, 2, 29)] == (2000, 2, 29, 1, 9, 2, 60, 2000)
    assert rows[dt.date(2021, 1, 3)] == (2021, 1, 3, 1, 1, 7, 3, 2020)
    assert rows[dt.date(2023, 1, 8)] == (2023, 1, 8, 1, 2, 7, 8, 2023)
    assert rows[dt.date(2024, 12, 30)] == (2024, 12, 30, 4, 53, 1, 365, 2025)
    assert rows[dt.date(2099, 12, 31)] == (2099, 12, 31, 4, 53, 4, 365, 2099)


def test_reversed_bounds_are_an_error(spark):
    with pytest.raises(ValueError):
        date_spine(spark, "2024-02-01", "2024-01-01")
    assert date_spine(spark, "2024-01-01", "2024-01-01").count() == 1


def test_calendar_functions_match_python_dates(spark):
    import random

    from pyspark.sql import functions as F

    from faregrid.functions import iso_weekday, iso_year, month_key, week_of_year

    rng = random.Random(11)
    start = dt.date(1990, 1, 1)
    days = [start + dt.timedelta(days=rng.randint(0, 120 * 365)) for _ in range(3000)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(
        "d",
        week_of_year("d").alias("week"),
        iso_weekday("d").alias("dow"),
        iso_year("d").alias("iy"),
        month_key(F.col("d").cast("timestamp_ntz")).alias("m"),
    ).collect()
    for r in rows:
        d = r.d
        assert r.week == (d.timetuple().tm_yday - 1) // 7 + 1
        assert r.dow == d.isoweekday()
        assert r.iy == d.isocalendar()[0]
        assert r.m == d.strftime("%Y-%m")
