"""Raw-table rows: names, fixed types, stamps and appends."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faregrid.operators.ingest import raw_rows
from faregrid.plans import ingest as PI
from faregrid.plans.common import ntz

NOW = dt.datetime(2024, 6, 1, 0, 0, 0)
SCHEMA = "VendorID int, tpep_pickup_datetime timestamp_ntz, fare_amount double, payment_type long, source_file string"


def files(spark, sizes):
    rows = []
    for i, n in enumerate(sizes):
        for j in range(n):
            rows.append((j % 3, dt.datetime(2024, 1, 1 + j % 28), float(j % 7) + 0.25, j % 5, f"yellow_tripdata_2024-{i + 1:02d}.parquet"))
    return spark.createDataFrame(rows, SCHEMA)


def test_raw_rows_rules(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), 18.54, 1, "f"), (2, None, float("nan"), None, "f"), (3, None, 1e7, 2, "f")], SCHEMA
    )
    rows = raw_rows(df, ntz(NOW)).collect()
    assert rows[0].__fields__ == ["VENDORID", "TPEP_PICKUP_DATETIME", "FARE_AMOUNT", "PAYMENT_TYPE", "SOURCE_FILE", "created_at", "updated_at"]
    assert (rows[0].VENDORID, rows[0].FARE_AMOUNT, rows[0].PAYMENT_TYPE) == (1, "18.54", "1")
    assert rows[1].FARE_AMOUNT is None and rows[1].PAYMENT_TYPE is None
    assert float(rows[2].FARE_AMOUNT) == 1e7
    assert {r.created_at for r in rows} == {NOW}


def test_ingest_appends_and_routes_by_file_name(spark, warehouse_root):
    df = files(spark, [30, 20]).union(files(spark, [5]).withColumn("source_file", F.lit("green_tripdata_2024-01.parquet")))
    first = PI.ingest_files(spark, df, warehouse_root, NOW)
    assert first.count() == 55
    second = PI.ingest_files(spark, df, warehouse_root, NOW + dt.timedelta(seconds=1))
    assert second.count() == 55
    from faregrid.sources.tables import Warehouse

    wh = Warehouse(spark, warehouse_root)
    assert wh.read("raw_yellow_tripdata").count() == 2 * 50
    assert wh.read("raw_green_tripdata").count() == 2 * 5


def test_rows_without_a_file_name_stop_the_load(spark, warehouse_root):
    df = files(spark, [3]).union(files(spark, [1]).withColumn("source_file", F.lit(None).cast("string")))
    with pytest.raises(ValueError, match="source_file"):
        PI.ingest_files(spark, df, warehouse_root, NOW)
    from faregrid.sources.tables import Warehouse

    assert Warehouse(spark, warehouse_root).latest_version("raw_yellow_tripdata") is None


@pytest.mark.parametrize("formats", [("csv", "parquet"), ("parquet", "csv")])
@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_formats_load_one_after_the_other_into_one_table(spark, tmp_path, warehouse_root, formats, zone):
    """The pickup time does not exist in New York: clocks skip it that night."""
    from faregrid.sources.tables import Warehouse

    pickup = dt.datetime(2024, 3, 10, 2, 30)
    (tmp_path / "csv").write_text("VendorID,tpep_pickup_datetime,passenger_count,fare_amount\n1,2024-03-10 02:30:00,2,9.5\n")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        spark.createDataFrame([(1, pickup, 2, 9.5)], "VendorID int, tpep_pickup_datetime timestamp_ntz, passenger_count long, fare_amount double").write.parquet(str(tmp_path / "parquet"))
        for i, kind in enumerate(formats):
            manifest = spark.createDataFrame([(kind, "raw_yellow_tripdata", kind)], "url string, table_name string, file_format string")
            PI.ingest_manifest(spark, manifest, {kind: str(tmp_path / kind)}, warehouse_root, NOW + dt.timedelta(days=i))
        rows = Warehouse(spark, warehouse_root).read("raw_yellow_tripdata", merge_schema=True).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [(r.VENDORID, r.TPEP_PICKUP_DATETIME, r.PASSENGER_COUNT, r.FARE_AMOUNT) for r in rows] == [(1, pickup, "2", "9.5")] * 2
