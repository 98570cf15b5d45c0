"""Loading published CSV files, linked files and seed files into tables."""

from __future__ import annotations

import datetime as dt

import pytest

from faregrid.operators.csv_lines import file_headers, trip_lines
from faregrid.operators.quality import DataTestFailed
from faregrid.operators.staging import YELLOW
from faregrid.plans import ingest, seeds, trips
from faregrid.sources.tables import Warehouse
from tests.conftest import data_dir

OLD = "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount,congestion_surcharge,airport_fee"
# The same columns but for the first, in another order and case.
NEW = "VendorID," + ",".join(reversed(OLD.replace("airport_fee", "Airport_fee").split(",")[1:]))
GOOD = '1,2023-03-12 02:30:00,2023-03-12 02:50:00,1,2.5,1,"N",10,20,1,10,0,0.5,0,0,1,11.5,"",0'


def write_lines(spark, folder, files):
    rows = [(name, line) for name, lines in files.items() for line in lines]
    spark.createDataFrame(rows, "source_file string, line string").write.partitionBy("source_file").text(folder)
    return folder


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_csv_lines_follow_their_header_and_damaged_ones_are_set_aside(spark, tmp_path, warehouse_root, zone):
    first, rest = GOOD.split(",", 1)
    turned = ",".join([first, *reversed(rest.split(","))])
    damaged = [GOOD.replace(",2.5,", ",??,"), GOOD[:60], GOOD + ",1", "", GOOD.replace("2023-03-12 02:30:00", "soon"), GOOD.replace(",10,20,", ",1.5,20,")]
    folder = write_lines(spark, str(tmp_path / "files"), {
        "yellow_tripdata_2023-03.csv": [OLD, GOOD, GOOD, OLD, *damaged],
        "yellow_tripdata_2023-08.csv": [NEW, turned],
    })
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = ingest.load_yellow_csv_files(spark, folder, warehouse_root).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert sorted(r.SOURCE_FILE[-6:-4] for r in rows) == ["03", "03", "08"]
    for r in rows:
        assert r.TPEP_PICKUP_DATETIME == dt.datetime(2023, 3, 12, 2, 30)
        assert (r.VENDORID, r.PASSENGER_COUNT, r.STORE_AND_FWD_FLAG, r.PULOCATIONID, r.TOTAL_AMOUNT) == (1, "1", "N", 10, "11.5")
        assert r.CONGESTION_SURCHARGE is None and r.AIRPORT_FEE == "0"
    aside = Warehouse(spark, warehouse_root).read("quarantined_csv_lines").collect()
    assert sorted(r.line for r in aside) == sorted(damaged)


def test_year_over_year_reads_csv_and_parquet_loads_alike(spark, tmp_path, warehouse_root):
    folder = write_lines(spark, str(tmp_path / "files"), {"yellow_tripdata_2023-03.csv": [OLD, GOOD, GOOD]})
    ingest.load_yellow_csv_files(spark, folder, warehouse_root)
    ingest.ingest_yellow_files(spark, data_dir("sf0.001"), warehouse_root)
    months = {r.trip_month: r for r in trips.yellow_year_over_year(spark, warehouse_root).collect()}
    march = months["2024-03"]
    assert (march.trips_year_before, float(march.revenue_year_before)) == (2, 23.0)
    assert march.trips_change == pytest.approx(march.trips / 2 - 1)
    assert months["2024-04"].trips_year_before is None and months["2024-04"].trips_change is None


def test_linked_files_load_once_and_missing_ones_are_listed(spark, tmp_path, warehouse_root):
    host = "https://example.com/2024"
    names = ["yellow_tripdata_2024-01.parquet", "yellow_tripdata_2024-01.csv", "yellow_tripdata_2024-02.csv"]
    html = "".join(f"<a href='{host}/{n}'>" for n in names * 2)
    pages = spark.createDataFrame([(1, html), (2, html)], "page_id long, html string")
    stored = tmp_path / "yellow_tripdata_2024-01.csv"
    stored.write_text(OLD + "\n" + GOOD.replace("2023", "2024") + "\n")
    rows = trips.monthly_summary_from_links(spark, pages, {"yellow_tripdata_2024-01": str(stored)}, warehouse_root).collect()
    assert [(r.trip_month, r.taxi_type, r.total_trips, float(r.total_revenue)) for r in rows] == [("2024-03", "YELLOW", 1, 11.5)]
    wh = Warehouse(spark, warehouse_root)
    assert [r.file_name for r in wh.read("missing_trip_files").collect()] == ["yellow_tripdata_2024-02"]
    assert [r.SOURCE_FILE for r in wh.read("raw_yellow_tripdata").collect()] == ["yellow_tripdata_2024-01.csv"]


def test_no_linked_file_gives_an_empty_mart(spark, warehouse_root):
    pages = spark.createDataFrame([(1, None)], "page_id long, html string")
    assert trips.monthly_summary_from_links(spark, pages, {}, warehouse_root).count() == 0


SEEDS = {
    "zones": 'LocationID,Borough,Zone,service_zone\n1,"North, ""Old"" Town","two\nlines",N/A\n2, Aé ,,None\n',
    "green_codes": "FIELD,CODE,VALUE\n",
    "yellow_codes": 'FIELD,CODE,VALUE\nVENDORID,1,""\nVENDORID,1,""\n',
    "demand": "loc_id,item_family,target,family_subtotal\n5,A/B,,7\n",
    "supply": "item_number,item_pos,item_family,supply_qty\nA,1,A/B,3\n",
}


def test_seed_files_keep_their_text_and_are_profiled(spark, tmp_path, warehouse_root):
    for name, text in SEEDS.items():
        (tmp_path / f"{name}.csv").write_text(text)
    profile = {tuple(r)[:2]: tuple(r)[2:] for r in seeds.load_seeds_from_csv(spark, str(tmp_path), warehouse_root).collect()}
    assert profile["zones", "Zone"] == (2, 1, 1)
    assert profile["green_codes", "CODE"] == (0, 0, 0)
    assert profile["yellow_codes", "VALUE"] == (2, 2, 0) and profile["yellow_codes", "CODE"] == (2, 0, 1)
    zones = Warehouse(spark, warehouse_root).read("taxi_zones").orderBy("LocationID").collect()
    assert [tuple(z) for z in zones] == [(1, 'North, "Old" Town', "two\nlines", "N/A"), (2, " Aé ", None, "None")]


def test_a_repeated_seed_key_replaces_no_table(spark, tmp_path, warehouse_root):
    for name, text in SEEDS.items():
        (tmp_path / f"{name}.csv").write_text(text + ("A,2,A/C,1\n" if name == "supply" else ""))
    with pytest.raises(DataTestFailed):
        seeds.load_seeds_from_csv(spark, str(tmp_path), warehouse_root)
    assert Warehouse(spark, warehouse_root).latest_version("taxi_zones") is None


def test_a_filter_on_damage_splits_each_line_once(spark):
    lines = spark.createDataFrame([("f.csv", OLD), ("f.csv", GOOD), ("f.csv", GOOD + ",1")], "source_file string, line string")
    damaged = trip_lines(lines, file_headers(lines), YELLOW).where("damaged")
    assert [r.line for r in damaged.collect()] == [GOOD + ",1"]
    plan = damaged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(concat(,, line") == 1
