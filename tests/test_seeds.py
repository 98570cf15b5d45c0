"""Seed loads refuse bad keys and leave the current table untouched."""

from __future__ import annotations

import pytest

from faregrid.operators.quality import DataTestFailed
from faregrid.plans import seeds as PS
from faregrid.sources.tables import Warehouse
from tests.conftest import data_dir


def copy_with(spark, tmp_path, table, change):
    src = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet")
    folder = tmp_path / "input"
    change(src).write.parquet(str(folder / f"{table}.parquet"))
    return str(folder)


def test_zone_load_refuses_a_repeated_id(spark, tmp_path, warehouse_root):
    good = PS.load_zone_seed(spark, data_dir("sf0.001"), warehouse_root).count()
    bad = copy_with(spark, tmp_path, "taxi_zones", lambda df: df.unionByName(df.limit(1)))
    with pytest.raises(DataTestFailed):
        PS.load_zone_seed(spark, bad, warehouse_root)
    assert Warehouse(spark, warehouse_root).read("taxi_zones").count() == good


def test_zone_tests_report_failures(spark, tmp_path):
    from pyspark.sql import functions as F

    bad = copy_with(spark, tmp_path, "taxi_zones", lambda df: df.unionByName(df.limit(2)).withColumn("Zone", F.when(F.col("LocationID") == 3, None).otherwise(F.col("Zone"))))
    rows = {(r.test_name, r.column_name): (r.failures, r.status) for r in PS.zone_seed_tests(spark, bad).collect()}
    assert rows[("unique", "LocationID")] == (2, "fail")
    assert rows[("not_null", "Zone")][1] == "fail" and rows[("not_null", "Borough")] == (0, "pass")
