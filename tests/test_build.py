"""The scheduled full build over the smallest tables."""

from __future__ import annotations

from faregrid.plans.build import rebuild_all_models
from faregrid.sources.tables import Warehouse
from tests.conftest import data_dir


def test_full_build_logs_one_result_per_step(spark, warehouse_root):
    logged = rebuild_all_models(spark, data_dir("sf0.001"), warehouse_root).collect()
    status = {r.name: r.status for r in logged}
    assert len(logged) == 13
    assert status.pop("fhv_pickup_location_not_null") == "warn"  # the for-hire feed has missing pickup zones
    assert all(s in ("success", "pass") for s in status.values()), status
    wh = Warehouse(spark, warehouse_root)
    assert wh.read("dim_calendar").count() == 36525
    assert wh.read("mart_monthly_trip_summary").count() > 0
    rows = {r.name: r.rows_affected for r in logged}
    assert rows["stg_yellow_trips"] == wh.read("stg_yellow_trips").count()


def test_a_failed_seed_skips_the_steps_that_need_it(spark, tmp_path, warehouse_root):
    import os

    src = data_dir("sf0.001")
    bad = tmp_path / "input"
    for name in os.listdir(src):
        table = name[: -len(".parquet")]
        df = spark.read.parquet(os.path.join(src, name))
        if table == "taxi_zones":
            df = df.unionByName(df.limit(1))  # one LocationID twice
        df.write.parquet(str(bad / name))
    logged = rebuild_all_models(spark, str(bad), warehouse_root).collect()
    status = {r.name: r.status for r in logged}
    assert status["taxi_zones"] == "fail"
    assert status["zone_seed_tests"] == "skipped"
    assert status["stg_yellow_trips"] == "skipped" and status["mart_monthly_trip_summary"] == "skipped"
    assert status["mart_orders"] == "success" and status["dim_calendar"] == "success"
