"""Streams over arriving files equal the batch jobs, across a restart."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from faregrid.operators import trips as T
from faregrid.operators.audit import RUN_RESULT_SCHEMA
from faregrid.operators.staging import GREEN, YELLOW, clean_trips, tag_feed
from faregrid.plans.audit import log_run_results
from faregrid.plans.common import ntz, union_all
from faregrid.plans.ingest import ingest_files
from faregrid.sources.tables import Warehouse
from faregrid.streaming import jobs as S
from tests.conftest import data_dir


def land(df, folder, names):
    for name in names:
        df.where(F.col("source_file") == name).coalesce(1).write.parquet(f"{folder}/{name}")


def feeds(spark):
    src = data_dir("sf0.001")
    return {
        "YELLOW": spark.read.parquet(f"{src}/yellow_tripdata.parquet"),
        "GREEN": spark.read.parquet(f"{src}/green_tripdata.parquet"),
    }


def file_names(df):
    return sorted(r[0] for r in df.select("source_file").distinct().collect())


def test_monthly_stream_equals_batch_after_restart_and_late_files(spark, tmp_path):
    raw = feeds(spark)
    landings = {k: str(tmp_path / k) for k in raw}
    schemas = {k: v.schema for k, v in raw.items()}
    # Land the newest files first so the older (late) files arrive after a restart.
    waves = {k: file_names(v) for k, v in raw.items()}
    for k, df in raw.items():
        land(df, landings[k], waves[k][len(waves[k]) // 2:])
    wh, ckpt = str(tmp_path / "wh"), str(tmp_path / "ckpt")
    S.monthly_summary_stream(spark, landings, schemas, wh, ckpt, max_files=2)
    for k, df in raw.items():
        land(df, landings[k], waves[k][: len(waves[k]) // 2])
    streamed = S.monthly_summary_stream(spark, landings, schemas, wh, ckpt, max_files=3)
    batch = T.sort_monthly_summary(
        T.monthly_summary(
            union_all([tag_feed(clean_trips(raw["YELLOW"], YELLOW), "YELLOW"), tag_feed(clean_trips(raw["GREEN"], GREEN), "GREEN")]),
            ntz(dt.datetime(2024, 1, 1)),
        )
    )
    cols = [c for c in batch.columns if c != "refresh_date"]
    assert [tuple(r) for r in streamed.select(cols).collect()] == [tuple(r) for r in batch.select(cols).collect()]


def test_hourly_stream_equals_batch(spark, tmp_path):
    raw = feeds(spark)
    landings = {k: str(tmp_path / k) for k in raw}
    for k, df in raw.items():
        land(df, landings[k], file_names(df))
    out = S.hourly_pickups_stream(spark, landings, {k: v.schema for k, v in raw.items()}, str(tmp_path / "wh"), str(tmp_path / "ckpt"))
    trips = union_all([tag_feed(clean_trips(raw["YELLOW"], YELLOW), "YELLOW"), tag_feed(clean_trips(raw["GREEN"], GREEN), "GREEN")])
    want = (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy("taxi_type", F.date_trunc("hour", "pickup_datetime").cast("timestamp_ntz").alias("window_start"))
        .count()
    )
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, want.collect()))


def test_streams_and_batch_loads_fill_one_table_with_each_file_once(spark, tmp_path):
    raw = feeds(spark)["YELLOW"]
    names = file_names(raw)
    root = str(tmp_path / "wh")
    for stream, offered in (("a", names[:5]), ("b", names[3:8])):
        land(raw, str(tmp_path / stream), offered)
    S.ingest_stream(spark, str(tmp_path / "a"), raw.schema, str(tmp_path / "ckpt-a"), root, max_files=1)
    S.ingest_stream(spark, str(tmp_path / "a"), raw.schema, str(tmp_path / "ckpt-a"), root)  # restart with nothing new
    S.ingest_stream(spark, str(tmp_path / "b"), raw.schema, str(tmp_path / "ckpt-b"), root, max_files=2)
    batch = ingest_files(spark, raw, root, once=True)
    assert {r[0] for r in batch.select("SOURCE_FILE").distinct().collect()} == set(names[8:])
    assert all("load=yellow" in f for f in batch.inputFiles()) and len({f.rsplit("/", 2)[1] for f in batch.inputFiles()}) == len(names[8:])
    assert ingest_files(spark, raw, root, once=True).count() == 0
    table = Warehouse(spark, root).read("raw_yellow_tripdata")
    got = {r.SOURCE_FILE: r["count"] for r in table.groupBy("SOURCE_FILE").count().collect()}
    assert got == {r.source_file: r["count"] for r in raw.groupBy("source_file").count().collect()}


def test_run_results_stream_appends_once_beside_batch_jobs(spark, tmp_path):
    now = dt.datetime(2024, 2, 1, 8, 0, 0)
    rows = [(f"r{i}", (f"model.m{i % 3}", "DB", "S", f"m{i % 3}", "model"), "success", float(i), (i, "", ""), now) for i in range(12)]
    results = spark.createDataFrame(rows, RUN_RESULT_SCHEMA)
    root, ckpt, landing = str(tmp_path / "wh"), str(tmp_path / "ckpt"), str(tmp_path / "in")
    results.where(F.col("execution_time") < 6).coalesce(1).write.parquet(f"{landing}/a")
    S.run_results_log_stream(spark, landing, ckpt, root)
    results.where(F.col("execution_time") >= 6).coalesce(1).write.parquet(f"{landing}/b")
    out = S.run_results_log_stream(spark, landing, ckpt, root)
    once = sorted(f"r{i}.model.m{i % 3}" for i in range(12))
    assert sorted(r.result_id for r in out.collect()) == once
    log_run_results(spark, results, root)
    # Another stream with its own checkpoint adds to the same table.
    out = S.run_results_log_stream(spark, landing, str(tmp_path / "second"), root)
    assert sorted(r.result_id for r in out.collect()) == sorted(3 * once)
    # A batch that is replayed after a crash finds its load in place.
    wh = Warehouse(spark, root)
    load = sorted(wh.loads(wh.latest_version("run_log")))[0]
    wh.append(out.limit(3), "run_log", load)
    assert wh.read("run_log").count() == 36


def test_a_mart_rewritten_by_every_batch_leaves_few_versions(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    for i in range(10):
        previous = wh.read("t") if i else None
        wh.replace(spark.range(i), "t", keep=3)
        assert previous is None or previous.count() == i - 1
    assert len([n for n in os.listdir(f"{warehouse_root}/t") if n.startswith("v")]) == 3


def test_a_processing_time_stream_keeps_running_until_stopped(spark, tmp_path):
    raw = feeds(spark)
    landings = {k: str(tmp_path / k) for k in raw}
    for k, df in raw.items():
        land(df, landings[k], file_names(df)[:2])
    S.hourly_pickups_stream(
        spark, landings, {k: v.schema for k, v in raw.items()}, str(tmp_path / "wh"), str(tmp_path / "ckpt"),
        trigger={"processingTime": "1 second"}, table="hourly_live",
    )
    query = next(q for q in spark.streams.active if q.name == "hourly_live")
    query.processAllAvailable()
    query.stop()
    assert Warehouse(spark, str(tmp_path / "wh")).read("hourly_live").count() > 0
