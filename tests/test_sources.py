"""Seed CSVs, multi-file reads and the versioned warehouse tables."""

from __future__ import annotations

import gzip

import pytest

from faregrid.sources.files import read_trip_files, schema_groups
from faregrid.sources.seeds import CODE_SCHEMA, ZONE_SCHEMA, read_seed_csv
from faregrid.sources.tables import Warehouse


def test_zone_seed_keeps_text_as_given(spark, tmp_path):
    path = tmp_path / "zones.csv"
    # Made-up rows: quoted header, CRLF line ends, N/A as text, a name shared by two ids, no final newline.
    path.write_bytes(
        b'"LocationID","Borough","Zone","service_zone"\r\n3,"North","Old Mill, East","Zone A"\r\n'
        b'8,"South","Twin Lakes","Zone B"\r\n9,"South","Twin Lakes","Zone B"\r\n70,"N/A","Elsewhere","N/A"'
    )
    rows = read_seed_csv(spark, str(path), ZONE_SCHEMA).collect()
    assert [tuple(r) for r in rows][-1] == (70, "N/A", "Elsewhere", "N/A")
    assert len(rows) == 4


def test_code_seed_keeps_commas_inside_quotes(spark, tmp_path):
    path = tmp_path / "codes.csv"
    path.write_text('FIELD,CODE,VALUE\nVENDORID,4,"Meters and More, Inc"\nRATECODEID,12,Night/day\n')
    rows = read_seed_csv(spark, str(path), CODE_SCHEMA).collect()
    assert rows[0].VALUE == "Meters and More, Inc" and rows[1].CODE == 12


def test_inferred_seed_types(spark, tmp_path):
    path = tmp_path / "supply.csv"
    path.write_text("ITEM_POS,ITEM_FAMILY,ITEM_NUMBER,SUPPLY_QTY\n1,A/B,A,0\n2,A/B,B,5")
    df = read_seed_csv(spark, str(path))
    assert dict(df.dtypes)["SUPPLY_QTY"] == "int" and df.count() == 2


def test_parquet_csv_and_gzip_files_round_trip(spark, tmp_path):
    src = spark.createDataFrame([(1, 2.5, "N"), (2, None, "Y")], "VendorID int, fare_amount double, flag string")
    pq = str(tmp_path / "p")
    src.coalesce(1).write.parquet(pq)
    text = "VendorID,fare_amount,flag\n1,2.5,N\n2,,Y\n"
    (tmp_path / "green_tripdata_2024-01.csv").write_text(text)
    with gzip.open(tmp_path / "yellow_tripdata_2024-02.csv.gz", "wt") as f:
        f.write(text)
    parquet_rows = read_trip_files(spark, [pq], "parquet").collect()
    csv_rows = read_trip_files(spark, [str(tmp_path / "green_tripdata_2024-01.csv")], "csv").collect()
    gz_rows = read_trip_files(spark, [str(tmp_path / "yellow_tripdata_2024-02.csv.gz")], "csv_gzip").collect()
    want = sorted([(1, 2.5, "N"), (2, None, "Y")])
    assert sorted(tuple(r)[:3] for r in parquet_rows) == want
    for rows in (csv_rows, gz_rows):  # CSV values stay as written
        assert sorted(tuple(r)[:3] for r in rows) == [("1", "2.5", "N"), ("2", None, "Y")]
    assert {r.source_file for r in gz_rows} == {"yellow_tripdata_2024-02.csv.gz"}
    with pytest.raises(ValueError):
        read_trip_files(spark, [pq], "xml")


def test_replace_keeps_the_old_version_if_validation_fails(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    wh.replace(spark.range(3), "t")

    def refuse(df):
        raise RuntimeError("bad")

    with pytest.raises(RuntimeError):
        wh.replace(spark.range(5), "t", validate=refuse)
    assert wh.read("t").count() == 3
    wh.append(spark.range(2), "t")
    assert wh.read("t").count() == 5


def test_manifest_files_load_into_their_raw_tables(spark, tmp_path, warehouse_root):
    import datetime as dt

    from faregrid.plans.ingest import ingest_manifest

    text = "VendorID,fare_amount,source_file\n1,2.5,x\n2,3.0,x\n"
    (tmp_path / "green_tripdata_2024-01.csv").write_text(text)
    manifest = spark.createDataFrame(
        [(1, 1, "https://example.com/green_tripdata_2024-01.csv", "raw_green_tripdata", "csv"),
         (1, 2, "https://example.com/green_tripdata_2024-02.csv", "raw_green_tripdata", "csv")],
        "page_id long, link_pos int, url string, table_name string, file_format string",
    )
    paths = {"https://example.com/green_tripdata_2024-01.csv": str(tmp_path / "green_tripdata_2024-01.csv")}
    with pytest.raises(ValueError, match="2024-02"):  # the second link's file was never stored
        ingest_manifest(spark, manifest, paths, warehouse_root, dt.datetime(2024, 1, 1))
    linked_twice = manifest.where("link_pos = 1").union(manifest.where("link_pos = 1"))
    rows = ingest_manifest(spark, linked_twice, paths, warehouse_root, dt.datetime(2024, 1, 1)).collect()
    assert len(rows) == 2 and {r.SOURCE_FILE for r in rows} == {"green_tripdata_2024-01.csv"}
    assert {r.FARE_AMOUNT for r in rows} == {"2.5", "3.0"}


def test_file_formats_by_suffix():
    from faregrid.sources.files import format_of

    assert format_of("https://x/green_tripdata_2024-01.parquet ", strict=False) == "parquet"
    assert format_of("https://x/fhv_tripdata_2023-12.zip", strict=False) == "csv"
    assert format_of("/data/yellow_tripdata_2024-02.csv.gz", strict=True) == "csv_gzip"
    with pytest.raises(ValueError):
        format_of("/data/fhv_tripdata_2023-12.zip", strict=True)


def test_manifest_load_survives_type_drift_and_mixed_formats(spark, tmp_path, warehouse_root):
    import datetime as dt

    from faregrid.plans.ingest import ingest_manifest

    old = spark.createDataFrame([(1, 2, 10.5)], "VendorID int, passenger_count long, fare_amount double")
    new = spark.createDataFrame([(2, 1.0, 7.25, 1.75)], "VendorID int, passenger_count double, fare_amount double, Airport_fee double")
    old.coalesce(1).write.parquet(str(tmp_path / "a"))
    new.coalesce(1).write.parquet(str(tmp_path / "b"))
    (tmp_path / "c.csv").write_text("VendorID,passenger_count,fare_amount\n3,4,9\n")
    urls = ["https://x/yellow_tripdata_2019-01.parquet", "https://x/yellow_tripdata_2024-01.parquet", "https://x/yellow_tripdata_2024-02.csv"]
    manifest = spark.createDataFrame(
        [(1, i + 1, u, "raw_yellow_tripdata", f) for i, (u, f) in enumerate(zip(urls, ["parquet", "parquet", "csv"]))],
        "page_id long, link_pos int, url string, table_name string, file_format string",
    )
    paths = {urls[0]: str(tmp_path / "a"), urls[1]: str(tmp_path / "b"), urls[2]: str(tmp_path / "c.csv")}
    rows = ingest_manifest(spark, manifest, paths, warehouse_root, dt.datetime(2024, 3, 1)).collect()
    got = sorted((r.VENDORID, r.PASSENGER_COUNT, r.FARE_AMOUNT, r.AIRPORT_FEE) for r in rows)
    assert got == [(1, "2", "10.5", None), (2, "1.0", "7.25", "1.75"), (3, "4", "9", None)]


def test_a_temporary_view_of_the_same_name_is_left_alone(spark, warehouse_root):
    spark.range(1).createOrReplaceTempView("shadowed_table")
    wh = Warehouse(spark, warehouse_root)
    assert wh.replace(spark.range(4), "shadowed_table").count() == 4
    assert spark.table("shadowed_table").count() == 1
    assert wh.read("shadowed_table").count() == 4


def test_checkpoint_folder_comes_from_the_session(spark):
    from faregrid.sources.tables import checkpoint_dir

    folder = checkpoint_dir(spark)
    assert folder and folder == spark.sparkContext.getCheckpointDir()


def test_empty_table_is_typed_and_created_once(spark, warehouse_root):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    wh = Warehouse(spark, warehouse_root)
    first = wh.create_empty(schema, "empty_t")
    assert wh.create_empty(schema, "empty_t").rsplit("/", 1)[-1] == first.rsplit("/", 1)[-1]
    df = wh.read("empty_t")
    assert df.count() == 0 and [(f.name, f.dataType) for f in df.schema.fields] == [("k", T.StringType()), ("v", T.LongType())]


def test_stored_files_are_grouped_by_suffix_and_unknown_ones_refused(spark, tmp_path):
    from faregrid.sources.files import read_local_files

    (tmp_path / "green_tripdata_2024-01.csv").write_text("VendorID,fare_amount\n1,2.5\n")
    with gzip.open(tmp_path / "green_tripdata_2024-02.csv.gz", "wt") as f:
        f.write("VendorID,fare_amount\n2,3.5\n")
    spark.createDataFrame([(3, 4.5)], "VendorID int, fare_amount double").coalesce(1).write.parquet(str(tmp_path / "green_tripdata_2024-03.parquet"))
    groups = read_local_files(spark, [str(tmp_path / n) for n in ("green_tripdata_2024-01.csv", "green_tripdata_2024-02.csv.gz", "green_tripdata_2024-03.parquet")])
    assert sorted(groups) == ["csv", "csv_gzip", "parquet"]
    assert sum(df.count() for df in groups.values()) == 3
    (tmp_path / "fhv_tripdata_2024-01.zip").write_bytes(b"PK")
    with pytest.raises(ValueError):
        read_local_files(spark, [str(tmp_path / "fhv_tripdata_2024-01.zip")])


def jobs_started(spark, group, work):
    spark.sparkContext.setJobGroup(group, group)
    result = work()
    spark.sparkContext.setJobGroup("other", "other")
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)), result


def test_files_with_differing_schemas_are_read_in_few_jobs_and_scans(spark, tmp_path):
    for i in range(12):
        kind = "long" if i < 6 else "double"
        spark.sql(f"select cast({i} as {kind}) n").coalesce(1).write.parquet(str(tmp_path / f"p{i:02}.parquet"))
        columns = "a,b" if i % 2 else "b,a"
        (tmp_path / f"c {i:02}.csv").write_text(f"{columns}\n{i},{i}\n")
    counts = []
    for n in (2, 12):
        csv = [str(tmp_path / f"c {i:02}.csv") for i in range(n)]
        jobs, frames = jobs_started(spark, f"csv-{n}", lambda: schema_groups(spark, csv, "csv"))
        counts.append(jobs)
        assert sorted(f.columns[0] for f in frames) == ["a", "b"] and sum(f.count() for f in frames) == n
    assert counts[0] == counts[1]
    parquet = schema_groups(spark, [str(tmp_path / f"p{i:02}.parquet") for i in range(12)], "parquet")
    assert [f.count() for f in parquet] == [6, 6]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        schema_groups(spark, [str(tmp_path / "none.parquet")], "parquet")


def test_files_are_added_without_sorting_rows_by_folder(spark, warehouse_root, monkeypatch):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before, during, add = spark.conf.get(setting), [], Warehouse._add

    def watched(self, name, write):
        during.append(int(spark.conf.get(setting)))
        return add(self, name, write)

    monkeypatch.setattr(Warehouse, "_add", watched)
    files = spark.range(200).selectExpr("id", "concat('file', id % 50) as source_file")  # more than are open at a time
    added = Warehouse(spark, warehouse_root).append_files(files, "many_files", "source_file")
    assert sorted(map(tuple, added.collect())) == sorted(map(tuple, files.collect()))
    assert during[0] > 0 and spark.conf.get(setting) == before


def test_names_of_stored_files_come_without_regular_expressions(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("a\n1\n")
    for folder in ("file=parts.csv", "folder.csv"):
        (tmp_path / folder).mkdir()
        for part in ("part-0.csv", "part-1.csv"):
            (tmp_path / folder / part).write_text("a\n1\n")
    [rows] = schema_groups(spark, [str(tmp_path / n) for n in ("plain.csv", "file=parts.csv", "folder.csv")], "csv")
    assert sorted(r.source_file for r in rows.collect()) == ["folder.csv"] * 2 + ["parts.csv"] * 2 + ["plain.csv"]
    assert "regexp" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_loads_are_written_by_compiled_code(spark, warehouse_root):
    setting, during = "spark.sql.codegen.hugeMethodLimit", []
    before = spark.conf.get(setting)
    Warehouse(spark, warehouse_root)._add("compiled", lambda folder: (during.append(spark.conf.get(setting)), spark.range(1).write.parquet(f"{folder}/load=1")))
    assert during == ["8000"] and spark.conf.get(setting) == before
