"""Ingestion jobs: find trip files on stored pages and load files into raw tables."""

from __future__ import annotations

import datetime as _dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.functions import route_table
from faregrid.operators.csv_lines import file_headers, trip_lines
from faregrid.operators.ingest import integer_columns, raw_rows
from faregrid.operators.staging import YELLOW
from faregrid.plans.common import load_time, ntz, warehouse
from faregrid.sources import pages as P
from faregrid.sources.files import format_of, read_csv_lines, read_manifest_files, schema_groups
from faregrid.sources.tables import read_source

MANIFEST_TABLE = "trip_file_manifest"
LOG = logging.getLogger(__name__)


def discover_trip_links(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Trip files linked from the stored pages, with their raw table and
    format; writes the file manifest table."""
    manifest = P.discover_trip_links(read_source(spark, source_dir, "trip_pages"))
    return warehouse(spark, warehouse_root).replace(manifest, MANIFEST_TABLE)


def first_trip_links(spark: SparkSession, source_dir: str, n: int = 1) -> DataFrame:
    """The files one ingestion run loads: the first n kept links in page order."""
    return P.first_links(P.discover_trip_links(read_source(spark, source_dir, "trip_pages")), n)


def manifest_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which feed and month files the pages offer, in which formats."""
    return P.manifest_coverage(P.discover_trip_links(read_source(spark, source_dir, "trip_pages")))


def ingest_files(
    spark: SparkSession, files: DataFrame, warehouse_root: str | None = None, now: _dt.datetime | None = None, once: bool = False
) -> DataFrame:
    """Append trip files (rows tagged with ``source_file``) to their raw tables.

    Each file is routed by its name to ``raw_<feed>_<kind>``; the table is
    created by its first append and never overwritten.  A rerun appends the
    rows again, or with ``once`` only the files that their table lacks.  Rows
    without a ``source_file`` belong to no table, so they
    make the load fail before anything is written.  Returns the rows this run
    appended.
    """
    stamp = ntz(load_time(now))
    name = F.col(next(c for c in files.columns if c.lower() == "source_file"))
    offered = files.select(name.alias("file")).distinct().select("file", route_table("file").alias("table_name"))
    names: dict[str | None, list[str]] = {}
    for r in offered.collect():  # one row per published file
        names.setdefault(r.table_name, []).append(r.file)
    if None in names:
        raise ValueError("some rows have no source_file, so their raw table is unknown")
    wh = warehouse(spark, warehouse_root)
    written = []
    for table in sorted(names):
        of_table = files.where(name.isin(names[table])) if len(names) > 1 else files
        rows = raw_rows(of_table, stamp, integer_columns(table))
        written.append(_append(wh, rows, table, once))
    return _union_by_name(written) if written else raw_rows(files, stamp).limit(0)


def _append(wh, rows: DataFrame, table: str, once: bool, file_column: str = "SOURCE_FILE") -> DataFrame:
    return wh.append_files(rows, table, file_column) if once else wh.append(rows, table)


def _union_by_name(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def ingest_manifest(
    spark: SparkSession,
    manifest: DataFrame,
    stored_paths: dict[str, str],
    warehouse_root: str | None = None,
    now: _dt.datetime | None = None,
) -> DataFrame:
    """Load the files of a link manifest from where they were stored.

    ``stored_paths`` gives the path of every url; a link without one is an
    error, raised before anything is written.  A file that is linked several
    times is loaded once.  Each raw table gets one append per run.  Returns the
    rows this run appended.
    """
    stamp = ntz(load_time(now))
    wh = warehouse(spark, warehouse_root)
    written = []
    for table, frames in read_manifest_files(spark, manifest, stored_paths).items():
        written.append(wh.append(_union_by_name(raw_rows(df, stamp, integer_columns(table)) for df in frames), table))
    if not written:
        return spark.createDataFrame([], "SOURCE_FILE string, created_at timestamp_ntz, updated_at timestamp_ntz")
    return _union_by_name(written)


def load_yellow_csv_files(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, now: _dt.datetime | None = None, once: bool = False
) -> DataFrame:
    """Append the older yellow trip files, stored as CSV lines under ``folder``,
    to the raw table that the Parquet files use; with ``once`` only files that are not there.

    Damaged lines go unchanged to ``quarantined_csv_lines``.  The files' headers
    are stored first: read back, their size is known, so Spark can choose to
    broadcast them to the lines.  Returns the rows this run appended.
    """
    stamp = ntz(load_time(now))
    wh = warehouse(spark, warehouse_root)
    lines = read_csv_lines(spark, folder)
    headers = wh.replace(file_headers(lines), "csv_file_headers")
    trips = trip_lines(lines, headers, YELLOW)
    damaged = trips.where("damaged").select("source_file", "line", stamp.alias("loaded_at"))
    _append(wh, damaged, "quarantined_csv_lines", once, "source_file")
    return _append(wh, raw_rows(trips.where("not damaged").drop("line", "damaged"), stamp), "raw_yellow_tripdata", once)


def loaded_files(spark: SparkSession, offered: DataFrame, warehouse_root: str | None = None) -> DataFrame:
    """What the raw tables hold of each offered file (distinct ``source_file``): rows loaded,
    damaged lines set aside, and the earliest and latest pickup."""
    wh = warehouse(spark, warehouse_root)
    files = offered.select(route_table("source_file").alias("table_name"), "source_file").distinct()
    parts = []
    for feed, pickup in (("yellow", "TPEP_PICKUP_DATETIME"), ("green", "LPEP_PICKUP_DATETIME"), ("fhv", "PICKUP_DATETIME")):
        table = f"raw_{feed}_tripdata"
        if wh.latest_version(table):
            held = wh.read(table, merge_schema=True).groupBy("SOURCE_FILE")
            parts.append(held.agg(F.count(F.lit(1)).alias("loaded_rows"), F.min(pickup).alias("first_pickup"), F.max(pickup).alias("last_pickup")))
    aside = "quarantined_csv_lines"
    none = spark.createDataFrame([], "source_file string, loaded_rows long, first_pickup timestamp_ntz, last_pickup timestamp_ntz")
    loaded = reduce(DataFrame.union, parts, none)
    damaged = wh.read(aside).select("source_file") if wh.latest_version(aside) else none.select("source_file")
    damaged = damaged.groupBy("source_file").agg(F.count(F.lit(1)).alias("quarantined_rows"))
    return files.join(loaded, "source_file", "left").join(damaged, "source_file", "left").select(
        "table_name", "source_file", F.coalesce("loaded_rows", F.lit(0)).alias("loaded_rows"),
        F.coalesce("quarantined_rows", F.lit(0)).alias("quarantined_rows"), "first_pickup", "last_pickup",
    )


def load_linked_files(
    spark: SparkSession,
    pages: DataFrame,
    stored_files: dict[str, str],
    warehouse_root: str | None = None,
    now: _dt.datetime | None = None,
) -> None:
    """Find the taxi trip files linked from ``pages`` and load each one once.

    ``stored_files`` gives the path of each stored file by its name without a
    suffix, such as ``yellow_tripdata_2024-03``; the path's own suffix tells the
    format, so it does not matter which links offer the file.  Linked files that
    are not stored are listed in the table ``missing_trip_files``.
    """
    stamp = ntz(load_time(now))
    wh = warehouse(spark, warehouse_root)
    manifest = wh.replace(P.discover_trip_links(pages), MANIFEST_TABLE)
    name = F.substring_index(F.substring_index("url", "/", -1), ".", 1)
    taxi = manifest.where(F.col("table_name").isin("raw_yellow_tripdata", "raw_green_tripdata"))
    linked = taxi.select("table_name", name.alias("file_name")).distinct()
    files = linked.collect()  # one row per published file
    missing = [tuple(f) for f in files if f.file_name not in stored_files]
    if missing:
        LOG.warning("%d linked files are not stored, such as %s", len(missing), missing[0][1])
    wh.replace(spark.createDataFrame(missing, linked.schema), "missing_trip_files")
    stored: dict[str, dict[str, list[str]]] = {}
    for f in files:
        if f.file_name in stored_files:
            path = stored_files[f.file_name]
            stored.setdefault(f.table_name, {}).setdefault(format_of(path, strict=True), []).append(path)
    for table, by_format in sorted(stored.items()):
        frames = [df for fmt, paths in sorted(by_format.items()) for df in schema_groups(spark, sorted(paths), fmt)]
        wh.append(_union_by_name(raw_rows(df, stamp, integer_columns(table)) for df in frames), table)


def _ingest_feed(spark, source_dir, table, warehouse_root, now):
    return ingest_files(spark, read_source(spark, source_dir, table), warehouse_root, now)


def ingest_yellow_files(
    spark: SparkSession, source_dir: str, warehouse_root: str | None = None, now: _dt.datetime | None = None
) -> DataFrame:
    """Load every yellow trip file into ``raw_yellow_tripdata``."""
    return _ingest_feed(spark, source_dir, "yellow_tripdata", warehouse_root, now)


def ingest_green_files(
    spark: SparkSession, source_dir: str, warehouse_root: str | None = None, now: _dt.datetime | None = None
) -> DataFrame:
    """Load every green trip file into ``raw_green_tripdata``."""
    return _ingest_feed(spark, source_dir, "green_tripdata", warehouse_root, now)


def ingest_fhv_files(
    spark: SparkSession, source_dir: str, warehouse_root: str | None = None, now: _dt.datetime | None = None
) -> DataFrame:
    """Load every for-hire-vehicle trip file into ``raw_fhv_tripdata``."""
    return _ingest_feed(spark, source_dir, "fhv_tripdata", warehouse_root, now)
