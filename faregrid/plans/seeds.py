"""Lookup seeds: the zone table and the feeds' code dictionaries, with their tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.operators.profiling import column_profile
from faregrid.operators.quality import DataTest, gate, run_tests, checked_while_writing
from faregrid.plans.allocation import SUPPLY_KEY_TESTS
from faregrid.plans.common import union_all, warehouse
from faregrid.sources.seeds import CODE_SCHEMA, DEMAND_SCHEMA, SUPPLY_SCHEMA, ZONE_SCHEMA, read_seed_csv
from faregrid.sources.tables import read_source

# The declared tests of the zone lookup, in report order; all have error severity.
ZONE_TESTS = [
    DataTest("unique", "LocationID"),
    DataTest("not_null", "LocationID"),
    DataTest("not_null", "Borough"),
    DataTest("not_null", "Zone"),
    DataTest("not_null", "service_zone"),
]

# The warning test on for-hire trips: a missing pickup zone is reported, never fatal.
FHV_TESTS = [DataTest("not_null", "PULOCATIONID", severity="warn")]


def zone_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    z = read_source(spark, source_dir, "taxi_zones")
    return z.select(
        F.col("LocationID").cast("int"),
        F.col("Borough").cast("string"),
        F.col("Zone").cast("string"),
        F.col("service_zone").cast("string"),
    )


def zone_seed_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five declared data tests of the zone lookup, with failures and outcome."""
    return run_tests(zone_rows(spark, source_dir), ZONE_TESTS)


def load_zone_seed(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Replace the zone table; a NULL or repeated id or a NULL name fails the
    load and leaves the table as it was."""
    zones, validate = checked_while_writing(zone_rows(spark, source_dir), ZONE_TESTS, "zone seed")
    return warehouse(spark, warehouse_root).replace(zones, "taxi_zones", validate)


def load_code_seeds(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Write the green and the yellow code lookups; return every dictionary row."""
    codes = read_source(spark, source_dir, "trip_codes").select(
        F.col("FIELD").cast("string"),
        F.col("CODE").cast("int"),
        F.col("VALUE").cast("string"),
        F.col("FEED").cast("string"),
    )
    wh = warehouse(spark, warehouse_root)
    for feed in ("GREEN", "YELLOW"):
        wh.replace(codes.where(F.col("FEED") == feed).select("FIELD", "CODE", "VALUE"), f"{feed.lower()}_codes")
    return codes


def fhv_location_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warn about for-hire trips without a pickup location; never fails."""
    fhv = read_source(spark, source_dir, "fhv_tripdata")
    pu = next(c for c in fhv.columns if c.upper() == "PULOCATIONID")
    return run_tests(fhv.select(F.col(pu).alias("PULOCATIONID")), FHV_TESTS)


# Seed files of the build: name, table, columns and the tests that gate the load.
SEED_FILES = (
    ("zones", "taxi_zones", ZONE_SCHEMA, [DataTest("not_null", "LocationID"), DataTest("unique", "LocationID")]),
    ("green_codes", "green_codes", CODE_SCHEMA, []),
    ("yellow_codes", "yellow_codes", CODE_SCHEMA, []),
    ("demand", "replen_demand", DEMAND_SCHEMA, []),
    ("supply", "replen_supply", SUPPLY_SCHEMA, SUPPLY_KEY_TESTS),
)


def load_seeds_from_csv(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    """Replace all seed tables from ``<folder>/<seed>.csv`` and profile their
    columns.  Every key is tested before the first table is replaced."""
    seeds = {name: read_seed_csv(spark, f"{folder}/{name}.csv", schema) for name, _, schema, _ in SEED_FILES}
    for name, _, _, tests in SEED_FILES:
        if tests:
            gate(run_tests(seeds[name], tests), tests, f"{name} seed")
    wh = warehouse(spark, warehouse_root)
    return union_all(column_profile(wh.replace(seeds[name], table), name) for name, table, _, _ in SEED_FILES)
