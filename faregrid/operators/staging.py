"""Typing, cleaning and zone enrichment of the two taxi feeds.

Staging keeps every raw row whose pickup and drop-off location ids are both
present: no de-duplication and no date checks.  Codes and counts become long,
money and distance become exact decimals, each amount is clamped at zero on
its own (``total_amount`` is not recomputed), a missing passenger count is 0
and the store-and-forward flag is 1 only for exactly ``'Y'``.

Raw column names are matched case-insensitively, so the published files and
the upper-cased raw tables written by ingestion stage identically.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.functions import (
    MONEY,
    encode_flag,
    to_clamped_money,
    to_exact_long,
    to_money,
)

# Kinds of staged columns.
TIME = "time"          # copied timestamp
CODE = "code"          # exact long
COUNT0 = "count0"      # exact long, NULL becomes 0
AMOUNT = "amount"      # decimal(28,10), negatives clamped to 0
FLAG = "flag"          # 'Y' -> 1, else 0
LOCATION = "location"  # exact long, rows without it are dropped


@dataclass(frozen=True)
class Feed:
    """How one feed's raw columns map onto staged columns, in output order."""

    label: str
    raw_table: str
    columns: tuple[tuple[str, str, str], ...]  # (staged name, raw name, kind)

    @property
    def pickup_raw(self) -> str:
        return next(raw for out, raw, _ in self.columns if out == "pickup_datetime")


# Staged yellow columns: (output name, raw column name, kind).
YELLOW = Feed(
    "YELLOW",
    "yellow_tripdata",
    (
        ("vendor_id", "VendorID", CODE),
        ("pickup_datetime", "tpep_pickup_datetime", TIME),
        ("dropoff_datetime", "tpep_dropoff_datetime", TIME),
        ("passenger_count", "passenger_count", COUNT0),
        ("trip_distance", "trip_distance", AMOUNT),
        ("rate_code_id", "RatecodeID", CODE),
        ("store_and_fwd_flag", "store_and_fwd_flag", FLAG),
        ("pickup_location_id", "PULocationID", LOCATION),
        ("dropoff_location_id", "DOLocationID", LOCATION),
        ("payment_type", "payment_type", CODE),
        ("fare_amount", "fare_amount", AMOUNT),
        ("extra", "extra", AMOUNT),
        ("mta_tax", "mta_tax", AMOUNT),
        ("tip_amount", "tip_amount", AMOUNT),
        ("tolls_amount", "tolls_amount", AMOUNT),
        ("improvement_surcharge", "improvement_surcharge", AMOUNT),
        ("total_amount", "total_amount", AMOUNT),
        ("congestion_surcharge", "congestion_surcharge", AMOUNT),
        ("airport_fee", "Airport_fee", AMOUNT),
    ),
)

# Staged green columns: (output name, raw column name, kind).
GREEN = Feed(
    "GREEN",
    "green_tripdata",
    (
        ("vendor_id", "VendorID", CODE),
        ("pickup_datetime", "lpep_pickup_datetime", TIME),
        ("dropoff_datetime", "lpep_dropoff_datetime", TIME),
        ("passenger_count", "passenger_count", COUNT0),
        ("trip_distance", "trip_distance", AMOUNT),
        ("rate_code_id", "RatecodeID", CODE),
        ("store_and_fwd_flag", "store_and_fwd_flag", FLAG),
        ("pickup_location_id", "PULocationID", LOCATION),
        ("dropoff_location_id", "DOLocationID", LOCATION),
        ("payment_type", "payment_type", CODE),
        ("trip_type", "trip_type", CODE),
        ("fare_amount", "fare_amount", AMOUNT),
        ("extra", "extra", AMOUNT),
        ("mta_tax", "mta_tax", AMOUNT),
        ("tip_amount", "tip_amount", AMOUNT),
        ("tolls_amount", "tolls_amount", AMOUNT),
        ("improvement_surcharge", "improvement_surcharge", AMOUNT),
        ("total_amount", "total_amount", AMOUNT),
        ("congestion_surcharge", "congestion_surcharge", AMOUNT),
        ("ehail_fee", "ehail_fee", AMOUNT),
    ),
)

FEEDS = {"YELLOW": YELLOW, "GREEN": GREEN}

# Zone attributes copied per role, in output order.
ZONE_ATTRIBUTES = (("borough", "Borough"), ("zone", "Zone"), ("service_zone", "service_zone"))
ROLES = (("pickup", "pickup_location_id"), ("dropoff", "dropoff_location_id"))


def _resolve(df: DataFrame, name: str) -> tuple[str, T.DataType]:
    """Find a raw column by case-insensitive name."""
    wanted = name.lower()
    for field in df.schema.fields:
        if field.name.lower() == wanted:
            return field.name, field.dataType
    raise KeyError(f"raw column {name!r} not found in {df.columns}")


def raw_column(df: DataFrame, name: str):
    actual, _ = _resolve(df, name)
    return F.col(f"`{actual}`")


def raw_money(df: DataFrame, name: str):
    """A raw amount as an exact decimal, not clamped."""
    actual, dtype = _resolve(df, name)
    return to_money(F.col(f"`{actual}`"), dtype)


def clean_trips(raw: DataFrame, feed: Feed, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed and cleaned trips of one feed, without zone columns.  Raw columns named in
    ``keep`` are passed on.

    The location filter is applied to the raw columns first, so Spark pushes
    ``IsNotNull`` into the Parquet scan.
    """
    pu = raw_column(raw, "PULocationID")
    do = raw_column(raw, "DOLocationID")
    kept = raw.where(pu.isNotNull() & do.isNotNull())
    out = []
    for name, raw_name, kind in feed.columns:
        actual, dtype = _resolve(raw, raw_name)
        c = F.col(f"`{actual}`")
        if kind == TIME:
            expr = c.cast("timestamp_ntz")
        elif kind in (CODE, LOCATION):
            expr = to_exact_long(c, dtype, name)
        elif kind == COUNT0:
            expr = F.coalesce(to_exact_long(c, dtype, name), F.lit(0).cast("long"))
        elif kind == AMOUNT:
            expr = to_clamped_money(c, dtype)
        elif kind == FLAG:
            expr = encode_flag(c)
        else:
            raise ValueError(kind)
        out.append(expr.alias(name))
    return kept.select(*out, *[raw_column(raw, name).alias(name) for name in keep])


def attach_zones(trips: DataFrame, zones: DataFrame, roles=("pickup", "dropoff")) -> DataFrame:
    """Left-join the zone lookup once per role, adding ``<role>_borough``,
    ``<role>_zone`` and ``<role>_service_zone``; unknown ids give NULLs.

    The zone lookup is a fixed-size dimension, so Spark's size-checked
    broadcast (``autoBroadcastJoinThreshold``, re-checked at run time by
    adaptive execution) turns both joins into map-side hash joins.
    """
    out = trips
    for role, id_col in ROLES:
        if role not in roles:
            continue
        z = zones.select(
            F.col("LocationID").cast("long").alias(f"_{role}_zone_id"),
            *[F.col(src).alias(f"{role}_{dst}") for dst, src in ZONE_ATTRIBUTES],
        )
        out = out.join(z, out[id_col] == z[f"_{role}_zone_id"], "left").drop(f"_{role}_zone_id")
    return out


def stage_trips(raw: DataFrame, zones: DataFrame, feed: Feed) -> DataFrame:
    """The staged table of one feed: cleaned trips plus six zone columns."""
    return attach_zones(clean_trips(raw, feed), zones)


def stage_yellow(raw: DataFrame, zones: DataFrame) -> DataFrame:
    return stage_trips(raw, zones, YELLOW)


def stage_green(raw: DataFrame, zones: DataFrame) -> DataFrame:
    return stage_trips(raw, zones, GREEN)


# Column order of the trip fact table over both feeds.
UNIFIED_COLUMNS = (
    "taxi_type", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
    "trip_distance", "rate_code_id", "store_and_fwd_flag", "pickup_location_id",
    "dropoff_location_id", "payment_type", "trip_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "airport_fee", "ehail_fee",
    "pickup_borough", "pickup_zone", "pickup_service_zone",
    "dropoff_borough", "dropoff_zone", "dropoff_service_zone",
)

_MISSING_TYPES = {"trip_type": T.LongType(), "airport_fee": MONEY, "ehail_fee": MONEY}


def tag_feed(trips: DataFrame, label: str, columns=UNIFIED_COLUMNS) -> DataFrame:
    """Add ``taxi_type`` and NULL columns the feed lacks, in a common order.

    Only columns present in ``trips`` or known to be feed-specific are kept, so
    the same function serves zone-less and enriched frames.
    """
    present = set(trips.columns)
    cols = []
    for name in columns:
        if name == "taxi_type":
            cols.append(F.lit(label).alias("taxi_type"))
        elif name in present:
            cols.append(F.col(name))
        elif name in _MISSING_TYPES:
            cols.append(F.lit(None).cast(_MISSING_TYPES[name]).alias(name))
    return trips.select(*cols)


def union_feeds(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """All yellow rows tagged ``YELLOW`` and all green rows tagged ``GREEN``."""
    return tag_feed(yellow, "YELLOW").unionByName(tag_feed(green, "GREEN"))


def quarantine_reason(pu, do):
    return (
        F.when(pu.isNull() & do.isNull(), "missing_both")
        .when(pu.isNull(), "missing_pickup_location")
        .when(do.isNull(), "missing_dropoff_location")
    )


def quarantined_trips(raw: DataFrame, feed: Feed) -> DataFrame:
    """Raw rows that staging drops for a missing location id, with the reason."""
    pu = raw_column(raw, "PULocationID")
    do = raw_column(raw, "DOLocationID")
    return raw.where(pu.isNull() | do.isNull()).select(
        F.lit(feed.label).alias("taxi_type"),
        raw_column(raw, "source_file").alias("source_file"),
        raw_column(raw, feed.pickup_raw).cast("timestamp_ntz").alias("pickup_datetime"),
        pu.cast("long").alias("pickup_location_id"),
        do.cast("long").alias("dropoff_location_id"),
        quarantine_reason(pu, do).alias("reason"),
    )


def _base_number(df: DataFrame, name: str):
    return F.upper(F.trim(raw_column(df, name)))


def clean_for_hire(raw: DataFrame) -> DataFrame:
    """Typed for-hire trips, without zone columns.

    Most of these trips lack a location, so rows without one stay.
    """

    def location(name: str):
        _, dtype = _resolve(raw, name)
        return to_exact_long(raw_column(raw, name), dtype, name)

    return raw.select(
        _base_number(raw, "dispatching_base_num").alias("base_num"),
        _base_number(raw, "Affiliated_base_number").alias("affiliated_base_num"),
        raw_column(raw, "pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        raw_column(raw, "dropOff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
        location("PUlocationID").alias("pickup_location_id"),
        location("DOlocationID").alias("dropoff_location_id"),
        F.when(raw_column(raw, "SR_Flag") == 1, 1).otherwise(0).alias("shared_ride"),
        raw_column(raw, "source_file").alias("source_file"),
    )


def stage_for_hire(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """The staged for-hire table: one row per raw row, with six zone columns."""
    staged = attach_zones(clean_for_hire(raw), zones)
    return staged.select(*[c for c in staged.columns if c != "source_file"], "source_file")
