"""Feed-quality reports over raw trip rows: missing values, repeated rows,
late files, de-duplication and for-hire base activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.functions import file_month, month_key


def _missing(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Row count and missing-value count of every column, in one scan.

    NaN counts as missing; empty or blank text does not.  The one-row result
    of the aggregate is unpivoted into one row per column.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(_missing(f), 1)).alias(f"_n{i}") for i, f in enumerate(fields)],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, f in enumerate(fields)])
    )
    return counts.select(F.lit(table_name).alias("table_name"), "_rows", stacked.alias("_s")).select(
        "table_name",
        F.col("_s.column_name").alias("column_name"),
        F.col("_rows").cast("long").alias("row_count"),
        F.col("_s.null_count").cast("long").alias("null_count"),
    )


def column_profile(df: DataFrame, seed_name: str) -> DataFrame:
    """Rows, NULLs and distinct values of every column; an empty table has zeros."""
    columns = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count(c).alias(f"_filled{i}") for i, c in enumerate(columns)],
        *[F.count_distinct(c).alias(f"_distinct{i}") for i, c in enumerate(columns)],
    )
    per_column = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                "row_count",
                (F.col("row_count") - F.col(f"_filled{i}")).alias("null_count"),
                F.col(f"_distinct{i}").alias("distinct_count"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return counts.select(F.lit(seed_name).alias("seed_name"), F.inline(per_column))


def duplicate_summary(df: DataFrame, taxi_type: str, file_col: str = "source_file") -> DataFrame:
    """Total and distinct rows per file; repeated copies collapse map-side first."""
    per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).count()
    return per_row.groupBy(F.col(f"`{file_col}`").alias("source_file")).agg(
        F.sum("count").cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        F.lit(taxi_type).alias("taxi_type"),
        "source_file",
        "total_rows",
        "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("extra_copies"),
    )


def late_rows(df: DataFrame, taxi_type: str, pickup_col: str, file_col: str = "source_file") -> DataFrame:
    """Rows per file whose pickup month sorts before or after the file's month."""
    fm = file_month(F.col(file_col))
    pm = month_key(F.col(pickup_col).cast("timestamp_ntz"))
    return df.groupBy(F.col(file_col).alias("source_file")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(pm < fm, 1)).alias("earlier_rows"),
        F.count(F.when(pm > fm, 1)).alias("later_rows"),
    ).select(F.lit(taxi_type).alias("taxi_type"), "source_file", "total_rows", "earlier_rows", "later_rows")


def base_num(c):
    """Dispatching base number with surrounding spaces removed, upper-cased."""
    return F.upper(F.trim(c))


def fhv_base_monthly_trips(fhv: DataFrame) -> DataFrame:
    """For-hire trips per month and base, with missing-location and shared counts."""
    pu = F.col("PUlocationID")
    return fhv.groupBy(
        month_key("pickup_datetime").alias("trip_month"), base_num(F.col("dispatching_base_num")).alias("base_num")
    ).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count(F.when(pu.isNull() | F.isnan(pu), 1)).alias("missing_pickup_location"),
        F.count(F.when(F.col("SR_Flag") == 1, 1)).alias("shared_trips"),
    )


def fhv_active_bases(fhv: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active bases per month (HyperLogLog++)."""
    return fhv.groupBy(month_key("pickup_datetime").alias("trip_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(base_num(F.col("dispatching_base_num")), rsd).alias("bases"),
    )
