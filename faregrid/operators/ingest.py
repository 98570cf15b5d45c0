"""Turning published trip files into raw-table rows.

For each file: parse datetime columns, upper-case the column names, give every
column its fixed raw type, and stamp the load time.  A "file" is the set of
rows sharing ``source_file``; one multi-file scan handles all files of a feed
at once.

A raw column's type depends on its name only, never on the file or its format,
so loads from different years and formats can be read back together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw columns kept as 32-bit integers; times stay times and the rest is text.
TRIP_INTEGERS = ("VENDORID", "PULOCATIONID", "DOLOCATIONID")
FHV_INTEGERS = ("SR_FLAG",)


def integer_columns(table: str) -> tuple[str, ...]:
    """Integer columns of a raw table."""
    return FHV_INTEGERS if table.startswith("raw_fhv") else TRIP_INTEGERS


def parse_datetime_columns(df: DataFrame) -> DataFrame:
    """Columns whose name contains ``datetime`` (case-sensitive) become
    zone-less timestamps; this runs before the names are upper-cased."""
    return df.withColumns(
        {c: F.col(f"`{c}`").cast("timestamp_ntz") for c in df.columns if "datetime" in c}
    )


def uppercase_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.upper() for c in df.columns])


def fix_types(df: DataFrame, integers: tuple[str, ...] = TRIP_INTEGERS) -> DataFrame:
    """Columns named in ``integers`` become ``int``; numbers in other columns
    become text that reads back as the same number, and NaN becomes NULL.  A
    text that should be an integer and is not one is an error."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        if f.name in integers:
            c = (c.cast("double") if isinstance(f.dataType, T.StringType) else c).cast("int")
        elif not isinstance(f.dataType, T.TimestampNTZType):
            c = c.cast("string")
        out.append(c.alias(f.name))
    return df.select(*out)


def add_audit_columns(df: DataFrame, loaded_at: Column) -> DataFrame:
    """Lower-case ``created_at`` and ``updated_at``: the load time of the file."""
    return df.withColumns({"created_at": loaded_at, "updated_at": loaded_at})


def raw_rows(files: DataFrame, loaded_at: Column, integers: tuple[str, ...] = TRIP_INTEGERS) -> DataFrame:
    """Raw-table rows of a set of trip files, one for each of their rows."""
    return add_audit_columns(fix_types(uppercase_columns(parse_datetime_columns(files)), integers), loaded_at)
