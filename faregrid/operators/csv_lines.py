"""Reading the lines of published CSV trip files.

A file's columns stand in its own header, in any order and case, and a file
stored in parts may repeat that header.  Lines are therefore read as text and
split here, so each line can be checked against its file's header and a
damaged one set aside unchanged instead of shifting values between columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.operators.ingest import TRIP_INTEGERS
from faregrid.operators.staging import FLAG, TIME, Feed

# One field with the comma before it: in double quotes, or up to the next comma.
FIELD = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*+)'
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
HEADER_START = "VendorID,"


def split_line(line: Column) -> Column:
    """The fields of a CSV line, without their quotes."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), 1)
    quoted = r'^"(.*)"$'
    unquoted = F.transform(
        fields, lambda f: F.when(f.rlike(quoted), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
    )
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ",", -1))


def file_headers(lines: DataFrame) -> DataFrame:
    """The header of each file: ``(source_file, header)``."""
    headers = lines.where(F.col("line").startswith(HEADER_START))
    return headers.groupBy("source_file").agg(F.min("line").alias("header"))


def _readable(value: Column, name: str, kind: str) -> Column:
    if kind == FLAG:
        return F.lit(True)
    if kind == TIME:
        return value.try_cast("timestamp_ntz").isNotNull()
    number = value.try_cast("double")
    if name.upper() in TRIP_INTEGERS:
        return value.rlike(NUMBER) & (number == F.floor(number)) & (F.abs(number) < 2**31)
    return value.rlike(NUMBER)


def trip_lines(lines: DataFrame, headers: DataFrame, feed: Feed) -> DataFrame:
    """Data lines ``(source_file, line)`` as text columns under the feed's raw
    names, with the ``line`` itself and whether it is ``damaged``.

    A line is damaged if it has more or fewer fields than its header or holds a
    number or time that cannot be read; so is every line of a file without a
    header.  An empty field is NULL, and so is a column that the file lacks.

    Each header is split once, for its file.  ``explode`` gives one row for each line; a
    filter on ``damaged`` would otherwise split the line anew for every column it reads.
    """
    columns = [(raw, kind) for _, raw, kind in feed.columns]
    names = split_line(F.lower("header"))
    places = F.array(*[F.array_position(names, F.lit(raw.lower())).cast("int") for raw, _ in columns])
    split = (
        lines.where(~F.col("line").startswith(HEADER_START))
        .join(headers.select("source_file", places.alias("_places"), F.size(names).alias("_width")), "source_file", "left")
        .select("source_file", "line", "_places", "_width", F.explode(F.array(split_line(F.col("line")))).alias("_fields"))
    )
    values = split.select(
        "*",
        *[F.nullif(F.get("_fields", F.get("_places", F.lit(i)) - 1), F.lit("")).alias(raw) for i, (raw, _) in enumerate(columns)],
    )
    intact = F.size("_fields") == F.col("_width")
    for raw, kind in columns:
        intact = intact & (F.col(raw).isNull() | _readable(F.col(raw), raw, kind))
    return values.select(
        *[raw for raw, _ in columns], "source_file", "line", (~F.coalesce(intact, F.lit(False))).alias("damaged")
    )
