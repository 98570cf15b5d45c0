"""Column expressions shared by the jobs.

Every helper returns a ``Column`` built from ``pyspark.sql.functions`` so that
it stays inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact decimal used for money and distance after staging; its sum is decimal(38,10).
MONEY = T.DecimalType(28, 10)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """A floating NaN means "missing": turn it into NULL, leave other values."""
    c = _col(c)
    if dtype is not None and not isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c
    return F.when(~F.isnan(c), c)


def to_money(c: Column | str, dtype: T.DataType) -> Column:
    """Exact decimal(28,10) of a number given as double, integer or text.

    A double converts through its shortest decimal text, so 18.54 stays 18.54.
    Malformed text raises (ANSI cast), as a silent NULL would hide bad input.
    """
    c = nan_to_null(c, dtype)
    return c.cast(MONEY)


def to_clamped_money(c: Column | str, dtype: T.DataType) -> Column:
    """``to_money`` with negatives set to 0 and NULL kept.

    For doubles the clamp runs on the double, so each value is converted to a
    decimal once (the conversion is the expensive step).
    """
    c = _col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), F.when(c < 0, F.lit(0.0)).otherwise(c)).cast(MONEY)
    return clamp_non_negative(c.cast(MONEY))


def to_exact_long(c: Column | str, dtype: T.DataType, name: str) -> Column:
    """Code or count as long; a value with a fraction is an error, not truncated.

    Codes arrive as ``1.0`` (double) or ``'1.0'`` (text); text passes through a
    decimal first, since ``cast('1.0' as long)`` would raise.
    """
    c = _col(c)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("long")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        d = F.when(~F.isnan(c), c)
    else:
        d = c.cast(T.DecimalType(38, 10))
    fraction = F.raise_error(F.concat(F.lit(f"{name} has a fraction: "), d.cast("string")))
    return F.when(d != F.floor(d), fraction).otherwise(d.cast("long"))


def clamp_non_negative(c: Column | str) -> Column:
    """Negative becomes 0; NULL stays NULL (``greatest`` would also keep NULL,
    but this form states the rule)."""
    c = _col(c)
    return F.when(c < 0, F.lit(0).cast(MONEY)).otherwise(c)


def encode_flag(c: Column | str) -> Column:
    """1 only for exactly ``'Y'``; anything else, NULL included, is 0."""
    return F.when(_col(c) == "Y", 1).otherwise(0).cast("int")


def month_key(ts: Column | str) -> Column:
    """``yyyy-MM`` of the calendar date of a zone-less timestamp; NULL stays NULL.

    Built from the date's text so that no session time zone is involved.
    """
    return F.substring(_col(ts).cast("date").cast("string"), 1, 7)


def file_month(source_file: Column | str) -> Column:
    """The ``yyyy-MM`` text that follows the last ``_`` of a trip file name."""
    return F.substring(F.substring_index(_col(source_file), "_", -1), 1, 7)


def surrogate_key(*cols: Column | str) -> Column:
    """Upper-case hex SHA-256 of the values joined with no separator; NULL counts as empty."""
    return F.upper(F.sha2(F.concat_ws("", *[_col(c) for c in cols]), 256))


def week_of_year(d: Column | str) -> Column:
    """Seven-day blocks counted from 1 January (1..53), not ISO weeks."""
    return (F.floor((F.dayofyear(_col(d)) - 1) / 7) + 1).cast("int")


def iso_weekday(d: Column | str) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def iso_year(d: Column | str) -> Column:
    """Year of the ISO week the date belongs to."""
    return F.extract(F.lit("YEAROFWEEK"), _col(d)).cast("int")


def family_pieces(family: Column | str) -> Column:
    """Every ``/``-separated piece of an item family, empty pieces included."""
    return F.split(_col(family), "/", -1)


def family_tokens(family: Column | str) -> Column:
    """Non-empty ``/``-separated tokens in order, untrimmed (``[^/]+`` matches)."""
    return F.regexp_extract_all(_col(family), F.lit("[^/]+"), 0)


def family_items(family: Column | str) -> Column:
    """Trimmed, non-blank tokens in order: the items a demand row names."""
    return F.filter(F.transform(family_pieces(family), lambda p: F.trim(p)), lambda p: p != "")


def nth_token(family: Column | str, n: Column) -> Column:
    """The n-th non-empty token (1-based), NULL past the last."""
    return F.try_element_at(family_tokens(family), n)


def route_table(url: Column | str) -> Column:
    """Raw table a trip file loads into: ``raw_`` plus the first two ``_`` tokens
    of the file's base name."""
    base = F.substring_index(_col(url), "/", -1)
    return F.concat(F.lit("raw_"), F.substring_index(base, "_", 2))


def file_format(url: Column | str) -> Column:
    """Format chosen by suffix; an unknown suffix is read as CSV."""
    u = _col(url)
    return (
        F.when(u.endswith(".parquet"), "parquet")
        .when(u.endswith(".csv.gz"), "csv_gzip")
        .otherwise("csv")
    )
