"""Column-level helpers (built-in Spark expressions only)."""

from faregrid.functions.columns import (
    MONEY,
    clamp_non_negative,
    encode_flag,
    family_items,
    family_pieces,
    family_tokens,
    file_format,
    file_month,
    iso_weekday,
    iso_year,
    month_key,
    nan_to_null,
    nth_token,
    route_table,
    surrogate_key,
    to_exact_long,
    to_clamped_money,
    to_money,
    week_of_year,
)

__all__ = [
    "MONEY",
    "clamp_non_negative",
    "encode_flag",
    "family_items",
    "family_pieces",
    "family_tokens",
    "file_format",
    "file_month",
    "iso_weekday",
    "iso_year",
    "month_key",
    "nan_to_null",
    "nth_token",
    "route_table",
    "surrogate_key",
    "to_exact_long",
    "to_clamped_money",
    "to_money",
    "week_of_year",
]
