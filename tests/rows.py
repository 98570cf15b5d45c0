"""Comparing result rows as multisets, with a tolerance for doubles."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, digits)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    return v


def as_multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(actual, expected, digits: int = 6, label: str = ""):
    a, e = as_multiset(actual, digits), as_multiset(expected, digits)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"{label}: {sum(a.values())} rows vs {sum(e.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )
