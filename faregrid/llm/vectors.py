"""Shared steps for tables of vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column | str) -> Column:
    """Whether a vector is not NULL, not zero and holds finite numbers only."""
    v = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))  # NaN is above infinity
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def usable_vectors(df: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` in double precision of the usable rows."""
    return df.where(F.col("vec_id").isNotNull() & usable(vector)).select("vec_id", F.col(vector).cast("array<double>").alias("vector"))


def matrix(vectors) -> np.ndarray:
    """Rows of a pandas column as a matrix; vectors must be equally long."""
    return np.stack(list(vectors)).astype(np.float64, copy=False)


def unit(m: np.ndarray) -> np.ndarray:
    m = m / np.abs(m).max(1, keepdims=True)  # squares of tiny or huge numbers stay in range
    return m / np.sqrt((m * m).sum(1, keepdims=True))
