"""Telling rows apart whose ids do not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.sources.tables import checkpoint_dir


def ids_repeat(rows: DataFrame, id_column: str) -> bool:
    """Whether several rows share an id; rows without one do not count."""
    return not rows.where(F.col(id_column).isNotNull()).groupBy(id_column).count().where("count > 1").isEmpty()


def numbered(rows: DataFrame, id_column: str, number: str) -> DataFrame:
    """The rows that have an id, with the column ``number``: unique, in the order of the
    ids, and stored, so that every later step sees the same numbers."""
    checkpoint_dir(rows.sparkSession)
    known = rows.where(F.col(id_column).isNotNull())
    return known.repartitionByRange(id_column).sortWithinPartitions(id_column).withColumn(number, F.monotonically_increasing_id()).checkpoint()
