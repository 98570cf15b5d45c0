"""Replacing rows of a table by key."""

from __future__ import annotations

from pyspark.sql import DataFrame


def delete_insert(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``target`` whose key is not in ``batch`` (every copy of a
    matching key goes), followed by every ``batch`` row.

    The batch's distinct keys are anti-joined (NULL keys match nothing), so
    running it twice with the same batch gives the same rows.
    """
    batch_keys = batch.select(*keys).dropna().distinct()
    return target.join(batch_keys, keys, "left_anti").select(*target.columns).unionByName(
        batch.select(*target.columns)
    )
