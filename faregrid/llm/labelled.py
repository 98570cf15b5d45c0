"""Labelled documents to train on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def crc_fold(doc_id: Column | str, folds: int) -> Column:
    """Fold number of a document: CRC-32 of its id's text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """All labelled texts as ``(id, text, y)``.

    Rows without an id or a label are not used; a NULL text counts as empty.  Labels
    grow with the texts, so both are sorted and neither is broadcast.
    """
    known = labels.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("y"))
    known = known.where(F.col("id").isNotNull() & F.col("y").isin(0, 1))
    texts = docs.select(F.col("doc_id").alias("_doc"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(known.hint("merge"), F.col("_doc") == F.col("id")).select("id", "text", "y")
