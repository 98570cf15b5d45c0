"""From raw documents to packed training sequences.

``STAGES`` lists the steps.  Each takes the documents that the step before it
kept and, but for the last, returns documents with the same columns; mixing adds
``copy``, the number of a repeated document's copy.  The last one returns the
pieces of the training sequences with their token ids, which
``packing.sequences`` puts together.  ``run`` applies the steps to a folder of
tables and stores what each one keeps.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm import jaccard, mixing, packing, quality, toxicity
from faregrid.llm.queries import table
from faregrid.sources.tables import Warehouse


#: Rows that travel between Spark and Python at a time, unless the session says otherwise.
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _lean(spark: SparkSession) -> None:
    """Keep executors small: every stage hands whole texts to Python workers, which several
    stages share, so batches are short and workers return memory that they no longer use."""
    if spark.conf.get(_BATCH_SETTING) == "10000":  # Spark's own default
        spark.conf.set(_BATCH_SETTING, BATCH_ROWS)
    spark.sparkContext.environment.update(ARROW_DEFAULT_MEMORY_POOL="system", MALLOC_ARENA_MAX="1")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for junk."""
    _lean(spark)
    model = quality.fit_quality(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return docs.where(model.score("text") >= 0.3)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxic content, disguised or not."""
    _lean(spark)
    model = toxicity.fit_toxicity(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return docs.where(model.score("text") < 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    _lean(spark)
    return jaccard.without_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some repeatedly, until sources have their target shares."""
    _lean(spark)
    return mixing.mixed_documents(docs, copy="copy")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place their pieces, token ids included, in sequences."""
    _lean(spark)
    return packing.pack(packing.token_pieces(docs, copy="copy").withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pieces with their token ids and places, after storing the documents kept by each stage as
    Parquet under the warehouse."""
    folder = Warehouse(spark).path(f"corpus_{uuid.uuid4().hex}")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
