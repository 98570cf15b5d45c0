"""Each operator applied, with the parameters meant for production, to a folder
of tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import faregrid
from faregrid.llm import archive, codebooks, decontamination, jaccard, language, likelihood, mixing, nearest, neighbours, packing, quality, toxicity
from faregrid.llm.labelled import crc_fold
from faregrid.sources.tables import Warehouse, read_source


def reach_workers(spark: SparkSession) -> None:
    """Let the session's Python workers import this library from where it lies."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(faregrid.__file__)))
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [known, root]))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    reach_workers(spark)
    return read_source(spark, folder, name)


def _judged(docs: DataFrame, held_out, score) -> DataFrame:
    """Scores with a verdict at 0.3."""
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality per document, learned on four of five folds."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = crc_fold("doc_id", 5) == 0
    model = quality.fit_quality(docs.where(~held_out), labels.where(~held_out))
    return _judged(docs, held_out, model.score("text"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of toxicity per document, learned on three of four folds."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = crc_fold("doc_id", 4) == 2
    model = toxicity.fit_toxicity(docs.where(~held_out), labels.where(~held_out))
    return _judged(docs, held_out, model.score("text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language per document, learned on three of four folds."""
    docs = table(spark, folder, "documents")
    held_out = crc_fold("doc_id", 4) == 2
    found = language.fit_languages(docs.where(~held_out)).detect("text")
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    pieces = packing.token_pieces(table(spark, folder, "documents"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that go into the mix of sources weighing 1, 2, 3."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, each distinct payload once, and list the records read back."""
    path = Warehouse(spark).path(f"page_archive_{uuid.uuid4().hex}")
    archive.write_archive(table(spark, folder, "pages"), path)
    return archive.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest.search(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all vectors at cosine 0.9."""
    return neighbours.near_duplicates(table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of documents that share 80% of their five-word n-grams."""
    return jaccard.jaccard_links(table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of each document, learned on six of seven folds."""
    docs = table(spark, folder, "documents")
    held_out = crc_fold("doc_id", 7) == 2
    scores = likelihood.score_documents(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in ten-word runs of benchmark items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, table(spark, folder, "benchmark"))
    hit = decontamination.leaked_words()
    items = F.sha2(F.array_join("leaks.items", ","), 256)
    return found.select("doc_id", "leaks.n_words", hit.alias("n_hit"), F.size("leaks.items").cast("long").alias("n_items"), items.alias("items_sha256"), (hit > 0).alias("contaminated"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-byte code of every vector, with its error and the total error of its label."""
    found = codebooks.compress(table(spark, folder, "embeddings"))
    codes = found.codes.select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error")
    totals = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, found.codebooks.ravel().tolist())).encode()).hexdigest()
    joined = codes.join(totals, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
