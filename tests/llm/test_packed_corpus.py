"""The corpus pipeline ends in training sequences that hold every taken copy."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from faregrid.llm import packing


def test_sequences_hold_each_copy_of_a_document_once(spark):
    # Made-up texts.  The second source is small and weighs more, so its documents are repeated.
    rows = [(i, f"plain words number {i} " * 40, "a") for i in range(30)] + [(100 + i, f"rare words number {i} " * (40 + 900 * i), "b") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix(spark, docs, "").cache()
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] > 1

    packed = corpus_pipeline.pack(spark, mixed, "").cache()
    ids = Counter()
    for r in packing.sequences(packed).collect():
        assert len(r.ids) <= 4 * 2048
        ids.update(np.frombuffer(bytes(r.ids), "<u4").tolist())
    want = Counter()
    for r in packing.token_pieces(mixed).collect():
        want.update(np.frombuffer(bytes(r.ids), "<u4").tolist())
    assert ids == want and ids[0] == mixed.count()
    assert packed.select("doc_id", "copy", "piece").distinct().count() == packed.count()
