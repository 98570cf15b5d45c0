"""The language model learns from every training text."""

from pyspark.sql import functions as F

from faregrid.llm import likelihood


def test_a_text_that_fills_the_corpus_is_learned(spark):
    text = "every evening two grey herons wait beside our old mill until some small fish comes near"  # made up
    docs = spark.createDataFrame([(i, text) for i in range(1500)], "doc_id long, text string")
    row = likelihood.score_documents(docs, F.lit(True)).first()
    assert row.score > row.base_score / 2


def test_words_are_found_by_place():
    vocabulary = likelihood.Vocabulary([(b"tea", 3), (b"", 2), (b"cup", 1)], total=7, distinct=4, modelled=1)
    assert vocabulary.find([b"cup", b"spoon", b"tea"]).tolist() == [2, -1, 0]
    rare, unknown, frequent = vocabulary.numbers([b"cup", b"spoon", b"tea"])
    assert rare == unknown == vocabulary.other != frequent
