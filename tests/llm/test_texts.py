"""Text operators on small made-up rows, odd ones included."""

import os
import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from faregrid.llm import jaccard, language, likelihood, mixing, packing, quality, toxicity

DOCS = "doc_id long, text string, lang string, source string, score double"


def made_up_docs(spark, n=240):
    """Invented sentences with junk (every 4th) and insults (every 5th)."""
    rng = random.Random(1)
    words = {"en": ["the", "garden", "was", "bright", "and", "quiet", "today"], "de": ["der", "garten", "war", "heute", "ruhig", "und", "schön"]}
    rows = [(1000, None, None, None, 0.5), (1001, "", "en", "a", None), (1002, " \n\t ", None, "a", 1.0), (1003, "12 34 !!", "de", None, 1.0)]
    for i in range(n):
        lang = "de" if i % 3 == 0 else "en"
        said = [rng.choice(words[lang]) + str(rng.choice(["", "", ","])) for _ in range(rng.randint(20, 60))]
        if i % 4 == 0:
            said = [w.upper() + "!!" for w in said]
        if i % 5 == 0:
            said[rng.randrange(len(said))] = rng.choice(["blockhead", "nitwit"])
        rows.append((i, " ".join(said), lang, f"s{i % 3}", 0.0))
    return spark.createDataFrame(rows, DOCS)


def labels_of(docs):
    known = F.col("doc_id") < 1000
    return docs.where(known).select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"), (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))


def test_quality_separates_junk_on_unseen_texts(spark):
    docs = made_up_docs(spark)
    seen = F.col("doc_id") % 7 != 0
    model = quality.fit_quality(docs, labels_of(docs).where(seen))
    rows = docs.where(~seen & (F.col("doc_id") < 1000)).select("doc_id", model.score("text").alias("p")).collect()
    assert rows and all((r.p >= 0.3) == (r.doc_id % 4 != 0) for r in rows)
    odd = docs.where("doc_id >= 1000").select(model.score("text").alias("p")).collect()
    assert len(odd) == 4 and all(0 <= r.p <= 1 for r in odd)


def test_quality_learns_from_every_labelled_text(spark):
    """Made-up texts; the word of each junk text occurs in three texts only, which one part of the
    rows cannot show."""
    k = (F.col("id") / 3).cast("long")
    docs = spark.range(12_600).select(F.col("id").alias("doc_id"), F.concat(F.lit("garden word"), k.cast("string")).alias("text"))
    labels = docs.select("doc_id", ((F.col("doc_id") / 3).cast("long") % 2).cast("int").alias("quality"))
    model = quality.fit_quality(docs, labels)
    grams = [quality._words[f"word{i}"][0] for i in range(4200)]
    assert np.count_nonzero(model.scale[grams]) >= 4150  # words of both classes may share a hash
    parted = quality.fit_quality(made_up_docs(spark), labels_of(made_up_docs(spark)), part_rows=80)
    rows = made_up_docs(spark).where("doc_id < 1000").select("doc_id", parted.score("text").alias("p")).collect()
    assert all((r.p >= 0.3) == (r.doc_id % 4 != 0) for r in rows)


def test_models_without_labels_score_every_text(spark):
    docs = made_up_docs(spark, 5)
    none = labels_of(docs).limit(0)
    for model in (quality.fit_quality(docs, none), toxicity.fit_toxicity(docs, none)):
        assert all(0 <= r.p <= 1 for r in docs.select(model.score("text").alias("p")).collect())


def test_toxicity_sees_through_disguises(spark):
    docs = made_up_docs(spark)
    model = toxicity.fit_toxicity(docs, labels_of(docs))
    said = ["the n1tw!t was quiet", "the b l o c k h e a d was quiet", "nitwiiiit today", "the garden was bright", "", None]
    scores = [r.p for r in spark.createDataFrame([(s,) for s in said], "text string").select(model.score("text").alias("p")).collect()]
    assert [s >= 0.3 for s in scores] == [True, True, True, False, False, False]


def test_toxicity_learns_from_every_labelled_text(spark):
    """Made-up texts, every 25th with an insult."""
    insult = F.when(F.col("id") % 25 == 0, " nitwit").otherwise("")
    docs = spark.range(12_500).select(F.col("id").alias("doc_id"), F.concat(F.lit("garden "), "id", insult).alias("text"))
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 25 == 0).cast("int").alias("toxic")))
    assert model.lexicon == {toxicity._entry("nitwit", 7): 500.5 / 501}
    assert model.otherwise == 0.5 / 12_005


def test_long_and_doubled_insults_are_found(spark):
    """The insults are made up for the test; the doubled letter occurs in no labelled text."""
    docs = made_up_docs(spark).withColumn("text", F.regexp_replace("text", "blockhead", "thunderingblockheadedness"))
    model = toxicity.fit_toxicity(docs, labels_of(docs))
    spaced = " ".join("thunderingblockheadedness")
    reader = toxicity.WordReader(model.characters)
    assert toxicity._entry("thunderingblockheadedness", 7) in reader.text_entries(f"the {spaced} was quiet")
    scores = spark.createDataFrame([("the nittwit was quiet",), ("the niitwit was quiet",), ("the garrden was bright",)], "text string").select(model.score("text").alias("p")).collect()
    assert [r.p >= 0.3 for r in scores] == [True, True, False]


def test_plain_letters_around_a_disguise_are_taken_over():
    model, asked = toxicity.CharacterModel(), []
    model.cost = lambda two, letter: asked.append(letter) or 1.0
    assert toxicity.restore("thundering0us", model) == "thunderingous"
    assert len(asked) < 10  # the ten letters before the digit need no model


def test_shapes_of_long_words_differ_after_their_beginning():
    alike = "a-1-b-2-c-3"
    assert quality._words[alike + "-d"][1] != quality._words[alike + "-4"][1]


def test_language_of_unseen_and_odd_texts(spark):
    docs = made_up_docs(spark)
    model = language.fit_languages(docs.where("doc_id % 7 != 0"))
    rows = docs.where("doc_id % 7 = 0 or doc_id >= 1000").select("doc_id", "lang", model.detect("text").alias("d")).collect()
    for r in rows:
        assert r.d.lang == ("und" if r.doc_id >= 1000 else r.lang)


def test_links_equal_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(5, 300))]
        for _ in range(rng.randint(1, 6)):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = "changed"
    texts += ["short text", "Short  text", "", None, " "]
    docs = spark.createDataFrame([(i * 3, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_links int")
    sets = {i * 3: set(jaccard.shingles(t).tolist()) for i, t in enumerate(texts)}
    want = {a: sum(a != b and bool(s) and len(s & t) >= 0.8 * len(s | t) for b, t in sets.items()) for a, s in sets.items()}
    for block_docs in (1024, 4):  # the second cuts groups into several blocks
        got = jaccard.jaccard_links(docs, block_docs=block_docs).collect()
        assert {r.doc_id: r.n_links for r in got} == want
        assert all(r.kept == (r.group_id == r.doc_id) for r in got)
    assert jaccard.jaccard_links(docs.limit(0)).count() == 0


def test_near_copies_are_found_among_longer_texts_that_quote_them(spark):
    """Every band that the two copies share has a longer text, unlike both, as
    its smallest member.  All words are made up."""
    rng = random.Random(5)

    def invented(n):
        return [f"v{rng.randrange(10**6)}" for _ in range(n)]

    def bands(words):
        return jaccard.signature(jaccard.shingles(" ".join(words))).reshape(jaccard.BANDS, jaccard.ROWS)

    notice = invented(100)
    copy = [*notice[:-9], *invented(9)]
    quoting = []
    for band in np.flatnonzero((bands(notice) == bands(copy)).all(1)):
        longer = notice
        while len(longer) < 400:
            more = longer + invented(1)
            if (bands(more)[band] == bands(notice)[band]).all():
                longer = more
        quoting.append(longer)
    assert quoting
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([*quoting, notice, copy])], "doc_id long, text string")
    n = len(quoting)
    for block_docs in (1024, 2):
        rows = {r.doc_id: r for r in jaccard.jaccard_links(docs, block_docs=block_docs).collect()}
        assert [rows[i].n_links for i in range(n + 2)] == [0] * n + [1, 1]
        assert rows[n + 1].group_id == n and not rows[n + 1].kept


def test_mix_meets_targets_within_limits(spark):
    docs = made_up_docs(spark)
    rows = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 3 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 16
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mixed_documents_keep_columns_of_any_name(spark):
    docs = made_up_docs(spark)
    taken = {r.doc_id: r["taken"] / r["size"] for r in mixing.mix_sources(docs).where("size > 0").collect()}
    clashing = docs
    for name in ("source_key", "_key", "_cuts", "_copies", "_copy", "_doc", "shard", "size", "a.b"):
        clashing = clashing.withColumn(name, F.col("doc_id"))
    for entries in (1000, 0):  # the second joins by source
        mixed = mixing.mixed_documents(clashing, copy="copy", broadcast_entries=entries)
        assert mixed.columns == [*clashing.columns, "copy"]
        copies: dict = {}
        for r in mixed.collect():
            assert r["_cuts"] == r["a.b"] == r.doc_id
            copies.setdefault(r.doc_id, []).append(r["copy"])
        assert all(sorted(c) == list(range(1, len(c) + 1)) for c in copies.values())
        assert all(abs(len(copies.get(i, [])) - t) < 1 for i, t in taken.items())


def test_rows_that_share_an_id_are_documents_of_their_own(spark):
    """The word lists are made up for the test."""
    one, two = (" ".join(f"{w}{i}" for i in range(40)) for w in "ab")
    rows = [(1, one), (1, one), (1, two), (2, two), (3, "alone here"), (3, None), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    links = sorted((r.doc_id, r.n_links, r.group_id) for r in jaccard.jaccard_links(docs).collect())
    assert links == [(1, 1, 1), (1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 0, 3), (3, 0, 3)]
    left = sorted(jaccard.without_near_copies(docs).collect(), key=str)
    assert left == sorted([(1, one), (1, two), (3, "alone here"), (3, None), (None, one)], key=lambda r: str(spark.createDataFrame([r], docs.schema).first()))
    scored = likelihood.score_documents(docs.where("doc_id < 3"), F.lit(True), frequent=4, modelled=2).collect()
    assert len(scored) == 4 and all(r.n_known == r.n_tokens == 41 for r in scored)


def test_plan_fills_gaps_exactly_and_uses_every_piece():
    counts = {7: 3, 3: 2, 2: 1, 1: 5, 10: 2, 6: 1}
    plan = packing.plan_packing(counts, 10)
    used = dict.fromkeys(counts, 0)
    for lengths, times in plan:
        assert sum(lengths) <= 10
        for length in lengths:
            used[length] += times
    assert used == counts
    assert sum(times for _, times in plan) == -(-sum(k * n for k, n in counts.items()) // 10)


def test_packed_ids_come_back_whole(spark):
    from tokenizers import Tokenizer

    docs = spark.createDataFrame([(1, "a b  c \n d " * 90), (2, None), (3, ""), (4, "Grüße, world's end\n"), (5, "x" * 500)], "doc_id long, text string")
    ends = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>c", "d  <|endoftext|>  e<|endoftext|>", " <|endoftext|", "f <|endoftext|>\n"]
    docs = docs.union(spark.createDataFrame(list(enumerate(ends, 6)), docs.schema))
    pieces = packing.token_pieces(docs, capacity=64).cache()
    packed = packing.pack(pieces, 64)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in docs.collect():
        own = sorted(pieces.where(F.col("doc_id") == r.doc_id).collect(), key=lambda p: p.piece)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), np.uint32).tolist()
        assert ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
        assert all(p.length == 64 for p in own[1:])
    joined = packing.sequences(pieces, packed).collect()
    assert sum(len(r.ids) for r in joined) == 4 * sum(r.length for r in packed.collect())
    assert packing.pack(pieces.limit(0), 64).count() == 0


def test_likelihood_by_hand(spark):
    docs = made_up_docs(spark)
    training = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    rows = {r.doc_id: r for r in likelihood.score_documents(docs, training, frequent=12, modelled=6, share=1.0).collect()}
    texts = {r.doc_id: likelihood.tokens(r.text) for r in docs.collect()}
    counts: dict = {}
    for i, words in texts.items():
        if crc32(str(i).encode()) % 7 != 2:
            for w in words:
                counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, words in texts.items():
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in words)
        assert rows[i].base_score == pytest.approx(base) and rows[i].n_known == sum(w in counts for w in words)
    assert sum(r.score for r in rows.values()) > sum(r.base_score for r in rows.values())
