"""Leaked test items against a search for every window in every text."""

import random
import re

import pytest
from pyspark.sql import functions as F

from faregrid.llm.decontamination import find_leaks, leaked_words, remove_leaks

DOCS = "doc_id long, text string, leaks string"


def plain_words(text):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def brute_force(text, items, window):
    doc, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        run = plain_words(item_text)
        n = min(window, len(run))
        for i in range(len(run) - n + 1 if n else 0):
            for j in range(len(doc) - n + 1):
                if doc[j : j + n] == run[i : i + n]:
                    hit.update(range(j, j + n))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


def made_up(seed):
    """Texts of few different words, so that runs overlap, repeat and nest."""
    rng = random.Random(seed)
    text = lambda n: rng.choice(" ,-\n").join(rng.choice(["a", "B", "é", "d1", "A"]) for _ in range(n))
    items = [(i, text(rng.randint(0, 12))) for i in range(12)] + [(3, text(7)), (90, None), (91, "..."), (None, text(5))]
    docs = [(i, text(rng.randint(0, 40)), "x") for i in range(60)] + [(60, None, None), (61, "", None), (5, text(30), None)]
    return docs, items


@pytest.mark.parametrize("block_words", [1_000_000, 20])
def test_leaks_equal_brute_force(spark, block_words):
    docs, items = made_up(block_words)
    found = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"), 4, block_words, out="found")
    got = found.select("doc_id", "text", "found.n_words", leaked_words("found"), "found.items").collect()
    want = [(d, t, *brute_force(t, [i for i in items if i[0] is not None], 4)) for d, t, _ in docs]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert any(r[3] for r in want) and not all(r[3] for r in want)


def test_leaked_spans_are_cut_out(spark):
    items = spark.createDataFrame([(1, "one two three four"), (2, "Lone fact")], "item_id long, text string")
    docs = [
        (1, "Start here. ONE, two - three four! Then on and on it goes.", "kept"),
        (2, "one two three four five", None),
        (3, None, None),
        (4, "a lone fact, b lone fact. c d e", None),
        (5, "nothing: one two three", None),
    ]
    kept = remove_leaks(spark.createDataFrame(docs, DOCS), items, window=4).collect()
    assert {r.doc_id: r.text for r in kept} == {
        1: "Start here. ! Then on and on it goes.", 3: None, 4: "a , b . c d e", 5: "nothing: one two three",
    }
    assert {r.leaks for r in kept} == {"kept", None}


def test_long_texts_and_items_and_empty_tables(spark):
    long = " ".join(f"w{i}" for i in range(400_000))
    docs = spark.createDataFrame([(1, long, None)], DOCS)
    items = spark.createDataFrame([(7, " ".join(f"w{i}" for i in range(170_000, 195_000)))], "item_id long, text string")
    row = find_leaks(docs, items, 10).select("leaks.n_words", leaked_words(), "leaks.items").first()
    assert tuple(row) == (400_000, 25_000, ["7"])
    none = find_leaks(docs, items.limit(0)).select("leaks.n_words", leaked_words(), "leaks.items").first()
    assert tuple(none) == (400_000, 0, [])
    assert find_leaks(docs.where(F.lit(False)), items).count() == 0
