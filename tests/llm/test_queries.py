"""The queries on a small folder of made-up tables: columns, folds, odd texts, no rows."""

import random
import tempfile
from zlib import crc32

import pytest

from faregrid.llm import queries

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id string, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
COLUMNS = {
    "quality_scores": ["doc_id", "held_out", "score", "predicted"],
    "toxicity_scores": ["doc_id", "held_out", "score", "predicted"],
    "document_languages": ["doc_id", "held_out", "lang_pred", "score"],
    "document_likelihoods": ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
    "mixed_sources": ["doc_id", "size", "source_size", "target", "taken"],
    "near_duplicate_documents": ["doc_id", "class_id", "n_links", "group_id", "kept"],
    "leaked_documents": ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"],
}
FOLDS = {"quality_scores": (5, 0), "toxicity_scores": (4, 2), "document_languages": (4, 2), "document_likelihoods": (7, 2)}


def made_up_tables():
    rng = random.Random(4)
    words = "the quiet garden was bright and green today while birds sang over old stone walls".split()
    texts = [" ".join(rng.choices(words, k=30)) + (" nitwit" if i % 5 == 0 else "") for i in range(60)]
    texts += [None, "", " \t", "long words " * 60_000, "x" * 300_000, texts[7]]
    return {
        "documents": [(i, t, "en" if i % 9 else None, f"s{i % 3}" if i % 7 else None) for i, t in enumerate(texts)],
        "labels": [(i, int(i % 4 != 0), int(i % 5 == 0)) for i in range(60)],
        "pages": [(1, None, None), (2, "u", "p" * 200), (3, "u", "p" * 200)],
        "benchmark": [("b", texts[7]), ("a", " ".join(texts[7].split()[2:14])), ("c", None), ("d", "")],
        "embeddings": [(i, [rng.gauss(0, 1) for _ in range(16)], i % 3) for i in range(120)] + [(200, None, None)],
    }


def stored(spark, scratch_root, tables):
    folder = tempfile.mkdtemp(prefix="made-up-", dir=scratch_root)
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark, scratch_root):
    return stored(spark, scratch_root, made_up_tables())


@pytest.fixture(scope="module")
def empty(spark, scratch_root):
    return stored(spark, scratch_root, {})


@pytest.mark.parametrize("name", COLUMNS)
def test_every_document_has_one_row(spark, folder, name):
    found = getattr(queries, name)(spark, folder)
    assert found.columns == COLUMNS[name]
    rows = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(rows) == 66
    if name in FOLDS:
        n, fold = FOLDS[name]
        assert all(r.held_out == (crc32(str(i).encode()) % n == fold) for i, r in rows.items())
    if "predicted" in found.columns:
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows.values())
    if name == "document_languages":
        assert [rows[i].lang_pred for i in range(60, 64)] == ["und", "und", "und", "en"]
    if name == "near_duplicate_documents":
        assert {i for i, r in rows.items() if r.n_links} == {7, 65} and not rows[65].kept
    if name == "leaked_documents":
        assert {i: (r.n_hit, r.n_items) for i, r in rows.items() if r.contaminated} == {7: (30, 2), 65: (30, 2)}
    if name == "document_likelihoods":
        assert [rows[i].n_tokens for i in range(60, 65)] == [1, 1, 1, 120_001, 2]


@pytest.mark.parametrize("name", [*COLUMNS, "packed_pieces", "archived_pages", "nearest_vectors", "near_duplicate_vectors", "vector_codes"])
def test_empty_tables_give_no_rows(spark, empty, name):
    assert getattr(queries, name)(spark, empty).count() == 0


def test_pieces_vectors_and_pages(spark, folder):
    pieces = queries.packed_pieces(spark, folder).collect()
    assert {r.doc_id for r in pieces} == set(range(66)) and all(0 < r.length <= 2048 for r in pieces)
    assert {(r.page_id, r.record_type, r.refers_to) for r in queries.archived_pages(spark, folder).collect()} == {
        (1, "response", None), (2, "response", None), (3, "revisit", 2),
    }
    near = queries.nearest_vectors(spark, folder).collect()
    assert sorted((r.query_id, r.rank) for r in near) == [(q, k) for q in (0, 100) for k in range(1, 11)]
    assert queries.near_duplicate_vectors(spark, folder).count() == 121
    assert {len(r.code) for r in queries.vector_codes(spark, folder).collect()} == {16}
