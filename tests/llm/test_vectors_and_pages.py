"""Vector operators against brute force, and an archive round trip."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from faregrid.llm import archive, nearest, neighbours

VECTORS = "vec_id long, embedding array<double>, score int"


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: random ones, a tight group, a loose chain, odd rows."""
    rng = np.random.default_rng(2)
    points = [*rng.normal(size=(300, 16))]
    points += [points[0] + 0.05 * rng.normal(size=16) for _ in range(60)]
    for _ in range(40):
        points.append(points[-1] + 0.25 * rng.normal(size=16))
    return [x.tolist() for x in points] + [points[5].tolist()]


def frame(spark, vectors):
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15]
    return spark.createDataFrame([(i, v, 1) for i, v in enumerate([*vectors, *odd])], VECTORS)


def test_links_and_components_equal_brute_force(spark, vectors):
    rows = {r.vec_id: r for r in neighbours.near_duplicates(frame(spark, vectors)).collect()}
    v = np.array(vectors)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    linked = v @ v.T >= 0.9
    low = np.arange(len(v))
    for _ in v:
        low = np.where(linked, low[None, :], len(v)).min(1)
    assert [rows[i].n_links for i in range(len(v))] == (linked.sum(1) - 1).tolist()
    assert [rows[i].component_id for i in range(len(v))] == low.tolist()
    assert all(rows[i].n_links == 0 and rows[i].kept for i in range(len(v), len(rows))) and len(rows) == len(v) + 5


def test_rows_that_share_an_id_each_have_links(spark, vectors):
    rows = frame(spark, vectors[:40] + [vectors[3]] * 2)
    again = rows.where("vec_id in (3, 7, 42)")  # 42 has no vector
    found = {}
    for r in neighbours.near_duplicates(rows.union(again)).where("vec_id in (3, 7, 8, 40, 41, 42)").collect():
        found.setdefault(r.vec_id, []).append((r.n_links, r.component_id, r.kept))
    assert found == {3: [(3, 3, True)] * 2, 7: [(1, 7, True)] * 2, 8: [(0, 8, True)], 40: [(3, 3, False)], 41: [(3, 3, False)], 42: [(0, 42, True)] * 2}


def test_nearest_recall_and_exact_distances(spark, vectors):
    rows = nearest.search(frame(spark, vectors), F.col("vec_id") % 20 == 0, k=10).collect()
    v, hits = np.array(vectors), 0
    queries = range(0, len(v), 20)
    for q in queries:
        others = np.delete(np.arange(len(v)), q)
        best, _ = nearest.nearest(v[q], others, v[others], 10)
        found = sorted((r for r in rows if r.query_id == q), key=lambda r: r.rank)
        hits += len({r.vec_id for r in found} & set(best.tolist()))
        assert [r.rank for r in found] == list(range(1, 11))
        assert all(r.score == pytest.approx(np.linalg.norm(v[q] - v[r.vec_id])) for r in found)
    assert hits >= 0.9 * 10 * len(queries)
    assert nearest.search(frame(spark, []), F.lit(True)).count() == 0


def test_archive_round_trip(spark, tmp_path_factory, scratch_root):
    long, short = "<p>" + "ü" * 100, "<p>tiny"
    pages = [(3, "u3", long), (1, "u\r\n1", long), (2, None, short), (5, "u5", short), (4, "u4", None), (9, "u9", "")]
    folder = os.path.join(scratch_root, "archive")
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    rows = {r.page_id: r for r in archive.read_archive(spark, folder).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert bytes(rows[page_id].payload) == payload and rows[page_id].payload_bytes == len(payload)
        assert rows[page_id].payload_digest == hashlib.sha256(payload).hexdigest()
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items() if r.record_type == "revisit"} == {3: ("revisit", 1)}
    assert [i for i, r in rows.items() if "\r\nWARC-Profile: " in r.header] == [3]
    assert spark.read.parquet(f"{folder}/payloads").count() == 3


def test_equally_near_vectors_come_by_id(spark):
    rows = spark.createDataFrame([(i, [1.0, float(i % 2)]) for i in range(40)], "vec_id long, embedding array<double>")
    found = nearest.search(rows, F.col("vec_id") == 6, k=5).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(i, 0.0) for i in (0, 2, 4, 8, 10)]
