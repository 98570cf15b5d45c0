"""Vector codes against rounds that compare everything, in Python's whole numbers."""

import math
import random

import pytest
from pyspark.sql import functions as F

from faregrid.llm import codebooks

VECTORS = "vec_id long, embedding array<float>, label int, code string"


def made_up(seed, n=400, size=16):
    """Coarse components, so that many parts and distances tie; some odd rows."""
    rng = random.Random(seed)
    rows = [(i, [rng.randint(-6, 6) / 8 for _ in range(size)], rng.choice([0, 1, None]), "x") for i in range(n)]
    rows += [rows[3], rows[4], (3, rows[-1][1], 1, None)]
    rows += [(-1, None, 1, "x"), (-2, [float("nan")] * size, 1, "x"), (-3, [None] * size, 1, "x"), (-4, [float("inf")] + [0.0] * (size - 1), 1, "x")]
    return rows


def plain_rounds(rows, parts, entries, rounds):
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: (r[0], r[1]))
    width = len(kept[0][1]) // parts
    cut = [[tuple(math.floor(4096 * x) for x in r[1][p * width : (p + 1) * width]) for p in range(parts)] for r in kept]
    books = [[list(c[p]) for c in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for c in cut:
                members.setdefault(nearest(c[p], books[p])[1], []).append(c[p])
            for i, m in members.items():
                books[p][i] = [sum(x) // len(m) for x in zip(*m)]
    found = [[nearest(c[p], books[p]) for p in range(parts)] for c in cut]
    return books, sorted((r[0], r[2], bytes(i for _, i in f), sum(d for d, _ in f)) for r, f in zip(map(lambda r: (r[0], r[1], str(r[2])), kept), found))


@pytest.mark.parametrize("seed, n", [(1, 400), (2, 5)])
def test_codes_equal_full_comparison(spark, seed, n):
    rows = made_up(seed, n)
    books, want = plain_rounds(rows, 4, 16, 6)
    found = codebooks.compress(spark.createDataFrame(rows, VECTORS).repartition(3), parts=4)
    got = found.codes.select("row.vec_id", "row.label", "row.code", "code", "error").collect()
    assert found.codebooks.tolist() == books
    assert sorted((r.vec_id, str(r.label), bytes(r[3]), r.error) for r in got) == want


def test_tables_without_vectors_and_with_unequal_ones(spark):
    rows = spark.createDataFrame(made_up(1, 10), VECTORS)
    assert codebooks.compress(rows.where("embedding is null")).codes.count() == 0
    with pytest.raises(ValueError, match="divide"):
        codebooks.compress(rows, parts=5)
    with pytest.raises(Exception, match="different lengths"):
        codebooks.compress(rows.withColumn("embedding", F.when(F.col("vec_id") == 5, F.array(F.lit(1.0))).otherwise(F.col("embedding"))), entries=2)


def test_a_code_stands_for_a_near_vector(spark):
    rows = made_up(3)
    found = codebooks.compress(spark.createDataFrame(rows, VECTORS), parts=4)
    row = found.codes.where("row.vec_id = 7").first()
    gap = codebooks.whole_numbers(codebooks.approximate(row.code, found.codebooks) - rows[7][1], 4096)
    assert (gap.astype(int) ** 2).sum() == row.error
