"""Both allocators on hand-traced cases, plus properties of the cascade."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from faregrid.operators.prefix import running_total

DEMAND = "loc_id long, item_family string, target long"
SUPPLY = "item_number string, supply_qty long"

SHOP_DEMAND = [(7, "bolt/nut", 6), (7, "tape", 3), (8, "bolt/nut", 5), (9, "wire/bolt/nut", 12)]
SHOP_SUPPLY = [("bolt", 2), ("nut", 8), ("tape", 1), ("wire", 9)]

EDGE_DEMAND = [
    (1, "H/I/J/K/L/M", 2), (1, "P/Q/R", 6), (1, "S/T/U", 5), (1, "V//W", 3), (1, "X/ Y", 2),
    (2, "P/Q/R", 5), (3, "P/Q/R", 4), (4, "Z", 0), (4, "Z/W", 2), (5, "Z/N/N", 3),
]
EDGE_SUPPLY = [(x, 0) for x in "HIJKL"] + [
    ("M", 9), ("N", 4), ("P", 1), ("Q", 8), ("R", 4), ("S", 0), ("U", 2), ("V", 9), ("W", 1),
    ("X", 0), ("Y", 5), ("Z", 7),
]  # item T has no supply row


def frames(spark, demand, supply):
    return spark.createDataFrame(demand, DEMAND), spark.createDataFrame(supply, SUPPLY)


def test_running_total_matches_a_plain_window_with_a_hot_key(spark):
    rng = random.Random(3)
    rows = [("hot" if rng.random() < 0.6 else f"k{rng.randint(0, 5)}", rng.randint(0, 40), rng.randint(1, 9)) for _ in range(2000)]
    rows += rows[:50]  # ties share one running total
    df = spark.createDataFrame(rows, "k string, o long, v long")
    got = running_total(df, "k", ["o"], "v", "run", chunks=7)
    want = df.withColumn("run", F.sum("v").over(Window.partitionBy("k").orderBy("o")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_exact_median_matches_sorting_with_a_hot_key(spark):
    from statistics import median

    from faregrid.operators.prefix import exact_median

    rng = random.Random(5)
    rows = [("hot" if rng.random() < 0.5 else f"k{rng.randint(0, 6)}", float(rng.randint(0, 30)) if rng.random() > 0.05 else None) for _ in range(1500)]
    rows += [("single", 2.5), ("pair", 1.0), ("pair", 4.0), (None, 3.0), (None, 3.0), (None, 9.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.median for r in exact_median(df, "k", "v", chunks=5).collect()}
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert got == {k: float(median(vs)) for k, vs in groups.items()}


def test_a_hot_key_is_split_over_several_chunks(spark):
    rows = [("hot", i, 1) for i in range(6000)] + [(f"k{i % 50}", i, 1) for i in range(4000)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    out = running_total(df, "k", ["o"], "v", "run", chunks=8, chunk_col="chunk")
    hot = out.where("k = 'hot'")
    assert hot.select("chunk").distinct().count() >= 4
    assert hot.agg(F.max("run")).first()[0] == 6000
