"""Groups of substitutable items against a plain merging of sets."""

from __future__ import annotations

import random

import pytest

from faregrid.operators.substitutes import substitute_item_groups


def merged(demand, supply):
    group = {}
    lists = [([i for i in (p.strip(" ") for p in family.split("/")) if i], target) for family, target in demand if family is not None]
    for items, _ in lists:
        together = set(items).union(*(group.get(i, ()) for i in items))
        for i in together:
            group[i] = together
    stock = {}
    for item, qty in supply:
        stock[item] = stock.get(item, 0) + max(qty or 0, 0)
    wanted = {}
    for items, target in lists:
        if items and target and target > 0:
            low = min(group[items[0]])
            wanted[low] = wanted.get(low, 0) + target
    rows = set()
    for item, together in group.items():
        low, held = min(together), sum(stock.get(i, 0) for i in together)
        rows.add((item, low, len(together), wanted.get(low, 0), held, max(0, wanted.get(low, 0) - held)))
    return rows


def check(demand, supply):
    got = [tuple(r) for r in substitute_item_groups(demand, supply).collect()]
    expected = merged(
        [tuple(r) for r in demand.select("item_family", "target").collect()],
        [tuple(r) for r in supply.select("item_number", "supply_qty").collect()],
    )
    assert len(got) == len(expected) and set(got) == expected


def test_random_families_with_long_chains(spark):
    rng = random.Random(5)
    chain = [(f"C{i}/ C{i + 1} ", 1) for i in range(40)]
    loose = [("/".join(rng.choice(["", " ", f"L{rng.randrange(60)}"]) for _ in range(4)), rng.choice([None, -5, 0, 7])) for _ in range(60)]
    demand = [*chain, *loose, *loose[:9], (None, 4), ("", 4), ("alone", None)]
    supply = [*[(f"C{i}", i - 3) for i in range(0, 41, 2)], *[(f"L{i}", None if i % 7 == 0 else i) for i in range(50)], ("unnamed", 3)]
    check(spark.createDataFrame(demand, "item_family string, target long"), spark.createDataFrame(supply, "item_number string, supply_qty long"))


def test_no_demand(spark):
    demand, supply = spark.createDataFrame([], "item_family string, target long"), spark.createDataFrame([], "item_number string, supply_qty long")
    assert substitute_item_groups(demand, supply).isEmpty()
