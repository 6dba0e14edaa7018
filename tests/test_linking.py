"""Linked items against a plain walk over their groups."""

import random

from paysentinel.operators.linking import smallest_linked


def test_items_find_their_smallest_link(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(150), f"g{rng.randrange(110)}") for _ in range(200)]
    rows += [(1000 + k, f"chain{k // 2 if step else (k + 1) // 2}-{step}") for k in range(40) for step in (0, 1)]
    smallest = {item: item for item, _ in rows}
    changed = True
    while changed:
        lowest = {}
        for item, group in rows:
            lowest[group] = min(smallest[item], lowest.get(group, item))
        new = {item: min(lowest[g] for i, g in rows if i == item) for item in smallest}
        changed, smallest = new != smallest, new
    found = smallest_linked(spark.createDataFrame(rows, "item long, name string"), "item", "name").collect()
    assert {r["item"]: r["smallest"] for r in found} == smallest and len(found) == len(smallest)
    assert smallest[1039] == 1000


def test_no_items_give_no_rows(spark):
    assert smallest_linked(spark.createDataFrame([], "item long, name string"), "item", "name").count() == 0
