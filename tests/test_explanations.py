"""Explanations of breaks; all amounts are made up for the test."""

import random
from decimal import Decimal

import pandas as pd

from fundrecon.operators.explanations import _search, explain_breaks


def test_a_position_shared_by_several_tasks_is_explained_as_by_one(spark, monkeypatch):
    rng = random.Random(8)
    keys = "break_type string, owner_id long, entity_id long, "
    breaks = spark.createDataFrame([("b", 1, n, Decimal(n * 7 - 61)) for n in range(20)], keys + "difference decimal(18,2)")
    items = [("b", 1, n, None, i, Decimal(rng.randrange(-9, 25))) for n in range(1, 20) for i in range(12)]
    items = spark.createDataFrame(items, keys + "sheet int, id long, worth decimal(18,2)")
    whole = sorted(map(str, explain_breaks(breaks, items).collect()))
    monkeypatch.setattr("fundrecon.operators.explanations.PAIRS_IN_TASK", 20)
    assert sorted(map(str, explain_breaks(breaks, items).collect())) == whole and any("missing" in row for row in whole)


def test_one_call_searches_many_positions():
    """Position n lacks its second item, and item 3 is worth the break of no position."""
    rows = [("b", 1, n, 0, 1, -n, None, i, worth) for n in range(5, 9) for i, worth in ((1, 100), (2, n), (3, 50))]
    items = pd.DataFrame(rows, columns=["break_type", "owner_id", "entity_id", "part", "parts", "total", "sheet", "id", "cents"])
    found = _search()(items.sample(frac=1, random_state=1))
    assert found.values.tolist() == [["b", 1, n, 1, 0, 1, [{"sheet": None, "id": 2}]] for n in range(5, 9)]
