"""Misspelt names against a comparison of all pairs; all names are made up for the tests."""

import random
import re

from fundrecon.operators.names import misspelt_names


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def series(kind, name):
    return [w for w in name.split(" ") if re.fullmatch(r"[^\W\d_]|\d+|[ivx]+", w)] if kind == "fund" else None


def test_all_pairs_within_two_edits_are_found(spark):
    rng = random.Random(4)
    names = {"a", "b", "ab", "ba", "xyz", "o neil", "oneil", "é🙂e", "é🙂🙂", "north fund ii", "north fund iii", "nort fund ii", "nrth fnd ii", "class a", "class b", "clas a"}
    for _ in range(60):
        name = "".join(rng.choice("abc d") for _ in range(rng.randrange(3, 12)))
        names |= {" ".join(x.split()) for x in (name, name[:2] + name[3:], name + rng.choice("abi1"), name[::-1])} - {""}
    long = "long name of a fund " * 12
    names |= {long + "end", "x" + long + "nd", "xy" + long + "nd"}
    forms = [(kind, name, n) for kind in ("owner", "fund") for n, name in enumerate(sorted(names))]
    want = {
        (kind, a, b, distance(a, b), n, m)
        for kind, a, n in forms for other, b, m in forms
        if kind == other and a < b and abs(len(a) - len(b)) <= 2 and distance(a, b) <= 2 and series(kind, a) == series(kind, b)
    }
    found = misspelt_names(spark.createDataFrame(forms, "kind string, name string, rows long")).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_the_texts_that_names_leave_are_never_collected_in_one_place(spark):
    forms = spark.createDataFrame([("owner", "north", 1), ("owner", "nort", 2)], "kind string, name string, rows long")
    found = misspelt_names(forms)
    assert [tuple(r) for r in found.collect()] == [("owner", "nort", "north", 1, 2, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
