import random
import re

import pytest

from fundrecon.llm.repeated_text import remove_repeats

SCHEMA = "doc_id long, text string, hash int, n string, first array<int>"


def expected(docs, window):
    """Every window looked up among all windows of the corpus."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in docs]
    first = {}
    for (doc_id, _), ws in zip(docs, words):
        for at in range(len(ws) - window + 1) if doc_id is not None else ():
            key = tuple(ws[at : at + window])
            first[key] = min(first.get(key, (doc_id, at)), (doc_id, at))
    rows = []
    for (doc_id, _), ws in zip(docs, words):
        gone = set()
        for at in range(len(ws) - window + 1) if doc_id is not None else ():
            if first[tuple(ws[at : at + window])] < (doc_id, at):
                gone.update(range(at, at + window))
        rows.append((doc_id, " ".join(w for i, w in enumerate(ws) if i not in gone), len(ws), len(gone)))
    return rows


def ordered(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))


def check(spark, docs, window, **options):
    frame = spark.createDataFrame([(i, t, 0, "", [1]) for i, t in docs], SCHEMA).repartition(4)
    found = ordered(tuple(r) for r in remove_repeats(frame, window, **options).collect())
    assert found == ordered(expected(docs, window))
    return found


def corpus():
    rng = random.Random(11)
    word = lambda: rng.choice(["a", "B", "b", "né"]) if rng.random() < 0.3 else f"w{rng.randrange(3000)}"
    passages = [[word() for _ in range(rng.randrange(5, 60))] for _ in range(12)]
    docs = []
    for i in range(300):
        ws = []
        for _ in range(rng.randrange(0, 5)):
            ws += rng.choice(passages) if rng.random() < 0.4 else [word() for _ in range(rng.randrange(40))]
        docs.append((1000 - 3 * i, rng.choice([" ", "\n", " \t "]).join(ws)))
    docs += [(5000 + i, docs[i][1]) for i in range(40)]
    docs += [(2, None), (4, ""), (5, "  \n"), (None, docs[0][1]), (None, "x " * 50), (6, "a " * 21), (7, "a " * 300), (8, "p q " * 60)]
    return docs + [(9, " ".join(f"long{i % 9000}" for i in range(20_000)))]


@pytest.mark.parametrize("options", [{}, {"first_length": 5}, {"first_length": 3}, {"first_length": 20}])
def test_every_repeated_window_goes_but_its_first(spark, options):
    found = check(spark, corpus(), 20, **options)
    assert sum(r[3] for r in found) > 1000


def test_short_windows(spark):
    check(spark, corpus()[:120], 3)
    check(spark, [(1, "a b a b"), (2, "b c")], 1)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rows_that_share_an_id_are_not_copies_of_one_another(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = remove_repeats(spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_removed) for r in rows) == [(1, 0), (1, 0), (2, 30)]
