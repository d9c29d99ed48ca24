import random
from itertools import permutations

import numpy as np

from fundrecon.llm.filter_audit import audit_text_filters, survivors_by_set

DOCS = "doc_id long, text string, source string, part string, good int, first_id string"
LABELS = "doc_id long, quality int, toxic int, text string"


def failures(docs):
    fails = []
    for doc_id, text, *_ in docs:
        text = text or ""
        words = text.split()
        f = set()
        f |= {"A"} if len(words) < 200 else set()
        f |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        f |= {"C"} if 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text) else set()
        f |= {"D"} if any(c in "#$%&*|" for c in text) else set()
        f |= {"E"} if doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, *_ in docs) else set()
        fails.append(f)
    return fails


def expected(docs, labels):
    fails, rows = failures(docs), {}
    good, toxic = ({i for i, *marks in labels if i is not None and marks[m] == 1} for m in (0, 1))
    for part in {s or "" for _, _, s in docs}:
        mine = [(i, f) for (i, _, s), f in zip(docs, fails) if (s or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                shapley[name] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left),
                    len(gone),
                    sum(name in f for _, f in mine) - len(gone),
                    sum(f == {name} for _, f in mine),
                    sum(i in good for i, _ in gone),
                    sum(i in toxic for i, _ in gone),
                ]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in rows.items()}


def corpus():
    rng = random.Random(2)
    docs = []
    for i in range(150):
        vocabulary = rng.choice([20, 5000])
        text = " ".join(rng.choice(["Ab", "é%", "w"] if rng.random() < 0.02 else ["w"]) + str(rng.randrange(vocabulary)) for _ in range(rng.choice([0, 5, 199, 200, 300])))
        docs.append((i, text.upper() if rng.random() < 0.2 else text, rng.choice(["web", "books", "", None])))
    docs += [(500 - i, docs[3 * i][1], "web") for i in range(20)] + [(None, docs[0][1], "web"), (None, None, None), (3, docs[3][1], "web"), (600, None, "books")]
    labels = [(i, rng.randrange(2), rng.randrange(2)) for i in range(0, 150, 2)] + [(None, 1, 1), (3, None, None), (9999, 1, 1), (4, 1, 0)]
    return docs, labels


def test_every_order_matches_filtering_one_document_after_another(spark):
    docs, labels = corpus()
    found = audit_text_filters(
        spark.createDataFrame([(*d, "x", 1, "y") for d in docs], DOCS).repartition(3), spark.createDataFrame([(*x, "z") for x in labels], LABELS)
    ).collect()
    want = expected(docs, labels)
    assert len(found) == len(want) == 600 * 3
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == want


def test_survivors_of_every_set():
    cells = np.random.RandomState(1).randint(0, 50, (16, 2))
    states = survivors_by_set(cells)
    for chosen in range(16):
        assert (states[chosen] == cells[[m for m in range(16) if not m & chosen]].sum(axis=0)).all()


def test_tables_without_rows(spark):
    docs, labels = spark.createDataFrame([(1, "a", "web", "", 0, "")], DOCS), spark.createDataFrame([], LABELS)
    assert audit_text_filters(docs.limit(0), labels).count() == 0
    assert audit_text_filters(docs, labels).filter("removed > 0").count() > 0
