import random
import re

import numpy as np
import pytest

from fundrecon.llm.jaccard_join import jaccard_groups, links_within, without_near_copies

SCHEMA = "doc_id long, text string, key string, stays int, _key int"


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


def expected_groups(docs, size, percent):
    sets = [shingles(text, size) for _, text, *_ in docs]
    root = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and root[i] != root[j]:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {}
    for r, (doc_id, *_) in zip(root, docs):
        least[r] = min((x for x in (least.get(r), doc_id) if x is not None), default=None)
    return [(doc_id, len(s), least[r]) for r, (doc_id, *_), s in zip(root, docs, sets)]


def made_up_documents(seed):
    """Families of edited copies, a passage that many texts share, and short, repeated and odd rows."""
    rng = random.Random(seed)
    draw = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    passage, texts = draw(40), []
    for _ in range(60):
        base = draw(rng.choice([3, 7, 12, 30, 90, 300]))
        if rng.random() < 0.4:
            base[1:1] = passage
        for _ in range(rng.choice([1, 1, 2, 6, 15])):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(copy) // 25) if rng.random() < 0.8 else 0):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(30)}"
            texts.append(" ".join(copy))
    docs = [(i, t, "", 1, 1) for i, t in enumerate(texts)]
    docs += [(900, None, None, None, None), (901, "", "", 1, 1), (None, " \n", "", 1, 1), (None, texts[0], "", 1, 1), (3, texts[3], "", 1, 1), (902, "Same " * 9000, "", 1, 1), (903, "same same same same same same", "", 1, 1)]
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_groups_match_a_comparison_of_all_pairs(spark, monkeypatch, size, percent):
    monkeypatch.setattr("fundrecon.llm.jaccard_join.BLOCK", 900)
    docs = made_up_documents(size)
    found = jaccard_groups(spark.createDataFrame(docs, SCHEMA), size, percent)
    sets = [shingles(text, size) for _, text, *_ in docs]
    links = [sum(100 * len(a & b) >= percent * len(a | b) for b in sets if b) - 1 if a else 0 for a in sets]
    assert sorted((r.n_shingles, r.n_links) for r in found.collect()) == sorted(zip(map(len, sets), links))
    known = lambda rows: sorted(rows, key=lambda r: tuple((x is None, x or 0) for x in r))
    assert known((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == known(expected_groups(docs, size, percent))


def test_links_are_those_of_a_comparison_of_all_pairs():
    rng = np.random.RandomState(3)
    for _ in range(60):
        base = rng.randint(0, 10**6, 60)
        sets = [np.unique(np.append(rng.permutation(base)[: rng.randint(40, 61)], rng.randint(0, 50, rng.randint(0, 8)))) for _ in range(25)]
        links = [tuple(sorted((a, int(b)))) for a, linked in links_within(sets, 80) for b in linked]
        expected = [(b, a) for a in range(25) for b in range(a) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))]
        assert sorted(links) == sorted(expected)


def test_one_row_of_each_group_stays(spark):
    docs = made_up_documents(9)
    table = spark.createDataFrame(docs, SCHEMA)
    kept = without_near_copies(table)
    assert kept.columns == table.columns
    groups = {}
    for doc_id, n, component in expected_groups(docs, 5, 80):
        if n:
            groups.setdefault(component, []).append(doc_id)
    rows = kept.collect()
    assert sorted(r.doc_id for r in rows if shingles(r.text, 5)) == sorted(groups)
    assert sum(not shingles(r.text, 5) for r in rows) == 3


def test_unlike_texts_stay_though_their_ids_are_null_or_equal(spark):
    texts = ["one two three four five six", "red green blue black white grey", "north east south west up down", "oak elm ash fir pine yew"]
    table = spark.createDataFrame([(i, t, "", 1, 1) for i, t in zip([None, None, 7, 7], texts)], SCHEMA)
    assert sorted(r.text for r in without_near_copies(table).collect()) == sorted(texts)


def test_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert jaccard_groups(empty).count() == 0 and without_near_copies(empty).count() == 0
