import math
import random
import re
from collections import Counter

from fundrecon.llm import ranked_search
from fundrecon.llm.ranked_search import rank_documents

SCHEMA = "doc_id long, text string, term int, score string, rank int"


def terms(text):
    folded = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def expected(docs, item, k):
    counts = [Counter(terms(t)) for _, t, *_ in docs]
    n_docs, n_terms = sum(1 for c in counts if c), sum(sum(c.values()) for c in counts)
    held = Counter(w for c in counts for w in c)
    scores = []
    for (doc_id, *_), c in zip(docs, counts):
        size = 25 + 75 * sum(c.values()) * n_docs // max(n_terms, 1)
        score = sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1))) * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * size))
            for w in terms(item)
            if c[w]
        )
        if score:
            scores.append((-score, doc_id is not None, doc_id))
    return [(d, -s) for s, _, d in sorted(scores)[:k]]


def answers(found):
    rows = {}
    for r in sorted(found.collect(), key=lambda r: (r.item_id is not None, r.item_id, r["rank"])):
        rows.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r["rank"] == len(rows[r.item_id])
    return rows


def corpus():
    rng = random.Random(4)
    text = lambda n: rng.choice(" -.\n").join(f"W{int(rng.paretovariate(0.5))}é" for _ in range(n))
    docs = [(i, text(rng.randrange(1, 90)), 0, "", 0) for i in range(1200)]
    docs += [(None, docs[3][1], 0, "", 0), (2000, docs[3][1], 0, "", 0), (3, docs[3][1], 0, "", 0), (2001, None, None, None, None)]
    docs += [(2002, " .,!", 0, "", 0), (2003, "w1é " * 30_000, 0, "", 0)]
    items = [(i, docs[7 * i][1]) for i in range(25)] + [(100, None), (101, "unheardof"), (None, "w1é w1é W2É w3é"), (102, "w1é")]
    return docs, items


def test_results_match_scoring_every_document(spark):
    docs, items = corpus()
    found = answers(rank_documents(spark.createDataFrame(docs, SCHEMA).repartition(5), spark.createDataFrame(items + items[:2], "item_id long, text string"), k=7))
    for item_id, text in items:
        assert found.get(item_id, []) == expected(docs, text, 7)
    assert 100 not in found and 101 not in found


def test_queries_in_several_blocks_get_the_same_answers(spark, monkeypatch):
    docs, items = corpus()
    docs, items = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    whole = answers(rank_documents(docs, items, k=3))
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 200)
    assert answers(rank_documents(docs, items, k=3)) == whole


def test_empty_tables_have_no_results(spark):
    docs, items = spark.createDataFrame([(1, "a b", 0, "", 0)], SCHEMA), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
