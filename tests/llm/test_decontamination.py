import random

from fundrecon.llm.decontamination import benchmark_overlaps, without_benchmark_text

SCHEMA = "doc_id long, text string, item_id int, key string, seed int"


def test_planted_passages_are_found_and_clean_documents_left_alone(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    draw = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [draw(n) for n in (15, 30, 60, 200, 9)]
    docs, planted = [], set()
    for i in range(400):
        words = draw(rng.randrange(400))
        if i % 4 == 0:
            k = i // 4 % len(items)
            passage = list(items[k])
            for j in range(2, len(passage) - 2 if len(passage) > 9 else 0, 7):
                passage[j] = "replaced"
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage
            planted.add((i, k))
        docs.append((i, " ".join(words).title(), 1, None, 2))
    docs += [(None, None, None, None, None), (401, "", 1, "", 1), (402, "same " * 3000, 1, "", 1), (0, docs[0][1], 1, "", 2), (None, docs[0][1], 1, "", 2)]
    benchmark = [(k, " ".join(words)) for k, words in enumerate(items)] + [(7, None), (8, ""), (9, "too short"), (None, None), (0, " ".join(items[0]))]
    table, bench = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(benchmark, "item_id long, text string")
    found = benchmark_overlaps(table, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted | {(None, 0)}
    assert sum(r.doc_id == 0 for r in found) == 2
    for r in found:
        assert r.n_equal <= r.n_words <= len(items[r.item_id])
    kept = without_benchmark_text(table, bench)
    assert kept.columns == table.columns
    expected = {*range(400), 401, 402, None} - {i for i, _ in planted}
    assert {r.doc_id for r in kept.collect()} == expected and kept.count() == len(expected)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k l m n o", 1, "", 1)], SCHEMA)
    bench = spark.createDataFrame([(1, "a b c d e f g h i j k l m n o")], "item_id long, text string")
    assert benchmark_overlaps(docs, bench).count() == 1
    assert benchmark_overlaps(docs.limit(0), bench).count() == 0
    assert benchmark_overlaps(docs, bench.limit(0)).count() == 0
