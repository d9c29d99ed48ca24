import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fundrecon.llm.mixing import mix_sources, mix_to_tempered_weights, poisson_steps, repetition_rates, source_sizes

SCHEMA = "doc_id long, text string, source string, rate int, _source string"


def corpus(spark):
    rows = [(i, f"text {i}", "large" if i % 3 else "tiny", 1, None) for i in range(6000)]
    return spark.createDataFrame(rows + [(None, None, None, None, None), (7, "x", None, 2, "y")], SCHEMA)


def test_steps_are_the_poisson_distribution_function(spark):
    rows = spark.createDataFrame([(0.3,), (4.0,), (900.0,), (0.0,)], "rate double").select("rate", poisson_steps(F.col("rate")).alias("s"))
    for rate, steps in rows.collect():
        if rate:
            total = 0.0
            for k, step in enumerate(steps):
                total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
                assert step == pytest.approx(total, abs=1e-9)
            assert steps[-1] == pytest.approx(1)
        else:
            assert steps == [1.0]


def test_sources_reach_their_target_shares(spark):
    docs = corpus(spark)
    weights = spark.createDataFrame([("large", 1.0), ("tiny", 3.0)], "source string, weight double")
    mixed = mix_sources(docs, repetition_rates(source_sizes(docs), weights))
    assert mixed.columns == ["doc_id", "text", "source", "rate", "_source", "copy"]
    rows = mixed.collect()
    sizes = Counter()
    for r in rows:
        sizes[r.source] += len(r.text)
    assert sizes["tiny"] / sum(sizes.values()) == pytest.approx(0.75, abs=0.02)
    assert None not in sizes
    copies = Counter(r.doc_id for r in rows if r.source == "tiny")
    rate = sum(copies.values()) / 2000
    for k in range(5):
        share = (sum(n == k for n in copies.values()) if k else 2000 - len(copies)) / 2000
        assert share == pytest.approx(math.exp(-rate) * rate**k / math.factorial(k), abs=0.04)
    ids = [r.doc_id for r in rows]
    assert abs(sum(a < b for a, b in zip(ids, ids[1:])) / len(ids) - 0.5) < 0.05
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixed.repartition(3).collect()))


def test_null_sources_and_empty_tables(spark):
    docs = corpus(spark)
    unnamed = docs.withColumn("source", F.when(F.col("source") == "large", "large"))
    assert mix_to_tempered_weights(unnamed, 1.0).filter("source is null").count() == pytest.approx(2000, rel=0.1)
    assert mix_to_tempered_weights(docs.limit(0)).count() == 0
