import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundrecon.llm.perplexity import ORDER, GramModel, judge_quality, kneser_ney, score_texts, training_texts

SCHEMA = "doc_id long, text string, lang string, keep string, _lang int"
LABELS = "doc_id long, quality int, toxic int, text string"


def labels_of(spark, good, toxic=()):
    rows = [(i, 1, 0, "") for i in good] + [(i, 1, 1, "") for i in toxic] + [(None, 1, 0, ""), (None, 1, 1, "")]
    return spark.createDataFrame(rows, LABELS)


def made_up_texts(n, seed, syllables=("the", "an", "ing", "ou", "er", "st")):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randrange(1, 4)))
    return [" ".join(word() for _ in range(rng.randrange(30, 90))) for _ in range(n)]


def test_probabilities_after_each_context_sum_to_one(spark):
    texts = made_up_texts(40, 1)
    model = GramModel(kneser_ney(spark.createDataFrame([(t,) for t in texts], "text string")).toPandas())
    for context in ("", "t", "the ", " ing", "zzzz", "exin"):
        before = int.from_bytes(context.encode()[-(ORDER - 1) :], "big")
        costs = model.bits(np.array([before << 8 | byte for byte in range(256)]))
        assert sum(2.0 ** -costs) == pytest.approx(1, abs=0.02), context


def test_held_out_text_is_kept_and_junk_rejected(spark):
    good = [(i, t, "en", "", 0) for i, t in enumerate(made_up_texts(900, 2))]
    junk = [(2000 + i, "".join(random.Random(i).choice("#$%&*QZX ") for _ in range(300)), "en", "", 0) for i in range(30)]
    odd = [(None, None, None, None, None), (3000, "", "en", "", 0), (3001, "any text", None, "", 0), (3002, good[0][1] * 300, "en", "", 0), (3003, "x", "unheard", "", 0)]
    docs = spark.createDataFrame(good + junk + odd, SCHEMA)
    judged = judge_quality(docs, labels_of(spark, range(500)))
    assert judged.columns == ["doc_id", "text", "lang", "_lang", "bits_per_byte", "toxic_bits", "keep"]
    kept = {r.doc_id: r.keep for r in judged.collect()}
    assert len(kept) == len(good + junk + odd)
    assert sum(kept[i] for i in range(500, 900)) >= 396
    assert not any(kept[2000 + i] for i in range(30))
    assert (kept[None], kept[3000], kept[3001], kept[3002], kept[3003]) == (False, False, True, True, True)


def test_a_rare_language_keeps_its_limits_when_trusted_text_is_sampled(spark):
    common = [(i, t, "en", "", 0) for i, t in enumerate(made_up_texts(1500, 3))]
    rare = [(5000 + i, t, "xx", "", 0) for i, t in enumerate(made_up_texts(60, 4, ("ka", "lo", "mi", "zu")))]
    junk = [(9000 + i, "".join(random.Random(i).choice("#$%&*QZX ") for _ in range(300)), "xx", "", 0) for i in range(20)]
    copies = [(10_000 + i, common[0][1], "en", "", 0) for i in range(700)]
    docs = spark.createDataFrame(common + rare + junk + copies, SCHEMA)
    trusted = [r[0] for r in common + rare + copies]
    kept = {r.doc_id: r.keep for r in judge_quality(docs, labels_of(spark, trusted)).collect()}
    assert not any(kept[r[0]] for r in junk)
    assert sum(kept[r[0]] for r in rare) >= 55
    assert sum(kept[r[0]] for r in common) >= 1480


def test_no_trusted_text_is_left_out(spark):
    """About half of the texts train, however many there are; the others are held out to find limits."""
    docs = spark.range(60_000).selectExpr("id as doc_id", "concat('text ', id) as text")
    trained = training_texts(docs, docs.filter("doc_id < 50000").select("doc_id"))
    assert 24_000 < trained.count() < 26_000


def test_text_with_passages_of_toxic_text_is_rejected(spark):
    """The insults are made-up words."""
    texts = made_up_texts(1600, 5)
    rng = random.Random(6)
    insult = lambda t: " ".join(w if rng.random() > 0.05 else rng.choice(["grobblik", "snurfwop"]) for w in t.split()) + " grobblik"
    docs = [(i, insult(t) if i % 4 == 0 else t, "en", "", 0) for i, t in enumerate(texts)]
    labels = labels_of(spark, [i for i in range(800) if i % 4], range(0, 800, 4))
    kept = {r.doc_id: r.keep for r in judge_quality(spark.createDataFrame(docs, SCHEMA), labels).collect()}
    assert sum(kept[i] for i in range(800, 1600, 4)) <= 4
    assert sum(kept[i] for i in range(800, 1600) if i % 4) >= 590


def test_probabilities_match_a_model_in_plain_python(spark):
    texts = made_up_texts(12, 7)
    counts = {ORDER: Counter()}
    for text in texts:
        padded = bytes(ORDER - 1) + text.encode()
        counts[ORDER].update(padded[i : i + ORDER] for i in range(len(text)))
    for n in range(ORDER - 1, 0, -1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])

    def discounts(n):
        sizes = Counter(counts[n].values())
        if not all(sizes[k] for k in (1, 2, 3)):
            return [0.5] * 3
        y = sizes[1] / (sizes[1] + 2 * sizes[2])
        return [min(k, max(0.05, k - (k + 1) * y * sizes[k + 1] / sizes[k])) for k in (1, 2, 3)]

    cut = {n: discounts(n) for n in counts}

    def probability(context, byte, n):
        if n == 0:
            return 1 / 256
        context = context[len(context) - n + 1 :]
        after = {gram: c for gram, c in counts[n].items() if gram[:-1] == context}
        if not after:
            return probability(context, byte, n - 1)
        taken = {gram: cut[n][min(c, 3) - 1] for gram, c in after.items()}
        gram, total = context + bytes([byte]), sum(after.values())
        return (after.get(gram, 0) - taken.get(gram, 0) + sum(taken.values()) * probability(context, byte, n - 1)) / total

    model = GramModel(kneser_ney(spark.createDataFrame([(t,) for t in texts], "text string")).toPandas())
    for gram in [b"the a", b"ing t", b"e\x00\x00an", b"zzzzz", b"ouste", b" then", b"\x00\x00\x00\x00t"]:
        cost = model.bits(np.array([int.from_bytes(gram, "big")]))[0]
        assert 2.0**-cost == pytest.approx(probability(gram[:-1], gram[-1], ORDER), rel=1e-3)


def test_a_large_model_is_shared_without_an_object_for_each_gram(spark):
    docs, rows = spark.createDataFrame([(1, "some text", "en", "", 0)], SCHEMA), 200_000
    model = spark.range(rows).select(F.lit(ORDER).alias("order"), F.col("id").alias("gram"), F.lit(-1.0).alias("log2_p"))
    tracemalloc.start()
    try:
        score_texts(docs, model, model.limit(0))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 100 * rows, peak


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text", "en", "", 0)], SCHEMA)
    assert judge_quality(docs.limit(0), labels_of(spark, [1])).count() == 0
    assert [r.keep for r in judge_quality(docs, labels_of(spark, [])).collect()] == [True]


def test_keeping_good_texts_scores_each_text_once(spark, capsys):
    docs = spark.createDataFrame([(i, f"some words and number {i}", "en") for i in range(40)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int")
    judge_quality(docs, labels).filter("keep").select("doc_id", "text").explain("simple")
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert plan.count("ArrowEvalPython") == 1
