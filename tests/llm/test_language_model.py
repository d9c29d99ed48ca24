import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundrecon.llm import language_model
from fundrecon.llm.language_model import score_texts

SCHEMA = "doc_id long, text string, lang string, chunk int, total int, held_out int"


def made_up_documents():
    rng = random.Random(11)
    rows = []
    for i in range(1500):
        lang = rng.choice(["en", "de", None])
        words = [f"{lang or 'x'}{int(rng.paretovariate(0.7)) % 5000}" for _ in range(rng.randrange(200))]
        rows.append((i, " ".join(words).title(), lang, 1, 1, 1))
    return rows + [(None, None, None, None, None, None), (7, "", "en", 1, 1, 1), (7, " \n ", "en", 1, 1, 1), (1501, "same words " * 5000, "fr", 1, 1, 1), (1502, "never seen before: zq", "xx", 1, 1, 1)]


def test_counts_match_and_held_out_text_costs_less_than_by_counts_alone(spark, monkeypatch):
    monkeypatch.setattr("fundrecon.llm.language_model.CHUNK_BYTES", 200_000)
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    found = score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 1).collect()
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (r[1] or "").lower()) + [None] for r in rows]
    held = [r[0] is not None and zlib.crc32(str(r[0]).encode()) % 5 == 1 for r in rows]
    counts = Counter(t for ts, out in zip(tokens, held) if not out for t in ts)
    n = sum(counts.values())
    expected = sorted(
        (-1 if r[0] is None else r[0], len(ts), sum(counts[t] > 0 for t in ts), out, sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (len(counts) + 1))) for t in ts))
        for r, ts, out in zip(rows, tokens, held)
    )
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, r.held_out, r.base_score) for r in found)
    assert [g[:4] for g in got] == [e[:4] for e in expected]
    assert [g[4] for g in got] == pytest.approx([e[4] for e in expected])
    assert {r.train_tokens for r in found} == {n} and all(r.score < 0 for r in found)
    out = [r for r in found if r.held_out]
    assert sum(r.score for r in out) > sum(r.base_score for r in out)
    (repeated,) = [r for r in found if r.doc_id == 1501]
    assert repeated.bits_per_byte < 0.1


def test_an_empty_table(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA), F.lit(False)).count() == 0


def test_every_byte_of_a_text_is_coded(spark):
    texts = ["some plain words in a row " * 3, "Some plain wordS in a row " * 3, "some  plain\twords in a \n row " * 3]
    docs = spark.createDataFrame([(i, texts[min(max(i - 40, 0), 2)]) for i in range(43)], "doc_id long, text string")
    plain, capitals, spaces = (r.score for r in score_texts(docs, F.col("doc_id") > 40).orderBy("doc_id").collect()[40:])
    assert capitals < plain - 1 and spaces < plain - 1


def test_probabilities_of_all_next_bytes_add_up_to_that_of_the_text_before(monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK", 64)
    rng = np.random.default_rng(5)
    counts = rng.integers(0, 4, (len(language_model.CONTEXTS), language_model.CELLS)).astype(np.float32)
    model = np.stack([language_model.path_odds(table) for table in counts])
    before = b"one two three, one two three, one two three, one two three, one two three, one tw"

    def bits(texts):
        data, first = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
        return language_model.code_bits(language_model.bit_odds(model, data, first), data, first)

    (alone,) = bits([before])
    longer = bits([before + bytes([byte]) for byte in range(256)])
    assert np.exp2(alone - longer).sum() == pytest.approx(1, abs=1e-3)


def test_a_text_costs_the_same_beside_others():
    model = np.zeros((len(language_model.CONTEXTS), language_model.CELLS), np.uint32)
    texts = ["a b a b " * 1500, "", "other words", "a b a b " * 512, None]
    together = language_model.text_bits(model, language_model.as_texts(pa.array(texts)))
    alone = [language_model.text_bits(model, language_model.as_texts(pa.array([text], pa.string())))[0] for text in texts]
    assert together == pytest.approx(alone, rel=1e-5)


def test_scoring_takes_little_more_memory_than_the_log_odds_of_the_text_coded_together():
    model = np.zeros((len(language_model.CONTEXTS), language_model.CELLS), np.uint32)
    rng = random.Random(3)
    texts = [" ".join(f"word{rng.randrange(9999)}" for _ in range(230)) for _ in range(2000)]
    docs = pa.table({"doc_id": range(len(texts)), "held_out": [False] * len(texts), "text": texts})
    tokens, _ = language_model.with_ends(language_model.hash_words(language_model.as_texts(docs["text"])))
    words = np.unique(tokens.view(np.int64))
    vocabulary = pa.table({"word": words, "total": np.ones_like(words)})
    tracemalloc.start()
    try:
        scored = pa.concat_tables(language_model._score_chunk(model, docs, vocabulary))
        _, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert scored.num_rows == len(texts)
    assert most < 56 * language_model.CODED_BYTES
