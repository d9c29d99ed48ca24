import random
import re

import numpy as np
import pyarrow as pa

from fundrecon.llm.words import as_texts, hash_words, slices, window_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fold(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def random_texts(n, seed=0):
    rng = random.Random(seed)
    texts = [None, "", " ", "a", "\n\na\t", "É é E e", "x y \x1f z"]
    return texts + ["".join(rng.choice("aAbB  \n\té .") for _ in range(rng.randrange(40))) for _ in range(n)]


def test_words_match_a_regular_expression():
    texts = random_texts(400)
    words = hash_words(as_texts(pa.array(texts)))
    known, back = {}, {}
    for t, text in enumerate(texts):
        expected = WORD.findall(fold(text or ""))
        got = words.hashes[words.first[t] : words.first[t + 1]].tolist()
        assert len(got) == len(expected)
        for word, h in zip(expected, got):
            assert known.setdefault(word, h) == h and back.setdefault(h, word) == word
        spans = [words.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.stops)]
    assert [fold(x) for x in spans] == [w for t in texts for w in WORD.findall(fold(t or ""))]


def test_windows_are_the_word_runs_of_each_text():
    texts = random_texts(300, 1)
    windows, owner = window_hashes(hash_words(as_texts(pa.array(texts))), 3)
    known, back = {}, {}
    for t, text in enumerate(texts):
        found = WORD.findall(fold(text or ""))
        expected = [tuple(found[i : i + 3]) for i in range(max(len(found) - 2, min(len(found), 1)))]
        got = windows[owner == t].tolist()
        assert len(got) == len(expected)
        for run, h in zip(expected, got):
            assert known.setdefault(run, h) == h and back.setdefault(h, run) == run


def test_slices_cover_every_row_once():
    texts = as_texts(pa.array(["x" * n for n in (5, 0, 100, 3, 3, 3, 50)]))
    ranges = list(slices(texts, 10))
    assert np.concatenate([np.arange(a, b) for a, b in ranges]).tolist() == list(range(7))
    assert list(slices(as_texts(pa.array([], pa.string())), 10)) == []
