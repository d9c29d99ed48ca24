import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fundrecon.llm.token_files import (
    PieceEncoder,
    TokenFile,
    read_token_files,
    tokenizer_path,
    write_token_files,
)
from fundrecon.llm.words import as_texts

SCHEMA = "doc_id long, text string, path string, part int"


def made_up_texts(n):
    rng = random.Random(3)
    signs = ["the", "Thing", "é", "à", "'s", "12", " ", "  ", "\n", "\n\n", "\t", " ", " ", "　", "\x85", "\x1c", ".", "…", "🙂", "<|endoftext|>", "<|", "\r\n"]
    return ["".join(rng.choice(signs) for _ in range(rng.randrange(30))) for _ in range(n)]


def test_pieces_give_the_same_ids_as_whole_texts():
    texts = made_up_texts(3000)
    plain = Tokenizer.from_file(tokenizer_path())
    encoder = PieceEncoder(tokenizer_path(), max_pieces=900)
    for a in range(0, len(texts), 500):
        ids, sizes = encoder.encode(as_texts(pa.array(texts[a : a + 500])))
        ends = np.cumsum(sizes)
        for text, end, n in zip(texts[a : a + 500], ends, sizes):
            assert ids[end - n : end].tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_files_hold_every_document_in_order(spark, scratch_dir):
    texts = made_up_texts(60)
    rows = [(i * 7 % 60, t, "x", 1) for i, t in enumerate(texts)]
    rows += [(None, None, None, None), (5, None, "y", 2), (5, "", None, 2), (90, "word " * 50_000, "z", 3), (90, "word " * 50_000, "z", 3)]
    files = write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(5), scratch_dir, tokenizer_path(), end_id=2)
    got = sorted(read_token_files(files).collect(), key=lambda r: r.start)
    plain = Tokenizer.from_file(tokenizer_path())
    expected = sorted((-1 if r[0] is None else r[0], zlib.crc32(np.array([*plain.encode(r[1] or "").ids, 2], "<u4"))) for r in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.ids_crc32) for r in got) == expected
    assert [-1 if r.doc_id is None else r.doc_id for r in got] == [x[0] for x in expected]
    assert [r.start for r in got] == [sum(x.n_tokens for x in got[:i]) for i in range(len(got))]


def test_one_document_is_read_alone_and_damage_is_found(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "one two", "", 0), (2, "three", "", 0)], SCHEMA).coalesce(1)
    (row,) = write_token_files(docs.limit(1), scratch_dir, tokenizer_path(), end_id=2).collect()
    with TokenFile(row.path) as file:
        assert file.doc_id(0) == 1 and file.ids(0).tolist() == [*Tokenizer.from_file(tokenizer_path()).encode("one two").ids, 2]
    raw = bytearray(open(row.path, "rb").read())
    raw[8] ^= 1
    open(f"{scratch_dir}/damaged", "wb").write(raw)
    with pytest.raises(Exception), TokenFile(f"{scratch_dir}/damaged") as file:
        file.ids(0)


def test_an_empty_table_gives_no_documents(spark, scratch_dir):
    files = write_token_files(spark.createDataFrame([], SCHEMA), scratch_dir, tokenizer_path(), end_id=2)
    assert read_token_files(files).count() == 0
