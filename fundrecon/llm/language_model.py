"""Scoring text by online logistic context mixing over the bits of its bytes.

A text is coded bit by bit, each byte from its highest bit down.  Several contexts, among them the
bytes just before and the word so far, each give the log odds that the bit is a 1, from how often it was one in
the training texts; one more predictor expects what followed the last place in the text that reads the same.
Weights combine the log odds, a final adaptive map refines the result, and both learn from each coded bit.

Context counts lie in tables of a fixed size, found by hash.  Word counts, from which the base score
follows, are exact and never gathered in one place: documents are dealt into chunks, and each chunk
receives the counts of its own words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundrecon.llm.storage import stored
from fundrecon.llm.words import SEPARATOR, STEP, Words, as_texts, hash_words, slices, text_bytes

#: Text of the documents that are scored together.
CHUNK_BYTES = 8_000_000

#: Text whose bits are coded side by side; the log odds kept for it take 32 times as much memory.
CODED_BYTES = 4 << 20

#: Bytes after which a text's weights and final map start anew, so long texts are coded in parallel.
BLOCK = 4096
#: Bytes of each block whose log odds are gathered together.
GATHERED = 32

END = np.uint64(0x0123456789ABCDEF)
#: Closes each text.  UTF-8 never uses this byte.
END_BYTE = 255

#: Bytes before that make up a context; 0 stands for the word so far.
CONTEXTS = (2, 4, 0)
#: Each context's table has this many rows, as a power of two, of 16 cells: one for each half byte.
ROW_BITS = 18
CELLS = 16 << ROW_BITS
#: Cells whose counts travel and are added up together.
PART = 1 << 14
#: Log odds are kept as whole numbers of this part.
PARTS = 12
LEARNING_RATE = 0.02

#: A byte's bits from the highest down, as 1 and -1.
SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float32) * 2 - 1
#: For an expected byte (times 256) and the real one: the expected bits, and 0 once a bit came otherwise.
_AGREED = np.array([8 - i.bit_length() for i in range(256)])[np.arange(256)[:, None] ^ np.arange(256)]
EXPECTED = (SIGNS[:, None] * np.tri(9, 8)[_AGREED]).astype(np.int8).reshape(-1, 8)
#: Log odds by the length of a repeat.
STRENGTH = np.minimum(16 + 8 * np.log2(np.maximum(np.arange(1025), 1)), 96).astype(np.int8)


def with_ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The token hashes of all texts, each text closed by an end token, and where each text begins."""
    first = words.first + np.arange(len(words.first))
    tokens = np.full(int(first[-1]), END)
    tokens[np.arange(len(words.hashes)) + words.text_of_word] = words.hashes
    return tokens, first


def closed_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each text closed by ``END_BYTE``, and where each text begins."""
    data, bounds = text_bytes(texts)
    return np.insert(data, bounds[1:], END_BYTE), bounds + np.arange(len(bounds))


def recent_bytes(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each byte, the eight before it in its text as one number, the last one highest."""
    padded = np.concatenate([np.zeros(8, np.uint8), data])
    recent = np.lib.stride_tricks.sliding_window_view(padded, 8)[:-1].copy().view("<u8").ravel()
    for place in range(8):
        at = first[:-1][np.diff(first) > place] + place
        outside = np.uint64(64 - 8 * place)
        recent[at] = recent[at] >> outside << outside if place else 0
    return recent


def context_grams(data: np.ndarray, first: np.ndarray, recent: np.ndarray) -> Iterator[np.ndarray]:
    """For each context, its hash at every byte (24 bits) followed by the byte."""
    opens = np.append(True, SEPARATOR[data[:-1]])
    opens[first[:-1]] = True
    begins = np.flatnonzero(opens)
    place = np.arange(len(data)) - np.repeat(begins, np.diff(np.append(begins, len(data))))
    for size in CONTEXTS:
        shift = np.uint64(64 - 8 * size) if size else (56 - 8 * np.minimum(place, 7)).astype(np.uint64)
        yield ((recent >> shift) * STEP >> np.uint64(40) << np.uint64(8)).astype(np.uint32) | data


def cells(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a context's table counts the first and the second half of each gram's byte."""
    shift, half = np.uint32(32 - ROW_BITS), np.uint32(4)
    upper = (grams >> np.uint32(8)) * np.uint32(0x9E3779B1) >> shift
    lower = (grams >> half) * np.uint32(0x27D4EB2F)
    lower = (lower ^ lower >> np.uint32(15)) * np.uint32(0x165667B1) >> shift
    return (upper << half | grams >> half & np.uint32(15)).astype(np.int64), (lower << half | grams & np.uint32(15)).astype(np.int64)


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the texts meet the cells of each part of the contexts' tables; cells never met are left out."""
    counts = np.zeros((len(CONTEXTS), CELLS), np.uint32)
    for batch in batches:
        texts = as_texts(batch["text"])
        for a, b in slices(texts):
            data, first = closed_bytes(texts.slice(a, b - a))
            for table, grams in zip(counts, context_grams(data, first, recent_bytes(data, first))):
                grams.sort()
                at = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
                n = np.diff(np.append(at, len(grams))).astype(np.uint32)
                for cell in cells(grams[at]):
                    np.add.at(table, cell, n)
    for part, all_counts in enumerate(counts.reshape(-1, PART)):
        met = np.flatnonzero(all_counts)
        if len(met):
            yield pa.RecordBatch.from_pydict({"part": [part], "cells": [met.astype("<u2").tobytes()], "n": [all_counts[met].astype("<u4").tobytes()]})


def path_odds(counts: np.ndarray) -> np.ndarray:
    """For each cell, the log odds of a 1 at the four bits that lead to it, as the bytes of one number."""
    rows = counts.reshape(-1, 16)
    odds = np.empty((len(rows), 16, 4), np.int8)
    for bit in range(4):
        width = 16 >> bit
        n = rows.reshape(len(rows), -1, 2, width // 2).sum(3) + np.float32(0.3)
        odds[:, :, bit] = np.repeat(np.clip(np.rint(np.log(n[:, :, 1] / n[:, :, 0]) * PARTS), -127, 127), width, axis=1)
    return odds.view(np.uint32).ravel()


def _learn_part(counted: pa.Table) -> pa.Table:
    """The log odds of one part of the tables, from all its counts."""
    counts = np.zeros(PART, np.float32)
    for cells_met, n in zip(counted["cells"].to_pylist(), counted["n"].to_pylist()):
        counts[np.frombuffer(cells_met, "<u2")] += np.frombuffer(n, "<u4")
    return pa.table({"part": counted["part"][:1], "odds": [path_odds(counts).tobytes()]})


def repeat_odds(data: np.ndarray, first: np.ndarray, recent: np.ndarray) -> np.ndarray:
    """Log odds at each byte's bits, from the byte that followed the last place in its text with the same
    six bytes before.  They grow with the length of the repeat, and are 0 once a bit came otherwise."""
    n = len(data)
    sizes = np.diff(first)
    low = np.uint64((1 << n.bit_length()) - 1)
    keys = (recent >> np.uint64(16)) + np.repeat(np.arange(len(sizes), dtype=np.uint64) * np.uint64(0x94D049BB133111EB), sizes)
    keys *= STEP
    keys ^= keys >> np.uint64(32)
    keys *= STEP
    # Sorted with their places in the lower bits, equal keys stand together in the order of the text.
    keys = np.sort(keys & ~low | np.arange(n, dtype=np.uint64))
    same = np.flatnonzero((keys[1:] ^ keys[:-1]) <= low)
    here, before = ((keys[at] & low).astype(np.int64) for at in (same + 1, same))
    inside = before >= np.repeat(first[:-1], sizes)[here]
    source = np.full(n, -1)
    source[here[inside]] = before[inside]
    breaks = np.flatnonzero(np.append(True, (source[1:] != source[:-1] + 1) | (source[:-1] < 0)))
    length = np.arange(1, n + 1) - np.repeat(breaks, np.diff(np.append(breaks, n)))
    repeated = np.flatnonzero(source >= 0)
    odds = np.zeros((n, 8), np.int8)
    pairs = data[source[repeated]].astype(np.int64) << 8 | data[repeated]
    odds[repeated] = EXPECTED.take(pairs, axis=0) * STRENGTH[np.minimum(length[repeated], 1024)][:, None]
    return odds


def bit_odds(model: np.ndarray, data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Every predictor's log odds at each byte's eight bits, as the bytes of one number."""
    recent = recent_bytes(data, first)
    odds = np.empty((len(CONTEXTS) + 1, len(data), 2), np.uint32)
    for context, grams in enumerate(context_grams(data, first, recent)):
        for half, cell in enumerate(cells(grams)):
            odds[context, :, half] = model[context].take(cell)
    odds[-1] = repeat_odds(data, first, recent).view(np.uint32)
    return odds.view(np.uint64)[:, :, 0]


def code_bits(odds: np.ndarray, data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The cost in bits of each text, coded by mixing the predictors' log ``odds``.

    Blocks of text are coded side by side, a byte of each at a time.  Each of a byte's eight bits has weights
    and a final map of its own, so what one bit teaches is known when the next byte is coded.
    """
    n, f = len(data), np.float32
    starts = np.concatenate([np.arange(a, b, BLOCK) for a, b in zip(first[:-1], first[1:])])
    sizes = np.diff(np.append(starts, n))
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    live = np.searchsorted(-sizes, -np.arange(sizes[0])).tolist()

    # Bits, and what is expected of them, are numbers from -1 to 1; half the log odds is the inverse of tanh.
    weights = np.full((len(odds), 8 * len(starts)), 0.35 / 2 / PARTS, f)
    inputs, products = np.empty_like(weights), np.empty_like(weights)
    refined = np.tile(np.tanh(np.arange(-8, 9, dtype=f) / 2), 8 * len(starts))
    maps = np.arange(8 * len(starts)) * 17
    cost = np.zeros(8 * len(starts), f)
    for step, k in enumerate(live):
        if step % GATHERED == 0:
            places = np.concatenate([starts[:some] + at for at, some in enumerate(live[step : step + GATHERED], step)])
            gathered, coded = np.stack([row.take(places) for row in odds]).view(np.int8), data.take(places)
            done = 0
        x, w, product = inputs[:, : 8 * k], weights[:, : 8 * k], products[:, : 8 * k]
        x[...] = gathered[:, 8 * done : 8 * (done + k)]
        bit = SIGNS.take(coded[done : done + k], axis=0).ravel()
        done += k
        mixed = np.einsum("ij,ij->j", x, w)
        np.clip(mixed, f(-3.95), f(3.95), out=mixed)
        cell = (mixed * f(2) + f(8.5)).astype(np.int64)
        cell += maps[: 8 * k]
        own = refined.take(cell)
        np.tanh(mixed, out=mixed)
        both = mixed + own
        both *= bit
        both += f(2)
        cost[: 8 * k] -= np.log2(both, out=both)
        np.subtract(bit, mixed, out=mixed)
        mixed *= f(LEARNING_RATE / 4 / PARTS**2)
        w += np.multiply(x, mixed, out=product)
        bit -= own
        bit *= f(0.02)
        own += bit
        refined[cell] = own
    blocks = np.empty(len(starts))
    blocks[order] = cost.reshape(-1, 8).sum(1, dtype=np.float64) + 16.0 * sizes
    return np.add.reduceat(blocks, np.cumsum(-(-np.diff(first) // BLOCK)) + (first[:-1] - first[1:]) // BLOCK)


def text_bits(model: np.ndarray, texts: pa.Array) -> np.ndarray:
    """The cost of each text, with its end, in bits."""
    cost = np.zeros(len(texts))
    for a, b in slices(texts, CODED_BYTES):
        some = texts.slice(a, b - a)
        data, first = closed_bytes(some)
        odds = np.empty((len(CONTEXTS) + 1, len(data)), np.uint64)
        # Small arrays stay in the processor's cache.
        for c, d in slices(some, CODED_BYTES // 16):
            odds[:, first[c] : first[d]] = bit_odds(model, data[first[c] : first[d]], first[c : d + 1] - first[c])
        cost[a:b] = code_bits(odds, data, first)
    return cost


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training counts of each chunk's words."""
    for batch in batches:
        texts, chunks = as_texts(batch["text"]), batch["chunk"].to_numpy()
        trains = ~batch["held_out"].to_numpy(zero_copy_only=False)
        for a, b in slices(texts, 4 << 20):
            tokens, first = with_ends(hash_words(texts.slice(a, b - a)))
            text = np.repeat(np.arange(a, b), np.diff(first))
            frame = pd.DataFrame({"chunk": chunks[text], "word": tokens.view(np.int64), "n": trains[text].astype(np.int64)})
            yield pa.RecordBatch.from_pandas(frame.groupby(["chunk", "word"], sort=False, as_index=False)["n"].sum(), preserve_index=False)


def _score_chunk(model: np.ndarray, docs: pa.Table, vocabulary: pa.Table) -> Iterator[pa.Table]:
    known, totals = vocabulary.column("word").to_numpy(), vocabulary.column("total").to_numpy()
    order = np.argsort(known)
    known, totals = known[order], totals[order]
    texts = as_texts(docs.column("text"))
    bits = text_bits(model, texts)
    for a, b in slices(texts):
        some = texts.slice(a, b - a)
        tokens, first = with_ends(hash_words(some))
        total = totals[np.searchsorted(known, tokens.view(np.int64))]
        yield pa.table(
            {
                "doc_id": docs.column("doc_id").slice(a, b - a),
                "held_out": docs.column("held_out").slice(a, b - a),
                "n_tokens": np.diff(first),
                "n_known": np.add.reduceat((total > 0).astype(np.int64), first[:-1]),
                "log_counts": np.add.reduceat(np.log10(total + 0.5), first[:-1]),
                "bits": bits[a:b],
                "n_bytes": np.diff(text_bytes(some)[1]),
            }
        )


def context_model(texts: DataFrame) -> np.ndarray:
    """The log odds of each context's table, learnt from the column ``text``; its size is fixed."""
    counted = texts.select("text").mapInArrow(_count_contexts, "part long, cells binary, n binary")
    learnt = counted.groupBy("part").applyInArrow(_learn_part, "part long, odds binary").toArrow()
    model = np.zeros((len(CONTEXTS) * CELLS // PART, PART), np.uint32)
    for part, odds in zip(learnt["part"].to_pylist(), learnt["odds"]):
        model[part] = np.frombuffer(odds.as_buffer(), np.uint32)
    return model.reshape(len(CONTEXTS), CELLS)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every whole text with a model of the texts that are not ``held_out``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null text is empty,
    and an empty one is its end alone.  A null ``held_out`` counts as false.  Returns per row
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens of the training texts), ``train_tokens``,
    ``base_score`` (log10 probability by word counts alone), ``score`` (by this model) and
    ``bits_per_byte`` (null for an empty text).
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = docs.agg(F.sum(F.octet_length("text")).alias("n")).first().n or 0
    chunks = math.ceil((size + 1) / CHUNK_BYTES)
    dealt = texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)))

    counted = dealt.repartition(chunks, "chunk").mapInArrow(_count_words, "chunk long, word long, n long")
    # A chunk can hold a word more than once, each time with the same total.
    counts = stored(counted.withColumn("total", F.sum("n").over(Window.partitionBy("word"))), "word-counts")
    sums = counts.filter("n > 0").agg(F.sum("n").alias("n"), F.sum(F.col("n") / F.col("total")).alias("distinct")).first()
    n_train, distinct = sums.n or 0, round(sums.distinct or 0)
    model = docs.sparkSession.sparkContext.broadcast(context_model(texts.filter(~F.col("held_out"))))

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, bits double, n_bytes long"
    vocabulary = counts.select("chunk", "word", "total")
    scored = dealt.groupBy("chunk").cogroup(vocabulary.groupBy("chunk")).applyInArrow(lambda left, right: pa.concat_tables(_score_chunk(model.value, left, right)), schema)
    base = F.col("log_counts") - F.col("n_tokens") * math.log10(n_train + 0.5 * (distinct + 1))
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"), base.alias("base_score"),
        (F.col("bits") * -math.log10(2)).alias("score"), F.when(F.col("n_bytes") > 0, F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score ``documents``; a fifth of them, by a checksum of the ID, is held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
