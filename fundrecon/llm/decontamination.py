"""Finding benchmark passages in training documents with spaced seeds.

A spaced seed is a hash of the words at fixed places of a window; the places between are ignored, so
a passage still hits after some of its words were replaced.  Seeds of documents and benchmark items
are joined, and each hit fixes an alignment of the two texts.  The words around the hit are then
compared one by one, and only long, mostly equal stretches count as overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.llm.storage import free_prefix, small, stored
from fundrecon.llm.words import STEP, Words, as_texts, hash_words, mix, slices

#: 1 marks a compared word, 0 an ignored one.  Every mask compares six words.
MASKS = ("11101011", "1101100101", "110010100011")

#: Score of a replaced word where an equal one scores 1: a stretch ends where too few words are equal.
REPLACED = -1.5


def seed_hashes(words: Words, masks: tuple[str, ...] = MASKS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, the seed that begins at each word, and whether its window fits into the text."""
    left = np.repeat(words.first[1:], words.counts) - np.arange(len(words.hashes))
    padded = np.append(words.hashes, np.zeros(max(map(len, masks)), np.uint64))
    for number, mask in enumerate(masks):
        out = np.full(len(words.hashes), number, dtype=np.uint64)
        for place in (i for i, bit in enumerate(mask) if bit == "1"):
            out = (out ^ padded[place : place + len(out)]) * STEP
            out ^= out >> np.uint64(32)
        yield mix(out), left >= len(mask)


def _seeds(table: DataFrame, bitmap: np.ndarray | None = None) -> DataFrame:
    """``key``, ``seed`` and ``at`` (word number) of every seed whose bit is set in the bitmap."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keys = as_texts(batch["text"]), batch["key"].to_numpy()
            for a, b in slices(texts):
                words = hash_words(texts.slice(a, b - a))
                for seeds, whole in seed_hashes(words):
                    if bitmap is not None:
                        bits = seeds & np.uint64(8 * len(bitmap) - 1)
                        whole &= (bitmap[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    at = np.flatnonzero(whole)
                    if len(at):
                        text = np.searchsorted(words.first, at, side="right") - 1
                        yield pa.RecordBatch.from_pydict({"key": keys[a:b][text], "seed": seeds[at].view(np.int64), "at": at - words.first[text]})

    return table.select("key", "text").mapInArrow(find, "key long, seed long, at long")


def _seed_bitmap(seeds: DataFrame) -> np.ndarray:
    """A bit for each seed, with at least sixteen bits a seed: its size follows the benchmark alone."""
    size = 1 << max(16, (16 * seeds.count()).bit_length())
    byte = F.expr(f"shiftright(seed & {size - 1}, 3)")
    rows = seeds.groupBy(byte.alias("byte")).agg(F.bit_or(F.expr("shiftleft(1, cast(seed & 7 as int))")).alias("bits")).toPandas()
    bitmap = np.zeros(size >> 3, dtype=np.uint8)
    bitmap[rows["byte"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).astype(np.uint8)
    return bitmap


def best_overlap(equal: np.ndarray) -> tuple[int, int, int]:
    """Start, length and number of equal words of the best-scoring stretch of an alignment."""
    total = np.append(0, np.cumsum(np.where(equal, 1.0, REPLACED)))
    lowest = np.minimum.accumulate(total)
    end = int(np.argmax(total - lowest))
    start = int(np.argmin(total[: end + 1]))
    return start, end - start, int(equal[start:end].sum())


def _verify(min_equal: int) -> callable:
    def overlaps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            found = []
            for row in frame.itertuples(index=False):
                doc, item = (hash_words(as_texts(pa.array([t]))).hashes for t in (row.text, row.item_text))
                best = (0, 0, 0)
                for shift in row.shifts:
                    a, b = max(0, shift), min(len(doc), shift + len(item))
                    start, length, equal = best_overlap(doc[a:b] == item[a - shift : b - shift])
                    best = max(best, (equal, -length, -(a + start)))
                if best[0] >= min(min_equal, len(item)):
                    found.append((row.doc_id, row.item_id, -best[2], -best[1], best[0]))
            frame = pd.DataFrame(found, columns=["doc_id", "item_id", "first_word", "n_words", "n_equal"])
            yield frame.astype({"doc_id": "Int64", "item_id": "Int64"})

    return overlaps


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_equal: int = 12) -> DataFrame:
    """Documents that hold benchmark text, one row per document row and item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other columns
    are ignored.  An overlap is a stretch without insertions in which at least ``min_equal`` words, or
    all words of a shorter item, are equal and at most two in five are replaced.  Returns ``doc_id``,
    ``item_id``, ``first_word`` and ``n_words`` (the stretch in the document) and ``n_equal``.  Null or
    empty texts, and items too short for a seed (fewer than eight words), overlap with nothing.
    """
    key = F.xxhash64("doc_id", "text").alias("key")
    items = stored(benchmark.select(F.xxhash64("item_id", "text").alias("key"), F.col("item_id").cast("long"), "text").distinct(), "benchmark-items")
    item_seeds = stored(_seeds(items).distinct(), "benchmark-seeds")
    hits = _seeds(docs.select(key, "text"), _seed_bitmap(item_seeds))
    others = item_seeds.select("seed", F.col("key").alias("item"), F.col("at").alias("item_at"))
    aligned = hits.join(small(others), "seed").groupBy("key", "item").agg(F.collect_set(F.col("at") - F.col("item_at")).alias("shifts"))
    aligned = stored(aligned.join(small(items.select(F.col("key").alias("item"), "item_id", F.col("text").alias("item_text"))), "item"), "benchmark-hits")
    rows = docs.select(key, F.col("doc_id").cast("long"), "text").join(small(aligned), "key").drop("key", "item")
    return rows.mapInPandas(_verify(min_equal), "doc_id long, item_id long, first_word long, n_words long, n_equal long")


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark text, with all their columns."""
    own = free_prefix(docs)
    row = F.xxhash64("doc_id", "text")
    found = benchmark_overlaps(docs.select(row.alias("doc_id"), "text"), benchmark)
    found = stored(found.select(F.col("doc_id").alias(f"{own}found")).distinct(), "benchmark-documents")
    return docs.join(small(found), row == F.col(f"{own}found"), "left_anti")


def find_benchmark_text(spark: SparkSession, folder: str) -> DataFrame:
    """Overlaps of ``documents`` with ``benchmark``."""
    return benchmark_overlaps(*(spark.read.parquet(f"{folder}/{table}.parquet") for table in ("documents", "benchmark")))
