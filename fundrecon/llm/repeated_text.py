"""Removal of passages that already stand elsewhere in the corpus, by windows of doubling length.

A window of words can only occur twice if the shorter windows inside it do.  The search therefore starts
with short windows and doubles their length: only those that repeat at one length are looked at again at
twice that length, until the wanted length is reached or nothing repeats any more.

Each long window is represented at the shorter lengths by one of the windows inside it, the one with the
smallest hash.  Equal long windows choose equal representatives, so none is missed, and only about one
word in six starts a representative.  For each hash, a count and the smallest ID are combined before the
shuffle, so a passage that a third of all documents share costs one row per task.  What is sent back to a
document is the list of its hashes that occur nowhere else, or that occur there first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.llm.storage import stored
from fundrecon.llm.words import BYTE_VALUES, SEPARATOR, STEP, Words, as_texts, hash_words, mix, slices


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` successive values, built from two shorter runs each."""
    if length == 1:
        return hashes
    half = length // 2
    left = run_hashes(hashes, half)
    right = left if length % 2 == 0 else run_hashes(hashes, length - half)
    n = max(len(hashes) - length + 1, 0)
    return mix(left[:n] * STEP + right[half : half + n])


def best_in_runs(values: np.ndarray, width: int, better: np.ufunc) -> np.ndarray:
    """The smallest (``np.minimum``) or largest (``np.maximum``) of every ``width`` successive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = better(values[: max(len(values) - step, 0)], values[step:])
        done += step
    return values


class Windows:
    """The windows of some texts that may still repeat, after those known to be unique are left out."""

    def __init__(self, words: Words, window: int):
        self.words, self.window = words, window
        counts = np.maximum(words.counts - window + 1, 0)
        self.text = np.repeat(np.arange(len(counts)), counts)
        self.starts = np.arange(len(self.text)) + np.repeat(words.first[:-1] - np.cumsum(counts) + counts, counts)

    def values(self, length: int) -> np.ndarray:
        """The smallest hash of ``length`` words inside each window."""
        return best_in_runs(run_hashes(self.words.hashes, length), self.window - length + 1, np.minimum)[self.starts]

    def representatives(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Text and hash of every run of ``length`` words that represents at least one window."""
        width = self.window - length + 1
        inner = run_hashes(self.words.hashes, length)
        asked = np.zeros(len(inner) + width - 1, dtype=np.uint64)
        asked[self.starts + width - 1] = self.values(length)
        # A run is the smallest of a window if the largest of its windows' smallest hashes is its own.
        at = np.flatnonzero(best_in_runs(asked, width, np.maximum) == inner)
        return np.searchsorted(self.words.first, at, side="right") - 1, inner[at]

    def keep(self, chosen: np.ndarray) -> None:
        self.text, self.starts = self.text[chosen], self.starts[chosen]

    def listed(self, values: np.ndarray, lists: pa.Array) -> np.ndarray:
        """Whether each window's value stands in the list of its own text."""
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        text = np.repeat(np.arange(len(lists)), sizes).astype(np.uint64)
        entries = np.sort(pc.list_flatten(lists).to_numpy(zero_copy_only=False).view(np.uint64) ^ text * STEP)
        if len(entries) == 0:
            return np.zeros(len(values), dtype=bool)
        wanted = values ^ self.text.astype(np.uint64) * STEP
        return entries[np.minimum(np.searchsorted(entries, wanted), len(entries) - 1)] == wanted


def _open_windows(batch: pa.RecordBatch, texts: pa.Array, window: int, lengths: list[int]) -> Windows:
    windows = Windows(hash_words(texts, SEPARATOR, BYTE_VALUES), window)
    for length in lengths:
        windows.keep(~windows.listed(windows.values(length), batch[f"unique_{length}"]))
    return windows


def _level(docs: DataFrame, window: int, lengths: list[int]) -> DataFrame:
    """``hash``, ``doc_id`` and count of what represents each document's open windows at the last length."""
    *earlier, length = lengths

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_texts(batch["text"])
            for a, b in slices(texts):
                windows = _open_windows(batch.slice(a, b - a), texts.slice(a, b - a), window, earlier)
                text, values = windows.representatives(length)
                order = np.lexsort((values, text))
                text, values = text[order], values[order]
                first = np.flatnonzero(_changes(text, values))
                yield pa.RecordBatch.from_pydict(
                    {
                        "hash": values[first].view(np.int64),
                        "doc_id": batch["doc_id"].take(pa.array(text[first] + a)),
                        "n": np.diff(np.append(first, len(values))),
                    }
                )

    return docs.filter("doc_id is not null").mapInArrow(emit, "hash long, doc_id long, n long")


def _changes(*ordered: np.ndarray) -> np.ndarray:
    """Marks each entry that differs from the one before in any of the arrays."""
    changed = np.ones(len(ordered[0]), dtype=bool)
    changed[1:] = np.any([x[1:] != x[:-1] for x in ordered], axis=0)
    return changed


def _sent_home(found: DataFrame, name: str) -> DataFrame:
    # At most one entry per word of the document.
    return found.groupBy("doc_id").agg(F.collect_list("hash").alias(name))


def remove_repeats(docs: DataFrame, window: int = 20, first_length: int = 10) -> DataFrame:
    """Remove every word that lies in ``window`` successive words which also start earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id`` or further up in the same one, judged on the
    texts as they came.  Words are separated by white space and compared exactly, by 64-bit hashes.
    Returns ``doc_id``, ``text`` (the kept words joined by one space), ``n_words`` and ``n_removed``, one
    row per row of ``docs``; its other columns are ignored.  A null text has no words, and a text
    shorter than the window stays whole.  Documents without an ID have no place in the order: they keep all
    words and take none from others.  Rows that share an ID are not copies of one another.
    """
    lengths = [min(first_length, window)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    for i, length in enumerate(lengths[:-1]):
        found = _level(rows, window, lengths[: i + 1]).groupBy("hash").agg(F.sum("n").alias("n"), F.min("doc_id").alias("doc_id"))
        unique = _sent_home(found.filter("n = 1"), f"unique_{length}")
        rows = rows.join(stored(unique, "unique-windows"), "doc_id", "left")
    first = _level(rows, window, lengths).groupBy("hash").agg(F.min("doc_id").alias("doc_id"))
    rows = rows.join(stored(_sent_home(first, "first"), "first-windows"), "doc_id", "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_texts(batch["text"])
            for a, b in slices(texts):
                part = batch.slice(a, b - a)
                windows = _open_windows(part, texts.slice(a, b - a), window, lengths[:-1])
                words = windows.words
                removed = _repeated_words(windows, part["first"], part["doc_id"])
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part["doc_id"],
                        "text": kept_text(words, ~removed),
                        "n_words": words.counts,
                        "n_removed": np.diff(np.append(0, np.cumsum(removed))[words.first]),
                    }
                )

    return rows.mapInArrow(remove, "doc_id long, text string, n_words long, n_removed long")


def _repeated_words(windows: Windows, first: pa.Array, ids: pa.Array) -> np.ndarray:
    """Which words lie in a window that is not the first of its kind."""
    windows.keep(ids.is_valid().to_numpy(zero_copy_only=False)[windows.text])
    values = windows.values(windows.window)
    order = np.lexsort((windows.starts, values, windows.text))
    earliest = np.zeros(len(values), dtype=bool)
    earliest[order] = _changes(windows.text[order], values[order])
    again = windows.starts[~(earliest & windows.listed(values, first))]
    cover = np.zeros(len(windows.words.hashes) + 1, dtype=np.int64)
    cover[again] += 1
    cover[again + windows.window] -= 1
    return np.cumsum(cover)[:-1] > 0


def kept_text(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    text_stops = words.text_starts[1:][words.text_of_word]
    starts, stops = words.starts[kept], np.minimum(words.stops + 1, text_stops)[kept]
    edge = np.zeros(len(words.data) + 1, dtype=np.int8)
    edge[starts] += 1
    edge[stops] -= 1
    chosen = np.cumsum(edge[:-1], dtype=np.int8).view(bool)
    data = np.where(SEPARATOR[words.data], np.uint8(32), words.data)[chosen].tobytes()
    ends = np.append(0, np.cumsum(chosen))[words.text_starts]
    return pa.array([data[a:b].rstrip(b" ").decode() for a, b in zip(ends[:-1], ends[1:])], pa.string())


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in each document after every passage of 20 words is kept only where it stands first."""
    kept = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
