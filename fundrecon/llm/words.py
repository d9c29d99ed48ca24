"""Word hashing for whole Arrow batches of text.

A word is a run of bytes other than space and the control characters 0x09-0x0D, with A-Z folded to
a-z.  Every word becomes a 64-bit hash computed with array operations over the batch's UTF-8 bytes,
so no Python code runs per word.  Hashes depend on the word alone: they are equal in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RANDOM = np.random.RandomState(20240501)
BYTE_VALUES = (_RANDOM.randint(0, 2**32, 256, dtype=np.uint64) << np.uint64(32)) | _RANDOM.randint(
    0, 2**32, 256, dtype=np.uint64
)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = FOLDED_VALUES[97:123]
STEP = np.uint64(0x9E3779B97F4A7C15)
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[32, 9, 10, 11, 12, 13]] = True

#: Text handled at once; the arrays built beside it take about forty times as much memory.
SLICE_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def as_texts(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One array of large strings; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    return pc.fill_null(column.cast(pa.large_string()), "")


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts take about ``max_bytes`` together; a longer text is a range of its own."""
    if len(texts) == 0:
        return
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield at, to
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts one after another, and where each text begins (plus the end)."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


def hash_runs(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A hash of ``data[start:stop]`` for each of the ordered, disjoint, non-empty runs."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    lengths = (stops - starts).astype(np.int32)
    heads = np.cumsum(lengths, dtype=np.int64) - lengths
    place = np.arange(int(heads[-1] + lengths[-1]), dtype=np.int32) - np.repeat(heads.astype(np.int32), lengths)
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[starts] = 1
    inside[stops] -= 1
    kept = data[np.cumsum(inside[:-1], dtype=np.int8).view(bool)]
    weights = np.full(int(lengths.max()), STEP, dtype=np.uint64)
    weights[0] = 1
    np.multiply.accumulate(weights, out=weights)
    product = values[kept]
    product *= weights[place]
    return mix(np.add.reduceat(product, heads) + lengths.astype(np.uint64))


@dataclass(frozen=True)
class Words:
    """The words of some texts: those of text ``t`` are at ``first[t]:first[t + 1]`` in the other arrays.

    ``starts`` and ``stops`` are byte positions in ``data``, where text ``t`` begins at ``text_starts[t]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    first: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def hash_words(texts: pa.Array, separator: np.ndarray = SEPARATOR, values: np.ndarray = FOLDED_VALUES) -> Words:
    """Split and hash the words of every text (an array from ``as_texts`` or a slice of one).

    ``separator`` tells for each byte whether it stands between words.  With ``BYTE_VALUES`` as
    ``values``, capital letters differ from small ones.
    """
    data, text_starts = text_bytes(texts)
    outside = np.ones(len(data) + 1, dtype=bool)
    np.take(separator, data, out=outside[1:])
    begins = outside[:-1] & ~outside[1:]
    cuts = text_starts[(text_starts > 0) & (text_starts < len(data))]
    begins[cuts] = ~outside[cuts + 1]
    starts = np.flatnonzero(begins)
    ends = np.zeros(len(data) + 1, dtype=bool)
    ends[1:-1] = outside[2:] & ~outside[1:-1] if len(data) else False
    ends[cuts] = ~outside[cuts]
    ends[len(data)] = len(data) > 0 and not outside[len(data)]
    stops = np.flatnonzero(ends)
    first = np.searchsorted(starts, text_starts)
    return Words(hash_runs(data, starts, stops, values), starts, stops, first, data, text_starts)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and each run's text.

    A text with fewer words, but at least one, gives its whole word sequence as its only run.
    """
    counts = words.counts
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + words.first[:-1][text]
    left = words.first[1:][text] - at
    out = np.zeros(len(text), dtype=np.uint64)
    padded = np.append(words.hashes, np.zeros(size, np.uint64))
    for k in range(size):
        out = mix(out * STEP + np.where(left > k, padded[at + k], np.uint64(k)))
    return out, text
