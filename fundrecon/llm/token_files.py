"""Token IDs of documents in seekable zstandard files.

Each file holds the documents of one range of IDs, ascending.  Every document is a zstandard frame of
its own (its token IDs as little-endian unsigned 32-bit integers, with the frame's content checksum),
so a reader decompresses only the documents it wants.  One more frame holds the document IDs.  The
file ends with the seek table of the public seekable format: a skippable frame that lists every
frame's compressed size, decompressed size and checksum, followed by the frame count and a magic
number.
"""

from __future__ import annotations

import functools
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundrecon.llm.storage import stored
from fundrecon.llm.words import BYTE_VALUES, SEPARATOR, as_texts, hash_runs, slices, text_bytes
from fundrecon.sources.store import work_folder

SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
ENTRY = np.dtype([("compressed", "<u4"), ("decompressed", "<u4"), ("checksum", "<u4")])
DOCUMENT = np.dtype([("known", "u1"), ("doc_id", "<i8")])

#: Last bytes of the UTF-8 forms of white space beyond ASCII.  A piece never ends behind one of them.
_WIDE_SPACE_ENDS = np.zeros(256, dtype=bool)
_WIDE_SPACE_ENDS[[0x85, 0xA0, 0x9F, 0xA8, 0xA9, 0xAF, *range(0x80, 0x8B)]] = True

_LETTER = np.array([chr(i).isascii() and chr(i).isalpha() for i in range(256)])
#: ASCII signs that end a run of letters.  The bar stands inside the special token <|endoftext|>.
_SIGN = np.array([33 <= i < 127 and not chr(i).isalnum() and chr(i) != "|" for i in range(256)])


def open_path(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return pa.fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (pa.fs.LocalFileSystem(), path)


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece of text once.

    A piece begins where white space follows other text, or another sign follows a letter.  The
    tokenizer's own split pattern never joins text across such a place, so the pieces' IDs one after
    another are the text's IDs.
    """

    def __init__(self, tokenizer_file: str, max_pieces: int = 2_000_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.max_pieces = Tokenizer.from_file(tokenizer_file), max_pieces
        # In a byte-level vocabulary every character of a token stands for one byte.
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._forget()

    def _forget(self) -> None:
        self.keys, self.at, self.n = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0

    def _encoded(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The IDs of pieces that may stand next to each other, and the number of each piece's IDs."""
        groups = [b"".join(pieces[i : i + 200]).decode() for i in range(0, len(pieces), 200)]
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(groups, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.uint32), *found])
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))) + 1
        return ids, np.diff(ends, prepend=0)

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        # Pieces that begin with a space keep apart when joined; the others are encoded one by one.
        spaced = np.fromiter((p[0] == 32 and 32 < p[-1] < 128 for p in pieces), bool, len(pieces))
        joined, joined_n = self._encoded([p for p, s in zip(pieces, spaced) if s])
        alone = [e.ids for e in self.tokenizer.encode_batch_fast([p.decode() for p, s in zip(pieces, spaced) if not s], add_special_tokens=False)]
        ids = np.concatenate([joined, np.fromiter((i for x in alone for i in x), np.uint32)])
        n = np.concatenate([joined_n, np.fromiter(map(len, alone), np.int64, len(alone))])
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : self.used + len(ids)] = ids
        keys = np.concatenate([self.keys, hashes[spaced], hashes[~spaced]])
        at = np.concatenate([self.at, (self.used + np.cumsum(n) - n).astype(np.int32)])
        order = np.argsort(keys, kind="stable")
        self.keys, self.at, self.n = keys[order], at[order], np.concatenate([self.n, n.astype(np.int32)])[order]
        self.used += len(ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token IDs of the texts one after another, and each text's number of them."""
        data, bounds = text_bytes(texts)
        if len(data) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        begins = np.zeros(len(data), dtype=bool)
        space, letter = SEPARATOR[data], _LETTER[data]
        begins[1:] = (space[1:] & ~space[:-1] & ~_WIDE_SPACE_ENDS[data[:-1]]) | (letter[:-1] & _SIGN[data[1:]])
        begins[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins)
        stops = np.append(starts[1:], len(data))
        hashes, where, piece = np.unique(hash_runs(data, starts, stops, BYTE_VALUES), return_index=True, return_inverse=True)
        if len(self.keys) + len(hashes) > self.max_pieces:
            self._forget()
        missing = ~np.isin(hashes, self.keys, assume_unique=True)
        if missing.any():
            raw, at = data.tobytes(), where[missing]
            self._learn(hashes[missing], [raw[a:b] for a, b in zip(starts[at].tolist(), stops[at].tolist())])
        index = np.searchsorted(self.keys, hashes)[piece]
        sizes = self.n[index]
        heads = np.cumsum(sizes, dtype=np.int64)
        ids = self.ids[np.repeat(self.at[index] - heads + sizes, sizes) + np.arange(heads[-1])]
        ends = np.append(0, heads)[np.searchsorted(starts, bounds)]
        return ids, np.diff(ends)


@functools.cache
def shared_encoder(tokenizer_file: str) -> PieceEncoder:
    """One encoder for all tasks of a Python process, so later tasks know the pieces of earlier ones."""
    return PieceEncoder(tokenizer_file)


class TokenFileWriter:
    """Writes one file, frame by frame."""

    def __init__(self, sink):
        self.sink, self.entries = sink, []
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True, write_content_size=True)
        self.documents: list[tuple[int, int]] = []

    def _frame(self, raw: bytes) -> None:
        packed = self.compressor.compress(raw)
        self.sink.write(packed)
        self.entries.append((len(packed), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((doc_id is not None, doc_id or 0))
        self._frame(ids.astype("<u4").tobytes())

    def finish(self) -> None:
        self._frame(np.array(self.documents, DOCUMENT).tobytes())
        table = np.array(self.entries, ENTRY).tobytes()
        footer = len(self.entries).to_bytes(4, "little") + b"\x80" + SEEKABLE_MAGIC.to_bytes(4, "little")
        head = SKIPPABLE_MAGIC.to_bytes(4, "little") + (len(table) + len(footer)).to_bytes(4, "little")
        self.sink.write(head + table + footer)


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str):
        fs, inner = open_path(path)
        self.source = fs.open_input_file(inner)
        size = self.source.size()
        footer = self.source.read_at(9, size - 9)
        if int.from_bytes(footer[5:], "little") != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        n = int.from_bytes(footer[:4], "little")
        self.entries = np.frombuffer(self.source.read_at(n * ENTRY.itemsize, size - 9 - n * ENTRY.itemsize), ENTRY)
        self.at = np.cumsum(self.entries["compressed"], dtype=np.int64) - self.entries["compressed"]
        self.decompressor = zstandard.ZstdDecompressor()
        self.documents = np.frombuffer(self._frame(n - 1), DOCUMENT)

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self.source.close()

    def __len__(self) -> int:
        return len(self.documents)

    def _frame(self, i: int) -> bytes:
        entry = self.entries[i]
        raw = self.decompressor.decompress(self.source.read_at(int(entry["compressed"]), int(self.at[i])))
        if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"frame {i} is damaged")
        return raw

    def doc_id(self, i: int) -> int | None:
        known, doc_id = self.documents[i]
        return int(doc_id) if known else None

    def ids(self, i: int) -> np.ndarray:
        """The token IDs of the file's document ``i``; no other document is decompressed."""
        return np.frombuffer(self._frame(i), "<u4")


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode every whole text and write the files; return one row per file.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Documents are ordered by
    ``doc_id``, null first, and equal IDs by text, so repeated rows stay as they are.  A null or
    empty text gives only ``end_id``.  An empty table gives no file.  Returns ``part`` (ascending with
    the documents), ``path``, ``documents`` and ``tokens``.  The listing names only files of tasks
    that succeeded; a task that is run again writes a file of a new name.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, inner = open_path(folder)
        encoder, writer, tokens = shared_encoder(tokenizer_file), None, 0
        part = TaskContext.get().partitionId()
        path = f"part-{part:06d}-{uuid.uuid4().hex}.tokens"
        for batch in batches:
            texts, doc_ids = as_texts(batch["text"]), batch["doc_id"].to_pylist()
            for a, b in slices(texts):
                if writer is None:
                    fs.create_dir(inner, recursive=True)
                    writer = TokenFileWriter(fs.open_output_stream(f"{inner}/{path}"))
                ids, sizes = encoder.encode(texts.slice(a, b - a))
                at = 0
                for doc_id, n in zip(doc_ids[a:b], sizes.tolist()):
                    writer.add(doc_id, np.append(ids[at : at + n], np.uint32(end_id)))
                    at += n
                tokens += len(ids) + b - a
        if writer is not None:
            writer.finish()
            writer.sink.close()
            yield pa.RecordBatch.from_pydict(
                {"part": [part], "path": [f"{folder}/{path}"], "documents": [len(writer.documents)], "tokens": [tokens]}
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("_tie", F.xxhash64("text"))
    ordered = rows.repartitionByRange("doc_id", "_tie").sortWithinPartitions("doc_id", "_tie").drop("_tie")
    return stored(ordered.mapInArrow(write, "part long, path string, documents long, tokens long"), "token-listing")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the listed files, read back from them.

    Returns ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids_crc32``
    (of the IDs as little-endian unsigned 32-bit integers).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                with TokenFile(path) as file:
                    sizes = file.entries["decompressed"][: len(file)].astype(np.int64) // 4
                    yield pa.RecordBatch.from_pydict(
                        {
                            "doc_id": pa.array([file.doc_id(i) for i in range(len(file))], pa.int64()),
                            "start": start + np.cumsum(sizes) - sizes,
                            "n_tokens": sizes,
                            "ids_crc32": pa.array([zlib.crc32(file.ids(i)) for i in range(len(file))], pa.int64()),
                        }
                    )

    # One row per file: the running total is over a short listing.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    listed = files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    spread = listed.select("path", "start").repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of ``documents`` and describe every document from the files."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return read_token_files(write_token_files(docs, work_folder(spark, "token-files"), tokenizer_path(), end_id=2))
