"""Exact Jaccard join of word-shingle sets, using the relations between similar sets.

Equal sets count once.  Candidate sets are brought together through shared rare shingles, and each
group of candidates is joined in one place or, if it is large, block by block.  Within a group an index
lists the sets that hold each shingle by position in size order, so the part of a list that cannot
qualify is skipped.  Every link is found; as a large group has very many, each set's are counted.  The overlaps of a set are not counted anew: they follow from those of a similar
set by the few shingles in which the two differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundrecon.llm.storage import free_prefix, small, stored
from fundrecon.llm.words import STEP, as_texts, hash_words, mix, slices, window_hashes
from fundrecon.operators.graph import connected_components

#: Shingles of the sets in half of what one task compares at once.
BLOCK = 500_000


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text in ascending order, their number, and a hash of each set."""
    hashes, text = window_hashes(hash_words(texts), words)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    first = np.ones(len(hashes), dtype=bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[first], text[first]
    sizes = np.bincount(text, minlength=len(texts))
    prints = mix(sizes.astype(np.uint64))
    if len(hashes):
        some = sizes > 0
        prints[some] ^= np.add.reduceat(mix(hashes * STEP), (np.cumsum(sizes) - sizes)[some])
    return hashes, sizes, mix(prints)


def _missing(n: np.ndarray | Column, percent: int):
    """How many shingles of a set of ``n`` a set linked to it can lack."""
    if isinstance(n, Column):
        return F.floor(n * (100 - percent) / 100).cast("int")
    return n * (100 - percent) // 100


def _sampled(n: np.ndarray, percent: int) -> np.ndarray:
    """How many of a set's first common shingles must lie in its sample, for a partner of any size."""
    lacking = _missing(n, percent)
    return np.minimum(n - lacking, np.maximum(lacking, 8))


def _sketch(words: int, percent: int):
    """Per document: a hash of the row, its set's hash and size, and a sample of its shingles.

    The sample is the start of the set in hash order: as many shingles as a partner can lack, and
    ``shared`` more.  Two linked sets have at least ``shared`` shingles in both samples, for the smallest
    partner the size allows.  Of equal sets at hand only one gives its sample.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_texts(batch["text"])
            for a, b in slices(texts):
                hashes, sizes, prints = shingle_sets(texts.slice(a, b - a), words)
                _, once = np.unique(prints, return_index=True)
                kept = np.zeros(len(sizes), dtype=np.int64)
                kept[once] = (_missing(sizes, percent) + _sampled(sizes, percent))[once]
                smallest = -(-sizes * percent // 100)
                shared = np.maximum(_sampled(smallest, percent), 1)
                ends = np.cumsum(kept)
                at = np.repeat(np.cumsum(sizes) - sizes - ends + kept, kept) + np.arange(int(ends[-1]))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"][a:b],
                        "key": batch["key"][a:b],
                        "node": prints.view(np.int64),
                        "n": sizes.astype(np.int32),
                        "shared": shared.astype(np.int32),
                        "sample": pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), hashes[at].view(np.int64)),
                    }
                )

    return sketch, "doc_id long, key long, node long, n int, shared int, sample array<long>"


def _candidate_groups(sketches: DataFrame) -> DataFrame:
    """``node`` and ``component``: sets that share a shingle among the rarest of their samples.

    A set's rarest shingles, one more than its sample can lose, include one of each partner's.
    Shingles that no other set holds are rarest of all, so a set with many of them has no partner.
    """
    rows = sketches.select("node", "shared", F.size("sample").alias("size"), F.explode("sample").alias("shingle"))
    rows = rows.repartition("shingle").dropDuplicates(["shingle", "node"])
    common = rows.withColumn("sets", F.count("*").over(Window.partitionBy("shingle"))).filter("sets > 1")
    of_set = Window.partitionBy("node")
    ranked = common.withColumn("place", F.row_number().over(of_set.orderBy("sets", "shingle")) + F.col("size") - F.count("*").over(of_set))
    rare = ranked.filter("place <= size - shared + 1").select("node", "shingle")
    least = F.min("node").over(Window.partitionBy("shingle")).alias("dst")
    edges = stored(rare.select(F.col("node").alias("src"), least).filter("src <> dst").distinct(), "shingle-edges")
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    return connected_components(nodes, edges)


def links_within(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Every link of the group once: a set, and the sets no larger than it that it is linked to.

    A link joins sets ``i`` and ``j`` with ``100 * |i & j| >= percent * |i | j|``.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    _, number = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    # The sets of each token, ascending in size, as one number for both.
    index = np.sort(number * len(sets) + np.repeat(np.arange(len(sets)), sizes))
    own = np.split(number, np.cumsum(sizes)[:-1])

    def held(which: np.ndarray, low: int, high: int) -> np.ndarray:
        """For each set from ``low`` to ``high``, how many of the tokens it holds."""
        starts, ends = (np.searchsorted(index, which * len(sets) + place) for place in (low, high))
        lengths = ends - starts
        total = np.cumsum(lengths)
        at = np.repeat(starts - total + lengths, lengths) + np.arange(int(total[-1]) if len(total) else 0)
        return np.bincount(index[at] % len(sets) - low, minlength=high - low)

    lows = np.searchsorted(sizes, -(-sizes * percent // 100))
    highs = np.searchsorted(sizes, sizes * 100 // percent + 1)
    base, first, last, answers = None, 0, 0, None
    for i, low in enumerate(lows):
        if low == i and highs[i] == i + 1:
            continue
        gone = new = own[i]
        if i < last:
            gone, new = np.setdiff1d(base, own[i], assume_unique=True), np.setdiff1d(own[i], base, assume_unique=True)
        if i >= last or len(gone) + len(new) >= len(own[i]):
            # Later sets that can be like this one ask for no others than these.
            base, first, last = own[i], low, highs[i]
            answers = held(base, first, last)
            both = answers[: i - low]
        else:
            both = answers[low - first : i - first] - held(gone, low, i) + held(new, low, i)
        linked = low + np.flatnonzero(100 * both >= percent * (sizes[i] + sizes[low:i] - both))
        if len(linked):
            yield int(order[i]), order[linked]


def _join_groups(words: int, percent: int):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links that connect what all links connect, and for each set the rows that it is linked to."""
        current, members, sets, seen = None, [], [], set()

        def finish() -> Iterator[pa.RecordBatch]:
            if len(sets) < 2:
                return
            nodes, copies, blocks, home = (np.array(x) for x in zip(*members))
            group, counts, links = np.arange(len(sets)), np.zeros(len(sets), np.int64), []
            for i, linked in links_within(sets, percent):
                # Two sets of one block meet in several places and are counted in one.
                here = linked[(blocks[linked] != blocks[i]) | home[i]]
                counts[i] += copies[here].sum()
                counts[here] += copies[i]
                _, once = np.unique(group[linked], return_index=True)
                for j in linked[once]:
                    if group[j] != group[i]:
                        links.append((i, j))
                        group[group == group[j]] = group[i]
            some = np.flatnonzero(counts)
            a, b = nodes[np.array(links, dtype=np.int64).reshape(-1, 2)].T
            yield pa.RecordBatch.from_pydict(
                {
                    "src": np.append(a, nodes[some]),
                    "dst": pa.array(np.append(b, nodes[some]), mask=np.arange(len(a) + len(some)) >= len(a)),
                    "rows": np.append(np.zeros_like(a), counts[some]),
                }
            )

        for batch in batches:
            texts, keys = as_texts(batch["text"]), list(zip(*(batch[c].to_pylist() for c in ("cluster", "a", "b"))))
            found = list(zip(*(batch[c].to_pylist() for c in ("node", "copies", "own", "home"))))
            for a, b in slices(texts):
                hashes, sizes, _ = shingle_sets(texts.slice(a, b - a), words)
                for i, one in enumerate(np.split(hashes, np.cumsum(sizes)[:-1]), a):
                    if keys[i] != current:
                        yield from finish()
                        current, members, sets, seen = keys[i], [], [], set()
                    # A row that is repeated brings its set again.
                    if found[i] not in seen:
                        seen.add(found[i])
                        members.append(found[i])
                        sets.append(one)
        yield from finish()

    return join


def jaccard_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are linked, over any number of links.

    Two documents are linked if their sets' intersection is at least ``percent`` percent of the union.
    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A text with fewer words is one
    shingle; a null text, or one without words, has an empty set and no links.  Returns one row per row
    of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID of the group; null only if
    no member has an ID), ``n_links``, the number of other rows that it is linked to, ``component``, which tells groups apart even if IDs are null or repeated (null
    for an empty set), and ``key``, a hash of the row's ID and text.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("key"))
    sketches = stored(keyed.mapInArrow(*_sketch(words, percent)), "shingle-samples")
    clusters = _candidate_groups(sketches.filter("size(sample) > 0"))
    sets = sketches.filter("n > 0").groupBy("node").agg(F.min("key").alias("key"), F.max("n").alias("n"), F.min("doc_id").alias("least"), F.count("*").alias("copies"))
    sets = stored(sets.join(clusters.withColumnRenamed("component", "cluster"), "node", "left"), "distinct-sets")

    sizes = sets.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
    members = stored(sets.filter("cluster is not null").join(sizes, "cluster").select("key", "node", "copies", "cluster", "blocks"), "candidate-sets")
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), own))
    placed = keyed.select("key", "text").join(small(members), "key").select("node", "copies", "cluster", "blocks", "text", own.alias("own"), F.explode(others).alias("other"))
    place = ["cluster", "a", "b"]
    home = (F.col("other") == (F.col("own") + 1) % F.col("blocks")).alias("home")
    pairs = placed.select("cluster", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "node", "copies", "own", home, "text")
    joined = pairs.repartition(*place).sortWithinPartitions(*place).mapInArrow(_join_groups(words, percent), "src long, dst long, rows long")
    found = stored(joined, "shingle-links")
    links = found.filter("dst is not null").select("src", "dst")
    counted = found.filter("dst is null").groupBy(F.col("src").alias("node")).agg(F.sum("rows").alias("linked"))

    linked = connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")).distinct(), links)
    named = sets.select("node", "least", "copies").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = named.join(counted, "node", "left").withColumn("n_links", F.col("copies") - 1 + F.coalesce("linked", F.lit(0)))
    named = stored(named, "linked-sets")
    groups = named.select("node", "component", "n_links").join(named.groupBy("component").agg(F.min("least").alias("component_id")), "component")
    rows = sketches.select("doc_id", "key", F.col("n").cast("long").alias("n_shingles"), "node")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    joined = rows.join(groups, "node", "left")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "component", "key")


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` from each group of linked documents, the one of smallest ID, with all columns.

    Rows that are equal in ID and text are copies too.  Rows without words all stay.
    """
    own = free_prefix(docs)
    groups = stored(jaccard_groups(docs, words, percent).filter("n_shingles > 0"), "near-copies")
    rows = groups.groupBy("component", "key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    first = rows.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first"))
    marked = rows.join(first, "component").withColumn("stays", F.col("key") == F.col("first.key"))
    # Of a chosen row that is repeated, all leave and one comes back.
    gone = stored(marked.filter("not stays or copies > 1").select(F.col("key").alias(f"{own}key"), "stays"), "near-copies-gone")
    key = F.xxhash64("doc_id", "text") == F.col(f"{own}key")
    kept = docs.join(small(gone, 1_000_000), key, "left_anti")
    again = gone.filter("stays").drop("stays")
    if again.isEmpty():
        return kept
    return kept.unionByName(docs.join(small(again, 1_000_000), key).dropDuplicates([f"{own}key"]).select(*docs.columns))


def link_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group the rows of ``documents`` by sets of four-word shingles that are 85 percent equal."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return jaccard_groups(docs, words=4, percent=85).drop("component", "key")
