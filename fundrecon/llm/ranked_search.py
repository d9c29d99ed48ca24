"""Ranked search, one term after another, with a limit on the documents that are kept track of.

The texts are met in shards.  For each query the rarest term comes first: every document that holds it
gets an accumulator for its score.  Once the terms left could not lift a new document over the k-th best
score so far, no further accumulators are made; the common terms only update those that exist.
Scores are whole numbers from statistics of the whole corpus, so the best of all shards are the exact
answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundrecon.llm.storage import stored
from fundrecon.llm.words import as_texts, hash_words, slices

#: Bytes that stand between terms: ASCII other than letters and digits.
TERM_GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Query terms that a task holds at once; a larger set of queries is answered in blocks.
BLOCK_TERMS = 1_000_000


def count_terms(texts: pa.Array, asked: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and count of each text's distinct terms, in order, and each text's number of terms.

    With ``asked``, sorted hashes, only those are counted and terms are given as places in it.
    """
    words = hash_words(texts, TERM_GAP)
    text, terms = words.text_of_word, words.hashes
    if asked is not None:
        at = np.minimum(np.searchsorted(asked, terms), len(asked) - 1)
        known = asked[at] == terms
        text, terms = text[known], at[known]
    order = np.lexsort((terms, text))
    text, terms = text[order], terms[order]
    new = np.ones(len(terms), dtype=bool)
    new[1:] = (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return text[first], terms[first], np.diff(np.append(first, len(terms))), words.counts


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = as_texts(batch["text"])
        for a, b in slices(texts):
            text, terms, counts, _ = count_terms(texts.slice(a, b - a))
            yield pa.RecordBatch.from_pydict({"item_id": batch["item_id"].take(pa.array(text + a)), "term": terms.view(np.int64), "n": counts})


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = as_texts(batch["text"])
        found, n_docs, n_terms = [np.zeros(0, np.uint64)], 0, 0
        for a, b in slices(texts):
            _, terms, _, sizes = count_terms(texts.slice(a, b - a))
            found.append(terms)
            n_docs, n_terms = n_docs + int((sizes > 0).sum()), n_terms + int(sizes.sum())
        terms, df = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_pydict({"term": terms.view(np.int64), "df": df, "n_terms": np.zeros_like(df)})
        yield pa.RecordBatch.from_pydict({"term": pa.array([None], pa.int64()), "df": [n_docs], "n_terms": [n_terms]})


class Shard:
    """Which documents of one batch hold each asked term, and what the term adds to their scores."""

    def __init__(self, texts: pa.Array, ids: np.ndarray, asked: np.ndarray, n_docs: int, n_terms: int):
        found, lengths = [(np.zeros(0, np.int64),) * 3], []
        for a, b in slices(texts):
            text, terms, counts, sizes = count_terms(texts.slice(a, b - a), asked)
            found.append((terms, text + a, counts))
            lengths.append(sizes)
        terms, places, counts = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(terms, kind="stable")
        terms, self.places, counts = terms[order], places[order], counts[order]
        size = 25 + 75 * np.concatenate([np.zeros(0, np.int64), *lengths]) * n_docs // max(n_terms, 1)
        self.gains = 1_000_000_000 * counts // (1000 * counts + 8 * size[self.places])
        self.first = np.searchsorted(terms, np.arange(len(asked) + 1))
        self.highest = np.zeros(len(asked), dtype=np.int64)
        np.maximum.at(self.highest, terms, self.gains)
        self.ids = ids

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` best documents that score at least ``least``; ``terms`` come rarest first."""
        present = self.highest[terms] > 0
        terms, weights = terms[present], weights[present]
        bounds = weights * self.highest[terms]
        every = left = int(bounds.sum())
        totals, used = np.zeros(len(self.ids), dtype=np.int64), 0
        for used, (term, weight, bound) in enumerate(zip(terms, weights, bounds.tolist())):
            # A document without an accumulator can still reach ``left``; equal scores rank by ID.
            if left < least or (k <= len(totals) and left < every - left and left < np.partition(totals, -k)[-k]):
                break
            mine = slice(self.first[term], self.first[term + 1])
            totals[self.places[mine]] += weight * self.gains[mine]
            left -= bound
        else:
            used = len(terms)
        alive = np.flatnonzero(totals)
        scores = totals[alive]
        for term, weight in zip(terms[used:], weights[used:]):
            mine = slice(self.first[term], self.first[term + 1])
            places = self.places[mine]
            at = np.minimum(np.searchsorted(places, alive), len(places) - 1)
            scores += np.where(places[at] == alive, weight * self.gains[mine][at], 0)
        good = scores >= max(least, 1)
        alive, scores = alive[good], scores[good]
        order = np.lexsort((self.ids[alive], -scores))[:k]
        return alive[order], scores[order]


def _search(docs: DataFrame, block: pa.Table, k: int, n_docs: int, n_terms: int) -> DataFrame:
    """The best documents of every task for each query of ``block``."""
    ends = np.cumsum(pc.list_value_length(block["terms"]).to_numpy())[:-1]
    terms, weights = (pc.list_flatten(block[c].combine_chunks()).to_numpy() for c in ("terms", "weights"))
    asked, terms = np.unique(terms.view(np.uint64), return_inverse=True)
    queries = list(zip(np.split(terms, ends), np.split(weights, ends)))
    item_ids = block["item_id"].combine_chunks()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            ids = pc.fill_null(batch["doc_id"], np.iinfo(np.int64).min).to_numpy()
            shard = Shard(as_texts(batch["text"]), ids, asked, n_docs, n_terms)
            for i, (terms, weights) in enumerate(queries):
                ids, scores = best[i]
                places, new = shard.best(terms, weights, k, int(scores[-1]) if len(scores) == k else 0)
                ids, scores = np.append(ids, shard.ids[places]), np.append(scores, new)
                order = np.lexsort((ids, -scores))[:k]
                best[i] = ids[order], scores[order]
        ids, scores = (np.concatenate(x) for x in zip(*best))
        item = item_ids.take(pa.array(np.repeat(np.arange(len(best)), [len(x) for x, _ in best])))
        missing = ids == np.iinfo(np.int64).min
        yield pa.RecordBatch.from_pydict({"item_id": item, "doc_id": pa.array(ids, mask=missing), "score": scores})

    return docs.mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for each item's text, exactly.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns are
    ignored.  Terms are runs of letters, digits and characters beyond ASCII, with A-Z folded; a term weighs
    more the fewer documents hold it, counts less the more often it repeats in a document, and counts
    less in long documents.  A term that an item repeats counts each time.  Returns ``item_id``,
    ``rank`` from 1, ``doc_id`` and ``score``; equal scores rank by ID, null first.  Only documents with a
    score above 0 are results, so null and empty texts have none.  Every row of ``docs`` is a document.
    Equal rows of ``items`` count once; different texts under one ID are searched for together.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counted = docs.select("text").mapInArrow(_statistics, "term long, df long, n_terms long")
    statistics = stored(counted.groupBy("term").agg(F.sum("df").alias("df"), F.sum("n_terms").alias("n_terms")), "term-statistics")
    total = statistics.filter("term is null").first()
    n_docs, n_terms = (total.df, total.n_terms) if total else (0, 0)

    texts = items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    words = texts.mapInArrow(_query_terms, "item_id long, term long, n long").groupBy("item_id", "term").agg(F.sum("n").alias("n"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    weighed = words.join(statistics.filter("term is not null"), "term").select("item_id", F.struct("df", "term", (F.col("n") * weight).alias("weight")).alias("t"))
    terms = weighed.groupBy("item_id").agg(F.sort_array(F.collect_list("t")).alias("t"))  # at most the words of one item
    asked = stored(terms.select("item_id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights")), "query-terms")
    blocks = (asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS + 1
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for number in range(blocks):
        block = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).toArrow()
        found = found.union(stored(_search(docs, block, k, n_docs, n_terms), "search-results")) if len(block) else found
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def find_related_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every benchmark item, the ten documents of the corpus that match it best."""
    return rank_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
