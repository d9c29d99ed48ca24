"""Quality classifier: perplexity under an n-gram model of trusted text.

The model is interpolated modified Kneser-Ney over characters.  Spark counts the n-grams of trusted
text in shards by hash and joins the counts of neighbouring orders into interpolated probabilities.
Documents are scored against the finished model, and each language's own quantiles of the trusted
texts' scores decide what is kept.  A second model, of toxic text, finds passages that it expects far
more than the first one does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundrecon.llm.storage import free_prefix, small, stored
from fundrecon.llm.words import as_texts, slices, text_bytes

ORDER = 5

#: Bytes of a passage that the model of toxic text is asked about.
PASSAGE = 16

#: Text scored at once in a task.
SCORED_BYTES = 1 << 18

#: Labelled documents whose IDs every task can hold.
MAX_SENT_IDS = 5_000_000
_MASK = {n: (1 << (8 * n)) - 1 for n in range(1, ORDER + 1)}


def byte_grams(texts: pa.Array, n: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts, itself and the ``n - 1`` bytes before it as one number.

    Bytes before a text's start are zero.  The second array holds where each text begins.
    """
    data, bounds = text_bytes(texts)
    grams = data.astype(np.int64)
    place = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    for back in range(1, n):
        grams[back:] |= np.where(place[back:] >= back, data[:-back].astype(np.int64) << (8 * back), 0)
    return grams, bounds


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = as_texts(batch["text"])
        for a, b in slices(texts):
            grams, counts = np.unique(byte_grams(texts.slice(a, b - a))[0], return_counts=True)
            yield pa.RecordBatch.from_pydict({"gram": grams, "n": counts})


def _discounts(counts: DataFrame) -> tuple[float, float, float]:
    """The three discounts of an order, from how many n-grams have counts one to four."""
    row = counts.agg(*(F.sum((F.col("n") == k).cast("long")).alias(f"n{k}") for k in (1, 2, 3, 4))).first()
    n = [row[f"n{k}"] or 0 for k in (1, 2, 3, 4)]
    if not all(n[:3]):
        return 0.5, 0.5, 0.5
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(k, max(0.05, k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3))


def kneser_ney(trusted: DataFrame) -> DataFrame:
    """``order``, ``gram``, ``log2_p`` and ``log2_backoff`` of a model of the texts in column ``text``.

    ``log2_p`` is the interpolated probability of the n-gram's last byte after the others;
    ``log2_backoff`` is the weight of the lower order after the n-gram as context.  N-grams of the
    highest order count occurrences, shorter ones the distinct bytes seen before them.
    """
    top = trusted.select("text").mapInArrow(_count_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = {ORDER: stored(top, "gram-counts")}
    for n in range(ORDER - 1, 0, -1):
        shorter = counts[n + 1].groupBy(F.col("gram").bitwiseAND(F.lit(_MASK[n])).alias("gram"))
        counts[n] = stored(shorter.agg(F.count("*").alias("n")), "gram-counts")
    lower, model = None, None
    for n in range(1, ORDER + 1):
        d1, d2, d3 = _discounts(counts[n])
        discount = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        by_context = Window.partitionBy("context")
        grams = counts[n].withColumn("context", F.shiftright("gram", 8)).withColumn("total", F.sum("n").over(by_context))
        grams = grams.withColumn("rest", F.sum(discount).over(by_context) / F.col("total"))
        if lower is None:
            below = grams.withColumn("p_below", F.lit(1 / 256))
        else:
            shorter = lower.select(F.col("gram").alias("_gram"), F.col("p").alias("p_below"))
            below = grams.join(shorter, F.col("gram").bitwiseAND(F.lit(_MASK[n - 1])) == F.col("_gram"))
        p = (F.col("n") - discount) / F.col("total") + F.col("rest") * F.col("p_below")
        lower = stored(below.select("gram", "context", "rest", p.alias("p")), "gram-probabilities")
        rows = lower.select(F.lit(n).alias("order"), "gram", F.log2("p").alias("log2_p"))
        rests = lower.groupBy("context").agg(F.max(F.log2("rest")).alias("log2_backoff"))
        rests = rests.select(F.lit(-n).alias("order"), F.col("context").alias("gram"), F.col("log2_backoff").alias("log2_p"))
        model = rows.unionByName(rests) if model is None else model.unionByName(rows).unionByName(rests)
    return stored(model, "kneser-ney")


class GramModel:
    """The model as sorted arrays, for scoring in a task."""

    def __init__(self, rows: pd.DataFrame):
        self.tables = {}
        for order, table in rows.groupby("order"):
            table = table.sort_values("gram")
            self.tables[int(order)] = table["gram"].to_numpy(np.int64), table["log2_p"].to_numpy(np.float32)

    def _find(self, order: int, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, values = self.tables.get(order, (np.zeros(0, np.int64), np.zeros(0, np.float32)))
        if len(keys) == 0:
            return np.zeros(len(grams), bool), np.zeros(len(grams), np.float32)
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        return keys[at] == grams, values[at]

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """The cost in bits of each n-gram's last byte: the longest known n-gram's, with its backoffs."""
        cost = np.zeros(len(grams), dtype=np.float32)
        left = np.arange(len(grams))
        for n in range(ORDER, 0, -1):
            here = grams[left] & _MASK[n]
            known, value = self._find(n, here)
            cost[left[known]] -= value[known]
            left, here = left[~known], here[~known]
            seen, rest = self._find(-n, here >> 8)
            cost[left[seen]] -= rest[seen]
        cost[left] += 8
        return cost


def score_texts(docs: DataFrame, model: DataFrame, toxic: DataFrame) -> DataFrame:
    """Add each text's ``bits_per_byte``, log2 of its perplexity, and ``toxic_bits``.

    The latter is how many bits less the ``toxic`` model needs for the passage of ``PASSAGE`` bytes that it
    favours most.  Null or empty text has neither.  Every task gets a copy of the models: they hold each
    n-gram once, and new ones grow rare as the training text grows.
    """
    # Collected as Arrow columns: a row object for each n-gram would take many times the driver's memory.
    columns = ["order", "gram", F.col("log2_p").cast("float").alias("log2_p")]
    shared = docs.sparkSession.sparkContext.broadcast([GramModel(m.select(*columns).toArrow().to_pandas()) for m in (model, toxic)])

    # Texts stay Arrow arrays: a Python string for each would take several times their memory.
    def score(texts: pa.Array) -> pa.Array:
        (plain, toxic), array = shared.value, as_texts(texts)
        out = np.full((2, len(array)), np.nan)
        for a, b in slices(array, SCORED_BYTES):
            grams, bounds = byte_grams(array.slice(a, b - a))
            # Equal n-grams cost the same: each is looked up once.
            distinct, place = np.unique(grams, return_inverse=True)
            cost = plain.bits(distinct)
            some = np.flatnonzero(np.diff(bounds))
            starts = bounds[some]
            total = np.append(0, np.cumsum(cost[place], dtype=np.float64))
            out[0, a + some] = np.diff(total[bounds])[some] / np.diff(bounds)[some]
            if toxic.tables and len(some):
                gain = np.append(0, np.cumsum((cost - toxic.bits(distinct))[place], dtype=np.float64))
                first = np.maximum(np.arange(len(grams)) + 1 - PASSAGE, np.repeat(starts, np.diff(bounds)[some]))
                out[1, a + some] = np.maximum.reduceat(gain[1:] - gain[first], starts)
        return pa.StructArray.from_arrays([pa.array(column, mask=np.isnan(column)) for column in out], ["bits_per_byte", "toxic_bits"])

    kept = [c for c in docs.columns if c not in ("bits_per_byte", "toxic_bits")]
    scores = F.arrow_udf(score, "bits_per_byte double, toxic_bits double")("text")
    own = free_prefix(docs)
    return docs.select(*kept, scores.alias(f"{own}scores")).select(*kept, f"{own}scores.*")


def _trains(text: Column) -> Column:
    # Copies of a text fall on the same side.
    return F.xxhash64(text, F.lit(1)) % 2 == 0


def training_texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Distinct texts of the documents in ``ids``, without those held out to find limits.

    The IDs travel to the documents while they are few enough, so that no other text is moved.
    """
    texts = docs.select("doc_id", "text").filter("text <> ''").filter(_trains(F.col("text")))
    return stored(texts.join(small(ids, MAX_SENT_IDS), "doc_id", "left_semi").select("text").distinct(), "training-text")


def quality_limits(scored: DataFrame, low: float, high: float, margin: float) -> DataFrame:
    """Each language's quantiles of ``bits_per_byte``, widened, and the most ``toxic_bits`` that are usual."""
    spread = (F.col("q")[1] - F.col("q")[0]) * margin
    quantiles = scored.filter("bits_per_byte is not null").groupBy("lang").agg(
        F.percentile_approx("bits_per_byte", [low, high], 10_000).alias("q"), F.percentile_approx("toxic_bits", high, 10_000).alias("most_toxic")
    )
    return quantiles.select("lang", (F.col("q")[0] - spread).alias("lowest"), (F.col("q")[1] + spread).alias("highest"), "most_toxic")


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    columns: list[str] | None = None,
    low: float = 0.002,
    high: float = 0.998,
    margin: float = 0.5,
) -> DataFrame:
    """Add ``bits_per_byte``, ``toxic_bits`` and ``keep`` to every row of ``docs``.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; ``labels`` marks good (``quality`` 1) and toxic
    documents by ``doc_id``, and those good and not toxic are trusted.  Every trusted text counts:
    half of them, by hash, fit the model, and the other half, copies counted once, give the limits.  The
    model of toxic text is fitted on the same half of the toxic ones.  A document is kept if its score lies
    between its language's quantiles, widened by ``margin`` of the distance between them, and no passage is
    more toxic than theirs.  A document without text is rejected; a language without trusted text keeps all its
    documents.  Equal rows are judged alike, and long texts are scored whole.  ``columns`` names those of
    ``docs`` to return, by default all; input columns named as the added ones are replaced.
    """
    added = ("bits_per_byte", "toxic_bits", "keep")
    kept = [c for c in columns or docs.columns if c not in added]
    good, toxic = (labels.filter(f"doc_id is not null and {rule}").select("doc_id").distinct() for rule in ("quality = 1 and toxic = 0", "toxic = 1"))
    models = [kneser_ney(training_texts(docs, ids)) for ids in (good, toxic)]
    own = free_prefix(docs)
    marks = {f"{own}id": F.col("doc_id"), f"{own}lang": F.col("lang"), f"{own}digest": F.xxhash64("text"), f"{own}held_out": ~_trains(F.col("text"))}
    scored = score_texts(docs.withColumns(marks), *models).select(*kept, *marks, *added[:2])
    if "text" not in kept:
        scored = stored(scored, "text-scores")  # texts themselves are rather scored again than written
    held_out = scored.filter(f"{own}held_out").select(*[F.col(f"{own}{c}").alias(a) for c, a in (("id", "doc_id"), ("lang", "lang"), ("digest", "digest"))], *added[:2])
    limits = quality_limits(held_out.join(good, "doc_id", "left_semi").dropDuplicates(["lang", "digest"]), low, high, margin)
    limits = stored(limits.select(*[F.col(c).alias(f"{own}limit_{c}") for c in limits.columns]), "quality-limits")
    judged = scored.join(small(limits), F.col(f"{own}lang").eqNullSafe(F.col(f"{own}limit_lang")), "left")
    usual = F.col("bits_per_byte").between(F.col(f"{own}limit_lowest"), F.col(f"{own}limit_highest"))
    clean = F.coalesce(F.col("toxic_bits") <= F.col(f"{own}limit_most_toxic"), F.lit(True))
    # Each part needs the limits: Spark would move a condition on the scores alone before the join, and score texts twice.
    keep = F.coalesce(usual, F.col("bits_per_byte").isNotNull()) & clean
    return judged.select(*kept, *added[:2], keep.alias("keep"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every row of ``documents`` by the text that ``labels`` trusts."""
    docs, labels = (spark.read.parquet(f"{folder}/{table}.parquet") for table in ("documents", "labels"))
    return judge_quality(docs, labels, ["doc_id", "lang"])
