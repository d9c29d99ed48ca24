"""What each filter of a chain removes, in every order the filters could run in.

Whether a document survives a set of filters depends only on which filters it fails.  So the corpus is
first counted into one cell per part and combination of failures, and each part's few cells answer for
every order.  The sets of filters are visited in Gray-code order: one filter is switched on or off at a
time, each cell keeps the number of active filters that it fails, and cells whose number leaves or
reaches zero leave or rejoin the survivors.  A step of any order is the difference of two stored sets.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.llm.storage import stored

WORD_GAP = r"[\x20\x09-\x0D]+"


def survivors_by_set(cells: np.ndarray) -> np.ndarray:
    """How much of every cell survives each set of filters.

    Row ``m`` of ``cells`` holds the amounts (one column per measure) of documents that fail exactly
    the filters whose bits ``m`` has; row ``s`` of the result holds what passes all filters of ``s``.
    """
    n_sets = len(cells)
    failing = np.arange(n_sets)
    active = np.zeros(n_sets, dtype=np.int64)
    running = cells.sum(axis=0)
    states = np.zeros_like(cells)
    states[0] = running
    chosen = 0
    for step in range(1, n_sets):
        toggled = step & -step
        chosen ^= toggled
        fails = failing & toggled != 0
        if chosen & toggled:
            running = running - cells[fails & (active == 0)].sum(axis=0)
            active[fails] += 1
        else:
            active[fails] -= 1
            running = running + cells[fails & (active == 0)].sum(axis=0)
        states[chosen] = running
    return states


def steps_of_orders(cells: np.ndarray, names: str) -> pd.DataFrame:
    """One row per order of the filters and step; ``cells`` measures documents, good and toxic ones."""
    states = survivors_by_set(cells)
    failing = np.arange(len(cells))
    fails = [cells[failing & 1 << f != 0, 0].sum() for f in range(len(names))]
    rows, shares = [], [0] * len(names)
    for order in permutations(range(len(names))):
        before = 0
        for step, f in enumerate(order, 1):
            after = before | 1 << f
            removed, good, toxic = (int(x) for x in states[before] - states[after])
            shares[f] += removed
            label = "".join(names[i] for i in order)
            rows.append((label, step, f, int(states[after][0]), removed, int(fails[f]) - removed, int(cells[1 << f, 0]), good, toxic))
            before = after
    table = pd.DataFrame(rows, columns=["filter_order", "step", "f", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"])
    table["shapley"] = np.array(shares)[table.pop("f")]
    return table


def audit_filters(
    documents: DataFrame, part: Column, failures: dict[str, Column], good: Column, toxic: Column, number: Column | None = None
) -> DataFrame:
    """Effect of every filter at every step of every order, per part of the corpus.

    ``failures`` names each filter by one letter and says which documents fail it.  A null condition
    counts as false and a null part as the empty string.  A row is one document, or ``number`` of them.
    Columns: ``part``, ``filter_order``, ``step``, ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing the filter but removed earlier), ``unique_fails`` (failing no other),
    ``good_lost``, ``toxic_lost`` and ``shapley``: what the filter removes, summed over all orders.
    A table without rows gives none.
    """

    def flag(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False)).cast("long")

    number = F.lit(1) if number is None else number
    mask = sum((flag(fails) * (1 << i) for i, fails in enumerate(failures.values())), F.lit(0))
    cells = documents.select(
        F.coalesce(part.cast("string"), F.lit("")).alias("part"), mask.cast("int").alias("mask"),
        number.alias("n"), (flag(good) * number).alias("good"), (flag(toxic) * number).alias("toxic"),
    )
    counted = cells.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])
    names = "".join(failures)

    def walk(rows: pd.DataFrame) -> pd.DataFrame:
        amounts = np.zeros((1 << len(names), 3), dtype=np.int64)
        amounts[rows["mask"]] = rows[["n", "good", "toxic"]]
        steps = steps_of_orders(amounts, names)
        steps.insert(0, "part", rows["part"].iloc[0])
        return steps

    schema = "part string, filter_order string, step int, " + ", ".join(
        f"{c} long" for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    )
    return counted.groupBy("part").applyInPandas(walk, schema)


def text_failures(text: Column) -> dict[str, Column]:
    """Four filters on a text: short, repetitive, in capitals, with symbols."""
    words = F.filter(F.split(text, WORD_GAP), lambda w: w != "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit five filters per ``source``: the four of ``text_failures``, and E, copies of an earlier text.

    A null text counts as empty.  A document fails E if a smaller ``doc_id`` has the same text, so the
    first of a group of copies passes, and so do documents without an ID.  ``labels`` marks good
    (``quality`` 1) and toxic (``toxic`` 1) documents; an ID labelled more than once has every mark given.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    marks = docs.select("doc_id", "source", F.md5(text).alias("digest"), *[fails.alias(name) for name, fails in text_failures(text).items()])
    known = labels.filter("doc_id is not null").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    # Copies are counted before they meet, so that a text which a third of all documents share is a few rows.
    alike = ["digest", "source", *"ABCD", "good", "toxic"]
    rows = marks.join(known, "doc_id", "left").groupBy("doc_id", *alike).agg(F.count("*").alias("n"))
    copies = rows.groupBy(*alike).agg(
        F.sum("n").alias("n"),
        F.min("doc_id").alias("id"),
        F.coalesce(F.min_by("n", "doc_id"), F.lit(0)).alias("of_id"),
        F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("without_id"),
    )
    copies = stored(copies, "text-copies")
    first = copies.groupBy("digest").agg(F.min("id").alias("first_id"))
    passing = F.col("without_id") + F.when(F.col("id") == F.col("first_id"), F.col("of_id")).otherwise(0)
    both = F.array(F.struct(F.lit(False).alias("E"), passing.alias("n")), F.struct(F.lit(True).alias("E"), (F.col("n") - passing).alias("n")))
    judged = copies.join(first, "digest").select("source", *"ABCD", "good", "toxic", F.inline(both))
    return audit_filters(judged, F.col("source"), {name: F.col(name) for name in "ABCDE"}, F.col("good"), F.col("toxic"), F.col("n"))


def audit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes from every source of ``documents``, in all 120 orders."""
    return audit_text_filters(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
