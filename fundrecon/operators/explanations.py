"""Which ledger rows or transactions explain a difference between the platform and our own records."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundrecon.operators.transactions import POSITION
from fundrecon.sources.store import ensure_checkpoint_dir

BREAK = ["break_type", *POSITION]
_FOUND = "break_type string, owner_id long, entity_id long, size int, turn int, sets long, items array<struct<sheet:int,id:long>>"

#: Pairs of items that one task looks at; a position with more is shared out among several.
PAIRS_IN_TASK = 200_000_000

#: Items of the positions that are searched in one call; most positions have few.
ITEMS_IN_CALL = 20_000


def _search():
    """The search for some positions, built here so that it travels whole to Python workers."""

    def smallest_sets(worth: np.ndarray, total: int, first: np.ndarray) -> tuple[int, int, list[int]]:
        """Size, number and first of the smallest sets that sum up to ``total`` and start at a place in ``first``."""
        n = len(worth)
        values, rank = np.unique(worth, return_inverse=True)
        places = np.sort(rank * n + np.arange(n))

        def later(wanted: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """How many places after ``after`` hold the wanted worth, and the first of them."""
            at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
            start = np.searchsorted(places, at * n + after, "right")
            count = np.where(values[at] == wanted, np.searchsorted(places, (at + 1) * n) - start, 0)
            return count, places[np.minimum(start, n - 1)] - at * n

        alone = first[worth[first] == total]
        if len(alone):
            return 1, len(alone), [int(alone[0])]
        count, second = later(total - worth[first], first)
        if count.any():
            i = int(np.argmax(count > 0))
            return 2, int(count.sum()), [int(first[i]), int(second[i])]
        sets, best = 0, []
        for some in np.array_split(first, len(first) * n // 1_000_000 + 1):
            a, b = np.repeat(some, n), np.tile(np.arange(n), len(some))
            a, b = a[a < b], b[a < b]
            count, third = later(total - worth[a] - worth[b], b)
            if count.any():
                i = int(np.argmax(count > 0))
                best = best or [int(a[i]), int(b[i]), int(third[i])]
                sets += int(count.sum())
        return 3, sets, best

    def explain(items: pd.DataFrame) -> pd.DataFrame:
        keys = ["break_type", "owner_id", "entity_id", "part"]
        items = items.sort_values([*keys, "sheet", "id"], ignore_index=True)
        starts = np.flatnonzero((items[keys] != items[keys].shift()).any(axis=1))
        worth, ids, totals, part, parts = (items[c].to_numpy(np.int64) for c in ("cents", "id", "total", "part", "parts"))
        sheets, names = items["sheet"].to_numpy(np.float64, na_value=np.nan), [items[c].to_numpy() for c in keys[:3]]
        out = []
        for a, b in zip(starts, np.append(starts[1:], len(items))):
            first = np.arange(part[a], b - a, parts[a])
            for turn, total in enumerate((-int(totals[a]), int(totals[a]))):
                size, sets, best = smallest_sets(worth[a:b], total, first)
                if sets:
                    named = [{"sheet": None if np.isnan(sheets[a + i]) else int(sheets[a + i]), "id": int(ids[a + i])} for i in best]
                    out.append((*(c[a] for c in names), size, turn, sets, named))
        return pd.DataFrame(out, columns=["break_type", "owner_id", "entity_id", "size", "turn", "sets", "items"])

    return explain


def explain_breaks(breaks: DataFrame, items: DataFrame) -> DataFrame:
    """The smallest set of one to three items that is worth each break's ``difference``.

    ``breaks`` has one row per ``BREAK`` key; ``items`` has that key, ``sheet``, ``id`` and ``worth``.
    Items worth the opposite of the difference are ``missing`` on the platform, items worth the
    difference are ``doubled`` there.  ``explanations`` counts all sets of the smallest size; the one
    named is a missing one if there is any, with the lowest items.

    The third item of a set is looked up by its worth, so a position takes time by the square of its items
    and memory by their number.  Tasks share the first items of a position with very many.
    """
    ensure_checkpoint_dir(breaks.sparkSession)
    breaks = breaks.checkpoint()
    items = items.filter("worth <> 0").join(breaks.select(*BREAK), BREAK).checkpoint()
    cents = lambda c: (F.col(c) * 100).cast("long")
    parts = (F.floor(F.pow(F.count("*").cast("double"), 2) / PAIRS_IN_TASK) + 1).cast("int")
    tasks = breaks.join(items.groupBy(*BREAK).agg(parts.alias("parts")), BREAK)
    tasks = tasks.select(*BREAK, cents("difference").alias("total"), "parts", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"))
    searched = tasks.join(items.select(*BREAK, "sheet", "id", cents("worth").alias("cents")), BREAK)
    # A stated number of partitions keeps Spark from merging this small but slow stage into one task.
    n_tasks = int(breaks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    calls = max(4 * n_tasks, items.count() // ITEMS_IN_CALL)
    searched = searched.withColumn("call", F.pmod(F.xxhash64(*BREAK, "part"), F.lit(calls)))
    found = searched.repartition(n_tasks, "call").groupBy("call").applyInPandas(_search(), _FOUND)
    by_size = found.groupBy(*BREAK, "size").agg(F.sum("sets").alias("sets"), F.min(F.struct("turn", "items")).alias("named"))
    best = by_size.groupBy(*BREAK).agg(F.min_by(F.struct("sets", "named"), "size").alias("best"))
    return breaks.join(best, BREAK, "left").select(
        *BREAK,
        "difference",
        F.coalesce("best.sets", F.lit(0).cast("long")).alias("explanations"),
        F.when(F.col("best.named.turn") == 0, "missing").when(F.col("best.named.turn") == 1, "doubled").alias("effect"),
        F.col("best.named.items").alias("items"),
    )
