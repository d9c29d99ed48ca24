"""URL filters: longest-prefix rules and an exact key list held in a cascade of Bloom filters.

Level 1 of the cascade holds the listed keys.  Level 2 holds the keys of the corpus that level 1 takes
for listed by mistake, level 3 the listed keys that level 2 takes by mistake, and so on until a level
makes no mistake.  Since the levels are built over every key of the corpus, the answer is exact for
each of them, and a few bits per listed key go to every task in place of a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Words that mark a host as unwanted when they stand between dots or hyphens of its name.
UNWANTED_HOST_WORDS = ("adult", "bets", "casino", "pills", "porn", "spam", "xxx")

#: (verdict, host, path): the rule fits the host and its subdomains if the URL's path starts with path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(start))
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


@dataclass(frozen=True)
class BloomFilter:
    """A bit array of ``64 * len(words)`` bits in which each key sets ``hashes`` of them."""

    words: np.ndarray
    hashes: int
    level: int

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """For 64-bit keys: False only if the key was not put in."""
        out = np.ones(len(keys), dtype=bool)
        for bit in _bits(keys, len(self.words), self.hashes, self.level):
            out &= (self.words[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
        return out


def _bits(keys: np.ndarray, words: int, hashes: int, level: int) -> list[np.ndarray]:
    """The bits of each key, one array for each hash function."""
    out = []
    for i in range(hashes):
        h = (keys.astype(np.uint64) + np.uint64(1 + i + 64 * level)) * np.uint64(0x9E3779B97F4A7C15)
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
        out.append((h ^ (h >> np.uint64(32))) % np.uint64(64 * words))
    return out


def bloom_filter(keys: DataFrame, n: int, false_positive_rate: float, level: int) -> BloomFilter:
    """Build the filter of the ``n`` 64-bit values in column ``key``.

    Tasks set bits in words of their own; Spark joins them by word.  The driver receives the finished
    array: 1.44 * log2(1 / false_positive_rate) bits per key.
    """
    words = max(1, math.ceil(n * 1.44 * math.log2(1 / false_positive_rate) / 64))
    hashes = max(1, round(math.log2(1 / false_positive_rate)))

    def positions(batches):
        for frame in batches:
            for bit in _bits(frame["key"].to_numpy(), words, hashes, level):
                yield pd.DataFrame({"word": (bit >> np.uint64(6)).astype(np.int64), "bits": (np.uint64(1) << (bit & np.uint64(63))).astype(np.int64)})

    joined = keys.select("key").mapInPandas(positions, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits"))
    rows = joined.toPandas()
    array = np.zeros(words, dtype=np.uint64)
    array[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).astype(np.uint64)
    return BloomFilter(array, hashes, level)


def filter_cascade(universe: DataFrame) -> list[BloomFilter]:
    """Levels that tell the listed keys of ``universe`` (``key`` long, ``listed`` boolean) from all others.

    The first level lets through about as many others as there are listed keys, later ones half.
    """
    sides = {True: universe.filter("listed"), False: universe.filter("not listed")}
    sizes = {side: keys.count() for side, keys in sides.items()}
    levels: list[BloomFilter] = []
    side = True
    while sizes[side]:
        rate = 0.5 if levels else min(0.5, max(1e-6, sizes[True] / max(1, sizes[False])))
        level = bloom_filter(sides[side], sizes[side], rate, len(levels))
        levels.append(level)
        side = not side
        sides[side] = stored(sides[side].filter(F.pandas_udf(lambda k, level=level: pd.Series(level.contains(k.to_numpy())), "boolean")("key")), "cascade-level")
        sizes[side] = sides[side].count()
    return levels


def in_cascade(levels: list[BloomFilter], key: Column) -> Column:
    """Whether the key is listed: exact for every key of the universe the levels were built over."""

    def listed(keys: pd.Series) -> pd.Series:
        values = keys.to_numpy()
        passed = np.zeros(len(values), dtype=np.int64)
        still = np.arange(len(values))
        for level in levels:
            still = still[level.contains(values[still])]
            passed[still] += 1
        return pd.Series(passed % 2 == 1)

    return F.pandas_udf(listed, "boolean")(key)


def has_unwanted_word(host: Column, words: tuple[str, ...] = UNWANTED_HOST_WORDS) -> Column:
    return F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, words)))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Block or allow every page by its URL.

    ``pages`` needs ``page_id`` and ``url``; ``listed`` has the blocked hosts in column ``host``.
    The longest rule that fits decides; without one, a listed host is blocked and any other allowed.
    A null URL, or one without ``://``, has empty host and path and is allowed.  Returns one row per
    row of ``pages``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed``.
    """
    named = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    keys = named.groupBy(F.xxhash64("host").alias("key")).agg(F.lit(False).alias("listed"))
    marked = listed.select(F.xxhash64("host").alias("key"), F.lit(True).alias("listed"))
    universe = stored(keys.unionByName(marked).groupBy("key").agg(F.max("listed").alias("listed")), "url-keys")
    checked = named.withColumn("listed", in_cascade(filter_cascade(universe), F.xxhash64("host")))
    judged = checked.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce("_rule.verdict", F.when(F.col("listed"), "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"), verdict.alias("verdict"), "listed")


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every URL of ``pages``; listed are the corpus's hosts whose names have an unwanted word."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    hosts = pages.select(url_host(F.col("url")).alias("host")).distinct()
    return judge_urls(pages, hosts.filter(has_unwanted_word(F.col("host"))))
