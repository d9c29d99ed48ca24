"""Mixing document sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings it to its target share.  A document's number of
copies is the Poisson quantile, at its source's rate, of a uniform number hashed from the document
and a seed.  The copies are then shuffled over all partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.llm.storage import free_prefix, small, stored


def source_sizes(docs: DataFrame) -> DataFrame:
    """``source`` and ``size``, its number of characters; documents without a source are one source."""
    return docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("size"))


def tempered_weights(sizes: DataFrame, exponent: float) -> DataFrame:
    """Target weights that grow as a power of the source's size: 1 keeps the corpus, 0 evens it out."""
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """``source`` and ``rate``: mean copies of each document, keeping the corpus's total size.

    A source without a weight, or without any text, gets rate 0.
    """
    joined = sizes.join(weights.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left")
    joined = joined.select("source", "size", F.when(F.col("size") > 0, F.col("weight")).alias("weight"))
    totals = joined.agg(F.sum("weight").alias("_weights"), F.sum("size").alias("_sizes"))
    rate = F.col("weight") / F.col("_weights") * F.col("_sizes") / F.col("size")
    return joined.join(F.broadcast(totals)).select("source", F.coalesce(F.when(F.col("size") > 0, rate), F.lit(0.0)).alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """The Poisson distribution function at 0, 1, 2, ... far into its upper tail."""
    none = F.exp(-rate)
    last = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), none.alias("total"), F.array(none).alias("steps"))

    def add(so_far: Column, k: Column) -> Column:
        log_p = so_far["log_p"] + F.log(rate / k)
        total = so_far["total"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("total"), F.concat(so_far["steps"], F.array(total)).alias("steps"))

    steps = F.aggregate(F.sequence(F.lit(1), last), start, add, lambda x: x["steps"])
    return F.when(rate > 0, steps).otherwise(F.array(F.lit(1.0)))


def uniform(seed: int, *columns: str) -> Column:
    """A number in [0, 1) hashed from the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 17) -> DataFrame:
    """Repeat each document by a Poisson number of mean ``rate`` and shuffle all copies.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; all its columns are kept.  ``copy`` numbers a
    document's copies from 1 and replaces an input column of that name.  Rows equal in ID and text
    get equal numbers of copies.  A null source matches the null source of ``rates``; a source that
    ``rates`` lacks gives no copies.
    """
    own = free_prefix(docs)
    table = stored(rates.select(F.col("source").alias(f"{own}source"), poisson_steps(F.col("rate")).alias(f"{own}steps")), "mixing-rates")
    joined = docs.join(small(table), F.col("source").eqNullSafe(F.col(f"{own}source")))
    drawn = joined.withColumn(f"{own}at", uniform(seed, "doc_id", "text"))
    copies = F.size(F.filter(f"{own}steps", lambda step: step <= F.col(f"{own}at")))
    kept = [c for c in docs.columns if c != "copy"]
    repeated = drawn.withColumn(f"{own}copies", copies).filter(f"{own}copies > 0").select(*kept, F.explode(F.sequence(F.lit(1), f"{own}copies")).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), "doc_id", "text", "copy")
    return repeated.withColumn(f"{own}place", place).repartition(f"{own}place").sortWithinPartitions(f"{own}place").drop(f"{own}place")


def mix_to_tempered_weights(docs: DataFrame, exponent: float = 0.7) -> DataFrame:
    """Mix so that a source's share grows as its size to the power ``exponent``."""
    sizes = stored(source_sizes(docs), "source-sizes")
    return mix_sources(docs, repetition_rates(sizes, tempered_weights(sizes, exponent)))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources of ``documents``."""
    return mix_to_tempered_weights(spark.read.parquet(f"{folder}/documents.parquet"))
