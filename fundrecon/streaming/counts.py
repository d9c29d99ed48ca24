"""Streaming counts over landed extracts, kept exactly once across restarts.

Posting counts need each version once, so Spark keeps the versions seen as
state and the small aggregate is written whole after each micro-batch.
Nothing is dropped for lateness, so no watermark is set; the state grows with
the distinct versions and belongs in the RocksDB state store on a cluster.
New IDs need no state: every micro-batch stores its own counts, which add up
when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.schemas import MONEY, TRANSACTIONS
from fundrecon.sources.store import VersionedTable
from fundrecon.streaming.common import keep_each_batch, read_stream, run_until_caught_up


def posting_counts(rows: DataFrame) -> DataFrame:
    """Distinct versions and their value per posting day and type (works on a stream or a table)."""
    versions = rows.filter(F.col("posted_date").isNotNull()).dropDuplicates(
        ["txn_id", "posted_date", "txn_type", "value"]
    )
    return versions.groupBy(F.to_date("posted_date").alias("posted_day"), "txn_type").agg(
        F.count(F.lit(1)).alias("versions"),
        F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY).alias("total_value"),
    )


def run_posting_counts(spark: SparkSession, source_glob: str, root: str, max_files: int | None = None) -> DataFrame:
    table = VersionedTable(spark, f"{root}/counts")
    stream = posting_counts(read_stream(spark, source_glob, TRANSACTIONS, max_files))
    writer = stream.writeStream.outputMode("complete").foreachBatch(keep_each_batch(table))
    run_until_caught_up(writer, f"{root}/checkpoint")
    return table.read()


def ids_per_extract(rows: DataFrame) -> DataFrame:
    """Rows per (batch_seq, txn_id)."""
    return rows.groupBy("batch_seq", "txn_id").agg(F.count(F.lit(1)).alias("rows"))


def new_ids_per_extract(per_id: DataFrame, history: DataFrame) -> DataFrame:
    """Rows, IDs and first-time IDs per extract, against the history and earlier extracts.

    An ID is new in the extract with its smallest batch_seq, unless the
    stored history has it; arrival order does not matter.
    """
    first = per_id.groupBy("txn_id").agg(F.min("batch_seq").alias("_first"))
    known = history.select("txn_id").distinct()
    fresh = first.join(known, "txn_id", "left_anti").withColumn("_new", F.lit(1))
    j = per_id.join(fresh, (per_id["txn_id"] == fresh["txn_id"]) & (per_id["batch_seq"] == fresh["_first"]), "left")
    return j.groupBy("batch_seq").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("ids"),
        F.count("_new").alias("new_ids"),
    )


def run_new_ids(
    spark: SparkSession, source_glob: str, history: DataFrame, root: str, max_files: int | None = None
) -> DataFrame:
    """Count what has landed so far; each micro-batch stores the counts of its own rows only."""
    table = VersionedTable(spark, f"{root}/per_id")
    stream = read_stream(spark, source_glob, TRANSACTIONS, max_files)
    run_until_caught_up(stream.writeStream.foreachBatch(keep_each_batch(table, ids_per_extract)), f"{root}/checkpoint")
    # an extract can be spread over several micro-batches
    per_id = table.read_all().groupBy("batch_seq", "txn_id").agg(F.sum("rows").alias("rows"))
    return new_ids_per_extract(per_id, history)
