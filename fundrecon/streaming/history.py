"""The transaction history and the activity of positions, kept current from a stream of extracts.

Both start from the stored history and then write only what the landed rows change.

*History.*  Each micro-batch writes the winning versions among its own rows.  Which version wins does
not depend on how rows are grouped, so reading takes the best of the start and all batches.

*Activity.*  Each micro-batch also looks up the versions that its transactions had before.  A later
version withdraws the one it replaces: the old amounts count with sign -1 and the new ones with sign 1.
They add up, per position, type and trade date, to the totals that activity is computed from.
A last trade date can thus move back too, when its only transaction is corrected.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.operators import rounds as R
from fundrecon.operators import transactions as X
from fundrecon.schemas import MONEY, TRANSACTIONS
from fundrecon.sources.store import VersionedTable
from fundrecon.streaming.common import keep_each_batch, read_stream, run_until_caught_up

#: What a version of a transaction is ranked by and what it is worth.
VERSION_COLUMNS = ["txn_id", "posted_date", "batch_seq", "row_seq", "owner_id", "entity_id", "txn_type", "trade_date", "value", "return_of_capital"]
TOTAL_KEYS = ["owner_id", "entity_id", "txn_type", "trade_date"]


def start_of(spark: SparkSession, root: str, stored: DataFrame) -> DataFrame:
    """The stored history when the stream first ran, one row per transaction, written once."""
    start = VersionedTable(spark, f"{root}/start", TRANSACTIONS)
    if not start.has_version(0):
        start.commit(X.dedup_latest(stored), 0)
    return start.read(0)


def run_history(spark: SparkSession, source_glob: str, stored: DataFrame, root: str, max_files: int | None = None) -> DataFrame:
    """Take in everything landed so far and return the current history."""
    start = start_of(spark, root, stored)
    landed = VersionedTable(spark, f"{root}/landed", TRANSACTIONS)
    stream = read_stream(spark, source_glob, TRANSACTIONS, max_files)
    run_until_caught_up(stream.writeStream.foreachBatch(keep_each_batch(landed, X.dedup_latest)), f"{root}/checkpoint")
    return X.refresh_history(start, landed.read_all())


def signed_totals(changes: DataFrame) -> DataFrame:
    """Sum of ``value`` and number of transactions per position, type and trade date."""
    known = F.col("owner_id").isNotNull() & F.col("entity_id").isNotNull() & F.col("txn_type").isNotNull()
    amount = F.coalesce(F.col("value"), F.lit(0)) * F.col("sign")
    return X.drop_income_distributions(changes).filter(known).groupBy(*TOTAL_KEYS).agg(F.sum(amount).cast(MONEY).alias("value"), F.sum("sign").alias("n"))


def keep_totals(start: DataFrame, landed: VersionedTable, totals: VersionedTable) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` step that writes what each micro-batch adds to the totals.

    The amounts of every transaction that the batch names are withdrawn and those of its winning version
    added, so a version that stays the winner changes nothing.  Version 0 of ``totals`` is the start's.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if totals.has_version(batch_id + 1):
            return
        landed.commit(X.dedup_latest(batch).select(*VERSION_COLUMNS), batch_id)
        earlier = [start.select(*VERSION_COLUMNS), *(landed.read(n) for n in landed.versions() if n < batch_id)]
        named = landed.read(batch_id)
        ids = named.select(F.col("txn_id").alias("_id"))
        before = X.dedup_latest(reduce(DataFrame.unionByName, earlier).join(ids, F.col("txn_id").eqNullSafe(F.col("_id")), "left_semi"))
        after = X.dedup_latest(before.unionByName(named))
        changes = before.withColumn("sign", F.lit(-1)).unionByName(after.withColumn("sign", F.lit(1)))
        totals.commit(signed_totals(changes), batch_id + 1)

    return write


def run_totals(spark: SparkSession, source_glob: str, stored: DataFrame, root: str, max_files: int | None = None) -> DataFrame:
    """Take in everything landed so far and return the current totals by ``TOTAL_KEYS``."""
    start = start_of(spark, root, stored)
    landed, totals = VersionedTable(spark, f"{root}/landed"), VersionedTable(spark, f"{root}/totals")
    if not totals.has_version(0):
        totals.commit(signed_totals(start.withColumn("sign", F.lit(1))), 0)
    stream = read_stream(spark, source_glob, TRANSACTIONS, max_files)
    run_until_caught_up(stream.writeStream.foreachBatch(keep_totals(start, landed, totals)), f"{root}/checkpoint")
    current = totals.read_all().groupBy(*TOTAL_KEYS).agg(F.sum("value").cast(MONEY).alias("value"), F.sum("n").alias("n"))
    return current.filter("n > 0")


def run_activity(spark: SparkSession, source_glob: str, stored: DataFrame, root: str, max_files: int | None = None) -> DataFrame:
    """Take in everything landed so far and return the current activity of every position."""
    current = run_totals(spark, source_glob, stored, root, max_files)
    return X.transaction_activity(current.withColumn("return_of_capital", F.lit(None).cast(MONEY)))


def run_call_rounds(spark: SparkSession, source_glob: str, stored: DataFrame, root: str, max_files: int | None = None) -> DataFrame:
    """Take in everything landed so far and return the funds' rounds of capital calls.

    Owners that a round missed are written beside it, as the newest version of ``missed-owners``.
    """
    calls = run_totals(spark, source_glob, stored, root, max_files).filter(F.col("txn_type").isin("Contribution", "Buy"))
    placed, rounds = VersionedTable(spark, f"{root}/placed-calls"), VersionedTable(spark, f"{root}/rounds")
    placed.commit(R.placed_calls(calls))
    rounds.commit(R.call_rounds(placed.read()))
    VersionedTable(spark, f"{root}/missed-owners").commit(R.missed_owners(placed.read(), rounds.read()))
    return rounds.read()
