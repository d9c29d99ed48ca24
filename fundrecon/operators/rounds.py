"""Rounds of capital calls: a fund calls its investors within a few days of each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundrecon.schemas import MONEY


def placed_calls(calls: DataFrame, max_gap: int = 5) -> DataFrame:
    """Each owner's part in each round: ``entity_id``, ``round``, ``owner_id``, first and last date, ``called``.

    ``calls`` has ``entity_id``, ``owner_id``, ``trade_date`` and ``value``.  A round goes on while the next
    call of the fund is at most ``max_gap`` days away.  Rounds are numbered over the fund's days with calls,
    so the calls of a large fund are not sorted in one task.
    """
    by_date = Window.partitionBy("entity_id").orderBy("trade_date")
    gap = F.datediff("trade_date", F.lag("trade_date").over(by_date))
    days = calls.select("entity_id", "trade_date").distinct().withColumn("_starts", F.coalesce(gap > max_gap, F.lit(True)).cast("int"))
    days = days.select("entity_id", "trade_date", F.sum("_starts").over(by_date).alias("round"))
    return calls.join(days, ["entity_id", "trade_date"]).groupBy("entity_id", "round", "owner_id").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"), F.sum(-F.coalesce("value", F.lit(0))).alias("called")
    )


def call_rounds(placed: DataFrame) -> DataFrame:
    """One row per round, with ``missed``: owners called before and after the round but not in it.

    These are the owners whose first round is over and whose last is still to come, less those present.
    """
    own = Window.partitionBy("entity_id", "owner_id")
    seen = placed.withColumns({"_first": F.min("round").over(own), "_last": F.max("round").over(own)})
    rounds = seen.groupBy("entity_id", "round").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count("*").alias("owners"),
        F.sum("called").cast(MONEY).alias("called"),
        F.count_if(F.col("round") == F.col("_first")).alias("_begin"),
        F.count_if(F.col("round") == F.col("_last")).alias("_end"),
    )
    by_round = Window.partitionBy("entity_id").orderBy("round").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    under_way = F.sum("_begin").over(by_round) - F.sum("_end").over(by_round) + F.col("_end")
    return rounds.withColumn("missed", under_way - F.col("owners")).drop("_begin", "_end")


def missed_owners(placed: DataFrame, rounds: DataFrame) -> DataFrame:
    """The missed owners of each round that called more owners than it missed.

    Such rounds are numbered again.  Between two rounds that an owner took part in, the numbers skipped
    are those to list, so no owner is compared with rounds that are not.
    """
    listed = (F.col("owners") > F.col("missed")).cast("int")
    by_round = Window.partitionBy("entity_id").orderBy("round")
    numbered = rounds.select("entity_id", "round", "first_date", listed.alias("_listed"), F.sum(listed).over(by_round).alias("_turn"))
    own = Window.partitionBy("entity_id", "owner_id").orderBy("round")
    parts = placed.select("entity_id", "round", "owner_id").join(numbered.drop("first_date"), ["entity_id", "round"])
    parts = parts.withColumn("_until", F.lead(F.col("_turn") - F.col("_listed")).over(own)).filter("_until > _turn")
    skipped = parts.select("entity_id", "owner_id", F.explode(F.expr("sequence(_turn + 1, _until)")).alias("_turn"))
    return skipped.join(numbered.filter("_listed = 1"), ["entity_id", "_turn"]).select("entity_id", "first_date", "owner_id")
