"""Calls, returned capital and commitments by calendar quarter.

A quarter is named by its first day.  Amounts called are positive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundrecon.operators.transactions import POSITION, dedup_latest, drop_income_distributions, version_order
from fundrecon.schemas import CALL_TYPES, MONEY, RETURN_TYPES
from fundrecon.sources.store import ensure_checkpoint_dir

COMMITTING_TYPES = ["New Pos", "Buy"]
CAPITAL_RETURN_TYPES = ["Distribution", "(Cancellation) Distribution"]
_STEP = "interval 3 months"


def quarter_of(day: Column | dt.date) -> Column:
    return F.trunc(day if isinstance(day, Column) else F.lit(day), "quarter")


def _identified(df: DataFrame) -> DataFrame:
    return df.filter(F.col("owner_id").isNotNull() & F.col("entity_id").isNotNull())


def _total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)


def restated_quarters(rows: DataFrame, known_at: dt.date) -> DataFrame:
    """Position quarters whose calls or distributions changed after ``known_at``.

    ``rows`` holds every delivered version.  The state at ``known_at`` is made of the extracts up to that
    day, the present one of all.  Both come from one pass: per transaction, only the winning early and the
    winning late version go on.
    """
    late = F.col("batch_seq") > int(known_at.strftime("%Y%m%d"))
    versions = dedup_latest(rows.withColumn("late", late), ["txn_id", "late"])
    of_id = Window.partitionBy("txn_id")
    versions = versions.withColumn("now", F.row_number().over(of_id.orderBy(*version_order())) == 1)
    versions = versions.withColumn("unseen", F.min("late").over(of_id))

    kind, past = F.col("txn_type"), F.col("trade_date") < quarter_of(known_at + dt.timedelta(days=1))
    kept = _identified(versions).filter(past & kind.isin(CALL_TYPES + RETURN_TYPES))
    called, returned = F.when(kind.isin(CALL_TYPES), -F.col("value")), F.when(kind.isin(RETURN_TYPES), F.col("value"))
    totals = kept.groupBy(*POSITION, quarter_of(F.col("trade_date")).alias("quarter")).agg(
        _total(F.when(~F.col("late"), called)).alias("called_before"),
        _total(F.when(F.col("now"), called)).alias("called_now"),
        _total(F.when(~F.col("late"), returned)).alias("distributed_before"),
        _total(F.when(F.col("now"), returned)).alias("distributed_now"),
        F.count_if(F.col("now") & F.col("unseen")).alias("new_transactions"),
    )
    return totals.filter("called_before <> called_now or distributed_before <> distributed_now")


def unfunded_roll_forward(ledger: DataFrame, history: DataFrame, adjustments: DataFrame, as_of: dt.date) -> DataFrame:
    """Opening and closing unfunded capital of every ledger position in each quarter up to ``as_of``.

    ``ledger`` is conformed and ``history`` deduplicated.  Commitments without a date and amounts from
    before a transfer in count in a position's first quarter; later movements than ``as_of`` do not count.
    """
    kind, zero = F.col("txn_type"), F.lit(0).cast(MONEY)
    approved = F.col("approval_date")
    dated = approved <= F.lit(as_of)
    commitments = ledger.filter(kind.isin(COMMITTING_TYPES)).select(
        *POSITION,
        F.when(dated, quarter_of(approved)).alias("quarter"),
        F.when(approved.isNull() | dated, F.col("original_commitment")).alias("committed"),
        zero.alias("called"),
        zero.alias("returned"),
        F.lit(True).alias("listed"),
    )
    traded = drop_income_distributions(history).filter(kind.isin(CALL_TYPES + CAPITAL_RETURN_TYPES) & (F.col("trade_date") <= F.lit(as_of)))
    traded = traded.select(
        *POSITION,
        quarter_of(F.col("trade_date")).alias("quarter"),
        zero.alias("committed"),
        F.when(kind.isin(CALL_TYPES), -F.col("value")).alias("called"),
        F.when(kind.isin(CAPITAL_RETURN_TYPES), F.col("value")).alias("returned"),
        F.lit(False).alias("listed"),
    )
    earlier = adjustments.select(
        *POSITION,
        F.lit(None).cast("date").alias("quarter"),
        zero.alias("committed"),
        F.col("prior_calls").alias("called"),
        F.col("prior_returns").alias("returned"),
        F.lit(False).alias("listed"),
    )
    amounts = ["committed", "called", "returned"]
    moves = _identified(commitments.unionByName(traded).unionByName(earlier)).groupBy(*POSITION, "quarter")
    moves = moves.agg(*(_total(F.col(c)).alias(c) for c in amounts), F.max("listed").alias("listed"))

    # From here on a position has at most one row a quarter.
    position = Window.partitionBy(*POSITION)
    last = quarter_of(as_of)
    first = F.coalesce(F.min("quarter").over(position), last)
    moves = moves.withColumn("first", first).withColumn("listed", F.max("listed").over(position)).filter("listed")
    moves = moves.groupBy(*POSITION, F.coalesce("quarter", "first").alias("moved")).agg(*(F.sum(c).alias(c) for c in amounts))
    in_order = position.orderBy("moved")
    change = F.col("committed") - F.col("called") + F.col("returned")
    moves = moves.withColumn("change", change).withColumn("closing", F.sum("change").over(in_order))
    until = F.coalesce(F.add_months(F.lead("moved").over(in_order), -3), last)
    filled = moves.withColumn("until", until).withColumn("quarter", F.explode(F.sequence("moved", "until", F.expr(_STEP))))

    def in_quarter(c: str) -> Column:
        return F.when(F.col("quarter") == F.col("moved"), F.col(c)).otherwise(0)

    return filled.select(
        *POSITION,
        "quarter",
        (F.col("closing") - in_quarter("change")).cast(MONEY).alias("opening"),
        *(in_quarter(c).cast(MONEY).alias(c) for c in amounts),
        F.col("closing").cast(MONEY).alias("closing"),
    )


def cash_reserves(
    history: DataFrame, first: dt.date, last: dt.date, level: float = 0.95, memory: int = 8, compared: int = 4, prior: float = 4.0
) -> DataFrame:
    """The cash that covers an owner's calls of a quarter with probability ``level``.

    An owner's usual call is the mean of the last ``memory`` quarters, drawn towards the mean of all owners
    as if ``prior`` more quarters had been average.  The reserve is that amount times the ``level`` quantile
    of calls over usual calls, among all owners in the ``compared`` quarters before.  One row per owner
    and quarter from ``first`` to ``last`` (both the first day of a quarter) with a call traded earlier;
    ``called`` is null for ``last``, the quarter to plan for.  With no earlier quarter to compare, the
    reserve is the usual call.
    """
    ensure_checkpoint_dir(history.sparkSession)
    calls = history.filter(F.col("owner_id").isNotNull() & F.col("txn_type").isin(CALL_TYPES) & (F.col("trade_date") < F.lit(last)))
    calls = calls.groupBy("owner_id", quarter_of(F.col("trade_date")).alias("quarter")).agg(F.greatest(_total(-F.col("value")), F.lit(0)).cast(MONEY).alias("called"))
    # An owner's quarters are bounded by the calendar.
    owners = calls.groupBy("owner_id").agg(F.min("quarter").alias("since"), F.map_from_entries(F.collect_list(F.struct("quarter", "called"))).alias("calls"))
    start = F.greatest("since", F.add_months(F.lit(first), -3 * (memory + compared)))
    panel = owners.select("owner_id", "calls", F.explode(F.sequence(start, F.lit(last), F.expr(_STEP))).alias("quarter"))
    panel = panel.select("owner_id", "quarter", F.coalesce(F.col("calls")[F.col("quarter")], F.lit(0)).cast(MONEY).alias("called"))
    before = Window.partitionBy("owner_id").orderBy("quarter").rowsBetween(-memory, -1)
    panel = panel.withColumn("quarters", F.count("called").over(before)).withColumn("total", F.sum("called").over(before).cast("double"))
    panel = panel.filter("quarters > 0").checkpoint()

    # One row a quarter each: small enough to broadcast whatever the number of owners.
    means = panel.groupBy("quarter").agg((F.sum("total") / F.sum("quarters")).alias("mean"))
    usual = (F.col("total") + prior * F.col("mean")) / (F.col("quarters") + prior)
    panel = panel.join(F.broadcast(means), "quarter").withColumn("usual", usual)
    ahead = F.explode(F.sequence(F.add_months("quarter", 3), F.add_months("quarter", 3 * compared), F.expr(_STEP)))
    ratios = panel.filter(F.col("usual") > 0).select(ahead.alias("quarter"), (F.col("called") / F.col("usual")).alias("ratio"))
    factors = ratios.groupBy("quarter").agg(F.percentile_approx("ratio", level, 10_000).alias("factor"))
    reserves = panel.filter(F.col("quarter") >= F.lit(first)).join(F.broadcast(factors), "quarter", "left")
    return reserves.select(
        "owner_id",
        "quarter",
        (F.col("usual") * F.coalesce("factor", F.lit(1.0))).cast(MONEY).alias("reserve"),
        F.when(F.col("quarter") < F.lit(last), F.col("called")).alias("called"),
    )
