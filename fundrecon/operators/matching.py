"""What belongs together: returned capital and the calls it repays, instructions and their transactions."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundrecon.operators.transactions import POSITION, drop_income_distributions
from fundrecon.schemas import CANCELLATION_PREFIX, MONEY

_FLOW_TYPES = ["Contribution", "Buy", "Distribution"]


def returned_capital(tx: DataFrame) -> DataFrame:
    """Match returned capital to the payments it repays, oldest first.

    Amounts below 0 are payments and those above 0 returns, whatever their type; on one day payments come
    first.  What a return exceeds the open payments by is profit and repays nothing.  One row per payment
    and return that repays some of it, and one without a return for the part of a payment still open.

    Payments, and returns without their profit, are laid end to end on one scale of money per position.
    Cut at both kinds of ends, every piece belongs to one payment and at most one return, so sorting
    replaces a join of payments with returns.  Without its profit, the sum of returns is their plain sum
    less the deepest point at which it exceeded what was paid.
    """
    types = _FLOW_TYPES + [CANCELLATION_PREFIX + t for t in _FLOW_TYPES]
    known = F.col("owner_id").isNotNull() & F.col("entity_id").isNotNull() & F.col("txn_type").isin(types)
    flows = drop_income_distributions(tx).filter(known & (F.col("value") != 0))
    payment = F.col("value") < 0
    by_date = Window.partitionBy(*POSITION).orderBy("trade_date", F.col("value") > 0, "txn_id")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = flows.select(
        *POSITION, "txn_id", "trade_date", "value",
        F.row_number().over(by_date).alias("_turn"),
        F.sum(F.when(payment, -F.col("value")).otherwise(0)).over(so_far).alias("_paid"),
        F.sum(F.when(payment, 0).otherwise(F.col("value"))).over(so_far).alias("_returned"),
    )
    profit = F.greatest(F.max(F.col("_returned") - F.col("_paid")).over(so_far), F.lit(0))
    ends = totals.withColumn("_end", F.when(payment, F.col("_paid")).otherwise(F.col("_returned") - profit))
    # From the far end back, the last payment and return met are those whose stretch covers the piece.
    back = Window.partitionBy(*POSITION).orderBy(F.desc("_end"), F.desc("_turn"))
    met = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flow = F.struct("txn_id", "trade_date")
    pieces = ends.select(
        *POSITION,
        F.last(F.when(payment, flow), ignorenulls=True).over(met).alias("_payment"),
        F.last(F.when(~payment, flow), ignorenulls=True).over(met).alias("_return"),
        (F.col("_end") - F.lead("_end", 1, 0).over(back)).cast(MONEY).alias("amount"),
    )
    return pieces.filter("amount > 0").select(
        *POSITION,
        F.col("_payment.txn_id").alias("payment_txn_id"),
        F.col("_return.txn_id").alias("return_txn_id"),
        "amount",
        F.datediff("_return.trade_date", "_payment.trade_date").alias("days"),
    )


_INSTRUCTION = ["sheet", "row_seq"]


def _choice():
    """The step that lets instructions choose, built here so that it travels whole to Python workers."""

    def first_free(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of candidates in order of choice, those whose instruction and transaction are both still free."""
        position, served, taken = None, None, set()
        for batch in batches:
            chosen = []
            for row, (owner, entity, sheet, row_seq, txn_id) in enumerate(zip(*(batch[c].to_pylist() for c in (*POSITION, *_INSTRUCTION, "txn_id")))):
                if position != (owner, entity):
                    position, served, taken = (owner, entity), None, set()
                if served != (sheet, row_seq) and txn_id not in taken:
                    served = sheet, row_seq
                    taken.add(txn_id)
                    chosen.append(row)
            yield batch.take(pa.array(chosen, pa.int64()))

    return first_free


def instruction_executions(ledger: DataFrame, tx: DataFrame, days: int = 180) -> DataFrame:
    """The transaction that carried out each instruction to buy, if there is one.

    An instruction's candidates are calls of its position within ``days`` days of it, of at most the
    commitment.  Instructions choose one after another, by date and then ledger order, and take the earliest
    call still free.  No transaction is used twice.  One row per instruction, with nulls if none was found.

    Candidates reach one task per position, sorted in that order, and are read once: only the calls
    already taken in the current position are remembered.
    """
    instructions = ledger.filter(F.col("txn_type").isin("New Pos", "Buy")).select(*_INSTRUCTION, *POSITION, "instruction_date", "original_commitment")
    calls = tx.filter(F.col("txn_type").isin("Contribution", "Buy") & (F.col("value") < 0)).select(*POSITION, "txn_id", "trade_date", "value")
    in_time = F.col("trade_date").between(F.col("instruction_date"), F.date_add("instruction_date", days))
    fits = in_time & (-F.col("value") <= F.col("original_commitment"))
    choices = instructions.join(calls, POSITION).filter(fits).select(*POSITION, "instruction_date", *_INSTRUCTION, "trade_date", "txn_id")
    ordered = choices.repartition(*POSITION).sortWithinPartitions(*choices.columns)
    found = ordered.mapInArrow(_choice(), ordered.schema).select(*_INSTRUCTION, "txn_id", "trade_date")
    return instructions.join(found, _INSTRUCTION, "left").select(
        *_INSTRUCTION, *POSITION, "instruction_date", "txn_id", "trade_date", F.datediff("trade_date", "instruction_date").alias("days_taken")
    )
