"""Matching of cash flows against plain loops; all rows are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

from fundrecon.operators.matching import instruction_executions, returned_capital
from fundrecon.plans import inputs as I
from fundrecon.plans import matching

DAY = dt.date(2026, 1, 1)
FLOWS = "txn_id long, owner_id long, entity_id long, txn_type string, trade_date date, value decimal(18,2), return_of_capital decimal(18,2)"


def repaid_by_loop(flows):
    """Each return pays off the queue of open payments from its front."""
    rows, queues = [], {}
    for f in sorted(flows, key=lambda f: (f["trade_date"], f["value"] > 0, f["txn_id"])):
        queue = queues.setdefault((f["owner_id"], f["entity_id"]), [])
        if f["value"] < 0:
            queue.append([f, -f["value"]])
            continue
        left = f["value"]
        while left and queue:
            payment, open_ = queue[0]
            part = min(left, open_)
            rows.append((payment["owner_id"], payment["entity_id"], payment["txn_id"], f["txn_id"], part, (f["trade_date"] - payment["trade_date"]).days))
            left, queue[0][1] = left - part, open_ - part
            if not queue[0][1]:
                queue.pop(0)
    rows += [(p["owner_id"], p["entity_id"], p["txn_id"], None, open_, None) for q in queues.values() for p, open_ in q]
    return sorted(rows, key=str)


def test_returned_capital_matches_a_plain_queue(spark):
    rng = random.Random(9)
    flows = []
    for i in range(900):
        value = Decimal(rng.choice([-100, -50, -33.33, 20, 50, 100, 400]) if rng.random() < 0.8 else -rng.randrange(1, 900)).quantize(Decimal("0.01"))
        flows.append({"txn_id": i, "owner_id": rng.randrange(6), "entity_id": rng.randrange(5), "trade_date": DAY + dt.timedelta(rng.randrange(60)), "value": value})
    kind = lambda f: "Buy" if f["value"] < 0 else rng.choice(["Distribution", "(Cancellation) Buy"])
    rows = [(f["txn_id"], f["owner_id"], f["entity_id"], kind(f), f["trade_date"], f["value"], None) for f in flows]
    left_out = [
        (9001, 1, 1, "Distribution", DAY, Decimal(70), Decimal(0)), (9002, 1, None, "Buy", DAY, Decimal(-7), None),
        (9003, 1, 1, "Fee", DAY, Decimal(-7), None), (9004, 1, 1, "Buy", DAY, None, None), (9005, 1, 1, "Buy", DAY, Decimal(0), None),
    ]
    found = returned_capital(spark.createDataFrame(rows + left_out, FLOWS)).collect()
    assert sorted(map(tuple, found), key=str) == repaid_by_loop(flows)


def test_amounts_add_up_to_each_payment(spark, small_dir):
    found = matching.returned_capital_matches(spark, small_dir).groupBy("payment_txn_id").agg({"amount": "sum"}).collect()
    values = {r.txn_id: r.value for r in I.current_history(spark, small_dir).select("txn_id", "value").collect()}
    assert found and all(values[r[0]] == -r[1] for r in found)


def test_instructions_choose_as_in_a_plain_loop(spark, small_dir):
    ledger, history = I.conformed_ledger(spark, small_dir), I.current_history(spark, small_dir)
    calls = {}
    for t in sorted(history.collect(), key=lambda t: (t.trade_date, t.txn_id)):
        if t.txn_type in ("Contribution", "Buy") and t.value is not None and t.value < 0 and None not in (t.owner_id, t.entity_id):
            calls.setdefault((t.owner_id, t.entity_id), []).append(t)
    want, taken = {}, set()
    instructions = [r for r in ledger.collect() if r.txn_type in ("New Pos", "Buy")]
    for r in sorted(instructions, key=lambda r: (r.instruction_date or dt.date.max, r.sheet, r.row_seq)):
        free = (
            t for t in calls.get((r.owner_id, r.entity_id), [])
            if None not in (r.instruction_date, r.original_commitment) and t.txn_id not in taken
            and 0 <= (t.trade_date - r.instruction_date).days <= 180 and -t.value <= r.original_commitment
        )
        best = next(free, None)
        taken |= {best.txn_id} if best else set()
        want[r.sheet, r.row_seq] = (best.txn_id, best.trade_date, (best.trade_date - r.instruction_date).days) if best else (None, None, None)
    found = matching.ledger_instruction_executions(spark, small_dir).collect()
    assert len(found) == len(want) and taken
    assert {(r.sheet, r.row_seq): (r.txn_id, r.trade_date, r.days_taken) for r in found} == want


def test_no_transaction_carries_out_two_instructions(spark):
    ledger = spark.createDataFrame(
        [(0, i, 1, 1, "Buy", DAY, Decimal(100)) for i in range(4)] + [(1, 9, 1, 1, "New Pos", DAY - dt.timedelta(1), Decimal(10)), (1, 10, None, 1, "Buy", DAY, None)],
        "sheet int, row_seq long, owner_id long, entity_id long, txn_type string, instruction_date date, original_commitment decimal(18,2)",
    )
    flows = [(50 - i, 1, 1, "Buy", DAY + dt.timedelta(i), Decimal(-10 - i), None) for i in range(3)] + [(7, 1, 1, "Buy", DAY + dt.timedelta(181), Decimal(-1), None)]
    found = {(r.sheet, r.row_seq): r.txn_id for r in instruction_executions(ledger, spark.createDataFrame(flows, FLOWS)).collect()}
    assert found == {(1, 9): 50, (0, 0): 49, (0, 1): 48, (0, 2): None, (0, 3): None, (1, 10): None}
