"""A small hand-checked book of transactions, holdings, ledger and adjustments.

All names, IDs and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

from fundrecon import schemas

D = dt.date
TS = dt.datetime


def _tx(batch, txn_id, posted, trade, owner, entity, kind, value, roc=None, row=None):
    return (
        txn_id,
        batch,
        row if row is not None else txn_id + 1,
        posted,
        trade,
        owner,
        entity,
        "Owner" if owner else None,
        "Fund",
        kind,
        Decimal(value),
        None if roc is None else Decimal(roc),
    )


HISTORY = [
    _tx(0, 1, TS(2024, 1, 11), D(2024, 1, 10), 10, 100, "Contribution", "-300"),
    _tx(0, 2, TS(2024, 2, 11), D(2024, 2, 10), 10, 100, "Contribution", "-150"),
    _tx(0, 3, TS(2024, 3, 2), D(2024, 3, 1), 10, 100, "Distribution", "40", "40"),
    _tx(0, 4, TS(2024, 4, 2), D(2024, 4, 1), 10, 100, "Distribution", "25", "0"),
    _tx(0, 5, TS(2024, 1, 6), D(2024, 1, 5), 20, 200, "Transfer In", "500"),
]
FEED = [
    _tx(1, 2, TS(2024, 4, 29), D(2024, 2, 12), 10, 100, "Contribution", "-200"),
    _tx(1, 6, TS(2024, 4, 29), D(2024, 4, 28), 10, 100, "(Cancellation) Contribution", "100"),
    _tx(1, 7, TS(2024, 4, 30), D(2024, 4, 29), 20, 200, "Distribution", "30"),
    _tx(1, 8, TS(2024, 4, 30), D(2024, 4, 29), None, 200, "Buy", "-70"),
    _tx(1, 9, TS(2024, 4, 30), D(2024, 4, 27), 20, 200, "(Cancellation) Distribution", "-50"),
]


def _child(name, owner, entity, value, contributions, returned=None):
    cols = {"value": value, "fund_contributions": contributions, "direct_owner_id": owner, "node_id": str(entity)}
    if returned is not None:
        cols["fund_distributions"] = returned
    return {"name": name, "columns": cols}


RESULT_BODY = json.dumps(
    {
        "meta": {"columns": []},
        "data": {
            "type": "portfolio_views",
            "attributes": {
                "total": {
                    "children": [
                        _child("Fund A", 10, 100, 520, 400, 40),
                        _child("Fund B", 20, 200, 610, 100),
                        _child("Fund C", 30, 300, 90, 80, 0),
                    ]
                }
            },
        },
    }
)
STATUS_BODY = json.dumps({"data": {"type": "jobs", "attributes": {"status": "Queued"}}})
HOLDING_DOCS = [
    (1, D(2024, 4, 30), TS(2024, 4, 30, 9), STATUS_BODY),
    (2, D(2024, 4, 30), TS(2024, 4, 30, 10), RESULT_BODY),
    (3, D(2024, 4, 30), TS(2024, 4, 30, 11), RESULT_BODY[:50]),
]

ADJUSTMENTS = [(20, 200, Decimal("700"), Decimal("50"))]

_LEDGER_FIELDS = [
    "owner_name", "account", "instrument", "investment", "owner_id", "entity_id", "txn_type",
    "instruction_date", "approval_date", "last_trade_date", "original_commitment",
    "trade_executed", "received", "fully_funded",
]


def _ledger_row(row_seq, *values):
    rec = {"row_seq": row_seq}
    rec.update(dict(zip(_LEDGER_FIELDS, values)))
    return rec


CURRENT = [
    _ledger_row(1, "Ash", "A-1", "Fund A", "Fund A", "10", "100", "New Pos", "2024-01-02", "2024-01-03",
                "2024-01-10", "1000", "true", "true", "true"),
    _ledger_row(2, "Ash", "A-1", "Fund A", "Fund A", "10", "100", "Buy", "2024-02-01", "2024-02-02",
                None, "500", "true", "true", "false"),
    _ledger_row(3, "Cole", None, None, "Fund D", None, None, "New Pos", "2024-04-10", "2024-04-11",
                None, "250", "false", "false", "false"),
    _ledger_row(4, "Dale", None, "Fund D", "Fund D", None, None, "New Pos", "2024-04-20", "2024-04-21",
                None, "300", "true", "false", "true"),
    _ledger_row(5, "Elm", "E-1", "Fund C", "Fund C", "30", "300", "New Pos", "2023-06-01", "2023-06-02",
                "2023-06-05", "80", "true", "true", "true"),
    {"row_seq": 6},
]
HISTORICAL = [
    _ledger_row(7, "Birch", "B-1", "Fund B", "Fund B", "20", "200", "New Pos", "2023-12-01", "2023-12-02",
                "2023-12-15", "750", "true", "true", "true"),
    _ledger_row(8, None, "F-1", "Fund F", "Fund F", "40", "400", "Buy", "2023-01-01", None,
                None, "60", "true", "true", "false"),
]


def write_example(spark, folder: str) -> str:
    """Write the example book as the six input tables under ``folder``."""

    def save(rows, schema, name):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))

    save(HISTORY, schemas.TRANSACTIONS, "txn_history")
    save(FEED, schemas.TRANSACTIONS, "txn_feed")
    save(HOLDING_DOCS, schemas.HOLDING_DOCS, "holding_docs")
    save(ADJUSTMENTS, schemas.TRANSFER_ADJUSTMENTS, "transfer_adjustments")
    cur_cols = schemas.LEDGER_CURRENT.fieldNames()
    hist_cols = schemas.LEDGER_HISTORICAL.fieldNames()
    save([tuple(r.get(c) for c in cur_cols) for r in CURRENT], schemas.LEDGER_CURRENT, "ledger_current")
    save([tuple(r.get(c) for c in hist_cols) for r in HISTORICAL], schemas.LEDGER_HISTORICAL, "ledger_historical")
    return folder
