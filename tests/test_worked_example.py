"""The daily report over a small book whose results were worked out by hand."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from fundrecon.plans import ledger, reconciliation, transactions
from tests.example_tables import write_example

AS_OF = dt.date(2024, 4, 30)


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory):
    return write_example(spark, str(tmp_path_factory.mktemp("book")))


def test_activity(spark, book):
    rows = {(r.owner_id, r.entity_id): r for r in transactions.position_activity(spark, book).collect()}
    assert set(rows) == {(10, 100), (20, 200)}
    a = rows[(10, 100)]
    assert (a.contribution, a.distribution, a.transfer_in) == (Decimal("400.00"), Decimal("40.00"), Decimal("0.00"))
    assert (a.last_buy_date, a.last_sell_date, a.transfer_marker) == (dt.date(2024, 2, 12), dt.date(2024, 3, 1), None)
    b = rows[(20, 200)]
    assert (b.contribution, b.distribution, b.transfer_in) == (Decimal("0.00"), Decimal("0.00"), Decimal("500.00"))
    assert (b.last_buy_date, b.last_sell_date, b.transfer_marker) == (None, dt.date(2024, 4, 29), 1)
    for r in rows.values():
        assert r.buy == r.sell == r.corporate_action == Decimal("0.00")


def test_history_keeps_one_version_per_id(spark, book, tmp_path):
    hist = transactions.refresh_transaction_history(spark, book, store_root=str(tmp_path / "store"))
    rows = {r.txn_id: r for r in hist.collect()}
    assert len(rows) == 9
    assert rows[2].batch_seq == 1 and rows[2].value == Decimal("-200.00")


def _money(x):
    return None if x is None else Decimal(x).quantize(Decimal("0.01"))


EXPECTED = [
    # list, reason, has all, last instruction, last trade, subscription, contributions, unfunded, returned, value
    ("open", "Unfunded Capital", "Yes", "02/01/2024", "03/01/2024", "01/03/2024", 400, 640, 40, 520),
    ("open", "Unfunded Capital", "Yes", "02/01/2024", "03/01/2024", "01/03/2024", 400, 140, 40, 520),
    ("open", "In Buy Process", "Yes", "04/20/2024", "", "", 0, 250, 0, 0),
    ("open", "Not Received", "Yes", "04/20/2024", "", "04/21/2024", 0, 300, 0, 0),
    ("closed", None, "No", "12/01/2023", "04/29/2024", "12/02/2023", 800, 0, 50, 610),
    ("closed", None, "Yes", "06/01/2023", "06/05/2023", "06/02/2023", 0, 80, 0, None),
]


def test_report_rows(spark, book):
    lists = reconciliation.position_report(spark, book, as_of=AS_OF)
    from fundrecon.operators.report import split_open_closed

    open_rows, closed_rows = split_open_closed(lists)
    got = [("open", r) for r in open_rows.collect()] + [("closed", r) for r in closed_rows.collect()]
    assert len(got) == len(EXPECTED)
    for (status, r), want in zip(got, EXPECTED):
        reason = r.open_reason if status == "open" else None
        assert (status, reason, r.has_all_transactions, r.last_instruction_date, r.last_trade_date,
                r.subscription_date) == want[:6]
        assert (r.total_contributions, r.unfunded_capital, r.capital_returned, r.market_value) == tuple(
            _money(x) for x in want[6:]
        )
    assert len(closed_rows.columns) == 17 and len(open_rows.columns) == 18


def test_report_statistics(spark, book):
    s = reconciliation.open_reason_stats(spark, book, as_of=AS_OF).collect()[0].asDict()
    assert s == {
        "examined": 5,
        "no_match": 0,
        "in_buy_process": 1,
        "not_received": 1,
        "unfunded_capital": 3,
        "no_reason": 0,
        "open_rows": 4,
        "closed_rows": 2,
        "unassigned": 1,
    }


def test_consolidation(spark, book):
    rows = ledger.consolidate_positions(spark, book).collect()
    assert len(rows) == 6
    pos = [r for r in rows if (r.owner_id, r.entity_id) == (10, 100)][0]
    assert pos.original_commitment == Decimal("1500.00")
    assert (pos.instruction_date, pos.approval_date, pos.last_trade_date) == (
        dt.date(2024, 2, 1),
        dt.date(2024, 2, 2),
        None,
    )
    kinds = sorted(r.group_kind for r in rows)
    assert kinds == ["pending", "pending", "received", "received", "received", "received"]


def test_publish_once_then_current(spark, book, tmp_path):
    root = str(tmp_path / "reports")
    first = reconciliation.publish_daily_report(spark, book, as_of=AS_OF, report_root=root)
    assert first.count() == 6
    written = os.path.join(root, f"as_of={AS_OF.isoformat()}")
    files_before = sorted(os.walk(written))
    again = reconciliation.publish_daily_report(spark, book, as_of=AS_OF, report_root=root)
    assert again.count() == 6
    assert files_before == sorted(os.walk(written)) and any(files for _, _, files in files_before)
    later = AS_OF + dt.timedelta(days=1)
    reconciliation.publish_daily_report(spark, book, as_of=later, report_root=root)
    from fundrecon.sources.report_sink import ReportStore

    assert ReportStore(spark, root).current() == later


def test_columns_a_ledger_lacks_get_defaults_and_blank_cells_stay(spark):
    from fundrecon.operators.ledger import conform_ledger

    ledger = spark.createDataFrame(
        [(0, 1, "Ada", "1", "2", "FALSE", "2026-01-02"), (0, 2, None, None, None, None, None), (0, 3, None, "1", "2", None, None)],
        "sheet int, row_seq long, owner_name string, owner_id string, entity_id string, received string, first_trade_date string",
    )
    first, third = conform_ledger(ledger).orderBy("row_seq").collect()
    assert (first.legal_entity, first.owner_code, first.advisor, first.investment, first.fully_funded) == ("Ada", "", "", "", None)
    assert first.last_trade_date.isoformat() == "2026-01-02" and first.pending and first.instrument_match == ""
    assert (third.row_seq, third.legal_entity, third.received, third.last_trade_date) == (3, None, None, None)
