"""Cash reserves on past quarters, and small made-up histories with known answers."""

import datetime as dt
from decimal import Decimal

from fundrecon import schemas
from fundrecon.operators import completeness, quarterly
from fundrecon.plans import quarterly as jobs


def _transactions(spark, rows):
    """Made-up versions: txn_id, batch_seq, posted and trade date, owner, type and value."""
    full = [(i, b, n, posted, traded, owner, 1, "Owner", "Fund", kind, None if v is None else Decimal(v), None)
            for n, (i, b, posted, traded, owner, kind, v) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.TRANSACTIONS)


def test_reserves_hold_and_cost_less_than_one_reserve_for_all(spark, medium_dir):
    rows = jobs.owner_cash_reserve(spark, medium_dir).toPandas()
    assert not rows.duplicated(["owner_id", "quarter"]).any()
    assert rows["reserve"].notna().all() and (rows["reserve"] >= 0).all()
    planned = rows["quarter"] == dt.date(2027, 1, 1)
    assert planned.any() and (rows["called"].isna() == planned).all()
    past = rows[~planned].astype({"reserve": float, "called": float})
    assert 0.02 <= (past["called"] > past["reserve"]).mean() <= 0.10

    def cost(called, reserve):
        short = called - reserve
        return (0.95 * short.clip(lower=0) + 0.05 * (-short).clip(lower=0)).sum()

    ours = same = 0
    for quarter, now in past.groupby("quarter"):
        before = past[(past["quarter"] < quarter) & (past["quarter"] >= quarter.replace(year=quarter.year - 1))]
        if before["quarter"].nunique() == 4:
            ours += cost(now["called"], now["reserve"])
            same += cost(now["called"], before["called"].quantile(0.95))
    assert 0 < ours < same


def test_reserves_ignore_later_transactions(spark):
    day = dt.datetime(2026, 1, 1)
    early = [(n, 1, day, dt.date(2023 + n // 4, 1 + 3 * (n % 4), 9), 1 + n % 2, "Buy", -100 - n) for n in range(12)]
    late = [(99, 1, day, dt.date(2026, 2, 1), 1, "Buy", -1_000_000), (98, 1, day, dt.date(2026, 2, 1), 3, "Buy", None)]
    quarter = dt.date(2026, 1, 1)

    def reserves(rows):
        found = quarterly.cash_reserves(_transactions(spark, rows), quarter, dt.date(2026, 4, 1))
        return {r.owner_id: r.reserve for r in found.collect() if r.quarter == quarter}

    assert reserves(early) == reserves(early + late)
    assert set(reserves(early)) == {1, 2}


def test_transaction_missing_from_a_later_extract_has_vanished(spark):
    def posted(day):
        return dt.datetime(2026, 3, day, 15)

    rows = [
        (1, 20260302, posted(1), dt.date(2026, 3, 1), 1, "Buy", -1),
        (2, 20260302, posted(2), dt.date(2026, 3, 1), 1, "Buy", -1),
        (3, 20260302, None, dt.date(2026, 3, 1), 1, "Buy", -1),
        (2, 20260304, posted(4), dt.date(2026, 3, 1), 1, "Buy", -2),
        (4, 20269999, posted(4), dt.date(2026, 3, 1), 1, "Buy", -2),
    ]
    contents = completeness.extract_contents(_transactions(spark, rows + rows[:1]))
    found = {r.day.day: (r.landed, r.transactions, r.vanished, r.undelivered) for r in completeness.completeness(contents).collect()}
    assert found == {2: (True, 3, 0, False), 3: (False, 0, None, False), 4: (True, 1, 1, False)}
