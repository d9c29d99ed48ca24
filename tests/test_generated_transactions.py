"""Upsert and activity rollup against a plain-Python model on generated transactions.

The rows are made up for the test: few IDs so versions collide, posted dates
that are often null or tied, every netted type and its cancellation, values
of either sign, and missing positions.
"""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fundrecon import schemas
from fundrecon.operators import transactions as X

TYPES = schemas.NETTED_TYPES + [schemas.CANCELLATION_PREFIX + t for t in schemas.NETTED_TYPES] + ["Fee"]

row = st.tuples(
    st.integers(1, 12),  # txn_id
    st.integers(0, 3),  # batch_seq
    st.integers(0, 3),  # row_seq
    st.one_of(st.none(), st.integers(0, 3)),  # posted day offset
    st.integers(0, 40),  # trade day offset
    st.one_of(st.none(), st.integers(1, 2)),  # owner
    st.integers(1, 2),  # entity
    st.sampled_from(TYPES),
    st.one_of(st.none(), st.integers(-500, 500)),  # value
    st.one_of(st.none(), st.sampled_from([0, 5])),  # return of capital
)

BASE = dt.date(2024, 1, 1)


def _to_row(r):
    tid, batch, seq, posted, trade, owner, entity, kind, value, roc = r
    return (
        tid,
        batch,
        seq,
        None if posted is None else dt.datetime(2024, 3, 1) + dt.timedelta(days=posted),
        BASE + dt.timedelta(days=trade),
        owner,
        entity,
        None,
        None,
        kind,
        None if value is None else Decimal(value),
        None if roc is None else Decimal(roc),
    )


def _model_dedup(rows):
    best = {}
    for r in rows:
        key = (r[3] is None, r[3] or dt.datetime.min, r[1], r[2])
        if r[0] not in best or key > best[r[0]][0]:
            best[r[0]] = (key, r)
    return {tid: v[1] for tid, v in best.items()}


def _model_activity(current):
    groups = defaultdict(list)
    for r in current.values():
        if r[9] == "Distribution" and r[11] is not None and r[11] == 0:
            continue
        if r[5] is None or r[6] is None or r[9] is None:
            continue
        groups[(r[5], r[6])].append(r)
    out = {}
    for key, rs in groups.items():
        sums = defaultdict(Decimal)
        for r in rs:
            if r[10] is not None:
                sums[r[9]] += r[10]
        netted = tuple(
            max(abs(sums[t]) - abs(sums[schemas.CANCELLATION_PREFIX + t]), Decimal(0)) for t in schemas.NETTED_TYPES
        )
        buys = [r[4] for r in rs if r[9] in ("Buy", "Contribution")]
        sells = [r[4] for r in rs if r[9] in ("Sell", "Distribution")]
        marker = len({r[9] for r in rs} & {"Corporate Action", "Transfer In"}) or None
        out[key] = netted + (max(buys) if buys else None, max(sells) if sells else None, marker)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_upsert_and_activity_match_model(spark, generated):
    # rows equal in (batch_seq, row_seq) must be copies, as extracts promise
    by_slot = {}
    for r in generated:
        by_slot.setdefault((r[1], r[2]), r)
    rows = [_to_row(r) for r in generated if by_slot[(r[1], r[2])] == r]
    df = spark.createDataFrame(rows, schemas.TRANSACTIONS)
    half = len(rows) // 2
    hist = spark.createDataFrame(rows[:half], schemas.TRANSACTIONS)
    feed = spark.createDataFrame(rows[half:], schemas.TRANSACTIONS)

    current = _model_dedup(rows)
    got = {r.txn_id: tuple(r) for r in X.refresh_history(hist, feed).collect()}
    assert got == {k: tuple(v) for k, v in current.items()}
    assert {r.txn_id: tuple(r) for r in X.refresh_history(df.repartition(3), None).collect()} == got

    activity = {
        (r.owner_id, r.entity_id): tuple(r)[2:] for r in X.transaction_activity(X.refresh_history(df, None)).collect()
    }
    assert activity == _model_activity(current)
