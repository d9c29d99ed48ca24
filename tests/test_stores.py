import datetime as dt
import os
from decimal import Decimal

import pytest

from fundrecon.operators.transactions import known_at, owners_per_fund_estimate, revision_summary
from fundrecon.operators.anomalies import anomaly_flags
from fundrecon.plans import transactions as T
from fundrecon.schemas import TRANSACTIONS
from fundrecon.sources.history import store_extract, stored_history
from fundrecon.sources.report_sink import ReportStore
from fundrecon.sources.store import VersionedTable

DAY = dt.date(2026, 12, 31)


def transactions(spark, rows):
    """Made-up transactions; fields that are not given are null."""
    names = [f.name for f in TRANSACTIONS.fields]
    typed = [{k: Decimal(v) if k == "value" and v is not None else v for k, v in r.items()} for r in rows]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in typed], TRANSACTIONS)


def test_a_run_that_died_before_its_marker_is_made_up_for(spark, scratch_dir, monkeypatch):
    first, second = spark.range(1), spark.range(2)
    store = ReportStore(spark, scratch_dir)
    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(store._fs, "write_new", lambda *_: (_ for _ in ()).throw(InterruptedError()))
        store.publish(first, first, DAY)
    assert not store.is_published(DAY) and store.current() is None
    assert store.publish(second, second, DAY) and not store.publish(first, first, DAY)
    assert store.read("open").count() == 2
    earlier = DAY - dt.timedelta(days=1)
    assert store.publish(first, first, earlier)
    assert store.read("closed", earlier).count() == 1 and store.current() == DAY


def test_two_writers_of_one_history_version_keep_all_rows(spark, scratch_dir, monkeypatch):
    first, one, other = (transactions(spark, [{"txn_id": i, "batch_seq": 20260101, "row_seq": 2}]) for i in (0, 1, 2))
    store, rival = VersionedTable(spark, scratch_dir), VersionedTable(spark, scratch_dir)
    store_extract(store, first)
    commit = store.commit

    def late(rows, number=None):
        number = store.latest_version() + 1
        store_extract(rival, other)
        monkeypatch.setattr(store, "has_version", lambda _: False)
        return commit(rows, number)

    monkeypatch.setattr(store, "commit", late)
    assert store_extract(store, one) == 1
    assert sorted(r.txn_id for r in stored_history(store).collect()) == [0, 1, 2]


def test_a_missing_extract_is_an_empty_one_but_damage_fails(spark, scratch_dir):
    rows = [{"txn_id": 1, "owner_id": 1, "entity_id": 1, "batch_seq": 20260101, "row_seq": n, "txn_type": "Buy"} for n in (2, 3)]
    transactions(spark, rows).write.parquet(f"{scratch_dir}/txn_history.parquet")
    assert T.refresh_transaction_history(spark, scratch_dir).count() == 1
    assert T.position_activity(spark, scratch_dir).count() == 1
    os.makedirs(f"{scratch_dir}/txn_feed.parquet")
    with open(f"{scratch_dir}/txn_feed.parquet/part-0.parquet", "w") as file:
        file.write("no table")  # deliberately damaged
    with pytest.raises(Exception):
        T.position_activity(spark, scratch_dir).collect()


def test_small_groups_are_held_against_their_type(spark):
    rows = [{"txn_id": i, "entity_id": i // 2, "owner_id": 1, "txn_type": "Buy", "value": -100 - i % 7} for i in range(60)]
    found = anomaly_flags(transactions(spark, rows + [{"txn_id": 99, "entity_id": 5, "txn_type": "Buy", "value": -100_000}]))
    assert [(r.txn_id, r.flag) for r in found.collect()] == [(99, "amount_outlier")]


def test_small_funds_have_close_owner_counts(spark):
    rows = spark.range(200_000).selectExpr("id div 10 as entity_id", "id as owner_id")
    assert owners_per_fund_estimate(rows).filter("abs(owners_estimate - 10) > 0.5").count() == 0


def test_extract_dates_are_filtered_in_the_scan_and_revisions_shuffle_twice(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    values = {1: [5, 5], 2: [5, None], 3: [None, None], 4: [5, 6]}
    rows = [{"txn_id": k, "batch_seq": 20261214 + i, "row_seq": i, "value": v, "posted_date": dt.datetime(2026, 1, 1 + i)} for k, vs in values.items() for i, v in enumerate(vs)]
    transactions(spark, rows).write.parquet(path)
    table = spark.read.parquet(path)
    known = known_at(table, dt.datetime(2026, 12, 15, 13))
    assert {r.batch_seq for r in known.collect()} == {20261214}
    assert "LessThanOrEqual(batch_seq,20261214)" in known._jdf.queryExecution().toString()
    summary = revision_summary(table)
    assert {r.txn_id: r.value_changed for r in summary.collect()} == {1: False, 2: True, 3: False, 4: True}
    plan = summary._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("HashAggregate") + plan.count("SortAggregate") <= 4
