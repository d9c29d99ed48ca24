"""Properties of the history upsert, the streams and the jobs without a SQL statement."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundrecon.operators import irr as IRR
from fundrecon.operators import transactions as X
from fundrecon.operators.metrics import per_position
from fundrecon.plans import inputs as I
from fundrecon.plans import ledger, performance, reconciliation, streams, transactions
from fundrecon.schemas import TRANSACTIONS
from fundrecon.sources.history import store_extract, stored_history
from fundrecon.sources.store import VersionedTable
from fundrecon.sources.tables import scan_table
from fundrecon.streaming.history import run_activity, run_history
from fundrecon.streaming.common import landed_files


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_is_idempotent_and_batch_independent(spark, small_dir):
    hist = scan_table(spark, small_dir, "txn_history")
    feed = scan_table(spark, small_dir, "txn_feed")
    once = X.refresh_history(hist, feed)
    twice = X.refresh_history(once, feed)
    assert _rows(once) == _rows(twice)
    # one extract at a time, newest first
    batches = [r[0] for r in feed.select("batch_seq").distinct().orderBy(F.desc("batch_seq")).collect()]
    step = X.refresh_history(hist, None)
    for b in batches:
        step = X.refresh_history(step, feed.filter(F.col("batch_seq") == b)).checkpoint()
    assert _rows(step) == _rows(once)


def test_history_job_keeps_store_when_nothing_landed(spark, small_dir, tmp_path):
    folder = tmp_path / "no_feed"
    folder.mkdir()
    scan_table(spark, small_dir, "txn_history").write.parquet(str(folder / "txn_history.parquet"))
    scan_table(spark, small_dir, "txn_feed").limit(0).write.parquet(str(folder / "txn_feed.parquet"))
    store = str(tmp_path / "store")
    first = transactions.refresh_transaction_history(spark, str(folder), store_root=store)
    versions = list(VersionedTable(spark, store).versions())
    again = transactions.refresh_transaction_history(spark, str(folder), store_root=store)
    assert list(VersionedTable(spark, store).versions()) == versions == [0]
    assert _rows(first) == _rows(again)


def test_upsert_of_a_stored_history_compares_only_named_transactions(spark, small_dir, tmp_path):
    hist = scan_table(spark, small_dir, "txn_history")
    feed = scan_table(spark, small_dir, "txn_feed")
    store = VersionedTable(spark, str(tmp_path / "history"))
    assert [store_extract(store, rows) for rows in (hist, feed, feed)] == [0, 1, 2]
    assert _rows(stored_history(store)) == _rows(X.refresh_history(hist, feed))
    assert _rows(store.read(0)) == _rows(X.refresh_history(hist, None))
    plan = X.merge_extract(store.read(0), feed)._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan and "LeftSemi" in plan


def _land(feed, landing, batches):
    for b in batches:
        feed.filter(F.col("batch_seq") == b).coalesce(1).write.parquet(str(landing / f"extract={b}"))


def test_stream_restarts_continue_where_they_stopped(spark, small_dir, tmp_path):
    feed, stored = scan_table(spark, small_dir, "txn_feed"), scan_table(spark, small_dir, "txn_history")
    batches = [r[0] for r in feed.select("batch_seq").distinct().orderBy(F.desc("batch_seq")).collect()]
    landing = tmp_path / "landing"
    for some in (batches[:9], batches[9:], []):
        _land(feed, landing, some)
        history = run_history(spark, str(landing / "*"), stored, str(tmp_path / "history"), max_files=4)
        activity = run_activity(spark, str(landing / "*"), stored, str(tmp_path / "activity"), max_files=4)
    assert _rows(history) == _rows(I.current_history(spark, small_dir))
    assert _rows(activity.select(*transactions.ACTIVITY_COLUMNS)) == _rows(transactions.position_activity(spark, small_dir))
    assert landed_files(small_dir, "txn_feed").endswith("txn_fee[d].parquet")


def test_a_corrected_version_withdraws_the_amounts_dates_and_types_it_replaces(spark, tmp_path):
    def version(row_seq, txn_type, day, value, owner=1):
        known = {"txn_id": 7, "batch_seq": 20260101, "row_seq": row_seq, "owner_id": owner, "entity_id": 5, "txn_type": txn_type}
        known |= {"posted_date": dt.datetime(2026, 1, row_seq), "trade_date": dt.date(2026, 1, day), "value": Decimal(value)}
        return tuple(known.get(f.name) for f in TRANSACTIONS.fields)

    other = list(version(1, "Buy", 3, -10))
    other[TRANSACTIONS.fieldNames().index("txn_id")] = 8
    stored = spark.createDataFrame([version(2, "Buy", 20, -100), tuple(other)], TRANSACTIONS)
    landing, root = tmp_path / "landing", str(tmp_path / "state")
    seen = []
    for n, rows in enumerate(([version(3, "Transfer In", 9, 50)], [version(2, "Buy", 20, -100)], [version(4, "Sell", 9, 50, owner=2)])):
        spark.createDataFrame(rows, TRANSACTIONS).coalesce(1).write.parquet(str(landing / f"n={n}"))
        found = run_activity(spark, str(landing / "*"), stored, root).collect()
        seen.append({r.owner_id: (int(r.buy), int(r.transfer_in), int(r.sell), r.last_buy_date.day if r.last_buy_date else None, r.transfer_marker) for r in found})
    assert seen == [{1: (10, 50, 0, 3, 1)}] * 2 + [{1: (10, 0, 0, 3, None), 2: (0, 0, 50, None, None)}]


def test_streamed_activity_keeps_its_versions_in_tables_alone(spark, small_dir, tmp_path):
    """Loading a stored history into a stream's own state takes a call for each transaction."""
    found = streams.stream_position_activity(spark, small_dir, root=str(tmp_path))
    assert _rows(found) == _rows(transactions.position_activity(spark, small_dir))
    assert (tmp_path / "checkpoint" / "commits").exists() and not (tmp_path / "checkpoint" / "state").exists()


def test_netted_totals_never_negative(spark, small_dir):
    act = transactions.position_activity(spark, small_dir)
    cols = ["buy", "contribution", "distribution", "sell", "corporate_action", "transfer_in"]
    assert act.filter(" OR ".join(f"{c} < 0" for c in cols)).count() == 0


def test_report_rows_add_up(spark, small_dir):
    s = reconciliation.open_reason_stats(spark, small_dir).collect()[0]
    metrics = reconciliation.position_metrics(spark, small_dir).count()
    assert s.open_rows + s.closed_rows + s.unassigned == metrics
    assert s.examined == s.no_match + s.in_buy_process + s.not_received + s.unfunded_capital + s.no_reason


def test_report_plan_stays_in_the_jvm(spark, small_dir):
    plan = reconciliation.position_report(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan


def test_irr_solver_against_known_rates():
    days = np.array([0, 365, 730])
    # -100 now, +110 in a year: 10%
    assert abs(IRR.solve_irr(np.array([-100.0, 110.0]), days[:2]) - 0.10) < 1e-9
    # -100, +0, +121: 10% over two years
    assert abs(IRR.solve_irr(np.array([-100.0, 0.0, 121.0]), days) - 0.10) < 1e-9
    # no sign change: no rate
    assert IRR.solve_irr(np.array([100.0, 50.0]), days[:2]) is None
    # two roots (-100, +230, -132 has roots 10% and 20%): no single rate
    assert IRR.solve_irr(np.array([-100.0, 230.0, -132.0]), days) is None


def test_position_irr_brute_force(spark, small_dir):
    got = {(r.owner_id, r.entity_id): r for r in performance.position_irr(spark, small_dir).collect()}
    hist = I.current_history(spark, small_dir).filter("value IS NOT NULL AND owner_id IS NOT NULL AND entity_id IS NOT NULL")
    flows = defaultdict(list)
    for r in hist.select("owner_id", "entity_id", "trade_date", "value").collect():
        flows[(r[0], r[1])].append((r[2], float(r[3])))
    for r in I.latest_holdings(spark, small_dir).filter("owner_id IS NOT NULL AND entity_id IS NOT NULL").groupBy(
        "owner_id", "entity_id"
    ).agg(F.sum("market_value").alias("v")).collect():
        if r.v is not None:
            flows[(r[0], r[1])].append((dt.date(2026, 12, 31), float(r.v)))
    checked = 0
    for key, items in flows.items():
        raw = np.array([a for _, a in items])
        if not (np.any(raw < 0) and np.any(raw > 0)):
            assert key not in got
            continue
        assert got[key].flows == len(items)
        per_day = defaultdict(float)
        for d, a in items:
            per_day[d] += a
        amounts = np.array(list(per_day.values()))
        days = np.array([d.toordinal() for d in per_day])
        rate = got[key].irr
        if rate is not None:
            years = (days - days.min()) / 365.0
            assert abs(np.sum(amounts * (1 + rate) ** -years)) < 1e-6 * np.abs(amounts).sum()
            checked += 1
    assert checked > 0


def test_identity_groups_match_union_find(spark, small_dir):
    got = {(r.sheet, r.row_seq): r for r in ledger.household_identity_groups(spark, small_dir).collect()}
    rows = ledger.conform_ledger(spark, small_dir).select("sheet", "row_seq", "owner_id", "account").collect()
    raw = {(r.sheet, r.row_seq): r for r in I.conformed_ledger(spark, small_dir).select("sheet", "row_seq", "owner_code").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        node = (r.sheet, r.row_seq)
        find(node)
        code = raw[node].owner_code
        keys = []
        if r.owner_id is not None:
            keys.append(("o", r.owner_id))
        if r.account is not None and r.account.strip() != "":
            keys.append(("a", r.account))
        if code is not None and code.strip() != "":
            keys.append(("c", code))
        for k in keys:
            a, b = find(node), find(k)
            if a != b:
                parent[a] = b
    comps = defaultdict(list)
    for r in rows:
        comps[find((r.sheet, r.row_seq))].append((r.sheet, r.row_seq))
    assert len(got) == len(rows)
    for members in comps.values():
        first = min(members)
        for m in members:
            assert (got[m].group_sheet, got[m].group_row_seq, got[m].group_rows) == (first[0], first[1], len(members))


def test_sample_sizes_per_advisor(spark, small_dir):
    sample = ledger.sampled_ledger_audit(spark, small_dir, k=3).collect()
    sizes = defaultdict(int)
    for r in ledger.conform_ledger(spark, small_dir).select("advisor").collect():
        sizes[r.advisor] += 1
    got = defaultdict(int)
    for r in sample:
        got[r.advisor] += 1
    assert dict(got) == {a: min(3, n) for a, n in sizes.items()}
    assert len({(r.sheet, r.row_seq) for r in sample}) == len(sample)


def test_owner_name_variants_brute_force(spark, small_dir):
    from fundrecon.functions.unicode import owner_name_key

    names = [r[0] for r in I.raw_ledger(spark, small_dir).select("owner_name").collect() if r[0] is not None]
    forms = defaultdict(list)
    for n in names:
        forms[owner_name_key(n)].append(n)
    want = {k: (sorted(set(v)), len(v)) for k, v in forms.items() if len(set(v)) > 1}
    got = {r.name_norm: (list(r.variants), r.rows) for r in ledger.owner_name_variants(spark, small_dir).collect()}
    assert got == want


def test_approximate_aggregates_within_bounds(spark, small_dir):
    est = {r.entity_id: r for r in transactions.approx_owners_per_fund(spark, small_dir).collect()}
    exact = I.history_rows(spark, small_dir).filter("entity_id IS NOT NULL AND owner_id IS NOT NULL").groupBy(
        "entity_id"
    ).agg(F.count_distinct("owner_id").alias("n"), F.count(F.lit(1)).alias("rows"))
    for r in exact.collect():
        assert abs(est[r.entity_id].owners_estimate - r.n) <= 0.05 * r.n
        assert est[r.entity_id].rows == r.rows
    q = {r.txn_type: r for r in transactions.approx_value_quantiles_by_type(spark, small_dir).collect()}
    values = defaultdict(list)
    for r in I.current_history(spark, small_dir).filter("value IS NOT NULL").select("txn_type", "value").collect():
        values[r[0]].append(abs(float(r[1])))
    for t, vs in values.items():
        vs.sort()
        n = len(vs)
        assert q[t].n == n
        for p, got in [(0.5, q[t].p50), (0.9, q[t].p90), (0.99, q[t].p99)]:
            target = int(np.ceil(p * n))
            lo = vs[max(0, int(target - 0.01 * n) - 1)]
            hi = vs[min(n - 1, int(np.ceil(target + 0.01 * n)) - 1)]
            assert lo - 1e-9 <= got <= hi + 1e-9


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_a_commitment_has_one_consolidated_row(spark, small_dir, table_set):
    folder = small_dir.replace("sf0.001", table_set)
    rows = reconciliation.classified_rows(spark, folder, grain="position")
    assert rows.count() > 0
    assert rows.groupBy("sheet", "row_seq").count().filter("count > 1").isEmpty()


def test_repeated_holdings_add_up(spark):
    rows = spark.createDataFrame([(1, 2, 5, None), (1, 2, 7, None), (None, None, 1, 3), (None, None, None, 4)], "owner_id long, entity_id long, a int, b int")
    found = per_position(rows, ["a", "b"]).collect()
    assert sorted((r.owner_id or 0, r.a, r.b) for r in found) == [(0, 1, 7), (1, 12, None)]


def test_the_daily_run_reports_the_statistics_of_its_lists(spark, small_dir, scratch_dir):
    run = reconciliation.daily_reconciliation_run(spark, small_dir, root=scratch_dir).collect()
    expected = reconciliation.open_reason_stats(spark, small_dir).first().asDict()
    assert len(run) == 1 and {k: run[0][k] for k in expected} == expected
    files = sorted(os.walk(scratch_dir))
    assert reconciliation.daily_reconciliation_run(spark, small_dir, root=scratch_dir).collect() == run
    assert sorted(os.walk(scratch_dir)) == files


def test_irr_groups_split_across_batches(spark, small_dir):
    full = _rows(performance.position_irr(spark, small_dir))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        split = _rows(performance.position_irr(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert split == full and len(full) > 0


def test_anomaly_rules_brute_force(spark, small_dir):
    got = defaultdict(set)
    for r in transactions.transaction_anomaly_flags(spark, small_dir).collect():
        got[r.flag].add(r.txn_id)
    hist = I.current_history(spark, small_dir).collect()
    calls, returns = {"Contribution", "Buy"}, {"Distribution", "Sell"}
    want_sign = {
        r.txn_id
        for r in hist
        if r.value is not None
        and ((r.txn_type in calls and r.value > 0) or (r.txn_type in returns and r.value < 0))
    }
    want_stale = {r.txn_id for r in hist if r.posted_date and (r.posted_date.date() - r.trade_date).days > 365}
    want_early = {r.txn_id for r in hist if r.posted_date and (r.posted_date.date() - r.trade_date).days < 0}
    first_call = {}
    for r in hist:
        if r.txn_type in calls and r.owner_id is not None and r.entity_id is not None:
            k = (r.owner_id, r.entity_id)
            first_call[k] = min(first_call.get(k, r.trade_date), r.trade_date)
    want_return = {
        r.txn_id
        for r in hist
        if r.txn_type in returns and (r.owner_id, r.entity_id) in first_call
        and r.trade_date < first_call[(r.owner_id, r.entity_id)]
    }
    assert got["wrong_sign"] == want_sign and len(want_sign) > 0
    assert got["stale_trade"] == want_stale
    assert got["posted_before_trade"] == want_early
    assert got["return_before_first_call"] == want_return


def test_count_streams_restart_without_double_counting(spark, small_dir, tmp_path):
    for job in (streams.stream_daily_posting_counts, streams.stream_new_transaction_ids, streams.stream_holdings_documents):
        root = str(tmp_path / job.__name__)
        first = _rows(job(spark, small_dir, root=root))
        again = _rows(job(spark, small_dir, root=root))
        assert first == again and len(first) > 0


def test_new_ids_independent_of_arrival_order(spark, small_dir, tmp_path):
    from fundrecon.streaming import counts as C

    feed = scan_table(spark, small_dir, "txn_feed")
    landing = tmp_path / "landing"
    # newest extract lands first
    for i, b in enumerate(sorted((r[0] for r in feed.select("batch_seq").distinct().collect()), reverse=True)):
        feed.filter(F.col("batch_seq") == b).coalesce(1).write.parquet(str(landing / f"n={i:04d}"))
    history = scan_table(spark, small_dir, "txn_history")
    got = C.run_new_ids(spark, str(landing / "*"), history, str(tmp_path / "state"), max_files=3)
    want = streams.stream_new_transaction_ids(spark, small_dir, root=str(tmp_path / "whole"))
    assert _rows(got) == _rows(want)


def test_pending_fund_matches_brute_force(spark, small_dir):
    from fundrecon.functions.unicode import fund_name_key
    from fundrecon.plans import checks

    pending = defaultdict(int)
    for r in I.conformed_ledger(spark, small_dir).filter("pending").select("investment").collect():
        if r.investment is not None and fund_name_key(r.investment) != "":
            pending[fund_name_key(r.investment)] += 1
    holders = defaultdict(set)
    for r in I.latest_holdings(spark, small_dir).select("security_name", "owner_id", "entity_id").collect():
        if r.entity_id is None or r.security_name is None:
            continue
        form = fund_name_key(r.security_name)
        if form in pending:
            holders[(form, r.entity_id)]
            if r.owner_id is not None:
                holders[(form, r.entity_id)].add(r.owner_id)
    want = sorted((f, e, pending[f], len(o)) for (f, e), o in holders.items())
    got = sorted(tuple(r) for r in checks.pending_fund_matches(spark, small_dir).collect())
    assert got == want


def test_fund_irr_counts_and_eligibility(spark, small_dir):
    got = {r.entity_id: r for r in performance.fund_irr(spark, small_dir).collect()}
    hist = I.current_history(spark, small_dir).filter("entity_id IS NOT NULL").collect()
    owners, signs = defaultdict(set), defaultdict(set)
    for r in hist:
        if r.owner_id is not None:
            owners[r.entity_id].add(r.owner_id)
        if r.value is not None and r.value != 0:
            signs[r.entity_id].add(r.value > 0)
    for r in I.latest_holdings(spark, small_dir).filter("entity_id IS NOT NULL").groupBy("entity_id").agg(
        F.sum("market_value").alias("v")
    ).collect():
        if r.v is not None and r.v != 0:
            signs[r.entity_id].add(r.v > 0)
    eligible = {e for e, s in signs.items() if s == {True, False}}
    assert set(got) == eligible
    for e in eligible:
        assert got[e].owners == len(owners[e])
