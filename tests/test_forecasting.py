"""Forecasting jobs: the call forecast and the pacing projection against plain
Python on small built rows, and both models on held-out data."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fundrecon.functions import is_false
from fundrecon.operators import forecasting as FC
from fundrecon.plans import forecasting as P
from fundrecon.plans import inputs as I

Q = [dt.date(2024, 1, 1), dt.date(2024, 4, 1), dt.date(2024, 7, 1), dt.date(2024, 10, 1), dt.date(2025, 1, 1)]


def _quarters_between(a: dt.date, b: dt.date) -> int:
    return (b.year - a.year) * 4 + (b.month - a.month) // 3


def _model_forecast(calls, commitments, fq, max_age, kf, kp, targets=None, basis="commitment"):
    """The call forecast written out in plain Python."""
    last = FC._add_quarters(fq, -1)
    calls = {k: v for k, v in calls.items() if k[2] < fq}
    first = {}
    for (o, e, q) in calls:
        first[(o, e)] = min(first.get((o, e), q), q)
    panel, paid_in = [], {}
    for pos, q0 in first.items():
        paid = 0.0
        for i in range(_quarters_between(q0, last) + 1):
            q = FC._add_quarters(q0, i)
            c = calls.get((*pos, q), 0.0)
            com = commitments.get(pos)
            if basis == "unfunded" and com is not None:
                com = max(com - paid, 0.0)
            panel.append((pos, min(i, max_age), com, c))
            paid += c
        paid_in[pos] = paid
    num, den = defaultdict(float), defaultdict(float)
    for pos, age, com, c in panel:
        if com is not None and com > 0:
            num[age] += c
            den[age] += com
    rate = {a: min(max(num[a] / den[a], 0.0), 1.0) for a in den}

    def cred(actual, expected, n, k):
        if expected <= 0:
            return 1.0
        z = n / (n + k)
        return z * max(actual, 0.0) / expected + 1 - z

    fa, fe, fn = defaultdict(float), defaultdict(float), defaultdict(int)
    for pos, age, com, c in panel:
        if com is not None and com > 0:
            fa[pos[1]] += c
            fe[pos[1]] += rate[age] * com
            fn[pos[1]] += 1
    ff = {f: cred(fa[f], fe[f], fn[f], kf) for f in fn}
    pa, pe, pn = defaultdict(float), defaultdict(float), defaultdict(int)
    for pos, age, com, c in panel:
        if com is not None and com > 0:
            pa[pos] += c
            pe[pos] += rate[age] * com * ff[pos[1]]
            pn[pos] += 1
    pf = {p: cred(pa[p], pe[p], pn[p], kp) for p in pn}
    out = {}
    for pos in targets if targets is not None else first:
        q0 = first.get(pos, fq)
        age = min(_quarters_between(q0, fq), max_age)
        com = commitments.get(pos)
        if basis == "unfunded" and com is not None:
            com = max(com - paid_in.get(pos, 0.0), 0.0)
        r = min(rate.get(age, 0.0) * ff.get(pos[1], 1.0) * pf.get(pos, 1.0), 1.0)
        out[pos] = None if com is None else r * com
    return out


# Made-up positions: two funds, a cancellation larger than the quarter's calls,
# a position without a commitment, one without calls yet, and an old one past
# the age cap.
CALLS = {
    (1, 10, Q[0]): 100.0, (1, 10, Q[1]): 50.0, (1, 10, Q[3]): 25.0,
    (2, 10, Q[1]): 200.0, (2, 10, Q[2]): -30.0,
    (3, 20, Q[0]): 10.0, (3, 20, Q[2]): 40.0, (3, 20, Q[3]): 5.0,
    (4, 20, Q[2]): 70.0,
    (5, 20, dt.date(2023, 1, 1)): 300.0, (5, 20, Q[1]): 12.0,
    (1, 10, Q[4]): 999.0,
}
COMMITMENTS = {(1, 10): 400.0, (2, 10): 250.0, (3, 20): 120.0, (5, 20): 500.0, (6, 20): 90.0}


def _frames(spark):
    quarterly = spark.createDataFrame(
        [(o, e, q, v) for (o, e, q), v in CALLS.items()], "owner_id bigint, entity_id bigint, quarter date, called double"
    )
    commitments = spark.createDataFrame(
        [(o, e, v) for (o, e), v in COMMITMENTS.items()], "owner_id bigint, entity_id bigint, commitment double"
    )
    return quarterly, commitments


@pytest.mark.parametrize("basis", ["commitment", "unfunded"])
@pytest.mark.parametrize("targets", [None, [(1, 10), (4, 20), (6, 20), (7, 30)]])
def test_call_forecast_matches_plain_python(spark, targets, basis):
    quarterly, commitments = _frames(spark)
    t = None if targets is None else spark.createDataFrame(targets, "owner_id bigint, entity_id bigint")
    got = {
        (r.owner_id, r.entity_id): r.forecast_call
        for r in FC.call_forecast(
            quarterly, commitments, Q[4], max_age=3, fund_weight=2.0, position_weight=1.5, targets=t, basis=basis
        ).collect()
    }
    want = _model_forecast(CALLS, COMMITMENTS, Q[4], 3, 2.0, 1.5, targets, basis)
    assert set(got) == set(want)
    for k, v in want.items():
        assert (got[k] is None) == (v is None), k
        if v is not None:
            assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-9), k


def test_quarterly_calls_net_cancellations(spark):
    rows = [
        (1, 10, dt.date(2024, 2, 3), "Contribution", -100.0),
        (1, 10, dt.date(2024, 3, 30), "(Cancellation) Contribution", 40.0),
        (1, 10, dt.date(2024, 3, 1), "Buy", -5.0),
        (1, 10, dt.date(2024, 4, 1), "Contribution", -7.0),
        (1, 10, dt.date(2024, 2, 1), "Distribution", 9.0),
        (1, None, dt.date(2024, 2, 1), "Contribution", -1.0),
        (1, 10, dt.date(2024, 2, 1), "Contribution", None),
    ]
    tx = spark.createDataFrame(rows, "owner_id bigint, entity_id bigint, trade_date date, txn_type string, value double")
    got = {(r.quarter, r.called) for r in FC.quarterly_calls(tx).collect()}
    assert got == {(dt.date(2024, 1, 1), 65.0), (dt.date(2024, 4, 1), 7.0)}


def _pacing_python(unfunded, nav, age, horizon, a):
    u, v, out = max(unfunded or 0.0, 0.0), max(nav or 0.0, 0.0), []
    gq = (1 + a.growth) ** 0.25 - 1
    for k in range(1, horizon + 1):
        t = max(age or 0.0, 0.0) + (k - 1) / 4
        rc = a.call_rates[min(int(math.floor(t)), len(a.call_rates) - 1)]
        call = u * (1 - (1 - rc) ** 0.25)
        rd = max(a.yield_rate, min(((t + 0.25) / a.life_years) ** a.bow, 1.0))
        grown = v * (1 + gq)
        dist = grown * (1 - (1 - rd) ** 0.25)
        v = grown - dist + call
        u = u - call
        out.append((k, call, dist, v, u))
    return out


def test_pacing_projection_matches_plain_python(spark):
    a = FC.PacingAssumptions(call_rates=(0.3, 0.4, 0.6), life_years=6.0, bow=2.0, growth=0.1, yield_rate=0.02)
    # made-up commitments: new, mid-life, past the fund's life, and one with nothing known
    rows = [("a", 1000.0, 0.0, 0.0), ("b", 300.0, 800.0, 2.6), ("c", 10.0, 50.0, 9.0), ("d", None, None, None)]
    df = spark.createDataFrame(rows, "name string, unfunded double, nav double, age_years double")
    got = FC.pacing_projection(df, dt.date(2027, 1, 1), horizon=10, assumptions=a).collect()
    assert len(got) == 40
    by = defaultdict(list)
    for r in got:
        by[r.name].append(r)
    for name, unfunded, nav, age in rows:
        want = _pacing_python(unfunded, nav, age, 10, a)
        have = sorted(by[name], key=lambda r: r.quarter_index)
        for w, h in zip(want, have):
            assert h.quarter_index == w[0]
            assert h.quarter_start == FC._add_quarters(dt.date(2027, 1, 1), w[0] - 1)
            for x, y in zip(w[1:], (h.projected_call, h.projected_distribution, h.projected_nav, h.projected_unfunded)):
                assert y == pytest.approx(x, rel=1e-9, abs=1e-9)


def test_pacing_conserves_the_commitment(spark, medium_dir):
    p = P.commitment_pacing_projection(spark, medium_dir, horizon=8)
    first = p.filter(F.col("quarter_index") == 1)
    assert first.count() > 0
    bad = p.filter(
        (F.col("projected_call") < 0) | (F.col("projected_distribution") < 0) | (F.col("projected_unfunded") < -1e-6)
    )
    assert bad.count() == 0
    per = p.groupBy("group_kind", "owner_id", "entity_id", "owner_name", "instrument").agg(F.count(F.lit(1)).alias("n"))
    assert per.filter(F.col("n") != 8).count() == 0


def test_call_forecast_beats_naive_on_a_held_out_quarter(spark, medium_dir):
    r = P.capital_call_backtest(spark, medium_dir, dt.date(2026, 10, 1)).first()
    assert r.positions > 0
    assert r.rmse_model < r.rmse_zero
    assert r.rmse_model < r.rmse_previous_quarter
    assert r.rmse_model < r.rmse_trailing_year


def test_call_forecast_covers_every_open_position(spark, small_dir):
    ledger = I.conformed_ledger(spark, small_dir)
    got = P.capital_call_forecast(spark, small_dir)
    want = P._open_positions(ledger)
    assert got.count() == want.count() == got.select("owner_id", "entity_id").distinct().count()
    assert got.filter((F.col("forecast_call") < 0) | (F.col("forecast_quarter") != dt.date(2027, 1, 1))).count() == 0


def test_funding_model_held_out(spark, medium_dir):
    r = P.funding_completion_evaluation(spark, medium_dir).first()
    assert r.train_rows > 0 and r.holdout_rows > 0
    assert r.auc > 0.5
    assert r.brier < r.base_rate_brier


def test_funding_model_scores_every_open_row(spark, small_dir):
    scored = P.funding_completion_model(spark, small_dir)
    ledger = I.conformed_ledger(spark, small_dir)
    assert scored.count() == ledger.filter(is_false("fully_funded")).count()
    assert scored.filter(F.col("chance").isNull() | ~F.col("chance").between(0.0, 1.0)).count() == 0


def test_funding_chances_follow_the_growth_of_the_funded_share(spark, medium_dir):
    rows = I.conformed_ledger(spark, medium_dir).select("sheet", "row_seq", "instruction_date", "fully_funded").collect()
    flags = defaultdict(list)
    for r in rows:
        flag = (r.fully_funded or "").strip().lower()
        if flag and r.instruction_date:
            flags[max((I.AS_OF - r.instruction_date).days // 365, 0)].append(flag not in ("false", "0", "0.0", "no", "n"))
    funded, so_far = {}, 0.0
    for age in range(max(flags) + 1):
        so_far = max(so_far, sum(flags[age]) / len(flags[age]) if flags[age] else 0.0)
        funded[age] = so_far
    want = [0.0 if funded[a] == 1 or a == max(funded) else (funded[a + 1] - funded[a]) / (1 - funded[a]) for a in funded for f in flags[a] if not f]
    got = P.funding_completion_model(spark, medium_dir).agg(F.avg("chance")).first()[0]
    assert got == pytest.approx(sum(want) / len(want), abs=0.05)


@pytest.mark.parametrize(
    "job", [P.capital_call_forecast, P.commitment_pacing_projection, P.funding_completion_model], ids=lambda f: f.__name__
)
def test_forecast_plans_stay_in_the_jvm(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan
