"""Forecasts for liquidity planning.

- :func:`call_forecast`: next quarter's capital call per position, from a
  call-rate curve by position age pooled over every position, scaled by a
  fund factor and a position factor that each earn weight with the number
  of quarters behind them (credibility weighting).
- :func:`pacing_projection`: quarter-by-quarter calls, distributions, value
  and unfunded amount of open commitments under stated pacing assumptions
  (the Takahashi-Alexander model of illiquid fund cash flows).
- :func:`funding_completion_pipeline`: a Spark ML logistic regression that
  scores ledger rows by the chance they are fully funded a year after their
  instruction.

Everything runs as keyed aggregates, narrow maps and Spark ML's distributed
training; the only broadcast is the age curve, whose size is bounded by
``max_age``.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundrecon.functions import is_blank, normalize_text
from fundrecon.schemas import CALL_TYPES
from fundrecon.sources.store import ensure_checkpoint_dir

POSITION = ["owner_id", "entity_id"]


def quarter_start(c) -> Column:
    return F.trunc(c if isinstance(c, Column) else F.col(c), "quarter")


def quarterly_calls(tx: DataFrame) -> DataFrame:
    """Capital called per position and calendar quarter (calls net of their cancellations, positive)."""
    calls = tx.filter(
        F.col("owner_id").isNotNull()
        & F.col("entity_id").isNotNull()
        & F.col("value").isNotNull()
        & F.col("txn_type").isin(CALL_TYPES)
    )
    return calls.groupBy(*POSITION, quarter_start("trade_date").alias("quarter")).agg(
        F.sum(-F.col("value")).cast("double").alias("called")
    )


def call_panel(quarterly: DataFrame, commitments: DataFrame, last_quarter: dt.date, max_age: int) -> DataFrame:
    """One row per position and quarter from its first call through ``last_quarter``.

    Quarters without calls are filled with zero.  ``age`` counts quarters since
    the first call (``age_bucket`` caps it at ``max_age``); ``unfunded_start``
    is the commitment less everything called before the quarter, floored at
    zero.  Rows per position are bounded by the number of quarters, so the
    per-position window never holds a large group.
    """
    q = quarterly.filter(F.col("quarter") <= F.lit(last_quarter))
    firsts = q.groupBy(*POSITION).agg(F.min("quarter").alias("first_quarter"))
    skeleton = firsts.join(commitments, POSITION, "left").select(
        *POSITION,
        "first_quarter",
        "commitment",
        F.explode(F.sequence("first_quarter", F.lit(last_quarter), F.expr("INTERVAL 3 MONTHS"))).alias("quarter"),
    )
    panel = skeleton.join(q, [*POSITION, "quarter"], "left").withColumn("called", F.coalesce("called", F.lit(0.0)))
    before = Window.partitionBy(*POSITION).orderBy("quarter").rowsBetween(Window.unboundedPreceding, -1)
    age = (F.months_between("quarter", "first_quarter") / 3).cast("int")
    return panel.select(
        *POSITION,
        "quarter",
        "first_quarter",
        "commitment",
        "called",
        age.alias("age"),
        F.least(age, F.lit(max_age)).alias("age_bucket"),
        F.greatest(
            F.col("commitment") - F.coalesce(F.sum("called").over(before), F.lit(0.0)), F.lit(0.0)
        ).alias("unfunded_start"),
    )


def age_curve(panel: DataFrame) -> DataFrame:
    """Pooled share of the exposure called at each age: sum of calls over sum of ``exposure``, in [0, 1]."""
    rows = panel.filter(F.col("exposure") > 0)
    return rows.groupBy("age_bucket").agg(
        F.least(F.greatest(F.sum("called") / F.sum("exposure"), F.lit(0.0)), F.lit(1.0)).alias("base_rate"),
        F.count(F.lit(1)).alias("curve_quarters"),
    )


def _credibility(actual: Column, expected: Column, n: Column, k: float) -> Column:
    # n / (n + k) of the observed ratio actual / expected, the rest 1
    z = n / (n + F.lit(k))
    ratio = F.when(expected > 0, F.greatest(actual, F.lit(0.0)) / expected)
    return F.coalesce(z * ratio + (F.lit(1.0) - z), F.lit(1.0))


def call_forecast(
    quarterly: DataFrame,
    commitments: DataFrame,
    forecast_quarter: dt.date,
    max_age: int | None = None,
    fund_weight: float = 20.0,
    position_weight: float = 2.0,
    targets: DataFrame | None = None,
    basis: str = "commitment",
) -> DataFrame:
    """Forecast each position's call in ``forecast_quarter`` from quarters before it.

    The curve, fund factors and position factors are fitted only on quarters
    before ``forecast_quarter``, so the same function scores a held-out past
    quarter.  ``forecast_call = min(base_rate * fund_factor * position_factor, 1)
    * exposure``; positions without a commitment get a null forecast.

    ``basis`` is what the rate applies to: ``commitment`` (calls as a share of
    the commitment, which also covers calls beyond it, such as recalled
    distributions) or ``unfunded`` (as a share of the commitment not yet
    called, capped by it).  Held-out quarters favour ``commitment`` and a
    light position weight on this data, where many positions have paid in
    more than their commitment.

    Ages of ``max_age`` quarters and more share one rate; by default none do.

    Without ``targets`` every position with earlier calls is forecast; with
    it, exactly the given positions, those without calls yet at age zero
    with nothing paid in.
    """
    last = _add_quarters(forecast_quarter, -1)
    past = quarterly.filter(F.col("quarter") < F.lit(forecast_quarter))
    if max_age is None:
        # every age has a rate of its own; the calendar bounds their number
        first = past.agg(F.min("quarter")).first()[0]
        max_age = 0 if first is None else (forecast_quarter.year - first.year) * 4 + (forecast_quarter.month - first.month) // 3
    if basis == "commitment":
        curve, funds, positions, state = _fit_on_commitment(past, commitments, last, max_age, fund_weight, position_weight)
    else:
        curve, funds, positions, state = _fit_on_unfunded(past, commitments, last, max_age, fund_weight, position_weight)
    if targets is not None:
        c = commitments.select(*POSITION, F.col("commitment").alias("_c"))
        state = (
            targets.select(*POSITION)
            .join(state, POSITION, "left")
            .join(c, POSITION, "left")
            .select(
                *POSITION,
                F.coalesce("first_quarter", F.lit(forecast_quarter)).alias("first_quarter"),
                F.coalesce("commitment", "_c").alias("commitment"),
                F.coalesce("paid_in", F.lit(0.0)).alias("paid_in"),
            )
        )
    age = (F.months_between(F.lit(forecast_quarter), "first_quarter") / 3).cast("int")
    out = (
        state.withColumn("age_quarters", age)
        .withColumn("age_bucket", F.least(age, F.lit(max_age)))
        .join(F.broadcast(curve), "age_bucket", "left")
        .join(funds, "entity_id", "left")
        .join(positions, POSITION, "left")
    )
    # greatest() skips nulls: keep the unfunded amount null when the commitment is
    unfunded = F.when(
        F.col("commitment").isNotNull(), F.greatest(F.col("commitment") - F.col("paid_in"), F.lit(0.0))
    )
    exposure = F.col("commitment") if basis == "commitment" else unfunded
    rate = F.least(
        F.coalesce("base_rate", F.lit(0.0)) * F.coalesce("fund_factor", F.lit(1.0)) * F.coalesce("position_factor", F.lit(1.0)),
        F.lit(1.0),
    )
    return out.select(
        *POSITION,
        F.lit(forecast_quarter).alias("forecast_quarter"),
        "age_quarters",
        F.col("commitment").cast("double").alias("commitment"),
        F.col("paid_in").cast("double").alias("paid_in"),
        unfunded.alias("unfunded"),
        F.coalesce("base_rate", F.lit(0.0)).alias("base_rate"),
        F.coalesce("fund_factor", F.lit(1.0)).alias("fund_factor"),
        F.coalesce("position_factor", F.lit(1.0)).alias("position_factor"),
        (rate * exposure).alias("forecast_call"),
    )


def _fit_on_unfunded(quarterly, commitments, last, max_age, fund_weight, position_weight):
    """Curve, fund factors, position factors and state from the dense position x quarter panel."""
    panel = call_panel(quarterly, commitments, last, max_age)
    ensure_checkpoint_dir(panel.sparkSession)
    panel = panel.withColumn("exposure", F.col("unfunded_start")).checkpoint()
    curve = age_curve(panel)
    expected = panel.filter(F.col("exposure") > 0).join(F.broadcast(curve), "age_bucket", "left").withColumn(
        "_exp", F.coalesce(F.col("base_rate"), F.lit(0.0)) * F.col("exposure")
    )
    funds = expected.groupBy("entity_id").agg(
        _credibility(F.sum("called"), F.sum("_exp"), F.count(F.lit(1)), fund_weight).alias("fund_factor")
    )
    with_fund = expected.join(funds, "entity_id", "left")
    positions = with_fund.groupBy(*POSITION).agg(
        _credibility(
            F.sum("called"), F.sum(F.col("_exp") * F.col("fund_factor")), F.count(F.lit(1)), position_weight
        ).alias("position_factor")
    )
    state = panel.groupBy(*POSITION).agg(
        F.min("first_quarter").alias("first_quarter"),
        F.first("commitment", ignorenulls=True).alias("commitment"),
        F.sum("called").alias("paid_in"),
    )
    return curve, funds, positions, state


def _fit_on_commitment(quarterly, commitments, last, max_age, fund_weight, position_weight):
    """The same fit when the exposure is the commitment, without a dense panel.

    A position first called in quarter f with commitment c is exposed with c at
    every age 0..A (A = quarters from f to ``last``), the ages from
    ``max_age`` on sharing the last bucket.  So the curve's denominators come
    from positions grouped by their capped span (at most ``max_age + 1``
    groups, each spread over its ages: at most ``(max_age + 1) ** 2`` rows),
    and a position's expected calls are ``c * S(A)`` with ``S`` the cumulative
    curve.  Only the call rows themselves are joined to their position's first
    quarter, for the curve's numerators.  Everything else is one row per
    position.
    """
    m = max_age
    q = quarterly.filter(F.col("quarter") <= F.lit(last))
    pos = (
        q.groupBy(*POSITION)
        .agg(F.min("quarter").alias("first_quarter"), F.sum("called").alias("paid_in"))
        .join(commitments, POSITION, "left")
        .withColumn("_span", (F.months_between(F.lit(last), "first_quarter") / 3).cast("int"))
    )
    ensure_checkpoint_dir(pos.sparkSession)
    pos = pos.checkpoint()
    exposed = pos.filter(F.col("commitment") > 0)
    age = (F.months_between("quarter", "first_quarter") / 3).cast("int")
    num = (
        q.join(exposed.select(*POSITION, "first_quarter"), POSITION, "inner")
        .groupBy(F.least(age, F.lit(m)).alias("age_bucket"))
        .agg(F.sum("called").alias("_num"))
    )
    beyond = F.greatest(F.col("_span") - F.lit(m - 1), F.lit(0))
    spans = exposed.groupBy(F.least(F.col("_span"), F.lit(m)).alias("_k")).agg(
        F.sum("commitment").alias("_c"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("commitment") * beyond).alias("_cm"),
        F.sum(beyond).alias("_nm"),
    )
    last_bucket = F.col("age_bucket") == F.lit(m)
    den = (
        spans.select("*", F.explode(F.sequence(F.lit(0), F.col("_k"))).alias("age_bucket"))
        .groupBy("age_bucket")
        .agg(
            F.sum(F.when(last_bucket, F.col("_cm")).otherwise(F.col("_c"))).alias("_den"),
            F.sum(F.when(last_bucket, F.col("_nm")).otherwise(F.col("_n"))).alias("curve_quarters"),
        )
        .filter(F.col("_den") > 0)
    )
    curve = den.join(num, "age_bucket", "left").select(
        "age_bucket",
        F.least(F.greatest(F.coalesce("_num", F.lit(0.0)) / F.col("_den"), F.lit(0.0)), F.lit(1.0)).alias("base_rate"),
        "curve_quarters",
    )
    # cumulative curve cum(a) = sum of base_rate over buckets 0..a, each row also
    # carrying the last bucket's rate; at most (max_age + 1) ** 2 rows before grouping
    b = F.col("age_bucket")
    cum = (
        curve.select(b, "base_rate", F.explode(F.sequence(F.lit(0), F.lit(m))).alias("_a"))
        .groupBy("_a")
        .agg(
            F.sum(F.when(b <= F.col("_a"), F.col("base_rate")).otherwise(F.lit(0.0))).alias("_cum"),
            F.max(F.when(b == F.lit(m), F.col("base_rate"))).alias("_top"),
        )
    )
    span = F.col("_span")
    # S(A) = cum(min(A, m)) + rate(m) * max(A - m, 0): ages from m on all use the last bucket
    with_s = (
        exposed.join(F.broadcast(cum), F.least(span, F.lit(m)) == F.col("_a"), "left")
        .withColumn(
            "_s",
            F.coalesce(F.col("_cum"), F.lit(0.0))
            + F.coalesce(F.col("_top"), F.lit(0.0)) * F.greatest(span - F.lit(m), F.lit(0)),
        )
        .withColumn("_exp", F.col("commitment") * F.col("_s"))
        .withColumn("_quarters", span + 1)
    )
    funds = with_s.groupBy("entity_id").agg(
        _credibility(F.sum("paid_in"), F.sum("_exp"), F.sum("_quarters"), fund_weight).alias("fund_factor")
    )
    positions = with_s.join(funds, "entity_id", "left").select(
        *POSITION,
        _credibility(
            F.col("paid_in"), F.col("_exp") * F.col("fund_factor"), F.col("_quarters"), position_weight
        ).alias("position_factor"),
    )
    state = pos.select(*POSITION, "first_quarter", "commitment", "paid_in")
    return curve, funds, positions, state


def _add_quarters(d: dt.date, n: int) -> dt.date:
    m = d.year * 12 + (d.month - 1) + 3 * n
    return dt.date(m // 12, m % 12 + 1, 1)


def quarter_of(d: dt.date) -> dt.date:
    """First day of the quarter holding ``d``."""
    return dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)


def next_quarter(d: dt.date) -> dt.date:
    """First day of the quarter after the one holding ``d``."""
    return _add_quarters(quarter_of(d), 1)


def forecast_errors(forecast: DataFrame, quarterly: DataFrame, fq: dt.date) -> DataFrame:
    """Held-out errors: the forecast against the actual calls of its quarter, beside two naive forecasts.

    One row: positions scored, total forecast and actual, and the mean absolute
    and root mean square errors of the model, of forecasting zero, of
    repeating the previous quarter's call and of the average quarter of the
    previous year.
    """
    actual = quarterly.filter(F.col("quarter") == F.lit(fq)).select(*POSITION, F.col("called").alias("actual"))
    previous = quarterly.filter(F.col("quarter") == F.lit(_add_quarters(fq, -1))).select(
        *POSITION, F.col("called").alias("previous")
    )
    trailing = (
        quarterly.filter((F.col("quarter") < F.lit(fq)) & (F.col("quarter") >= F.lit(_add_quarters(fq, -4))))
        .groupBy(*POSITION)
        .agg((F.sum("called") / 4).alias("trailing"))
    )
    scored = (
        forecast.filter(F.col("commitment").isNotNull())
        .join(actual, POSITION, "left")
        .join(previous, POSITION, "left")
        .join(trailing, POSITION, "left")
        .select(
            "forecast_call",
            F.coalesce("actual", F.lit(0.0)).alias("actual"),
            F.coalesce("previous", F.lit(0.0)).alias("previous"),
            F.coalesce("trailing", F.lit(0.0)).alias("trailing"),
        )
    )

    def rmse(c: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(c) - F.col("actual"), 2)))

    return scored.agg(
        F.lit(fq).alias("forecast_quarter"),
        F.count(F.lit(1)).alias("positions"),
        F.coalesce(F.sum("forecast_call"), F.lit(0.0)).alias("total_forecast"),
        F.coalesce(F.sum("actual"), F.lit(0.0)).alias("total_actual"),
        F.avg(F.abs(F.col("forecast_call") - F.col("actual"))).alias("mae_model"),
        F.avg(F.abs(F.col("actual"))).alias("mae_zero"),
        F.avg(F.abs(F.col("previous") - F.col("actual"))).alias("mae_previous_quarter"),
        F.avg(F.abs(F.col("trailing") - F.col("actual"))).alias("mae_trailing_year"),
        rmse("forecast_call").alias("rmse_model"),
        F.sqrt(F.avg(F.pow(F.col("actual"), 2))).alias("rmse_zero"),
        rmse("previous").alias("rmse_previous_quarter"),
        rmse("trailing").alias("rmse_trailing_year"),
    )


@dataclass(frozen=True)
class PacingAssumptions:
    """Planning assumptions of the pacing projection; all rates are annual.

    ``call_rates``: share of the unfunded amount called in fund year 1, 2, and
    3 onward.  ``life_years`` and ``bow``: the distribution rate is
    ``max(yield_rate, (age / life_years) ** bow)``, reaching 1 at the end of
    the fund's life.  ``growth``: annual growth of the remaining value.
    """

    call_rates: tuple[float, ...] = (0.25, 0.333, 0.5)
    life_years: float = 12.0
    bow: float = 2.5
    growth: float = 0.08
    yield_rate: float = 0.0


def _quarterly_rate(annual: Column) -> Column:
    # the quarterly share that compounds to the annual share over four quarters
    return F.lit(1.0) - F.pow(F.lit(1.0) - annual, F.lit(0.25))


def pacing_projection(
    commitments: DataFrame,
    first_quarter: dt.date,
    horizon: int | None = None,
    assumptions: PacingAssumptions = PacingAssumptions(),
) -> DataFrame:
    """Project each commitment ``horizon`` quarters ahead, by default a whole fund life.

    ``commitments`` carries ``unfunded``, ``nav`` and ``age_years`` (age at the
    start of ``first_quarter``) beside any key columns, which are kept.  Per
    quarter k, with age t at the start of the quarter:

    - call = unfunded * quarterly(call_rates[year of t])
    - distribution = nav * (1 + g) * quarterly(max(yield, ((t + 1/4) / life) ** bow))
    - nav' = nav * (1 + g) - distribution + call;  unfunded' = unfunded - call

    The recursion runs inside one ``aggregate`` expression per commitment, so
    the projection is a narrow map with no shuffle; ``inline`` then gives one
    row per quarter.
    """
    a = assumptions
    horizon = math.ceil(4 * a.life_years) if horizon is None else horizon
    keys = [c for c in commitments.columns if c not in ("unfunded", "nav", "age_years")]
    rates = F.array(*[F.lit(float(r)) for r in a.call_rates])
    growth_q = (1.0 + a.growth) ** 0.25 - 1.0
    step_type = "array<struct<quarter_index:int,projected_call:double,projected_distribution:double," \
                "projected_nav:double,projected_unfunded:double>>"
    init = F.struct(
        F.greatest(F.coalesce(F.col("unfunded").cast("double"), F.lit(0.0)), F.lit(0.0)).alias("u"),
        F.greatest(F.coalesce(F.col("nav").cast("double"), F.lit(0.0)), F.lit(0.0)).alias("v"),
        F.array().cast(step_type).alias("out"),
    )

    def step(acc: Column, k: Column) -> Column:
        age = F.greatest(F.coalesce(F.col("age_years").cast("double"), F.lit(0.0)), F.lit(0.0)) + (k - 1) / F.lit(4.0)
        year = F.least(F.floor(age).cast("int") + 1, F.lit(len(a.call_rates)))
        call = acc["u"] * _quarterly_rate(F.element_at(rates, year))
        dist_rate = F.greatest(
            F.lit(float(a.yield_rate)),
            F.least(F.pow((age + F.lit(0.25)) / F.lit(float(a.life_years)), F.lit(float(a.bow))), F.lit(1.0)),
        )
        grown = acc["v"] * F.lit(1.0 + growth_q)
        dist = grown * _quarterly_rate(dist_rate)
        nav = grown - dist + call
        unfunded = acc["u"] - call
        row = F.struct(
            k.alias("quarter_index"),
            call.alias("projected_call"),
            dist.alias("projected_distribution"),
            nav.alias("projected_nav"),
            unfunded.alias("projected_unfunded"),
        )
        return F.struct(unfunded.alias("u"), nav.alias("v"), F.concat(acc["out"], F.array(row)).alias("out"))

    steps = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, step)["out"]
    projected = commitments.select(*keys, F.inline(steps))
    return projected.select(
        *keys,
        "quarter_index",
        F.add_months(F.lit(first_quarter), (F.col("quarter_index") - 1) * 3).alias("quarter_start"),
        "projected_call",
        "projected_distribution",
        "projected_nav",
        "projected_unfunded",
    )


FUNDING_CATEGORIES = ["txn_type", "advisor"]
FUNDING_NUMBERS = ["log_commitment", "no_commitment", "received_yes", "executed_yes", "historical_sheet", "fund_paid_in", "log_called", "called_share", "age"]


def funding_features(rows: DataFrame) -> DataFrame:
    """Model inputs of ledger rows: categories with blanks named, and numeric columns.

    ``rows`` carries the conformed ledger columns plus ``received_reading``,
    ``executed_reading``, ``fund_paid_in_share`` (the fund's pooled paid-in share), ``called`` (the
    position's capital called to date) and ``age_years``.
    """
    c = F.col("original_commitment").cast("double")
    called = F.greatest(F.coalesce(F.col("called").cast("double"), F.lit(0.0)), F.lit(0.0))
    return rows.select(
        "*",
        *[F.when(is_blank(c), F.lit("(blank)")).otherwise(normalize_text(c)).alias(f"_{c}") for c in FUNDING_CATEGORIES],
        F.log1p(F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(0.0))).alias("log_commitment"),
        F.when(c.isNull() | (c <= 0), 1.0).otherwise(0.0).alias("no_commitment"),
        F.when(F.col("received_reading") == "true", 1.0).otherwise(0.0).alias("received_yes"),
        F.when(F.col("executed_reading") == "true", 1.0).otherwise(0.0).alias("executed_yes"),
        F.when(F.col("sheet") == 1, 1.0).otherwise(0.0).alias("historical_sheet"),
        F.coalesce(F.col("fund_paid_in_share").cast("double"), F.lit(0.0)).alias("fund_paid_in"),
        F.log1p(called).alias("log_called"),
        F.when(c > 0, F.least(called / c, F.lit(2.0))).otherwise(0.0).alias("called_share"),
        F.coalesce(F.col("age_years").cast("double"), F.lit(0.0)).alias("age"),
    )


def funded_by_age(rows: DataFrame) -> DataFrame:
    """Per ``age_years``: ``next_year``, an open row's chance of being funded a year on, and ``open_rows``.

    A flag tells only whether its row was funded by its present age.  The share funded at each age,
    raised where it would fall with age, is therefore read as the share funded by that age.
    """
    known = rows.filter((F.col("funded_reading") != "blank") & F.col("age_years").isNotNull())
    is_open = (F.col("funded_reading") == "false").cast("double")
    shares = known.groupBy("age_years").agg((1 - F.avg(is_open)).alias("share"), F.sum(is_open).alias("open_rows"))
    by_age = Window.orderBy("age_years")  # one row per year of age
    now = F.max("share").over(by_age.rangeBetween(Window.unboundedPreceding, 0))
    later = F.max("share").over(by_age.rangeBetween(Window.unboundedPreceding, 1))
    return shares.select("age_years", "open_rows", F.when(now < 1, (later - now) / (1 - now)).otherwise(0.0).alias("next_year"))


def funding_completion_pipeline(reg_param: float = 0.01, max_iter: int = 100) -> Pipeline:
    """Hash the categories (free text, any number of spellings), assemble, logistic regression on ``label``."""
    hasher = FeatureHasher(inputCols=[f"_{c}" for c in FUNDING_CATEGORIES], outputCol="_categories", numFeatures=1024)
    assembler = VectorAssembler(inputCols=["_categories", *FUNDING_NUMBERS], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[hasher, assembler, model])
