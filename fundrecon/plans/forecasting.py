"""Liquidity planning jobs: call forecast, pacing projection and funding-completion scores.

Each job also has a held-out check beside it (:func:`capital_call_backtest`,
:func:`funding_completion_evaluation`) that fits on the past only and scores
what followed, so the models can be judged on this data rather than trusted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.functions import flag_reading
from fundrecon.operators import forecasting as FC
from fundrecon.operators import holdings as H
from fundrecon.operators import ledger as L
from fundrecon.plans import inputs as I
from fundrecon.sources.store import ensure_checkpoint_dir

POSITION = ["owner_id", "entity_id"]


def _platform_positions(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    h = H.identified(I.latest_holdings(spark, folder, as_of))
    return h.groupBy(*POSITION).agg(
        F.sum("total_commitments").cast("double").alias("platform_commitment"),
        F.sum("total_contributions").cast("double").alias("platform_contributions"),
        F.sum("capital_returned").cast("double").alias("platform_returned"),
        F.sum("market_value").cast("double").alias("platform_value"),
    )


def _received_commitments(consolidated: DataFrame) -> DataFrame:
    return consolidated.filter(F.col("group_kind") == "received").select(
        *POSITION,
        F.when(F.col("original_commitment") > 0, F.col("original_commitment").cast("double")).alias("ledger_commitment"),
        F.coalesce("approval_date", "instruction_date").alias("subscribed"),
    )


def _position_commitments(spark: SparkSession, folder: str, ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Commitment per identified position: the platform's total, else the ledger's Buy and New Pos rows."""
    platform = _platform_positions(spark, folder, as_of)
    led = _received_commitments(L.consolidate_positions(ledger))
    return platform.join(led, POSITION, "full").select(
        *POSITION,
        _known_commitment().alias("commitment"),
    )


def _known_commitment() -> Column:
    """The platform's commitment, or the ledger's where the platform reports 0, which means it knows none."""
    return F.coalesce(F.nullif(F.col("platform_commitment"), F.lit(0)), F.col("ledger_commitment"))


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    # the typed ledger feeds several branches; a sheet is small, so write it once
    ensure_checkpoint_dir(spark)
    return I.conformed_ledger(spark, folder).checkpoint()


def _open_positions(ledger: DataFrame) -> DataFrame:
    return L.open_flags(ledger).filter(
        F.col("is_open") & F.col("owner_id").isNotNull() & F.col("entity_id").isNotNull()
    ).select(*POSITION)


def capital_call_forecast(spark: SparkSession, folder: str, as_of: dt.date = I.AS_OF) -> DataFrame:
    """Next quarter's capital call per open position.

    The call-rate curve by position age is pooled over every position's
    quarterly calls in the current history; a fund factor and a position
    factor scale it, each weighted by the quarters observed.  Open positions
    without calls yet start at age zero with their full commitment unfunded.
    """
    ledger = _ledger(spark, folder)
    # the fit reads the calls several times: upsert the history once
    quarterly = FC.quarterly_calls(I.current_history(spark, folder)).checkpoint()
    commitments = _position_commitments(spark, folder, ledger, as_of)
    return FC.call_forecast(quarterly, commitments, FC.next_quarter(as_of), targets=_open_positions(ledger))


def capital_call_backtest(
    spark: SparkSession, folder: str, holdout_quarter: dt.date | None = None, as_of: dt.date = I.AS_OF
) -> DataFrame:
    """Fit on quarters before ``holdout_quarter`` and score that quarter's actual calls (one row).

    The held-out quarter defaults to the one holding ``as_of``.  Every
    position with calls before it is scored, open or not, so the check covers
    the whole history.
    """
    if holdout_quarter is None:
        holdout_quarter = FC.quarter_of(as_of)
    ledger = _ledger(spark, folder)
    quarterly = FC.quarterly_calls(I.current_history(spark, folder))
    ensure_checkpoint_dir(spark)
    quarterly = quarterly.checkpoint()
    commitments = _position_commitments(spark, folder, ledger, as_of)
    forecast = FC.call_forecast(quarterly, commitments, holdout_quarter)
    return FC.forecast_errors(forecast, quarterly, holdout_quarter)


def _pacing_inputs(spark: SparkSession, folder: str, first_quarter: dt.date, as_of: dt.date) -> DataFrame:
    """Open commitments with unfunded amount, value and age at the start of the projection.

    Received positions use the platform's figures (the ledger's commitment and
    the history's calls where the platform has none) and are aged from their
    first call, else their subscription.  Pending commitments are projected
    from their full commitment at age zero.
    """
    ledger = _ledger(spark, folder)
    hist_calls = FC.quarterly_calls(I.current_history(spark, folder)).groupBy(*POSITION).agg(
        F.sum("called").alias("history_called"), F.min("quarter").alias("first_call")
    )
    consolidated = L.consolidate_positions(ledger)
    received = (
        _received_commitments(consolidated)
        .join(_open_positions(ledger), POSITION, "inner")
        .join(_platform_positions(spark, folder, as_of), POSITION, "left")
        .join(hist_calls, POSITION, "left")
    )
    commitment = _known_commitment()
    paid = F.coalesce("platform_contributions", "history_called", F.lit(0.0))
    start = F.coalesce("first_call", "subscribed")
    keys = [F.lit("received").alias("group_kind"), *POSITION,
            F.lit(None).cast("string").alias("owner_name"), F.lit(None).cast("string").alias("instrument")]
    received = received.select(
        *keys,
        (commitment - paid + F.coalesce("platform_returned", F.lit(0.0))).alias("unfunded"),
        F.coalesce("platform_value", F.lit(0.0)).alias("nav"),
        F.coalesce(F.months_between(F.lit(first_quarter), start) / 12, F.lit(0.0)).alias("age_years"),
    )
    pending = consolidated.filter(F.col("group_kind") == "pending").select(
        "group_kind",
        *POSITION,
        "owner_name",
        "instrument",
        F.col("original_commitment").cast("double").alias("unfunded"),
        F.lit(0.0).alias("nav"),
        F.lit(0.0).alias("age_years"),
    )
    return received.unionByName(pending)


def commitment_pacing_projection(
    spark: SparkSession,
    folder: str,
    as_of: dt.date = I.AS_OF,
    horizon: int | None = None,
    assumptions: FC.PacingAssumptions = FC.PacingAssumptions(),
) -> DataFrame:
    """Projected calls, distributions, value and unfunded amount per open commitment and quarter.

    One row per commitment and quarter for ``horizon`` quarters (by default a whole fund
    life) from the quarter after ``as_of``; totals per quarter are a plain group-by of this.
    """
    first = FC.next_quarter(as_of)
    return FC.pacing_projection(_pacing_inputs(spark, folder, first, as_of), first, horizon, assumptions)


def _funding_rows(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    ledger = I.conformed_ledger(spark, folder)
    h = H.identified(I.latest_holdings(spark, folder, as_of))
    fund = h.groupBy("entity_id").agg(
        F.when(
            F.sum("total_commitments") > 0, F.sum("total_contributions") / F.sum("total_commitments")
        ).cast("double").alias("fund_paid_in_share")
    )
    called = FC.quarterly_calls(I.current_history(spark, folder)).groupBy(*POSITION).agg(F.sum("called").alias("called"))
    age = F.greatest(F.floor(F.datediff(F.lit(as_of), "instruction_date") / 365), F.lit(0)).cast("int")
    rows = ledger.join(fund, "entity_id", "left").join(called, POSITION, "left").select(
        *ledger.columns,
        "fund_paid_in_share",
        "called",
        F.when(F.col("instruction_date").isNotNull(), age).alias("age_years"),
        flag_reading("received").alias("received_reading"),
        flag_reading("trade_executed").alias("executed_reading"),
        flag_reading("fully_funded").alias("funded_reading"),
    )
    return FC.funding_features(rows)


def _labelled(rows: DataFrame) -> DataFrame:
    label = F.when(F.col("funded_reading") == "false", 0.0).otherwise(1.0)
    return rows.filter(F.col("funded_reading") != "blank").withColumn("label", label)


def funding_completion_model(spark: SparkSession, folder: str, as_of: dt.date = I.AS_OF) -> DataFrame:
    """Chance of every open ledger row to be fully funded a year after ``as_of``.

    The ledger has no funding dates, so the level comes from how the funded share grows with age
    (:func:`~fundrecon.operators.forecasting.funded_by_age`).  Within an age, rows that look more like
    funded ones get a higher chance: a logistic regression on today's flags compares them by commitment,
    capital called to date, received and executed flags, advisor and the fund's paid-in share.  A row
    without an instruction date is rated at the mean level of all open rows.
    """
    ensure_checkpoint_dir(spark)
    rows = _funding_rows(spark, folder, as_of).checkpoint()
    train, scored = _labelled(rows), rows.filter(F.col("funded_reading") == "false")
    if train.select("label").distinct().count() < 2:
        scored = scored.withColumn("likeness", F.lit(1.0))
    else:
        model = FC.funding_completion_pipeline().fit(train)
        scored = model.transform(scored).withColumn("likeness", vector_to_array("probability")[1])
    ages = FC.funded_by_age(rows).checkpoint()
    mean_level = ages.agg(F.sum(F.col("next_year") * F.col("open_rows")) / F.nullif(F.sum("open_rows"), F.lit(0.0))).first()[0] or 0.0
    # one row per year of age, and one for rows of unknown age
    scored = scored.select("sheet", "row_seq", *POSITION, F.coalesce("age_years", F.lit(-1)).alias("age_years"), "likeness")
    means = scored.groupBy("age_years").agg(F.avg("likeness").alias("mean_likeness")).join(ages, "age_years", "left")
    level = F.coalesce("next_year", F.lit(mean_level))
    chance = F.least(level * F.col("likeness") / F.col("mean_likeness"), F.lit(1.0))
    return scored.join(F.broadcast(means), "age_years").select("sheet", "row_seq", *POSITION, chance.alias("chance"))


def funding_completion_evaluation(
    spark: SparkSession,
    folder: str,
    as_of: dt.date = I.AS_OF,
    holdout_share: float = 0.2,
    seed: int = 7,
) -> DataFrame:
    """Held-out accuracy of the regression behind the funding-completion chances (one row).

    The labelled rows are split at random (seeded) into training and held-out
    rows; the model is fitted on the first and scored on the second: area
    under the ROC curve, accuracy at 0.5, the accuracy of always answering the
    training majority, and the Brier score beside that of the training base
    rate.
    """
    ensure_checkpoint_dir(spark)
    labelled = _labelled(_funding_rows(spark, folder, as_of)).checkpoint()
    train, held = labelled.randomSplit([1.0 - holdout_share, holdout_share], seed)
    train, held = train.checkpoint(), held.checkpoint()
    base = train.agg(F.avg("label")).first()[0] or 0.0
    if train.select("label").distinct().count() < 2 or held.isEmpty():
        return spark.createDataFrame(
            [(train.count(), held.count(), base, None, None, None, None, None)],
            "train_rows long, holdout_rows long, train_positive_share double, auc double, accuracy double, "
            "majority_accuracy double, brier double, base_rate_brier double",
        )
    model = FC.funding_completion_pipeline().fit(train)
    preds = model.transform(held).withColumn("p", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(preds)
    majority = 1.0 if base >= 0.5 else 0.0
    stats = preds.agg(
        F.count(F.lit(1)).alias("holdout_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.lit(majority) == F.col("label")).cast("double")).alias("majority_accuracy"),
        F.avg(F.pow(F.col("p") - F.col("label"), 2)).alias("brier"),
        F.avg(F.pow(F.lit(base) - F.col("label"), 2)).alias("base_rate_brier"),
    )
    return stats.select(
        F.lit(train.count()).alias("train_rows"),
        "holdout_rows",
        F.lit(base).alias("train_positive_share"),
        F.lit(auc).alias("auc"),
        "accuracy",
        "majority_accuracy",
        "brier",
        "base_rate_brier",
    )
