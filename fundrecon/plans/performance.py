"""Investment performance: internal rates of return per position and per fund."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.operators import irr as IRR
from fundrecon.plans import inputs as I
from fundrecon.sources.store import ensure_checkpoint_dir


def _flows(spark: SparkSession, folder: str, keys: list[str], valuation_date: dt.date) -> DataFrame:
    hist = I.current_history(spark, folder).filter(F.col("value").isNotNull())
    for k in keys:
        hist = hist.filter(F.col(k).isNotNull())
    tx = hist.select(*keys, F.col("trade_date").alias("flow_date"), F.col("value").alias("amount"))
    h = I.latest_holdings(spark, folder)
    for k in keys:
        h = h.filter(F.col(k).isNotNull())
    nav = h.groupBy(*keys).agg(F.sum("market_value").alias("amount")).filter(F.col("amount").isNotNull())
    nav = nav.select(*keys, F.lit(valuation_date).alias("flow_date"), "amount")
    return tx.unionByName(nav)


def position_irr(spark: SparkSession, folder: str, valuation_date: dt.date = I.AS_OF) -> DataFrame:
    """IRR per position from its transactions and its latest market value."""
    flows = _flows(spark, folder, ["owner_id", "entity_id"], valuation_date)
    return IRR.irr_by_key(flows, ["owner_id", "entity_id"], "owner_id bigint, entity_id bigint")


def fund_irr(spark: SparkSession, folder: str, valuation_date: dt.date = I.AS_OF) -> DataFrame:
    """Pooled IRR per fund across all owners, with the number of owners in its history.

    The history is reduced once to (fund, owner, day) totals and checkpointed;
    both the owner counts and the pooled daily flows come from that table, so
    the upsert of the full history runs once.
    """
    ensure_checkpoint_dir(spark)
    hist = I.current_history(spark, folder).filter(F.col("entity_id").isNotNull())
    per_owner_day = (
        hist.groupBy("entity_id", "owner_id", "trade_date")
        .agg(
            F.sum("value").alias("amount"),
            F.count("value").alias("n"),
            F.bool_or(F.col("value") < 0).alias("has_neg"),
            F.bool_or(F.col("value") > 0).alias("has_pos"),
        )
        .checkpoint()
    )
    owners = per_owner_day.groupBy("entity_id").agg(F.count_distinct("owner_id").alias("owners"))
    tx = (
        per_owner_day.filter(F.col("n") > 0)
        .groupBy("entity_id", F.col("trade_date").alias("flow_date"))
        .agg(
            F.sum("amount").alias("amount"),
            F.sum("n").alias("n"),
            F.bool_or("has_neg").alias("has_neg"),
            F.bool_or("has_pos").alias("has_pos"),
        )
    )
    h = I.latest_holdings(spark, folder).filter(F.col("entity_id").isNotNull())
    nav = IRR.daily_flows(
        h.groupBy("entity_id").agg(F.sum("market_value").alias("amount")).filter(F.col("amount").isNotNull())
        .select("entity_id", F.lit(valuation_date).alias("flow_date"), "amount"),
        ["entity_id"],
    )
    flows = tx.select(
        "entity_id",
        F.unix_date("flow_date").alias("day"),
        F.col("amount").cast("double").alias("amount"),
        "n",
        "has_neg",
        "has_pos",
    ).unionByName(nav)
    rates = IRR.irr_of_daily(flows, ["entity_id"], "entity_id bigint")
    return rates.join(owners, "entity_id", "left").select(
        "entity_id", F.coalesce("owners", F.lit(0)).alias("owners"), "irr"
    )
