"""Funding figures per ledger row (holdings, adjustments, activity, dates, open flag).

All joins are left outer equi-joins on the position key.  Holdings, the
adjustments and the open flags match null IDs to null IDs, as the daily
report always has; ``match_null_ids=False`` turns that off for holdings and
adjustments.  Null keys are the likely hot partition; adaptive execution
splits a skewed join partition and broadcasts any side that turns out small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundrecon.schemas import MONEY

POSITION = ["owner_id", "entity_id"]
HOLDING_AMOUNTS = ["total_commitments", "total_contributions", "capital_returned", "market_value", "reported_unfunded"]


def _key_match(left: DataFrame, right: DataFrame, null_safe: bool) -> list[Column]:
    if null_safe:
        return [left[k].eqNullSafe(right[k]) for k in POSITION]
    return [left[k] == right[k] for k in POSITION]


def per_position(rows: DataFrame, amounts: list[str]) -> DataFrame:
    """One row per position with its amounts added up; rows without IDs are one position."""
    return rows.groupBy(*POSITION).agg(*[F.sum(c).cast(MONEY).alias(c) for c in amounts])


def attach_holdings(ledger: DataFrame, holdings: DataFrame, match_null_ids: bool = True) -> DataFrame:
    """Every ledger row paired with every holding of its position; duplicates multiply rows."""
    h = holdings.select(*POSITION, *[F.col(c).alias(f"_h_{c}") for c in HOLDING_AMOUNTS]).alias("h")
    joined = ledger.alias("l").join(h, _key_match(ledger.alias("l"), h, match_null_ids), "left")
    return joined.select("l.*", *[F.col(f"_h_{c}").alias(f"platform_{c}") for c in HOLDING_AMOUNTS])


def attach_activity(df: DataFrame, activity: DataFrame) -> DataFrame:
    """Adds last buy and sell dates and the transfer marker by equal, non-null IDs."""
    a = activity.select(*POSITION, "last_buy_date", "last_sell_date", "transfer_marker").alias("a")
    d = df.alias("d")
    return d.join(a, _key_match(d, a, False), "left").select(
        "d.*", "a.last_buy_date", "a.last_sell_date", "a.transfer_marker"
    )


def attach_subscription(df: DataFrame, dates: DataFrame) -> DataFrame:
    """Subscription date by position IDs; if still null, by (owner_name, instrument).

    The name route matches a pending entry's (owner_name, investment), a null
    instrument matching a null investment; owner names compare exactly.
    """
    by_id = dates.filter(F.col("owner_id").isNotNull()).select(
        *POSITION, F.col("subscription_date").alias("_sub_id")
    ).alias("i")
    by_name = dates.filter(F.col("owner_id").isNull()).select(
        F.col("owner_name").alias("_sub_owner"),
        F.col("investment").alias("_sub_inv"),
        F.col("subscription_date").alias("_sub_name"),
    ).alias("n")
    d = df.alias("d")
    out = d.join(by_id, _key_match(d, by_id, False), "left").select("d.*", "i._sub_id")
    out = out.join(
        by_name,
        (out["owner_name"] == by_name["_sub_owner"]) & out["instrument"].eqNullSafe(by_name["_sub_inv"]),
        "left",
    )
    return out.withColumn("subscription_date", F.coalesce("_sub_id", "_sub_name")).drop(
        "_sub_id", "_sub_owner", "_sub_inv", "_sub_name"
    )


def apply_transfer_adjustments(df: DataFrame, adj: DataFrame, match_null_ids: bool = True) -> DataFrame:
    """Adds capital called and returned before a transfer in (null counts as 0)."""
    a = adj.select(*POSITION, "prior_calls", "prior_returns").alias("t")
    d = df.alias("d")
    joined = d.join(a, _key_match(d, a, match_null_ids), "left").select("d.*", "t.prior_calls", "t.prior_returns")
    zero = F.lit(0)
    return joined.withColumns(
        {
            "total_contributions": (
                F.coalesce("platform_total_contributions", zero) + F.coalesce("prior_calls", zero)
            ).cast(MONEY),
            "capital_returned": (
                F.coalesce("platform_capital_returned", zero) + F.coalesce("prior_returns", zero)
            ).cast(MONEY),
            "market_value": F.col("platform_market_value"),
        }
    )


def unfunded_capital(df: DataFrame) -> DataFrame:
    """Commitment less contributions plus capital returned; null if the commitment is null."""
    return df.withColumn(
        "unfunded_capital",
        (F.col("original_commitment") - F.col("total_contributions") + F.col("capital_returned")).cast(MONEY),
    )


def attach_open_flag(df: DataFrame, flags: DataFrame) -> DataFrame:
    """Adds ``is_open``; IDs always match null-safely, so rows without IDs keep a flag."""
    f = flags.select(*POSITION, "is_open").alias("f")
    d = df.alias("d")
    return d.join(f, _key_match(d, f, True), "left").select("d.*", "f.is_open")


def position_metrics(
    ledger: DataFrame,
    holdings: DataFrame,
    activity: DataFrame | None,
    subscription: DataFrame | None,
    adjustments: DataFrame,
    flags: DataFrame,
    match_null_ids: bool = True,
) -> DataFrame:
    """Holdings, activity, subscription date, adjustments, unfunded capital and open flag per ledger row."""
    out = attach_holdings(ledger, holdings, match_null_ids)
    if activity is not None:
        out = attach_activity(out, activity)
    if subscription is not None:
        out = attach_subscription(out, subscription)
    out = apply_transfer_adjustments(out, adjustments, match_null_ids)
    out = unfunded_capital(out)
    return attach_open_flag(out, flags)


METRIC_COLUMNS = [
    "sheet",
    "row_seq",
    "owner_id",
    "entity_id",
    "original_commitment",
    "total_contributions",
    "capital_returned",
    "market_value",
    "unfunded_capital",
    "last_buy_date",
    "last_sell_date",
    "transfer_marker",
    "subscription_date",
    "is_open",
]
