"""Rule-based flags on current transactions for operations review.

Each rule is a column predicate, so every transaction is tested in one pass;
the reference values a rule needs (quartiles per fund and type, a
position's first call) are small keyed aggregates joined back.

Rules:

- ``wrong_sign``: a call (Contribution, Buy) with a positive value, or a
  return (Distribution, Sell) with a negative one.
- ``amount_outlier``: |value| above the fund-and-type upper fence
  ``q3 + 3 * (q3 - q1)``; groups of fewer than ``min_group`` rows use the
  fence of all transactions of the type.
- ``posted_before_trade``: posted on a day before its trade date.
- ``stale_trade``: posted more than ``stale_days`` after its trade date.
- ``return_before_first_call``: a Distribution or Sell dated before the
  position's first Contribution or Buy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITION = ["owner_id", "entity_id"]


def anomaly_flags(tx: DataFrame, min_group: int = 20, stale_days: int = 365, accuracy: int = 10000) -> DataFrame:
    t = F.col("txn_type")
    calls = t.isin("Contribution", "Buy")
    returns = t.isin("Distribution", "Sell")
    amount = F.abs(F.col("value")).cast("double")

    def fences(keys: list[str], name: str, least: int) -> DataFrame:
        quartiles = F.percentile_approx(amount, [0.25, 0.75], accuracy).alias("_q")
        groups = tx.filter(F.col("value").isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), quartiles)
        fence = F.col("_q")[1] + 3 * (F.col("_q")[1] - F.col("_q")[0])
        return groups.filter(F.col("_n") >= least).select(*keys, fence.alias(name))

    first_call = (
        tx.filter(calls & F.col("owner_id").isNotNull() & F.col("entity_id").isNotNull())
        .groupBy(*POSITION)
        .agg(F.min("trade_date").alias("_first_call"))
    )
    j = (
        tx.join(fences(["entity_id", "txn_type"], "_fence", min_group), ["entity_id", "txn_type"], "left")
        .join(fences(["txn_type"], "_type_fence", 1), ["txn_type"], "left")
        .join(first_call, POSITION, "left")
    )
    lag = F.datediff(F.to_date("posted_date"), F.col("trade_date"))
    rules = [
        ("wrong_sign", (calls & (F.col("value") > 0)) | (returns & (F.col("value") < 0))),
        ("amount_outlier", amount > F.coalesce("_fence", "_type_fence")),
        ("posted_before_trade", lag < 0),
        ("stale_trade", lag > stale_days),
        ("return_before_first_call", returns & (F.col("trade_date") < F.col("_first_call"))),
    ]
    flags = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
        lambda x: x.isNotNull(),
    )
    return j.select(
        "txn_id", "owner_id", "entity_id", "txn_type", "trade_date", "posted_date", "value",
        F.explode(flags).alias("flag"),
    )
