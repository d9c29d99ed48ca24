"""Transaction history: upsert, deduplication and per-position activity.

The platform delivers every *version* of a transaction; the current history
keeps one version per ``txn_id``: the latest posted date wins, a missing
posted date counts as later than any date, and remaining ties go to the later
extract (``batch_seq``) and row (``row_seq``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundrecon.functions import is_blank
from fundrecon.schemas import (
    CALL_TYPES,
    CANCELLATION_PREFIX,
    MONEY,
    NETTED_TYPES,
    RETURN_TYPES,
    TRANSACTION_COLUMNS,
    netted_column,
)
from fundrecon.sources.store import ensure_checkpoint_dir

POSITION = ["owner_id", "entity_id"]


def version_order() -> list[Column]:
    """Sort keys that put the winning version of a transaction first."""
    return [
        F.col("posted_date").isNull().desc(),
        F.col("posted_date").desc(),
        F.col("batch_seq").desc(),
        F.col("row_seq").desc(),
    ]


def append_transactions(history: DataFrame, delta: DataFrame) -> DataFrame:
    """History followed by a new extract, matched by column name."""
    return history.unionByName(delta, allowMissingColumns=True)


def dedup_latest(tx: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per ``txn_id``, or per ``keys``: its winning version, all columns unchanged.

    A top-1 window; Spark runs a partial per-partition group limit before the
    shuffle on ``txn_id``, so repeated deliveries are dropped map-side.
    """
    w = Window.partitionBy(*(keys or ["txn_id"])).orderBy(*version_order())
    return tx.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def merge_extract(stored: DataFrame, extract: DataFrame) -> DataFrame:
    """Upsert an extract into a history that has one row per ``txn_id`` already.

    Only transactions that the extract names are compared.  All others pass
    through; while the extract's IDs are few enough to broadcast, which Spark
    decides by their size, the history is not shuffled.
    """
    ids = extract.select(F.col("txn_id").alias("_id")).distinct()
    named = F.col("txn_id").eqNullSafe(F.col("_id"))
    others = stored.join(ids, named, "left_anti")
    return others.unionByName(dedup_latest(append_transactions(stored.join(ids, named, "left_semi"), extract)))


def refresh_history(history: DataFrame, delta: DataFrame | None) -> DataFrame:
    """Upsert an extract into the history: union, then keep each ID's winning version."""
    merged = history if delta is None else append_transactions(history, delta)
    return dedup_latest(merged).select(*TRANSACTION_COLUMNS)


def lookback_window(df: DataFrame, date_col: str, as_of: dt.date, days: int) -> DataFrame:
    """Rows whose ``date_col`` (at day precision) lies in ``[as_of - days, as_of]``."""
    d = F.to_date(F.col(date_col))
    return df.filter(d.between(F.date_sub(F.lit(as_of), days), F.lit(as_of)))


def known_at(tx: DataFrame, moment: dt.datetime) -> DataFrame:
    """Rows of extracts that had fully landed by ``moment`` (extract date + 1 day <= moment)."""
    # a comparison of the stored number reaches the Parquet scan
    newest = (moment - dt.timedelta(days=1)).strftime("%Y%m%d")
    return tx.filter(F.col("batch_seq") <= int(newest))


def drop_income_distributions(tx: DataFrame) -> DataFrame:
    """Drop distributions whose return of capital is exactly 0 (income); null is kept."""
    income = F.col("txn_type").eqNullSafe("Distribution") & F.col("return_of_capital").eqNullSafe(0)
    return tx.filter(~income)


def _sum_or_zero(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def _sum_where(cond: Column, c: Column | str = "value") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(F.when(cond, c))


def transaction_activity(tx: DataFrame) -> DataFrame:
    """Netted totals, last dates and transfer marker per position.

    Input is the deduplicated history.  Income distributions and rows without
    a position or type are dropped.  For each netted type T the column holds
    ``max(|sum T| - |sum (Cancellation) T|, 0)``.  One conditional aggregate
    replaces a per-type pivot followed by three joins, so the work is a
    single shuffle on the position key with map-side partial sums.
    """
    kept = drop_income_distributions(tx).filter(
        F.col("owner_id").isNotNull() & F.col("entity_id").isNotNull() & F.col("txn_type").isNotNull()
    )
    t = F.col("txn_type")
    aggs = []
    for name in NETTED_TYPES:
        base = F.coalesce(_sum_where(t == name), F.lit(0))
        cancel = F.coalesce(_sum_where(t == CANCELLATION_PREFIX + name), F.lit(0))
        aggs.append(F.greatest(F.abs(base) - F.abs(cancel), F.lit(0)).cast(MONEY).alias(netted_column(name)))
    marker = F.max(F.when(t == "Corporate Action", 1).otherwise(0)) + F.max(
        F.when(t == "Transfer In", 1).otherwise(0)
    )
    aggs += [
        F.max(F.when(t.isin("Buy", "Contribution"), F.col("trade_date"))).alias("last_buy_date"),
        F.max(F.when(t.isin("Sell", "Distribution"), F.col("trade_date"))).alias("last_sell_date"),
        F.nullif(marker, F.lit(0)).cast("int").alias("transfer_marker"),
    ]
    return kept.groupBy(*POSITION).agg(*aggs)


def totals_by_type(tx: DataFrame) -> DataFrame:
    """Per position and exact type: row count, value total and latest trade date."""
    return (
        tx.filter(F.col("owner_id").isNotNull() & F.col("entity_id").isNotNull() & F.col("txn_type").isNotNull())
        .groupBy("owner_id", "entity_id", "txn_type")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            _sum_or_zero(F.col("value")).alias("total_value"),
            F.max("trade_date").alias("latest_trade_date"),
        )
    )


def monthly_cash_flows(tx: DataFrame) -> DataFrame:
    """Capital called, distributed and net cash flow per fund and calendar month."""
    t = F.col("txn_type")
    return (
        tx.filter(F.col("entity_id").isNotNull())
        .withColumn("month", F.trunc("trade_date", "month"))
        .groupBy("entity_id", "month")
        .agg(
            F.coalesce(_sum_where(t.isin(CALL_TYPES), -F.col("value")), F.lit(0)).cast(MONEY).alias("called"),
            F.coalesce(_sum_where(t.isin(RETURN_TYPES)), F.lit(0)).cast(MONEY).alias("distributed"),
            _sum_or_zero(F.col("value")).alias("net_cash_flow"),
        )
    )


def cumulative_paid_in(tx: DataFrame) -> DataFrame:
    """Running paid-in capital per position after each call, in (trade_date, txn_id) order.

    Computed in two levels so one position holding a large share of all rows
    is not sorted in a single task: a running sum within each (position,
    month), plus the position's total of all earlier months, which comes
    from a small per-month aggregate.  The call rows feed both levels, so they
    are checkpointed once (to the shared checkpoint folder) rather than
    deriving them twice from the full history.
    """
    ensure_checkpoint_dir(tx.sparkSession)
    calls = tx.filter(
        F.col("owner_id").isNotNull() & F.col("entity_id").isNotNull() & F.col("txn_type").isin(CALL_TYPES)
    ).select(
        "txn_id",
        "owner_id",
        "entity_id",
        "trade_date",
        (-F.coalesce(F.col("value"), F.lit(0))).cast(MONEY).alias("paid_in"),
        F.trunc("trade_date", "month").alias("_month"),
    ).checkpoint()
    within = (
        Window.partitionBy(*POSITION, "_month")
        .orderBy("trade_date", "txn_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    monthly = calls.groupBy(*POSITION, "_month").agg(F.sum("paid_in").alias("_month_total"))
    earlier = Window.partitionBy(*POSITION).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    offsets = monthly.select(
        *POSITION, "_month", F.coalesce(F.sum("_month_total").over(earlier), F.lit(0)).alias("_before")
    )
    running = calls.withColumn("_run", F.sum("paid_in").over(within))
    return running.join(offsets, [*POSITION, "_month"], "inner").select(
        "txn_id",
        "owner_id",
        "entity_id",
        "trade_date",
        "paid_in",
        (F.col("_before") + F.col("_run")).cast(MONEY).alias("cumulative_paid_in"),
    )


def cancellation_share(tx: DataFrame) -> DataFrame:
    """Per fund: gross value of netted types, value cancelled and their ratio."""
    cancels = [CANCELLATION_PREFIX + t for t in NETTED_TYPES]
    t = F.col("txn_type")
    rel = tx.filter(F.col("entity_id").isNotNull() & t.isin(NETTED_TYPES + cancels))
    out = rel.groupBy("entity_id").agg(
        F.coalesce(_sum_where(t.isin(NETTED_TYPES), F.abs("value")), F.lit(0)).cast(MONEY).alias("gross_value"),
        F.coalesce(_sum_where(t.isin(cancels), F.abs("value")), F.lit(0)).cast(MONEY).alias("cancelled_value"),
    )
    return out.withColumn(
        "cancel_share",
        F.when(F.col("gross_value") != 0, F.col("cancelled_value").cast("double") / F.col("gross_value").cast("double")),
    )


def revision_summary(tx: DataFrame) -> DataFrame:
    """Versions, deliveries, posting span and whether the value changed, per ``txn_id``.

    Two aggregates: versions first (distinct on the version columns, null
    equal to null), then per transaction.  Both combine map-side.
    """
    version_cols = ["txn_id", "posted_date", "value", "trade_date", "txn_type"]
    per_version = tx.groupBy(*version_cols).agg(F.count(F.lit(1)).alias("_rows"))
    return per_version.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("_rows").alias("deliveries"),
        F.min("posted_date").alias("first_posted"),
        F.max("posted_date").alias("last_posted"),
        # two different values, or a value and a null
        (
            F.coalesce(F.min("value") < F.max("value"), F.lit(False))
            | ((F.count("value") > 0) & (F.count("value") < F.count(F.lit(1))))
        ).alias("value_changed"),
    )


def late_postings(tx: DataFrame, days: int = 5) -> DataFrame:
    """Current versions posted more than ``days`` calendar days after their trade date."""
    lag = F.datediff(F.to_date("posted_date"), F.col("trade_date"))
    return (
        tx.filter(F.col("posted_date").isNotNull())
        .withColumn("lag_days", lag.cast("int"))
        .filter(F.col("lag_days") > days)
        .select("txn_id", "owner_id", "entity_id", "txn_type", "trade_date", "posted_date", "lag_days")
    )


EXTRACT_PROBLEMS = [
    "missing_owner",
    "missing_entity",
    "missing_value",
    "missing_posted",
    "missing_type",
    "missing_trade_date",
    "repeated_row",
]


def extract_problems(tx: DataFrame) -> DataFrame:
    """One row per (batch_seq, row_seq, problem) found in landed extract rows.

    Identical repeated rows are reported once: rows are first grouped on
    their extract position (a shuffle that also counts the repeats).
    """
    rows = tx.groupBy("batch_seq", "row_seq").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("txn_id", ignorenulls=False).alias("txn_id"),
        F.max(F.col("owner_id").isNull().cast("int")).alias("_no_owner"),
        F.max(F.col("entity_id").isNull().cast("int")).alias("_no_entity"),
        F.max(F.col("value").isNull().cast("int")).alias("_no_value"),
        F.max(F.col("posted_date").isNull().cast("int")).alias("_no_posted"),
        F.max(is_blank("txn_type").cast("int")).alias("_no_type"),
        F.max(F.col("trade_date").isNull().cast("int")).alias("_no_trade"),
    )
    checks = [
        ("missing_owner", F.col("_no_owner") == 1),
        ("missing_entity", F.col("_no_entity") == 1),
        ("missing_value", F.col("_no_value") == 1),
        ("missing_posted", F.col("_no_posted") == 1),
        ("missing_type", F.col("_no_type") == 1),
        ("missing_trade_date", F.col("_no_trade") == 1),
        ("repeated_row", F.col("_copies") > 1),
    ]
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return rows.select("batch_seq", "row_seq", "txn_id", F.explode(problems).alias("problem"))


def called_capital_by_fund(tx: DataFrame) -> DataFrame:
    """Capital called per fund across all owners."""
    t = F.col("txn_type")
    return (
        tx.filter(F.col("entity_id").isNotNull())
        .groupBy("entity_id")
        .agg(F.coalesce(_sum_where(t.isin(CALL_TYPES), -F.col("value")), F.lit(0)).cast(MONEY).alias("called"))
    )


def top_funds_by_called(tx: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` funds with most capital called; ties to the smaller entity_id.

    A global top-n: Spark's ``TakeOrderedAndProject`` keeps n rows per
    partition and merges them, so only n rows per task reach the final step.
    """
    top = called_capital_by_fund(tx).orderBy(F.col("called").desc(), F.col("entity_id").asc()).limit(n)
    w = Window.orderBy(F.col("called").desc(), F.col("entity_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "entity_id", "called")


def owners_per_fund_estimate(tx: DataFrame, precision: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct owners per fund, with exact row counts.

    The sketch keeps small sets exactly, so a fund with few owners is not
    thrown off by one collision; ``2 ** precision`` slots hold a large one.
    """
    return (
        tx.filter(F.col("entity_id").isNotNull() & F.col("owner_id").isNotNull())
        .groupBy("entity_id")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("owner_id", precision)).cast("double").alias("owners_estimate"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def value_quantiles_by_type(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of |value| per exact type.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a
    type holding a third of all rows still combines map-side.
    """
    a = F.abs(F.col("value")).cast("double")
    return (
        tx.filter(F.col("value").isNotNull())
        .groupBy("txn_type")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(a, [0.5, 0.9, 0.99], accuracy).alias("_q"),
        )
        .select(
            "txn_type",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )
