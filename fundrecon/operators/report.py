"""The daily Open and Closed lists with the reason each open row is still open.

Group-wide values (last instruction and trade dates per account and
instrument, the open flag per owner and instrument) are computed as keyed
aggregates joined back rather than as whole-partition windows: the partial
aggregate combines map-side, and a hot key (every blank account shares one)
becomes a skewed join partition that adaptive execution can split, where a
window would put the whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundrecon.functions import blank_account, format_date, is_false, latest_of, normalize_text

REASON_BUY = "In Buy Process"
REASON_NOT_RECEIVED = "Not Received"
REASON_UNFUNDED = "Unfunded Capital"

REPORT_DATES = ["last_instruction_date", "last_trade_date", "subscription_date", "last_buy_date", "last_sell_date"]
OPEN_COLUMNS = [
    "owner_name",
    "owner_code",
    "legal_entity",
    "advisor",
    "account",
    "instrument",
    "open_reason",
    "has_all_transactions",
    "last_instruction_date",
    "last_trade_date",
    "subscription_date",
    "original_commitment",
    "total_contributions",
    "unfunded_capital",
    "capital_returned",
    "market_value",
    "last_buy_date",
    "last_sell_date",
]
CLOSED_COLUMNS = [c for c in OPEN_COLUMNS if c != "open_reason"]


def fill_unidentified_rows(df: DataFrame, instrument_fallback: bool = True) -> DataFrame:
    """Rows with neither ID: a missing instrument takes the investment, amounts default to 0."""
    no_ids = F.col("owner_id").isNull() & F.col("entity_id").isNull()
    inst = F.col("instrument")
    missing = inst.isNull() | (normalize_text(inst) == "") | (inst == "nan")
    out = df
    if instrument_fallback:
        out = out.withColumn("instrument", F.when(no_ids & missing, F.col("investment")).otherwise(inst))
    zero = F.lit(0).cast("decimal(18,2)")
    for c in ["unfunded_capital", "total_contributions", "capital_returned", "market_value"]:
        out = out.withColumn(c, F.when(no_ids, F.coalesce(F.col(c), zero)).otherwise(F.col(c)))
    return out


def recency_columns(df: DataFrame) -> DataFrame:
    """Blank accounts, per-row latest trade date, then the per (account, instrument) maxima.

    Blank accounts share a group, so different owners pending in one fund
    share their dates; that is how the daily report has always read.
    """
    out = df.withColumn("account", blank_account("account"))
    out = out.withColumn("_row_trade", latest_of("last_trade_date", "last_buy_date", "last_sell_date"))
    g = out.groupBy("account", "instrument").agg(
        F.max("instruction_date").alias("last_instruction_date"),
        F.max("_row_trade").alias("_group_trade"),
    )
    g = g.select(
        F.col("account").alias("_g_account"),
        F.col("instrument").alias("_g_instrument"),
        "last_instruction_date",
        "_group_trade",
    )
    # a null instrument forms no group, so its rows get null dates
    out = out.drop("last_trade_date").join(
        g, (out["account"] == g["_g_account"]) & (out["instrument"] == g["_g_instrument"]), "left"
    )
    return out.withColumnRenamed("_group_trade", "last_trade_date").drop("_g_account", "_g_instrument", "_row_trade")


def history_complete_label(df: DataFrame) -> DataFrame:
    """``No`` when the position had a transfer in or corporate action, else ``Yes``."""
    return df.withColumn(
        "has_all_transactions", F.when(F.col("transfer_marker") > 0, F.lit("No")).otherwise(F.lit("Yes"))
    )


def propagate_open(df: DataFrame) -> DataFrame:
    """Open every row of an (owner_name, instrument) group if one is open.

    A row whose owner name or instrument is null gets a null flag and so
    lands in neither list (it is still counted as examined).
    """
    keyed = df.filter(F.col("owner_name").isNotNull() & F.col("instrument").isNotNull())
    g = keyed.groupBy("owner_name", "instrument").agg(F.bool_or("is_open").alias("_group_open"))
    g = g.select(F.col("owner_name").alias("_g_owner"), F.col("instrument").alias("_g_inst"), "_group_open")
    out = df.join(g, (df["owner_name"] == g["_g_owner"]) & (df["instrument"] == g["_g_inst"]), "left")
    return out.withColumn("is_open", F.col("_group_open")).drop("_g_owner", "_g_inst", "_group_open")


def _reason_flags(ledger: DataFrame, key_cols: dict[str, Column]) -> DataFrame:
    return ledger.groupBy(*[c.alias(n) for n, c in key_cols.items()]).agg(
        F.lit(True).alias("_matched"),
        F.bool_or(is_false("trade_executed")).alias("_not_executed"),
        F.bool_or(is_false("received")).alias("_not_received"),
        F.bool_or(is_false("fully_funded")).alias("_not_funded"),
    )


def open_reason(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reason for each row not known to be closed, from its matching ledger rows.

    Rows with an account and an instrument match ledger rows on (account,
    matching name); others on (owner name, matching name); both sides are
    trimmed and lower-cased, and a null matches a null.  The route is chosen
    once.  The first test any matched row fails gives the reason: not
    executed, then not received, then not fully funded; else ``''``.  The
    correlated lookup becomes two keyed aggregates of the ledger and two
    left joins.
    """
    def low(c):
        return normalize_text(c, lower=True)

    by_account = _reason_flags(ledger, {"_k1": low("account"), "_k2": low("instrument_match")})
    by_owner = _reason_flags(ledger, {"_k1": low("owner_name"), "_k2": low("instrument_match")})

    route_account = (F.col("account") != "") & (F.col("instrument").isNull() | (F.col("instrument") != ""))
    d = df.withColumns(
        {
            "_examined": F.coalesce(F.col("is_open"), F.lit(True)),
            "_route": F.when(route_account, F.lit("account")).otherwise(F.lit("owner")),
            "_acct_l": low("account"),
            "_owner_l": low("owner_name"),
            "_inst_l": low("instrument"),
        }
    )
    flags = ["_matched", "_not_executed", "_not_received", "_not_funded"]

    a = by_account.select(F.col("_k1").alias("_a1"), F.col("_k2").alias("_a2"), *[F.col(f).alias(f"a{f}") for f in flags])
    d = d.join(
        a,
        (d["_route"] == "account") & d["_examined"] & (d["_acct_l"] == a["_a1"]) & d["_inst_l"].eqNullSafe(a["_a2"]),
        "left",
    )
    o = by_owner.select(F.col("_k1").alias("_o1"), F.col("_k2").alias("_o2"), *[F.col(f).alias(f"o{f}") for f in flags])
    d = d.join(
        o,
        (d["_route"] == "owner") & d["_examined"] & d["_owner_l"].eqNullSafe(o["_o1"]) & d["_inst_l"].eqNullSafe(o["_o2"]),
        "left",
    )
    pick = {f: F.coalesce(F.col(f"a{f}"), F.col(f"o{f}"), F.lit(False)) for f in flags}
    reason = (
        F.when(~F.col("_examined"), F.lit(None).cast("string"))
        .when(~pick["_matched"], F.lit(""))
        .when(pick["_not_executed"], F.lit(REASON_BUY))
        .when(pick["_not_received"], F.lit(REASON_NOT_RECEIVED))
        .when(pick["_not_funded"], F.lit(REASON_UNFUNDED))
        .otherwise(F.lit(""))
    )
    out = d.withColumn("open_reason", reason).withColumn("_matched_any", pick["_matched"])
    drop = ["_route", "_acct_l", "_owner_l", "_inst_l", "_a1", "_a2", "_o1", "_o2"]
    drop += [f"a{f}" for f in flags] + [f"o{f}" for f in flags]
    return out.drop(*drop)


def classify(metrics: DataFrame, ledger: DataFrame, instrument_fallback: bool = True) -> DataFrame:
    """Every report row with its final open flag, reason and typed dates (before formatting)."""
    out = fill_unidentified_rows(metrics, instrument_fallback)
    out = recency_columns(out)
    out = history_complete_label(out)
    out = propagate_open(out)
    return open_reason(out, ledger)


def report_order() -> list[Column]:
    """Owner, account, instrument (nulls last), then recency and ledger order as tie-breaks."""
    return [
        F.col("owner_name").asc_nulls_last(),
        F.col("account").asc_nulls_last(),
        F.col("instrument").asc_nulls_last(),
        F.col("has_all_transactions").desc(),
        F.col("last_instruction_date").asc_nulls_first(),
        F.col("sheet").asc(),
        F.col("row_seq").asc(),
    ]


def report_lists(classified: DataFrame) -> DataFrame:
    """Both lists in one frame: a ``status`` column, formatted dates, reason null on closed rows."""
    rows = classified.filter(F.col("is_open").isNotNull())
    status = F.when(F.col("is_open"), F.lit("open")).otherwise(F.lit("closed"))
    formatted = rows.withColumns({c: format_date(c) for c in REPORT_DATES})
    return formatted.select(
        status.alias("status"),
        *[
            (F.when(F.col("is_open"), F.col(c)) if c == "open_reason" else F.col(c)).alias(c)
            for c in OPEN_COLUMNS
        ],
        "sheet",
        "row_seq",
    )


def split_open_closed(lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The Open list (18 columns) and the Closed list (17, no reason), each sorted."""
    open_rows = lists.filter(F.col("status") == "open").orderBy(*report_order()).select(*OPEN_COLUMNS)
    closed_rows = lists.filter(F.col("status") == "closed").orderBy(*report_order()).select(*CLOSED_COLUMNS)
    return open_rows, closed_rows


def reason_stats(classified: DataFrame) -> DataFrame:
    """One row: rows examined, unmatched, per reason, list sizes and rows in neither list."""
    ex = F.col("_examined")
    r = F.col("open_reason")
    return classified.agg(
        F.count_if(ex).alias("examined"),
        F.count_if(ex & ~F.col("_matched_any")).alias("no_match"),
        F.count_if(ex & (r == REASON_BUY)).alias("in_buy_process"),
        F.count_if(ex & (r == REASON_NOT_RECEIVED)).alias("not_received"),
        F.count_if(ex & (r == REASON_UNFUNDED)).alias("unfunded_capital"),
        F.count_if(ex & F.col("_matched_any") & (r == "")).alias("no_reason"),
        F.count_if(F.coalesce(F.col("is_open"), F.lit(False))).alias("open_rows"),
        F.count_if(F.coalesce(~F.col("is_open"), F.lit(False))).alias("closed_rows"),
        F.count_if(F.col("is_open").isNull()).alias("unassigned"),
    )
