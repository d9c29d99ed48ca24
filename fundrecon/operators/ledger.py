"""The hand-kept commitment ledger: typing, subscription dates, open flags.

Input is the raw text of both sheets with ``sheet`` (0 current, 1
historical) and ``row_seq``; ledger order is ``(sheet, row_seq)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundrecon.functions import is_blank, is_false, normalize_text, parse_date, parse_id, parse_money
from fundrecon.schemas import LEDGER_SOURCE_COLUMNS, MONEY

POSITION = ["owner_id", "entity_id"]
ORDER = ["sheet", "row_seq"]

CONFORMED_COLUMNS = [
    "sheet",
    "row_seq",
    "owner_id",
    "entity_id",
    "owner_name",
    "owner_code",
    "legal_entity",
    "advisor",
    "account",
    "instrument",
    "investment",
    "txn_type",
    "instruction_date",
    "last_trade_date",
    "approval_date",
    "original_commitment",
    "trade_executed",
    "received",
    "fully_funded",
    "pending",
    "instrument_match",
]


CONSOLIDATED_COLUMNS = [
    "group_kind",
    "owner_id",
    "entity_id",
    "owner_name",
    "owner_code",
    "legal_entity",
    "advisor",
    "account",
    "instrument",
    "completed",
    "original_commitment",
    "instruction_date",
    "approval_date",
    "last_trade_date",
]


def union_ledger(current: DataFrame, historical: DataFrame) -> DataFrame:
    """Current rows, then historical rows; a column absent from a sheet is null there."""
    return current.unionByName(historical, allowMissingColumns=True)


def drop_blank_rows(ledger: DataFrame, source_cols: list[str] | None = None) -> DataFrame:
    """Drop rows null in every source column (the sequence columns do not count)."""
    cols = [c for c in (source_cols or LEDGER_SOURCE_COLUMNS) if c in ledger.columns]
    return ledger.dropna(how="all", subset=cols)


def pending_flag(received: Column) -> Column:
    """Pending means the trimmed, lower-cased received flag is exactly ``false``."""
    return normalize_text(received, lower=True).eqNullSafe("false")


#: What a column holds that a whole workbook lacks; the others are null then.
ABSENT_COLUMNS = {"owner_code": "", "investment": "", "advisor": "", "received": ""}


def add_absent_columns(ledger: DataFrame) -> DataFrame:
    """Give a ledger of an older layout the columns of today's.

    The legal entity is the owner's name and the last trade date the first one, if the workbook has
    that.  Null and blank cells of columns that exist stay as they are.
    """
    defaults = {c: F.lit(ABSENT_COLUMNS.get(c)).cast("string") for c in LEDGER_SOURCE_COLUMNS}
    for c, stand_in in (("legal_entity", "owner_name"), ("last_trade_date", "first_trade_date")):
        if stand_in in ledger.columns:
            defaults[c] = F.col(stand_in)
    return ledger.withColumns({c: value for c, value in defaults.items() if c not in ledger.columns})


def conform_ledger(ledger: DataFrame) -> DataFrame:
    """Type every column of the stacked sheets.

    IDs become bigint when they read as a whole number; dates are
    ``yyyy-MM-dd`` or ``M/d/yyyy``; the commitment is read at cents.  Account,
    instrument, investment and the received flag are trimmed; owner names and
    the other texts stay as typed.  ``pending`` and ``instrument_match`` (the
    subscribed investment for pending rows, the instrument otherwise) are
    added.  The completion flag and notes are carried for later steps.
    Columns that the ledger lacks altogether get the values of
    :func:`add_absent_columns`; rows blank in all others are dropped first.
    """
    ledger = add_absent_columns(drop_blank_rows(ledger, [c for c in ledger.columns if c not in ORDER]))
    pending = pending_flag(F.col("received"))
    investment = normalize_text("investment")
    instrument = normalize_text("instrument")
    return ledger.select(
        F.col("sheet").cast("int").alias("sheet"),
        "row_seq",
        parse_id("owner_id").alias("owner_id"),
        parse_id("entity_id").alias("entity_id"),
        "owner_name",
        "owner_code",
        "legal_entity",
        "advisor",
        normalize_text("account").alias("account"),
        instrument.alias("instrument"),
        investment.alias("investment"),
        "txn_type",
        parse_date("instruction_date").alias("instruction_date"),
        parse_date("last_trade_date").alias("last_trade_date"),
        parse_date("approval_date").alias("approval_date"),
        parse_money("original_commitment").alias("original_commitment"),
        "trade_executed",
        normalize_text("received").alias("received"),
        "fully_funded",
        pending.alias("pending"),
        F.when(pending, investment).otherwise(instrument).alias("instrument_match"),
        "completed",
    )


def split_pending(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pending rows, received rows) of a conformed ledger."""
    return ledger.filter(F.col("pending")), ledger.filter(~F.col("pending"))


def ledger_order() -> Column:
    """Ledger order as one long, ``sheet * 2**40 + row_seq`` (row numbers below 2**40).

    A fixed-width key keeps ``min_by`` a hash aggregate.
    """
    return F.col("sheet").cast("bigint") * F.lit(1 << 40) + F.col("row_seq")


def _first_dated(date_col: str = "approval_date") -> Column:
    # approval date of the group's first row, in ledger order, that has one
    d = F.col(date_col)
    return F.min_by(d, F.when(d.isNotNull(), ledger_order()))


def subscription_dates(ledger: DataFrame) -> DataFrame:
    """Subscription approval dates of ``New Pos`` rows.

    Received rows with both IDs give one row per position; pending rows with
    an owner name give one row per (owner_name, investment), a null
    investment forming its own group.  The date is that of the group's first
    row in ledger order with an approval date (``min_by`` over the ledger
    order, an aggregate that combines map-side).
    """
    new_pos = ledger.filter(F.col("txn_type") == "New Pos")
    by_id = (
        new_pos.filter(~F.col("pending") & F.col("owner_id").isNotNull() & F.col("entity_id").isNotNull())
        .groupBy(*POSITION)
        .agg(_first_dated().alias("subscription_date"))
        .select(*POSITION, F.lit(None).cast("string").alias("owner_name"),
                F.lit(None).cast("string").alias("investment"), "subscription_date")
    )
    by_name = (
        new_pos.filter(F.col("pending") & F.col("owner_name").isNotNull())
        .groupBy("owner_name", "investment")
        .agg(_first_dated().alias("subscription_date"))
        .select(F.lit(None).cast("bigint").alias("owner_id"), F.lit(None).cast("bigint").alias("entity_id"),
                "owner_name", "investment", "subscription_date")
    )
    return by_id.unionByName(by_name)


def open_flags(ledger: DataFrame) -> DataFrame:
    """A position is open if any of its rows is false for fully funded.

    Null IDs form groups of their own (rows without IDs share one flag).
    """
    return ledger.groupBy(*POSITION).agg(F.bool_or(is_false("fully_funded")).alias("is_open"))


def pasted_duplicates(raw: DataFrame, source_cols: list[str] | None = None) -> DataFrame:
    """Rows of one sheet equal in every source column (null equal to null), in groups of two or more.

    The groups are counted by an aggregate keyed on all columns and joined
    back null-safely, so no group's rows are ever collected into one value.
    """
    cols = [c for c in (source_cols or LEDGER_SOURCE_COLUMNS) if c in raw.columns]
    rows = drop_blank_rows(raw, cols).select("sheet", "row_seq", *cols)
    groups = (
        rows.groupBy("sheet", *cols)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("row_seq").alias("first_row_seq"))
        .filter(F.col("copies") > 1)
    )
    g = groups.alias("g")
    r = rows.alias("r")
    cond = [F.col(f"r.{c}").eqNullSafe(F.col(f"g.{c}")) for c in ["sheet", *cols]]
    return r.join(g, cond, "inner").select(
        F.col("r.sheet").cast("int").alias("sheet"),
        F.col("r.row_seq").alias("row_seq"),
        "first_row_seq",
        "copies",
    )


#: Row numbers of both sheets lie below this in :func:`ledger_order`.
_ORDER_END = 1 << 41


def latest_buy_row() -> Column:
    """Aggregate: place of the Buy or New Pos row with the latest approval date.

    A row without a date comes last, and of equal dates the earlier row wins.
    Date and place share one long, so the aggregate has a fixed width.
    """
    day = F.coalesce(F.datediff("approval_date", F.lit("0001-01-01").cast("date")) + 1, F.lit(0)).cast("bigint")
    rank = F.max(F.when(_is_buy(), day * _ORDER_END + (_ORDER_END - 1 - ledger_order())))
    return _ORDER_END - 1 - rank.bitwiseAND(F.lit(_ORDER_END - 1))


def _is_buy() -> Column:
    return F.col("txn_type").isin("Buy", "New Pos")


def consolidate_positions(ledger: DataFrame) -> DataFrame:
    """One row per commitment: per position when received, per (owner, fund) when pending.

    Pending rows take the investment as instrument and group by (owner_name,
    instrument), dropping groups where either is ``''``.  Received rows need
    both IDs.  Identity columns come from the group's first row in ledger
    order; names take the first non-blank value.  The commitment sums Buy and
    New Pos rows (junk as 0); the dates come from :func:`latest_buy_row`.
    A hash aggregate finds the places of the rows that matter, at most five a
    group, and one join fetches what they hold.
    """
    pending = ledger.filter(F.col("pending")).withColumn("instrument", F.col("investment"))
    pending = pending.filter(~F.col("owner_name").eqNullSafe("") & ~F.col("instrument").eqNullSafe(""))
    received = ledger.filter(~F.col("pending") & F.col("owner_id").isNotNull() & F.col("entity_id").isNotNull())
    names = ["owner_name", "owner_code", "advisor"]
    fetched = [*POSITION, "account", "instrument", "completed", *names, "instruction_date", "approval_date", "last_trade_date"]

    def one(kind: str, rows: DataFrame, keys: list[str]) -> DataFrame:
        places = {"_first": F.min(ledger_order()), "_buy": latest_buy_row()}
        places |= {f"_{c}": F.min(F.when(~is_blank(c), ledger_order())) for c in names}
        commitment = F.sum(F.when(_is_buy(), F.coalesce(F.col("original_commitment"), F.lit(0))))
        groups = rows.groupBy(*keys).agg(*[c.alias(name) for name, c in places.items()], commitment.alias("_commitment"))
        groups = groups.drop(*keys)
        wanted = groups.withColumn("_place", F.explode(F.array_distinct(F.array_compact(F.array(*places)))))
        held = rows.select(ledger_order().alias("_place"), *fetched)
        found = wanted.join(held, "_place").groupBy(*groups.columns).agg(F.collect_list(F.struct("_place", *fetched)).alias("_rows"))

        def at(place: str, c: str) -> Column:
            return F.try_element_at(F.filter("_rows", lambda r: r["_place"] == F.col(place)), F.lit(1))[c]

        def name(c: str) -> Column:
            return F.coalesce(normalize_text(at(f"_{c}", c)), F.lit(""))

        return found.select(
            F.lit(kind).alias("group_kind"),
            *[at("_first", c).alias(c) for c in POSITION],
            name("owner_name").alias("owner_name"),
            name("owner_code").alias("owner_code"),
            name("owner_name").alias("legal_entity"),
            name("advisor").alias("advisor"),
            *[at("_first", c).alias(c) for c in ("account", "instrument", "completed")],
            F.coalesce(F.col("_commitment"), F.lit(0)).cast(MONEY).alias("original_commitment"),
            *[at("_buy", c).alias(c) for c in ("instruction_date", "approval_date", "last_trade_date")],
            F.shiftright("_first", 40).cast("int").alias("sheet"),
            F.col("_first").bitwiseAND(F.lit((1 << 40) - 1)).alias("row_seq"),
        )

    return one("pending", pending, ["owner_name", "instrument"]).unionByName(
        one("received", received, POSITION)
    )
