"""Jobs over the commitment ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundrecon.functions import FALSE_WORDS, TRUE_WORDS, flag_reading, is_blank, is_false, normalize_text
from fundrecon.functions import parse_date, parse_id, parse_money
from fundrecon.functions.unicode import fund_name_norm, owner_name_norm
from fundrecon.operators import graph as G
from fundrecon.operators import ledger as L
from fundrecon.plans import inputs as I
from fundrecon.plans.sql_common import LEDGER_CTE, date_sql, id_sql, is_false_sql, money_sql, trim_sql
from fundrecon.schemas import LEDGER_SOURCE_COLUMNS, MONEY


def conform_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Both sheets stacked, blank rows dropped, every column typed."""
    return I.conformed_ledger(spark, folder).select(*L.CONFORMED_COLUMNS)


_CONFORMED = ", ".join(L.CONFORMED_COLUMNS)
CONFORM_LEDGER_SQL = f"WITH {LEDGER_CTE} SELECT {_CONFORMED} FROM ledger"


def subscription_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Subscription approval dates by position (received) and by owner and fund (pending)."""
    return L.subscription_dates(I.conformed_ledger(spark, folder))


SUBSCRIPTION_DATES_CTE = """
new_pos AS (SELECT * FROM ledger WHERE txn_type = 'New Pos'),
subscriptions AS (
  SELECT owner_id, entity_id, CAST(NULL AS VARCHAR) AS owner_name, CAST(NULL AS VARCHAR) AS investment,
         arg_min(approval_date, (sheet, row_seq)) FILTER (WHERE approval_date IS NOT NULL) AS subscription_date
  FROM new_pos WHERE NOT pending AND owner_id IS NOT NULL AND entity_id IS NOT NULL GROUP BY owner_id, entity_id
  UNION ALL
  SELECT CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), owner_name, investment,
         arg_min(approval_date, (sheet, row_seq)) FILTER (WHERE approval_date IS NOT NULL)
  FROM new_pos WHERE pending AND owner_name IS NOT NULL GROUP BY owner_name, investment
)"""
SUBSCRIPTION_DATES_SQL = f"WITH {LEDGER_CTE}, {SUBSCRIPTION_DATES_CTE} SELECT * FROM subscriptions"


def open_position_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Open flag per position key, null keys included."""
    return L.open_flags(I.conformed_ledger(spark, folder))


OPEN_FLAGS_CTE = f"""
flags AS (SELECT owner_id, entity_id, bool_or({is_false_sql('fully_funded')}) AS is_open
          FROM ledger GROUP BY owner_id, entity_id)"""
OPEN_POSITION_FLAGS_SQL = f"WITH {LEDGER_CTE}, {OPEN_FLAGS_CTE} SELECT * FROM flags"


def import_workbooks(workbooks: dict[str, DataFrame]) -> DataFrame:
    """Typed rows of ledger workbooks of any layout, with each position's open flag in its workbook.

    A workbook holds the rows of its sheets with ``sheet``, ``row_seq`` and whichever ledger columns it
    has, all as text.
    """
    imported = None
    for name, rows in workbooks.items():
        typed = L.conform_ledger(rows)
        flags = L.open_flags(typed).select(F.col("owner_id").alias("_owner"), F.col("entity_id").alias("_entity"), "is_open")
        same = F.col("owner_id").eqNullSafe(F.col("_owner")) & F.col("entity_id").eqNullSafe(F.col("_entity"))
        found = typed.join(flags, same, "left").select(F.lit(name).alias("workbook"), *L.CONFORMED_COLUMNS, "is_open")
        imported = found if imported is None else imported.unionByName(found)
    return imported


def consolidate_positions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per commitment: per position when received, per owner and fund when pending."""
    return L.consolidate_positions(I.conformed_ledger(spark, folder)).select(*L.CONSOLIDATED_COLUMNS)


def pending_subscriptions(spark: SparkSession, folder: str, as_of: dt.date = I.AS_OF) -> DataFrame:
    """Ledger rows not yet received by the platform, with their age in days."""
    led = I.conformed_ledger(spark, folder).filter(F.col("pending"))
    return led.select(
        "sheet",
        "row_seq",
        "owner_name",
        "account",
        "investment",
        "instrument_match",
        "instruction_date",
        "approval_date",
        F.datediff(F.lit(as_of), F.col("instruction_date")).cast("int").alias("age_days"),
    )


PENDING_SUBSCRIPTIONS_SQL = f"""WITH {LEDGER_CTE}
SELECT sheet, row_seq, owner_name, account, investment, instrument_match, instruction_date, approval_date,
  CAST(date_diff('day', instruction_date, DATE '2026-12-31') AS INTEGER) AS age_days
FROM ledger WHERE pending"""


def stale_open_commitments(spark: SparkSession, folder: str, as_of: dt.date = I.AS_OF, days: int = 180) -> DataFrame:
    """Open positions whose latest instruction is missing or older than ``days`` days."""
    led = I.conformed_ledger(spark, folder).filter(F.col("owner_id").isNotNull() & F.col("entity_id").isNotNull())
    per = led.groupBy("owner_id", "entity_id").agg(
        F.bool_or(is_false("fully_funded")).alias("_open"),
        F.max("instruction_date").alias("last_instruction_date"),
        F.count(F.lit(1)).alias("rows"),
    )
    cutoff = F.date_sub(F.lit(as_of), days)
    stale = per.filter(
        F.col("_open") & (F.col("last_instruction_date").isNull() | (F.col("last_instruction_date") < cutoff))
    )
    return stale.select(
        "owner_id",
        "entity_id",
        "last_instruction_date",
        F.datediff(F.lit(as_of), F.col("last_instruction_date")).cast("int").alias("days_since"),
        "rows",
    )


STALE_OPEN_COMMITMENTS_SQL = f"""WITH {LEDGER_CTE}, p AS (
  SELECT owner_id, entity_id, bool_or({is_false_sql('fully_funded')}) AS is_open,
         max(instruction_date) AS last_instruction_date, count(*) AS rows
  FROM ledger WHERE owner_id IS NOT NULL AND entity_id IS NOT NULL GROUP BY ALL)
SELECT owner_id, entity_id, last_instruction_date,
  CAST(date_diff('day', last_instruction_date, DATE '2026-12-31') AS INTEGER) AS days_since, rows
FROM p WHERE is_open AND (last_instruction_date IS NULL OR last_instruction_date < DATE '2026-12-31' - INTERVAL 180 DAY)"""


def open_commitments_by_advisor(spark: SparkSession, folder: str) -> DataFrame:
    """Open ledger rows, open positions and their commitment per advisor as typed."""
    led = I.conformed_ledger(spark, folder)
    flags = L.open_flags(led).filter("is_open")
    opened = led.join(
        flags.select(F.col("owner_id").alias("_o"), F.col("entity_id").alias("_e")),
        led["owner_id"].eqNullSafe(F.col("_o")) & led["entity_id"].eqNullSafe(F.col("_e")),
        "left_semi",
    )
    return opened.groupBy("advisor").agg(
        F.count(F.lit(1)).alias("open_rows"),
        F.count_distinct("owner_id", "entity_id").alias("open_positions"),
        F.coalesce(F.sum("original_commitment"), F.lit(0)).cast(MONEY).alias("open_commitment"),
    )


OPEN_COMMITMENTS_BY_ADVISOR_SQL = f"""WITH {LEDGER_CTE}, {OPEN_FLAGS_CTE}, o AS (
  SELECT l.* FROM ledger l JOIN flags f
    ON l.owner_id IS NOT DISTINCT FROM f.owner_id AND l.entity_id IS NOT DISTINCT FROM f.entity_id WHERE f.is_open)
SELECT advisor, count(*) AS open_rows,
  count(DISTINCT CASE WHEN owner_id IS NOT NULL AND entity_id IS NOT NULL THEN (owner_id, entity_id) END) AS open_positions,
  CAST(coalesce(sum(original_commitment), 0) AS DECIMAL(18,2)) AS open_commitment
FROM o GROUP BY advisor"""


def ledger_pasted_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of one sheet equal in every column but the row number."""
    return L.pasted_duplicates(I.raw_ledger(spark, folder))


_LC = ", ".join(LEDGER_SOURCE_COLUMNS)
_LH = ", ".join(c for c in LEDGER_SOURCE_COLUMNS if c not in ("investment", "completed", "notes"))
LEDGER_PASTED_DUPLICATES_SQL = f"""WITH c AS (
  SELECT 0 AS sheet, row_seq, count(*) OVER (PARTITION BY {_LC}) AS copies,
         min(row_seq) OVER (PARTITION BY {_LC}) AS first_row_seq
  FROM ledger_current WHERE coalesce({_LC}) IS NOT NULL),
h AS (
  SELECT 1 AS sheet, row_seq, count(*) OVER (PARTITION BY {_LH}) AS copies,
         min(row_seq) OVER (PARTITION BY {_LH}) AS first_row_seq
  FROM ledger_historical WHERE coalesce({_LH}) IS NOT NULL)
SELECT sheet, row_seq, first_row_seq, copies FROM c WHERE copies > 1
UNION ALL SELECT sheet, row_seq, first_row_seq, copies FROM h WHERE copies > 1"""


FLAG_COLUMNS = ["trade_executed", "received", "fully_funded", "completed"]


def flag_value_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling used in the flag columns, how often, and how it is read."""
    from fundrecon.sources.tables import scan_table

    cur = scan_table(spark, folder, "ledger_current")
    hist = scan_table(spark, folder, "ledger_historical")

    def melt(df: DataFrame, cols: list[str]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("flag_column"), F.col(c).alias("raw_value")) for c in cols])
        return df.select(F.inline(pairs))

    cells = melt(cur, FLAG_COLUMNS).unionByName(melt(hist, [c for c in FLAG_COLUMNS if c != "completed"]))
    counted = cells.groupBy("flag_column", "raw_value").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.withColumn("reading", flag_reading("raw_value"))


def _reading_sql(c: str) -> str:
    t = f"lower({trim_sql(c)})"
    f = ", ".join(f"'{w}'" for w in FALSE_WORDS)
    tr = ", ".join(f"'{w}'" for w in TRUE_WORDS)
    return (
        f"CASE WHEN {c} IS NULL OR {trim_sql(c)} = '' THEN 'blank' WHEN {t} IN ({f}) THEN 'false' "
        f"WHEN {t} IN ({tr}) THEN 'true' ELSE 'other' END"
    )


FLAG_VALUE_INVENTORY_SQL = f"""WITH cells AS (
  SELECT 'trade_executed' AS flag_column, trade_executed AS raw_value FROM ledger_current
  UNION ALL SELECT 'received', received FROM ledger_current
  UNION ALL SELECT 'fully_funded', fully_funded FROM ledger_current
  UNION ALL SELECT 'completed', completed FROM ledger_current
  UNION ALL SELECT 'trade_executed', trade_executed FROM ledger_historical
  UNION ALL SELECT 'received', received FROM ledger_historical
  UNION ALL SELECT 'fully_funded', fully_funded FROM ledger_historical)
SELECT flag_column, raw_value, count(*) AS occurrences, {_reading_sql('raw_value')} AS reading
FROM cells GROUP BY flag_column, raw_value"""


def ledger_quality_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger cell that cannot be read as its type, plus blank rows and missing owners."""
    raw = I.raw_ledger(spark, folder)
    src = [c for c in LEDGER_SOURCE_COLUMNS if c in raw.columns]
    blank_row = F.coalesce(*[F.col(c) for c in src]).isNull()
    known = FALSE_WORDS + TRUE_WORDS

    def issue(name: str, cond, value):
        return F.when(cond, F.struct(F.lit(name).alias("issue"), value.cast("string").alias("raw_value")))

    checks = [
        issue("bad_owner_id", ~is_blank("owner_id") & parse_id("owner_id").isNull(), F.col("owner_id")),
        issue("bad_entity_id", ~is_blank("entity_id") & parse_id("entity_id").isNull(), F.col("entity_id")),
        issue("bad_instruction_date", ~is_blank("instruction_date") & parse_date("instruction_date").isNull(),
              F.col("instruction_date")),
        issue("bad_approval_date", ~is_blank("approval_date") & parse_date("approval_date").isNull(),
              F.col("approval_date")),
        issue("bad_trade_date", ~is_blank("last_trade_date") & parse_date("last_trade_date").isNull(),
              F.col("last_trade_date")),
        issue("bad_commitment", ~is_blank("original_commitment") & parse_money("original_commitment").isNull(),
              F.col("original_commitment")),
        issue("missing_owner_name", is_blank("owner_name"), F.col("owner_name")),
    ] + [
        issue(f"unknown_flag_{c}", ~is_blank(c) & ~normalize_text(c, lower=True).isin(known), F.col(c))
        for c in ["trade_executed", "received", "fully_funded"]
    ]
    cell_issues = F.filter(F.array(*checks), lambda x: x.isNotNull())
    blank = F.array(F.struct(F.lit("blank_row").alias("issue"), F.lit(None).cast("string").alias("raw_value")))
    found = raw.select("sheet", "row_seq", F.when(blank_row, blank).otherwise(cell_issues).alias("_issues"))
    return found.select(F.col("sheet").cast("int").alias("sheet"), "row_seq", F.inline("_issues"))


def _issue_sql(name: str, cond: str, value: str) -> str:
    return f"SELECT sheet, row_seq, '{name}' AS issue, CAST({value} AS VARCHAR) AS raw_value FROM r WHERE NOT blank_row AND ({cond})"


def _blank_sql(c: str) -> str:
    return f"({c} IS NULL OR {trim_sql(c)} = '')"


_KNOWN = ", ".join(f"'{w}'" for w in FALSE_WORDS + TRUE_WORDS)
_SRC_ALL = ", ".join(LEDGER_SOURCE_COLUMNS)
_SRC_HIST = ", ".join(c for c in LEDGER_SOURCE_COLUMNS if c not in ("investment", "completed", "notes"))
_CELL_CHECKS = [
    ("bad_owner_id", f"NOT {_blank_sql('owner_id')} AND {id_sql('owner_id')} IS NULL", "owner_id"),
    ("bad_entity_id", f"NOT {_blank_sql('entity_id')} AND {id_sql('entity_id')} IS NULL", "entity_id"),
    ("bad_instruction_date", f"NOT {_blank_sql('instruction_date')} AND {date_sql('instruction_date')} IS NULL",
     "instruction_date"),
    ("bad_approval_date", f"NOT {_blank_sql('approval_date')} AND {date_sql('approval_date')} IS NULL",
     "approval_date"),
    ("bad_trade_date", f"NOT {_blank_sql('last_trade_date')} AND {date_sql('last_trade_date')} IS NULL",
     "last_trade_date"),
    ("bad_commitment", f"NOT {_blank_sql('original_commitment')} AND {money_sql('original_commitment')} IS NULL",
     "original_commitment"),
    ("missing_owner_name", _blank_sql("owner_name"), "owner_name"),
] + [
    (f"unknown_flag_{c}", f"NOT {_blank_sql(c)} AND lower({trim_sql(c)}) NOT IN ({_KNOWN})", c)
    for c in ["trade_executed", "received", "fully_funded"]
]
LEDGER_QUALITY_ISSUES_SQL = f"""WITH r AS (
  SELECT 0 AS sheet, *, coalesce({_SRC_ALL}) IS NULL AS blank_row FROM ledger_current
  UNION ALL BY NAME
  SELECT 1 AS sheet, *, coalesce({_SRC_HIST}) IS NULL AS blank_row FROM ledger_historical)
SELECT sheet, row_seq, 'blank_row' AS issue, CAST(NULL AS VARCHAR) AS raw_value FROM r WHERE blank_row
""" + "".join(f"UNION ALL {_issue_sql(n, c, v)}\n" for n, c, v in _CELL_CHECKS)


def owner_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Owner names typed in several ways that normalise to one name."""
    raw = I.raw_ledger(spark, folder).filter(F.col("owner_name").isNotNull())
    keyed = raw.select("owner_name", owner_name_norm("owner_name").alias("name_norm"))
    # spellings are deduplicated per form before the list is built
    spellings = keyed.groupBy("name_norm", "owner_name").agg(F.count(F.lit(1)).alias("_n"))
    out = spellings.groupBy("name_norm").agg(
        F.array_sort(F.collect_list("owner_name")).alias("variants"),
        F.sum("_n").alias("rows"),
    )
    return out.filter(F.size("variants") > 1)


def household_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows chained into client groups by shared owner IDs, accounts and household codes.

    Node ids encode ledger order as ``sheet * 2**40 + row_seq`` (row numbers
    below 2**40), so the smallest node of a group is its first row.
    """
    led = I.conformed_ledger(spark, folder)
    node = (F.col("sheet").cast("bigint") * F.lit(1 << 40) + F.col("row_seq")).alias("node")
    rows = led.select(node, "owner_id", "account", "owner_code")
    keys = [
        rows.filter(F.col("owner_id").isNotNull()).select("node", F.concat(F.lit("o:"), F.col("owner_id").cast("string")).alias("key")),
        rows.filter(~is_blank("account")).select("node", F.concat(F.lit("a:"), F.col("account")).alias("key")),
        rows.filter(~is_blank("owner_code")).select("node", F.concat(F.lit("c:"), F.col("owner_code")).alias("key")),
    ]
    memberships = keys[0].unionByName(keys[1]).unionByName(keys[2])
    comps = G.connected_components(rows.select("node"), G.star_edges(memberships))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_rows"))
    out = comps.join(sizes, "component")
    shift = F.lit(1 << 40)
    return out.select(
        (F.col("node") / shift).cast("int").alias("sheet"),
        (F.col("node") % shift).alias("row_seq"),
        (F.col("component") / shift).cast("int").alias("group_sheet"),
        (F.col("component") % shift).alias("group_row_seq"),
        "group_rows",
    )


def sampled_ledger_audit(spark: SparkSession, folder: str, k: int = 25, seed: int = 20261231) -> DataFrame:
    """``min(k, size)`` rows drawn uniformly without replacement from each advisor's rows.

    Each row gets a seeded random key and the ``k`` smallest per advisor are
    kept; Spark applies the per-advisor limit before the shuffle, so even an
    advisor holding a third of all rows sends only ``k`` rows per task.
    """
    led = I.conformed_ledger(spark, folder).withColumn("_r", F.rand(seed))
    w = Window.partitionBy("advisor").orderBy("_r", "sheet", "row_seq")
    picked = led.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k)
    return picked.select("sheet", "row_seq", "advisor", "owner_name", "account", "instrument")


def _first_nonblank_sql(c: str) -> str:
    t = trim_sql(c)
    return f"coalesce(first({t} ORDER BY sheet, row_seq) FILTER (WHERE {t} <> ''), '')"


def _consolidate_sql(kind: str, rows: str, keys: str) -> str:
    return f"""
  SELECT '{kind}' AS group_kind,
    first(owner_id ORDER BY sheet, row_seq) AS owner_id,
    first(entity_id ORDER BY sheet, row_seq) AS entity_id,
    {_first_nonblank_sql('owner_name')} AS owner_name,
    {_first_nonblank_sql('owner_code')} AS owner_code,
    {_first_nonblank_sql('owner_name')} AS legal_entity,
    {_first_nonblank_sql('advisor')} AS advisor,
    first(account ORDER BY sheet, row_seq) AS account,
    first(instrument ORDER BY sheet, row_seq) AS instrument,
    first(completed ORDER BY sheet, row_seq) AS completed,
    CAST(coalesce(sum(coalesce(original_commitment, 0)) FILTER (WHERE txn_type IN ('Buy', 'New Pos')), 0)
      AS DECIMAL(18,2)) AS original_commitment,
    first({{'i': instruction_date, 'a': approval_date, 't': last_trade_date}}
      ORDER BY approval_date DESC NULLS LAST, sheet, row_seq) FILTER (WHERE txn_type IN ('Buy', 'New Pos')) AS d
  FROM {rows} GROUP BY {keys}"""


CONSOLIDATE_POSITIONS_SQL = f"""WITH {LEDGER_CTE},
p AS (SELECT * REPLACE (investment AS instrument) FROM ledger WHERE pending),
p2 AS (SELECT * FROM p WHERE owner_name IS DISTINCT FROM '' AND instrument IS DISTINCT FROM ''),
r AS (SELECT * FROM ledger WHERE NOT pending AND owner_id IS NOT NULL AND entity_id IS NOT NULL),
g AS ({_consolidate_sql('pending', 'p2', 'owner_name, instrument')}
  UNION ALL {_consolidate_sql('received', 'r', 'owner_id, entity_id')})
SELECT group_kind, owner_id, entity_id, owner_name, owner_code, legal_entity, advisor, account, instrument,
  completed, original_commitment, d.i AS instruction_date, d.a AS approval_date, d.t AS last_trade_date FROM g"""
