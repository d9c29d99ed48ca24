"""What to correct at the source: ledger flags and IDs, and gaps in the landed extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.functions import is_false, normalize_text
from fundrecon.operators import completeness as C
from fundrecon.operators import holdings as H
from fundrecon.plans import inputs as I
from fundrecon.plans.sql_common import CHILDREN_CTE, HISTORY_CTE, LEDGER_CTE, activity_cte, is_false_sql, latest_children_cte, trim_sql
from fundrecon.schemas import MONEY
from fundrecon.sources.store import VersionedTable, work_folder
from fundrecon.sources.tables import scan_table

POSITION = ["owner_id", "entity_id"]


def _total(amount: Column | str) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0))


def ledger_flag_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows whose hand-kept flags contradict the platform's holdings and transactions."""
    rows = H.identified(I.conformed_ledger(spark, folder))
    committed = F.when(F.col("txn_type").isin("New Pos", "Buy"), F.col("original_commitment"))
    ledger = rows.groupBy(*POSITION).agg(_total(committed).alias("committed"), F.max(is_false("fully_funded")).alias("open"))
    funded = F.coalesce("total_contributions", F.lit(0)) - F.coalesce("capital_returned", F.lit(0))
    held = H.identified(I.latest_holdings(spark, folder)).groupBy(*POSITION).agg(F.sum(funded).alias("funded"))
    earlier = F.coalesce("prior_calls", F.lit(0)) - F.coalesce("prior_returns", F.lit(0))
    adjusted = H.identified(I.adjustments(spark, folder)).groupBy(*POSITION).agg(F.sum(earlier).alias("earlier"))
    paid = I.activity(spark, folder).select(*POSITION, (F.col("buy") + F.col("contribution") > 0).alias("paid"))
    positions = ledger.join(held, POSITION, "left").join(adjusted, POSITION, "left").join(paid, POSITION, "left")
    unfunded = (F.col("committed") - F.col("funded") - F.coalesce("earlier", F.lit(0))).cast(MONEY)
    positions = positions.select(*POSITION, "open", "paid", unfunded.alias("unfunded"))

    conflicts = {
        "not_executed_but_paid": is_false("trade_executed") & F.col("paid"),
        "not_received_but_held": is_false("received") & F.col("unfunded").isNotNull(),
        "open_but_funded": is_false("fully_funded") & (F.col("unfunded") <= 0),
        "closed_but_unfunded": ~F.col("open") & (F.col("unfunded") > 0),
    }
    found = F.array_compact(F.array(*(F.when(holds, F.lit(name)) for name, holds in conflicts.items())))
    return rows.join(positions, POSITION).select("sheet", "row_seq", F.explode(found).alias("conflict"), *POSITION, "unfunded")


LEDGER_FLAG_CONFLICTS_SQL = f"""WITH {HISTORY_CTE}, {activity_cte()}, {CHILDREN_CTE}, {latest_children_cte()}, {LEDGER_CTE},
rows_ AS (
  SELECT l.*, {is_false_sql('trade_executed')} AS not_executed, {is_false_sql('received')} AS not_received,
    {is_false_sql('fully_funded')} AS not_funded
  FROM ledger l WHERE owner_id IS NOT NULL AND entity_id IS NOT NULL
),
c AS (SELECT owner_id, entity_id, coalesce(sum(original_commitment) FILTER (txn_type IN ('New Pos', 'Buy')), 0) AS amount,
        bool_or(not_funded) AS is_open FROM rows_ GROUP BY ALL),
h AS (SELECT owner_id, entity_id, coalesce(sum(total_contributions), 0) AS paid, coalesce(sum(capital_returned), 0) AS back
      FROM holdings GROUP BY ALL),
t AS (SELECT owner_id, entity_id, coalesce(sum(prior_calls), 0) AS paid, coalesce(sum(prior_returns), 0) AS back
      FROM transfer_adjustments GROUP BY ALL),
j AS (
  SELECT r.*, is_open, h.owner_id IS NOT NULL AS held, coalesce(a.buy + a.contribution, 0) AS bought,
    CAST(c.amount - h.paid - coalesce(t.paid, 0) + h.back + coalesce(t.back, 0) AS DECIMAL(18,2)) AS unfunded
  FROM rows_ r JOIN c USING (owner_id, entity_id)
  LEFT JOIN h ON r.owner_id = h.owner_id AND r.entity_id = h.entity_id
  LEFT JOIN t ON r.owner_id = t.owner_id AND r.entity_id = t.entity_id
  LEFT JOIN activity a ON r.owner_id = a.owner_id AND r.entity_id = a.entity_id
)
SELECT sheet, row_seq, 'not_executed_but_paid' AS conflict, owner_id, entity_id, unfunded FROM j WHERE not_executed AND bought > 0
UNION ALL SELECT sheet, row_seq, 'not_received_but_held', owner_id, entity_id, unfunded FROM j WHERE not_received AND held
UNION ALL SELECT sheet, row_seq, 'open_but_funded', owner_id, entity_id, unfunded FROM j WHERE not_funded AND unfunded <= 0
UNION ALL SELECT sheet, row_seq, 'closed_but_unfunded', owner_id, entity_id, unfunded FROM j WHERE NOT is_open AND unfunded > 0"""


def _candidates(pairs: DataFrame, key: str, value: str) -> DataFrame:
    """Per key, how many distinct values it has, and one of them."""
    known = pairs.filter((F.col(key) != "") & F.col(value).isNotNull()).distinct()
    return known.groupBy(key).agg(F.count("*").alias(f"{value}_candidates"), F.min(value).alias(f"{value}_candidate"))


def ledger_id_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the missing IDs of ledger rows from rows of the same account or fund name."""
    ledger = I.conformed_ledger(spark, folder).select(
        "sheet", "row_seq", *POSITION, F.lower("account").alias("account"), F.lower("instrument_match").alias("fund")
    )
    holdings = I.latest_holdings(spark, folder)
    funds = ledger.select("fund", "entity_id").unionByName(holdings.select(normalize_text("security_name", lower=True).alias("fund"), "entity_id"))
    owners = _candidates(ledger.select("account", "owner_id"), "account", "owner_id")
    repairs = ledger.filter(F.col("owner_id").isNull() | F.col("entity_id").isNull())
    repairs = repairs.join(owners, "account", "left").join(_candidates(funds, "fund", "entity_id"), "fund", "left")

    def suggested(c: str) -> Column:
        return F.coalesce(c, F.when(F.col(f"{c}_candidates") == 1, F.col(f"{c}_candidate"))).alias(f"suggested_{c}")

    repairs = repairs.select(
        "sheet",
        "row_seq",
        suggested("owner_id"),
        F.coalesce("owner_id_candidates", F.lit(0)).alias("owner_candidates"),
        suggested("entity_id"),
        F.coalesce("entity_id_candidates", F.lit(0)).alias("entity_candidates"),
    )
    held = H.identified(holdings).select(*(F.col(c).alias(f"suggested_{c}") for c in POSITION)).distinct()
    known = repairs.join(held.withColumn("held", F.lit(True)), held.columns, "left")
    return known.select(*repairs.columns, F.coalesce("held", F.lit(False)).alias("on_platform"))


LEDGER_ID_REPAIRS_SQL = f"""WITH {CHILDREN_CTE}, {latest_children_cte()}, {LEDGER_CTE},
funds AS (
  SELECT lower(instrument_match) AS name, entity_id FROM ledger UNION ALL SELECT lower({trim_sql('security_name')}), entity_id FROM holdings
),
r AS (
  SELECT sheet, row_seq, owner_id, entity_id,
    (SELECT count(DISTINCT o.owner_id) FROM ledger o WHERE lower(o.account) = lower(l.account) AND l.account <> '') AS owner_candidates,
    (SELECT min(o.owner_id) FROM ledger o WHERE lower(o.account) = lower(l.account) AND l.account <> '') AS some_owner,
    (SELECT count(DISTINCT f.entity_id) FROM funds f WHERE f.name = lower(l.instrument_match) AND f.name <> '') AS entity_candidates,
    (SELECT min(f.entity_id) FROM funds f WHERE f.name = lower(l.instrument_match) AND f.name <> '') AS some_entity
  FROM ledger l WHERE owner_id IS NULL OR entity_id IS NULL
),
s AS (
  SELECT sheet, row_seq, owner_candidates, entity_candidates,
    coalesce(owner_id, CASE WHEN owner_candidates = 1 THEN some_owner END) AS suggested_owner_id,
    coalesce(entity_id, CASE WHEN entity_candidates = 1 THEN some_entity END) AS suggested_entity_id
  FROM r
)
SELECT *, EXISTS (SELECT 1 FROM holdings h WHERE h.owner_id = suggested_owner_id AND h.entity_id = suggested_entity_id) AS on_platform
FROM s"""


def extract_completeness(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """Days without an extract, postings that no extract delivered, and transactions that vanished.

    The vanished transactions are stored under ``table_root``, one row per extract (``day``) and ``txn_id``.
    """
    contents = VersionedTable(spark, work_folder(spark, "extract_contents"))
    contents.commit(C.extract_contents(scan_table(spark, folder, "txn_feed")))
    contents = contents.read()
    days = C.completeness(contents)
    # One row a day: small enough to broadcast.
    landed = F.broadcast(days.filter("landed").select("day"))
    vanished = contents.filter(~F.col("delivered")).join(landed, "day", "left_semi").select("day", "txn_id")
    VersionedTable(spark, table_root or work_folder(spark, "vanished_transactions")).commit(vanished)
    return days


EXTRACT_COMPLETENESS_SQL = """WITH feed AS (
  SELECT DISTINCT txn_id, CAST(try_strptime(CAST(batch_seq AS VARCHAR), '%Y%m%d') AS DATE) AS day, CAST(posted_date AS DATE) AS posted
  FROM txn_feed WHERE try_strptime(CAST(batch_seq AS VARCHAR), '%Y%m%d') IS NOT NULL
),
extracts AS (SELECT day, count(DISTINCT txn_id) AS transactions FROM feed GROUP BY day),
lost AS (
  SELECT e.day, count(DISTINCT f.txn_id) AS vanished
  FROM extracts e JOIN feed f ON f.day < e.day AND f.posted BETWEEN e.day - 5 AND e.day
  WHERE NOT EXISTS (SELECT 1 FROM feed g WHERE g.day = e.day AND g.txn_id = f.txn_id)
  GROUP BY e.day
),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM extracts)
SELECT d.day, e.day IS NOT NULL AS landed, coalesce(e.transactions, 0) AS transactions,
  CASE WHEN e.day IS NOT NULL THEN coalesce(l.vanished, 0) END AS vanished,
  NOT EXISTS (SELECT 1 FROM extracts x WHERE x.day BETWEEN d.day AND d.day + 5) AS undelivered
FROM days d LEFT JOIN extracts e ON e.day = d.day LEFT JOIN lost l ON l.day = d.day"""
