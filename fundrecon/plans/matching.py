"""Jobs that match cash flows to what caused them, and differences to what explains them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.operators import matching as MT
from fundrecon.operators import names as N
from fundrecon.operators.explanations import BREAK, explain_breaks
from fundrecon.plans import checks
from fundrecon.plans import inputs as I
from fundrecon.plans.sql_common import HISTORY_CTE, LEDGER_CTE
from fundrecon.schemas import CANCELLATION_PREFIX


def returned_capital_matches(spark: SparkSession, folder: str) -> DataFrame:
    """How long each position's capital was out, and which calls are still unreturned."""
    return MT.returned_capital(I.current_history(spark, folder))


RETURNED_CAPITAL_MATCHES_SQL = f"""WITH {HISTORY_CTE},
flows AS (
  SELECT * FROM history WHERE owner_id IS NOT NULL AND entity_id IS NOT NULL AND value <> 0
    AND replace(txn_type, '(Cancellation) ', '') IN ('Contribution', 'Buy', 'Distribution')
    AND NOT (txn_type = 'Distribution' AND return_of_capital IS NOT DISTINCT FROM 0)
),
sums AS (
  SELECT *, sum(greatest(-value, 0)) OVER w AS paid, sum(greatest(value, 0)) OVER w AS returned FROM flows
  WINDOW w AS (PARTITION BY owner_id, entity_id ORDER BY trade_date, value > 0, txn_id)
),
repaid AS (
  SELECT *, returned - greatest(max(returned - paid) OVER w, 0) AS used FROM sums
  WINDOW w AS (PARTITION BY owner_id, entity_id ORDER BY trade_date, value > 0, txn_id)
),
spans AS (
  SELECT *, coalesce(lag(used) OVER w, 0) AS used_before, max(used) OVER (PARTITION BY owner_id, entity_id) AS used_in_all FROM repaid
  WINDOW w AS (PARTITION BY owner_id, entity_id ORDER BY trade_date, value > 0, txn_id)
),
payments AS (SELECT *, paid + value AS paid_before FROM spans WHERE value < 0)
SELECT p.owner_id, p.entity_id, p.txn_id AS payment_txn_id, r.txn_id AS return_txn_id,
  CAST(least(p.paid, r.used) - greatest(p.paid_before, r.used_before) AS DECIMAL(18,2)) AS amount,
  CAST(date_diff('day', p.trade_date, r.trade_date) AS INTEGER) AS days
FROM payments p JOIN spans r ON p.owner_id = r.owner_id AND p.entity_id = r.entity_id AND r.value > 0
  AND r.used_before < p.paid AND p.paid_before < r.used AND r.used_before < r.used
UNION ALL
SELECT owner_id, entity_id, txn_id, NULL, CAST(paid - greatest(paid_before, used_in_all) AS DECIMAL(18,2)), NULL
FROM payments WHERE paid > used_in_all"""


def ledger_instruction_executions(spark: SparkSession, folder: str, days: int = 180) -> DataFrame:
    """Which ledger instructions were carried out, by which transaction and how fast."""
    return MT.instruction_executions(I.conformed_ledger(spark, folder), I.current_history(spark, folder), days)


def misspelt_names(spark: SparkSession, folder: str) -> DataFrame:
    """Owner and fund names that differ by a typing error, which keeps commitments from being matched."""
    return N.misspelt_names(N.name_forms(I.conformed_ledger(spark, folder), I.latest_holdings(spark, folder)))


def break_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger rows or transactions that explain each commitment and contribution break."""
    named = lambda rows, name: rows.withColumn("break_type", F.lit(name))
    commitment, contribution = "commitment_breaks", "contribution_breaks"
    breaks = named(checks.commitment_breaks(spark, folder), commitment).select(*BREAK, "difference")
    breaks = breaks.unionByName(named(checks.contribution_breaks(spark, folder), contribution).select(*BREAK, "difference"))
    rows = I.conformed_ledger(spark, folder).filter(F.col("txn_type").isin("New Pos", "Buy"))
    items = named(rows, commitment).select(*BREAK, "sheet", F.col("row_seq").alias("id"), F.col("original_commitment").alias("worth"))
    types = [prefix + t for prefix in ("", CANCELLATION_PREFIX) for t in ("Contribution", "Buy")]
    calls = named(I.current_history(spark, folder).filter(F.col("txn_type").isin(types)), contribution)
    items = items.unionByName(calls.select(*BREAK, F.lit(None).cast("int").alias("sheet"), F.col("txn_id").alias("id"), (-F.col("value")).alias("worth")))
    return explain_breaks(breaks, items)


BREAK_EXPLANATIONS_SQL = f"""WITH {HISTORY_CTE}, {LEDGER_CTE},
breaks AS (
  SELECT 'commitment_breaks' AS break_type, owner_id, entity_id, difference FROM ({checks.COMMITMENT_BREAKS_SQL})
  UNION ALL SELECT 'contribution_breaks', owner_id, entity_id, difference FROM ({checks.CONTRIBUTION_BREAKS_SQL})),
worths AS (
  SELECT 'commitment_breaks' AS break_type, owner_id, entity_id, sheet, row_seq AS id, original_commitment AS worth
  FROM ledger WHERE txn_type IN ('New Pos', 'Buy')
  UNION ALL SELECT 'contribution_breaks', owner_id, entity_id, NULL, txn_id, -value
  FROM history WHERE replace(txn_type, '(Cancellation) ', '') IN ('Contribution', 'Buy')),
items AS (
  SELECT break_type, owner_id, entity_id, difference, worth, {{'sheet': sheet, 'id': id}} AS item,
    row_number() OVER (PARTITION BY break_type, owner_id, entity_id ORDER BY sheet, id) AS n
  FROM breaks JOIN worths USING (break_type, owner_id, entity_id) WHERE worth <> 0),
sets AS (
  SELECT break_type, owner_id, entity_id, difference, worth, [item] AS items, [n] AS ns FROM items
  UNION ALL SELECT break_type, owner_id, entity_id, a.difference, a.worth + b.worth, [a.item, b.item], [a.n, b.n]
  FROM items a JOIN items b USING (break_type, owner_id, entity_id) WHERE a.n < b.n
  UNION ALL SELECT break_type, owner_id, entity_id, a.difference, a.worth + b.worth + c.worth, [a.item, b.item, c.item], [a.n, b.n, c.n]
  FROM items a JOIN items b USING (break_type, owner_id, entity_id) JOIN items c USING (break_type, owner_id, entity_id)
  WHERE a.n < b.n AND b.n < c.n),
fitting AS (
  SELECT *, count(*) OVER (PARTITION BY break_type, owner_id, entity_id, len(ns)) AS explanations FROM sets WHERE abs(worth) = abs(difference)
  QUALIFY row_number() OVER (PARTITION BY break_type, owner_id, entity_id ORDER BY len(ns), worth = difference, ns) = 1)
SELECT b.*, coalesce(f.explanations, 0) AS explanations,
  CASE WHEN f.worth = b.difference THEN 'doubled' WHEN f.worth = -b.difference THEN 'missing' END AS effect, f.items
FROM breaks b LEFT JOIN fitting f USING (break_type, owner_id, entity_id)"""
