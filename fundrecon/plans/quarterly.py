"""Quarterly jobs: unfunded capital, restated quarters and the cash to hold for calls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fundrecon.operators import quarterly as Q
from fundrecon.plans import inputs as I
from fundrecon.plans.sql_common import HISTORY_CTE, LEDGER_CTE

_CALLS = "('Contribution', 'Buy', '(Cancellation) Contribution', '(Cancellation) Buy')"
_RETURNS = "('Distribution', 'Sell', '(Cancellation) Distribution', '(Cancellation) Sell')"


def unfunded_roll_forward(spark: SparkSession, folder: str, as_of: dt.date = I.AS_OF) -> DataFrame:
    """How each position's unfunded capital moved quarter by quarter."""
    return Q.unfunded_roll_forward(I.conformed_ledger(spark, folder), I.current_history(spark, folder), I.adjustments(spark, folder), as_of)


UNFUNDED_ROLL_FORWARD_SQL = f"""WITH {HISTORY_CTE}, {LEDGER_CTE},
listed AS (SELECT * FROM ledger WHERE txn_type IN ('New Pos', 'Buy') AND owner_id IS NOT NULL AND entity_id IS NOT NULL),
moves AS (
  SELECT owner_id, entity_id, approval_date AS day, original_commitment AS committed, 0 AS called, 0 AS returned FROM listed
  UNION ALL
  SELECT owner_id, entity_id, trade_date, 0, -value, 0 FROM history WHERE txn_type IN {_CALLS}
  UNION ALL
  SELECT owner_id, entity_id, trade_date, 0, 0, value FROM history
  WHERE txn_type = '(Cancellation) Distribution' OR (txn_type = 'Distribution' AND return_of_capital IS DISTINCT FROM 0)
  UNION ALL
  SELECT owner_id, entity_id, NULL, 0, prior_calls, prior_returns FROM transfer_adjustments
),
counted AS (SELECT * FROM moves WHERE day IS NULL OR day <= DATE '2026-12-31'),
spans AS (
  SELECT p.owner_id, p.entity_id, coalesce(date_trunc('quarter', min(c.day)), DATE '2026-10-01')::DATE AS first
  FROM (SELECT DISTINCT owner_id, entity_id FROM listed) p LEFT JOIN counted c USING (owner_id, entity_id) GROUP BY ALL
),
quarters AS (SELECT *, unnest(generate_series(first, DATE '2026-10-01', INTERVAL 3 MONTH))::DATE AS quarter FROM spans),
sums AS (
  SELECT q.owner_id, q.entity_id, q.quarter, coalesce(sum(committed), 0) AS committed, coalesce(sum(called), 0) AS called,
    coalesce(sum(returned), 0) AS returned
  FROM quarters q LEFT JOIN counted c ON q.owner_id = c.owner_id AND q.entity_id = c.entity_id
    AND q.quarter = coalesce(date_trunc('quarter', c.day), q.first)
  GROUP BY ALL
),
running AS (
  SELECT *, sum(committed - called + returned) OVER (PARTITION BY owner_id, entity_id ORDER BY quarter) AS closing FROM sums
)
SELECT owner_id, entity_id, quarter, closing - committed + called - returned AS opening, committed, called, returned, closing
FROM running"""


def restated_quarters(spark: SparkSession, folder: str, known_at: dt.date = dt.date(2026, 11, 30)) -> DataFrame:
    """Past quarters whose calls or distributions changed after they were reported."""
    return Q.restated_quarters(I.history_rows(spark, folder), known_at)


def _quarter_totals_sql(source: str) -> str:
    return f"""SELECT owner_id, entity_id, CAST(date_trunc('quarter', trade_date) AS DATE) AS quarter,
    coalesce(sum(CASE WHEN txn_type IN {_CALLS} THEN -value END), 0) AS called,
    coalesce(sum(CASE WHEN txn_type IN {_RETURNS} THEN value END), 0) AS distributed,
    count(*) FILTER ((txn_type IN {_CALLS} OR txn_type IN {_RETURNS}) AND txn_id NOT IN (SELECT txn_id FROM earlier)) AS fresh
  FROM {source} WHERE owner_id IS NOT NULL AND entity_id IS NOT NULL AND trade_date < DATE '2026-10-01' GROUP BY ALL"""


RESTATED_QUARTERS_SQL = f"""WITH {HISTORY_CTE},
earlier AS (
  SELECT * FROM all_rows WHERE batch_seq <= 20261130
  QUALIFY row_number() OVER (PARTITION BY txn_id
    ORDER BY (posted_date IS NULL) DESC, posted_date DESC, batch_seq DESC, row_seq DESC) = 1
),
b AS ({_quarter_totals_sql('earlier')}),
n AS ({_quarter_totals_sql('history')}),
both_states AS (
  SELECT owner_id, entity_id, quarter, coalesce(b.called, 0) AS called_before, coalesce(n.called, 0) AS called_now,
    coalesce(b.distributed, 0) AS distributed_before, coalesce(n.distributed, 0) AS distributed_now,
    coalesce(n.fresh, 0) AS new_transactions
  FROM b FULL JOIN n USING (owner_id, entity_id, quarter)
)
SELECT * FROM both_states WHERE called_before <> called_now OR distributed_before <> distributed_now"""


def owner_cash_reserve(
    spark: SparkSession, folder: str, first: dt.date = dt.date(2025, 1, 1), last: dt.date = dt.date(2027, 1, 1)
) -> DataFrame:
    """Cash that covers each owner's calls of next quarter with 95% certainty, and of the quarters since ``first``."""
    return Q.cash_reserves(I.current_history(spark, folder), first, last)
