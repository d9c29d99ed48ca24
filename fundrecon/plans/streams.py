"""Streaming jobs: each processes everything landed so far and returns its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundrecon.plans.sql_common import CHILDREN_CTE, HISTORY_CTE
from fundrecon.plans.transactions import ACTIVITY_COLUMNS, POSITION_ACTIVITY_SQL, REFRESH_TRANSACTION_HISTORY_SQL
from fundrecon.schemas import TRANSACTION_COLUMNS
from fundrecon.sources.store import work_folder
from fundrecon.sources.tables import scan_table
from fundrecon.streaming import counts as C
from fundrecon.streaming import holdings as SH
from fundrecon.streaming.common import landed_files
from fundrecon.streaming.history import run_activity, run_call_rounds, run_history


def stream_transaction_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The deduplicated history kept up to date from the stream of landed extracts."""
    root = root or work_folder(spark, "stream_transaction_history")
    stored = scan_table(spark, folder, "txn_history")
    return run_history(spark, landed_files(folder, "txn_feed"), stored, root).select(*TRANSACTION_COLUMNS)


def stream_position_activity(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Position activity kept current as extracts stream in."""
    root = root or work_folder(spark, "stream_position_activity")
    stored = scan_table(spark, folder, "txn_history")
    return run_activity(spark, landed_files(folder, "txn_feed"), stored, root).select(*ACTIVITY_COLUMNS)


def stream_capital_call_rounds(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rounds of capital calls per fund, and how many of its investors each round missed."""
    root = root or work_folder(spark, "stream_capital_call_rounds")
    stored = scan_table(spark, folder, "txn_history")
    rounds = run_call_rounds(spark, landed_files(folder, "txn_feed"), stored, root)
    return rounds.select("entity_id", "first_date", "last_date", "owners", "called", "missed")


def stream_holdings_documents(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every result document's position children, flattened as responses land."""
    root = root or work_folder(spark, "stream_holdings_documents")
    return SH.run(spark, landed_files(folder, "holding_docs"), f"{root}/children", f"{root}/checkpoint")


def stream_daily_posting_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Distinct versions and their value per posting day and type over the whole stream."""
    root = root or work_folder(spark, "stream_daily_posting_counts")
    return C.run_posting_counts(spark, landed_files(folder, "txn_feed"), root)


def stream_new_transaction_ids(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rows, IDs and first-time IDs of each landed extract."""
    root = root or work_folder(spark, "stream_new_transaction_ids")
    history = scan_table(spark, folder, "txn_history")
    return C.run_new_ids(spark, landed_files(folder, "txn_feed"), history, root)


# The streams must end where the batch jobs over the same rows end.
STREAM_TRANSACTION_HISTORY_SQL = REFRESH_TRANSACTION_HISTORY_SQL
STREAM_POSITION_ACTIVITY_SQL = POSITION_ACTIVITY_SQL

STREAM_CAPITAL_CALL_ROUNDS_SQL = f"""WITH {HISTORY_CTE},
calls AS (SELECT *, lag(trade_date) OVER (PARTITION BY entity_id ORDER BY trade_date) AS before FROM history
  WHERE txn_type IN ('Contribution', 'Buy') AND owner_id IS NOT NULL AND entity_id IS NOT NULL),
placed AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR trade_date - before > 5)
  OVER (PARTITION BY entity_id ORDER BY trade_date) AS round FROM calls),
spans AS (SELECT entity_id, owner_id, min(round) AS first, max(round) AS last, list(round) AS present FROM placed GROUP BY ALL),
rounds AS (SELECT entity_id, round, min(trade_date) AS first_date, max(trade_date) AS last_date, count(DISTINCT owner_id) AS owners,
  CAST(sum(-coalesce(value, 0)) AS DECIMAL(18,2)) AS called FROM placed GROUP BY ALL)
SELECT r.entity_id, first_date, last_date, owners, called, count(s.owner_id) AS missed FROM rounds r
LEFT JOIN spans s ON s.entity_id = r.entity_id AND s.first < r.round AND r.round < s.last AND NOT list_contains(s.present, r.round)
GROUP BY ALL"""

STREAM_HOLDINGS_DOCUMENTS_SQL = f"""WITH {CHILDREN_CTE}
SELECT doc_id, snapshot_date, pos, security_name, position_owner, ownership_type, cost_value, market_value,
  reported_unfunded, total_commitments, total_contributions, capital_returned, owner_id, entity_id FROM children"""

STREAM_DAILY_POSTING_COUNTS_SQL = """WITH v AS (
  SELECT DISTINCT txn_id, posted_date, txn_type, value FROM txn_feed WHERE posted_date IS NOT NULL)
SELECT CAST(posted_date AS DATE) AS posted_day, txn_type, count(*) AS versions,
  CAST(coalesce(sum(value), 0) AS DECIMAL(18,2)) AS total_value FROM v GROUP BY 1, 2"""

STREAM_NEW_TRANSACTION_IDS_SQL = """WITH f AS (SELECT batch_seq, txn_id, count(*) AS n FROM txn_feed GROUP BY ALL),
first AS (SELECT txn_id, min(batch_seq) AS b FROM f GROUP BY txn_id)
SELECT f.batch_seq, CAST(sum(f.n) AS BIGINT) AS rows, count(*) AS ids,
  count(*) FILTER (WHERE first.b = f.batch_seq AND f.txn_id NOT IN (SELECT txn_id FROM txn_history)) AS new_ids
FROM f JOIN first USING (txn_id) GROUP BY f.batch_seq"""
