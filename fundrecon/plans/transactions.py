"""Jobs over the transaction history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.operators import transactions as X
from fundrecon.operators.anomalies import anomaly_flags
from fundrecon.plans import inputs as I
from fundrecon.plans.sql_common import HISTORY_CTE, activity_cte
from fundrecon.schemas import TRANSACTION_COLUMNS, TRANSACTIONS
from fundrecon.sources.history import store_extract, stored_history
from fundrecon.sources.store import VersionedTable, ensure_checkpoint_dir, work_folder
from fundrecon.sources.tables import scan_table

ACTIVITY_COLUMNS = [
    "owner_id",
    "entity_id",
    "buy",
    "contribution",
    "distribution",
    "sell",
    "corporate_action",
    "transfer_in",
    "last_buy_date",
    "last_sell_date",
    "transfer_marker",
]
_TX = ", ".join(TRANSACTION_COLUMNS)


def refresh_transaction_history(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Upsert the landed extracts into the stored history and commit a new version.

    Every version is a complete Parquet table; a new store is seeded from ``txn_history`` together
    with the extracts.  With no landed extract the store is left as it is.  The result is read back
    from the committed version.
    """
    store = VersionedTable(spark, store_root or work_folder(spark, "transaction_history"), TRANSACTIONS)
    feed = scan_table(spark, folder, "txn_feed")
    if store.latest_version() is None:
        store_extract(store, scan_table(spark, folder, "txn_history").unionByName(feed))
    elif not feed.isEmpty():
        store_extract(store, feed)
    return stored_history(store)


REFRESH_TRANSACTION_HISTORY_SQL = f"WITH {HISTORY_CTE} SELECT {_TX} FROM history"


def position_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Netted totals by type, last buy and sell dates and transfer marker per position."""
    return I.activity(spark, folder).select(*ACTIVITY_COLUMNS)


POSITION_ACTIVITY_SQL = f"WITH {HISTORY_CTE}, {activity_cte()} SELECT * FROM activity"


def activity_as_of_trade_date(spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Position activity counting only trades on or before ``cutoff``, with today's corrected versions."""
    hist = I.current_history(spark, folder).filter(F.col("trade_date") <= F.lit(cutoff))
    return X.transaction_activity(hist).select(*ACTIVITY_COLUMNS)


ACTIVITY_AS_OF_TRADE_DATE_SQL = (
    f"WITH {HISTORY_CTE}, cut AS (SELECT * FROM history WHERE trade_date <= DATE '2025-12-31'), "
    f"{activity_cte('cut')} SELECT * FROM activity"
)


def transaction_type_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, value total and latest trade date per position and exact type."""
    return X.totals_by_type(I.current_history(spark, folder))


TRANSACTION_TYPE_TOTALS_SQL = f"""WITH {HISTORY_CTE}
SELECT owner_id, entity_id, txn_type, count(*) AS txn_count,
       CAST(coalesce(sum(value), 0) AS DECIMAL(18,2)) AS total_value, max(trade_date) AS latest_trade_date
FROM history WHERE owner_id IS NOT NULL AND entity_id IS NOT NULL AND txn_type IS NOT NULL
GROUP BY owner_id, entity_id, txn_type"""


def monthly_fund_cash_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Capital called, distributed and net cash flow per fund and month."""
    return X.monthly_cash_flows(I.current_history(spark, folder))


_CALLS = "('Contribution', 'Buy', '(Cancellation) Contribution', '(Cancellation) Buy')"
_RETURNS = "('Distribution', 'Sell', '(Cancellation) Distribution', '(Cancellation) Sell')"

MONTHLY_FUND_CASH_FLOWS_SQL = f"""WITH {HISTORY_CTE}
SELECT entity_id, CAST(date_trunc('month', trade_date) AS DATE) AS month,
  CAST(coalesce(sum(CASE WHEN txn_type IN {_CALLS} THEN -value END), 0) AS DECIMAL(18,2)) AS called,
  CAST(coalesce(sum(CASE WHEN txn_type IN {_RETURNS} THEN value END), 0) AS DECIMAL(18,2)) AS distributed,
  CAST(coalesce(sum(value), 0) AS DECIMAL(18,2)) AS net_cash_flow
FROM history WHERE entity_id IS NOT NULL GROUP BY 1, 2"""


def cumulative_paid_in(spark: SparkSession, folder: str) -> DataFrame:
    """Running paid-in capital per position after each call."""
    return X.cumulative_paid_in(I.current_history(spark, folder))


CUMULATIVE_PAID_IN_SQL = f"""WITH {HISTORY_CTE}
SELECT txn_id, owner_id, entity_id, trade_date, CAST(-coalesce(value, 0) AS DECIMAL(18,2)) AS paid_in,
  CAST(sum(-coalesce(value, 0)) OVER (PARTITION BY owner_id, entity_id ORDER BY trade_date, txn_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS cumulative_paid_in
FROM history WHERE owner_id IS NOT NULL AND entity_id IS NOT NULL AND txn_type IN {_CALLS}"""


def cancellation_share_by_fund(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each fund's netted-type value that was cancelled."""
    return X.cancellation_share(I.current_history(spark, folder))


_BASE = "('Buy', 'Contribution', 'Distribution', 'Sell', 'Corporate Action', 'Transfer In')"
_CANCEL = (
    "('(Cancellation) Buy', '(Cancellation) Contribution', '(Cancellation) Distribution', "
    "'(Cancellation) Sell', '(Cancellation) Corporate Action', '(Cancellation) Transfer In')"
)
CANCELLATION_SHARE_BY_FUND_SQL = f"""WITH {HISTORY_CTE}, g AS (
  SELECT entity_id,
    CAST(coalesce(sum(CASE WHEN txn_type IN {_BASE} THEN abs(value) END), 0) AS DECIMAL(18,2)) AS gross_value,
    CAST(coalesce(sum(CASE WHEN txn_type IN {_CANCEL} THEN abs(value) END), 0) AS DECIMAL(18,2)) AS cancelled_value
  FROM history WHERE entity_id IS NOT NULL AND (txn_type IN {_BASE} OR txn_type IN {_CANCEL})
  GROUP BY entity_id)
SELECT *, CASE WHEN gross_value <> 0 THEN CAST(cancelled_value AS DOUBLE) / CAST(gross_value AS DOUBLE) END
  AS cancel_share FROM g"""


def transaction_lookback_window(
    spark: SparkSession, folder: str, as_of: dt.date = I.AS_OF, days: int = I.TRANSACTION_DAYS
) -> DataFrame:
    """Landed extract rows posted within ``[as_of - days, as_of]``; repeats stay."""
    feed = scan_table(spark, folder, "txn_feed")
    return X.lookback_window(feed, "posted_date", as_of, days).select(*TRANSACTION_COLUMNS)


TRANSACTION_LOOKBACK_WINDOW_SQL = f"""SELECT {_TX} FROM txn_feed
WHERE CAST(posted_date AS DATE) BETWEEN DATE '2026-12-31' - INTERVAL 5 DAY AND DATE '2026-12-31'"""


def transaction_revision_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Versions, deliveries, posting span and value change per transaction."""
    return X.revision_summary(I.history_rows(spark, folder))


TRANSACTION_REVISION_SUMMARY_SQL = """WITH all_rows AS (SELECT * FROM txn_history UNION ALL SELECT * FROM txn_feed),
v AS (SELECT txn_id, posted_date, value, trade_date, txn_type, count(*) AS n FROM all_rows GROUP BY ALL)
SELECT txn_id, count(*) AS versions, CAST(sum(n) AS BIGINT) AS deliveries, min(posted_date) AS first_posted,
  max(posted_date) AS last_posted, count(DISTINCT coalesce(CAST(value AS VARCHAR), '<null>')) > 1 AS value_changed
FROM v GROUP BY txn_id"""


def late_posted_transactions(spark: SparkSession, folder: str, days: int = 5) -> DataFrame:
    """Current versions posted more than ``days`` days after their trade date."""
    return X.late_postings(I.current_history(spark, folder), days)


LATE_POSTED_TRANSACTIONS_SQL = f"""WITH {HISTORY_CTE}
SELECT txn_id, owner_id, entity_id, txn_type, trade_date, posted_date,
  CAST(date_diff('day', trade_date, CAST(posted_date AS DATE)) AS INTEGER) AS lag_days
FROM history WHERE posted_date IS NOT NULL AND date_diff('day', trade_date, CAST(posted_date AS DATE)) > 5"""


def transaction_history_as_of(
    spark: SparkSession, folder: str, moment: dt.datetime = dt.datetime(2026, 12, 15)
) -> DataFrame:
    """The deduplicated history as known at ``moment`` (only extracts landed by then)."""
    rows = X.known_at(I.history_rows(spark, folder), moment)
    return X.dedup_latest(rows).select(*TRANSACTION_COLUMNS)


TRANSACTION_HISTORY_AS_OF_SQL = f"""WITH all_rows AS (
  SELECT * FROM (SELECT * FROM txn_history UNION ALL SELECT * FROM txn_feed)
  WHERE CAST(strptime(CAST(batch_seq AS VARCHAR), '%Y%m%d') AS DATE) <= DATE '2026-12-14')
SELECT {_TX} FROM all_rows
QUALIFY row_number() OVER (PARTITION BY txn_id
  ORDER BY (posted_date IS NULL) DESC, posted_date DESC, batch_seq DESC, row_seq DESC) = 1"""


def validate_transaction_extracts(spark: SparkSession, folder: str, quarantine_root: str | None = None) -> DataFrame:
    """Problems of landed extract rows, written to a quarantine table and read back."""
    problems = X.extract_problems(scan_table(spark, folder, "txn_feed"))
    store = VersionedTable(spark, quarantine_root or work_folder(spark, "extract_quarantine"))
    store.commit(problems)
    return store.read()


VALIDATE_TRANSACTION_EXTRACTS_SQL = """WITH r AS (
  SELECT batch_seq, row_seq, any_value(txn_id) AS txn_id, count(*) AS copies,
    bool_or(owner_id IS NULL) AS no_owner, bool_or(entity_id IS NULL) AS no_entity,
    bool_or(value IS NULL) AS no_value, bool_or(posted_date IS NULL) AS no_posted,
    bool_or(coalesce(regexp_replace(txn_type, '^[\\t\\n\\x0B\\f\\r\\x{85}\\pZ]+|[\\t\\n\\x0B\\f\\r\\x{85}\\pZ]+$', '', 'g'), '') = '') AS no_type,
    bool_or(trade_date IS NULL) AS no_trade
  FROM txn_feed GROUP BY batch_seq, row_seq)
SELECT batch_seq, row_seq, txn_id, 'missing_owner' AS problem FROM r WHERE no_owner
UNION ALL SELECT batch_seq, row_seq, txn_id, 'missing_entity' FROM r WHERE no_entity
UNION ALL SELECT batch_seq, row_seq, txn_id, 'missing_value' FROM r WHERE no_value
UNION ALL SELECT batch_seq, row_seq, txn_id, 'missing_posted' FROM r WHERE no_posted
UNION ALL SELECT batch_seq, row_seq, txn_id, 'missing_type' FROM r WHERE no_type
UNION ALL SELECT batch_seq, row_seq, txn_id, 'missing_trade_date' FROM r WHERE no_trade
UNION ALL SELECT batch_seq, row_seq, txn_id, 'repeated_row' FROM r WHERE copies > 1"""


def top_funds_by_called_capital(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` funds with most capital called across all owners (a top-n report)."""
    return X.top_funds_by_called(I.current_history(spark, folder), n)


TOP_FUNDS_BY_CALLED_CAPITAL_SQL = f"""WITH {HISTORY_CTE}, c AS (
  SELECT entity_id, CAST(coalesce(sum(CASE WHEN txn_type IN {_CALLS} THEN -value END), 0) AS DECIMAL(18,2)) AS called
  FROM history WHERE entity_id IS NOT NULL GROUP BY entity_id)
SELECT CAST(row_number() OVER (ORDER BY called DESC, entity_id) AS INTEGER) AS rank, entity_id, called
FROM c QUALIFY rank <= 20"""


def approx_owners_per_fund(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct owners per fund (HyperLogLog++) over every delivered row."""
    return X.owners_per_fund_estimate(I.history_rows(spark, folder))


def approx_value_quantiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of |value| per exact type."""
    return X.value_quantiles_by_type(I.current_history(spark, folder))


def transaction_anomaly_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Current transactions whose amount, timing or type is unusual, one row per rule hit."""
    ensure_checkpoint_dir(spark)
    # every rule's reference values read the history: upsert it once
    return anomaly_flags(I.current_history(spark, folder).checkpoint())
