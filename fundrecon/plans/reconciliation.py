"""The daily reconciliation: funding metrics, open reasons, the lists and their publication."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.operators import ledger as L
from fundrecon.operators import metrics as M
from fundrecon.operators import report as R
from fundrecon.operators import transactions as X
from fundrecon.plans import inputs as I
from fundrecon.plans.ledger import OPEN_FLAGS_CTE, SUBSCRIPTION_DATES_CTE
from fundrecon.plans.sql_common import CHILDREN_CTE, LEDGER_CTE, latest_children_cte
from fundrecon.schemas import TRANSACTIONS
from fundrecon.sources.history import store_extract, stored_history
from fundrecon.sources.report_sink import ReportStore
from fundrecon.sources.store import VersionedTable, ensure_checkpoint_dir, work_folder
from fundrecon.sources.tables import scan_table


def _metrics(spark: SparkSession, folder: str, as_of: dt.date, history: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    ledger = I.conformed_ledger(spark, folder)
    hist = history if history is not None else I.current_history(spark, folder)
    metrics = M.position_metrics(
        ledger,
        I.latest_holdings(spark, folder, as_of),
        X.transaction_activity(hist),
        L.subscription_dates(ledger),
        I.adjustments(spark, folder),
        L.open_flags(ledger),
    )
    return metrics, ledger


def position_metrics(spark: SparkSession, folder: str, as_of: dt.date = I.AS_OF) -> DataFrame:
    """Funding figures for every ledger row (duplicate holdings and adjustments multiply rows)."""
    return _metrics(spark, folder, as_of)[0].select(*M.METRIC_COLUMNS)


_METRICS_CTE = f"""
{CHILDREN_CTE}, {latest_children_cte()}, {LEDGER_CTE}, {SUBSCRIPTION_DATES_CTE}, {OPEN_FLAGS_CTE},
metrics AS (
  SELECT l.*, h.total_contributions AS h_tc, h.capital_returned AS h_cr, h.market_value AS market_value,
         a.prior_calls, a.prior_returns
  FROM ledger l
  LEFT JOIN holdings h ON l.owner_id IS NOT DISTINCT FROM h.owner_id AND l.entity_id IS NOT DISTINCT FROM h.entity_id
  LEFT JOIN transfer_adjustments a ON l.owner_id IS NOT DISTINCT FROM a.owner_id AND l.entity_id IS NOT DISTINCT FROM a.entity_id
),
figures AS (
  SELECT m.*,
    CAST(coalesce(h_tc, 0) + coalesce(prior_calls, 0) AS DECIMAL(18,2)) AS total_contributions,
    CAST(coalesce(h_cr, 0) + coalesce(prior_returns, 0) AS DECIMAL(18,2)) AS capital_returned,
    CAST(original_commitment - (coalesce(h_tc, 0) + coalesce(prior_calls, 0)) + (coalesce(h_cr, 0) + coalesce(prior_returns, 0))
      AS DECIMAL(18,2)) AS unfunded_capital,
    f.is_open
  FROM metrics m JOIN flags f ON m.owner_id IS NOT DISTINCT FROM f.owner_id AND m.entity_id IS NOT DISTINCT FROM f.entity_id
)"""

def _position_metrics_sql() -> str:
    from fundrecon.plans.sql_common import HISTORY_CTE, activity_cte

    return f"""WITH {HISTORY_CTE}, {activity_cte()}, {_METRICS_CTE}
SELECT fg.sheet, fg.row_seq, fg.owner_id, fg.entity_id, fg.original_commitment, fg.total_contributions,
  fg.capital_returned, fg.market_value, fg.unfunded_capital, a.last_buy_date, a.last_sell_date, a.transfer_marker,
  coalesce(si.subscription_date, sn.subscription_date) AS subscription_date, fg.is_open
FROM figures fg
LEFT JOIN activity a ON fg.owner_id = a.owner_id AND fg.entity_id = a.entity_id
LEFT JOIN (SELECT * FROM subscriptions WHERE owner_id IS NOT NULL) si
  ON fg.owner_id = si.owner_id AND fg.entity_id = si.entity_id
LEFT JOIN (SELECT * FROM subscriptions WHERE owner_id IS NULL) sn
  ON fg.owner_name = sn.owner_name AND fg.instrument IS NOT DISTINCT FROM sn.investment"""


POSITION_METRICS_SQL = _position_metrics_sql()


def unfunded_open_commitments(spark: SparkSession, folder: str, as_of: dt.date = I.AS_OF) -> DataFrame:
    """Unfunded capital of every open ledger row, from holdings and transfer adjustments."""
    ledger = I.conformed_ledger(spark, folder)
    m = M.attach_holdings(ledger, I.latest_holdings(spark, folder, as_of))
    m = M.unfunded_capital(M.apply_transfer_adjustments(m, I.adjustments(spark, folder)))
    m = M.attach_open_flag(m, L.open_flags(ledger)).filter(F.col("is_open"))
    return m.select(
        "sheet",
        "row_seq",
        "owner_id",
        "entity_id",
        "owner_name",
        "account",
        "instrument",
        "original_commitment",
        "total_contributions",
        "capital_returned",
        "unfunded_capital",
    )


UNFUNDED_OPEN_COMMITMENTS_SQL = f"""WITH {_METRICS_CTE}
SELECT sheet, row_seq, owner_id, entity_id, owner_name, account, instrument, original_commitment,
  total_contributions, capital_returned, unfunded_capital FROM figures WHERE is_open"""


def classified_rows(
    spark: SparkSession, folder: str, as_of: dt.date = I.AS_OF, grain: str = "row", history: DataFrame | None = None
) -> DataFrame:
    """Report rows with final open flag and reason, before formatting.

    ``grain='row'`` reports every ledger row (a position with several rows
    repeats its figures); ``grain='position'`` reports one row per
    commitment from :func:`fundrecon.operators.ledger.consolidate_positions`.
    Subscription dates, open flags and reasons always read the full ledger.

    The per-row metrics are checkpointed to the session's shared checkpoint
    folder before classification: the keyed aggregates that are joined back
    would otherwise replay the whole upstream plan (history upsert, holdings
    parsing) once per self-join, and the checkpoint also bounds what a lost
    executor has to recompute.
    """
    ledger = I.conformed_ledger(spark, folder)
    hist = history if history is not None else I.current_history(spark, folder)
    base, holdings, adjustments = ledger, I.latest_holdings(spark, folder, as_of), I.adjustments(spark, folder)
    if grain != "row":
        # repeated holdings or adjustments must not repeat the commitment
        base = L.consolidate_positions(ledger)
        holdings = M.per_position(holdings, M.HOLDING_AMOUNTS)
        adjustments = M.per_position(adjustments, ["prior_calls", "prior_returns"])
    metrics = M.position_metrics(
        base,
        holdings,
        X.transaction_activity(hist),
        L.subscription_dates(ledger),
        adjustments,
        L.open_flags(ledger),
    )
    ensure_checkpoint_dir(spark)
    return R.classify(metrics.checkpoint(), ledger, instrument_fallback=(grain == "row"))


def position_report(spark: SparkSession, folder: str, as_of: dt.date = I.AS_OF) -> DataFrame:
    """The Open and Closed lists as one frame with a ``status`` column."""
    return R.report_lists(classified_rows(spark, folder, as_of))


def position_report_consolidated(spark: SparkSession, folder: str, as_of: dt.date = I.AS_OF) -> DataFrame:
    """The lists at one row per commitment instead of per ledger row."""
    return R.report_lists(classified_rows(spark, folder, as_of, grain="position"))


def open_reason_stats(spark: SparkSession, folder: str, as_of: dt.date = I.AS_OF) -> DataFrame:
    """One-row summary of a report run."""
    return R.reason_stats(classified_rows(spark, folder, as_of))


def publish_daily_report(
    spark: SparkSession, folder: str, as_of: dt.date = I.AS_OF, report_root: str | None = None
) -> DataFrame:
    """Write the day's lists once under the run date, then make that date current.

    Returns the lists of ``as_of`` read back, with a ``status`` column.  A date
    that is published already is not computed again.
    """
    store = ReportStore(spark, report_root or work_folder(spark, "reports"))
    if not store.is_published(as_of):
        store.publish(*R.split_open_closed(position_report(spark, folder, as_of)), as_of)
    return (
        store.read("open", as_of)
        .withColumn("status", F.lit("open"))
        .unionByName(store.read("closed", as_of).withColumn("status", F.lit("closed")), allowMissingColumns=True)
    )


def daily_reconciliation_run(
    spark: SparkSession, folder: str, as_of: dt.date = I.AS_OF, root: str | None = None
) -> DataFrame:
    """The whole daily job; returns the run's statistics with the history version used.

    1. upsert the landed extracts into the stored history (a new version);
    2. compute metrics and reasons from that stored version, so later steps
       read a written table instead of recomputing the upsert;
    3. publish both lists and the statistics under the run date.

    A run whose date is the last one published returns its stored statistics.
    """
    base = root or work_folder(spark, "daily_run")
    reports, stats_store = ReportStore(spark, f"{base}/reports"), VersionedTable(spark, f"{base}/stats")
    if reports.is_published(as_of):
        done = stats_store.read()
        if done is not None and not done.filter(F.col("as_of") == F.lit(as_of)).isEmpty():
            return done
    history = VersionedTable(spark, f"{base}/history", TRANSACTIONS)
    feed = scan_table(spark, folder, "txn_feed")
    first = history.latest_version() is None
    version = store_extract(history, scan_table(spark, folder, "txn_history").unionByName(feed) if first else feed)
    current = stored_history(history)

    # both lists and the statistics read the classified rows: materialise them once
    classified = classified_rows(spark, folder, as_of, history=current).checkpoint()
    lists = R.report_lists(classified)
    open_rows, closed_rows = R.split_open_closed(lists)
    reports.publish(open_rows, closed_rows, as_of)
    stats = R.reason_stats(classified).select(
        F.lit(as_of).alias("as_of"), F.lit(version).cast("bigint").alias("history_version"), "*"
    )
    stats_store.commit(stats)
    return stats_store.read()


def _report_sql(final: str) -> str:
    from fundrecon.plans.sql_common import HISTORY_CTE, activity_cte, is_false_sql, trim_sql

    def low(c: str) -> str:
        return f"lower({trim_sql(c)})"

    no_ids = "(m.owner_id IS NULL AND m.entity_id IS NULL)"
    reason_flags = (
        f"bool_or({is_false_sql('trade_executed')}) AS ne, bool_or({is_false_sql('received')}) AS nr, "
        f"bool_or({is_false_sql('fully_funded')}) AS nf, true AS hit"
    )
    return f"""WITH {HISTORY_CTE}, {activity_cte()}, {_METRICS_CTE},
m AS (
  SELECT fg.*, a.last_buy_date, a.last_sell_date, a.transfer_marker,
    coalesce(si.subscription_date, sn.subscription_date) AS subscription_date
  FROM figures fg
  LEFT JOIN activity a ON fg.owner_id = a.owner_id AND fg.entity_id = a.entity_id
  LEFT JOIN (SELECT * FROM subscriptions WHERE owner_id IS NOT NULL) si
    ON fg.owner_id = si.owner_id AND fg.entity_id = si.entity_id
  LEFT JOIN (SELECT * FROM subscriptions WHERE owner_id IS NULL) sn
    ON fg.owner_name = sn.owner_name AND fg.instrument IS NOT DISTINCT FROM sn.investment
),
p AS (
  SELECT m.sheet, m.row_seq, m.owner_id, m.entity_id, m.owner_name, m.owner_code, m.legal_entity, m.advisor,
    CASE WHEN {trim_sql('m.account')} IS NULL OR {trim_sql('m.account')} IN ('nan', 'None') THEN ''
         ELSE {trim_sql('m.account')} END AS account,
    CASE WHEN {no_ids} AND (m.instrument IS NULL OR {trim_sql('m.instrument')} = '' OR m.instrument = 'nan')
         THEN m.investment ELSE m.instrument END AS instrument,
    m.instruction_date, m.original_commitment, m.is_open, m.last_buy_date, m.last_sell_date, m.transfer_marker,
    m.subscription_date,
    greatest(m.last_trade_date, m.last_buy_date, m.last_sell_date) AS row_trade,
    CASE WHEN {no_ids} THEN coalesce(m.total_contributions, 0) ELSE m.total_contributions END AS total_contributions,
    CAST(CASE WHEN {no_ids} THEN coalesce(m.unfunded_capital, 0) ELSE m.unfunded_capital END AS DECIMAL(18,2))
      AS unfunded_capital,
    CASE WHEN {no_ids} THEN coalesce(m.capital_returned, 0) ELSE m.capital_returned END AS capital_returned,
    CAST(CASE WHEN {no_ids} THEN coalesce(m.market_value, 0) ELSE m.market_value END AS DECIMAL(18,2)) AS market_value
  FROM m
),
rec AS (SELECT account, instrument, max(instruction_date) AS lid, max(row_trade) AS ltd FROM p GROUP BY ALL),
prop AS (SELECT owner_name, instrument, bool_or(is_open) AS g FROM p
         WHERE owner_name IS NOT NULL AND instrument IS NOT NULL GROUP BY ALL),
c AS (
  SELECT p.*, rec.lid AS last_instruction_date, rec.ltd AS last_trade_date, prop.g AS final_open,
    CASE WHEN p.transfer_marker > 0 THEN 'No' ELSE 'Yes' END AS has_all_transactions,
    coalesce(prop.g, true) AS examined,
    (p.account <> '' AND (p.instrument IS NULL OR p.instrument <> '')) AS by_account
  FROM p
  LEFT JOIN rec ON p.account = rec.account AND p.instrument = rec.instrument
  LEFT JOIN prop ON p.owner_name = prop.owner_name AND p.instrument = prop.instrument
),
acct AS (SELECT {low('account')} AS k1, {low('instrument_match')} AS k2, {reason_flags} FROM ledger GROUP BY ALL),
own AS (SELECT {low('owner_name')} AS k1, {low('instrument_match')} AS k2, {reason_flags} FROM ledger GROUP BY ALL),
j AS (
  SELECT c.*, coalesce(a.hit, o.hit, false) AS hit, coalesce(a.ne, o.ne, false) AS ne,
    coalesce(a.nr, o.nr, false) AS nr, coalesce(a.nf, o.nf, false) AS nf
  FROM c
  LEFT JOIN acct a ON c.examined AND c.by_account AND {low('c.account')} = a.k1
    AND {low('c.instrument')} IS NOT DISTINCT FROM a.k2
  LEFT JOIN own o ON c.examined AND NOT c.by_account AND {low('c.owner_name')} IS NOT DISTINCT FROM o.k1
    AND {low('c.instrument')} IS NOT DISTINCT FROM o.k2
)
{final}"""


def _fmt(c: str) -> str:
    return f"coalesce(strftime({c}, '%m/%d/%Y'), '')"


_REPORT_ROWS = f"""SELECT CASE WHEN final_open THEN 'open' ELSE 'closed' END AS status,
  owner_name, owner_code, legal_entity, advisor, account, instrument,
  CASE WHEN NOT final_open THEN NULL WHEN NOT hit THEN '' WHEN ne THEN 'In Buy Process'
       WHEN nr THEN 'Not Received' WHEN nf THEN 'Unfunded Capital' ELSE '' END AS open_reason,
  has_all_transactions, {_fmt('last_instruction_date')} AS last_instruction_date,
  {_fmt('last_trade_date')} AS last_trade_date, {_fmt('subscription_date')} AS subscription_date,
  original_commitment, total_contributions, unfunded_capital, capital_returned, market_value,
  {_fmt('last_buy_date')} AS last_buy_date, {_fmt('last_sell_date')} AS last_sell_date, sheet, row_seq
FROM j WHERE final_open IS NOT NULL"""

_REASON_STATS = """SELECT count(*) FILTER (WHERE examined) AS examined,
  count(*) FILTER (WHERE examined AND NOT hit) AS no_match,
  count(*) FILTER (WHERE examined AND hit AND ne) AS in_buy_process,
  count(*) FILTER (WHERE examined AND hit AND NOT ne AND nr) AS not_received,
  count(*) FILTER (WHERE examined AND hit AND NOT ne AND NOT nr AND nf) AS unfunded_capital,
  count(*) FILTER (WHERE examined AND hit AND NOT ne AND NOT nr AND NOT nf) AS no_reason,
  count(*) FILTER (WHERE final_open) AS open_rows,
  count(*) FILTER (WHERE NOT final_open) AS closed_rows,
  count(*) FILTER (WHERE final_open IS NULL) AS unassigned
FROM j"""

# The report and its statistics restated in plain SQL (row grain).
POSITION_REPORT_SQL = _report_sql(_REPORT_ROWS)
OPEN_REASON_STATS_SQL = _report_sql(_REASON_STATS)
