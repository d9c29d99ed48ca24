"""Shared first steps of the jobs: load inputs and derive the common frames."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fundrecon.operators import holdings as H
from fundrecon.operators import ledger as L
from fundrecon.operators import transactions as X
from fundrecon.sources.tables import scan_ledger, scan_table, table_path

AS_OF = dt.date(2026, 12, 31)
HOLDINGS_DAYS = 7
TRANSACTION_DAYS = 5


def history_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored and landed transaction rows together (every delivered version)."""
    return X.append_transactions(scan_table(spark, folder, "txn_history"), scan_table(spark, folder, "txn_feed"))


def current_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stored history upserted with every landed extract: one version per txn_id."""
    return X.refresh_history(scan_table(spark, folder, "txn_history"), scan_table(spark, folder, "txn_feed"))


def activity(spark: SparkSession, folder: str) -> DataFrame:
    return X.transaction_activity(current_history(spark, folder))


def raw_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return scan_ledger(spark, table_path(folder, "ledger_current"), table_path(folder, "ledger_historical"))


def conformed_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return L.conform_ledger(raw_ledger(spark, folder))


def holding_docs(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(spark, folder, "holding_docs")


def latest_holdings(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, days: int = HOLDINGS_DAYS) -> DataFrame:
    return H.latest_holdings(holding_docs(spark, folder), as_of, days)


def all_children(spark: SparkSession, folder: str) -> DataFrame:
    """Children of every result document of every snapshot, with the snapshot date."""
    return H.flatten_holdings(holding_docs(spark, folder), keep=["doc_id", "snapshot_date"])


def adjustments(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(spark, folder, "transfer_adjustments")
