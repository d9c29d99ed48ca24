"""Readers of the landed inputs and writers of stored results."""

from fundrecon.sources.tables import (
    scan_history,
    scan_holding_docs,
    scan_ledger,
    scan_table,
    scan_transactions,
    scan_transfer_adjustments,
)
from fundrecon.sources.store import VersionedTable, work_folder
from fundrecon.sources.report_sink import ReportStore

__all__ = [
    "ReportStore",
    "VersionedTable",
    "scan_history",
    "scan_holding_docs",
    "scan_ledger",
    "scan_table",
    "scan_transactions",
    "scan_transfer_adjustments",
    "work_folder",
]
