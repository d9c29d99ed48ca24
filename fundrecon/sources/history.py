"""The stored transaction history: one complete Parquet folder per version."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundrecon.operators.transactions import dedup_latest, merge_extract
from fundrecon.schemas import TRANSACTION_COLUMNS
from fundrecon.sources.store import VersionedTable


def stored_history(store: VersionedTable) -> DataFrame | None:
    """The newest version, one row per transaction; None if nothing is stored.

    Two runs at the same time can write the same version, each with its own extract.  Their rows then
    count together, so neither run's transactions are lost.  A version that cannot be read raises.
    """
    written = store.folders()
    if not written:
        return None
    paths = written[max(written)]
    rows = store.read_folders(paths)
    return (dedup_latest(rows) if len(paths) > 1 else rows).select(*TRANSACTION_COLUMNS)


def store_extract(store: VersionedTable, extract: DataFrame) -> int:
    """Write the history upserted with ``extract`` as a new complete version and return its number."""
    stored = stored_history(store)
    merged = dedup_latest(extract) if stored is None else merge_extract(stored, extract)
    return store.commit(merged.select(*TRANSACTION_COLUMNS))
