"""Readers for the reconciliation inputs, each with a declared schema.

Every reader takes the path of one landed table.  ``fmt`` lets the same
reader load Parquet, CSV or JSON extracts; nothing is inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundrecon import schemas


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` landed as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load one of the known input tables from ``folder`` by name."""
    readers = {
        "txn_history": lambda p: scan_history(spark, p),
        "txn_feed": lambda p: scan_history(spark, p),
        "holding_docs": lambda p: scan_holding_docs(spark, p),
        "transfer_adjustments": lambda p: scan_transfer_adjustments(spark, p),
        "ledger_current": lambda p: _read(spark, p, schemas.LEDGER_CURRENT, "parquet"),
        "ledger_historical": lambda p: _read(spark, p, schemas.LEDGER_HISTORICAL, "parquet"),
    }
    return readers[name](table_path(folder, name))


def scan_transactions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load transaction extract rows (one row per delivered version)."""
    return _read(spark, path, schemas.TRANSACTIONS, fmt)


def scan_history(spark: SparkSession, path: str | None) -> DataFrame:
    """Load stored or landed transactions; no table at all means no rows yet.

    So a job runs before the first history is stored, and on a day without an
    extract.  A table that exists but cannot be read raises instead of being treated as
    empty, so a damaged history is never silently replaced.
    """
    if path is None or not _exists(spark, path):
        return spark.createDataFrame([], schemas.TRANSACTIONS)
    return scan_transactions(spark, path)


def scan_holding_docs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load landed holdings responses (one JSON body per row)."""
    return _read(spark, path, schemas.HOLDING_DOCS, fmt)


def scan_transfer_adjustments(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load the transfer-adjustment sheet: position key and the two prior amounts."""
    return _read(spark, path, schemas.TRANSFER_ADJUSTMENTS, fmt).select(
        "owner_id", "entity_id", "prior_calls", "prior_returns"
    )


def scan_ledger(spark: SparkSession, current: str, historical: str, fmt: str = "parquet") -> DataFrame:
    """Load both ledger sheets as one frame of raw text with ``sheet`` and ``row_seq``.

    Sheet 0 is the current sheet and sheet 1 the historical one; the two keep
    their own columns, so a column missing from one sheet is null there.
    """
    cur = _read(spark, current, schemas.LEDGER_CURRENT, fmt).withColumn("sheet", F.lit(0))
    hist = _read(spark, historical, schemas.LEDGER_HISTORICAL, fmt).withColumn("sheet", F.lit(1))
    return cur.unionByName(hist, allowMissingColumns=True).select(
        "sheet", "row_seq", *schemas.LEDGER_SOURCE_COLUMNS
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
