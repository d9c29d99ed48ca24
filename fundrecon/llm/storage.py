"""Intermediate tables in the folder that the session's executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundrecon.sources.store import work_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that outlive any executor, and plans that use the table more
    than once do not compute it again.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(table: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Ask for a broadcast of a stored table of short rows if it has at most ``max_rows``.

    A larger table is returned as it is, for a join that shuffles.
    """
    return F.broadcast(table) if table.limit(max_rows + 1).count() <= max_rows else table


def free_prefix(table: DataFrame) -> str:
    """Underscores that no column name of the table begins with, for columns added on the way."""
    prefix = "_"
    while any(name.startswith(prefix) for name in table.columns):
        prefix += "_"
    return prefix
