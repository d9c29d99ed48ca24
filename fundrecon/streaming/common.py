"""Shared plumbing of the streaming jobs."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fundrecon.sources.store import VersionedTable


def landed_files(folder: str, name: str) -> str:
    """A glob that matches exactly the landed table ``<folder>/<name>.parquet``.

    A file stream needs a folder or a glob; the last character is written as
    a one-letter class so nothing else matches.
    """
    return os.path.join(folder, f"{name[:-1]}[{name[-1]}].parquet")


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A file stream of Parquet extracts with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_until_caught_up(stream_writer, checkpoint: str) -> None:
    """Process everything landed so far, then stop (a scheduled, restartable run)."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def keep_each_batch(table: VersionedTable, reduce: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` step that writes each micro-batch, reduced, as its own version of ``table``.

    A version is named after its batch, so a replayed batch finds itself written and changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if not table.has_version(batch_id):
            table.commit(reduce(batch), batch_id)

    return write
