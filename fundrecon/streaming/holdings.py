"""Holdings responses flattened as they land.

Flattening is a stateless map per document, so the stream writes straight
to a Parquet file sink: the sink's commit log makes each micro-batch's files
visible exactly once, including after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundrecon.operators import holdings as H
from fundrecon.schemas import HOLDING_DOCS
from fundrecon.streaming.common import read_stream, run_until_caught_up

STREAM_COLUMNS = ["doc_id", "snapshot_date", "pos", *H.HOLDING_COLUMNS]


def flatten_stream(docs: DataFrame) -> DataFrame:
    return H.flatten_holdings(docs, keep=["doc_id", "snapshot_date"]).select(*STREAM_COLUMNS)


def run(spark: SparkSession, source_glob: str, output: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    stream = flatten_stream(read_stream(spark, source_glob, HOLDING_DOCS, max_files))
    run_until_caught_up(stream.writeStream.format("parquet").option("path", output), checkpoint)
    return spark.read.parquet(output)
