"""From raw documents to token files: quality, near copies, benchmark text, source mix, token IDs.

Each stage takes the documents that the stage before it kept and returns what goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundrecon.llm import decontamination, jaccard_join, mixing, perplexity, token_files
from fundrecon.llm.storage import stored
from fundrecon.sources.store import work_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like the texts that ``labels`` trusts, without toxic passages."""
    return perplexity.judge_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")).filter("keep").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.without_near_copies(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of ``benchmark``."""
    return decontamination.without_benchmark_text(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated so that large sources weigh less than their size."""
    return mixing.mix_to_tempered_weights(docs).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of all documents; one row per document, read back from them."""
    files = token_files.write_token_files(docs, work_folder(spark, "token-files"), token_files.tokenizer_path(), end_id=2)
    return token_files.read_token_files(files)


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("mixing sources to target weights", mix_sources),
    ("token-ID output", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take ``documents`` through all stages, each written before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
