"""From raw documents to token files: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  ``run`` writes
each result as Parquet in the shared folder and gives it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendfold.llm import decontamination, mixing, near_duplicates, quality_rules, token_files
from trendfold.sources.tables import Workspace


def good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality_rules.keep_good(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.first_of_each(docs)


def unleaked_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop or repeat documents so that the sources meet their target weights."""
    return mixing.mixed_documents(docs)


def tokenized_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents as token files, in the order of the mix, and list what they hold."""
    return token_files.stored_tokens(docs, as_stored=True)


STAGES = [
    ("quality rules", good_texts),
    ("near duplicates", distinct_texts),
    ("benchmark decontamination", unleaked_texts),
    ("source mixing", mixed_texts),
    ("token files", tokenized_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's table."""
    space = Workspace(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = space.materialize(stage(spark, docs, data_dir), f"stage{number}")
    return docs
