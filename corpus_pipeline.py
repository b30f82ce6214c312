"""From raw documents to training shards.

Each stage takes the documents that the one before it kept.  Between stages the
documents are written as Parquet to the shared folder that
``spark.checkpoint.dir`` names, so a lost executor repeats no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import decontamination, jaccard, mixing, quality, sharding
from eventide.llm.text import restore_row, saved, table, with_row


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the certified quality rules."""
    # Packed, so that columns of the documents named like a verdict survive.
    packed = with_row(docs, doc_id=F.col("doc_id"), text=F.col("text"), lang=F.col("lang"))
    return restore_row(quality.judge_quality(packed, table(spark, folder, "labels")).where("kept").select("row"))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return jaccard.keep_one_of_each(docs)


def keep_untested(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that repeat no passage of a benchmark item."""
    return decontamination.drop_leaked(docs, table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mixing.take_mix(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their shard and their place in it."""
    return sharding.shard_by_bytes(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_untested),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, folder)
