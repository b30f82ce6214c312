"""Kafka topics as DataFrames, for clusters that have Spark's Kafka package.

Rows come out in the raw-record layout the ingest jobs take (``topic``,
``partition``, ``offset``, ``key`` and ``value`` bytes, ``record_time``), so
``eventide.operators.decode_frames`` turns them into typed rows.  Kafka's own
``timestamp`` column is renamed ``record_time`` because Coupon and Purchase
values carry a field called ``timestamp``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

RAW_COLUMNS = ["topic", "partition", "offset", "key", "value", "record_time"]


def _raw(df: DataFrame) -> DataFrame:
    return df.select(
        "topic", "partition", "offset", "key", "value", F.col("timestamp").alias("record_time")
    )


def read_kafka(spark: SparkSession, servers: str, topics: list[str], starting: str = "earliest") -> DataFrame:
    """Read topics from the beginning (or ``starting``) as a batch of raw records."""
    df = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
        .load()
    )
    return _raw(df)


def read_kafka_stream(spark: SparkSession, servers: str, topics: list[str], starting: str = "earliest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Follow topics as a stream of raw records; ``max_offsets_per_trigger`` bounds a micro-batch."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return _raw(reader.load())


def topic_rows(records: DataFrame, topic: str | Column) -> DataFrame:
    """``topic``, ``key`` and ``value`` rows, as Kafka's sink takes them.

    ``topic`` is a name, or a column that picks the topic of each row, so that
    one pass can feed several topics.
    """
    name = F.lit(topic) if isinstance(topic, str) else topic
    return records.select(name.alias("topic"), F.col("key").cast("binary"), F.col("value").cast("binary"))


def write_kafka(records: DataFrame, servers: str, topic: str | Column) -> None:
    """Append ``key``/``value`` byte rows to one topic or several (at least once)."""
    topic_rows(records, topic).write.format("kafka").option("kafka.bootstrap.servers", servers).save()


def sender(servers: str) -> Callable[[DataFrame], None]:
    """Sends rows with ``topic``, ``key`` and ``value`` to the topics they name, for jobs that publish each micro-batch."""
    return lambda records: write_kafka(records, servers, F.col("topic"))


def start_kafka_sink(records: DataFrame, servers: str, topic: str | Column, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Keep appending a stream of ``key``/``value`` byte rows to one topic or several (at least once)."""
    writer = topic_rows(records, topic).writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
