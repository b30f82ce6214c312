"""Rows as Kafka's sink takes them; no broker is involved."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.sources.kafka import topic_rows


def test_one_pass_feeds_two_topics(spark):
    # Records made up for the test.
    records = spark.createDataFrame(
        [("sent", "r1", b"\x01"), ("failed", "r2", b"\x02"), ("sent", None, None)], "output string, key string, value binary"
    )
    topic = F.when(F.col("output") == "failed", "sale-errors").otherwise("enriched-sales")
    rows = topic_rows(records, topic)
    assert rows.dtypes == [("topic", "string"), ("key", "binary"), ("value", "binary")]
    assert [tuple(r) for r in rows.collect()] == [
        ("enriched-sales", b"r1", b"\x01"), ("sale-errors", b"r2", b"\x02"), ("enriched-sales", None, None)
    ]


def test_a_name_sends_every_row_to_one_topic(spark):
    records = spark.createDataFrame([(b"k", b"v")], "key binary, value binary")
    assert topic_rows(records, "songs").first().topic == "songs"
