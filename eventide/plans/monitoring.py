"""Checks on the topics themselves: lost, repeated, re-sent and late records, and published counts that are wrong."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators import assign_event_time_by_topic, differing_values, offset_coverage, percentile_by_key
from eventide.operators.frames import QUARANTINE
from eventide.plans import ingest
from eventide.schemas import FEEDS
from eventide.session import run_folder
from eventide.sources import distinct_records, read_feed, read_topic, write_topic

#: Where the records of each topic carry their event time, in epoch milliseconds.
EVENT_TIMES = {ingest.COUPON_TOPIC: "timestamp", ingest.PURCHASE_TOPIC: "timestamp"}
DAY_MS = 86_400_000


# --- lateness ------------------------------------------------------------------

def with_delay(records: DataFrame, rules: Mapping[str, Column | str]) -> DataFrame:
    """Records of several topics with ``delay``, the milliseconds from event time to broker time.

    Works on streams too.  See ``assign_event_time_by_topic`` for ``rules``.
    """
    timed = assign_event_time_by_topic(records, rules)
    return timed.withColumn("delay", F.unix_millis("record_time") - F.unix_millis("event_time")).drop("event_time")


def lateness_by_topic(spark: SparkSession, data_dir: str, topics: Sequence[str] = tuple(EVENT_TIMES),
                      rules: Mapping[str, Column | str] = EVENT_TIMES) -> DataFrame:
    """How late each topic's records reach the broker: their number, the 99th percentile, the maximum, and those over a day.

    The coupon join's stream forgets what is older than its allowance; these
    figures tell which allowance loses how much.  Subscribing to a topic without
    an event-time rule fails before anything is read.
    """
    unknown = sorted(set(topics) - set(rules))
    if unknown:
        raise ValueError(f"no event-time rule for {', '.join(unknown)}")
    folder, schema, _ = ingest.ingest(spark, data_dir, *topics, job="lateness")
    decoded = spark.read.schema(schema.add("route", "string")).parquet(folder).where(F.col("route") != QUARANTINE)
    out = run_folder(spark, "record-delays")
    write_topic(with_delay(decoded, rules).where(F.col("delay").isNotNull()).select("topic", "delay"), out)
    delays = read_topic(spark, out)
    totals = delays.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"), F.max("delay").alias("max_delay"),
        F.count_if(F.col("delay") > DAY_MS).alias("over_one_day"))
    late = percentile_by_key(delays, "topic", "delay", 99, "delay_p99")
    return totals.join(late, "topic").select("topic", "records", "delay_p99", "max_delay", "over_one_day")


# --- lost, repeated and re-sent records ----------------------------------------------

def feed_offset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which offsets each dump and partition covers, how many are missing between, and how many rows are repeats."""
    feeds = [read_feed(spark, data_dir, feed).select(F.lit(feed).alias("feed"), "partition", "offset") for feed in FEEDS]
    return offset_coverage(reduce(DataFrame.union, feeds), ["feed", "partition"])


def _resent(records: DataFrame, values: list[str], retry_seconds: int) -> DataFrame:
    """``(partition, offset, resend_of)`` of records equal to one that arrived shortly before in their partition.

    Equal records meet by 128 bits of hash.  Broker time only grows with the
    offset, so a record's predecessor stands in its own stretch of ``retry_seconds``
    or in the one before.  Each record goes to both, and a value that is sent all
    the time, such as a tombstone, is never sorted as a whole.
    """
    filled = [F.col(c).isNull() for c in values]
    hashes = [F.xxhash64(F.lit(seed), *values, *filled).alias(f"hash_{seed}") for seed in (1, 2)]
    width = retry_seconds * 1_000_000
    micros = F.unix_micros("record_time")
    keyed = records.select("partition", "offset", micros.alias("micros"), *hashes).distinct()
    own = F.expr(f"micros div {max(width, 1)}")
    spread = keyed.select("*", F.explode(F.array(
        F.struct(own.alias("stretch"), F.lit(True).alias("own")), F.struct((own + 1).alias("stretch"), F.lit(False).alias("own"))
    )).alias("at")).select("*", "at.*")
    before = Window.partitionBy("partition", "hash_1", "hash_2", "stretch").orderBy("offset")
    found = spread.withColumns({
        "resend_of": F.lag("offset").over(before), "since": F.col("micros") - F.lag("micros").over(before)})
    return found.where(F.col("own") & (F.col("since") <= width)).select("partition", "offset", "resend_of")


def resent_records(spark: SparkSession, data_dir: str, retry_seconds: int = 120) -> DataFrame:
    """Records that a producer sent again under a new offset within ``retry_seconds``, with the offset they repeat."""
    found = [
        _resent(read_feed(spark, data_dir, feed), ["key", *value.fieldNames()], retry_seconds)
        .select(F.lit(feed).alias("feed"), "partition", "offset", "resend_of")
        for feed, value in FEEDS.items()
    ]
    return reduce(DataFrame.union, found)


# --- published counts ------------------------------------------------------------------

def artist_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists whose latest count on the count topic differs from the songs on the song topic, or stands on one side only."""
    expected = ingest.decode_artist_song_counts(spark, data_dir).withColumnRenamed("count", "expected")
    published = ingest.restore_artist_counts(spark, data_dir).withColumnRenamed("count", "published")
    return differing_values(expected, published, "artist", "expected", "published")


# What some checks return, in DuckDB SQL over the topic dumps (used by tests).
FEED_OFFSET_COVERAGE_SQL = """
SELECT feed, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset")::BIGINT AS records,
       (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS missing,
       (count(*) - count(DISTINCT "offset"))::BIGINT AS repeats
FROM (""" + " UNION ALL ".join(f"""SELECT '{feed}' AS feed, "partition", "offset" FROM {feed}""" for feed in FEEDS) + """)
GROUP BY feed, "partition"
"""

RESENT_RECORDS_SQL = " UNION ALL ".join(f"""
SELECT '{feed}' AS feed, "partition", "offset", resend_of
FROM (SELECT "partition", "offset", record_time, lag("offset") OVER equal AS resend_of, lag(record_time) OVER equal AS sent
      FROM (SELECT DISTINCT * FROM {feed})
      WINDOW equal AS (PARTITION BY "partition", key, {", ".join(f'"{c}"' for c in value.fieldNames())} ORDER BY "offset"))
WHERE record_time - sent <= INTERVAL 120 SECONDS""" for feed, value in FEEDS.items())
