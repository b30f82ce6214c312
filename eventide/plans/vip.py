"""Clients: the VIP filter, each client's latest record, VIP changes, and the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import filter_records, has_value, is_tombstone, latest_records, previous_value
from eventide.schemas import CLIENT, struct_of
from eventide.session import run_folder
from eventide.sources import distinct_records, read_feed, read_topic, write_topic

VIP_COLUMNS = ["key", "name", "age", "vip", "partition", "offset"]


def keep_vip(clients: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per client record whose ``vip`` is true; key and value exactly as stored.

    Tombstones and records with ``vip`` false or null are dropped.  A client
    with several VIP records keeps all of them.  The filter runs before the
    de-duplication of repeated deliveries, so only VIP rows are shuffled.
    ``distinct=False`` skips that step for input already holding one row per record.
    """
    kept = filter_records(clients, F.col("vip")).select(*VIP_COLUMNS)
    return distinct_records(kept) if distinct else kept


def vip_clients(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Read the client topic with its declared schema, write the VIP records to the
    VIP topic folder (``out``, or a fresh folder), and return that folder's content."""
    out = out or run_folder(spark, "vip-clients")
    write_topic(keep_vip(read_feed(spark, data_dir, "client_feed")), out)
    return read_topic(spark, out, struct_of(VIP_COLUMNS))


def client_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client topic read as a table: each client's latest record in arrival order.

    Arrival order is ``record_time``, then ``partition``, then ``offset``.  A
    tombstone (all value fields null) as a client's latest record deletes the
    client; records with a null key belong to no client.
    """
    clients = read_feed(spark, data_dir, "client_feed")
    value = CLIENT.fieldNames()
    latest = latest_records(clients, "key", ["record_time", "partition", "offset"],
                            [*value, "partition", "offset"])
    return latest.where(has_value(value)).select(*VIP_COLUMNS)


def vip_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client records whose VIP flag differs from the client's previous known flag.

    Arrival order is ``record_time``, then ``partition``, then ``offset``.  A
    client's first record with a flag is a change (from unknown); records
    without a flag (tombstones, missing field) neither change the flag nor
    appear.  Columns: key, vip, previous_vip (null for a first flag),
    partition, offset, record_time.
    """
    clients = read_feed(spark, data_dir, "client_feed").select("key", "vip", "partition", "offset", "record_time")
    flagged = previous_value(distinct_records(clients.where(F.col("key").isNotNull())), "key", "vip",
                             ["record_time", "partition", "offset"], "record_time", name="previous_vip")
    changed = flagged.where(F.col("vip").isNotNull() & ~F.col("vip").eqNullSafe(F.col("previous_vip")))
    return changed.select("key", "vip", "previous_vip", "partition", "offset", "record_time")


def client_versions(clients: DataFrame) -> DataFrame:
    """What was known about each client, and from when to when.

    ``clients`` has one row per record.  A record opens a version unless it is a
    tombstone or repeats the name, age and VIP flag of the client's previous record.
    The client's next record that opens a version or is a tombstone ends it;
    ``valid_to`` is null where none does.

    Each record that ends a version names the one that opened it, found by
    ``previous_value``, so no task sorts all records of a client.
    """
    value, order = CLIENT.fieldNames(), ["record_time", "partition", "offset"]
    known = clients.where(F.col("key").isNotNull()).withColumn("_value", F.struct(*value))
    marks = previous_value(known, "key", "_value", order, "record_time", "_before").where(
        is_tombstone(value) | ~F.col("_value").eqNullSafe(F.col("_before")))
    marks = marks.drop("_value", "_before").withColumn("_id", F.struct("partition", "offset"))
    ends = previous_value(marks.select("key", "_id", *order), "key", "_id", order, "record_time", "_opened").select(
        F.col("_opened.partition").alias("partition"), F.col("_opened.offset").alias("offset"), F.col("record_time").alias("valid_to"))
    opened = marks.where(has_value(value)).withColumnRenamed("record_time", "valid_from")
    return opened.join(ends, ["partition", "offset"], "left").select("key", *value, "valid_from", "valid_to", "partition", "offset")


def client_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client topic as a history table, to look up what was known about a client at any moment."""
    return client_versions(distinct_records(read_feed(spark, data_dir, "client_feed")))


# What vip_clients returns, in DuckDB SQL over the topic dumps (used by tests).
VIP_CLIENTS_SQL = """
SELECT DISTINCT key, name, age, vip, "partition", "offset"
FROM client_feed
WHERE vip
"""

# What client_table returns, in DuckDB SQL over the topic dump (used by tests).
CLIENT_TABLE_SQL = """
SELECT key, l.name, l.age, l.vip, l."partition", l."offset"
FROM (SELECT key, arg_max({'name': name, 'age': age, 'vip': vip, 'partition': "partition", 'offset': "offset"},
                          (record_time, "partition", "offset")) AS l
      FROM client_feed WHERE key IS NOT NULL GROUP BY key)
WHERE l.name IS NOT NULL OR l.age IS NOT NULL OR l.vip IS NOT NULL
"""

# What vip_status_changes returns, in DuckDB SQL over the topic dump (used by tests).
VIP_STATUS_CHANGES_SQL = """
SELECT key, vip, previous_vip, "partition", "offset", record_time AT TIME ZONE 'UTC' AS record_time
FROM (SELECT key, vip, "partition", "offset", record_time,
             last_value(vip IGNORE NULLS) OVER (PARTITION BY key ORDER BY record_time, "partition", "offset"
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_vip
      FROM (SELECT DISTINCT key, vip, "partition", "offset", record_time FROM client_feed WHERE key IS NOT NULL))
WHERE vip IS NOT NULL AND vip IS DISTINCT FROM previous_vip
"""

# What client_history returns, in DuckDB SQL over the topic dump (used by tests).
CLIENT_HISTORY_SQL = """
WITH records AS (
  SELECT *, {'n': name, 'a': age, 'v': vip} AS value, name IS NULL AND age IS NULL AND vip IS NULL AS tombstone
  FROM (SELECT DISTINCT key, name, age, vip, "partition", "offset", record_time FROM client_feed WHERE key IS NOT NULL)
), marks AS (
  SELECT * FROM records
  WINDOW arrival AS (PARTITION BY key ORDER BY record_time, "partition", "offset")
  QUALIFY tombstone OR row_number() OVER arrival = 1 OR value IS DISTINCT FROM lag(value) OVER arrival
), ended AS (
  SELECT *, lead(record_time) OVER (PARTITION BY key ORDER BY record_time, "partition", "offset") AS ended FROM marks
)
SELECT key, name, age, vip, record_time AT TIME ZONE 'UTC' AS valid_from, ended AT TIME ZONE 'UTC' AS valid_to, "partition", "offset"
FROM ended WHERE NOT tombstone
"""
