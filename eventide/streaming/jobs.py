"""Streaming versions of the shop's jobs.

Jobs run once for each micro-batch and write its results to a folder named by
its number, so a micro-batch that is retried writes the same folder again
instead of adding to it.  What they remember (counts, latest records, which
records have been handled) is kept in tables beside the output, see
``eventide.streaming.tables``.  A record that is delivered again, at any later
time, changes nothing, and no record is lost because its partition lags behind.

The coupon join of two endless streams is Spark's own stream-stream join.  It
forgets records that are older than its lateness allowance.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from eventide.functions import apply_discount
from eventide.operators import (
    assign_event_time,
    decode_frames,
    filter_records,
    has_value,
    interval_condition,
    latest_records,
    previous_value,
    running_count,
    select_key,
)
from eventide.operators.frames import RegisteredSchema
from eventide.plans import enrichment, songs, vip
from eventide.schemas import struct_of
from eventide.session import list_folders, together
from eventide.streaming.tables import HandledRecords, KeyedTable

# Lateness allowance of the coupon join: how long join state is kept in event time.
DEFAULT_JOIN_DELAY = "1 day"
WINDOW_MS = 5 * 60 * 1000

BATCH = "batch_id"
Trigger = dict[str, Any] | None


def _start(stream: DataFrame, name: str, checkpoint: str, trigger: Trigger):
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_batches(stream: DataFrame, name: str, out: str, checkpoint: str, choose: Callable[[DataFrame], DataFrame],
                  step: Callable[[DataFrame, int], None], trigger: Trigger = None) -> StreamingQuery:
    """Give every record of a topic stream to ``step(records, batch_id)`` exactly once.

    ``choose`` filters a micro-batch and picks its columns, the record id among
    them, before repeated deliveries are removed.  ``step`` has to write the same
    when it runs again for the same ``batch_id``.  Which records have been handled
    is kept as runs of offsets in ``out/_handled``.  Both are written at the same
    time: a retry starts from what was handled before its micro-batch.
    """
    handled = HandledRecords(f"{out}/_handled")

    def run(batch: DataFrame, batch_id: int) -> None:
        fresh = handled.unseen(choose(batch), batch_id)
        together(batch.sparkSession, lambda: step(fresh, batch_id), lambda: handled.add(batch, batch_id))

    return _start(stream, name, checkpoint, trigger).foreachBatch(run).start()


def write_batch(rows: DataFrame, out: str, batch_id: int, *by: str) -> None:
    """Write the rows of a micro-batch to its own folder, in one folder for each value of ``by``."""
    rows.write.mode("overwrite").partitionBy(*by).parquet(f"{out}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, out: str, columns: list[str], binary_key: bool = False) -> DataFrame:
    """All rows that a job wrote to the folders of its micro-batches."""
    schema = struct_of(columns, binary_key)
    if not any(name.startswith(BATCH) for name in list_folders(spark, out)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(StructType([*schema.fields, StructField(BATCH, LongType())])).parquet(out).select(*columns)


# --- VIP clients: filter, append to a folder ----------------------------------

def start_vip_clients(clients: DataFrame, out: str, checkpoint: str, trigger: Trigger = None) -> StreamingQuery:
    """Append the VIP client records of a client stream to ``out``; ``read_batches`` reads them."""
    return start_batches(
        clients, "vip_clients", out, checkpoint, lambda batch: filter_records(batch, F.col("vip")).select(*vip.VIP_COLUMNS),
        lambda kept, batch_id: write_batch(kept, out, batch_id), trigger)


# --- sale enrichment: two outputs per micro-batch -----------------------------

def start_sale_enrichment(sales: DataFrame, stores: DataFrame, out: str, checkpoint: str,
                          trigger: Trigger = None) -> StreamingQuery:
    """Route each sale record to the enriched or the error output, once.

    ``stores`` is a static lookup; it is validated (unique store ids) before
    the query starts, so a bad lookup fails the job before anything is
    written.  Each micro-batch writes both outputs in one pass to
    ``out/batch_id=<n>/output=<enriched|error>``.
    """
    side = enrichment.store_side(stores)
    return start_batches(
        sales, "sale_enrichment", out, checkpoint, lambda batch: batch.select(*enrichment.SALE_COLUMNS),
        lambda records, batch_id: write_batch(enrichment.route_sales(records, side), out, batch_id, "output"), trigger)


# --- coupon join: stream-stream interval join ---------------------------------

def _join_side(stream: DataFrame, prefix: str, columns: list[str], delay: str) -> DataFrame:
    keyed = select_key(stream.where(F.col("productid").isNotNull() & F.col("timestamp").isNotNull()),
                       F.col("productid"))
    timed = assign_event_time(keyed, "timestamp").withWatermark("event_time", f"{delay} 1 millisecond")
    distinct = timed.dropDuplicates(["partition", "offset", "event_time"])
    return distinct.select(*[F.col(c).alias(f"{prefix}{c}") for c in ["key", "event_time", *columns]])


def _bucketed_pairs(c: DataFrame, p: DataFrame, before_ms: int, after_ms: int) -> DataFrame:
    """Stream-stream interval join on (product, time bucket) plus the event-time range.

    The bucket is as wide as the window, so a coupon sits in at most two
    buckets and a purchase in one.  Join state is then partitioned by
    product and bucket, which spreads a hot product's state over its buckets;
    the range on the event times still lets the watermark evict it.
    """
    width = max(before_ms + after_ms, 1)
    c = c.withColumn("c_bucket", F.explode(F.sequence(
        F.floor((F.col("c_timestamp") - before_ms) / width), F.floor((F.col("c_timestamp") + after_ms) / width))))
    p = p.withColumn("p_bucket", F.floor(F.col("p_timestamp") / width))
    cond = interval_condition(c["c_key"], p["p_key"], c["c_event_time"], p["p_event_time"], before_ms, after_ms)
    return c.join(p, cond & (c["c_bucket"] == p["p_bucket"]), "inner")


def start_discounted_purchases(coupons: DataFrame, purchases: DataFrame, out: str, checkpoint: str,
                               delay: str = DEFAULT_JOIN_DELAY, before_ms: int = WINDOW_MS,
                               after_ms: int = WINDOW_MS,
                               trigger: dict[str, Any] | None = None) -> StreamingQuery:
    """Join coupon and purchase streams on product within the window; append discounted purchases.

    Event time is each payload's ``timestamp``.  Both sides carry a watermark
    of ``delay``; join state older than that is dropped, and records arriving
    later than the allowance are discarded (see ``late_records``).  Spark also
    discards times equal to the watermark, so it trails by one millisecond more
    and a record exactly ``delay`` late still counts.
    """
    c = _join_side(coupons, "c_", ["timestamp", "discount"], delay)
    p = _join_side(purchases, "p_", ["timestamp", "productid", "productdescription", "amount"], delay)
    joined = _bucketed_pairs(c, p, before_ms, after_ms).select(
        F.col("p_productid").alias("key"),
        F.col("p_timestamp").alias("timestamp"),
        F.col("p_productid").alias("productid"),
        F.col("p_productdescription").alias("productdescription"),
        apply_discount("p_amount", "c_discount").alias("amount"),
    )
    return _start(joined, "discounted_purchases", checkpoint, trigger).format("parquet").outputMode("append").start(out)


def late_records(progress: list[dict]) -> dict[str, int]:
    """Coupon and purchase records the coupon join discarded as too late, from its progress reports.

    Each input's de-duplication is the first stateful step it meets, and it
    drops every record older than the watermark; the join's own state
    operator comes first in the report, then the coupon side, then the
    purchase side.
    """
    dropped = {"coupon": 0, "purchase": 0}
    for report in progress:
        dedupe = [op for op in report.get("stateOperators", []) if op.get("operatorName") == "dedupe"]
        if len(dedupe) == 2:
            dropped["coupon"] += int(dedupe[0].get("numRowsDroppedByWatermark", 0))
            dropped["purchase"] += int(dedupe[1].get("numRowsDroppedByWatermark", 0))
    return dropped


# --- songs per artist ----------------------------------------------------------

def _artist_records(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("artist").isNotNull()).select("artist", *songs.ARRIVAL)


def count_table(folder: str, key: str = "artist") -> KeyedTable:
    """The count table that a job keeps in ``folder``: ``(key, count)``."""
    return KeyedTable(folder, struct_of([key, "count"]), [key])


def merge_counts(records: DataFrame, batch_id: int, table: KeyedTable) -> None:
    """Add the number of each key's records to a table of ``count_table``."""
    key = table.key[0]
    delta = records.groupBy(key).agg(F.count(F.lit(1)).alias("_more"))
    table.update(batch_id, delta, lambda old, more: old.join(more, key, "full_outer").select(
        key, (F.coalesce("count", F.lit(0)) + F.coalesce("_more", F.lit(0))).cast("long").alias("count")))


def start_artist_counts(songs_stream: DataFrame, out: str, checkpoint: str, trigger: Trigger = None,
                        updates: str | None = None) -> StreamingQuery:
    """Keep the number of songs of every artist current in the table ``count_table(out)``.

    With ``updates``, each micro-batch also writes the artists that it changed,
    with their new count, to a folder of its own there: an artist with three new
    songs gives one row.
    """
    table = count_table(out)

    def step(records: DataFrame, batch_id: int) -> None:
        merge_counts(records, batch_id, table)
        if updates:
            changed = records.select("artist").distinct()
            write_batch(table.read_near(changed, batch_id + 1).join(changed, "artist", "left_semi"), updates, batch_id)

    return start_batches(songs_stream, "artist_counts", out, checkpoint, _artist_records, step, trigger)


def number_records(records: DataFrame, batch_id: int, table: KeyedTable) -> DataFrame:
    """Song records with their artist's running ``count``, continued from the table's version before ``batch_id``."""
    base = table.read_near(records, batch_id).withColumnRenamed("count", "_base")
    ranked = running_count(records, "artist", songs.ARRIVAL, "record_time")
    return ranked.join(base, "artist", "left").withColumn(
        "count", (F.col("count") + F.coalesce(F.col("_base"), F.lit(0))).cast("long")).drop("_base")


def start_artist_count_changelog(songs_stream: DataFrame, out: str, checkpoint: str, trigger: Trigger = None) -> StreamingQuery:
    """Append one ``(partition, offset, artist, count)`` update for every song record to ``out``.

    Updates are never merged, and a restart continues the counts, which are kept
    in ``out/_counts``.  No task sorts all records of a hot artist, see ``running_count``.
    """
    table = count_table(f"{out}/_counts")

    def step(records: DataFrame, batch_id: int) -> None:
        records = records.persist()
        try:
            together(
                records.sparkSession,
                lambda: write_batch(number_records(records, batch_id, table).select(*songs.CHANGELOG_COLUMNS), out, batch_id),
                lambda: merge_counts(records, batch_id, table))
        finally:
            records.unpersist()

    return start_batches(songs_stream, "artist_count_changelog", out, checkpoint, _artist_records, step, trigger)


# --- the latest of each client --------------------------------------------------

CLIENT_VALUE = ["name", "age", "vip"]
CLIENT_ORDER = ["record_time", "partition", "offset"]


def latest_table(folder: str, key: str, columns: list[str]) -> KeyedTable:
    """A table with each key's latest record; ``_deleted`` marks keys whose latest record is a tombstone."""
    return KeyedTable(folder, StructType([*struct_of([key, *columns]).fields, StructField("_deleted", BooleanType())]), [key])


def merge_latest(records: DataFrame, batch_id: int, table: KeyedTable, order: list[str], value_fields: list[str]) -> None:
    """Let each key's latest record in ``order`` replace the stored one, if that is older.

    Deleted keys stay as markers, so that an older record arriving later can't revive them.
    """
    key, *columns = table.schema.fieldNames()[:-1]
    latest = latest_records(records, key, order, columns).withColumn("_deleted", ~has_value(value_fields))

    def merge(old: DataFrame, new: DataFrame) -> DataFrame:
        record = F.max_by(F.struct(*columns, "_deleted"), F.struct(*order)).alias("_latest")
        return old.unionByName(new).groupBy(key).agg(record).select(key, "_latest.*")

    table.update(batch_id, latest, merge)


def client_table(folder: str) -> KeyedTable:
    """The table that ``start_client_table`` keeps in ``folder``."""
    return latest_table(folder, "key", [*CLIENT_VALUE, *CLIENT_ORDER])


def start_client_table(clients: DataFrame, out: str, checkpoint: str, trigger: Trigger = None) -> StreamingQuery:
    """Keep each client's latest record current from the client stream, in the table ``client_table(out)``."""
    table = client_table(out)
    return start_batches(
        clients, "client_table", out, checkpoint,
        lambda batch: batch.where(F.col("key").isNotNull()).select("key", *CLIENT_VALUE, *CLIENT_ORDER),
        lambda records, batch_id: merge_latest(records, batch_id, table, CLIENT_ORDER, CLIENT_VALUE), trigger)


VIP_CHANGE_COLUMNS = ["key", "vip", "previous_vip", "partition", "offset", "record_time"]


def start_vip_status_changes(clients: DataFrame, out: str, checkpoint: str, trigger: Trigger = None) -> StreamingQuery:
    """Append the client records whose VIP flag differs from the client's previous known flag.

    Each client's last known flag is kept in ``out/_flags``.  The result equals the
    batch job's whatever the split into micro-batches.
    """
    flags = KeyedTable(f"{out}/_flags", struct_of(["key", "vip"]), ["key"])

    def step(records: DataFrame, batch_id: int) -> None:
        records = records.persist()
        try:
            known = flags.read_near(records, batch_id).withColumnRenamed("vip", "_stored")
            timed = previous_value(records, "key", "vip", CLIENT_ORDER, "record_time", "previous_vip").join(known, "key", "left")
            timed = timed.withColumn("previous_vip", F.coalesce("previous_vip", "_stored"))
            changed = F.col("vip").isNotNull() & ~F.col("vip").eqNullSafe(F.col("previous_vip"))
            write_batch(timed.where(changed).select(*VIP_CHANGE_COLUMNS), out, batch_id)
            latest = records.where(F.col("vip").isNotNull()).groupBy("key").agg(F.max_by("vip", F.struct(*CLIENT_ORDER)).alias("_new"))
            flags.update(batch_id, latest, lambda old, new: old.join(new, "key", "full_outer").select(
                "key", F.coalesce("_new", "vip").alias("vip")))
        finally:
            records.unpersist()

    return start_batches(
        clients, "vip_status_changes", out, checkpoint,
        lambda batch: batch.where(F.col("key").isNotNull()).select("key", "vip", *CLIENT_ORDER), step, trigger)


# --- raw topic records ------------------------------------------------------------

def start_frame_router(frames: DataFrame, registry: dict[int, RegisteredSchema], out: str, checkpoint: str,
                       trigger: Trigger = None) -> StreamingQuery:
    """Decode a stream of raw topic records and write every route per micro-batch.

    Rows land in ``out/batch_id=<n>/route=<record name|Count|quarantine>``.
    """
    return start_batches(frames, "frame_router", out, checkpoint, lambda batch: batch,
                         lambda fresh, batch_id: write_batch(decode_frames(fresh, registry), out, batch_id, "route"), trigger)


def start_topic_mirror(frames: DataFrame, out: str, checkpoint: str, trigger: Trigger = None) -> StreamingQuery:
    """Copy every record of a log of raw topic records to ``out`` once, tombstones and undecodable ones included.

    ``copied_offsets`` lists what has been copied.
    """
    return start_batches(frames, "topic_mirror", out, checkpoint, lambda batch: batch,
                         lambda fresh, batch_id: write_batch(fresh, out, batch_id), trigger)


def copied_offsets(spark: SparkSession, out: str) -> DataFrame:
    """The records that a job with output folder ``out`` has handled, as unbroken runs of offsets."""
    return HandledRecords(f"{out}/_handled").runs(spark)
