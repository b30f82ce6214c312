"""The four applications over one mixed log of raw topic records, bytes in and bytes out.

Every micro-batch is decoded once and feeds all of them.  Each outgoing record
names its destination topic, so one sink can publish everything; records that
fail to decode are set aside with the reason.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from eventide.functions import long_to_bytes, utf8_bytes
from eventide.operators import decode_frames, encode_values, schema_for
from eventide.operators.frames import QUARANTINE, RegisteredSchema
from eventide.plans import coupons, enrichment, ingest, songs
from eventide.schemas import COUNT_TOPIC, struct_of
from eventide.session import list_folders, together
from eventide.streaming.jobs import BATCH, Trigger, count_table, merge_counts, number_records, read_batches, start_batches, write_batch

VIP_TOPIC = "vip-client-events"
REJECTED_SALE_TOPIC = "rejected-sale-events"
DISCOUNTED_TOPIC = "discounted-purchase-events"
#: What each application reads.
APPLICATIONS = {
    "vip": [ingest.CLIENT_TOPIC],
    "sales": [ingest.SALE_TOPIC],
    "coupons": [ingest.COUPON_TOPIC, ingest.PURCHASE_TOPIC],
    "songs": [ingest.SONG_TOPIC],
}
PUBLISHED_COLUMNS = ["topic", "key", "value", "partition", "offset", "reason"]
DAY_MS = 86_400_000


@dataclass
class Publisher:
    """What the applications need besides the records of a micro-batch."""

    registry: dict[int, RegisteredSchema]
    stores: DataFrame | None
    out: str

    def __post_init__(self) -> None:
        self.counts = count_table(f"{self.out}/_counts")

    def _records(self, decoded: DataFrame, topic: str) -> DataFrame:
        entry = schema_for(self.registry, subject=ingest.SUBJECT.format(topic))
        return decoded.where((F.col("topic") == topic) & (F.col("route") == entry.record))

    def vip(self, decoded: DataFrame, batch_id: int) -> DataFrame:
        entry = schema_for(self.registry, subject=ingest.SUBJECT.format(ingest.CLIENT_TOPIC))
        kept = self._records(decoded, ingest.CLIENT_TOPIC).where("vip").withColumn("key", F.col("raw_key"))
        return encode_values(kept, entry, keep=["key", "partition", "offset"]).withColumn("topic", F.lit(VIP_TOPIC))

    def sales(self, decoded: DataFrame, batch_id: int) -> DataFrame:
        entry = schema_for(self.registry, subject=ingest.SUBJECT.format(ingest.ENRICHED_SALE_TOPIC))
        known = F.coalesce(F.col("known"), F.lit(False))
        sales = self._records(decoded, ingest.SALE_TOPIC).drop("storeaddress", "storecity")
        joined = sales.join(self.stores.withColumn("known", F.lit(True)), "storeid", "left").withColumn("known", known)
        tagged = joined.withColumn("key", F.col("raw_key")).withColumn(
            "topic", F.when(F.col("known"), ingest.ENRICHED_SALE_TOPIC).otherwise(REJECTED_SALE_TOPIC))
        return encode_values(tagged, entry, keep=["topic", "key", "partition", "offset"], when="known", otherwise="value")

    def songs(self, decoded: DataFrame, batch_id: int) -> DataFrame:
        played = self._records(decoded, ingest.SONG_TOPIC).select("artist", *songs.ARRIVAL)
        numbered = number_records(played, batch_id, self.counts)
        merge_counts(played, batch_id, self.counts)
        return numbered.select(F.lit(COUNT_TOPIC).alias("topic"), utf8_bytes("artist").alias("key"),
                               long_to_bytes("count").alias("value"), "partition", "offset")

    def coupons(self, decoded: DataFrame, batch_id: int) -> DataFrame:
        """Pairs of which at least one record is new.

        All coupons and purchases are kept by the day of their event time, so a pair is
        found however late one of them arrives, and only the days in question are read.
        """
        new = {
            "_coupons": self._records(decoded, ingest.COUPON_TOPIC).select("timestamp", "productid", "discount", "partition", "offset"),
            "_purchases": self._records(decoded, ingest.PURCHASE_TOPIC).select(
                "timestamp", "productid", "productdescription", "amount", "partition", "offset"),
        }
        day = F.floor(F.col("timestamp") / DAY_MS)
        times = reduce(DataFrame.union, (n.select("timestamp") for n in new.values()))
        reach = F.explode(F.array(F.col("timestamp") - coupons.WINDOW_MS, F.col("timestamp") + coupons.WINDOW_MS)).alias("timestamp")
        days = [r["day"] for r in times.select(reach).select(day.alias("day")).distinct().collect()]
        old = {name: self._kept(rows, name, batch_id, days) for name, rows in new.items()}
        together(decoded.sparkSession, *(
            partial(write_batch, rows.withColumn("day", day), f"{self.out}/{name}", batch_id, "day") for name, rows in new.items()))
        pairs = coupons.discount_pairs(old["_coupons"].union(new["_coupons"]), new["_purchases"], distinct=False).union(
            coupons.discount_pairs(new["_coupons"], old["_purchases"], distinct=False))
        encoded = encode_values(pairs.withColumn("key", utf8_bytes("productid")), schema_for(self.registry, record="Purchase"), keep=["key"])
        return encoded.select(F.lit(DISCOUNTED_TOPIC).alias("topic"), "key", "value",
                              F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"))

    def _kept(self, rows: DataFrame, name: str, batch_id: int, days: list[int]) -> DataFrame:
        """What earlier micro-batches kept of some days."""
        spark, folder = rows.sparkSession, f"{self.out}/{name}"
        if not list_folders(spark, folder):
            return rows.limit(0)
        schema = StructType([*rows.schema.fields, StructField(BATCH, LongType()), StructField("day", LongType())])
        return spark.read.schema(schema).parquet(folder).where((F.col(BATCH) < batch_id) & F.col("day").isin(days)).select(*rows.columns)


def start_publisher(frames: DataFrame, registry: dict[int, RegisteredSchema], stores: DataFrame | None, out: str, checkpoint: str,
                    applications: Sequence[str] = tuple(APPLICATIONS), send: Callable[[DataFrame], None] | None = None,
                    trigger: Trigger = None) -> StreamingQuery:
    """Run ``applications`` over a stream of raw topic records and write what they send.

    * ``vip``: records of VIP clients, to ``vip-client-events``;
    * ``sales``: sales with their store's address to ``enriched-sale-events``, those of
      unknown stores unchanged to ``rejected-sale-events``; a lookup that repeats a store
      fails before anything is read;
    * ``coupons``: discounted purchases, to ``discounted-purchase-events``;
    * ``songs``: each song's running count of its artist, to ``artist-counts``.

    Other topics in the log are passed over, the applications' own output among them.
    Rows land in ``out/batch_id=<n>/topic=<destination>``, and records that fail to decode in
    ``topic=quarantine``; ``read_published`` reads both.  ``send`` gets the outgoing rows
    (``topic``, ``key``, ``value``) of each micro-batch as well, for example
    ``eventide.sources.kafka.sender(servers)``; a retried micro-batch is sent again.
    """
    side = enrichment.store_side(stores) if "sales" in applications else None
    publisher = Publisher(registry, side, out)
    topics = [topic for name in applications for topic in APPLICATIONS[name]]

    def step(fresh: DataFrame, batch_id: int) -> None:
        decoded = decode_frames(fresh.withColumn("raw_key", F.col("key")), registry, keep=["raw_key", "value"]).persist()
        try:
            outgoing = together(fresh.sparkSession, *(partial(getattr(publisher, name), decoded, batch_id) for name in applications))
            sent = [rows.withColumn("reason", F.lit(None).cast("string")) for rows in outgoing]
            bad = decoded.where(F.col("route") == QUARANTINE).withColumn("key", F.col("raw_key")).withColumn("topic", F.lit(QUARANTINE))
            write_batch(reduce(DataFrame.union, (rows.select(*PUBLISHED_COLUMNS) for rows in [*sent, bad])), out, batch_id, "topic")
        finally:
            decoded.unpersist()
        if send:
            written = read_published(fresh.sparkSession, f"{out}/{BATCH}={batch_id}", batch=True)
            send(written.where(F.col("topic") != QUARANTINE).select("topic", "key", "value"))

    return start_batches(frames, "publisher", out, checkpoint, lambda batch: batch.where(F.col("topic").isin(topics)), step, trigger)


def read_published(spark: SparkSession, out: str, batch: bool = False) -> DataFrame:
    """What ``start_publisher`` wrote to ``out``, quarantine included; with ``batch``, to the folder of one micro-batch."""
    if batch:
        return spark.read.schema(struct_of(PUBLISHED_COLUMNS, binary_key=True)).parquet(out)
    return read_batches(spark, out, PUBLISHED_COLUMNS, binary_key=True)
