"""Ingest and export of topic records as bytes, and validation of the typed dumps.

Raw topic records carry key bytes and registry-framed Avro values (see
``eventide.operators.frames``).  Ingest jobs decode them on the executors,
write every record type's rows and a quarantine of undecodable records in
one pass (``<out>/route=<record name>``, ``<out>/route=quarantine``), and
hand the decoded rows on to the shop's jobs.  Export jobs do the reverse:
typed rows become UTF-8 key bytes and framed values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.functions import long_from_bytes, long_to_bytes, utf8_bytes
from eventide.functions.avro import HEADER_LEN, frame_header
from eventide.operators import (
    count_by_key,
    decode_frames,
    encode_values,
    invalid_records,
    is_tombstone,
    latest_by_key,
    load_registry,
    missing_field,
    schema_for,
)
from eventide.operators.frames import COUNT_ROUTE, QUARANTINE, RegisteredSchema
from eventide.plans import coupons, enrichment, songs, vip
from eventide.schemas import COUNT_TOPIC, FEEDS, struct_of
from eventide.session import run_folder
from eventide.sources import distinct_records, read_feed, read_route, read_table, read_topic, write_routes, write_topic
from eventide.sources.topics import FRAME_ID

CLIENT_TOPIC = "client-events"
SALE_TOPIC = "sale-events"
ENRICHED_SALE_TOPIC = "enriched-sale-events"
COUPON_TOPIC = "coupon-events"
PURCHASE_TOPIC = "purchase-events"
SONG_TOPIC = "song-events"
SUBJECT = "{}-value"

ENVELOPE = ["partition", "offset", "record_time"]
RECORD_COLUMNS = ["key", "value", "partition", "offset"]
REPAIRED = "repaired"
REPAIR_COLUMNS = ["topic", "partition", "offset", "key", "value", "record_time", "reason"]


# --- reading raw frames -----------------------------------------------------

def registry_of(spark: SparkSession, data_dir: str) -> dict[int, RegisteredSchema]:
    """The schema registry, fetched after a size check."""
    return load_registry(read_table(spark, data_dir, "schema_registry"))


def frames_of(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    """Distinct raw records (one per topic, partition, offset), optionally of some topics only.

    The topic filter reaches the Parquet scan.
    """
    frames = read_table(spark, data_dir, "raw_frames")
    if topics:
        frames = frames.where(F.col("topic").isin(list(topics)))
    return distinct_records(frames, FRAME_ID)


def _fields_of(registry: dict[int, RegisteredSchema], topics: tuple[str, ...]) -> list[tuple[str, str]]:
    fields: dict[str, str] = {}
    for topic in topics:
        for name, ftype in schema_for(registry, subject=SUBJECT.format(topic)).fields or ():
            fields.setdefault(name, ftype)
    return list(fields.items())


def ingest(spark: SparkSession, data_dir: str, *topics: str, keep_value: bool = False,
           job: str = "ingest") -> tuple[str, StructType, dict[int, RegisteredSchema]]:
    """Decode the records of ``topics`` and write each route (record type, quarantine) in one pass.

    Returns the output folder, the schema of the decoded rows and the registry.
    """
    registry = registry_of(spark, data_dir)
    fields = _fields_of(registry, topics)
    decoded = decode_frames(frames_of(spark, data_dir, *topics), registry, fields=fields,
                            keep=["value"] if keep_value else ())
    out = run_folder(spark, job)
    write_routes(decoded, out, "route")
    schema = StructType([f for f in decoded.schema.fields if f.name != "route"])
    return out, schema, registry


def decoded_rows(spark: SparkSession, out: str, schema: StructType, route: str, topic: str | None = None) -> DataFrame:
    """Rows of one route written by ``ingest`` (optionally of one topic)."""
    rows = read_route(spark, out, "route", route, schema)
    return rows.where(F.col("topic") == topic) if topic else rows


def _decode_topic(spark: SparkSession, data_dir: str, topic: str, job: str) -> DataFrame:
    out, schema, registry = ingest(spark, data_dir, topic, job=job)
    entry = schema_for(registry, subject=SUBJECT.format(topic))
    rows = decoded_rows(spark, out, schema, entry.record, topic)
    return rows.select("key", *[name for name, ftype in entry.fields if ftype != "null"], *ENVELOPE)


def decode_client_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed Client rows from the client topic's bytes; undecodable records are quarantined."""
    return _decode_topic(spark, data_dir, CLIENT_TOPIC, "decode-clients")


def decode_sale_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed Sale rows from the sale topic's bytes; undecodable records are quarantined."""
    return _decode_topic(spark, data_dir, SALE_TOPIC, "decode-sales")


def decode_enriched_sale_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed SaleAndStore rows from the enriched-sale topic's bytes."""
    return _decode_topic(spark, data_dir, ENRICHED_SALE_TOPIC, "decode-enriched-sales")


def decode_coupon_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed Coupon rows from the coupon topic's bytes."""
    return _decode_topic(spark, data_dir, COUPON_TOPIC, "decode-coupons")


def decode_purchase_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed Purchase rows from the purchase topic's bytes."""
    return _decode_topic(spark, data_dir, PURCHASE_TOPIC, "decode-purchases")


def decode_song_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed Song rows from the song topic's bytes."""
    return _decode_topic(spark, data_dir, SONG_TOPIC, "decode-songs")


# --- the count topic: plain UTF-8 keys and 8-byte counts, decoded in the JVM ---

def classify_count_frames(frames: DataFrame) -> DataFrame:
    """``artist, count`` of count-topic records, with ``route`` and ``reason``.

    Well-formed: a non-null value of exactly 8 bytes and a non-null, valid
    UTF-8 key.  Runs entirely in Spark expressions.
    """
    key_text = F.col("key").cast("string")
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("key").isNull() | ~F.is_valid_utf8(key_text), F.lit("bad_key"))
        .when(F.octet_length("value") != 8, F.lit("bad_body"))
    )
    return frames.select(
        key_text.alias("artist"),
        long_from_bytes("value").alias("count"),
        *ENVELOPE,
        F.when(reason.isNull(), F.lit(COUNT_ROUTE)).otherwise(F.lit(QUARANTINE)).alias("route"),
        reason.alias("reason"),
        "topic",
    )


def decode_count_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ``(artist, count)`` rows of the count topic; undecodable records are quarantined."""
    out = run_folder(spark, "decode-counts")
    write_routes(classify_count_frames(frames_of(spark, data_dir, COUNT_TOPIC)), out, "route")
    schema = struct_of(["artist", "count", *ENVELOPE])
    return read_route(spark, out, "route", COUNT_ROUTE, schema)


def restore_artist_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The artist count table rebuilt from its changelog topic: each artist's last
    decodable count in arrival order, as needed to resume counting."""
    counts = decode_count_frames(spark, data_dir)
    table = latest_by_key(counts, "artist", "count", songs.ARRIVAL)
    out = out or run_folder(spark, "restored-artist-counts")
    write_topic(table, out)
    return read_topic(spark, out, struct_of(["artist", "count"]))


# --- all topics at once ------------------------------------------------------

def ingest_all(spark: SparkSession, data_dir: str, out: str | None = None) -> tuple[str, StructType]:
    """Decode every raw record and write each route, quarantine included, in one pass."""
    registry = registry_of(spark, data_dir)
    decoded = decode_frames(frames_of(spark, data_dir), registry)
    out = out or run_folder(spark, "route-frames")
    write_routes(decoded, out, "route")
    return out, StructType([f for f in decoded.schema.fields if f.name != "route"])


def bad_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot be decoded as their topic's record type, with the reason."""
    decoded = decode_frames(frames_of(spark, data_dir), registry_of(spark, data_dir))
    columns = ["topic", "partition", "offset", "reason"]
    out = run_folder(spark, "bad-frames")
    write_topic(decoded.where(F.col("route") == QUARANTINE).select(*columns), out)
    return read_topic(spark, out, struct_of(columns))


def route_frames_by_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record with its route: record name of its schema, Count, or quarantine."""
    out, schema = ingest_all(spark, data_dir)
    full = StructType(list(schema.fields) + [struct_of(["route"]).fields[0]])
    return read_topic(spark, out, full).select("topic", "partition", "offset", "route")


#: Reasons that blame the frame header alone.
HEADER_REASONS = ("bad_magic", "unknown_schema", "wrong_schema")


def repair_headers(frames: DataFrame, registry: dict[int, RegisteredSchema]) -> DataFrame:
    """Undecodable records of ``frames``, with the header mended where only that was wrong.

    A record is ``repaired`` if its bytes after the header are exactly one body of
    the newest schema registered for its topic.  Its value then starts with that schema's header.
    All others keep their value.  ``reason`` is why the record failed to decode.
    """
    newest: dict[str, RegisteredSchema] = {}
    for entry in sorted(registry.values(), key=lambda s: (s.version, s.schema_id)):
        newest[entry.subject] = entry
    header = F.lit(None).cast("binary")
    for subject, entry in newest.items():
        header = F.when(F.concat("topic", F.lit(SUBJECT.format(""))) == subject, F.lit(frame_header(entry.schema_id))).otherwise(header)
    bad = decode_frames(frames.withColumn("raw_key", F.col("key")), registry, fields=[], keep=["raw_key", "value"]).where(
        F.col("route") == QUARANTINE)
    mendable = F.col("reason").isin(*HEADER_REASONS) & (F.octet_length("value") >= HEADER_LEN) & header.isNotNull()
    body = F.expr(f"substring(value, {HEADER_LEN + 1})")
    mended = bad.select(
        "topic", "partition", "offset", F.col("raw_key").alias("key"), F.col("raw_key"), "record_time", F.col("reason").alias("failed"),
        F.when(mendable, F.concat(header, body)).otherwise(F.col("value")).alias("value"), F.col("value").alias("stored"))
    again = decode_frames(mended, registry, fields=[], keep=["raw_key", "value", "stored", "failed"])
    repaired = F.col("route") != QUARANTINE
    return again.select(
        "topic", "partition", "offset", F.col("raw_key").alias("key"), F.when(repaired, F.col("value")).otherwise(F.col("stored")).alias("value"),
        "record_time", F.col("failed").alias("reason"), F.when(repaired, REPAIRED).otherwise(QUARANTINE).alias("output"))


def recover_quarantined_frames(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Quarantined records whose body is intact, with a right header, ready to be processed after all.

    They go to ``output=repaired``; records beyond repair go to ``output=quarantine``
    with their reason and their bytes as they are.
    """
    out = out or run_folder(spark, "recovered-frames")
    write_routes(repair_headers(frames_of(spark, data_dir), registry_of(spark, data_dir)), out, "output")
    return read_route(spark, out, "output", REPAIRED, struct_of(REPAIR_COLUMNS, binary_key=True))


# --- the shop's jobs from bytes ---------------------------------------------

def decode_vip_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The VIP filter from the client topic's bytes."""
    clients = decode_client_frames(spark, data_dir)
    out = run_folder(spark, "decoded-vip-clients")
    write_topic(vip.keep_vip(clients, distinct=False), out)
    return read_topic(spark, out, struct_of(vip.VIP_COLUMNS))


def decode_enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale enrichment from the sale topic's bytes; unknown stores go to the error folder."""
    stores = enrichment.store_side(read_table(spark, data_dir, "store_lookup"))
    sales = decode_sale_frames(spark, data_dir)
    out = run_folder(spark, "decoded-sale-enrichment")
    write_routes(enrichment.route_sales(sales, stores), out, "output")
    return read_route(spark, out, "output", enrichment.ENRICHED, struct_of(enrichment.ENRICHED_COLUMNS))


def _decoded_coupons_and_purchases(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    out, schema, registry = ingest(spark, data_dir, COUPON_TOPIC, PURCHASE_TOPIC, job="decode-coupons-purchases")
    coupon = schema_for(registry, subject=SUBJECT.format(COUPON_TOPIC)).record
    purchase = schema_for(registry, subject=SUBJECT.format(PURCHASE_TOPIC)).record
    return (decoded_rows(spark, out, schema, coupon, COUPON_TOPIC),
            decoded_rows(spark, out, schema, purchase, PURCHASE_TOPIC))


def decode_discounted_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coupon join from the coupon and purchase topics' bytes."""
    coupon_rows, purchase_rows = _decoded_coupons_and_purchases(spark, data_dir)
    out = run_folder(spark, "decoded-discounted-purchases")
    write_topic(coupons.discount_pairs(coupon_rows, purchase_rows, distinct=False), out)
    return read_topic(spark, out, struct_of(coupons.PURCHASE_COLUMNS))


def decode_artist_song_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs per artist from the song topic's bytes."""
    song_rows = decode_song_frames(spark, data_dir)
    out = run_folder(spark, "decoded-artist-counts")
    write_topic(count_by_key(song_rows, "artist"), out)
    return read_topic(spark, out, struct_of(["artist", "count"]))


# --- export as topic records -------------------------------------------------

def _export(spark: SparkSession, df: DataFrame, job: str, columns: list[str]) -> DataFrame:
    out = run_folder(spark, job)
    write_topic(df, out)
    return read_topic(spark, out, struct_of(columns, binary_key=True))


def encode_vip_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """VIP client records as topic records: UTF-8 key bytes, framed Avro Client values."""
    entry = schema_for(registry_of(spark, data_dir), subject=SUBJECT.format(CLIENT_TOPIC))
    rows = vip.keep_vip(read_feed(spark, data_dir, "client_feed")).withColumn("key", utf8_bytes("key"))
    encoded = encode_values(rows, entry, keep=["key", "partition", "offset"]).select(*RECORD_COLUMNS)
    return _export(spark, encoded, "vip-client-records", RECORD_COLUMNS)


def encode_enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched sales as topic records with framed Avro SaleAndStore values."""
    entry = schema_for(registry_of(spark, data_dir), subject=SUBJECT.format(ENRICHED_SALE_TOPIC))
    stores = enrichment.store_side(read_table(spark, data_dir, "store_lookup"))
    sales = distinct_records(read_feed(spark, data_dir, "sale_feed").select(*enrichment.SALE_COLUMNS))
    rows = enrichment.enriched_rows(enrichment.route_sales(sales, stores)).withColumn("key", utf8_bytes("key"))
    encoded = encode_values(rows, entry, keep=["key", "partition", "offset"]).select(*RECORD_COLUMNS)
    return _export(spark, encoded, "enriched-sale-records", RECORD_COLUMNS)


def encode_discounted_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discounted purchases as topic records keyed by product id, framed Avro Purchase values."""
    entry = schema_for(registry_of(spark, data_dir), record="Purchase")
    pairs = coupons.discount_pairs(read_feed(spark, data_dir, "coupon_feed"), read_feed(spark, data_dir, "purchase_feed"))
    encoded = encode_values(pairs.withColumn("key", utf8_bytes("productid")), entry, keep=["key"])
    return _export(spark, encoded.select("key", "value"), "discounted-purchase-records", ["key", "value"])


#: The input topic that each typed dump was taken from.
FEED_TOPICS = {
    "client_feed": CLIENT_TOPIC, "sale_feed": SALE_TOPIC, "coupon_feed": COUPON_TOPIC, "purchase_feed": PURCHASE_TOPIC,
    "song_feed": SONG_TOPIC,
}


def restore_topics(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The five input topics rebuilt from their typed dumps, one folder each, ready to load into an empty cluster.

    Tombstones keep a null value.  Records that lack a required field can't be
    encoded; their ids go to ``topic=quarantine``.
    """
    registry = registry_of(spark, data_dir)
    columns = ["topic", *RECORD_COLUMNS, "record_time"]
    restored = []
    for feed, topic in FEED_TOPICS.items():
        names = FEEDS[feed].fieldNames()
        broken = missing_field(names) & ~is_tombstone(names)
        records = distinct_records(read_feed(spark, data_dir, feed)).select(
            "*", F.when(broken, QUARANTINE).otherwise(topic).alias("topic"), (~missing_field(names)).alias("_whole"),
            F.lit(None).cast("binary").alias("_nothing")).withColumn("key", utf8_bytes("key"))
        restored.append(encode_values(
            records, schema_for(registry, subject=SUBJECT.format(topic)), keep=["topic", "key", "partition", "offset", "record_time"],
            when="_whole", otherwise="_nothing").select(*columns))
    out = out or run_folder(spark, "restored-topics")
    write_routes(reduce(DataFrame.union, restored), out, "topic")
    return read_topic(spark, out, struct_of(columns, binary_key=True)).where(F.col("topic") != QUARANTINE).select(
        "topic", "partition", "offset", "key", "value", "record_time")


def vip_clients_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The VIP filter as deployed: client records in as bytes, VIP records out as bytes."""
    clients = decode_client_frames(spark, data_dir)
    entry = schema_for(registry_of(spark, data_dir), subject=SUBJECT.format(CLIENT_TOPIC))
    rows = vip.keep_vip(clients, distinct=False).withColumn("key", utf8_bytes("key"))
    encoded = encode_values(rows, entry, keep=["key", "partition", "offset"]).select(*RECORD_COLUMNS)
    return _export(spark, encoded, "vip-client-topic", RECORD_COLUMNS)


def enrich_sales_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale enrichment as deployed: enriched records re-encoded as SaleAndStore,
    unknown-store records passed on with their original bytes, both in one pass."""
    registry = registry_of(spark, data_dir)
    entry = schema_for(registry, subject=SUBJECT.format(ENRICHED_SALE_TOPIC))
    stores = enrichment.store_side(read_table(spark, data_dir, "store_lookup"))
    out, schema, _ = ingest(spark, data_dir, SALE_TOPIC, keep_value=True, job="decode-sales-bytes")
    sale = schema_for(registry, subject=SUBJECT.format(SALE_TOPIC)).record
    sales = decoded_rows(spark, out, schema, sale, SALE_TOPIC).withColumnRenamed("value", "raw_value")
    routed = (
        sales.select(*enrichment.SALE_COLUMNS, "raw_value")
        .join(stores.withColumn("known", F.lit(True)), "storeid", "left")
        .withColumn("output", F.when(F.col("known"), F.lit(enrichment.ENRICHED)).otherwise(F.lit(enrichment.ERROR)))
        .withColumn("enrich", F.col("output") == enrichment.ENRICHED)
        .withColumn("key", utf8_bytes("key"))
    )
    encoded = encode_values(routed, entry, keep=["output", "key", "partition", "offset"],
                            when="enrich", otherwise="raw_value")
    target = run_folder(spark, "sale-enrichment-topics")
    write_routes(encoded.select("key", "value", "partition", "offset", "output"), target, "output")
    columns = struct_of(["key", "value", "partition", "offset", "output"], binary_key=True)
    return read_topic(spark, target, columns).select("output", *RECORD_COLUMNS)


def discounted_purchases_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coupon join as deployed: coupon and purchase records in as bytes,
    discounted purchases out as topic records keyed by product id."""
    entry = schema_for(registry_of(spark, data_dir), record="Purchase")
    coupon_rows, purchase_rows = _decoded_coupons_and_purchases(spark, data_dir)
    pairs = coupons.discount_pairs(coupon_rows, purchase_rows, distinct=False)
    encoded = encode_values(pairs.withColumn("key", utf8_bytes("productid")), entry, keep=["key"])
    return _export(spark, encoded.select("key", "value"), "discounted-purchase-topic", ["key", "value"])


def artist_counts_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The song count as deployed: song records in as bytes, one count record out per song."""
    song_rows = decode_song_frames(spark, data_dir)
    log = songs.artist_changelog(song_rows, distinct=False)
    encoded = log.select(utf8_bytes("artist").alias("key"), long_to_bytes("count").alias("value"),
                         "partition", "offset")
    return _export(spark, encoded, "artist-count-topic", RECORD_COLUMNS)


# --- validation of the typed dumps ------------------------------------------

def invalid_feed_records(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Records of the five typed dumps missing a required value field (or all of them),
    written to a quarantine folder."""
    parts = [invalid_records(read_feed(spark, data_dir, feed), value.fieldNames(), feed)
             for feed, value in FEEDS.items()]
    flagged = parts[0]
    for part in parts[1:]:
        flagged = flagged.unionByName(part)
    # One de-duplication over all five feeds: a single shuffle of the flagged rows.
    invalid = distinct_records(flagged, ("feed", "partition", "offset"))
    out = out or run_folder(spark, "invalid-feed-records")
    write_topic(invalid, out)
    return read_topic(spark, out, struct_of(["feed", "partition", "offset", "reason"]))


# What some ingest jobs return, in DuckDB SQL over the raw tables (used by tests).
_COUNT_FRAMES = """
SELECT DISTINCT topic, "partition", "offset", key, value, record_time
FROM raw_frames WHERE topic = 'artist-counts'
"""
_SIGNED_COUNT = """
CASE WHEN u >= 9223372036854775808 THEN CAST(u - 9223372036854775808 AS BIGINT) - 9223372036854775807 - 1
     ELSE CAST(u AS BIGINT) END
"""

DECODED_COUNT_FRAMES_SQL = f"""
SELECT artist, {_SIGNED_COUNT} AS count, "partition", "offset", record_time AT TIME ZONE 'UTC' AS record_time
FROM (SELECT decode(key) AS artist, CAST('0x' || hex(value) AS UBIGINT) AS u, "partition", "offset", record_time
      FROM ({_COUNT_FRAMES})
      WHERE value IS NOT NULL AND key IS NOT NULL AND try(decode(key)) IS NOT NULL AND octet_length(value) = 8)
"""

RESTORED_ARTIST_COUNTS_SQL = f"""
SELECT artist, arg_max(count, (record_time, "partition", "offset")) AS count
FROM ({DECODED_COUNT_FRAMES_SQL})
GROUP BY artist
"""

INVALID_FEED_RECORDS_SQL = """
WITH checks AS (
  SELECT DISTINCT 'client_feed' AS feed, "partition", "offset",
         (name IS NULL) AND (age IS NULL) AND (vip IS NULL) AS tomb,
         (name IS NULL) OR (age IS NULL) OR (vip IS NULL) AS bad FROM client_feed
  UNION ALL
  SELECT DISTINCT 'sale_feed', "partition", "offset",
         (amount IS NULL) AND (product IS NULL) AND (storeid IS NULL),
         (amount IS NULL) OR (product IS NULL) OR (storeid IS NULL) FROM sale_feed
  UNION ALL
  SELECT DISTINCT 'coupon_feed', "partition", "offset",
         ("timestamp" IS NULL) AND (productid IS NULL) AND (discount IS NULL),
         ("timestamp" IS NULL) OR (productid IS NULL) OR (discount IS NULL) FROM coupon_feed
  UNION ALL
  SELECT DISTINCT 'purchase_feed', "partition", "offset",
         ("timestamp" IS NULL) AND (productid IS NULL) AND (productdescription IS NULL) AND (amount IS NULL),
         ("timestamp" IS NULL) OR (productid IS NULL) OR (productdescription IS NULL) OR (amount IS NULL)
  FROM purchase_feed
  UNION ALL
  SELECT DISTINCT 'song_feed', "partition", "offset",
         (title IS NULL) AND (duration IS NULL) AND (artist IS NULL) AND (album IS NULL) AND (genre IS NULL),
         (title IS NULL) OR (duration IS NULL) OR (artist IS NULL) OR (album IS NULL) OR (genre IS NULL)
  FROM song_feed
)
SELECT feed, "partition", "offset", CASE WHEN tomb THEN 'tombstone' ELSE 'missing_field' END AS reason
FROM checks WHERE bad
"""


def quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable records per topic and reason, to watch producers that send malformed frames."""
    return bad_frames(spark, data_dir).groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("count"))
