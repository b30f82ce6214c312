"""Record schemas of the shop's topics.

A topic dump holds one row per delivered record: the record key, the value's
fields flattened to columns, then the envelope ``partition``, ``offset`` and
``record_time`` (broker append time).  Value fields follow the Avro record
schemas the producers register; all of them are required by those schemas,
so a null value field marks a tombstone or a broken record.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Value fields of each record type, in schema order.
CLIENT = StructType(
    [
        StructField("name", StringType()),
        StructField("age", IntegerType()),
        StructField("vip", BooleanType()),
    ]
)
SALE = StructType(
    [
        StructField("amount", FloatType()),
        StructField("product", StringType()),
        StructField("storeid", IntegerType()),
    ]
)
SALE_AND_STORE = StructType(
    [
        StructField("amount", FloatType()),
        StructField("product", StringType()),
        StructField("storeaddress", StringType()),
        StructField("storecity", StringType()),
    ]
)
COUPON = StructType(
    [
        StructField("timestamp", LongType()),
        StructField("productid", StringType()),
        StructField("discount", FloatType()),
    ]
)
PURCHASE = StructType(
    [
        StructField("timestamp", LongType()),
        StructField("productid", StringType()),
        StructField("productdescription", StringType()),
        StructField("amount", FloatType()),
    ]
)
SONG = StructType(
    [
        StructField("title", StringType()),
        StructField("duration", IntegerType()),
        StructField("artist", StringType()),
        StructField("album", StringType()),
        StructField("genre", StringType()),
    ]
)

STORE_LOOKUP = StructType(
    [
        StructField("storeid", IntegerType()),
        StructField("storeaddress", StringType()),
        StructField("storecity", StringType()),
    ]
)

ENVELOPE = [
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("record_time", TimestampType()),
]

RAW_FRAMES = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("record_time", TimestampType()),
    ]
)

SCHEMA_REGISTRY = StructType(
    [
        StructField("schema_id", IntegerType()),
        StructField("subject", StringType()),
        StructField("version", IntegerType()),
        StructField("schema_text", StringType()),
    ]
)


def feed_schema(value: StructType) -> StructType:
    """Schema of a typed topic dump: key, the value's fields, then the envelope."""
    return StructType([StructField("key", StringType()), *value.fields, *ENVELOPE])


# The typed topic dumps and the record type each carries.
FEEDS: dict[str, StructType] = {
    "client_feed": CLIENT,
    "sale_feed": SALE,
    "coupon_feed": COUPON,
    "purchase_feed": PURCHASE,
    "song_feed": SONG,
}

TABLE_SCHEMAS: dict[str, StructType] = {
    **{name: feed_schema(value) for name, value in FEEDS.items()},
    "store_lookup": STORE_LOOKUP,
    "raw_frames": RAW_FRAMES,
    "schema_registry": SCHEMA_REGISTRY,
}

# Topic carrying the artist count changelog: UTF-8 artist keys, 8-byte counts.
COUNT_TOPIC = "artist-counts"


def _column_types() -> dict[str, StructField]:
    catalogue: dict[str, StructField] = {"key": StructField("key", StringType())}
    for value in (CLIENT, SALE, SALE_AND_STORE, COUPON, PURCHASE, SONG, STORE_LOOKUP):
        for field in value.fields:
            catalogue.setdefault(field.name, field)
    for field in ENVELOPE:
        catalogue[field.name] = field
    catalogue["count"] = StructField("count", LongType())
    catalogue["previous_vip"] = StructField("previous_vip", BooleanType())
    catalogue["copies"] = StructField("copies", LongType())
    for name in ("topic", "route", "reason", "feed", "output", "storecity", "genre"):
        catalogue.setdefault(name, StructField(name, StringType()))
    catalogue["value"] = StructField("value", BinaryType())
    return catalogue


COLUMNS: dict[str, StructField] = _column_types()


def struct_of(names: list[str], binary_key: bool = False) -> StructType:
    """Schema of an output with the named columns (types as in the record schemas)."""
    fields = []
    for name in names:
        if name == "key" and binary_key:
            fields.append(StructField("key", BinaryType()))
        else:
            fields.append(COLUMNS[name])
    return StructType(fields)
