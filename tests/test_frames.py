"""Frame decoding and encoding: the reasons for bad frames, and exact round trips."""

from __future__ import annotations

import datetime as dt
import os
import struct

from pyspark.sql import functions as F

from eventide.functions.avro import encode_body, frame_header
from eventide.operators import decode_frames, encode_values, load_registry, schema_for
from eventide.plans import ingest
from eventide.schemas import TABLE_SCHEMAS
from tests.conftest import data_root

WHEN = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

# Registry entries made up for the test, shaped like the shop's.
CLIENT_SCHEMA = ('{"type":"record","name":"Client","fields":[{"name":"name","type":"string"},'
                 '{"name":"age","type":"int"},{"name":"vip","type":"boolean"}]}')
SALE_SCHEMA = ('{"type":"record","name":"Sale","fields":[{"name":"amount","type":"float"},'
               '{"name":"product","type":"string"},{"name":"storeid","type":"int"}]}')


def _registry(spark):
    rows = [(1, "client-events-value", 1, CLIENT_SCHEMA), (2, "sale-events-value", 1, SALE_SCHEMA)]
    return load_registry(spark.createDataFrame(rows, TABLE_SCHEMAS["schema_registry"]))


def _client(name="fran", age=35, vip=False, schema_id=1):
    fields = [("name", "string"), ("age", "int"), ("vip", "boolean")]
    return frame_header(schema_id) + encode_body([name, age, vip], fields)


def test_a_schema_of_keys_is_wrong_for_values(spark):
    # The subject is as long as a value subject, but names the topic's keys; the frame is made up for the test.
    rows = [(1, "client-events-value", 1, CLIENT_SCHEMA), (3, "client-events-idkey", 1, CLIENT_SCHEMA)]
    registry = load_registry(spark.createDataFrame(rows, TABLE_SCHEMAS["schema_registry"]))
    frames = spark.createDataFrame(
        [("client-events", 0, i, None, _client(schema_id=i), WHEN) for i in (1, 3)], TABLE_SCHEMAS["raw_frames"]
    )
    assert {r.offset: r.reason for r in decode_frames(frames, registry).collect()} == {1: None, 3: "wrong_schema"}


def test_reasons_follow_the_order_of_checks(spark):
    # Frames below are made up for the test and damaged on purpose.
    sale = frame_header(2) + encode_body([struct.pack("<f", 1.5), "hat", 7],
                                         [("amount", "float"), ("product", "string"), ("storeid", "int")])
    cases = [
        ("nowhere", b"k", _client(), "unknown_topic"),
        ("client-events", b"k", None, "null_value"),
        ("client-events", b"\xff\xfe", _client(), "bad_key"),
        ("client-events", b"k", b"\x00\x00", "bad_magic"),
        ("client-events", b"k", b"\x01" + _client()[1:], "bad_magic"),
        ("client-events", b"k", frame_header(9) + b"\x00", "unknown_schema"),
        ("client-events", b"k", frame_header(2) + _client()[5:], "wrong_schema"),
        ("client-events", b"k", _client()[:-1], "bad_body"),
        ("client-events", b"k", _client() + b"\x00", "bad_body"),
        ("client-events", b"k", _client()[:-1] + b"\x02", "bad_body"),
        ("client-events", b"k", frame_header(1) + b"\x04\xff\xfe\x46\x00", "bad_body"),
        ("client-events", None, _client(), None),
        ("client-events", "ñ".encode(), _client(name="Ñandú"), None),
        ("sale-events", b"s", sale, None),
        ("artist-counts", None, (3).to_bytes(8, "big"), "bad_key"),
        ("artist-counts", b"x", (3).to_bytes(4, "big"), "bad_body"),
        ("artist-counts", b"x", None, "null_value"),
        ("artist-counts", b"x", (-2).to_bytes(8, "big", signed=True), None),
    ]
    rows = [(t, 0, i, k, v, WHEN) for i, (t, k, v, _) in enumerate(cases)]
    frames = spark.createDataFrame(rows, TABLE_SCHEMAS["raw_frames"])
    out = {r["offset"]: r for r in decode_frames(frames, _registry(spark)).collect()}
    for i, (_, _, _, reason) in enumerate(cases):
        assert out[i]["reason"] == reason, (i, cases[i], out[i])
        assert (out[i]["route"] == "quarantine") == (reason is not None)
    assert out[12]["name"] == "Ñandú" and out[12]["key"] == "ñ"
    assert out[13]["route"] == "Sale" and out[13]["amount"] == 1.5 and out[13]["storeid"] == 7
    assert out[17]["count"] == -2 and out[17]["route"] == "Count"
    counts = ingest.classify_count_frames(frames.where(F.col("topic") == "artist-counts"))
    jvm = {r["offset"]: r["reason"] for r in counts.collect()}
    assert jvm == {i: out[i]["reason"] for i in jvm}


def test_encode_refuses_null_fields(spark):
    registry = _registry(spark)
    df = spark.createDataFrame([("a", None, 3, True)], "key STRING, name STRING, age INT, vip BOOLEAN")
    try:
        encode_values(df, schema_for(registry, subject="client-events-value"), keep=["key"]).collect()
    except Exception as err:
        assert "required field" in str(err)
    else:
        raise AssertionError("a null required field must fail the job")


def test_well_formed_frames_round_trip_byte_for_byte(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    registry = ingest.registry_of(spark, data_dir)
    frames = ingest.frames_of(spark, data_dir)
    decoded = decode_frames(frames, registry, keep=["value"]).where(
        (F.col("route") != "quarantine") & (F.col("route") != "Count"))
    checked = 0
    for topic in ["client-events", "sale-events", "enriched-sale-events", "coupon-events",
                  "purchase-events", "song-events"]:
        entry = schema_for(registry, subject=f"{topic}-value")
        rows = decoded.where(F.col("topic") == topic).withColumnRenamed("value", "raw")
        again = encode_values(rows, entry, keep=["raw"])
        mismatched = again.where(F.col("raw") != F.col("value")).count()
        assert mismatched == 0, topic
        checked += again.count()
    assert checked > 0


def test_topic_folder_keeps_vip_bytes(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    out = ingest.vip_clients_topic(spark, data_dir)
    frames = ingest.frames_of(spark, data_dir, "client-events").select(
        "partition", "offset", F.col("key").alias("k0"), F.col("value").alias("v0"))
    joined = out.join(frames, ["partition", "offset"])
    assert joined.count() == out.count() > 0
    assert joined.where(F.col("v0") != F.col("value")).count() == 0
    assert joined.where(~F.col("k0").eqNullSafe(F.col("key"))).count() == 0


def test_routes_cover_every_record_once(spark):
    data_dir = os.path.join(data_root(), "odd")
    routes = ingest.route_frames_by_schema(spark, data_dir)
    distinct = ingest.frames_of(spark, data_dir).count()
    assert routes.count() == distinct == routes.select("topic", "partition", "offset").distinct().count()
    bad = ingest.bad_frames(spark, data_dir)
    assert bad.count() == routes.where(F.col("route") == "quarantine").count()


def test_enriched_topic_records_decode_to_the_enrichment(spark):
    data_dir = os.path.join(data_root(), "odd")
    registry = ingest.registry_of(spark, data_dir)
    out = ingest.enrich_sales_topic(spark, data_dir)
    enriched = out.where(F.col("output") == "enriched").select(
        F.lit("enriched-sale-events").alias("topic"), "partition", "offset", "key", "value",
        F.lit(None).cast("timestamp").alias("record_time"))
    decoded = decode_frames(enriched, registry).select(
        "key", "amount", "product", "storeaddress", "storecity", "partition", "offset", "route")
    assert decoded.where(F.col("route") != "SaleAndStore").count() == 0
    want = ingest.decode_enrich_sales(spark, data_dir)
    got = decoded.drop("route")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    errors = out.where(F.col("output") == "error").select("partition", "offset", "value")
    raw = ingest.frames_of(spark, data_dir, "sale-events").select("partition", "offset", F.col("value").alias("raw"))
    joined = errors.join(raw, ["partition", "offset"])
    assert joined.count() == errors.count()
    assert joined.where(F.col("raw") != F.col("value")).count() == 0
