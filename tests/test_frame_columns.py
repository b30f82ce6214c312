"""The column-wise frame decoder equals a row-by-row decoder built from the codec,
on the test tables' frames and on randomly damaged frames."""

from __future__ import annotations

import os
import random
import struct

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from eventide.functions.avro import BodyError, decode_body, encode_body, frame_header, parse_record_schema
from eventide.operators.frames import QUARANTINE, RegisteredSchema, _classifier, union_fields
from tests.conftest import data_root

COUNT_TOPIC = "artist-counts"


def registry_from(path: str) -> dict[int, RegisteredSchema]:
    out = {}
    for r in pq.read_table(path).to_pylist():
        record, fields = parse_record_schema(r["schema_text"])
        out[r["schema_id"]] = RegisteredSchema(r["schema_id"], r["subject"], r["version"], record, tuple(fields))
    return out


def classify_row(registry, topic, key, value):
    """Row-by-row yardstick: (reason, route, key text, decoded fields by name)."""
    framed = {s.subject[:-6] for s in registry.values() if s.subject.endswith("-value")}
    if topic != COUNT_TOPIC and topic not in framed:
        return "unknown_topic", QUARANTINE, None, {}
    if value is None:
        return "null_value", QUARANTINE, None, {}
    try:
        text = None if key is None else key.decode("utf-8")
        key_ok = True
    except UnicodeDecodeError:
        text, key_ok = None, False
    if topic == COUNT_TOPIC:
        if not key_ok or key is None:
            return "bad_key", QUARANTINE, None, {}
        if len(value) != 8:
            return "bad_body", QUARANTINE, None, {}
        return None, "Count", text, {"count": int.from_bytes(value, "big", signed=True)}
    if not key_ok:
        return "bad_key", QUARANTINE, None, {}
    if len(value) < 5 or value[0] != 0:
        return "bad_magic", QUARANTINE, None, {}
    entry = registry.get(int.from_bytes(value[1:5], "big", signed=True))
    if entry is None:
        return "unknown_schema", QUARANTINE, None, {}
    if entry.subject != topic + "-value":
        return "wrong_schema", QUARANTINE, None, {}
    try:
        decoded = decode_body(value, 5, list(entry.fields))
    except BodyError:
        return "bad_body", QUARANTINE, None, {}
    out = {}
    for (name, ftype), v in zip(entry.fields, decoded):
        if ftype == "float":
            v = struct.unpack("<f", v)[0]
        elif ftype == "double":
            v = struct.unpack("<d", v)[0]
        out[name] = v
    return None, entry.record, text, out


def run_columns(registry, topics, keys, values):
    fields = union_fields(registry) + [("count", "long")]
    batch = pa.RecordBatch.from_arrays(
        [pa.array(topics, pa.string()), pa.array(range(len(topics)), pa.int32()),
         pa.array(range(len(topics)), pa.int64()), pa.array([0] * len(topics), pa.timestamp("us", tz="UTC")),
         pa.array(keys, pa.binary()), pa.array(values, pa.binary())],
        names=["topic", "partition", "offset", "record_time", "key", "value"],
    )
    out = pa.Table.from_batches(list(_classifier(registry, COUNT_TOPIC, fields, [])(iter([batch]))))
    return out.to_pylist(), [name for name, _ in fields]


def same_float(a, b):
    if a is None or b is None:
        return a is b
    return np.float32(a).tobytes() == np.float32(b).tobytes() or (a != a and b != b)


def check(registry, topics, keys, values):
    rows, names = run_columns(registry, topics, keys, values)
    for i, row in enumerate(rows):
        reason, route, text, decoded = classify_row(registry, topics[i], keys[i], values[i])
        assert row["reason"] == reason, (i, topics[i], keys[i], values[i], row["reason"], reason)
        assert row["route"] == route
        assert row["key"] == text
        for name in names:
            want = decoded.get(name)
            if isinstance(want, float):
                assert same_float(row[name], want), (i, name)
            elif name in decoded:
                assert row[name] == want, (i, name, row[name], want)
            elif reason is None and route != "Count":
                assert row[name] is None


def test_columns_equal_rows_on_test_frames():
    for folder in ["sf0.01", "odd"]:
        base = os.path.join(data_root(), folder)
        registry = registry_from(os.path.join(base, "schema_registry.parquet"))
        frames = pq.read_table(os.path.join(base, "raw_frames.parquet")).to_pydict()
        check(registry, frames["topic"], frames["key"], frames["value"])


def test_columns_equal_rows_on_damaged_frames():
    # Random frames made up for the test, many of them corrupted on purpose.
    base = os.path.join(data_root(), "sf0.01")
    registry = registry_from(os.path.join(base, "schema_registry.parquet"))
    rnd = random.Random(11)
    entries = list(registry.values())
    topics, keys, values = [], [], []
    words = ["", "a", "Ñandú", "x" * 300, "é€\U0001f600"]
    for _ in range(4000):
        entry = rnd.choice(entries)
        topic = entry.subject[:-6] if rnd.random() < 0.85 else rnd.choice(["nowhere", COUNT_TOPIC, "sale-events"])
        row = []
        for _, ftype in entry.fields:
            if ftype == "string":
                row.append(rnd.choice(words))
            elif ftype == "int":
                row.append(rnd.choice([0, -1, 1, 2**31 - 1, -(2**31), rnd.randrange(-1000, 1000)]))
            elif ftype == "long":
                row.append(rnd.choice([0, -1, 2**63 - 1, -(2**63), rnd.randrange(-(10**13), 10**13)]))
            elif ftype == "float":
                row.append(struct.pack("<f", rnd.choice([0.0, -0.0, 1.5, -2.25, 1e30, float("nan")])))
            elif ftype == "boolean":
                row.append(rnd.random() < 0.5)
        value = frame_header(entry.schema_id) + encode_body(row, list(entry.fields))
        damage = rnd.random()
        if damage < 0.1:
            value = value[: rnd.randrange(0, len(value))]
        elif damage < 0.2:
            value = value + bytes([rnd.randrange(256)])
        elif damage < 0.35:
            b = bytearray(value)
            b[rnd.randrange(len(b))] = rnd.randrange(256)
            value = bytes(b)
        elif damage < 0.4:
            value = bytes(rnd.randrange(256) for _ in range(rnd.randrange(0, 12)))
        elif damage < 0.42:
            value = None
        if topic == COUNT_TOPIC and rnd.random() < 0.7:
            value = rnd.randrange(-(2**63), 2**63).to_bytes(8, "big", signed=True)
        key = rnd.choice([None, b"k", "é".encode(), b"\xff", b"\xed\xa0\x80", b"ok\xc3"])
        topics.append(topic)
        keys.append(key)
        values.append(value)
    check(registry, topics, keys, values)


def test_column_encoder_equals_row_encoder():
    from eventide.functions.avro_columns import encode_bodies

    rnd = random.Random(5)
    fields = [("t", "long"), ("i", "int"), ("s", "string"), ("f", "float"), ("b", "boolean"), ("d", "double")]
    rows = []
    for _ in range(3000):
        rows.append((
            rnd.choice([0, -1, 1, 63, 64, -65, 2**63 - 1, -(2**63), rnd.randrange(-(10**15), 10**15)]),
            rnd.choice([0, -1, 2**31 - 1, -(2**31), rnd.randrange(-5000, 5000)]),
            rnd.choice(["", "a", "Ñandú", "y" * 200, "€\U0001f600"]),
            rnd.choice([0.0, -0.0, 3.25, float("inf"), float("nan"), 1e-40]),
            rnd.random() < 0.5,
            rnd.choice([0.0, -1.5, 1e300]),
        ))
    chosen = np.array([rnd.random() < 0.8 for _ in rows])
    columns = [
        pa.array([r[0] for r in rows], pa.int64()),
        pa.array([r[1] for r in rows], pa.int32()),
        pa.array([r[2] for r in rows], pa.string()),
        pa.array(np.array([r[3] for r in rows], dtype=np.float32)),
        pa.array([r[4] for r in rows], pa.bool_()),
        pa.array([r[5] for r in rows], pa.float64()),
    ]
    got = encode_bodies(columns, fields, frame_header(7), chosen).to_pylist()
    for i, r in enumerate(rows):
        values = [r[0], r[1], r[2], np.float32(r[3]).tobytes(), r[4], struct.pack("<d", r[5])]
        want = frame_header(7) + encode_body(values, fields) if chosen[i] else b""
        assert got[i] == want, i


def test_column_encoder_refuses_nulls():
    from eventide.functions.avro_columns import encode_bodies

    try:
        encode_bodies([pa.array(["a", None])], [("name", "string")], b"", np.array([True, True]))
    except ValueError as err:
        assert "name" in str(err)
    else:
        raise AssertionError("a null required field must fail")
    # A null in a row that is not encoded is fine.
    out = encode_bodies([pa.array(["a", None])], [("name", "string")], b"", np.array([True, False]))
    assert out.to_pylist() == [b"\x02a", b""]


def test_codec_handles_empty_null_and_sliced_batches():
    from eventide.functions.avro_columns import encode_bodies

    base = os.path.join(data_root(), "sf0.01")
    registry = registry_from(os.path.join(base, "schema_registry.parquet"))
    rows, _ = run_columns(registry, [], [], [])
    assert rows == []
    rows, _ = run_columns(registry, ["client-events"] * 3, [None] * 3, [None] * 3)
    assert [r["reason"] for r in rows] == ["null_value"] * 3
    frames = pq.read_table(os.path.join(base, "raw_frames.parquet")).slice(7, 300)
    fields = union_fields(registry) + [("count", "long")]
    batch = frames.select(["topic", "partition", "offset", "record_time", "key", "value"]).to_batches()[0]
    out = pa.Table.from_batches(list(_classifier(registry, COUNT_TOPIC, fields, [])(iter([batch])))).to_pylist()
    d = frames.to_pydict()
    for i, row in enumerate(out):
        assert row["reason"] == classify_row(registry, d["topic"][i], d["key"][i], d["value"][i])[0]
    empty = encode_bodies([pa.array([], pa.string())], [("s", "string")], b"\x00", np.zeros(0, dtype=bool))
    assert len(empty) == 0
    sliced = pa.array(["x", "yy", "zzz"]).slice(1, 2)
    assert encode_bodies([sliced], [("s", "string")], b"", np.array([True, True])).to_pylist() == [b"\x04yy", b"\x06zzz"]


def test_frames_decode_with_their_own_schema_version():
    # Two versions of a client schema, made up for the test.
    v1 = ('{"type":"record","name":"Client","fields":[{"name":"name","type":"string"},'
          '{"name":"age","type":"int"},{"name":"vip","type":"boolean"}]}')
    v2 = ('{"type":"record","name":"Client","fields":[{"name":"name","type":"string"},'
          '{"name":"age","type":"int"},{"name":"vip","type":"boolean"},{"name":"email","type":"string"}]}')
    registry = {}
    for schema_id, version, text in [(1, 1, v1), (7, 2, v2)]:
        record, fields = parse_record_schema(text)
        registry[schema_id] = RegisteredSchema(schema_id, "client-events-value", version, record, tuple(fields))
    old = frame_header(1) + encode_body(["ann", 30, True], list(registry[1].fields))
    new = frame_header(7) + encode_body(["bob", 41, False, "b@example.invalid"], list(registry[7].fields))
    rows, _ = run_columns(registry, ["client-events"] * 3, [b"a", b"b", b"c"], [old, new, old[:-1]])
    assert [(r["route"], r["name"], r["email"]) for r in rows] == [
        ("Client", "ann", None), ("Client", "bob", "b@example.invalid"), ("quarantine", None, None)]
