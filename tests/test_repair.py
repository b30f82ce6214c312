"""Mending frame headers: intact bodies come back, everything else stays in quarantine."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventide.functions.avro import encode_body, frame_header
from eventide.operators import decode_frames
from eventide.operators.frames import RegisteredSchema
from eventide.plans import ingest
from eventide.schemas import TABLE_SCHEMAS, struct_of
from eventide.sources import read_topic
from tests.conftest import data_root
from tests.test_fixtures import ts

OLD, NEW = (("name", "string"),), (("name", "string"), ("age", "int"))
REGISTRY = {
    3: RegisteredSchema(3, "people-value", 1, "Person", OLD),
    8: RegisteredSchema(8, "people-value", 2, "Person", NEW),
    9: RegisteredSchema(9, "pets-value", 1, "Pet", OLD),
}


def test_only_headers_are_mended(spark):
    # Values damaged on purpose for this test.
    whole, old = encode_body(["Åsa", 41], NEW), encode_body(["Åsa"], OLD)
    values = {
        "wrong first byte": b"\x07" + frame_header(8)[1:] + whole,
        "schema unknown": frame_header(77) + whole,
        "schema of another topic": frame_header(9) + whole,
        "body of an older schema": frame_header(77) + old,
        "surplus byte": frame_header(77) + whole + b"\x00",
        "right header, cut body": frame_header(8) + whole[:-1],
        "header only": frame_header(77),
        "too short": b"\x07\x00",
        "no value": None,
        "right": frame_header(8) + whole,
    }
    rows = [("people", 0, i, None if i % 2 else b"k", v, ts(i)) for i, v in enumerate(values.values())]
    rows += [("people", 0, 50, b"\xff", frame_header(77) + whole, ts(1)), ("unlisted", 0, 1, b"k", frame_header(77) + whole, ts(1))]
    frames = spark.createDataFrame(rows, TABLE_SCHEMAS["raw_frames"])
    got = {(r.topic, r.offset): r for r in ingest.repair_headers(frames, REGISTRY).collect()}
    assert len(got) == len(rows) - 1 and ("people", 9) not in got
    names = list(values)
    assert {names[o]: r.reason for (t, o), r in got.items() if r.output == ingest.REPAIRED} == {
        "wrong first byte": "bad_magic", "schema unknown": "unknown_schema", "schema of another topic": "wrong_schema"}
    stored = {(r[0], r[2]): r for r in rows}
    for place, r in got.items():
        assert r.key == stored[place][3]
        assert r.value == (frame_header(8) + whole if r.output == ingest.REPAIRED else stored[place][4])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repaired_records_decode_and_the_rest_stays(spark, scratch, folder):
    data_dir = os.path.join(data_root(), folder)
    repaired = ingest.recover_quarantined_frames(spark, data_dir, f"{scratch}/out")
    again = decode_frames(repaired, ingest.registry_of(spark, data_dir)).where(F.col("route") == "quarantine")
    assert repaired.count() > 0 and again.count() == 0
    columns = ["topic", "partition", "offset", "reason"]
    kept = read_topic(spark, f"{scratch}/out", struct_of(columns)).select(*columns)
    bad = ingest.bad_frames(spark, data_dir)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, bad.collect()))
