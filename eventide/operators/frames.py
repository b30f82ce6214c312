"""Decoding and encoding registry-framed Avro topic records.

Spark's Avro functions are not always on the classpath, so the flat-record
codec runs here over Arrow batches with ``mapInArrow``, column by column
(``eventide.functions.avro_columns``): each task decodes its own slice of
the frames and returns typed columns; nothing passes through the driver
except the schema registry, whose size is checked first.

Every frame is classified by the first failing check, in this order:

``unknown_topic``  the topic is neither framed (no ``<topic>-value`` subject)
                   nor the count topic
``null_value``     the value is null (a tombstone)
``bad_key``        the key is not valid UTF-8 (count topic: or null)
``bad_magic``      shorter than the 5-byte header, or byte 0 is not 0x00
``unknown_schema`` the schema id is not in the registry
``wrong_schema``   the id is registered under another topic's subject
``bad_body``       the rest is not exactly one body of that schema
                   (count topic: the value is not 8 bytes)

A well-formed frame gets ``route`` = its record name (``Count`` for the count
topic) and null ``reason``; a failing frame gets ``route = 'quarantine'``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from eventide.functions.avro import HEADER_LEN, frame_header, parse_record_schema
from eventide.functions.avro_columns import Buffer, Columns, encode_bodies, invalid_utf8, slices
from eventide.schemas import COUNT_TOPIC

QUARANTINE = "quarantine"
_VALUE_PREFIX = "__value_"
_KEEP_PREFIX = "__keep_"
_WHEN = "__encode"
_OTHERWISE = "__fallback"
COUNT_ROUTE = "Count"
SUBJECT_SUFFIX = "-value"

# Spark type of each Avro primitive.
SPARK_TYPES: dict[str, DataType] = {
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "bytes": BinaryType(),
    "string": StringType(),
}
# A registry holds one row per schema version; refuse to load one beyond this.
MAX_REGISTRY_ENTRIES = 100_000


@dataclass(frozen=True)
class RegisteredSchema:
    schema_id: int
    subject: str
    version: int
    record: str | None
    fields: tuple[tuple[str, str], ...] | None  # None when the schema is not a flat record


def load_registry(registry: DataFrame, max_entries: int = MAX_REGISTRY_ENTRIES) -> dict[int, RegisteredSchema]:
    """Fetch the schema registry to the driver after checking that it is small."""
    rows = registry.select("schema_id", "subject", "version", "schema_text").limit(max_entries + 1).collect()
    if len(rows) > max_entries:
        raise ValueError(f"schema registry holds more than {max_entries} entries")
    out: dict[int, RegisteredSchema] = {}
    for r in rows:
        try:
            record, fields = parse_record_schema(r["schema_text"])
            parsed = tuple(fields)
        except (ValueError, KeyError, TypeError):
            record, parsed = None, None
        out[int(r["schema_id"])] = RegisteredSchema(int(r["schema_id"]), r["subject"], int(r["version"]), record, parsed)
    return out


def schema_for(registry: dict[int, RegisteredSchema], *, subject: str | None = None,
               record: str | None = None) -> RegisteredSchema:
    """The latest registered schema of a subject, or of a record name."""
    found = [
        s for s in registry.values()
        if s.fields is not None
        and (subject is None or s.subject == subject)
        and (record is None or s.record == record)
    ]
    if not found:
        raise KeyError(f"no schema registered for subject={subject!r} record={record!r}")
    return max(found, key=lambda s: (s.version, s.schema_id))


def union_fields(registry: dict[int, RegisteredSchema]) -> list[tuple[str, str]]:
    """All value fields of all registered records, first occurrence first; types must agree."""
    seen: dict[str, str] = {}
    for entry in sorted(registry.values(), key=lambda s: s.schema_id):
        for name, ftype in entry.fields or ():
            if ftype == "null":
                continue
            if name in seen and seen[name] != ftype:
                raise ValueError(f"field {name!r} has types {seen[name]!r} and {ftype!r}")
            seen.setdefault(name, ftype)
    return list(seen.items())


# Reasons, in the order the checks apply; code 0 means well-formed.
REASONS = ("unknown_topic", "null_value", "bad_key", "bad_magic", "unknown_schema", "wrong_schema", "bad_body")
_UNKNOWN_TOPIC, _NULL_VALUE, _BAD_KEY, _BAD_MAGIC, _UNKNOWN_SCHEMA, _WRONG_SCHEMA, _BAD_BODY = range(1, 8)


def _classifier(registry: dict[int, RegisteredSchema], count_topic: str, out_fields: list[tuple[str, str]],
                keep: list[str]):
    subjects = {s.subject for s in registry.values()}
    framed = sorted(s[: -len(SUBJECT_SUFFIX)] for s in subjects if s.endswith(SUBJECT_SUFFIX))
    framed_set = pa.array(framed, type=pa.string())
    value_fields = [(name, ftype) for name, ftype in out_fields if name != "count" or ftype != "long"]
    want_count = ("count", "long") in out_fields
    reason_names = np.array([None, *REASONS], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            topic = batch.column("topic")
            is_count = pc.fill_null(pc.equal(topic, count_topic), False).to_numpy(zero_copy_only=False)
            is_framed = pc.fill_null(pc.is_in(topic, value_set=framed_set), False).to_numpy(zero_copy_only=False)
            values = Buffer(batch.column("value"))
            keys = Buffer(batch.column("key"))
            key_len = keys.end - keys.start
            key_bad = invalid_utf8(keys.padded, keys.start, key_len, ~keys.null)
            size = values.end - values.start
            code = np.zeros(n, dtype=np.int8)

            def mark(cond: np.ndarray, reason: int) -> None:
                code[(code == 0) & cond] = reason

            mark(~(is_count | is_framed), _UNKNOWN_TOPIC)
            mark(values.null, _NULL_VALUE)
            mark(is_count & (keys.null | key_bad), _BAD_KEY)
            mark(is_framed & key_bad, _BAD_KEY)
            mark(is_count & (size != 8), _BAD_BODY)
            mark(is_framed & ((size < HEADER_LEN) | (values.byte(values.start) != 0)), _BAD_MAGIC)

            routes = np.full(n, QUARANTINE, dtype=object)
            columns = Columns(values, value_fields)
            ids = np.ascontiguousarray(values.gather(values.start + 1, 4)).view(">i4").ravel().astype(np.int64)
            pending = is_framed & (code == 0)
            for schema_id in np.unique(ids[pending]):
                rows = pending & (ids == schema_id)
                entry = registry.get(int(schema_id))
                if entry is None:
                    mark(rows, _UNKNOWN_SCHEMA)
                    continue
                own = pc.fill_null(pc.equal(topic, entry.subject.removesuffix(SUBJECT_SUFFIX)), False)
                of_values = entry.subject.endswith(SUBJECT_SUFFIX)
                mark(rows & ~(own.to_numpy(zero_copy_only=False) & of_values), _WRONG_SCHEMA)
                rows &= code == 0
                if entry.fields is None:
                    mark(rows, _BAD_BODY)
                    continue
                idx = np.flatnonzero(rows)
                ok = columns.decode(idx, values.start[idx] + HEADER_LEN, entry.fields)
                code[idx[~ok]] = _BAD_BODY
                routes[idx[ok]] = entry.record
            good = code == 0
            routes[good & is_count] = COUNT_ROUTE
            arrays = [
                batch.column("topic"),
                batch.column("partition"),
                batch.column("offset"),
                batch.column("record_time"),
                slices(keys.padded, keys.start, key_len, good & ~keys.null, pa.string()),
                pa.array(routes, type=pa.string()),
                pa.array(reason_names[code], type=pa.string()),
            ]
            framed_arrays = iter(columns.arrays(good & is_framed))
            for name, ftype in out_fields:
                if want_count and name == "count" and ftype == "long":
                    counted = good & is_count
                    raw = np.ascontiguousarray(values.gather(np.where(counted, values.start, 0), 8))
                    arrays.append(pa.array(raw.view(">i8").ravel().astype(np.int64), mask=~counted))
                else:
                    arrays.append(next(framed_arrays))
            arrays += [batch.column(f"{_KEEP_PREFIX}{c}") for c in keep]
            names = ["topic", "partition", "offset", "record_time", "key", "route", "reason"]
            yield pa.RecordBatch.from_arrays(arrays, names=names + [name for name, _ in out_fields] + keep)

    return run


def decode_frames(
    frames: DataFrame,
    registry: dict[int, RegisteredSchema],
    fields: Sequence[tuple[str, str]] | None = None,
    count_topic: str = COUNT_TOPIC,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Classify and decode raw topic records (``topic, partition, offset, key, value, record_time``).

    Returns ``topic, partition, offset, record_time, key`` (UTF-8 text),
    ``route``, ``reason`` and one typed column per entry of ``fields``
    (default: every registered field, plus ``count`` for the count topic).
    A field is filled when the frame's record has it; otherwise it is null.
    ``keep`` names input columns (such as the raw ``value``) to carry along.
    Runs on the executors, partition by partition.
    """
    out_fields = list(fields) if fields is not None else union_fields(registry) + [("count", "long")]
    schema = StructType(
        [
            StructField("topic", StringType()),
            StructField("partition", IntegerType()),
            StructField("offset", LongType()),
            StructField("record_time", TimestampType()),
            StructField("key", StringType()),
            StructField("route", StringType()),
            StructField("reason", StringType()),
        ]
        + [StructField(name, SPARK_TYPES[ftype]) for name, ftype in out_fields]
        + [StructField(c, frames.schema[c].dataType) for c in keep]
    )
    source = frames.select(
        "topic", "partition", "offset", "key", "value", "record_time",
        *[F.col(c).alias(f"{_KEEP_PREFIX}{c}") for c in keep],
    )
    return source.mapInArrow(_classifier(registry, count_topic, out_fields, list(keep)), schema)


def _encoder(fields: list[tuple[str, str]], header: bytes, keep: list[str], conditional: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if conditional:
                chosen = pc.fill_null(batch.column(_WHEN), False).to_numpy(zero_copy_only=False)
            else:
                chosen = np.ones(n, dtype=bool)
            encoded = encode_bodies([batch.column(name) for name, _ in fields], fields, header, chosen)
            if conditional:
                encoded = pc.if_else(pa.array(chosen), encoded, batch.column(_OTHERWISE))
            arrays = [batch.column(c) for c in keep] + [encoded]
            yield pa.RecordBatch.from_arrays(arrays, names=keep + ["value"])

    return run


def encode_values(df: DataFrame, schema: RegisteredSchema, keep: Sequence[str] = (),
                  when: str | None = None, otherwise: str | None = None) -> DataFrame:
    """Frame each row's value fields as ``0x00 | schema id | Avro body``.

    Returns the ``keep`` columns and a binary ``value``.  A null value field
    fails the job: every field of these records is required.  With ``when``
    (a boolean column), rows where it is not true are not encoded and take
    their ``value`` from the binary column ``otherwise`` instead, so that two
    outputs of one job can share one pass.
    """
    if schema.fields is None:
        raise ValueError(f"schema {schema.schema_id} is not a flat record")
    fields = [f for f in schema.fields if f[1] != "null"]
    keep = list(keep)
    out_schema = StructType(
        [df.schema[c] for c in keep] + [StructField("value", BinaryType())]
    )
    extra = []
    encode = F.lit(True)
    if when is not None:
        encode = F.coalesce(F.col(when), F.lit(False))
        extra = [encode.alias(_WHEN), F.col(otherwise).cast("binary").alias(_OTHERWISE)]

    def required(name: str, ftype: str):
        # Fails the job in the JVM, with the field's name, before any bytes are written.
        value = F.col(name).cast(SPARK_TYPES[ftype])
        missing = F.raise_error(F.lit(f"required field {name!r} is null"))
        return F.when(encode & value.isNull(), missing).otherwise(value).alias(f"{_VALUE_PREFIX}{name}")

    source = df.select(*keep, *[required(name, ftype) for name, ftype in fields], *extra)
    fields_in = [(f"{_VALUE_PREFIX}{name}", ftype) for name, ftype in fields]
    encoder = _encoder(fields_in, frame_header(schema.schema_id), keep, when is not None)
    return source.mapInArrow(encoder, out_schema)
