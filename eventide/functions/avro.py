"""The Avro binary encoding of flat records, and the registry frame around it.

Producers frame each value as byte ``0x00``, a 4-byte big-endian schema id
from the schema registry, then the Avro binary body of the record.  The
records of this project are flat: every field is one of Avro's primitive
types.  This module reads and writes one such body; the operators in
``eventide.operators.frames`` run it over Arrow batches on the executors.

Binary encoding of the primitives:

* ``int`` / ``long``: zig-zag varint (at most 5 / 10 bytes)
* ``float`` / ``double``: 4 / 8 bytes, little-endian IEEE 754
* ``boolean``: one byte, 0 or 1
* ``string`` / ``bytes``: a ``long`` byte length, then the bytes (UTF-8 for strings)
* ``null``: nothing
"""

from __future__ import annotations

import json
import struct

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")

MAGIC = 0
HEADER_LEN = 5

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


class BodyError(ValueError):
    """A value that is not exactly one body of its schema."""


def parse_record_schema(schema_text: str) -> tuple[str, list[tuple[str, str]]]:
    """Record name and ``(field, primitive type)`` list of a flat Avro record schema."""
    schema = json.loads(schema_text)
    if not isinstance(schema, dict) or schema.get("type") != "record":
        raise ValueError("not an Avro record schema")
    fields = []
    for field in schema["fields"]:
        ftype = field["type"]
        if isinstance(ftype, dict):
            ftype = ftype.get("type")
        if ftype not in PRIMITIVES:
            raise ValueError(f"field {field['name']!r}: only primitive fields are supported, got {ftype!r}")
        fields.append((field["name"], ftype))
    return schema["name"], fields


def _varint(buf: bytes, pos: int, max_bytes: int) -> tuple[int, int]:
    """Read a zig-zag varint at ``pos``; returns (value, next position)."""
    raw = 0
    shift = 0
    end = len(buf)
    for _ in range(max_bytes):
        if pos >= end:
            raise BodyError("truncated varint")
        byte = buf[pos]
        pos += 1
        raw |= (byte & 0x7F) << shift
        if not byte & 0x80:
            return (raw >> 1) ^ -(raw & 1), pos
        shift += 7
    raise BodyError("varint too long")


def decode_body(buf: bytes, pos: int, fields: list[tuple[str, str]]) -> list:
    """Decode one record body from ``buf[pos:]``, which it must fill exactly.

    ``float`` and ``double`` values come back as their raw little-endian bytes
    so that callers can build bit-exact columns from them.
    """
    values = []
    end = len(buf)
    for _, ftype in fields:
        if ftype == "string" or ftype == "bytes":
            n, pos = _varint(buf, pos, 10)
            if n < 0 or pos + n > end:
                raise BodyError("bad length")
            raw = buf[pos : pos + n]
            pos += n
            if ftype == "string":
                try:
                    values.append(raw.decode("utf-8"))
                except UnicodeDecodeError as err:
                    raise BodyError("invalid UTF-8") from err
            else:
                values.append(bytes(raw))
        elif ftype == "int":
            v, pos = _varint(buf, pos, 5)
            if not INT_MIN <= v <= INT_MAX:
                raise BodyError("int out of range")
            values.append(v)
        elif ftype == "long":
            v, pos = _varint(buf, pos, 10)
            if not LONG_MIN <= v <= LONG_MAX:
                raise BodyError("long out of range")
            values.append(v)
        elif ftype == "float" or ftype == "double":
            width = 4 if ftype == "float" else 8
            if pos + width > end:
                raise BodyError("truncated number")
            values.append(bytes(buf[pos : pos + width]))
            pos += width
        elif ftype == "boolean":
            if pos >= end or buf[pos] > 1:
                raise BodyError("bad boolean")
            values.append(buf[pos] == 1)
            pos += 1
        else:  # null
            values.append(None)
    if pos != end:
        raise BodyError("trailing bytes")
    return values


def _zigzag_varint(n: int) -> bytes:
    z = 2 * n if n >= 0 else -2 * n - 1
    out = bytearray()
    while z > 0x7F:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)
    return bytes(out)


def encode_body(values: list, fields: list[tuple[str, str]]) -> bytes:
    """Encode one record body.  ``float``/``double`` values are given as raw little-endian bytes.

    Every field is required: a null raises ``ValueError``.
    """
    out = bytearray()
    for value, (name, ftype) in zip(values, fields):
        if ftype == "null":
            continue
        if value is None:
            raise ValueError(f"required field {name!r} is null")
        if ftype == "string":
            data = value.encode("utf-8")
            out += _zigzag_varint(len(data))
            out += data
        elif ftype == "bytes":
            out += _zigzag_varint(len(value))
            out += value
        elif ftype == "int" or ftype == "long":
            out += _zigzag_varint(int(value))
        elif ftype == "float" or ftype == "double":
            out += value
        elif ftype == "boolean":
            out.append(1 if value else 0)
    return bytes(out)


def frame_header(schema_id: int) -> bytes:
    """The registry frame header: magic byte and big-endian schema id."""
    return struct.pack(">bI", MAGIC, schema_id)
