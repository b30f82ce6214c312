"""Column-wise decoding of registry-framed flat Avro records over Arrow batches.

The values of a batch share one byte buffer.  Instead of walking each value
in Python, every field is read for all rows of a schema at once with numpy:
a varint is at most 10 bytes, so it takes at most 10 vectorised steps over
the batch, and a string is a (start, length) pair into the shared buffer,
gathered once at the end.  Rows that run out of bytes, overflow, carry a
bad boolean, leave bytes over, or hold invalid UTF-8 are marked bad.  The
result equals ``eventide.functions.avro.decode_body`` applied row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

_U64 = np.uint64


class Buffer:
    """The bytes of a binary Arrow array: one buffer, per-row start and end, null mask."""

    def __init__(self, arr: pa.Array):
        arr = arr.cast(pa.large_binary()) if arr.type != pa.large_binary() else arr
        n = len(arr)
        validity, offsets, data = arr.buffers()
        offs = np.frombuffer(offsets, dtype=np.int64, count=n + 1 + arr.offset)[arr.offset:]
        self.data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
        self.start = offs[:-1].copy()
        self.end = offs[1:].copy()
        self.null = arr.is_null().to_numpy(zero_copy_only=False)
        # Pad so that gathers at any in-bounds position plus a few bytes never fail.
        self.padded = np.concatenate([self.data, np.zeros(16, dtype=np.uint8)])

    def __len__(self) -> int:
        return len(self.start)

    def byte(self, pos: np.ndarray) -> np.ndarray:
        return self.padded[np.clip(pos, 0, len(self.padded) - 1)]

    def gather(self, pos: np.ndarray, width: int) -> np.ndarray:
        """``width`` bytes at each position, as an (n, width) array."""
        idx = np.clip(pos[:, None] + np.arange(width), 0, len(self.padded) - 1)
        return self.padded[idx]


def _varint(buf: Buffer, pos: np.ndarray, end: np.ndarray, ok: np.ndarray, max_bytes: int,
            max_raw_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Zig-zag varints at ``pos``; returns (value, bytes used) and clears ``ok`` where invalid."""
    n = len(pos)
    raw = np.zeros(n, dtype=_U64)
    used = np.zeros(n, dtype=np.int64)
    done = ~ok
    for i in range(max_bytes):
        active = ~done
        if not active.any():
            break
        p = pos + i
        inside = p < end
        ok &= ~(active & ~inside)
        done |= active & ~inside
        active &= inside
        b = buf.byte(p).astype(_U64)
        payload = b & _U64(0x7F)
        if 7 * i + 7 > max_raw_bits:
            # The last byte may only carry the bits left of the raw width.
            ok &= ~(active & (payload >> _U64(max_raw_bits - 7 * i) != 0))
        raw = np.where(active, raw | (payload << _U64(7 * i)), raw)
        last = active & (b < 0x80)
        used = np.where(last, i + 1, used)
        done |= last
    ok &= done & (used > 0)
    value = (raw >> _U64(1)).astype(np.int64) ^ -((raw & _U64(1)).astype(np.int64))
    return value, used


class Columns:
    """Decoded fields of a batch, filled schema by schema, built into Arrow arrays at the end."""

    def __init__(self, buf: Buffer, fields: Sequence[tuple[str, str]]):
        n = len(buf)
        self.buf = buf
        self.fields = list(fields)
        self.types = dict(self.fields)
        self.set = {name: np.zeros(n, dtype=bool) for name, _ in self.fields}
        self.num = {name: np.zeros(n, dtype=np.int64) for name, t in self.fields if t in ("int", "long", "boolean")}
        self.at = {name: np.zeros(n, dtype=np.int64) for name, t in self.fields
                   if t in ("float", "double", "string", "bytes")}
        self.size = {name: np.zeros(n, dtype=np.int64) for name, t in self.fields if t in ("string", "bytes")}

    def decode(self, rows: np.ndarray, body_start: np.ndarray, schema: Sequence[tuple[str, str]]) -> np.ndarray:
        """Decode one schema's bodies for ``rows``; returns the rows' ok flags."""
        buf = self.buf
        pos = body_start.copy()
        end = buf.end[rows]
        ok = np.ones(len(rows), dtype=bool)
        found: list[tuple[str, str, np.ndarray, np.ndarray]] = []
        for name, ftype in schema:
            if ftype == "null":
                continue
            if ftype in ("int", "long"):
                v, used = _varint(buf, pos, end, ok, 5 if ftype == "int" else 10, 32 if ftype == "int" else 64)
                pos = pos + used
                found.append((name, ftype, v, used))
            elif ftype in ("float", "double"):
                width = 4 if ftype == "float" else 8
                ok &= pos + width <= end
                found.append((name, ftype, pos.copy(), np.full(len(rows), width)))
                pos = pos + width
            elif ftype == "boolean":
                inside = pos < end
                b = buf.byte(pos)
                ok &= inside & (b <= 1)
                found.append((name, ftype, b.astype(np.int64), np.ones(len(rows), dtype=np.int64)))
                pos = pos + 1
            else:  # string or bytes
                length, used = _varint(buf, pos, end, ok, 10, 64)
                start = pos + used
                ok &= (length >= 0) & (length <= end - start)
                length = np.where(ok, length, 0)
                found.append((name, ftype, start, length))
                pos = start + length
        ok &= pos == end
        for name, ftype, a, b in found:
            if name not in self.types or self.types[name] != ftype:
                continue
            target = rows[ok]
            if ftype in ("int", "long", "boolean"):
                self.num[name][target] = a[ok]
            else:
                self.at[name][target] = a[ok]
                if ftype in ("string", "bytes"):
                    self.size[name][target] = b[ok]
        # Strings must be valid UTF-8; rows that are not are bad as a whole.
        for name, ftype, start, length in found:
            if ftype != "string":
                continue
            bad = invalid_utf8(self.buf.padded, start, np.where(ok, length, 0), ok)
            ok &= ~bad
        for name, _ in schema:
            if name in self.set:
                self.set[name][rows] = ok
        return ok

    def arrays(self, keep: np.ndarray) -> list[pa.Array]:
        """One Arrow array per field; rows outside ``keep`` or not decoded are null."""
        out = []
        for name, ftype in self.fields:
            valid = self.set[name] & keep
            mask = ~valid
            if ftype in ("int", "long"):
                dtype = np.int32 if ftype == "int" else np.int64
                out.append(pa.array(self.num[name].astype(dtype), mask=mask))
            elif ftype == "boolean":
                out.append(pa.array(self.num[name] == 1, mask=mask))
            elif ftype in ("float", "double"):
                width = 4 if ftype == "float" else 8
                raw = self.buf.gather(np.where(valid, self.at[name], 0), width)
                values = np.ascontiguousarray(raw).view("<f4" if width == 4 else "<f8").ravel()
                out.append(pa.array(values, mask=mask))
            else:
                out.append(slices(self.buf.padded, self.at[name], np.where(valid, self.size[name], 0), valid,
                                  pa.string() if ftype == "string" else pa.binary()))
        return out


def slices(data: np.ndarray, start: np.ndarray, length: np.ndarray, valid: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A string or binary array of ``data[start:start+length]`` per row (null where not valid)."""
    length = np.where(valid, length, 0)
    offsets = np.zeros(len(start) + 1, dtype=np.int64)
    np.cumsum(length, out=offsets[1:])
    total = int(offsets[-1])
    idx = np.repeat(start - offsets[:-1], length) + np.arange(total, dtype=np.int64)
    body = data[idx] if total else np.zeros(0, dtype=np.uint8)
    validity = pa.array(valid).buffers()[1] if not valid.all() else None
    large = pa.large_string() if kind == pa.string() else pa.large_binary()
    arr = pa.Array.from_buffers(large, len(start), [validity, pa.py_buffer(offsets), pa.py_buffer(body)],
                                null_count=int((~valid).sum()))
    return arr.cast(kind)


def invalid_utf8(data: np.ndarray, start: np.ndarray, length: np.ndarray, check: np.ndarray) -> np.ndarray:
    """Rows whose bytes ``data[start:start+length]`` are not valid UTF-8 (only where ``check``).

    Arrow validates a whole array at once; when it fails, the array is split
    in halves and only invalid halves are searched further, so a few bad
    values cost a few extra validations rather than a per-row Python loop.
    """
    arr = slices(data, start, length, check, pa.binary())
    bad = np.zeros(len(start), dtype=bool)
    pending = [(0, len(arr))]
    while pending:
        lo, hi = pending.pop()
        try:
            arr.slice(lo, hi - lo).cast(pa.string())
        except pa.ArrowInvalid:
            if hi - lo == 1:
                bad[lo] = True
            else:
                mid = (lo + hi) // 2
                pending += [(lo, mid), (mid, hi)]
    return bad


def _varint_lengths(z: np.ndarray) -> np.ndarray:
    used = np.ones(len(z), dtype=np.int64)
    for k in range(1, 10):
        used += (z >> _U64(7 * k)) != 0
    return used


def _zigzag(v: np.ndarray) -> np.ndarray:
    v = v.astype(np.int64)
    return ((v << 1) ^ (v >> 63)).view(_U64)


def _write_varints(out: np.ndarray, cursor: np.ndarray, z: np.ndarray, used: np.ndarray, rows: np.ndarray) -> None:
    for k in range(10):
        at = rows & (used > k)
        if not at.any():
            break
        byte = (z >> _U64(7 * k)) & _U64(0x7F)
        byte |= np.where(used - 1 > k, _U64(0x80), _U64(0))
        out[cursor[at] + k] = byte[at].astype(np.uint8)


def _string_parts(arr: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    arr = arr.cast(pa.large_binary())
    n = len(arr)
    _, offsets, data = arr.buffers()
    offs = np.frombuffer(offsets, dtype=np.int64, count=n + 1 + arr.offset)[arr.offset:]
    body = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return body, offs[:-1], offs[1:] - offs[:-1]


def encode_bodies(columns: Sequence[pa.Array], fields: Sequence[tuple[str, str]], header: bytes,
                  rows: np.ndarray) -> pa.Array:
    """Frame and encode one record per row where ``rows`` is true; other rows get empty bytes.

    ``columns`` hold the value fields in schema order (floats as float32 or
    float64 arrays).  A null in a row to encode raises ``ValueError``: every
    field is required.
    """
    n = len(rows)
    sizes = np.where(rows, len(header), 0).astype(np.int64)
    plans = []
    for col, (name, ftype) in zip(columns, fields):
        if ftype == "null":
            continue
        nulls = col.is_null().to_numpy(zero_copy_only=False)
        if (nulls & rows).any():
            raise ValueError(f"required field {name.removeprefix('__value_')!r} is null")
        if ftype in ("int", "long"):
            z = _zigzag(col.fill_null(0).to_numpy(zero_copy_only=False))
            used = _varint_lengths(z)
            plans.append(("varint", z, used))
            sizes += np.where(rows, used, 0)
        elif ftype == "boolean":
            plans.append(("byte", col.fill_null(False).to_numpy(zero_copy_only=False).astype(np.uint8), None))
            sizes += rows
        elif ftype in ("float", "double"):
            dtype = "<f4" if ftype == "float" else "<f8"
            raw = col.fill_null(0).to_numpy(zero_copy_only=False).astype(dtype, copy=False)
            width = raw.dtype.itemsize
            plans.append(("fixed", np.ascontiguousarray(raw).view(np.uint8).reshape(n, width), width))
            sizes += np.where(rows, width, 0)
        else:
            body, start, length = _string_parts(col.fill_null(""))
            z = _zigzag(length)
            used = _varint_lengths(z)
            plans.append(("string", (body, start, length, z, used), None))
            sizes += np.where(rows, used + length, 0)
    offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(sizes, out=offsets[1:])
    out = np.zeros(int(offsets[-1]), dtype=np.uint8)
    cursor = offsets[:-1].copy()
    if len(header):
        at = np.flatnonzero(rows)
        out[(cursor[at][:, None] + np.arange(len(header))).ravel()] = np.tile(
            np.frombuffer(header, dtype=np.uint8), len(at))
        cursor += np.where(rows, len(header), 0)
    for kind, data, extra in plans:
        if kind == "varint":
            _write_varints(out, cursor, data, extra, rows)
            cursor += np.where(rows, extra, 0)
        elif kind == "byte":
            out[cursor[rows]] = data[rows]
            cursor += rows
        elif kind == "fixed":
            at = np.flatnonzero(rows)
            out[(cursor[at][:, None] + np.arange(extra)).ravel()] = data[at].ravel()
            cursor += np.where(rows, extra, 0)
        else:
            body, start, length, z, used = data
            _write_varints(out, cursor, z, used, rows)
            cursor += np.where(rows, used, 0)
            take = np.where(rows, length, 0)
            total = int(take.sum())
            if total:
                before = np.zeros(n, dtype=np.int64)
                np.cumsum(take[:-1], out=before[1:])
                step = np.arange(total, dtype=np.int64)
                out[np.repeat(cursor - before, take) + step] = body[np.repeat(start - before, take) + step]
            cursor += take
    return pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(out)]).cast(
        pa.binary())
