"""Framed Avro records as Spark Column expressions.

A framed field is the magic byte ``0x00``, a 4-byte big-endian schema id,
then the record body in Avro binary encoding.  The record schemas here use
only ``int`` and ``long`` (zig-zag varints), ``string`` (varint byte length
plus UTF-8 bytes), a ``["null", "string"]`` union and enums, so the codec is
small helpers rather than a general Avro library.  They write and read a field
of many records at once, as arrays of bytes.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MAGIC_BYTE = 0
HEADER_BYTES = 5

# Most bytes of a varint: 5 for an Avro int, 10 for a long.
INT_VARINT_BYTES = 5
LONG_VARINT_BYTES = 10

# Most milliseconds on either side of the epoch that a TIMESTAMP, 64-bit microseconds, can hold.
MAX_TIMESTAMP_MS = (2**63 - 1) // 1000


# ---------------------------------------------------------------- framing


def framed_schema_id(b: Column, require_magic: bool = True) -> Column:
    """Schema id in bytes 2-5 (big-endian, signed 32-bit).

    Null when the field is shorter than the header, or (with
    ``require_magic``) when its first byte is not the magic byte.
    """
    raw = F.conv(F.hex(F.substring(b, 2, 4)), 16, 10).cast("bigint")
    signed = F.when(raw >= F.lit(1 << 31), raw - F.lit(1 << 32)).otherwise(raw).cast("int")
    ok = F.length(b) >= HEADER_BYTES
    if require_magic:
        ok = ok & has_magic(b)
    return F.when(ok, signed)


def has_magic(b: Column) -> Column:
    """True when the first byte is the magic byte."""
    return F.hex(F.substring(b, 1, 1)) == F.lit(f"{MAGIC_BYTE:02X}")


def header(schema_id: int) -> Column:
    """The 5 header bytes for ``schema_id``."""
    return F.unhex(F.lit(f"{MAGIC_BYTE:02X}{schema_id & 0xFFFFFFFF:08X}"))


# ---------------------------------------------------------------- encoding


def _varint_bytes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The Avro zig-zag varint of each 64-bit integer, one after another, and their lengths."""
    z = ((values << 1) ^ (values >> 63)).view(np.uint64)
    lengths = 1 + sum((z >> np.uint64(7 * k) != 0).astype(np.int64) for k in range(1, LONG_VARINT_BYTES))
    k = np.arange(max(lengths, default=1))
    groups = (z[:, None] >> (7 * k).astype(np.uint64)).astype(np.uint8) & np.uint8(127)
    return (groups | np.where(k < lengths[:, None] - 1, 128, 0).astype(np.uint8))[k < lengths[:, None]], lengths


def varint(value: Column | str) -> Column:
    """Avro zig-zag varint bytes of an int or long column; both have the same."""
    @F.arrow_udf("binary")
    def encoded(values: pa.Array) -> pa.Array:
        content, lengths = _varint_bytes(values.fill_null(0).to_numpy(zero_copy_only=False))
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        valid = pa.py_buffer(np.packbits(values.is_valid().to_numpy(zero_copy_only=False), bitorder="little").tobytes())
        return pa.Array.from_buffers(pa.binary(), len(values), [valid, pa.py_buffer(offsets.tobytes()), pa.py_buffer(content.tobytes())])

    return encoded((F.col(value) if isinstance(value, str) else value).cast("bigint"))


def avro_string(name: str) -> Column:
    """Avro bytes of a string column: varint byte length, then the UTF-8 bytes unchanged."""
    return F.concat(varint(F.octet_length(name)), F.col(name).cast("binary"))


def framed(schema_id: int, parts: Sequence[Column]) -> Column:
    """Header plus body parts; null when any part is null."""
    return F.concat(header(schema_id), *parts)


# ---------------------------------------------------------------- layouts


@dataclass(frozen=True)
class Field:
    """One body field: its name and kind ('int', 'long', 'string', 'nullable_string', 'enum')."""

    name: str
    kind: str
    symbols: tuple[str, ...] = ()


@dataclass(frozen=True)
class Layout:
    """The field sequence of a record schema."""

    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]


def _field_kind(avro_type) -> tuple[str, tuple[str, ...]] | None:
    if isinstance(avro_type, str):
        return (avro_type, ()) if avro_type in ("int", "long", "string") else None
    if isinstance(avro_type, list):
        if len(avro_type) == 2 and avro_type[0] == "null" and _field_kind(avro_type[1]) == ("string", ()):
            return ("nullable_string", ())
        return None
    if isinstance(avro_type, dict):
        t = avro_type.get("type")
        if t in ("int", "long", "string"):
            return (t, ())
        if t == "enum":
            return ("enum", tuple(avro_type.get("symbols", ())))
    return None


def layout_from_schema(schema_text: str) -> Layout | None:
    """Field layout of an Avro record schema; None when it uses other types."""
    try:
        schema = json.loads(schema_text)
    except (TypeError, ValueError):
        return None
    if not isinstance(schema, dict) or schema.get("type") != "record":
        return None
    fields = []
    for f in schema.get("fields", []):
        kind = _field_kind(f.get("type"))
        if kind is None:
            return None
        fields.append(Field(f["name"], kind[0], kind[1]))
    return Layout(tuple(fields))


# ---------------------------------------------------------------- decoding


def _varints(data: np.ndarray, at: np.ndarray, ends: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unsigned bits of a varint of up to ``most`` bytes at each place, where it ends, and whether it does before ``ends``."""
    bits, at, ended, more = np.zeros(len(at), np.uint64), at.copy(), np.zeros(len(at), bool), np.ones(len(at), bool)
    for k in range(most):
        more &= at < ends
        byte = np.where(more, data[np.where(more, at, 0)], 0).astype(np.uint64)
        bits |= (byte & np.uint64(127)) << np.uint64(7 * k)
        at += more
        ended |= more & (byte < 128)
        more &= byte >= 128
    return bits, at, ended


def _unzigzag(bits: np.ndarray) -> np.ndarray:
    return (bits >> np.uint64(1)).view(np.int64) ^ -(bits & np.uint64(1)).view(np.int64)


def _cut(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, filled: np.ndarray) -> pa.Array:
    """``data[start:start + length]`` of each row, null where not ``filled``."""
    lengths = np.where(filled, lengths, 0)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    content = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]
    valid = pa.py_buffer(np.packbits(filled, bitorder="little").tobytes())
    return pa.Array.from_buffers(pa.binary(), len(starts), [valid, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(content.tobytes())])


def _read_bodies(data: np.ndarray, at: np.ndarray, ends: np.ndarray, layout: Layout) -> tuple[np.ndarray, list[pa.Array]]:
    """Which bodies ``data[at:ends]`` decode to exactly their last byte, and each field's values."""
    ok, values = np.ones(len(at), bool), []
    for f in layout.fields:
        bits, at, ended = _varints(data, at, ends, INT_VARINT_BYTES if f.kind in ("int", "enum") else LONG_VARINT_BYTES)
        ok &= ended
        if f.kind == "long":
            values.append(pa.array(_unzigzag(bits)))
        elif f.kind in ("int", "enum"):
            number = _unzigzag(bits & np.uint64(0xFFFFFFFF)).astype(np.int32)
            if f.kind == "enum":
                ok &= (number >= 0) & (number < len(f.symbols))
                names = pa.array([s.encode() for s in f.symbols], pa.binary())
                values.append(names.take(pa.array(number, mask=~ok)))
            else:
                values.append(pa.array(number))
        else:
            filled = np.ones(len(at), bool)
            if f.kind == "nullable_string":
                branch = _unzigzag(bits)
                filled = branch == 1
                ok &= filled | (branch == 0)
                bits, after, ended = _varints(data, at, np.where(filled, ends, at), LONG_VARINT_BYTES)
                at = np.where(filled, after, at)
                ok &= ended | ~filled
            length = np.where(filled, _unzigzag(bits), 0)
            ok &= (length >= 0) & (length <= ends - at)
            length = np.where(ok, length, 0)
            values.append(_cut(data, at, length, filled & ok))
            at = at + length
    return ok & (at == ends), values


_TYPES = {"int": ("int", pa.int32()), "long": ("bigint", pa.int64())}


def body_reader(layouts: dict[int, Layout]) -> Callable[[Column, Column], Column]:
    """A column function of a framed field and its schema id that decodes the body with the id's layout.

    It gives a struct: ``ok`` is true when every field decodes and the body
    ends exactly at the last byte, and ``<id>_<field>`` holds each field of
    each layout, strings and enums as bytes.  Values count only where ``ok``.
    A whole batch of records is read field by field.
    """
    fields = [(f"{i}_{f.name}", *_TYPES.get(f.kind, ("binary", pa.binary()))) for i, layout in layouts.items() for f in layout.fields]

    @F.arrow_udf("struct<ok: boolean" + "".join(f", `{name}`: {sql}" for name, sql, _ in fields) + ">")
    def read(framed_fields: pa.Array, ids: pa.Array) -> pa.Array:
        rows = framed_fields.fill_null(b"").cast(pa.large_binary())
        _, offsets, data = rows.buffers()
        offsets = np.frombuffer(offsets, np.int64)[rows.offset : rows.offset + len(rows) + 1]
        data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(1, np.uint8)
        ids = ids.fill_null(-1).to_numpy(zero_copy_only=False)
        sizes = np.diff(offsets)
        ok, columns = np.zeros(len(rows), bool), []
        for i, layout in layouts.items():
            own = np.flatnonzero((ids == i) & (sizes >= HEADER_BYTES))
            place = np.full(len(rows), -1)
            place[own] = np.arange(len(own))
            ok[own], values = _read_bodies(data, offsets[own] + HEADER_BYTES, offsets[own + 1], layout)
            columns += [v.take(pa.array(place, mask=place < 0)) for v in values]
        return pa.StructArray.from_arrays([pa.array(ok), *columns], ["ok", *(name for name, _, _ in fields)])

    return read


def timestamp_from_ms(ms: Column) -> Column:
    """Timestamp of epoch milliseconds, null where a TIMESTAMP can't hold it."""
    return F.when(ms.between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS), F.timestamp_millis(ms))
