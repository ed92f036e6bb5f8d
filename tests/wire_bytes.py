"""Brute-force, pure-Python reading of framed Avro records, used to check the Spark codec.

It walks each record's bytes one at a time, the straightforward way, and is
only ever run on the small tables the tests use.
"""

from __future__ import annotations

import json


def read_varint(buf: bytes, pos: int, max_bytes: int):
    """(unsigned value, next position) or None when malformed or truncated."""
    value = 0
    for k in range(max_bytes):
        if pos + k >= len(buf):
            return None
        byte = buf[pos + k]
        value |= (byte & 0x7F) << (7 * k)
        if byte < 0x80:
            return value & 0xFFFFFFFFFFFFFFFF, pos + k + 1
    return None


def unzigzag(n: int, bits: int) -> int:
    n &= (1 << bits) - 1
    v = (n >> 1) ^ -(n & 1)
    return v


def layout(schema_text: str):
    schema = json.loads(schema_text)
    out = []
    for f in schema["fields"]:
        t = f["type"]
        if isinstance(t, dict):
            t = "enum" if t["type"] == "enum" else t["type"]
        elif isinstance(t, list):
            t = "nullable_string"
        out.append((f["name"], t))
    return out


def read_body(buf: bytes, fields) -> dict | None:
    pos, out = 5, {}
    for name, kind in fields:
        if kind in ("int", "long", "enum"):
            r = read_varint(buf, pos, 10 if kind == "long" else 5)
            if r is None:
                return None
            out[name] = unzigzag(r[0], 64 if kind == "long" else 32)
            pos = r[1]
        else:
            if kind == "nullable_string":
                r = read_varint(buf, pos, 10)
                if r is None:
                    return None
                branch = unzigzag(r[0], 64)
                pos = r[1]
                if branch == 0:
                    out[name] = None
                    continue
                if branch != 1:
                    return None
            r = read_varint(buf, pos, 10)
            if r is None:
                return None
            n = unzigzag(r[0], 64)
            pos = r[1]
            if n < 0 or pos + n > len(buf):
                return None
            out[name] = buf[pos:pos + n].decode("utf-8", errors="replace")
            pos += n
    return out if pos == len(buf) else None


def check_field(buf, expected_subject, registry):
    """(reason or None, schema id, decoded dict or None)."""
    if buf is None:
        return None, None, None
    if len(buf) < 5:
        return "too_short", None, None
    if buf[0] != 0:
        return "bad_magic", None, None
    sid = int.from_bytes(buf[1:5], "big", signed=True)
    if sid not in registry:
        return "unknown_schema", sid, None
    subject, text = registry[sid]
    if subject != expected_subject:
        return "wrong_subject", sid, None
    body = read_body(buf, layout(text))
    if body is None:
        return "bad_body", sid, None
    return None, sid, body


def encode_varint(v: int, bits: int) -> bytes:
    z = ((v << 1) ^ (v >> (bits - 1))) & ((1 << bits) - 1)
    out = bytearray()
    while True:
        byte = z & 0x7F
        z >>= 7
        if z:
            out.append(byte | 0x80)
        else:
            out.append(byte)
            return bytes(out)


def encode_string(s: str) -> bytes:
    raw = s.encode("utf-8")
    return encode_varint(len(raw), 64) + raw


def frame(schema_id: int, body: bytes) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big", signed=True) + body
