"""Avro binary encoding pieces.

``zigzag_varint`` builds Avro's long encoding as a Column expression (JVM side).
``read_container`` decodes one Avro object-container file held in memory with the
schema embedded in its header (codecs null and deflate); it runs inside Arrow
batches for payloads that each carry a whole container.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MAGIC = b"Obj\x01"


def zigzag_varint(n: Column) -> Column:
    """Avro long encoding of a bigint column: zig-zag, then 7-bit groups, low first."""
    n = n.cast("bigint")
    z = F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))
    groups = [F.shiftrightunsigned(z, 7 * k).bitwiseAND(F.lit(0x7F)) for k in range(10)]
    nbytes = F.lit(1)
    for k in range(1, 10):
        nbytes = nbytes + F.when(F.shiftrightunsigned(z, 7 * k) != 0, 1).otherwise(0)
    parts = []
    for k in range(10):
        byte = F.when(F.lit(k) < nbytes - 1, groups[k].bitwiseOR(F.lit(0x80))).otherwise(groups[k])
        parts.append(F.when(F.lit(k) < nbytes, F.unhex(F.lpad(F.hex(byte), 2, "0")))
                     .otherwise(F.lit(bytearray())))
    return F.concat(*parts)


def avro_string(s: Column) -> Column:
    """Avro string encoding: byte length as a long, then the UTF-8 bytes."""
    data = F.encode(s, "UTF-8")
    return F.concat(zigzag_varint(F.octet_length(data)), data)


class AvroError(ValueError):
    pass


class _Reader:
    def __init__(self, data: bytes):
        self.b = data
        self.i = 0

    def take(self, n: int) -> bytes:
        if n < 0 or self.i + n > len(self.b):
            raise AvroError("unexpected end of data")
        out = self.b[self.i:self.i + n]
        self.i += n
        return out

    def long(self) -> int:
        shift, acc = 0, 0
        while True:
            if self.i >= len(self.b):
                raise AvroError("unexpected end of data in a varint")
            c = self.b[self.i]
            self.i += 1
            acc |= (c & 0x7F) << shift
            if not c & 0x80:
                break
            shift += 7
            if shift > 63:
                raise AvroError("varint too long")
        return (acc >> 1) ^ -(acc & 1)

    def done(self) -> bool:
        return self.i >= len(self.b)


def _read(r: _Reader, schema, names: dict):
    if isinstance(schema, str):
        if schema in names:
            return _read(r, names[schema], names)
        t = schema
    elif isinstance(schema, list):
        idx = r.long()
        if not 0 <= idx < len(schema):
            raise AvroError("union branch out of range")
        return _read(r, schema[idx], names)
    else:
        t = schema["type"]
        if t == "record" or t == "error":
            names[schema["name"]] = schema
            return {f["name"]: _read(r, f["type"], names) for f in schema["fields"]}
        if t == "enum":
            names[schema["name"]] = schema
            return schema["symbols"][r.long()]
        if t == "fixed":
            names[schema["name"]] = schema
            return r.take(schema["size"])
        if t == "array":
            out = []
            while True:
                n = r.long()
                if n == 0:
                    return out
                if n < 0:
                    n = -n
                    r.long()
                out.extend(_read(r, schema["items"], names) for _ in range(n))
        if t == "map":
            out = {}
            while True:
                n = r.long()
                if n == 0:
                    return out
                if n < 0:
                    n = -n
                    r.long()
                for _ in range(n):
                    k = r.take(r.long()).decode("utf-8")
                    out[k] = _read(r, schema["values"], names)
        if isinstance(t, (dict, list)):
            return _read(r, t, names)
    if t == "null":
        return None
    if t == "boolean":
        return r.take(1) != b"\x00"
    if t in ("int", "long"):
        return r.long()
    if t == "float":
        return struct.unpack("<f", r.take(4))[0]
    if t == "double":
        return struct.unpack("<d", r.take(8))[0]
    if t == "bytes":
        return r.take(r.long())
    if t == "string":
        return r.take(r.long()).decode("utf-8")
    raise AvroError(f"unsupported Avro type {t!r}")


def read_container(data: bytes) -> tuple[dict, list[dict]]:
    """(writer schema, records) of a complete object-container file; raises AvroError."""
    r = _Reader(bytes(data))
    if r.take(4) != MAGIC:
        raise AvroError("not an Avro object container")
    meta = _read(r, {"type": "map", "values": "bytes"}, {})
    try:
        schema = json.loads(meta["avro.schema"].decode("utf-8"))
    except (KeyError, ValueError, UnicodeDecodeError) as e:
        raise AvroError(f"bad container schema: {e}") from e
    codec = meta.get("avro.codec", b"null").decode("utf-8")
    if codec not in ("null", "deflate"):
        raise AvroError(f"unsupported codec {codec}")
    sync = r.take(16)
    records = []
    while not r.done():
        count = r.long()
        size = r.long()
        block = r.take(size)
        if r.take(16) != sync:
            raise AvroError("sync marker mismatch")
        if codec == "deflate":
            try:
                block = zlib.decompress(block, -15)
            except zlib.error as e:
                raise AvroError(f"bad deflate block: {e}") from e
        br = _Reader(block)
        for _ in range(count):
            records.append(_read(br, schema, {}))
        if not br.done():
            raise AvroError("trailing bytes in a block")
    return schema, records


def _zz(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _write(schema, value, out: bytearray) -> None:
    if isinstance(schema, list):
        for i, branch in enumerate(schema):
            if _matches(branch, value):
                out += _zz(i)
                _write(branch, value, out)
                return
        raise AvroError(f"value {value!r} matches no union branch")
    t = schema if isinstance(schema, str) else schema["type"]
    if t == "null":
        return
    if t == "boolean":
        out.append(1 if value else 0)
    elif t in ("int", "long"):
        out += _zz(int(value))
    elif t == "float":
        out += struct.pack("<f", value)
    elif t == "double":
        out += struct.pack("<d", value)
    elif t in ("bytes", "string"):
        data = value.encode("utf-8") if isinstance(value, str) else bytes(value)
        out += _zz(len(data)) + data
    elif t == "record":
        for f in schema["fields"]:
            _write(f["type"], value.get(f["name"]) if isinstance(value, dict) else None, out)
    elif t == "map":
        items = list(value.items()) if isinstance(value, dict) else list(value)
        if items:
            out += _zz(len(items))
            for k, v in items:
                _write("string", k, out)
                _write(schema["values"], v, out)
        out += _zz(0)
    elif t == "array":
        if value:
            out += _zz(len(value))
            for v in value:
                _write(schema["items"], v, out)
        out += _zz(0)
    else:
        raise AvroError(f"unsupported Avro type {t!r} for writing")


def _matches(schema, value) -> bool:
    t = schema if isinstance(schema, str) else schema["type"]
    if value is None:
        return t == "null"
    return t != "null"


def container_header(schema: dict, codec: str, sync: bytes) -> bytes:
    """The start of an Avro object-container file; blocks with the same ``sync`` follow it."""
    out = bytearray(MAGIC)
    meta = {"avro.schema": json.dumps(schema).encode("utf-8"), "avro.codec": codec.encode("utf-8")}
    out += _zz(len(meta))
    for k, v in meta.items():
        out += _zz(len(k)) + k.encode("utf-8") + _zz(len(v)) + v
    return bytes(out + _zz(0) + sync)


def container_block(schema: dict, records: Sequence[dict], codec: str, sync: bytes) -> bytes:
    body = bytearray()
    for r in records:
        _write(schema, r, body)
    data = bytes(body)
    if codec == "deflate":
        c = zlib.compressobj(6, zlib.DEFLATED, -15)
        data = c.compress(data) + c.flush()
    elif codec != "null":
        raise AvroError(f"unsupported codec {codec}")
    return _zz(len(records)) + _zz(len(data)) + data + sync


def write_container(schema: dict, records: Sequence[dict], codec: str = "deflate") -> bytes:
    """An Avro object-container file holding ``records`` in one block."""
    sync = os.urandom(16)
    return container_header(schema, codec, sync) + (container_block(schema, records, codec, sync) if records else b"")
