"""Feature-record serialisation: the Example protocol-buffer message and the
length-delimited record file framing with masked CRC-32C checksums.

These are small per-row helpers used inside Arrow batches.
"""

from __future__ import annotations

import struct


def _crc_table() -> list[int]:
    poly = 0x82F63B78  # CRC-32C (Castagnoli), reflected
    table = []
    for n in range(256):
        c = n
        for _ in range(8):
            c = (c >> 1) ^ poly if c & 1 else c >> 1
        table.append(c)
    return table


_TABLE = _crc_table()


def crc32c(data: bytes) -> int:
    c = 0xFFFFFFFF
    for b in data:
        c = _TABLE[(c ^ b) & 0xFF] ^ (c >> 8)
    return c ^ 0xFFFFFFFF


def masked_crc(data: bytes) -> int:
    c = crc32c(data)
    return (((c >> 15) | (c << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(record: bytes) -> bytes:
    """One record in the length + masked CRC framing."""
    length = struct.pack("<Q", len(record))
    return length + struct.pack("<I", masked_crc(length)) + record + struct.pack("<I", masked_crc(record))


def unframe(data: bytes) -> list[bytes]:
    out, i = [], 0
    while i < len(data):
        (n,) = struct.unpack_from("<Q", data, i)
        if struct.unpack_from("<I", data, i + 8)[0] != masked_crc(data[i:i + 8]):
            raise ValueError("record length checksum mismatch")
        rec = data[i + 12:i + 12 + n]
        if struct.unpack_from("<I", data, i + 12 + n)[0] != masked_crc(rec):
            raise ValueError("record checksum mismatch")
        out.append(rec)
        i += 16 + n
    return out


def _varint(n: int) -> bytes:
    n &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _field(num: int, payload: bytes) -> bytes:
    return _varint((num << 3) | 2) + _varint(len(payload)) + payload


def example(features: list[tuple[str, str, object]]) -> bytes:
    """Serialise (name, kind, value) features; kind is int64_list, float_list or bytes_list."""
    entries = b""
    for name, kind, value in features:
        if kind == "int64_list":
            feat = _field(3, _field(1, _varint(int(value))))
        elif kind == "float_list":
            feat = _field(2, _field(1, struct.pack("<f", value)))
        elif kind == "bytes_list":
            feat = _field(1, _field(1, bytes(value)))
        else:
            raise ValueError(f"unknown feature kind {kind}")
        entries += _field(1, _field(1, name.encode("utf-8")) + _field(2, feat))
    return _field(1, entries)


def _read_varint(b: bytes, i: int) -> tuple[int, int]:
    shift = acc = 0
    while True:
        c = b[i]
        i += 1
        acc |= (c & 0x7F) << shift
        if not c & 0x80:
            return acc, i
        shift += 7


def _fields(b: bytes):
    i = 0
    while i < len(b):
        tag, i = _read_varint(b, i)
        num, wt = tag >> 3, tag & 7
        if wt == 2:
            n, i = _read_varint(b, i)
            yield num, b[i:i + n]
            i += n
        elif wt == 0:
            v, i = _read_varint(b, i)
            yield num, v
        elif wt == 5:
            yield num, b[i:i + 4]
            i += 4
        else:
            raise ValueError(f"unsupported wire type {wt}")


def parse_example(data: bytes) -> list[tuple[str, str, list]]:
    """(name, kind, values) of every feature of a serialised Example."""
    out = []
    for _, features in _fields(data):
        for _, entry in _fields(features):
            name, feat = None, None
            for num, v in _fields(entry):
                if num == 1:
                    name = v.decode("utf-8")
                elif num == 2:
                    feat = v
            for kind_num, lst in _fields(feat):
                vals = []
                for _, v in _fields(lst):
                    if kind_num == 3:
                        if isinstance(v, int):
                            vals.append(v - (1 << 64) if v >= 1 << 63 else v)
                        else:
                            j = 0
                            while j < len(v):
                                x, j = _read_varint(v, j)
                                vals.append(x - (1 << 64) if x >= 1 << 63 else x)
                    elif kind_num == 2:
                        vals.extend(struct.unpack(f"<{len(v) // 4}f", v))
                    else:
                        vals.append(bytes(v))
                kind = {1: "bytes_list", 2: "float_list", 3: "int64_list"}[kind_num]
                out.append((name, kind, vals))
    return out
