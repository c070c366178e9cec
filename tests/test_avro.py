"""Avro datums, container reading and writing, and conforming records to a table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecourier.functions.avro_binary import AvroError, _zz, read_container, write_container, zigzag_varint
from tablecourier.operators.avro_messages import conform_to_table
from tablecourier.spec import ColumnSpec, TableSpec

from .helpers import rows

SCHEMA = {"type": "record", "name": "R", "fields": [
    {"name": "uuid", "type": ["null", "long"]}, {"name": "CommitTimestamp", "type": ["null", "string"]}]}


def test_zigzag_matches_python(spark):
    values = [0, 1, -1, 63, -64, 64, 300, -300, 2 ** 62, -(2 ** 63), 2 ** 63 - 1]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = {r.v: bytes(r.b) for r in df.select("v", zigzag_varint(F.col("v")).alias("b")).collect()}
    assert got == {v: _zz(v) for v in values}


def test_container_round_trip_and_damage():
    recs = [{"uuid": 1, "CommitTimestamp": "2026-01-01T00:00:00Z"}, {"uuid": None, "CommitTimestamp": None}]
    for codec in ("null", "deflate"):
        data = write_container(SCHEMA, recs, codec)
        schema, back = read_container(data)
        assert back == recs and schema["name"] == "R"
        for bad in (data[:-3], data[:10], b"", b'{"uuid": 1}'):
            try:
                read_container(bad)
                raise AssertionError("damaged container was accepted")
            except AvroError:
                pass


def test_conform_case_insensitive_and_iso_only(spark):
    spec = TableSpec("t", (ColumnSpec("uuid", "INT64"), ColumnSpec("committimestamp", "TIMESTAMP")),
                     (("uuid", False),))
    recs = spark.createDataFrame([("m", 0, 1, "2026-01-02T03:04:05.123456Z"), ("m", 1, 2, "2026-01-02 03:04:05"),
                                  ("m", 2, None, None), ("m", 3, 4, "2026-01-02T03:04:05+01:00")],
                                 "message_id string, position int, uuid bigint, CommitTimestamp string")
    good, bad = conform_to_table(recs, spec, ["message_id", "position"])
    got = {r.position: (r.uuid, r.committimestamp) for r in good.collect()}
    assert got[0] == (1, dt.datetime(2026, 1, 2, 3, 4, 5, 123456))
    assert got[2] == (None, None)
    assert got[3][1] == dt.datetime(2026, 1, 2, 2, 4, 5)
    assert [r.position for r in bad.collect()] == [1]
