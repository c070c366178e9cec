"""Streaming loaders: restart from a checkpoint, replayed messages, keyed inserts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import types as T

from tablecourier import session
from tablecourier.sinks.keyed_append import ParquetTable
from tablecourier.streaming.message_inserts import PERSON_SCHEMA, stream_text_to_table

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def clock(batch_id):
    return T0 + dt.timedelta(hours=batch_id)


def _local(path):
    return path[5:] if path.startswith("file:") else path


def _land(root, name, lines, stamp):
    path = os.path.join(_local(root), name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(x + "\n" for x in lines))
    ns = int(stamp.timestamp() * 1e9)
    os.utime(path, ns=(ns, ns))


MSG = T.StructType([T.StructField("message_id", T.StringType()), T.StructField("publish_time", T.TimestampType()),
                    T.StructField("payload", T.BinaryType()),
                    T.StructField("attributes", T.MapType(T.StringType(), T.StringType()))])


def test_person_inserts_reject_repeats_and_replays(spark):
    root = session.scratch_path(spark, "t-persons")
    schema = "message_id string, publish_time timestamp, payload string"
    t = dt.datetime(2026, 1, 1)
    # Made-up person messages: a repeated id, a padded id, a long name and a trailing comma.
    spark.createDataFrame([("1", t, "7,test 7"), ("2", t + dt.timedelta(seconds=1), "7,other"),
                           ("3", t, " 8,padded"), ("4", t, "9," + "x" * 501), ("5", t, "10,name,"),
                           ("6", t, "11")], schema).write.parquet(root + "/sub/p1")
    target = ParquetTable(spark, root + "/person", PERSON_SCHEMA)
    q = stream_text_to_table(spark, root + "/sub/*", target, root + "/dead", root + "/ckpt",
                             available_now=True, backoff_seconds=0)
    q.awaitTermination()
    assert sorted((r.myid, r.name) for r in target.read().collect()) == [(7, "test 7"), (10, "name")]
    spark.createDataFrame([("1", t, "7,test 7")], schema).write.parquet(root + "/sub/p2")
    q = stream_text_to_table(spark, root + "/sub/*", target, root + "/dead", root + "/ckpt",
                             available_now=True, backoff_seconds=0)
    q.awaitTermination()
    assert target.read().count() == 2


def test_log_collector_sends_each_event_once(spark, sf0001, tmp_path):
    import json
    import uuid

    from tablecourier.streaming.log_collector import stream_messages_to_log_collector

    from .brute import distinct
    from .helpers import rows

    out = str(tmp_path)

    def sender(body):
        with open(os.path.join(out, uuid.uuid4().hex), "w", encoding="utf-8") as f:
            f.write(body)
        return 200

    root = session.scratch_path(spark, "t-collector")
    q = stream_messages_to_log_collector(spark, f"{sf0001}/json_messages*.parquet", f"{root}/got",
                                         f"{root}/dead", f"{root}/ckpt", sender=sender, available_now=True)
    q.awaitTermination()
    dec = json.JSONDecoder()
    sent = 0
    for name in os.listdir(out):
        body = open(os.path.join(out, name), encoding="utf-8").read()
        i, n = 0, 0
        while i < len(body):
            _, i = dec.raw_decode(body, i)
            n += 1
        assert 1 <= n <= 10
        sent += n
    assert sent == len(distinct(rows(sf0001, "json_messages")))
    assert spark.read.parquet(f"{root}/got").count() == sent
