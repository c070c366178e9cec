"""Batched delivery of rendered events to a receiver.

Events are spread over ``parallelism`` partitions; each task packs consecutive events
into batches of at most ``batch_count`` and hands each batch body (the events' JSON
texts concatenated) to a sender, one batch at a time, so at most ``parallelism``
batches are in flight. The sender returns a status code; a batch with a status other
than 2xx comes back with its events so they can be dead-lettered.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecourier import session
from tablecourier.functions.json_text import one_object

Sender = Callable[[str], int]


def accept_all(_body: str) -> int:
    """A stand-in receiver that accepts every batch."""
    return 200


def render_log_event(events: DataFrame) -> DataFrame:
    """JSON text per log event with members event, time, host, source, index, fields;
    null members are left out. An object event is embedded as JSON, other text as a string."""
    ev = F.coalesce(F.when(one_object(F.col("event")).isNotNull(), F.try_parse_json("event")),
                    F.col("event").cast("variant"))
    fields = F.try_parse_json("fields")
    body = F.to_json(F.struct(ev.alias("event"), F.col("time"), F.col("host"), F.col("source"),
                              F.col("index"), fields.alias("fields")))
    return events.select("*", body.alias("json"))


BATCH_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("events", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("event_ids", T.ArrayType(T.StringType())),
])


def deliver_batches(rendered: DataFrame, batch_count: int = 10, parallelism: int = 4,
                    sender: Sender = accept_all, id_column: str = "message_id") -> DataFrame:
    """Send rendered events (column ``json``) in batches; one result row per batch."""
    if batch_count < 1 or parallelism < 1:
        raise ValueError("batch count and parallelism must be positive")
    session.ship_package(rendered.sparkSession)
    spread = rendered.select(F.col(id_column).cast("string").alias("_id"), "json") \
        .repartition(parallelism, "_id")

    def send(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        seq = 0
        buf_ids, buf_json = [], []

        def flush():
            nonlocal seq
            body = "".join(buf_json)
            status = int(sender(body))
            row = {"batch_id": part * 1_000_000_000 + seq, "events": len(buf_ids), "body": body,
                   "status": status, "event_ids": list(buf_ids)}
            seq += 1
            buf_ids.clear()
            buf_json.clear()
            return row

        out = []
        for b in batches:
            for i, j in zip(b["_id"], b["json"]):
                buf_ids.append(i)
                buf_json.append(j)
                if len(buf_ids) == batch_count:
                    out.append(flush())
            if out:
                yield pd.DataFrame(out)
                out = []
        if buf_ids:
            yield pd.DataFrame([flush()])

    # written once, so that later reads of the result send nothing again
    return session.materialize(spread.mapInPandas(send, BATCH_SCHEMA), "sent")


def rejected_events(sent: DataFrame, rendered: DataFrame, id_column: str = "message_id") -> DataFrame:
    """Events of batches the receiver rejected, with its status code and the payload."""
    bad = sent.where((F.col("status") < 200) | (F.col("status") >= 300)) \
        .select("status", F.explode("event_ids").alias("_id"))
    return bad.join(rendered.select(F.col(id_column).cast("string").alias("_id"),
                                    F.col("json").alias("payload")), "_id") \
        .select(F.col("_id").alias(id_column), "status", "payload")


def delivery_counts(sent: DataFrame) -> DataFrame:
    """Successful and failed sends and events."""
    ok = (F.col("status") >= 200) & (F.col("status") < 300)
    return sent.agg(F.count_if(ok).alias("batches_sent"), F.count_if(~ok).alias("batches_failed"),
                    F.sum(F.when(ok, F.col("events")).otherwise(0)).alias("events_sent"),
                    F.sum(F.when(~ok, F.col("events")).otherwise(0)).alias("events_failed"))
