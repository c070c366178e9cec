"""Streams that insert parsed messages into a keyed table (JDBC or Parquet).

Person messages: ``id,name`` text split strictly (Java split rules, no trimming);
the id must be a 32-bit integer and the name at most 500 characters. Avro messages:
each payload is a whole Avro container whose records carry ``uuid`` and
``CommitTimestamp``. Within a batch messages are taken in (publish_time,
message_id) order and the first row per key wins; keys already in the target are
rejected. Every rejected message or record goes to the dead-letter folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecourier import session
from tablecourier.functions.delimited import split_dropping_trailing_empty, strict_int32
from tablecourier.operators.avro_messages import explode_avro_messages
from tablecourier.sinks.keyed_append import first_per_key, insert_new, match_target
from tablecourier.sources.messages import distinct_messages, message_stream_scan

PERSON_SCHEMA = "myid int, name string"
AVRO_ROW_SCHEMA = "uuid bigint, commit_timestamp string"


def parse_person(messages: DataFrame) -> DataFrame:
    """Add ``myid``, ``name`` and ``_error`` (null for a valid message)."""
    parts = split_dropping_trailing_empty(F.col("payload"))
    m = messages.withColumn("_p", parts)
    first, second = F.try_element_at("_p", F.lit(1)), F.try_element_at("_p", F.lit(2))
    myid = strict_int32(first)
    err: Column = (F.when(F.size("_p") < 2, "fewer than two fields")
                   .when(myid.isNull(), "id is not a 32-bit integer")
                   .when(F.char_length(second) > 500, "name longer than 500 characters"))
    return m.select("*", myid.alias("myid"), second.alias("name"), err.alias("_error")).drop("_p")


def person_inserts(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(candidate rows, rejected messages) for one batch, before the target check."""
    parsed = parse_person(distinct_messages(batch))
    ok = parsed.where(F.col("_error").isNull())
    won, repeats = first_per_key(ok, ["myid"], ["publish_time", "message_id"], ["message_id"])
    rejected = parsed.where(F.col("_error").isNotNull()).select(
        "message_id", "publish_time", "payload", F.col("_error").alias("error")).unionByName(
        repeats.select("message_id", "publish_time", "payload", F.lit("id already inserted").alias("error")))
    return won, rejected


def avro_inserts(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(candidate rows, rejected messages and records) for one batch of Avro messages."""
    msgs = distinct_messages(batch)
    recs, bad = explode_avro_messages(msgs, {"uuid": ("uuid", T.LongType()),
                                             "commit_timestamp": ("CommitTimestamp", T.StringType())})
    recs = recs.join(msgs.select("message_id", "publish_time"), "message_id")
    ok = recs.where(F.col("uuid").isNotNull())
    won, repeats = first_per_key(ok, ["uuid"], ["publish_time", "message_id", "position"],
                                 ["message_id", "position"])
    rejected = bad.select("message_id", F.lit(None).cast("int").alias("position"), "error").unionByName(
        recs.where(F.col("uuid").isNull()).select("message_id", "position", F.lit("null uuid").alias("error"))
    ).unionByName(repeats.select("message_id", "position", F.lit("uuid already inserted").alias("error")))
    return won, rejected


def _stream(messages: DataFrame, split, target, key: list[str], columns: list[str],
            dead_letter: str, checkpoint: str, available_now: bool, interval: str, attempts: int,
            backoff: float):
    def run(batch: DataFrame, batch_id: int) -> None:
        won, rejected = split(batch)
        won, path = session.materialize(won, "inserts"), f"{dead_letter}/batch={batch_id:012d}"
        # rejects are settled before anything is inserted, so a replay does not find its own rows in the target
        if not session.exists(messages.sparkSession, f"{path}/_SUCCESS"):
            held = match_target(target, won, key, "left_semi")
            known = [F.col(c) if c in held.columns else F.lit(None).cast(rejected.schema[c].dataType).alias(c)
                     for c in rejected.columns if c != "error"]
            rejected.unionByName(held.select(*known, F.lit("key already in target").alias("error"))).write.mode("overwrite").parquet(path)
        insert_new(target, won, key, columns, attempts, backoff)

    w = messages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def stream_text_to_table(spark: SparkSession, subscription: str, target, dead_letter: str,
                         checkpoint: str, available_now: bool = False, poll_interval: str = "10 seconds",
                         attempts: int = 5, backoff_seconds: float = 5.0, source_format: str = "parquet"):
    """Start the person-message stream into ``target`` (a ``JdbcTable`` or ``ParquetTable``)."""
    msgs = message_stream_scan(spark, subscription, source_format, binary_payload=False,
                               with_attributes=False)
    return _stream(msgs, person_inserts, target, ["myid"], ["myid", "name"], dead_letter, checkpoint,
                   available_now, poll_interval, attempts, backoff_seconds)


def stream_avro_to_table(spark: SparkSession, subscription: str, target, dead_letter: str,
                         checkpoint: str, available_now: bool = False, poll_interval: str = "10 seconds",
                         attempts: int = 5, backoff_seconds: float = 5.0, source_format: str = "parquet"):
    """Start the Avro-container stream into ``target``."""
    msgs = message_stream_scan(spark, subscription, source_format, binary_payload=True)
    return _stream(msgs, avro_inserts, target, ["uuid"], ["uuid", "commit_timestamp"], dead_letter,
                   checkpoint, available_now, poll_interval, attempts, backoff_seconds)
