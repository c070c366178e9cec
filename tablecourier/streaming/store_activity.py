"""A table of each store's events per day, kept while the event stream runs.

Every micro-batch adds one small part to the table: how many events, new places and late
events each store and day gained. Reading adds the parts up. Counted events are kept by
day, so a redelivered message or a place seen before counts once however late it arrives,
and a batch looks only at the days that it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecourier import session
from tablecourier.operators.events import timed_rows
from tablecourier.sources.messages import message_stream_scan

COUNTED = "message_id string, store_no long, ail_loc_cd string, batch long, day date"
COUNTS = ["events", "slots", "late"]


def _utc_day(time: str) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(time) / 86400).cast("int"))


def _count_batch(spark: SparkSession, table_dir: str, messages: DataFrame, batch_id: int) -> None:
    """Add one micro-batch to the table; a batch that is already in it changes nothing."""
    counted, part = f"{table_dir}/counted", f"{table_dir}/parts/batch={batch_id:012d}"
    if session.exists(spark, f"{part}/_SUCCESS"):
        return
    day = _utc_day("seen_at")
    events = session.materialize(timed_rows(messages).select(
        "message_id", "store_no", "ail_loc_cd", day.alias("day"), (_utc_day("publish_time") > day).alias("late")), "batch-events")
    # batches from this one on are left from an attempt that did not end
    first, last = events.agg(F.min("day"), F.max("day")).first()
    before = spark.createDataFrame([], COUNTED)
    if first and session.exists(spark, counted):
        before = spark.read.schema(COUNTED).parquet(counted).where(
            (F.col("batch") < batch_id) & F.col("day").between(F.lit(first), F.lit(last)))
    new = session.materialize(events.join(before, ["message_id", "day"], "left_anti"), "new-events")
    new.select("message_id", "store_no", "ail_loc_cd", "day").write.mode("overwrite").partitionBy("day").parquet(
        f"{counted}/batch={batch_id:012d}")

    place = ["store_no", "day", "ail_loc_cd"]
    seen = before.select(*place).where("ail_loc_cd is not null").distinct().alias("seen")
    places = new.select(*place).where("ail_loc_cd is not null").distinct().alias("new")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"seen.{c}")) for c in place]
    gained = places.join(seen, same, "left_anti").select(
        "store_no", "day", F.lit(0).alias("events"), F.lit(1).alias("slots"), F.lit(0).alias("late"))
    gained = gained.union(new.select("store_no", "day", F.lit(1), F.lit(0), F.col("late").cast("int")))
    gained.groupBy("store_no", "day").agg(*[F.sum(c).alias(c) for c in COUNTS]).write.mode("overwrite").parquet(part)


def stream_store_activity(spark: SparkSession, subscription: str, table_dir: str, checkpoint: str, available_now: bool = False,
                          poll_interval: str = "10 seconds", max_files_per_trigger: int | None = 1000):
    """Start the stream that keeps the table in ``table_dir``; returns the running query.

    After a stop it goes on from ``checkpoint``. Events without a store form a store of their own.
    """
    messages = message_stream_scan(spark, subscription, binary_payload=False, max_files_per_trigger=max_files_per_trigger)
    w = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: _count_batch(spark, table_dir, batch, batch_id))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=poll_interval)
    return w.start()


def read_store_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    """``store_no``, ``day``, ``events``, different places (``slots``) and events published on a later day (``late``)."""
    parts = spark.read.schema("store_no long, day date, events long, slots long, late long").parquet(f"{table_dir}/parts")
    return parts.groupBy("store_no", "day").agg(*[F.sum(c).alias(c) for c in COUNTS])


def daily_store_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the event messages into the table of store activity, then read it."""
    root = session.scratch_path(spark, "store-activity")
    stream_store_activity(spark, f"{folder}/json_messages*.parquet", f"{root}/table", f"{root}/state", available_now=True).awaitTermination()
    return read_store_activity(spark, f"{root}/table")
