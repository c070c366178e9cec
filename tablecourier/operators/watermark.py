"""Bounded-delay event-time watermarks.

The watermark after a message is the largest event time seen so far minus a delay,
where each event time is first capped at its arrival time, so a timestamp from the
future cannot push the watermark past arrival time minus the delay.

The running maximum is computed in two levels so no single task sees every row: a
maximum per arrival-time bucket, a running maximum over the (few) buckets, and a
running maximum inside each bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecourier.functions.json_text import member, member_string, one_object, kind


def event_time(payload) -> "F.Column":
    """Event time of a JSON event: ISO text, or a number of epoch seconds, in ``timestamp``."""
    obj = one_object(payload)
    ts = member(obj, "timestamp")
    text = member_string(obj, "timestamp")
    secs = F.when(kind(ts) == "number", F.try_variant_get(ts, "$", "double"))
    return F.coalesce(F.try_to_timestamp(text), F.timestamp_micros((secs * 1_000_000).cast("bigint")))


def _capped(event, arrival) -> "F.Column":
    """The event time, at most the arrival time; null without one, so it moves no watermark."""
    return F.when(event.isNotNull(), F.least(event, arrival))


def bounded_delay_trace(messages: DataFrame, delay_seconds: int = 60, bucket_seconds: int = 60,
                        arrival: str = "publish_time") -> DataFrame:
    """Per message in arrival order: its capped event time and the watermark after it."""
    m = messages.select("message_id", F.col(arrival).alias("arrival_time"),
                        event_time(F.col("payload")).alias("event_time"))
    m = m.withColumn("_capped", _capped(F.col("event_time"), F.col("arrival_time"))) \
        .withColumn("_bucket", F.floor(F.unix_seconds("arrival_time") / bucket_seconds))
    per_bucket = m.groupBy("_bucket").agg(F.max("_capped").alias("_bmax"))
    wb = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("_bucket", F.max("_bmax").over(wb).alias("_carry"))
    wi = Window.partitionBy("_bucket").orderBy("arrival_time", "message_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    m = m.withColumn("_run", F.max("_capped").over(wi)).join(carry, "_bucket", "left")
    top = F.greatest(F.col("_run"), F.col("_carry"))
    return m.select("message_id", "arrival_time", "event_time",
                    (top - F.make_interval(secs=F.lit(delay_seconds))).alias("watermark"))


def with_bounded_delay_watermark(stream: DataFrame, event_col: str, arrival_col: str,
                                 delay: str) -> DataFrame:
    """Streaming form: watermark on event time capped at arrival time."""
    return stream.withColumn("_wm_time", _capped(F.col(event_col), F.col(arrival_col))) \
        .withWatermark("_wm_time", delay)
