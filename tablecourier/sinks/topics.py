"""Publishing messages to a topic.

A topic is a folder of Parquet message files (``message_id``, ``publish_time``,
``payload``, ``attributes``); any sink with the same columns can stand in. Each
publish appends one set of files; message ids are the publish run id plus a row id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def publish(messages: DataFrame, topic: str, payload: Column | str = "payload",
            attributes: Column | None = None) -> str:
    """Append ``messages`` to ``topic``; returns the publish run id."""
    run = uuid.uuid4().hex[:16]
    p = F.col(payload) if isinstance(payload, str) else payload
    attrs = attributes if attributes is not None else F.lit(None).cast("map<string,string>")
    out = messages.select(
        F.concat(F.lit(run + "-"), F.monotonically_increasing_id().cast("string")).alias("message_id"),
        F.current_timestamp().alias("publish_time"), p.alias("payload"), attrs.alias("attributes"))
    out.write.mode("append").parquet(topic)
    return run


def read_topic(spark: SparkSession, topic: str) -> DataFrame:
    return spark.read.parquet(topic)
