"""Message sources. A subscription is any file or streaming source whose rows hold
``message_id``, ``publish_time``, ``payload`` and optionally ``attributes``; the
format is a parameter so a broker connector can stand in for the default Parquet
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ATTRIBUTES = T.MapType(T.StringType(), T.StringType(), True)


def message_schema(binary_payload: bool = True, with_attributes: bool = True) -> T.StructType:
    fields = [
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("payload", T.BinaryType() if binary_payload else T.StringType()),
    ]
    if with_attributes:
        fields.append(T.StructField("attributes", ATTRIBUTES))
    return T.StructType(fields)


def message_stream_scan(spark: SparkSession, subscription: str, source_format: str = "parquet",
                        binary_payload: bool = True, with_attributes: bool = True,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a subscription as a stream of messages."""
    reader = spark.readStream.format(source_format).schema(
        message_schema(binary_payload, with_attributes))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(subscription)


def message_scan(spark: SparkSession, subscription: str, source_format: str = "parquet") -> DataFrame:
    """Read everything a subscription currently holds, as a batch."""
    return spark.read.format(source_format).load(subscription)


def distinct_messages(messages: DataFrame, computed: dict | None = None) -> DataFrame:
    """One row per message id (redelivered copies are identical rows).

    ``computed`` columns (name -> Column over the message columns) are evaluated inside
    the de-duplicating aggregation. Filters on them then stay above it, so an
    expensive value such as a parsed payload is computed once per row and not again
    in a pushed-down filter.
    """
    if not computed:
        return messages.dropDuplicates(["message_id"])
    cols = [c for c in messages.columns if c != "message_id"]
    return messages.groupBy("message_id").agg(
        *[F.first(c).alias(c) for c in cols], *[F.first(e).alias(n) for n, e in computed.items()])
