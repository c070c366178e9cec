"""Event messages streamed through an optional function into a log collector.

Messages are deduplicated by ``message_id`` against all that were handled before, kept
by publish day beside the checkpoint, however late they arrive. They are optionally passed through a text function,
turned into log-collector events, and delivered per micro-batch in batches of a set
size with a set parallelism. Events the receiver rejected, and function failures, go
to a dead-letter folder; the events the receiver accepted are recorded per batch so
a restarted query (same checkpoint) does not record a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecourier import session
from tablecourier.operators import udf as U
from tablecourier.operators.delivery import Sender, accept_all, deliver_batches, render_log_event, rejected_events
from tablecourier.operators.events import log_events
from tablecourier.sources.messages import message_stream_scan


def stream_messages_to_log_collector(
        spark: SparkSession, subscription: str, received_dir: str, dead_letter_dir: str,
        checkpoint: str, sender: Sender = accept_all, script: str | None = None,
        function: str | None = None, batch_count: int = 10, parallelism: int = 4,
        available_now: bool = False, poll_interval: str = "10 seconds"):
    """Start the stream; returns the ``StreamingQuery``."""
    msgs = message_stream_scan(spark, subscription, "parquet", binary_payload=False)
    handled = f"{checkpoint.rstrip('/')}-handled"

    def run(batch: DataFrame, batch_id: int) -> None:
        out = f"{received_dir}/batch={batch_id:012d}"
        if session.exists(spark, f"{out}/_SUCCESS"):
            return
        dead = f"{dead_letter_dir}/batch={batch_id:012d}"
        batch = batch.dropDuplicates(["message_id"]).withColumn(
            "day", F.coalesce(F.date_format("publish_time", "yyyy-MM-dd"), F.lit("none")))
        if session.exists(spark, handled):
            # batches from this one on are left from an attempt that did not end
            before = spark.read.schema("message_id string, batch long, day string").parquet(handled) \
                .where(F.col("batch") < batch_id)
            batch = batch.join(before, ["message_id", "day"], "left_anti")
        batch = session.materialize(batch, "new-messages")
        batch.select("message_id", "day").write.mode("overwrite").partitionBy("day") \
            .parquet(f"{handled}/batch={batch_id:012d}")
        batch = batch.drop("day")
        if script and function:
            tried = U.failsafe_udf(batch, "payload", script, function).persist()
            tried.where("outcome = 'failed'").select("message_id", "payload", "error_message", "stacktrace") \
                .write.mode("overwrite").parquet(f"{dead}/function")
            passed = tried.where("outcome = 'ok'").select("message_id", "publish_time",
                                                          F.col("result").alias("payload"))
        else:
            tried = None
            passed = batch
        events = log_events(passed)
        rendered = render_log_event(events).persist()
        sent = deliver_batches(rendered, batch_count, parallelism, sender)
        rejected_events(sent, rendered).write.mode("overwrite").parquet(f"{dead}/rejected")
        ok_ids = sent.where((F.col("status") >= 200) & (F.col("status") < 300)) \
            .select(F.explode("event_ids").alias("message_id"))
        rendered.join(ok_ids, "message_id").select(*events.columns).write.mode("overwrite").parquet(out)
        for d in (rendered, tried):
            if d is not None:
                d.unpersist()

    w = msgs.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=poll_interval)
    return w.start()
