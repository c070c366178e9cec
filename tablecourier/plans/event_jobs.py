"""Jobs over the JSON event subscription (``json_messages.parquet`` in a folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecourier import session
from tablecourier.operators import events as E
from tablecourier.operators import udf as U
from tablecourier.operators.delivery import deliver_batches, render_log_event
from tablecourier.operators.watermark import bounded_delay_trace
from tablecourier.sources.messages import distinct_messages

SCRIPTS = os.path.join(os.path.dirname(__file__), "scripts")
STAGE_SCRIPT = os.path.join(SCRIPTS, "stage_events.py")
FLATTEN_SCRIPT = os.path.join(SCRIPTS, "flatten_events.py")


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/json_messages.parquet")


def flatten_json_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each JSON-object event with object and array members replaced by their JSON text."""
    return E.flatten_json(_messages(spark, folder))


def explode_json_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per JSON value of each comma-joined payload."""
    return E.explode_json_batch(_messages(spark, folder))[0]


def combine_json_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """All JSON-object lines of each 5-minute window joined with commas."""
    return E.combine_json_lines(_messages(spark, folder), "5 minutes")


def text_udf_job(spark: SparkSession, folder: str, script: str | None = STAGE_SCRIPT,
                 function: str | None = "stage") -> DataFrame:
    """Every message through a named text function; null or empty results drop the row."""
    m = _messages(spark, folder).select("message_id", "payload")
    return U.text_udf(m, "payload", script, function)


def failsafe_udf_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every message through a function that may throw: ok, dropped or failed per row."""
    m = _messages(spark, folder).select("message_id", "payload")
    r = U.failsafe_udf(m, "payload", STAGE_SCRIPT, "stage_or_raise")
    return r.select("message_id", "outcome",
                    F.when(F.col("outcome") == "ok", F.col("result"))
                    .when(F.col("outcome") == "failed", F.col("payload")).alias("payload"),
                    "error_message")


def run_failsafe(spark: SparkSession, messages: DataFrame, script: str, function: str,
                 success_dir: str, failure_dir: str) -> None:
    """Production form: successes and failures (with stack traces) to separate outputs.

    The function runs once per row; the result is persisted before the split.
    """
    r = U.failsafe_udf(messages, "payload", script, function).persist()
    try:
        r.where("outcome = 'ok'").select("message_id", F.col("result").alias("payload")) \
            .write.mode("append").parquet(success_dir)
        r.where("outcome = 'failed'").select("message_id", "payload", "error_message", "stacktrace") \
            .write.mode("append").parquet(failure_dir)
    finally:
        r.unpersist()


def script_flat_map_job(spark: SparkSession, folder: str, script: str | None = FLATTEN_SCRIPT
                        ) -> DataFrame:
    """Each distinct event line through the external flatten script (0..n lines each)."""
    m = distinct_messages(_messages(spark, folder)).select("message_id", "payload")
    out = U.script_flat_map(m, "payload", script, "message_id")
    return out.where(F.col("error").isNull()).select("message_id", "position", "line")


def json_messages_to_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed event rows from JSON messages (parse failures and rejects go elsewhere)."""
    return E.json_to_rows(_messages(spark, folder))[0]


def run_json_messages_to_rows(spark: SparkSession, messages: DataFrame, output_dir: str,
                              dead_letter_dir: str) -> None:
    """Append rows to the output table; dead-letter parse failures and rejected inserts."""
    rows, parse_fail, rejected = E.json_to_rows(messages)
    rows.write.mode("append").parquet(output_dir)
    parse_fail.write.mode("append").parquet(f"{dead_letter_dir}/parse_failures")
    rejected.write.mode("append").parquet(f"{dead_letter_dir}/rejected_inserts")


def log_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log-collector events with time, host, source, index and fields lifted out."""
    return E.log_events(_messages(spark, folder))


def error_log_job(spark: SparkSession, folder: str, shards: int = 1) -> DataFrame:
    """JSON error records for unparsable messages, written to one text file and read back."""
    out = session.scratch_path(spark, "error-log")
    recs = E.error_records(_messages(spark, folder))
    recs.select("line").repartition(shards).write.mode("overwrite").text(out)
    back = spark.read.text(out)
    return back.select(F.get_json_object("value", "$.data").alias("data"), F.col("value").alias("line"))


def quarantine_bad_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome per JSON-object event row: ok, no_key or repeated_key."""
    return E.quarantine_bad_keys(_messages(spark, folder))


def run_quarantine(spark: SparkSession, messages: DataFrame, kept_dir: str, quarantine_dir: str) -> None:
    """Write kept rows and quarantined rows (no key, repeated key) to separate outputs."""
    judged = E.quarantine_bad_keys(messages).join(
        messages.select("message_id", "publish_time", "payload").dropDuplicates(["message_id"]), "message_id")
    judged = session.materialize(judged, "quarantine")
    judged.where("outcome = 'ok'").write.mode("append").parquet(kept_dir)
    judged.where("outcome <> 'ok'").write.mode("append").parquet(quarantine_dir)


def json_schema_signatures_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nested type signature of each event document."""
    return E.json_schema_signatures(_messages(spark, folder))


def bounded_delay_watermark_job(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time watermark after each message, bounded by arrival time minus the delay."""
    return bounded_delay_trace(_messages(spark, folder), delay_seconds=60)


def batched_event_delivery_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log events delivered as concatenated JSON in batches of 10 with parallelism 4."""
    events = E.log_events(_messages(spark, folder))
    sent = deliver_batches(render_log_event(events), batch_count=10, parallelism=4)
    return sent.select("batch_id", "events", "body")


def signature_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many distinct event documents share each nested type signature (schema drift)."""
    return E.signature_counts(_messages(spark, folder))
