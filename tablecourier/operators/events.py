"""Transforms of JSON event messages: flattening, batch splitting, window joins,
log-collector events, error records, key quarantine, typed rows and type signatures.

All work on DataFrames of messages (``message_id``, ``publish_time``, ``payload``,
``attributes``) and stay inside Spark's JSON and variant expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecourier.functions.json_text import (
    flatten_members, json_failure, json_values, kind, let, member, member_string, one_object,
)
from tablecourier.sources.messages import distinct_messages


def flatten_json(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """One row per distinct message holding exactly one JSON object: member values that
    are objects or arrays become their JSON text, scalars stay as they are."""
    flat = let(one_object(F.col(payload)), lambda o: F.when(o.isNotNull(), F.to_json(flatten_members(o))))
    m = distinct_messages(messages, {"flat": flat})
    return m.where(F.col("flat").isNotNull()).select("message_id", "flat")


def explode_json_batch(messages: DataFrame, payload: str = "payload"
                       ) -> tuple[DataFrame, DataFrame]:
    """Split ``[`` + payload + ``]`` into one row per JSON value, with its position.

    Returns (elements, unparsable messages with a reason).
    """
    m = distinct_messages(messages, {"_v": json_values(F.col(payload))}).select(
        "message_id", F.col(payload).alias("payload"), "_v")
    rows = m.where(F.col("_v").isNotNull()).select(
        "message_id", F.posexplode("_v").alias("position", "_e")).select(
        "message_id", F.col("position").cast("int"), F.to_json("_e").alias("element"))
    bad = m.where(F.col("_v").isNull()).select(
        "message_id", "payload", F.lit("payload does not parse as comma-joined JSON").alias("error"))
    return rows, bad


def combine_json_lines(messages: DataFrame, duration: str = "5 minutes",
                       time_col: str = "publish_time", payload: str = "payload") -> DataFrame:
    """Per tumbling window of ``time_col``: its JSON-object lines joined with commas.

    Lines are the payloads of distinct messages holding exactly one JSON object; they
    are joined in message-id order so results repeat.
    """
    m = distinct_messages(messages, {"_is_obj": one_object(F.col(payload)).isNotNull()}).where("_is_obj")
    g = m.groupBy(F.window(time_col, duration).alias("w")).agg(
        F.count("*").alias("line_count"),
        F.array_sort(F.collect_list(F.struct("message_id", F.col(payload).alias("p")))).alias("_l"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "line_count", F.array_join(F.col("_l.p"), ",").alias("combined"))


_ISO_WITH_ZONE = (r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
                  r"(Z|z|[+-]\d{2}:?\d{2})\z")


def _iso_millis(text):
    ok = text.rlike(_ISO_WITH_ZONE)
    return F.when(ok, F.unix_millis(F.try_to_timestamp(text)))


def _metadata(obj: Column) -> Column:
    """The members of an event's ``_metadata`` object."""
    meta = member(obj, "_metadata")
    return F.when(kind(meta) == "object", F.try_variant_get(meta, "$", "map<string,variant>"))


def _event_millis(obj: Column, meta: Column) -> Column:
    return F.coalesce(_iso_millis(member_string(meta, "time")), _iso_millis(member_string(obj, "timestamp")))


def log_events(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Log-collector events: the object without ``_metadata``, plus time, host, source,
    index and fields lifted out of ``_metadata``. Bad JSON or a bad time is no error:
    the event is then the payload text and the other members are null."""
    m = distinct_messages(messages).select("message_id", F.col(payload).alias("_p"),
                                           one_object(F.col(payload)).alias("_o"))
    m = m.withColumn("_m", _metadata(F.col("_o")))
    fields = member(F.col("_m"), "fields")
    time_ms = _event_millis(F.col("_o"), F.col("_m"))
    is_obj = F.col("_o").isNotNull()
    return m.select(
        "message_id",
        F.when(is_obj, F.to_json(F.map_filter("_o", lambda k, v: k != "_metadata")))
        .otherwise(F.col("_p")).alias("event"),
        F.when(is_obj, time_ms).alias("time"),
        F.when(is_obj, member_string(F.col("_m"), "host")).alias("host"),
        F.when(is_obj, member_string(F.col("_m"), "source")).alias("source"),
        F.when(is_obj, member_string(F.col("_m"), "index")).alias("index"),
        F.when(is_obj & (kind(fields) == "object"), F.to_json(fields)).alias("fields"),
    )


def error_records(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """One JSON error record per distinct message that is not exactly one JSON object."""
    m = distinct_messages(messages, {"_err": json_failure(F.col(payload))}).select(
        F.col(payload).alias("data"), "_err")
    bad = m.where(F.col("_err").isNotNull())
    return bad.select("data", F.to_json(F.struct(
        F.col("_err").alias("message"),
        F.concat(F.lit("ValueError: "), F.col("_err"), F.lit("\n\tat parse_payload")).alias("stacktrace"),
        F.col("data"))).alias("line"))


def quarantine_bad_keys(messages: DataFrame, key: str = "event_id", payload: str = "payload"
                        ) -> DataFrame:
    """Outcome per JSON-object row: ``no_key``, ``repeated_key`` (every row of a key held by
    more than one row, copies included) or ``ok``. Rows are not deduplicated."""
    rows = messages.select("message_id", one_object(F.col(payload)).alias("_o")) \
        .where(F.col("_o").isNotNull()).select("message_id", member_string(F.col("_o"), key).alias(key))
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
    j = rows.join(counts, key, "left")
    return j.select("message_id", key, F.when(F.col(key).isNull(), "no_key")
                    .when(F.col("_n") > 1, "repeated_key").otherwise("ok").alias("outcome"))


# Target columns of typed event rows.
EVENT_ROW_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()), T.StructField("type", T.StringType()),
    T.StructField("store_no", T.LongType()), T.StructField("ail_loc_cd", T.StringType()),
    T.StructField("upc", T.LongType()), T.StructField("qty", T.LongType()),
    T.StructField("price", T.DoubleType()),
])


def _typed_member(obj: Column, f: T.StructField) -> Column:
    """struct(value, bad) for one target column from a JSON object's member."""
    def by_kind(v: Column, k: Column) -> Column:
        present = v.isNotNull() & (k != "VOID")
        if isinstance(f.dataType, T.StringType):
            ok, val = k == "STRING", F.try_variant_get(v, "$", "string")
        elif isinstance(f.dataType, (T.LongType, T.IntegerType)):
            ok = k.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
            val = F.try_variant_get(v, "$", f.dataType.simpleString())
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            ok = k.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")
            val = F.try_variant_get(v, "$", "double")
        else:
            raise ValueError(f"unsupported target type {f.dataType}")
        return F.struct(F.when(present & ok, val).alias("v"), (present & ~ok).alias("bad"))

    return let(member(obj, f.name), lambda v: let(F.schema_of_variant(v), lambda k: by_kind(v, k)))


def json_to_rows(messages: DataFrame, schema: T.StructType = EVENT_ROW_SCHEMA,
                 payload: str = "payload") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Typed rows from JSON-object messages: (rows, parse failures, rejected inserts).

    Members match columns by exact name; missing or null gives null. Text columns need
    JSON strings, integer columns JSON integers in range, double columns any number;
    any other value rejects the row, which is returned as JSON with the failing columns.
    Each payload is parsed once into one struct holding every typed value.
    """
    typed, parse_fail = _typed_rows(messages, schema, payload)
    names = [f.name for f in schema.fields]
    rows = typed.where(F.size("_bad") == 0).select(*[F.col(f"_r.{n}.v").alias(n) for n in names])
    rejected = typed.where(F.size("_bad") > 0).select(
        "message_id", F.col("payload").alias("row_json"),
        F.concat(F.lit("value does not fit column: "), F.array_join("_bad", ", ")).alias("error"))
    return rows, parse_fail, rejected


def timed_rows(messages: DataFrame, schema: T.StructType = EVENT_ROW_SCHEMA, payload: str = "payload") -> DataFrame:
    """The rows of ``json_to_rows`` with ``message_id``, ``publish_time`` and ``seen_at``.

    ``seen_at`` is the event's own time as its log event has it, or else the publish time.
    """
    typed, _ = _typed_rows(messages, schema, payload)
    return typed.where(F.size("_bad") == 0).select(
        "message_id", "publish_time", F.coalesce(F.timestamp_millis("_r._millis"), "publish_time").alias("seen_at"),
        *[F.col(f"_r.{f.name}.v").alias(f.name) for f in schema.fields])


def _typed_rows(messages: DataFrame, schema: T.StructType, payload: str) -> tuple[DataFrame, DataFrame]:
    """Distinct object messages with typed values ``_r`` and misfitting columns ``_bad``, and parse failures."""
    attrs = ["attributes"] if "attributes" in messages.columns else []
    names = [f.name for f in schema.fields]

    def convert(obj: Column) -> Column:
        parts = [_typed_member(obj, f).alias(f.name) for f in schema.fields]
        millis = let(_metadata(obj), lambda meta: _event_millis(obj, meta))
        return F.when(obj.isNotNull(), F.struct(*parts, millis.alias("_millis")))

    m = distinct_messages(messages, {"_r": let(one_object(F.col(payload)), convert)}).select(
        "message_id", "publish_time", F.col(payload).alias("payload"), *attrs, "_r")
    parse_fail = m.where(F.col("_r").isNull()).select(
        "message_id", "publish_time", "payload", *attrs, json_failure(F.col("payload")).alias("error"))
    bad = F.array_compact(F.array(*[F.when(F.col(f"_r.{n}.bad"), F.lit(n)) for n in names]))
    typed = m.where(F.col("_r").isNotNull()).select("message_id", "publish_time", "payload", "_r", bad.alias("_bad"))
    return typed, parse_fail


def json_schema_signatures(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Per distinct message holding one JSON value: its nested type signature.

    Arrays whose elements share a type collapse to ``ARRAY<type>``; differing element
    types give ``ARRAY<VARIANT>``. Numbers with a fraction show as DECIMAL.
    """
    sig = let(json_values(F.col(payload)),
              lambda vs: F.when(F.size(vs) == 1, F.schema_of_variant(F.element_at(vs, 1))))
    m = distinct_messages(messages, {"signature": sig})
    return m.where(F.col("signature").isNotNull()).select("message_id", "signature")


def signature_counts(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """How many distinct messages share each type signature."""
    return json_schema_signatures(messages, payload).groupBy("signature").agg(
        F.count("*").alias("documents"))
