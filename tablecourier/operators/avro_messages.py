"""Avro message handling: unpack container payloads, conform records to a table, and
publish rows as bare Avro datums."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecourier import session
from tablecourier.functions.avro_binary import avro_string, zigzag_varint
from tablecourier.operators.coerce import coerce
from tablecourier.spec import TableSpec

UNPACKED = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("fields", T.MapType(T.StringType(), T.StringType())),
    T.StructField("field_types", T.MapType(T.StringType(), T.StringType())),
    T.StructField("error", T.StringType()),
])


def _field_types(schema) -> dict:
    out = {}
    if isinstance(schema, dict) and schema.get("type") == "record":
        for f in schema["fields"]:
            t = f["type"]
            branches = t if isinstance(t, list) else [t]
            names = [b if isinstance(b, str) else b.get("type") for b in branches]
            out[f["name"]] = next((n for n in names if n != "null"), "null")
    return out


def unpack_containers(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """One row per record of each payload's Avro container (fields as text by name), or
    one row with ``error`` for a payload that is not a complete, valid container."""
    session.ship_package(messages.sparkSession)

    def run(batches):
        from tablecourier.functions.avro_binary import AvroError, read_container

        for b in batches:
            ids, pos, fields, types, errs = [], [], [], [], []
            for mid, data in zip(b["message_id"], b["payload"]):
                try:
                    schema, recs = read_container(data)
                except (AvroError, UnicodeDecodeError, RecursionError) as e:
                    ids.append(mid), pos.append(None), fields.append(None), types.append(None)
                    errs.append(str(e) or type(e).__name__)
                    continue
                ft = _field_types(schema)
                for i, rec in enumerate(recs):
                    vals = {k: (None if v is None else str(v)) for k, v in rec.items()} \
                        if isinstance(rec, dict) else {}
                    ids.append(mid), pos.append(i), fields.append(vals), types.append(ft)
                    errs.append(None)
            yield pd.DataFrame({"message_id": ids, "position": pd.Series(pos, dtype="Int32"),
                                "fields": fields, "field_types": types, "error": errs})

    return messages.select("message_id", F.col(payload).alias("payload")).mapInPandas(run, UNPACKED)


def explode_avro_messages(messages: DataFrame, picks: dict[str, tuple[str, T.DataType]]
                          ) -> tuple[DataFrame, DataFrame]:
    """(records with picked fields, unreadable messages with their error and original
    columns). ``picks`` maps an output column to (Avro field name, Spark type)."""
    u = unpack_containers(messages)
    rows = u.where(F.col("error").isNull()).select(
        "message_id", "position",
        *[F.col("fields").getItem(name).cast(t).alias(col) for col, (name, t) in picks.items()])
    bad = u.where(F.col("error").isNotNull()).select("message_id", "error").join(
        messages.dropDuplicates(["message_id"]), "message_id")
    return rows, bad


def conform_to_table(records: DataFrame, spec: TableSpec, keep: list[str]
                     ) -> tuple[DataFrame, DataFrame]:
    """Match record columns to table columns ignoring case and coerce them.

    Returns (conformed rows: ``keep`` + table columns, failed records with a reason).
    A record column with no table column is an error for the whole input. For what converts
    see ``coerce``.
    """
    cols = [c for c in records.columns if c not in keep]
    by_lower = {c.name.lower(): c for c in spec.columns}
    unknown = [c for c in cols if c.lower() not in by_lower]
    if unknown:
        raise ValueError(f"fields {unknown} match no column of {spec.name}")
    out, fails = [], []
    for c in cols:
        target = by_lower[c.lower()]
        val, ok = coerce(F.col(c), records.schema[c].dataType, target)
        out.append(val.alias(target.name))
        fails.append(F.when(~ok, F.lit(c)))
    typed = records.select(*keep, *out, F.array_compact(F.array(*fails)).alias("_bad"))
    good = typed.where(F.size("_bad") == 0).drop("_bad")
    bad = typed.where(F.size("_bad") > 0).select(
        *keep, F.concat(F.lit("value does not convert: "), F.array_join("_bad", ", ")).alias("reason"))
    return good, bad


def avro_datum(fields: list[tuple[str, str]]) -> Column:
    """Bare Avro datum (no header) of a record whose fields are (column, 'long' or 'string')."""
    parts = [zigzag_varint(F.col(c)) if t == "long" else avro_string(F.col(c)) for c, t in fields]
    return F.concat(*parts)
