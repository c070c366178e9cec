"""Rows to keyed JSON entities with typed properties, and back.

An entity is ``{"key": {"partitionId": {"namespaceId": ns}, "path": [{"kind": k,
"name": key}]}, "properties": {...}}``. Each property is typed: ``stringValue``,
``integerValue`` (decimal text), ``doubleValue``, ``booleanValue``,
``timestampValue`` (RFC 3339 UTC) or ``nullValue``. Strings longer than the indexed
limit (1500 bytes) carry ``excludeFromIndexes``. A row whose key is null, empty or
longer than the limit gets no entity and comes back with a ``cause``; so does a
row with a value of an unsupported type. Dates and decimals are kept as text.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecourier.functions.timestamps import utc_text

INDEXED_LIMIT = 1500


def _property(c: str, dtype: T.DataType) -> Column | None:
    """Typed JSON of a column's value; None if its type has no property type."""
    col = F.col(c)
    if isinstance(dtype, T.StringType):
        v = F.struct(col.alias("stringValue"),
                     F.when(F.octet_length(col) > INDEXED_LIMIT, F.lit(True)).alias("excludeFromIndexes"))
    elif isinstance(dtype, (T.DateType, T.DecimalType)):
        v = F.struct(col.cast("string").alias("stringValue"))
    elif isinstance(dtype, (T.LongType, T.IntegerType)):
        v = F.struct(col.cast("string").alias("integerValue"))
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        v = F.struct(col.cast("double").alias("doubleValue"))
    elif isinstance(dtype, T.BooleanType):
        v = F.struct(col.alias("booleanValue"))
    elif isinstance(dtype, T.TimestampType):
        v = F.struct(F.concat(utc_text(col), F.lit("Z")).alias("timestampValue"))
    else:
        return None
    return F.when(col.isNull(), F.lit('{"nullValue":null}')).otherwise(F.to_json(v))


def rows_to_entities(rows: DataFrame, kind: str, key_column: str, namespace: str = "") -> DataFrame:
    """(key, entity JSON, cause): cause is set, and entity null, for rows that make no entity."""
    props = [c for c in rows.columns if c != key_column]
    typed = {c: _property(c, rows.schema[c].dataType) for c in props}
    key = F.col(key_column).cast("string")
    cause = (F.when(key.isNull(), "key is null").when(key == "", "key is empty")
             .when(F.octet_length(key) > INDEXED_LIMIT, "key is longer than the indexed limit"))
    for c in props:
        if typed[c] is None:  # a null needs no type
            cause = cause.when(F.col(c).isNotNull(), f"{c} has the unsupported type {rows.schema[c].dataType.simpleString()}")
    body = F.concat(
        F.lit('{"key":'),
        F.to_json(F.struct(F.struct(F.lit(namespace).alias("namespaceId")).alias("partitionId"),
                           F.array(F.struct(F.lit(kind).alias("kind"), key.alias("name"))).alias("path"))),
        F.lit(',"properties":{'),
        F.concat_ws(",", *[F.concat(F.lit(json.dumps(c) + ":"), F.lit('{"nullValue":null}') if v is None else v)
                           for c, v in typed.items()]),
        F.lit("}}"))
    return rows.select(key.alias("key"), F.when(cause.isNull(), body).alias("entity"), cause.alias("cause"))


def entities_to_rows(entities: DataFrame, schema: T.StructType, key_column: str) -> DataFrame:
    """Rows back from entity JSON, typed by ``schema`` (key from the path's name)."""
    e = F.col("entity")
    cols = [F.get_json_object(e, "$.key.path[0].name").alias(key_column)]
    for f in schema.fields:
        if f.name == key_column:
            continue
        base = f"$.properties.{f.name}"
        if isinstance(f.dataType, (T.StringType, T.DateType, T.DecimalType)):
            v = F.get_json_object(e, f"{base}.stringValue").cast(f.dataType)
        elif isinstance(f.dataType, (T.LongType, T.IntegerType)):
            v = F.get_json_object(e, f"{base}.integerValue").cast(f.dataType)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            v = F.get_json_object(e, f"{base}.doubleValue").cast(f.dataType)
        elif isinstance(f.dataType, T.BooleanType):
            v = F.get_json_object(e, f"{base}.booleanValue").cast("boolean")
        elif isinstance(f.dataType, T.TimestampType):
            v = F.try_to_timestamp(F.get_json_object(e, f"{base}.timestampValue"))
        else:
            raise TypeError(f"no entity property type for {f.dataType}")
        cols.append(v.alias(f.name))
    return entities.where(e.isNotNull()).select(*cols)
