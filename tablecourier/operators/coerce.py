"""Values of one schema as values of another: what a field of a record may become in a table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecourier.functions.text import signed_long
from tablecourier.spec import ColumnSpec

ISO_INSTANT = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"


def coerce(value: Column, source: T.DataType, target: ColumnSpec) -> tuple[Column, Column]:
    """The value as the target column's type, and whether it converts; null is fine and stays null.

    Text becomes an integer if it is one, a timestamp if it is an ISO-8601 instant with a zone,
    and true if it reads ``true``. Numbers and times become text. Arrays keep their order, their
    repeated items and their nulls, and convert only if all items do.
    """
    if target.is_array or isinstance(source, T.ArrayType):
        if not (target.is_array and isinstance(source, T.ArrayType)):
            return F.lit(None).cast(target.spark_type()), value.isNull()
        item = replace(target, sql_type=target.base_type)
        items = F.transform(value, lambda x: coerce(x, source.elementType, item)[0])
        fine = F.forall(value, lambda x: coerce(x, source.elementType, item)[1])
        return items.cast(target.spark_type()), F.coalesce(fine, value.isNull())
    base, text = target.base_type, isinstance(source, T.StringType)
    if base == "TIMESTAMP" and text:
        out = F.when(value.rlike(ISO_INSTANT), F.try_to_timestamp(F.regexp_replace(value, r"(\.\d{6})\d+", "$1")))
    elif base == "INT64" and text:
        out = signed_long(value)
    elif base == "INT64" and isinstance(source, (T.DoubleType, T.FloatType, T.DecimalType)):
        whole = value.try_cast("bigint")
        out = F.when(whole == value, whole)
    elif base == "BOOL" and text:
        out = F.lower(value) == "true"
    else:
        out = value.try_cast(target.spark_type())
    return out, value.isNull() | out.isNotNull()
