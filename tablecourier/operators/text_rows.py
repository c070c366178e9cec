"""Typed rows from delimited text lines (the CSV import dialect).

Each non-blank line splits into cells (see ``functions.csv_dialect``). More cells than
columns is ``too_many_fields``; fewer set only the leading columns (``fields`` tells
how many were present). A cell equal to the null string is null; an empty cell is
null except for text columns, which keep empty text. Conversions by column type:

* BOOL: ``true`` or ``false`` in any case, blanks around ignored
* INT64: trimmed optional sign and decimal digits of any script, 64-bit range
* FLOAT64: trimmed decimal number
* NUMERIC: trimmed decimal with at most 9 fraction digits
* STRING: as is; JSON: trimmed text
* BYTES: base64
* DATE: ``y-M-d`` (optionally `` 00:00:00``) or a given pattern
* TIMESTAMP: an integer is epoch microseconds; else an ISO-8601 instant or a pattern
* ARRAY: never convertible from text

A cell that does not convert makes the row ``bad_value`` and its typed columns null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecourier.functions.csv_dialect import split_csv, unquote
from tablecourier.functions.text import java_trim, signed_long
from tablecourier.spec import ColumnSpec


def convert_cell(raw: Column, col: ColumnSpec, date_pattern: str | None = None,
                 timestamp_pattern: str | None = None, trimmed: Column | None = None
                 ) -> tuple[Column, Column]:
    """(typed value, conversion ok) for one text cell; a null cell is ok and null."""
    t = col.base_type
    s = java_trim(raw) if trimmed is None else trimmed
    if col.is_array:
        return F.lit(None).cast(col.spark_type()), raw.isNull()
    if t == "STRING":
        return raw, F.lit(True)
    if t == "JSON":
        return s, F.lit(True)
    if t == "BOOL":
        low = F.lower(s)
        return F.when(low == "true", True).when(low == "false", False), raw.isNull() | low.isin("true", "false")
    if t == "INT64":
        v = signed_long(s)
    elif t == "FLOAT64":
        v = F.when(s.rlike(r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z|\A[+-]?(NaN|Infinity)\z"),
                   s.try_cast("double"))
    elif t == "NUMERIC":
        v = F.when(s.rlike(r"\A[+-]?(\d+(\.\d{0,9})?|\.\d{1,9})\z"), s.try_cast("decimal(38,9)"))
    elif t == "BYTES":
        v = F.when(s.rlike(r"\A[A-Za-z0-9+/]*={0,2}\z") & (F.length(s) % 4 == 0),
                   F.try_to_binary(s, F.lit("base64")))
    elif t == "DATE":
        if date_pattern:
            v = F.try_to_date(s, date_pattern)
        else:
            ymd = r"\A(\d{1,4})-(\d{1,2})-(\d{1,2})( 00:00:00)?\z"
            iso = F.concat_ws("-", F.lpad(F.regexp_extract(s, ymd, 1), 4, "0"),
                              F.lpad(F.regexp_extract(s, ymd, 2), 2, "0"),
                              F.lpad(F.regexp_extract(s, ymd, 3), 2, "0"))
            v = F.when(s.rlike(ymd), F.try_to_date(iso, "yyyy-MM-dd"))
    elif t == "TIMESTAMP":
        micros = F.when(s.rlike(r"\A[+-]?\d+\z"), F.timestamp_micros(s.try_cast("bigint")))
        if timestamp_pattern:
            text = F.try_to_timestamp(s, F.lit(timestamp_pattern))
        else:
            iso = r"\A\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})\z"
            text = F.when(s.rlike(iso), F.try_to_timestamp(F.regexp_replace(s, r"(\.\d{6})\d+", "$1")))
        v = F.coalesce(micros, text)
    else:
        raise ValueError(f"no text conversion for {col.sql_type}")
    return v, raw.isNull() | v.isNotNull()


def parse_text_rows(lines: DataFrame, line: str, columns: list[ColumnSpec], delimiter: str = ",",
                    quote: str = '"', trailing_delimiter: bool = True, null_string: str | None = None,
                    keep: list[str] | None = None, date_pattern: str | None = None,
                    timestamp_pattern: str | None = None, escape: str | None = None) -> DataFrame:
    """Parse every non-blank line into ``fields``, ``error`` and one typed column per spec.

    The work is staged in projections (cells, cell texts, typed values, error) so each
    step reads the previous step's columns instead of repeating its expressions.
    """
    keep = keep or []
    cells, well_formed = split_csv(F.col(line), delimiter, quote, trailing_delimiter, escape)
    df = lines.where(F.col(line) != "").select(*keep, cells.alias("_cells"), well_formed.alias("_ok"))
    texts = []
    for i, col in enumerate(columns, 1):
        text = unquote(F.try_element_at(F.col("_cells"), F.lit(i)), quote, escape, delimiter)
        if null_string is not None:
            text = F.when(text == F.lit(null_string), F.lit(None)).otherwise(text)
        if col.base_type != "STRING" or col.is_array:
            text = F.when(text == "", F.lit(None)).otherwise(text)
        texts.append(text.alias(f"_t{i}"))
    df = df.select(*keep, F.size("_cells").alias("_n"), "_ok", *texts)
    df = df.select("*", *[java_trim(F.col(f"_t{i}")).alias(f"_s{i}") for i in range(1, len(columns) + 1)])
    typed = []
    for i, col in enumerate(columns, 1):
        val, _ = convert_cell(F.col(f"_t{i}"), col, date_pattern, timestamp_pattern, F.col(f"_s{i}"))
        typed.append(val.alias(f"_v{i}"))
    df = df.select(*keep, "_n", "_ok", *[f"_t{i}" for i in range(1, len(columns) + 1)], *typed)
    all_ok = F.lit(True)
    for i in range(1, len(columns) + 1):
        all_ok = all_ok & (F.col(f"_t{i}").isNull() | F.col(f"_v{i}").isNotNull())
    error = (F.when(~F.col("_ok"), "bad_value").when(F.col("_n") > len(columns), "too_many_fields")
             .when(~all_ok, "bad_value"))
    df = df.select(*keep, *[f"_v{i}" for i in range(1, len(columns) + 1)],
                   F.col("_n").cast("int").alias("fields"), error.alias("error"))
    return df.select(*keep, "fields", "error",
                     *[F.when(F.col("error").isNull(), F.col(f"_v{i}")).alias(c.name)
                       for i, c in enumerate(columns, 1)])
