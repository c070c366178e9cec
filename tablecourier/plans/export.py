"""Database export to self-describing Avro files, and single-table CSV export.

Layout of an export directory::

    export.json                       database manifest, written last (marks completion)
    <table>-manifest.json             files of the table with their base64 MD5
    <table>/part-*.avro               rows; an empty table still has one schema-only file

The record schema of each Avro file has a property ``tableDefinition`` with the table's
whole definition as JSON. A not-null column is a non-union field and a generated column
a null-typed field. A view has one schema-only file with the property ``viewQuery``.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablecourier import session
from tablecourier.functions.timestamps import utc_text
from tablecourier.operators.changes import snapshot
from tablecourier.plans.database import spec_to_dict
from tablecourier.spec import ColumnSpec, TableSpec, find_table, related_closure

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
DATABASE_MANIFEST = "export.json"
FORMAT_VERSION = "1.0.0"


def _avro_scalar(base: str, timestamp_mode: str):
    return {
        "BOOL": "boolean", "INT64": "long", "FLOAT64": "double", "STRING": "string", "JSON": "string",
        "BYTES": "bytes", "DATE": "string",
        "NUMERIC": {"type": "bytes", "logicalType": "decimal", "precision": 38, "scale": 9},
        "TIMESTAMP": "string" if timestamp_mode == "string" else {"type": "long",
                                                                  "logicalType": "timestamp-micros"},
    }[base]


def avro_schema(spec: TableSpec, timestamp_mode: str = "string") -> dict:
    """Avro record schema for a table; one property holds its whole definition as JSON."""
    fields = []
    for c in spec.columns:
        t = "null" if c.generated is not None else _avro_scalar(c.base_type, timestamp_mode)
        if c.generated is None and c.is_array:
            t = {"type": "array", "items": ["null", t]}
        fields.append({"name": c.name, "type": t if c.not_null or t == "null" else ["null", t]})
    return {"type": "record", "name": spec.name, "namespace": "tablecourier.export", "fields": fields,
            "tableDefinition": json.dumps({"version": FORMAT_VERSION, **spec_to_dict(spec)})}


def _encode(spark: SparkSession, c: ColumnSpec, timestamp_mode: str, table: str) -> Column:
    col = F.col(c.name)
    base = c.base_type

    def one(x: Column) -> Column:
        if base == "DATE":
            return F.date_format(x, "yyyy-MM-dd")
        if base == "TIMESTAMP":
            return F.concat(utc_text(x), F.lit("Z")) if timestamp_mode == "string" else x
        return x

    out = F.transform(col, one) if c.is_array else one(col)
    if c.not_null:
        out = F.when(col.isNull(), F.raise_error(F.lit(
            f"column {table}.{c.name} is NOT NULL but holds a null"))).otherwise(out)
    return out.alias(c.name)


def encode_for_export(spark: SparkSession, rows: DataFrame, spec: TableSpec,
                      timestamp_mode: str = "string") -> DataFrame:
    """Rows in their Avro form; generated columns carry no value."""
    cols = []
    for c in spec.columns:
        if c.generated is not None:
            cols.append(F.lit(None).alias(c.name))
        else:
            cols.append(_encode(spark, c, timestamp_mode, spec.name))
    return rows.select(*cols)


def file_checksums(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(path, base64 MD5 of the whole file) for each file, computed by the executors."""
    files = spark.read.format("binaryFile").load(paths)
    return files.select(F.col("path"), F.base64(F.unhex(F.md5(F.col("content")))).alias("md5"),
                        F.col("length"))


def _write_table(spark, rows: DataFrame, spec: TableSpec, out: str, timestamp_mode: str,
                 with_data: bool) -> int:
    data = encode_for_export(spark, rows, spec, timestamp_mode)
    if not with_data:
        data = data.limit(0)
    obs = Observation(f"export_{spec.name}")
    data = data.observe(obs, F.count(F.lit(1)).alias("rows"))
    data.write.mode("overwrite").format(AVRO).option("avroSchema", json.dumps(avro_schema(spec, timestamp_mode))) \
        .option("compression", "deflate").save(f"{out}/{spec.name}")
    return int(obs.get["rows"])


def as_of(table: DataFrame, change_log: DataFrame | None, snapshot_time: str | None) -> DataFrame:
    """The table at ``snapshot_time``: its rows with the changes committed until then."""
    if not snapshot_time:
        return table
    if change_log is None:
        raise ValueError("a snapshot time needs a change log to read the table by")
    return snapshot(table, change_log, snapshot_time).select(*table.columns)


def export_database(spark: SparkSession, tables: dict[str, DataFrame], specs: dict[str, TableSpec],
                    output_dir: str, snapshot_time: str | None = None, timestamp_mode: str = "string",
                    table_names: list[str] | None = None, export_related: bool = False,
                    change_logs: dict[str, DataFrame] | None = None, views: dict[str, str] | None = None) -> DataFrame:
    """Export every table (or the chosen ones with their related tables) to ``output_dir``.

    ``views`` maps the name of each view to its query; only the definition is exported.

    Tables outside the selection get a schema-only file. Returns (table_name, mode,
    row_count). A null in a NOT NULL column fails the job. With ``snapshot_time``, tables
    named in ``change_logs`` are read as of that instant; the others have no changes.
    """
    if timestamp_mode not in ("string", "micros"):
        raise ValueError("timestamp_mode must be string or micros")
    if export_related and not table_names:
        raise ValueError("exporting related tables needs table names")
    for n in table_names or []:
        find_table(specs, n)
    chosen = set(related_closure(specs, table_names) if export_related else
                 [find_table(specs, n).name for n in table_names] if table_names else list(specs))
    if snapshot_time:
        if not change_logs:
            raise ValueError("a snapshot time needs change logs to read the tables by")
        tables = tables | {n: as_of(tables[n], log, snapshot_time) for n, log in change_logs.items()}
    out = output_dir.rstrip("/")
    results, entries = [], []
    for name in sorted(specs):
        with_data = name in chosen
        count = _write_table(spark, tables[name], specs[name], out, timestamp_mode, with_data)
        entries.append(_write_manifest(spark, out, name))
        results.append((name, "data" if with_data else "schema_only", count))
    defined = [_write_view(spark, out, name, query) for name, query in (views or {}).items()]
    session.write_text(spark, f"{out}/{DATABASE_MANIFEST}", json.dumps(
        {"tables": entries, "views": defined, "databaseOptions": [], "snapshotTime": snapshot_time or ""}, indent=1))
    return spark.createDataFrame(results, "table_name string, mode string, row_count bigint")


def _write_manifest(spark: SparkSession, out: str, name: str) -> dict:
    """List the files of a table or view with their checksums; returns its entry in the database manifest."""
    files = [f"{name}/{f}" for f in session.list_names(spark, f"{out}/{name}") if f.endswith(".avro")]
    sums = {r.path: r.md5 for r in file_checksums(spark, [f"{out}/{f}" for f in files]).collect()} if files else {}
    qualified = {session.qualify(spark, f"{out}/{f}"): f for f in files}
    manifest = {"files": [{"name": qualified[p], "md5": m} for p, m in sorted(sums.items()) if p in qualified]}
    session.write_text(spark, f"{out}/{name}-manifest.json", json.dumps(manifest, indent=1))
    return {"name": name, "manifestFile": f"{name}-manifest.json"}


def _write_view(spark: SparkSession, out: str, name: str, query: str) -> dict:
    schema = {"type": "record", "name": name, "namespace": "tablecourier.export", "viewQuery": query,
              "fields": [{"name": "none", "type": "null"}]}
    spark.range(0, 0, 1, 1).select(F.lit(None).alias("none")).write.mode("overwrite").format(AVRO).option(
        "avroSchema", json.dumps(schema)).save(f"{out}/{name}")
    return _write_manifest(spark, out, name)


# ---------------------------------------------------------------------------------
# CSV export of one table
# ---------------------------------------------------------------------------------

def _quote(x: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"'))


def _timestamp_text(spark: SparkSession, ts: Column) -> Column:
    """RFC 3339 in UTC: no fraction when zero, else 3 or 6 digits, the fewest that hold it."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    base = utc_text(ts, digits=0)
    frac = (F.when(micros == 0, F.lit(""))
            .when(micros % 1000 == 0, F.concat(F.lit("."), F.lpad((micros / 1000).cast("bigint").cast("string"), 3, "0")))
            .otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))))
    return F.concat(base, frac, F.lit("Z"))


def csv_text(spark: SparkSession, c: ColumnSpec) -> Column:
    """Unquoted text of a column's value as the CSV export writes it (null stays null)."""
    col = F.col(c.name)
    base = c.base_type

    def one(x: Column) -> Column:
        if base == "TIMESTAMP":
            return _timestamp_text(spark, x)
        if base == "DATE":
            return F.date_format(x, "yyyy-MM-dd")
        if base == "BYTES":
            return F.regexp_replace(F.base64(x), r"[\r\n]", "")
        if base == "BOOL":
            return F.when(x, "true").when(~x, "false")
        return x.cast("string")

    if c.is_array:
        return F.to_json(F.transform(col, one))
    return one(col)


def render_csv(spark: SparkSession, rows: DataFrame, spec: TableSpec) -> DataFrame:
    """One ``line`` per row: non-null values quoted (inner quotes doubled), nulls empty."""
    cells = [F.coalesce(_quote(csv_text(spark, c)), F.lit("")) for c in spec.columns
             if c.generated is None]
    return rows.select(F.concat_ws(",", *cells).alias("line"))


def export_table_csv(spark: SparkSession, rows: DataFrame, spec: TableSpec, output_prefix: str,
                     snapshot_time: str | None = None, change_log: DataFrame | None = None) -> DataFrame:
    """Write the table's CSV lines under ``<prefix>csv/`` and ``<prefix>schema``; return the lines.

    With ``snapshot_time``, the table is read as of that instant by its ``change_log``.
    """
    lines = render_csv(spark, as_of(rows, change_log, snapshot_time), spec)
    lines.write.mode("overwrite").text(f"{output_prefix}csv")
    schema = {c.name: c.base_type if not c.is_array else f"ARRAY<{c.base_type}>"
              for c in spec.columns if c.generated is None}
    session.write_text(spark, f"{output_prefix}schema", json.dumps(schema, separators=(",", ":")))
    return spark.read.text(f"{output_prefix}csv").select(F.col("value").alias("line"))
