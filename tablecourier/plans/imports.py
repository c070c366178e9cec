"""Database import from an export directory, checksum verification, and CSV import.

Import order: verify every listed file's MD5 (a mismatch or missing file stops the
job before anything loads), create tables missing from the target from the first
data file's embedded definition (existing definitions are kept), load parents before
children by upsert on the primary key, recompute generated columns, then evaluate
foreign keys, unique indexes and row rules and report their violations.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecourier import session
from tablecourier.functions.avro_binary import AvroError, _read, _Reader, MAGIC
from tablecourier.operators.coerce import coerce
from tablecourier.operators.text_rows import parse_text_rows
from tablecourier.operators.validate import check_references, check_rows, check_unique, rules_from_spec
from tablecourier.plans.database import FolderDatabase, spec_from_dict
from tablecourier.plans.export import AVRO, DATABASE_MANIFEST, file_checksums
from tablecourier.sources.text import quoted_records
from tablecourier.spec import ColumnSpec, TableSpec, find_table, parent_first_order


def _manifest_entries(spark: SparkSession, export_dir: str, kinds=("tables", "views")) -> list[tuple[str, str, str | None]]:
    """(table or view, file relative to the export directory, md5 or None) for every listed file."""
    root = export_dir.rstrip("/")
    db = session.read_json(spark, f"{root}/{DATABASE_MANIFEST}")
    out = []
    for t in (entry for kind in kinds for entry in db.get(kind, [])):
        name = t["name"]
        mf = t.get("manifestFile") or t.get("manifest_file")
        if mf:
            m = session.read_json(spark, f"{root}/{mf}")
            for f in m.get("files", []):
                out.append((name, f["name"], f.get("md5") or None))
        for f in t.get("dataFiles", t.get("data_files", [])):
            out.append((name, f, None))
    return out


def verify_checksums(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per listed file: ``ok``, ``mismatch``, ``missing`` or ``unchecked`` (no checksum listed)."""
    root = export_dir.rstrip("/")
    entries = _manifest_entries(spark, root)
    listed = spark.createDataFrame(
        [(t, f, m, session.qualify(spark, f"{root}/{f}")) for t, f, m in entries],
        "table_name string, file string, md5 string, path string")
    folders = sorted({f"{root}/{f.rsplit('/', 1)[0]}" if "/" in f else root for _, f, _ in entries})
    present = [d for d in folders if session.exists(spark, d)]
    if present:
        actual = file_checksums(spark, present).select(F.col("path").alias("_p"), F.col("md5").alias("_m"))
    else:
        actual = spark.createDataFrame([], "_p string, _m string")
    j = listed.join(actual, F.col("path") == F.col("_p"), "left")
    status = (F.when(F.col("_p").isNull(), "missing").when(F.col("md5").isNull(), "unchecked")
              .when(F.col("md5") == F.col("_m"), "ok").otherwise("mismatch"))
    return j.select("table_name", "file", status.alias("status"))


def require_valid_files(statuses: DataFrame) -> None:
    bad = statuses.where(F.col("status").isin("mismatch", "missing")).limit(5).collect()
    if bad:
        raise RuntimeError("export files fail verification: " +
                           ", ".join(f"{r.file} ({r.status})" for r in bad))


# ---------------------------------------------------------------------------------
# embedded definitions
# ---------------------------------------------------------------------------------

def embedded_schema(spark: SparkSession, path: str) -> dict:
    """The writer schema in an Avro file's header (only the header is read)."""
    size = 1 << 16
    while True:
        data = session.read_head(spark, path, size)
        try:
            r = _Reader(data)
            if r.take(4) != MAGIC:
                raise ValueError(f"{path} is not an Avro file")
            meta = _read(r, {"type": "map", "values": "bytes"}, {})
            return json.loads(meta["avro.schema"].decode("utf-8"))
        except AvroError:
            if len(data) < size:
                raise
            size *= 4


def spec_from_avro(schema: dict) -> TableSpec:
    """The table definition in an exported schema, or one inferred from the fields of another producer's."""
    if "tableDefinition" in schema:
        return spec_from_dict(json.loads(schema["tableDefinition"]))
    columns = tuple(ColumnSpec(f["name"], _infer_sql_type(f["type"]),
                               not (isinstance(f["type"], list) and "null" in f["type"])) for f in schema["fields"])
    return TableSpec(schema["name"], columns, ())


def _infer_sql_type(t) -> str:
    """SQL type of a plain Avro field: ints are INT64, floats FLOAT64, dates DATE."""
    if isinstance(t, list):
        t = next(b for b in t if b != "null")
    if isinstance(t, dict):
        lt = t.get("logicalType")
        if lt in ("timestamp-micros", "timestamp-millis"):
            return "TIMESTAMP"
        if lt == "date":
            return "DATE"
        if lt == "decimal":
            return "NUMERIC"
        if t.get("type") == "array":
            return f"ARRAY<{_infer_sql_type(t['items'])}>"
        t = t.get("type")
    return {"boolean": "BOOL", "int": "INT64", "long": "INT64", "float": "FLOAT64", "double": "FLOAT64",
            "string": "STRING(MAX)", "bytes": "BYTES(MAX)"}[t]


# ---------------------------------------------------------------------------------
# loading
# ---------------------------------------------------------------------------------

def _decode(c: ColumnSpec, source: T.DataType) -> Column:
    col = F.col(c.name)
    base = c.base_type

    def readable(x: Column, value: Column) -> Column:
        bad = F.raise_error(F.concat(F.lit(f"column {c.name} holds no {base}: "), x.cast("string")))
        return F.when(x.isNotNull() & value.isNull(), bad).otherwise(value)

    def one(x: Column) -> Column:
        if base == "TIMESTAMP" and isinstance(getattr(source, "elementType", source), T.TimestampType):
            return x  # as text, an instant in a repeated hour of the session's zone would move
        if base == "TIMESTAMP":
            return readable(x, F.when(x.cast("string").rlike(r"\A-?\d+\z"), F.timestamp_micros(x.try_cast("bigint")))
                            .otherwise(F.try_to_timestamp(x.cast("string"))))
        if base == "DATE":
            return readable(x, F.try_to_date(x.cast("string"), "yyyy-MM-dd"))
        return x.cast(SQL_ELEMENT[base])

    out = F.transform(col, one) if c.is_array else one(col)
    return out.cast(c.spark_type()).alias(c.name)


SQL_ELEMENT = {"INT64": "bigint", "FLOAT64": "double", "STRING": "string", "JSON": "string",
               "BYTES": "binary", "NUMERIC": "decimal(38,9)", "BOOL": "boolean"}


def with_generated(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Recompute generated columns from their expressions, in dependency order."""
    pending = [c for c in spec.columns if c.generated is not None]
    done: set[str] = set()
    gen_names = {c.name for c in pending}
    while pending:
        ready = [c for c in pending
                 if not (set(re.findall(r"[A-Za-z_][A-Za-z0-9_]*", c.generated)) & (gen_names - done - {c.name}))]
        if not ready:
            raise ValueError(f"generated columns of {spec.name} depend on each other in a cycle")
        for c in ready:
            rows = rows.withColumn(c.name, F.expr(c.generated).cast(c.spark_type()))
            done.add(c.name)
        pending = [c for c in pending if c.name not in done]
    return rows.select(*spec.column_names)


def upsert_rows(existing: DataFrame, incoming: DataFrame, key: list[str], keep: Collection[str] = ()) -> DataFrame:
    """Upsert by key: an incoming row wins over the existing one, but for the columns to ``keep``.

    Of incoming rows with one key the largest by its values wins, so reruns agree.
    """
    cols = existing.columns
    both = existing.select(*cols, F.lit(0).alias("_src")).unionByName(
        incoming.select(*cols, F.lit(1).alias("_src")))
    others = [c for c in cols if c not in key]
    kept = [F.max(F.when(F.col("_src") == 0, F.struct(*keep))).alias("_old")] if keep else []
    g = both.groupBy(*key).agg(F.max(F.struct("_src", *others)).alias("_r"), *kept)
    return g.select(*key, *[F.col(f"_old.{c}" if c in keep else f"_r.{c}").alias(c) for c in others]).select(*cols)


def load_rows(target: FolderDatabase, spec: TableSpec, rows: DataFrame, keep: Collection[str] = ()) -> None:
    """Upsert ``rows`` (stored columns) into the target table, recomputing generated ones.

    The columns to ``keep`` stay as they are in existing rows and are null in new ones.
    """
    full = with_generated(rows, spec)
    existing = full.limit(0) if target.is_empty(spec.name) else target.read(spec.name)
    if not spec.key_columns:
        return target.write(spec.name, existing.union(full))
    merged = upsert_rows(existing, full, spec.key_columns, keep)
    target.write(spec.name, with_generated(merged, spec) if keep else merged)


@dataclass
class ImportReport:
    counts: DataFrame       # table_name, row_count
    checksums: DataFrame    # table_name, file, status
    references: DataFrame   # table_name, rule, row_key
    unique: DataFrame       # table_name, index_name, key_text, copies
    rows: DataFrame         # table_name, row_key, broken


def import_database(spark: SparkSession, export_dir: str, target: FolderDatabase) -> ImportReport:
    """Load an export directory into ``target`` and report constraint violations.

    Views are created after the tables, whatever order they are listed in.
    """
    root = export_dir.rstrip("/")
    statuses = verify_checksums(spark, root)
    require_valid_files(statuses)
    files: dict[str, list[str]] = {}
    for t, f, _ in _manifest_entries(spark, root, ("tables",)):
        files.setdefault(t, []).append(f"{root}/{f}")
    specs: dict[str, TableSpec] = {}
    for name, paths in files.items():
        if target.has(name):
            specs[name] = target.spec(name)
        else:
            specs[name] = spec_from_avro(embedded_schema(spark, paths[0]))
            target.create(specs[name])
    for name in parent_first_order(specs):
        spec = specs[name]
        data = spark.read.format(AVRO).load(files[name])
        stored = [c for c in spec.columns if c.generated is None]
        load_rows(target, spec, data.select(*[_decode(c, data.schema[c.name].dataType) for c in stored]))
    views = _manifest_entries(spark, root, ("views",))
    target.create_views({name: embedded_schema(spark, f"{root}/{f}")["viewQuery"] for name, f, _ in views})
    db = {n: target.read(n) for n in specs}
    parts = [db[n].select(F.lit(n).alias("table_name")) for n in sorted(specs)]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    names = spark.createDataFrame([(n,) for n in sorted(specs)], "table_name string")
    grouped = union.groupBy("table_name").agg(F.count("*").alias("row_count"))
    counts = session.materialize(names.join(grouped, "table_name", "left").select(
        "table_name", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")),
        "import-counts")
    return ImportReport(counts, statuses, check_references(db, specs), check_unique(db, specs),
                        check_rows(db, specs, rules_from_spec(specs)))


def import_avro(spark: SparkSession, files: str | list[str], target: FolderDatabase, table: str) -> None:
    """Upsert Avro files of another producer into an existing table, which keeps its definition.

    Fields match columns by name, ignoring case. A field without a column, or a value that does
    not convert (see ``coerce``), fails the job. Columns without a field keep their values.
    """
    spec, records = target.spec(table), spark.read.format(AVRO).load(files)
    found = {spec.column(f.name).name: f for f in records.schema.fields}
    if set(spec.key_columns) - found.keys():
        raise ValueError(f"the files lack key columns of {spec.name}")
    stored, values = [c for c in spec.columns if c.generated is None], []
    for column in stored:
        field, value = found.get(column.name), F.lit(None)
        if field is not None:
            value, fine = coerce(F.col(field.name), field.dataType, column)
            problem = F.concat(F.lit(f"field {field.name} does not convert to {column.sql_type}: "), F.to_json(F.struct(field.name)))
            value = F.when(fine, value).otherwise(F.raise_error(problem))
        values.append(value.cast(column.spark_type()).alias(column.name))
    load_rows(target, spec, records.select(*values), [c.name for c in stored if c.name not in found])


# ---------------------------------------------------------------------------------
# CSV import
# ---------------------------------------------------------------------------------

def read_import_manifest(spark: SparkSession, path: str) -> list[dict]:
    """Tables of a text import manifest (the file may start with a byte-order mark)."""
    m = session.read_json(spark, path)
    out = []
    for t in m.get("tables", []):
        out.append({"table": t.get("table_name") or t.get("tableName"),
                    "patterns": t.get("file_patterns") or t.get("filePatterns") or [],
                    "columns": [(c.get("column_name") or c.get("columnName"),
                                 c.get("type_name") or c.get("typeName"))
                                for c in t.get("columns", [])]})
    return out


def import_csv(spark: SparkSession, manifest_path: str, target: FolderDatabase, delimiter: str = ",",
               quote: str = '"', trailing_delimiter: bool = True, null_string: str | None = None,
               date_pattern: str | None = None, timestamp_pattern: str | None = None, escape: str | None = None,
               multiline: bool = False) -> DataFrame:
    """Load headerless CSV files into existing tables, parents first, with typed conversion.

    Rows are upserted by key. Columns that the manifest does not list keep their values, and
    are null in new rows. With ``multiline``, quoted cells may hold line breaks. Fails on an unknown table or column, a listed generated column, a missing column
    list when the table has generated columns, an array column, a cell that does not
    convert, or a line with too many fields. Returns (table_name, row_count).
    """
    entries = read_import_manifest(spark, manifest_path)
    specs = target.specs()
    plan = {}
    for e in entries:
        spec = find_table(specs, e["table"])
        if e["columns"]:
            cols = [spec.column(n) for n, _ in e["columns"]]
            if any(c.generated is not None for c in cols):
                raise ValueError(f"generated columns of {spec.name} cannot be imported")
        else:
            if any(c.generated is not None for c in spec.columns):
                raise ValueError(f"{spec.name} has generated columns; list the columns to import")
            cols = list(spec.columns)
        if set(spec.key_columns) - {c.name for c in cols}:
            raise ValueError(f"the key columns of {spec.name} must be listed")
        if any(c.is_array for c in cols):
            raise ValueError(f"array columns of {spec.name} cannot be imported from text")
        plan[spec.name] = (spec, cols, e["patterns"])
    order = [n for n in parent_first_order(specs) if n in plan]
    counts = []
    for name in order:
        spec, cols, patterns = plan[name]
        lines = quoted_records(spark, patterns, quote, escape) if multiline else spark.read.text(patterns)
        lines = lines.withColumnRenamed("value", "line")
        parsed = parse_text_rows(lines, "line", cols, delimiter, quote, trailing_delimiter, null_string,
                                 date_pattern=date_pattern, timestamp_pattern=timestamp_pattern, escape=escape)
        listed = {c.name for c in cols}
        stored = [c for c in spec.columns if c.generated is None]
        failure = F.raise_error(F.concat(F.lit(f"cannot import a line into {name}: "), F.col("error")))
        out = []
        for i, c in enumerate(stored):
            v = F.col(c.name) if c.name in listed else F.lit(None).cast(c.spark_type())
            if i == 0:
                v = F.when(F.col("error").isNotNull(), failure).otherwise(v)
            out.append(v.alias(c.name))
        load_rows(target, spec, parsed.select(*out), [c.name for c in stored if c.name not in listed])
        counts.append((name, target.read(name).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
