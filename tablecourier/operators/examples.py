"""Rows serialised as feature records, written to record files by the executors.

Integers and booleans become int64 lists, doubles float lists (32-bit, rounded to
nearest), text and bytes bytes lists; null columns are left out. Each task writes
one record file (under a temporary name, then moved into place).
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tablecourier import session

_KINDS = {T.LongType: "int64_list", T.IntegerType: "int64_list", T.ShortType: "int64_list",
          T.ByteType: "int64_list", T.BooleanType: "int64_list", T.DoubleType: "float_list",
          T.FloatType: "float_list", T.StringType: "bytes_list", T.BinaryType: "bytes_list"}

FILES = T.StructType([T.StructField("file", T.StringType()), T.StructField("records", T.LongType())])


def feature_kinds(schema: T.StructType) -> dict[str, str]:
    out = {}
    for f in schema.fields:
        kind = _KINDS.get(type(f.dataType))
        if kind is None:
            raise ValueError(f"column {f.name} of type {f.dataType.simpleString()} has no feature kind")
        out[f.name] = kind
    return out


def write_examples(rows: DataFrame, output_dir: str) -> DataFrame:
    """Write one record file per partition; returns (file, records), materialized once."""
    kinds = feature_kinds(rows.schema)
    spark = rows.sparkSession
    session.ship_package(spark)
    base = session.qualify(spark, output_dir).rstrip("/")
    run = uuid.uuid4().hex[:8]

    def write(batches):
        from pyspark import TaskContext

        from tablecourier.functions.records import example, frame
        from tablecourier.sinks.windowed import _arrow_fs

        fs, root = _arrow_fs(base)
        fs.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"part-{part:05d}-{run}.tfrecord"
        tmp = f"{root}/.{name}.{uuid.uuid4().hex}.tmp"
        n = 0
        with fs.open_output_stream(tmp, compression=None) as fh:
            for b in batches:
                for rec in b.to_pylist():
                    feats = []
                    for c, k in kinds.items():
                        v = rec[c]
                        if v is None:
                            continue
                        if k == "int64_list":
                            v = int(v)
                        elif k == "bytes_list" and isinstance(v, str):
                            v = v.encode("utf-8")
                        feats.append((c, k, v))
                    fh.write(frame(example(feats)))
                    n += 1
        fs.move(tmp, f"{root}/{name}")
        yield pa.RecordBatch.from_pydict({"file": [name], "records": [n]})

    return session.materialize(rows.mapInArrow(write, FILES), "record-files")


DECODED = T.StructType([
    T.StructField("record", T.LongType()), T.StructField("file", T.StringType()),
    T.StructField("feature", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("int_value", T.LongType()), T.StructField("float_value", T.FloatType()),
    T.StructField("bytes_value", T.BinaryType()),
])


def read_examples(spark, output_dir: str, files: DataFrame) -> DataFrame:
    """Decode every record of the written files: one row per record and feature."""
    session.ship_package(spark)
    base = session.qualify(spark, output_dir).rstrip("/")

    def read(batches):
        from tablecourier.functions.records import parse_example, unframe
        from tablecourier.sinks.windowed import _arrow_fs

        fs, root = _arrow_fs(base)
        for b in batches:
            out = []
            for name in b["file"].to_pylist():
                with fs.open_input_stream(f"{root}/{name}", compression=None) as fh:
                    data = fh.read()
                for i, rec in enumerate(unframe(data)):
                    for feat, kind, vals in parse_example(rec):
                        for v in vals:
                            out.append((i, name, feat, kind, v if kind == "int64_list" else None,
                                        v if kind == "float_list" else None,
                                        v if kind == "bytes_list" else None))
            columns = zip(*out) if out else [()] * len(DECODED.fields)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    arrow = to_arrow_schema(DECODED)
    return files.select("file").mapInArrow(read, DECODED)
