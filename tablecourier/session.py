"""Session helpers: scratch locations and small file-system operations.

Scratch data always goes under the shared folder the cluster names in
``spark.checkpoint.dir``; nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it on the context if needed."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file (manifests, schema files), replacing it."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read one small text file (manifests, schema files)."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def read_json(spark: SparkSession, path: str):
    text = read_text(spark, path)
    return json.loads(text.lstrip("﻿"))


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a path this process created earlier in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path, as Spark reports it in ``_metadata.file_path``."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString())


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write one small binary file, replacing it."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (once per application).

    The package is zipped into the checkpoint folder and added with ``addPyFile``,
    which suits clusters where the package is not installed on the workers.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for d, _dirs, files in os.walk(root):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(d, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = scratch_path(spark, "pkg") + "/tablecourier.zip"
    write_bytes(spark, target, buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(app)


def read_head(spark: SparkSession, path: str, nbytes: int) -> bytes:
    """The first ``nbytes`` bytes of a file (fewer if it is shorter)."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        bounded = jvm.org.apache.commons.io.input.BoundedInputStream(stream, nbytes)
        return bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(bounded))
    finally:
        stream.close()


def materialize(df, name: str = "stage"):
    """Write ``df`` once to a fresh table under the checkpoint folder and read it back.

    This cuts lineage like ``checkpoint()`` but runs the plan once; the table survives
    the loss of executors because it lives in the shared checkpoint folder.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def _setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def listing_tasks(spark: SparkSession):
    """List files in as many tasks as there are cores while loading; by default every folder is a task of its own."""
    return _setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", spark.sparkContext.defaultParallelism)


def arrow_batches(spark: SparkSession, most: int):
    """Hand rows to Python in batches of about ``most`` bytes; by default 10,000 rows go at once, however long their texts."""
    return _setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", most)
