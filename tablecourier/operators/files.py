"""Bulk compression and decompression of files, one task per group of files.

Files are listed with Spark's binary-file source (content is not read there); each
task streams its files through the codec with pyarrow file systems, so file size is
not bounded by row size. Outputs are written under a temporary name, then moved.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecourier import session
from tablecourier.sinks.windowed import _arrow_fs

# Codec of each file extension.
CODECS = {".gz": "gzip", ".bz2": "bzip2", ".zip": "zip", ".deflate": "deflate"}
EXTENSION = {v: k for k, v in CODECS.items()}

COMPRESSED = T.StructType([
    T.StructField("input_path", T.StringType()), T.StructField("output_file", T.StringType()),
    T.StructField("original_bytes", T.LongType()), T.StructField("error", T.StringType()),
])
DECOMPRESSED = T.StructType([
    T.StructField("input_file", T.StringType()), T.StructField("output_file", T.StringType()),
    T.StructField("ok", T.BooleanType()), T.StructField("error", T.StringType()),
])


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    return spark.read.format("binaryFile").load(pattern).select("path", "length")


def _name_of(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def _compressor(codec: str):
    import bz2
    import zlib

    if codec == "gzip":
        return zlib.compressobj(9, zlib.DEFLATED, 31)
    if codec == "deflate":
        return zlib.compressobj(9, zlib.DEFLATED, 15)
    if codec == "bzip2":
        return bz2.BZ2Compressor()
    raise ValueError(f"unsupported codec {codec}")


def bulk_compress(spark: SparkSession, pattern: str, output_dir: str, codec: str = "gzip",
                  chunk_bytes: int = 1 << 22) -> DataFrame:
    """Compress every file matching ``pattern`` into ``output_dir`` as base name + extension.

    Returns (input_path, output_file, original_bytes, error); unreadable files get an
    error and no output. Two inputs with the same base name are refused.
    """
    if codec not in EXTENSION or codec == "zip":
        raise ValueError(f"unsupported codec {codec}")
    ext = EXTENSION[codec]
    files = list_files(spark, pattern).withColumn(
        "output_file", F.concat(F.regexp_extract("path", r"([^/]+)$", 1), F.lit(ext)))
    clash = files.groupBy("output_file").count().where("count > 1").limit(1).collect()
    if clash:
        raise ValueError(f"several inputs would be written as {clash[0].output_file}")
    session.ship_package(spark)
    out = session.qualify(spark, output_dir).rstrip("/")

    def run(batches):
        import uuid

        from tablecourier.operators.files import _compressor
        ofs, oroot = _arrow_fs(out)
        ofs.create_dir(oroot, recursive=True)
        for b in batches:
            rows = []
            for path, name in zip(b["path"], b["output_file"]):
                try:
                    ifs, ipath = _arrow_fs(path)
                    tmp = f"{oroot}/.{name}.{uuid.uuid4().hex}.tmp"
                    size = 0
                    comp = _compressor(codec)
                    with ifs.open_input_stream(ipath, compression=None) as src, ofs.open_output_stream(tmp, compression=None) as dst:
                        while True:
                            chunk = src.read(chunk_bytes)
                            if not chunk:
                                break
                            size += len(chunk)
                            dst.write(comp.compress(chunk))
                        dst.write(comp.flush())
                    ofs.move(tmp, f"{oroot}/{name}")
                    rows.append((path, name, size, None))
                except OSError as e:
                    rows.append((path, None, None, f"{type(e).__name__}: {e}"))
            yield pd.DataFrame(rows, columns=["input_path", "output_file", "original_bytes", "error"]) \
                .astype({"original_bytes": "Int64"})

    return session.materialize(files.select("path", "output_file").mapInPandas(run, COMPRESSED), "compressed")


def bulk_decompress(spark: SparkSession, pattern: str, output_dir: str, chunk_bytes: int = 1 << 22
                    ) -> DataFrame:
    """Decompress files by their extension's codec and strip the extension.

    Returns (input_file, output_file, ok, error); a file whose content does not decode
    with its codec, or without a known extension, is not written. Of several good files
    that would get one name, none is.
    """
    files = list_files(spark, pattern)
    session.ship_package(spark)
    out = session.qualify(spark, output_dir).rstrip("/")

    def run(batches):
        import bz2
        import uuid
        import zipfile
        import zlib

        ofs, oroot = _arrow_fs(out)
        ofs.create_dir(oroot, recursive=True)
        for b in batches:
            rows = []
            for path in b["path"]:
                name = _name_of(path)
                ext = next((e for e in CODECS if name.endswith(e)), None)
                if ext is None:
                    rows.append((path, None, None, False, "no known compression extension"))
                    continue
                target = name[: -len(ext)]
                tmp = f"{oroot}/.{target}.{uuid.uuid4().hex}.tmp"
                try:
                    ifs, ipath = _arrow_fs(path)
                    codec = CODECS[ext]
                    if codec == "zip":
                        with ifs.open_input_file(ipath) as src:
                            with zipfile.ZipFile(src) as z:
                                members = z.namelist()
                                if len(members) != 1:
                                    raise ValueError("zip archive must hold exactly one file")
                                with z.open(members[0]) as member, ofs.open_output_stream(tmp, compression=None) as dst:
                                    while chunk := member.read(chunk_bytes):
                                        dst.write(chunk)
                    else:
                        start = {"gzip": lambda: zlib.decompressobj(31), "deflate": lambda: zlib.decompressobj(15),
                                 "bzip2": bz2.BZ2Decompressor}[codec]
                        dec = start()
                        with ifs.open_input_stream(ipath, compression=None) as src, ofs.open_output_stream(tmp, compression=None) as dst:
                            while chunk := src.read(chunk_bytes):
                                while chunk:
                                    if dec.eof:  # another member follows; gzip files may end in zeros
                                        chunk = chunk.lstrip(b"\0") if codec == "gzip" else chunk
                                        if not chunk:
                                            break
                                        dec = start()
                                    dst.write(dec.decompress(chunk))
                                    chunk = dec.unused_data if dec.eof else b""
                            if not dec.eof:
                                raise ValueError("compressed stream is truncated")
                    rows.append((path, target, tmp, True, None))
                except (OSError, ValueError, EOFError, zlib.error, zipfile.BadZipFile) as e:
                    try:
                        ofs.delete_file(tmp)
                    except OSError:
                        pass
                    rows.append((path, None, None, False, f"{type(e).__name__}: {e}"))
            yield pd.DataFrame(rows, columns=["input_file", "output_file", "staged", "ok", "error"])

    def place(batches):
        ofs, oroot = _arrow_fs(out)
        for b in batches:
            for staged, target, clash in zip(b["staged"], b["output_file"], b["clash"]):
                if staged is not None and ofs.get_file_info(staged).is_file:  # else an earlier attempt placed it
                    ofs.delete_file(staged) if clash else ofs.move(staged, f"{oroot}/{target}")
            b.loc[b["clash"], "error"] = "several files would be written as " + b["output_file"]
            b.loc[b["clash"], "output_file"] = None
            yield b.assign(ok=b["ok"] & ~b["clash"]).drop(columns=["staged", "clash"])

    decoded = session.materialize(files.select("path").mapInPandas(
        run, "input_file string, output_file string, staged string, ok boolean, error string"), "decoded-files")
    clashes = decoded.where("ok").groupBy(F.col("output_file").alias("name")).agg((F.count("*") > 1).alias("clash"))
    placed = decoded.join(clashes, F.col("output_file") == F.col("name"), "left").select(*decoded.columns, F.coalesce("clash", F.lit(False)).alias("clash"))
    return session.materialize(placed.mapInPandas(place, DECOMPRESSED), "decompressed")
