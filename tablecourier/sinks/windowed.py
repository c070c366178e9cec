"""Files per tumbling window, with directories named from each window's end.

Rows are assigned to windows of ``duration`` (``30s``, ``5m``, ``2h``) and dealt into
``num_shards`` shards. One task streams each (window, shard) to the file
``<base>/<directory from window end>/<prefix><shard template><suffix>``.

Directory templates use ``YYYY`` (year), ``YY``, ``MM`` (month), ``DD`` (day of
month), ``HH`` (hour 00-23) and ``mm`` (minute); other text is kept. Shard templates
use a run of ``S`` for the shard number and a run of ``N`` for the shard count, both
zero-padded to the run's length.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecourier import session
from tablecourier.functions.avro_binary import container_block, container_header

_DURATION = re.compile(r"\A(\d+)([smh])\Z")
_UNIT = {"s": 1, "m": 60, "h": 3600}


def parse_duration(text: str | None) -> int:
    """Seconds in a duration such as ``30s``, ``5m`` or ``2h``; must be positive."""
    if text is None:
        raise ValueError("a window duration is required")
    m = _DURATION.match(text.strip())
    if not m:
        raise ValueError(f"bad window duration {text!r}; use <n>s, <n>m or <n>h")
    secs = int(m.group(1)) * _UNIT[m.group(2)]
    if secs <= 0:
        raise ValueError(f"window duration must be positive, got {text!r}")
    return secs


# Directory template tokens and the strftime fields they stand for.
_TOKENS = [("YYYY", "%Y"), ("YY", "%y"), ("MM", "%m"), ("DD", "%d"), ("HH", "%H"), ("mm", "%M")]


def window_directory(template: str, end: dt.datetime) -> str:
    """Fill a directory template from a window end (UTC)."""
    out, i = [], 0
    while i < len(template):
        for tok, fmt in _TOKENS:
            if template.startswith(tok, i):
                out.append(end.strftime(fmt))
                i += len(tok)
                break
        else:
            out.append(template[i])
            i += 1
    return "".join(out)


def shard_file_name(prefix: str, shard_template: str, shard: int, num_shards: int, suffix: str) -> str:
    name = re.sub(r"S+", lambda m: str(shard).zfill(len(m.group(0))), shard_template)
    name = re.sub(r"N+", lambda m: str(num_shards).zfill(len(m.group(0))), name)
    return f"{prefix}{name}{suffix}"


FILES = "directory string, file_name string"
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def write_windowed(df: DataFrame, time_col: str, duration: str, base_dir: str,
                   directory_template: str = "YYYY/MM/DD/HH-mm", prefix: str = "output",
                   shard_template: str = "-SSSSS-of-NNNNN", suffix: str = "", num_shards: int = 1,
                   file_format: str = "text", avro_schema: dict | None = None,
                   text_column: str = "value", batch: int | None = None) -> DataFrame:
    """Write ``df`` into window files; returns their ``directory`` and ``file_name``.

    ``text`` writes ``text_column`` as UTF-8 lines, an empty one for null; ``avro`` writes
    the fields of ``avro_schema`` as records (deflate). A file is written under a temporary
    name and then moved into place, so a retried task leaves one complete file, and no window
    is held in memory. Rows without a time are an error.

    ``batch`` becomes part of the file names, so later batches add to a window and a
    batch that comes again replaces only its own files.
    """
    secs = parse_duration(duration)
    prefix = prefix if batch is None else f"{prefix}-{batch}"
    if num_shards < 1:
        raise ValueError("num_shards must be positive")
    if file_format not in ("text", "avro"):
        raise ValueError("file_format must be text or avro")
    spark = df.sparkSession
    session.ship_package(spark)
    columns = [text_column] if file_format == "text" else [f["name"] for f in avro_schema["fields"]]
    micros, length = F.unix_micros(F.col(time_col)), F.lit(secs * 1_000_000)
    end = F.call_function("div", micros - F.pmod(micros, length) + length, F.lit(1_000_000))
    end = F.coalesce(end, F.raise_error(F.lit(f"a row has no {time_col}")).cast("long"))
    shard = F.pmod(F.monotonically_increasing_id(), F.lit(num_shards)).cast("int")
    staged = df.select(*columns, end.alias("window"), shard.alias("shard")).repartition("window", "shard")
    base = session.qualify(spark, base_dir).rstrip("/")

    def write(batches):
        from itertools import batched, groupby

        import pandas as pd

        fs, root = _arrow_fs(base)
        files = []
        rows = (r for b in batches for r in b.to_dict("records"))
        for (at, number), group in groupby(rows, key=lambda r: (int(r["window"]), int(r["shard"]))):
            directory = window_directory(directory_template, dt.datetime.fromtimestamp(at, dt.timezone.utc))
            name = shard_file_name(prefix, shard_template, number, num_shards, suffix)
            fs.create_dir(f"{root}/{directory}", recursive=True)
            staged, sync = f"{root}/{directory}/.{name}.{uuid.uuid4().hex}.tmp", uuid.uuid4().bytes
            with fs.open_output_stream(staged, compression=None) as out:
                if file_format == "avro":
                    out.write(container_header(avro_schema, "deflate", sync))
                for part in batched(group, 1000):
                    out.write(container_block(avro_schema, part, "deflate", sync) if file_format == "avro" else
                              "".join(f"{r[text_column] or ''}\n" for r in part).encode("utf-8"))
            fs.move(staged, f"{root}/{directory}/{name}")
            files.append((directory, name))
        yield pd.DataFrame(files, columns=["directory", "file_name"])

    return session.materialize(staged.sortWithinPartitions("window", "shard").mapInPandas(write, FILES), "window-files")


def stream_windowed(stream: DataFrame, checkpoint: str, available_now: bool = False, **sink):
    """Write a stream into window files with the options of ``write_windowed``; every micro-batch adds files."""
    def write(rows: DataFrame, batch: int) -> None:
        write_windowed(rows, batch=batch, **sink)

    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (query.trigger(availableNow=True) if available_now else query).start()


def _arrow_fs(uri: str):
    """A pyarrow file system and path for a Hadoop-style URI (``file:/x`` or ``scheme://``)."""
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


def read_windowed(spark, base_dir: str, file_format: str, text_column: str = "value") -> DataFrame:
    """All window files under ``base_dir``: ``directory``, ``file_name`` and the lines or the record fields.

    Lines are read as they were written; Spark's own text reader would drop a byte-order
    mark that opens a file.
    """
    if file_format == "text":
        return _read_lines(spark, session.qualify(spark, base_dir).rstrip("/"), text_column)
    with session.listing_tasks(spark):
        rows = spark.read.option("recursiveFileLookup", True).format(AVRO).option("ignoreExtension", True).load(base_dir)
    scheme = r"\A[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
    inside = len(re.sub(scheme, "", session.qualify(spark, base_dir)).rstrip("/")) + 2
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    directory = F.regexp_extract(F.substring(F.regexp_replace(path, scheme, ""), inside, 1 << 20), r"\A(.*)/", 1)
    return rows.select(directory.alias("directory"), F.col("_metadata.file_name").alias("file_name"), *rows.columns)


def _read_lines(spark, base: str, text_column: str) -> DataFrame:
    session.ship_package(spark)
    fs, root = _arrow_fs(base)
    found = [f.path[len(root) + 1:].rpartition("/") for f in fs.get_file_info(pafs.FileSelector(root, recursive=True)) if f.is_file]
    files = spark.createDataFrame([(d, n) for d, _, n in found if not n.startswith(".")], FILES)

    def read(batches):
        import io
        from itertools import batched

        import pandas as pd

        fs, root = _arrow_fs(base)
        for rows in batches:
            for directory, name in rows.itertuples(index=False):
                with fs.open_input_stream(f"{root}/{directory}/{name}", compression=None) as data:
                    for lines in batched(io.TextIOWrapper(io.BufferedReader(data), "utf-8", newline="\n"), 10_000):
                        yield pd.DataFrame({"directory": directory, "file_name": name, text_column: [t.removesuffix("\n") for t in lines]})

    return files.repartition(spark.sparkContext.defaultParallelism).mapInPandas(read, f"{FILES}, {text_column} string")
